"""Near-duplicate texts by SimHash fingerprints, compared through pivot distances.

A fingerprint bit is the majority of that bit over the hashes of the text's
word shingles. Hamming distances of every distinct fingerprint to fixed
reference fingerprints are tabled, byte by byte. Each distance moves by at most
as many bits as the two bytes differ in, so a close pair has equal distances
in all but a few bytes: fingerprints meet in groups with equal distances in the
rest. Inside a group, pairs whose distances over the whole fingerprint differ
by more than the limit for any reference are discarded, and the survivors' own
distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.components import components, join_roots
from cohortlab.llm.frames import stored, whole_groups

SEED = 42
PIVOTS = np.random.default_rng(23).integers(0, 2 ** 64, 16, np.uint64)
#: References whose distances, taken byte by byte, bring fingerprints together.
MEETING_PIVOTS = 6
FIELDS = 8


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of the text's shingles of so many words, as an unsigned 64-bit number.

    A-Z count as a-z; words are split at ASCII white space. A shorter text is
    one shingle; a text without words has fingerprint 0.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    if len(found) > words:
        shingles = map(b" ".join, zip(*(found[i:] for i in range(words)), strict=False))
    else:
        shingles = iter([b" ".join(found)])
    count = max(1, len(found) - words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for low in range(0, count, 1 << 14):
        part = hashes[low:low + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def pivot_distances(field: int) -> Column:
    """Distances of one byte of a fingerprint to that byte of the references, as digits of one number."""
    byte = F.shiftrightunsigned("print", 8 * field).bitwiseAND(F.lit(0xFF))
    return sum((F.bit_count(byte.bitwiseXOR(F.lit(int(p) >> 8 * field & 0xFF))) * 9 ** i
                for i, p in enumerate(PIVOTS[:MEETING_PIVOTS])), F.lit(0)).cast("int")


def close_groups(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Within each group, link every fingerprint to the smallest one it connects with."""
    for block, bounds in whole_groups(batches, ["key"]):
        prints = block.column("print").to_numpy().view(np.uint64)
        for first in np.flatnonzero(np.diff(bounds) > 1):
            group = prints[bounds[first]:bounds[first + 1]]
            table = np.bitwise_count(group[:, None] ^ PIVOTS[None, :]).astype(np.int8)
            order = np.argsort(table[:, 0], kind="stable")
            group, table = group[order], table[order]
            parent = np.arange(len(group))
            ends = np.searchsorted(table[:, 0], table[:, 0] + max_bits, side="right")
            step = max(1, 4_000_000 // len(group))
            for low in range(0, len(group), step):
                rows = np.arange(low, min(low + step, len(group)))
                reach = ends[rows] - rows - 1
                a = np.repeat(rows, reach)
                b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(reach) - reach, reach)
                for p in range(1, len(PIVOTS)):
                    near = np.abs(table[a, p] - table[b, p]) <= max_bits
                    a, b = a[near], b[near]
                near = np.bitwise_count(group[a] ^ group[b]) <= max_bits
                parent = join_roots(parent, a[near], b[near])
            linked = np.flatnonzero(parent != np.arange(len(group)))
            if len(linked):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group[linked].view(np.int64)), pa.array(group[parent[linked]].view(np.int64))],
                    names=["a", "b"])


def simhash_groups(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and group of every document: (doc_id, fingerprint, component_id).

    Fingerprints at max_bits or fewer differing bits link, whatever the texts;
    component_id is the smallest doc_id reachable over links. Every linked pair
    is found: it differs in max_bits of 8 bytes at most, and the pivot distances
    of the others are equal. Equal fingerprints count as one, so a text copied
    millions of times is compared once. Null and empty texts have fingerprint zero.
    """
    if not 0 <= max_bits < FIELDS:
        raise ValueError(f"max_bits must be from 0 to {FIELDS - 1}")

    @F.pandas_udf("long")
    def prints(texts):
        found = np.array([fingerprint(t, words) for t in texts], np.uint64)
        return type(texts)(found.view(np.int64))

    rows = stored(docs.select("doc_id", prints(F.coalesce("text", F.lit(""))).alias("print")), "prints")
    distinct = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first"))
                      .withColumns({f"near_{f}": pivot_distances(f) for f in range(FIELDS)}), "distinct")
    # One key for each choice of the bytes that may differ.
    keys = F.array(*(F.xxhash64(F.lit(i), *(f"near_{f}" for f in kept))
                     for i, kept in enumerate(combinations(range(FIELDS), FIELDS - max_bits))))
    links = (distinct.select("print", F.explode(keys).alias("key"))
             .repartition("key").sortWithinPartitions("key")
             .mapInArrow(lambda batches: close_groups(batches, max_bits), "a long, b long"))
    near = components(links)
    firsts = (distinct.join(near, F.col("print") == F.col("id"), "left")
              .select("print", "first", F.coalesce("root", "print").alias("root")))
    firsts = stored(firsts, "firsts")
    smallest = stored(firsts.groupBy("root").agg(F.min("first").alias("component_id")), "smallest")
    named = stored(firsts.join(smallest, "root").select(F.col("print").alias("_print"), "component_id"), "named")
    return (rows.join(named, F.col("print") == F.col("_print"))
            .select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"))
