"""Byte-pair encoding of whole partitions through an index of pair occurrences.

All distinct pre-tokens of a batch are encoded together. An index maps each
pair of neighbouring tokens to all its places in the batch; the merges are
applied once each, in ascending order of rank, at every place at a time, and
the pairs that a merge creates enter the index under their own ranks.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.frames import ship
from cohortlab.llm.pretokens import Numbering, byte_of_sign, pretokens

#: Characters of text whose pre-tokens are encoded together.
BATCH_CHARS = 1 << 23


@dataclass
class BytePairs:
    """A byte-level vocabulary: bytes of each id, merges by rank, special tokens."""

    spelled: list[bytes]
    merges: np.ndarray
    special: dict[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.of_byte = np.zeros(256, np.int32)
        for i, s in enumerate(self.spelled):
            if len(s) == 1:
                self.of_byte[s[0]] = i
        pairs = self.merges[:, 0] << 32 | self.merges[:, 1]
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]
        made = np.full(len(self.spelled), -1)
        made[self.merges[:, 2]] = np.arange(len(self.merges))
        if (made[self.merges[:, :2]].max(axis=1, initial=-1) >= np.arange(len(self.merges))).any() or (
                len(np.unique(self.merges[:, 2])) < len(self.merges)):
            raise ValueError("a merge uses a token that a later merge makes, or makes one twice")

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair; -1 where the pair never merges."""
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.order[at], -1)


def read_byte_pairs(spark: SparkSession, path: str) -> BytePairs:
    """Load a byte-level tokenizer file (JSON) from any folder that the session can read."""
    if "://" in path:
        text = spark.read.text(path, wholetext=True).first()[0]
    else:
        with open(path, encoding="utf-8") as file:
            text = file.read()
    made = json.loads(text)
    signs, ids = byte_of_sign(), made["model"]["vocab"]
    special = {t["content"]: t["id"] for t in made["added_tokens"]}
    spelled = [b""] * (max([*ids.values(), *special.values()]) + 1)
    for word, i in ids.items():
        spelled[i] = bytes(signs[c] for c in word)
    for word, i in special.items():
        spelled[i] = word.encode()
    merges = [m.split(" ") if isinstance(m, str) else m for m in made["model"]["merges"]]
    return BytePairs(spelled, np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int64), special)


def encode_words(words: list[str], vocabulary: BytePairs) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words in one array, and where each word's ids start (and the last end)."""
    spelled = [w.encode("utf-8", "replace") for w in words]
    sizes = np.fromiter(map(len, spelled), np.int64, len(spelled))
    ends = np.cumsum(sizes)
    count = int(sizes.sum())
    # One more place at the end stands for "no neighbour".
    token = np.append(vocabulary.of_byte[np.frombuffer(b"".join(spelled), np.uint8)], np.int32(-1))
    after, before = np.arange(1, count + 2, dtype=np.int32), np.arange(-1, count, dtype=np.int32)
    after[ends - 1], before[ends - sizes] = count, count
    first = vocabulary.ranks(token[:-1], token[after[:-1]])
    places = np.flatnonzero(first >= 0).astype(np.int32)
    places = places[np.argsort(first[places], kind="stable")]
    bounds = np.searchsorted(first[places], np.arange(len(vocabulary.merges) + 1)).tolist()
    added: dict[int, list[int]] = {}

    for rank, (left, right, whole) in enumerate(vocabulary.merges.tolist()):
        new = added.pop(rank, None)
        if new is None and bounds[rank] == bounds[rank + 1]:
            continue
        at = places[bounds[rank]:bounds[rank + 1]]
        if new is not None:
            at = np.unique(np.append(at, np.array(new, np.int32)))
        at = at[(token[at] == left) & (token[after[at]] == right)]
        if left == right and len(at) > 1:
            head = np.append(True, after[at[:-1]] != at[1:])
            number = np.arange(len(at))
            at = at[(number - np.maximum.accumulate(np.where(head, number, 0))) % 2 == 0]
        if not len(at):
            continue
        gone = after[at]
        token[at], token[gone] = whole, -2
        after[at] = after[gone]
        before[after[at]] = at
        ahead = before[at]
        ahead = ahead[ahead < count]
        where = np.concatenate([at, ahead])
        ranks = vocabulary.ranks(token[where], token[after[where]])
        live = ranks >= 0
        for r, place in zip(ranks[live].tolist(), where[live].tolist(), strict=True):
            added.setdefault(r, []).append(place)

    token = token[:-1]
    kept = np.append(0, np.cumsum(token >= 0))
    return token[token >= 0].astype(np.int32), kept[np.append(0, ends)]


def encode_texts(texts: list[str | None], vocabulary: BytePairs) -> pa.ListArray:
    """Token ids of each text. Special tokens in a text become their ids; null counts as empty."""
    special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")"
                            if vocabulary.special else r"(?!)")
    known, numbers = Numbering(), []
    for text in texts:
        parts = special.split(text or "") if any(s in (text or "") for s in vocabulary.special) else [text or ""]
        found: list[int] = []
        for part in parts:
            if part in vocabulary.special:
                found.append(-1 - vocabulary.special[part])
            else:
                found += map(known.__getitem__, pretokens(part))
        numbers.append(np.array(found, np.int64))
    tokens, starts = encode_words(list(known), vocabulary) if known else (np.zeros(0, np.int32), np.zeros(1, np.int64))
    # Special tokens follow the words, one "word" each.
    extra = sorted(vocabulary.special.values())
    tokens = np.append(tokens, np.array(extra, np.int32))
    starts = np.append(starts, starts[-1] + 1 + np.arange(len(extra)))
    out, sizes = [], []
    for words in numbers:
        if len(words) and words.min() < 0:
            words = np.where(words < 0, len(known) + np.searchsorted(extra, -1 - words), words)
        lengths = starts[words + 1] - starts[words]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        out.append(tokens[np.arange(total) + np.repeat(starts[words] - ends + lengths, lengths)])
        sizes.append(total)
    flat = np.concatenate(out) if out else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), flat)


def by_characters(column: pa.Array, limit: int = BATCH_CHARS) -> list[list[str | None]]:
    """The texts of a column in runs of about `limit` characters."""
    texts = column.to_pylist()
    run = [total // limit for total in accumulate(len(t or "") for t in texts)]
    cuts = [0, *(i for i in range(1, len(run)) if run[i] != run[i - 1]), len(texts)]
    return [texts[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def encoded(spark: SparkSession, vocabulary: BytePairs, text: str = "text") -> Column:
    """Column expression: token ids (array<int>) of a text; an empty array for null."""
    shipped = ship(spark, vocabulary)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        known = BytePairs(**shipped.value)
        return pa.concat_arrays([encode_texts(run, known) for run in by_characters(texts)])

    # Marked so that a query using the ids several times still encodes each text once.
    return encode.asNondeterministic()(F.coalesce(F.col(text), F.lit("")))


def decode_lists(lists: pa.ListArray, spelled: list[bytes]) -> pa.StringArray:
    """The text behind each array of token ids; null for null.

    Bytes that are no valid UTF-8, as a cut sequence can have, become U+FFFD.
    """
    piece = spelled.__getitem__
    return pa.array([None if not ids.is_valid else b"".join(
        map(piece, ids.values.to_numpy().tolist())).decode("utf-8", "replace") for ids in lists], pa.string())


def decoded(spark: SparkSession, vocabulary: BytePairs, ids: str = "ids") -> Column:
    """Column expression: the text behind a column of token ids."""
    shipped = spark.sparkContext.broadcast(vocabulary.spelled)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return decode_lists(lists, shipped.value)

    return decode(F.col(ids))


def round_trip(spark: SparkSession, vocabulary: BytePairs, text: str = "text") -> Column:
    """Column expression: struct of a text's token ids and of the text decoded from them.

    Both steps share one Python worker, which halves the memory of encoding and
    decoding in separate columns.
    """
    shipped = ship(spark, vocabulary)

    @F.arrow_udf("struct<ids array<int>, decoded string>")
    def both(texts: pa.Array) -> pa.Array:
        known, parts = BytePairs(**shipped.value), []
        for run in by_characters(texts):
            ids = encode_texts(run, known)
            parts.append(pa.StructArray.from_arrays([ids, decode_lists(ids, known.spelled)],
                                                    ["ids", "decoded"]))
        return pa.concat_arrays(parts)

    return both.asNondeterministic()(F.coalesce(F.col(text), F.lit("")))
