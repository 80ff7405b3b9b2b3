"""Interleave sources to target weights with proportionate-fair scheduling.

Documents of a source are cut into blocks. Block k of a source with weight w
(a share of all slots) may run from slot floor(k / w) on and must run before
slot ceil((k + 1) / w); the released block with the earliest deadline gets
each slot. So after any number of slots every source is within one block of
its target. When a source runs out, the rest go on with their weights scaled
up, until every document has its place.

A phase between two such ends is cut into pieces that tasks schedule on their
own: how many blocks of each source come before a cut follows from the weights.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.frames import number_within, stored

#: Weights are whole parts of SCALE; a billion slots drift by 0.01 blocks. All numbers up to 20
#: divide it, so simple shares are exact.
SCALE = 295 * math.lcm(*range(1, 21))
#: Slots of a piece, unless the smallest weight needs more to get a block in each.
PIECE = 1 << 14
#: Phases that would need longer pieces are scheduled in one go.
LONGEST_PIECE = 1 << 24


class Phase(NamedTuple):
    """Slots from start on, shared by the same sources: blocks done before, and used in it."""

    sources: list[str | None]
    weights: list[int]
    done: list[int]
    used: list[int]
    start: int
    length: int
    piece: int


def whole_weights(weights: list[float]) -> list[int]:
    """The weights as whole parts of SCALE, at least one each."""
    total = sum(weights)
    parts = [max(1, round(w / total * SCALE)) for w in weights]
    parts[parts.index(max(parts))] += SCALE - sum(parts)
    return parts


def blocks_before(weights: list[int], cut: int) -> list[int]:
    """Blocks of each source in the slots before a cut.

    Blocks due by the cut are in. Of those released but not yet due, the
    earliest deadlines fill the slots left, passing over a block when the slots
    since its release are taken. Such a choice can be reached from the cut
    before and leaves every later deadline within reach.
    """
    done, rest = map(list, zip(*(divmod(w * cut, SCALE) for w in weights), strict=True))
    since = [-(-r // w) for w, r in zip(weights, rest, strict=True)]
    back = np.arange(1, max(since) + 1)
    room = back.copy()
    for w, r in zip(weights, rest, strict=True):
        room -= np.maximum(0, (w * back - r) // SCALE)
    free = cut - sum(done)
    waiting = [i for i, r in enumerate(rest) if r]
    for i in sorted(waiting, key=lambda i: (-((rest[i] - SCALE) // weights[i]), i)):
        later = room[since[i] - 1:]
        if free and later.min() > 0:
            later -= 1
            done[i] += 1
            free -= 1
    return done


def schedule(weights: list[int], slot: int, first: list[int], end: list[int]) -> Iterator[tuple[int, int, int]]:
    """(slot, source, block) from a slot on, for the blocks first to end - 1 of each source."""
    def window(i: int, k: int) -> tuple[int, int, int, int]:
        return k * SCALE // weights[i], -(-(k + 1) * SCALE // weights[i]), i, k

    coming = [window(i, k) for i, k in enumerate(first) if k < end[i]]
    heapq.heapify(coming)
    ready: list[tuple[int, int, int]] = []
    while coming or ready:
        while coming and coming[0][0] <= slot:
            heapq.heappush(ready, heapq.heappop(coming)[1:])
        _, i, k = heapq.heappop(ready)
        yield slot, i, k
        if k + 1 < end[i]:
            heapq.heappush(coming, window(i, k + 1))
        slot += 1


def mixing_plan(blocks: dict, weights: dict) -> list[Phase]:
    """Phases of the mix; each ends when its first source has no block left."""
    left = {s: n for s, n in blocks.items() if n > 0}
    done = dict.fromkeys(left, 0)
    plan, start = [], 0
    while left:
        names, most = list(left), list(left.values())
        parts = whole_weights([weights[s] for s in names])
        piece = max(PIECE, -(-SCALE // min(parts)))
        # Up to the last cut that no source can run out before, only counts are needed.
        cut = min((n - 1) * SCALE // w for n, w in zip(most, parts, strict=True)) // piece * piece
        if piece > LONGEST_PIECE:
            piece, cut = 1 << 62, 0
        used = blocks_before(parts, cut) if cut else [0] * len(names)
        for slot, i, k in schedule(parts, cut, used.copy(), most):
            used[i] = k + 1
            if used[i] == most[i]:
                break
        plan.append(Phase(names, parts, [done[s] for s in names], used, start, slot + 1, piece))
        for s, n in zip(names, used, strict=True):
            done[s] += n
            left[s] -= n
        left = {s: n for s, n in left.items() if n > 0}
        start += slot + 1
    return plan


def piece_slots(phase: Phase, number: int) -> Iterator[tuple[int, int, int]]:
    """(slot, source, block) within the phase for one of its pieces."""
    cut, after = number * phase.piece, (number + 1) * phase.piece
    first = blocks_before(phase.weights, cut) if cut else [0] * len(phase.weights)
    end = blocks_before(phase.weights, after) if after < phase.length else phase.used
    return schedule(phase.weights, cut, first, end)


def pieces_of(plan: list[Phase]) -> list[int]:
    """Number of the first piece of each phase, and at last that of all pieces."""
    return list(accumulate((-(-p.length // p.piece) for p in plan), initial=0))


def block_places(plan: list[Phase]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn piece numbers into rows of (source, block, phase, slot)."""
    firsts = pieces_of(plan)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number in (n for batch in batches for n in batch.column(0).to_pylist()):
            at = bisect_right(firsts, number) - 1
            phase = plan[at]
            names, done = pa.array(phase.sources, pa.string()), np.array(phase.done)
            found = piece_slots(phase, number - firsts[at])
            while rows := list(islice(found, PIECE)):
                slot, source, block = np.array(rows, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(source)), pa.array(block + done[source]),
                     pa.array(np.full(len(rows), at, np.int32)), pa.array(slot + phase.start)],
                    ["_of", "_at_block", "phase", "slot"])
    return places


def with_places(docs: DataFrame, weights: dict[str | None, float] | None = None,
                tempering: float = 0.5, block_rows: int = 16) -> DataFrame:
    """Every row of docs, all columns kept, with its _phase, _slot and _place in the mix."""
    rows = docs.withColumns({"_source": F.col("source"), "_shuffled": F.xxhash64("doc_id")})
    rows = number_within(rows, "_source", ["_shuffled", "doc_id"], "_row")
    sizes = {r["_source"]: r["n"] for r in
             rows.groupBy("_source").agg(F.count(F.lit(1)).alias("n"))
             .orderBy("_source").collect()}
    given = {s: w for s, w in (weights or {}).items() if w > 0}
    if not given:
        given = {s: n ** tempering for s, n in sizes.items()}
    target = {s: given.get(s, min(given.values(), default=1.0)) for s in sizes}
    plan = mixing_plan({s: -(-n // block_rows) for s, n in sizes.items()}, target)
    pieces = pieces_of(plan)[-1]
    blocks = stored(docs.sparkSession.range(0, pieces, 1, pieces // 16 + 1).mapInArrow(
        block_places(plan), "_of string, _at_block long, _phase int, _slot long"), "block-places")
    placed = rows.join(blocks, F.col("_source").eqNullSafe(F.col("_of"))
                       & (F.floor(F.col("_row") / block_rows) == F.col("_at_block")))
    return placed.select(*docs.columns, "_phase", "_slot",
                         (F.col("_row") % block_rows).cast("int").alias("_place"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """Place every document once: (doc_id, source, phase, slot, place).

    slot is the block's place in the whole mix and place the row's within the
    block; ordering by both gives the mixed corpus. A null source is a source
    of its own. Without weights each source's target is its row count to the
    power `tempering`; a source that the weights leave out, or give no positive
    weight, gets the smallest weight given. The driver holds one row per source
    and phase.
    """
    return with_places(docs.select("doc_id", "source"), **options).withColumnsRenamed(
        {"_phase": "phase", "_slot": "slot", "_place": "place"})


def in_mixed_order(docs: DataFrame, **options) -> DataFrame:
    """The documents themselves, all columns kept, laid out in mixed order.

    Partitions, and so the files written from them, follow one another in the
    order of the mix, and rows are sorted within each. Rows without a doc_id
    have their places like all others.
    """
    return (with_places(docs, **options)
            .repartitionByRange("_slot", "_place").sortWithinPartitions("_slot", "_place")
            .drop("_phase", "_slot", "_place"))
