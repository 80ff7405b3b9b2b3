"""Pack documents into shards of near-equal bytes, equal texts always together.

Best-fit decreasing: items sorted by size enter the shard with the least room
that still holds them, found through a balanced tree of remaining rooms. Items
of one size fill a shard together. The smallest capacity for which everything
fits the wanted number of shards gives shards of near-equal size.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.frames import number_within, stored

#: The fullest shard may exceed the smallest possible by this share.
TOLERANCE = 1e-4


class RoomTree:
    """Treap of (room, shard) pairs that finds the tightest room for a size.

    A node is [key, priority, left, right]; priorities are hashes of the keys,
    which keeps the expected depth logarithmic.
    """

    def __init__(self) -> None:
        self.root = None

    def _split(self, node, key):
        if node is None:
            return None, None
        if node[0] < key:
            node[3], right = self._split(node[3], key)
            return node, right
        left, node[2] = self._split(node[2], key)
        return left, node

    def _merge(self, a, b):
        if a is None or b is None:
            return a or b
        if a[1] > b[1]:
            a[3] = self._merge(a[3], b)
            return a
        b[2] = self._merge(a, b[2])
        return b

    def add(self, room: int, shard: int) -> None:
        left, right = self._split(self.root, (room, shard))
        node = [(room, shard), zlib.crc32(b"%d %d" % (room, shard)), None, None]
        self.root = self._merge(self._merge(left, node), right)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the tightest (room, shard) with room >= size."""
        node, best = self.root, None
        while node:
            if node[0][0] >= size:
                best, node = node[0], node[2]
            else:
                node = node[3]
        if best:
            left, right = self._split(self.root, best)
            _, right = self._split(right, (best[0], best[1] + 1))
            self.root = self._merge(left, right)
        return best


def best_fit_decreasing(sizes: list[tuple[int, int]], capacity: int) -> list[tuple[int, int, int]]:
    """(size, shard, how many) for all items, given as (size, how many).

    Opens a new shard only when no open one has room; a size above the
    capacity gets a shard of its own. An item leaves its shard the tightest one,
    so the next of the same size follow it until the room is used up.
    """
    rooms, opened, placed = RoomTree(), 0, []
    for size, count in sorted(sizes, reverse=True):
        while count:
            room, shard = rooms.take(size) or (max(capacity, size), opened)
            opened = max(opened, shard + 1)
            fitting = min(count, room // size)
            placed.append((size, shard, fitting))
            rooms.add(room - fitting * size, shard)
            count -= fitting
    return placed


def level_shards(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int]]:
    """(size, shard, how many) in at most `shards` shards, the fullest as small as best-fit gets it.

    An item of a fair share or more has a shard to itself; the others share
    the rest evenly.
    """
    counts, total, alone = dict(sizes), sum(s * n for s, n in sizes), []
    for size in sorted(counts, reverse=True):
        while counts[size] and len(alone) < shards - 1 and size * (shards - len(alone)) >= total:
            alone.append((size, len(alone), 1))
            counts[size] -= 1
            total -= size
    rest, left = [(s, n) for s, n in counts.items() if n], shards - len(alone)
    if not rest:
        return alone
    low = max(max(s for s, _ in rest), -(-total // left))
    step = max(1, int(low * TOLERANCE))

    def packed(slack: int) -> list[tuple[int, int, int]] | None:
        found = best_fit_decreasing(rest, low + slack * step)
        return found if max(shard for _, shard, _ in found) < left else None

    high, best = 0, packed(0)
    while best is None:
        high = 2 * high + 1
        best = packed(high)
    below = high // 2
    while below + 1 < high:
        middle = (below + high) // 2
        if tried := packed(middle):
            best, high = tried, middle
        else:
            below = middle
    return alone + [(size, len(alone) + shard, n) for size, shard, n in best]


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Shard and slot of every document: (doc_id, size, text_crc32, shard, slot).

    size is the text's UTF-8 bytes plus 1 (a null text has none, and shares a
    group with the empty text; its checksum is null). Groups of equal texts are
    never divided, so one that is larger than a fair share fills a shard alone.
    Every group is packed by its own size. The driver sees how many groups there
    are of each size, so no more rows than the largest group has bytes. Slots
    count from 0 within each shard, by doc_id.
    """
    rows = stored(docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("_copies")), "sizes")
    groups = number_within(rows.groupBy("_copies").agg(F.sum("size").alias("bytes")), "bytes", ["_copies"], "_nth")
    sizes = [tuple(r) for r in groups.groupBy("bytes").agg(F.count(F.lit(1))).collect()]
    first: dict[int, int] = {}
    runs = []
    for size, shard, n in level_shards(sizes, shards):
        start = first.get(size, 0)
        runs.append((size, start, start + n, shard))
        first[size] = start + n
    runs = docs.sparkSession.createDataFrame(runs, "bytes long, _from long, _to long, shard int")
    placed = (groups.join(runs, "bytes").where("_nth >= _from and _nth < _to").select("_copies", "shard"))
    return number_within(rows.join(placed, "_copies").select("doc_id", "size", "text_crc32", "shard"),
                         "shard", ["doc_id", "size", "text_crc32"], "slot")
