"""Exact top-k search by inner product, accumulated term at a time.

Vectors are sparse rows of whole-number weights. Each block of candidates
holds postings (which candidates have a weight for a term, and which weight);
a query scatters its weighted postings into a dense array of scores, selects
the best few by partition, and the blocks' selections are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Candidates and queries that meet in one task.
CANDIDATES, QUERIES = 8192, 2048


def best_in_block(table: pa.Table, k: int) -> pa.Table:
    """The k best candidates of a block for each query of it, ties to the smaller id."""
    table = table.sort_by("id")
    ids, asks = table.column("id").to_numpy(), table.column("query").to_numpy(zero_copy_only=False)
    lists = table.column("weights").combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    term = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    row, weight = np.repeat(np.arange(len(ids)), sizes), lists.flatten().to_numpy()
    filled = weight != 0
    term, row, weight = term[filled], row[filled], weight[filled]

    candidates = np.flatnonzero(~asks)
    place = np.full(len(ids), -1)
    place[candidates] = np.arange(len(candidates))
    own = ids[candidates]
    posted = place[row] >= 0
    order = np.argsort(term[posted], kind="stable")
    who, what = place[row[posted]][order], weight[posted][order]
    ends = np.searchsorted(term[posted][order], np.arange(sizes.max(initial=0) + 1))
    asked = np.searchsorted(row, np.arange(len(ids) + 1))

    found = []
    for q in np.flatnonzero(asks):
        scores = np.zeros(len(candidates), np.int64)
        for t, w in zip(term[asked[q]:asked[q + 1]], weight[asked[q]:asked[q + 1]], strict=True):
            scores[who[ends[t]:ends[t + 1]]] += w * what[ends[t]:ends[t + 1]]
        free = np.flatnonzero(own != ids[q])
        scores = scores[free]
        if len(free) > k:
            least = np.partition(scores, len(scores) - k)[len(scores) - k]
            above, equal = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
            best = np.append(above, equal[:k - len(above)])
        else:
            best = np.arange(len(free))
        found.append((np.full(len(best), ids[q]), own[free[best]], scores[best]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(["query_id", "vec_id", "score"], columns, strict=True)))


def whole_weights(vector: str, scale: int = 256) -> Column:
    """floor(scale * x) of every component; null where any component is null or not finite."""
    x = F.transform(vector, lambda v: v.cast("double"))
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(usable, F.transform(x, lambda v: F.floor(v * scale).cast("long")))


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """The k highest inner products of each query: (query_id, rank, vec_id, score).

    Every other row is a candidate for every query, queries included; fewer
    than k rows come back only where there are fewer. Ranks count from 1, ties
    go to the smaller id. Rows whose vector is null or holds null or non-finite
    components take no part; components that a shorter vector lacks count as 0.
    Queries and candidates are cut into blocks, and each task sees one block of
    either, so memory stays bounded at any size.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), is_query.alias("_asks"),
                          whole_weights(vector).alias("weights")).where("weights IS NOT NULL")
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("_asks").alias("q")).first()
    over, under = -(-size["n"] // CANDIDATES) or 1, -(-size["q"] // QUERIES) or 1

    def dealt(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    there = rows.select("id", "weights", F.lit(False).alias("query"), dealt(over).alias("block"), every(under).alias("part"))
    here = rows.where("_asks").select("id", "weights", F.lit(True).alias("query"), every(over).alias("block"), dealt(under).alias("part"))
    found = there.union(here).groupBy("block", "part").applyInArrow(
        lambda table: best_in_block(table.select(["id", "weights", "query"]), k),
        "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
