"""Near-duplicate vectors by random-hyperplane hashing and exact cosine checks.

The signs of a vector's products with random hyperplanes form its code; two
vectors at angle t agree on one sign with probability 1 - t / pi. Several
tables of independent codes bring every close pair together in at least one of
them almost surely, and only pairs whose exact cosine reaches the threshold
are linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.components import components, join_roots
from cohortlab.llm.frames import stored, whole_groups

#: Vectors compared at a time; larger buckets are split into tiles of this size.
TILE = 2048


def planned_tables(vectors: int, threshold: float, recall: float) -> tuple[int, int]:
    """Bits per code and number of tables for the wanted recall of pairs at the threshold.

    Longer codes keep buckets small as the number of vectors grows; the number
    of tables then follows from the chance that such a pair shares a code.
    """
    bits = min(30, max(4, round(0.55 * math.log2(max(vectors, 2)))))
    shared = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(1 - recall) / math.log1p(-shared)))


def hyperplane_codes(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """Code of every vector in every table (vectors by tables)."""
    planes = np.random.default_rng(17).standard_normal((tables * bits, vectors.shape[1]))
    signs = (vectors @ planes.T > 0).reshape(len(vectors), tables, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def as_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of a list column of equal lengths as a matrix of doubles."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(lists), -1)


def bucket_links(batches: Iterator[pa.RecordBatch], bits: int, tables: int, threshold: float
                 ) -> Iterator[pa.RecordBatch]:
    """Links within each bucket tile: per vector the linked rows and its local root.

    A pair that shares its code in several tables counts in the first only.
    Two tiles of one bucket meet in a group of their own, where pairs within
    either tile do not count again.
    """
    names = ["size", "table", "code", "tile_a", "tile_b"]
    for block, bounds in whole_groups(batches, names):
        for first, end in zip(bounds[:-1], bounds[1:], strict=True):
            if end - first < 2:
                continue
            group = block.slice(first, end - first)
            x = as_matrix(group.column("vector"))
            x /= np.abs(x).max(axis=1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            ids, copies = group.column("id").to_numpy(), group.column("copies").to_numpy()
            tile, table = group.column("tile").to_numpy(), group.column("table")[0].as_py()
            apart = group.column("tile_a")[0].as_py() != group.column("tile_b")[0].as_py()
            codes = hyperplane_codes(x, bits, table) if table else None
            linked, parent = np.zeros(len(x), np.int64), np.arange(len(x))
            for low in range(0, len(x), 256):
                a, b = np.nonzero(x[low:low + 256] @ x[low:].T >= threshold)
                a, b = a + low, b + low
                ok = a < b
                if apart:
                    ok &= tile[a] != tile[b]
                a, b = a[ok], b[ok]
                if table and len(a):
                    new = np.ones(len(a), bool)
                    for t in range(table):
                        new &= codes[a, t] != codes[b, t]
                    a, b = a[new], b[new]
                linked += np.bincount(a, copies[b], len(x)).astype(np.int64)
                linked += np.bincount(b, copies[a], len(x)).astype(np.int64)
                parent = join_roots(parent, a, b)
            hit = np.flatnonzero(linked)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[hit]), pa.array(linked[hit]), pa.array(ids[parent[hit]])],
                names=["id", "links", "root"])


def near_vectors(vectors: DataFrame, threshold: float = 0.9, recall: float = 0.9995,
                 key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Link count and component of every vector: (vec_id, n_links, component_id, kept).

    Equal vectors are compared once and counted as often as they occur. The
    component id is the smallest id reachable over links, and the row that owns
    it is kept. Vectors that are null, zero, or hold null or non-finite
    components link with nothing, and vectors of different lengths never link.
    Pairs at exactly the threshold are found with probability `recall`, closer
    ones with a higher one; no pair below it is ever linked.
    """
    x = F.transform(vector, lambda v: v.cast("double"))
    usable = (F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v))
              & F.exists(x, lambda v: v != 0))
    rows = stored(vectors.select(F.col(key).cast("long").alias("vec_id"),
                                 F.when(usable, x).alias("vector")), "vectors")
    good = rows.where("vector IS NOT NULL")
    classes = stored(good.groupBy("vector").agg(F.min("vec_id").alias("id"),
                                                F.count(F.lit(1)).alias("copies")), "classes")
    bits, tables = planned_tables(classes.count(), threshold, recall)

    @F.pandas_udf("array<long>")
    def codes(column):
        found = [None] * len(column)
        sizes = column.map(len).to_numpy()
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            for i, c in zip(at, hyperplane_codes(np.stack(column.iloc[at]), bits, tables), strict=True):
                found[i] = c
        return type(column)(found)

    places = classes.select("id", "copies", "vector", F.size("vector").alias("size"),
                            F.posexplode(codes("vector")).alias("table", "code"))
    places = stored(places.select("id", "size", "table", "code"), "codes")
    bucket = ["size", "table", "code"]
    shared = stored(places.groupBy(*bucket).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
                    .withColumn("tiles", F.ceil(F.col("members") / TILE).cast("int")), "buckets")
    tile = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    tiled = (places.join(shared, bucket).withColumn("tile", tile).withColumn("_other", other)
             .withColumn("tile_a", F.least("tile", "_other")).withColumn("tile_b", F.greatest("tile", "_other"))
             .join(classes, "id").select(*bucket, "tile_a", "tile_b", "tile", "id", "copies", "vector"))
    keys = [*bucket, "tile_a", "tile_b"]
    found = stored(tiled.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        lambda batches: bucket_links(batches, bits, tables, threshold),
        "id long, links long, root long"), "found")
    near = components(found.where("id != root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = (classes.select(F.col("id").alias("_id"), "vector", "copies")
              .join(found.groupBy(F.col("id").alias("_id")).agg(F.sum("links").alias("links")), "_id", "left")
              .join(near.withColumnRenamed("id", "_id"), "_id", "left")
              .select(F.col("vector").alias("_vector"),
                      (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                      F.coalesce("root", "_id").alias("component_id")))
    return (rows.join(stored(linked, "linked"), F.col("vector") == F.col("_vector"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
