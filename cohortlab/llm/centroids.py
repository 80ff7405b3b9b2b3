"""Group vectors around centroids, in whole numbers and inside the JVM.

Components are scaled and rounded down once, so that sums and distances are
exact: the same vectors give the same groups however their rows are spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.frames import stored


def whole_vectors(vectors: DataFrame, length: int, scale: int) -> DataFrame:
    """(vec_id, v): floor(scale * x) of every component x.

    Vectors of another length, and those that are null or hold a null, a NaN or
    an infinity, are left out.
    """
    fit = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                   & (F.abs(x) < float("inf")))
    return (vectors.where((F.size("embedding") == length) & fit)
            .select("vec_id", F.transform(
                "embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v")))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> list[list[int]]:
    """k vectors picked by the hash of their ids, so that any arrangement of the rows gives the same."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [r["v"] for r in vectors.orderBy(draw, "v").limit(k).select("v").collect()]


def nearest(centroids: list[list[int]]) -> Column:
    """Struct of the squared distance to the nearest centroid and its number; ties take the smaller number."""
    def distance(centroid: list[int]) -> Column:
        middle = F.expr(f"array({', '.join(f'{x}L' for x in centroid)})")
        squares = F.zip_with("v", middle, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, x: total + x)

    return F.array_min(F.array(*(F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster"))
                                 for i, c in enumerate(centroids))))


def moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Every centroid at the mean, rounded down, of the vectors nearest to it; without any it stays."""
    places = range(len(centroids[0]))
    near = vectors.select("v", nearest(centroids).alias("near"))
    sums = (near.select("near.cluster", *(F.col("v")[i].alias(f"v{i}") for i in places))
            .groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *(F.sum(f"v{i}").alias(f"v{i}") for i in places)))
    out = list(centroids)
    for row in sums.collect():
        out[row["cluster"]] = [row[f"v{i}"] // row["n"] for i in places]
    return out


def cluster_vectors(vectors: DataFrame, length: int = 64, k: int = 8, rounds: int = 10,
                    scale: int = 1024, seed: int = 3) -> tuple[DataFrame, list[list[int]]]:
    """Cluster and squared distance of every vector, (vec_id, cluster, distance), and the centroids.

    vectors: vec_id and embedding; other columns don't matter. All vectors take
    part in every round: each task sums its own per cluster, and the driver
    sees k rows. Vectors that whole_vectors leaves out have no row. With fewer
    than k vectors each starts a cluster of its own; equal ones then share the
    first. An empty table gives an empty one and no centroids. Sums are exact
    while distances stay below 2**63: with 64 components, up to about 180,000 each.
    """
    whole = stored(whole_vectors(vectors, length, scale), "whole-vectors")
    centroids = first_centroids(whole, k, seed)
    if not centroids:
        return whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    for _ in range(rounds):
        before, centroids = centroids, moved(whole, centroids)
        if before == centroids:
            break
    return (whole.select("vec_id", nearest(centroids).alias("near"))
            .select("vec_id", "near.cluster", "near.distance")), centroids
