"""Connected components of links between ids, locally in NumPy and over a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.frames import stored


def join_roots(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the trees that each link (a[i], b[i]) connects.

    parent[i] is the smallest index known to be connected with i; it comes
    back fully flattened, with the new links applied.
    """
    while True:
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        open_ = low != high
        if not open_.any():
            return parent
        np.minimum.at(parent, high[open_], low[open_])
        while (parent[parent] != parent).any():
            parent = parent[parent]


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for every id that has a link.

    links: two long columns (a, b). Returns (id, root). Every round sends each
    id's label over its links and over the pointer from its label, and tells
    the label that an id gives up about the one it takes. So whole trees move
    at once, and a chain of thousands of ids in any order takes few rounds. All
    rounds are joins and sums of stored tables, whose hot keys adaptive
    execution can split.
    """
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    edges = stored(links.select(both.alias("link")).select("link.a", "link.b").distinct(), "links")
    labels = stored(edges.groupBy(F.col("a").alias("id"))
                    .agg(F.least(F.min("b"), F.col("a")).alias("root")), "labels")
    total = None
    while True:
        now = labels.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels
        total = now
        ways = edges.union(labels.where("id != root").select("root", "id"))
        sent = (ways.join(labels, F.col("a") == F.col("id"))
                .select(F.col("b").alias("id"), "root"))
        told = stored(sent.groupBy("id").agg(F.min("root").alias("new"))
                      .join(labels, "id").where("new < root"), "told")
        better = told.select("id", F.col("new").alias("root")).union(told.select("root", "new"))
        labels = stored(better.union(labels).groupBy("id").agg(F.min("root").alias("root")), "labels")
