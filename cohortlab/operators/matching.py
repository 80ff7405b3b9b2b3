"""Samples that were delivered again under another id, found by their nearly equal counts."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Two counts agree when they differ by at most 1 in PART of the larger one.
PART = 100
#: Width of a grid cell and reach of a match, on the logarithm of a count.
CELL = 0.08
REACH = -math.log(1 - 1 / PART) * 1.001


def relabelled_samples(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pairs of rows whose counts all agree within 1% of the larger: one row per pair.

    rows: sample, subject and the named counts, one row per sample. On a grid of
    count logarithms a row's partners lie in its own cell or just across a
    border. So every row stands in its cell, meets the copies of rows near that
    cell, and each pair meets once. All-zero rows carry no information and are
    left out. Rows of a crowded cell are split over tasks by adaptive execution.
    """
    rows = rows.select("sample", "subject", *(F.col(p).cast("long").alias(p) for p in names)).where(
        sum((F.col(p) for p in names), F.lit(0)) > 0)
    cells = [f"_cell{i}" for i in range(len(names))]

    def cell(p: str, reach: float):
        return F.when(F.col(p) > 0, F.floor((F.ln(p) + reach) / CELL).cast("int")).otherwise(-1 << 20)

    home = rows.withColumns({c: cell(p, 0.0) for c, p in zip(cells, names, strict=True)})
    near = rows.select(F.col("sample").alias("_sample"), F.col("subject").alias("_subject"),
                       *(F.col(p).alias(f"_{p}") for p in names),
                       *(F.array_distinct(F.array(cell(p, -REACH), cell(p, REACH))).alias(c)
                         for c, p in zip(cells, names, strict=True)))
    for c in cells:
        near = near.withColumn(c, F.explode(c))
    apart = {p: F.abs(F.col(p) - F.col(f"_{p}")) for p in names}
    larger = {p: F.greatest(p, f"_{p}") for p in names}
    agree = reduce(and_, (apart[p] * PART <= larger[p] for p in names))
    shares = [F.when(larger[p] > 0, apart[p] / larger[p]).otherwise(0.0) for p in names]
    return (home.join(near, cells).where((F.col("sample") < F.col("_sample")) & agree)
            .select(F.col("sample").alias("sample_a"), F.col("_sample").alias("sample_b"),
                    F.col("subject").eqNullSafe(F.col("_subject")).alias("same_subject"),
                    F.greatest(*shares).alias("max_difference")))
