"""Running totals, minima and last values over rows of any number, in a global order.

The rows are sorted into ranges, one per task. Each range runs on its own, and
the small table of range ends carries its result on to the ranges after it. So
no task holds a whole group, however large one is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.sizing import broadcast_if_small, materialize, stored


def _last(column: str) -> Column:
    return F.last(column, ignorenulls=True)


def _plus(before: Column, here: Column) -> Column:
    return F.coalesce(before + here, here, before)


#: How a window computes each kind, and how the ranges before join a range's own result.
KINDS = {"sum": (F.sum, _plus), "min": (F.min, F.least), "last": (_last, lambda before, here: F.coalesce(here, before))}


def running(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str, kind: str, name: str) -> DataFrame:
    """Add `name`: the sum, min or last non-NULL of `value` from the group's start up to the row.

    order must tell the rows of a group apart. Group columns may be NULL.
    """
    aggregate, join = KINDS[kind]
    ranged = stored(df.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    within = Window.partitionBy("_range", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = ranged.withColumn(name, aggregate(value).over(within))
    ends = rows.groupBy("_range", *group).agg(F.max_by(name, F.struct(*order)).alias("_end"))
    earlier = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    earlier = earlier.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(F.col("_range").alias("_at"), *(F.col(g).alias(f"_g{i}") for i, g in enumerate(group)),
                          aggregate("_end").over(earlier).alias("_before")).where("_before IS NOT NULL")
    same = F.col("_range") == F.col("_at")
    for i, g in enumerate(group):
        same &= F.col(g).eqNullSafe(F.col(f"_g{i}"))
    # One row per range and group that reaches it from an earlier one.
    return (rows.join(broadcast_if_small(materialize(carried)), same, "left")
            .withColumn(name, join(F.col("_before"), F.col(name))).select(*df.columns, name))
