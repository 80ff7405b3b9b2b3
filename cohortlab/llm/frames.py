"""Shared steps on DataFrames: stored intermediates, row numbers, sorted groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import fields

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from cohortlab.session import new_work_dir


def ship(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast the fields of a dataclass as a dict, which workers can load without this package."""
    return spark.sparkContext.broadcast({f.name: getattr(model, f.name) for f in fields(model)})


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write df once to the shared work folder and return a scan of the copy.

    The copy survives a lost executor, and every later step reads it instead
    of running the plan below it again.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_within(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in the given order.

    Rows are range-partitioned by (group, order), so a group that holds most
    of the rows spreads over many tasks; the first number of each group in
    each partition comes from a table of one row per partition and group
    boundary, which is small enough to broadcast at any input size.
    """
    ranged = df.repartitionByRange(F.col(group), *order).sortWithinPartitions(group, *order)
    rows = stored(ranged.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    rows = rows.withColumn("_part", F.shiftright("_at", 33))
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    firsts = (rows.groupBy("_part", F.col(group).alias("_group"))
              .agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
              .select(F.col("_part").alias("_p"), "_group", "_first", "_before"))
    same = (F.col("_part") == F.col("_p")) & F.col(group).eqNullSafe(F.col("_group"))
    return (rows.join(F.broadcast(firsts), same)
            .withColumn(name, F.col("_at") - F.col("_first") + F.col("_before"))
            .drop("_at", "_part", "_p", "_group", "_first", "_before"))


def totals_before(df: DataFrame, group: str, at: str, names: list[str],
                  total: Callable[[str], Column], add: Callable[[Column, Column], Column],
                  width: int = 4096) -> DataFrame:
    """Replace each named whole-number column by its total over the group's rows with a smaller `at`.

    `at` is unique within its group; `total` is the aggregate and `add` joins
    two totals, for which 0 changes nothing. A long group is cut into stretches
    of `at`, summed apart and shifted by the totals of the stretches before.
    """
    def earlier(*keys: str) -> WindowSpec:
        return Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)

    cut = df.withColumn("_stretch", F.floor(F.col(at) / width))
    whole = cut.groupBy(group, "_stretch").agg(*(total(c).alias(c) for c in names))
    shifts = (whole.select(group, "_stretch", *(total(c).over(earlier(group, "_stretch")).alias(f"_{c}")
                                                for c in names)).where("_stretch > 0"))
    none = F.lit(0).cast("long")
    within = cut.withColumns({c: F.coalesce(total(c).over(earlier(group, "_stretch", at)), none) for c in names})
    return (within.join(shifts, [group, "_stretch"], "left")
            .withColumns({c: add(F.col(c), F.coalesce(f"_{c}", none)) for c in names})
            .select(df.columns))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]
                 ) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut a stream of batches sorted by keys into tables that hold whole groups.

    Yields each table with the bounds of its groups (first rows, then the row
    count). Only one group is held back between batches.
    """
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        columns = [table.column(k).to_numpy() for k in keys]
        new = np.zeros(len(table), bool)
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
        new[0] = last is None or any(c[0] != v for c, v in zip(columns, last, strict=True))
        last = [c[-1] for c in columns]
        starts = np.flatnonzero(new)
        if len(starts):
            held.append(table.slice(0, starts[-1]))
            done = pa.concat_tables(held)
            if len(done):
                yield done, _bounds(done, keys)
            held = [table.slice(starts[-1])]
        else:
            held.append(table)
    if held:
        done = pa.concat_tables(held)
        yield done, _bounds(done, keys)


def _bounds(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(len(table), bool)
    new[0] = True
    for k in keys:
        c = table.column(k).to_numpy()
        new[1:] |= c[1:] != c[:-1]
    return np.append(np.flatnonzero(new), len(table))
