"""A stored table with one row per key, changed by merges that rewrite only some partitions.

Layout under the root: rows/merge=<id>/part=<value>/ holds the rows of a
partition as the merge <id> left them, and versions of a small table name the
merge that holds each partition's current rows. A merge writes the partitions
it changes aside and is published by that table's marker, so readers see all
of it or nothing, and the files of other partitions stay as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.sizing import broadcast_if_small, materialize, stored
from cohortlab.sources import files
from cohortlab.sources.store import VersionedStore, new_version_id


class MergeTable:
    """Rows of the given columns (DDL), one per key, kept by the text of their partition column."""

    def __init__(self, spark: SparkSession, root: str, columns: str, key: str, partition: str):
        self.spark, self.root, self.columns, self.key, self.partition = spark, root.rstrip("/"), columns, key, partition
        self.names = spark.createDataFrame([], columns).columns
        self.parts = VersionedStore(spark, f"{self.root}/parts")

    def partitions(self) -> DataFrame:
        """(part, merge, n_rows) of every partition that has rows."""
        if self.parts.current() is None:
            return self.spark.createDataFrame([], "part string, merge string, n_rows long")
        return self.parts.read()["parts"]

    def read(self) -> DataFrame:
        """The current rows; a plan made before a merge goes on reading what it saw."""
        parts = self.partitions()
        # As many rows as there were merges, at most.
        merges = [r["merge"] for r in parts.select("merge").distinct().collect()]
        if not merges:
            return self.spark.createDataFrame([], self.columns)
        rows = (self.spark.read.schema(f"{self.columns}, merge string, part string")
                .option("basePath", f"{self.root}/rows")
                .parquet(*(f"{self.root}/rows/merge={m}" for m in merges)))
        return rows.join(broadcast_if_small(parts.select("merge", "part")), ["merge", "part"], "left_semi").select(
            *self.names)

    def merge(self, updates: DataFrame, compared: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
        """Put each row of updates in the place of the stored row with its key, or add it.

        updates has one row per key, none of them with a NULL key or partition.
        With order, a row replaces only those before it in these columns, which
        then have to be among the compared ones.
        Returns one row per changed partition (named by the partition column):
        n_added and n_removed count keys that came or left, n_changed those that
        stayed but differ in one of the compared columns, n_rows what it holds now.
        Partitions without any of these are not written.
        """
        new, held = updates.select(*self.names), self.read()
        if order:
            later = held.select(self.key, F.struct(*order).alias("_held")).join(
                new.select(self.key, F.struct(*order).alias("_new")), self.key).where("_held >= _new")
            new = new.join(later.select(self.key), self.key, "left_anti")
        new = stored(new, "updates")

        def sides(rows: DataFrame, which: str) -> DataFrame:
            return rows.select(self.key, F.struct(*compared).alias(f"{which}_fields"),
                               F.col(self.partition).cast("string").alias(f"{which}_part"))

        # Only keys are shuffled to find the stored rows that come again; the rows themselves stay where they are.
        again = broadcast_if_small(materialize(new.select(self.key).join(held.select(self.key), self.key, "left_semi")))
        old = held.join(again, self.key, "left_semi")
        both = sides(new, "new").join(sides(old, "old"), self.key, "left")
        stays = F.col("new_part").eqNullSafe(F.col("old_part"))
        events = both.select(F.inline(F.array(
            F.struct(F.col("new_part").alias("part"), (~stays).alias("added"), F.lit(False).alias("removed"),
                     (stays & ~F.col("new_fields").eqNullSafe(F.col("old_fields"))).alias("changed")),
            F.struct(F.col("old_part").alias("part"), F.lit(False).alias("added"), (~stays).alias("removed"),
                     F.lit(False).alias("changed")))))
        before = self.partitions()
        report = materialize(
            events.where("part IS NOT NULL AND (added OR removed OR changed)").groupBy("part")
            .agg(*(F.count_if(c).alias(f"n_{c}") for c in ("added", "removed", "changed")))
            .join(before.select("part", F.col("n_rows").alias("_held")), "part", "left")
            .withColumn("n_rows", F.coalesce("_held", F.lit(0)) + F.col("n_added") - F.col("n_removed")).drop("_held"))
        if not report.isEmpty():
            self._rewrite(new, held, again, before, report)
        return report.withColumnRenamed("part", self.partition)

    def _rewrite(self, new: DataFrame, held: DataFrame, again: DataFrame, before: DataFrame, report: DataFrame) -> None:
        merge = new_version_id()
        folder = f"{self.root}/rows/merge={merge}"
        touched = broadcast_if_small(report.select(F.col("part").alias(self.partition)))
        kept = held.join(touched, self.partition, "left_semi").join(again, self.key, "left_anti")
        rows = kept.unionByName(new.join(touched, self.partition, "left_semi")).select(*self.names)
        try:
            # Adaptive execution lets many tasks write a partition with many rows.
            (rows.withColumn("part", F.col(self.partition).cast("string")).hint("rebalance", "part")
             .write.partitionBy("part").parquet(folder))
            current = before.join(report, "part", "left_anti").unionByName(
                report.where("n_rows > 0").select("part", F.lit(merge).alias("merge"), "n_rows"))
            self.parts.write({"parts": current})
        except BaseException:
            files.delete_own(self.spark, folder)
            raise
