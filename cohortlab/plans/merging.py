"""Deliveries merged into stored sample tables: passing rows by project, and latest versions of any kind."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.constants import NUMERIC_COLUMNS, SHEET_COLUMNS
from cohortlab.operators import sheet
from cohortlab.session import new_work_dir
from cohortlab.sources.merge_table import MergeTable
from cohortlab.sources.tables import read_count_sheet

#: Partitions of the latest versions; a merge rewrites those that it has newer rows for.
BUCKETS = 64

SAMPLE_COLUMNS = ", ".join(f"{c} {'long' if c in NUMERIC_COLUMNS else 'string'}" for c in SHEET_COLUMNS)


def sample_table(spark: SparkSession, root: str) -> MergeTable:
    """The stored samples under root, kept by project."""
    return MergeTable(spark, root, SAMPLE_COLUMNS, key="sample", partition="project")


def merge_months(raw: DataFrame, table: MergeTable) -> DataFrame:
    """Merge a sheet into the table, one calendar month of landing after the other.

    Rows that break a rule are left out; of a sample's rows in a month the
    latest counts. Returns one row per month and project that changed.
    """
    spark = raw.sparkSession
    month = F.trunc("landed_at", "month")
    by_month = new_work_dir(spark, "deliveries-by-month")
    (sheet.passing_rows(raw, check_subjects=False).withColumn("landing_month", month)
     .write.partitionBy("landing_month").parquet(by_month))
    landed = spark.read.parquet(by_month)
    reports = [spark.createDataFrame(
        [], "landing_month date, project string, n_added long, n_removed long, n_changed long, n_samples long")]
    # One row per month of deliveries.
    for r in landed.select("landing_month").distinct().orderBy("landing_month").collect():
        latest = sheet.latest_per_sample(landed.where(F.col("landing_month") == r["landing_month"]))
        changed = table.merge(latest, compared=SHEET_COLUMNS)
        reports.append(changed.select(F.lit(r["landing_month"]).alias("landing_month"), "project", "n_added",
                                      "n_removed", "n_changed", F.col("n_rows").alias("n_samples")))
    return reduce(DataFrame.unionByName, reports)


def current_samples(raw: DataFrame, root: str) -> DataFrame:
    """Merge a sheet into the stored latest versions under root, whatever rules its rows break, and return them.

    Sheets may come in any order: an earlier delivery never replaces a later one.
    """
    latest = sheet.current_sheet_samples(raw).withColumn("bucket", F.pmod(F.xxhash64("sample"), F.lit(BUCKETS)))
    columns = ", ".join(f"{name} {kind}" for name, kind in latest.dtypes)
    table = MergeTable(raw.sparkSession, root, columns, key="sample", partition="bucket")
    table.merge(latest, compared=sheet.PARSED_COLUMNS, order=sheet.ORDER_KEY)
    return table.read().select(*sheet.PARSED_COLUMNS)


def current_sheet_samples(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Latest delivered version of every sample, merged into the stored table under store_root.

    The default is a new folder under the checkpoint root.
    """
    return current_samples(read_count_sheet(spark, root), store_root or new_work_dir(spark, "current-samples"))


def merge_deliveries(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """What merging each month's deliveries into the stored sample table changed, per project.

    store_root keeps the table from one run to the next (default: a new folder
    under the checkpoint root).
    """
    table = sample_table(spark, store_root or new_work_dir(spark, "samples"))
    return merge_months(read_count_sheet(spark, root), table)
