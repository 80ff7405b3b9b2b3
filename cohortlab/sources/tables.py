"""Readers for the stored trial tables and the raw count sheet.

Every table is one Parquet dataset under a root folder; readers only build a
lazy scan, so Catalyst can prune columns and push filters into it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """The Parquet path of a named table under root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A lazy scan of a named table under root."""
    return spark.read.parquet(table_path(root, name))


@dataclass(frozen=True)
class TrialTables:
    """The five stored tables: project > subject > sample > counts, plus populations."""

    projects: DataFrame
    subjects: DataFrame
    samples: DataFrame
    populations: DataFrame
    counts: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "trial_projects": self.projects,
            "trial_subjects": self.subjects,
            "trial_samples": self.samples,
            "cell_populations": self.populations,
            "cell_counts": self.counts,
        }


def read_trial_tables(spark: SparkSession, root: str) -> TrialTables:
    """The stored tables as delivered under root (trial_*.parquet, cell_*.parquet)."""
    return TrialTables(
        projects=read_table(spark, root, "trial_projects"),
        subjects=read_table(spark, root, "trial_subjects"),
        samples=read_table(spark, root, "trial_samples"),
        populations=read_table(spark, root, "cell_populations"),
        counts=read_table(spark, root, "cell_counts"),
    )


def read_count_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Raw count-sheet rows, every field as delivered text."""
    return read_table(spark, root, "count_sheet")


def read_sheet_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivered count-sheet file."""
    return read_table(spark, root, "sheet_files")
