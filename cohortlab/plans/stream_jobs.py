"""Streaming jobs over the count sheet, run to completion on the files landed so far.

Each job streams the landed sheet files with an available-now trigger, so it
processes everything present and stops; running it again with the same work
folder resumes from its checkpoints and processes only new files. The result
is the final table the stream maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.session import new_work_dir
from cohortlab.sources.tables import table_path
from cohortlab.streaming import sheet_streams


def sheet_source(root: str) -> str:
    """The landed count-sheet files under root, as a stream source path (a glob)."""
    return table_path(root, "count_sheet") + "*"


def stream_sheet_ingest(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Stream the landed sheet: quarantine, upsert by sample, long counts of current rows."""
    ingest = sheet_streams.SheetIngest(spark, sheet_source(root),
                                       work_dir or new_work_dir(spark, "ingest"))
    ingest.run()
    return ingest.long_counts()


def stream_relative_frequencies(spark: SparkSession, root: str,
                                work_dir: str | None = None) -> DataFrame:
    """Stream the landed sheet and keep each current sample's percentages."""
    ingest = sheet_streams.SheetIngest(spark, sheet_source(root),
                                       work_dir or new_work_dir(spark, "frequencies"))
    ingest.run(frequencies=True)
    return ingest.frequencies()


def stream_responder_comparison(spark: SparkSession, root: str,
                                work_dir: str | None = None) -> DataFrame:
    """Stream the landed sheet and keep the responder comparison current."""
    ingest = sheet_streams.SheetIngest(spark, sheet_source(root),
                                       work_dir or new_work_dir(spark, "comparison"))
    ingest.run(comparison=True)
    return ingest.comparison()


def stream_quality_monitor(spark: SparkSession, root: str,
                           work_dir: str | None = None) -> DataFrame:
    """Stream the landed sheet: rows per landing day and first broken rule."""
    return sheet_streams.quality_monitor(spark, sheet_source(root),
                                         work_dir or new_work_dir(spark, "quality"))


def landing_volume_by_hour(spark: SparkSession, root: str,
                           work_dir: str | None = None) -> DataFrame:
    """Stream the landed sheet: files and rows per hour of landing time."""
    return sheet_streams.landing_volume(spark, sheet_source(root),
                                        work_dir or new_work_dir(spark, "landing"))
