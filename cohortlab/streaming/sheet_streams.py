"""Structured Streaming over landed count-sheet files.

Sheet rows arrive as files in a landing folder. The streams here parse and
check each row as it lands and sink their updates through foreachBatch into
per-batch folders: of each sample, the batch's latest row. The latest one of
all batches is current, so a late file never overrides a newer delivery, and
a restart has no state to load but the files already written.

Exactly-once: every query has a checkpoint; a re-run batch after a failure
gets the same batch id and overwrites its own folder (and reads only what
earlier batches wrote), so a restart neither loses nor repeats rows.
Readers merge the per-batch folders on read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.constants import POPULATIONS
from cohortlab.functions.expressions import percent_of
from cohortlab.operators import cohorts, sheet, stats
from cohortlab.operators.sizing import materialize
from cohortlab.plans.sheet_jobs import populations_frame, sheet_frequencies
from cohortlab.sources import files

BATCH_COLUMN = "batch_id"


class BatchLog:
    """Idempotent per-batch sink: one folder per micro-batch, merged on read."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str):
        self.spark, self.path = spark, path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{BATCH_COLUMN}={int(batch_id)}")

    def complete(self) -> list[int]:
        """Ids of the batches that are fully written."""
        return [int(name.split("=", 1)[1]) for name in files.list_dirs(self.spark, self.path)
                if name.startswith(f"{BATCH_COLUMN}=")
                and files.exists(self.spark, f"{self.path}/{name}/_SUCCESS")]

    def read(self) -> DataFrame:
        """All rows with their batch id; empty (with the schema) before any batch."""
        if not files.list_dirs(self.spark, self.path):
            empty = self.spark.createDataFrame([], self.schema)
            return empty.withColumn(BATCH_COLUMN, F.lit(None).cast("long"))
        return self.spark.read.parquet(self.path)

    def latest(self, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
        """Per key, the row with the greatest order (default: the latest batch)."""
        rows = self.read()
        cols = [c for c in rows.columns if c != BATCH_COLUMN]
        order_key = F.struct(*[F.col(c) for c in (order or [BATCH_COLUMN])])
        return (rows.groupBy(*keys)
                .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order_key).alias("_r"))
                .select(*[F.col(f"_r.{c}").alias(c) for c in cols]))


class CurrentRows:
    """The current row of each sample: the rows each micro-batch changed, merged on read.

    A batch writes only its changed rows, once. Every snapshot_every batches the
    merged rows are written as a snapshot, from which later reads start, so
    reading never goes through the whole history. A replayed batch overwrites
    what it wrote before and reads only what earlier batches wrote.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str,
                 snapshot_every: int = 50):
        self.spark, self.path, self.snapshot_every = spark, path.rstrip("/"), int(snapshot_every)
        self.changes = BatchLog(spark, f"{self.path}/changes", schema)
        self.snapshots = BatchLog(spark, f"{self.path}/snapshots", schema)

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Store the rows of the samples that changed in this batch."""
        self.changes.write(updates, batch_id)
        if (int(batch_id) + 1) % self.snapshot_every == 0:
            self.snapshots.write(self.before(int(batch_id) + 1, snapshots_before=int(batch_id)), batch_id)

    def changed(self, batch_id: int) -> DataFrame:
        """The rows that this batch wrote."""
        return self.changes.read().where(F.col(BATCH_COLUMN) == int(batch_id)).drop(BATCH_COLUMN)

    def replaced(self, batch_id: int) -> DataFrame:
        """What the samples that this batch has rows of held before it."""
        return self.before(batch_id).join(self.changed(batch_id).select("sample"), "sample", "left_semi")

    def before(self, batch_id: int | None = None, snapshots_before: int | None = None,
               columns: Sequence[str] | None = None) -> DataFrame:
        """Each sample's row as earlier batches left it (default: all batches).

        Merging moves whole rows, so name the columns when only some are needed.
        """
        limit = batch_id if snapshots_before is None else snapshots_before
        bases = [b for b in self.snapshots.complete() if limit is None or b < limit]
        base = max(bases, default=-1)
        read = [b for b in self.changes.complete() if b > base and (batch_id is None or b < int(batch_id))]
        rows = self.changes.read().where(F.col(BATCH_COLUMN).isin(read))
        if base >= 0:
            rows = rows.unionByName(self.snapshots.read().where(F.col(BATCH_COLUMN) == base))
        columns = columns or [c for c in rows.columns if c != BATCH_COLUMN]
        # A batch and a snapshot have one row per sample each.
        return sheet.latest_per_sample(rows, columns) if len(read) + (base >= 0) > 1 else rows.select(*columns)


def sheet_stream(spark: SparkSession, source: str, schema: T.StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of sheet rows from landed Parquet files (a folder or a glob).

    The schema is taken from the files already landed unless given.
    """
    if schema is None:
        schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def _run(queries) -> None:
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def _start(df: DataFrame, checkpoint: str, sink, output_mode: str, available_now: bool):
    w = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(sink))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


CURRENT_SCHEMA = ", ".join(
    ["source_file string", "line_no bigint"]
    + [f"{c} {'bigint' if c in ('age', 'time_from_treatment_start', *POPULATIONS) else 'string'}"
       for c in sheet.SHEET_COLUMNS]
    + ["landed_at timestamp_ntz", "bad_fields array<string>"])
QUARANTINE_SCHEMA = ("source_file string, line_no bigint, sample string, subject string, "
                     "rule string, landed_at timestamp_ntz")
FREQ_SCHEMA = ("sample string, total_count bigint, "
               "shares array<struct<population string, count bigint, percentage double>>, "
               "landed_at timestamp_ntz, source_file string, line_no bigint")


HIST_SCHEMA = "population string, value double, n_a bigint, n_b bigint"
COMPARISON_SCHEMA = ("population string, n_responders bigint, n_non_responders bigint, "
                     "median_responder double, median_non_responder double, p_value double, "
                     "significant boolean, population_id bigint")


def cohort_histogram(rows: DataFrame, sign: int = 1) -> DataFrame:
    """Responder-cohort value histogram of current sheet rows, counts multiplied by sign."""
    cohort = cohorts.responder_cohort(sheet_frequencies(rows))
    hist = stats.arm_histogram(cohort, ["population"])
    return hist.select("population", "value", (F.col("n_a") * sign).alias("n_a"),
                       (F.col("n_b") * sign).alias("n_b"))


class SheetIngest:
    """Quarantine failing rows and keep each sample's latest passing row current.

    Row rules are those of the batch quarantine except the subject-conflict
    check, which needs every row of a subject and so cannot be decided on
    arrival. Each micro-batch writes its latest row per sample, and the responder
    comparison is kept as a histogram updated by deltas (new rows added,
    replaced rows removed).
    """

    def __init__(self, spark: SparkSession, source: str, work_dir: str,
                 schema: T.StructType | None = None, max_files_per_trigger: int | None = None,
                 snapshot_every: int = 50):
        self.spark, self.source, self.work = spark, source, work_dir.rstrip("/")
        self.schema, self.max_files = schema, max_files_per_trigger
        self.current = CurrentRows(spark, f"{self.work}/current", CURRENT_SCHEMA, snapshot_every)
        self.quarantine_log = BatchLog(spark, f"{self.work}/quarantine", QUARANTINE_SCHEMA)
        self.freq_log = BatchLog(spark, f"{self.work}/frequencies", FREQ_SCHEMA)
        self.hist_log = BatchLog(spark, f"{self.work}/histogram", HIST_SCHEMA)
        self.comparison_log = BatchLog(spark, f"{self.work}/comparison", COMPARISON_SCHEMA)

    def _tagged(self) -> DataFrame:
        raw = sheet_stream(self.spark, self.source, self.schema, self.max_files)
        return sheet.tag_row_rules(sheet.parse_rows(raw))

    def run(self, frequencies: bool = False, comparison: bool = False,
            available_now: bool = True) -> None:
        """Process every landed file (or keep running when available_now is False)."""
        tagged = self._tagged()
        bad = tagged.where(F.col("rule").isNotNull()).select(
            "source_file", "line_no", "sample", "subject", "rule", "landed_at")
        good = tagged.where(F.col("rule").isNull()).select(*sheet.PARSED_COLUMNS)

        def upsert(batch: DataFrame, batch_id: int) -> None:
            self.current.upsert(sheet.latest_per_sample(batch), batch_id)
            if frequencies:
                self.freq_log.write(_frequency_rows(self.current.changed(batch_id)), batch_id)
            if comparison:
                # A late file's rows may be older than those held, which then stay.
                held, changed = self.current.replaced(batch_id), self.current.changed(batch_id)
                now = sheet.latest_per_sample(held.unionByName(changed)) if batch_id else changed
                delta = (cohort_histogram(now, 1)
                         .unionByName(cohort_histogram(held, -1))
                         .groupBy("population", "value")
                         .agg(F.sum("n_a").alias("n_a"), F.sum("n_b").alias("n_b"))
                         .where((F.col("n_a") != 0) | (F.col("n_b") != 0)))
                self.hist_log.write(delta, batch_id)
                self.comparison_log.write(self._comparison_from_histogram(batch_id), batch_id)

        queries = [
            _start(bad, f"{self.work}/_checkpoints/quarantine", self.quarantine_log.write,
                   "append", available_now),
            _start(good, f"{self.work}/_checkpoints/current", upsert, "append", available_now),
        ]
        if available_now:
            _run(queries)
        else:
            self.queries = queries

    def histogram(self, through_batch: int | None = None) -> DataFrame:
        """The current responder-cohort histogram: the sum of all deltas so far."""
        rows = self.hist_log.read()
        if through_batch is not None:
            rows = rows.where(F.col(BATCH_COLUMN) <= through_batch)
        return (rows.groupBy("population", "value")
                .agg(F.sum("n_a").cast("long").alias("n_a"), F.sum("n_b").cast("long").alias("n_b"))
                .where((F.col("n_a") > 0) | (F.col("n_b") > 0)))

    def _comparison_from_histogram(self, batch_id: int) -> DataFrame:
        hist = materialize(self.histogram(through_batch=batch_id))
        return stats.compare_from_histogram(hist, populations_frame(self.spark))

    def current_rows(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Each sample's current passing row (greatest landed_at, source_file, line_no)."""
        return self.current.before(columns=columns)

    def quarantined(self) -> DataFrame:
        return self.quarantine_log.read().drop(BATCH_COLUMN)

    def long_counts(self) -> DataFrame:
        """One row per (sample, population) of the current rows, zeros kept."""
        keep = ["sample", "subject", "landed_at"]
        long = sheet.long_rows(self.current_rows([*keep, *POPULATIONS]), keep)
        return long.select("sample", "population", "count", "subject", "landed_at")

    def frequencies(self) -> DataFrame:
        """Each current sample's count and percentage of every population."""
        rows = self.freq_log.read().drop(BATCH_COLUMN)
        if len(self.freq_log.complete()) > 1:
            rows = sheet.latest_per_sample(rows, rows.columns)
        return (rows.select("sample", "total_count", F.inline("shares"))
                .select("sample", "population", "count", "total_count", "percentage"))

    def comparison(self) -> DataFrame:
        """The comparison written after the last batch, in comparison order."""
        rows = self.comparison_log.read()
        last = rows.agg(F.max(BATCH_COLUMN).alias("_last"))
        return (rows.join(last, rows[BATCH_COLUMN] == last["_last"], "left_semi")
                .orderBy(F.asc_nulls_last("p_value"), "population_id")
                .drop(BATCH_COLUMN, "population_id"))


def _frequency_rows(batch: DataFrame) -> DataFrame:
    """One row per sample with the shares of its populations."""
    total = sum((F.col(p) for p in POPULATIONS[1:]), F.col(POPULATIONS[0]))
    shares = F.array(*[F.struct(F.lit(p).alias("population"), F.col(p).alias("count"),
                                percent_of(p, "total_count").alias("percentage")) for p in POPULATIONS])
    return batch.withColumn("total_count", total).select(
        "sample", "total_count", shares.alias("shares"), "landed_at", "source_file", "line_no")


def quality_monitor(spark: SparkSession, source: str, work_dir: str,
                    schema: T.StructType | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows per (landing day, first broken rule or ok), maintained as rows land."""
    work = work_dir.rstrip("/")
    log = BatchLog(spark, f"{work}/days", "landed_day date, rule string, n_rows bigint")
    raw = sheet_stream(spark, source, schema, max_files_per_trigger)
    tagged = sheet.tag_row_rules(sheet.parse_rows(raw))
    counts = (tagged.withColumn("rule", F.coalesce("rule", F.lit("ok")))
              .groupBy(F.to_date("landed_at").alias("landed_day"), "rule")
              .agg(F.count(F.lit(1)).alias("n_rows")))
    _run([_start(counts, f"{work}/_checkpoints/days", log.write, "update", True)])
    return log.latest(["landed_day", "rule"])


def landing_volume(spark: SparkSession, source: str, work_dir: str,
                   schema: T.StructType | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Files and rows per hourly window of landed_at; no watermark, so nothing is dropped.

    State is kept per (hour, file): a file's rows all share its landing time,
    and distinct files per hour are counted from those keys on read.
    """
    work = work_dir.rstrip("/")
    log = BatchLog(spark, f"{work}/hours",
                   "window_start timestamp_ntz, source_file string, n_rows bigint")
    raw = sheet_stream(spark, source, schema, max_files_per_trigger)
    per_file = (raw.groupBy(F.window("landed_at", "1 hour").alias("w"), "source_file")
                .agg(F.count(F.lit(1)).alias("n_rows"))
                .select(F.col("w.start").alias("window_start"), "source_file", "n_rows"))
    _run([_start(per_file, f"{work}/_checkpoints/hours", log.write, "update", True)])
    current = log.latest(["window_start", "source_file"])
    return (current.groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("n_rows").cast("long").alias("n_rows")))
