"""Streams over landed sheet files: restarts change nothing, results equal batch jobs."""

import datetime as dt
import os

from helpers import sheet_rows, two_arm_rows
from pyspark.sql import functions as F

from cohortlab.operators import sheet
from cohortlab.plans import sheet_jobs
from cohortlab.sources.tables import read_count_sheet
from cohortlab.streaming import sheet_streams


def _land(spark, src_root, landing, files):
    """Copy the rows of the named sheet files into the landing folder, one file each."""
    raw = read_count_sheet(spark, src_root)
    for f in files:
        raw.where(F.col("source_file") == f).coalesce(1).write.mode("errorifexists").parquet(
            os.path.join(landing, f.replace(".csv", "")))


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_ingest_survives_restart_and_matches_batch(spark, sf001, scratch):
    raw = read_count_sheet(spark, sf001)
    names = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    landing = os.path.join(scratch, "landing")
    source = landing + "/*"
    schema = raw.schema
    work = os.path.join(scratch, "work")
    _land(spark, sf001, landing, names[:1])
    first = sheet_streams.SheetIngest(spark, source, work, schema=schema)
    first.run(frequencies=True, comparison=True)
    _land(spark, sf001, landing, names[1:])
    again = sheet_streams.SheetIngest(spark, source, work, schema=schema)
    again.run(frequencies=True, comparison=True)
    again.run(frequencies=True, comparison=True)

    expected_rows = sheet.loadable_rows(raw, check_subjects=False)
    expected = sheet.long_rows(expected_rows, ["sample", "subject", "landed_at"])
    cols = ["sample", "population", "count", "subject", "landed_at"]
    assert _rows(again.long_counts(), cols) == _rows(expected, cols)

    freq_cols = ["sample", "population", "count", "total_count", "percentage"]
    batch_freq = sheet_jobs.sheet_frequencies(expected_rows)
    assert _rows(again.frequencies(), freq_cols) == _rows(batch_freq, freq_cols)

    batch_cmp = sheet_jobs.sheet_comparison(expected_rows).collect()
    assert [tuple(r) for r in again.comparison().collect()] == [tuple(r) for r in batch_cmp]

    quarantined = again.quarantined().count()
    tagged = sheet.tag_row_rules(sheet.parse_rows(raw)).where(F.col("rule").isNotNull())
    assert quarantined == tagged.count()


def test_quality_monitor_and_landing_volume(spark, sf001, scratch):
    raw = read_count_sheet(spark, sf001)
    names = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    landing = os.path.join(scratch, "landing")
    _land(spark, sf001, landing, names)
    work = os.path.join(scratch, "work")
    got = sheet_streams.quality_monitor(spark, landing + "/*", work, schema=raw.schema)
    want = sheet_jobs.sheet_landing_days(spark, sf001)
    cols = ["landed_day", "rule", "n_rows"]
    assert _rows(got, cols) == _rows(want, cols)
    hours = sheet_streams.landing_volume(spark, landing + "/*", os.path.join(scratch, "w2"),
                                         schema=raw.schema)
    assert hours.agg(F.sum("n_rows")).first()[0] == raw.count()
    assert hours.agg(F.sum("n_files")).first()[0] == len(names)


def test_many_small_batches_with_restart(spark, sf01, scratch):
    raw = read_count_sheet(spark, sf01)
    names = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    landing = os.path.join(scratch, "landing")
    work = os.path.join(scratch, "work")
    _land(spark, sf01, landing, names[:5])
    sheet_streams.SheetIngest(spark, landing + "/*", work, schema=raw.schema,
                              max_files_per_trigger=2).run(comparison=True)
    _land(spark, sf01, landing, names[5:])
    ingest = sheet_streams.SheetIngest(spark, landing + "/*", work, schema=raw.schema,
                                       max_files_per_trigger=2, snapshot_every=2)
    ingest.run(comparison=True)
    expected_rows = sheet.loadable_rows(raw, check_subjects=False)
    cols = ["sample", "source_file", "line_no", "b_cell", "monocyte", "landed_at"]
    assert _rows(ingest.current_rows(), cols) == _rows(expected_rows, cols)
    batch_cmp = sheet_jobs.sheet_comparison(expected_rows).collect()
    assert [tuple(r) for r in ingest.comparison().collect()] == [tuple(r) for r in batch_cmp]


def test_older_delivery_in_a_later_batch_changes_nothing(spark, scratch):
    """Made-up rows: a sample's older row lands after its newer one."""
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    first, older, other = (dict(two_arm_rows()[i], landed_at=dt.datetime(2025, m, 1)) for i, m in ((0, 3), (0, 1), (1, 2)))
    older["b_cell"] = "999"
    for i, rows in enumerate(([first], [older, other])):
        raw = sheet_rows(spark, rows)
        raw.write.parquet(os.path.join(landing, str(i)))
        ingest = sheet_streams.SheetIngest(spark, landing + "/*", work, schema=raw.schema)
        ingest.run(frequencies=True, comparison=True)
    want = sheet.loadable_rows(sheet_rows(spark, [first, older, other]), check_subjects=False)
    cols = ["sample", "population", "count", "total_count", "percentage"]
    assert _rows(ingest.frequencies(), cols) == _rows(sheet_jobs.sheet_frequencies(want), cols)
    assert ingest.comparison().collect() == sheet_jobs.sheet_comparison(want).collect()
    named = ["sample", "b_cell"]
    assert ingest.current_rows(named).columns == named and _rows(ingest.current_rows(named), named) == _rows(want, named)
    # A restart loads no state: the files already written hold all that is needed.
    assert not os.path.exists(os.path.join(work, "_checkpoints", "current", "state"))
