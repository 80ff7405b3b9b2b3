"""Invariants of the sheet jobs on the odd tables (nulls, repeated rows and keys)."""

import os

import pytest
from pyspark.sql import functions as F

from cohortlab.plans import merging, sheet_jobs
from cohortlab.sources.tables import read_count_sheet


@pytest.fixture(scope="module")
def odd(data_dir):
    root = os.path.join(data_dir, "odd")
    if not os.path.isdir(root):
        pytest.skip("odd tables not present")
    return root


def test_sheet_job_invariants(spark, odd):
    n_raw = read_count_sheet(spark, odd).count()
    assert sheet_jobs.parse_count_sheet(spark, odd).count() == n_raw
    current = merging.current_sheet_samples(spark, odd)
    assert current.count() == current.select("sample").distinct().count()
    quarantined = sheet_jobs.quarantine_sheet_rows(spark, odd)
    assert quarantined.where(F.col("rule").isNull()).count() == 0
    assert quarantined.count() <= n_raw
    samples = sheet_jobs.dim_samples(spark, odd)
    assert sheet_jobs.counts_long(spark, odd).count() == 5 * samples.count()
    ids = [r[0] for r in sheet_jobs.dim_projects(spark, odd).orderBy("project_id").collect()]
    assert ids == list(range(1, len(ids) + 1))
    subjects = sheet_jobs.dim_subjects(spark, odd)
    assert subjects.count() == samples.select("subject_id").distinct().count()
    report = sheet_jobs.quality_report(spark, odd).collect()
    assert len(report) == 40
    null_ids = {r["column"]: r["n_violations"] for r in report if r["rule"] == "null_id"}
    raw = read_count_sheet(spark, odd)
    assert null_ids["sample"] == raw.where(F.col("sample").isNull()).count() + raw.where(
        F.col("sample").isin("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan",
                             "-NaN", "-nan", "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND",
                             "-1.#IND", "1.#QNAN", "-1.#QNAN")).count()
