"""The report job's CSV outputs and the partitioned export of the analysis table."""

import os

import pytest
from pyspark.sql import functions as F

from cohortlab.plans import report_job, trial_report
from cohortlab.sources.tables import read_trial_tables


def _canon(rows):
    out = []
    for r in rows:
        out.append(tuple("" if v is None else (f"{float(v):.6f}" if _num(v) else str(v).lower())
                         for v in r))
    return sorted(out)


def _num(v):
    if isinstance(v, bool):
        return False
    try:
        float(v)
        return True
    except (TypeError, ValueError):
        return False


def test_report_csv_equals_jobs(spark, sf001, scratch):
    out = report_job.run_report(spark, sf001, os.path.join(scratch, "reports"))
    counts = {r["result"]: r["n_rows"] for r in out.collect()}
    assert set(counts) == set(report_job.REPORT_RESULTS)
    for name in report_job.REPORT_RESULTS:
        job = getattr(trial_report, name)(spark, sf001)
        back = spark.read.option("header", True).csv(
            os.path.join(scratch, "reports", name))
        assert back.columns == job.columns
        assert back.count() == counts[name] == job.count()
        assert _canon(back.collect()) == _canon(job.collect())


def test_export_by_project(spark, sf001, scratch):
    path = os.path.join(scratch, "export")
    out = {r["project"]: (r["n_rows"], r["n_samples"])
           for r in report_job.export_by_project(spark, sf001, path).collect()}
    analysis = trial_report.frequencies_with_metadata(spark, sf001)
    back = spark.read.parquet(path)
    cols = [c for c in analysis.columns]
    assert sorted(map(tuple, back.select(*cols).collect())) == \
        sorted(map(tuple, analysis.collect()))
    expected = {r["project"]: (r["n"], r["s"]) for r in analysis.groupBy("project").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("sample").alias("s")).collect()}
    assert out == expected
    # Re-export one project only: the other partitions stay as they were.
    keep = sorted(out)[0]
    t = read_trial_tables(spark, sf001)
    one_project = t.projects.where(F.col("project_name") == keep)
    sub_root = os.path.join(scratch, "subset")
    for name, df in t.as_dict().items():
        (one_project if name == "trial_projects" else df).write.parquet(
            os.path.join(sub_root, f"{name}.parquet"))
    report_job.export_by_project(spark, sub_root, path)
    again = spark.read.parquet(path)
    assert again.count() == analysis.count()
