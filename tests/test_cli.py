"""The command line runs jobs against table folders."""

import os

from cohortlab.__main__ import main


def test_query_writes_parquet(spark, sf001, scratch):
    out = os.path.join(scratch, "cmp")
    assert main(["query", "compare_responders", "--tables", sf001, "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 5


def test_load_refuses_a_dirty_sheet(spark, sf001, scratch, capsys):
    code = main(["load", "--sheet", sf001, "--store", os.path.join(scratch, "store")])
    assert code == 2
    assert "load refused" in capsys.readouterr().err


def test_report_and_export(spark, sf001, scratch):
    assert main(["report", "--tables", sf001, "--out", os.path.join(scratch, "reports")]) == 0
    assert main(["export", "--tables", sf001, "--out", os.path.join(scratch, "export")]) == 0
    assert spark.read.parquet(os.path.join(scratch, "export")).count() > 0
