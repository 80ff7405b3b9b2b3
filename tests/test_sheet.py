"""Sheet parsing, row rules, versions and quality checks on small hand-built sheets.

The sheets here are made up for the tests, with deliberately malformed fields.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cohortlab.operators import quality, sheet

from helpers import sheet_rows

T0 = dt.datetime(2025, 3, 1, 8, 0, 0)


def base(**kw):
    row = dict(project="prj1", subject="sbj1", condition="melanoma", age="50", sex="M",
               treatment="miraclib", response="yes", sample="s1", sample_type="PBMC",
               time_from_treatment_start="0", b_cell="10", cd8_t_cell="20", cd4_t_cell="30",
               nk_cell="15", monocyte="25")
    row.update(kw)
    return row


def test_parse_tokens_numbers_and_bad_fields(spark):
    rows = [
        base(response="NA", age="47.0", b_cell="12.7", cd8_t_cell="1e3", monocyte="-0.5"),
        base(sample="s2", response="none", treatment="none", age="forty", nk_cell=" 250 ",
             time_from_treatment_start="day0", cd4_t_cell="1,204"),
        base(sample="s3", response="", sex="#N/A", b_cell="inf", cd8_t_cell="NaN"),
    ]
    parsed = {r["sample"]: r for r in sheet.parse_count_sheet(sheet_rows(spark, rows)).collect()}
    a = parsed["s1"]
    assert a["response"] is None and a["age"] == 47
    assert (a["b_cell"], a["cd8_t_cell"], a["monocyte"]) == (12, 1000, 0)
    assert a["bad_fields"] == []
    b = parsed["s2"]
    assert b["response"] == "none" and b["treatment"] == "none"
    assert b["bad_fields"] == ["age", "time_from_treatment_start", "cd4_t_cell", "nk_cell"]
    assert b["age"] is None and b["nk_cell"] is None
    c = parsed["s3"]
    assert c["response"] is None and c["sex"] is None and c["cd8_t_cell"] is None
    assert c["bad_fields"] == ["b_cell"]


def test_rule_order(spark):
    rows = [
        base(sample=None, subject=None),                      # null_sample first
        base(sample="s2", subject=None, sex="m"),             # null_subject before bad_sex
        base(sample="s3", subject="sbj3", sex="m", response="Yes"),
        base(sample="s4", subject="sbj4", response="Yes", b_cell="abc"),
        base(sample="s5", subject="sbj5", b_cell="abc", cd8_t_cell=None),
        base(sample="s6", subject="sbj6", b_cell=None, cd8_t_cell="-3"),
        base(sample="s7", subject="sbj7", cd8_t_cell="-3", treatment=None),
        base(sample="s8", subject="sbj8", treatment=None, age="-1"),
        base(sample="s9", subject="sbj9", age="-1"),
        base(sample="s10", subject="sbj10", age="30"),
        base(sample="s11", subject="sbj10", age="31"),
        base(sample="s12", subject="sbj12"),
    ]
    got = {r["sample"]: r["rule"] for r in sheet.quarantine_rows(sheet_rows(spark, rows)).collect()}
    assert got == {None: "null_sample", "s2": "null_subject", "s3": "bad_sex",
                   "s4": "bad_response", "s5": "unparseable", "s6": "missing_count",
                   "s7": "negative_count", "s8": "missing_field", "s9": "negative_age",
                   "s10": "subject_conflict", "s11": "subject_conflict"}


def test_conflict_ignores_rows_failing_earlier(spark):
    rows = [base(sample="s1", age="30"), base(sample="s2", age="31", b_cell="-1")]
    got = {r["sample"]: r["rule"] for r in sheet.quarantine_rows(sheet_rows(spark, rows)).collect()}
    assert got == {"s2": "negative_count"}


def _versions(spark):
    rows = [
        base(sample="s1", b_cell="1", source_file="a.csv", line_no=2, landed_at=T0),
        base(sample="s1", b_cell="2", source_file="b.csv", line_no=2,
             landed_at=T0 + dt.timedelta(days=1)),
        base(sample="s1", b_cell="3", source_file="a.csv", line_no=3,
             landed_at=T0 + dt.timedelta(days=1)),
        base(sample="s1", b_cell="3", source_file="a.csv", line_no=3,
             landed_at=T0 + dt.timedelta(days=1)),
        base(sample="s2", b_cell="-5", source_file="c.csv", line_no=9,
             landed_at=T0 + dt.timedelta(days=3)),
        base(sample="s2", b_cell="7", source_file="a.csv", line_no=4, landed_at=T0),
    ]
    return rows


def test_latest_version_wins_whatever_the_order(spark):
    rows = _versions(spark)
    for seed in range(3):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        cur = {r["sample"]: r for r in
               sheet.current_sheet_samples(sheet_rows(spark, shuffled).repartition(3)).collect()}
        assert cur["s1"]["b_cell"] == 2 and cur["s1"]["source_file"] == "b.csv"
        assert cur["s2"]["b_cell"] == -5
        assert len(cur) == 2


def test_replay_in_landing_order_matches(spark):
    rows = _versions(spark)
    replay = {}
    for r in sorted(rows, key=lambda r: (r["landed_at"], r["source_file"], r["line_no"])):
        replay[r["sample"]] = int(r["b_cell"])
    cur = {r["sample"]: r["b_cell"] for r in
           sheet.current_sheet_samples(sheet_rows(spark, rows)).collect()}
    assert cur == replay


def test_loadable_rows_skip_failing_versions(spark):
    rows = _versions(spark)
    got = {r["sample"]: r["b_cell"] for r in sheet.loadable_rows(sheet_rows(spark, rows)).collect()}
    assert got == {"s1": 2, "s2": 7}


def test_quality_report_counts(spark):
    rows = [base(sample="s1"), base(sample="s1", sex="male"), base(sample=None, b_cell="x"),
            base(sample="s3", subject="sbj1", age="51", monocyte="-2"),
            base(sample="s4", cd4_t_cell=None, response="y")]
    report = quality.quality_report(sheet_rows(spark, rows)).collect()
    n = {(r["rule"], r["column"]): r["n_violations"] for r in report}
    assert len(report) == 40
    order = [r["rule_order"] for r in report]
    assert order == [1] * 15 + [2, 2, 3, 4, 4] + [5, 6, 7] * 5 + [8] * 5
    assert [r["column"] for r in report][20:23] == ["b_cell"] * 3
    assert n[("null_id", "sample")] == 1 and n[("duplicate_id", "sample")] == 1
    assert n[("bad_domain", "sex")] == 1 and n[("bad_domain", "response")] == 1
    assert n[("unparseable", "b_cell")] == 1 and n[("missing_count", "cd4_t_cell")] == 1
    assert n[("negative_count", "monocyte")] == 1
    assert n[("subject_conflict", "age")] == 1 and n[("subject_conflict", "sex")] == 1
    assert n[("missing_column", "age")] == 0
    with pytest.raises(quality.QualityError) as err:
        quality.quality_report(sheet_rows(spark, rows), strict=True)
    assert (err.value.rule, err.value.column) == ("null_id", "sample")
    clean = quality.quality_report(sheet_rows(spark, [base()]), strict=True)
    assert clean.where("n_violations > 0").count() == 0


def test_missing_columns(spark):
    raw = sheet_rows(spark, [base()]).drop("age", "monocyte")
    assert [r[0] for r in quality.missing_columns_report(raw).collect()] == ["age", "monocyte"]
    report = {(r["rule"], r["column"]): r["n_violations"]
              for r in quality.quality_report(raw).collect()}
    assert report[("missing_column", "age")] == 1 and report[("missing_column", "sex")] == 0


def test_duplicates_domains_bad_counts_conflicts(spark):
    rows = [base(sample="s1", source_file="a.csv"), base(sample="s1", source_file="a.csv"),
            base(sample="s1", source_file="b.csv", b_cell="11"),
            base(sample="s2", subject="sbj2", sex=" F", response="NO", b_cell="NA",
                 cd8_t_cell="-0.5", nk_cell="1e2x"),
            base(sample="s3", subject="sbj1", condition="Melanoma")]
    raw = sheet_rows(spark, rows)
    dup = {r["sample"]: r for r in quality.duplicate_samples(raw).collect()}
    assert list(dup) == ["s1"]
    assert (dup["s1"]["n_rows"], dup["s1"]["n_versions"], dup["s1"]["n_files"]) == (3, 2, 2)
    dom = {(r["column"], r["value"]): r["n_rows"] for r in quality.domain_violations(raw).collect()}
    assert dom == {("sex", " F"): 1, ("response", "NO"): 1}
    bad = {(r["column"], r["value"], r["kind"]) for r in quality.bad_count_values(raw).collect()}
    assert bad == {("b_cell", "NA", "missing"), ("cd8_t_cell", "-0.5", "negative"),
                   ("nk_cell", "1e2x", "unparseable")}
    conf = [tuple(r) for r in quality.subject_conflicts(raw).collect()]
    assert conf == [("sbj1", "condition", 2, ["Melanoma", "melanoma"])]


def test_sample_revisions(spark):
    rows = [base(sample="s1", landed_at=T0),
            base(sample="s1", landed_at=T0 + dt.timedelta(hours=1), source_file="b.csv"),
            base(sample="s1", landed_at=T0 + dt.timedelta(hours=2), b_cell="99", response=None),
            base(sample="s1", landed_at=T0 + dt.timedelta(hours=3), b_cell="10")]
    revs = quality.sample_revisions(sheet_rows(spark, rows)).orderBy("revision").collect()
    assert [(r["revision"], r["changed_fields"]) for r in revs] == [
        (2, ["response", "b_cell"]), (3, ["response", "b_cell"])]


def test_near_miss_values(spark):
    rows = [base(condition="Melanoma"), base(condition="ｍｅｌａｎｏｍａ "), base(sample_type="pbmc"),
            base(sex="m"), base(treatment="miraclib™"), base(condition="melanoma")]
    got = {(r["column"], r["value"]): (r["canonical"], r["n_rows"])
           for r in quality.near_miss_values(sheet_rows(spark, rows)).collect()}
    assert got == {("condition", "Melanoma"): ("melanoma", 1),
                   ("condition", "ｍｅｌａｎｏｍａ "): ("melanoma", 1),
                   ("sample_type", "pbmc"): ("PBMC", 1), ("sex", "m"): ("M", 1)}


def test_normalisation_round_trip(spark):
    """Pivoting the long counts back gives the loadable rows' counts."""
    rows = [base(sample=f"s{i}", subject=f"sbj{i % 3}", b_cell=str(i), monocyte=str(2 * i))
            for i in range(12)]
    raw = sheet_rows(spark, rows)
    loadable = sheet.loadable_rows(raw)
    long = sheet.counts_long(loadable)
    wide = (long.groupBy("sample_id").pivot("population_id", [1, 2, 3, 4, 5]).agg(F.first("count"))
            .toDF("sample", "b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte"))
    cols = ["sample", "b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte"]
    assert sorted(map(tuple, wide.select(*cols).collect())) == \
        sorted(map(tuple, loadable.select(*cols).collect()))


def test_conflict_join_is_the_same_without_a_broadcast(spark, monkeypatch):
    rows = [base(sample=f"s{i}", subject="hot", age="50") for i in range(30)]
    rows += [base(sample="t1", subject="sbj9", age="40"),
             base(sample="t2", subject="sbj9", age="41")]
    raw = sheet_rows(spark, rows)
    broadcast = sorted(map(tuple, sheet.quarantine_rows(raw).collect()))
    monkeypatch.setattr(sheet, "broadcast_if_small", lambda side: side)
    salted = sorted(map(tuple, sheet.quarantine_rows(raw).collect()))
    assert salted == broadcast
    assert {r[-1] for r in salted} == {"subject_conflict"} and len(salted) == 2
