"""Monthly merges into a stored table, and control-adjusted percentages, against plain Python.

All sheets are made up for the tests.
"""

import datetime as dt
import glob
import os
import random

import pytest
from helpers import sheet_rows

from cohortlab.constants import CONTROL_SUBJECT, POPULATIONS, SHEET_COLUMNS
from cohortlab.operators import sheet, trends
from cohortlab.plans import merging


def row(sample, project="p1", day=1, month=1, file="f1.csv", line=2, subject="s1", counts=(1, 2, 3, 4, 5), **other):
    return {"project": project, "subject": subject, "condition": "melanoma", "age": "40", "sex": "F",
            "treatment": "miraclib", "response": "yes", "sample": sample, "sample_type": "PBMC",
            "time_from_treatment_start": "0", "source_file": file, "line_no": line,
            "landed_at": dt.datetime(2025, month, day)} | dict(zip(POPULATIONS, counts, strict=True)) | other


def files_of(root):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{root}/rows/**/*.parquet", recursive=True)}


def test_merges_rewrite_only_what_changes(spark, scratch):
    table = merging.sample_table(spark, scratch)
    first = [row("a"), row("b", line=3), row("c", "p2", line=4), row("d", "001", line=5), row("x", line=6, sex="?"),
             row("a", line=2)]
    got = merging.merge_months(sheet_rows(spark, first), table).collect()
    month = dt.date(2025, 1, 1)
    assert set(map(tuple, got)) == {(month, "p1", 2, 0, 0, 2), (month, "p2", 1, 0, 0, 1), (month, "001", 1, 0, 0, 1)}
    old_plan, old_files = table.read(), files_of(scratch)

    # b moves to p2, a changes, c comes again unchanged; 001 is left alone.
    second = [row("b", "p2", month=2), row("a", month=2, line=3, counts=(9, 2, 3, 4, 5)), row("e", month=2, line=4)]
    got = merging.merge_months(sheet_rows(spark, second), table).collect()
    month = dt.date(2025, 2, 1)
    assert set(map(tuple, got)) == {(month, "p1", 1, 1, 1, 2), (month, "p2", 1, 0, 0, 2)}
    new_files = files_of(scratch)
    assert old_files.items() <= new_files.items()
    assert not [f for f in new_files.keys() - old_files.keys() if "part=001" in f]
    assert {(r["sample"], r["project"], r["b_cell"]) for r in table.read().collect()} == {
        ("a", "p1", 9), ("b", "p2", 1), ("c", "p2", 1), ("d", "001", 1), ("e", "p1", 1)}
    assert old_plan.where("sample = 'a'").first()["b_cell"] == 1

    assert merging.merge_months(sheet_rows(spark, second), table).count() == 0
    assert files_of(scratch) == new_files


def test_the_last_sample_takes_its_project_along(spark, scratch):
    table = merging.sample_table(spark, scratch)
    merging.merge_months(sheet_rows(spark, [row("a", "old")]), table)
    got = merging.merge_months(sheet_rows(spark, [row("a", "new", month=3)]), table).collect()
    assert {tuple(r)[1:] for r in got} == {("old", 0, 1, 0, 0), ("new", 1, 0, 0, 1)}
    assert [r["project"] for r in table.read().collect()] == ["new"]
    assert [r["part"] for r in table.partitions().collect()] == ["new"]


def test_a_failed_merge_changes_nothing(spark, scratch, monkeypatch):
    table = merging.sample_table(spark, scratch)
    merging.merge_months(sheet_rows(spark, [row("a")]), table)
    before = files_of(scratch)

    def fail(tables):
        raise OSError("disk full")
    monkeypatch.setattr(table.parts, "write", fail)
    with pytest.raises(OSError, match="disk full"):
        merging.merge_months(sheet_rows(spark, [row("a", month=2, counts=(7, 7, 7, 7, 7))]), table)
    assert [r["b_cell"] for r in table.read().collect()] == [1] and files_of(scratch) == before


def test_later_versions_stay_whatever_order_sheets_come_in(spark, scratch):
    versions = [row("a", month=m, counts=(m, 0, 0, 0, 0)) for m in (1, 2, 3)] + [row("b", month=1, project=None)]
    for i, want in ((1, 2), (0, 2), (2, 3), (1, 3)):
        got = merging.current_samples(sheet_rows(spark, [versions[i], versions[3]]), scratch).collect()
        assert {r["sample"]: r["b_cell"] for r in got} == {"a": want, "b": 1}


def test_monthly_merges_end_like_one_merge_of_all(spark, scratch):
    rng = random.Random(6)
    rows = [row(f"s{rng.randrange(40)}", f"p{rng.randrange(4)}", rng.randrange(1, 28), rng.randrange(1, 5), line=i,
                counts=[rng.randrange(3) for _ in POPULATIONS]) for i in range(150)]
    raw = sheet_rows(spark, rows)
    table = merging.sample_table(spark, scratch)
    report = merging.merge_months(raw, table).collect()
    want = sheet.loadable_rows(raw, check_subjects=False).select(*SHEET_COLUMNS).collect()
    assert sorted(table.read().collect(), key=str) == sorted(want, key=str)
    assert sum(r["n_added"] - r["n_removed"] for r in report) == len(want)


def test_controls_are_the_latest_earlier_ones_of_the_lab(spark):
    rng = random.Random(8)
    # Two spellings of one lab that sends most files; f9 is in no list.
    sites = {f"f{i}": rng.choice(["Lab-North", "lab-north ", "lab-north", "South"]) for i in range(9)}
    sent = {f: dt.datetime(2025, 1, 1) + dt.timedelta(hours=rng.randrange(6)) for f in sites}
    rows = [row(f"s{i}", file=f"f{rng.randrange(10)}", line=i, subject=CONTROL_SUBJECT if rng.random() < 0.25 else f"u{i}",
                counts=[0] * 5 if rng.random() < 0.1 else [rng.randrange(1, 50) for _ in POPULATIONS]) for i in range(120)]
    files = spark.createDataFrame([(f, s, sent[f]) for f, s in sites.items()],
                                  "source_file string, lab_site string, exported_at timestamp")
    parsed = sheet.loadable_rows(sheet_rows(spark, rows), check_subjects=False).repartition(5)
    got = {(r["sample"], r["population"]): tuple(r)[2:]
           for r in trends.control_adjusted(parsed, files, POPULATIONS).collect()}

    def shares(r):
        total = sum(r[p] for p in POPULATIONS)
        return {p: (2_000_000 * r[p] + total) // (2 * total) / 10_000 if total else None for p in POPULATIONS}

    def place(r):
        return sent[r["source_file"]], r["source_file"], r["line_no"]
    want = {}
    for r in rows:
        if r["subject"] == CONTROL_SUBJECT:
            continue
        lab = sites.get(r["source_file"], "none").strip().lower()
        before = [c for c in rows if c["subject"] == CONTROL_SUBJECT and sum(c[p] for p in POPULATIONS)
                  and sites.get(c["source_file"], "?").strip().lower() == lab and place(c) < place(r)]
        last = max(before, key=place, default=None)
        for p, own in shares(r).items():
            control = shares(last)[p] if last else None
            want[r["sample"], p] = (own, last["sample"] if last else None, control,
                                    None if own is None or control is None else round(own - control, 4))
    assert got == want and any(w[1] for w in want.values())
