"""Changes since baseline, slices, corrections, control drift and the response model, against plain Python."""

import csv
import glob
import math
import statistics
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from helpers import asymptotic_p, exact_p_enumerated, sheet_rows, two_arm_rows

from cohortlab.constants import CONTROL_SUBJECT, POPULATIONS
from cohortlab.operators import response_model, trends
from cohortlab.plans import sheet_jobs, trial_report

TIME = "time_from_treatment_start"


@pytest.fixture(scope="module")
def cohort(spark, sf01):
    return trial_report.responder_cohort(spark, sf01).collect()


def _p(x, y):
    if not x or not y:
        return None
    if min(len(x), len(y)) <= 8 and len(set(x + y)) == len(x + y):
        return exact_p_enumerated(x, y) if math.comb(len(x) + len(y), len(x)) < 20_000 else "exact"
    return asymptotic_p(x, y)


def test_change_from_baseline(spark, sf01, cohort):
    values = defaultdict(list)
    for r in cohort:
        if r["percentage"] is not None:
            values[r["subject"], r["response"], r["population"], r[TIME]].append(
                Fraction(round(r["percentage"] * 10_000), 10_000))
    means = {k: sum(v) / len(v) for k, v in values.items()}
    arms = defaultdict(lambda: {"yes": [], "no": []})
    for (subject, response, population, time), m in means.items():
        start = means.get((subject, response, population, 0))
        if time > 0 and start is not None:
            arms[time, population][response].append(m - start)
    got = {(r[TIME], r["population"]): r for r in trial_report.change_from_baseline(spark, sf01).collect()}
    assert set(got) == {(t, p) for t in {r[TIME] for r in cohort if r[TIME] > 0} for p in POPULATIONS}
    for key, row in got.items():
        yes, no = arms[key]["yes"], arms[key]["no"]
        assert (row["n_responders"], row["n_non_responders"]) == (len(yes), len(no))
        assert row["median_change_responder"] == pytest.approx(float(statistics.median(yes)), rel=1e-12)
        want = _p(yes, no)
        if want != "exact":
            assert row["p_value"] == pytest.approx(want, rel=1e-9)


def test_slices_name_the_test_they_used(spark, sf01, cohort):
    arms = defaultdict(lambda: {"yes": [], "no": []})
    for r in cohort:
        arms[r["project"], r["sex"], r[TIME], r["population"]][r["response"]].append(r["percentage"])
    rows = trial_report.compare_by_slice(spark, sf01).collect()
    methods = set()
    assert len(rows) == 5 * len({k[:3] for k in arms})
    for r in rows:
        yes, no = (arms[r["project"], r["sex"], r[TIME], r["population"]][a] for a in ("yes", "no"))
        assert (r["n_responders"], r["n_non_responders"]) == (len(yes), len(no))
        if None in yes + no or not yes or not no:
            assert r["p_value"] is None and r["method"] is None
            continue
        exact = min(len(yes), len(no)) <= 8 and len(set(yes + no)) == len(yes + no)
        methods.add(r["method"])
        assert r["method"] == ("exact" if exact else "asymptotic")
        want = _p(yes, no)
        if want != "exact":
            assert r["p_value"] == pytest.approx(want, abs=5.1e-5)
    assert methods == {"exact", "asymptotic"}


def test_response_model_reaches_the_minimum(spark, sf01, scratch):
    scored = {r["subject"]: r for r in trial_report.predict_response(spark, sf01, f"{scratch}/model").collect()}
    model = response_model.load(spark, f"{scratch}/model")
    sums = defaultdict(lambda: defaultdict(list))
    response = {}
    samples = {r["sample"] for r in trial_report.baseline_cohort(spark, sf01).collect()}
    for r in trial_report.frequencies_with_metadata(spark, sf01).collect():
        if r["sample"] in samples and r["percentage"] is not None:
            sums[r["subject"]][r["population"]].append(r["percentage"])
            response[r["subject"]] = r["response"]
    full = [s for s in sums if len(sums[s]) == 5]
    assert set(scored) == set(full)
    fitted = [s for s in full if response[s] is not None]
    x = np.array([[np.mean(sums[s][p]) for p in model.names] for s in fitted])
    y = np.array([response[s] == "yes" for s in fitted], dtype=float)
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    p = 1 / (1 + np.exp(-(model.intercept + z @ np.array(model.weights))))
    assert np.abs(z.T @ (p - y) + model.weights).max() < 1e-8 and abs((p - y).sum()) < 1e-8
    assert [scored[s]["probability"] for s in fitted] == pytest.approx(list(p), abs=1e-9)


def test_response_model_needs_both_responses(spark):
    rows = spark.createDataFrame([("pt1", "yes", (1.0,)), ("pt2", None, (2.0,))],
                                 "subject string, response string, features struct<b_cell: double>")
    assert [r["probability"] for r in response_model.score(rows, response_model.fit(rows)).collect()] == [None] * 2


def test_corrections(spark, scratch):
    """Made-up deliveries: one sample is re-sent with other counts, another leaves the cohort."""
    first = two_arm_rows()
    again = [dict(first[0], b_cell=90, source_file="f2.csv"), dict(first[1], condition="carcinoma", source_file="f2.csv")]
    sheet_rows(spark, first + first + again).write.parquet(f"{scratch}/count_sheet.parquet")
    report = f"{scratch}/report"
    got = {r["population"]: r for r in sheet_jobs.corrections_report(spark, scratch, report).collect()}
    assert [got[p]["n_changed"] for p in POPULATIONS] == [2] * 5
    b = got["b_cell"]
    assert (b["median_non_responder_before"], b["median_non_responder_after"]) == (10.0, 20.0)
    assert (b["median_responder_before"], b["median_responder_after"], b["p_value_after"]) == (40.0, None, None)
    (part,) = glob.glob(f"{report}/*.csv")
    with open(part) as f:
        published = {r["population"]: r for r in csv.DictReader(f)}
    assert published["b_cell"]["median_non_responder"] == "20.0" and len(published) == 5


def test_control_drift(spark):
    """Made-up control samples in three files; the first file's only line is there twice."""
    counts = {"f1": (10, 90), "f2": (20, 80), "f3": (60, 40)}
    rows = [dict(two_arm_rows()[0], subject=CONTROL_SUBJECT, sample=f"c-{f}", source_file=f, line_no=2,
                 **dict(zip(POPULATIONS, (a, b, 0, 0, 0), strict=True))) for f, (a, b) in counts.items()]
    files = spark.createDataFrame([("f1", "north"), ("f2", "south")], "source_file string, lab_site string")
    got = {(r["source_file"], r["population"]): r for r in
           trends.control_drift(sheet_rows(spark, [rows[0], *rows, two_arm_rows()[1]]), files).collect()}
    sd = statistics.stdev([10, 20, 60])
    for f, (a, _) in counts.items():
        r = got[f, "b_cell"]
        assert (r["n_samples"], r["mean_percentage"]) == (1, a) and r["deviation"] == pytest.approx((a - 30) / sd)
        assert got[f, "monocyte"]["deviation"] is None
    assert [got[f, "b_cell"]["lab_site"] for f in counts] == ["north", "south", None]
