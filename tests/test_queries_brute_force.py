"""Queries without reference SQL, checked against brute force on the sf0.01 tables."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlab.functions.expressions import percent_of
from cohortlab.operators import mixed_model
from cohortlab.plans import trial_report

from helpers import asymptotic_p


@pytest.fixture(scope="module")
def cohort(spark, sf01):
    return trial_report.responder_cohort(spark, sf01).toPandas()


def _rank_ok(values, v, q, n):
    below = (values < v).sum()
    above = (values > v).sum()
    return below <= q * n + 0.001 * n and above <= (1 - q) * n + 0.001 * n


def test_approx_medians_within_rank_error(spark, sf01, cohort):
    got = trial_report.approx_arm_medians(spark, sf01).toPandas()
    for _, r in got.iterrows():
        v = cohort[(cohort.population == r.population) & (cohort.response == r.response)]
        v = v.percentage.dropna().values
        assert r.n == len(v) and r.approx_median in set(v)
        assert _rank_ok(v, r.approx_median, 0.5, len(v))


def test_approx_box_stats_follow_exact_rules(spark, sf01, cohort):
    got = trial_report.approx_box_stats(spark, sf01).toPandas()
    assert len(got) == 10
    for _, r in got.iterrows():
        v = cohort[(cohort.population == r.population) & (cohort.response == r.response)]
        v = np.sort(v.percentage.dropna().values)
        for q, val in ((0.25, r.q1), (0.5, r["median"]), (0.75, r.q3)):
            assert _rank_ok(v, val, q, len(v))
        assert r.q1 <= r["median"] <= r.q3
        iqr = r.q3 - r.q1
        hi = v[v <= r.q3 + 1.5 * iqr + 1e-9].max()
        lo = v[v >= r.q1 - 1.5 * iqr - 1e-9].min()
        assert r.upper_whisker == pytest.approx(max(hi, r.q3))
        assert r.lower_whisker == pytest.approx(min(lo, r.q1))
        n_out = ((v < r.lower_whisker - 1e-9) | (v > r.upper_whisker + 1e-9)).sum()
        assert r.n_outliers == n_out


def test_approx_distinct_subjects_within_bounds(spark, sf01):
    got = trial_report.approx_distinct_subjects(spark, sf01).toPandas()
    a = trial_report.frequencies_with_metadata(spark, sf01).toPandas()
    for _, r in got.iterrows():
        exact = a[a[r.dimension] == r.value].subject.nunique()
        if exact < 100:
            assert abs(r.approx_subjects - exact) <= 2
        else:
            assert abs(r.approx_subjects - exact) <= 0.1 * exact


def _brute_compare(frame, value="percentage"):
    out = {}
    for pop, g in frame.groupby("population"):
        yes, no = g[g.response == "yes"][value], g[g.response == "no"][value]
        p = None
        if len(yes) and len(no) and not (yes.isna().any() or no.isna().any()):
            p = asymptotic_p(list(yes), list(no))
        out[pop] = (len(yes), len(no), p)
    return out


def test_compare_by_timepoint_matches_per_time_brute_force(spark, sf01, cohort):
    got = trial_report.compare_by_timepoint(spark, sf01).toPandas()
    assert len(got) == 5 * cohort.time_from_treatment_start.nunique()
    for t, g in cohort.groupby("time_from_treatment_start"):
        want = _brute_compare(g)
        rows = got[got.time_from_treatment_start == t].set_index("population")
        for pop, (n1, n2, p) in want.items():
            r = rows.loc[pop]
            assert (r.n_responders, r.n_non_responders) == (n1, n2)
            if p is None:
                assert pd.isna(r.p_value)
            else:
                assert r.p_value == pytest.approx(np.rint(p * 1e4) / 1e4, abs=1e-12)


def test_all_cohorts_contains_the_responder_comparison(spark, sf01):
    allc = trial_report.compare_all_cohorts(spark, sf01).toPandas()
    mine = allc[(allc.condition == "melanoma") & (allc.treatment == "miraclib")
                & (allc.sample_type == "PBMC")].drop(
        columns=["condition", "treatment", "sample_type"]).set_index("population").sort_index()
    ref = trial_report.compare_responders(spark, sf01).toPandas().set_index(
        "population").sort_index()
    pd.testing.assert_frame_equal(mine, ref, check_dtype=False)


def test_subject_level_comparison_brute_force(spark, sf01, cohort):
    got = trial_report.subject_level_comparison(spark, sf01).toPandas().set_index("population")
    # Exact fractions, so that equal means tie whatever the order of their rows.
    means = (cohort.dropna(subset=["percentage"]).groupby(["subject", "response", "population"])
             .percentage.apply(lambda v: Fraction(int(np.rint(v * 1e4).sum()), 10_000 * len(v)))
             .reset_index())
    for pop, g in means.groupby("population"):
        yes, no = g[g.response == "yes"].percentage, g[g.response == "no"].percentage
        r = got.loc[pop]
        assert (r.n_responders, r.n_non_responders) == (len(yes), len(no))
        assert r.median_responder == pytest.approx(np.rint(yes.astype(float).median() * 100) / 100)
        assert r.p_value == pytest.approx(np.rint(asymptotic_p(list(yes), list(no)) * 1e4) / 1e4)


def test_mean_grid_cell_equals_cohort_mean(spark, sf01):
    grid = trial_report.cohort_mean_grid(spark, sf01).toPandas()
    cell = grid[(grid.condition == "melanoma") & (grid.sex == "M") & (grid.response == "yes")
                & (grid.time_from_treatment_start == 0) & (grid.population == "b_cell")]
    one = trial_report.cohort_mean_count(spark, sf01).first()
    assert cell.mean_count.iloc[0] == one["mean_count"] and cell.n_samples.iloc[0] == one[
        "n_samples"]


def test_mixed_model_matches_numpy_estimator(spark):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(40):
        arm = "yes" if i % 2 else "no"
        u = rng.normal(0, 2)
        for j in range(int(rng.integers(1, 5))):
            rows.append((f"sbj{i}", arm, "b_cell", float(10 + (1.5 if arm == "yes" else 0)
                                                        + u + rng.normal(0, 1))))
    df = pd.DataFrame(rows, columns=["subject", "response", "population", "percentage"])
    pops = spark.createDataFrame([(1, "b_cell")], "population_id long, population_name string")
    got = mixed_model.subject_mixed_model(spark.createDataFrame(df), pops).first()
    g = df.groupby(["subject", "response"]).percentage.agg(["count", "mean", "var"]).reset_index()
    g["var"] = g["var"].fillna(0)
    n, k = len(df), len(g)
    s2e = ((g["count"] - 1) * g["var"]).sum() / (n - k)
    ssb, ratio = 0.0, 0.0
    for _, a in g.groupby("response"):
        m = (a["count"] * a["mean"]).sum() / a["count"].sum()
        ssb += (a["count"] * (a["mean"] - m) ** 2).sum()
        ratio += (a["count"] ** 2).sum() / a["count"].sum()
    s2u = max(0.0, (ssb - (k - 2) * s2e) / (n - ratio))
    w = 1 / (s2u + s2e / g["count"])
    est = {}
    for arm, idx in g.groupby("response").groups.items():
        est[arm] = ((w[idx] * g["mean"][idx]).sum() / w[idx].sum(), w[idx].sum())
    effect = est["yes"][0] - est["no"][0]
    se = math.sqrt(1 / est["yes"][1] + 1 / est["no"][1])
    assert got["residual_variance"] == pytest.approx(s2e)
    assert got["subject_variance"] == pytest.approx(s2u)
    assert got["effect_yes_minus_no"] == pytest.approx(effect)
    assert got["std_error"] == pytest.approx(se)
    assert got["p_value"] == pytest.approx(math.erfc(abs(effect / se) / math.sqrt(2)))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10 ** 12), st.integers(1, 10 ** 12)), min_size=1,
                max_size=30))
def test_percent_is_exact_half_up(spark, pairs):
    pairs = [(min(c, t), t) for c, t in pairs]
    df = spark.createDataFrame(pairs, "c long, t long")
    got = [r[0] for r in df.select(percent_of("c", "t")).collect()]
    for (c, t), g in zip(pairs, got):
        exact = Fraction(100 * c, t)
        want = math.floor(exact * 10000 + Fraction(1, 2)) / 10000
        assert g == want


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(st.integers(0, 10 ** 9), min_size=5, max_size=5), min_size=1,
                max_size=10))
def test_percentages_sum_to_100(spark, samples):
    from cohortlab.operators.composition import relative_frequencies
    rows = [(f"s{i}", p + 1, c) for i, counts in enumerate(samples) for p, c in enumerate(counts)]
    counts = spark.createDataFrame(rows, "sample_id string, population_id long, count long")
    pops = spark.createDataFrame([(i + 1, f"p{i}") for i in range(5)],
                                 "population_id long, population_name string")
    freq = relative_frequencies(counts, pops).toPandas()
    for _, g in freq.groupby("sample"):
        if g.total_count.iloc[0] > 0:
            assert abs(g.percentage.sum() - 100) <= 0.00025 * len(g)
        else:
            assert g.percentage.isna().all()
