import math

import numpy as np
import pandas as pd
import pytest

from cohortlab.operators import stats

from helpers import asymptotic_p, brute_u


def _cohort(spark, x, y, population="b_cell"):
    rows = [(f"a{i}", f"sa{i}", population, "yes", float(v)) for i, v in enumerate(x)]
    rows += [(f"b{i}", f"sb{i}", population, "no", float(v) if v is not None else None)
             for i, v in enumerate(y)]
    return spark.createDataFrame(rows, "sample string, subject string, population string, "
                                       "response string, percentage double")


def _pops(spark):
    return spark.createDataFrame([(1, "b_cell"), (2, "cd8_t_cell")],
                                 "population_id long, population_name string")


def test_tied_vector_asymptotic(spark):
    df = _cohort(spark, [1, 2, 2, 3], [2, 3, 4, 5])
    r = stats.mann_whitney(df, _pops(spark)).where("population = 'b_cell'").first()
    assert r["u1"] == 2.5
    assert r["p_value"] == pytest.approx(0.136658, abs=5e-7)
    other = stats.mann_whitney(df, _pops(spark)).where("population = 'cd8_t_cell'").first()
    assert other["n1"] == 0 and other["u1"] is None and other["p_value"] is None


@pytest.mark.parametrize("x,y,method,p", [
    (range(1, 4), range(4, 7), "exact", 0.1),
    ([1], range(2, 42), "exact", 0.048780),
    (range(1, 10), range(10, 19), "asymptotic", 0.00041229),
])
def test_method_choice(spark, x, y, method, p):
    r = stats.mann_whitney_exact(_cohort(spark, list(x), list(y)), _pops(spark)) \
        .where("population = 'b_cell'").first()
    assert r["method"] == method
    assert r["p_value"] == pytest.approx(p, abs=5e-7)


def test_swapping_arms_keeps_p_and_u_sum(spark):
    x, y = [3.2, 1.1, 7.5, 7.5, 2.0, 9.9], [4.4, 7.5, 0.5, 6.1, 8.8, 2.0, 3.3]
    a = stats.mann_whitney(_cohort(spark, x, y), _pops(spark)).where("n1 > 0").first()
    b = stats.mann_whitney(_cohort(spark, y, x), _pops(spark)).where("n1 > 0").first()
    assert a["p_value"] == pytest.approx(b["p_value"], abs=1e-15)
    assert a["u1"] + b["u1"] == len(x) * len(y)
    assert a["u1"] == brute_u(x, y)
    assert a["p_value"] == pytest.approx(asymptotic_p(x, y), abs=1e-12)


def test_comparison_nulls_and_empty_arms(spark):
    df = _cohort(spark, [1, 2, 3], [4, None, 6])
    out = {r["population"]: r for r in stats.compare_arms(df, _pops(spark)).collect()}
    b = out["b_cell"]
    assert (b["n_responders"], b["n_non_responders"]) == (3, 3)
    assert b["median_responder"] == 2.0 and b["median_non_responder"] == 5.0
    assert b["p_value"] is None and b["significant"] is False
    empty = out["cd8_t_cell"]
    assert (empty["n_responders"], empty["n_non_responders"]) == (0, 0)
    assert empty["p_value"] is None and empty["significant"] is False


def test_box_stats_example(spark):
    df = _cohort(spark, [1, 2, 3, 100], [5])
    r = stats.box_stats(df).where("response = 'yes'").first()
    assert (r["q1"], r["median"], r["q3"]) == (1.75, 2.5, 27.25)
    assert (r["lower_whisker"], r["upper_whisker"], r["n_outliers"]) == (1.0, 27.25, 1)
    outl = stats.box_outliers(df).collect()
    assert [(o["percentage"], o["side"]) for o in outl] == [(100.0, "high")]


def test_midranks_law(spark):
    rng = np.random.default_rng(3)
    x = list(np.round(rng.uniform(0, 100, 300), 1))
    y = list(np.round(rng.uniform(0, 100, 200), 1))
    mr = stats.midrank_table(_cohort(spark, x, y)).toPandas()
    n = len(x) + len(y)
    assert (mr.midrank * (mr.n_yes + mr.n_no)).sum() == pytest.approx(n * (n + 1) / 2)
    mr = mr.sort_values("percentage")
    assert mr.midrank.is_monotonic_increasing
    ranks = pd.Series(x + y).rank(method="average")
    expected = dict(zip(x + y, ranks))
    for v, m in zip(mr.percentage, mr.midrank):
        assert m == pytest.approx(expected[v])


def test_repartitioning_changes_nothing(spark):
    rng = np.random.default_rng(5)
    x = list(np.round(rng.uniform(0, 50, 400), 2))
    y = list(np.round(rng.uniform(5, 55, 300), 2))
    df = _cohort(spark, x, y)
    a = stats.compare_arms(df, _pops(spark)).orderBy("population").collect()
    b = stats.compare_arms(df.repartition(7, "sample"), _pops(spark)).orderBy("population").collect()
    assert a == b


def test_against_brute_force_on_trial_cohort(spark, sf01):
    from cohortlab.plans import trial_report
    coh = trial_report.responder_cohort(spark, sf01).toPandas()
    mw = trial_report.mann_whitney(spark, sf01).toPandas().set_index("population")
    box = trial_report.box_stats(spark, sf01).toPandas().set_index(["population", "response"])
    for pop, g in coh.groupby("population"):
        x = g[g.response == "yes"].percentage.dropna().values
        y = g[g.response == "no"].percentage.dropna().values
        allv = np.concatenate([x, y])
        r = pd.Series(allv).rank(method="average").values
        u1 = r[: len(x)].sum() - len(x) * (len(x) + 1) / 2
        assert mw.loc[pop, "u1"] == pytest.approx(u1)
        _, cnt = np.unique(allv, return_counts=True)
        n1, n2 = len(x), len(y)
        n = n1 + n2
        sd = math.sqrt(n1 * n2 / 12 * (n + 1 - (cnt ** 3 - cnt).sum() / (n * (n - 1))))
        p = min(1.0, math.erfc((abs(u1 - n1 * n2 / 2) - 0.5) / sd / math.sqrt(2)))
        assert mw.loc[pop, "p_value"] == pytest.approx(p, abs=1e-12)
        for arm, v in (("yes", x), ("no", y)):
            q1, med, q3 = np.percentile(v, [25, 50, 75])
            row = box.loc[(pop, arm)]
            assert (row.q1, row["median"], row.q3) == pytest.approx((q1, med, q3), abs=1e-9)
            hi, lo = q3 + 1.5 * (q3 - q1), q1 - 1.5 * (q3 - q1)
            assert row.n_outliers == int(((v > hi + 1e-9) | (v < lo - 1e-9)).sum())


def test_mixed_model_without_any_variation(spark):
    from cohortlab.operators.mixed_model import subject_mixed_model
    rows = [(f"s{i}", "yes" if i % 2 else "no", "b_cell", 20.0) for i in range(6) for _ in range(2)]
    cohort = spark.createDataFrame(rows, "subject string, response string, population string, percentage double")
    populations = spark.createDataFrame([(1, "b_cell")], "population_id long, population_name string")
    row = subject_mixed_model(cohort, populations).first()
    assert row["n_samples"] == 12 and row["p_value"] is None and row["icc"] is None
