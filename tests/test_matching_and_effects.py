"""Relabelled samples, the adjusted response effect and wider panels, against plain Python.

All rows are made up for the tests.
"""

import random
from fractions import Fraction

import numpy as np
import pytest

from cohortlab.constants import SHEET_COLUMNS
from cohortlab.operators import adjusted, matching


def test_relabelled_samples_equal_all_pairs(spark):
    """Counts at and around 1% apart, zeros, small and very large ones; many rows in one cell."""
    rng = random.Random(12)
    levels = [0, 1, 99, 100, 101, 9_900, 10_000, 10_001, 10_101, 5_000_000_000, 5_050_000_000]
    rows = [(f"s{i}", rng.choice(["u", "v", None]), *([rng.choice(levels)] * 3 if i % 2 else [rng.choice(levels[3:6])] * 3))
            for i in range(150)]
    rows += [(f"t{i}", "u", 1000 + i % 12, 1000, 1005) for i in range(80)] + [("z1", "u", 0, 0, 0), ("z2", "u", 0, 0, 0)]
    df = spark.createDataFrame(rows, "sample string, subject string, a long, b long, c long").repartition(5)
    got = matching.relabelled_samples(df, ["a", "b", "c"]).collect()
    want = {}
    for x in rows:
        for y in rows:
            if x[0] < y[0] and sum(x[2:]) and sum(y[2:]):
                d = [Fraction(abs(a - b), max(a, b)) if max(a, b) else 0 for a, b in zip(x[2:], y[2:], strict=True)]
                if max(d) <= Fraction(1, 100):
                    want[x[0], y[0]] = (x[1] == y[1], float(max(d)))
    assert len(got) == len(want) > 3000
    for r in got:
        same, difference = want[r["sample_a"], r["sample_b"]]
        assert r["same_subject"] == same and r["max_difference"] == pytest.approx(difference, abs=1e-15)


def effect_by_lstsq(rows):
    """Least squares with every constant as a column, and the error from each subject's rows."""
    y = np.array([r["y"] for r in rows])
    keys = [sorted({r[k] for r in rows}) for k in ("time", "project")]
    other = np.array([[r["age"], r["male"], *(r["time"] == t for t in keys[0]), *(r["project"] == p for p in keys[1])]
                      for r in rows], float)
    x = np.array([r["responder"] for r in rows], float)
    r = x - other @ np.linalg.lstsq(other, x, rcond=None)[0]
    full = np.column_stack([x, other])
    fit = np.linalg.lstsq(full, y, rcond=None)[0]
    e = y - full @ fit
    sums = {}
    for row, a, b in zip(rows, r, e, strict=True):
        sums[row["subject"]] = sums.get(row["subject"], 0) + a * b
    return fit[0], np.sqrt(sum(s * s for s in sums.values())) / (r @ r)


@pytest.mark.parametrize("shift", [0, 40])
def test_adjusted_effect_equals_least_squares(spark, shift):
    rng = random.Random(2)
    rows = []
    for s in range(60):
        own = {"subject": f"s{s}", "project": f"p{s % 4}", "age": rng.randrange(20, 80), "male": s % 3 == 0,
               "responder": rng.random() < 0.3 + 0.1 * (s % 4)}
        rows += [own | {"time": t, "y": round(20 + 3 * own["responder"] + own["age"] / 9 + t / 7 + 5 * (s % 4)
                                              + shift * (s % 4 == 1) + rng.gauss(0, 2), 4)}
                 for t in rng.sample([0, 7, 14], rng.randrange(1, 4))]
    cohort = [(r["subject"], r["project"], "M" if r["male"] else "F", "yes" if r["responder"] else "no", r["time"],
               "b_cell", r["y"]) for r in rows]
    # In nk_cell, the project alone tells who responds.
    cohort += [(f"s{i}", f"p{i}", "F", "yes" if i else "no", 0, "nk_cell", float(i)) for i in range(2) for _ in range(3)]
    schema = ("subject string, project string, sex string, response string, time_from_treatment_start long, "
              "population string, percentage double")
    ages = spark.createDataFrame(list({(r["subject"], r["age"]) for r in rows}), "subject string, age long")
    pops = spark.createDataFrame([(1, "b_cell"), (2, "nk_cell"), (3, "monocyte")], "population_id long, population_name string")
    got = {r["population"]: r for r in adjusted.adjusted_effect(spark.createDataFrame(cohort, schema), ages, pops).collect()}
    effect, error = effect_by_lstsq(rows)
    b = got["b_cell"]
    assert (b["n_samples"], b["n_subjects"]) == (len(rows), 60)
    assert (b["effect"], b["std_error"]) == pytest.approx((effect, error), rel=1e-7)
    assert (b["lower"], b["upper"]) == pytest.approx((effect - 1.959964 * error, effect + 1.959964 * error), rel=1e-7)
    assert tuple(got["nk_cell"])[2:] == (6, 2, None, None, None, None)
    assert tuple(got["monocyte"])[2:] == (0, 0, None, None, None, None)
