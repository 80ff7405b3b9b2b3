"""Shifts between arms, relabelled subjects, false discoveries and running values, against plain Python.

All rows are made up for the tests.
"""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.operators import inference
from cohortlab.operators.running import running

POPULATIONS = [(1, "b_cell"), (2, "nk_cell")]


@pytest.fixture(scope="module")
def populations(spark):
    return spark.createDataFrame(POPULATIONS, "population_id long, population_name string")


def cohort(spark, rows):
    """rows of (subject, response, population, percentage)."""
    return spark.createDataFrame(rows, "subject string, response string, population string, percentage double")


def shifts(spark, populations, x, y):
    rows = [("a", "yes", "b_cell", float(v)) for v in x] + [("b", "no", "b_cell", float(v)) for v in y]
    got = {r["population"]: r for r in inference.arm_shift(cohort(spark, rows), populations).collect()}
    assert tuple(got["nk_cell"])[2:] == (0, 0, None, None, None)
    return tuple(got["b_cell"])[4:]


def test_shift_of_known_arms(spark, populations):
    x, y = [1, 2, 4, 8, 9, 12], [0, 3, 5, 6, 7]
    assert shifts(spark, populations, x, y) == (2.0, -4.0, 8.0)
    assert shifts(spark, populations, y, x) == (-2.0, -8.0, 4.0)
    assert shifts(spark, populations, [v + 10 for v in x], y) == (12.0, 6.0, 18.0)
    assert shifts(spark, populations, [], y) == (None, None, None)


def test_every_rank_of_the_differences_is_found():
    rng = np.random.default_rng(4)
    for _ in range(20):
        x, y = (np.sort(rng.choice(60, rng.integers(1, 12), replace=False)) for _ in range(2))
        n_x, n_y = (rng.integers(1, 4, len(v)) for v in (x, y))
        pairs = sorted(a - b for a in np.repeat(x, n_x) for b in np.repeat(y, n_y))
        assert [inference.difference_at(x, n_x, y, n_y, r + 1) for r in range(len(pairs))] == pairs


def test_counts_beyond_64_bits_stay_exact():
    x, y = np.array([0, 5]), np.array([0, 3])
    n = np.array([2 ** 36, 2 ** 36 + 1])
    # Differences -3, 0, 2, 5, each about 2**72 times.
    first = int(n[0]) * int(n[1])
    assert [inference.difference_at(x, n, y, n, r) for r in (first, first + 1)] == [-3, 0]


def exact_p(subjects):
    """Share of all relabellings at least as far apart as the actual one; subjects: {id: (response, values)}."""
    names = sorted(subjects)
    yes = [i for i, n in enumerate(names) if subjects[n][0] == "yes"]

    def difference(chosen):
        arms = ([], [])
        for i, n in enumerate(names):
            arms[i not in chosen].extend(subjects[n][1])
        return abs(sum(arms[0]) / len(arms[0]) - sum(arms[1]) / len(arms[1]))
    actual = difference(set(yes))
    every = [difference(set(c)) for c in itertools.combinations(range(len(names)), len(yes))]
    return sum(d >= actual - 1e-9 for d in every) / len(every)


@pytest.mark.parametrize("n_yes, n_no, block", [(1, 1, 4096), (2, 3, 4096), (5, 7, 3), (8, 6, 4)])
def test_relabelled_subjects_match_enumeration(spark, populations, monkeypatch, n_yes, n_no, block):
    """Subjects have one to nine rows, one of them far more; small blocks deal labels over several tasks."""
    monkeypatch.setattr(inference, "BLOCK", block)
    rng = random.Random(n_yes)
    subjects = {f"s{i}": ("yes" if i < n_yes else "no", [round(rng.gauss(30 + 8 * (i < n_yes), 6), 4)
                for _ in range(60 if i == 1 else rng.randrange(1, 9))]) for i in range(n_yes + n_no)}
    rows = [(s, r, "b_cell", v) for s, (r, values) in subjects.items() for v in values]
    rows += [("s0", "yes", "b_cell", None), ("s0", "yes", "nk_cell", 1.0), ("x", None, "b_cell", 99.0)]
    got = {}
    for parts in (1, 5):
        rng.shuffle(rows)
        found = inference.subject_permutation_test(cohort(spark, rows).repartition(parts), populations).collect()
        got[parts] = {r["population"]: tuple(r) for r in found}
    assert got[1] == got[5]
    b = dict(zip(found[0].asDict(), got[1]["b_cell"], strict=True))
    want = exact_p(subjects)
    assert abs(b["p_value"] - want) <= (0.01 if want < 0.05 else 0.02)
    assert (b["n_responders"], b["n_non_responders"]) == (n_yes, n_no) and b["significant"] == (b["p_value"] < 0.05)
    arms = [[v for r, values in subjects.values() if r == arm for v in values] for arm in ("yes", "no")]
    assert b["difference"] == pytest.approx(np.mean(arms[0]) - np.mean(arms[1]), abs=1e-9)
    assert got[1]["nk_cell"][2:] == (1, 0, None, None, False)


def test_relabellings_deal_out_every_label():
    sizes = np.array([5, 0, 3, 9, 1, 0, 0, 2])
    dealt = np.array([inference.labels_in_block(sizes, 8, b, [7], 500) for b in range(8)])
    assert (dealt.sum(axis=0) == 8).all() and (dealt <= sizes[:, None]).all() and (dealt >= 0).all()
    assert dealt.mean(axis=1) == pytest.approx(sizes * 8 / 20, abs=0.25)


def test_false_discoveries_match_a_sorted_loop(spark):
    rng = random.Random(3)
    p = [rng.choice([0.0, 0.001, 0.004, 0.02, 1.0]) if i % 3 == 0 else rng.random() ** 4 for i in range(200)]
    tests = spark.createDataFrame(list(enumerate(p)), "id long, p_value double").repartition(7)
    got = {r["id"]: r for r in inference.with_discoveries(tests).collect()}
    assert len(got) == 200
    for i, own in enumerate(p):
        want = min(200 * q / sum(r <= q for r in p) for q in p if q >= own)
        assert got[i]["q_value"] == pytest.approx(min(want, 1), rel=1e-12)
        assert got[i]["discovery"] == (want < 0.05)
    assert inference.with_discoveries(tests.limit(0)).count() == 0


def test_running_values_cross_ranges(spark):
    """One group holds most rows; a NULL group counts as a group."""
    rng = random.Random(9)
    rows = [(rng.choice(["hot"] * 8 + ["a", None]), i, rng.choice([None, 1, 5, 9])) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, at long, v long").repartition(6)
    seen = defaultdict(list)
    want = {}
    for g, at, v in rows:
        seen[g] += [v] if v is not None else []
        want[at] = (sum(seen[g]), min(seen[g]), seen[g][-1]) if seen[g] else (None, None, None)
    for i, kind in enumerate(("sum", "min", "last")):
        got = {r["at"]: r["out"] for r in running(df, ["g"], ["at"], "v", kind, "out").collect()}
        assert got == {at: w[i] for at, w in want.items()}
    assert running(df.where(F.lit(False)), ["g"], ["at"], "v", "sum", "out").count() == 0
