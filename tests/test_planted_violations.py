"""Checks of the stored tables, sample filters and significant populations, on rows with known answers.

All rows are made up for the tests.
"""

import pytest

from cohortlab.operators import composition, quality, stats
from cohortlab.sources.tables import TrialTables


@pytest.fixture(scope="module")
def broken(spark):
    """Each table breaks some of its rules once or twice."""
    return TrialTables(
        projects=spark.createDataFrame([(1, "a"), (1, "b"), (2, "b"), (3, None)], "project_id long, project_name string"),
        subjects=spark.createDataFrame(
            [("s1", 1, "melanoma", 40, "F", "yes"), ("s2", 9, "melanoma", -1, "X", "maybe"), ("s3", 2, None, 50, "M", None)],
            "subject_id string, project_id long, condition string, age long, sex string, response string"),
        samples=spark.createDataFrame(
            [("m1", "s1", "miraclib", "PBMC", 0), ("m2", "gone", "miraclib", "PBMC", 0), ("m3", "gone", None, "PBMC", 7)],
            "sample_id string, subject_id string, treatment string, sample_type string, time_from_treatment_start long"),
        populations=spark.createDataFrame([(1, "b_cell"), (2, "nk_cell")], "population_id long, population_name string"),
        counts=spark.createDataFrame([("m1", 1, 5), ("m1", 1, 6), ("m1", 2, -3), ("m9", 7, 1)],
                                     "sample_id string, population_id long, count long"))


def test_orphans_are_counted_per_foreign_key(broken):
    got = {r["child"]: r["n_orphans"] for r in quality.orphan_keys(broken).collect()}
    assert got == {"trial_subjects.project_id": 1, "trial_samples.subject_id": 2, "cell_counts.sample_id": 1,
                   "cell_counts.population_id": 1}


def test_constraints_count_each_planted_violation(broken):
    got = {(r["table_name"], r["check"]): r["n_violations"] for r in quality.constraint_report(broken).collect()}
    assert len(got) == 16
    assert {k for k, n in got.items() if n} == {
        ("trial_projects", "key_unique"), ("trial_projects", "name_unique"), ("trial_projects", "not_null"),
        ("trial_subjects", "not_null"), ("trial_subjects", "age_nonnegative"), ("trial_subjects", "sex_domain"),
        ("trial_subjects", "response_domain"), ("trial_samples", "not_null"), ("cell_counts", "key_unique"),
        ("cell_counts", "count_nonnegative")}
    assert set(got.values()) == {0, 1}


def test_picked_samples(spark):
    rows = spark.createDataFrame([("m1", 1), ("m1", 2), ("m2", 3)], "sample string, n long")

    def picked(*ids):
        names = spark.createDataFrame([(i,) for i in ids], "sample string")
        return sorted(r["n"] for r in composition.frequencies_for_samples(rows, names).collect())
    assert picked("m1", "m1", "m7", None) == [1, 2]
    assert picked() == [1, 2, 3]
    assert picked("m7") == []


def test_only_significant_populations_are_listed(spark):
    """Twenty clearly higher responders in one population, equal arms in the other."""
    rows = [(p, arm, float(i + 100 * (arm == "yes" and p == "nk_cell"))) for p in ("b_cell", "nk_cell")
            for arm in ("yes", "no") for i in range(20)]
    cohort = spark.createDataFrame(rows, "population string, response string, percentage double")
    names = spark.createDataFrame([(1, "b_cell"), (2, "nk_cell"), (3, "monocyte")], "population_id long, population_name string")
    got = stats.significant_rows(stats.compare_arms(cohort, names)).collect()
    assert [(r["population"], r["p_value"]) for r in got] == [("nk_cell", 0.0)]
