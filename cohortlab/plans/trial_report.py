"""Jobs over the stored trial tables: one function per published result.

Each job takes a SparkSession and the folder holding the stored tables and
returns a lazy DataFrame with the result's columns. Results that have a
defined order are sorted here, at the very end of the plan; intermediate
operators never sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.constants import (BASELINE_COHORT, MEAN_COUNT_COHORT, RESPONDER_COHORT,
                                 RESPONSE_VALUES)
from cohortlab.functions.expressions import round_half_even
from cohortlab.operators import (adjusted, approx, cohorts, composition, inference, mixed_model, quality, response_model,
                                 stats, trends)
from cohortlab.operators.sizing import materialize
from cohortlab.session import new_work_dir
from cohortlab.sources.tables import read_trial_tables


def _analysis(spark: SparkSession, root: str, **cohort_spec):
    """Stored tables and the analysis table, reduced early to a metadata cohort if given."""
    tables = read_trial_tables(spark, root)
    where = cohorts.criteria(**cohort_spec) if cohort_spec else None
    return tables, composition.analysis_table(tables, where)


def _responders(spark: SparkSession, root: str):
    """Stored tables and the responder cohort rows."""
    spec = dict(RESPONDER_COHORT, response=list(RESPONSE_VALUES))
    tables, a = _analysis(spark, root, **spec)
    return tables, cohorts.responder_cohort(a)


def _baseline(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.baseline_cohort(_analysis(spark, root, **BASELINE_COHORT)[1])


def relative_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Each count as a percentage of its sample's total, ordered by sample and population."""
    t = read_trial_tables(spark, root)
    return composition.relative_frequencies(t.counts, t.populations).orderBy("sample",
                                                                              "population")


def sample_totals(spark: SparkSession, root: str) -> DataFrame:
    """Exact total count per sample."""
    return composition.sample_totals(read_trial_tables(spark, root).counts)


def frequencies_with_metadata(spark: SparkSession, root: str) -> DataFrame:
    """The analysis table, ordered by sample and population."""
    return _analysis(spark, root)[1].orderBy("sample", "population")


def sample_ids(spark: SparkSession, root: str) -> DataFrame:
    """Sorted sample ids that have frequency rows."""
    t = read_trial_tables(spark, root)
    return composition.sample_ids(t.counts, t.populations).orderBy("sample")


def frequencies_for_samples(spark: SparkSession, root: str, picked: DataFrame | None) -> DataFrame:
    """Frequency rows of the picked samples (all samples when picked is empty)."""
    t = read_trial_tables(spark, root)
    freq = composition.relative_frequencies(t.counts, t.populations)
    return composition.frequencies_for_samples(freq, picked).orderBy("sample", "population")


def responder_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Melanoma, miraclib, PBMC rows with a known response, every timepoint."""
    return _responders(spark, root)[1].orderBy("sample", "population")


def baseline_cohort(spark: SparkSession, root: str) -> DataFrame:
    """One row per melanoma, miraclib, PBMC sample at time 0, any response."""
    return _baseline(spark, root).orderBy("sample")


def samples_per_project(spark: SparkSession, root: str) -> DataFrame:
    """Baseline samples per project."""
    base = _baseline(spark, root)
    return cohorts.samples_per_project(base).orderBy("project")


def subjects_by_response(spark: SparkSession, root: str) -> DataFrame:
    """Distinct baseline subjects per known response."""
    base = _baseline(spark, root)
    return cohorts.subjects_by_response(base).orderBy(F.desc("n_subjects"), "response")


def subjects_by_sex(spark: SparkSession, root: str) -> DataFrame:
    """Distinct baseline subjects per sex."""
    base = _baseline(spark, root)
    return cohorts.subjects_by_sex(base).orderBy(F.desc("n_subjects"), "sex")


def cohort_mean_count(spark: SparkSession, root: str) -> DataFrame:
    """Mean raw b_cell count of melanoma male responders at time 0."""
    meta_spec = {k: v for k, v in MEAN_COUNT_COHORT.items() if k != "population"}
    return cohorts.cohort_mean_count(_analysis(spark, root, **meta_spec)[1])


def cohort_mean_grid(spark: SparkSession, root: str) -> DataFrame:
    """Mean raw count per condition, sex, response, timepoint and population."""
    return cohorts.cohort_mean_grid(_analysis(spark, root)[1])


def cohort_frequency_profile(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles and mean of percentages per cohort cell and population."""
    return cohorts.cohort_frequency_profile(_analysis(spark, root)[1])


def cohort_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Samples, subjects and subjects per response in every cohort cell."""
    return cohorts.cohort_sizes(_analysis(spark, root)[1])


def midranks(spark: SparkSession, root: str) -> DataFrame:
    """Pooled midrank of every distinct responder-cohort percentage, per population."""
    return stats.midrank_table(_responders(spark, root)[1]).orderBy("population", "percentage")


def mann_whitney(spark: SparkSession, root: str) -> DataFrame:
    """Normal-approximation Mann-Whitney U test per population, responders vs not."""
    t, c = _responders(spark, root)
    out = stats.mann_whitney(c, t.populations)
    return out.orderBy("population_id").drop("population_id")


def mann_whitney_exact(spark: SparkSession, root: str) -> DataFrame:
    """Mann-Whitney p with the exact distribution for a small tie-free arm."""
    t, c = _responders(spark, root)
    out = stats.mann_whitney_exact(c, t.populations)
    return out.orderBy("population_id").drop("population_id")


def compare_responders(spark: SparkSession, root: str) -> DataFrame:
    """Arm sizes, medians, p-values and significance per population."""
    t, c = _responders(spark, root)
    out = stats.compare_arms(c, t.populations)
    return stats.order_comparison(out).drop("population_id")


def significant_populations(spark: SparkSession, root: str) -> DataFrame:
    """Populations whose responder comparison is significant, in p order."""
    t, c = _responders(spark, root)
    out = stats.significant_rows(stats.compare_arms(c, t.populations))
    return stats.order_comparison(out).drop("population_id")


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics per population and response arm."""
    t, c = _responders(spark, root)
    return stats.order_boxes(stats.box_stats(c), t.populations)


def box_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Responder-cohort rows beyond the whiskers of their population and arm."""
    _, c = _responders(spark, root)
    return stats.box_outliers(c).select(
        "sample", "subject", "population", "response", "percentage", "side")


def compare_by_timepoint(spark: SparkSession, root: str) -> DataFrame:
    """The responder comparison within each timepoint."""
    t, c = _responders(spark, root)
    g = ["time_from_treatment_start"]
    out = stats.compare_arms(c, t.populations, group_cols=g)
    return stats.order_comparison(out, g).drop("population_id")


def compare_by_project(spark: SparkSession, root: str) -> DataFrame:
    """The responder comparison within each project."""
    t, c = _responders(spark, root)
    g = ["project"]
    out = stats.compare_arms(c, t.populations, group_cols=g)
    return stats.order_comparison(out, g).drop("population_id")


def compare_all_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """The responder comparison for every condition, treatment and sample type."""
    t, rows = _analysis(spark, root, response=list(RESPONSE_VALUES))
    g = ["condition", "treatment", "sample_type"]
    return stats.compare_arms(rows, t.populations, group_cols=g).drop("population_id")


def subject_level_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Comparison with the subject as the unit: each subject's mean percentage per population.

    Percentages have 4 decimals, so their sum is taken over whole numbers: equal
    means are equal to the last digit, whatever the order of the rows.
    """
    t, c = _responders(spark, root)
    per_subject = (c.where(F.col("percentage").isNotNull())
                   .groupBy("subject", "response", "population")
                   .agg((F.sum(F.round(F.col("percentage") * 10_000).cast("long"))
                         / (F.count("percentage") * 10_000)).alias("subject_mean")))
    out = stats.compare_arms(per_subject, t.populations, value_col="subject_mean")
    return stats.order_comparison(out).drop("population_id")


def compare_by_slice(spark: SparkSession, root: str) -> DataFrame:
    """The responder comparison within each project, sex and timepoint, with the test used.

    Small slices without ties get exact p-values; no slice is left out.
    """
    t, c = _responders(spark, root)
    g = ["project", "sex", "time_from_treatment_start"]
    hist = materialize(stats.arm_histogram(c, [*g, "population"]))
    return stats.rounded_tests(stats.arm_tests(hist, t.populations, g)).drop("population_id")


def change_from_baseline(spark: SparkSession, root: str) -> DataFrame:
    """How far each population's share moved since treatment start, responders against others."""
    t, c = _responders(spark, root)
    return trends.change_from_baseline(c, t.populations).drop("population_id")


def predict_response(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Probability of response of every baseline subject, from its blood composition.

    The fitted model is stored under model_path (default: a new folder under
    the checkpoint root), so that later subjects can be scored with it.
    """
    t, a = _analysis(spark, root, **BASELINE_COHORT)
    subjects = response_model.composition_features(a, t.populations)
    model = response_model.fit(subjects)
    response_model.save(spark, model, model_path or new_work_dir(spark, "response-model"))
    return response_model.score(subjects, model)


def responder_shift(spark: SparkSession, root: str) -> DataFrame:
    """Median difference between responders and non-responders per population, with a 95% interval."""
    t, c = _responders(spark, root)
    return inference.arm_shift(c, t.populations).orderBy("population_id").drop("population_id")


def subject_permutation_test(spark: SparkSession, root: str) -> DataFrame:
    """Difference between the arms per population, tested by relabelling whole subjects."""
    t, c = _responders(spark, root)
    return inference.subject_permutation_test(c, t.populations).orderBy("population_id").drop("population_id")


def adjusted_response_effect(spark: SparkSession, root: str) -> DataFrame:
    """Difference between the arms per population with age, sex, timepoint and project held equal."""
    t, c = _responders(spark, root)
    ages = t.subjects.select(F.col("subject_id").alias("subject"), "age")
    return adjusted.adjusted_effect(c, ages, t.populations).orderBy("population_id").drop("population_id")


def slice_discoveries(spark: SparkSession, root: str) -> DataFrame:
    """The responder comparison in every project, cohort and timepoint, with false discoveries held down."""
    t, rows = _analysis(spark, root, response=list(RESPONSE_VALUES))
    g = ["project", "condition", "treatment", "sample_type", "time_from_treatment_start"]
    hist = materialize(stats.arm_histogram(rows.where("percentage IS NOT NULL"), [*g, "population"]))
    tests = (stats.arm_tests(hist, t.populations, g).where("p_value IS NOT NULL")
             .drop("method", "population_id"))
    return inference.with_discoveries(tests).select(
        *g, "population", "n_responders", "n_non_responders",
        *(round_half_even(c, 2).alias(c) for c in ("median_responder", "median_non_responder")),
        "p_value", "q_value", "discovery")


def cohort_cube(spark: SparkSession, root: str) -> DataFrame:
    """Samples and distinct subjects for every combination of the attributes, with all totals."""
    t = read_trial_tables(spark, root)
    counted = composition.sample_ids(t.counts, t.populations)
    meta = composition.sample_metadata(t.projects, t.subjects, t.samples)
    return cohorts.cohort_cube(meta.join(counted, "sample", "left_semi"))


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each stored table and of the two main derived results."""
    t = read_trial_tables(spark, root)
    parts = [(name, df) for name, df in t.as_dict().items()]
    parts.append(("relative_frequencies",
                  composition.relative_frequencies(t.counts, t.populations)))
    parts.append(("baseline_cohort", _baseline(spark, root)))
    out = None
    for name, df in parts:
        one = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows")
        out = one if out is None else out.unionByName(one)
    return out


def approx_arm_medians(spark: SparkSession, root: str) -> DataFrame:
    """Sketched median per population and arm, within 0.1% rank error."""
    return approx.approx_arm_medians(_responders(spark, root)[1])


def approx_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box statistics from sketched quartiles, whiskers exact on the data."""
    t, c = _responders(spark, root)
    return stats.order_boxes(approx.approx_box_stats(c), t.populations)


def approx_distinct_subjects(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct subjects per project and condition."""
    return approx.approx_distinct_subjects(_analysis(spark, root)[1])


def approx_mann_whitney(spark: SparkSession, root: str) -> DataFrame:
    """Mann-Whitney on values binned to 0.01, for cohorts too large to rank."""
    t, c = _responders(spark, root)
    out = approx.approx_mann_whitney(c, t.populations)
    return out.orderBy("population_id").drop("population_id")


def subject_mixed_model(spark: SparkSession, root: str) -> DataFrame:
    """Random-intercept model of percentage on response, per population."""
    t, c = _responders(spark, root)
    out = mixed_model.subject_mixed_model(c, t.populations)
    return out.orderBy("population_id").drop("population_id")


def constraint_report(spark: SparkSession, root: str) -> DataFrame:
    """Key, required-field and value checks of the stored tables."""
    return quality.constraint_report(read_trial_tables(spark, root))


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows whose foreign key has no parent, per foreign key."""
    return quality.orphan_keys(read_trial_tables(spark, root))
