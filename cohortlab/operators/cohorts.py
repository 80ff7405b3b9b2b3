"""Cohorts, breakdowns and cohort-level summaries over the analysis table.

A cohort is a conjunctive filter; applied to the lazy analysis table it is
pushed by Catalyst through the sample join into the dimension scans.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.constants import BASELINE_COHORT, MEAN_COUNT_COHORT, RESPONDER_COHORT, \
    RESPONSE_VALUES
from cohortlab.functions.expressions import round_half_even

BASELINE_COLUMNS = ["sample", "subject", "project", "sex", "response"]


def criteria(**equals) -> Column:
    """Exact, case-sensitive equality on every named column (a list means isin)."""
    cond = F.lit(True)
    for name, value in equals.items():
        if isinstance(value, (list, tuple, set)):
            cond = cond & F.col(name).isin(list(value))
        else:
            cond = cond & (F.col(name) == F.lit(value))
    return cond


def cohort(df: DataFrame, **equals) -> DataFrame:
    """Rows matching every criterion exactly."""
    return df.where(criteria(**equals))


def responder_cohort(analysis: DataFrame, spec: Mapping = RESPONDER_COHORT,
                     arms: Sequence[str] = RESPONSE_VALUES) -> DataFrame:
    """Rows of the cohort whose response is one of the two arms, at every timepoint."""
    return cohort(analysis, **spec, response=list(arms))


def baseline_cohort(analysis: DataFrame, spec: Mapping = BASELINE_COHORT) -> DataFrame:
    """One row per cohort sample at baseline, whatever its response."""
    return (cohort(analysis, **spec).select(*BASELINE_COLUMNS)
            .dropDuplicates(["sample"]))


def samples_per_project(baseline: DataFrame) -> DataFrame:
    """Baseline rows (samples) per project."""
    return baseline.groupBy("project").agg(F.count(F.lit(1)).alias("n_samples"))


def subjects_by(baseline: DataFrame, by: str, drop_null: bool) -> DataFrame:
    """Distinct subjects per value of a subject attribute."""
    src = baseline.where(F.col(by).isNotNull()) if drop_null else baseline
    return (src.select(by, "subject").distinct()
            .groupBy(by).agg(F.count(F.lit(1)).alias("n_subjects")))


def subjects_by_response(baseline: DataFrame) -> DataFrame:
    """Distinct subjects per non-NULL response."""
    return subjects_by(baseline, "response", drop_null=True)


def subjects_by_sex(baseline: DataFrame) -> DataFrame:
    """Distinct subjects per sex."""
    return subjects_by(baseline, "sex", drop_null=False)


def cohort_mean_count(analysis: DataFrame, spec: Mapping = MEAN_COUNT_COHORT) -> DataFrame:
    """Mean raw count over the matching rows, each sample once; one row, NULL if none."""
    rows = cohort(analysis, **spec)
    return rows.agg(round_half_even(F.avg(F.col("count").cast("double")), 2).alias("mean_count"),
                    F.count(F.lit(1)).alias("n_samples"))


def cohort_mean_grid(analysis: DataFrame,
                     by: Sequence[str] = ("condition", "sex", "response",
                                          "time_from_treatment_start", "population")) -> DataFrame:
    """Mean raw count for every combination of the grouping columns (NULL is a group)."""
    return (analysis.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n_samples"),
                 round_half_even(F.avg(F.col("count").cast("double")), 2).alias("mean_count")))


def cohort_frequency_profile(analysis: DataFrame,
                             by: Sequence[str] = ("condition", "treatment", "sample_type",
                                                  "time_from_treatment_start",
                                                  "population")) -> DataFrame:
    """Distribution of percentages per cell: exact interpolated quartiles and the mean."""
    q = F.percentile(F.col("percentage"), [0.25, 0.5, 0.75])
    return (analysis.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("percentage").isNull()).alias("n_null"),
                 q.alias("_q"),
                 F.avg("percentage").alias("mean"))
            .select(*by, "n_rows", "n_null",
                    F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"), "mean"))


def cohort_sizes(analysis: DataFrame,
                 by: Sequence[str] = ("condition", "treatment", "sample_type",
                                      "time_from_treatment_start")) -> DataFrame:
    """Samples, subjects and subjects per response in every cell.

    Counted in stages (sample, then subject, then cell) so that no aggregate
    needs several distinct counts at once; every stage combines map-side.
    A stored subject has one response, so each subject is one row per cell.
    """
    by = list(by)
    per_sample = analysis.select(*by, "sample", "subject", "response").distinct()
    per_subject = (per_sample.groupBy(*by, "subject", "response")
                   .agg(F.count(F.lit(1)).alias("_samples")))
    return (per_subject.groupBy(*by)
            .agg(F.sum("_samples").cast("long").alias("n_samples"),
                 F.count(F.lit(1)).alias("n_subjects"),
                 F.count_if(F.col("response") == "yes").alias("n_yes"),
                 F.count_if(F.col("response") == "no").alias("n_no"),
                 F.count_if(F.col("response").isNull()).alias("n_unknown")))


#: Attributes of a subject, and of its samples, in the order in which the cube names them.
SUBJECT_SIDE = ("project", "condition", "sex", "response")
SAMPLE_SIDE = ("treatment", "sample_type", "time_from_treatment_start")
CUBE_ATTRIBUTES = ("project", "condition", "treatment", "sample_type", "time_from_treatment_start", "sex", "response")


def cohort_cube(samples: DataFrame) -> DataFrame:
    """Samples and distinct subjects per combination of values, for every subset of CUBE_ATTRIBUTES.

    samples: one row per sample with its subject and the attributes. `attributes`
    names the subset, as a NULL response is a value like any other. Only the
    sample side can differ within a subject, so the rows are first reduced to one
    per subject for each subset of that side; after that subjects simply add up,
    and no distinct count has to see the 128-fold rows.
    """
    own, varying = ", ".join(SUBJECT_SIDE), ", ".join(SAMPLE_SIDE)
    left_out = " + ".join(f"grouping({c}) * {1 << i}" for i, c in enumerate(SAMPLE_SIDE))
    subjects = samples.sparkSession.sql(
        f"SELECT {own}, {varying}, {left_out} AS _without, count(*) AS n FROM {{samples}} "
        f"GROUP BY subject, {own}, CUBE({varying})", samples=samples)
    kept = {c: F.col("_without").bitwiseAND(1 << i) == 0 for i, c in enumerate(SAMPLE_SIDE)}
    kept |= {c: F.col(f"_g_{c}") == 0 for c in SUBJECT_SIDE}
    flags = ", ".join(f"grouping({c}) AS _g_{c}" for c in SUBJECT_SIDE)
    cells = samples.sparkSession.sql(
        f"SELECT {own}, {varying}, _without, {flags}, sum(n) AS n_samples, count(*) AS n_subjects FROM {{subjects}} "
        f"GROUP BY _without, {varying}, CUBE({own})", subjects=subjects)
    named = cells.select(F.concat_ws(",", *(F.when(kept[c], F.lit(c)) for c in CUBE_ATTRIBUTES)).alias("attributes"),
                         *CUBE_ATTRIBUTES, "n_samples", "n_subjects")
    # The grand total is there even when there are no samples.
    whole = samples.agg(F.count(F.lit(1)).alias("n_samples"), F.count_distinct("subject").alias("n_subjects"))
    return named.where("attributes != ''").unionByName(
        whole.withColumn("attributes", F.lit("")), allowMissingColumns=True)
