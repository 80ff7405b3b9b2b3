"""Random-intercept model of a population's percentage on the subject's response.

Model, per population: y_ij = b0 + b1 * [response_i = first arm] + u_i + e_ij,
with u_i ~ N(0, s2_u) per subject and e_ij ~ N(0, s2_e) per sample. Samples of
one subject are no longer treated as independent, which is the stricter
alternative to pooling samples as the unit.

Estimation is closed-form from sufficient statistics, so it is three grouped
aggregates rather than an iterative fit:

* s2_e = within-subject sum of squares / (N - k)   (N samples, k subjects);
* s2_u by the method of moments (Henderson's method III for a subject-level
  two-group factor): with SSB the between-subject sum of squares around the
  arm means, E[SSB] = (k - 2) s2_e + (N - sum_arm sum_i n_i^2 / N_arm) s2_u,
  truncated at zero;
* b1 by generalised least squares on subject means with weights
  w_i = 1 / (s2_u + s2_e / n_i); its standard error is sqrt(1/W_a + 1/W_b),
  and the two-sided p uses the normal reference.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.constants import RESPONSE_VALUES
from cohortlab.functions.expressions import erfc


def subject_mixed_model(cohort: DataFrame, populations: DataFrame, value_col: str = "percentage",
                        arm_col: str = "response",
                        arms: Sequence[str] = RESPONSE_VALUES) -> DataFrame:
    """Per population: effect of the first arm, its standard error, p and variance components."""
    a, b = arms
    rows = cohort.where(F.col(value_col).isNotNull() & F.col(arm_col).isin(a, b))
    y = F.col(value_col).cast("double")
    per_subject = rows.groupBy("population", "subject", arm_col).agg(
        F.count(F.lit(1)).cast("double").alias("n_i"), F.avg(y).alias("m_i"),
        F.sum(y * y).alias("ss_i"))
    # within-subject sum of squares of each subject: sum(y^2) - n * mean^2
    per_subject = per_subject.withColumn(
        "sw_i", F.greatest(F.col("ss_i") - F.col("n_i") * F.col("m_i") * F.col("m_i"), F.lit(0.0)))
    per_arm = per_subject.groupBy("population", arm_col).agg(
        F.count(F.lit(1)).alias("k_arm"), F.sum("n_i").alias("n_arm"),
        F.sum(F.col("n_i") * F.col("m_i")).alias("sum_arm"),
        F.sum(F.col("n_i") * F.col("m_i") * F.col("m_i")).alias("sq_arm"),
        F.sum(F.col("n_i") * F.col("n_i")).alias("n2_arm"),
        F.sum("sw_i").alias("sw_arm"))
    per_arm = per_arm.withColumn(
        "ssb_arm", F.col("sq_arm") - F.col("sum_arm") * F.col("sum_arm") / F.col("n_arm"))
    comps = per_arm.groupBy("population").agg(
        F.sum("k_arm").alias("k"), F.sum("n_arm").alias("n"), F.sum("sw_arm").alias("sw"),
        F.sum("ssb_arm").alias("ssb"), F.sum(F.col("n2_arm") / F.col("n_arm")).alias("n2_ratio"),
        F.count(F.lit(1)).alias("n_arms"))
    s2_e = F.when(F.col("n") > F.col("k"), F.col("sw") / (F.col("n") - F.col("k")))
    denom = F.col("n") - F.col("n2_ratio")
    s2_u = F.when((denom > 0) & s2_e.isNotNull(),
                  F.greatest(F.lit(0.0), (F.col("ssb") - (F.col("k") - 2) * s2_e) / denom))
    comps = comps.select("population", "k", "n", "n_arms", s2_e.alias("s2_e"),
                         s2_u.alias("s2_u"))

    weighted = per_subject.join(comps.select("population", "s2_e", "s2_u"), "population")
    # NULL where a population's values do not vary at all.
    w = F.try_divide(F.lit(1.0), F.col("s2_u") + F.col("s2_e") / F.col("n_i"))
    gls = weighted.groupBy("population").agg(
        F.sum(F.when(F.col(arm_col) == a, w)).alias("w_a"),
        F.sum(F.when(F.col(arm_col) == a, w * F.col("m_i"))).alias("wm_a"),
        F.sum(F.when(F.col(arm_col) == b, w)).alias("w_b"),
        F.sum(F.when(F.col(arm_col) == b, w * F.col("m_i"))).alias("wm_b"),
        F.count_if(F.col(arm_col) == a).alias("n_subjects_a"),
        F.count_if(F.col(arm_col) == b).alias("n_subjects_b"))
    est = gls.select(
        "population", "n_subjects_a", "n_subjects_b",
        (F.col("wm_a") / F.col("w_a") - F.col("wm_b") / F.col("w_b")).alias("effect"),
        F.sqrt(1.0 / F.col("w_a") + 1.0 / F.col("w_b")).alias("std_error"))
    z = F.col("effect") / F.col("std_error")
    pops = populations.select("population_id", F.col("population_name").alias("population"))
    out = (pops.join(comps, "population", "left").join(est, "population", "left")
           .withColumn("z", F.when(F.col("std_error") > 0, z))
           .withColumn("p_value", erfc(F.abs(F.col("z")) / math.sqrt(2.0))))
    return out.select(
        "population", F.coalesce("n_subjects_a", F.lit(0)).cast("long").alias("n_subjects_yes"),
        F.coalesce("n_subjects_b", F.lit(0)).cast("long").alias("n_subjects_no"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_samples"),
        F.col("effect").alias("effect_yes_minus_no"), "std_error", "z", "p_value",
        F.col("s2_u").alias("subject_variance"), F.col("s2_e").alias("residual_variance"),
        F.try_divide("s2_u", F.col("s2_u") + F.col("s2_e")).alias("icc"), "population_id")
