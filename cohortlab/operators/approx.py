"""Bounded-memory approximations for cohorts too large to summarise exactly.

Quantiles use Spark's percentile_approx (a Greenwald-Khanna sketch merged
map-side) with accuracy 10,000, i.e. a rank error of at most n / 10,000,
inside the promised 0.001 * n. Distinct counts use HyperLogLog++ at 1%
relative standard error. The binned Mann-Whitney treats values within one
bin as ties, so the histogram (and every window partition) is bounded by the
number of bins whatever the value precision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.constants import RESPONSE_VALUES
from cohortlab.operators import stats
from cohortlab.operators.sizing import materialize

QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def approx_arm_medians(cohort: DataFrame, keys: Sequence[str] = ("population", "response"),
                       value_col: str = "percentage",
                       accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact n and a sketched median per group of non-NULL values."""
    rows = cohort.where(F.col(value_col).isNotNull())
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value_col, 0.5, accuracy).cast("double").alias("approx_median"))


def approx_box_stats(cohort: DataFrame, keys: Sequence[str] = ("population", "response"),
                     value_col: str = "percentage",
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Sketched quartiles; whiskers and outlier counts exact on the data given them."""
    return stats.box_stats(cohort, keys, value_col, approx_accuracy=accuracy)


def approx_distinct_subjects(analysis: DataFrame, rsd: float = DISTINCT_RSD,
                             dimensions: Sequence[str] = ("project", "condition")) -> DataFrame:
    """Estimated distinct subjects per value of each dimension, stacked."""
    out = None
    for dim in dimensions:
        part = (analysis.groupBy(F.col(dim).alias("value"))
                .agg(F.approx_count_distinct("subject", rsd).alias("approx_subjects"))
                .select(F.lit(dim).alias("dimension"), "value", "approx_subjects"))
        out = part if out is None else out.unionByName(part)
    return out


def approx_mann_whitney(cohort: DataFrame, populations: DataFrame, bin_width: float = 0.01,
                        value_col: str = "percentage", arm_col: str = "response",
                        arms: Sequence[str] = RESPONSE_VALUES) -> DataFrame:
    """Mann-Whitney on binned values: ranks from bin counts, ties corrected per bin.

    Values are snapped down to multiples of bin_width before ranking, so the
    statistic is that of a coarsened variable (pairs within a bin count as
    ties). p is the normal approximation with tie and continuity corrections.
    """
    binned = cohort.withColumn("_bin", F.floor(F.col(value_col) / F.lit(bin_width))
                               * F.lit(bin_width))
    hist = materialize(stats.arm_histogram(binned, ["population"], "_bin", arm_col, arms))
    summary = stats.with_tests(stats.rank_summary(hist, ["population"]), max_exact_arm=-1)
    n_bins = hist.where(F.col("value").isNotNull()).groupBy("population").agg(
        F.count(F.lit(1)).alias("n_bins"))
    pops = populations.select("population_id", F.col("population_name").alias("population"))
    has = (F.col("n1") > 0) & (F.col("n2") > 0)
    return (pops.join(summary, "population", "left").join(n_bins, "population", "left")
            .fillna(0, subset=["n1", "n2", "n_bins"])
            .select("population", "n1", "n2", F.col("n_bins").cast("long").alias("n_bins"),
                    F.when(has, F.col("u1")).alias("u1"), F.when(has, F.col("z")).alias("z"),
                    F.col("p_asymptotic").alias("p_value"), "population_id"))
