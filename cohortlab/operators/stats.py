"""Two-arm comparisons: midranks, Mann-Whitney U tests, medians and box statistics.

Everything starts from a value histogram: rows (groups..., value, n_a, n_b),
where n_a and n_b count the rows of each arm holding that value. With 4-decimal
percentages a population has at most 1,000,001 distinct values, so the
histogram is bounded whatever the input size, and every statistic is an
aggregate over it.

Ranks: a running sum of value counts gives each value's midrank. The window
is partitioned by (groups, bucket), where bucket = floor(value / 0.01) splits
each population's value range into ordered slices; per-bucket
totals turned into prefix offsets make the ranks global again. No window
partition holds a whole population, and no Python code sees fact rows: the
exact test's UDF receives one summary row per group.

Each histogram is checkpointed once into the shared checkpoint folder: it is
small, it feeds several aggregates, and the checkpoint makes the fact-sized
plan beneath it run exactly once. Small derived tables (bucket offsets,
per-group quartiles) are joined without a broadcast hint; adaptive execution
broadcasts them at run time from their measured size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.constants import ALPHA, EXACT_MAX_ARM, RESPONSE_VALUES
from cohortlab.functions.exact import exact_p_udf
from cohortlab.functions.expressions import erfc, round_half_even
from cohortlab.operators.sizing import broadcast_if_small, materialize

# Width of the value buckets that split each rank window (percentage points).
BUCKET_WIDTH = 0.01


# ---------------------------------------------------------------- histogram

def arm_histogram(df: DataFrame, group_cols: Sequence[str], value_col: str = "percentage",
                  arm_col: str = "response", arms: Sequence[str] = RESPONSE_VALUES) -> DataFrame:
    """(groups..., value, n_a, n_b) over the rows of the two arms; NULL values kept.

    The aggregate combines map-side, so a hot group costs one row per task.
    """
    a, b = arms
    arm = F.col(arm_col)
    return (df.where(arm.isin(a, b))
            .groupBy(*group_cols, F.col(value_col).alias("value"))
            .agg(F.count_if(arm == a).alias("n_a"), F.count_if(arm == b).alias("n_b")))


def running_counts(hist: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add `k` (rows with the value), `upto_a` and `upto_b` to the histogram rows.

    upto_a and upto_b count each arm's rows up to and including the value, in
    the order of its group, NULL values last. Values are cut into ordered
    buckets of width 0.01; each bucket is summed by its own window partition
    and shifted by the rows of all lower buckets of its group.
    """
    g = list(group_cols)
    h = (hist.withColumn("k", F.col("n_a") + F.col("n_b"))
         .withColumn("_bucket", F.floor(F.col("value") / F.lit(BUCKET_WIDTH)).cast("long")))
    per_bucket = h.groupBy(*g, "_bucket").agg(F.sum("n_a").alias("_a"), F.sum("n_b").alias("_b"))
    wb = Window.partitionBy(*g).orderBy(F.asc_nulls_last("_bucket")).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *g, "_bucket", *[F.coalesce(F.sum(f"_{x}").over(wb), F.lit(0)).alias(f"_below_{x}")
                         for x in "ab"])
    wv = Window.partitionBy(*g, "_bucket").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    summed = h.select("*", *[F.sum(f"n_{x}").over(wv).alias(f"_in_{x}") for x in "ab"])
    joined = _join_on(summed, offsets, g + ["_bucket"])
    return joined.select(*hist.columns, "k", *[
        (F.col(f"_below_{x}") + F.col(f"_in_{x}")).alias(f"upto_{x}") for x in "ab"])


def midranks(hist: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """The running counts plus `midrank` = (rows below the value) + (k + 1) / 2, both arms pooled.

    Rows with a NULL value are kept with a NULL midrank.
    """
    upto = (F.col("upto_a") + F.col("upto_b")).cast("double")
    midrank = upto - (F.col("k") - 1).cast("double") / 2.0
    return running_counts(hist, group_cols).withColumn(
        "midrank", F.when(F.col("value").isNotNull(), midrank))


def _join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"):
    """Equi-join on keys where NULL matches NULL."""
    if not keys:
        raise ValueError("a join needs at least one key")
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    return out.drop(*[f"_r_{k}" for k in keys])


# ---------------------------------------------------------------- summaries

def rank_summary(hist: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per group: arm sizes, U1, tie term, largest tie and exact arm medians.

    rows_a/rows_b count every row of the arm, NULL values included; n1/n2 count
    the non-NULL values the test uses. A median is the mean of the two values
    at which the arm's running count reaches its middle, so no task holds an
    arm's values.
    """
    g = list(group_cols)
    present = F.col("value").isNotNull()
    sizes = hist.groupBy(*g).agg(
        F.sum("n_a").cast("long").alias("rows_a"), F.sum("n_b").cast("long").alias("rows_b"),
        F.sum(F.when(~present, F.col("n_a") + F.col("n_b")).otherwise(0)).cast("long").alias("null_rows"),
        F.sum(F.when(present, F.col("n_a")).otherwise(0)).cast("long").alias("n1"),
        F.sum(F.when(present, F.col("n_b")).otherwise(0)).cast("long").alias("n2"))
    ranked = _join_on(midranks(hist, g), sizes, g)
    kd = F.col("k").cast("double")

    def reached(upto: str, n: str, odd: int):
        middle = F.when((2 * F.col(upto) >= F.col(n) + odd) & (F.col(n) > 0), F.col("value"))
        return F.min(middle)

    # Positions ceil(n / 2) and floor(n / 2) + 1: upto >= n / 2 and upto >= (n + 1) / 2.
    medians = [((reached(f"upto_{x}", n, 0) + reached(f"upto_{x}", n, 1)) / 2.0).alias(f"median_{x}")
               for x, n in (("a", "n1"), ("b", "n2"))]
    out = ranked.groupBy(*g, *[c for c in sizes.columns if c not in g]).agg(
        F.sum(F.col("n_a").cast("double") * F.col("midrank")).alias("_r1"),
        F.sum(F.when(present, kd * kd * kd - kd)).alias("ties"),
        F.max(F.when(present, F.col("k"))).alias("max_tie"), *medians)
    n1 = F.col("n1").cast("double")
    return out.withColumn("u1", F.col("_r1") - n1 * (n1 + 1) / 2.0).drop("_r1")


def _asymptotic(n1: Column, n2: Column, u1: Column, ties: Column):
    """(z, p) of the normal approximation with tie and continuity corrections."""
    a, b = n1.cast("double"), n2.cast("double")
    n = a + b
    sd = F.sqrt(a * b / 12.0 * (n + 1.0 - ties / (n * (n - 1.0))))
    both = (n1 > 0) & (n2 > 0)
    z = F.when(both & (sd > 0), (F.abs(u1 - a * b / 2.0) - 0.5) / sd)
    p = (F.when(~both, F.lit(None).cast("double"))
         .when(sd > 0, F.least(F.lit(1.0), erfc(z / math.sqrt(2.0))))
         .otherwise(F.lit(1.0)))
    return z, p


def with_tests(summary: DataFrame, max_exact_arm: int = EXACT_MAX_ARM) -> DataFrame:
    """Add z, the asymptotic p, the chosen method and its p to a rank summary."""
    n1, n2 = F.col("n1"), F.col("n2")
    both = (n1 > 0) & (n2 > 0)
    z, p_asym = _asymptotic(n1, n2, F.col("u1"), F.col("ties"))
    exact = both & ((n1 <= max_exact_arm) | (n2 <= max_exact_arm)) & (F.col("max_tie") <= 1)
    # The UDF runs for every row, so rows not taking the exact path get NULL input.
    p_exact = exact_p_udf(F.when(exact, n1), F.when(exact, n2), F.when(exact, F.col("u1")))
    return (summary.withColumn("z", z).withColumn("p_asymptotic", p_asym)
            .withColumn("method", F.when(exact, F.lit("exact"))
                        .when(both, F.lit("asymptotic")))
            .withColumn("p_method", F.when(exact, p_exact).otherwise(F.col("p_asymptotic"))))


# ---------------------------------------------------------------- frames

def population_frame(populations: DataFrame) -> list:
    """The declared populations (id, name) in id order: one per count column of a sheet."""
    rows = populations.select("population_id", "population_name").collect()
    return sorted(((int(r[0]), r[1]) for r in rows), key=lambda t: t[0])


def _frame(spark_df: DataFrame, groups: DataFrame | None, pops: list) -> DataFrame:
    """Every (group, population) pair that must appear in a comparison."""
    spark = spark_df.sparkSession
    pop_df = spark.createDataFrame(pops, "population_id long, population string")
    if groups is None:
        return pop_df
    arr = F.array(*[F.struct(F.lit(i).cast("long").alias("population_id"),
                             F.lit(n).alias("population")) for i, n in pops])
    return (groups.select("*", F.explode(arr).alias("_p"))
            .select(*groups.columns, "_p.population_id", "_p.population"))


def _summaries(hist: DataFrame, group_cols: Sequence[str], pops: list,
               groups: DataFrame | None) -> DataFrame:
    keys = list(group_cols) + ["population"]
    summary = with_tests(rank_summary(hist, keys))
    frame = _frame(hist, groups, pops)
    out = _join_on(frame, summary, keys, "left")
    return out.fillna(0, subset=["rows_a", "rows_b", "null_rows", "n1", "n2"])


# ---------------------------------------------------------------- public operators

def midrank_table(cohort: DataFrame, value_col: str = "percentage", arm_col: str = "response",
                  arms: Sequence[str] = RESPONSE_VALUES) -> DataFrame:
    """One row per (population, distinct value): arm counts and pooled midrank."""
    hist = arm_histogram(cohort, ["population"], value_col, arm_col, arms)
    return midranks(hist, ["population"]).where(F.col("value").isNotNull()).select(
        "population", F.col("value").alias(value_col), F.col("n_a").alias("n_yes"),
        F.col("n_b").alias("n_no"), "midrank")


def mann_whitney(cohort: DataFrame, populations: DataFrame, value_col: str = "percentage",
                 arm_col: str = "response", arms: Sequence[str] = RESPONSE_VALUES,
                 group_cols: Sequence[str] = ()) -> DataFrame:
    """Normal-approximation Mann-Whitney per population (and optional groups)."""
    hist = materialize(arm_histogram(cohort, list(group_cols) + ["population"], value_col,
                                     arm_col, arms))
    groups = hist.select(*group_cols).distinct() if group_cols else None
    s = _summaries(hist, group_cols, population_frame(populations), groups)
    has = (F.col("n1") > 0) & (F.col("n2") > 0)
    return s.select(*group_cols, "population", "n1", "n2",
                    F.when(has, F.col("u1")).alias("u1"), F.when(has, F.col("z")).alias("z"),
                    F.col("p_asymptotic").alias("p_value"), "population_id")


def mann_whitney_exact(cohort: DataFrame, populations: DataFrame, value_col: str = "percentage",
                       arm_col: str = "response", arms: Sequence[str] = RESPONSE_VALUES,
                       group_cols: Sequence[str] = ()) -> DataFrame:
    """Mann-Whitney p with the exact distribution for a small, tie-free arm."""
    hist = materialize(arm_histogram(cohort, list(group_cols) + ["population"], value_col,
                                     arm_col, arms))
    groups = hist.select(*group_cols).distinct() if group_cols else None
    s = _summaries(hist, group_cols, population_frame(populations), groups)
    has = (F.col("n1") > 0) & (F.col("n2") > 0)
    return s.select(*group_cols, "population", "n1", "n2",
                    F.when(has, F.col("u1")).alias("u1"), "method",
                    F.col("p_method").alias("p_value"), "population_id")


def arm_tests(hist: DataFrame, populations: DataFrame, group_cols: Sequence[str] = (),
              groups: DataFrame | None = None) -> DataFrame:
    """Unrounded comparison rows from an arm histogram keyed by (groups..., population, value).

    A NULL value or an empty arm makes method and p_value NULL. groups names
    the groups to report (default: those of the histogram).
    """
    if group_cols and groups is None:
        groups = hist.select(*group_cols).distinct()
    s = _summaries(hist, group_cols, population_frame(populations), groups)
    defined = (F.col("rows_a") > 0) & (F.col("rows_b") > 0) & (F.col("null_rows") == 0)
    return s.select(
        *group_cols, "population",
        F.col("rows_a").alias("n_responders"), F.col("rows_b").alias("n_non_responders"),
        F.col("median_a").alias("median_responder"), F.col("median_b").alias("median_non_responder"),
        F.when(defined, F.col("method")).alias("method"),
        F.when(defined, F.col("p_method")).alias("p_value"), "population_id")


def rounded_tests(tests: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Medians to 2 decimals, p to 4, and significance judged before rounding."""
    return tests.select(*[
        round_half_even(c, 2).alias(c) if c.startswith("median_") else
        round_half_even(c, 4).alias(c) if c == "p_value" else F.col(c) for c in tests.columns],
        F.coalesce(F.col("p_value") < F.lit(alpha), F.lit(False)).alias("significant"))


def compare_from_histogram(hist: DataFrame, populations: DataFrame,
                           group_cols: Sequence[str] = (), alpha: float = ALPHA,
                           groups: DataFrame | None = None) -> DataFrame:
    """Rounded comparison rows from an arm histogram keyed by (groups..., population, value)."""
    out = rounded_tests(arm_tests(hist, populations, group_cols, groups), alpha)
    return out.select(*group_cols, "population", "n_responders", "n_non_responders",
                      "median_responder", "median_non_responder", "p_value", "significant",
                      "population_id")


def compare_arms(cohort: DataFrame, populations: DataFrame, group_cols: Sequence[str] = (),
                 value_col: str = "percentage", arm_col: str = "response",
                 arms: Sequence[str] = RESPONSE_VALUES, alpha: float = ALPHA) -> DataFrame:
    """Per (groups, population): arm sizes, medians, Mann-Whitney p and significance.

    Sizes count NULL values; medians skip them; a NULL value or an empty arm
    makes p NULL and significance false. Every declared population appears for
    every group present in the cohort.
    """
    hist = materialize(arm_histogram(cohort, list(group_cols) + ["population"], value_col,
                                     arm_col, arms))
    return compare_from_histogram(hist, populations, group_cols, alpha)


def order_comparison(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Groups first, then p ascending with NULL last, ties in declared population order."""
    return df.orderBy(*group_cols, F.asc_nulls_last("p_value"), "population_id")


def significant_rows(comparison: DataFrame) -> DataFrame:
    """The comparison rows whose test is significant."""
    return comparison.where(F.col("significant")).select("population", "p_value",
                                                         "population_id")


# ---------------------------------------------------------------- box statistics

BOX_SCALE = 10_000.0


def _box_bounds(hist: DataFrame, values: DataFrame | None, keys: Sequence[str],
                approx_accuracy: int | None):
    """Quartiles and fences per group on scaled whole values (exact in doubles).

    Exact quartiles come from the value histogram; sketched ones from the
    values themselves (the sketch takes no frequencies).
    """
    if approx_accuracy is None:
        q = hist.groupBy(*keys).agg(
            F.sum("k").cast("long").alias("n"),
            F.percentile(F.col("s"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)),
                         F.col("k")).alias("_q"))
    else:
        q = values.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(F.col("s"), [0.25, 0.5, 0.75], approx_accuracy).alias("_q"))
    q = q.select(*keys, "n", F.col("_q")[0].cast("double").alias("q1"),
                 F.col("_q")[1].cast("double").alias("med"),
                 F.col("_q")[2].cast("double").alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return (q.withColumn("lo_fence", F.col("q1") - 1.5 * iqr)
            .withColumn("hi_fence", F.col("q3") + 1.5 * iqr))


def _scaled(cohort: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    return (cohort.where(F.col(value_col).isNotNull())
            .select(*keys, F.round(F.col(value_col) * BOX_SCALE).cast("long").alias("s")))


def _scaled_histogram(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    return values.groupBy(*keys, "s").agg(F.count(F.lit(1)).alias("k"))


def box_stats(cohort: DataFrame, keys: Sequence[str] = ("population", "response"),
              value_col: str = "percentage", approx_accuracy: int | None = None) -> DataFrame:
    """Quartiles, Tukey whiskers (1.5 IQR) and outlier counts per group.

    Values are scaled to whole numbers (percentages carry 4 decimals), so the
    interpolated quartiles and the fences are exact and comparisons at the
    fence are decided exactly. Everything is computed from a histogram of the
    scaled values, which is bounded by the distinct values per group. With
    approx_accuracy the quartiles come from a bounded-memory sketch of the
    values, while whiskers and outliers stay exact.
    """
    keys = list(keys)
    values = _scaled(cohort, keys, value_col)
    hist = materialize(_scaled_histogram(values, keys))
    # Stored, so that the whiskers use the very quartiles that are returned.
    bounds = materialize(_box_bounds(hist, values, keys, approx_accuracy))
    s = F.col("s").cast("double")
    joined = _join_on(hist, bounds, keys)
    beyond = (s < F.col("lo_fence")) | (s > F.col("hi_fence"))
    agg = joined.groupBy(*keys).agg(
        F.max(F.when(s <= F.col("hi_fence"), s)).alias("_hi"),
        F.min(F.when(s >= F.col("lo_fence"), s)).alias("_lo"),
        F.coalesce(F.sum(F.when(beyond, F.col("k"))), F.lit(0)).cast("long").alias("n_outliers"))
    out = _join_on(bounds, agg, keys)
    return out.select(
        *keys, "n", (F.col("q1") / BOX_SCALE).alias("q1"), (F.col("med") / BOX_SCALE).alias("median"),
        (F.col("q3") / BOX_SCALE).alias("q3"),
        (F.least(F.col("q1"), F.col("_lo")) / BOX_SCALE).alias("lower_whisker"),
        (F.greatest(F.col("q3"), F.col("_hi")) / BOX_SCALE).alias("upper_whisker"),
        "n_outliers")


def box_outliers(cohort: DataFrame, keys: Sequence[str] = ("population", "response"),
                 value_col: str = "percentage",
                 row_cols: Sequence[str] = ("sample", "subject")) -> DataFrame:
    """Rows strictly beyond the whiskers of their group, with side low or high.

    A value is beyond the upper whisker exactly when it exceeds Q3 + 1.5 IQR
    (the whisker is the largest value within that fence), and likewise below.
    The fences come from the checkpointed value histogram; the rows are then
    read once and joined to the per-group fences.
    """
    keys = list(keys)
    rows = cohort.where(F.col(value_col).isNotNull()).select(
        *row_cols, *keys, value_col, F.round(F.col(value_col) * BOX_SCALE).cast("long").alias("s"))
    hist = materialize(_scaled_histogram(rows.select(*keys, "s"), keys))
    # One row per group: the rows stay where they are, however large a group is.
    bounds = broadcast_if_small(materialize(_box_bounds(hist, None, keys, None)))
    s = F.col("s").cast("double")
    side = F.when(s < F.col("lo_fence"), F.lit("low")).when(s > F.col("hi_fence"), F.lit("high"))
    return (_join_on(rows, bounds, keys).withColumn("side", side)
            .where(F.col("side").isNotNull())
            .select(*row_cols, *keys, value_col, "side"))


def order_boxes(df: DataFrame, populations: DataFrame, arms: Sequence[str] = RESPONSE_VALUES):
    """Declared population order, then the first arm before the second."""
    pops = populations.select("population_id", F.col("population_name").alias("population"))
    arm_rank = F.array_position(F.array(*[F.lit(a) for a in arms]), F.col("response"))
    return df.join(pops, "population", "left").orderBy("population_id", arm_rank).drop(
        "population_id")
