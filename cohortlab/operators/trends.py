"""Movement over time: change since treatment start, and drift of the control measurements.

Percentages have 4 decimals, so sums are taken over whole numbers and divided
once: equal means are equal to the last digit, whatever the order of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.constants import ALPHA, CONTROL_SUBJECT, RESPONDER_COHORT, RESPONSE_VALUES
from cohortlab.functions.expressions import percent_of
from cohortlab.operators import quality, sheet, stats
from cohortlab.operators.running import running
from cohortlab.operators.sizing import materialize

SCALE = 10_000

TIME = "time_from_treatment_start"


def _whole(percentage: str):
    return F.round(F.col(percentage) * SCALE).cast("long")


def subject_changes(cohort: DataFrame) -> DataFrame:
    """Per subject, population and later timepoint: the mean percentage minus that at time 0.

    The change is one division of whole numbers, so equal changes are equal
    doubles as long as a subject has fewer than about 90,000 samples at a
    timepoint. It is NULL where either mean is missing.
    """
    visits = (cohort.where(F.col(TIME) >= 0).groupBy("subject", "response", "population", TIME)
              .agg(F.sum(_whole("percentage")).cast("double").alias("s"),
                   F.count("percentage").cast("double").alias("n")))
    # After the aggregate a subject has one row per timepoint, however many samples it has.
    w = Window.partitionBy("subject", "response", "population")
    at_start = F.col(TIME) == 0
    s0, n0 = (F.max(F.when(at_start, F.col(c))).over(w).alias(f"{c}0") for c in "sn")
    change = F.when((F.col("n") > 0) & (F.col("n0") > 0),
                    (F.col("s") * F.col("n0") - F.col("s0") * F.col("n"))
                    / (F.col("n") * F.col("n0") * SCALE))
    return (visits.select("*", s0, n0).where(F.col(TIME) > 0)
            .select("subject", "response", "population", TIME, change.alias("change")))


def change_from_baseline(cohort: DataFrame, populations: DataFrame,
                         alpha: float = ALPHA) -> DataFrame:
    """Per later timepoint and population: both arms' median change and the Mann-Whitney test.

    Every timepoint of the cohort is reported; subjects without a change at a
    timepoint are left out there.
    """
    hist = materialize(stats.arm_histogram(subject_changes(cohort), [TIME, "population"], "change"))
    times = hist.select(TIME).distinct()
    tests = stats.arm_tests(hist.where(F.col("value").isNotNull()), populations, [TIME], times)
    return tests.select(
        TIME, "population", "n_responders", "n_non_responders",
        F.col("median_responder").alias("median_change_responder"),
        F.col("median_non_responder").alias("median_change_non_responder"), "p_value",
        F.coalesce(F.col("p_value") < alpha, F.lit(False)).alias("significant"), "population_id")


def control_drift(raw: DataFrame, sheet_files: DataFrame,
                  control: str = CONTROL_SUBJECT) -> DataFrame:
    """Per delivered file and population: how far the control's mean lies from its usual level.

    The deviation counts standard deviations of the file means, each file
    weighing the same; it is NULL with fewer than two files or when all means
    are equal. Repeated lines of a file count once.
    """
    rows = (sheet.passing_rows(raw, check_subjects=False).where(F.col("subject") == control)
            .dropDuplicates(["source_file", "line_no"]))
    shares = sheet.long_rows(rows, ["source_file"]).withColumn(
        "percentage", percent_of("count", "total_count"))
    means = materialize(
        shares.groupBy("source_file", "population")
        .agg(F.count("percentage").alias("n_samples"), F.sum(_whole("percentage")).alias("s"))
        .where(F.col("n_samples") > 0)
        .select("source_file", "population", "n_samples",
                (F.col("s") / (F.col("n_samples") * SCALE)).alias("mean_percentage")))
    m = F.col("mean_percentage")
    usual = means.groupBy("population").agg(
        F.avg(m).alias("_m"), F.when(F.min(m) < F.max(m), F.stddev_samp(m)).alias("_s"))
    labs = sheet_files.select("source_file", "lab_site")
    return (means.join(usual, "population").join(labs, "source_file", "left")
            .select("source_file", "population", "lab_site", "n_samples", "mean_percentage",
                    ((m - F.col("_m")) / F.col("_s")).alias("deviation")))


def control_adjusted(rows: DataFrame, sheet_files: DataFrame, names: Sequence[str],
                     control: str = CONTROL_SUBJECT) -> DataFrame:
    """Each row's percentages against those of the last control row before it at its lab.

    rows: one parsed sheet row per sample. Within a lab, rows follow one another
    by their file's export time, file and line. All subjects but the control are
    returned, one row per population; without an earlier control, or when the
    row's file is not listed, its columns are NULL.
    """
    total = sum((F.col(p) for p in names), F.lit(0))
    shares = F.array(*(percent_of(F.col(p), total) for p in names))
    labs = quality.named_labs(sheet_files).select("source_file", "lab", "exported_at")
    is_control = F.coalesce(F.col("subject") == control, F.lit(False))
    placed = rows.join(labs, "source_file", "left").select(
        "sample", "lab", "exported_at", "source_file", "line_no", is_control.alias("_control"), shares.alias("own"),
        F.when(is_control & (total > 0) & F.col("lab").isNotNull(),
               F.struct(F.col("sample").alias("control_sample"), shares.alias("shares"))).alias("_measured"))
    order = ["exported_at", "source_file", "line_no", "sample"]
    latest = running(placed, ["lab"], order, "_measured", "last", "_latest").where(~F.col("_control"))
    each = F.arrays_zip(F.array(*map(F.lit, names)).alias("population"), F.col("own").alias("percentage"),
                        F.coalesce("_latest.shares", F.array_repeat(F.lit(None).cast("double"), len(names)))
                        .alias("control_percentage"))
    return (latest.select("sample", "_latest.control_sample", F.inline(each))
            .select("sample", "population", "percentage", "control_sample", "control_percentage",
                    ((_whole("percentage") - _whole("control_percentage")) / SCALE).alias("difference")))


def corrections(passing: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per sample and population: arm and percentage in its first and its last delivery.

    The arm is NULL where that delivery lies outside the responder cohort.
    """
    columns = ["response", "condition", "treatment", "sample_type", *names]
    key = F.struct(*[F.col(k) for k in sheet.ORDER_KEY])
    row = F.struct(*[F.col(c) for c in columns])
    # Most samples have one row, so combining before the shuffle would only sort every row once more.
    ends = (passing.where(F.col("sample").isNotNull()).select("sample", *dict.fromkeys([*columns, *sheet.ORDER_KEY]))
            .repartition("sample").groupBy("sample")
            .agg(F.min_by(row, key).alias("before"), F.max_by(row, key).alias("after")))
    total = {w: sum((F.col(f"{w}.{p}") for p in names), F.lit(0)) for w in ("before", "after")}
    shares = F.array(*[F.struct(F.lit(p).alias("population"), *[
        percent_of(F.col(f"{w}.{p}"), total[w]).alias(f"percentage_{w}") for w in total])
        for p in names])
    return ends.select(*[_arm(w).alias(f"arm_{w}") for w in total], F.inline(shares))


def _arm(which: str):
    inside = F.col(f"{which}.response").isin(*RESPONSE_VALUES)
    for name, value in RESPONDER_COHORT.items():
        inside = inside & (F.col(f"{which}.{name}") == value)
    return F.when(inside, F.col(f"{which}.response"))
