"""Jobs over the raw count sheet: parsing, quality, versions and normalisation.

Each job takes a SparkSession and the folder holding count_sheet (and
sheet_files) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.constants import METADATA_COLUMNS, POPULATIONS, RESPONDER_COHORT
from cohortlab.functions.expressions import percent_of
from cohortlab.operators import cohorts, quality, sheet, stats, trends
from cohortlab.operators.dependencies import dependencies
from cohortlab.operators.sizing import materialize, stored
from cohortlab.session import checkpoint_root, new_work_dir
from cohortlab.sources.store import VersionedStore, write_csv
from cohortlab.sources.tables import read_count_sheet, read_sheet_files


def parse_count_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Typed sheet rows: tokens to NULL, numbers truncated, unparseable fields listed."""
    return sheet.parse_count_sheet(read_count_sheet(spark, root))


def quarantine_sheet_rows(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Every sheet row that must not load, with the first rule it breaks, as written to the quarantine.

    store_root names the quarantine (default: a new folder under the checkpoint root).
    """
    quarantine = VersionedStore(spark, store_root or new_work_dir(spark, "quarantine"))
    quarantine.write({"rows": sheet.quarantine_rows(read_count_sheet(spark, root))})
    return quarantine.read()["rows"]


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts per rule and column, in the order the loader checks them."""
    return quality.quality_report(read_count_sheet(spark, root))


def missing_columns(spark: SparkSession, root: str) -> DataFrame:
    """Required sheet columns absent from the input, sorted by name."""
    return quality.missing_columns_report(read_count_sheet(spark, root))


def duplicate_samples(spark: SparkSession, root: str) -> DataFrame:
    """Sample ids delivered more than once: rows, versions, files, landing span."""
    return quality.duplicate_samples(read_count_sheet(spark, root))


def domain_violations(spark: SparkSession, root: str) -> DataFrame:
    """Sex and response values outside their allowed sets, with row counts."""
    return quality.domain_violations(read_count_sheet(spark, root))


def bad_count_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct missing, unparseable or negative count texts per population."""
    return quality.bad_count_values(read_count_sheet(spark, root))


def subject_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Subjects whose project, condition, age, sex or response disagree across rows."""
    return quality.subject_conflicts(read_count_sheet(spark, root))


def near_miss_values(spark: SparkSession, root: str) -> DataFrame:
    """Values that equal a canonical category only after case, width or space folding."""
    return quality.near_miss_values(read_count_sheet(spark, root))


def file_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: rows versus declared lines, repeats and arrival lag."""
    return quality.file_completeness(read_sheet_files(spark, root), read_count_sheet(spark, root))


def sample_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Change log of re-sent samples: which fields each later delivery changed."""
    return quality.sample_revisions(read_count_sheet(spark, root))


def _loadable(spark: SparkSession, root: str) -> DataFrame:
    return sheet.loadable_rows(read_count_sheet(spark, root))


def dim_projects(spark: SparkSession, root: str) -> DataFrame:
    """Project dimension of the loadable rows, ids in name order."""
    return sheet.dim_projects(_loadable(spark, root))


def dim_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Subject dimension of the loadable rows, attributes from each subject's first row."""
    rows = _loadable(spark, root)
    return sheet.dim_subjects(rows, sheet.dim_projects(rows))


def dim_samples(spark: SparkSession, root: str) -> DataFrame:
    """Sample dimension of the loadable rows."""
    return sheet.dim_samples(_loadable(spark, root))


def dim_populations(spark: SparkSession, root: str) -> DataFrame:
    """The declared populations with ids 1..5."""
    return sheet.dim_populations(spark)


def counts_long(spark: SparkSession, root: str) -> DataFrame:
    """The loadable rows' five counts as (sample_id, population_id, count) rows."""
    return sheet.counts_long(_loadable(spark, root))


def sheet_frequencies(current_rows: DataFrame) -> DataFrame:
    """Per-population rows of sheet samples with each row's own total and percentage."""
    keep = ["sample", "subject", "project", "condition", "sex", "response", "treatment",
            "sample_type", "time_from_treatment_start", "landed_at"]
    long = sheet.long_rows(current_rows, keep)
    return long.withColumn("percentage", percent_of("count", "total_count"))


def populations_frame(spark: SparkSession) -> DataFrame:
    """The declared populations as a (population_id, population_name) DataFrame."""
    return sheet.dim_populations(spark, POPULATIONS)


def sheet_comparison_rows(current_rows: DataFrame) -> DataFrame:
    """compare_responders on current sheet rows, unordered, with population_id kept."""
    freq = sheet_frequencies(current_rows)
    cohort = cohorts.responder_cohort(freq, RESPONDER_COHORT)
    return stats.compare_arms(cohort, populations_frame(current_rows.sparkSession))


def sheet_comparison(current_rows: DataFrame) -> DataFrame:
    """compare_responders computed directly on current sheet rows, in comparison order."""
    return stats.order_comparison(sheet_comparison_rows(current_rows)).drop("population_id")


def sheet_to_report(spark: SparkSession, root: str) -> DataFrame:
    """Latest valid sample versions from the raw sheet, through to the responder comparison."""
    current = sheet.loadable_rows(read_count_sheet(spark, root), check_subjects=False)
    return sheet_comparison(current)


def corrections_report(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    """What re-sent samples changed in the responder comparison, per population.

    The comparison from first deliveries is published as CSV, then replaced by
    that from the latest ones at the same path (default: a fixed folder under
    the checkpoint root).
    """
    path = report_path or f"{checkpoint_root(spark).rstrip('/')}/cohortlab-corrected-comparison"
    passing = sheet.passing_rows(read_count_sheet(spark, root), check_subjects=False)
    # Samples outside both reports change nothing.
    ends = stored(trends.corrections(passing, POPULATIONS).where("arm_before IS NOT NULL OR arm_after IS NOT NULL"),
                  "corrections")
    moved = ~F.col("arm_before").eqNullSafe(F.col("arm_after")) | (
        F.col("arm_after").isNotNull()
        & ~F.col("percentage_before").eqNullSafe(F.col("percentage_after")))
    out = populations_frame(spark).select(F.col("population_name").alias("population")).join(
        ends.groupBy("population").agg(F.count_if(moved).alias("n_changed")), "population", "left")
    compared = ("median_responder", "median_non_responder", "p_value", "significant")
    for which in ("before", "after"):
        arms = ends.where(F.col(f"arm_{which}").isNotNull()).select(
            "population", F.col(f"arm_{which}").alias("response"),
            F.col(f"percentage_{which}").alias("percentage"))
        # Computed in full before the published files are touched.
        report = materialize(stats.compare_arms(arms, populations_frame(spark)))
        write_csv(stats.order_comparison(report).drop("population_id").coalesce(1), path)
        out = out.join(report.select("population", *[F.col(c).alias(f"{c}_{which}") for c in compared]),
                       "population")
    return out.select("population", F.coalesce("n_changed", F.lit(0)).alias("n_changed"),
                      *[f"{c}_{w}" for c in compared for w in ("before", "after")])


def control_drift(spark: SparkSession, root: str) -> DataFrame:
    """Deviation of the control subject's composition in each delivered file."""
    return trends.control_drift(read_count_sheet(spark, root), read_sheet_files(spark, root))


def control_adjusted_percentages(spark: SparkSession, root: str) -> DataFrame:
    """Every sample's percentages against the latest earlier control run at the same lab."""
    rows = sheet.loadable_rows(read_count_sheet(spark, root), check_subjects=False)
    return trends.control_adjusted(rows, read_sheet_files(spark, root), POPULATIONS)


def sheet_landing_days(spark: SparkSession, root: str) -> DataFrame:
    """Batch form of the landing-day quality monitor (rows per landing day and rule)."""
    tagged = sheet.tag_row_rules(sheet.parse_rows(read_count_sheet(spark, root)))
    return (tagged.withColumn("rule", F.coalesce("rule", F.lit("ok")))
            .groupBy(F.to_date("landed_at").alias("landed_day"), "rule")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def lab_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """Arrival delay of delivered sheet files per lab and month."""
    return quality.lab_arrival_lag(read_sheet_files(spark, root))


def sheet_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Which columns of the count sheet nearly determine others, and how many rows break that."""
    columns = ["source_file", *METADATA_COLUMNS]
    parsed = sheet.parse_rows(read_count_sheet(spark, root)).select(columns)
    return dependencies(stored(parsed, "dependency-columns"), columns)
