"""The report job and the partitioned export of the analysis table.

The report job reads the stored tables once, writes the analysis table as
Parquet into the cluster's shared work folder, and derives every result from
it, each reading only the columns and rows it needs. Results are written as CSV, one folder each,
and replace those of the run before once all of them are complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import cohorts, composition, stats
from cohortlab.operators.sizing import stored
from cohortlab.session import new_work_dir
from cohortlab.sources.store import write_report
from cohortlab.sources.tables import read_trial_tables

REPORT_RESULTS = ("relative_frequencies", "compare_responders", "box_stats", "box_outliers",
                  "baseline_cohort", "samples_per_project", "subjects_by_response",
                  "subjects_by_sex", "cohort_mean_count")


def report_results(tables, analysis: DataFrame) -> dict[str, DataFrame]:
    """Every report result derived from one shared analysis table."""
    freq = analysis.select(*composition.FREQUENCY_COLUMNS)
    responders = cohorts.responder_cohort(analysis)
    baseline = cohorts.baseline_cohort(analysis)
    comparison = stats.order_comparison(stats.compare_arms(responders, tables.populations))
    return {
        "relative_frequencies": freq.orderBy("sample", "population"),
        "compare_responders": comparison.drop("population_id"),
        "box_stats": stats.order_boxes(stats.box_stats(responders), tables.populations),
        "box_outliers": stats.box_outliers(responders).select(
            "sample", "subject", "population", "response", "percentage", "side"),
        "baseline_cohort": baseline.orderBy("sample"),
        "samples_per_project": cohorts.samples_per_project(baseline).orderBy("project"),
        "subjects_by_response": cohorts.subjects_by_response(baseline).orderBy(
            F.desc("n_subjects"), "response"),
        "subjects_by_sex": cohorts.subjects_by_sex(baseline).orderBy(F.desc("n_subjects"), "sex"),
        "cohort_mean_count": cohorts.cohort_mean_count(analysis),
    }


def run_report(spark: SparkSession, tables_root: str, out_root: str) -> DataFrame:
    """Compute and write every result; one row per result with the rows written."""
    tables = read_trial_tables(spark, tables_root)
    analysis = stored(composition.analysis_table(tables), "analysis")
    counts = write_report(spark, out_root, report_results(tables, analysis))
    rows = [(name, counts[name]) for name in REPORT_RESULTS]
    return spark.createDataFrame(rows, "result string, n_rows long")


def export_by_project(spark: SparkSession, tables_root: str, out_path: str) -> DataFrame:
    """Write the analysis table partitioned by project, replacing only the written partitions.

    Writers take equal ranges of (project, sample), so a project has as many as
    its share of the rows calls for.
    Returns, per project, the rows written and the distinct samples, read back
    from the dataset.
    """
    analysis = composition.analysis_table(read_trial_tables(spark, tables_root))
    (analysis.repartitionByRange("project", "sample").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("project").parquet(out_path))
    projects = analysis.select("project").distinct()
    # With its schema given, a project named 001 stays text.
    back = spark.read.schema(analysis.schema).parquet(out_path).join(projects, "project", "left_semi")
    return back.groupBy("project").agg(F.count(F.lit(1)).alias("n_rows"),
                                       F.count_distinct("sample").alias("n_samples"))


def report_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """run_report into out_root (default: a new folder under the shared checkpoint root)."""
    return run_report(spark, root, out_root or new_work_dir(spark, "report"))


def frequencies_by_project_export(spark: SparkSession, root: str,
                                  out_path: str | None = None) -> DataFrame:
    """export_by_project into out_path (default: a new folder under the checkpoint root)."""
    return export_by_project(spark, root, out_path or new_work_dir(spark, "export"))
