"""Per-sample composition: totals, relative frequencies and the analysis table.

Plan shape: totals come from a window partitioned by sample over the fact
table (one shuffle on sample_id), before any population or cohort filter.
The sample metadata (samples ⋈ subjects ⋈ projects) is joined afterwards on
sample_id, so the window's hash partitioning is reused by the join and
cohort predicates on metadata columns reach the dimension scans.
The subject join runs on the sample table, which is one fifth of the fact
rows; adaptive execution splits the hot QC subject's partition there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.expressions import percent_of

FREQUENCY_COLUMNS = ["sample", "total_count", "population", "count", "percentage"]

ANALYSIS_COLUMNS = ["sample", "subject", "project", "condition", "sex", "response", "treatment",
                    "sample_type", "time_from_treatment_start", "population", "count",
                    "total_count", "percentage"]


def sample_totals(counts: DataFrame) -> DataFrame:
    """One row per sample with the exact sum of its counts (zero totals kept)."""
    return counts.groupBy("sample_id").agg(F.sum("count").cast("long").alias("total_count"))


def with_sample_totals(counts: DataFrame) -> DataFrame:
    """Each count row with its sample's total over all its rows."""
    w = Window.partitionBy("sample_id")
    return counts.withColumn("total_count", F.sum("count").over(w).cast("long"))


def relative_frequencies(counts: DataFrame, populations: DataFrame) -> DataFrame:
    """Each count as a percentage of its sample's total, rounded half up to 4 decimals.

    Totals sum every count row of the sample, before the population lookup;
    rows whose population is not declared are dropped after that.
    """
    pops = populations.select("population_id", F.col("population_name").alias("population"))
    totals = with_sample_totals(counts.select("sample_id", "population_id", "count"))
    return (totals.join(pops, "population_id", "inner")
            .select(F.col("sample_id").alias("sample"), "total_count", "population", "count",
                    percent_of("count", "total_count").alias("percentage")))


def sample_metadata(projects: DataFrame, subjects: DataFrame, samples: DataFrame) -> DataFrame:
    """One row per stored sample whose subject and project exist, with their attributes."""
    proj = projects.select("project_id", F.col("project_name").alias("project"))
    subj = subjects.select(F.col("subject_id").alias("subject"), "project_id", "condition",
                           "sex", "response")
    samp = samples.select(F.col("sample_id").alias("sample"), F.col("subject_id").alias("subject"),
                          "treatment", "sample_type", "time_from_treatment_start")
    return (samp.join(subj, "subject", "inner")
            .join(proj, "project_id", "inner")
            .drop("project_id"))


def frequencies_with_metadata(projects: DataFrame, subjects: DataFrame, samples: DataFrame,
                              populations: DataFrame, counts: DataFrame,
                              sample_filter: Column | None = None) -> DataFrame:
    """The analysis table: every relative-frequency row with its sample's attributes.

    sample_filter, a predicate on sample metadata columns (a cohort), is
    applied to the metadata first; the count rows are then reduced to the
    matching samples with a semi join before the totals window. A sample's
    total depends on its own rows only, so this changes no value, and the
    reduction runs before the fact shuffle (map-side when the cohort's
    samples are broadcast, or through a runtime bloom filter otherwise).
    """
    meta = sample_metadata(projects, subjects, samples)
    if sample_filter is not None:
        meta = meta.where(sample_filter)
        counts = counts.join(meta.select(F.col("sample").alias("sample_id")), "sample_id",
                             "left_semi")
    freq = relative_frequencies(counts, populations)
    return freq.join(meta, "sample", "inner").select(*ANALYSIS_COLUMNS)


def analysis_table(tables, sample_filter: Column | None = None) -> DataFrame:
    """frequencies_with_metadata over a TrialTables bundle."""
    return frequencies_with_metadata(tables.projects, tables.subjects, tables.samples,
                                     tables.populations, tables.counts, sample_filter)


def sample_ids(counts: DataFrame, populations: DataFrame) -> DataFrame:
    """Distinct samples that have frequency rows (a count row with a declared population)."""
    pops = populations.select("population_id")
    return (counts.select("sample_id", "population_id")
            .join(pops, "population_id", "left_semi")
            .select(F.col("sample_id").alias("sample")).distinct())


def frequencies_for_samples(frequencies: DataFrame, picked: DataFrame | None) -> DataFrame:
    """Frequency rows of the picked samples; no picked rows means every sample.

    picked is a DataFrame with a string column `sample`. A semi join handles a
    list as long as the data; repeated ids count once and unknown ids add nothing.
    """
    if picked is None or picked.isEmpty():
        return frequencies
    ids = picked.select(F.col("sample").cast("string").alias("sample")).dropna()
    return frequencies.join(ids, "sample", "left_semi")
