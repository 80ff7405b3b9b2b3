"""Raw count sheets: parsing, row rules, latest versions and normalisation.

A count sheet arrives as text. Parsing selects the fifteen sheet columns by
name, turns missing tokens into NULL and numbers into whole values, and lists
the fields that do not parse. Row rules tag each row with the first rule it
breaks; the remaining rows are loadable, and for each sample the latest
delivery wins. All steps are column expressions or map-side-combining
aggregates keyed by sample or subject; the hot QC subject is handled by
partial aggregation (conflict check) and adaptive skew joins (join back).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.constants import (METADATA_COLUMNS, NUMERIC_COLUMNS, POPULATIONS, REQUIRED_FIELDS,
                                 RESPONSE_VALUES, SEX_VALUES, SHEET_COLUMNS, SUBJECT_ATTRIBUTES)
from cohortlab.functions.expressions import (array_of_names, first_match, is_negative, null_tokens,
                                             whole_number)
from cohortlab.operators.sizing import broadcast_if_small, materialize, stored

ORDER_KEY = ("landed_at", "source_file", "line_no")
PARSED_COLUMNS = ["source_file", "line_no", *SHEET_COLUMNS, "landed_at", "bad_fields"]

# Rule names in the order a row is checked; the first broken rule is reported.
ROW_RULES = ("null_sample", "null_subject", "bad_sex", "bad_response", "unparseable",
             "missing_count", "negative_count", "missing_field", "negative_age")
SUBJECT_CONFLICT = "subject_conflict"


def missing_columns(sheet: DataFrame, required: Sequence[str] = SHEET_COLUMNS) -> list[str]:
    """Required column names (exact, case-sensitive) absent from the sheet, sorted."""
    present = set(sheet.columns)
    return sorted(c for c in required if c not in present)


def _text(sheet: DataFrame, name: str):
    if name in sheet.columns:
        return F.col(name).cast("string")
    return F.lit(None).cast("string")


def parse_rows(sheet: DataFrame, populations: Sequence[str] = POPULATIONS, kept: Sequence[str] = ()) -> DataFrame:
    """Parsed sheet rows plus `_negative` (count columns whose number is below zero).

    Absent sheet columns read as NULL so the other checks still run; the
    quality report names them. The parse is staged (clean text, then the whole
    number, then the flags) so that every field is matched and converted once
    per row. populations names the count columns, kept those to take over unread.
    """
    keep = [F.col("source_file"), F.col("line_no").cast("long").alias("line_no"),
            F.col("landed_at"), *map(F.col, kept)]
    columns = [*METADATA_COLUMNS, *populations]
    numeric = [c for c in columns if c in NUMERIC_COLUMNS or c in populations]
    cleaned = sheet.select(*keep, *[null_tokens(_text(sheet, c)).alias(f"_t_{c}") for c in columns])
    typed = cleaned.select("*", *[
        (whole_number(f"_t_{c}") if c in numeric else F.col(f"_t_{c}")).alias(c) for c in columns])
    # bad_fields lists fields in sheet column order.
    bad = [(c, F.col(f"_t_{c}").isNotNull() & F.col(c).isNull()) for c in numeric]
    negative = [(c, is_negative(f"_t_{c}")) for c in populations]
    # As a generated row, so that filters on the result don't repeat the parse inside them.
    return typed.select(F.inline(F.array(F.struct(
        "source_file", "line_no", *columns, "landed_at", *kept, array_of_names(bad).alias("bad_fields"),
        array_of_names(negative).alias("_negative")))))


def parse_count_sheet(sheet: DataFrame) -> DataFrame:
    """Typed sheet rows: missing tokens to NULL, whole numbers truncated, bad fields listed."""
    return parse_rows(sheet).select(*PARSED_COLUMNS)


def _row_rule_conditions(panel: Sequence[str]):
    c = F.col
    counts_null = None
    for p in POPULATIONS:
        counts_null = c(p).isNull() if counts_null is None else counts_null | c(p).isNull()
    for p in panel:
        counts_null = counts_null | (F.array_contains("panel", p) & c(p).isNull())
    fields_null = None
    for f in REQUIRED_FIELDS:
        fields_null = c(f).isNull() if fields_null is None else fields_null | c(f).isNull()
    return [
        ("null_sample", c("sample").isNull()),
        ("null_subject", c("subject").isNull()),
        ("bad_sex", c("sex").isNotNull() & ~c("sex").isin(*SEX_VALUES)),
        ("bad_response", c("response").isNotNull() & ~c("response").isin(*RESPONSE_VALUES)),
        ("unparseable", F.size("bad_fields") > 0),
        ("missing_count", counts_null),
        ("negative_count", F.size("_negative") > 0),
        ("missing_field", fields_null),
        ("negative_age", c("age") < 0),
    ]


def tag_row_rules(parsed: DataFrame, panel: Sequence[str] = ()) -> DataFrame:
    """Add `rule`: the first row rule broken (subject conflicts not yet checked).

    panel names count columns that only some sheets have; a row's own `panel`
    lists those that it must fill.
    """
    return parsed.withColumn("rule", first_match(_row_rule_conditions(panel)))


def subject_conflict_flags(rows: DataFrame, attributes: Sequence[str] = SUBJECT_ATTRIBUTES):
    """Subjects whose attributes take two or more distinct non-NULL values.

    min != max over non-NULL values is exactly "two or more distinct values",
    and it combines map-side, so the hot subject costs one row per task.
    """
    aggs = [(F.min(a) != F.max(a)).alias(f"_c_{a}") for a in attributes]
    per_subject = rows.where(F.col("subject").isNotNull()).groupBy("subject").agg(*aggs)
    any_conflict = None
    for a in attributes:
        flag = F.coalesce(F.col(f"_c_{a}"), F.lit(False))
        any_conflict = flag if any_conflict is None else any_conflict | flag
    return per_subject.where(any_conflict).select("subject")


def tag_rules(parsed_rows: DataFrame) -> DataFrame:
    """Every parsed row with `rule`: its first broken rule, or NULL when it passes.

    subject_conflict is judged among the rows that broke no earlier rule, so all
    rows are gone through twice. They are stored in between and parsed once.
    """
    tagged = stored(tag_row_rules(parsed_rows), "tagged-sheet")
    conflicts = subject_conflict_flags(tagged.where(F.col("rule").isNull()))
    # Rows stay where they are unless the conflicting subjects are many; then the
    # join splits a hot subject's rows over several tasks.
    conflicts = broadcast_if_small(materialize(conflicts.withColumn("_conflict", F.lit(True))))
    joined = tagged.join(conflicts, "subject", "left")
    rule = F.when(F.col("rule").isNull() & F.coalesce(F.col("_conflict"), F.lit(False)),
                  F.lit(SUBJECT_CONFLICT)).otherwise(F.col("rule"))
    return joined.withColumn("rule", rule).drop("_conflict")


def quarantine_rows(sheet: DataFrame) -> DataFrame:
    """Rows that must not load, each with the first rule it breaks."""
    tagged = tag_rules(parse_rows(sheet))
    return tagged.where(F.col("rule").isNotNull()).select("source_file", "line_no", "sample",
                                                          "subject", "rule")


def latest_per_sample(rows: DataFrame, columns: Sequence[str] = PARSED_COLUMNS) -> DataFrame:
    """One row per non-NULL sample: the row with the greatest (landed_at, source_file, line_no).

    The result does not depend on reading order, and exact repeats collapse to
    one row. Most samples have one row, so combining before the shuffle would
    only sort every row once more; a sample's rows meet in one task, which keeps
    one of them at a time. The result stays distributed by sample.
    """
    rest = [c for c in columns if c != "sample"]
    key = F.struct(*[F.col(k) for k in ORDER_KEY])
    return (rows.where(F.col("sample").isNotNull()).select("sample", *dict.fromkeys([*rest, *ORDER_KEY]))
            .repartition("sample").groupBy("sample")
            .agg(F.max_by(F.struct(*[F.col(c) for c in rest]), key).alias("_row"))
            .select(*["sample" if c == "sample" else F.col(f"_row.{c}").alias(c) for c in columns]))


def merge_latest(current: DataFrame | None, updates: DataFrame,
                 columns: Sequence[str] = PARSED_COLUMNS) -> DataFrame:
    """Upsert keyed by sample: the later delivery of each sample replaces the stored one."""
    rows = updates.select(*columns)
    if current is not None:
        rows = current.select(*columns).unionByName(rows)
    return latest_per_sample(rows, columns)


def current_sheet_samples(sheet: DataFrame) -> DataFrame:
    """Latest delivered version of each sample, whatever rules it breaks."""
    return merge_latest(None, parse_count_sheet(sheet))


def passing_rows(sheet: DataFrame, check_subjects: bool = True) -> DataFrame:
    """Parsed rows that break no rule (subject conflicts included unless disabled)."""
    parsed = parse_rows(sheet)
    tagged = tag_rules(parsed) if check_subjects else tag_row_rules(parsed)
    return tagged.where(F.col("rule").isNull()).select(*PARSED_COLUMNS)


def loadable_rows(sheet: DataFrame, check_subjects: bool = True, columns: Sequence[str] = PARSED_COLUMNS) -> DataFrame:
    """For each sample, its latest row among the rows that pass every rule.

    Whole rows are sorted and shuffled to find it, so name only the columns that are needed.
    """
    return latest_per_sample(passing_rows(sheet, check_subjects), columns)


# ------------------------------------------------------------------ normalisation

def dim_projects(loadable: DataFrame) -> DataFrame:
    """Distinct project names with ids 1..k in code-point order of the name.

    The names are sorted into ranges, each range is numbered by its own task,
    and the sizes of the lower ranges shift its numbers. The only window
    without a partition key sees one row per range.
    """
    names = loadable.select(F.col("project").alias("project_name")).distinct()
    ranged = materialize(names.orderBy("project_name")
                         .select("project_name", F.spark_partition_id().alias("_range")))
    lower = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
               .select("_range", F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_offset")))
    within = F.row_number().over(Window.partitionBy("_range").orderBy("project_name"))
    return (ranged.withColumn("_within", within).join(offsets, "_range")
            .select((F.col("_offset") + F.col("_within")).cast("long").alias("project_id"),
                    "project_name"))


def dim_subjects(loadable: DataFrame, projects: DataFrame) -> DataFrame:
    """One row per subject, attributes from its first loadable row, project as its id."""
    key = F.struct(*[F.col(k) for k in ORDER_KEY])
    attrs = F.struct("project", "condition", "age", "sex", "response")
    first = (loadable.groupBy("subject").agg(F.min_by(attrs, key).alias("_a"))
             .select(F.col("subject").alias("subject_id"), "_a.*"))
    ids = projects.select("project_id", F.col("project_name").alias("project"))
    return (first.join(ids, "project")
            .select("subject_id", "project_id", "condition", "age", "sex", "response"))


def dim_samples(loadable: DataFrame) -> DataFrame:
    """One row per loadable sample with its subject, treatment, type and time."""
    return loadable.select(F.col("sample").alias("sample_id"), F.col("subject").alias("subject_id"),
                           "treatment", "sample_type", "time_from_treatment_start")


def dim_populations(spark, populations: Sequence[str] = POPULATIONS) -> DataFrame:
    """Population ids 1..n in declared order."""
    arr = F.array(*[F.lit(p) for p in populations])
    return (spark.range(1).select(F.posexplode(arr).alias("pos", "population_name"))
            .select((F.col("pos") + 1).cast("long").alias("population_id"), "population_name"))


def counts_long(loadable: DataFrame, populations: Sequence[str] = POPULATIONS) -> DataFrame:
    """Each count column becomes a row keyed by (sample_id, population_id), zeros kept, NULL left out."""
    arr = F.array(*[F.struct(F.lit(i + 1).cast("long").alias("population_id"),
                             F.col(p).cast("long").alias("count"))
                    for i, p in enumerate(populations)])
    return (loadable.select(F.col("sample").alias("sample_id"), F.explode(arr).alias("_c"))
            .select("sample_id", "_c.population_id", "_c.count").where("count IS NOT NULL"))


def long_rows(rows: DataFrame, keep: Sequence[str] = (),
              populations: Sequence[str] = POPULATIONS) -> DataFrame:
    """Sheet rows to (keep..., population, count, total_count) with the row's own total."""
    total = None
    for p in populations:
        total = F.col(p) if total is None else total + F.col(p)
    arr = F.array(*[F.struct(F.lit(p).alias("population"), F.col(p).cast("long").alias("count"))
                    for p in populations])
    return (rows.select(*keep, total.cast("long").alias("total_count"), F.explode(arr).alias("_c"))
            .select(*keep, "_c.population", "_c.count", "total_count"))
