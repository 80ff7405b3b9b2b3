"""Data-quality checks for raw sheets and stored tables.

Checks return violation reports as DataFrames instead of raising on the
first failure; `require_clean` turns a report into the loader's error. Row
checks over a sheet share one aggregate pass; key and conflict checks need
one shuffle each, on sample or subject, with map-side combining.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.constants import (CANONICAL_VALUES, MISSING_TOKENS, POPULATIONS, RESPONSE_VALUES,
                                 SEX_VALUES, SHEET_COLUMNS, SUBJECT_ATTRIBUTES)
from cohortlab.functions.expressions import array_of_names, is_negative, whole_number
from cohortlab.functions.text import normalize_text, normalize_udf
from cohortlab.operators.sheet import ORDER_KEY, missing_columns, parse_rows



class QualityError(ValueError):
    """Raised by strict checks; names the first failing rule and column."""

    def __init__(self, rule: str, column: str | None, n: int):
        self.rule, self.column, self.n = rule, column, n
        where = f" on {column}" if column else ""
        super().__init__(f"{rule}{where}: {n} violation(s)")


def quality_report(sheet: DataFrame, strict: bool = False) -> DataFrame:
    """One count per (rule, column), in the order the loader checks them; zeros kept.

    With strict=True the report is evaluated at once and QualityError names
    the first rule and column with a nonzero count.
    """
    report = parsed_report(parse_rows(sheet), missing_columns(sheet))
    if strict:
        require_clean(report)
    return report


def parsed_report(parsed: DataFrame, absent: Sequence[str]) -> DataFrame:
    """The quality report of parsed rows; absent names the required columns the sheet lacked."""
    c = F.col
    aggs = {
        "null_sample": F.count_if(c("sample").isNull()),
        "null_subject": F.count_if(c("subject").isNull()),
        "dup_sample": F.count(c("sample")) - F.count_distinct(c("sample")),
        "bad_sex": F.count_if(c("sex").isNotNull() & ~c("sex").isin(*SEX_VALUES)),
        "bad_response": F.count_if(c("response").isNotNull()
                                   & ~c("response").isin(*RESPONSE_VALUES)),
    }
    for p in POPULATIONS:
        unparseable = F.array_contains(c("bad_fields"), p)
        aggs[f"unp_{p}"] = F.count_if(unparseable)
        aggs[f"miss_{p}"] = F.count_if(c(p).isNull() & ~unparseable)
        aggs[f"neg_{p}"] = F.count_if(F.array_contains(c("_negative"), p))
    row_counts = parsed.agg(*[v.alias(k) for k, v in aggs.items()])

    conflict_aggs = [(F.min(a) != F.max(a)).alias(a) for a in SUBJECT_ATTRIBUTES]
    per_subject = parsed.where(c("subject").isNotNull()).groupBy("subject").agg(*conflict_aggs)
    conflicts = per_subject.agg(*[F.count_if(c(a)).alias(f"conf_{a}") for a in SUBJECT_ATTRIBUTES])

    entries = []
    for col_name in SHEET_COLUMNS:
        entries.append((1, "missing_column", col_name, F.lit(1 if col_name in absent else 0)))
    entries.append((2, "null_id", "sample", c("null_sample")))
    entries.append((2, "null_id", "subject", c("null_subject")))
    entries.append((3, "duplicate_id", "sample", c("dup_sample")))
    entries.append((4, "bad_domain", "sex", c("bad_sex")))
    entries.append((4, "bad_domain", "response", c("bad_response")))
    for p in POPULATIONS:
        entries.append((5, "unparseable", p, c(f"unp_{p}")))
        entries.append((6, "missing_count", p, c(f"miss_{p}")))
        entries.append((7, "negative_count", p, c(f"neg_{p}")))
    conflict_entries = [(8, "subject_conflict", a, c(f"conf_{a}")) for a in SUBJECT_ATTRIBUTES]
    report = _entries(row_counts, entries, 0).unionByName(
        _entries(conflicts, conflict_entries, len(entries)))
    return report.orderBy("seq").select("rule_order", "rule", "column", "n_violations")


def _entries(one_row: DataFrame, entries: list, first_seq: int) -> DataFrame:
    """Turn a one-row aggregate into report rows (seq, rule_order, rule, column, n)."""
    arr = F.array(*[F.struct(F.lit(first_seq + i).cast("long").alias("seq"),
                             F.lit(o).cast("long").alias("rule_order"), F.lit(r).alias("rule"),
                             F.lit(col_name).alias("column"),
                             v.cast("long").alias("n_violations"))
                    for i, (o, r, col_name, v) in enumerate(entries)])
    return one_row.select(F.inline(arr))


def first_failure(report: DataFrame) -> tuple[str, str, int] | None:
    """The first (rule, column, n) with a nonzero count, in report order."""
    rows = report.where(F.col("n_violations") > 0).limit(1).collect()
    if not rows:
        return None
    r = rows[0]
    return r["rule"], r["column"], int(r["n_violations"])


def require_clean(report: DataFrame) -> None:
    """Strict mode: raise QualityError naming the first nonzero rule and column."""
    failure = first_failure(report)
    if failure is not None:
        raise QualityError(*failure)


def missing_columns_report(sheet: DataFrame) -> DataFrame:
    """Required columns the sheet lacks, one row each, sorted by name."""
    names = missing_columns(sheet)
    return sheet.sparkSession.createDataFrame([(n,) for n in names], "column string")


def duplicate_samples(sheet: DataFrame) -> DataFrame:
    """Sample ids on two or more rows: rows, distinct versions, files, first and last landing."""
    parsed = parse_rows(sheet).where(F.col("sample").isNotNull())
    version = F.struct(*[F.col(x) for x in SHEET_COLUMNS])
    # Counting versions repeats whole rows, so samples on one row are left out first.
    repeated = parsed.groupBy("sample").agg(F.count(F.lit(1)).alias("n")).where("n >= 2")
    return (parsed.join(repeated, "sample", "left_semi").groupBy("sample")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(version).alias("n_versions"),
                 F.count_distinct("source_file").alias("n_files"),
                 F.min("landed_at").alias("first_landed_at"),
                 F.max("landed_at").alias("last_landed_at")))


def domain_violations(sheet: DataFrame) -> DataFrame:
    """(column, value, n_rows) for sex and response values outside their allowed sets."""
    parsed = parse_rows(sheet)
    arr = F.array(
        F.struct(F.lit("sex").alias("column"), F.col("sex").alias("value"),
                 (F.col("sex").isNotNull() & ~F.col("sex").isin(*SEX_VALUES)).alias("bad")),
        F.struct(F.lit("response").alias("column"), F.col("response").alias("value"),
                 (F.col("response").isNotNull()
                  & ~F.col("response").isin(*RESPONSE_VALUES)).alias("bad")))
    return (parsed.select(F.inline(arr)).where("bad")
            .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n_rows")))


def bad_count_values(sheet: DataFrame) -> DataFrame:
    """Distinct bad count texts per population column, with their kind and frequency."""
    arr = F.array(*[F.struct(F.lit(p).alias("column"), F.col(p).cast("string").alias("value"))
                    for p in POPULATIONS])
    cells = sheet.select(F.inline(arr))
    v = F.col("value")
    missing = v.isNull() | v.isin(*MISSING_TOKENS)
    kind = (F.when(missing, F.lit("missing"))
            .when(whole_number(v).isNull(), F.lit("unparseable"))
            .when(is_negative(v), F.lit("negative")))
    return (cells.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .groupBy("column", "value", "kind").agg(F.count(F.lit(1)).alias("n_rows")))


def subject_conflicts(sheet: DataFrame, attributes: Sequence[str] = SUBJECT_ATTRIBUTES):
    """(subject, column) pairs with two or more distinct non-NULL values, values sorted."""
    parsed = parse_rows(sheet).where(F.col("subject").isNotNull())
    # Repeats go before the shuffle, a row at a time, so tasks hold one entry per distinct row and not one per value.
    seen = parsed.select("subject", *[F.col(a).cast("string").alias(a) for a in attributes]).distinct()
    per_subject = seen.groupBy("subject").agg(*[F.collect_set(a).alias(a) for a in attributes])
    arr = F.array(*[F.struct(F.lit(a).alias("column"), F.size(a).cast("long").alias("n_values"),
                             F.array_sort(a).alias("values")) for a in attributes])
    return per_subject.select("subject", F.inline(arr)).where(F.col("n_values") >= 2)


# ------------------------------------------------------------------ stored tables

def _dup_rows(df: DataFrame, keys: Sequence[str]):
    """Rows beyond the first per key value (NULL keys form groups like any value)."""
    return df.groupBy(*keys).count().agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long"))


def constraint_report(tables) -> DataFrame:
    """(table_name, check, n_violations) for keys, required fields and value checks."""
    c = F.col

    def any_null(df: DataFrame, except_cols=()):
        cond = None
        for name in df.columns:
            if name in except_cols:
                continue
            cond = c(name).isNull() if cond is None else cond | c(name).isNull()
        return F.count_if(cond)

    parts = []

    def add(table: str, check: str, agg_df: DataFrame):
        parts.append(agg_df.toDF("n_violations").select(
            F.lit(table).alias("table_name"), F.lit(check).alias("check"),
            F.col("n_violations").cast("long").alias("n_violations")))

    p, s, sm, pop, cc = (tables.projects, tables.subjects, tables.samples, tables.populations,
                         tables.counts)
    add("trial_projects", "key_unique", _dup_rows(p, ["project_id"]))
    add("trial_projects", "name_unique", _dup_rows(p, ["project_name"]))
    add("trial_projects", "not_null", p.agg(any_null(p)))
    add("trial_subjects", "key_unique", _dup_rows(s, ["subject_id"]))
    add("trial_subjects", "not_null", s.agg(any_null(s, ("response",))))
    add("trial_subjects", "age_nonnegative", s.agg(F.count_if(c("age") < 0)))
    add("trial_subjects", "sex_domain", s.agg(F.count_if(c("sex").isNotNull()
                                                         & ~c("sex").isin(*SEX_VALUES))))
    add("trial_subjects", "response_domain",
        s.agg(F.count_if(c("response").isNotNull() & ~c("response").isin(*RESPONSE_VALUES))))
    add("trial_samples", "key_unique", _dup_rows(sm, ["sample_id"]))
    add("trial_samples", "not_null", sm.agg(any_null(sm)))
    add("cell_populations", "key_unique", _dup_rows(pop, ["population_id"]))
    add("cell_populations", "name_unique", _dup_rows(pop, ["population_name"]))
    add("cell_populations", "not_null", pop.agg(any_null(pop)))
    add("cell_counts", "key_unique", _dup_rows(cc, ["sample_id", "population_id"]))
    add("cell_counts", "not_null", cc.agg(any_null(cc)))
    add("cell_counts", "count_nonnegative", cc.agg(F.count_if(c("count") < 0)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def orphan_keys(tables) -> DataFrame:
    """Child rows whose non-NULL foreign key has no parent, for each of the four keys."""
    def orphans(child: DataFrame, ckey: str, parent: DataFrame, pkey: str, cname: str,
                pname: str) -> DataFrame:
        keys = parent.select(F.col(pkey).alias(ckey)).where(F.col(ckey).isNotNull()).distinct()
        n = (child.select(ckey).where(F.col(ckey).isNotNull())
             .join(keys, ckey, "left_anti").agg(F.count(F.lit(1)).alias("n_orphans")))
        return n.select(F.lit(cname).alias("child"), F.lit(pname).alias("parent"), "n_orphans")

    t = tables
    parts = [
        orphans(t.subjects, "project_id", t.projects, "project_id", "trial_subjects.project_id",
                "trial_projects.project_id"),
        orphans(t.samples, "subject_id", t.subjects, "subject_id", "trial_samples.subject_id",
                "trial_subjects.subject_id"),
        orphans(t.counts, "sample_id", t.samples, "sample_id", "cell_counts.sample_id",
                "trial_samples.sample_id"),
        orphans(t.counts, "population_id", t.populations,
                "population_id", "cell_counts.population_id", "cell_populations.population_id"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ------------------------------------------------------------------ near misses

def near_miss_values(sheet: DataFrame, canonical: dict = CANONICAL_VALUES) -> DataFrame:
    """Values that equal a canonical value only after normalising case, width and spaces.

    Spark first reduces each column to its distinct values with counts; the
    Unicode normalisation then runs on those few distinct values only.
    """
    spark = sheet.sparkSession
    arr = F.array(*[F.struct(F.lit(k).alias("column"), F.col(k).cast("string").alias("value"))
                    for k in canonical])
    distinct = (sheet.select(F.inline(arr)).where(F.col("value").isNotNull())
                .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n_rows")))
    canon_rows = [(k, v, normalize_text(v)) for k, vals in canonical.items() for v in vals]
    canon = F.broadcast(spark.createDataFrame(canon_rows, "column string, canonical string, "
                                                          "norm string"))
    # Marked non-deterministic, so that no filter moves it below the aggregate.
    normalized = normalize_udf.asNondeterministic()("value")
    return (distinct.withColumn("norm", normalized).join(canon, ["column", "norm"])
            .where(F.col("value") != F.col("canonical"))
            .select("column", "value", "canonical", "n_rows"))


# ------------------------------------------------------------------ files and revisions

def file_completeness(files: DataFrame, sheet: DataFrame) -> DataFrame:
    """Per delivered file: rows landed, distinct lines, repeats, completeness, lag."""
    per_line = sheet.groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("_k"))
    per_file = per_line.groupBy("source_file").agg(
        F.sum("_k").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_lines"))
    lag = F.timestamp_diff("MICROSECOND", F.col("exported_at"), F.col("landed_at")) / 3.6e9
    return (files.join(per_file, "source_file", "left")
            .fillna(0, subset=["n_rows", "n_lines"])
            .select("source_file", "lab_site", "declared_rows", "n_rows", "n_lines",
                    (F.col("n_rows") - F.col("n_lines")).alias("n_repeated"),
                    (F.col("n_lines") == F.col("declared_rows")).alias("complete"),
                    lag.cast("double").alias("lag_hours")))


def named_labs(files: DataFrame) -> DataFrame:
    """The files with `lab`: one name for all spellings that differ by case, width or outer blanks."""
    labs = (files.select("lab_site").distinct()
            .withColumn("lab", normalize_udf.asNondeterministic()("lab_site")))
    return files.join(labs, "lab_site")


def lab_arrival_lag(files: DataFrame) -> DataFrame:
    """Per lab and export month: delivered files, those a day late or more, median and longest lag.

    A file counts in the month in which it was sent.
    """
    hours = F.timestamp_diff("MICROSECOND", F.col("exported_at"), F.col("landed_at")) / 3.6e9
    return (named_labs(files)
            .select("lab", F.trunc("exported_at", "month").alias("month"), hours.alias("lag"))
            .groupBy("lab", "month").agg(
                F.count(F.lit(1)).alias("n_files"), F.count_if(F.col("lag") >= 24).alias("n_late"),
                F.median("lag").alias("median_lag_hours"), F.max("lag").alias("max_lag_hours")))


def sample_revisions(sheet: DataFrame) -> DataFrame:
    """Change log of re-sent samples: each later delivery that changed a sheet field."""
    parsed = parse_rows(sheet).where(F.col("sample").isNotNull()).select(
        "source_file", "line_no", "landed_at", *SHEET_COLUMNS)
    # Only samples on two or more rows can have revisions.
    multi = (parsed.groupBy("sample").agg(F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") >= 2).select("sample"))
    rows = parsed.join(multi, "sample", "left_semi")
    w = Window.partitionBy("sample").orderBy(*ORDER_KEY)
    prev = {c: F.lag(c).over(w) for c in SHEET_COLUMNS}
    changed = [(c, ~F.col(c).eqNullSafe(prev[c])) for c in SHEET_COLUMNS]
    first = F.lag("source_file").over(w).isNull()
    marked = rows.select("sample", "source_file", "line_no", "landed_at",
                         array_of_names(changed).alias("changed_fields"),
                         first.alias("_first"))
    kept = marked.where(F.col("_first") | (F.size("changed_fields") > 0))
    wk = Window.partitionBy("sample").orderBy(*ORDER_KEY)
    return (kept.withColumn("revision", F.row_number().over(wk).cast("long"))
            .where(F.col("revision") >= 2)
            .select("sample", "revision", "source_file", "line_no", "landed_at",
                    "changed_fields"))
