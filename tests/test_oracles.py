"""Each job against its reference SQL, run by DuckDB over the same Parquet tables."""

import math
import os

import duckdb
import pytest

from cohortlab.plans import sheet_jobs, trial_report, trial_sql

TABLES = ["trial_projects", "trial_subjects", "trial_samples", "cell_populations", "cell_counts",
          "count_sheet", "sheet_files"]

CASES = [
    ("relative_frequencies", trial_report.relative_frequencies, trial_sql.RELATIVE_FREQUENCIES),
    ("sample_totals", trial_report.sample_totals, trial_sql.SAMPLE_TOTALS),
    ("frequencies_with_metadata", trial_report.frequencies_with_metadata,
     trial_sql.FREQUENCIES_WITH_METADATA),
    ("sample_ids", trial_report.sample_ids, trial_sql.SAMPLE_IDS),
    ("responder_cohort", trial_report.responder_cohort, trial_sql.RESPONDER_COHORT),
    ("baseline_cohort", trial_report.baseline_cohort, trial_sql.BASELINE_COHORT),
    ("samples_per_project", trial_report.samples_per_project, trial_sql.SAMPLES_PER_PROJECT),
    ("subjects_by_response", trial_report.subjects_by_response, trial_sql.SUBJECTS_BY_RESPONSE),
    ("subjects_by_sex", trial_report.subjects_by_sex, trial_sql.SUBJECTS_BY_SEX),
    ("cohort_mean_count", trial_report.cohort_mean_count, trial_sql.COHORT_MEAN_COUNT),
    ("cohort_mean_grid", trial_report.cohort_mean_grid, trial_sql.COHORT_MEAN_GRID),
    ("cohort_sizes", trial_report.cohort_sizes, trial_sql.COHORT_SIZES),
    ("cohort_frequency_profile", trial_report.cohort_frequency_profile,
     trial_sql.COHORT_FREQUENCY_PROFILE),
    ("row_counts", trial_report.row_counts, trial_sql.ROW_COUNTS),
    ("orphan_keys", trial_report.orphan_keys, trial_sql.ORPHAN_KEYS),
    ("file_completeness", sheet_jobs.file_completeness, trial_sql.FILE_COMPLETENESS),
    ("midranks", trial_report.midranks, trial_sql.MIDRANKS),
    ("cohort_cube", trial_report.cohort_cube, trial_sql.COHORT_CUBE),
    ("responder_shift", trial_report.responder_shift, trial_sql.RESPONDER_SHIFT),
]

ORDERED = {"relative_frequencies", "frequencies_with_metadata", "sample_ids", "responder_cohort",
           "baseline_cohort", "samples_per_project", "subjects_by_response", "subjects_by_sex",
           "midranks", "responder_shift"}


def duck(root):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _rows(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def _key(r):
    return tuple((x is None, "" if x is None else (f"{x:.6f}" if isinstance(x, float) else str(x)))
                 for x in r)


def _same(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a == pytest.approx(b, rel=1e-9, abs=1e-12)
            else:
                assert a == b


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_dir, name, job, sql, scale):
    root = os.path.join(data_dir, scale)
    if not os.path.isdir(root):
        pytest.skip(f"{scale} not present")
    got_df = job(spark, root)
    got = _rows(got_df.collect())
    want = _rows(duck(root).sql(sql).fetchall())
    assert len(got) == len(want)
    if name in ORDERED:
        _same(got, want)
    else:
        _same(sorted(got, key=_key), sorted(want, key=_key))
