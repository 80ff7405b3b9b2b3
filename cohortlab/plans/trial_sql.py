"""Reference SQL (DuckDB dialect) for the jobs over stored tables and sheet files.

Each constant states, over views named like the tables, what the job of the
same name returns. The test suite runs them in DuckDB and compares results.
Percentages use exact integer half-up rounding; NumPy-style rounding of means
uses round_even on the value times 100.
"""

_PERCENT = ("CASE WHEN t.total > 0 THEN ((2000000::HUGEINT * c.count + t.total) "
            "// (2 * t.total))::DOUBLE / 10000.0 END")

_FREQUENCIES = f"""
SELECT c.sample_id AS sample, t.total AS total_count, p.population_name AS population,
       c.count, {_PERCENT} AS percentage
FROM cell_counts c
JOIN (SELECT sample_id, sum(count)::BIGINT AS total FROM cell_counts GROUP BY sample_id) t
  USING (sample_id)
JOIN cell_populations p USING (population_id)
"""

_ANALYSIS = f"""
SELECT f.sample, s.subject_id AS subject, pr.project_name AS project, su.condition, su.sex,
       su.response, s.treatment, s.sample_type, s.time_from_treatment_start, f.population,
       f.count, f.total_count, f.percentage
FROM ({_FREQUENCIES}) f
JOIN trial_samples s ON s.sample_id = f.sample
JOIN trial_subjects su ON su.subject_id = s.subject_id
JOIN trial_projects pr ON pr.project_id = su.project_id
"""

_BASELINE = f"""
SELECT DISTINCT sample, subject, project, sex, response FROM ({_ANALYSIS}) a
WHERE condition = 'melanoma' AND treatment = 'miraclib' AND sample_type = 'PBMC'
  AND time_from_treatment_start = 0
"""

_RESPONDERS = f"""
SELECT * FROM ({_ANALYSIS}) a
WHERE condition = 'melanoma' AND treatment = 'miraclib' AND sample_type = 'PBMC'
  AND response IN ('yes', 'no')
"""

RELATIVE_FREQUENCIES = f"SELECT * FROM ({_FREQUENCIES}) f ORDER BY sample, population"

SAMPLE_TOTALS = """
SELECT sample_id, sum(count)::BIGINT AS total_count FROM cell_counts GROUP BY sample_id
"""

FREQUENCIES_WITH_METADATA = f"SELECT * FROM ({_ANALYSIS}) a ORDER BY sample, population"

SAMPLE_IDS = f"SELECT DISTINCT sample FROM ({_FREQUENCIES}) f ORDER BY sample"

RESPONDER_COHORT = f"SELECT * FROM ({_RESPONDERS}) r ORDER BY sample, population"

BASELINE_COHORT = f"SELECT * FROM ({_BASELINE}) b ORDER BY sample"

SAMPLES_PER_PROJECT = f"""
SELECT project, count(*)::BIGINT AS n_samples FROM ({_BASELINE}) b GROUP BY project
ORDER BY project
"""

SUBJECTS_BY_RESPONSE = f"""
SELECT response, count(DISTINCT subject)::BIGINT AS n_subjects FROM ({_BASELINE}) b
WHERE response IS NOT NULL GROUP BY response ORDER BY n_subjects DESC, response
"""

SUBJECTS_BY_SEX = f"""
SELECT sex, count(DISTINCT subject)::BIGINT AS n_subjects FROM ({_BASELINE}) b
GROUP BY sex ORDER BY n_subjects DESC, sex
"""

COHORT_MEAN_COUNT = f"""
SELECT round_even(avg(count::DOUBLE) * 100, 0) / 100 AS mean_count,
       count(*)::BIGINT AS n_samples
FROM ({_ANALYSIS}) a
WHERE condition = 'melanoma' AND sex = 'M' AND response = 'yes'
  AND time_from_treatment_start = 0 AND population = 'b_cell'
"""

COHORT_MEAN_GRID = f"""
SELECT condition, sex, response, time_from_treatment_start, population,
       count(*)::BIGINT AS n_samples,
       round_even(avg(count::DOUBLE) * 100, 0) / 100 AS mean_count
FROM ({_ANALYSIS}) a
GROUP BY condition, sex, response, time_from_treatment_start, population
"""

COHORT_SIZES = f"""
SELECT condition, treatment, sample_type, time_from_treatment_start,
       count(DISTINCT sample)::BIGINT AS n_samples,
       count(DISTINCT subject)::BIGINT AS n_subjects,
       count(DISTINCT CASE WHEN response = 'yes' THEN subject END)::BIGINT AS n_yes,
       count(DISTINCT CASE WHEN response = 'no' THEN subject END)::BIGINT AS n_no,
       count(DISTINCT CASE WHEN response IS NULL THEN subject END)::BIGINT AS n_unknown
FROM ({_ANALYSIS}) a
GROUP BY condition, treatment, sample_type, time_from_treatment_start
"""

COHORT_FREQUENCY_PROFILE = f"""
SELECT condition, treatment, sample_type, time_from_treatment_start, population,
       count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE percentage IS NULL)::BIGINT AS n_null,
       quantile_cont(percentage, 0.25) AS q1,
       quantile_cont(percentage, 0.5) AS median,
       quantile_cont(percentage, 0.75) AS q3,
       avg(percentage) AS mean
FROM ({_ANALYSIS}) a
GROUP BY condition, treatment, sample_type, time_from_treatment_start, population
"""

ROW_COUNTS = f"""
SELECT 'trial_projects' AS table_name, count(*)::BIGINT AS n_rows FROM trial_projects
UNION ALL SELECT 'trial_subjects', count(*)::BIGINT FROM trial_subjects
UNION ALL SELECT 'trial_samples', count(*)::BIGINT FROM trial_samples
UNION ALL SELECT 'cell_populations', count(*)::BIGINT FROM cell_populations
UNION ALL SELECT 'cell_counts', count(*)::BIGINT FROM cell_counts
UNION ALL SELECT 'relative_frequencies', count(*)::BIGINT FROM ({_FREQUENCIES}) f
UNION ALL SELECT 'baseline_cohort', count(*)::BIGINT FROM ({_BASELINE}) b
"""

ORPHAN_KEYS = """
SELECT 'trial_subjects.project_id' AS child, 'trial_projects.project_id' AS parent,
       count(*)::BIGINT AS n_orphans
FROM trial_subjects c WHERE c.project_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM trial_projects p WHERE p.project_id = c.project_id)
UNION ALL
SELECT 'trial_samples.subject_id', 'trial_subjects.subject_id', count(*)::BIGINT
FROM trial_samples c WHERE c.subject_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM trial_subjects p WHERE p.subject_id = c.subject_id)
UNION ALL
SELECT 'cell_counts.sample_id', 'trial_samples.sample_id', count(*)::BIGINT
FROM cell_counts c WHERE c.sample_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM trial_samples p WHERE p.sample_id = c.sample_id)
UNION ALL
SELECT 'cell_counts.population_id', 'cell_populations.population_id', count(*)::BIGINT
FROM cell_counts c WHERE c.population_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cell_populations p WHERE p.population_id = c.population_id)
"""

FILE_COMPLETENESS = """
SELECT f.source_file, f.lab_site, f.declared_rows,
       coalesce(r.n_rows, 0)::BIGINT AS n_rows, coalesce(r.n_lines, 0)::BIGINT AS n_lines,
       (coalesce(r.n_rows, 0) - coalesce(r.n_lines, 0))::BIGINT AS n_repeated,
       coalesce(r.n_lines, 0) = f.declared_rows AS complete,
       date_diff('microsecond', f.exported_at, f.landed_at) / 3600000000.0 AS lag_hours
FROM sheet_files f
LEFT JOIN (SELECT source_file, count(*) AS n_rows, count(DISTINCT line_no) AS n_lines
           FROM count_sheet GROUP BY source_file) r USING (source_file)
"""

MIDRANKS = f"""
WITH h AS (
  SELECT population, percentage,
         count(*) FILTER (WHERE response = 'yes')::BIGINT AS n_yes,
         count(*) FILTER (WHERE response = 'no')::BIGINT AS n_no
  FROM ({_RESPONDERS}) r WHERE percentage IS NOT NULL
  GROUP BY population, percentage)
SELECT population, percentage, n_yes, n_no,
       (sum(n_yes + n_no) OVER (PARTITION BY population ORDER BY percentage
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        - (n_yes + n_no - 1) / 2.0)::DOUBLE AS midrank
FROM h ORDER BY population, percentage
"""

FREQUENCIES_FOR_SAMPLES_TEMPLATE = f"""
SELECT * FROM ({_FREQUENCIES}) f
WHERE f.sample IN (SELECT sample FROM ({{picked}}) p)
ORDER BY sample, population
"""

_ATTRIBUTES = "project, condition, treatment, sample_type, time_from_treatment_start, sex, response"

COHORT_CUBE = f"""
SELECT concat_ws(',', {", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in _ATTRIBUTES.split(", "))})
         AS attributes, {_ATTRIBUTES},
       count(DISTINCT sample)::BIGINT AS n_samples, count(DISTINCT subject)::BIGINT AS n_subjects
FROM ({_ANALYSIS}) a GROUP BY CUBE ({_ATTRIBUTES})
"""

RESPONDER_SHIFT = f"""
WITH r AS (SELECT population, response, round(percentage * 10000)::BIGINT AS v
           FROM ({_RESPONDERS}) c WHERE percentage IS NOT NULL),
d AS (SELECT x.population, list(x.v - y.v ORDER BY x.v - y.v) AS all_d, count(*) AS n
      FROM r x JOIN r y ON x.population = y.population AND x.response = 'yes' AND y.response = 'no'
      GROUP BY x.population),
s AS (SELECT p.population_id, p.population_name AS population, count(*) FILTER (WHERE response = 'yes') AS n1,
             count(*) FILTER (WHERE response = 'no') AS n2
      FROM cell_populations p LEFT JOIN r ON r.population = p.population_name GROUP BY ALL),
k AS (SELECT *, greatest(1, floor(n / 2 - 1.959964 * sqrt(n * (n1 + n2 + 1) / 12))::BIGINT) AS k
      FROM s LEFT JOIN d USING (population))
SELECT population, n1 AS n_responders, n2 AS n_non_responders,
       round((all_d[(n + 1) // 2] + all_d[n // 2 + 1]) / 20000, 5) AS shift,
       all_d[k] / 10000 AS lower, all_d[n + 1 - k] / 10000 AS upper
FROM k ORDER BY population_id
"""
