"""Fixed vocabulary of the cell-count domain.

These values define the data model: the declared population order, the
columns a count sheet must carry, the text tokens that mean "missing", and
the cohort criteria of the standard trial report.
"""

from __future__ import annotations

# The five cell populations in declared order; population ids 1..5 follow it.
POPULATIONS = ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")

# Metadata columns of a count sheet, in sheet order.
METADATA_COLUMNS = (
    "project",
    "subject",
    "condition",
    "age",
    "sex",
    "treatment",
    "response",
    "sample",
    "sample_type",
    "time_from_treatment_start",
)

# All fifteen required sheet columns, in sheet order.
SHEET_COLUMNS = METADATA_COLUMNS + POPULATIONS

# Sheet columns parsed to whole numbers.
NUMERIC_COLUMNS = ("age", "time_from_treatment_start") + POPULATIONS

# Text tokens read as missing values (exact match, case and spaces count).
# Lower-case "none" is deliberately absent: it is a real treatment value.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"

# Allowed values of the two enumerated subject attributes.
SEX_VALUES = ("M", "F")
RESPONSE_VALUES = ("yes", "no")

# Subject attributes that must agree across all rows of one subject.
SUBJECT_ATTRIBUTES = ("project", "condition", "age", "sex", "response")

# Fields that must be present for a sheet row to load (besides ids and counts).
REQUIRED_FIELDS = ("project", "condition", "age", "sex", "treatment", "sample_type",
                   "time_from_treatment_start")

# Canonical values of the categorical sheet columns.
CANONICAL_VALUES = {
    "condition": ("melanoma", "carcinoma", "healthy"),
    "treatment": ("miraclib", "tolvanex", "none"),
    "sample_type": ("PBMC", "WB"),
    "sex": SEX_VALUES,
    "response": RESPONSE_VALUES,
}

# Standard trial report cohorts.
RESPONDER_COHORT = {"condition": "melanoma", "treatment": "miraclib", "sample_type": "PBMC"}
BASELINE_COHORT = {"condition": "melanoma", "treatment": "miraclib", "sample_type": "PBMC",
                   "time_from_treatment_start": 0}
MEAN_COUNT_COHORT = {"condition": "melanoma", "sex": "M", "response": "yes",
                     "time_from_treatment_start": 0, "population": "b_cell"}

# The control subject sampled in every batch.
CONTROL_SUBJECT = "sbjctl0001"

# Significance level of the responder comparison (no multiple-testing correction).
ALPHA = 0.05

# Largest arm size for which the exact Mann-Whitney distribution is used (ties absent).
EXACT_MAX_ARM = 8

# Stored table names.
STORED_TABLES = ("trial_projects", "trial_subjects", "trial_samples", "cell_populations",
                 "cell_counts")
