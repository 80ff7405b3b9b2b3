"""Small builders shared by the tests: sheets, stored tables and comparisons."""

from __future__ import annotations

import math

from cohortlab.constants import POPULATIONS, SHEET_COLUMNS

SHEET_SCHEMA = ("source_file string, line_no long, "
                + ", ".join(f"{c} string" for c in SHEET_COLUMNS)
                + ", landed_at timestamp")


def sheet_rows(spark, rows):
    """A count sheet from dicts; absent fields are NULL, numbers are given as text."""
    import datetime as dt
    out = []
    for i, r in enumerate(rows):
        base = {"source_file": r.get("source_file", "f1.csv"), "line_no": r.get("line_no", i + 2),
                "landed_at": r.get("landed_at", dt.datetime(2025, 1, 1, 12, 0, 0))}
        vals = [None if r.get(c) is None else str(r.get(c)) for c in SHEET_COLUMNS]
        out.append((base["source_file"], base["line_no"], *vals, base["landed_at"]))
    return spark.createDataFrame(out, SHEET_SCHEMA)


def two_arm_rows():
    """A made-up sheet: a responder and a non-responder of one project, one sample each."""
    rows = []
    for subject, age, sex, response, counts in (("pt07", 37, "F", "no", (40, 60, 80, 20, 200)),
                                                ("pt11", 44, "M", "yes", (120, 30, 90, 45, 15))):
        rows.append({"project": "north", "subject": subject, "age": age, "sex": sex, "response": response,
                     "condition": "melanoma", "treatment": "miraclib", "sample_type": "PBMC",
                     "sample": f"{subject}-d0", "time_from_treatment_start": 0}
                    | dict(zip(POPULATIONS, counts, strict=True)))
    return rows


def brute_u(x, y):
    """U1 by counting pairs (ties count one half)."""
    return sum((a > b) + 0.5 * (a == b) for a in x for b in y)


def asymptotic_p(x, y):
    n1, n2 = len(x), len(y)
    n = n1 + n2
    from collections import Counter
    t = sum(k ** 3 - k for k in Counter(list(x) + list(y)).values())
    sd = math.sqrt(n1 * n2 / 12 * (n + 1 - t / (n * (n - 1))))
    u = brute_u(x, y)
    if sd == 0:
        return 1.0
    z = (abs(u - n1 * n2 / 2) - 0.5) / sd
    return min(1.0, math.erfc(z / math.sqrt(2)))


def exact_p_enumerated(x, y):
    """Exact two-sided p by enumerating every assignment of the pooled ranks."""
    from itertools import combinations
    pooled = sorted(list(x) + list(y))
    n1, n2 = len(x), len(y)
    u_obs = brute_u(x, y)
    u_low = min(u_obs, n1 * n2 - u_obs)
    total = hits = 0
    for idx in combinations(range(len(pooled)), n1):
        xs = [pooled[i] for i in idx]
        ys = [pooled[i] for i in range(len(pooled)) if i not in idx]
        total += 1
        hits += brute_u(xs, ys) <= u_low
    return min(1.0, 2 * hits / total)
