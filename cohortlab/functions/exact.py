"""Exact null distribution of the Mann-Whitney U statistic.

With m = min(n1, n2) and M = max(n1, n2) and no ties, the number of arrangements
with U <= u is the coefficient of q**u in
prod_{i=1..m} (1 - q**(M+i)) / (1 - q**i), divided by (1 - q).
With L a common multiple of 1..m, every factor below the line divides 1 - q**L.
So the series repeats its pattern every L steps, scaled by binomial
coefficients, and any one coefficient follows from the first few patterns:
memory and time depend on the smaller arm only. Python integers keep the counts exact.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _patterns(m: int, period: int) -> list[int]:
    """Coefficients of (1 - q**period)**(m+1) / ((1 - q) * prod_{i=1..m} (1 - q**i))."""
    c = np.zeros((m + 1) * period, dtype=object)
    c[0] = 1
    for i in (1, *range(1, m + 1)):
        c = np.cumsum(c.reshape(-1, i), axis=0).reshape(-1)
        c[period:] = c[period:] - c[:-period]
    return c.tolist()


def arrangements_up_to(m: int, big_m: int, u: int) -> int:
    """Number of arrangements with U of at most u for arms of sizes m and big_m (m the smaller)."""
    period = math.lcm(*range(1, m + 1))
    patterns = _patterns(m, period)

    def partitions(n: int) -> int:
        whole, at = divmod(n, period)
        return sum(patterns[at + t * period] * math.comb(whole - t + m, m)
                   for t in range(min(whole, m) + 1))

    # Multiply out prod (1 - q**(big_m + i)), dropping powers beyond u.
    above = {0: 1}
    for i in range(1, m + 1):
        for power, sign in list(above.items()):
            if power + big_m + i <= u:
                above[power + big_m + i] = above.get(power + big_m + i, 0) - sign
    return sum(factor * partitions(u - power) for power, factor in above.items())


def exact_p_value(n1: int, n2: int, u1: float) -> float:
    """Two-sided exact p: min(1, 2 * P(U <= min(U1, n1*n2 - U1)))."""
    n1, n2 = int(n1), int(n2)
    if n1 <= 0 or n2 <= 0:
        return float("nan")
    m, big_m = min(n1, n2), max(n1, n2)
    u_low = min(float(u1), n1 * n2 - float(u1))
    degree = int(math.floor(u_low + 1e-9))
    if degree < 0:
        return 0.0
    return min(1.0, 2 * arrangements_up_to(m, big_m, degree) / math.comb(n1 + n2, m))


@F.pandas_udf(T.DoubleType())
def exact_p_udf(n1: pd.Series, n2: pd.Series, u1: pd.Series) -> pd.Series:
    """Exact p per summary row; NULL input rows give NULL."""
    out = []
    for a, b, u in zip(n1, n2, u1):
        if pd.isna(a) or pd.isna(b) or pd.isna(u):
            out.append(None)
        else:
            out.append(exact_p_value(int(a), int(b), float(u)))
    return pd.Series(out, dtype="float64")


# Ship this module's code with the UDF, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
