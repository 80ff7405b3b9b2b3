"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlab.constants import DECIMAL_PATTERN, MISSING_TOKENS

# 2_000_000 * count + total stays inside a signed 64-bit long up to this count.
_LONG_SAFE_COUNT = 4_000_000_000_000
_DEC = "decimal(38,0)"


def col(c: str | Column) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def int_div(a: Column, b: Column) -> Column:
    """Integral division (floor for non-negative operands), exact for longs and decimals."""
    return F.call_function("div", a, b)


def percent_of(count: str | Column, total: str | Column) -> Column:
    """100 * count / total rounded half away from zero to 4 decimals; NULL when total <= 0.

    Exact integer arithmetic: floor((2_000_000 * count + total) / (2 * total)) / 10_000,
    so exact halves always round up (57 of 80000 gives 0.0713). Counts too large
    for 64-bit arithmetic take a decimal(38,0) path; only one branch runs per row.
    """
    c, t = col(count), col(total)
    long_path = int_div(F.lit(2_000_000) * c + t, F.lit(2) * t)
    dec_path = int_div(F.lit(2_000_000).cast(_DEC) * c.cast(_DEC) + t.cast(_DEC),
                       F.lit(2).cast(_DEC) * t.cast(_DEC))
    q = F.when((c <= F.lit(_LONG_SAFE_COUNT)) & (t <= F.lit(_LONG_SAFE_COUNT)), long_path) \
         .otherwise(dec_path)
    return F.when(t > 0, q.cast("double") / F.lit(10_000.0))


def round_half_even(x: str | Column, decimals: int) -> Column:
    """Round by scaling then half to even, as NumPy's round(x, d) does on doubles."""
    scale = float(10 ** decimals)
    return F.rint(col(x) * F.lit(scale)) / F.lit(scale)


def null_tokens(c: str | Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """The value, or NULL when it is one of the missing-value tokens (exact text)."""
    c = col(c)
    return F.when(~c.isin(list(tokens)), c)


def is_decimal_text(c: str | Column) -> Column:
    """True when the text is a plain decimal number; NULL for NULL input."""
    return col(c).rlike(DECIMAL_PATTERN)


def is_negative(c: str | Column) -> Column:
    """True when plain decimal text is a number below zero, however close to it."""
    # Only text with a minus sign has to be matched.
    return col(c).startswith("-") & col(c).rlike(r"^-[0-9.]*[1-9]") & is_decimal_text(c)


def whole_number(c: str | Column) -> Column:
    """Plain decimal text truncated toward zero to a long.

    NULL when it does not parse or lies beyond the range of a long. An exponent
    moves the decimal point within the digits, so none of them is rounded.
    Text that is exactly how a long is written needs no matching.
    """
    c = col(c)
    number = c.try_cast("long")
    plain = F.regexp_extract(c, r"^([+-]?[0-9]+)", 1)
    # Bound to a name once: the generated code of a sheet's many number columns stays small.
    moved = F.get(F.transform(F.array(c), _point_moved), F.lit(0))
    return F.when(number.cast("string") == c, number).when(
        is_decimal_text(c), F.when(c.rlike("[eE]"), moved).otherwise(plain).try_cast("long"))


def _point_moved(c: Column) -> Column:
    """Whole digits, with the sign, of text in scientific notation; NULL when far beyond a long."""
    part = [F.regexp_extract(c, r"^[+-]?([0-9]+)\.?([0-9]*)[eE]([+-]?[0-9]+)\z", i) for i in (1, 2, 3)]
    digits = F.concat(part[0], part[1])
    # An exponent beyond the range of an integer outweighs any number of digits.
    exponent = F.coalesce(part[2].try_cast("int"),
                          F.when(part[2].startswith("-"), F.lit(-2 ** 30)).otherwise(F.lit(2 ** 30)))
    point = F.length(part[0]) + exponent.cast("long")
    sign = F.when(c.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    return (F.when(~digits.rlike("[1-9]") | (point <= 0), F.lit("0"))
            .when(point <= F.length(digits) + 19,
                  F.concat(sign, F.rpad(digits, F.least(point, F.lit(2 ** 30)).cast("int"), F.lit("0")))))


def erfc(x: str | Column) -> Column:
    """Complementary error function, evaluated by commons-math3 inside the JVM.

    NULL in gives NULL out (the Java method itself rejects NULL).
    """
    x = col(x)
    call = F.call_function(
        "reflect", F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"),
        x.cast("double"))
    return F.when(x.isNotNull(), call.cast("double"))


def first_match(conditions: list[tuple[str, Column]]) -> Column:
    """Name of the first condition that holds, in list order; NULL when none holds."""
    out = F.lit(None).cast("string")
    for name, cond in reversed(conditions):
        out = F.when(cond, F.lit(name)).otherwise(out)
    return out


def array_of_names(flags: list[tuple[str, Column]]) -> Column:
    """Array of the names whose flag is true, in list order; empty, never NULL.

    Built with concat_ws (which skips NULLs) and split rather than a lambda
    filter, so it stays inside generated code. Names must not contain commas.
    """
    joined = F.concat_ws(",", *[F.when(flag, F.lit(name)) for name, flag in flags])
    return F.when(joined == "", F.array().cast("array<string>")).otherwise(F.split(joined, ","))
