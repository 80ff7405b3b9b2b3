import math

import pytest
from pyspark.sql import functions as F

from cohortlab.functions.expressions import (erfc, percent_of, round_half_even,
                                             whole_number, is_negative)


def test_percent_half_up_and_null_total(spark):
    df = spark.createDataFrame(
        [(57, 80000), (1, 3), (2, 3), (0, 0), (5, 0), (1, 8), (3_000_000_000, 6_000_000_000),
         (5_000_000_000_000, 10_000_000_000_000)], "c long, t long")
    got = [r[0] for r in df.select(percent_of("c", "t")).collect()]
    assert got == [0.0713, 33.3333, 66.6667, None, None, 12.5, 50.0, 50.0]


def test_round_half_even_matches_numpy_rule(spark):
    df = spark.createDataFrame([(1.015,), (0.125,), (8.345,), (2.5,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [1.01, 0.12, 8.35, 2.5, None]


@pytest.mark.parametrize("text,expected", [
    ("12.7", 12), ("-0.5", 0), ("1e3", 1000), ("10.0", 10), ("47.0", 47), ("-7", -7),
    ("0", 0), ("5.", 5), (" 250 ", None), ("1,204", None), ("inf", None), ("NaN", None),
    ("abc", None), ("7.0x", None), ("day0", None), ("", None), (None, None),
    ("99999999999999999999999", None), ("250\n", None), ("12.9999999", 12), ("-0.9999999", 0),
    ("3." + "9" * 40, 3), ("0.99999999999999999999e0", 0), ("1299999999999999999999999e-23", 12),
    ("-129.9e-1", -12), ("+1.25E2", 125), ("0.00012e5", 12), ("007e1", 70), ("5.e2", 500), ("0e99999999999", 0),
    ("1e99999999999", None), ("-1e-99999999999", 0), ("9223372036854775807", 2 ** 63 - 1), ("1e19", None),
    ("-9.223372036854775808e18", -2 ** 63), ("0.0000000000000000000001e22", 1), ("1e", None),
])
def test_whole_number(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(whole_number("t")).first()[0] == expected


@pytest.mark.parametrize("text", ["-0.0000001", "-0." + "0" * 30 + "1", "-1e-9", "-1e-20", "-3e-99999999999",
                                  "-" + "9" * 30])
def test_any_negative_number_stays_negative(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(is_negative("t")).first()[0] is True


@pytest.mark.parametrize("text", ["-0", "-0.00e5", "0.5", "1e-20", "-", "-x1", "-1x"])
def test_other_text_is_not_negative(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(is_negative("t")).first()[0] is False


def test_erfc_matches_math(spark):
    xs = [0.0, 0.1, 0.5, 1.0, 2.0, 3.5, 6.0, 10.0]
    df = spark.createDataFrame([(x,) for x in xs] + [(None,)], "x double")
    got = [r[0] for r in df.select(erfc(F.col("x"))).collect()]
    for x, g in zip(xs, got):
        assert g == pytest.approx(math.erfc(x), rel=1e-12, abs=1e-300)
    assert got[-1] is None


def test_shuffle_partitions_scale_with_input():
    from cohortlab.session import shuffle_partitions_for
    assert shuffle_partitions_for(10 ** 6) == 200
    assert shuffle_partitions_for(100 * 1024 ** 4) == 819_200
