"""Column expressions: date checks, number parsing, filters and statistics on edge cases."""

import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import functions as F

from rivulet.functions import (
    adjusted_skewness,
    convert_units,
    is_valid_date,
    iso_day,
    lenient_day,
    normal_quantile,
    parse_decimal_comma,
    round_half_even,
    timestamp_day,
)
from rivulet.operators.aggregates import keep_stable
from rivulet.operators.cleaning import keep_positive


def _one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


VALID = ["2000-02-29", "2001-2-3", "2001-02-03-x", " 2001-02-03 "]
INVALID = ["1900-02-29", "2001-02-30", "2001-02", "2001", "0000-01-01", "NaT", "03/02/2001",
           "2001-02-03 10:00:00", "", None]


def test_lenient_date_check(spark):
    df = _one_column(spark, VALID + INVALID)
    got = {r.x: r.ok for r in df.select("x", is_valid_date("x").alias("ok")).collect()}
    assert all(got[v] for v in VALID)
    assert not any(got[v] for v in INVALID)
    day = df.select(lenient_day("x").alias("d")).filter(F.col("x") == "2001-02-03-x").first().d
    assert day == dt.date(2001, 2, 3)


def test_iso_day_is_exact(spark):
    df = _one_column(spark, ["2003-7-5", "2003-07-05", " 2003-07-05", "2003-07-05T00:00", "2003-02-30",
                             "2003-07", "NaT", None, "12003-01-01"])
    got = {r.x: r.d for r in df.select("x", iso_day("x").alias("d")).collect()}
    assert got["2003-7-5"] == dt.date(2003, 7, 5) and got["2003-07-05"] == dt.date(2003, 7, 5)
    assert all(got[k] is None for k in [" 2003-07-05", "2003-07-05T00:00", "2003-02-30", "2003-07", "NaT",
                                        None, "12003-01-01"])


def test_timestamp_day_accepts_only_listed_layouts(spark):
    cases = {"2001-05-01 08:00:00": dt.date(2001, 5, 1), "2001-05-01 08:00": dt.date(2001, 5, 1),
             "2001-05-01": dt.date(2001, 5, 1), "05.03.2001 10:00": dt.date(2001, 3, 5),
             "2001-5-01": None, "2001-02-30 10:00:00": None, "2001-05-01 25:00": None, "5.3.2001 10:00": None}
    df = _one_column(spark, list(cases))
    got = {r.x: r.d for r in df.select("x", timestamp_day("x").alias("d")).collect()}
    assert got == cases


def test_decimal_comma_parse(spark):
    cases = {"1,5": 1.5, "2": 2.0, " 3,2 ": 3.2, "-1,5": -1.5, "1.234,5": None, "NaN": None, "n.a.": None,
             "-": None, "": None, "?": None, None: None}
    df = _one_column(spark, list(cases))
    got = {r.x: r.v for r in df.select("x", parse_decimal_comma("x").alias("v")).collect()}
    assert got == cases


def test_positive_filter_drops_zero_negative_nan_and_null(spark):
    df = _one_column(spark, [1.0, 0.0, -1.0, float("nan"), None], "double")
    assert [r.x for r in keep_positive(df, "x").collect()] == [1.0]


def test_stable_filter_is_strict_and_drops_null(spark):
    df = _one_column(spark, [0.49, 0.5, None], "double").withColumnRenamed("x", "cv")
    assert [r.cv for r in keep_stable(df).collect()] == [0.49]


def test_unit_conversion_order_and_zero_divisor(spark):
    df = spark.createDataFrame([(100.0, 1000.0, 14.01), (1.0, 0.0, 2.0)], "v double, d double, m double")
    got = [r.c for r in df.select(convert_units("v", "d", "m").alias("c")).collect()]
    assert math.isclose(got[0], 1.401) and got[1] is None


@pytest.mark.parametrize("values, expected", [([1.0], None), ([1.0, 2.0], None), ([2.0, 2.0, 2.0], 0.0),
                                              ([1.0, 2.0, 3.0, 4.0, 10.0], 1.697056)])
def test_adjusted_skewness(spark, values, expected):
    df = _one_column(spark, values, "double")
    got = df.agg(adjusted_skewness("x").alias("s")).first().s
    assert (got is None and expected is None) or math.isclose(got, expected, rel_tol=1e-6, abs_tol=1e-12)


def test_round_half_even_on_scaled_doubles(spark):
    df = _one_column(spark, [0.125, 1.015, 2.675, -0.125], "double")
    got = [r.r for r in df.select(round_half_even("x", 2).alias("r")).collect()]
    assert got == [round(0.125 * 100) / 100, round(1.015 * 100) / 100, round(2.675 * 100) / 100,
                   round(-0.125 * 100) / 100]
    assert got[:2] == [0.12, 1.01]


def test_normal_quantile_matches_python(spark):
    ps = [1e-12, 1e-6, 0.01, 0.02425, 0.2, 0.425, 0.5, 0.75, 0.925, 0.99, 1 - 1e-9]
    df = _one_column(spark, ps, "double")
    got = [r.q for r in df.select(normal_quantile("x").alias("q")).collect()]
    for p, q in zip(ps, got):
        assert math.isclose(q, statistics.NormalDist().inv_cdf(p), rel_tol=1e-12, abs_tol=1e-12)
