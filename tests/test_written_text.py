"""Text that the library writes comes back as it was, and a refresh notices changed inputs."""

import os

from pyspark.sql import types as T

from rivulet.functions.dates import iso_day
from rivulet.operators.distribution import boxcox_fit, histogram


def test_lambda_has_no_bound(spark):
    rows = spark.createDataFrame([("a", 7.0), ("a", 7.01), ("a", 7.01), ("b", 7.0), ("b", 7.0), ("b", 7.02)], "k string, v double")
    found = {r["k"]: r["lambda"] for r in boxcox_fit(rows, "k", "v").collect()}
    assert abs(found["a"] / 1505.46234 - 1) < 1e-4 and abs(found["b"] / -753.26809 - 1) < 1e-4


def test_values_on_an_edge_belong_to_the_bin_that_it_opens(spark):
    values = [0.1 * i for i in range(11) for _ in range(10)]
    bins = histogram(spark.createDataFrame([("a", v) for v in values], "k string, v double"), "k", "v").orderBy("bin").collect()
    for b in bins:
        last = b.bin == len(bins)
        assert b["count"] == sum(b.lower <= v and (v < b.upper or last) for v in values)


def test_a_trailing_line_break_is_no_date(spark):
    rows = spark.createDataFrame([("2003-07-05\n",), ("2003-07-05",)], "t string")
    assert [r[0] is None for r in rows.select(iso_day("t")).collect()] == [True, False]
