"""Seasonal trends: does a station's value rise or fall over the years, comparing like months only?

The seasonal Kendall test counts, within each calendar month, the pairs of years in which the value rose and those in
which it fell. The size of the trend is the median slope of all these pairs. Neither minds single extreme values, gaps
in the years or a seasonal cycle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.dates import calendar_year, month_of_year
from rivulet.schemas import MONTHLY_KEYS


def _median(ordered: str) -> F.Column:
    size = F.size(ordered)
    middle = lambda at: F.get(ordered, F.floor(at / 2).cast("int"))
    return (middle(size - 1) + middle(size)) / 2


def seasonal_trends(harmonized: DataFrame) -> DataFrame:
    """``pairs``, ``s``, ``slope`` per year and ``z`` for every station and parameter with two years in one calendar month.

    Repeated readings of a month are first brought down to their middle value, the lower one of two. The arrays built
    after that hold one entry per year, or per pair of years, of a single station and parameter.
    """
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in MONTHLY_KEYS])
    middle = harmonized.where(present).groupBy(*MONTHLY_KEYS, month_of_year("date").alias("month"), calendar_year("date").alias("year")).agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY value)").alias("x"))
    months = middle.groupBy(*MONTHLY_KEYS, "month").agg(F.sort_array(F.collect_list(F.struct("year", "x"))).alias("years")).where(F.size("years") > 1)

    later = lambda i: F.slice("years", i + 2, F.size("years"))
    slopes = F.flatten(F.transform("years", lambda a, i: F.transform(later(i), lambda b: (b.x - a.x) / (b.year - a.year))))
    n, equal = F.size("years").cast("bigint"), lambda a: F.size(F.filter("years", lambda b: b.x == a.x)).cast("bigint")
    # A set of t equal values takes t (t - 1) (2 t + 5) off, which is (t - 1) (2 t + 5) for each of its members.
    ties = F.aggregate("years", F.lit(0).cast("bigint"), lambda total, a: total + (equal(a) - 1) * (2 * equal(a) + 5))
    tested = months.select(*MONTHLY_KEYS, slopes.alias("slopes"), (n * (n - 1) * (2 * n + 5) - ties).alias("spread"))
    rising = F.aggregate("slopes", F.lit(0).cast("bigint"), lambda total, slope: total + F.signum(slope).cast("bigint"))
    total = tested.groupBy(*MONTHLY_KEYS).agg(F.sum(F.size("slopes")).alias("pairs"), F.sum(rising).alias("s"), F.sum("spread").alias("spread"),
                                              F.sort_array(F.flatten(F.collect_list("slopes"))).alias("slopes"))
    s, deviation = F.col("s"), F.sqrt(F.col("spread") / 18)
    return total.select(*MONTHLY_KEYS, "pairs", "s", _median("slopes").alias("slope"),
                        F.when(s == 0, 0.0).otherwise((s - F.signum(s)) / deviation).alias("z"))
