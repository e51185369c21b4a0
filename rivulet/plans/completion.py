"""A full year of monthly means for every station and parameter, with estimates for the months never sampled.

On a logarithmic scale, a station's mean in a month is estimated as what other stations have in that month, plus how far
the station lies above or below the others in its own other months. The fewer months it has, the less that counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.lookups import small_table
from rivulet.schemas import MONTHLY_KEYS

#: Months without any deviation that a station is taken to have besides its own, so few months count less.
PRIOR_MONTHS = 2


def _mean_of_others(total: Column, n: Column, own: Column) -> Column:
    """Mean of ``n`` values with the sum ``total`` without ``own``, which is null if it is not among them."""
    others = n - own.isNotNull().cast("int")
    return F.when(others > 0, (total - F.coalesce(own, F.lit(0.0))) / others)


def complete_year(monthly: DataFrame) -> DataFrame:
    """Twelve rows per station and parameter: ``month``, its ``mean`` (null if never sampled) and an ``estimate``.

    An estimate never depends on the mean of its own row. It is null only if no other row has the parameter.
    """
    rows = monthly.select(*MONTHLY_KEYS, "month", "mean", F.log("mean").alias("x"))
    levels = rows.groupBy("param_code", "month").agg(F.sum("x").alias("total"), F.count("x").alias("n"))
    levels = small_table(levels.groupBy("param_code").agg(
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("total", "n")))).alias("levels"), F.sum("total").alias("total"), F.sum("n").alias("n")))
    # Plain maxima, one per month, need no list that grows in memory.
    own = F.array(*[F.max(F.when(F.col("month") == month, F.col("mean"))) for month in range(1, 13)])
    stations = rows.groupBy(*MONTHLY_KEYS).agg(own.alias("own")).join(levels, "param_code")

    level = lambda month, x: _mean_of_others(F.col("levels")[month]["total"], F.col("levels")[month]["n"], x)
    deviations = F.transform("own", lambda mean, i: F.struct((i + 1).alias("month"), (F.log(mean) - level(i + 1, F.log(mean))).alias("by")))
    year = stations.withColumn("deviations", F.filter(deviations, lambda d: d.by.isNotNull())).withColumn(
        "month", F.explode(F.sequence(F.lit(1), F.lit(12))))

    mean = F.get("own", F.col("month") - 1)
    others = F.filter("deviations", lambda d: d.month != F.col("month"))
    deviation = F.aggregate(others, F.lit(0.0), lambda total, d: total + d.by) / (F.size(others) + PRIOR_MONTHS)
    expected = F.coalesce(level(F.col("month"), F.log(mean)), _mean_of_others(F.col("total"), F.col("n"), F.log(mean)))
    return year.select(*MONTHLY_KEYS, "month", mean.alias("mean"), F.exp(expected + deviation).alias("estimate"))
