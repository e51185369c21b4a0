"""Grouped statistics and catalogues.

All aggregates here are algebraic or bounded-set aggregates, so Spark
combines partial results inside each task before the shuffle: a station or
parameter holding a third of all rows still reaches the shuffle as one
partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.dates import month_of_year
from rivulet.schemas import MONTHLY_KEYS


def sorted_distinct(column: Column | str) -> Column:
    """Aggregate: the distinct values, ascending by exact text, with null first when present.

    ``collect_set`` alone drops null, so each value is wrapped in a struct;
    struct ordering puts the null field first. The set per group is bounded by
    the number of distinct values, not by the group's rows.
    """
    c = F.col(column) if isinstance(column, str) else column
    wrapped = F.array_sort(F.collect_set(F.struct(c.alias("v"))))
    return F.transform(wrapped, lambda s: s["v"])


def monthly_stats(obs: DataFrame, keys: Sequence[str] = MONTHLY_KEYS, date: str = "date",
                  value: str = "value") -> DataFrame:
    """Count, mean, sample standard deviation and CV per keys and calendar month.

    Years are pooled: the month is 1-12. Rows with a null in any key are left
    out (a null unit must be filled beforehand if it is to count). ``std`` is
    null for single-sample groups, and so is ``cv``.
    """
    keys = list(keys)
    with_month = obs.select(*keys, month_of_year(date).alias("month"), value)
    not_null = F.lit(True)
    for k in keys + ["month"]:
        not_null = not_null & F.col(k).isNotNull()
    grouped = (with_month.filter(not_null)
               .groupBy(*keys, "month")
               .agg(F.count(F.lit(1)).alias("count"),
                    F.avg(value).alias("mean"),
                    F.stddev_samp(value).alias("std")))
    return grouped.withColumn("cv", F.try_divide(F.col("std"), F.col("mean")))


def keep_stable(monthly: DataFrame, max_cv: float = 0.5) -> DataFrame:
    """Groups whose CV is strictly below ``max_cv``; null CV (one sample) fails."""
    return monthly.filter(F.coalesce(F.col("cv") < F.lit(max_cv), F.lit(False)))


def unit_catalog(obs: DataFrame, keys: Sequence[str], unit: str = "unit") -> DataFrame:
    """Distinct units per key, sorted, null first; keys with a null are left out."""
    keys = list(keys)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return obs.filter(cond).groupBy(*keys).agg(sorted_distinct(unit).alias("units"))


def value_counts(df: DataFrame, column: str, name: str = "n_rows") -> DataFrame:
    """Frequency of each value, null being one value."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def sort_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Order by the keys ascending (text by code point); only worth doing at a sink or for a report."""
    return df.orderBy(*keys)


def preview(df: DataFrame, keys: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in key order: a top-n report, planned as a single sort-and-limit."""
    return sort_by_keys(df, keys).limit(n)
