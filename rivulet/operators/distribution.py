"""Distribution profiles per group: box plots, outliers, histograms, Q-Q points and Box-Cox.

Statistics that need order (quartiles, ranks) come from ``rivulet.operators.ranks``;
everything else is an algebraic aggregate. Per-group results are small (one
row per group, or one per bin), so they are broadcast back to the rows after
a size check.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.stats import normal_quantile
from rivulet.operators.lookups import DIMENSION_MAX_ROWS, small_table
from rivulet.operators.ranks import quantiles_of_sorted, ranked, sorted_values
from rivulet.session import checkpoint_dir

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
MAX_HISTOGRAM_BINS = 50
WHISKER_IQR = 1.5


def box_summary(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group: n, quartiles, whiskers and the number of values beyond them.

    Whiskers sit at the most extreme values within 1.5 interquartile ranges of
    the box, clamped so they never fall inside the box. The sorted copy made
    for the quartiles also feeds the whisker pass, so the input is evaluated
    once.

    The outliers are counted in the same pass as the whiskers: the lower
    whisker is the smallest value at or above the lower fence (or q1 when no
    value lies between fence and q1), so a value is below the whisker exactly
    when it is below the fence; the same holds above.
    """
    keys = list(keys)
    ordered = sorted_values(df, keys, value)
    quart = small_table(quantiles_of_sorted(ordered, keys, QUARTILES))
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select(*keys, "q1", "q3", (F.col("q1") - WHISKER_IQR * iqr).alias("_lo_fence"),
                          (F.col("q3") + WHISKER_IQR * iqr).alias("_hi_fence"))
    v = F.col("_v")
    within = ordered.select(*keys, F.col("value").alias("_v"), "copies").join(fences, keys).groupBy(*keys, "q1", "q3").agg(
        F.min(F.when(v >= F.col("_lo_fence"), v)).alias("_lo_in"),
        F.max(F.when(v <= F.col("_hi_fence"), v)).alias("_hi_in"),
        F.sum(F.when((v < F.col("_lo_fence")) | (v > F.col("_hi_fence")), F.col("copies")).otherwise(0)).alias("outliers"))
    whiskers = within.select(
        *keys,
        F.least(F.col("_lo_in"), F.col("q1")).alias("lower_whisker"),
        F.greatest(F.col("_hi_in"), F.col("q3")).alias("upper_whisker"),
        "outliers")
    summary = quart.join(whiskers, keys)
    return summary.select(*keys, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def box_outliers(df: DataFrame, summary: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows beyond their group's whiskers, with ``side`` = 'low' or 'high'."""
    keys = list(keys)
    bounds = small_table(summary.select(*keys, "lower_whisker", "upper_whisker"))
    v = F.col(value)
    side = F.when(v < F.col("lower_whisker"), F.lit("low")).when(v > F.col("upper_whisker"), F.lit("high"))
    flagged = df.join(bounds, keys).withColumn("side", side)
    return flagged.filter(F.col("side").isNotNull()).select(*df.columns, "side")


def histogram(df: DataFrame, key: str, value: str, max_bins: int = MAX_HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram per group, empty bins included.

    Bin count is ``min(max_bins, ceil(range / h))`` with ``h = 2 IQR / n^(1/3)``,
    ``min(max_bins, floor(sqrt n))`` when the IQR is 0, and 1 when all values
    are equal. Bin i holds ``[lower, upper)``; the last bin also holds the maximum.
    """
    ordered = sorted_values(df, [key], value)
    quart = quantiles_of_sorted(ordered, [key], {"q1": 0.25, "q3": 0.75})
    rows = ordered.select(key, F.col("value").alias("_v"), "copies")
    spans = rows.groupBy(key).agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"))
    params = quart.join(spans, key)
    n = F.col("n").cast("double")
    iqr = F.col("q3") - F.col("q1")
    h = F.lit(2.0) * iqr / F.pow(n, F.lit(1.0 / 3.0))
    bins = (F.when(F.col("hi") == F.col("lo"), F.lit(1))
            .when(iqr > 0, F.least(F.lit(max_bins), F.ceil((F.col("hi") - F.col("lo")) / h)))
            .otherwise(F.least(F.lit(max_bins), F.floor(F.sqrt(n))))).cast("int")
    params = params.select(key, "lo", "hi", F.greatest(bins, F.lit(1)).alias("bins"))
    params = params.withColumn("width", (F.col("hi") - F.col("lo")) / F.col("bins"))
    params = small_table(params)
    idx = F.when(F.col("width") > 0, F.floor((F.col("_v") - F.col("lo")) / F.col("width")) + 1).otherwise(F.lit(1))
    # Division can round across an edge; the published edges decide.
    edge = lambda i: F.col("lo") + i * F.col("width")
    idx = F.when(F.col("_v") < edge(idx - 1), idx - 1).when((F.col("width") > 0) & (F.col("_v") >= edge(idx)), idx + 1).otherwise(idx)
    binned = rows.join(params, key).select(key, F.least(idx, F.col("bins")).cast("int").alias("bin"), "copies")
    counts = binned.groupBy(key, "bin").agg(F.sum("copies").alias("count"))
    frame = params.select(key, "lo", "hi", "bins", "width",
                          F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    lower = F.col("lo") + (F.col("bin") - 1) * F.col("width")
    upper = F.when(F.col("bin") == F.col("bins"), F.col("hi")).otherwise(F.col("lo") + F.col("bin") * F.col("width"))
    out = frame.join(counts, [key, "bin"], "left")
    return out.select(key, "bin", lower.alias("lower"), upper.alias("upper"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def qq_points(df: DataFrame, key: str, value: str) -> DataFrame:
    """Normal probability plot points: the i-th smallest value against the normal quantile of i/(n+1)."""
    r = ranked(df, [key], value)
    p = F.col("rank") / (F.col("n") + 1)
    return r.select(key, F.col("rank").cast("bigint").alias("i"), normal_quantile(p).alias("theoretical"),
                    F.col("value").alias("sample"))


def qq_line(df: DataFrame, key: str, value: str) -> DataFrame:
    """Standardised reference line: intercept = mean, slope = population standard deviation."""
    return df.filter(F.col(value).isNotNull()).groupBy(key).agg(
        F.avg(value).alias("intercept"), F.stddev_pop(value).alias("slope"))


# Bracketed search for the Box-Cox lambda: each pass compares 2 * _HALF_WIDTH + 1
# candidates per group, then closes in around the lowest point between them.
_HALF_WIDTH = 4
_FIRST_STEP = 0.5
_NARROWING = 16
_PASSES = 4


def _broadcast_known(df: DataFrame, rows: int) -> DataFrame:
    """Broadcast a table whose row count the driver already knows, when it is small enough."""
    return F.broadcast(df) if rows <= DIMENSION_MAX_ROWS else df


def _unit_boxcox(z: Column, lam: Column) -> Column:
    return F.when(lam == 0, z).otherwise(F.expm1(lam * z) / lam)


def _closer(centre: float, step: float, done: int, scores: Sequence[float]) -> tuple[float, float, int]:
    """The next centre, step and number of narrowing passes, from the scores of the candidates around ``centre``."""
    # Candidates so far out that their sums overflow are never the best.
    heights = [math.log(s) if s and math.isfinite(s) else math.inf for s in scores]
    best = min(range(len(heights)), key=lambda i: (heights[i], abs(i - _HALF_WIDTH)))
    if math.isinf(heights[best]):
        return centre, step / _NARROWING, done + 1
    at = centre + (best - _HALF_WIDTH) * step
    if best in (0, len(heights) - 1):
        return at, step * 2, done
    left, low, right = heights[best - 1:best + 2]
    bend = left - 2 * low + right
    shift = (left - right) / (2 * bend) if 0 < bend < math.inf else 0.0
    return at + shift * step, step / _NARROWING, done + 1


def boxcox_fit(df: DataFrame, key: str, value: str) -> DataFrame:
    """Maximum-likelihood Box-Cox lambda per group: ``key``, ``n``, ``lambda``.

    With ``z = ln x - mean(ln x)``, maximising the Box-Cox profile likelihood
    ``(lambda - 1) sum(ln x) - n/2 ln var_pop((x^lambda - 1)/lambda)`` equals
    minimising ``var_pop(expm1(lambda z) / lambda)`` (``var_pop(z)`` at 0).
    ``z`` is divided by its standard deviation first, so that the search starts
    at the right scale however close the values lie. A pass is one aggregation
    that sums up every candidate side by side, so no value is copied; one row
    per group reaches the driver. A parabola through the best candidate and its
    neighbours gives the centre of the next, closer candidates. When the best
    one lies at an end, the search moves there and widens, so lambda is
    unbounded. Groups whose values have fewer than two distinct values get a
    null lambda. Values must be positive.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    x = F.col(value)
    rows = df.select(key, x.alias("_x")).filter(F.col("_x").isNotNull())
    stats = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.avg(F.log("_x")).alias("_mu"), F.stddev_pop(F.log("_x")).alias("_sd"),
                                  F.min("_x").alias("_min"), F.max("_x").alias("_max"))
    stats = stats.checkpoint(eager=True)
    # One row per group reaches the driver: it holds the fit's per-group state anyway.
    groups = stats.select(key, (F.col("_min") <= 0).alias("_bad"), (F.col("_sd") > 0).alias("_fit"), "_sd")
    groups = groups.collect()
    if any(r["_bad"] for r in groups):
        raise ValueError(f"Box-Cox needs positive values; {value} has zero or negative entries")
    fit_groups = stats.filter(F.col("_sd") > 0).select(key, "_mu", "_sd")
    fitted = {r[key]: r["_sd"] for r in groups if r["_fit"] and r[key] is not None}
    z = rows.join(_broadcast_known(fit_groups, len(fitted)), key).select(
        key, ((F.log("_x") - F.col("_mu")) / F.col("_sd")).alias("_z"))
    z = z.checkpoint(eager=True)

    key_type = df.schema[key].dataType.simpleString()
    steps = range(-_HALF_WIDTH, _HALF_WIDTH + 1)
    # Per group: centre and step of the candidates, and narrowing passes done.
    state = {k: (0.0, _FIRST_STEP, 0) for k in fitted}
    while active := [(k, centre, step) for k, (centre, step, done) in state.items() if done < _PASSES]:
        brackets = spark.createDataFrame(active, f"{key} {key_type}, _centre double, _step double")
        tried = z.join(_broadcast_known(brackets, len(active)), key)
        spreads = [F.var_pop(_unit_boxcox(F.col("_z"), F.col("_centre") + i * F.col("_step"))) for i in steps]
        for k, scores in tried.groupBy(key).agg(F.array(*spreads)).collect():
            state[k] = _closer(*state[k], scores)
    lambdas = spark.createDataFrame([(k, centre / fitted[k]) for k, (centre, _, _) in state.items()], f"{key} {key_type}, lambda double")
    return stats.join(lambdas, key, "left").select(key, "n", "lambda")


def boxcox_value(x, lam) -> F.Column:
    """``(x^lambda - 1) / lambda``, or ``ln x`` at lambda 0; null when lambda is null."""
    x = F.col(x) if isinstance(x, str) else x
    lam = F.col(lam) if isinstance(lam, str) else lam
    return F.when(lam.isNull(), F.lit(None).cast("double")).when(lam == 0, F.log(x)).otherwise(
        F.expm1(lam * F.log(x)) / lam)
