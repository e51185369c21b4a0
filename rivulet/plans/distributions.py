"""Distribution analysis: trimming, stable monthly groups, Box-Cox normalisation and profiles.

The readings are trimmed to per-parameter upper limits, aggregated to monthly
station groups, and groups with a coefficient of variation below one half are
kept. One Box-Cox lambda is fitted per parameter on the groups' means (all
origins together) and applied to them; skewness before and after shows the
effect. The profiles (box plots, histograms, Q-Q points, quantiles) describe
each stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.dates import calendar_year
from rivulet.functions.numbers import fill_unit
from rivulet.functions.stats import adjusted_skewness, round_half_even
from rivulet.operators.aggregates import keep_stable, monthly_stats
from rivulet.operators.distribution import boxcox_fit, boxcox_value
from rivulet.operators.lookups import lookup, small_table
from rivulet.operators.ranks import exact_quantiles
from rivulet.schemas import CANONICAL_COLUMNS, MONTHLY_KEYS
from rivulet.session import checkpoint_dir

NORMALIZED_COLUMNS = MONTHLY_KEYS + ["month", "count", "mean", "std", "cv", "skew", "lambda", "pt_value", "pt_skew"]
STATION_MONTH = ["lat", "lon", "station_id", "origin", "month"]


def _limits(limits: DataFrame) -> DataFrame:
    return limits.select("param_code", "upper_limit").distinct()


def trim_to_limits(obs: DataFrame, limits: DataFrame) -> DataFrame:
    """Drop readings above their parameter's upper limit; values equal to it and unlimited codes stay."""
    filled = obs.withColumn("unit", fill_unit("unit"))
    joined = lookup(filled, _limits(limits), "param_code", how="left", bound=limits)
    keep = ~F.coalesce(F.col("value") > F.col("upper_limit"), F.lit(False))
    return joined.filter(keep).select(*CANONICAL_COLUMNS)


def trim_impact(obs: DataFrame, limits: DataFrame) -> DataFrame:
    """Readings per parameter before and after trimming, with the limit used."""
    joined = lookup(obs, _limits(limits), "param_code", how="left", bound=limits)
    removed = F.coalesce(F.col("value") > F.col("upper_limit"), F.lit(False))
    counts = joined.groupBy("param_code").agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(~removed).alias("rows_after"),
        F.max("upper_limit").alias("upper_limit"))
    return counts.select("param_code", "rows_before", "rows_after",
                         (F.col("rows_before") - F.col("rows_after")).alias("removed"), "upper_limit")


def value_skew(obs: DataFrame, key: str = "param_code", value: str = "value") -> DataFrame:
    """Rows and bias-adjusted skewness of the values per parameter."""
    return obs.groupBy(key).agg(F.count(F.lit(1)).alias("n"), adjusted_skewness(value).alias("skew"))


def quantile_99(obs: DataFrame) -> DataFrame:
    """Exact 99th percentile per parameter, linearly interpolated."""
    return exact_quantiles(obs, ["param_code"], "value", {"q99": 0.99})


def approx_quantiles(obs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and 99th percentile per parameter from mergeable sketches; rank error about n / accuracy."""
    probs = F.array(*[F.lit(p) for p in (0.25, 0.5, 0.75, 0.99)])
    agg = obs.groupBy("param_code").agg(F.count(F.lit(1)).alias("n"),
                                        F.percentile_approx("value", probs, accuracy).alias("_q"))
    return agg.select("param_code", "n", *[F.col("_q")[i].alias(name)
                                           for i, name in enumerate(["q25", "q50", "q75", "q99"])])


def year_range(obs: DataFrame) -> DataFrame:
    return obs.agg(F.min(calendar_year("date")).alias("first_year"), F.max(calendar_year("date")).alias("last_year"))


def yearly_coverage(obs: DataFrame) -> DataFrame:
    """Non-null entries of every column per calendar year and parameter."""
    counted = ["lat", "lon", "date", "station_id", "param_desc", "value", "unit", "origin"]
    return obs.groupBy(calendar_year("date").alias("year"), "param_code").agg(
        *[F.count(c).alias(f"n_{c}") for c in counted])


def stable_groups(trimmed: DataFrame, max_cv: float = 0.5) -> DataFrame:
    """Monthly station groups of the trimmed readings with CV below ``max_cv``."""
    return keep_stable(monthly_stats(trimmed.withColumn("unit", fill_unit("unit"))), max_cv)


def normalize(trimmed: DataFrame, max_cv: float = 0.5) -> DataFrame:
    """Stable monthly groups with their parameter's mean skew, Box-Cox lambda, transformed mean and its skew."""
    checkpoint_dir(trimmed.sparkSession)
    groups = stable_groups(trimmed, max_cv).checkpoint(eager=True)
    skew = groups.groupBy("param_code").agg(adjusted_skewness("mean").alias("skew"))
    lambdas = boxcox_fit(groups, "param_code", "mean").select("param_code", "lambda")
    per_param = small_table(skew.join(lambdas, "param_code", "left"))
    transformed = groups.join(per_param, "param_code").withColumn("pt_value", boxcox_value("mean", "lambda"))
    pt_skew = transformed.groupBy("param_code").agg(adjusted_skewness("pt_value").alias("pt_skew"))
    return transformed.join(small_table(pt_skew), "param_code").select(*NORMALIZED_COLUMNS)


def boxcox_lambdas(normalized: DataFrame) -> DataFrame:
    """Groups and fitted lambda per parameter."""
    return normalized.groupBy("param_code").agg(F.count(F.lit(1)).alias("n"), F.first("lambda").alias("lambda"))


def transformed_means(normalized: DataFrame) -> DataFrame:
    return normalized.select(*MONTHLY_KEYS, "month", "mean", "lambda", "pt_value")


def skew_before_after(normalized: DataFrame, raw_skew: DataFrame) -> DataFrame:
    """Skew of raw readings, of stable monthly means and of transformed means, per parameter."""
    per_param = normalized.groupBy("param_code").agg(F.first("skew").alias("mean_skew"),
                                                     F.first("pt_skew").alias("pt_skew"))
    raw = raw_skew.select("param_code", F.col("skew").alias("raw_skew"))
    return per_param.join(small_table(raw), "param_code", "left").select("param_code", "raw_skew", "mean_skew", "pt_skew")


def skew_labels(normalized: DataFrame) -> DataFrame:
    """Transformed-value skew per parameter rounded half-to-even to two decimals."""
    return normalized.groupBy("param_code").agg(round_half_even(F.avg("pt_skew"), 2).alias("skew2"))


def parameter_labels(normalized: DataFrame) -> DataFrame:
    """``code (unit)`` per parameter with its smallest unit, or the bare code for pH."""
    units = normalized.groupBy("param_code").agg(F.min("unit").alias("unit"))
    label = F.when(F.col("param_code") == "pH", F.col("param_code")).otherwise(
        F.concat(F.col("param_code"), F.lit(" ("), F.col("unit"), F.lit(")")))
    return units.select("param_code", "unit", label.alias("label"))


def stations_per_parameter(normalized: DataFrame) -> DataFrame:
    return normalized.groupBy("param_code").agg(F.count_distinct("station_id").alias("stations"),
                                                F.count(F.lit(1)).alias("groups"))


def cv_filter_summary(monthly: DataFrame, max_cv: float = 0.5) -> DataFrame:
    """Monthly groups, single-sample groups and groups passing the CV filter, per parameter."""
    stable = F.coalesce(F.col("cv") < max_cv, F.lit(False))
    counts = monthly.groupBy("param_code").agg(
        F.count(F.lit(1)).alias("groups"),
        F.count_if(F.col("count") == 1).alias("single_sample"),
        F.count_if(stable).alias("stable"))
    return counts.withColumn("dropped", F.col("groups") - F.col("stable"))


def _with_finite_means(normalized: DataFrame) -> DataFrame:
    return normalized.where(F.col("pt_value").isNotNull() & ~F.isnan("pt_value") & (F.abs("pt_value") < float("inf")))


def station_month_features(normalized: DataFrame) -> DataFrame:
    """One row per station and calendar month with the transformed means of all parameters as a list of fixed width.

    ``features`` has an entry for every parameter of the table, in ascending order of their codes, which is null where the
    station has no mean for it in that month; ``measured`` counts the others. Means that differ only in description or
    unit are averaged. The codes come from the conversion rules, so there are few enough to name them in the plan.
    """
    means = _with_finite_means(normalized)
    codes = sorted(r.param_code for r in means.select("param_code").distinct().collect())
    of_code = [F.avg(F.when(F.col("param_code") == code, F.col("pt_value"))) for code in codes]
    features = means.groupBy(*STATION_MONTH).agg(F.array(*of_code).cast("array<double>").alias("features"))
    return features.withColumn("measured", F.size(F.array_compact("features")).cast("bigint"))


def parameter_correlations(normalized: DataFrame) -> DataFrame:
    """``n`` and Pearson ``correlation`` of the transformed means of every two parameters at the same station and month.

    A station and month has one row per parameter, so its pairs come from one short list and no join is needed. The sums
    behind each correlation are merged task by task.
    """
    together = _with_finite_means(normalized).groupBy(*STATION_MONTH).agg(F.collect_list(F.struct("param_code", "pt_value")).alias("means"))
    pairs = F.flatten(F.transform("means", lambda a: F.transform(F.filter("means", lambda b: b.param_code > a.param_code), lambda b: F.struct(
        a.param_code.alias("param_a"), b.param_code.alias("param_b"), a.pt_value.alias("a"), b.pt_value.alias("b")))))
    constant = (F.min("a") == F.max("a")) | (F.min("b") == F.max("b"))
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return together.select(F.inline(pairs)).groupBy("param_a", "param_b").agg(
        F.count(F.lit(1)).alias("n"), F.when(~constant, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation"))
