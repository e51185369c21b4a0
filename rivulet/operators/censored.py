"""Quantiles of values of which some are only known to lie below a limit.

The product-limit (Kaplan-Meier) estimate, read from above: at each known value, the share of values below it shrinks by
the part of all values up to there that are equal to it. A censored value counts among those up to its limit and then
leaves without shrinking anything, so it is neither dropped nor taken at face value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.lookups import small_table
from rivulet.operators.ranks import attach_ranks, rank_spans, sorted_values

# How far a share may be below a probability because of rounding.
_ROUNDING = 1e-9


def censored_quantiles(df: DataFrame, keys: Sequence[str], value: str, censored: str, probs: Mapping[str, float]) -> DataFrame:
    """Per key: ``readings``, how many are ``censored``, and the named quantiles.

    ``value`` is the value itself, or its limit where the boolean ``censored`` is true. A quantile is null where it lies
    among the censored values below the smallest known one. Nulls in ``value`` are left out. The products run over the
    globally sorted values, part by part, so a frequent key spreads over many tasks.
    """
    keys = list(keys)
    known = F.col("copies") - F.col("censored")
    ordered = sorted_values(df.select(*keys, value, F.col(censored).alias("censored")), keys, value, marked="censored")
    ranks = attach_ranks(ordered, rank_spans(ordered, keys), keys).withColumn("copies", F.col("last_rank") - F.col("first_rank") + 1)
    # Only the smallest value can take away all that is left (a null here), and nothing below it needs the product.
    steps = ranks.withColumn("_kept", 1 - known / F.col("last_rank")).withColumn("_step", F.log("_kept"))

    later_parts = Window.partitionBy(*keys).orderBy(F.desc("_part")).rowsBetween(Window.unboundedPreceding, -1)
    parts = steps.groupBy(*keys, "_part").agg(F.sum("_step").alias("_all"))
    parts = small_table(parts.select(*[F.col(k).alias(f"_p_{k}") for k in keys], F.col("_part").alias("_p_part"),
                                     F.coalesce(F.sum("_all").over(later_parts), F.lit(0.0)).alias("_later")))
    higher = Window.partitionBy("_part", *keys).orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    within = steps.withColumn("_higher", F.coalesce(F.sum("_step").over(higher), F.lit(0.0)))
    same = within["_part"] == parts["_p_part"]
    for k in keys:
        same = same & within[k].eqNullSafe(parts[f"_p_{k}"])
    shares = within.join(parts, same).withColumn("_share", F.exp(F.col("_higher") + F.col("_later")))

    reached = {name: F.min(F.when((known > 0) & (F.col("_share") >= p - _ROUNDING), F.col("value"))) for name, p in probs.items()}
    lowest = F.min_by(F.when(known > 0, F.col("_share") * F.col("_kept")), F.when(known > 0, F.col("value")))
    found = shares.groupBy(*keys).agg(F.sum("copies").alias("readings"), F.sum("censored").alias("_censored"), lowest.alias("_below"),
                                      *[q.alias(name) for name, q in reached.items()])
    return found.select(*keys, "readings", F.col("_censored").alias("censored"),
                        *[F.when(F.col("_below") < p - _ROUNDING, F.col(name)).alias(name) for name, p in probs.items()])
