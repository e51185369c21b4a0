"""Harmonisation: the three sources' canonical readings in one vocabulary and set of units.

Each reading is looked up in the conversion rules by (origin, source code);
the value becomes ``value / divisor * multiplier`` and code, description and
unit become the common ones, whatever the reading's own unit. Only positive,
dated readings are kept. Everything is one broadcast lookup and narrow
expressions on the observation table; the monthly statistics add the only
shuffle of the chain.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.numbers import convert_units, fill_unit
from rivulet.operators.aggregates import monthly_stats, sorted_distinct
from rivulet.operators.cleaning import positive, union_sources
from rivulet.operators.lookups import checked_broadcast, lookup
from rivulet.schemas import CANONICAL_COLUMNS, ORIGIN_GEMSTAT, ORIGIN_GLORICH, ORIGIN_WATERBASE

RULE_KEYS = ["origin", "param_code"]


def combine_sources(sources: Iterable[DataFrame]) -> DataFrame:
    """Bag union of canonical tables, station ids as text on every side."""
    frames = [df.select(*[F.col(c).cast("string").alias(c) if c == "station_id" else F.col(c)
                          for c in CANONICAL_COLUMNS]) for df in sources]
    return union_sources(frames)


def _rules(rules: DataFrame) -> DataFrame:
    # Rows equal in (origin, param_code) are copies, so one of each is enough
    # and the lookup can never multiply readings.
    return rules.select("origin", "param_code", "divisor", "multiplier", "new_unit",
                        "new_code", "new_desc").distinct()


def with_rules(obs: DataFrame, rules: DataFrame, how: str = "inner") -> DataFrame:
    """Attach each reading's conversion rule; with ``how='left'`` unmapped readings keep null rule columns."""
    return lookup(obs, _rules(rules), RULE_KEYS, how=how, bound=rules)


def converted_value() -> Column:
    """The reading's value in the rule's unit."""
    return convert_units("value", "divisor", "multiplier")


def convert(mapped: DataFrame) -> DataFrame:
    """Canonical columns in the common vocabulary; a null unit becomes the empty string."""
    return mapped.select(
        "lat", "lon", "date", "station_id",
        F.col("new_code").alias("param_code"),
        F.col("new_desc").alias("param_desc"),
        converted_value().alias("value"),
        fill_unit("new_unit").alias("unit"),
        "origin",
    )


def harmonize(union: DataFrame, rules: DataFrame) -> DataFrame:
    """Readings with a rule, a positive converted value and a date, in common units."""
    out = convert(with_rules(union, rules))
    return out.filter(positive("value") & F.col("date").isNotNull())


def monthly_climatology(harmonized: DataFrame) -> DataFrame:
    """Count, mean, sample std and CV per station, parameter and calendar month, years pooled."""
    return monthly_stats(harmonized)


def rejects(union: DataFrame, rules: DataFrame) -> DataFrame:
    """Readings harmonisation drops, as given, with the first rule each one fails."""
    mapped = with_rules(union, rules, how="left").withColumn("_new", converted_value())
    reason = (F.when(F.col("new_code").isNull(), F.lit("no_rule"))
              .when(~positive("_new"), F.lit("not_positive"))
              .when(F.col("date").isNull(), F.lit("no_date")))
    return mapped.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        *CANONICAL_COLUMNS, "reason")


def stage_counts(union: DataFrame, rules: DataFrame) -> DataFrame:
    """Readings per origin after each harmonisation step: input, mapped, positive, dated."""
    mapped = with_rules(union, rules, how="left").withColumn("_new", converted_value())
    has_rule = F.col("new_code").isNotNull()
    is_pos = has_rule & positive("_new")
    dated = is_pos & F.col("date").isNotNull()
    counts = mapped.groupBy("origin").agg(
        F.count(F.lit(1)).alias("input"),
        F.count_if(has_rule).alias("mapped"),
        F.count_if(is_pos).alias("positive"),
        F.count_if(dated).alias("dated"),
    )
    stages = F.array(*[F.struct(F.lit(name).alias("stage"), F.lit(i).alias("stage_order"),
                                F.col(name).alias("n_rows"))
                       for i, name in enumerate(["input", "mapped", "positive", "dated"], start=1)])
    return counts.select("origin", F.inline(stages))


def unit_check(harmonized: DataFrame) -> DataFrame:
    """Per common code: its distinct units (sorted), their number and the reading count."""
    return harmonized.groupBy("param_code").agg(
        sorted_distinct("unit").alias("units"),
        F.count(F.lit(1)).alias("readings"),
    ).select("param_code", "units", F.size("units").cast("bigint").alias("n_units"), "readings")


def unmapped_codes(union: DataFrame, rules: DataFrame) -> DataFrame:
    """Source codes with no conversion rule, with readings and distinct stations."""
    keys = checked_broadcast(_rules(rules).select(*RULE_KEYS).distinct(), bound=rules)
    missing = union.join(keys, RULE_KEYS, "left_anti")
    return missing.groupBy("origin", "param_code").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("station_id").alias("stations"))


def conversion_audit(union: DataFrame, rules: DataFrame) -> DataFrame:
    """Per origin, source code and source unit: readings and the rule that applies (null if none)."""
    counts = union.groupBy("origin", "param_code", "unit").agg(F.count(F.lit(1)).alias("readings"))
    audited = with_rules(counts, rules, how="left")
    return audited.select("origin", "param_code", "unit", "readings", "divisor", "multiplier",
                          "new_code", "new_unit")


def negative_counts(union: DataFrame, rules: DataFrame) -> DataFrame:
    """Per origin and common code: converted readings, and how many are negative or zero."""
    mapped = with_rules(union, rules)
    v = converted_value()
    return mapped.groupBy("origin", F.col("new_code").alias("param_code")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(v < 0).alias("negative"),
        F.count_if(v == 0).alias("zero"))


def origin_parameter_counts(harmonized: DataFrame) -> DataFrame:
    """Readings, distinct stations and date span per origin and common code."""
    return harmonized.groupBy("origin", "param_code").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("station_id").alias("stations"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))


def approx_station_counts(harmonized: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Readings (exact) and an estimate of distinct stations per origin and common code.

    HyperLogLog++ sketches merge across tasks in constant memory per group.
    """
    return harmonized.groupBy("origin", "param_code").agg(
        F.count(F.lit(1)).alias("readings"),
        F.greatest(F.approx_count_distinct("station_id", rsd), F.lit(1)).cast("bigint").alias("stations"))


def station_register(harmonized: DataFrame) -> DataFrame:
    """One row per (origin, station id, coordinates): readings, parameters and date span."""
    return harmonized.groupBy("origin", "station_id", "lat", "lon").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("param_code").alias("parameters"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))


def station_counts(union: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct station id texts per source (named in lower case), in the harmonised and in the monthly table.

    One pass marks for every station id where it occurs, so no source is prepared more than once.
    """
    mapped = with_rules(union, rules, how="left")
    harmonized = F.col("new_code").isNotNull() & positive(converted_value()) & F.col("date").isNotNull()
    monthly = harmonized & F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("new_desc").isNotNull()
    datasets = {origin.lower(): F.col("origin") == origin for origin in (ORIGIN_GEMSTAT, ORIGIN_WATERBASE, ORIGIN_GLORICH)}
    datasets |= {"harmonized": harmonized, "monthly": monthly}
    stations = mapped.where(F.col("station_id").isNotNull()).groupBy("station_id").agg(*[F.bool_or(c).alias(name) for name, c in datasets.items()])
    counts = stations.agg(*[F.count_if(name).alias(name) for name in datasets])
    return counts.unpivot([], list(datasets), "dataset", "stations")
