"""Readings below the detection limit, which publishers mark with a flag, a remark or a quality column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.numbers import convert_units
from rivulet.operators.censored import censored_quantiles
from rivulet.operators.cleaning import drop_missing, positive, union_sources
from rivulet.plans import gemstat, glorich, waterbase
from rivulet.plans.harmonize import converted_value, with_rules

#: Flags and remarks that mean "below the detection limit".
BELOW_LIMIT = ["<", "<DL", "b.d.l."]
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def readings_with_limits(gems: tuple[DataFrame, DataFrame, DataFrame], wb: tuple[DataFrame, DataFrame, DataFrame],
                         glo: tuple[DataFrame, DataFrame, DataFrame], rules: DataFrame) -> DataFrame:
    """``param_code``, ``origin``, ``value`` in common units, and whether the true value is ``censored``, which is below ``value``.

    These are the harmonised readings, and those that the GLORICH-style preparation leaves out for such a remark. Where a
    censored reading names its quantification limit, that is its value.
    """
    marked = lambda column: {"censored": F.coalesce(F.col(column).isin(BELOW_LIMIT), F.lit(False)), "limit": F.lit(None).cast("double")}
    below = {"censored": F.coalesce("result_quality_observed_value_below_loq", F.lit(False)), "limit": F.col("procedure_loq_value")}
    union = union_sources([gemstat.river_readings(*gems, extra=marked("value_flags")), waterbase.river_readings(*wb, extra=below),
                           glorich.unremarked_readings(*glo, allowed=BELOW_LIMIT, extra=marked("remark"))])
    common = with_rules(drop_missing(union, "value"), rules).where(positive(converted_value()) & F.col("date").isNotNull())
    limit = convert_units("limit", "divisor", "multiplier")
    return common.select(F.col("new_code").alias("param_code"), "origin", "censored",
                         F.when(F.col("censored") & positive(limit), limit).otherwise(converted_value()).alias("value"))


def detection_limit_quartiles(readings: DataFrame) -> DataFrame:
    """Quartiles per parameter and origin that treat censored readings as unknown low values."""
    return censored_quantiles(readings, ["param_code", "origin"], "value", "censored", QUARTILES)
