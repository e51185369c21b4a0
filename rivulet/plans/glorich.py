"""GLORICH-style point layer and wide sample table -> canonical long readings.

Each sample row carries one text column per parameter, written with a
decimal comma, and a remark column ``<name>_vrc``. The wide table is
de-duplicated on raw rows, turned long in one generator step, and readings
with a remark or without a readable value are dropped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.dates import GLORICH_TIMESTAMP_FORMATS, timestamp_day
from rivulet.operators.aggregates import sorted_distinct
from rivulet.operators.cleaning import Watch, dedupe_rows, drop_missing, to_canonical, unwatched
from rivulet.operators.lookups import lookup, lookup_renamed
from rivulet.operators.reshape import unpivot_with_remarks
from rivulet.functions.numbers import parse_decimal_comma
from rivulet.schemas import ORIGIN_GLORICH

SAMPLE_IDS = ["stat_id", "result_datetime"]


def point_stations(locations: DataFrame) -> DataFrame:
    """Station id with lat = geometry.y and lon = geometry.x (both null without geometry)."""
    return locations.select("stat_id", F.col("geometry.y").alias("lat"), F.col("geometry.x").alias("lon"))


def long_readings(hydrochem: DataFrame) -> DataFrame:
    """One row per distinct wide row and (value, remark) pair, unfiltered."""
    return unpivot_with_remarks(dedupe_rows(hydrochem), SAMPLE_IDS)


def unremarked_readings(locations: DataFrame, parameters: DataFrame, hydrochem: DataFrame,
                        formats=GLORICH_TIMESTAMP_FORMATS, allowed: Sequence[str] = (),
                        extra: Mapping[str, Column] | None = None, watch_remarks: Watch = unwatched) -> DataFrame:
    """Canonical readings without remarks other than those ``allowed``; readings without a readable value are included.

    ``extra`` adds columns made from the ``remark``.
    """
    readings = watch_remarks(long_readings(hydrochem)).filter(F.col("remark").isNull() | F.col("remark").isin(*allowed))
    readings = readings.select("stat_id", timestamp_day("result_datetime", formats).alias("date"),
                               "obs_param", "obs_value", "remark")
    joined = lookup(readings, point_stations(locations), "stat_id", bound=locations)
    params = parameters.select("parameter_name", "description", "unit")
    joined = lookup_renamed(joined, params, "obs_param", "parameter_name", bound=parameters)
    return to_canonical(joined, {
        "lat": "lat",
        "lon": "lon",
        "date": "date",
        "station_id": F.col("stat_id").cast("string"),
        "param_code": "obs_param",
        "param_desc": "description",
        "value": "obs_value",
        "unit": "unit",
    }, ORIGIN_GLORICH, extra)


def prepare(locations: DataFrame, parameters: DataFrame, hydrochem: DataFrame,
            formats=GLORICH_TIMESTAMP_FORMATS, watch: Watch = unwatched, watch_remarks: Watch = unwatched) -> DataFrame:
    """Canonical readings without remarks and with a readable value."""
    return drop_missing(watch(unremarked_readings(locations, parameters, hydrochem, formats, watch_remarks=watch_remarks)), "value")


def unit_catalog(readings: DataFrame, parameters: DataFrame) -> DataFrame:
    """Units each parameter carries in its readings, with its description."""
    units = readings.filter(F.col("param_code").isNotNull()).groupBy("param_code").agg(
        sorted_distinct("unit").alias("units"))
    desc = parameters.select(F.col("parameter_name").alias("param_code"), "description")
    return lookup(units, desc, "param_code", how="left", bound=parameters).select(
        "param_code", "units", "description")


def value_parse_audit(hydrochem: DataFrame) -> DataFrame:
    """Every distinct value text of the paired columns, how it parses, and how often it occurs."""
    cells = unpivot_with_remarks(hydrochem, SAMPLE_IDS).filter(F.col("obs_text").isNotNull())
    counts = cells.groupBy(F.col("obs_text").alias("text")).agg(F.count(F.lit(1)).alias("cells"))
    return counts.select("text", parse_decimal_comma("text").alias("value"), "cells")


def sample_days(hydrochem: DataFrame, formats=GLORICH_TIMESTAMP_FORMATS) -> DataFrame:
    """Every distinct sample timestamp text with its day and number of occurrences."""
    counts = hydrochem.groupBy(F.col("result_datetime").alias("text")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("text", timestamp_day("text", formats).alias("day"), "n_rows")


def quality_counts(long: DataFrame) -> DataFrame:
    """Per parameter column: cells, cells with text, unreadable text, remarks and negatives."""
    text, value, remark = F.col("obs_text"), F.col("obs_value"), F.col("remark")
    return long.groupBy("obs_param").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(text.isNotNull()).alias("with_text"),
        F.count_if(text.isNotNull() & value.isNull()).alias("unreadable"),
        F.count_if(remark.isNotNull()).alias("remarks"),
        F.count_if(remark.isNotNull() & value.isNotNull()).alias("remarked_values"),
        F.count_if(value < 0).alias("negative"),
    )
