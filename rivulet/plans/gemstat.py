"""GEMS-style workbooks: station, parameter and sample sheet rows -> canonical readings.

Two variants: the lenient preparation keeps flagged, non-positive and
unlocated readings of river stations; the strict extraction keeps only
located river stations, allow-listed codes and present, positive, unflagged
values.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.dates import iso_day
from rivulet.functions.numbers import is_missing
from rivulet.operators.aggregates import sorted_distinct
from rivulet.operators.cleaning import Watch, dedupe_rows, drop_missing, keep_equal, to_canonical, unwatched
from rivulet.operators.lookups import checked_broadcast, lookup
from rivulet.schemas import ORIGIN_GEMSTAT

RIVER_STATION = "River station"

def _canonical_map() -> dict:
    return {
        "lat": "latitude",
        "lon": "longitude",
        "date": iso_day("sample_date"),
        "station_id": "gems_station_number",
        "param_code": "parameter_code",
        "param_desc": "parameter_long_name",
        "value": "value",
        "unit": "unit",
    }


def station_sheet(stations: DataFrame) -> DataFrame:
    """Station rows of all workbooks, once each, with the number of workbooks listing them."""
    keys = [c for c in stations.columns if c != "workbook"]
    return stations.groupBy(*keys).agg(F.count_distinct("workbook").alias("n_workbooks"))


def distinct_station_rows(stations: DataFrame) -> DataFrame:
    """Station rows with repeats across workbooks removed (the workbook column is ignored)."""
    return dedupe_rows(stations, ignore=["workbook"])


def river_stations(stations: DataFrame) -> DataFrame:
    """Distinct river station rows with their coordinates (not de-duplicated after projection)."""
    rows = keep_equal(distinct_station_rows(stations), "water_type", RIVER_STATION)
    return rows.select("gems_station_number", "latitude", "longitude")


def _parameter_rows(parameters: DataFrame) -> DataFrame:
    return dedupe_rows(parameters).select("parameter_code", "parameter_long_name")


def _sample_rows(samples: DataFrame) -> DataFrame:
    return dedupe_rows(samples).select(
        "gems_station_number", "sample_date", "parameter_code", "value_flags", "value", "unit")


def river_readings(stations: DataFrame, parameters: DataFrame, samples: DataFrame,
                   extra: Mapping[str, Column] | None = None, watch_samples: Watch = unwatched) -> DataFrame:
    """Canonical readings of river stations, those without a value included; ``extra`` adds columns made from the sample rows."""
    joined = lookup(watch_samples(_sample_rows(samples)), river_stations(stations), "gems_station_number", bound=stations)
    joined = lookup(joined, _parameter_rows(parameters), "parameter_code", bound=parameters)
    return to_canonical(joined, _canonical_map(), ORIGIN_GEMSTAT, extra)


def prepare_lenient(stations: DataFrame, parameters: DataFrame, samples: DataFrame,
                    watch: Watch = unwatched, watch_samples: Watch = unwatched) -> DataFrame:
    """Canonical readings of river stations; flagged, zero, negative and unlocated readings stay.

    A sample matching k river station rows appears k times; readings equal
    after projection all stay, since de-duplication only sees raw rows.
    """
    return drop_missing(watch(river_readings(stations, parameters, samples, watch_samples=watch_samples)), "value")


def strict_value() -> Column:
    """A present, positive value without a flag."""
    return ~is_missing("value") & (F.col("value") > 0) & F.col("value_flags").isNull()


def prepare_strict(stations: DataFrame, parameters: DataFrame, samples: DataFrame,
                   allowlist: DataFrame, allow_column: str = "gemstat") -> DataFrame:
    """Located river stations, allow-listed codes, present positive unflagged values."""
    station_rows = distinct_station_rows(stations).filter(
        (F.col("water_type") == RIVER_STATION)
        & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select("gems_station_number", "latitude", "longitude")
    allowed = (allowlist.select(F.col(allow_column).alias("parameter_code"))
               .filter(F.col("parameter_code").isNotNull()).distinct())
    readings = _sample_rows(samples).filter(strict_value())
    readings = readings.join(checked_broadcast(allowed, bound=allowlist), "parameter_code", "left_semi")
    joined = lookup(readings, station_rows, "gems_station_number", bound=stations)
    joined = lookup(joined, _parameter_rows(parameters), "parameter_code", bound=parameters)
    return to_canonical(joined, _canonical_map(), ORIGIN_GEMSTAT)


def unit_catalog_lenient(readings: DataFrame, parameters: DataFrame) -> DataFrame:
    """Units each code carries in its readings, once per distinct parameter row; rows that differ in their unit all count."""
    units = readings.filter(F.col("param_code").isNotNull()).groupBy("param_code").agg(
        sorted_distinct("unit").alias("units"))
    names = _parameter_rows(parameters).withColumnRenamed("parameter_code", "param_code")
    joined = lookup(units, names, "param_code", bound=parameters)
    return joined.select("param_code", "units", F.col("parameter_long_name").alias("param_desc"))


def unit_catalog_strict(readings: DataFrame) -> DataFrame:
    """Units per (code, long name) of the strict readings, tagged with their origin."""
    cond = F.col("param_code").isNotNull() & F.col("param_desc").isNotNull()
    cat = readings.filter(cond).groupBy("param_code", "param_desc").agg(sorted_distinct("unit").alias("units"))
    return cat.select("param_code", "param_desc", "units", F.lit(ORIGIN_GEMSTAT).alias("origin"))


def quality_counts(samples: DataFrame) -> DataFrame:
    """Missing, flagged, negative and zero values per code in the de-duplicated sample rows."""
    v = F.col("value")
    return dedupe_rows(samples).groupBy("parameter_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_missing(v)).alias("missing"),
        F.count_if(F.col("value_flags").isNotNull()).alias("flagged"),
        F.count_if(~F.isnan(v) & (v < 0)).alias("negative"),
        F.count_if(v == 0).alias("zero"),
    )


def water_types(stations: DataFrame) -> DataFrame:
    """Distinct water types of the station rows with row and station counts."""
    return distinct_station_rows(stations).groupBy("water_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("gems_station_number").alias("stations"))
