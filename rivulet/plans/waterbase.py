"""Waterbase-style tables: sites, determinands and measurement versions -> canonical readings.

Readings come from river water bodies ('RW') measured at surface-water sites
that have at least one coordinate. Measurement records are versioned: a
record id (uid) may come again later as a correction. ``latest_versions``
keeps only the newest version of each record, and is the merge used both by
batch jobs and by the streaming ingest.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.dates import iso_day
from rivulet.functions.numbers import is_missing
from rivulet.operators.aggregates import sorted_distinct
from rivulet.operators.cleaning import (
    Watch,
    dedupe_rows,
    drop_missing,
    drop_unlocated,
    keep_containing,
    keep_equal,
    spread_rows,
    to_canonical,
    unwatched,
)
from rivulet.operators.lookups import lookup, lookup_renamed
from rivulet.schemas import ORIGIN_WATERBASE

RIVER_CATEGORY = "RW"
SURFACE_SCHEME = "Surface"
VERSION_COLUMN = "metadata_begin_life_span_version"

def _canonical_map() -> dict:
    return {
        "lat": "lat",
        "lon": "lon",
        "date": iso_day("phenomenon_time_sampling_date"),
        "station_id": "monitoring_site_identifier",
        "param_code": "observed_property_determinand_code",
        "param_desc": "label",
        "value": "result_observed_value",
        "unit": "result_uom",
    }


def site_stages(sites: DataFrame) -> list[tuple[str, DataFrame]]:
    """The site table after each filter of the preparation, in order."""
    distinct = dedupe_rows(sites)
    located = drop_unlocated(distinct, "lat", "lon", how="all")
    surface = keep_containing(located, "water_body_identifier_scheme", SURFACE_SCHEME)
    return [("raw", sites), ("distinct", distinct), ("located", located), ("surface", surface)]


def surface_sites(sites: DataFrame) -> DataFrame:
    """Located surface-water site rows that readings are joined to (not de-duplicated after projection)."""
    return site_stages(sites)[-1][1].select("monitoring_site_identifier", "lon", "lat")


def river_readings(sites: DataFrame, properties: DataFrame, measurements: DataFrame,
                   dedupe_measurements: bool = True, extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Canonical river readings from located surface-water sites, those without a value included.

    ``extra`` adds columns made from the quantification limit of the measurement.
    """
    rows = dedupe_rows(measurements) if dedupe_measurements else measurements
    rows = keep_equal(rows, "parameter_water_body_category", RIVER_CATEGORY).select(
        "monitoring_site_identifier", "observed_property_determinand_code",
        "phenomenon_time_sampling_date", "result_observed_value", "result_uom",
        "result_quality_observed_value_below_loq", "procedure_loq_value")
    joined = lookup(rows, surface_sites(sites), "monitoring_site_identifier", bound=sites)
    labels = properties.select("notation", "label")
    joined = lookup_renamed(joined, labels, "observed_property_determinand_code", "notation", bound=properties)
    return to_canonical(joined, _canonical_map(), ORIGIN_WATERBASE, extra)


def prepare(sites: DataFrame, properties: DataFrame, measurements: DataFrame,
            dedupe_measurements: bool = True, watch: Watch = unwatched) -> DataFrame:
    """Canonical river readings from located surface-water sites; every record version stays."""
    return drop_missing(watch(river_readings(sites, properties, measurements, dedupe_measurements)), "value")


def version_order(df: DataFrame) -> F.Column:
    """Ordering struct of a record version: load time, then value, then remarks, then the rest.

    Spark orders null first and NaN above every number, so the greatest struct
    is the newest version, ties going to the greater value (NaN highest) and
    then to the greater remarks text. The remaining columns only make the
    choice deterministic among otherwise equal rows.
    """
    lead = [VERSION_COLUMN, "result_observed_value", "remarks"]
    rest = [c for c in df.columns if c not in lead]
    return F.struct(*[F.col(c) for c in lead + rest])


def latest_versions(measurements: DataFrame) -> DataFrame:
    """One row per uid: its latest version, all columns as stored.

    A single ``max`` of a struct per uid, combined partially in every task, so
    a record with many versions or a hot site never concentrates in one task.
    Merging the result with more versions, or with itself, gives the same
    table: the merge is idempotent, commutative and associative.
    """
    columns = measurements.columns
    best = measurements.groupBy("uid").agg(F.max(version_order(measurements)).alias("_v"))
    return best.select(*[F.col(f"_v.{c}").alias(c) if c != "uid" else F.col("uid") for c in columns])


def upsert_versions(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of record versions into a latest-version table keyed by uid."""
    return latest_versions(current.unionByName(batch.select(*current.columns)))


def unit_catalog(readings: DataFrame, properties: DataFrame) -> DataFrame:
    """Units each determinand carries in its readings, with its label."""
    units = readings.filter(F.col("param_code").isNotNull()).groupBy("param_code").agg(
        sorted_distinct("unit").alias("units"))
    labels = properties.select(F.col("notation").alias("param_code"), "label")
    return lookup(units, labels, "param_code", how="left", bound=properties).select("param_code", "units", "label")


def quality_counts(measurements: DataFrame) -> DataFrame:
    """Missing, below-quantification, negative and zero values per determinand."""
    v = F.col("result_observed_value")
    return dedupe_rows(spread_rows(measurements)).groupBy("observed_property_determinand_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_missing(v)).alias("missing"),
        F.count_if(F.coalesce(F.col("result_quality_observed_value_below_loq"), F.lit(False))).alias("below_loq"),
        F.count_if(~F.isnan(v) & (v < 0)).alias("negative"),
        F.count_if(v == 0).alias("zero"),
    )


def site_schemes(sites: DataFrame) -> DataFrame:
    """Distinct water-body identifier schemes with row and site counts."""
    scheme = F.col("water_body_identifier_scheme")
    return dedupe_rows(sites).groupBy("water_body_identifier_scheme").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("monitoring_site_identifier").alias("sites"),
    ).withColumn("surface", F.coalesce(scheme.contains(SURFACE_SCHEME), F.lit(False)))


def site_stage_counts(sites: DataFrame) -> DataFrame:
    """Rows and distinct sites after each site filter, as one small table."""
    parts = []
    for order, (stage, df) in enumerate(site_stages(sites), start=1):
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows"),
                            F.count_distinct("monitoring_site_identifier").alias("sites"))
                     .select(F.lit(stage).alias("stage"), F.lit(order).alias("stage_order"), "n_rows", "sites"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
