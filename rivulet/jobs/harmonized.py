"""Harmonisation and monthly statistics jobs, with their profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.jobs import sources
from rivulet.operators.aggregates import keep_stable, preview
from rivulet.plans import harmonize as hz
from rivulet.schemas import MONTHLY_KEYS
from rivulet.sources.tables import river_tables


def source_union(spark: SparkSession, data_dir: str, strict: bool = False,
                 current_waterbase: bool = False) -> DataFrame:
    """Bag union of the three source jobs' canonical readings."""
    t = river_tables(spark, data_dir)  # held so the source jobs share the opened tables
    gems = (sources.gemstat_extract_strict if strict else sources.gemstat_prepare_lenient)(spark, data_dir)
    wb = (sources.waterbase_prepare_current if current_waterbase else sources.waterbase_prepare)(spark, data_dir)
    return hz.combine_sources([gems, wb, sources.glorich_prepare(spark, data_dir)])


def harmonize_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sources' positive, dated readings in the common vocabulary and units."""
    t = river_tables(spark, data_dir)
    return hz.harmonize(source_union(spark, data_dir), t.param_rules)


def monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statistics per station and parameter, years pooled (the flagship output)."""
    return hz.monthly_climatology(harmonize_observations(spark, data_dir))


def monthly_climatology_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statistics fed by the strict GEMS-style extraction."""
    rules = river_tables(spark, data_dir).param_rules
    return hz.monthly_climatology(hz.harmonize(source_union(spark, data_dir, strict=True), rules))


def monthly_climatology_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statistics with only the latest version of each Waterbase-style record."""
    rules = river_tables(spark, data_dir).param_rules
    return hz.monthly_climatology(hz.harmonize(source_union(spark, data_dir, current_waterbase=True), rules))


def stable_monthly_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return keep_stable(monthly_climatology(spark, data_dir))


def monthly_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first rows of the monthly table in key order (a top-n report)."""
    keys = ["lat", "lon", "station_id", "param_code", "param_desc", "unit", "origin", "month"]
    return preview(monthly_climatology(spark, data_dir), keys, n)


def harmonized_unit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return hz.unit_check(harmonize_observations(spark, data_dir))


def harmonize_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    t = river_tables(spark, data_dir)
    return hz.rejects(source_union(spark, data_dir), t.param_rules)


def harmonize_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = river_tables(spark, data_dir)
    return hz.stage_counts(source_union(spark, data_dir), t.param_rules)


def unmapped_source_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = river_tables(spark, data_dir)
    return hz.unmapped_codes(source_union(spark, data_dir), t.param_rules)


def unit_conversion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = river_tables(spark, data_dir)
    return hz.conversion_audit(source_union(spark, data_dir), t.param_rules)


def negative_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = river_tables(spark, data_dir)
    return hz.negative_counts(source_union(spark, data_dir), t.param_rules)


def origin_parameter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hz.origin_parameter_counts(harmonize_observations(spark, data_dir))


def approx_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hz.approx_station_counts(harmonize_observations(spark, data_dir))


def harmonized_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return hz.station_register(harmonize_observations(spark, data_dir))


def station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct station ids in each stage's output, one row per stage."""
    t = river_tables(spark, data_dir)
    return hz.station_counts(source_union(spark, data_dir), t.param_rules)


def station_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the twelve calendar months each station and parameter has readings in, and how many readings."""
    monthly = monthly_climatology(spark, data_dir)
    return monthly.groupBy(*MONTHLY_KEYS).agg(F.count("*").alias("months_covered"), F.sum("count").alias("readings"))


def parameter_unit_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each source unit in a year's readings of a source code, before conversion; shows when a publisher changed units."""
    dated = source_union(spark, data_dir).where("date is not null")
    counts = dated.groupBy("origin", "param_code", F.year("date").alias("year"), "unit").agg(F.count("*").alias("readings"))
    whole = F.sum("readings").over(Window.partitionBy("origin", "param_code", "year"))
    return counts.withColumn("share", F.col("readings") / whole)


# Reference SQL (DuckDB, raw tables registered as views under their names).

def source_union_sql(strict: bool = False, current_waterbase: bool = False) -> str:
    gems = sources.GEMSTAT_EXTRACT_STRICT_SQL if strict else sources.GEMSTAT_PREPARE_LENIENT_SQL
    wb = sources.WATERBASE_PREPARE_CURRENT_SQL if current_waterbase else sources.WATERBASE_PREPARE_SQL
    return f"""
SELECT lat, lon, date, CAST(station_id AS VARCHAR) AS station_id, param_code, param_desc, value, unit, origin
FROM ({gems}) UNION ALL SELECT * FROM ({wb}) UNION ALL SELECT * FROM ({sources.GLORICH_PREPARE_SQL})
"""


SOURCE_UNION_SQL = source_union_sql()

RULES_SQL = "(SELECT DISTINCT * FROM param_rules)"


def harmonize_sql(union: str = SOURCE_UNION_SQL) -> str:
    return f"""
SELECT * FROM (
  SELECT u.lat, u.lon, u.date, u.station_id, r.new_code AS param_code, r.new_desc AS param_desc,
         CASE WHEN r.divisor <> 0 THEN u.value / r.divisor * r.multiplier END AS value,
         coalesce(r.new_unit, '') AS unit, u.origin
  FROM ({union}) u JOIN {RULES_SQL} r ON u.origin = r.origin AND u.param_code = r.param_code)
WHERE value > 0 AND NOT isnan(value) AND date IS NOT NULL
"""


HARMONIZE_OBSERVATIONS_SQL = harmonize_sql()


def monthly_sql(harmonized: str = HARMONIZE_OBSERVATIONS_SQL) -> str:
    return f"""
SELECT lat, lon, station_id, param_code, param_desc, unit, origin, CAST(month(date) AS INTEGER) AS month,
       count(*) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       stddev_samp(value) / avg(value) AS cv
FROM ({harmonized})
WHERE lat IS NOT NULL AND lon IS NOT NULL AND station_id IS NOT NULL AND param_code IS NOT NULL
  AND param_desc IS NOT NULL AND unit IS NOT NULL AND origin IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
"""


MONTHLY_CLIMATOLOGY_SQL = monthly_sql()
MONTHLY_CLIMATOLOGY_STRICT_SQL = monthly_sql(harmonize_sql(source_union_sql(strict=True)))
MONTHLY_CLIMATOLOGY_CURRENT_SQL = monthly_sql(harmonize_sql(source_union_sql(current_waterbase=True)))

STABLE_MONTHLY_GROUPS_SQL = f"SELECT * FROM ({MONTHLY_CLIMATOLOGY_SQL}) WHERE cv < 0.5"

MONTHLY_PREVIEW_SQL = f"""
SELECT * FROM ({MONTHLY_CLIMATOLOGY_SQL})
ORDER BY lat, lon, station_id COLLATE "C", param_code COLLATE "C", param_desc COLLATE "C", unit COLLATE "C",
         origin COLLATE "C", month
LIMIT 5
"""

HARMONIZED_UNIT_CHECK_SQL = f"""
SELECT param_code, {sources.UNITS_SQL} AS units, count(DISTINCT unit) AS n_units, count(*) AS readings
FROM ({HARMONIZE_OBSERVATIONS_SQL}) GROUP BY param_code
"""

HARMONIZE_REJECTS_SQL = f"""
SELECT * EXCLUDE (new_value, has_rule) FROM (
  SELECT u.*, r.new_code IS NOT NULL AS has_rule,
         CASE WHEN r.divisor <> 0 THEN u.value / r.divisor * r.multiplier END AS new_value,
         CASE WHEN r.new_code IS NULL THEN 'no_rule'
              WHEN NOT coalesce(new_value > 0 AND NOT isnan(new_value), false) THEN 'not_positive'
              WHEN u.date IS NULL THEN 'no_date' END AS reason
  FROM ({SOURCE_UNION_SQL}) u LEFT JOIN {RULES_SQL} r ON u.origin = r.origin AND u.param_code = r.param_code)
WHERE reason IS NOT NULL
"""

HARMONIZE_STAGE_COUNTS_SQL = f"""
WITH m AS (
  SELECT u.origin, r.new_code IS NOT NULL AS has_rule,
         coalesce(CASE WHEN r.divisor <> 0 THEN u.value / r.divisor * r.multiplier END > 0
                  AND NOT isnan(CASE WHEN r.divisor <> 0 THEN u.value / r.divisor * r.multiplier END), false) AS pos,
         u.date IS NOT NULL AS dated
  FROM ({SOURCE_UNION_SQL}) u LEFT JOIN {RULES_SQL} r ON u.origin = r.origin AND u.param_code = r.param_code),
c AS (SELECT origin, count(*) AS input, count(*) FILTER (WHERE has_rule) AS mapped,
             count(*) FILTER (WHERE has_rule AND pos) AS positive,
             count(*) FILTER (WHERE has_rule AND pos AND dated) AS dated
      FROM m GROUP BY origin)
SELECT origin, 'input' AS stage, 1 AS stage_order, input AS n_rows FROM c
UNION ALL SELECT origin, 'mapped', 2, mapped FROM c
UNION ALL SELECT origin, 'positive', 3, positive FROM c
UNION ALL SELECT origin, 'dated', 4, dated FROM c
"""

UNMAPPED_SOURCE_CODES_SQL = f"""
SELECT origin, param_code, count(*) AS readings, count(DISTINCT station_id) AS stations
FROM ({SOURCE_UNION_SQL}) u
WHERE NOT EXISTS (SELECT 1 FROM param_rules r WHERE r.origin = u.origin AND r.param_code = u.param_code)
GROUP BY origin, param_code
"""

UNIT_CONVERSION_AUDIT_SQL = f"""
SELECT c.origin, c.param_code, c.unit, c.readings, r.divisor, r.multiplier, r.new_code, r.new_unit
FROM (SELECT origin, param_code, unit, count(*) AS readings FROM ({SOURCE_UNION_SQL}) GROUP BY ALL) c
LEFT JOIN {RULES_SQL} r ON c.origin = r.origin AND c.param_code = r.param_code
"""

NEGATIVE_VALUE_COUNTS_SQL = f"""
SELECT origin, param_code, count(*) AS readings, count(*) FILTER (WHERE v < 0) AS negative,
       count(*) FILTER (WHERE v = 0) AS zero
FROM (SELECT u.origin, r.new_code AS param_code,
             CASE WHEN r.divisor <> 0 THEN u.value / r.divisor * r.multiplier END AS v
      FROM ({SOURCE_UNION_SQL}) u JOIN {RULES_SQL} r ON u.origin = r.origin AND u.param_code = r.param_code)
GROUP BY origin, param_code
"""

ORIGIN_PARAMETER_COUNTS_SQL = f"""
SELECT origin, param_code, count(*) AS readings, count(DISTINCT station_id) AS stations,
       min(date) AS first_date, max(date) AS last_date
FROM ({HARMONIZE_OBSERVATIONS_SQL}) GROUP BY origin, param_code
"""

HARMONIZED_STATIONS_SQL = f"""
SELECT origin, station_id, lat, lon, count(*) AS readings, count(DISTINCT param_code) AS parameters,
       min(date) AS first_date, max(date) AS last_date
FROM ({HARMONIZE_OBSERVATIONS_SQL}) GROUP BY origin, station_id, lat, lon
"""

STATION_COUNTS_SQL = f"""
SELECT 'gemstat' AS dataset, count(DISTINCT station_id) AS stations FROM ({sources.GEMSTAT_PREPARE_LENIENT_SQL})
UNION ALL SELECT 'waterbase', count(DISTINCT station_id) FROM ({sources.WATERBASE_PREPARE_SQL})
UNION ALL SELECT 'glorich', count(DISTINCT station_id) FROM ({sources.GLORICH_PREPARE_SQL})
UNION ALL SELECT 'harmonized', count(DISTINCT station_id) FROM ({HARMONIZE_OBSERVATIONS_SQL})
UNION ALL SELECT 'monthly', count(DISTINCT station_id) FROM ({MONTHLY_CLIMATOLOGY_SQL})
"""

STATION_MONTH_COVERAGE_SQL = f"""
SELECT lat, lon, station_id, param_code, param_desc, unit, origin,
       count(*) AS months_covered, CAST(sum(count) AS BIGINT) AS readings
FROM ({MONTHLY_CLIMATOLOGY_SQL}) GROUP BY ALL
"""

PARAMETER_UNIT_DRIFT_SQL = f"""
SELECT *, readings / sum(readings) OVER (PARTITION BY origin, param_code, year) AS share
FROM (SELECT origin, param_code, CAST(year(date) AS INTEGER) AS year, unit, count(*) AS readings
      FROM ({SOURCE_UNION_SQL}) WHERE date IS NOT NULL GROUP BY ALL)
"""
