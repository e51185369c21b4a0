"""Analyses of the harmonised readings, and checks of the preparation that leads to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.jobs import distributions, harmonized, sources
from rivulet.operators.nearest import nearest_of_other_groups
from rivulet.plans import checks, completion, detection, slips
from rivulet.plans import distributions as dist
from rivulet.plans import trends
from rivulet.session import checkpoint_dir
from rivulet.sources.tables import river_tables


def source_preparation_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings before and after the filters for missing values and remarks, with those that fail."""
    t = river_tables(spark, data_dir)
    return checks.preparation_checks((t.gems_stations, t.gems_parameters, t.gems_samples), (t.wb_sites, t.wb_properties, t.wb_measurements),
                                     (t.glorich_locations, t.glorich_parameters, t.glorich_hydrochem))


def station_seasonal_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal Kendall test and slope per year for every station and parameter."""
    return trends.seasonal_trends(harmonized.harmonize_observations(spark, data_dir))


def nearest_other_publisher_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station's nearest station of each other publisher, to find stations that two of them report."""
    return nearest_of_other_groups(harmonized.harmonize_observations(spark, data_dir)).select(
        "origin", "station_id", "lat", "lon", "match_origin", "match_station_id", "match_lat", "match_lon", "distance_km")


def parameter_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the transformed monthly means of every two parameters go together."""
    return dist.parameter_correlations(distributions.normalize_distributions(spark, data_dir))


def station_month_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transformed means of all parameters side by side for every station and month, to train models on."""
    return dist.station_month_features(distributions.normalize_distributions(spark, data_dir))


def complete_monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means of a full year for every station and parameter, with estimates for months without readings."""
    checkpoint_dir(spark)
    return completion.complete_year(harmonized.monthly_climatology(spark, data_dir).checkpoint())


def detection_limit_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles per parameter and origin in which readings below the detection limit count as unknown low values."""
    t = river_tables(spark, data_dir)
    return detection.detection_limit_quartiles(detection.readings_with_limits(
        (t.gems_stations, t.gems_parameters, t.gems_samples), (t.wb_sites, t.wb_properties, t.wb_measurements),
        (t.glorich_locations, t.glorich_parameters, t.glorich_hydrochem), t.param_rules))


def unit_slip_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings about a thousandfold off their station's usual level, with the value that was probably meant."""
    checkpoint_dir(spark)
    return slips.unit_slip_suspects(harmonized.harmonize_observations(spark, data_dir).checkpoint())


SOURCE_PREPARATION_CHECKS_SQL = f"""
WITH g AS (
  SELECT s.value FROM (SELECT DISTINCT * FROM gems_samples) s
  JOIN (SELECT DISTINCT * EXCLUDE (workbook) FROM gems_stations) t USING (gems_station_number)
  JOIN (SELECT DISTINCT * FROM gems_parameters) p USING (parameter_code) WHERE t.water_type = 'River station'),
w AS (
  SELECT m.result_observed_value AS value FROM (SELECT DISTINCT * FROM wb_measurements) m
  JOIN (SELECT DISTINCT * FROM wb_sites) s USING (monitoring_site_identifier)
  JOIN wb_properties p ON p.notation = m.observed_property_determinand_code
  WHERE m.parameter_water_body_category = 'RW' AND (s.lat IS NOT NULL OR s.lon IS NOT NULL)
    AND contains(s.water_body_identifier_scheme, 'Surface')),
r AS ({sources.GLORICH_LONG_READINGS_SQL}),
v AS (SELECT r.obs_value AS value FROM r JOIN glorich_locations USING (stat_id)
      JOIN glorich_parameters p ON p.parameter_name = r.obs_param WHERE r.remark IS NULL),
c AS (SELECT 'GEMStat' AS origin, 'missing_value' AS check_name, value IS NULL OR isnan(value) AS fails FROM g
      UNION ALL SELECT 'Waterbase', 'missing_value', value IS NULL OR isnan(value) FROM w
      UNION ALL SELECT 'GLORICH', 'missing_value', value IS NULL FROM v
      UNION ALL SELECT 'GLORICH', 'remark', remark IS NOT NULL FROM r)
SELECT origin, check_name, count(*) AS rows_before, count(*) FILTER (fails) AS failing_before,
       count(*) FILTER (NOT fails) AS rows_after, 0::BIGINT AS failing_after
FROM c GROUP BY origin, check_name
"""

_KEYS = "lat, lon, station_id, param_code, param_desc, unit, origin"
STATION_SEASONAL_TRENDS_SQL = f"""
WITH x AS (
  SELECT {_KEYS}, month(date) AS m, year(date) AS y, quantile_disc(value, 0.5) AS x FROM ({harmonized.HARMONIZE_OBSERVATIONS_SQL})
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND station_id IS NOT NULL AND param_code IS NOT NULL AND param_desc IS NOT NULL AND unit IS NOT NULL AND origin IS NOT NULL
  GROUP BY ALL),
p AS (SELECT {_KEYS}, sign(b.x - a.x) AS up, (b.x - a.x) / (b.y - a.y) AS slope
      FROM x a JOIN x b USING ({_KEYS}, m) WHERE a.y < b.y),
t AS (SELECT {_KEYS}, m, x, count(*) AS t FROM x GROUP BY ALL),
v AS (SELECT {_KEYS}, m, sum(t) AS n, sum(t * (t - 1) * (2 * t + 5)) AS ties FROM t GROUP BY ALL),
s AS (SELECT {_KEYS}, sum((n * (n - 1) * (2 * n + 5) - ties) / 18) AS v FROM v GROUP BY ALL),
q AS (SELECT {_KEYS}, count(*) AS pairs, sum(up)::BIGINT AS s, median(slope) AS slope FROM p GROUP BY ALL)
SELECT q.*, CASE WHEN q.s = 0 THEN 0.0 ELSE (q.s - sign(q.s)) / sqrt(s.v) END AS z FROM q JOIN s USING ({_KEYS})
"""

NEAREST_OTHER_PUBLISHER_STATION_SQL = f"""
WITH s AS (SELECT DISTINCT origin, station_id, lat, lon FROM ({harmonized.HARMONIZE_OBSERVATIONS_SQL})
           WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
d AS (SELECT a.*, b.origin AS match_origin, b.station_id AS match_station_id, b.lat AS match_lat, b.lon AS match_lon,
        2 * 6371 * asin(least(1, sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
          + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) AS distance_km
      FROM s a JOIN s b ON a.origin <> b.origin)
SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY origin, station_id, lat, lon, match_origin
                                           ORDER BY round(distance_km, 9), match_station_id, match_lat, match_lon) = 1
"""

UNIT_SLIP_SUSPECTS_SQL = f"""
WITH h AS (SELECT * FROM ({harmonized.HARMONIZE_OBSERVATIONS_SQL}) WHERE unit NOT IN ('Cel', '')),
m AS (SELECT *, median(value) OVER station AS station_median, count(*) OVER station AS n
      FROM h WINDOW station AS (PARTITION BY origin, station_id, param_code, unit))
SELECT lat, lon, date, station_id, param_code, param_desc, value, unit, origin, station_median,
       CASE WHEN value > station_median THEN value / 1000 ELSE value * 1000 END AS likely_value
FROM m WHERE n >= 5 AND abs(log10(value / station_median)) > 1.5
"""

DETECTION_LIMIT_QUARTILES_SQL = f"""
WITH u AS (
  SELECT 'GEMStat' AS origin, s.parameter_code AS param_code, s.value, {sources.iso_day_sql('s.sample_date')} AS date,
         coalesce(s.value_flags IN ('<', '<DL', 'b.d.l.'), false) AS censored, NULL::DOUBLE AS lim
  FROM (SELECT DISTINCT * FROM gems_samples) s JOIN ({sources.GEMSTAT_RIVER_STATIONS_SQL}) USING (gems_station_number)
       JOIN (SELECT DISTINCT * FROM gems_parameters) USING (parameter_code)
  UNION ALL
  SELECT 'Waterbase', m.observed_property_determinand_code, m.result_observed_value,
         {sources.iso_day_sql('m.phenomenon_time_sampling_date')}, coalesce(m.result_quality_observed_value_below_loq, false), m.procedure_loq_value
  FROM (SELECT DISTINCT * FROM wb_measurements) m JOIN ({sources.WATERBASE_SURFACE_SITES_SQL}) USING (monitoring_site_identifier)
       JOIN wb_properties p ON m.observed_property_determinand_code = p.notation
  WHERE m.parameter_water_body_category = 'RW'
  UNION ALL
  SELECT 'GLORICH', l.obs_param, l.obs_value, {sources.timestamp_day_sql('l.result_datetime')}, l.remark IS NOT NULL, NULL
  FROM ({sources.GLORICH_LONG_READINGS_SQL}) l JOIN glorich_locations USING (stat_id) JOIN glorich_parameters p ON l.obs_param = p.parameter_name
  WHERE l.remark IS NULL OR l.remark IN ('<', '<DL', 'b.d.l.')),
c AS (
  SELECT r.new_code AS param_code, u.origin, censored, u.value / r.divisor * r.multiplier AS value, lim / r.divisor * r.multiplier AS lim
  FROM u JOIN {harmonized.RULES_SQL} r ON u.origin = r.origin AND u.param_code = r.param_code
  WHERE r.divisor <> 0 AND date IS NOT NULL AND NOT isnan(u.value)),
v AS (SELECT param_code, origin, CASE WHEN censored AND lim > 0 AND NOT isnan(lim) THEN lim ELSE value END AS v,
             count(*) AS n, count(*) FILTER (WHERE NOT censored) AS d FROM c WHERE value > 0 GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY param_code, origin ORDER BY v) AS r FROM v),
f AS (SELECT *, 1 - d / r AS kept, coalesce(exp(sum(CASE WHEN d < r THEN ln(1 - d / r) END) OVER (
        PARTITION BY param_code, origin ORDER BY v DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), 1) AS f FROM r),
q AS (SELECT param_code, origin, CAST(sum(n) AS BIGINT) AS readings, CAST(sum(n - d) AS BIGINT) AS censored,
             arg_min(f * kept, v) FILTER (WHERE d > 0) AS below, min(v) FILTER (WHERE d > 0 AND f >= 0.25 - 1e-9) AS q25,
             min(v) FILTER (WHERE d > 0 AND f >= 0.5 - 1e-9) AS q50, min(v) FILTER (WHERE d > 0 AND f >= 0.75 - 1e-9) AS q75
      FROM f GROUP BY param_code, origin)
SELECT param_code, origin, readings, censored, CASE WHEN below < 0.25 - 1e-9 THEN q25 END AS q25,
       CASE WHEN below < 0.5 - 1e-9 THEN q50 END AS q50, CASE WHEN below < 0.75 - 1e-9 THEN q75 END AS q75
FROM q
"""
