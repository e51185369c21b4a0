"""Source preparation jobs and their profiles: one per publisher format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.dates import is_valid_date, lenient_day
from rivulet.operators.cleaning import dedupe_rows, spread_rows
from rivulet.plans import gemstat, glorich, waterbase
from rivulet.sources.tables import RiverTables, river_tables


def gemstat_prepare_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical readings of GEMS-style river stations, flags and non-positive values kept."""
    t = river_tables(spark, data_dir)
    return gemstat.prepare_lenient(t.gems_stations, t.gems_parameters, t.gems_samples)


def gemstat_extract_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict GEMS-style extraction: located, allow-listed, positive, unflagged readings."""
    t = river_tables(spark, data_dir)
    return gemstat.prepare_strict(t.gems_stations, t.gems_parameters, t.gems_samples, t.extract_allowlist)


def waterbase_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical Waterbase-style river readings from located surface-water sites."""
    t = river_tables(spark, data_dir)
    return waterbase.prepare(t.wb_sites, t.wb_properties, t.wb_measurements)


def waterbase_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of every Waterbase-style measurement record."""
    return waterbase.latest_versions(spread_rows(river_tables(spark, data_dir).wb_measurements))


def waterbase_prepare_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waterbase-style canonical readings from the latest version of each record only."""
    t = river_tables(spark, data_dir)
    latest = waterbase.latest_versions(spread_rows(t.wb_measurements))
    return waterbase.prepare(t.wb_sites, t.wb_properties, latest, dedupe_measurements=False)


def glorich_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical GLORICH-style long readings without remarks."""
    t = river_tables(spark, data_dir)
    return glorich.prepare(t.glorich_locations, t.glorich_parameters, t.glorich_hydrochem)


def glorich_long_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide sample table unpivoted to one row per sample and parameter, unfiltered."""
    return glorich.long_readings(river_tables(spark, data_dir).glorich_hydrochem)


def gemstat_unit_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    t = river_tables(spark, data_dir)
    return gemstat.unit_catalog_lenient(gemstat_prepare_lenient(spark, data_dir), t.gems_parameters)


def gemstat_strict_unit_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return gemstat.unit_catalog_strict(gemstat_extract_strict(spark, data_dir))


def waterbase_unit_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    t = river_tables(spark, data_dir)
    return waterbase.unit_catalog(waterbase_prepare(spark, data_dir), t.wb_properties)


def glorich_unit_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    t = river_tables(spark, data_dir)
    return glorich.unit_catalog(glorich_prepare(spark, data_dir), t.glorich_parameters)


def gemstat_station_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return gemstat.station_sheet(river_tables(spark, data_dir).gems_stations)


def gemstat_river_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return gemstat.river_stations(river_tables(spark, data_dir).gems_stations)


def waterbase_surface_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return waterbase.surface_sites(river_tables(spark, data_dir).wb_sites)


def gemstat_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return gemstat.quality_counts(river_tables(spark, data_dir).gems_samples)


def waterbase_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return waterbase.quality_counts(river_tables(spark, data_dir).wb_measurements)


def glorich_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return glorich.quality_counts(glorich_long_readings(spark, data_dir))


def glorich_value_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return glorich.value_parse_audit(river_tables(spark, data_dir).glorich_hydrochem)


def glorich_sample_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return glorich.sample_days(river_tables(spark, data_dir).glorich_hydrochem)


def distinct_water_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return gemstat.water_types(river_tables(spark, data_dir).gems_stations)


def distinct_site_schemes(spark: SparkSession, data_dir: str) -> DataFrame:
    return waterbase.site_schemes(river_tables(spark, data_dir).wb_sites)


def waterbase_site_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return waterbase.site_stage_counts(river_tables(spark, data_dir).wb_sites)


def _sampling_dates(t: RiverTables) -> DataFrame:
    """Sampling-date texts of both dated raw tables with their source, repeated rows removed."""
    gems = dedupe_rows(t.gems_samples).select(F.lit("gemstat").alias("source"), F.col("sample_date").alias("text"))
    wb = dedupe_rows(t.wb_measurements).select(
        F.lit("waterbase").alias("source"), F.col("phenomenon_time_sampling_date").alias("text"))
    return gems.unionByName(wb)


def date_validity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid and invalid sampling-date texts per source under the lenient date check."""
    dates = _sampling_dates(river_tables(spark, data_dir))
    return dates.groupBy("source", is_valid_date("text").alias("valid")).agg(F.count(F.lit(1)).alias("n_rows"))


def date_text_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct sampling-date text, whether the lenient check accepts it, and its day."""
    t = river_tables(spark, data_dir)
    texts = (t.gems_samples.select(F.col("sample_date").alias("text"))
             .unionByName(t.wb_measurements.select(F.col("phenomenon_time_sampling_date").alias("text")))
             .filter(F.col("text").isNotNull()).distinct())
    day = lenient_day("text")
    return texts.select("text", day.isNotNull().alias("valid"), day.alias("day"))


# Reference SQL (DuckDB, over the raw tables registered as views under their
# names). Each states what the job above returns, independently of the plan.

def iso_day_sql(text: str) -> str:
    """SQL for the exact ``yyyy-M-d`` day of a text column, null when not a real day."""
    part = "CAST(split_part({t}, '-', {i}) AS INTEGER)"
    y, m, d = (part.format(t=text, i=i) for i in (1, 2, 3))
    return (f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND {y} >= 1 "
            f"THEN try(make_date({y}, {m}, {d})) END")


def lenient_day_sql(text: str) -> str:
    """SQL for the lenient date check's day: first three ``-`` parts, trimmed digit strings."""
    p = [f"regexp_replace(string_split({text}, '-')[{i}], '^\\s+|\\s+$', '', 'g')" for i in (1, 2, 3)]
    digits = " AND ".join(f"regexp_full_match({x}, '[0-9]+')" for x in p)
    y, m, d = (f"try_cast({x} AS INTEGER)" for x in p)
    return (f"CASE WHEN len(string_split({text}, '-')) >= 3 AND {digits} AND {y} BETWEEN 1 AND 9999 "
            f"THEN try(make_date({y}, {m}, {d})) END")


def decimal_comma_sql(text: str) -> str:
    t = f"replace(regexp_replace({text}, '^\\s+|\\s+$', '', 'g'), ',', '.')"
    return f"CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST({t} AS DOUBLE) END"


def timestamp_day_sql(text: str) -> str:
    """SQL for the day of a GLORICH-style timestamp in one of the accepted layouts."""
    layouts = [
        ("[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M:%S"),
        ("[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M"),
        ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
        ("[0-9]{2}\\.[0-9]{2}\\.[0-9]{4} [0-9]{2}:[0-9]{2}", "%d.%m.%Y %H:%M"),
    ]
    cases = ", ".join(f"CASE WHEN regexp_full_match({text}, '{rx}') THEN try_strptime({text}, '{fmt}') END"
                      for rx, fmt in layouts)
    return f"CAST(coalesce({cases}) AS DATE)"


GEMSTAT_RIVER_STATIONS_SQL = """
SELECT gems_station_number, latitude, longitude
FROM (SELECT DISTINCT gems_station_number, water_type, latitude, longitude, station_name, country
      FROM gems_stations)
WHERE water_type = 'River station'
"""

GEMSTAT_PREPARE_LENIENT_SQL = f"""
WITH rs AS ({GEMSTAT_RIVER_STATIONS_SQL}),
pr AS (SELECT parameter_code, parameter_long_name FROM (SELECT DISTINCT * FROM gems_parameters)),
sm AS (SELECT * FROM (SELECT DISTINCT * FROM gems_samples) WHERE value IS NOT NULL AND NOT isnan(value))
SELECT rs.latitude AS lat, rs.longitude AS lon, {iso_day_sql('sm.sample_date')} AS date,
       sm.gems_station_number AS station_id, sm.parameter_code AS param_code,
       pr.parameter_long_name AS param_desc, sm.value AS value, sm.unit AS unit, 'GEMStat' AS origin
FROM sm JOIN rs ON sm.gems_station_number = rs.gems_station_number
        JOIN pr ON sm.parameter_code = pr.parameter_code
"""

GEMSTAT_EXTRACT_STRICT_SQL = f"""
WITH st AS (SELECT DISTINCT gems_station_number, water_type, latitude, longitude, station_name, country
            FROM gems_stations),
pr AS (SELECT parameter_code, parameter_long_name FROM (SELECT DISTINCT * FROM gems_parameters)),
sm AS (SELECT DISTINCT * FROM gems_samples)
SELECT st.latitude AS lat, st.longitude AS lon, {iso_day_sql('sm.sample_date')} AS date,
       sm.gems_station_number AS station_id, sm.parameter_code AS param_code,
       pr.parameter_long_name AS param_desc, sm.value AS value, sm.unit AS unit, 'GEMStat' AS origin
FROM sm JOIN st ON sm.gems_station_number = st.gems_station_number
        JOIN pr ON sm.parameter_code = pr.parameter_code
WHERE st.latitude IS NOT NULL AND st.longitude IS NOT NULL AND st.water_type = 'River station'
  AND sm.parameter_code IN (SELECT gemstat FROM extract_allowlist WHERE gemstat IS NOT NULL)
  AND sm.value IS NOT NULL AND NOT isnan(sm.value) AND sm.value > 0 AND sm.value_flags IS NULL
"""

WATERBASE_SURFACE_SITES_SQL = """
SELECT monitoring_site_identifier, lon, lat
FROM (SELECT DISTINCT * FROM wb_sites)
WHERE (lat IS NOT NULL OR lon IS NOT NULL) AND contains(water_body_identifier_scheme, 'Surface')
"""


def waterbase_prepare_sql(measurements: str = "(SELECT DISTINCT * FROM wb_measurements)") -> str:
    return f"""
WITH ss AS ({WATERBASE_SURFACE_SITES_SQL}),
m AS (SELECT * FROM {measurements} AS raw
      WHERE parameter_water_body_category = 'RW'
        AND result_observed_value IS NOT NULL AND NOT isnan(result_observed_value))
SELECT ss.lat AS lat, ss.lon AS lon, {iso_day_sql('m.phenomenon_time_sampling_date')} AS date,
       m.monitoring_site_identifier AS station_id, m.observed_property_determinand_code AS param_code,
       p.label AS param_desc, m.result_observed_value AS value, m.result_uom AS unit, 'Waterbase' AS origin
FROM m JOIN ss ON m.monitoring_site_identifier = ss.monitoring_site_identifier
       JOIN wb_properties p ON m.observed_property_determinand_code = p.notation
"""


WATERBASE_PREPARE_SQL = waterbase_prepare_sql()

WATERBASE_LATEST_VERSIONS_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY metadata_begin_life_span_version DESC,
         result_observed_value DESC NULLS LAST, remarks DESC NULLS LAST,
         country_code DESC NULLS LAST, monitoring_site_identifier DESC NULLS LAST,
         parameter_water_body_category DESC NULLS LAST, observed_property_determinand_code DESC NULLS LAST,
         procedure_analysed_fraction DESC NULLS LAST, result_uom DESC NULLS LAST,
         phenomenon_time_sampling_date DESC NULLS LAST, result_quality_observed_value_below_loq DESC NULLS LAST,
         procedure_loq_value DESC NULLS LAST, result_observation_status DESC NULLS LAST) AS _rn
  FROM (SELECT DISTINCT * FROM wb_measurements))
WHERE _rn = 1
"""

WATERBASE_PREPARE_CURRENT_SQL = waterbase_prepare_sql(f"({WATERBASE_LATEST_VERSIONS_SQL})")

def glorich_cells_sql(distinct: bool = True) -> str:
    """SQL for the long form of the wide table: one row per wide row and (value, remark) pair."""
    rows = "(SELECT DISTINCT * FROM glorich_hydrochem)" if distinct else "glorich_hydrochem"
    return f"""
WITH w AS (SELECT row_number() OVER () AS _rid, * FROM {rows}),
v AS (SELECT _rid, stat_id, result_datetime, obs_param, obs_text
      FROM (SELECT COLUMNS(lambda c: NOT suffix(c, '_vrc')) FROM w)
      UNPIVOT INCLUDE NULLS (obs_text FOR obs_param IN (COLUMNS(* EXCLUDE (_rid, stat_id, result_datetime))))),
r AS (SELECT _rid, rname, remark FROM (SELECT _rid, COLUMNS('.*_vrc') FROM w)
      UNPIVOT INCLUDE NULLS (remark FOR rname IN (COLUMNS(* EXCLUDE (_rid)))))
SELECT v.stat_id, v.result_datetime, v.obs_param, v.obs_text,
       {decimal_comma_sql('v.obs_text')} AS obs_value, r.remark
FROM v JOIN r ON v._rid = r._rid AND r.rname = v.obs_param || '_vrc'
"""


GLORICH_LONG_READINGS_SQL = glorich_cells_sql()

GLORICH_PREPARE_SQL = f"""
WITH l AS ({GLORICH_LONG_READINGS_SQL})
SELECT loc.geometry.y AS lat, loc.geometry.x AS lon, {timestamp_day_sql('l.result_datetime')} AS date,
       CAST(l.stat_id AS VARCHAR) AS station_id, l.obs_param AS param_code, p.description AS param_desc,
       l.obs_value AS value, p.unit AS unit, 'GLORICH' AS origin
FROM l JOIN glorich_locations loc ON l.stat_id = loc.stat_id
       JOIN glorich_parameters p ON l.obs_param = p.parameter_name
WHERE l.remark IS NULL AND l.obs_value IS NOT NULL
"""

# Distinct units, ascending, with null first when some reading has no unit.
UNITS_SQL = ("list_concat(CASE WHEN bool_or(unit IS NULL) THEN [NULL::VARCHAR] ELSE []::VARCHAR[] END, "
             "coalesce(list_sort(list(DISTINCT unit) FILTER (WHERE unit IS NOT NULL)), []::VARCHAR[]))")

GEMSTAT_UNIT_CATALOG_SQL = f"""
WITH r AS ({GEMSTAT_PREPARE_LENIENT_SQL}),
u AS (SELECT param_code, {UNITS_SQL} AS units FROM r WHERE param_code IS NOT NULL GROUP BY param_code)
SELECT u.param_code, u.units, p.parameter_long_name AS param_desc
FROM u JOIN (SELECT DISTINCT * FROM gems_parameters) p
  ON u.param_code = p.parameter_code
"""

GEMSTAT_STRICT_UNIT_CATALOG_SQL = f"""
SELECT param_code, param_desc, {UNITS_SQL} AS units, 'GEMStat' AS origin
FROM ({GEMSTAT_EXTRACT_STRICT_SQL})
WHERE param_code IS NOT NULL AND param_desc IS NOT NULL
GROUP BY param_code, param_desc
"""

WATERBASE_UNIT_CATALOG_SQL = f"""
WITH u AS (SELECT param_code, {UNITS_SQL} AS units FROM ({WATERBASE_PREPARE_SQL})
           WHERE param_code IS NOT NULL GROUP BY param_code)
SELECT u.param_code, u.units, p.label FROM u LEFT JOIN wb_properties p ON u.param_code = p.notation
"""

GLORICH_UNIT_CATALOG_SQL = f"""
WITH u AS (SELECT param_code, {UNITS_SQL} AS units FROM ({GLORICH_PREPARE_SQL})
           WHERE param_code IS NOT NULL GROUP BY param_code)
SELECT u.param_code, u.units, p.description
FROM u LEFT JOIN glorich_parameters p ON u.param_code = p.parameter_name
"""

GEMSTAT_STATION_SHEET_SQL = """
SELECT gems_station_number, water_type, latitude, longitude, station_name, country,
       count(DISTINCT workbook) AS n_workbooks
FROM gems_stations
GROUP BY gems_station_number, water_type, latitude, longitude, station_name, country
"""

GEMSTAT_QUALITY_COUNTS_SQL = """
SELECT parameter_code, count(*) AS n_rows,
       count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS missing,
       count(*) FILTER (WHERE value_flags IS NOT NULL) AS flagged,
       count(*) FILTER (WHERE NOT isnan(value) AND value < 0) AS negative,
       count(*) FILTER (WHERE value = 0) AS zero
FROM (SELECT DISTINCT * FROM gems_samples) GROUP BY parameter_code
"""

WATERBASE_QUALITY_COUNTS_SQL = """
SELECT observed_property_determinand_code, count(*) AS n_rows,
       count(*) FILTER (WHERE result_observed_value IS NULL OR isnan(result_observed_value)) AS missing,
       count(*) FILTER (WHERE result_quality_observed_value_below_loq) AS below_loq,
       count(*) FILTER (WHERE NOT isnan(result_observed_value) AND result_observed_value < 0) AS negative,
       count(*) FILTER (WHERE result_observed_value = 0) AS zero
FROM (SELECT DISTINCT * FROM wb_measurements) GROUP BY observed_property_determinand_code
"""

GLORICH_QUALITY_COUNTS_SQL = f"""
SELECT obs_param, count(*) AS cells,
       count(*) FILTER (WHERE obs_text IS NOT NULL) AS with_text,
       count(*) FILTER (WHERE obs_text IS NOT NULL AND obs_value IS NULL) AS unreadable,
       count(*) FILTER (WHERE remark IS NOT NULL) AS remarks,
       count(*) FILTER (WHERE remark IS NOT NULL AND obs_value IS NOT NULL) AS remarked_values,
       count(*) FILTER (WHERE obs_value < 0) AS negative
FROM ({GLORICH_LONG_READINGS_SQL}) GROUP BY obs_param
"""

GLORICH_VALUE_PARSE_SQL = f"""
SELECT obs_text AS text, {decimal_comma_sql('obs_text')} AS value, count(*) AS cells
FROM ({glorich_cells_sql(distinct=False)}) WHERE obs_text IS NOT NULL GROUP BY obs_text
"""

GLORICH_SAMPLE_DAYS_SQL = f"""
SELECT result_datetime AS text, {timestamp_day_sql('result_datetime')} AS day, count(*) AS n_rows
FROM glorich_hydrochem GROUP BY result_datetime
"""

DISTINCT_WATER_TYPES_SQL = """
SELECT water_type, count(*) AS n_rows, count(DISTINCT gems_station_number) AS stations
FROM (SELECT DISTINCT gems_station_number, water_type, latitude, longitude, station_name, country
      FROM gems_stations)
GROUP BY water_type
"""

DISTINCT_SITE_SCHEMES_SQL = """
SELECT water_body_identifier_scheme, count(*) AS n_rows, count(DISTINCT monitoring_site_identifier) AS sites,
       coalesce(contains(water_body_identifier_scheme, 'Surface'), false) AS surface
FROM (SELECT DISTINCT * FROM wb_sites) GROUP BY water_body_identifier_scheme
"""

WATERBASE_SITE_STAGE_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM wb_sites),
l AS (SELECT * FROM d WHERE lat IS NOT NULL OR lon IS NOT NULL),
s AS (SELECT * FROM l WHERE contains(water_body_identifier_scheme, 'Surface'))
SELECT 'raw' AS stage, 1 AS stage_order, count(*) AS n_rows, count(DISTINCT monitoring_site_identifier) AS sites FROM wb_sites
UNION ALL SELECT 'distinct', 2, count(*), count(DISTINCT monitoring_site_identifier) FROM d
UNION ALL SELECT 'located', 3, count(*), count(DISTINCT monitoring_site_identifier) FROM l
UNION ALL SELECT 'surface', 4, count(*), count(DISTINCT monitoring_site_identifier) FROM s
"""

DATE_VALIDITY_COUNTS_SQL = f"""
WITH t AS (SELECT 'gemstat' AS source, sample_date AS text FROM (SELECT DISTINCT * FROM gems_samples)
           UNION ALL
           SELECT 'waterbase', phenomenon_time_sampling_date FROM (SELECT DISTINCT * FROM wb_measurements))
SELECT source, coalesce({lenient_day_sql('text')} IS NOT NULL, false) AS valid, count(*) AS n_rows
FROM t GROUP BY ALL
"""

DATE_TEXT_CHECK_SQL = f"""
WITH t AS (SELECT DISTINCT text FROM (SELECT sample_date AS text FROM gems_samples
                                      UNION ALL SELECT phenomenon_time_sampling_date FROM wb_measurements)
           WHERE text IS NOT NULL)
SELECT text, {lenient_day_sql('text')} IS NOT NULL AS valid, {lenient_day_sql('text')} AS day FROM t
"""
