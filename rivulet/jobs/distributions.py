"""Distribution jobs: trimming, Box-Cox normalisation and the profiles around it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.jobs import harmonized
from rivulet.operators.distribution import box_outliers, box_summary, histogram, qq_line, qq_points
from rivulet.plans import distributions as dist
from rivulet.session import checkpoint_dir
from rivulet.sources.tables import river_tables

BOX_KEYS = ["param_code", "origin"]


def trim_to_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonised readings trimmed to each parameter's upper limit."""
    t = river_tables(spark, data_dir)
    return dist.trim_to_limits(harmonized.harmonize_observations(spark, data_dir), t.trim_limits)


def normalize_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable monthly groups of trimmed readings, Box-Cox transformed per parameter."""
    return dist.normalize(trim_to_limits(spark, data_dir))


def _transformed(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_distributions(spark, data_dir).filter(F.col("pt_value").isNotNull())


def trim_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    t = river_tables(spark, data_dir)
    return dist.trim_impact(harmonized.harmonize_observations(spark, data_dir), t.trim_limits)


def raw_value_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.value_skew(harmonized.harmonize_observations(spark, data_dir))


def parameter_quantile_99(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.quantile_99(harmonized.harmonize_observations(spark, data_dir))


def approx_parameter_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.approx_quantiles(harmonized.harmonize_observations(spark, data_dir))


def observation_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.year_range(trim_to_limits(spark, data_dir))


def yearly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.yearly_coverage(trim_to_limits(spark, data_dir))


def cv_filter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.cv_filter_summary(harmonized.monthly_climatology(spark, data_dir))


def box_summary_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_summary(harmonized.harmonize_observations(spark, data_dir), BOX_KEYS, "value")


def box_summary_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_summary(trim_to_limits(spark, data_dir), BOX_KEYS, "value")


def box_summary_transformed(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_summary(_transformed(spark, data_dir), BOX_KEYS, "pt_value")


def box_outliers_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    obs = harmonized.harmonize_observations(spark, data_dir).checkpoint()
    return box_outliers(obs, box_summary(obs, BOX_KEYS, "value"), BOX_KEYS, "value")


def box_outliers_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    obs = trim_to_limits(spark, data_dir).checkpoint()
    return box_outliers(obs, box_summary(obs, BOX_KEYS, "value"), BOX_KEYS, "value")


def box_outliers_transformed(spark: SparkSession, data_dir: str) -> DataFrame:
    groups = _transformed(spark, data_dir).checkpoint(eager=True)
    flagged = box_outliers(groups, box_summary(groups, BOX_KEYS, "pt_value"), BOX_KEYS, "pt_value")
    return flagged.select("lat", "lon", "station_id", "param_code", "param_desc", "unit", "origin", "month",
                          "pt_value", "side")


def transformed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram(_transformed(spark, data_dir), "param_code", "pt_value")


def transformed_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return qq_points(_transformed(spark, data_dir), "param_code", "pt_value")


def transformed_qq_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return qq_line(_transformed(spark, data_dir), "param_code", "pt_value")


def boxcox_lambdas(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.boxcox_lambdas(normalize_distributions(spark, data_dir))


def boxcox_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.transformed_means(normalize_distributions(spark, data_dir))


def skew_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.skew_before_after(normalize_distributions(spark, data_dir), raw_value_skew(spark, data_dir))


def transformed_skew_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.skew_labels(normalize_distributions(spark, data_dir))


def parameter_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.parameter_labels(normalize_distributions(spark, data_dir))


def stations_per_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.stations_per_parameter(normalize_distributions(spark, data_dir))


# Reference SQL (DuckDB, raw tables registered as views under their names).

HARMONIZED_SQL = harmonized.HARMONIZE_OBSERVATIONS_SQL

TRIM_TO_LIMITS_SQL = f"""
SELECT h.* FROM ({HARMONIZED_SQL}) h LEFT JOIN (SELECT DISTINCT param_code, upper_limit FROM trim_limits) l
  ON h.param_code = l.param_code
WHERE NOT coalesce(h.value > l.upper_limit, false)
"""

TRIM_IMPACT_SQL = f"""
SELECT h.param_code, count(*) AS rows_before,
       count(*) FILTER (WHERE NOT coalesce(h.value > l.upper_limit, false)) AS rows_after,
       count(*) FILTER (WHERE coalesce(h.value > l.upper_limit, false)) AS removed,
       max(l.upper_limit) AS upper_limit
FROM ({HARMONIZED_SQL}) h LEFT JOIN (SELECT DISTINCT param_code, upper_limit FROM trim_limits) l
  ON h.param_code = l.param_code
GROUP BY h.param_code
"""

RAW_VALUE_SKEW_SQL = f"""
SELECT param_code, count(*) AS n,
       CASE WHEN count(value) < 3 THEN NULL WHEN min(value) = max(value) THEN 0.0 ELSE skewness(value) END AS skew
FROM ({HARMONIZED_SQL}) GROUP BY param_code
"""

PARAMETER_QUANTILE_99_SQL = f"""
SELECT param_code, count(*) AS n, quantile_cont(value, 0.99) AS q99 FROM ({HARMONIZED_SQL}) GROUP BY param_code
"""

OBSERVATION_YEAR_RANGE_SQL = f"""
SELECT CAST(min(year(date)) AS INTEGER) AS first_year, CAST(max(year(date)) AS INTEGER) AS last_year
FROM ({TRIM_TO_LIMITS_SQL})
"""

YEARLY_COVERAGE_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, param_code, count(lat) AS n_lat, count(lon) AS n_lon,
       count(date) AS n_date, count(station_id) AS n_station_id, count(param_desc) AS n_param_desc,
       count(value) AS n_value, count(unit) AS n_unit, count(origin) AS n_origin
FROM ({TRIM_TO_LIMITS_SQL}) GROUP BY ALL
"""

CV_FILTER_SUMMARY_SQL = f"""
SELECT param_code, count(*) AS groups, count(*) FILTER (WHERE count = 1) AS single_sample,
       count(*) FILTER (WHERE cv < 0.5) AS stable, count(*) - count(*) FILTER (WHERE cv < 0.5) AS dropped
FROM ({harmonized.MONTHLY_CLIMATOLOGY_SQL}) GROUP BY param_code
"""


def box_summary_sql(rows: str, value: str = "value") -> str:
    return f"""
WITH r AS (SELECT param_code, origin, {value} AS v FROM ({rows}) WHERE {value} IS NOT NULL),
q AS (SELECT param_code, origin, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM r GROUP BY param_code, origin),
w AS (SELECT q.param_code, q.origin,
             least(min(r.v) FILTER (WHERE r.v >= q.q1 - 1.5 * (q.q3 - q.q1)), q.q1) AS lower_whisker,
             greatest(max(r.v) FILTER (WHERE r.v <= q.q3 + 1.5 * (q.q3 - q.q1)), q.q3) AS upper_whisker
      FROM r JOIN q USING (param_code, origin) GROUP BY q.param_code, q.origin, q.q1, q.q3)
SELECT q.param_code, q.origin, q.n, q.q1, q.median, q.q3, w.lower_whisker, w.upper_whisker,
       (SELECT count(*) FROM r WHERE r.param_code = q.param_code AND r.origin = q.origin
          AND (r.v < w.lower_whisker OR r.v > w.upper_whisker)) AS outliers
FROM q JOIN w USING (param_code, origin)
"""


def box_outliers_sql(rows: str) -> str:
    return f"""
WITH b AS ({box_summary_sql(rows)})
SELECT h.*, CASE WHEN h.value < b.lower_whisker THEN 'low' ELSE 'high' END AS side
FROM ({rows}) h JOIN b ON h.param_code = b.param_code AND h.origin = b.origin
WHERE h.value < b.lower_whisker OR h.value > b.upper_whisker
"""


BOX_SUMMARY_RAW_SQL = box_summary_sql(HARMONIZED_SQL)
BOX_SUMMARY_TRIMMED_SQL = box_summary_sql(TRIM_TO_LIMITS_SQL)
BOX_OUTLIERS_RAW_SQL = box_outliers_sql(HARMONIZED_SQL)
BOX_OUTLIERS_TRIMMED_SQL = box_outliers_sql(TRIM_TO_LIMITS_SQL)
