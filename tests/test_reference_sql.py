"""Each job against SQL that states its result, on the smallest tables and on the odd-row copy."""

import pytest

from rivulet.jobs import analyses as aj
from rivulet.jobs import distributions as dj
from rivulet.jobs import harmonized as hj
from rivulet.jobs import sources as sj
from tests.frames import duck_connection, mismatches

CASES = {
    "gemstat_prepare_lenient": (sj.gemstat_prepare_lenient, sj.GEMSTAT_PREPARE_LENIENT_SQL),
    "gemstat_extract_strict": (sj.gemstat_extract_strict, sj.GEMSTAT_EXTRACT_STRICT_SQL),
    "waterbase_prepare": (sj.waterbase_prepare, sj.WATERBASE_PREPARE_SQL),
    "waterbase_latest_versions": (sj.waterbase_latest_versions, sj.WATERBASE_LATEST_VERSIONS_SQL),
    "waterbase_prepare_current": (sj.waterbase_prepare_current, sj.WATERBASE_PREPARE_CURRENT_SQL),
    "glorich_prepare": (sj.glorich_prepare, sj.GLORICH_PREPARE_SQL),
    "glorich_long_readings": (sj.glorich_long_readings, sj.GLORICH_LONG_READINGS_SQL),
    "gemstat_unit_catalog": (sj.gemstat_unit_catalog, sj.GEMSTAT_UNIT_CATALOG_SQL),
    "waterbase_unit_catalog": (sj.waterbase_unit_catalog, sj.WATERBASE_UNIT_CATALOG_SQL),
    "glorich_unit_catalog": (sj.glorich_unit_catalog, sj.GLORICH_UNIT_CATALOG_SQL),
    "glorich_value_parse": (sj.glorich_value_parse, sj.GLORICH_VALUE_PARSE_SQL),
    "glorich_sample_days": (sj.glorich_sample_days, sj.GLORICH_SAMPLE_DAYS_SQL),
    "date_validity_counts": (sj.date_validity_counts, sj.DATE_VALIDITY_COUNTS_SQL),
    "date_text_check": (sj.date_text_check, sj.DATE_TEXT_CHECK_SQL),
    "waterbase_site_stage_counts": (sj.waterbase_site_stage_counts, sj.WATERBASE_SITE_STAGE_COUNTS_SQL),
    "harmonize_observations": (hj.harmonize_observations, hj.HARMONIZE_OBSERVATIONS_SQL),
    "monthly_climatology": (hj.monthly_climatology, hj.MONTHLY_CLIMATOLOGY_SQL),
    "monthly_climatology_strict": (hj.monthly_climatology_strict, hj.MONTHLY_CLIMATOLOGY_STRICT_SQL),
    "monthly_preview": (hj.monthly_preview, hj.MONTHLY_PREVIEW_SQL),
    "harmonize_rejects": (hj.harmonize_rejects, hj.HARMONIZE_REJECTS_SQL),
    "harmonize_stage_counts": (hj.harmonize_stage_counts, hj.HARMONIZE_STAGE_COUNTS_SQL),
    "unit_conversion_audit": (hj.unit_conversion_audit, hj.UNIT_CONVERSION_AUDIT_SQL),
    "station_counts": (hj.station_counts, hj.STATION_COUNTS_SQL),
    "station_month_coverage": (hj.station_month_coverage, hj.STATION_MONTH_COVERAGE_SQL),
    "parameter_unit_drift": (hj.parameter_unit_drift, hj.PARAMETER_UNIT_DRIFT_SQL),
    "trim_impact": (dj.trim_impact, dj.TRIM_IMPACT_SQL),
    "raw_value_skew": (dj.raw_value_skew, dj.RAW_VALUE_SKEW_SQL),
    "parameter_quantile_99": (dj.parameter_quantile_99, dj.PARAMETER_QUANTILE_99_SQL),
    "box_summary_trimmed": (dj.box_summary_trimmed, dj.BOX_SUMMARY_TRIMMED_SQL),
    "box_outliers_raw": (dj.box_outliers_raw, dj.BOX_OUTLIERS_RAW_SQL),
    "gemstat_strict_unit_catalog": (sj.gemstat_strict_unit_catalog, sj.GEMSTAT_STRICT_UNIT_CATALOG_SQL),
    "gemstat_station_sheet": (sj.gemstat_station_sheet, sj.GEMSTAT_STATION_SHEET_SQL),
    "gemstat_river_stations": (sj.gemstat_river_stations, sj.GEMSTAT_RIVER_STATIONS_SQL),
    "waterbase_surface_sites": (sj.waterbase_surface_sites, sj.WATERBASE_SURFACE_SITES_SQL),
    "gemstat_quality_counts": (sj.gemstat_quality_counts, sj.GEMSTAT_QUALITY_COUNTS_SQL),
    "waterbase_quality_counts": (sj.waterbase_quality_counts, sj.WATERBASE_QUALITY_COUNTS_SQL),
    "glorich_quality_counts": (sj.glorich_quality_counts, sj.GLORICH_QUALITY_COUNTS_SQL),
    "distinct_water_types": (sj.distinct_water_types, sj.DISTINCT_WATER_TYPES_SQL),
    "distinct_site_schemes": (sj.distinct_site_schemes, sj.DISTINCT_SITE_SCHEMES_SQL),
    "harmonized_unit_check": (hj.harmonized_unit_check, hj.HARMONIZED_UNIT_CHECK_SQL),
    "unmapped_source_codes": (hj.unmapped_source_codes, hj.UNMAPPED_SOURCE_CODES_SQL),
    "negative_value_counts": (hj.negative_value_counts, hj.NEGATIVE_VALUE_COUNTS_SQL),
    "origin_parameter_counts": (hj.origin_parameter_counts, hj.ORIGIN_PARAMETER_COUNTS_SQL),
    "harmonized_stations": (hj.harmonized_stations, hj.HARMONIZED_STATIONS_SQL),
    "stable_monthly_groups": (hj.stable_monthly_groups, hj.STABLE_MONTHLY_GROUPS_SQL),
    "observation_year_range": (dj.observation_year_range, dj.OBSERVATION_YEAR_RANGE_SQL),
    "cv_filter_summary": (dj.cv_filter_summary, dj.CV_FILTER_SUMMARY_SQL),
    "trim_to_limits": (dj.trim_to_limits, dj.TRIM_TO_LIMITS_SQL),
    "yearly_coverage": (dj.yearly_coverage, dj.YEARLY_COVERAGE_SQL),
    "source_preparation_checks": (aj.source_preparation_checks, aj.SOURCE_PREPARATION_CHECKS_SQL),
    "station_seasonal_trends": (aj.station_seasonal_trends, aj.STATION_SEASONAL_TRENDS_SQL),
    "nearest_other_publisher_station": (aj.nearest_other_publisher_station, aj.NEAREST_OTHER_PUBLISHER_STATION_SQL),
    "detection_limit_quartiles": (aj.detection_limit_quartiles, aj.DETECTION_LIMIT_QUARTILES_SQL),
    "unit_slip_suspects": (aj.unit_slip_suspects, aj.UNIT_SLIP_SUSPECTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, test_data_root, folder, name):
    data_dir = f"{test_data_root}/{folder}"
    job, sql = CASES[name]
    result = job(spark, data_dir)
    expected = duck_connection(data_dir).sql(sql)
    assert result.columns == list(expected.columns)
    assert mismatches(result.collect(), expected.fetchall()) == []
