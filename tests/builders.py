"""Small hand-built input tables in the raw publisher schemas (all rows are invented)."""

from __future__ import annotations

import datetime as dt

GEMS_STATIONS = ("gems_station_number string, water_type string, latitude double, longitude double, "
                 "station_name string, country string, workbook string")
GEMS_PARAMETERS = "parameter_code string, parameter_long_name string, unit string"
GEMS_SAMPLES = ("gems_station_number string, sample_date string, sample_time string, depth double, "
                "parameter_code string, analysis_method_code string, value_flags string, value double, "
                "unit string, data_quality string")
WB_SITES = ("monitoring_site_identifier string, country_code string, monitoring_site_name string, "
            "water_body_identifier string, water_body_identifier_scheme string, lat double, lon double")
WB_PROPERTIES = "notation string, label string, definition string"
WB_MEASUREMENTS = ("uid bigint, country_code string, monitoring_site_identifier string, "
                   "parameter_water_body_category string, observed_property_determinand_code string, "
                   "procedure_analysed_fraction string, result_uom string, phenomenon_time_sampling_date string, "
                   "result_observed_value double, result_quality_observed_value_below_loq boolean, "
                   "procedure_loq_value double, result_observation_status string, remarks string, "
                   "metadata_begin_life_span_version timestamp")
GLORICH_LOCATIONS = "stat_id bigint, stat_name string, country string, geometry struct<x: double, y: double>"
GLORICH_PARAMETERS = "parameter_name string, description string, unit string"
GLORICH_WIDE = "stat_id bigint, result_datetime string, pH string, pH_vrc string, TN string, TN_vrc string"
RULES = ("param_code string, origin string, divisor double, multiplier double, new_unit string, "
         "new_code string, new_desc string")


def gems_tables(spark):
    stations = spark.createDataFrame([
        ("G1", "River station", 1.0, 2.0, "One", "AA", "wb1.zip"),
        ("G1", "River station", 1.0, 2.0, "One", "AA", "wb2.zip"),
        ("G2", "Lake station", 3.0, 4.0, "Two", "AA", "wb1.zip"),
        ("G3", "River station", None, 6.0, "Three", "AA", "wb1.zip"),
    ], GEMS_STATIONS)
    params = spark.createDataFrame([
        ("TN", "Total nitrogen", "mg/l"), ("TN", "Total nitrogen", "mg/l"),
        ("TEMP", "Temperature", "Cel"),
    ], GEMS_PARAMETERS)

    def s(st, day, code, flag, value):
        return (st, day, "10:00", 0.5, code, "M1", flag, value, "mg/l" if code == "TN" else "Cel", "ok")
    samples = spark.createDataFrame([
        s("G1", "2005-07-01", "TN", None, 1.0),
        s("G1", "2005-07-01", "TN", None, 1.0),
        s("G1", "2006-07-01", "TN", None, 3.0),
        s("G1", "2007-07-01", "TN", "<", 0.5),
        s("G1", "2008-07-01", "TN", None, None),
        s("G1", "2005-01-10", "TEMP", None, -0.5),
        s("G1", "2005-07-01", "TEMP", None, 20.0),
        s("G2", "2005-07-01", "TN", None, 2.0),
        s("G3", "2005-07-01", "TN", None, 4.0),
    ], GEMS_SAMPLES)
    allow = spark.createDataFrame([("TN", None, None)], "gemstat string, waterbase string, glorich string")
    return stations, params, samples, allow


def waterbase_tables(spark):
    sites = spark.createDataFrame([
        ("W1", "XA", "One", "B1", "euSurfaceWaterBodyCode", 50.0, 10.0),
        ("W1", "XA", "One", "B1", "euSurfaceWaterBodyCode", 50.0, 10.0),
        ("W2", "XA", "Two", "B2", "euSurfaceWaterBodyCode", 51.0, None),
        ("W3", "XA", "Three", "B3", "euSurfaceWaterBodyCode", None, None),
        ("W4", "XA", "Four", "B4", "euGroundWaterBodyCode", 52.0, 11.0),
        ("W5", "XA", "Five", "B5", None, 53.0, 12.0),
    ], WB_SITES)
    props = spark.createDataFrame([("CAS_7439-97-6", "Mercury", "Mercury and its compounds")], WB_PROPERTIES)
    t = dt.datetime(2013, 1, 1)

    def m(uid, site, cat, day, value):
        return (uid, "XA", site, cat, "CAS_7439-97-6", "Total", "ug/L", day, value, False, None, "A", None, t)
    meas = spark.createDataFrame([
        m(1, "W1", "RW", "2010-03-01", 2.0),
        m(1, "W1", "RW", "2010-03-01", 2.0),
        m(2, "W1", "RW", "2011-03-15", 4.0),
        m(3, "W1", "LW", "2011-03-16", 9.0),
        m(4, "W1", "RW", "2012-03-01", None),
        m(5, "W2", "RW", "2010-03-01", 5.0),
        m(6, "W4", "RW", "2010-03-01", 6.0),
    ], WB_MEASUREMENTS)
    return sites, props, meas


def glorich_tables(spark):
    locations = spark.createDataFrame([(100, "Hundred", "AA", (8.5, 47.25))], GLORICH_LOCATIONS)
    params = spark.createDataFrame([("pH", "pH value", None), ("TN", "Total nitrogen", "µmol/l")],
                                   GLORICH_PARAMETERS)
    wide = spark.createDataFrame([
        (100, "2001-05-01 08:00:00", "7,0", None, "100,0", None),
        (100, "2001-05-01 08:00:00", "7,0", None, "100,0", None),
        (100, "2001-05-01 16:00:00", "7,0", None, "2,5", "<"),
        (100, "2002-05-20 08:00:00", "7,6", None, None, None),
        (999, "2001-05-01 08:00:00", "6,5", None, "50,0", None),
    ], GLORICH_WIDE)
    return locations, params, wide


def rules(spark):
    return spark.createDataFrame([
        ("TN", "GEMStat", 1.0, 1.0, "ppm", "TN", "Total nitrogen"),
        ("TEMP", "GEMStat", 1.0, 1.0, "Cel", "Temp_water", "Water temperature"),
        ("CAS_7439-97-6", "Waterbase", 1000.0, 1.0, "ppm", "Hg", "Mercury"),
        ("pH", "GLORICH", 1.0, 1.0, None, "pH", "pH"),
        ("TN", "GLORICH", 1000.0, 14.01, "ppm", "TN", "Total nitrogen"),
    ], RULES)
