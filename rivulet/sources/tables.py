"""Named input tables stored as parquet under one folder."""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators.lookups import count_together

# Raw publisher tables and rule tables the jobs read.
RAW_TABLES = (
    "gems_stations", "gems_parameters", "gems_samples",
    "wb_sites", "wb_properties", "wb_measurements",
    "glorich_locations", "glorich_parameters", "glorich_hydrochem",
    "param_rules", "trim_limits", "extract_allowlist",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Column layouts of the fixed-layout publisher and rule tables. Reading with a
# declared schema skips schema inference, which costs a Spark job per table
# open, and fails fast when a publisher changes a column type. The GLORICH-style
# wide table is absent: its parameter columns differ between releases, so its
# schema comes from the files.
DECLARED_SCHEMAS = {
    "gems_stations": ("gems_station_number string, water_type string, latitude double, longitude double, "
                      "station_name string, country string, workbook string"),
    "gems_parameters": "parameter_code string, parameter_long_name string, unit string",
    "gems_samples": ("gems_station_number string, sample_date string, sample_time string, depth double, "
                     "parameter_code string, analysis_method_code string, value_flags string, value double, "
                     "unit string, data_quality string"),
    "wb_sites": ("monitoring_site_identifier string, country_code string, monitoring_site_name string, "
                 "water_body_identifier string, water_body_identifier_scheme string, lat double, lon double"),
    "wb_properties": "notation string, label string, definition string",
    "wb_measurements": ("uid bigint, country_code string, monitoring_site_identifier string, "
                        "parameter_water_body_category string, observed_property_determinand_code string, "
                        "procedure_analysed_fraction string, result_uom string, "
                        "phenomenon_time_sampling_date string, result_observed_value double, "
                        "result_quality_observed_value_below_loq boolean, procedure_loq_value double, "
                        "result_observation_status string, remarks string, "
                        "metadata_begin_life_span_version timestamp"),
    "glorich_locations": "stat_id bigint, stat_name string, country string, geometry struct<x: double, y: double>",
    "glorich_parameters": "parameter_name string, description string, unit string",
    "param_rules": ("param_code string, origin string, divisor double, multiplier double, new_unit string, "
                    "new_code string, new_desc string"),
    "trim_limits": "param_code string, upper_limit double",
    "extract_allowlist": "gemstat string, waterbase string, glorich string",
}

# Small tables that jobs join as broadcast dimensions; their size checks share one count.
DIMENSION_TABLES = (
    "gems_stations", "gems_parameters", "wb_sites", "wb_properties",
    "glorich_locations", "glorich_parameters", "param_rules", "trim_limits", "extract_allowlist",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named parquet table; filters and column selections push into the scan."""
    reader = spark.read
    if name in DECLARED_SCHEMAS:
        reader = reader.schema(DECLARED_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


class RiverTables:
    """The raw tables of one folder: ``RiverTables(spark, path).gems_samples``.

    Each table is opened (files listed, schema read) once per instance, so a
    job that uses a table in several places plans one scan relation for it.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._opened: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in RAW_TABLES:
            raise AttributeError(name)
        opened = self.__dict__.setdefault("_opened", {})
        if name not in opened:
            if name in DIMENSION_TABLES:
                self._open_dimensions(opened)
            else:
                opened[name] = read_table(self.spark, self.data_dir, name)
        return opened[name]

    def _open_dimensions(self, opened: dict[str, DataFrame]) -> None:
        # Opening is cheap with declared schemas; opening all dimension tables
        # together lets the first size check count every one of them at once.
        for dim in DIMENSION_TABLES:
            opened[dim] = read_table(self.spark, self.data_dir, dim)
        count_together([opened[dim] for dim in DIMENSION_TABLES])


_OPEN: "weakref.WeakValueDictionary[tuple[int, str], RiverTables]" = weakref.WeakValueDictionary()


def river_tables(spark: SparkSession, data_dir: str) -> RiverTables:
    """The tables of ``data_dir`` as opened by the job currently holding them, or a new set.

    A job keeps its ``RiverTables`` referenced while it builds its plan, so
    nested jobs share the opened tables; once it returns, nothing is kept and
    the next job sees the folder afresh.
    """
    key = (id(spark), data_dir)
    tables = _OPEN.get(key)
    if tables is None:
        tables = RiverTables(spark, data_dir)
        _OPEN[key] = tables
    return tables
