"""The raw tables as read from the publishers' own files, and the harmonised readings that come of them.

* GEMS-style: zipped workbooks. Station and parameter sheets are found by name, observation sheets by position.
* Waterbase-style: comma-separated UTF-8 text.
* GLORICH-style: zipped point layers, a semicolon-separated parameter table in UTF-8 and a wide sample table in ISO-8859-1.

How rows are spread over files makes no difference. An empty field, NaN and the usual texts for a missing value become
null before repeated rows are removed; all other text arrives as it stands in the file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.plans import gemstat, glorich, harmonize, waterbase
from rivulet.sources.shapefile import GLORICH_LOCATION_FIELDS, point_table, scan_zipped_point_layers
from rivulet.sources.tables import DECLARED_SCHEMAS
from rivulet.sources.text import PUBLISHER_MISSING, missing_to_null, read_delimited
from rivulet.sources.workbooks import gems_sheets


@dataclass(frozen=True)
class PublisherFiles:
    """Where each publisher's files lie. Patterns pick files by name within a folder."""

    gems_workbooks: str
    wb_sites: str
    wb_properties: str
    wb_measurements: str
    glorich_layers: str
    glorich_parameters: str
    glorich_hydrochem: str
    workbook_pattern: str = "*.zip"
    layer_pattern: str = "*.zip"


def read_gems(spark: SparkSession, files: PublisherFiles) -> dict[str, DataFrame]:
    """``stations``, ``parameters`` and ``samples`` of all workbooks."""
    sheets = gems_sheets(spark, files.gems_workbooks, files.workbook_pattern)
    return {name: missing_to_null(rows) for name, rows in sheets.items()}


def _text_table(spark: SparkSession, path: str, name: str, sep: str) -> DataFrame:
    schema = T.StructType.fromDDL(DECLARED_SCHEMAS[name])
    return missing_to_null(read_delimited(spark, path, schema, sep=sep, missing=PUBLISHER_MISSING, exact=True))


def read_waterbase(spark: SparkSession, files: PublisherFiles) -> dict[str, DataFrame]:
    """``sites``, ``properties`` and ``measurements`` of the text exports."""
    return {name: _text_table(spark, getattr(files, f"wb_{name}"), f"wb_{name}", ",") for name in ("sites", "properties", "measurements")}


def read_glorich(spark: SparkSession, files: PublisherFiles) -> dict[str, DataFrame]:
    """``locations``, ``parameters`` and ``hydrochem``; the columns of the last are those of its files."""
    points = scan_zipped_point_layers(spark, files.glorich_layers, files.layer_pattern)
    samples = read_delimited(spark, files.glorich_hydrochem, sep=";", encoding="ISO-8859-1", missing=PUBLISHER_MISSING, exact=True)
    return {
        "locations": missing_to_null(point_table(points, GLORICH_LOCATION_FIELDS)),
        "parameters": _text_table(spark, files.glorich_parameters, "glorich_parameters", ";"),
        "hydrochem": samples.withColumn("stat_id", F.col("stat_id").try_cast("bigint")),
    }


def harmonize_published(spark: SparkSession, files: PublisherFiles, rules: DataFrame) -> DataFrame:
    """All publishers' positive, dated readings in the common vocabulary and units, from their files alone."""
    return harmonize.harmonize(harmonize.combine_sources([
        gemstat.prepare_lenient(**read_gems(spark, files)),
        waterbase.prepare(**read_waterbase(spark, files)),
        glorich.prepare(**read_glorich(spark, files)),
    ]), rules)
