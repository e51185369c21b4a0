"""Point shapefiles: a ``.shp`` geometry file and its ``.dbf`` attribute table.

A layer is a zipped archive that holds both files, as publishers ship it, or the
two files side by side. They are read with Spark's ``binaryFile`` source and
decoded on the executors with ``struct`` from the standard library. Records of
both files are read in step and leave in small frames, so a task never holds a
decoded layer. Only point records are supported, and coordinates are kept as
stored (no reprojection).
"""

from __future__ import annotations

import io
import json
import struct
import zipfile
from collections.abc import Iterator
from itertools import islice
from typing import IO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT_ROWS = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("record", T.LongType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("attributes", T.StringType()),
])
# Records in a frame.
FRAME_ROWS = 5_000

_NULL_SHAPE, _POINT = 0, 1


def read_points(shp: IO[bytes]) -> Iterator[tuple[float, float] | None]:
    """Point coordinates of every record of a ``.shp`` file, None for null shapes."""
    if struct.unpack(">i", shp.read(100)[:4])[0] != 9994:
        raise ValueError("not a shapefile")
    while len(head := shp.read(8)) == 8:
        body = shp.read(2 * struct.unpack(">ii", head)[1])
        kind = struct.unpack("<i", body[:4])[0]
        if kind not in (_NULL_SHAPE, _POINT):
            raise ValueError(f"only point records are supported, found shape type {kind}")
        yield struct.unpack("<dd", body[4:20]) if kind == _POINT else None


def read_dbf(dbf: IO[bytes], encoding: str = "utf-8") -> Iterator[dict[str, str | None] | None]:
    """Attribute records of a dBASE III file as text, None for deleted ones.

    Text keeps its leading spaces; trailing ones only fill up the field. The
    decimals byte of a text field holds the upper part of lengths over 255.
    """
    head = dbf.read(32)
    count, header_len, record_len = struct.unpack("<IHH", head[4:12])
    described, fields = io.BytesIO(dbf.read(header_len - 32)), []
    while (field := described.read(32))[:1] not in (b"\x0d", b""):
        kind = chr(field[11])
        fields.append((field[:11].split(b"\x00", 1)[0].decode("ascii"), kind, field[16] + (field[17] << 8 if kind == "C" else 0)))
    for _ in range(count):
        raw = dbf.read(record_len)
        if len(raw) < record_len:
            raise ValueError("attribute table ends within a record")
        offset, values = 1, {}
        for name, kind, length in fields:
            text = raw[offset:offset + length].decode(encoding, errors="replace").rstrip(" \x00")
            text = text if kind == "C" else text.strip()
            values[name] = None if text == "" or (kind in "NF" and set(text) <= {"*"}) else text
            offset += length
        yield None if raw[:1] == b"*" else values


def _records(layer: str, shp: IO[bytes], dbf: IO[bytes], encoding: str) -> Iterator[tuple]:
    points, attributes, end = read_points(shp), read_dbf(dbf, encoding), object()
    for i, values in enumerate(attributes):
        point = next(points, end)
        if point is end:
            raise ValueError(f"layer {layer}: fewer shapes than attribute records")
        if values is not None:
            yield (layer, i, *(point or (None, None)), json.dumps(values, ensure_ascii=False))
    if next(points, end) is not end:
        raise ValueError(f"layer {layer}: more shapes than attribute records")


def _zipped_records(layer: str, content: bytes, encoding: str) -> Iterator[tuple]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        members = {name.rsplit(".", 1)[-1].lower(): name for name in archive.namelist()}
        if not {"shp", "dbf"} <= set(members):
            raise ValueError(f"layer {layer}: the archive needs a .shp and a .dbf file")
        with archive.open(members["shp"]) as shp, archive.open(members["dbf"]) as dbf:
            yield from _records(layer, shp, dbf, encoding)


def _frames(records: Iterator[tuple]) -> Iterator[pd.DataFrame]:
    while frame := list(islice(records, FRAME_ROWS)):
        yield pd.DataFrame(frame, columns=POINT_ROWS.names)


def _files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(folder)
    return files.select(F.regexp_extract("path", r"([^/]+?)(\.[A-Za-z]+)?$", 1).alias("layer"), "content")


def scan_point_layers(spark: SparkSession, folder: str, encoding: str = "utf-8") -> DataFrame:
    """Every point record of every layer whose two files lie side by side in ``folder``, attributes as JSON text."""
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for layer, shp, dbf in zip(batch["layer"], batch["shp"], batch["dbf"]):
                yield from _frames(_records(layer, io.BytesIO(shp), io.BytesIO(dbf), encoding))

    layers = _files(spark, folder, "*.shp").withColumnRenamed("content", "shp").join(_files(spark, folder, "*.dbf").withColumnRenamed("content", "dbf"), "layer")
    return layers.select("layer", "shp", "dbf").mapInPandas(decode, POINT_ROWS)


def scan_zipped_point_layers(spark: SparkSession, folder: str, pattern: str = "*.zip", encoding: str = "utf-8") -> DataFrame:
    """The same for layers that are zipped archives, one each."""
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for layer, content in zip(batch["layer"], batch["content"]):
                yield from _frames(_zipped_records(layer, content, encoding))

    return _files(spark, folder, pattern).mapInPandas(decode, POINT_ROWS)


def point_table(points: DataFrame, columns: dict[str, tuple[str, T.DataType]]) -> DataFrame:
    """Typed attribute columns plus ``geometry struct<x, y>`` (null when the shape is null)."""
    attrs = F.from_json(F.col("attributes"), T.MapType(T.StringType(), T.StringType()))
    geometry = F.when(F.col("x").isNotNull(), F.struct(F.col("x").alias("x"), F.col("y").alias("y")))
    out = [attrs[field].try_cast(dtype).alias(name) for name, (field, dtype) in columns.items()]
    return points.select(*out, geometry.alias("geometry"))


# dBASE field names of the GLORICH-style station layer (at most ten characters each).
GLORICH_LOCATION_FIELDS = {
    "stat_id": ("STAT_ID", T.LongType()),
    "stat_name": ("STAT_NAME", T.StringType()),
    "country": ("COUNTRY", T.StringType()),
}
