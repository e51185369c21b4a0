"""Zipped workbooks: station, parameter and observation sheets from many archives.

Each archive holds one Office Open XML workbook (``.xlsx``) as its first
member; further members are ignored. A file may also be the workbook itself.
Files are read with Spark's ``binaryFile`` source, so any file system that Spark
knows will do, and decoded on the executors with the standard library's
``zipfile`` and XML parser. Sheets are parsed row by row and leave in small
frames, so a task holds the compressed file and one frame, however large the
sheets are. Every sheet row comes out as ``(workbook, sheet, sheet_index,
row_index, cells)`` where ``cells`` is a JSON object from header text to cell
text; typed tables per sheet role are then plain column selections.
"""

from __future__ import annotations

import io
import json
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator, Mapping
from itertools import islice
from typing import IO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHEET_ROWS = T.StructType([
    T.StructField("workbook", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("sheet_index", T.IntegerType()),
    T.StructField("row_index", T.LongType()),
    T.StructField("cells", T.StringType()),
])

STATION_SHEET = "Station_Metadata"
PARAMETER_SHEET = "Parameter_Metadata"

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_MAIN = f"{{{_NS['m']}}}"
_CELL_REF = re.compile(r"([A-Z]+)")
# Characters that XML cannot hold, and carriage returns, are written as _xHHHH_.
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
# Sheet rows in a frame.
FRAME_ROWS = 5_000


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    text = "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), text) if "_x" in text else text


def _elements(stream: IO[bytes], tag: str) -> Iterator[ET.Element]:
    """The elements named ``tag`` of an XML document, each dropped from memory once it has been used."""
    open_elements = []
    for event, element in ET.iterparse(stream, events=("start", "end")):
        if event == "start":
            open_elements.append(element)
            continue
        open_elements.pop()
        if element.tag == f"{_MAIN}{tag}":
            yield element
            open_elements[-1].clear()


def _cell(cell: ET.Element, shared: list[str]) -> str | None:
    kind, value = cell.get("t"), cell.find("m:v", _NS)
    if kind == "inlineStr":
        return _text(cell.find("m:is", _NS))
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    if kind == "b":
        return "TRUE" if value.text == "1" else "FALSE"
    return value.text


def _rows(stream: IO[bytes], shared: list[str]) -> Iterator[list[str | None]]:
    for row in _elements(stream, "row"):
        cells: dict[int, str | None] = {}
        for cell in row.findall("m:c", _NS):
            ref = cell.get("r")
            cells[_column_index(ref) if ref else len(cells)] = _cell(cell, shared)
        yield [cells.get(i) for i in range(max(cells, default=-1) + 1)]


def read_xlsx(data: bytes | IO[bytes]) -> Iterator[tuple[str, int, Iterator[list[str | None]]]]:
    """Yield (sheet name, position, rows of cell texts) for every sheet of an ``.xlsx`` workbook.

    The rows are read from the file as they are asked for, so each sheet has to be used before the next one.
    """
    with zipfile.ZipFile(io.BytesIO(data) if isinstance(data, bytes) else data) as book:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in book.namelist():
            with book.open("xl/sharedStrings.xml") as strings:
                shared = [_text(si) for si in _elements(strings, "si")]
        rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", _NS)}
        sheets = ET.fromstring(book.read("xl/workbook.xml")).find("m:sheets", _NS)
        for position, sheet in enumerate(sheets.findall("m:sheet", _NS)):
            target = targets[sheet.get(f"{{{_NS['r']}}}id")].lstrip("/")
            with book.open(target if target.startswith("xl/") else f"xl/{target}") as stream:
                yield sheet.get("name"), position, _rows(stream, shared)


def _workbook(content: bytes) -> bytes:
    """The workbook in a file: its first member, or the file itself."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        if "xl/workbook.xml" in archive.namelist():
            return content
        members = [i for i in archive.infolist() if not i.is_dir()]
        if not members:
            raise ValueError("archive holds no file")
        return archive.read(members[0])


def _sheet_rows(path: str, content: bytes, name: str | None, from_position: int) -> Iterator[tuple[str, str, int, int, str]]:
    workbook = path.rsplit("/", 1)[-1]
    for sheet, position, rows in read_xlsx(_workbook(content)):
        if position < from_position or name not in (None, sheet):
            continue
        header = [h if h is not None else f"column_{i}" for i, h in enumerate(next(rows, []))]
        for i, row in enumerate(rows, start=1):
            cells = dict(zip(header, row + [None] * (len(header) - len(row))))
            yield workbook, sheet, position, i, json.dumps(cells, ensure_ascii=False)


def scan_workbooks(spark: SparkSession, folder: str, pattern: str = "*.zip", sheet: str | None = None, from_position: int = 0) -> DataFrame:
    """Sheet rows of every archive (or ``.xlsx`` file) matching ``pattern`` in ``folder`` and below it.

    ``sheet`` picks sheets by name, ``from_position`` those at that 0-based position or later. Other sheets are not parsed.
    """
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = _sheet_rows(path, content, sheet, from_position)
                while frame := list(islice(rows, FRAME_ROWS)):
                    yield pd.DataFrame(frame, columns=SHEET_ROWS.names)

    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder))
    return files.select("path", "content").mapInPandas(decode, SHEET_ROWS)


def sheet_table(rows: DataFrame, columns: Mapping[str, tuple[str, T.DataType]]) -> DataFrame:
    """Typed table of sheet rows: ``columns`` maps output names to (header text, type). Text that does not cast becomes null."""
    cells = F.from_json(F.col("cells"), T.MapType(T.StringType(), T.StringType()))
    mapped = rows.select("workbook", cells.alias("_cells"))
    out = [F.col("_cells")[header].try_cast(dtype).alias(name) for name, (header, dtype) in columns.items()]
    return mapped.select(*out, "workbook")


# Header texts of the GEMS-style sheets and the column each becomes.
GEMS_STATION_COLUMNS = {
    "gems_station_number": ("GEMS Station Number", T.StringType()),
    "water_type": ("Water Type", T.StringType()),
    "latitude": ("Latitude", T.DoubleType()),
    "longitude": ("Longitude", T.DoubleType()),
    "station_name": ("Station Identifier", T.StringType()),
    "country": ("Country Name", T.StringType()),
}
GEMS_PARAMETER_COLUMNS = {
    "parameter_code": ("Parameter Code", T.StringType()),
    "parameter_long_name": ("Parameter Long Name", T.StringType()),
    "unit": ("Unit", T.StringType()),
}
GEMS_SAMPLE_COLUMNS = {
    "gems_station_number": ("GEMS Station Number", T.StringType()),
    "sample_date": ("Sample Date", T.StringType()),
    "sample_time": ("Sample Time", T.StringType()),
    "depth": ("Depth", T.DoubleType()),
    "parameter_code": ("Parameter Code", T.StringType()),
    "analysis_method_code": ("Analysis Method Code", T.StringType()),
    "value_flags": ("Value Flags", T.StringType()),
    "value": ("Value", T.DoubleType()),
    "unit": ("Unit", T.StringType()),
    "data_quality": ("Data Quality", T.StringType()),
}


# The station, parameter and methods sheets come first, then the observation sheets under any name.
FIRST_OBSERVATION_SHEET = 3


def gems_sheets(spark: SparkSession, folder: str, pattern: str = "*.zip") -> dict[str, DataFrame]:
    """The tables of GEMS-style workbooks: stations and parameters by sheet name, observations by position.

    Rows stay as they are in the sheets, repeats included. Station rows name the file that they came from.
    """
    table = lambda columns, **sheets: sheet_table(scan_workbooks(spark, folder, pattern, **sheets), columns)
    return {
        "stations": table(GEMS_STATION_COLUMNS, sheet=STATION_SHEET),
        "parameters": table(GEMS_PARAMETER_COLUMNS, sheet=PARAMETER_SHEET).drop("workbook"),
        "samples": table(GEMS_SAMPLE_COLUMNS, from_position=FIRST_OBSERVATION_SHEET).drop("workbook"),
    }
