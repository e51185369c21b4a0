"""Decoders of workbooks and point layers on small files built here. All contents are invented."""

import io
import os
import struct
import tracemalloc
import zipfile

import pytest

from rivulet.sources.shapefile import GLORICH_LOCATION_FIELDS, point_table, read_dbf, scan_point_layers, scan_zipped_point_layers
from rivulet.sources.workbooks import gems_sheets, read_xlsx

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def zipped(members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return out.getvalue()


def workbook(sheets, shared=()):
    """A workbook from the XML of each sheet's rows."""
    names = "".join(f'<sheet name="{name}" sheetId="{i}" r:id="r{i}"/>' for i, name in enumerate(sheets))
    targets = "".join(f'<Relationship Id="r{i}" Type="{OFFICE}/worksheet" Target="worksheets/s{i}.xml"/>' for i in range(len(sheets)))
    return zipped({
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{OFFICE}"><sheets>{names}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{targets}</Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN}">{"".join(f"<si>{s}</si>" for s in shared)}</sst>',
        **{f"xl/worksheets/s{i}.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>' for i, rows in enumerate(sheets.values())}})


def text_rows(*rows):
    cell = lambda ref, v: "" if v is None else f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
    return "".join(f'<row r="{r}">{"".join(cell(f"{chr(65 + c)}{r}", v) for c, v in enumerate(row))}</row>' for r, row in enumerate(rows, 1))


def test_cells_of_all_kinds():
    rows = ('<row><c r="A1" t="s"><v>1</v></c><c r="C1"><v>2.5</v></c></row><row/>'
            '<row><c r="B3" t="b"><v>1</v></c><c r="AA3" t="inlineStr"><is><r><t>a_x000D_</t></r><r><t>b_x005F_x0041_</t></r></is></c></row>')
    data = workbook({"One": rows, "Two": ""}, ["<t>zero</t>", "<r><t>o</t></r><r><t>ne</t></r>"])
    found = [(name, position, list(cells)) for name, position, cells in read_xlsx(data)]
    assert found == [("One", 0, [["one", None, "2.5"], [], [None, "TRUE", *[None] * 24, "a\rb_x0041_"]]), ("Two", 1, [])]


def test_large_sheet_is_read_in_little_memory():
    data = workbook({"Data": "".join(f'<row><c r="A{i}"><v>{i}</v></c><c r="B{i}"><v>0.5</v></c></row>' for i in range(1, 200_001))})
    tracemalloc.start()
    assert sum(1 for _, _, rows in read_xlsx(data) for _ in rows) == 200_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5_000_000


def test_observation_sheets_are_found_by_position(spark, scratch_dir):
    station, sample = ("GEMS Station Number", "Water Type"), ("GEMS Station Number", "Value")
    sheets = {"Methods_Metadata": text_rows(["x"]), "Station_Metadata": text_rows(station, ["G1", "River station"]), "Parameter_Metadata": text_rows(["Parameter Code"], ["TN"]),
              "2003": text_rows(sample, ["G1", "1.5"], ["G1", "n/a"]), "Any name": text_rows(sample[::-1], ["2", "G2"]), "Empty": ""}
    for name, content in (("a.zip", zipped({"first.xlsx": workbook(sheets), "second.txt": "ignored"})), ("b.zip", workbook(sheets))):
        with open(os.path.join(scratch_dir, name), "wb") as f:
            f.write(content)
    tables = gems_sheets(spark, scratch_dir)
    assert sorted((r.gems_station_number, r.value or 0) for r in tables["samples"].collect()) == sorted([("G1", 1.5), ("G1", 0), ("G2", 2.0)] * 2)
    assert sorted((r.gems_station_number, r.water_type, r.workbook) for r in tables["stations"].collect()) == [("G1", "River station", "a.zip"), ("G1", "River station", "b.zip")]
    assert [r.parameter_code for r in tables["parameters"].collect()] == ["TN", "TN"]


def layer(points, names, deleted=()):
    shapes = [struct.pack("<i", 0) if p is None else struct.pack("<idd", 1, *p) for p in points]
    shp = struct.pack(">i96x", 9994) + b"".join(struct.pack(">ii", i, len(s) // 2) + s for i, s in enumerate(shapes))
    fields = (("STAT_ID", "N", 6), ("STAT_NAME", "C", 300), ("COUNTRY", "C", 2))
    dbf = struct.pack("<4xIHH20x", len(names), 33 + 32 * 3, 309) + b"".join(struct.pack("<11sc4xBB14x", n.encode(), k.encode(), w & 255, w >> 8) for n, k, w in fields) + b"\r"
    for i, name in enumerate(names):
        dbf += (b"*" if i in deleted else b" ") + f"{i:6}".encode() + name.encode().ljust(300) + b"XA"
    return shp, dbf


def test_layers_in_archives_and_side_by_side(spark, scratch_dir):
    shp, dbf = layer([(1.5, 2.5), None, (3.0, 4.0)], [" Ä" * 100, "two", "gone"], deleted={2})
    for name, content in (("in.zip", zipped({"x.shp": shp, "x.dbf": dbf})), ("by.shp", shp), ("by.dbf", dbf)):
        with open(os.path.join(scratch_dir, name), "wb") as f:
            f.write(content)
    for points in (scan_zipped_point_layers(spark, scratch_dir), scan_point_layers(spark, scratch_dir)):
        found = point_table(points, GLORICH_LOCATION_FIELDS).orderBy("stat_id").collect()
        assert [(r.stat_id, r.stat_name, r.geometry and tuple(r.geometry)) for r in found] == [(0, " Ä" * 100, (1.5, 2.5)), (1, "two", None)]


def test_damaged_layers_are_noticed(spark, scratch_dir):
    shp, dbf = layer([(1.0, 2.0)], ["one", "two"])
    with pytest.raises(ValueError):
        list(read_dbf(io.BytesIO(dbf[:-5])))
    with open(os.path.join(scratch_dir, "in.zip"), "wb") as f:
        f.write(zipped({"x.shp": shp, "x.dbf": dbf}))
    with pytest.raises(Exception, match="fewer shapes"):
        scan_zipped_point_layers(spark, scratch_dir).collect()
