"""Sources and sinks by round trip: workbooks, GeoJSON collections, CSV, file listing."""

import glob
import json
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from docketflow.sources import geojson, tables, workbooks, writers


def _xlsx(path, rows):
    """Write a minimal workbook (shared strings, one sheet) with the standard library."""
    strings = []
    def sidx(v):
        if v not in strings:
            strings.append(v)
        return strings.index(v)
    sheet_rows = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(row):
            if v is None:
                continue
            ref = chr(65 + c) + str(r)
            if isinstance(v, (int, float)):
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="s"><v>{sidx(v)}</v></c>')
        sheet_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   '<sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="x"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")


def test_workbook_round_trip(spark):
    d = tempfile.mkdtemp(prefix="wb-")
    # made-up report rows for the test
    _xlsx(os.path.join(d, "R_Daily_01052024.xlsx"), [
        ["CASE_NUMBER", "COURT", "FILE_DATE", "MONETARY_AMOUNT", "PL_LAST_NAME"],
        ["JE24-1", "JP 1-1", 45296, "1,250.50", "SMITH"],
        ["JE24-2", None, "1/5/2024", None, "NULL"],
    ])
    with open(os.path.join(d, "R_Daily_01062024.xlsx"), "wb") as f:
        f.write(b"not a workbook")  # deliberately corrupted file for the test
    rows = workbooks.ingest_workbooks(spark, d)
    ok, bad = workbooks.split_readable(rows)
    got = sorted((r.source_file, r.source_row, r.case_number, r.court, r.file_date, r.monetary_amount, r.pl_last_name,
                  r.def_city) for r in ok.collect())
    assert got == [("R_Daily_01052024.xlsx", 2, "JE24-1", "JP 1-1", "45296", "1,250.50", "SMITH", None),
                   ("R_Daily_01052024.xlsx", 3, "JE24-2", None, "1/5/2024", None, "NULL", None)]
    assert [r.path for r in bad.collect()] == ["R_Daily_01062024.xlsx"]
    listed = tables.list_files(spark, d)
    assert sorted(r.name for r in listed.collect()) == ["R_Daily_01052024.xlsx", "R_Daily_01062024.xlsx"]


def test_geojson_round_trip(spark, small_dir):
    from docketflow.plans.boundaries import feature_json
    b = tables.read_table(spark, small_dir, "boundaries").filter(F.col("vintage") == 2020).filter(
        F.col("layer").isin("place", "county"))
    out = os.path.join(tempfile.mkdtemp(prefix="gj-"), "layers")
    writers.write_feature_collections(feature_json(b), out)
    files = glob.glob(os.path.join(out, "layer=place", "*.txt"))
    assert len(files) == 1
    json.loads(open(files[0]).read())
    back = geojson.read_layer(spark, os.path.join(out, "layer=place"), "place", vintage=2020)
    want = {r.id: (r.name, r.geometry) for r in b.filter(F.col("layer") == "place").collect()}
    got = {r.id: (r.name, r.geometry) for r in back.collect()}
    assert got == want


def test_geojson_polygon_promoted(spark):
    d = tempfile.mkdtemp(prefix="gjp-")
    fc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"id": "a", "name": "A"},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0, 5], [1, 0, 5], [1, 1, 5], [0, 0, 5]]]}}]}
    with open(os.path.join(d, "a.json"), "w") as f:
        json.dump(fc, f)
    r = geojson.read_layer(spark, d, "x").collect()[0]
    assert r.geometry == [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]]


def test_csv_round_trip(spark, small_dir):
    df = tables.read_table(spark, small_dir, "case_notes").select("case_number", "outcome_notes")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "notes")
    writers.write_csv(df, path)
    back = tables.read_csv(spark, path, "case_number string, outcome_notes string", multiline=True)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_standardize_layer(spark):
    from docketflow.operators.shapes import standardize_layer
    # made-up publisher attributes for the test
    df = spark.createDataFrame([("7", "Harlan city ", 1), ("9", "Oak Fallow town", 2), ("11", "Pell CDP", 3)],
                               "GEOID string, NAME string, n int")
    out = standardize_layer(df, "GEOID", "NAME", "48-", (" city ", " town", " CDP"), {"Pell": "Pell City"})
    assert [(r.id, r.name, r.n) for r in out.orderBy("n").collect()] == [
        ("48-7", "Harlan", 1), ("48-9", "Oak Fallow", 2), ("48-11", "Pell City", 3)]
