"""Report workbooks from the landing folder to located cases; the workbooks here are made up for the test."""

import datetime
import os
import shutil

import pytest

from docketflow.functions.names import clean_names, unique_names
from docketflow.plans import intake, reports
from docketflow.session import new_output_dir
from docketflow.sources import workbooks
from tests.test_sources import _xlsx

HEADER = ["Case_Number", "court", "FILE_DATE", "APPEAR_TIME", "MONETARY_AMOUNT", "CLERK", "PL_LAST_NAME", "DF_LAST_NAME", "DEF_ADDRESS1", "DEF_ZIP"]


@pytest.fixture()
def landing(spark, small_dir, tmp_path):
    """A copy of the small tables with four workbooks: two good ones, a known one and one cut short."""
    for name in ("case_master", "case_notes", "name_lists"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), tmp_path)
    book = lambda name, rows: (_xlsx(tmp_path / name, [HEADER, *rows]), open(tmp_path / name, "rb").read())[1]
    one = book("x_Daily_01032025.xlsx", [["E1", "JP 3-3", 45660, "1:45 PM", 1250.50, "kt", "ELM", "DOE", "12 OAK ST", "75002"],
                                         ["E1", None, None, None, None, None, "ELM", "ROE"], ["E2", "JP 1-1", "13/45/2024", "noon", 0, None, None, "NULL", "9 NO ST", "75002"]])
    two = book("x_Daily_01022025.xlsx", [["E1", "J-P 1-2", "1/2/2025", "13:45:00", "1,250.50", None, "ELM", "POE", "12 OAK ST", "75002"]])
    at = datetime.datetime(2025, 1, 4)
    files = [("x_Daily_01032025.xlsx", at, one), ("x_Daily_01022025.xlsx", at, two), ("x_Daily_01012025.xlsx", at, two), ("odd name", at, one[:-40])]
    spark.createDataFrame(files, "path string, received_at timestamp, content binary").write.parquet(str(tmp_path / "report_workbooks.parquet"))
    ledger = spark.read.parquet(os.path.join(small_dir, "report_ledger.parquet"))
    known = spark.createDataFrame([(datetime.date(2025, 1, 1), "x_Daily_01012025.xlsx", "archived", 1, None, at)], ledger.schema)
    known.write.parquet(str(tmp_path / "report_ledger.parquet"))
    points = [(1, "12 OAK ST", "75002", -97.0, 33.0)]
    spark.createDataFrame(points, "point_id long, address string, zip string, lon double, lat double").write.parquet(str(tmp_path / "address_points.parquet"))
    return str(tmp_path)


def test_new_workbooks_become_cases_once(spark, landing):
    root = new_output_dir(spark, "test_workbooks")
    got = {r.case_number: r for r in intake.workbook_intake(spark, landing, root).collect()}
    assert set(got) == {"E1", "E2"}
    one, two = got["E1"], got["E2"]
    # the earlier report comes first, whatever the order of the files
    assert (one.source_file, one.court, str(one.filed_date), one.appearance_time) == ("x_Daily_01022025.xlsx", "Court 1-2", "2025-01-02", "13:45:00")
    assert (one.amount_filed, one.def_names, one.num_defendants, one.pl_names, one.X, one.Y) == ("1250.50", "POE, DOE, ROE", 3, "ELM", -97.0, 33.0)
    assert (two.filed_date, two.appearance_time, two.amount_filed, two.def_names, two.X) == (None, None, "Not Non-Payment of Rent", "", None)
    ledger = {r.path: r for r in spark.read.parquet(f"{root}/{intake.LEDGER}").collect()}
    assert {p: (r.status, r.rows) for p, r in ledger.items()} == {
        "x_Daily_01032025.xlsx": ("archived", 3), "x_Daily_01022025.xlsx": ("archived", 1), "odd name": ("unreadable", None)}
    assert str(ledger["odd name"].report_date) == "2025-01-04"
    assert [r.path for r in spark.read.parquet(f"{root}/{intake.REJECTED}").collect()] == ["odd name"]
    assert [(r.df_address, r.lat) for r in spark.read.parquet(f"{root}/{intake.QUEUE}").collect()] == [("9 No St", None)]
    assert spark.read.parquet(f"{root}/{intake.CASES}").count() == 2
    assert intake.workbook_intake(spark, landing, root).collect() == []
    assert spark.read.parquet(f"{root}/{intake.CASES}").count() == 2


def test_numbers_and_gaps(tmp_path):
    _xlsx(tmp_path / "n.xlsx", [["a", None, "b"], [1850.0, None, 1.5e-7], [-0.0, "", 12345678901]])
    rows = workbooks.read_sheet((tmp_path / "n.xlsx").read_bytes())
    assert rows == {1: {0: "a", 2: "b"}, 2: {0: "1850", 2: "0.00000015"}, 3: {0: "0", 2: "12345678901"}}


def test_header_cells(spark, landing):
    got = {(r.path, r.name): r for r in reports.workbook_columns(spark, landing).collect()}
    row = got[("x_Daily_01032025.xlsx", "clerk")]
    assert (row.position, row.header, row.status) == (6, "CLERK", "extra")
    assert got[("x_Daily_01032025.xlsx", "case_number")].status == "expected"
    assert got[("x_Daily_01032025.xlsx", "def_city")].status == "missing"
    assert not any(path == "odd name" for path, _ in got)


def test_unique_names(spark):
    assert unique_names(["Año Fiscal", "año-fiscal", "anoFiscal_2", "ano fiscal", "", "2nd", "--", None]) == [
        "ano_fiscal", "ano_fiscal_2", "ano_fiscal_2_2", "ano_fiscal_3", "x", "x2nd", "x_2", "x_3"]
    assert clean_names(spark.createDataFrame([(1, 2)], "`Case No.` int, caseNo int")).columns == ["case_no", "case_no_2"]
