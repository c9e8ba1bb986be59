"""Examples and laws of the column functions."""

import pytest
from pyspark.sql import functions as F

from docketflow.functions import dates, text


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"a {dtype}")
    return [r[0] for r in df.select(expr(F.col("a"))).collect()]


def test_title_case(spark):
    got = _one(spark, text.title_case, ["ANA SMITH-JONES", "O'NEAL", "ST. CLAIR", "a/b c", None, "  x  y", "4TH ST"])
    assert got == ["Ana Smith-Jones", "O'neal", "St. Clair", "A/B C", None, "  X  Y", "4th St"]


def test_normalize_court(spark):
    got = _one(spark, text.normalize_court, ["JP 3-3", "J-P 1-2", "JP3-1 ", "Court 1-1", None, "JP 3-3 "])
    assert got == ["Court 3-2", "Court 1-2", "Court3-1", "Court 1-1", None, "Court 3-3"]


def test_clean_phone_and_amount(spark):
    assert _one(spark, text.clean_phone, ["214 555 0100", "214 000 0000", "0", None]) == [
        "2145550100", text.PHONE_NOT_PROVIDED, text.PHONE_NOT_PROVIDED, None]
    amounts = _one(spark, lambda c: text.strip_commas(c), ["1,250.50", "$1,850.00", "0", "0.00", None])
    assert amounts == ["1250.50", "$1850.00", "0", "0.00", None]
    assert _one(spark, text.amount_filed, ["0", "0.00", None]) == [text.NOT_RENT_CLAIM, "0.00", None]


def test_hearing_times_and_slots(spark):
    times = ["1:45 PM", "12:00 AM", "12:30 PM", "13:45:00", "9:05:07", "1899-12-31 09:00:00", "noon", " 1:45 PM",
             "24:00:00", "13:00 PM", None]
    assert _one(spark, dates.normalize_time, times) == [
        "13:45:00", "00:00:00", "12:30:00", "13:45:00", "09:05:07", None, None, None, None, None, None]
    slots = _one(spark, lambda c: dates.half_hour_slot(dates.normalize_time(c)), ["01:45:00", "07:59:00", "08:00:00", "noon"])
    assert slots == ["13:30:00", "19:30:00", "08:00:00", "Unassigned"]


def test_report_dates(spark):
    got = _one(spark, dates.parse_report_date, ["1/5/2024", "01/05/2024", "2024-01-05", "2024-01-05 13:00:00", "45296",
                                                "13/45/2024", "2024-02-30", " 1/5/2024 ", "abc", None])
    got = [d.isoformat() if d else None for d in got]
    assert got == ["2024-01-05", "2024-01-05", "2024-01-05", "2024-01-05", "2024-01-05", None, None, "2024-01-05", None, None]


def test_file_report_dates(spark):
    got = _one(spark, dates.report_date_from_file, ["R_Daily_01282024.xlsx", "R_Daily_2024-01-28.xlsx",
                                                    "R_Daily_13452024.xlsx", "R.xlsx"])
    assert [d.isoformat() if d else None for d in got] == ["2024-01-28", "2024-01-28", None, None]


def test_join_parts(spark):
    df = spark.createDataFrame([("ANA", "NULL", "SMITH"), (None, None, None), ("NULL", "", "X")], "a string, b string, c string")
    assert [r[0] for r in df.select(text.join_parts("a", "b", "c")).collect()] == ["ANA SMITH", "", " X"]
