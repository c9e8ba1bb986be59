"""Daily report workbooks (.xlsx) read as a Spark job.

Workbooks are decoded on the executors with the standard library (an .xlsx file is a zip of
XML parts).  Each row of the first sheet becomes one row of text cells, aligned to the report
columns by header name, with the file name and the row number in the sheet (data rows start at
2).  Files that are not complete workbooks give one row with an error text and no cells, so
they can be quarantined instead of failing the job.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.functions.names import unique_names
from docketflow.sources.tables import PARTY_CELLS

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    try:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        rid = wb.find("m:sheets/m:sheet", _NS).get(f"{{{_NS['r']}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.findall("p:Relationship", _NS):
            if rel.get("Id") == rid:
                target = rel.get("Target").lstrip("/")
                return target if target.startswith("xl/") else "xl/" + target
    except KeyError:
        pass
    return "xl/worksheets/sheet1.xml"


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def _plain_number(text: str) -> str:
    """The shortest plain decimal text of a stored number: no exponent, no zeros at the end."""
    number = format(Decimal(repr(float(text))), "f")
    number = number.rstrip("0").rstrip(".") if "." in number else number
    return "0" if number == "-0" else number


def read_sheet(content: bytes) -> dict[int, dict[int, str]]:
    """The first worksheet: by row number, each row's non-empty cells by column (A is 0).

    Raises an error unless the whole workbook is intact.
    """
    z = zipfile.ZipFile(io.BytesIO(content))
    if damaged := z.testzip():
        raise zipfile.BadZipFile(f"{damaged} is damaged")
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in sst.findall("m:si", _NS)]
    sheet = ET.fromstring(z.read(_first_sheet_path(z)))
    rows: dict[int, dict[int, str]] = {}
    number = 0
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        number = int(row.get("r") or number + 1)
        cells = rows.setdefault(number, {})
        column = -1
        for c in row.findall("m:c", _NS):
            column = _col_index(c.get("r")) if c.get("r") else column + 1
            kind, v = c.get("t", "n"), c.find("m:v", _NS)
            text = _text(c) if kind == "inlineStr" else v.text if v is not None else None
            if text:
                cells[column] = shared[int(text)] if kind == "s" else _plain_number(text) if kind == "n" else text
                if not cells[column]:
                    del cells[column]
    return rows


def _decoded(files: Iterator[pd.DataFrame], work: Callable[[dict[int, dict[int, str]]], Iterable[dict]], columns: list[str]) -> Iterator[pd.DataFrame]:
    """The records that ``work`` makes of each workbook, or one with the error."""
    for batch in files:
        for name, content in zip(batch["source_file"], batch["content"]):
            try:
                found = list(work(read_sheet(bytes(content))))
            except Exception as error:  # a broken file is reported, not fatal
                found = [{"error": f"{type(error).__name__}: {error}"}]
            yield pd.DataFrame(found, columns=["source_file", "error", *columns], dtype=object).assign(source_file=name)


def decode_workbooks(files: DataFrame, columns: list[str] = PARTY_CELLS) -> DataFrame:
    """(source_file, error, source_row, cells): the data rows of workbooks given as (source_file, content).

    The first row names the columns, in any case and order; of two with one name the first counts, others than
    ``columns`` are ignored and missing ones are NULL.  Rows without any cell are left out.
    """

    def report_rows(rows):
        place = {at: name for at, name in zip(rows.get(1, {}), unique_names(rows.get(1, {}).values()))}
        for number, cells in rows.items():
            if number > 1 and cells:
                yield {"source_row": number} | {place[at]: text for at, text in cells.items() if place.get(at) in columns}

    schema = "source_file string, error string, source_row bigint, " + ", ".join(f"{c} string" for c in columns)
    return files.select("source_file", "content").mapInPandas(lambda batches: _decoded(batches, report_rows, ["source_row", *columns]), schema)


def workbook_columns(files: DataFrame, expected: list[str] = PARTY_CELLS) -> DataFrame:
    """(source_file, error, name, position, header, status): the header cells of workbooks given as (source_file, content).

    Names are unique within a workbook.  Status is 'expected', 'extra', or 'missing' for an expected name without a cell.
    """

    def headers(rows):
        header = dict(sorted(rows.get(1, {}).items()))
        names = unique_names(header.values())
        for name, (at, text) in zip(names, header.items()):
            yield {"name": name, "position": at + 1, "header": text, "status": "expected" if name in expected else "extra"}
        for name in expected:
            if name not in names:
                yield {"name": name, "status": "missing"}

    schema = "source_file string, error string, name string, position int, header string, status string"
    return files.select("source_file", "content").mapInPandas(lambda batches: _decoded(batches, headers, ["name", "position", "header", "status"]), schema)


def ingest_workbooks(spark: SparkSession, folder: str, pattern: str = "*_Daily_*.xlsx",
                     columns: list[str] | None = None) -> DataFrame:
    """All rows of the first sheet of every matching workbook, as text cells.

    Workbooks travel to Python in Arrow batches bounded by
    ``spark.sql.execution.arrow.maxBytesPerBatch``, so memory per task stays bounded.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
                  .option("recursiveFileLookup", True).load(folder))
    return decode_workbooks(files.select(F.element_at(F.split("path", "/"), -1).alias("source_file"), "content"), columns or PARTY_CELLS)


def split_readable(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of readable files, one row per unreadable file with its error)."""
    ok = decoded.filter(F.col("error").isNull()).drop("error")
    bad = decoded.filter(F.col("error").isNotNull()).select(F.col("source_file").alias("path"), "error")
    return ok, bad
