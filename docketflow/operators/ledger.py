"""The report ledger: which daily files were handled, which days still need fetching."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _date(d):
    return F.lit(str(d)).cast("date") if isinstance(d, (str, _dt.date)) else d


def missing_report_dates(ledger: DataFrame, as_of) -> DataFrame:
    """Every day after the newest ledger day up to the day before ``as_of``."""
    end = F.date_sub(_date(as_of), 1)
    newest = ledger.agg(F.max("report_date").alias("m"))
    start = F.date_add(F.col("m"), 1)
    days = F.when(start <= end, F.sequence(start, end))
    return newest.select(F.explode(days).alias("report_date"))


def date_range(spark, start, end) -> DataFrame:
    s, e = _date(start), _date(end)
    return spark.range(1).select(F.explode(F.when(s <= e, F.sequence(s, e))).alias("report_date"))


def mark_covered_dates(ledger: DataFrame, start, end) -> DataFrame:
    """Placeholder ledger rows for days in [start, end] that have no ledger row."""
    days = date_range(ledger.sparkSession, start, end)
    known = ledger.select("report_date").distinct()
    missing = days.join(known, "report_date", "left_anti")
    return missing.select("report_date", F.lit("placeholder").alias("status"), F.lit(0).cast("long").alias("rows"))


def append_placeholders(ledger: DataFrame, placeholders: DataFrame, path_prefix: str = "placeholder_Daily_") -> DataFrame:
    """The ledger with placeholder rows appended (for writing a new ledger version)."""
    rows = placeholders.select(
        "report_date",
        F.concat(F.lit(path_prefix), F.date_format("report_date", "MMddyyyy"), F.lit(".xlsx")).alias("path"),
        "status", "rows", F.lit(None).cast("string").alias("error"),
        F.current_timestamp().alias("logged_at"))
    return ledger.unionByName(rows)


def quarantine_report_files(ledger: DataFrame) -> DataFrame:
    """Per file path, accept or reject by its latest ledger record (an 'unreadable'
    record wins a tie on logged_at; then the later report date); rejected files carry
    the recorded error."""
    latest = ledger.groupBy("path").agg(F.max_by(
        F.struct("report_date", "status", "error"),
        F.struct("logged_at", (F.col("status") == "unreadable").alias("u"), "report_date", "error")).alias("_l"))
    rejected = F.col("_l.status") == "unreadable"
    return latest.select("path", F.col("_l.report_date").alias("report_date"),
                         (~rejected).alias("accepted"),
                         F.when(rejected, F.col("_l.error")).alias("reason"))
