"""Jobs over the report ledger: days to fetch, placeholder days and file quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.operators import ledger as ops
from docketflow.session import cut_lineage, new_output_dir
from docketflow.sources.tables import read_table
from docketflow.sources.writers import write_parquet


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_ledger")


def missing_report_dates(spark: SparkSession, data_dir: str, as_of: str = "2025-01-15") -> DataFrame:
    """Report days still to fetch: after the newest ledger day, up to the day before as_of."""
    return ops.missing_report_dates(_ledger(spark, data_dir), as_of)


MISSING_REPORT_DATES_SQL = """
SELECT CAST(unnest(generate_series(m + INTERVAL 1 DAY, DATE '2025-01-15' - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS report_date
FROM (SELECT max(report_date) AS m FROM report_ledger) WHERE m IS NOT NULL AND m < DATE '2025-01-14'
"""


def mark_covered_dates(spark: SparkSession, data_dir: str, start: str = "2024-01-02", end: str = "2024-12-31") -> DataFrame:
    """Placeholder rows for days in [start, end] with no ledger row; a new ledger
    version with the placeholders appended is written."""
    ledger = _ledger(spark, data_dir)
    placeholders = cut_lineage(ops.mark_covered_dates(ledger, start, end))
    write_parquet(ops.append_placeholders(ledger, placeholders), new_output_dir(spark, "ledger"))
    return placeholders


MARK_COVERED_DATES_SQL = """
SELECT CAST(d AS DATE) AS report_date, 'placeholder' AS status, CAST(0 AS BIGINT) AS rows
FROM (SELECT unnest(generate_series(DATE '2024-01-02', DATE '2024-12-31', INTERVAL 1 DAY)) AS d)
WHERE CAST(d AS DATE) NOT IN (SELECT report_date FROM report_ledger)
"""


def quarantine_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and rejected report files by their latest ledger record; the two lists
    are written as separate tables."""
    verdicts = cut_lineage(ops.quarantine_report_files(_ledger(spark, data_dir)))
    root = new_output_dir(spark, "quarantine")
    write_parquet(verdicts.filter(F.col("accepted")).select("path", "report_date"), f"{root}/accepted")
    write_parquet(verdicts.filter(~F.col("accepted")).select("path", "report_date", "reason"), f"{root}/rejected")
    return verdicts


QUARANTINE_REPORT_FILES_SQL = """
SELECT path, report_date, status <> 'unreadable' AS accepted, CASE WHEN status = 'unreadable' THEN error END AS reason
FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY logged_at DESC, (status = 'unreadable') DESC, report_date DESC, error DESC NULLS LAST) AS rn
      FROM report_ledger) WHERE rn = 1
"""
