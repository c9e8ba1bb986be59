"""Input tables: names, column groups and readers.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Readers never infer
identifiers as numbers: ZIP codes, county codes and case numbers stay text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The 24 text cells of a daily report row, in report order.
PARTY_CELLS = [
    "case_number", "court", "file_date", "appear_date", "appear_time", "non_pymnt_rent_flg",
    "monetary_amount", "pl_first_name", "pl_middle_name", "pl_last_name", "plt_address",
    "pl_city", "pl_state", "pl_zip", "pl_phone", "df_first_name", "df_middle_name",
    "df_last_name", "def_address1", "def_address2", "def_city", "def_state", "def_zip",
    "def_phone",
]

# Columns of the stored case master, in stored order.
MASTER_COLUMNS = [
    "case_number", "case_type", "court", "filed_date", "appearance_date", "appearance_time",
    "non_payment_of_rent", "plaintiff_name", "pl_address", "pl_city", "pl_state", "pl_zip",
    "pl_phone", "defendant_name", "df_address", "df_addnum", "df_city", "df_state", "df_zip",
    "df_phone", "amount", "amount_filed", "monthly_rent", "attorney_fee", "subsidy_tenant",
    "subsidy_govt", "X", "Y", "rental_assistance_org", "legal_assistance_org", "outcome_notes",
    "def_names", "num_defendants", "pl_names", "num_plaintiffs",
]

# Master columns published in reports (everything but the coordinates).
MASTER_REPORT_COLUMNS = [c for c in MASTER_COLUMNS if c not in ("X", "Y")]

NOTE_COLUMNS = ["rental_assistance_org", "legal_assistance_org", "outcome_notes"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_csv(spark: SparkSession, path: str, schema, multiline: bool = False) -> DataFrame:
    """Read headed CSV with an explicit schema (identifiers stay text).  ``multiline``
    is needed only for tables whose notes contain line breaks.  An empty unquoted field
    is NULL and a quoted empty field ("") is the empty string, as written by
    ``writers.write_csv``."""
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
                 .option("nullValue", "\u0000").option("emptyValue", "")
                 .option("multiLine", multiline).csv(path))


def list_files(spark: SparkSession, folder: str, pattern: str = "*_Daily_*.xlsx") -> DataFrame:
    """The files of a drop folder matching ``pattern``: path, name, size and modification
    time.  File contents are not read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return files.select("path", F.element_at(F.split("path", "/"), -1).alias("name"),
                        F.col("length"), F.col("modificationTime"))
