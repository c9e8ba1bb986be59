"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def about(rows: DataFrame, limit: int, key: Column | str) -> DataFrame:
    """All rows if there are at most ``limit``, else about ``limit`` of them, chosen by a hash of ``key``."""
    parts = -(-rows.count() // limit)
    return rows if parts <= 1 else rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(parts)) == 0)
