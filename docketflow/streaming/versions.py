"""Versioned result tables for streaming sinks.

Each micro-batch writes a complete new version ``v=<batch id>`` of the result table.
Re-running a batch id rewrites the same version from the same previous version, so a
replayed micro-batch leaves the result unchanged (idempotent writes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def completed_versions(spark: SparkSession, root: str) -> list[int]:
    """Batch ids of the complete versions under ``root`` (those with a _SUCCESS marker)."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def version_path(root: str, batch_id: int) -> str:
    return f"{root}/v={batch_id:012d}"


def read_latest(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest complete version (older than ``before`` when given), or an empty table."""
    versions = [v for v in completed_versions(spark, root) if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, versions[-1]))
