"""Spark session helpers and the shared output location.

All jobs write intermediate tables and published files under one shared folder.  On a
cluster that folder is the one named by ``spark.checkpoint.dir`` (it must be on a shared
file system such as HDFS or an object store).  In local mode, when nothing is set, a
fresh folder is created so that tests and local runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "docketflow",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a SparkSession configured for the docketflow jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses the checkpoint folder already known to the SparkContext, then the
    ``spark.checkpoint.dir`` setting.  Only in local mode, where the local disk is the
    shared disk, a fresh folder is made when neither is set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="docketflow-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{name}/{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return the reloaded frame.

    Used where one result feeds several sinks, so that it is computed once and survives
    the loss of an executor.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df):
    """Write ``df`` as a Parquet table under the shared root and return the reread frame.

    Like ``cut_lineage``, for frames without meaning in their partitions: Spark knows a table's size, so
    it broadcasts small ones by its own limit and reads many small files in few tasks.
    """
    path = new_output_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
