"""Monthly filing counts per county kept current as feed rows arrive.

The feed is read as a stream of Parquet files.  Rows are harmonised as in the batch
job, and a stateful aggregation keeps the running count of every (county, month).
There is no watermark: a row may arrive years late and still updates its own month, so
no month is ever closed (the state holds one row per county and month, which stays
small).  Each micro-batch upserts its updated counts into a versioned result table; the
checkpoint makes a restart resume without counting a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.operators.feeds import harmonize_county_feeds
from docketflow.streaming import versions

RESULT_SCHEMA = "county_id string, Year int, Month int, filings bigint"


def monthly_counts(harmonized: DataFrame) -> DataFrame:
    rows = harmonized.filter(F.col("date").isNotNull())
    return rows.groupBy("county_id", F.year("date").alias("Year"), F.month("date").alias("Month")).agg(
        F.count(F.lit(1)).alias("filings"))


def _upsert(result_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = versions.read_latest(spark, result_dir, RESULT_SCHEMA, before=batch_id)
        keys = ["county_id", "Year", "Month"]
        updated = batch.select(*keys, "filings")
        merged = previous.join(updated.select(*keys), [previous[k].eqNullSafe(updated[k]) for k in keys], "left_anti")
        merged.unionByName(updated).write.mode("overwrite").parquet(versions.version_path(result_dir, batch_id))
    return write


def run(spark: SparkSession, source_dir: str, source_schema, checkpoint_dir: str, result_dir: str,
        files_per_batch: int = 1) -> None:
    """Process every file now in ``source_dir`` (in arrival order) and stop."""
    stream = (spark.readStream.schema(source_schema).option("maxFilesPerTrigger", files_per_batch)
                   .parquet(source_dir))
    counts = monthly_counts(harmonize_county_feeds(stream))
    q = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
               .foreachBatch(_upsert(result_dir)).trigger(availableNow=True).start())
    q.awaitTermination()


def result(spark: SparkSession, result_dir: str) -> DataFrame:
    return versions.read_latest(spark, result_dir, RESULT_SCHEMA)
