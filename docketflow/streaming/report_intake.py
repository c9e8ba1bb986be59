"""Daily report files read as a stream, collapsed per file and case.

A report may arrive in several files and micro-batches.  Each batch stores its rows in a
folder of its own (overwritten if the batch is replayed).  Readers keep every report row
once, from the earliest batch that has it, so a re-sent copy changes nothing, and collapse
the rows by (source_file, case_number): the row with the smallest number supplies the case
values, and the ordered distinct party names are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.operators.party import collapse_cases
from docketflow.streaming.files import arriving_files

VALUES = ["court", "file_date", "appear_date", "appear_time", "monetary_amount"]
KEYS = ["source_file", "case_number"]


def collapse_by_file(rows: DataFrame) -> DataFrame:
    return collapse_cases(rows, key=KEYS, values=VALUES, order=F.col("source_row"))


def _write(result_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result_dir}/batch={batch_id:012d}")
    return write


def run(spark: SparkSession, source_dir: str, source_schema, checkpoint_dir: str, result_dir: str,
        files_per_batch: int | None = None) -> None:
    """Process every report file now in ``source_dir`` and stop."""
    stream = arriving_files(spark, source_dir, source_schema, files_per_batch)
    q = (stream.writeStream.option("checkpointLocation", checkpoint_dir)
               .foreachBatch(_write(result_dir)).trigger(availableNow=True).start())
    q.awaitTermination()


def result(spark: SparkSession, result_dir: str) -> DataFrame:
    """One row per (source_file, case_number) over all batches."""
    out = spark.read.parquet(result_dir)
    row = ["source_file", "source_row"]
    cols = [c for c in out.columns if c not in row + ["batch"]]
    first = out.groupBy(*row).agg(F.min_by(F.struct(*cols), F.col("batch")).alias("_r"))
    return collapse_by_file(first.select(*row, *[F.col(f"_r.{c}").alias(c) for c in cols]))
