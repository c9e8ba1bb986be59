"""Sinks: headed CSV, GeoJSON feature collections and versioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as headed CSV (quoted with double quotes) to a new folder ``path``."""
    (df.write.mode("errorifexists")
       .option("header", True).option("escape", '"').option("emptyValue", '""')
       .csv(path))
    return path


def write_parquet(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").parquet(path)
    return path


def write_feature_collections(features: DataFrame, path: str, group_col: str = "layer",
                              order_col: str = "id", feature_col: str = "feature") -> str:
    """Write one GeoJSON FeatureCollection file per value of ``group_col``.

    ``features`` holds one serialised GeoJSON Feature per row.  Each collection is
    streamed as text lines (header, features separated by commas, footer), so no
    collection is ever built as one string in memory.
    """
    w = Window.partitionBy(group_col).orderBy(order_col)
    body = (features
            .withColumn("_n", F.row_number().over(w))
            .select(group_col,
                    F.lit(1).alias("_part"), F.col("_n"),
                    F.concat(F.when(F.col("_n") > 1, F.lit(",")).otherwise(F.lit("")),
                             F.col(feature_col)).alias("value")))
    groups = features.select(group_col).distinct()
    head = groups.select(group_col, F.lit(0).alias("_part"), F.lit(0).alias("_n"),
                         F.lit('{"type":"FeatureCollection","features":[').alias("value"))
    tail = groups.select(group_col, F.lit(2).alias("_part"), F.lit(0).alias("_n"),
                         F.lit("]}").alias("value"))
    lines = head.unionByName(body).unionByName(tail)
    (lines.repartition(group_col)
          .sortWithinPartitions(group_col, "_part", "_n")
          .select(group_col, "value")
          .write.mode("errorifexists").partitionBy(group_col).text(path))
    return path


def publish(df: DataFrame, name: str, fmt: str = "csv") -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder, write it as a published
    output under ``<shared root>/published/<name>/<run>``, and return the checkpointed
    frame (so callers reuse the computed rows)."""
    from docketflow.session import cut_lineage, new_output_dir
    done = cut_lineage(df)
    path = new_output_dir(df.sparkSession, f"published/{name}")
    if fmt == "csv":
        write_csv(done, path)
    else:
        write_parquet(done, path)
    return done
