"""Connected components of a link table, by star contraction in DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.session import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a long, b long): root is the smallest node reachable.

    Links are turned in turn towards the smallest neighbour of their larger and of their
    smaller end, until each node points straight at its root.  Only minima are grouped,
    so a node with many links is no hot group.
    """
    now = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        ends = now.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(now.select("b", F.lit(0)))
        if ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("low")).where("up > 1 or (up = 1 and low = 0)").isEmpty():
            break
        both = now.union(now.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("b"), F.least("a", "m").alias("m")))
        small = now.join(least, "b").select("a", F.col("m").alias("b")).where("a <> b")
        lowest = stored(small.groupBy("a").agg(F.min("b").alias("m")))
        turned = small.join(lowest, "a").select(F.greatest("b", "m").alias("x"), F.least("b", "m").alias("y"))
        now = stored(lowest.select("a", F.col("m").alias("b")).union(turned.where("x <> y")).distinct())
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())
