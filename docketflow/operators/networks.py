"""Groups of names that are linked through places they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.session import stored


def networks(seen: DataFrame, name: str, place: str) -> DataFrame:
    """(name, network) for every ``name`` in ``seen``: the least name that shared places lead to, directly or through others.

    Rows whose ``place`` is NULL link nothing.  In each round every name, and the name it points at, turns to
    the least one seen at any of its places, and then follows that one's own pointer, so long chains shrink fast.
    Only minima are gathered, so a place with very many names is no hot group.
    """
    places = stored(seen.select(F.col(name).alias("name"), F.col(place).alias("place")).distinct())
    now = stored(places.select("name", F.col("name").alias("network")).distinct())
    places = places.where("place IS NOT NULL")
    while True:
        least = places.join(now, "name").groupBy("place").agg(F.min("network").alias("least"))
        offers = places.join(least, "place").groupBy("name").agg(F.min("least").alias("least")).join(now, "name")
        offers = offers.select("name", "least").unionByName(offers.select(F.col("network").alias("name"), "least"))
        turned = now.unionByName(offers.withColumnRenamed("least", "network")).groupBy("name").agg(F.min("network").alias("network"))
        turned = stored(turned)
        ahead = turned.select(F.col("name").alias("network"), F.col("network").alias("ahead"))
        after = stored(turned.join(ahead, "network").select("name", F.col("ahead").alias("network")))
        if after.join(now, ["name", "network"], "left_anti").isEmpty():
            return after.withColumnRenamed("name", name)
        now = after
