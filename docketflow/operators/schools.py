"""School attendance layers: stable ids, per-level layers and shuffled public ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketflow.operators import geometry as geo

# School level -> (id prefix, pad width, pad character).
ID_FORMATS = {"elementary": ("1-", 3, "0"), "middle": ("2-", 3, "0"), "high": ("3-", 3, "0"),
              "school_district": ("9-", 8, "9")}
SCHOOL_LEVELS = ["elementary", "middle", "high"]
# School level -> (first, last) public number and its prefix.
PUBLIC_RANGES = {"elementary": (0, 499, "1-"), "middle": (500, 799, "2-"), "high": (800, 999, "3-")}


def pad_no_truncate(s, width: int, pad: str):
    """Left-pad to ``width`` but never cut a longer value."""
    return F.when(F.length(s) >= width, s).otherwise(F.lpad(s, width, pad))


def zone_ids(layer: DataFrame, formats: dict | None = None) -> DataFrame:
    """Stable ids: the level prefix plus the padded rank of the id among the layer's
    distinct ids in code-point order (equal ids share a rank)."""
    formats = formats or ID_FORMATS
    rows = layer.filter(F.col("layer").isin(*formats))
    ranks = (rows.select("layer", "id").distinct()
                 .withColumn("_rank", F.dense_rank().over(Window.partitionBy("layer").orderBy("id"))))
    uid = None
    for k, (p, width, pad) in formats.items():
        formatted = F.concat(F.lit(p), pad_no_truncate(F.col("_rank").cast("string"), width, pad))
        uid = F.when(F.col("layer") == k, formatted) if uid is None else uid.when(F.col("layer") == k, formatted)
    return rows.join(ranks, ["layer", "id"]).withColumn("unique_id", uid).drop("_rank")


def level_layers(boundaries: DataFrame, levels: list[str] | None = None, vintage: int = 2020,
                 min_share: float = 1e-9) -> DataFrame:
    """Per level: its zones (source 'zone') plus the school districts that no zone of
    that level overlaps with positive area (source 'district')."""
    levels = levels or SCHOOL_LEVELS
    from docketflow.session import cut_lineage
    b = cut_lineage(boundaries.filter((F.col("vintage") == vintage)
                                      & F.col("layer").isin(*levels, "school_district")))
    zones = b.filter(F.col("layer").isin(*levels)).select(
        F.col("layer").alias("level"), F.lit("zone").alias("source"), "id", "name", "geometry")
    districts = b.filter(F.col("layer") == "school_district").select("id", "name", "geometry")
    zkey = zones.select(F.concat_ws("\u0001", "level", "id").alias("_z"), "level", "geometry")
    areas = geo.intersection_areas(zkey, "_z", districts.select(F.col("id").alias("_d"), "geometry"), "_d")
    d_area = geo.polygon_areas(districts.select(F.col("id").alias("_d"), "geometry"), ["_d"])
    covered = (areas.join(d_area, "_d").filter(F.col("area") / F.col("area_m2") >= min_share)
                    .join(zkey.select("_z", "level"), "_z").select("level", F.col("_d").alias("id")).distinct())
    # every district is a candidate at each level
    fallback = districts.withColumn("level", F.explode(F.array(*[F.lit(l) for l in levels])))
    fallback = fallback.join(covered, ["level", "id"], "left_anti").select(
        "level", F.lit("district").alias("source"), "id", "name", "geometry")
    return zones.unionByName(fallback)


def shuffled_ids(rows: DataFrame, seed: int = 7, ranges: dict | None = None) -> DataFrame:
    """A seeded random public id per row of each level, drawn without repeats from the
    level's number range; the job fails if a level has more rows than numbers."""
    ranges = ranges or PUBLIC_RANGES
    spark = rows.sparkSession
    w_rows = Window.partitionBy("level").orderBy(F.xxhash64(F.lit(seed), "level", "source", "id"), "source", "id")
    ranked = rows.select("level", "source", "id").withColumn("_r", F.row_number().over(w_rows))
    numbers = None
    for level, (lo, hi, prefix) in ranges.items():
        n = spark.range(lo, hi + 1).select(F.lit(level).alias("level"), F.col("id").alias("_num"),
                                           F.lit(prefix).alias("_prefix"), F.lit(hi - lo + 1).alias("_size"))
        numbers = n if numbers is None else numbers.unionByName(n)
    w_num = Window.partitionBy("level").orderBy(F.xxhash64(F.lit(seed), "level", "_num"), "_num")
    numbers = numbers.withColumn("_r", F.row_number().over(w_num))
    sizes = numbers.groupBy("level").agg(F.max("_size").alias("_size"))
    # the check is a filter, which Spark never leaves out
    too_many = F.col("_size").isNull() | (F.col("_r") > F.col("_size"))
    error = F.raise_error(F.concat(F.lit("more rows than public ids at level "), F.col("level"))).cast("boolean")
    checked = ranked.join(sizes, "level", "left").filter(F.when(too_many, error).otherwise(F.lit(True)))
    out = checked.join(numbers.drop("_size"), ["level", "_r"], "left")
    return out.select("level", "source", "id",
                      F.concat("_prefix", F.lpad((F.col("_num") % 1000).cast("string"), 3, "0")).alias("public_id"))
