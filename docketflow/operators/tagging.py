"""Tagging feed filings with the areas that contain them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.operators import spatial
from docketflow.operators.feeds import recode_aliases

# Polygon layer -> tag column, for the map's area layers.
TAG_LAYERS = [("tract", "tract_id"), ("council", "council_id"), ("zip", "zip_poly_id"),
              ("elementary", "elem_id"), ("middle", "midd_id"), ("high", "high_id")]


def tag_points(rows: DataFrame, boundaries: DataFrame, specs: list[tuple], lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Add one array column for each spec (layer, column, vintage or None, with names).

    It holds the ids of that layer's polygons that contain the row's point, or with names their (id, name); all
    layers are looked up at once."""
    wanted = lambda area, layer, vintage: (area["layer"] == layer) & (F.lit(True) if vintage is None else area["vintage"] == vintage)
    any_layer = F.lit(False)
    for layer, _, vintage, _ in specs:
        any_layer |= wanted(boundaries, layer, vintage)
    found = spatial.containing(rows, boundaries.filter(any_layer), ["layer", "vintage", "id", "name"], "_areas", lon, lat)

    def tag(layer, vintage, names):
        held = F.filter("_areas", lambda a: wanted(a, layer, vintage))
        return F.transform(held, lambda a: F.struct(a["id"].alias("id"), a["name"].alias("name")) if names else a["id"])

    tags = {column: tag(layer, vintage, names) for layer, column, vintage, names in specs}
    return found.withColumns(tags).drop("_areas")


def _explode_map_tags(j: DataFrame, layers) -> DataFrame:
    for _, col in layers:
        j = j.withColumn(col, F.explode_outer(col))
    has_point = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    if "zip_poly_id" in j.columns:
        j = j.withColumn("zip_id", F.when(has_point, F.col("zip_poly_id")).otherwise(F.col("zip_id"))).drop("zip_poly_id")
    return j


def tag_geographies(rows: DataFrame, boundaries: DataFrame, layers=TAG_LAYERS, vintage: int = 2020) -> DataFrame:
    """Add one id column per layer; a row repeats for every combination of containing
    polygons and gets NULL for a layer without one.  The ZIP polygon's id replaces the
    text ZIP for rows with a point; rows without a point keep their text ZIP."""
    return _explode_map_tags(tag_points(rows, boundaries, [(layer, column, vintage, False) for layer, column in layers]), layers)


def _name_cities(j: DataFrame, places: DataFrame, aliases: DataFrame, text_city: str) -> DataFrame:
    """Given rows with a ``_places`` array of containing (id, name) places, set
    city_name and city_id: each containing place, else the recoded text city looked up
    by exact place name."""
    j = recode_aliases(j, text_city, aliases, out="_recoded")
    j = j.withColumn("_place", F.explode_outer(F.when(F.size("_places") > 0, F.col("_places"))))
    by_name = places.groupBy(F.col("name").alias("_pname")).agg(F.min("id").alias("_pid"))
    j = j.join(by_name, j["_recoded"] == by_name["_pname"], "left")
    matched = F.col("_place").isNotNull()
    return (j.withColumn("city_name", F.when(matched, F.trim(F.col("_place.name"))).otherwise(F.col("_recoded")))
             .withColumn("city_id", F.when(matched, F.col("_place.id")).otherwise(F.col("_pid")))
             .drop("_places", "_place", "_recoded", "_pname", "_pid"))


def resolve_city(rows: DataFrame, boundaries: DataFrame, aliases: DataFrame, text_city: str = "city_id",
                 lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Name each row's city: every containing place polygon (id and trimmed name), else
    the alias-recoded address city looked up by exact (untrimmed) place name.

    Adds city_name and city_id; a row repeats once per containing place.
    """
    places = boundaries.filter(F.col("layer") == "place")
    return _name_cities(tag_points(rows, places, [("place", "_places", None, True)], lon, lat), places, aliases, text_city)


def tag_all(rows: DataFrame, boundaries: DataFrame, aliases: DataFrame, layers=TAG_LAYERS, vintage: int = 2020,
            text_city: str = "city_id") -> DataFrame:
    """``tag_geographies`` and ``resolve_city`` together, with one look-up for all layers."""
    specs = [(l, c, vintage, False) for l, c in layers] + [("place", "_places", None, True)]
    j = _explode_map_tags(tag_points(rows, boundaries, specs), layers)
    return _name_cities(j, boundaries.filter(F.col("layer") == "place"), aliases, text_city)
