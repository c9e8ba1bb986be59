"""Reading GeoJSON feature collections as polygon layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GEOMETRY_TYPE = "array<array<array<array<double>>>>"


def multipolygon(kind: Column, coordinates: Column) -> Column:
    """The geometry of a feature whose coordinates are JSON text: a Polygon becomes one of several, Z and M
    coordinates are dropped, and other kinds give NULL."""
    polygons = F.when(kind == "MultiPolygon", F.from_json(coordinates, GEOMETRY_TYPE)).when(
        kind == "Polygon", F.array(F.from_json(coordinates, "array<array<array<double>>>")))
    return F.transform(polygons, lambda p: F.transform(p, lambda r: F.transform(r, lambda v: F.slice(v, 1, 2))))


def parse_features(features: DataFrame, feature: str = "feature", id_field: str = "id_field", name_field: str = "name_field") -> DataFrame:
    """Add ``id``, ``name`` and ``geometry`` to rows that hold one GeoJSON feature as text each.

    The columns ``id_field`` and ``name_field`` say which properties hold them, so they may differ from row to
    row.  An id given as a number is written in plain digits, one given as text stays as it is.
    """
    parsed = features.withColumn("_f", F.from_json(feature, "properties map<string,variant>, geometry struct<type string, coordinates string>"))
    text = lambda field: F.try_variant_get(F.element_at("_f.properties", F.col(field)), "$", "string")
    return parsed.select(*features.columns, text(id_field).alias("id"), text(name_field).alias("name"),
                         multipolygon(F.col("_f.geometry.type"), F.col("_f.geometry.coordinates")).alias("geometry"))


def read_layer(spark: SparkSession, path: str, layer: str, id_prop: str = "id", name_prop: str = "name",
               vintage: int | None = None, srid: int = 4269) -> DataFrame:
    """Read FeatureCollection files into (layer, vintage, id, name, srid, geometry).

    Coordinates are read as text and parsed per geometry type, so Polygon and
    MultiPolygon features land in one column; a Polygon is promoted to a one-part
    MultiPolygon and any third or fourth coordinate (Z, M) is dropped.
    """
    schema = ("type string, features array<struct<type string, properties map<string,string>, "
              "geometry struct<type string, coordinates string>>>")
    fc = spark.read.schema(schema).option("multiLine", True).json(path)
    f = fc.select(F.explode("features").alias("f"))
    xy = multipolygon(F.col("f.geometry.type"), F.col("f.geometry.coordinates"))
    return f.select(F.lit(layer).alias("layer"), F.lit(vintage).cast("int").alias("vintage"),
                    F.col("f.properties").getItem(id_prop).alias("id"),
                    F.col("f.properties").getItem(name_prop).alias("name"),
                    F.lit(srid).alias("srid"), xy.alias("geometry"))
