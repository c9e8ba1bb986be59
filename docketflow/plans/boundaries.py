"""Jobs over the boundary catalogue: selection, validity, areas, label points, spatial
selection, GeoJSON export, school layers and map-ready demographic layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.operators import census as census_ops
from docketflow.operators import geometry as geo
from docketflow.operators import outlines
from docketflow.operators import schools
from docketflow.operators import shapes
from docketflow.operators import spatial
from docketflow.operators.joins import join_same
from docketflow.session import cut_lineage, new_output_dir, stored
from docketflow.sources import geojson
from docketflow.sources.tables import read_table
from docketflow.sources.writers import write_feature_collections, write_parquet

KEYS = ["layer", "vintage", "id"]


# GeoJSON properties keep their key where a value is missing.
WITH_NULLS = {"ignoreNullFields": "false"}


def _bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "boundaries")


def select_boundaries(spark: SparkSession, data_dir: str, layer: str = "tract", vintage: int = 2020,
                      ids: list[str] | None = None) -> DataFrame:
    """Polygons of one layer and vintage, optionally only the listed ids."""
    b = _bounds(spark, data_dir).filter((F.col("layer") == layer) & (F.col("vintage") == vintage))
    if ids is not None:
        b = b.filter(F.col("id").isin(*ids))
    return b.select("layer", "vintage", "id", "name", "srid", "geometry")


SELECT_BOUNDARIES_SQL = """
SELECT layer, vintage, id, name, srid, geometry FROM boundaries WHERE layer = 'tract' AND vintage = 2020
"""


def repair_layer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity flags of every polygon; invalid polygons are written to a quarantine
    table apart from the valid layer."""
    b = _bounds(spark, data_dir)
    checks = cut_lineage(geo.ring_checks(b, KEYS).select(
        *KEYS, "unclosed", "repeated_vertex", "self_crossing", "too_few", "valid"))
    root = new_output_dir(spark, "boundaries_checked")
    flagged = b.join(checks, KEYS)
    write_parquet(flagged.filter(F.col("valid")).drop("unclosed", "repeated_vertex", "self_crossing", "too_few", "valid"),
                  f"{root}/valid")
    write_parquet(flagged.filter(~F.col("valid")), f"{root}/quarantine")
    return checks


def mend(layer: DataFrame) -> DataFrame:
    """Drop repeated vertices and close rings; ``repaired`` tells whether that changed a row, ``valid``
    whether all its rings are sound now.

    Rings that cross themselves or have no extent stay as they are, with ``valid`` false.  A row without
    rings has none at fault.  Rows with equal outlines are checked once, so repeated keys do no harm.
    """
    mended = (layer.withColumn("_stored", F.col("geometry")).withColumn("geometry", shapes.clean_rings("geometry"))
              .withColumn("repaired", ~F.col("geometry").eqNullSafe(F.col("_stored"))).drop("_stored")
              .withColumn("_shape", F.sha2(F.to_json("geometry"), 256)))
    outlines = cut_lineage(mended.select("_shape", "geometry").dropDuplicates(["_shape"]))
    checks = geo.ring_checks(outlines, ["_shape"]).select("_shape", "valid")
    return mended.join(checks, "_shape", "left").withColumn("valid", F.coalesce("valid", F.lit(True))).drop("_shape")


def repaired_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every boundary polygon, mended where it can be, so that no area is lost from maps and joins."""
    return mend(_bounds(spark, data_dir)).select(*KEYS, "name", "srid", "geometry", "repaired", "valid")


def _rings_sql() -> str:
    return """r AS (SELECT layer, vintage, id, pi, ri, geometry[pi][ri] AS ring FROM (
      SELECT layer, vintage, id, geometry, pi, unnest(range(1, len(geometry[pi]) + 1)) AS ri FROM (
        SELECT layer, vintage, id, geometry, unnest(range(1, len(geometry) + 1)) AS pi FROM boundaries))),
f AS (SELECT layer, vintage, id, pi, ri, ring,
      len(ring) > 0 AND ring[1] <> ring[len(ring)] AS unclosed,
      len(list_filter(range(1, len(ring)), lambda i: ring[i] = ring[i + 1])) > 0 AS repeated,
      len(list_distinct(ring)) < 3 AS too_few,
      list_filter(ring, lambda x, i: i = 1 OR x <> ring[i - 1]) AS d FROM r),
w AS (SELECT *, CASE WHEN len(d) > 1 AND d[1] = d[len(d)] THEN d[1:len(d) - 1] ELSE d END AS wv FROM f),
e AS (SELECT layer, vintage, id, pi, ri, i, len(wv) AS n, wv[i][1] AS x1, wv[i][2] AS y1,
        wv[(i % len(wv)) + 1][1] AS x2, wv[(i % len(wv)) + 1][2] AS y2
      FROM (SELECT *, unnest(range(1, len(wv) + 1)) AS i FROM w WHERE len(wv) >= 4)),
x AS (SELECT DISTINCT a.layer, a.vintage, a.id, a.pi, a.ri FROM e a JOIN e b
        ON a.layer = b.layer AND a.vintage = b.vintage AND a.id = b.id AND a.pi = b.pi AND a.ri = b.ri
       AND a.i + 1 < b.i AND NOT (a.i = 1 AND b.i = a.n)
      WHERE (sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
               <> sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1))
             AND sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
               <> sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)))
         OR (sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1)) = 0
             AND b.x1 BETWEEN least(a.x1, a.x2) AND greatest(a.x1, a.x2) AND b.y1 BETWEEN least(a.y1, a.y2) AND greatest(a.y1, a.y2))
         OR (sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) = 0
             AND b.x2 BETWEEN least(a.x1, a.x2) AND greatest(a.x1, a.x2) AND b.y2 BETWEEN least(a.y1, a.y2) AND greatest(a.y1, a.y2))
         OR (sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1)) = 0
             AND a.x1 BETWEEN least(b.x1, b.x2) AND greatest(b.x1, b.x2) AND a.y1 BETWEEN least(b.y1, b.y2) AND greatest(b.y1, b.y2))
         OR (sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) = 0
             AND a.x2 BETWEEN least(b.x1, b.x2) AND greatest(b.x1, b.x2) AND a.y2 BETWEEN least(b.y1, b.y2) AND greatest(b.y1, b.y2))),
chk AS (SELECT f.layer, f.vintage, f.id, bool_or(f.unclosed) AS unclosed, bool_or(f.repeated) AS repeated_vertex,
        bool_or(x.id IS NOT NULL) AS self_crossing, bool_or(f.too_few) AS too_few
      FROM f LEFT JOIN x ON f.layer = x.layer AND f.vintage = x.vintage AND f.id = x.id AND f.pi = x.pi AND f.ri = x.ri
      GROUP BY 1, 2, 3)"""


REPAIR_LAYER_CHECK_SQL = f"""
WITH {_rings_sql()}
SELECT layer, vintage, id, unclosed, repeated_vertex, self_crossing, too_few,
  NOT (unclosed OR repeated_vertex OR self_crossing OR too_few) AS valid FROM chk
"""


def layer_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area in square metres of every polygon under the equal-area model; NULL for
    polygons with a self-crossing ring."""
    b = _bounds(spark, data_dir)
    areas = geo.polygon_areas(b, KEYS)
    crossing = geo.ring_checks(b, KEYS).filter("self_crossing").select(*KEYS, "self_crossing")
    # a ring without extent has no edges, and so no area to join
    return (b.select(*KEYS).distinct().join(areas, KEYS, "left").join(crossing, KEYS, "left")
             .select(*KEYS, F.when(F.col("self_crossing").isNull(), F.coalesce("area_m2", F.lit(0.0))).alias("area_m2")))


LAYER_AREAS_SQL = f"""
WITH {_rings_sql()},
pe AS (SELECT layer, vintage, id, pi, ri, ring[i][1] AS x1, ring[i][2] AS y1, ring[(i % len(ring)) + 1][1] AS x2,
        ring[(i % len(ring)) + 1][2] AS y2 FROM (SELECT *, unnest(range(1, len(ring) + 1)) AS i FROM r)),
pr AS (SELECT layer, vintage, id, pi, ri,
        sum((radians(x1) * 6371008.8) * (sin(radians(y2)) * 6371008.8) - (radians(x2) * 6371008.8) * (sin(radians(y1)) * 6371008.8)) / 2 AS sa
      FROM pe GROUP BY ALL),
pa AS (SELECT layer, vintage, id, sum(CASE WHEN ri = 1 THEN abs(sa) ELSE -abs(sa) END) AS area FROM pr GROUP BY ALL)
SELECT b.layer, b.vintage, b.id, CASE WHEN coalesce(NOT chk.self_crossing, true) THEN coalesce(pa.area, 0) END AS area_m2
FROM (SELECT DISTINCT layer, vintage, id FROM boundaries) b
LEFT JOIN pa USING (layer, vintage, id) LEFT JOIN chk USING (layer, vintage, id)
"""


def label_points(spark: SparkSession, data_dir: str, layer: str = "place", vintage: int = 2020) -> DataFrame:
    """One point strictly inside each valid polygon of a layer, with its id and name."""
    b = _bounds(spark, data_dir).filter((F.col("layer") == layer) & (F.col("vintage") == vintage))
    valid = geo.ring_checks(b, ["id"]).filter(F.col("valid")).select("id")
    b = cut_lineage(b.join(valid, "id", "left_semi"))
    pts = geo.label_points(b.select("id", "geometry"), ["id"])
    return pts.join(b.select("id", "name"), "id").select("id", "name", "lon", "lat")


def polygons_intersecting(spark: SparkSession, data_dir: str, layer: str = "tract", vintage: int = 2020,
                          county: str = "90101") -> DataFrame:
    """Whole polygons of one layer that share at least one point with a county."""
    b = _bounds(spark, data_dir)
    polys = b.filter((F.col("layer") == layer) & (F.col("vintage") == vintage))
    region = b.filter((F.col("layer") == "county") & (F.col("id") == county))
    pairs = spatial.polygons_intersecting(polys.select("id", "geometry"), region.select(F.col("id").alias("rid"), "geometry"),
                                          "id", "rid")
    hit = polys.join(pairs.select("id").distinct(), "id", "left_semi")
    return hit.select("layer", "vintage", "id", "name")


def feature_json(layer: DataFrame) -> DataFrame:
    """One GeoJSON Feature per row: properties id and name, MultiPolygon coordinates."""
    feature = F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.struct("id", "name").alias("properties"),
        F.struct(F.lit("MultiPolygon").alias("type"), F.col("geometry").alias("coordinates")).alias("geometry")), WITH_NULLS)
    return layer.select("layer", "id", feature.alias("feature"))


def geojson_features(spark: SparkSession, data_dir: str, layer: str = "place", vintage: int = 2020) -> DataFrame:
    """Map features of one layer; one FeatureCollection file per layer is written."""
    b = _bounds(spark, data_dir).filter((F.col("layer") == layer) & (F.col("vintage") == vintage))
    feats = cut_lineage(feature_json(b))
    write_feature_collections(feats, new_output_dir(spark, "geojson"))
    return feats.select("id", "feature")


def school_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable ids for school zones and districts: level prefix plus padded code rank."""
    return schools.zone_ids(_bounds(spark, data_dir)).select("layer", "id", "name", "unique_id")


SCHOOL_ZONE_IDS_SQL = """
WITH r AS (SELECT layer, id, name, CAST(dense_rank() OVER (PARTITION BY layer ORDER BY id) AS VARCHAR) AS rk
           FROM boundaries WHERE layer IN ('elementary', 'middle', 'high', 'school_district'))
SELECT layer, id, name,
  CASE layer WHEN 'elementary' THEN '1-' WHEN 'middle' THEN '2-' WHEN 'high' THEN '3-' ELSE '9-' END ||
  CASE WHEN length(rk) >= (CASE WHEN layer = 'school_district' THEN 8 ELSE 3 END) THEN rk
       ELSE lpad(rk, CASE WHEN layer = 'school_district' THEN 8 ELSE 3 END, CASE WHEN layer = 'school_district' THEN '9' ELSE '0' END) END AS unique_id
FROM r
"""


def level_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school level: its zones plus the whole districts with no zone of that level."""
    return schools.level_layers(_bounds(spark, data_dir)).select("level", "source", "id", "name")


def shuffled_school_ids(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """A seeded random public id for every row of each school level layer."""
    return schools.shuffled_ids(schools.level_layers(_bounds(spark, data_dir)), seed)


def dissolve_layer(spark: SparkSession, data_dir: str, layer: str = "subprecinct", vintage: int = 2020) -> DataFrame:
    """Union the polygons of each group into one outline: by default sub-precincts into
    their precinct (the sub-precinct id less its last two characters)."""
    b = _bounds(spark, data_dir).filter((F.col("layer") == layer) & (F.col("vintage") == vintage))
    b = b.withColumn("group_id", F.expr("substring(id, 1, length(id) - 2)"))
    return outlines.dissolve(b, ["group_id"])


def import_zone_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """School zones as publishers deliver them, brought to one outline per zone in longitude and latitude.

    The zone's pieces are united in the file's own coordinates.  The layer is also written as map features, one
    collection a file."""
    features = geojson.parse_features(read_table(spark, data_dir, "zone_features")).where("geometry IS NOT NULL")
    features = shapes.standardize_layer(features.select("file", "id", "name", "srid", "geometry"), "id", "name")
    zone = ["file", "id", "name", "srid"]
    features = stored(features)
    tolerance = F.when(F.col("srid").isin(*shapes.GEOGRAPHIC_SRIDS), outlines.DEGREES).otherwise(outlines.METRES)
    counts = features.groupBy(*zone).agg(F.count("*").alias("features"))
    united = outlines.dissolve(features, zone, tolerance)
    layer = stored(shapes.align_crs(join_same(united, counts, zone)))
    areas = geo.polygon_areas(layer, zone[:3])
    out = join_same(layer, areas, zone[:3], "left").select(*zone[:3], "features", F.coalesce("area_m2", F.lit(0.0)).alias("area_m2"), "geometry")
    write_feature_collections(feature_json(layer.withColumn("layer", F.col("file"))), new_output_dir(spark, "zone_layers"))
    return out


def simplify_layer(spark: SparkSession, data_dir: str, keep: float = 0.2) -> DataFrame:
    """Map layers with about four fifths of removable vertices dropped, shared borders
    kept shared.  The precinct layer is published unsimplified."""
    b = _bounds(spark, data_dir)
    simple = shapes.simplify(b.filter(F.col("layer") != "precinct"), KEYS, keep, group=["layer", "vintage"])
    return simple.unionByName(b.filter(F.col("layer") == "precinct")).select(*KEYS, "name", "srid", "geometry")


def align_layer_crs(spark: SparkSession, data_dir: str, target_srid: int = 4269) -> DataFrame:
    """Every layer in one geographic coordinate system before spatial joins."""
    return shapes.align_crs(_bounds(spark, data_dir), target_srid).select(*KEYS, "name", "srid", "geometry")


def school_boundary_layers(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """School layers for the map: per level its zones plus whole districts without
    zones, with stable and public ids; one GeoJSON collection per level and a combined
    one are written."""
    b = _bounds(spark, data_dir)
    levels = schools.level_layers(b)
    ids = schools.zone_ids(b).select(F.col("layer").alias("_l"), F.col("id").alias("_i"), "unique_id")
    stable = levels.join(ids, (F.col("_i") == levels["id"])
                         & (F.col("_l") == F.when(F.col("source") == "district", F.lit("school_district"))
                            .otherwise(F.col("level"))), "left").drop("_l", "_i")
    out = cut_lineage(stable.join(schools.shuffled_ids(levels, seed), ["level", "source", "id"]))
    feats = out.select(F.col("level").alias("layer"), "id", F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.struct("unique_id", "public_id", F.col("name").alias("schoolname"), "source").alias("properties"),
        F.struct(F.lit("MultiPolygon").alias("type"), F.col("geometry").alias("coordinates")).alias("geometry")), WITH_NULLS).alias("feature"))
    combined = feats.withColumn("layer", F.lit("combined")).withColumn("id", F.concat_ws(":", "feature", "id"))
    write_feature_collections(feats.unionByName(combined), new_output_dir(spark, "school_layers"))
    return out.select("level", "source", "id", "name", "unique_id", "public_id")


def demographic_layers(spark: SparkSession, data_dir: str, year: int = census_ops.SURVEY_YEAR) -> DataFrame:
    """Map layers of census indicators: tract, ZIP, place and county from their own
    estimates; council, precinct and the school levels interpolated from tracts;
    simplified outlines and one label point per area.  Writes one GeoJSON collection
    per layer for polygons and one for label points."""
    from docketflow.plans.census import tract_weights
    b = _bounds(spark, data_dir).filter(F.col("vintage") == 2020)
    est = read_table(spark, data_dir, "census_estimates").filter(F.col("year") == year)
    own = census_ops.demographic_rates(census_ops.survey_estimates_wide(
        est.filter(F.col("level").isin(*census_ops.CENSUS_LEVELS))))
    tract_wide = census_ops.survey_estimates_wide(est.filter(F.col("level") == "tract")).drop("level", "year")
    targets = ["council", "precinct", "elementary", "middle", "high"]
    weights = cut_lineage(tract_weights(b, targets))
    inter = census_ops.interpolate(weights, tract_wide, compat=True, target=["target_layer", "target_id"])
    rates = own.unionByName(inter.withColumnRenamed("target_id", "id").withColumnRenamed("target_layer", "level"))
    rates = rates.withColumnRenamed("level", "layer")
    polys = cut_lineage(b.filter(F.col("layer").isin(*(census_ops.CENSUS_LEVELS + targets))).withColumn("geometry", shapes.clean_rings("geometry")))
    # outlines that cross themselves stay as they are, without a label point
    faulty = geo.ring_checks(polys, ["layer", "id"]).filter(~F.col("valid")).select("layer", "id")
    sound = cut_lineage(polys.join(faulty, ["layer", "id"], "left_anti"))
    simple = (shapes.simplify(sound.filter(F.col("layer") != "precinct"), KEYS, group=["layer", "vintage"])
              .unionByName(sound.filter(F.col("layer") == "precinct")).unionByName(polys.join(faulty, ["layer", "id"], "left_semi"), allowMissingColumns=True))
    labels = geo.label_points(sound.select("layer", "id", "geometry"), ["layer", "id"])
    layers = cut_lineage(simple.join(rates, ["layer", "id"], "left").join(
        labels.withColumnRenamed("lon", "label_lon").withColumnRenamed("lat", "label_lat"), ["layer", "id"], "left"))
    props = F.struct("id", "name", *census_ops.INDICATORS)
    root = new_output_dir(spark, "demographic_layers")
    poly_feats = layers.select("layer", "id", F.to_json(F.struct(
        F.lit("Feature").alias("type"), props.alias("properties"),
        F.struct(F.lit("MultiPolygon").alias("type"), F.col("geometry").alias("coordinates")).alias("geometry")), WITH_NULLS).alias("feature"))
    point_feats = layers.filter("label_lon is not null").select("layer", "id", F.to_json(F.struct(
        F.lit("Feature").alias("type"), F.struct("id", "name", "pop", "rhh").alias("properties"),
        F.struct(F.lit("Point").alias("type"), F.array("label_lon", "label_lat").alias("coordinates")).alias("geometry")
    ), WITH_NULLS).alias("feature"))
    write_feature_collections(poly_feats, f"{root}/polygons")
    write_feature_collections(point_feats, f"{root}/points")
    return layers.select("layer", "id", "name", *census_ops.INDICATORS, "label_lon", "label_lat")
