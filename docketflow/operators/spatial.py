"""Spatial joins between points (lon, lat columns) and polygon layers.

A point is in a polygon when it lies inside it or on its boundary, by the even-odd rule
over all rings (rings closed implicitly).  A layer becomes an index of flat grid cells: each holds the
polygons that cover it whole, and for the others just the edges that decide.  Each row looks up the
one cell of its point and is tested in place, so the rows are read once and, where the index is small enough
for Spark to broadcast it, never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow.operators import geometry as geo
from docketflow.session import stored

# Cells are this many times flatter than wide, so that few edges cross each.
BANDS_PER_CELL = 8
# No coordinate has a cell number like this.
_NOWHERE = -(2 ** 40)


def _contains(edges: Column, x: Column, y: Column) -> Column:
    """Whether a point is inside or on the edges x1, y1, x2, y2 of a polygon."""
    def crosses(e):
        return F.when((e["y1"] > y) != (e["y2"] > y), x < e["x1"] + (y - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"])).otherwise(F.lit(False))

    def touches(e):
        return (((e["x2"] - e["x1"]) * (y - e["y1"]) - (e["y2"] - e["y1"]) * (x - e["x1"]) == 0)
                & x.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"])) & y.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])))

    return F.aggregate(edges, F.lit(False), lambda inside, e: inside != crosses(e)) | F.exists(edges, touches)


def area_index(layer: DataFrame, values: list[str], cell: float = geo.DEFAULT_CELL_DEG, geom: str = "geometry") -> DataFrame:
    """(cx, band, areas): for each grid cell, the ``values`` of the polygons that reach into it.

    ``edges`` beside them is NULL where the polygon covers the whole cell; else it holds the polygon's edges in
    the cell's band that are not to the left of the cell.  Equal rows of the layer count once.
    """
    height = cell / BANDS_PER_CELL
    polygons = layer.select(F.xxhash64(*values, geom).alias("_p"), F.struct(*values).alias("_v"), geom)
    edge = geo.edges(polygons, ["_p", "_v"], geom)
    band = F.explode(F.sequence(geo.cell_of(F.least("y1", "y2"), height), geo.cell_of(F.greatest("y1", "y2"), height)))
    bands = edge.withColumn("band", band).groupBy("_p", "band").agg(
        F.any_value("_v").alias("_v"), F.collect_set(F.struct("x1", "y1", "x2", "y2")).alias("edges"), F.min(F.least("x1", "x2")).alias("west"), F.max(F.greatest("x1", "x2")).alias("east"))
    cells = bands.select("_v", "band", "edges", F.explode(F.sequence(geo.cell_of("west", cell), geo.cell_of("east", cell))).alias("cx"))
    # a point may lie a rounding error outside its cell
    west, east = F.col("cx") * cell - cell * 1e-6, (F.col("cx") + 1) * cell + cell * 1e-6
    cells = cells.withColumn("edges", F.filter("edges", lambda e: F.greatest(e["x1"], e["x2"]) >= west))
    cut = F.exists("edges", lambda e: F.least(e["x1"], e["x2"]) <= east)
    whole = _contains(F.col("edges"), (F.col("cx") + 0.5) * cell, (F.col("band") + 0.5) * height)
    # an edge that ends within the band beside the cell changes what lies right of only some of its points
    ends = F.exists("edges", lambda e: (F.floor(e["y1"] / height) == F.col("band")) | (F.floor(e["y2"] / height) == F.col("band")))
    cells = cells.withColumn("_cut", cut | ends).where(F.col("_cut") | whole)
    return cells.groupBy("cx", "band").agg(F.collect_list(F.struct("_v.*", F.when(F.col("_cut"), F.col("edges")).alias("edges"))).alias("areas"))


def containing(rows: DataFrame, layer: DataFrame, values: list[str], out: str = "areas", lon: str = "lon", lat: str = "lat",
               cell: float = geo.DEFAULT_CELL_DEG, geom: str = "geometry") -> DataFrame:
    """The rows with an array ``out`` of the ``values`` of every polygon that contains their point.

    It is empty where none does or a coordinate is NULL.  Rows without a point are spread by their first column if the
    index is too large to broadcast.
    """
    index = stored(area_index(layer, values, cell, geom))
    x, y = F.col(lon), F.col(lat)
    nowhere = F.lit(_NOWHERE) - F.pmod(F.xxhash64(rows.columns[0]), F.lit(4096))
    has_point = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
    placed = rows.withColumn("_cx", F.when(has_point, geo.cell_of(x, cell)).otherwise(nowhere)).withColumn("_band", geo.cell_of(y, cell / BANDS_PER_CELL))
    index = index.select(F.col("cx").alias("_cx"), F.col("band").alias("_band"), F.col("areas").alias("_areas"))
    found = F.filter("_areas", lambda a: a["edges"].isNull() | _contains(a["edges"], x, y))
    found = F.transform(found, lambda a: F.struct(*[a[v].alias(v) for v in values]))
    return placed.join(index, ["_cx", "_band"], "left").select(*[F.col(f"`{c}`") for c in rows.columns], F.coalesce(found, F.array()).alias(out))


def join_points(rows: DataFrame, layer: DataFrame, key: str, how: str = "left", lon: str = "lon",
                lat: str = "lat", cell: float = geo.DEFAULT_CELL_DEG, geom: str = "geometry") -> DataFrame:
    """Spatial join of rows with a layer: one row per containing polygon.

    ``how='left'`` keeps rows with no point or no containing polygon once, with a NULL
    key; ``'inner'`` keeps matched rows; ``'left_semi'`` keeps each matched row once.
    """
    found = containing(rows, layer, [key], "_areas", lon, lat, cell, geom)
    if how == "left_semi":
        return found.where(F.size("_areas") > 0).drop("_areas")
    explode = F.explode_outer if how == "left" else F.explode
    return found.withColumn(key, explode(F.col("_areas")[key])).drop("_areas")


def point_memberships(points: DataFrame, layer: DataFrame, key: str, lon: str = "lon", lat: str = "lat",
                      cell: float = geo.DEFAULT_CELL_DEG, geom: str = "geometry") -> DataFrame:
    """(lon, lat, key) for every distinct non-NULL point and every polygon containing it."""
    return join_points(points.select(lon, lat).distinct(), layer, key, "inner", lon, lat, cell, geom)


def polygons_intersecting(layer: DataFrame, region: DataFrame, key: str, region_key: str,
                          cell: float = geo.DEFAULT_CELL_DEG, geom: str = "geometry") -> DataFrame:
    """(key, region_key) pairs of polygons that share at least one point: overlapping,
    containing, contained, or touching along an edge or at a vertex.

    Edges of both sides meet in shared grid cells; pairs whose boundaries never meet are
    caught by testing one vertex of every part of each polygon against the other.
    """
    a = layer.select(F.col(key).alias("_a"), geom)
    b = region.select(F.col(region_key).alias("_b"), geom)
    ea = geo.edge_cells(geo.edges(a, ["_a"], geom), cell).select(
        "_a", "cx", "cy", F.col("x1").alias("ax1"), F.col("y1").alias("ay1"),
        F.col("x2").alias("ax2"), F.col("y2").alias("ay2"))
    eb = geo.edge_cells(geo.edges(b, ["_b"], geom), cell).select(
        "_b", "cx", "cy", F.col("x1").alias("bx1"), F.col("y1").alias("by1"),
        F.col("x2").alias("bx2"), F.col("y2").alias("by2"))
    meet = geo.segments_meet("ax1", "ay1", "ax2", "ay2", "bx1", "by1", "bx2", "by2")
    by_edges = ea.join(eb, ["cx", "cy"]).filter(meet).select("_a", "_b")

    def first_vertices(df, k):
        v = F.get(F.get("_part", F.lit(0)), F.lit(0))
        return df.select(k, F.explode(geom).alias("_part")).select(k, v[0].alias("lon"), v[1].alias("lat")).filter("lon is not null")

    a_in_b = (first_vertices(a, "_a").join(point_memberships(first_vertices(a, "_a"), b, "_b", cell=cell, geom=geom),
                                         ["lon", "lat"]).select("_a", "_b"))
    b_in_a = (first_vertices(b, "_b").join(point_memberships(first_vertices(b, "_b"), a, "_a", cell=cell, geom=geom),
                                         ["lon", "lat"]).select("_a", "_b"))
    pairs = by_edges.unionByName(a_in_b).unionByName(b_in_a).distinct()
    return pairs.select(F.col("_a").alias(key), F.col("_b").alias(region_key))
