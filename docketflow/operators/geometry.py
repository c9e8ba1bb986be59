"""Polygon layers as Spark tables.

A layer is a DataFrame with key columns and a ``geometry`` column of type
ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>> (polygons -> rings -> vertices -> [lon, lat]; the
first ring of each polygon is its shell, the others are holes).  Geometry work is done
on derived tables - rings, edges and grid cells - with joins and aggregates, so that a
large layer or a large polygon is spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Mean Earth radius in metres used by the equal-area model.
EARTH_RADIUS_M = 6371008.8
# Default grid cell, in degrees, for spatial candidate joins.
DEFAULT_CELL_DEG = 0.05


def rings(layer: DataFrame, keys: list[str], geom: str = "geometry") -> DataFrame:
    """One row per ring: keys, part (polygon index), ring (0 = shell) and its vertices."""
    parts = layer.select(*keys, F.posexplode(geom).alias("part", "_poly"))
    return parts.select(*keys, "part", F.posexplode("_poly").alias("ring", "verts"))


def ring_edges(ring_df: DataFrame, keys: list[str], verts: str = "verts") -> DataFrame:
    """One row per edge (x1, y1) -> (x2, y2) of each ring, closing rings implicitly.

    Zero-length edges (repeated vertices, an explicit closing vertex) are dropped.
    """
    v = verts
    edge = F.expr(
        f"transform(sequence(0, size({v}) - 1), i -> named_struct("
        f"'x1', {v}[i][0], 'y1', {v}[i][1], "
        f"'x2', {v}[(i + 1) % size({v})][0], 'y2', {v}[(i + 1) % size({v})][1]))")
    out = (ring_df.filter(F.size(v) >= 1)
                  .select(*keys, "part", "ring", F.posexplode(edge).alias("seq", "_e"))
                  .select(*keys, "part", "ring", "seq", "_e.x1", "_e.y1", "_e.x2", "_e.y2"))
    return out.filter((F.col("x1") != F.col("x2")) | (F.col("y1") != F.col("y2")))


def edges(layer: DataFrame, keys: list[str], geom: str = "geometry") -> DataFrame:
    return ring_edges(rings(layer, keys, geom), keys)


def project_equal_area(df: DataFrame, cols=("x1", "y1", "x2", "y2")) -> DataFrame:
    """Map lon/lat columns (pairs x, y) to the equal-area plane (R*lon, R*sin(lat)) in radians."""
    out = df
    for c in cols:
        if c.startswith("x"):
            out = out.withColumn(c, F.radians(F.col(c)) * F.lit(EARTH_RADIUS_M))
        else:
            out = out.withColumn(c, F.sin(F.radians(F.col(c))) * F.lit(EARTH_RADIUS_M))
    return out


def bboxes(layer: DataFrame, keys: list[str], geom: str = "geometry") -> DataFrame:
    pts = F.flatten(F.flatten(F.col(geom)))
    xs = F.transform(pts, lambda p: p[0])
    ys = F.transform(pts, lambda p: p[1])
    return layer.select(*keys, F.array_min(xs).alias("xmin"), F.array_max(xs).alias("xmax"),
                        F.array_min(ys).alias("ymin"), F.array_max(ys).alias("ymax"))


def cell_of(col, cell: float) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(cell)).cast("long")


def bbox_cells(layer: DataFrame, keys: list[str], cell: float = DEFAULT_CELL_DEG,
               geom: str = "geometry") -> DataFrame:
    """(keys, cx, cy) for every grid cell that a polygon's bounding box touches."""
    b = bboxes(layer, keys, geom)
    return (b.select(*keys, F.explode(F.sequence(cell_of("xmin", cell), cell_of("xmax", cell))).alias("cx"),
                     cell_of("ymin", cell).alias("_y0"), cell_of("ymax", cell).alias("_y1"))
             .select(*keys, "cx", F.explode(F.sequence("_y0", "_y1")).alias("cy")))


# ---------------------------------------------------------------------------
# Segment predicates

def segments_meet(p1x: str, p1y: str, p2x: str, p2y: str, q1x: str, q1y: str, q2x: str, q2y: str) -> Column:
    """True when closed segments p1-p2 and q1-q2 share at least one point.

    Arguments are column names; the test is built as one SQL expression.
    """
    def orient(ax, ay, bx, by, cx, cy):
        return f"signum(({bx} - {ax}) * ({cy} - {ay}) - ({by} - {ay}) * ({cx} - {ax}))"

    def within(ax, ay, bx, by, px, py):
        return (f"({px} BETWEEN least({ax}, {bx}) AND greatest({ax}, {bx}) "
                f"AND {py} BETWEEN least({ay}, {by}) AND greatest({ay}, {by}))")

    o1 = orient(p1x, p1y, p2x, p2y, q1x, q1y)
    o2 = orient(p1x, p1y, p2x, p2y, q2x, q2y)
    o3 = orient(q1x, q1y, q2x, q2y, p1x, p1y)
    o4 = orient(q1x, q1y, q2x, q2y, p2x, p2y)
    return F.expr(
        f"(({o1}) <> ({o2}) AND ({o3}) <> ({o4}))"
        f" OR (({o1}) = 0 AND {within(p1x, p1y, p2x, p2y, q1x, q1y)})"
        f" OR (({o2}) = 0 AND {within(p1x, p1y, p2x, p2y, q2x, q2y)})"
        f" OR (({o3}) = 0 AND {within(q1x, q1y, q2x, q2y, p1x, p1y)})"
        f" OR (({o4}) = 0 AND {within(q1x, q1y, q2x, q2y, p2x, p2y)})")


def edge_cells(edge_df: DataFrame, cell: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Edges exploded over the grid cells their bounding boxes touch."""
    x0, x1 = cell_of(F.least("x1", "x2"), cell), cell_of(F.greatest("x1", "x2"), cell)
    y0, y1 = cell_of(F.least("y1", "y2"), cell), cell_of(F.greatest("y1", "y2"), cell)
    return (edge_df.withColumn("cx", F.explode(F.sequence(x0, x1)))
                   .withColumn("cy", F.explode(F.sequence(y0, y1))))


# ---------------------------------------------------------------------------
# Validity

def ring_checks(layer: DataFrame, keys: list[str], cell: float = DEFAULT_CELL_DEG,
                geom: str = "geometry") -> DataFrame:
    """Per polygon row: unclosed, repeated_vertex, self_crossing, too_few and valid.

    A ring crosses itself when, after closing it and dropping repeated vertices, two
    edges that are not neighbours share a point.  Edge pairs are found by a grid join
    within each ring, so long rings are not compared edge against every edge.
    """
    r = rings(layer, keys, geom)
    v = F.col("verts")
    n = F.size(v)
    unclosed = (n > 0) & (F.element_at(v, 1) != F.element_at(v, -1))
    repeated = F.exists(F.when(n >= 2, F.sequence(F.lit(0), n - 2)).otherwise(F.array().cast("array<int>")),
                        lambda i: F.element_at(v, i + 1) == F.element_at(v, i + 2))
    too_few = F.size(F.array_distinct(v)) < 3
    dedup = F.filter(v, lambda x, i: (i == 0) | (x != F.element_at(v, i)))
    r = r.select(*keys, "part", "ring", unclosed.alias("unclosed"), repeated.alias("repeated_vertex"),
                 too_few.alias("too_few"), dedup.alias("_d"))
    closed = F.when((F.size("_d") > 1) & (F.element_at("_d", 1) == F.element_at("_d", -1)),
                    F.slice("_d", 1, F.size("_d") - 1)).otherwise(F.col("_d"))
    r = r.withColumn("verts", closed).withColumn("_n", F.size("verts"))
    e = ring_edges(r.filter(F.col("_n") >= 4), keys + ["_n"])
    ec = edge_cells(e, cell)
    a = ec.alias("a")
    b = ec.alias("b")
    cond = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys] + [
        F.col("a.part") == F.col("b.part"), F.col("a.ring") == F.col("b.ring"),
        F.col("a.cx") == F.col("b.cx"), F.col("a.cy") == F.col("b.cy"),
        F.col("a.seq") + 1 < F.col("b.seq"),
        ~((F.col("a.seq") == 0) & (F.col("b.seq") == F.col("a._n") - 1))]
    meet = segments_meet("a.x1", "a.y1", "a.x2", "a.y2", "b.x1", "b.y1", "b.x2", "b.y2")
    crossing = (a.join(b, cond).filter(meet)
                 .select(*[F.col(f"a.{k}").alias(k) for k in keys], F.col("a.part").alias("part"),
                         F.col("a.ring").alias("ring"))
                 .distinct().withColumn("self_crossing", F.lit(True)))
    per_ring = r.join(crossing, keys + ["part", "ring"], "left")
    out = per_ring.groupBy(*keys).agg(
        F.bool_or("unclosed").alias("unclosed"), F.bool_or("repeated_vertex").alias("repeated_vertex"),
        F.coalesce(F.bool_or("self_crossing"), F.lit(False)).alias("self_crossing"),
        F.bool_or("too_few").alias("too_few"))
    return out.withColumn("valid", ~(F.col("unclosed") | F.col("repeated_vertex")
                                     | F.col("self_crossing") | F.col("too_few")))


# ---------------------------------------------------------------------------
# Areas

# Per-edge terms are added as exact decimals, so areas do not depend on the order in
# which partitions are summed.
EXACT = "decimal(38,6)"


def exact_sum(col: Column) -> Column:
    return F.sum(col.cast(EXACT)).cast("double")


def ring_signed_areas(edge_df: DataFrame, keys: list[str]) -> DataFrame:
    """Signed shoelace area per ring of an edge table (positive = counter-clockwise)."""
    return edge_df.groupBy(*keys, "part", "ring").agg(
        (exact_sum(F.col("x1") * F.col("y2") - F.col("x2") * F.col("y1")) / 2).alias("signed_area"))


def polygon_areas(layer: DataFrame, keys: list[str], geom: str = "geometry") -> DataFrame:
    """Area in square metres under the equal-area model: shells minus holes, each ring
    counted positive whatever its vertex order."""
    e = project_equal_area(edges(layer, keys, geom))
    ra = ring_signed_areas(e, keys)
    term = F.when(F.col("ring") == 0, F.abs("signed_area")).otherwise(-F.abs("signed_area"))
    return ra.groupBy(*keys).agg(exact_sum(term).alias("area_m2"))


def oriented_edges(layer: DataFrame, keys: list[str], geom: str = "geometry") -> DataFrame:
    """Projected edges with shells counter-clockwise and holes clockwise."""
    e = project_equal_area(edges(layer, keys, geom))
    sa = ring_signed_areas(e, keys)
    e = e.join(sa, keys + ["part", "ring"])
    flip = ((F.col("ring") == 0) & (F.col("signed_area") < 0)) | ((F.col("ring") > 0) & (F.col("signed_area") > 0))
    return e.select(*keys, "part", "ring",
                    F.when(flip, F.col("x2")).otherwise(F.col("x1")).alias("x1"),
                    F.when(flip, F.col("y2")).otherwise(F.col("y1")).alias("y1"),
                    F.when(flip, F.col("x1")).otherwise(F.col("x2")).alias("x2"),
                    F.when(flip, F.col("y1")).otherwise(F.col("y2")).alias("y2"))


def _strips(edge_df: DataFrame, width: float) -> DataFrame:
    """Non-vertical edges cut into vertical strips of ``width``: (strip, lo, hi, s, slope form)."""
    lo, hi = F.least("x1", "x2"), F.greatest("x1", "x2")
    e = (edge_df.filter(F.col("x1") != F.col("x2"))
                .withColumn("s", F.signum(F.col("x2") - F.col("x1")))
                .withColumn("_lo", lo).withColumn("_hi", hi)
                .withColumn("strip", F.explode(F.sequence(F.floor(lo / width).cast("long"),
                                                          F.floor(hi / width).cast("long")))))
    return (e.withColumn("lo", F.greatest(F.col("_lo"), F.col("strip") * F.lit(width)))
             .withColumn("hi", F.least(F.col("_hi"), (F.col("strip") + 1) * F.lit(width)))
             .filter(F.col("hi") > F.col("lo")))


def _mean_edge_width(layers: list[DataFrame], geom: str) -> float:
    """How far an edge reaches from west to east on average, in degrees (0 without edges)."""
    total = n = 0
    for layer in layers:
        rings = layer.select(F.explode(F.flatten(F.col(geom))).alias("r"))
        steps = F.aggregate(F.sequence(F.lit(1), F.size("r") - 1), F.lit(0.0), lambda t, i: t + F.abs(F.col("r")[i][0] - F.col("r")[i - 1][0]))
        row = rings.where(F.size("r") > 1).agg(F.sum(steps), F.sum(F.size("r") - 1)).first()
        total, n = total + (row[0] or 0), n + (row[1] or 0)
    return total / n if n else 0.0


def _y_at(x, x1, y1, x2, y2) -> Column:
    return y1 + (x - x1) * (y2 - y1) / (x2 - x1)


def intersection_areas(a: DataFrame, a_key: str, b: DataFrame, b_key: str,
                       cell: float = DEFAULT_CELL_DEG, geom: str = "geometry") -> DataFrame:
    """Area of the intersection of every candidate pair (a_key, b_key) of two layers.

    Uses the identity area(A n B) = -1/2 * sum over edge pairs of s_e * s_f * integral of
    |y_e(x) - y_f(x)| dx, with s = direction of the edge along x (shells counter-
    clockwise, holes clockwise).  Edges are cut into vertical strips and joined within a
    strip and a candidate pair, so the work is a join and a sum; no clipped geometry is
    built.  Pairs that only touch get (close to) zero.

    Strips are four times as wide as an edge is on average, ``cell`` at most.  So all edges together are
    cut into few more pieces than there are edges, and a strip has few of each polygon, however detailed.
    """
    pairs = (bbox_cells(a.select(F.col(a_key).alias("_a"), geom), ["_a"], cell, geom)
             .join(bbox_cells(b.select(F.col(b_key).alias("_b"), geom), ["_b"], cell, geom), ["cx", "cy"])
             .select("_a", "_b").distinct())
    width = math.radians(min(cell, 4 * _mean_edge_width([a, b], geom) or cell)) * EARTH_RADIUS_M
    ea = _strips(oriented_edges(a.select(F.col(a_key).alias("_a"), geom), ["_a"], geom), width)
    eb = _strips(oriented_edges(b.select(F.col(b_key).alias("_b"), geom), ["_b"], geom), width)
    ea = ea.select("_a", "strip", F.col("x1").alias("ax1"), F.col("y1").alias("ay1"), F.col("x2").alias("ax2"),
                   F.col("y2").alias("ay2"), F.col("s").alias("as"), F.col("lo").alias("alo"), F.col("hi").alias("ahi"))
    eb = eb.select("_b", "strip", F.col("x1").alias("bx1"), F.col("y1").alias("by1"), F.col("x2").alias("bx2"),
                   F.col("y2").alias("by2"), F.col("s").alias("bs"), F.col("lo").alias("blo"), F.col("hi").alias("bhi"))
    j = ea.join(pairs, "_a").join(eb, ["_b", "strip"])
    lo = F.greatest("alo", "blo")
    hi = F.least("ahi", "bhi")
    j = j.withColumn("lo", lo).withColumn("hi", hi).filter(F.col("hi") > F.col("lo"))
    d0 = _y_at(F.col("lo"), F.col("ax1"), F.col("ay1"), F.col("ax2"), F.col("ay2")) - \
        _y_at(F.col("lo"), F.col("bx1"), F.col("by1"), F.col("bx2"), F.col("by2"))
    d1 = _y_at(F.col("hi"), F.col("ax1"), F.col("ay1"), F.col("ax2"), F.col("ay2")) - \
        _y_at(F.col("hi"), F.col("bx1"), F.col("by1"), F.col("bx2"), F.col("by2"))
    j = j.withColumn("d0", d0).withColumn("d1", d1).withColumn("w", F.col("hi") - F.col("lo"))
    same_side = F.col("d0") * F.col("d1") >= 0
    denom = F.abs("d0") + F.abs("d1")
    integral = F.when(same_side, F.col("w") * denom / 2).otherwise(
        F.col("w") * (F.col("d0") * F.col("d0") + F.col("d1") * F.col("d1")) / (2 * denom))
    j = j.withColumn("piece", F.lit(-0.5) * F.col("as") * F.col("bs") * integral)
    return j.groupBy(F.col("_a").alias(a_key), F.col("_b").alias(b_key)).agg(exact_sum(F.col("piece")).alias("area"))


# ---------------------------------------------------------------------------
# Label points

def label_points(layer: DataFrame, keys: list[str], geom: str = "geometry") -> DataFrame:
    """One point strictly inside each polygon row (even-odd rule), not on any ring.

    For each part, a horizontal line is drawn through the middle of the widest gap
    between consecutive distinct vertex latitudes, so it passes through no vertex.  Its
    crossings with the part's edges, sorted, pair up into inside spans; the label is the
    middle of the widest span over all parts.
    """
    r = rings(layer, keys, geom)
    ys = (r.select(*keys, "part", F.explode("verts").alias("v"))
           .select(*keys, "part", F.col("v")[1].alias("y")).distinct())
    from pyspark.sql import Window
    w = Window.partitionBy(*keys, "part").orderBy("y")
    gaps = (ys.withColumn("y2", F.lead("y").over(w)).filter(F.col("y2").isNotNull())
              .groupBy(*keys, "part").agg(F.max(F.struct((F.col("y2") - F.col("y")).alias("gap"),
                                                         ((F.col("y") + F.col("y2")) / 2).alias("mid"))).alias("_g"))
              .select(*keys, "part", F.col("_g.mid").alias("yl")))
    e = ring_edges(r, keys).join(gaps, keys + ["part"])
    spans = e.filter(((F.col("y1") > F.col("yl")) != (F.col("y2") > F.col("yl"))))
    spans = spans.select(*keys, "part", "yl",
                         _y_at(F.col("yl"), F.col("y1"), F.col("x1"), F.col("y2"), F.col("x2")).alias("x"))
    w2 = Window.partitionBy(*keys, "part").orderBy("x")
    spans = (spans.withColumn("_k", F.row_number().over(w2)).withColumn("x_next", F.lead("x").over(w2))
                  .filter((F.col("_k") % 2 == 1) & F.col("x_next").isNotNull()))
    # widest span wins; ties go to the larger latitude, then longitude, so reruns agree
    best = spans.groupBy(*keys).agg(F.max(F.struct((F.col("x_next") - F.col("x")).alias("width"),
                                                   F.col("yl").alias("lat"),
                                                   ((F.col("x") + F.col("x_next")) / 2).alias("lon"))).alias("_p"))
    return best.select(*keys, F.col("_p.lon").alias("lon"), F.col("_p.lat").alias("lat"))
