"""Geometry operators on made-up shapes with known answers."""

import math

import pytest
from pyspark.sql import functions as F

from docketflow.operators import geometry as geo
from docketflow.operators import spatial

GEOM = "id string, geometry array<array<array<array<double>>>>"


def sq(x0, y0, x1, y1, cw=False):
    ring = [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]
    return ring[::-1] if cw else ring


def _floats(g):
    return [[[[float(c) for c in v] for v in ring] for ring in poly] for poly in g]


def layer(spark, rows):
    return spark.createDataFrame([(i, _floats(g)) for i, g in rows], GEOM)


def proj_area(ring):
    r = 6371008.8
    pts = [(math.radians(x) * r, math.sin(math.radians(y)) * r) for x, y in ring]
    return abs(sum(pts[i][0] * pts[i + 1][1] - pts[i + 1][0] * pts[i][1] for i in range(len(pts) - 1)) / 2)


def test_areas_with_holes_and_parts(spark):
    shapes = layer(spark, [
        ("holed", [[sq(0, 0, 1, 1), sq(0.25, 0.25, 0.5, 0.5, cw=True)]]),
        ("two", [[sq(0, 0, 1, 1)], [sq(2, 0, 3, 1, cw=True)]]),
        ("unclosed", [[sq(0, 0, 1, 1)[:-1]]]),
    ])
    got = {r.id: r.area_m2 for r in geo.polygon_areas(shapes, ["id"]).collect()}
    assert got["holed"] == pytest.approx(proj_area(sq(0, 0, 1, 1)) - proj_area(sq(0.25, 0.25, 0.5, 0.5)), rel=1e-9)
    assert got["two"] == pytest.approx(proj_area(sq(0, 0, 1, 1)) + proj_area(sq(2, 0, 3, 1)), rel=1e-9)
    assert got["unclosed"] == pytest.approx(proj_area(sq(0, 0, 1, 1)), rel=1e-9)


def test_intersection_areas(spark):
    a = layer(spark, [
        ("holed", [[sq(0, 0, 1, 1), sq(0.25, 0.25, 0.75, 0.75, cw=True)]]),
        ("ell", [[[[0, 0], [1, 0], [1, 0.5], [0.5, 0.5], [0.5, 1], [0, 1], [0, 0]]]]),
        ("far", [[sq(5, 5, 6, 6)]]),
    ])
    b = layer(spark, [
        ("same", [[sq(0, 0, 1, 1)]]),
        ("right", [[sq(0.5, 0, 1.5, 1)]]),
        ("touch", [[sq(1, 0, 2, 1)]]),
        ("inner", [[sq(0.3, 0.3, 0.6, 0.6, cw=True)]]),
    ])
    got = {(r.a, r.b): r.area for r in geo.intersection_areas(a.withColumnRenamed("id", "a"), "a",
                                                              b.withColumnRenamed("id", "b"), "b").collect()}
    full, quarter = proj_area(sq(0, 0, 1, 1)), proj_area(sq(0.25, 0.25, 0.75, 0.75))
    assert got[("holed", "same")] == pytest.approx(full - quarter, rel=1e-9)
    assert got[("holed", "right")] == pytest.approx(proj_area(sq(0.5, 0, 1, 1)) - proj_area(sq(0.5, 0.25, 0.75, 0.75)), rel=1e-9)
    assert got[("holed", "inner")] == pytest.approx(0.0, abs=1e-3)
    assert got[("ell", "same")] == pytest.approx(full - proj_area(sq(0.5, 0.5, 1, 1)), rel=1e-9)
    assert got[("ell", "right")] == pytest.approx(proj_area(sq(0.5, 0, 1, 0.5)), rel=1e-9)
    assert abs(got.get(("holed", "touch"), 0.0)) < 1e-3
    assert ("far", "same") not in got


def test_point_membership_edges_holes_and_overlaps(spark):
    polys = layer(spark, [
        ("holed", [[sq(0, 0, 1, 1), sq(0.25, 0.25, 0.75, 0.75)]]),
        ("over", [[sq(0.9, 0.9, 2, 2)]]),
        ("ell", [[[[3, 0], [4, 0], [4, 0.5], [3.5, 0.5], [3.5, 1], [3, 1], [3, 0]]]]),
    ])
    # made-up points: inside, in the hole, on a hole edge, on a shared corner, in an overlap, outside
    pts = spark.createDataFrame([(0.1, 0.1), (0.5, 0.5), (0.25, 0.5), (1.0, 1.0), (0.95, 0.95), (1.5, 0.2),
                                 (3.75, 0.75), (3.25, 0.75), (None, 0.5)], "lon double, lat double")
    got = sorted((r.lon, r.lat, r.id) for r in spatial.point_memberships(pts, polys, "id").collect())
    assert got == [(0.1, 0.1, "holed"), (0.25, 0.5, "holed"), (0.95, 0.95, "holed"), (0.95, 0.95, "over"),
                   (1.0, 1.0, "holed"), (1.0, 1.0, "over"), (3.25, 0.75, "ell")]


def test_label_points_inside_hard_shapes(spark):
    from tests.test_boundaries import _inside
    rows = [
        ("holed", [[sq(0, 0, 1, 1), sq(0.1, 0.1, 0.9, 0.9)]]),
        ("ell", [[[[0, 0], [1, 0], [1, 0.1], [0.1, 0.1], [0.1, 1], [0, 1], [0, 0]]]]),
        ("parts", [[sq(0, 0, 0.1, 0.1)], [sq(5, 5, 6, 6)]]),
        ("cshape", [[[[0, 0], [3, 0], [3, 1], [1, 1], [1, 2], [3, 2], [3, 3], [0, 3], [0, 0]]]]),
    ]
    rows = [(i, _floats(g)) for i, g in rows]
    got = {r.id: (r.lon, r.lat) for r in geo.label_points(layer(spark, rows), ["id"]).collect()}
    for pid, g in rows:
        assert _inside(got[pid], g), pid
        assert all(not math.isclose(got[pid][1], v[1]) for p in g for r in p for v in r)


def test_ring_checks(spark):
    rows = [
        ("ok", [[sq(0, 0, 1, 1)]]),
        ("open", [[sq(0, 0, 1, 1)[:-1]]]),
        ("repeat", [[[[0, 0], [1, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]]),
        ("bowtie", [[[[0, 0], [1, 1], [1, 0], [0, 1], [0, 0]]]]),
        ("line", [[[[0, 0], [1, 1], [0, 0]]]]),
    ]
    got = {r.id: (r.unclosed, r.repeated_vertex, r.self_crossing, r.too_few, r.valid)
           for r in geo.ring_checks(layer(spark, rows), ["id"]).collect()}
    assert got == {"ok": (False, False, False, False, True), "open": (True, False, False, False, False),
                   "repeat": (False, True, False, False, False), "bowtie": (False, False, True, False, False),
                   "line": (False, False, False, True, False)}


def test_simplify_keeps_shared_borders_shared(spark):
    from docketflow.operators import shapes
    # a 3 x 1 strip of unit squares with extra collinear vertices along shared borders (made up)
    def cell(i):
        x0, x1 = float(i), float(i + 1)
        ring = [[x0, 0.0], [x0 + 0.5, 0.0], [x1, 0.0], [x1, 0.25], [x1, 0.5], [x1, 0.75], [x1, 1.0],
                [x0 + 0.5, 1.0], [x0, 1.0], [x0, 0.75], [x0, 0.5], [x0, 0.25], [x0, 0.0]]
        return (f"c{i}", [[ring]])
    lay = layer(spark, [cell(i) for i in range(3)]).withColumn("layer", F.lit("t"))
    out = {r.id: {tuple(v) for v in r.geometry[0][0]} for r in shapes.simplify(lay, ["layer", "id"], keep=0.2).collect()}
    before = {i: {tuple(v) for v in g[0][0]} for i, g in [cell(k) for k in range(3)]}
    for a, b in [("c0", "c1"), ("c1", "c2")]:
        shared = before[a] & before[b]
        assert (out[a] & shared) == (out[b] & shared)
    assert all(len(v) >= 3 for v in out.values())
    assert sum(len(v) for v in out.values()) < sum(len(v) for v in before.values())


def test_align_crs_inverts_web_mercator(spark):
    from docketflow.operators import shapes
    r = 6378137.0
    lonlat = [[-97.25, 32.5], [-96.5, 32.5], [-96.5, 33.75], [-97.25, 32.5]]
    merc = [[math.radians(x) * r, r * math.log(math.tan(math.pi / 4 + math.radians(y) / 2))] for x, y in lonlat]
    df = spark.createDataFrame([("m", 3857, [[merc]]), ("g", 4326, [[lonlat]])],
                               "id string, srid int, geometry array<array<array<array<double>>>>")
    out = {row.id: row for row in shapes.align_crs(df, 4269).collect()}
    assert {row.srid for row in out.values()} == {4269}
    for (x, y), (gx, gy) in zip(lonlat, out["m"].geometry[0][0]):
        assert gx == pytest.approx(x, abs=1e-9) and gy == pytest.approx(y, abs=1e-9)
    assert out["g"].geometry == [[lonlat]]
    bad = spark.createDataFrame([("x", 2276, [[lonlat]])], "id string, srid int, geometry array<array<array<array<double>>>>")
    with pytest.raises(Exception):
        shapes.align_crs(bad).collect()


def test_simplified_borders_keep_their_curves_and_still_fit(spark):
    """Two made-up areas with a wavy border between them, an island in the second, and a copy of the island's shape."""
    import math

    import numpy as np

    from docketflow.operators import outlines, shapes
    wave = [[1 + 0.2 * math.sin(6 * t), 4 * t] for t in np.linspace(0, 1, 101)]
    circle = [[2 + 0.5 * math.cos(a), 2 + 0.5 * math.sin(a)] for a in np.linspace(0, 2 * math.pi, 121)]
    west, east = [[[0, 4], [0, 0], *wave]], [[[3, 0], [3, 4], *wave[::-1]], circle[::-1]]
    rows = [("west", [west]), ("east", [east]), ("island", [[circle]]), ("speck", [[[[9, 9], [9.001, 9], [9, 9.001], [9, 9]]]])]
    layer = spark.createDataFrame([(i, "l", [[[[float(x), float(y)] for x, y in r] for r in p] for p in g]) for i, g in rows],
                                  "id string, layer string, geometry array<array<array<array<double>>>>")
    got = {r.id: r.geometry for r in shapes.simplify(layer, ["id"], 0.2).collect()}
    assert set(got) == {"west", "east", "island", "speck"} and all(r[0] == r[-1] and len(r) > 3 for g in got.values() for p in g for r in p)
    count = lambda g: sum(len(r) for p in g for r in p)
    assert count(got["west"]) < 30 and 15 < count(got["island"]) < 40
    area = lambda g: sum(abs(outlines._area(np.array(r))) * (1 if n == 0 else -1) for p in g for n, r in enumerate(p))
    # the three areas still tile the rectangle, and no curve was flattened
    assert abs(area(got["west"]) + area(got["east"]) + area(got["island"]) - 12) < 1e-9
    assert abs(area(got["island"]) - math.pi / 4) < 0.03
    assert set(map(tuple, got["island"][0][0])) == set(map(tuple, got["east"][0][1]))
