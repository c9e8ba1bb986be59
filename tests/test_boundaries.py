import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from docketflow.plans import boundaries as bnd
from docketflow.plans import census
from docketflow.sources.tables import read_table
from tests.oracle import assert_same

CASES = [
    ("select_boundaries", bnd.select_boundaries, bnd.SELECT_BOUNDARIES_SQL),
    ("repair_layer_check", bnd.repair_layer_check, bnd.REPAIR_LAYER_CHECK_SQL),
    ("layer_areas", bnd.layer_areas, bnd.LAYER_AREAS_SQL),
    ("school_zone_ids", bnd.school_zone_ids, bnd.SCHOOL_ZONE_IDS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_equivalent_sql(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def _inside(pt, polys):
    """Even-odd test over all rings of a multipolygon (brute force)."""
    x, y = pt
    n = 0
    for poly in polys:
        for ring in poly:
            m = len(ring)
            for i in range(m):
                (x1, y1), (x2, y2) = ring[i][:2], ring[(i + 1) % m][:2]
                if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                    n += 1
    return n % 2 == 1


def _clip(subject, clip):
    """Sutherland-Hodgman clip of a polygon by a convex counter-clockwise polygon."""
    out = subject
    for i in range(len(clip)):
        a, b = clip[i], clip[(i + 1) % len(clip)]
        inp, out = out, []
        if not inp:
            break
        side = lambda p: (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])
        for j in range(len(inp)):
            p, q = inp[j], inp[(j + 1) % len(inp)]
            sp, sq = side(p), side(q)
            if sp >= 0:
                out.append(p)
            if (sp >= 0) != (sq >= 0):
                t = sp / (sp - sq)
                out.append((p[0] + t * (q[0] - p[0]), p[1] + t * (q[1] - p[1])))
    return out


def _proj(ring):
    r = 6371008.8
    pts = [(np.radians(x) * r, np.sin(np.radians(y)) * r) for x, y in ring]
    if len(pts) > 1 and pts[0] == pts[-1]:
        pts = pts[:-1]
    if _area(pts) < 0:
        pts = pts[::-1]
    return pts


def _area(pts):
    return 0.5 * sum(pts[i][0] * pts[(i + 1) % len(pts)][1] - pts[(i + 1) % len(pts)][0] * pts[i][1] for i in range(len(pts)))


def _convex(pts):
    s = set()
    for i in range(len(pts)):
        a, b, c = pts[i], pts[(i + 1) % len(pts)], pts[(i + 2) % len(pts)]
        s.add(np.sign((b[0] - a[0]) * (c[1] - b[1]) - (b[1] - a[1]) * (c[0] - b[0])))
    return s <= {0.0, 1.0}


def test_overlay_weights_match_clipping(spark, mid_dir):
    got = {(r.tract_id, r.target_id): r.weight for r in census.overlay_weights(spark, mid_dir).collect()}
    b = read_table(spark, mid_dir, "boundaries").filter(F.col("vintage") == 2020)
    tracts = {r.id: r.geometry for r in b.filter(F.col("layer") == "tract").collect()}
    councils = {r.id: r.geometry for r in b.filter(F.col("layer") == "council").collect()}
    checked = 0
    for tid, tg in tracts.items():
        if len(tg) != 1 or len(tg[0]) != 1:
            continue
        t = _proj(tg[0][0])
        for cid, cg in councils.items():
            if len(cg) != 1 or len(cg[0]) != 1:
                continue
            c = _proj(cg[0][0])
            if not (_convex(t) and _convex(c)):
                continue
            inter = _clip(t, c)
            w = _area(inter) / _area(t) if len(inter) >= 3 else 0.0
            if w >= 1e-6:
                assert got.get((tid, cid)) == pytest.approx(w, rel=1e-6, abs=1e-9), (tid, cid)
                checked += 1
            else:
                assert got.get((tid, cid), 0.0) < 1e-6
    assert checked > 0
    sums = {}
    for (tid, _), w in got.items():
        sums[tid] = sums.get(tid, 0) + w
    assert all(s <= 1 + 1e-6 for s in sums.values())


def test_label_points_lie_inside(spark, mid_dir):
    pts = bnd.label_points(spark, mid_dir).collect()
    b = read_table(spark, mid_dir, "boundaries").filter((F.col("layer") == "place") & (F.col("vintage") == 2020))
    geoms = {r.id: r.geometry for r in b.collect()}
    assert len(pts) >= len(geoms) - 2
    for p in pts:
        assert _inside((p.lon, p.lat), geoms[p.id]), p.id


def test_polygons_intersecting_brute_force(spark, mid_dir):
    got = {r.id for r in bnd.polygons_intersecting(spark, mid_dir).collect()}
    b = read_table(spark, mid_dir, "boundaries")
    county = [r.geometry for r in b.filter((F.col("layer") == "county") & (F.col("id") == "90101")).collect()][0]
    tracts = {r.id: r.geometry for r in b.filter((F.col("layer") == "tract") & (F.col("vintage") == 2020)).collect()}
    cx = [v[0] for p in county for r in p for v in r]
    cy = [v[1] for p in county for r in p for v in r]
    for tid, g in tracts.items():
        vs = [v for p in g for r in p for v in r]
        any_in = any(_inside(v, county) for v in vs)
        outside_box = max(v[0] for v in vs) < min(cx) or min(v[0] for v in vs) > max(cx) or \
            max(v[1] for v in vs) < min(cy) or min(v[1] for v in vs) > max(cy)
        if any_in:
            assert tid in got
        if outside_box:
            assert tid not in got
    assert got


def test_geojson_round_trip(spark, mid_dir):
    feats = {r.id: json.loads(r.feature) for r in bnd.geojson_features(spark, mid_dir).collect()}
    b = read_table(spark, mid_dir, "boundaries").filter((F.col("layer") == "place") & (F.col("vintage") == 2020))
    for r in b.collect():
        f = feats[r.id]
        assert f["type"] == "Feature" and f["properties"] == {"id": r.id, "name": r.name}
        assert f["geometry"]["type"] == "MultiPolygon" and f["geometry"]["coordinates"] == [[[list(v) for v in ring] for ring in p] for p in r.geometry]


def test_school_ids(spark, mid_dir):
    levels = bnd.level_layers(spark, mid_dir).collect()
    assert {r.source for r in levels} <= {"zone", "district"}
    shuffled = bnd.shuffled_school_ids(spark, mid_dir).collect()
    assert len(shuffled) == len(levels)
    ranges = {"elementary": (0, 499), "middle": (500, 799), "high": (800, 999)}
    seen = set()
    for r in shuffled:
        n = int(r.public_id.split("-")[1]) + (0 if r.level == "elementary" else 0)
        assert (r.level, r.public_id) not in seen
        seen.add((r.level, r.public_id))
        lo, hi = ranges[r.level]
        assert lo % 1000 <= n <= hi % 1000 or lo <= n + (lo // 1000) * 1000 <= hi
    again = {(r.level, r.source, r.id): r.public_id for r in bnd.shuffled_school_ids(spark, mid_dir).collect()}
    assert again == {(r.level, r.source, r.id): r.public_id for r in shuffled}


def test_dissolve_conserves_area(spark, mid_dir):
    from docketflow.operators import geometry as geo
    out = bnd.dissolve_layer(spark, mid_dir)
    d_area = {r.group_id: r.area_m2 for r in geo.polygon_areas(out, ["group_id"]).collect()}
    b = read_table(spark, mid_dir, "boundaries").filter(F.col("layer") == "subprecinct")
    b = b.withColumn("group_id", F.expr("substring(id, 1, length(id) - 2)"))
    parts = geo.polygon_areas(b, ["group_id", "id"]).groupBy("group_id").agg(F.sum("area_m2").alias("a")).collect()
    for r in parts:
        assert d_area[r.group_id] == pytest.approx(r.a, rel=1e-6)


def test_simplify_and_align(spark, mid_dir):
    simple = bnd.simplify_layer(spark, mid_dir)
    b = read_table(spark, mid_dir, "boundaries")
    assert simple.count() == b.count()
    aligned = bnd.align_layer_crs(spark, mid_dir)
    assert aligned.count() == b.count()
    assert {r.srid for r in aligned.select("srid").distinct().collect()} == {4269}


def test_tiling_weights_sum_to_one(spark, mid_dir):
    b = read_table(spark, mid_dir, "boundaries")
    w = census.tract_weights(b, "precinct")
    sums = [r.s for r in w.groupBy("tract_id").agg(F.sum("weight").alias("s")).collect()]
    assert sums and all(abs(s - 1.0) < 1e-6 for s in sums)


def test_interpolated_population_is_conserved(spark, mid_dir):
    from docketflow.operators import census as ops
    b = read_table(spark, mid_dir, "boundaries")
    est = read_table(spark, mid_dir, "census_estimates").filter((F.col("level") == "tract") & (F.col("year") == 2022))
    wide = ops.survey_estimates_wide(est).drop("level", "year")
    w = census.tract_weights(b, "precinct")
    out = ops.interpolate(w, wide)
    pops = [r.pop for r in out.collect()]
    if all(p is not None for p in pops):
        total_tracts = sum(r.tot_pop or 0 for r in wide.join(w.select("tract_id").distinct().withColumnRenamed("tract_id", "id"), "id").collect())
        assert sum(pops) == pytest.approx(total_tracts, abs=1e-3 * len(pops) + 1e-6 * total_tracts)
