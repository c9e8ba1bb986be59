"""Unions of polygons and the import of school zones; all shapes but the stored ones are made up for the test."""

import math

import numpy as np
import pytest

from docketflow.operators import outlines, shapes
from docketflow.plans import boundaries
from docketflow.sources import geojson
from docketflow.sources.tables import read_table


def square(x, y, size=1.0):
    return np.array([[x, y], [x + size, y], [x + size, y + size], [x, y + size]])


def area(geometry):
    return sum(outlines._area(np.array(ring)) for polygon in geometry for ring in polygon)


def covered(point, polygons):
    closed = lambda ring: ring if (ring[0] == ring[-1]).all() else np.concatenate([ring, ring[:1]])
    return any(sum(outlines._inside(point, closed(np.array(ring))) for ring in polygon) % 2 for polygon in polygons)


@pytest.mark.parametrize("polygons, tolerance, want, rings", [
    ([[square(0, 0)], [square(0.5, 0.5)]], 1e-6, 1.75, [1]),  # an overlap counts once
    ([[square(0, 0)], [square(0, 0)[::-1]]], 1e-6, 1, [1]),  # a copy that runs the other way
    ([[square(0, 0, 2)], [square(2, 0)], [square(2, 1)]], 1e-6, 6, [1]),  # the neighbours have one more vertex
    ([[square(0, 0, 2)], [np.array([[2, 0], [3, 0], [3, 2], [2, 2], [2.05, 1]])]], 0.1, 6, [1]),  # that vertex lies a little off the border
    ([[square(0, 0, 3), square(1, 1)]], 1e-6, 8, [2]),  # a hole stays
    ([[square(0, 0, 3), square(1, 1)], [square(1, 1)]], 1e-6, 9, [1]),  # and goes when it is filled
    ([[square(0, 0)], [square(1, 1)]], 1e-6, 2, [1, 1]),  # parts that touch at a corner
    ([[np.array([[0, 0], [0, 0], [1, 0], [1, 1], [0, 1], [0, 0]])]], 1e-6, 1, [1]),  # repeated vertices
    ([[square(0, 0)[:2]]], 1e-6, 0, []),
])
def test_union(polygons, tolerance, want, rings):
    got = outlines.union(polygons, tolerance)
    assert area(got) == pytest.approx(want, abs=0.2 * (tolerance > 0.01) + 1e-9)
    assert [len(p) for p in got] == rings


def test_random_polygons_cover_the_same_points():
    rng = np.random.default_rng(3)
    for _ in range(40):
        polygons = []
        for _ in range(10):
            turns, reach = np.sort(rng.random(7)) * 2 * np.pi, rng.random(7) + 0.3
            polygons.append([np.round(rng.random(2) * 4 + np.stack([np.cos(turns) * reach, np.sin(turns) * reach], 1), 2)])
        got = outlines.union(polygons, 1e-6)
        assert all(covered(p, polygons) == covered(p, got) for p in rng.random((100, 2)) * 6 - 1)


def test_tiles_give_the_same_outline(spark, monkeypatch):
    rows = [("a", [[square(x, y).tolist()] for y in range(6)]) for x in range(6)] + [("b", [[square(0, 0).tolist()]]), (None, [[square(3, 3).tolist()]]), ("none", None)]
    layer = spark.createDataFrame(rows, "g string, geometry array<array<array<array<double>>>>")
    for limit in (20_000, 30):
        monkeypatch.setattr(outlines, "TILE_VERTICES", limit)
        got = {r.g: r.geometry for r in outlines.dissolve(layer, ["g"]).collect()}
        assert area(got["a"]) == pytest.approx(36) and len(got["a"]) == len(got["a"][0]) == 1
        assert area(got["b"]) == area(got[None]) == pytest.approx(1) and got["none"] == []


def conic(lon, lat):
    """Texas North Central coordinates by the projection's forward formulas."""
    f = 1 / 298.257222101
    e = math.sqrt(f * (2 - f))
    m = lambda p: math.cos(p) / math.sqrt(1 - (e * math.sin(p)) ** 2)
    t = lambda p: math.tan(math.pi / 4 - p / 2) / ((1 - e * math.sin(p)) / (1 + e * math.sin(p))) ** (e / 2)
    p1, p2, p0 = (math.radians(d) for d in (32 + 8 / 60, 33 + 58 / 60, 31 + 40 / 60))
    n = math.log(m(p1) / m(p2)) / math.log(t(p1) / t(p2))
    r = lambda p: 6378137 * m(p1) / n * (t(p) / t(p1)) ** n
    a = n * math.radians(lon + 98.5)
    return 600_000 + r(math.radians(lat)) * math.sin(a), 2_000_000 + r(p0) - r(math.radians(lat)) * math.cos(a)


def test_conic_coordinates(spark):
    places = [(-98.5, 31 + 40 / 60), (-96.8, 32.78), (-97.3, 32.75), (-100.9, 33.9)]
    assert conic(*places[0]) == pytest.approx((600_000, 2_000_000), abs=1e-6)
    layer = spark.createDataFrame([(32138, [[[list(conic(*p)) for p in places]]])], "srid int, geometry array<array<array<array<double>>>>")
    got = shapes.align_crs(layer).first()
    # a ten-millionth of a degree is about a centimetre
    assert np.abs(np.array(got.geometry[0][0]) - places).max() < 1e-7 and got.srid == 4269
    with pytest.raises(Exception, match="unsupported srid 9"):
        shapes.align_crs(layer.selectExpr("9 AS srid", "geometry")).collect()


def test_features_name_their_own_fields(spark):
    shape = '"geometry":{"type":"Polygon","coordinates":[[[0,0,5],[1,0,5],[1,1,5],[0,0,5]]]}'
    rows = [('{"properties":{"N":101,"L":"One"},%s}' % shape, "N", "L"), ('{"properties":{"K":"007","M":null},%s}' % shape, "K", "M"),
            ('{"properties":{"K":"8"},"geometry":null}', "K", "M"), ("not json", "K", "M")]
    got = geojson.parse_features(spark.createDataFrame(rows, "feature string, id_field string, name_field string")).collect()
    assert [(r.id, r.name, r.geometry is None) for r in got] == [("101", "One", False), ("007", None, False), ("8", None, True), (None, None, True)]
    assert got[0].geometry[0][0][0] == [0, 0]


def test_zones_cover_what_their_pieces_cover(spark, small_dir):
    """A point over a metre from every border is in a zone exactly if it is in one of its pieces."""
    pieces = {}
    for r in geojson.parse_features(read_table(spark, small_dir, "zone_features")).where("geometry IS NOT NULL").collect():
        file = pieces.setdefault((r.file, r.srid), {})
        file.setdefault(r.id, []).extend([[np.array(ring) for ring in p] for p in r.geometry])
    zones = {(r.file, r.id): r for r in boundaries.import_zone_layers(spark, small_dir).collect()}
    assert set(zones) == {(file, zone) for (file, _), held in pieces.items() for zone in held}
    assert all(r.name == r.name.strip() and r.area_m2 > 0 for r in zones.values())
    rng = np.random.default_rng(4)
    checked = 0
    for (file, srid), held in pieces.items():
        if srid not in shapes.GEOGRAPHIC_SRIDS:
            continue
        for zone, polygons in held.items():
            ends = [(a, b) for p in polygons for ring in p for a, b in zip(ring, np.roll(ring, -1, 0))]
            a, b = (np.array(x) for x in zip(*ends))
            low, high = a.min(0) - 0.002, a.max(0) + 0.002
            for point in low + rng.random((40, 2)) * (high - low):
                along = np.clip(((point - a) * (b - a)).sum(1) / np.maximum(1e-30, ((b - a) ** 2).sum(1)), 0, 1)[:, None]
                if np.hypot(*(a + along * (b - a) - point).T).min() > 1.2e-5:
                    checked += 1
                    assert covered(point, polygons) == covered(point, zones[file, zone].geometry)
    assert checked > 500
