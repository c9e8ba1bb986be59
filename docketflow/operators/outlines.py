"""Union of polygons into one outline per group.

The edges of a group's polygons are cut wherever they meet.  A vertex that lies within a small tolerance of
an edge cuts it too, so borders drawn with different vertices fall together.  Of all pieces only those
with ground on exactly one side belong to the outline; they are chained into shells and holes.

A group with very many vertices is first dissolved tile by tile, so no task holds more than a tile's
polygons or the outlines of the tiles.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow.operators.joins import join_same

#: Distance within which a vertex is on an edge: about 0.2 metres, for coordinates in degrees and in metres.
DEGREES = 2e-6
METRES = 0.2
#: Vertices of a group that are dissolved in one go.
TILE_VERTICES = 20_000
#: Numbers compared at a time.
_CELLS = 1 << 21


def _near(a: np.ndarray, b: np.ndarray, points: np.ndarray, tolerance: float) -> np.ndarray:
    """(edge, point) pairs where a point lies on an edge a-b, but not at its ends."""
    found = []
    low, high = np.minimum(a, b) - tolerance, np.maximum(a, b) + tolerance
    step = max(1, _CELLS // max(1, len(points)))
    for first in range(0, len(a), step):
        part = slice(first, first + step)
        i, j = np.nonzero(((points >= low[part, None]) & (points <= high[part, None])).all(2))
        i += first
        along, at = b[i] - a[i], points[j] - a[i]
        length = np.hypot(*along.T)
        off = np.abs(along[:, 0] * at[:, 1] - along[:, 1] * at[:, 0]) / length
        ends = np.minimum(np.hypot(*at.T), np.hypot(*(points[j] - b[i]).T))
        keep = (off <= tolerance) & (ends > tolerance) & ((along * at).sum(1) > 0) & ((along * at).sum(1) < length ** 2)
        found.append(np.stack([i[keep], j[keep]], 1))
    return np.concatenate(found) if found else np.zeros((0, 2), int)


def _crossings(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of edges that cross inside both, and the points where they do."""
    pairs, points = [], []
    low, high = np.minimum(a, b), np.maximum(a, b)
    step = max(1, _CELLS // max(1, len(a)))
    for first in range(0, len(a), step):
        part = slice(first, first + step)
        i, j = np.nonzero(((low <= high[part, None]) & (high >= low[part, None])).all(2))
        i, j = (x[i + first < j] for x in (i + first, j))
        d, e, gap = b[i] - a[i], b[j] - a[j], a[j] - a[i]
        cross = d[:, 0] * e[:, 1] - d[:, 1] * e[:, 0]
        with np.errstate(divide="ignore", invalid="ignore"):
            t = (gap[:, 0] * e[:, 1] - gap[:, 1] * e[:, 0]) / cross
            u = (gap[:, 0] * d[:, 1] - gap[:, 1] * d[:, 0]) / cross
        keep = (cross != 0) & (t > 0) & (t < 1) & (u > 0) & (u < 1)
        pairs.append(np.stack([i[keep], j[keep]], 1))
        points.append(a[i[keep]] + t[keep, None] * d[keep])
    return (np.concatenate(pairs), np.concatenate(points)) if pairs else (np.zeros((0, 2), int), np.zeros((0, 2)))


def _joined(points: np.ndarray, tolerance: float) -> np.ndarray:
    """For each point, the first one within the tolerance of it."""
    first = np.arange(len(points))
    order = np.argsort(points[:, 0], kind="stable")
    x = points[order, 0]
    end = np.searchsorted(x, x + tolerance, "right")
    for k in np.flatnonzero(end - np.arange(len(x)) > 1):
        near = order[k:end[k]]
        near = near[np.hypot(*(points[near] - points[order[k]]).T) <= tolerance]
        first[near] = np.minimum(first[near], first[near].min())
    return first


def _cut(points: np.ndarray, edges: np.ndarray, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """The same edges (pairs of point numbers) cut where they meet, with the points added for it."""
    for _ in range(8):
        first = _joined(points, tolerance)
        edges = first[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
        used = np.unique(edges)
        a, b = points[edges[:, 0]], points[edges[:, 1]]
        near = _near(a, b, points[used], tolerance)
        cuts = np.stack([near[:, 0], used[near[:, 1]]], 1) if len(near) else near
        if not len(cuts):
            pairs, met = _crossings(a, b)
            # edges with a common end meet there and nowhere else
            apart = np.array([not set(edges[i]) & set(edges[j]) for i, j in pairs], bool)
            pairs, met = pairs[apart], met[apart]
            if not len(pairs):
                break
            new = len(points) + np.arange(len(met))
            points = np.concatenate([points, met])
            cuts = np.concatenate([np.stack([pairs[:, 0], new], 1), np.stack([pairs[:, 1], new], 1)])
        # each edge's points in order along it, from its start to its end
        edge = np.concatenate([np.arange(len(edges)), cuts[:, 0], np.arange(len(edges))])
        point = np.concatenate([edges[:, 0], cuts[:, 1], edges[:, 1]])
        place = np.concatenate([np.full(len(edges), -np.inf), ((points[cuts[:, 1]] - a[cuts[:, 0]]) * (b - a)[cuts[:, 0]]).sum(1), np.full(len(edges), np.inf)])
        order = np.lexsort((place, edge))
        edge, point = edge[order], point[order]
        inner = edge[1:] == edge[:-1]
        edges = np.stack([point[:-1][inner], point[1:][inner]], 1)
    return points, edges


def _outline_edges(points: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The edges with ground on one side only, turned so that it lies on the left.

    ``edges`` have their own polygon on the left.  How many polygons cover the ground beside an edge follows from
    the edges that a ray from its middle meets.
    """
    turned = edges[:, 0] > edges[:, 1]
    pieces, which = np.unique(np.where(turned[:, None], edges[:, ::-1], edges), axis=0, return_inverse=True)
    net = np.bincount(which.ravel(), np.where(turned, -1, 1), len(pieces)).astype(int)
    pieces, net = pieces[net != 0], net[net != 0]
    a, b = points[pieces[:, 0]], points[pieces[:, 1]]
    middle = (a + b) / 2
    steep = np.abs(b - a)[:, 1] >= np.abs(b - a)[:, 0]
    kept = []
    for along, chosen in ((0, np.flatnonzero(steep)), (1, np.flatnonzero(~steep))):
        across = 1 - along
        # +1 where the edge's left side is the one that the ray comes from
        side = np.sign(b[:, 1] - a[:, 1]) if along == 0 else np.sign(a[:, 0] - b[:, 0])
        step = max(1, _CELLS // max(1, len(pieces)))
        for first in range(0, len(chosen), step):
            e = chosen[first:first + step]
            level = middle[e, across][:, None]
            with np.errstate(divide="ignore", invalid="ignore"):
                met = a[:, along] + (level - a[:, across]) * (b - a)[:, along] / (b - a)[:, across]
            ahead = ((a[:, across] <= level) != (b[:, across] <= level)) & (met > middle[e, along][:, None])
            ahead[np.arange(len(e)), e] = False
            beyond = (ahead * (side * net)).sum(1)
            before = beyond + side[e] * net[e]
            border = (before > 0) != (beyond > 0)
            left = (before > 0) == (side[e] > 0)
            kept.append(np.where(left[:, None], pieces[e], pieces[e][:, ::-1])[border])
    return np.concatenate(kept)


def _rings(points: np.ndarray, edges: np.ndarray) -> list[np.ndarray]:
    """Chain edges into closed rings that pass no point twice."""
    onward = defaultdict(list)
    for start, end in edges.tolist():
        onward[start].append(end)
    angle = lambda p, q: np.arctan2(*(points[q] - points[p])[::-1])
    rings = []
    for start in list(onward):
        while onward[start]:
            path, place = [start], {start: 0}
            while onward[path[-1]]:
                now = path[-1]
                ends = onward[now]
                if len(ends) > 1 and len(path) > 1:
                    back = angle(now, path[-2])
                    ends.sort(key=lambda q: -((back - angle(now, q)) % (2 * np.pi)))
                step = ends.pop()
                if step in place:
                    # close a ring here and go on from this point
                    at = place[step]
                    rings.append(points[path[at:] + [step]])
                    for p in path[at + 1:]:
                        del place[p]
                    path = path[:at + 1]
                else:
                    place[step] = len(path)
                    path.append(step)
    return rings


def _area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return float(x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2


def _inside(point: np.ndarray, ring: np.ndarray) -> bool:
    a, b = ring[:-1], ring[1:]
    spans = (a[:, 1] > point[1]) != (b[:, 1] > point[1])
    a, b = a[spans], b[spans]
    return bool((a[:, 0] + (point[1] - a[:, 1]) * (b - a)[:, 0] / (b - a)[:, 1] > point[0]).sum() % 2)


def union(polygons: list[list[np.ndarray]], tolerance: float) -> list[list[list[list[float]]]]:
    """The ground that any of the polygons covers, as polygons (shell first, then its holes).

    Rings may be open, may repeat vertices and may run either way.
    """
    points, edges, n = [], [], 0
    for polygon in polygons:
        for number, ring in enumerate(polygon):
            if len(ring) < 3:
                continue
            forward = _area(np.concatenate([ring, ring[:1]])) > 0
            ring = ring if forward == (number == 0) else ring[::-1]
            points.append(ring)
            edges.append(np.stack([np.arange(len(ring)), np.roll(np.arange(len(ring)), -1)], 1) + n)
            n += len(ring)
    if not points:
        return []
    places, numbers = np.unique(np.concatenate(points), axis=0, return_inverse=True)
    places, cut = _cut(places, numbers.ravel()[np.concatenate(edges)], tolerance)
    if not len(cut):
        return []
    found = [(ring, _area(ring)) for ring in _rings(places, _outline_edges(places, cut))]
    # slivers narrower than the tolerance are gaps between borders that should be one
    found = [(ring, area) for ring, area in found if 2 * abs(area) > tolerance * np.hypot(*np.diff(ring, axis=0).T).sum()]
    shells = sorted(((area, ring) for ring, area in found if area > 0), key=lambda s: (s[0], s[1][0].tolist()))
    out = [[ring.tolist()] for _, ring in shells]
    for ring, area in found:
        if area < 0:
            around = next((i for i, (_, shell) in enumerate(shells) if _inside((ring[0] + ring[1]) / 2, shell)), None)
            if around is not None:
                out[around].append(ring.tolist())
    return out


def dissolve(layer: DataFrame, groups: list[str], tolerance: float | Column = DEGREES, geom: str = "geometry") -> DataFrame:
    """One row per ``groups`` with the union of its polygons.

    Ground covered twice counts once, holes and separate parts stay, and borders inside a group vanish, also where
    neighbours have different vertices.  ``tolerance`` is in the layer's own unit.  Groups without ground get an
    empty geometry.  Rings that cross themselves count by the way they run.
    """
    tolerance = tolerance if isinstance(tolerance, Column) else F.lit(float(tolerance))
    polygons = layer.select(*groups, tolerance.alias("_t"), F.explode_outer(geom).alias("_p")).distinct()  # copies add nothing
    x, y = (F.get(F.get(F.get("_p", F.lit(0)), F.lit(0)), F.lit(i)) for i in (0, 1))
    polygons = polygons.withColumns({"_x": x, "_y": y})
    size = F.coalesce(F.aggregate("_p", F.lit(0), lambda n, ring: n + F.size(ring)), F.lit(0))
    extent = polygons.groupBy(*groups).agg(F.ceil(F.sqrt(F.sum(size) / TILE_VERTICES)).alias("_n"), F.min("_x").alias("_x0"), F.max("_x").alias("_x1"),
                                           F.min("_y").alias("_y0"), F.max("_y").alias("_y1"))
    tile = lambda v: F.coalesce(F.floor(F.col("_n") * (F.col(f"_{v}") - F.col(f"_{v}0")) / (F.col(f"_{v}1") - F.col(f"_{v}0") + 1e-9)), F.lit(0)).alias(f"_t{v}")
    tiled = join_same(polygons, extent, groups).select(*groups, "_t", "_p", (F.col("_n") > 1).alias("_many"), tile("x"), tile("y"))

    def outline(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = union([[np.array([v.tolist() for v in ring], float).reshape(-1, 2) for ring in p] for p in rows["_p"] if p is not None], rows["_t"].iloc[0])
        return rows.head(1).drop(columns=["_p"]).assign(**{geom: [found]})

    kinds = lambda df, names: ", ".join(f"`{n}` {df.schema[n].dataType.simpleString()}" for n in names)
    shape = f"`{geom}` array<array<array<array<double>>>>"
    parts = tiled.groupBy(*groups, "_tx", "_ty").applyInPandas(outline, f"{kinds(tiled, [*groups, '_t', '_many', '_tx', '_ty'])}, {shape}")
    whole = parts.where("not _many").select(*groups, geom)
    rest = parts.where("_many").select(*groups, "_t", F.explode_outer(geom).alias("_p"))
    rest = rest.groupBy(*groups).applyInPandas(outline, f"{kinds(rest, [*groups, '_t'])}, {shape}")
    return whole.unionByName(rest.select(*groups, geom))
