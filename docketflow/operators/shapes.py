"""Layer-wide shape jobs: coordinate alignment, simplification and publishers' attributes."""

from __future__ import annotations

import math
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from docketflow.operators import geometry as geo
from docketflow.session import stored

# Geographic systems treated as the same datum for mapping.
GEOGRAPHIC_SRIDS = (4269, 4326)
# Spherical Web Mercator.
WEB_MERCATOR = 3857
WEB_MERCATOR_RADIUS = 6378137.0
# Vertices are snapped to this many decimal places of a degree before matching.
SNAP_DECIMALS = 9


def _map_vertices(geom: Column, fn) -> Column:
    return F.transform(geom, lambda poly: F.transform(poly, lambda ring: F.transform(ring, lambda v: fn(v))))


class LambertConic:
    """A Lambert conformal conic projection with two standard parallels, inverted as column expressions.

    Angles are in degrees, the false origin in metres; the latitude comes from its series in the
    conformal latitude, exact to well below a millimetre.
    """

    def __init__(self, parallels: tuple[float, float], origin: tuple[float, float], false: tuple[float, float], radius: float, flattening: float):
        e2 = flattening * (2 - flattening)
        e = math.sqrt(e2)
        scale = lambda lat: math.cos(lat) / math.sqrt(1 - e2 * math.sin(lat) ** 2)
        shrink = lambda lat: math.tan(math.pi / 4 - lat / 2) * ((1 + e * math.sin(lat)) / (1 - e * math.sin(lat))) ** (e / 2)
        south, north, base = (math.radians(a) for a in (*parallels, origin[1]))
        self.cone = (math.log(scale(south)) - math.log(scale(north))) / (math.log(shrink(south)) - math.log(shrink(north)))
        self.reach = radius * scale(south) / (self.cone * shrink(south) ** self.cone)
        self.apex = self.reach * shrink(base) ** self.cone
        self.meridian, self.false = origin[0], false
        self.series = (e2 / 2 + 5 * e2 ** 2 / 24 + e2 ** 3 / 12 + 13 * e2 ** 4 / 360, 7 * e2 ** 2 / 48 + 29 * e2 ** 3 / 240 + 811 * e2 ** 4 / 11520,
                       7 * e2 ** 3 / 120 + 81 * e2 ** 4 / 1120, 4279 * e2 ** 4 / 161280)

    def to_degrees(self, x: Column, y: Column) -> Column:
        """[lon, lat] of a projected point in the northern hemisphere."""
        east, south = x - F.lit(self.false[0]), F.lit(self.apex + self.false[1]) - y
        conformal = F.lit(math.pi / 2) - 2 * F.atan(F.pow(F.hypot(east, south) / self.reach, F.lit(1 / self.cone)))
        lat = conformal
        for n, factor in enumerate(self.series, 1):
            lat = lat + F.lit(factor) * F.sin(2 * n * conformal)
        return F.array(F.degrees(F.atan2(east, south)) / self.cone + F.lit(self.meridian), F.degrees(lat))


# Projected systems by code: NAD83 / Texas North Central.
CONICS = {32138: LambertConic((32 + 8 / 60, 33 + 58 / 60), (-98.5, 31 + 40 / 60), (600_000.0, 2_000_000.0), 6_378_137.0, 1 / 298.257222101)}


def align_crs(layer: DataFrame, target_srid: int = 4269, geom: str = "geometry", srid: str = "srid") -> DataFrame:
    """Bring every polygon to the geographic system ``target_srid``.

    Geographic codes 4269 and 4326 are taken as equal; Web Mercator (3857) and the conic systems in
    ``CONICS`` are inverted in closed form.  Any other code stops the job with an error rather than mixing
    systems in a spatial join.
    """
    s = F.col(srid)
    r = F.lit(WEB_MERCATOR_RADIUS)
    from_mercator = _map_vertices(F.col(geom), lambda v: F.array(
        F.degrees(v[0] / r), F.degrees(F.lit(2.0) * F.atan(F.exp(v[1] / r)) - F.lit(math.pi / 2))))
    aligned = F.when(s.isin(*GEOGRAPHIC_SRIDS), F.col(geom)).when(s == WEB_MERCATOR, from_mercator)
    for code, conic in CONICS.items():
        aligned = aligned.when(s == code, _map_vertices(F.col(geom), lambda v, conic=conic: conic.to_degrees(v[0], v[1])))
    aligned = aligned.otherwise(F.raise_error(F.concat(F.lit("unsupported srid "), s.cast("string"))))
    return layer.withColumn(geom, aligned).withColumn(srid, F.lit(target_srid))


def snap(col: Column) -> Column:
    return F.round(col, SNAP_DECIMALS)


def clean_rings(geom: str) -> Column:
    """The polygons with every ring closed and without vertices that repeat the one before."""
    def clean(ring):
        verts = F.filter(ring, lambda v, i: (i == 0) | (v != F.get(ring, i - 1)))
        return F.when((F.size(verts) > 0) & (F.get(verts, F.lit(0)) != F.element_at(verts, -1)),
                      F.concat(verts, F.slice(verts, 1, 1))).otherwise(verts)
    return F.transform(geom, lambda polygon: F.transform(polygon, clean))


# ---------------------------------------------------------------------------
# Simplification

@F.pandas_udf(ArrayType(DoubleType()))
def _weights(lines: pd.Series) -> pd.Series:
    """How much each point of a line matters: the area of its triangle when its turn comes to go.

    The smallest triangle goes first, and its neighbours' triangles are measured anew.  No point weighs less than one
    that went before it; the ends weigh infinitely much.
    """

    def weigh(line: np.ndarray) -> np.ndarray:
        x, y = np.stack(line).T
        n = len(x)
        weight = np.full(n, np.inf)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        area = lambda i: abs((x[before[i]] - x[i]) * (y[after[i]] - y[i]) - (x[after[i]] - x[i]) * (y[before[i]] - y[i])) / 2
        now = {i: area(i) for i in range(1, n - 1)}
        heap = [(a, i) for i, a in now.items()]
        heapify(heap)
        least = 0.0
        while heap:
            size, i = heappop(heap)
            if now.get(i) != size:
                continue
            weight[i] = least = max(least, size)
            del now[i]
            after[before[i]], before[after[i]] = after[i], before[i]
            for j in (before[i], after[i]):
                if j in now:
                    now[j] = area(j)
                    heappush(heap, (now[j], j))
        return weight

    return lines.map(weigh)


def simplify(layer: DataFrame, keys: list[str], keep: float = 0.2, geom: str = "geometry",
             group: str | list[str] | None = "layer") -> DataFrame:
    """Drop about (1 - keep) of the removable vertices of each layer (or ``group``), the least
    telling first (Visvalingam and Whyatt's measure).

    Borders are cut into lines where the polygons that use a vertex see different neighbours and where a ring
    starts.  Each line is simplified once for all polygons that share it, so neighbours still fit.  Its ends
    stay, and every ring keeps at least three vertices.
    """
    group = [group] if isinstance(group, str) else list(group or [])
    ring = [*keys, "part", "ring"]
    more = [g for g in group if g not in keys]
    r = geo.rings(layer, keys + more, geom).where(F.size("verts") > 0)
    r = r.withColumn("verts", F.transform("verts", lambda v: F.array(snap(v[0]), snap(v[1]))))
    # without the closing vertex
    r = r.withColumn("verts", F.when((F.size("verts") > 1) & (F.col("verts")[0] == F.element_at("verts", -1)), F.slice("verts", 1, F.size("verts") - 1)).otherwise(F.col("verts")))
    near = F.expr("transform(sequence(0, size(verts) - 1), i -> struct(i AS seq, verts[i] AS at, "
                  "array_sort(array(verts[(i + size(verts) - 1) % size(verts)], verts[(i + 1) % size(verts)])) AS beside))")
    v = r.select(*ring, *more, F.inline(near))
    fixed = v.groupBy(*group, "at").agg(((F.min("beside") != F.max("beside")) | (F.min("seq") == 0)).alias("fixed")).where("fixed").drop("fixed")
    pins = v.join(fixed, [*group, "at"]).groupBy(*ring).agg(F.array_sort(F.collect_list("seq")).alias("pins"))
    line = F.expr("transform(pins, (p, i) -> slice(concat(verts, array(verts[0])), p + 1, coalesce(get(pins, i + 1), size(verts)) - p + 1))")
    # a ring of one line needs two points besides its start, one of two lines needs one besides their ends
    lines = r.join(pins, ring).select(*ring, *more, F.greatest(F.lit(0), 3 - F.size("pins")).alias("need"), F.posexplode(line).alias("place", "line"))
    lines = lines.withColumn("shared", F.least("line", F.reverse("line")))
    weighed = lines.groupBy(*group, "shared").agg(F.max("need").alias("need")).withColumn("weights", _weights("shared"))
    weighed = stored(weighed)
    inner = weighed.select(*group, F.explode(F.slice("weights", 2, F.size("weights") - 2)).alias("w"))
    cut = inner.groupBy(*group).agg(F.percentile_approx("w", 1.0 - keep, 10000).alias("cut"))
    weighed = (weighed.join(cut, group, "left") if group else weighed.crossJoin(cut)).withColumn("cut", F.coalesce("cut", F.lit(0.0)))
    # the ends come first in this order
    least = F.get(F.sort_array("weights", asc=False), F.col("need") + 1)
    left = weighed.select(*group, "shared", F.filter("shared", lambda _, i: (F.col("weights")[i] > F.col("cut")) | ((F.col("need") > 0) & (F.col("weights")[i] >= least))).alias("left"))
    lines = lines.join(left, [*group, "shared"]).withColumn("left", F.when(F.col("line") == F.col("shared"), F.col("left")).otherwise(F.reverse("left")))
    done = lines.groupBy(*ring).agg(F.array_sort(F.collect_list(F.struct("place", "left"))).alias("lines"))
    points = F.flatten(F.transform("lines", lambda s: F.slice(s["left"], 1, F.size(s["left"]) - 1)))
    done = done.select(*ring, points.alias("verts")).withColumn("verts", F.concat("verts", F.slice("verts", 1, 1)))
    return reassemble(done, keys, layer, geom)


def reassemble(ring_rows: DataFrame, keys: list[str], layer: DataFrame, geom: str = "geometry") -> DataFrame:
    """Rebuild the geometry column from (keys, part, ring, verts) rows, keeping the
    other columns of ``layer``."""
    polys = ring_rows.groupBy(*keys, "part").agg(
        F.array_sort(F.collect_list(F.struct("ring", "verts"))).alias("_rs"))
    polys = polys.select(*keys, "part", F.transform("_rs", lambda s: s["verts"]).alias("_poly"))
    rows = polys.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("part", "_poly"))).alias("_ps"))
    rows = rows.select(*keys, F.transform("_ps", lambda s: s["_poly"]).alias(geom))
    return layer.drop(geom).join(rows, keys)


def standardize_layer(layer: DataFrame, id_col: str, name_col: str, id_prefix: str = "",
                      name_suffixes: tuple[str, ...] = (), name_overrides: dict[str, str] | None = None) -> DataFrame:
    """Map a publisher's boundary attributes to ``id`` and ``name``.

    The id gets ``id_prefix``; each listed suffix found at the end of a name is removed
    in turn and the name trimmed; ``name_overrides`` then replaces whole names.
    """
    name = F.col(name_col)
    for suffix in name_suffixes:
        name = F.when(name.endswith(suffix), F.expr(f"substring({name_col}, 1, length({name_col}) - {len(suffix)})")
                      ).otherwise(name) if suffix else name
    name = F.trim(name)
    if name_overrides:
        mapping = F.create_map(*[x for k, v in name_overrides.items() for x in (F.lit(k), F.lit(v))])
        name = F.coalesce(F.element_at(mapping, name), name)
    others = [c for c in layer.columns if c not in (id_col, name_col, "id", "name")]
    return layer.select(F.concat(F.lit(id_prefix), F.col(id_col).cast("string")).alias("id"), name.alias("name"), *others)
