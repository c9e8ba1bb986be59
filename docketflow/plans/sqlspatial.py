"""Equivalent SQL for point-in-polygon membership (DuckDB dialect), for tests.

Inside or on the boundary, by the even-odd rule over all rings, rings closed
implicitly.  The statements test every point against every edge, which is fine for
checking results on small tables.
"""


def edges_cte(name: str, where: str, extra: str = "") -> str:
    """CTE ``name`` of polygon edges (id, x1, y1, x2, y2 [, extra]) of boundaries rows matching ``where``."""
    cols = f", {extra}" if extra else ""
    return f"""{name}_p AS (SELECT id{cols}, unnest(geometry) AS poly FROM boundaries WHERE {where}),
{name}_r AS (SELECT id{cols}, unnest(poly) AS ring FROM {name}_p),
{name}_i AS (SELECT id{cols}, ring, unnest(range(1, len(ring) + 1)) AS i FROM {name}_r),
{name} AS (SELECT id{cols}, ring[i][1] AS x1, ring[i][2] AS y1, ring[(i % len(ring)) + 1][1] AS x2,
                  ring[(i % len(ring)) + 1][2] AS y2 FROM {name}_i)"""


def membership_cte(name: str, points: str, edges: str, extra: str = "") -> str:
    """CTE ``name`` (px, py, id [, extra]) of points of ``points`` (px, py) inside polygons of ``edges``."""
    cols = f", e.{extra}" if extra else ""
    return f"""{name} AS (SELECT p.px, p.py, e.id{cols} FROM {points} p, {edges} e
  GROUP BY p.px, p.py, e.id{cols}
  HAVING sum(CASE WHEN (e.y1 > p.py) <> (e.y2 > p.py)
                   AND p.px < e.x1 + (p.py - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) THEN 1 ELSE 0 END) % 2 = 1
      OR bool_or((e.x2 - e.x1) * (p.py - e.y1) - (e.y2 - e.y1) * (p.px - e.x1) = 0
                 AND p.px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                 AND p.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)))"""
