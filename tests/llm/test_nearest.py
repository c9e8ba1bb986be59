import random

import numpy as np
from pyspark.sql import functions as F

from docketflow.llm import nearest


def brute_force(rows, k):
    vectors = {}
    for i, v in rows:
        if i is not None and v is not None and None not in v:
            vectors[i] = min(v, vectors.get(i, v))
    out = set()
    for q, x in vectors.items():
        if q % 5 == 0:
            best = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in vectors.items() if i != q and len(x) == len(y))[:k]
            out |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(best)}
    return out


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 32)
    monkeypatch.setattr(nearest, "QUERIES", 7)
    rng = random.Random(2)
    rows = [(i, [int(rng.gauss(0, 40)) for _ in range(6)]) for i in range(150)]
    rows += [(200 + i, rows[3][1]) for i in range(20)] + [(3, rows[3][1]), (5, [0] * 6), (None, [1] * 6), (300, None), (301, [1, None, 2, 3, 4, 5]), (305, [1, 2]), (306, [3, 4]), (310, [])]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, values array<long>, score int").repartition(4)
    got = nearest.nearest(df, F.col("vec_id") % 5 == 0, 5).collect()
    assert {tuple(r) for r in got} == brute_force(rows, 5)
    assert len(got) == len(set(got))
    assert nearest.nearest(df.where("false"), F.lit(True)).count() == 0


def test_search_stops_early_and_keeps_the_best():
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((500, 16)) * 50).astype(np.int64)
    queries = vectors[:20] * 2
    a, b = nearest.search(queries, vectors, 3)
    score = queries @ vectors.T
    for q in range(20):
        assert set(np.argsort(-score[q], kind="stable")[:3]) <= set(b[a == q])
    assert len(a) < 20 * 100


def test_queries_sent_to_every_stripe_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 32)
    df = spark.range(400).selectExpr("id as vec_id", "array(id % 7, id % 11) as values")
    found = nearest.nearest(df, F.col("vec_id") % 5 == 0)
    assert len(found.collect()) == 80 * 5
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
