import random

import numpy as np

from docketflow.llm import jobs, ranking
from tests.oracle import assert_same


def test_equals_sql(spark, tmp_path, monkeypatch):
    # small tiles and blocks, so that every border is crossed
    monkeypatch.setattr(ranking, "BLOCK_TERMS", 60)
    monkeypatch.setattr(ranking, "DOCUMENTS", 7)
    monkeypatch.setattr(ranking, "ITEMS", 3)
    monkeypatch.setattr(ranking, "TERMS", 4)
    rng = random.Random(4)
    words = ["Court", "rent", "RENT", "filing", "ärger", "Ärger", "été", "x1", "1", "day-to-day", "a_b", " ", "tenant"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    docs = [(i, text(rng.randrange(40))) for i in range(120)]
    docs += [(200 + i, "rent court rent") for i in range(15)] + [(300, None), (301, ""), (302, "-- !!"), (303, "rent " * 3000)]
    items = [(i, text(12)) for i in range(12)] + [(20, None), (21, ""), (22, "unknown"), (23, "rent court"), (23, "rent court"), (24, "rent " * 50)]
    spark.createDataFrame(docs, "doc_id long, text string").repartition(5).toPandas().to_parquet(tmp_path / "documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").toPandas().to_parquet(tmp_path / "benchmark.parquet")
    assert_same(jobs.ranked_documents(spark, str(tmp_path)), jobs.RANKED_DOCUMENTS_SQL, str(tmp_path))


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "rent", "x"), (None, "rent", "x"), (5, "rent", "x"), (5, "rent", "x")], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(None, "rent", 1), (1, "Rent due", 2)], "item_id int, text string, doc_id int")
    got = ranking.rank_documents(docs, items, k=3).collect()
    assert sorted((r.item_id or 0, r.rank, r.doc_id) for r in got if r.rank < 3) == [(0, 1, None), (0, 2, None), (1, 1, None), (1, 2, None)]
    assert [r.doc_id for r in got if r.rank == 3] == [5, 5]
    assert ranking.rank_documents(docs.where("false"), items).count() == 0
    assert ranking.rank_documents(docs, items.where("false")).columns == ["item_id", "rank", "doc_id", "score"]


def test_sums_stay_exact():
    # weights whose products with the greatest impact pass 2**53
    row = {b"a": 1, b"b": 2}
    tile = ranking._Tile(0, [{b"a": 7_000_001, b"b": 3}], row, np.array([0, 2_001, 999]))
    assert len(tile.parts) > 1
    got = tile.scores(1, np.array([0, 0]), np.array([1, 2]), np.array([999_983, 999_979]))
    assert got[0, 0] == 7_000_001 * 2_001 * 999_983 + 3 * 999 * 999_979
