import random

from docketflow.llm import divergence, jobs
from tests.oracle import assert_same


def test_equals_sql_over_many_spills(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(divergence, "_HELD", 40)
    monkeypatch.setattr(divergence, "_PIECE", 3)
    monkeypatch.setattr(divergence, "_CELLS", 20)
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("rent", "Court", "été", "ÄB", "zu") for b in "abcdefghijklmnop"]
    docs = []
    for i in range(700):
        lang, source = rng.choice(["en", "en", "en", "fr", None]), rng.choice(["s1", "s1", "s2", "s3", None, "Ω"])
        chosen = words if source != "s1" else words[:20]
        docs.append((" ".join(rng.choice(chosen) for _ in range(rng.randrange(30))) + " 12-x", lang, source))
    docs += [(None, "en", "empty"), ("", "en", "empty"), ("one two", "de", "few"), (None, "de", "none")]
    spark.createDataFrame(docs, "text string, lang string, source string").toPandas().to_parquet(tmp_path / "documents.parquet")
    got = jobs.source_divergence(spark, str(tmp_path))
    assert_same(got, jobs.SOURCE_DIVERGENCE_SQL, str(tmp_path))
    pairs = {(r.lang, r.source, r.item): r.value for r in got.where("part = 'pair'").collect()}
    assert pairs[("de", "few", "none")] == 0 and pairs[("en", "s1", "empty")] == pairs[("en", "empty", "s1")] > 0


def test_no_rows(spark):
    none = spark.createDataFrame([], "text string, lang string, source string, item int, value string")
    assert divergence.audit(none).collect() == []


def test_large_counts_stay_exact():
    import numpy as np
    n, total = np.array([0, 10**12]), np.array([3 * 10**12, 3 * 10**12])
    assert divergence._shares(n, total).tolist() == [1 + 10**9 * 5 // (3 * 10**12), 1 + 10**9 * (10**12 + 5) // (3 * 10**12)]
