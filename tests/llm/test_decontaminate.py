import random

import corpus_pipeline
from docketflow.llm.decontaminate import find_items


def test_leaks(spark):
    # items and documents made up for the test
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(400)] + ["the", "of", "é"] * 60
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, text(rng.randrange(12, 60))) for i in range(30)] + [(30, ["three", "odd", "words"])]
    docs = [(i, " ".join(text(rng.randrange(0, 150)))) for i in range(200)]
    planted = {}
    for n, (i, words) in enumerate(items):
        before = text(rng.randrange(0, 80))
        words = list(words)
        if n % 3 == 0:
            words[0] = "changed"  # one of the outer words
        docs.append((1000 + i, " ".join([*before, *words, *text(20)]).upper().replace(" ", ", ")))
        planted[1000 + i] = (i, len(before))
    docs += [(2000, None), (2001, ""), (2002, "!!"), (1001, docs[-30][1])]
    benchmark = [(i, " ".join(w)) for i, w in items] + [(40, None), (41, "?"), (3, " ".join(items[3][1]))]
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, words string")
    got = find_items(df, spark.createDataFrame(benchmark, "item_id long, text string")).collect()
    assert {r.doc_id: (r.item_id, r.start) for r in got} == {d: p for d, p in planted.items() if d != 1030} and len(got) == 30
    assert all(r.similarity >= 0.8 and (r.similarity < 1) == (r.item_id % 3 == 0) for r in got)
    assert find_items(df.where("false"), spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_pipeline(spark, tmp_path):
    # documents made up for the test
    rng = random.Random(7)
    text = lambda n: " ".join(rng.choice(["the", "and", "other", "word", "house"]) + rng.choice("abcdefghij") for _ in range(n))
    leak, copy = text(40), text(90)
    rows = [(1, copy), (2, copy + " end"), (3, text(50) + " " + leak), (4, text(60) + " Ann.34@mail7.example.com"), (5, None), (6, "..."), (7, text(30)), (7, text(30)), (8, copy), (None, text(9))]
    rows.append(rows[3])
    docs = spark.createDataFrame([(i, t, "en" if i != 7 else None, "s", len(t or ""), 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long, root int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "root"]
        ids.append(sorted(r.doc_id or 0 for r in docs.collect()))
    assert ids == [[0, 1, 2, 3, 4, 4, 7, 7, 8], [0, 1, 3, 4, 7, 7], [0, 1, 4, 7, 7], [0, 1, 4, 7, 7]]
    assert not docs.where("text like '%Ann.34@%' or lang is null").count()
    assert corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().count() == 4
