import random
import re

import pytest

from docketflow.llm import similar


def brute_force(docs):
    sets = {}
    for i, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            x, y = sets[a], sets[b]
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                p, q = sorted((find(a), find(b)))
                root[q] = p
    return {i: (len(sets[i]), find(i)) for i in ids}


def made_up_docs(seed):
    """Texts invented for the test: copies edited more or less, around one shared passage."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(500)] + ["É", "ß"]
    line = [rng.choice(vocabulary) for _ in range(12)]
    docs = [(0, None), (1, ""), (2, "one two"), (3, "ONE  two"), (4, "one two three"), (5, " \n"), (6, "a b c d e"), (7, "a b c d e f")]
    for group in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([8, 20, 60, 150]))]
        for _ in range(90 if group == 0 else rng.randrange(1, 9)):
            words = list(base)
            for _ in range(rng.randrange(0, max(2, len(base) // 20))):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            if rng.random() < 0.3:
                words += line
            docs.append((len(docs), " ".join(words)))
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize("part", [50_000, 8])
def test_equals_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(similar, "_PART", part)
    docs = made_up_docs(1)
    df = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id long, text string, node int, root string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_texts(df).collect()}
    assert got == brute_force(docs)


def test_lists_are_dealt_anew_after_a_join_by_list(spark):
    """Else a join that Spark splits for skew leaves a long list in pieces, and links between them are lost."""
    some = spark.range(100).withColumnRenamed("id", "list")
    joined = some.join(some.hint("merge"), "list", "left_semi")
    plan = similar.whole_lists(joined).mapInArrow(lambda batches: batches, "list long")._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" in plan


def test_long_texts_near_the_threshold(spark):
    rng = random.Random(3)
    docs = []
    for words in (1000, 1100, 2500):
        base = [f"v{rng.randrange(10**6)}" for _ in range(words)]
        for edits in (0, 15, 20, 22, 24, 26, 30, 60):  # of each thousand words; the threshold lies within
            text = list(base)
            for i in rng.sample(range(words), edits * words // 1000):
                text[i] = f"u{rng.randrange(10**6)}"
            docs.append((len(docs), " ".join(text)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_texts(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == brute_force(docs)
    assert 3 < len({c for _, c in got.values()}) < len(docs)


def test_repeated_rows_and_empty_table(spark):
    schema = "doc_id long, text string"
    rows = similar.similar_texts(spark.createDataFrame([(5, "a b"), (5, "a b"), (None, "a b"), (None, None)], schema)).collect()
    assert sorted((r.n_shingles, r.component_id) for r in rows if r.n_shingles) == [(1, 5)] * 3
    assert similar.similar_texts(spark.createDataFrame([], schema)).count() == 0


def test_boundary_follows_the_lists():
    sizes = {n: 10 for n in range(1, 300)}
    assert similar.boundary(sizes, 0.1) < similar.boundary(sizes, 5) < similar.boundary(sizes, 20)
