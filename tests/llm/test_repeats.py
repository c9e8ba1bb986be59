import random
import re

from docketflow.llm.repeats import remove_repeats


def brute_force(docs, window):
    seen, out = {}, {}
    for i, text in sorted(docs, key=lambda d: d[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        drop = set()
        for s in range(len(words) - window + 1):
            if seen.setdefault(tuple(words[s:s + window]), (i, s)) != (i, s):
                drop.update(range(s, s + window))
        out[i] = (len(words), len(drop), " ".join(w for k, w in enumerate(words) if k not in drop))
    return out


def test_equals_brute_force(spark):
    # texts made up for the test: copies, shared passages, a passage repeated inside one text
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["é", "ß\x0b", "word."]
    passage = [rng.choice(vocabulary) for _ in range(9)]
    docs = [(0, None), (1, ""), (2, " \n "), (3, "short text"), (90, "a " * 40)]
    for i in range(4, 60):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(1, 60))]
        if i % 3 == 0:
            words[5:5] = passage
        if i % 12 == 0:
            words += passage
        docs.append((i, rng.choice([" ", "\n", "  "]).join(words)))
    docs += [(i + 100, t) for i, t in docs[10:20]]
    rng.shuffle(docs)
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, starts int, tie string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeats(df.repartition(5), window=6).collect()}
    assert got == brute_force(docs, 6)


def test_repeated_rows_and_empty_table(spark):
    schema = "doc_id long, text string"
    text = " ".join(f"v{i}" for i in range(30))
    rows = remove_repeats(spark.createDataFrame([(1, text), (1, text), (None, text)], schema)).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (1, 30), (1, 30)]
    assert remove_repeats(spark.createDataFrame([], schema)).count() == 0
