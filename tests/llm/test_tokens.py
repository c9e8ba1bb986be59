import random
import zlib

import numpy as np
import pytest

from docketflow.llm import grammar, packing
from docketflow.llm.tokens import read_vocabulary
from docketflow.session import new_output_dir


@pytest.fixture(scope="module")
def docs():
    """Texts made up for the test, with every kind of white space."""
    rng = random.Random(4)
    parts = ["the", "Straße", "isn't", "it's", "x1.5", "日本", "...", "a_b", "word", "words", "<|endoftext|>", "😀", "ó"]
    space = [" ", " ", " ", "  ", "\n", " \n\n ", "\t", " ", "　 ", "\x1c", "\x85\n", ""]
    rows = [(i, "".join(rng.choice(parts) + rng.choice(space[:7] if i % 3 else space) for _ in range(rng.randrange(0, 200)))) for i in range(200)]
    return rows + [(500, None), (501, ""), (502, "  \n"), (503, "  \n\n x"), (504, "many " * 20_000), (7, "again")]


@pytest.fixture(scope="module")
def expected(docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(read_vocabulary())
    tokenizer.encode_special_tokens = True
    return [(i, tokenizer.encode(text or "", add_special_tokens=False).ids) for i, text in docs]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_file_round_trip(spark, docs, expected, monkeypatch):
    monkeypatch.setattr(grammar, "SHARD_IDS", 20_000)
    path = new_output_dir(spark, "test_tokens")
    df = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, part int").repartition(3)
    grammar.write(df, path)
    got = grammar.read(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted(i for i, _ in docs)
    assert sorted((r.doc_id, r.n_tokens, bytes(r.ids)) for r in got) == sorted((i, len(x) + 1, np.array([*x, 2], "<u4").tobytes()) for i, x in expected)
    start = 0
    for r in got:
        assert r.start == start
        start += r.n_tokens


def test_compress_shrinks_and_expands():
    rng = np.random.default_rng(1)
    ids = rng.choice(np.array([5, 6, 7, 50256]), 20_000, p=[0.6, 0.2, 0.1, 0.1]).astype(np.uint16)
    sizes = np.array([0, 7000, 1, 12_999])
    rules, symbols, of = grammar.compress(ids, sizes)
    assert len(symbols) < len(ids) / 3 and of.sum() == len(symbols)
    assert (grammar.expand(rules, symbols, grammar.lengths(rules)) == ids).all()


def test_packing(spark, docs, expected, monkeypatch):
    monkeypatch.setattr(packing, "_PART_BYTES", 1 << 15)
    df = spark.createDataFrame([(i, t, 0) for i, t in docs if i != 7], "doc_id long, text string, key int").repartition(3)
    rows = packing.pack(df, length=64).collect()
    ids = {i: [*x, 0] for i, x in expected}
    covered, sequences = {}, {}
    for r in rows:
        assert r.doc_tokens == len(ids[r.doc_id]) and r.ids_crc32 == crc(ids[r.doc_id][r.start:r.start + r.length])
        covered.setdefault(r.doc_id, []).append((r.start, r.start + r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.offset + r.length))
    assert set(covered) == {i for i, _ in docs if i != 7}
    for spans, total in [*((s, len(ids[i])) for i, s in covered.items()), *((s, None) for s in sequences.values())]:
        spans.sort()
        assert spans[0][0] == 0 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
        assert spans[-1][1] == total if total else spans[-1][1] in (1, 2, 4, 8, 16, 32, 64)
    assert packing.pack(df.where("false")).count() == 0


def test_curve_visits_neighbours():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert(points, 3)
    assert sorted(keys) == list(range(512))
    walk = points[np.argsort(keys)]
    assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()
