import re

from docketflow.llm.surrogates import _next, find, pseudonymise, replace_entities, surrogate

KEY = b"made up for the test"
# Personal data and credentials made up for the test.
TEXT = ("Call +1 (974) 555-3436, or write to Ann.34@mail7.example.com. Card 9807915762804490 from 97.51.17.173.\n"
        'token = "b44e15e09fd311c3cf3163b66d5a9875b883d8ce" Mrs. Anna Schmidt and Mr John met Г-н Иван Петров. Version 2.0, in 2024, 3.14.')


def test_surrogates_keep_type_and_format():
    out, n = replace_entities(TEXT, KEY)
    assert n == 8 == len(find(out)) and len(re.findall(r"\n", out)) == 1
    for (a, b, kind), (c, d, same) in zip(find(TEXT), find(out)):
        assert kind == same and TEXT[a:b] != out[c:d] and TEXT[a:b] not in out
    assert "@mail7.example.com" in out and out.endswith("Version 2.0, in 2024, 3.14.") and "Call +1 (" in out
    assert re.search(r"Г-н [А-Я][а-я]+ [А-Я][а-я]+\.", out)
    assert replace_entities(out, KEY)[0] != out
    assert surrogate("phone", "+1 974 555 3436", KEY).replace(" ", "") == re.sub(r"[ ()-]", "", surrogate("phone", "+1 (974) 555-3436", KEY))


def test_no_two_entities_share_a_surrogate():
    assert sorted(_next(i, 1000, KEY, "x") for i in range(1000)) == list(range(1000))
    assert all(_next(i, 1000, KEY, "x") != i for i in range(1000))
    old = [f"{a}.7.{b}.1" for a in range(100, 256, 5) for b in range(10, 100, 7)]
    assert len({surrogate("ip", x, KEY) for x in old}) == len(old)
    names = [f"Anna {x}" for x in ("Berg", "Bang", "Dorn")] + ["Eva Berg", "Anka Berg"]
    assert len({surrogate("person", x, KEY) for x in names}) == len(names)


def test_table(spark):
    rows = [(1, TEXT, 5), (2, None, 6), (3, "", 7), (4, "clean text, 12 words", 8), (4, "clean text, 12 words", 8)]
    got = pseudonymise(spark.createDataFrame(rows, "doc_id long, text string, n_replaced int"), KEY).collect()
    assert sorted((r.row.doc_id, r.n_replaced, r.row.n_replaced) for r in got) == [(1, 8, 5), (2, 0, 6), (3, 0, 7), (4, 0, 8), (4, 0, 8)]
    assert all(r.text == r.row.text for r in got if r.row.doc_id > 1)
