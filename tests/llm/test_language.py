import random

from docketflow.llm import language

WORDS = {"en": ["the", "and", "there", "with", "nothing", "house"], "de": ["der", "und", "nicht", "straße", "haus", "mit"],
         "fr": ["le", "et", "avec", "être", "maison", "rien"]}


def made_up(rng, lang):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(12)).capitalize() + "."


def test_held_out_accuracy(spark):
    # sentences made up for the test
    rng = random.Random(1)
    train = [(made_up(rng, lang), lang) for lang in WORDS for _ in range(30)] + [(None, "en"), ("the", None), ("", "fr")]
    model = language.fit(spark.createDataFrame(train, "text string, lang string"))
    assert model.langs == ["de", "en", "fr"]
    asked = [(i, made_up(rng, lang), lang, 1) for i, lang in enumerate(list(WORDS) * 20)]
    # unseen words, whose character n-grams are known
    asked += [(100, "Straßenhaus nichts", "de", 1), (101, None, "und", 1), (102, "12 --- 3", "und", 1), (103, "", "und", 1)]
    got = language.identify(spark.createDataFrame(asked, "doc_id long, text string, score string, lang_pred int"), model).collect()
    assert len(got) == len(asked)
    assert all(r.lang_pred == r.row.score and 0 <= r.score <= 1 for r in got)


def test_nothing_learned(spark):
    model = language.fit(spark.createDataFrame([], "text string, lang string"))
    rows = language.identify(spark.createDataFrame([("word",)], "text string"), model).collect()
    assert [(r.lang_pred, r.score) for r in rows] == [("und", 0.0)]
