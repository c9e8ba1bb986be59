import random

from docketflow.llm import quality

WORDS = ["the", "court", "heard", "tenant", "and", "landlord", "about", "rent", "due", "in", "spring"]


def made_up(rng, good):
    """A text invented for the test: plain sentences, or junk of one of three kinds."""
    words = [rng.choice(WORDS) + rng.choice(["", "", "ing", "ed"]) for _ in range(rng.randrange(15, 60))]
    if good:
        return " ".join(words).capitalize() + "."
    kind = rng.randrange(3)
    return " ".join(w + "%%" for w in words) if kind == 0 else " ".join(words).upper() if kind == 1 else " ".join(w for w in words[:8] for _ in range(9))


def test_held_out_accuracy(spark):
    rng = random.Random(6)
    rows = [(made_up(rng, i % 4 > 0), int(i % 4 > 0)) for i in range(600)] + [("no label", None), (None, 0), ("", 0)]
    model = quality.fit(spark.createDataFrame(rows, "text string, label int"))
    asked = [(i, made_up(rng, i % 2 > 0), "x") for i in range(200)] + [(200, None, "x"), (201, "", "x"), (202, " \n", "x"), (203, "rent " * 400_000, "x")]
    got = {r.row["doc id"]: r.score for r in quality.score(spark.createDataFrame(asked, "`doc id` long, text string, score string"), model).collect()}
    assert len(got) == len(asked) and all(0 <= s <= 1 for s in got.values())
    assert sum((got[i] >= 0.7) == (i % 2 > 0) for i in range(200)) >= 190
    assert got[200] == got[201] == got[202]
    assert got[203] < 0.5


def test_temperature_softens_a_network_that_is_too_sure():
    import numpy as np
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 1))
    net = quality.Network(1)
    net.weights[:] = [np.array([[1.0, -1.0]]), np.zeros(2), np.array([9.0, -9.0]), np.zeros(1)]
    net.calibrate(x, (rng.random(400) < 1 / (1 + np.exp(-3 * x[:, 0]))).astype(int))
    assert 2 < net.temperature < 5


def test_nothing_learned(spark):
    model = quality.fit(spark.createDataFrame([], "text string, label int"))
    assert [r.score for r in quality.score(spark.createDataFrame([("a",), (None,)], "text string"), model).collect()] == [0.5, 0.5]
