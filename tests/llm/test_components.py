import random

from docketflow.llm.components import components


def test_equals_union_find(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(40)] + [(1000, 50 + i) for i in range(30)] + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    links += [(7, 7), (-5, 300), (41, 40)]
    root = {n: n for link in links for n in link if link[0] != link[1]}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        if a != b:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    got = components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.root for r in got.collect()} == {n: find(n) for n in root}
    assert got.count() == len(root)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
