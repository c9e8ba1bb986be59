from docketflow.llm.licenses import find_licenses


def test_notices(spark):
    text = "Größe.\nLicensed under the Apache License, Version 2.0.\nThe end"
    rows = [(1, text), (2, "as LICENSED under,  the Apache license (version 2.0) says"), (3, "the License was under the table"), (4, None), (5, ""), (6, "x " * 5000 + "Released under the MIT License. Licensed under CC BY-NC 4.0."),
            (7, "Licensed under the new Apache License, Version 2.0."), (1, text)]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, license string")
    got = sorted(tuple(r) for r in find_licenses(df).collect())
    assert [(g[0], g[1]) for g in got] == [(1, "Apache-2.0"), (1, "Apache-2.0"), (2, "Apache-2.0"), (6, "CC-BY-NC-4.0"), (6, "MIT"), (7, "Apache-2.0")]
    assert got[0][2] == 1.0 and text[got[0][3]:got[0][4]] == "Licensed under the Apache License, Version 2.0"
    assert find_licenses(df.where("false")).count() == 0
