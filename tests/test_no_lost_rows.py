"""Rows that must not be lost or mismatched; all inputs are made up for the test."""

import json

import pytest

from docketflow.operators import schools, spatial
from docketflow.plans import boundaries
from docketflow.session import new_output_dir
from docketflow.streaming import report_intake


def square(x, y, size=1):
    x, y, size = float(x), float(y), float(size)
    return [[[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]]


def test_more_rows_than_public_ids_fail(spark):
    rows = spark.range(3).selectExpr("'elementary' as level", "'zone' as source", "cast(id as string) as id")
    assert schools.shuffled_ids(rows, ranges={"elementary": (1, 3, "E")}).count() == 3
    with pytest.raises(Exception, match="more rows than public ids"):
        schools.shuffled_ids(rows, ranges={"elementary": (1, 2, "E")}).collect()


def test_any_part_of_a_polygon_may_intersect(spark):
    schema = "id string, geometry array<array<array<array<double>>>>"
    layer = spark.createDataFrame([("second part inside", [square(50, 50), square(2, 2)]), ("apart", [square(60, 60)]), ("around", [square(-50, -50), square(18, 18, 9)])], schema)
    region = spark.createDataFrame([("r", [square(0, 0, 10), square(20, 20)])], schema).withColumnRenamed("id", "rid")
    got = spatial.polygons_intersecting(layer, region, "id", "rid", cell=1.0).collect()
    assert {r.id for r in got} == {"second part inside", "around"}


def test_missing_names_and_flat_rings_are_kept(spark, tmp_path):
    schema = "layer string, vintage int, id string, name string, srid int, geometry array<array<array<array<double>>>>"
    rows = [("place", 2020, "1", None, 4269, [square(0, 0)]), ("place", 2020, "2", "flat", 4269, [[[[1.0, 1.0], [1.0, 1.0]]]]), ("place", 2020, "3", "none", 4269, [])]
    layer = spark.createDataFrame(rows, schema)
    layer.write.parquet(str(tmp_path / "boundaries.parquet"))
    features = {r.id: json.loads(r.feature) for r in boundaries.feature_json(layer).collect()}
    assert features["1"]["properties"] == {"id": "1", "name": None}
    areas = {r.id: r.area_m2 for r in boundaries.layer_areas(spark, str(tmp_path)).collect()}
    assert areas["1"] > 1e9 and areas["2"] == areas["3"] == 0


def test_report_in_two_files(spark):
    cells = ", ".join(f"{c} string" for c in [*report_intake.VALUES, "pl_first_name", "pl_middle_name", "pl_last_name", "df_first_name", "df_middle_name", "df_last_name"])
    schema = f"source_file string, source_row long, case_number string, {cells}"
    row = lambda n, name: ("a.xlsx", n, "C1", "JP 1", "1/2/2024", None, None, "5", "Ann", None, name, "Bob", None, "Berg")
    root = new_output_dir(spark, "test_two_files")
    for part in ([row(2, "Ash"), row(3, "Birch")], [row(4, "Cedar"), row(2, "Ash")]):
        spark.createDataFrame(part, schema).write.mode("append").parquet(f"{root}/in")
        report_intake.run(spark, f"{root}/in", spark.createDataFrame(part, schema).schema, f"{root}/check", f"{root}/out")
    got = report_intake.result(spark, f"{root}/out").collect()
    assert [r.num_plaintiffs for r in got] == [3]


def test_mended_rings(spark):
    a, b, c, d = [0.0, 0.0], [2.0, 0.0], [2.0, 2.0], [0.0, 2.0]
    shapes = {  # name: (stored ring, mended ring, valid)
        "sound": ([a, b, c, d, a], [a, b, c, d, a], True),
        "open": ([a, b, c, d], [a, b, c, d, a], True),
        "repeated vertex": ([a, b, b, b, c, d, a, a], [a, b, c, d, a], True),
        "crossing": ([a, c, b, d, a], [a, c, b, d, a], False),
        "no extent": ([a, a, a], [a], False),
    }
    rows = [("zone", name, [[ring]]) for name, (ring, _, _) in shapes.items()]
    rows += [("zone", "sound", [[[a, b, c, a]]]), (None, None, None), ("zone", "empty", [])]  # a repeated key, and rows without outline
    schema = "layer string, id string, geometry array<array<array<array<double>>>>"
    got = boundaries.mend(spark.createDataFrame(rows, schema))
    found = {(r.id, len(r.geometry[0][0]) if r.geometry else None): (r.geometry, r.repaired, r.valid) for r in got.collect()}
    assert len(found) == len(rows)
    for name, (ring, mended, valid) in shapes.items():
        assert found[name, len(mended)] == ([[mended]], ring != mended, valid)
    assert found[None, None] == (None, False, True) and found["empty", None] == ([], False, True)
    assert boundaries.mend(got.select("layer", "id", "geometry")).where("repaired").count() == 0
