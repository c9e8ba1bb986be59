"""Jobs over a small region made up for the test, with results worked out by hand.

Two tracts lie side by side; the council area covers the west one and half of the east one.
"""


import pytest

from docketflow.plans import boundaries, census, feeds

WEST, MIDDLE, EAST = -97.0, -96.5, -96.0
AREAS = [("tract", "T1", "West", WEST, MIDDLE), ("tract", "T2", "East", MIDDLE, EAST), ("council", "C1", "Council", WEST, -96.25),
         ("zip", "75002", "75002", WEST, EAST), ("place", "P1", "Allen ", WEST, MIDDLE), ("county", "90101", "County", WEST, EAST),
         ("elementary", "E7", "Oak School", WEST, MIDDLE), ("school_district", "D1", "West ISD", WEST, MIDDLE), ("school_district", "D2", "East ISD", MIDDLE, EAST)]
FILINGS = [("c1", "A", "2020-01-05", "JP 1-1", -96.8, 32.5, "1 OAK ST, ALLEN, TX 75002", "100"), ("c2", "A", "2020-01-20", "JP 1-1", -96.8, 32.6, "1 OAK ST, ALLEN, TX 75002", "300"),
           ("c3", "B", "1/9/2020", "PCT 2", -96.2, 32.5, "2 ELM ST, PLANO, TX 75023", None), ("c4", "C", "2020-02-01", None, None, None, "3 FIR ST, PLANO, TX 75024-1234", None),
           ("old", "A", "2016-12-31", "JP 1-1", -96.8, 32.5, "1 OAK ST, ALLEN, TX 75002", "100")]
ESTIMATES = {"tot_pop": (100, 200), "pop_u18": (10, 20), "med_inc": (50, 70), "med_rent": (1000, 2000), "his_pop": (10, 20), "wh_pop": (20, 40), "bl_pop": (30, 60), "as_pop": (4, 8),
             "rohh": (40, 40), "thh": (50, 100), "pop_bp": (10, 60), "bp_u18": (5, 10), "med_val": (100, -666666666), **{f"rcb{i}": (1, 1) for i in range(1, 6)}}


@pytest.fixture(scope="module")
def region(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("region")
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))
    square = lambda a, b: [[[[a, 32.0], [b, 32.0], [b, 33.0], [a, 33.0], [a, 32.0]]]]
    write("boundaries", [(layer, 2020, i, name, 4269, square(a, b)) for layer, i, name, a, b in AREAS],
          "layer string, vintage int, id string, name string, srid int, geometry array<array<array<array<double>>>>")
    write("county_filings", [(*f[:7], "TENANT", "OWNER", "9 A ST", f[7], None) for f in FILINGS],
          "case_number string, feed string, date_filed string, location string, lon double, lat double, defendant_address string, defendant_name string, "
          "plaintiff_name string, plaintiff_address string, amount string, subprecinct string")
    write("place_aliases", [("Nowhere", None)], "alias string, canonical string")
    write("census_estimates", [("tract", t, 2022, v, float(n), 0.0) for v, both in ESTIMATES.items() for t, n in zip(("T1", "T2"), both)],
          "level string, id string, year int, variable string, estimate double, moe double")
    return str(folder)


def test_published_cases(spark, region):
    got = {r.case_number: r for r in feeds.publish_regional_cases(spark, region).collect()}
    pick = lambda case: tuple(got[case][c] for c in ("county_id", "precinct_id", "tract_id", "council_id", "zip_id", "city_id", "elem_id", "midd_id"))
    assert set(got) == {"c1", "c2", "c3", "c4"}
    assert pick("c1") == pick("c2") == ("90101", "90101-1", "T1", "C1", "75002", "P1", "E7", None)
    assert pick("c3") == ("90103", "90103-2", "T2", None, "75002", None, None, None)
    assert pick("c4") == ("90105", None, None, None, "75024", None, None, None)


def test_monthly_statistics(spark, region):
    got = {(r.Geography, r.Name, r.Month): (r.tot_evic, r.med_amount, r.mean_amount) for r in feeds.regional_monthly_statistics(spark, region).collect()}
    two = (2, 200.0, 200.0)
    assert got == {("City", "Allen", 1): two, ("County", "90101", 1): two, ("Precinct", "90101-1", 1): two, ("Census Tract", "T1", 1): two, ("City Council", "C1", 1): two,
                   ("Elementary School", "E7", 1): two, ("Zip", "75002", 1): (3, 200.0, 200.0), ("Zip", "75024", 2): (1, None, None), ("City", "Plano", 1): (1, None, None),
                   ("City", "Plano", 2): (1, None, None), ("County", "90103", 1): (1, None, None), ("County", "90105", 2): (1, None, None),
                   ("Precinct", "90103-2", 1): (1, None, None), ("Census Tract", "T2", 1): (1, None, None)}


def test_wide_statistics(spark, region):
    rows = {(r.Geography, r.Month, r.Metric): r for r in feeds.metrics_wide(spark, region).collect()}
    assert rows[("County", 1, "tot_evic")]["90101"] == 2 and rows[("County", 1, "tot_evic")]["90103"] == 1 and rows[("County", 1, "tot_evic")]["T1"] is None
    assert rows[("Zip", 1, "med_amount")]["75002"] == 200 and rows[("Zip", 2, "tot_evic")]["75024"] == 1
    assert len(rows) == 3 * 8  # measures by the geographies and months that have filings


def test_interpolated_indicators(spark, region):
    medians = census.interpolate_medians(spark, region).collect()
    # a missing value does not count, and half a tract counts like a whole one
    assert [tuple(r) for r in medians] == [("C1", 1500.0, 100.0, 60.0)]
    r = census.interpolate_counts(spark, region).first()
    assert (r.target_id, r.pop, r.rhh, r.pvr, r.cpr, r.prh) == ("C1", 200.0, 60.0, 40 / 200, 10 / 20, 60 / 100)
    assert (r.pcb, r.pcw, r.pch) == (60 / 200, 40 / 200, 20 / 200)


def test_school_layers(spark, region):
    got = {(r.level, r.source, r.id): (r.unique_id, r.public_id) for r in boundaries.school_boundary_layers(spark, region).collect()}
    east, west = "9-99999992", "9-99999991"
    assert {k: v[0] for k, v in got.items()} == {
        ("elementary", "zone", "E7"): "1-001", ("elementary", "district", "D2"): east, ("middle", "district", "D1"): west, ("middle", "district", "D2"): east,
        ("high", "district", "D1"): west, ("high", "district", "D2"): east}
    assert len({v[1] for v in got.values()}) == 6 and got[("middle", "district", "D1")][1][:2] == "2-"
