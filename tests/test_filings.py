import datetime

import pytest

from docketflow.operators import networks
from docketflow.plans import filings
from tests.oracle import assert_same

CASES = [
    ("plaintiff_filing_shares", filings.plaintiff_filing_shares, filings.PLAINTIFF_FILING_SHARES_SQL),
    ("repeat_filing_chains", filings.repeat_filing_chains, filings.REPEAT_FILING_CHAINS_SQL),
    ("eviction_filing_rates", filings.eviction_filing_rates, filings.EVICTION_FILING_RATES_SQL),
    ("filings_against_baseline", filings.filings_against_baseline, filings.FILINGS_AGAINST_BASELINE_SQL),
    ("landlord_networks", filings.landlord_networks, filings.LANDLORD_NETWORKS_SQL),
    ("completed_monthly_filings", filings.completed_monthly_filings, filings.COMPLETED_MONTHLY_FILINGS_SQL),
    ("filing_disparities", filings.filing_disparities, filings.FILING_DISPARITIES_SQL),
    ("located_filings", filings.located_filings, filings.LOCATED_FILINGS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_equivalent_sql(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def test_long_chains_are_one_network(spark):
    # names N000 to N199 made up for the test, each sharing a place with the next one only
    rows = [(f"N{i:03}", f"place {i + d}") for i in range(200) for d in (0, 1)] + [("M", "elsewhere"), ("O", None), ("P", None)]
    found = networks.networks(spark.createDataFrame(rows, "name string, place string"), "name", "place").collect()
    assert len(found) == 203
    assert {r.name: r.network for r in found if r.name[0] != "N"} == {"M": "M", "O": "O", "P": "P"}
    assert {r.network for r in found if r.name[0] == "N"} == {"N000"}


def test_addresses_find_the_longest_street_then_zip_then_city(spark, tmp_path):
    """Filings and address points made up for the test."""
    points = [(5, "12 Oak", "75002", "Allen"), (4, "12 OAK ST", "75003-1", "ALLEN"), (3, "12 OAK ST", "75002", "PLANO"), (2, "12 OAK ST", "00000", "RED QUARRY"), (1, "", "75002", "ALLEN")]
    texts = {"12 oak st., Apt 4, Red Quarry TX": 2, "12 OAK ST ALLEN TX 75002-11": 3, "12  Oak St, Allen": 4, "12 OAK AVE 75002": 5, "12 OAKS ST 75002": None,
             "12 OAK ST 00000": None, "75002": None, "": None, None: None}
    at = datetime.datetime(2024, 1, 1)
    rows = [(str(i), "A", "2024-01-01", text, at, *where) for i, text in enumerate(texts) for where in ((None, 1.0), (0.0, 0.0), (7.0, 0.0))]
    spark.createDataFrame([(i, a, z, c, float(i), 1.0) for i, a, z, c in points], "point_id long, address string, zip string, city string, lon double, lat double") \
        .write.parquet(str(tmp_path / "address_points.parquet"))
    spark.createDataFrame(rows, "case_number string, feed string, date_filed string, defendant_address string, extracted_at timestamp, lon double, lat double") \
        .write.parquet(str(tmp_path / "county_filings.parquet"))
    got = filings.located_filings(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    assert all(r.lon == 7 for r in got if r.source == "feed") and sum(r.source == "feed" for r in got) == len(texts)
    assert {r.defendant_address: r.lon for r in got if r.source != "feed"} == texts
