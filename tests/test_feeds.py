import pytest

from docketflow.plans import feeds
from tests.oracle import assert_same

CASES = [
    ("harmonize_county_feeds", feeds.harmonize_county_feeds, feeds.HARMONIZE_COUNTY_FEEDS_SQL),
    ("extract_city", feeds.extract_city, feeds.EXTRACT_CITY_SQL),
    ("extract_zip", feeds.extract_zip, feeds.EXTRACT_ZIP_SQL),
    ("recode_city_aliases", feeds.recode_city_aliases, feeds.RECODE_CITY_ALIASES_SQL),
    ("public_cases", feeds.public_cases, feeds.PUBLIC_CASES_SQL),
    ("city_extract", feeds.city_extract, feeds.CITY_EXTRACT_SQL),
    ("coverage_start", feeds.coverage_start, feeds.COVERAGE_START_SQL),
    ("crosstab_counts", feeds.crosstab_counts, feeds.CROSSTAB_COUNTS_SQL),
    ("missingness_matrix", feeds.missingness_matrix, feeds.MISSINGNESS_MATRIX_SQL),
    ("yearly_counts", feeds.yearly_counts, feeds.YEARLY_COUNTS_SQL),
    ("monthly_area_metrics", feeds.monthly_area_metrics, feeds.MONTHLY_AREA_METRICS_SQL),
    ("key_coverage", feeds.key_coverage, feeds.KEY_COVERAGE_SQL),
    ("resolve_city", feeds.resolve_city, feeds.RESOLVE_CITY_SQL),
    ("tag_geographies", feeds.tag_geographies, feeds.TAG_GEOGRAPHIES_SQL),
    ("multi_geography_metrics", feeds.multi_geography_metrics, feeds.MULTI_GEOGRAPHY_METRICS_SQL),
    ("metrics_long", feeds.metrics_long, feeds.METRICS_LONG_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_equivalent_sql(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def test_examples_of_extraction(spark):
    from docketflow.functions import text
    rows = [("12 Oak St., Fort Worth, TX 76102-1234",), ("5 Main St, Allen, Texas 75002",), ("44 Pine Unit B",), (None,),
            ("... TX 79114-4778",)]
    df = spark.createDataFrame(rows, "a string")
    got = df.select(text.extract_city("a").alias("c"), text.extract_zip("a").alias("z")).collect()
    assert [r.c for r in got] == ["Worth", "Texas", "", None, ""]
    assert got[0].z == "76102" and got[4].z == "79114" and got[3].z is None


def test_tag_all_equals_two_passes(spark, odd_dir):
    from docketflow.operators import feeds as feed_ops
    from docketflow.operators import tagging
    from docketflow.sources.tables import read_table
    h = feed_ops.harmonize_county_feeds(read_table(spark, odd_dir, "county_filings"))
    b = read_table(spark, odd_dir, "boundaries")
    a = read_table(spark, odd_dir, "place_aliases")
    one = tagging.tag_all(h, b, a)
    two = tagging.resolve_city(tagging.tag_geographies(h, b), b, a)
    cols = sorted(one.columns)
    assert sorted(map(str, one.select(*cols).collect())) == sorted(map(str, two.select(*cols).collect()))
