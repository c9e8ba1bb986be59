"""Jobs over the four county feeds: harmonisation, extraction of city and ZIP, the
public case table, geography tags, monthly statistics and coverage checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.functions import text
from docketflow.operators import feeds as feed_ops
from docketflow.operators import metrics as met
from docketflow.operators import tagging
from docketflow.plans.sqlparts import extract_city as city_sql
from docketflow.plans.sqlparts import extract_zip as zip_sql
from docketflow.plans.sqlparts import feed_date, harmonized
from docketflow.plans.sqlspatial import edges_cte, membership_cte
from docketflow.sources.tables import read_table
from docketflow.sources.writers import publish

COUNTY_IDS = list(feed_ops.FEED_COUNTIES.values())
H = harmonized()


def _feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "county_filings")


def _harmonized(spark: SparkSession, data_dir: str, keep=None) -> DataFrame:
    return feed_ops.harmonize_county_feeds(_feeds(spark, data_dir), keep=keep)


def harmonize_county_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four county feeds in one schema: county, precinct, date, amount, ZIP, city."""
    return _harmonized(spark, data_dir)


HARMONIZE_COUNTY_FEEDS_SQL = f"""
SELECT case_number, county_id, precinct_id, subprecinct_id, date, amount, zip_id, city_id, lon, lat,
  plaintiff_name, plaintiff_address FROM {H}
"""


def extract_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city word of each defendant address in the feeds."""
    f = _feeds(spark, data_dir)
    return f.select("case_number", "feed", "defendant_address", text.extract_city("defendant_address").alias("city"))


EXTRACT_CITY_SQL = f"SELECT case_number, feed, defendant_address, {city_sql('defendant_address')} AS city FROM county_filings"


def extract_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-character ZIP of each defendant address in the feeds."""
    f = _feeds(spark, data_dir)
    return f.select("case_number", "feed", "defendant_address", text.extract_zip("defendant_address").alias("zip"))


EXTRACT_ZIP_SQL = f"SELECT case_number, feed, defendant_address, {zip_sql('defendant_address')} AS zip FROM county_filings"


def recode_city_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted city words recoded to canonical place names through the alias table."""
    f = _feeds(spark, data_dir).select("case_number", "feed", text.extract_city("defendant_address").alias("extracted"))
    out = feed_ops.recode_aliases(f, "extracted", read_table(spark, data_dir, "place_aliases"), out="city")
    return out.select("case_number", "feed", "extracted", "city")


_ALIASES_SQL = "(SELECT alias, min(canonical) AS canonical FROM place_aliases GROUP BY alias)"
RECODE_CITY_ALIASES_SQL = f"""
WITH f AS (SELECT case_number, feed, {city_sql('defendant_address')} AS extracted FROM county_filings)
SELECT f.case_number, f.feed, f.extracted, CASE WHEN a.alias IS NOT NULL THEN a.canonical ELSE f.extracted END AS city
FROM f LEFT JOIN {_ALIASES_SQL} a ON f.extracted = a.alias
"""


def public_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonised filings from 2017 on with only the publishable columns; written as a
    headed CSV."""
    return publish(feed_ops.public_cases(_harmonized(spark, data_dir)), "public_cases")


PUBLIC_CASES_SQL = f"""
SELECT case_number, date, amount, county_id, precinct_id, subprecinct_id, substr(zip_id, 1, 5) AS zip_id, city_id, lon, lat
FROM {H} WHERE date >= DATE '2017-01-01'
"""


def city_extract(spark: SparkSession, data_dir: str, city: str = "Harlan") -> DataFrame:
    """De-duplicated feed filings whose defendant address parses to one city, with party
    details; written as a headed CSV extract."""
    f = _feeds(spark, data_dir)
    c = text.extract_city("defendant_address")
    from docketflow.functions.dates import parse_feed_date
    rows = f.filter(c == city).select("case_number", "feed", parse_feed_date("date_filed").alias("date"),
                                      "defendant_name", "defendant_address", "plaintiff_name", "plaintiff_address",
                                      c.alias("city")).distinct()
    return publish(rows, "city_extract")


CITY_EXTRACT_SQL = f"""
SELECT DISTINCT case_number, feed, {feed_date('date_filed')} AS date, defendant_name, defendant_address,
  plaintiff_name, plaintiff_address, {city_sql('defendant_address')} AS city
FROM county_filings WHERE {city_sql('defendant_address')} = 'Harlan'
"""


def coverage_start(spark: SparkSession, data_dir: str, city: str = "Harlan") -> DataFrame:
    """For one city: filings and earliest filing date per county."""
    h = _harmonized(spark, data_dir).filter(F.col("city_id") == city)
    return h.groupBy("county_id").agg(F.count(F.lit(1)).alias("filings"), F.min("date").alias("first_date"))


COVERAGE_START_SQL = f"SELECT county_id, count(*) AS filings, min(date) AS first_date FROM {H} WHERE city_id = 'Harlan' GROUP BY 1"


def crosstab_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings per year and county, one column per county; NULL where none."""
    h = _harmonized(spark, data_dir)
    return met.pivot_counts(h, F.year("date"), "county_id", COUNTY_IDS)


CROSSTAB_COUNTS_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year,
  {", ".join(f"NULLIF(count(*) FILTER (WHERE county_id = '{c}'), 0) AS \"{c}\"" for c in COUNTY_IDS)}
FROM {H} GROUP BY 1
"""


def missingness_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of filings without coordinates by filing year (2016 on) and county."""
    h = _harmonized(spark, data_dir).filter(F.year("date") >= 2016)
    return met.pivot_counts(h, F.year("date"), "county_id", COUNTY_IDS,
                            measure=F.col("lon").isNull().cast("double"))


MISSINGNESS_MATRIX_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year,
  {", ".join(f"avg(CASE WHEN lon IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE county_id = '{c}') AS \"{c}\"" for c in COUNTY_IDS)}
FROM {H} WHERE year(date) >= 2016 GROUP BY 1
"""


def yearly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings by year and county before and after the publishing cut-off."""
    h = _harmonized(spark, data_dir)
    published = F.col("date") >= F.lit(feed_ops.PUBLISH_FROM).cast("date")
    return h.groupBy(F.year("date").alias("year"), "county_id").agg(
        F.count(F.lit(1)).alias("filings"), F.count_if(published).alias("published"))


YEARLY_COUNTS_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, county_id, count(*) AS filings,
  CAST(count(*) FILTER (WHERE date >= DATE '2017-01-01') AS BIGINT) AS published
FROM {H} GROUP BY 1, 2
"""


def monthly_area_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per precinct and month of the public cases: filings, median and mean amount."""
    pub = feed_ops.public_cases(_harmonized(spark, data_dir))
    return met.monthly_area_metrics(pub, "precinct_id")


MONTHLY_AREA_METRICS_SQL = f"""
SELECT precinct_id AS Name, CAST(year(date) AS INTEGER) AS Year, CAST(month(date) AS INTEGER) AS Month, count(*) AS tot_evic,
  median(CAST(NULLIF(amount, 0) AS DOUBLE)) AS med_amount, avg(CAST(NULLIF(amount, 0) AS DOUBLE)) AS mean_amount
FROM {H} WHERE date >= DATE '2017-01-01' AND precinct_id IS NOT NULL AND precinct_id <> '' GROUP BY 1, 2, 3
"""


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precinct ids used by filings against precinct polygon ids, to spot one-sided ids."""
    h = _harmonized(spark, data_dir).filter(F.col("precinct_id").isNotNull())
    cases = h.groupBy(F.col("precinct_id").alias("id")).agg(F.count(F.lit(1)).alias("cases"))
    polys = (read_table(spark, data_dir, "boundaries").filter(F.col("layer") == "precinct")
             .select("id").distinct().withColumn("_p", F.lit(True)))
    j = cases.join(polys, "id", "full")
    return j.select("id", F.col("cases").isNotNull().alias("in_cases"), F.col("_p").isNotNull().alias("in_polygons"),
                    F.coalesce("cases", F.lit(0)).cast("long").alias("cases"))


KEY_COVERAGE_SQL = f"""
WITH c AS (SELECT precinct_id AS id, count(*) AS cases FROM {H} WHERE precinct_id IS NOT NULL GROUP BY 1),
p AS (SELECT DISTINCT id FROM boundaries WHERE layer = 'precinct')
SELECT coalesce(c.id, p.id) AS id, c.id IS NOT NULL AS in_cases, p.id IS NOT NULL AS in_polygons,
  CAST(coalesce(c.cases, 0) AS BIGINT) AS cases
FROM c FULL OUTER JOIN p ON c.id = p.id
"""


def resolve_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed filing's city: containing place polygons, else the recoded address city."""
    f = _feeds(spark, data_dir).select("case_number", "feed", "lon", "lat",
                                      text.extract_city("defendant_address").alias("city_id"))
    out = tagging.resolve_city(f, read_table(spark, data_dir, "boundaries"), read_table(spark, data_dir, "place_aliases"))
    return out.select("case_number", "feed", "lon", "lat", "city_name", "city_id")


RESOLVE_CITY_SQL = f"""
WITH {edges_cte('pe', "layer = 'place'", "name")},
pts AS (SELECT DISTINCT lon AS px, lat AS py FROM county_filings WHERE lon IS NOT NULL AND lat IS NOT NULL),
{membership_cte('m', 'pts', 'pe', 'name')},
f AS (SELECT f.case_number, f.feed, f.lon, f.lat, {city_sql('f.defendant_address')} AS extracted FROM county_filings f),
r AS (SELECT f.*, CASE WHEN a.alias IS NOT NULL THEN a.canonical ELSE f.extracted END AS recoded
      FROM f LEFT JOIN {_ALIASES_SQL} a ON f.extracted = a.alias),
byname AS (SELECT name, min(id) AS id FROM boundaries WHERE layer = 'place' GROUP BY name)
SELECT r.case_number, r.feed, r.lon, r.lat,
  CASE WHEN m.id IS NOT NULL THEN trim(m.name) ELSE r.recoded END AS city_name,
  CASE WHEN m.id IS NOT NULL THEN m.id ELSE b.id END AS city_id
FROM r LEFT JOIN m ON r.lon = m.px AND r.lat = m.py
LEFT JOIN byname b ON m.id IS NULL AND r.recoded = b.name
"""

TAG_COLUMNS = ["case_number", "date", "county_id", "precinct_id", "zip_id", "tract_id", "council_id",
               "elem_id", "midd_id", "high_id", "lon", "lat"]


def _tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _harmonized(spark, data_dir)
    return tagging.tag_geographies(h, read_table(spark, data_dir, "boundaries"))


def tag_geographies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonised filings tagged with tract, council, ZIP area and school zone ids."""
    return _tagged(spark, data_dir).select(*TAG_COLUMNS)


def _tag_sql() -> str:
    layers = [("tract", "tract_id"), ("council", "council_id"), ("zip", "zip_poly"), ("elementary", "elem_id"),
              ("middle", "midd_id"), ("high", "high_id")]
    ctes = [f"pts AS (SELECT DISTINCT lon AS px, lat AS py FROM county_filings WHERE lon IS NOT NULL AND lat IS NOT NULL)"]
    joins = []
    for layer, col in layers:
        ctes.append(edges_cte(f"e_{col}", f"layer = '{layer}' AND vintage = 2020"))
        ctes.append(membership_cte(f"m_{col}", "pts", f"e_{col}"))
        joins.append(f"LEFT JOIN m_{col} ON h.lon = m_{col}.px AND h.lat = m_{col}.py")
    return f"""WITH {", ".join(ctes)}
SELECT h.case_number, h.date, h.county_id, h.precinct_id,
  CASE WHEN h.lon IS NOT NULL AND h.lat IS NOT NULL THEN m_zip_poly.id ELSE h.zip_id END AS zip_id,
  m_tract_id.id AS tract_id, m_council_id.id AS council_id, m_elem_id.id AS elem_id, m_midd_id.id AS midd_id,
  m_high_id.id AS high_id, h.lon, h.lat, h.amount
FROM {H} h {" ".join(joins)}"""


_TAGGED_SQL = _tag_sql()
TAG_GEOGRAPHIES_SQL = f"SELECT {', '.join(TAG_COLUMNS)} FROM ({_TAGGED_SQL})"


def multi_geography_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly filings, median and mean amount for every map geography, stacked."""
    t = _tagged(spark, data_dir).filter(F.col("date") >= F.lit(feed_ops.PUBLISH_FROM).cast("date"))
    return met.multi_geography_metrics(t).select("Name", "Geography", "Year", "Month", "tot_evic",
                                                  "med_amount", "mean_amount")


def _multi_sql() -> str:
    parts = []
    for label, col in met.MAP_GEOGRAPHIES:
        parts.append(f"""SELECT {col} AS Name, '{label}' AS Geography, CAST(year(date) AS INTEGER) AS Year,
  CAST(month(date) AS INTEGER) AS Month, count(*) AS tot_evic, median(CAST(NULLIF(amount, 0) AS DOUBLE)) AS med_amount,
  avg(CAST(NULLIF(amount, 0) AS DOUBLE)) AS mean_amount
FROM t WHERE {col} IS NOT NULL AND {col} <> '' GROUP BY 1, 2, 3, 4""")
    return f"WITH t AS (SELECT * FROM ({_TAGGED_SQL}) WHERE date >= DATE '2017-01-01')\n" + "\nUNION ALL\n".join(parts)


MULTI_GEOGRAPHY_METRICS_SQL = _multi_sql()


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly statistics as one row per measure, missing values kept."""
    return met.metrics_long(multi_geography_metrics(spark, data_dir))


METRICS_LONG_SQL = f"""
WITH s AS ({MULTI_GEOGRAPHY_METRICS_SQL})
SELECT Name, Geography, Year, Month, 'tot_evic' AS Metric, CAST(tot_evic AS DOUBLE) AS value FROM s
UNION ALL SELECT Name, Geography, Year, Month, 'med_amount', med_amount FROM s
UNION ALL SELECT Name, Geography, Year, Month, 'mean_amount', mean_amount FROM s
"""


def metrics_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The public download: one column per area, one row per geography, year, month and
    measure."""
    return met.metrics_wide(metrics_long(spark, data_dir))


def _tag_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonised filings with every geography: map layers, and the city by place
    polygon or recoded address text."""
    bounds = read_table(spark, data_dir, "boundaries")
    return tagging.tag_all(_harmonized(spark, data_dir), bounds, read_table(spark, data_dir, "place_aliases"))


REGIONAL_COLUMNS = ["case_number", "date", "amount", "precinct_id", "subprecinct_id", "council_id", "tract_id",
                    "zip_id", "city_id", "county_id", "elem_id", "midd_id", "high_id", "lon", "lat"]


def publish_regional_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published regional case table: filings from 2017 on tagged with every
    geography, cases without coordinates kept, no party details; written as CSV."""
    t = _tag_all(spark, data_dir).filter(F.col("date") >= F.lit(feed_ops.PUBLISH_FROM).cast("date"))
    t = t.withColumn("zip_id", F.substring("zip_id", 1, 5))
    return publish(t.select(*REGIONAL_COLUMNS), "regional_cases")


def regional_monthly_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly filings, median and mean amount for nine geographies (city by name, the
    others by id), as a long table; the long-by-measure and wide tables are written."""
    t = _tag_all(spark, data_dir).filter(F.col("date") >= F.lit(feed_ops.PUBLISH_FROM).cast("date"))
    geos = [("City", "city_name")] + met.MAP_GEOGRAPHIES
    stats = publish(met.multi_geography_metrics(t, geos).select(
        "Name", "Geography", "Year", "Month", "tot_evic", "med_amount", "mean_amount"), "regional_monthly_statistics")
    from docketflow.session import new_output_dir
    from docketflow.sources.writers import write_csv
    long = met.metrics_long(stats)
    write_csv(long, new_output_dir(spark, "published/regional_metrics_long"))
    write_csv(met.metrics_wide(long), new_output_dir(spark, "published/regional_metrics_wide"))
    return stats
