"""County feeds: one shared case schema, alias recoding and the public table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.functions import dates, text
from docketflow.functions.numbers import parse_money

# County code of each feed.
FEED_COUNTIES = {"A": "90101", "B": "90103", "C": "90105", "D": "90107"}
# Feeds that carry claimed amounts and sub-precincts.
FEEDS_WITH_AMOUNTS = ("A",)
# Filings published from this date on.
PUBLISH_FROM = "2017-01-01"

PUBLIC_COLUMNS = ["case_number", "date", "amount", "county_id", "precinct_id", "subprecinct_id",
                  "zip_id", "city_id", "lon", "lat"]


def county_of_feed(feed_col: str = "feed", counties: dict | None = None):
    counties = counties or FEED_COUNTIES
    expr = None
    for feed, code in counties.items():
        expr = (F.when(F.col(feed_col) == feed, F.lit(code)) if expr is None
                else expr.when(F.col(feed_col) == feed, F.lit(code)))
    return expr


def harmonize_county_feeds(feeds: DataFrame, counties: dict | None = None,
                           amount_feeds=FEEDS_WITH_AMOUNTS, keep: list[str] | None = None) -> DataFrame:
    """Map the county feeds to one schema.

    county_id from the feed code; precinct_id = county '-' first digit run of the court
    location; sub-precinct and amount only where the feed has them; date parsed from
    the feed's text; zip_id and city_id extracted from the defendant address.
    """
    county = county_of_feed("feed", counties)
    digits = F.regexp_extract(F.col("location"), r"(\d+)", 1)
    has_amount = F.col("feed").isin(*amount_feeds)
    cols = [
        F.col("case_number"),
        county.alias("county_id"),
        F.when(digits != "", F.concat(county, F.lit("-"), digits)).alias("precinct_id"),
        F.when(has_amount, F.col("subprecinct")).alias("subprecinct_id"),
        dates.parse_feed_date("date_filed").alias("date"),
        F.when(has_amount, parse_money("amount", max_places=None, strip="")).alias("amount"),
        text.extract_zip("defendant_address").alias("zip_id"),
        text.extract_city("defendant_address").alias("city_id"),
        F.col("lon"), F.col("lat"), F.col("plaintiff_name"), F.col("plaintiff_address"),
    ]
    extra = [F.col(c) for c in (keep or [])]
    return feeds.select(*cols, *extra)


def public_cases(harmonized: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Filings from 2017 on with only the allowed columns (no party names or streets);
    ZIP ids are cut to five characters."""
    columns = columns or PUBLIC_COLUMNS
    rows = harmonized.filter(F.col("date") >= F.lit(PUBLISH_FROM).cast("date"))
    rows = rows.withColumn("zip_id", F.substring("zip_id", 1, 5))
    return rows.select(*columns)


def alias_table(aliases: DataFrame) -> DataFrame:
    """One canonical per alias: the smallest non-NULL one, NULL if all are NULL."""
    return aliases.groupBy("alias").agg(F.min("canonical").alias("canonical"))


def recode_aliases(df: DataFrame, col: str, aliases: DataFrame, out: str = "city") -> DataFrame:
    """Exact, case-sensitive, single-pass recode of ``col`` through the alias table.

    An alias whose canonical is NULL recodes to NULL; values that are no alias pass.
    """
    table = alias_table(aliases).select(F.col("alias").alias("_alias"), F.col("canonical").alias("_canonical"))
    joined = df.join(table, df[col] == table["_alias"], "left")
    return joined.withColumn(out, F.when(F.col("_alias").isNotNull(), F.col("_canonical"))
                                   .otherwise(F.col(col))).drop("_alias", "_canonical")
