"""Who files evictions, and where: shares by plaintiff and by landlord network, serial filing,
rates by area and kind of neighbourhood, monthly filings against an earlier baseline and as they will
stand once late ones have come in, and points for filings without coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketflow.functions.dates import parse_feed_date
from docketflow.operators import feeds, networks, spatial
from docketflow.plans.census import DEMOGRAPHIC_RATES_SQL, demographic_rates
from docketflow.plans.sqlparts import feed_date
from docketflow.plans.sqlspatial import edges_cte, membership_cte
from docketflow.session import new_output_dir, stored
from docketflow.sources.tables import read_table
from docketflow.sources.writers import write_csv

RATE_LAYERS = ["tract", "zip", "place", "county"]
# A filing this many days after the one before still continues its chain.
CHAIN_DAYS = 365
# First month of the filing statistics.
FIRST_MONTH = "2017-01-01"
# Census indicators by which neighbourhoods are compared.
NEIGHBOURHOOD_INDICATORS = ["pvr", "cpr", "prh", "mgr", "mpv", "mhi", "rb", "pca", "pcb", "pcw", "pch"]


def letters_and_digits(col) -> Column:
    """The upper-cased letters and digits of a text, so that spelling variants of a name agree."""
    return F.regexp_replace(F.upper(col), r"[^\p{L}\p{Nd}]", "")


def _letters_and_digits_sql(col: str) -> str:
    return f"regexp_replace(upper({col}), '[^\\p{{L}}\\p{{Nd}}]', '', 'g')"


def plaintiff_filing_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plaintiff's filings per year over all counties, with rank and share of the year's filings.

    Repeated pulls and corrections of a case count once.  Rows without a plaintiff or date are left out.
    """
    rows = (read_table(spark, data_dir, "county_filings")
            .select(letters_and_digits("plaintiff_name").alias("plaintiff"), F.year(parse_feed_date("date_filed")).alias("year"), "feed",
                    F.struct("feed", "case_number").alias("case"), F.nullif(letters_and_digits("defendant_address"), F.lit("")).alias("address"))
            .where("plaintiff <> '' AND year IS NOT NULL"))
    each = rows.groupBy("plaintiff", "year").agg(F.count_distinct("case").alias("filings"), F.count_distinct("feed").cast("int").alias("counties"),
                                                 F.count_distinct("address").alias("addresses"))
    total = rows.groupBy("year").agg(F.count_distinct("case").alias("total"))
    # ranks come from the few distinct filing counts of a year, not from a sort of all its plaintiffs
    above = Window.partitionBy("year").orderBy(F.desc("filings")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (each.groupBy("year", "filings").agg(F.count("*").alias("n"))
             .select("year", "filings", (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).alias("rank")))
    return (each.join(ranks, ["year", "filings"]).join(total, "year")
            .select("plaintiff", "year", "filings", "counties", "addresses", (F.col("filings") / F.col("total")).alias("share"), "rank"))


PLAINTIFF_FILING_SHARES_SQL = f"""
WITH r AS (SELECT {_letters_and_digits_sql('plaintiff_name')} AS plaintiff, CAST(year({feed_date('date_filed')}) AS INTEGER) AS year, feed,
    {{'f': feed, 'c': case_number}} AS c, NULLIF({_letters_and_digits_sql('defendant_address')}, '') AS address FROM county_filings),
k AS (SELECT * FROM r WHERE plaintiff <> '' AND year IS NOT NULL),
t AS (SELECT year, count(DISTINCT c) AS total FROM k GROUP BY 1),
p AS (SELECT plaintiff, year, count(DISTINCT c) AS filings, CAST(count(DISTINCT feed) AS INTEGER) AS counties,
    count(DISTINCT address) AS addresses FROM k GROUP BY 1, 2)
SELECT plaintiff, year, filings, counties, addresses, filings / total AS share, rank() OVER (PARTITION BY year ORDER BY filings DESC) AS rank
FROM p JOIN t USING (year)
"""


def repeat_filing_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of filings by one plaintiff at one address, each within a year of the one before.

    Stored versions of a case count once, at their earliest date.  Filings are counted by day
    first, so even the busiest address has no more rows than days.
    """
    place = ["plaintiff", "address", "zip"]
    cases = (read_table(spark, data_dir, "case_master")
             .select(letters_and_digits("plaintiff_name").alias("plaintiff"), letters_and_digits("df_address").alias("address"),
                     F.substring("df_zip", 1, 5).alias("zip"), "case_number", "filed_date")
             .where("plaintiff <> '' AND address <> '' AND zip <> '' AND filed_date IS NOT NULL")
             .groupBy(*place, "case_number").agg(F.min("filed_date").alias("day")))
    order = Window.partitionBy(*place).orderBy("day")
    days = (cases.groupBy(*place, "day").agg(F.count("*").alias("n"))
            .withColumn("gap", F.date_diff("day", F.lag("day").over(order)))
            .withColumn("chain", F.count_if(F.col("gap").isNull() | (F.col("gap") > CHAIN_DAYS)).over(order)))
    return (days.groupBy(*place, "chain")
            .agg(F.min("day").alias("first_filed"), F.max("day").alias("last_filed"), F.sum("n").alias("filings"),
                 F.coalesce(F.max(F.when(F.col("gap") <= CHAIN_DAYS, F.col("gap")).otherwise(0)), F.lit(0)).alias("longest_gap_days"))
            .where("filings > 1").drop("chain"))


REPEAT_FILING_CHAINS_SQL = f"""
WITH r AS (SELECT {_letters_and_digits_sql('plaintiff_name')} AS plaintiff, {_letters_and_digits_sql('df_address')} AS address,
    substr(df_zip, 1, 5) AS zip, case_number, filed_date FROM case_master),
f AS (SELECT plaintiff, address, zip, case_number, min(filed_date) AS day FROM r
    WHERE plaintiff <> '' AND address <> '' AND zip <> '' AND filed_date IS NOT NULL GROUP BY ALL),
g AS (SELECT *, day - lag(day) OVER w AS gap, row_number() OVER w AS i FROM f WINDOW w AS (PARTITION BY plaintiff, address, zip ORDER BY day, case_number)),
c AS (SELECT *, sum(CASE WHEN gap <= {CHAIN_DAYS} THEN 0 ELSE 1 END) OVER (PARTITION BY plaintiff, address, zip ORDER BY i) AS chain FROM g)
SELECT plaintiff, address, zip, min(day) AS first_filed, max(day) AS last_filed, count(*) AS filings,
  CAST(max(CASE WHEN gap <= {CHAIN_DAYS} THEN gap ELSE 0 END) AS INTEGER) AS longest_gap_days
FROM c GROUP BY plaintiff, address, zip, chain HAVING count(*) > 1
"""


def _areas(spark: SparkSession, data_dir: str, layers: list[str]) -> DataFrame:
    """The current polygons of some layers; ``area`` tells each polygon from all others."""
    rows = read_table(spark, data_dir, "boundaries").where(F.col("layer").isin(layers) & (F.col("vintage") == 2020))
    return rows.withColumn("area", F.concat_ws("/", "layer", "id", F.xxhash64("name", "geometry").cast("string")))


def _filings_in(spark: SparkSession, data_dir: str, areas: DataFrame, period: list[Column]) -> DataFrame:
    """Distinct cases of the feeds per area and period of their ``date``."""
    rows = (read_table(spark, data_dir, "county_filings")
            .select("feed", "case_number", "lon", "lat", parse_feed_date("date_filed").alias("date"))
            .where("year(date) BETWEEN 2017 AND 2024 AND lon IS NOT NULL AND lat IS NOT NULL")
            .select(F.struct("feed", "case_number").alias("case"), "lon", "lat", *period).distinct())
    found = spatial.join_points(rows, areas.select("area", "geometry").dropDuplicates(["area"]), "area", "inner")
    return found.groupBy("area", *[c for c in rows.columns if c not in ("case", "lon", "lat")]).agg(F.count_distinct("case").alias("filings"))


def eviction_filing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings per 100 renter households for each tract, ZIP area, place and county and each
    year from 2017 to 2024, areas without filings included."""
    areas = _areas(spark, data_dir, RATE_LAYERS)
    found = _filings_in(spark, data_dir, areas, [F.year("date").alias("year")])
    renters = demographic_rates(spark, data_dir).select("level", "id", F.col("rhh").cast("double").alias("renter_households"))
    spine = areas.select(F.col("layer").alias("level"), "id", "name", "area", F.explode(F.sequence(F.lit(2017), F.lit(2024))).alias("year"))
    out = spine.join(found, ["area", "year"], "left").join(renters, ["level", "id"], "left")
    filings = F.coalesce("filings", F.lit(0))
    return out.select("level", "id", "name", "year", filings.alias("filings"), "renter_households",
                      (100 * filings / F.nullif("renter_households", F.lit(0.0))).alias("rate"))


def _located_sql(where: str) -> str:
    """CTEs ``f`` (dated, located filings) and ``m`` (their points' areas) for polygons matching ``where``."""
    return f"""f AS (SELECT {{'f': feed, 'c': case_number}} AS c, lon, lat, {feed_date('date_filed')} AS date FROM county_filings
    WHERE lon IS NOT NULL AND lat IS NOT NULL),
pts AS (SELECT DISTINCT lon AS px, lat AS py FROM f), {edges_cte('e', where, 'layer')}, {membership_cte('m', 'pts', 'e', 'layer')}"""


EVICTION_FILING_RATES_SQL = f"""
WITH {_located_sql("layer IN ('tract', 'zip', 'place', 'county') AND vintage = 2020")},
n AS (SELECT m.layer, m.id, year(date) AS year, count(DISTINCT c) AS filings FROM f JOIN m ON lon = px AND lat = py GROUP BY ALL),
a AS (SELECT layer, id, name, unnest(range(2017, 2025)) AS year FROM boundaries WHERE layer IN ('tract', 'zip', 'place', 'county') AND vintage = 2020)
SELECT a.layer AS level, a.id, a.name, CAST(a.year AS INTEGER) AS year, coalesce(filings, 0) AS filings, d.rhh AS renter_households,
  100 * coalesce(filings, 0) / NULLIF(d.rhh, 0) AS rate
FROM a LEFT JOIN n ON a.layer = n.layer AND a.id = n.id AND a.year = n.year LEFT JOIN ({DEMOGRAPHIC_RATES_SQL}) d ON d.level = a.layer AND d.id = a.id
"""


def filings_against_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tract's filings per month from 2020 to 2024 beside its mean for the same calendar
    month in 2017 to 2019; tracts and months without filings are included."""
    areas = _areas(spark, data_dir, ["tract"])
    found = _filings_in(spark, data_dir, areas, [F.year("date").alias("year"), F.month("date").alias("month")])
    months = found.groupBy("area", "month").agg(
        F.sum(F.when(F.col("year") < 2020, F.col("filings"))).alias("before"),
        F.map_from_entries(F.collect_list(F.struct("year", "filings"))).alias("by_year"))  # at most eight years
    spine = (areas.select("id", "area", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")).join(months, ["area", "month"], "left")
             .withColumn("year", F.explode(F.sequence(F.lit(2020), F.lit(2024)))))
    filings, baseline = F.coalesce(F.try_element_at("by_year", F.col("year")), F.lit(0)), F.coalesce("before", F.lit(0)) / 3
    return spine.select(F.col("id").alias("tract_id"), "year", "month", filings.alias("filings"), baseline.alias("baseline"),
                        (filings / F.nullif(baseline, F.lit(0.0))).alias("ratio"))


FILINGS_AGAINST_BASELINE_SQL = f"""
WITH {_located_sql("layer = 'tract' AND vintage = 2020")},
n AS (SELECT m.id, year(date) AS year, month(date) AS month, count(DISTINCT c) AS filings FROM f JOIN m ON lon = px AND lat = py GROUP BY ALL),
a AS (SELECT id, y.year, x.month FROM boundaries, (SELECT unnest(range(2020, 2025)) AS year) y, (SELECT unnest(range(1, 13)) AS month) x
    WHERE layer = 'tract' AND vintage = 2020),
b AS (SELECT id, month, sum(filings) / 3 AS baseline FROM n WHERE year BETWEEN 2017 AND 2019 GROUP BY 1, 2)
SELECT a.id AS tract_id, CAST(a.year AS INTEGER) AS year, CAST(a.month AS INTEGER) AS month, coalesce(filings, 0) AS filings,
  coalesce(baseline, 0) AS baseline, coalesce(filings, 0) / NULLIF(baseline, 0) AS ratio
FROM a LEFT JOIN n ON a.id = n.id AND a.year = n.year AND a.month = n.month LEFT JOIN b ON a.id = b.id AND a.month = b.month
"""


def landlord_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plaintiffs that share a mailing address, directly or through others, as one network each.

    Returns every plaintiff with its network (the least name in it), the network's size, the distinct cases of both,
    and the network's rank by cases."""
    zip5 = F.trim(F.substring("pl_zip", 1, 5))
    address = letters_and_digits("pl_address")
    office = F.when((address != "") & ~zip5.isin("", "0"), F.concat_ws(" ", address, zip5))
    rows = (read_table(spark, data_dir, "case_master").select(letters_and_digits("plaintiff_name").alias("plaintiff"), office.alias("office"), "case_number")
            .where("plaintiff <> ''"))
    members = networks.networks(rows, "plaintiff", "office")
    cases = stored(rows.select("plaintiff", "case_number").distinct())
    each = cases.groupBy("plaintiff").agg(F.count("case_number").alias("filings"))
    total = (members.groupBy("network").agg(F.count("*").alias("members"))
             .join(cases.join(members, "plaintiff").groupBy("network").agg(F.count_distinct("case_number").alias("network_filings")), "network"))
    total = stored(total)
    # there are few distinct counts to put in order
    above = Window.orderBy(F.desc("network_filings")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (total.groupBy("network_filings").agg(F.count("*").alias("n"))
             .select("network_filings", (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).alias("network_rank")))
    return (members.join(each, "plaintiff").join(total.join(ranks, "network_filings"), "network")
            .select("plaintiff", "network", "members", "filings", "network_filings", "network_rank"))


LANDLORD_NETWORKS_SQL = f"""
WITH RECURSIVE r AS (SELECT {_letters_and_digits_sql('plaintiff_name')} AS plaintiff, {_letters_and_digits_sql('pl_address')} AS address,
    trim(substr(pl_zip, 1, 5)) AS zip, case_number FROM case_master),
k AS (SELECT plaintiff, CASE WHEN address <> '' AND zip NOT IN ('', '0') THEN address || ' ' || zip END AS office, case_number FROM r WHERE plaintiff <> ''),
o AS (SELECT DISTINCT plaintiff, office FROM k WHERE office IS NOT NULL),
l AS (SELECT DISTINCT a.plaintiff, b.plaintiff AS other FROM o a JOIN o b USING (office) WHERE a.plaintiff <> b.plaintiff),
w AS (SELECT DISTINCT plaintiff, plaintiff AS other FROM k UNION SELECT w.plaintiff, l.other FROM w JOIN l ON w.other = l.plaintiff),
n AS (SELECT plaintiff, min(other) AS network, count(*) AS members FROM w GROUP BY 1),
t AS (SELECT network, count(DISTINCT case_number) AS network_filings FROM n JOIN k USING (plaintiff) GROUP BY 1),
q AS (SELECT *, rank() OVER (ORDER BY network_filings DESC) AS network_rank FROM t)
SELECT plaintiff, network, members, count(DISTINCT case_number) AS filings, network_filings, network_rank
FROM n JOIN q USING (network) JOIN k USING (plaintiff) GROUP BY ALL
"""


def completed_monthly_filings(spark: SparkSession, data_dir: str, as_of: str = "2025-01-01") -> DataFrame:
    """Filings per county and month as known before ``as_of`` (the first of a month), and as they will stand once late ones are in.

    Cases arrive up to years after their date.  How much a month's count grew from one month of delay to the next, over all
    months old enough to tell, says how much the younger ones will still grow."""
    end = F.lit(as_of).cast("date")
    months = lambda a, b: (F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)
    cases = (read_table(spark, data_dir, "county_filings").where(F.col("extracted_at") < end.cast("timestamp"))
             .groupBy("feed", "case_number").agg(F.min(parse_feed_date("date_filed")).alias("date"), F.min("extracted_at").alias("at")))
    counts = (cases.select(feeds.county_of_feed().alias("county_id"), (months(F.col("date"), end) - 1).alias("age"), F.greatest(months(F.col("date"), F.col("at")), F.lit(0)).alias("delay"), "date")
              .where((F.col("date") >= FIRST_MONTH) & (F.col("date") < end)).groupBy("county_id", "age", "delay").agg(F.count("*").alias("n")))
    counts = stored(counts)  # a row for each county, month and delay
    grown = counts.where("age >= 1 AND age >= delay").withColumn("k", F.explode(F.sequence(F.greatest("delay", F.lit(1)), "age"))).groupBy("county_id", "k").agg(
        F.sum("n").alias("now"), F.sum(F.when(F.col("delay") < F.col("k"), F.col("n")).otherwise(0)).alias("before"))
    growth = grown.groupBy("county_id").agg(F.map_from_entries(F.collect_list(F.struct("k", F.when(F.col("before") > 0, F.col("now") / F.col("before")).otherwise(1.0)))).alias("growth"))
    filings = counts.groupBy("county_id", "age").agg(F.sum("n").alias("filings"))
    oldest = months(F.lit(FIRST_MONTH).cast("date"), end) - 1
    spine = counts.select("county_id").distinct().select("county_id", F.explode(F.sequence(F.lit(0), oldest)).alias("age"))
    out = spine.join(filings, ["county_id", "age"], "left").join(growth, "county_id", "left").withColumn("filings", F.coalesce("filings", F.lit(0)))
    later = F.filter(F.sequence(F.lit(0), oldest), lambda k: k > F.col("age"))
    factor = F.aggregate(later, F.lit(1.0), lambda product, k: product * F.coalesce(F.try_element_at("growth", k), F.lit(1.0)))
    out = out.withColumn("month_start", F.add_months(end, -1 - F.col("age"))).withColumn("expected", F.col("filings") * factor)
    return out.select("county_id", F.year("month_start").alias("year"), F.month("month_start").alias("month"), "filings", "expected",
                      (F.col("filings") / F.nullif("expected", F.lit(0.0))).alias("completeness"))


COMPLETED_MONTHLY_FILINGS_SQL = f"""
WITH c AS (SELECT feed, case_number, min({feed_date('date_filed')}) AS date, min(extracted_at) AS pulled FROM county_filings
    WHERE extracted_at < TIMESTAMP '2025-01-01' GROUP BY 1, 2),
f AS (SELECT CASE feed WHEN 'A' THEN '90101' WHEN 'B' THEN '90103' WHEN 'C' THEN '90105' WHEN 'D' THEN '90107' END AS county_id,
    datediff('month', date, DATE '2024-12-01') AS age, greatest(datediff('month', date, pulled::DATE), 0) AS delay
  FROM c WHERE date >= DATE '2017-01-01' AND date < DATE '2025-01-01'),
m AS (SELECT county_id, age FROM (SELECT DISTINCT county_id FROM f), (SELECT unnest(range(0, 96)) AS age)),
g AS (SELECT m.county_id, m.age AS k, count(*) FILTER (WHERE delay <= m.age) AS now, count(*) FILTER (WHERE delay <= m.age - 1) AS before
  FROM m JOIN f ON f.county_id = m.county_id AND f.age >= m.age WHERE m.age >= 1 GROUP BY 1, 2),
n AS (SELECT m.county_id, m.age, count(f.age) AS filings FROM m LEFT JOIN f USING (county_id, age) GROUP BY 1, 2),
e AS (SELECT n.*, filings * coalesce((SELECT product(CASE WHEN before > 0 THEN now / before ELSE 1 END) FROM g WHERE g.county_id = n.county_id AND k > n.age), 1) AS expected FROM n)
SELECT county_id, CAST(year(DATE '2024-12-01' - to_months(age)) AS INTEGER) AS year, CAST(month(DATE '2024-12-01' - to_months(age)) AS INTEGER) AS month,
  filings, expected::DOUBLE AS expected, filings / NULLIF(expected, 0) AS completeness FROM e
"""


def filing_disparities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filing rates of neighbourhoods in five bands of each census indicator, and how they compare with the lowest band.

    Bands hold equally many tracts and are the same in all years."""
    rates = eviction_filing_rates(spark, data_dir).where("level = 'tract' AND renter_households > 0").select("id", "year", "filings", "renter_households")
    values = (demographic_rates(spark, data_dir).where("level = 'tract' AND rhh > 0")
              .unpivot("id", [F.col(c).cast("double").alias(c) for c in NEIGHBOURHOOD_INDICATORS], "indicator", "value").where("value IS NOT NULL"))
    # only tracts with a polygon count
    values = values.join(rates.select("id").distinct(), "id", "left_semi")
    one = Window.partitionBy("indicator")
    band = (1 + F.floor(5 * (F.row_number().over(one.orderBy("value", "id")) - 1) / F.count("*").over(one))).cast("int")
    found = (values.withColumn("band", band).join(rates, "id").groupBy("indicator", "year", "band")
             .agg(F.count("*").alias("tracts"), F.min("value").alias("lowest"), F.max("value").alias("highest"), F.sum("filings").alias("filings"),
                  F.sum("renter_households").alias("renter_households")).withColumn("rate", 100 * F.col("filings") / F.col("renter_households")))
    first = F.max(F.when(F.col("band") == 1, F.col("rate"))).over(Window.partitionBy("indicator", "year"))
    return found.withColumn("ratio", F.col("rate") / F.nullif(first, F.lit(0.0)))


FILING_DISPARITIES_SQL = f"""
WITH e AS (SELECT * FROM ({EVICTION_FILING_RATES_SQL}) WHERE level = 'tract' AND renter_households > 0),
v AS (UNPIVOT (SELECT id, {", ".join(f"{c}::DOUBLE AS {c}" for c in NEIGHBOURHOOD_INDICATORS)} FROM ({DEMOGRAPHIC_RATES_SQL})
    WHERE level = 'tract' AND id IN (SELECT id FROM e)) ON {", ".join(NEIGHBOURHOOD_INDICATORS)} INTO NAME indicator VALUE value),
b AS (SELECT *, CAST(1 + floor(5 * (row_number() OVER (PARTITION BY indicator ORDER BY value, id) - 1) / count(*) OVER (PARTITION BY indicator)) AS INTEGER) AS band
  FROM v WHERE value IS NOT NULL),
r AS (SELECT indicator, year, band, count(*) AS tracts, min(value) AS lowest, max(value) AS highest, sum(filings)::BIGINT AS filings,
    sum(renter_households) AS renter_households, 100 * sum(filings) / sum(renter_households) AS rate FROM b JOIN e USING (id) GROUP BY 1, 2, 3)
SELECT r.*, r.rate / NULLIF(f.rate, 0) AS ratio FROM r LEFT JOIN r f ON f.indicator = r.indicator AND f.year = r.year AND f.band = 1
"""


def _plain(col) -> Column:
    """Upper-case words with one space between them; NULL if there are none."""
    return F.nullif(F.trim(F.regexp_replace(F.upper(col), r"[^\p{L}\p{Nd}]+", " ")), F.lit(""))


def located_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed filings with the point of their address where the feed gave none.

    The address reference must have the street that the filing's address begins with, and its ZIP or city must follow.
    Also writes which share of each feed's filings a year had no point before, and has none now."""
    rows = read_table(spark, data_dir, "county_filings")
    given = F.coalesce(F.col("lon").isNotNull() & F.col("lat").isNotNull() & ~((F.col("lon") == 0) & (F.col("lat") == 0)), F.lit(False))
    zip5 = F.nullif(_plain(F.substring("zip", 1, 5)), F.lit("00000"))
    points = (read_table(spark, data_dir, "address_points").select(_plain("address").alias("street"), zip5.alias("zip"), _plain("city").alias("city"), "point_id", "lon", "lat")
              .where("street IS NOT NULL").groupBy("street", "zip", "city").agg(F.min(F.struct("point_id", "lon", "lat")).alias("point")))
    texts = rows.where(~given).select(_plain("defendant_address").alias("text")).where("text IS NOT NULL").distinct()
    words = F.split("text", " ")
    starts = texts.select("text", F.explode(F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, 1, n), " "))).alias("street"))
    rest = F.concat(F.expr("substring(text, length(street) + 1)"), F.lit(" "))
    follows = lambda c: F.coalesce(F.contains(rest, F.concat(F.lit(" "), F.col(c), F.lit(" "))), F.lit(False))
    best = (starts.join(points, "street").withColumn("by", F.when(follows("zip"), 0).when(follows("city"), 1)).where("by IS NOT NULL")
            .groupBy("text").agg(F.min(F.struct((-F.length("street")).alias("length"), "by", "point")).alias("best")))
    found = rows.withColumns({"_given": given, "_text": F.when(~given, _plain("defendant_address"))}).join(stored(best), F.col("_text") == F.col("text"), "left")
    pick = lambda c: F.when(F.col("_given"), F.col(c)).otherwise(F.col(f"best.point.{c}")).alias(c)
    source = F.when(F.col("_given"), "feed").when(F.col("best.by") == 0, "zip").when(F.col("best.by") == 1, "city").alias("source")
    out = found.select("case_number", "feed", "date_filed", "defendant_address", "extracted_at", pick("lon"), pick("lat"), source)
    year = F.year(parse_feed_date("date_filed")).alias("year")
    share = lambda missing: (F.count_if(missing) / F.count("*"))
    report = out.groupBy("feed", year).agg(share(~F.col("source").eqNullSafe("feed")).alias("without_point_before"), share(F.col("source").isNull()).alias("without_point_after"))
    write_csv(report, new_output_dir(spark, "located_filings"))
    return out


def _plain_sql(text: str) -> str:
    return f"NULLIF(trim(regexp_replace(upper({text}), '[^\\p{{L}}\\p{{Nd}}]+', ' ', 'g')), '')"


LOCATED_FILINGS_SQL = f"""
WITH f AS (SELECT *, row_number() OVER () AS n, {_plain_sql('defendant_address')} AS text, lon IS NOT NULL AND lat IS NOT NULL AND NOT (lon = 0 AND lat = 0) AS given FROM county_filings),
p AS (SELECT {_plain_sql('address')} AS street, NULLIF({_plain_sql('substr(zip, 1, 5)')}, '00000') AS zip, {_plain_sql('city')} AS city, point_id, lon, lat FROM address_points),
t AS (SELECT text, unnest(list_transform(range(1, len(string_split(text, ' ')) + 1), lambda i: array_to_string(string_split(text, ' ')[1:i], ' '))) AS street
  FROM (SELECT DISTINCT text FROM f WHERE NOT given AND text IS NOT NULL)),
m AS (SELECT text, length(street) AS size, point_id, lon, lat,
    CASE WHEN contains(substr(text, length(street) + 1) || ' ', ' ' || zip || ' ') THEN 'zip'
         WHEN contains(substr(text, length(street) + 1) || ' ', ' ' || city || ' ') THEN 'city' END AS source FROM t JOIN p USING (street)),
b AS (SELECT * FROM m WHERE source IS NOT NULL QUALIFY row_number() OVER (PARTITION BY text ORDER BY size DESC, source DESC, point_id) = 1)
SELECT case_number, feed, date_filed, defendant_address, extracted_at::TIMESTAMP AS extracted_at, CASE WHEN given THEN f.lon ELSE b.lon END AS lon,
  CASE WHEN given THEN f.lat ELSE b.lat END AS lat, CASE WHEN given THEN 'feed' ELSE b.source END AS source
FROM f LEFT JOIN b ON NOT given AND f.text = b.text
"""
