"""Jobs over the stored case master: amount profiles, reports, the hearing docket,
annotations and spatial tagging of case points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.functions import text
from docketflow.functions.numbers import parse_exact, parse_money
from docketflow.operators import master_reports as rep
from docketflow.operators import notes as note_ops
from docketflow.operators import spatial, tagging
from docketflow.plans.sqlspatial import edges_cte, membership_cte
from docketflow.sources.tables import MASTER_COLUMNS, MASTER_REPORT_COLUMNS, read_table
from docketflow.sources.writers import publish


def _master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "case_master")


def _layer(spark: SparkSession, data_dir: str, layer: str, vintage: int | None = None) -> DataFrame:
    b = read_table(spark, data_dir, "boundaries").filter(F.col("layer") == layer)
    return b if vintage is None else b.filter(F.col("vintage") == vintage)


_AMOUNT_DOUBLE_SQL = "CASE WHEN regexp_full_match(replace(amount, ',', ''), '-?\\d+(\\.\\d+)?') THEN CAST(replace(amount, ',', '') AS DOUBLE) END"
_AMOUNT_DECIMAL_SQL = "CASE WHEN regexp_full_match(replace(amount, ',', ''), '-?\\d+(\\.\\d+)?') THEN TRY_CAST(replace(amount, ',', '') AS DECIMAL(18,2)) END"


def positive_amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per filing year: rows, mean and median of positive amounts, and counts of
    missing, positive and zero amounts."""
    m = _master(spark, data_dir)
    return rep.amount_profile(m, parse_exact("amount"), F.year("filed_date"), positive_only=True)


POSITIVE_AMOUNT_PROFILE_SQL = f"""
WITH a AS (SELECT CAST(year(filed_date) AS INTEGER) AS year, {_AMOUNT_DOUBLE_SQL} AS amt FROM case_master)
SELECT year, count(*) AS count, avg(CASE WHEN amt > 0 THEN amt END) AS filing_amount_mean,
  median(CASE WHEN amt > 0 THEN amt END) AS filing_amount_med,
  CAST(count(*) FILTER (WHERE amt IS NULL) AS BIGINT) AS amount_na_count,
  CAST(count(*) FILTER (WHERE amt > 0) AS BIGINT) AS amount_gt0_count,
  CAST(count(*) FILTER (WHERE amt = 0) AS BIGINT) AS amount_eq0_count
FROM a GROUP BY year
"""


def amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per filing year: mean and median of all amounts (zeros included), the exact
    total claimed, and counts of missing, positive and zero amounts."""
    m = _master(spark, data_dir)
    out = rep.amount_profile(m, parse_exact("amount"), F.year("filed_date"), positive_only=False,
                             total=parse_money("amount", max_places=None))
    return out


AMOUNT_PROFILE_SQL = f"""
WITH a AS (SELECT CAST(year(filed_date) AS INTEGER) AS year, {_AMOUNT_DOUBLE_SQL} AS amt, {_AMOUNT_DECIMAL_SQL} AS dec FROM case_master)
SELECT year, count(*) AS count, avg(amt) AS filing_amount_mean, median(amt) AS filing_amount_med,
  CAST(count(*) FILTER (WHERE amt IS NULL) AS BIGINT) AS amount_na_count,
  CAST(count(*) FILTER (WHERE amt > 0) AS BIGINT) AS amount_gt0_count,
  CAST(count(*) FILTER (WHERE amt = 0) AS BIGINT) AS amount_eq0_count,
  CAST(coalesce(sum(dec), 0) AS DECIMAL(18,2)) AS total_amount
FROM a GROUP BY year
"""


def fallback_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plaintiff ZIPs stored as the placeholder '0' replaced by the defendant's ZIP."""
    m = _master(spark, data_dir)
    return m.select("case_number", "filed_date", "df_zip", text.fallback_zip("pl_zip", "df_zip").alias("pl_zip"))


FALLBACK_ZIP_SQL = """
SELECT case_number, filed_date, df_zip, CASE WHEN pl_zip = '0' THEN df_zip ELSE pl_zip END AS pl_zip FROM case_master
"""


def latest_filings(spark: SparkSession, data_dir: str, n: int = 44999) -> DataFrame:
    """The n newest stored filings with their position (the report's row capacity)."""
    return rep.latest_filings(_master(spark, data_dir), n)


LATEST_FILINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY filed_date DESC NULLS LAST, case_number ASC NULLS LAST) AS BIGINT) AS position,
  case_number, filed_date
FROM case_master ORDER BY position LIMIT 44999
"""

_TIE_BREAK = [c for c in MASTER_REPORT_COLUMNS if c not in ("filed_date", "case_number")]
_TIE_BREAK_SQL = ", ".join(f"{c} ASC NULLS LAST" for c in _TIE_BREAK)


def _report_order():
    return rep.newest_first() + [F.col(c).asc_nulls_last() for c in _TIE_BREAK]


def recent_filings(spark: SparkSession, data_dir: str, as_of: str = "2025-01-01") -> DataFrame:
    """Filings from the last four weeks before ``as_of``, newest first, without
    coordinates; published as the recent-filings report."""
    m = _master(spark, data_dir)
    rows = m.filter(F.col("filed_date") >= F.date_sub(F.lit(as_of).cast("date"), 28)).select(*MASTER_REPORT_COLUMNS)
    return publish(rep.with_position(rows, _report_order()), "recent_filings")


def _report_sql(where: str) -> str:
    cols = ", ".join(MASTER_REPORT_COLUMNS)
    return f"""
SELECT CAST(row_number() OVER (ORDER BY filed_date DESC NULLS LAST, case_number ASC NULLS LAST, {_TIE_BREAK_SQL}) AS BIGINT) AS position,
  {cols}
FROM case_master WHERE {where}
"""


RECENT_FILINGS_SQL = _report_sql("filed_date >= DATE '2025-01-01' - INTERVAL 28 DAY")


def older_filings(spark: SparkSession, data_dir: str, as_of: str = "2025-01-01") -> DataFrame:
    """Filings older than four weeks but within 189 days of ``as_of``, newest first,
    without coordinates; published as the older-filings report."""
    m = _master(spark, data_dir)
    d = F.lit(as_of).cast("date")
    rows = m.filter((F.col("filed_date") > F.date_sub(d, 189)) & (F.col("filed_date") < F.date_sub(d, 28)))
    return publish(rep.with_position(rows.select(*MASTER_REPORT_COLUMNS), _report_order()), "older_filings")


OLDER_FILINGS_SQL = _report_sql("filed_date > DATE '2025-01-01' - INTERVAL 189 DAY AND filed_date < DATE '2025-01-01' - INTERVAL 28 DAY")


def hearing_docket(spark: SparkSession, data_dir: str, as_of: str = "2024-12-01") -> DataFrame:
    """Hearings in the year from ``as_of`` by court, half-hour slot and date, with a
    total per date.  The wide, publishable docket is written alongside."""
    docket = rep.hearing_docket(_master(spark, data_dir), as_of)
    from docketflow.session import cut_lineage, new_output_dir
    from docketflow.sources.writers import write_csv
    done = cut_lineage(docket)
    write_csv(rep.docket_wide(done), new_output_dir(spark, "published/hearing_docket"))
    return done


HEARING_DOCKET_SQL = """
WITH r AS (SELECT court, appearance_date,
    CASE WHEN regexp_full_match(appearance_time, '\\d{1,2}:\\d{2}:\\d{2}') THEN
      printf('%02d:%02d:00',
        CASE WHEN CAST(split_part(appearance_time, ':', 1) AS INT) < 8 THEN CAST(split_part(appearance_time, ':', 1) AS INT) + 12
             ELSE CAST(split_part(appearance_time, ':', 1) AS INT) END,
        CASE WHEN CAST(split_part(appearance_time, ':', 2) AS INT) < 30 THEN 0 ELSE 30 END)
    ELSE 'Unassigned' END AS slot
  FROM case_master
  WHERE appearance_date >= DATE '2024-12-01' AND appearance_date < DATE '2025-12-01')
SELECT court, slot, appearance_date, count(*) AS cases FROM r GROUP BY ALL
UNION ALL
SELECT 'Total', '-', appearance_date, count(*) FROM r GROUP BY appearance_date
"""


def master_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases stored as more than one row: rows, distinct versions, first and last filing."""
    return rep.master_version_counts(_master(spark, data_dir))


MASTER_VERSION_COUNTS_SQL = f"""
WITH v AS (SELECT {", ".join(MASTER_COLUMNS)}, count(*) AS n FROM case_master GROUP BY ALL)
SELECT case_number, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
  min(filed_date) AS first_filed, max(filed_date) AS last_filed
FROM v GROUP BY case_number HAVING sum(n) > 1
"""


def merge_case_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One annotation row per case; each column's distinct notes joined by ' | '."""
    return note_ops.merge_case_notes(read_table(spark, data_dir, "case_notes"))


def _merge_notes_sql() -> str:
    parts = []
    for c in ("rental_assistance_org", "legal_assistance_org", "outcome_notes"):
        parts.append(f"""{c}_v AS (SELECT case_number, {c} AS value, min(edited_at) AS first FROM case_notes
  WHERE {c} IS NOT NULL GROUP BY ALL),
{c}_j AS (SELECT case_number, string_agg(value, ' | ' ORDER BY first, value) AS {c} FROM {c}_v GROUP BY 1)""")
    return f"""WITH {", ".join(parts)}
SELECT k.case_number,
  coalesce(a.rental_assistance_org, '') AS rental_assistance_org,
  coalesce(b.legal_assistance_org, '') AS legal_assistance_org,
  coalesce(c.outcome_notes, '') AS outcome_notes
FROM (SELECT DISTINCT case_number FROM case_notes) k
LEFT JOIN rental_assistance_org_j a USING (case_number)
LEFT JOIN legal_assistance_org_j b USING (case_number)
LEFT JOIN outcome_notes_j c USING (case_number)"""


MERGE_CASE_NOTES_SQL = _merge_notes_sql()


def patch_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows with their annotation columns replaced by the merged notes."""
    merged = note_ops.merge_case_notes(read_table(spark, data_dir, "case_notes"))
    patched = note_ops.patch_annotations(_master(spark, data_dir), merged)
    return patched.select("case_number", "filed_date", "plaintiff_name", "defendant_name",
                          "rental_assistance_org", "legal_assistance_org", "outcome_notes")


PATCH_ANNOTATIONS_SQL = f"""
WITH n AS ({MERGE_CASE_NOTES_SQL})
SELECT m.case_number, m.filed_date, m.plaintiff_name, m.defendant_name,
  CASE WHEN n.case_number IS NOT NULL THEN n.rental_assistance_org ELSE m.rental_assistance_org END AS rental_assistance_org,
  CASE WHEN n.case_number IS NOT NULL THEN n.legal_assistance_org ELSE m.legal_assistance_org END AS legal_assistance_org,
  CASE WHEN n.case_number IS NOT NULL THEN n.outcome_notes ELSE m.outcome_notes END AS outcome_notes
FROM case_master m LEFT JOIN n ON m.case_number = n.case_number
"""


# ---------------------------------------------------------------------------
# Spatial tagging of case points

def point_in_tract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored case version with the 2020 tract containing its point (one row per
    containing tract; NULL when none or no point)."""
    m = _master(spark, data_dir).select("case_number", "filed_date", "X", "Y")
    tracts = _layer(spark, data_dir, "tract", 2020).select(F.col("id").alias("tract_id"), "geometry")
    return spatial.join_points(m, tracts, "tract_id", "left", lon="X", lat="Y")


_PTS = "pts AS (SELECT DISTINCT X AS px, Y AS py FROM case_master WHERE X IS NOT NULL AND Y IS NOT NULL)"
POINT_IN_TRACT_SQL = f"""
WITH {edges_cte('te', "layer = 'tract' AND vintage = 2020")}, {_PTS}, {membership_cte('m', 'pts', 'te')}
SELECT c.case_number, c.filed_date, c.X, c.Y, m.id AS tract_id
FROM case_master c LEFT JOIN m ON c.X = m.px AND c.Y = m.py
"""


def points_within_county(spark: SparkSession, data_dir: str, county: str = "90101") -> DataFrame:
    """Stored case versions whose point falls in (or on the border of) one county."""
    m = _master(spark, data_dir).select("case_number", "filed_date", "X", "Y")
    region = _layer(spark, data_dir, "county").filter(F.col("id") == county).select("id", "geometry")
    return spatial.join_points(m, region, "id", "left_semi", lon="X", lat="Y")


POINTS_WITHIN_COUNTY_SQL = f"""
WITH {edges_cte('ce', "layer = 'county' AND id = '90101'")}, {_PTS}, {membership_cte('m', 'pts', 'ce')}
SELECT c.case_number, c.filed_date, c.X, c.Y FROM case_master c
WHERE EXISTS (SELECT 1 FROM m WHERE m.px = c.X AND m.py = c.Y)
"""


def districts_in_force(rows: DataFrame, districts: DataFrame, lon: str, lat: str, date_col: str,
                       max_lag: int = 1) -> DataFrame:
    """Rows joined with the house district containing their point in the map in force
    in their filing year (a map serves at most ``max_lag`` years after its vintage).
    Adds vintage and district_id; one row per containing district, else NULLs."""
    vintages = F.array(*[F.lit(r.vintage) for r in districts.select("vintage").distinct().collect()]).cast("array<int>")
    year = F.year(date_col)
    newest = F.array_max(F.filter(vintages, lambda v: v <= year))
    found = spatial.containing(rows, districts, ["vintage", "id"], "_areas", lon, lat)
    held = F.filter("_areas", lambda a: (a["vintage"] == newest) & (year - newest <= max_lag))
    return found.withColumn("_area", F.explode_outer(held)).select(*rows.columns, "_area.vintage", F.col("_area.id").alias("district_id"))


def vintage_district_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored case version in the house district in force in its filing year."""
    m = _master(spark, data_dir).select("case_number", "filed_date", "X", "Y")
    out = districts_in_force(m, _layer(spark, data_dir, "house_district"), "X", "Y", "filed_date")
    return out.select("case_number", "filed_date", "vintage", "district_id")


VINTAGE_DISTRICT_JOIN_SQL = f"""
WITH {edges_cte('he', "layer = 'house_district'", "vintage")}, {_PTS}, {membership_cte('m', 'pts', 'he', 'vintage')},
yv AS (SELECT y, max(v) AS v FROM (SELECT DISTINCT year(filed_date) AS y FROM case_master) ys,
        (SELECT DISTINCT vintage AS v FROM boundaries WHERE layer = 'house_district') vs WHERE v <= y GROUP BY y),
c AS (SELECT c.*, CASE WHEN yv.y - yv.v <= 1 THEN yv.v END AS v FROM case_master c LEFT JOIN yv ON year(c.filed_date) = yv.y)
SELECT c.case_number, c.filed_date, m.vintage, m.id AS district_id
FROM c LEFT JOIN m ON c.X = m.px AND c.Y = m.py AND m.vintage = c.v
"""


RESEARCH_COLUMNS = [c for c in MASTER_REPORT_COLUMNS] + ["GEOID_2010", "NAME_2010", "GEOID_2020", "NAME_2020",
                                                           "lon", "lat", "zip"]


def research_tract_extract(spark: SparkSession, data_dir: str, county: str = "90101") -> DataFrame:
    """Geocoded master rows inside one county, with the containing 2010 and 2020 tract
    ids and names side by side; written as a headed CSV extract."""
    m = _master(spark, data_dir).filter(F.col("X").isNotNull() & F.col("Y").isNotNull())
    specs = [("county", "_county", None, False), ("tract", "_2010", 2010, True), ("tract", "_2020", 2020, True)]
    areas = read_table(spark, data_dir, "boundaries").filter((F.col("layer") != "county") | (F.col("id") == county))
    rows = tagging.tag_points(m, areas, specs, "X", "Y").where(F.size("_county") > 0)
    for vintage in (2010, 2020):
        rows = rows.withColumn(f"_{vintage}", F.explode_outer(f"_{vintage}")).withColumns(
            {f"GEOID_{vintage}": F.col(f"_{vintage}.id"), f"NAME_{vintage}": F.col(f"_{vintage}.name")})
    out = rows.select(*MASTER_REPORT_COLUMNS, "GEOID_2010", "NAME_2010", "GEOID_2020", "NAME_2020",
                      F.col("X").alias("lon"), F.col("Y").alias("lat"), F.substring("df_zip", 1, 5).alias("zip"))
    return publish(out, "research_tract_extract")


RESEARCH_TRACT_EXTRACT_SQL = f"""
WITH {edges_cte('ce', "layer = 'county' AND id = '90101'")},
{edges_cte('t10', "layer = 'tract' AND vintage = 2010", "name")},
{edges_cte('t20', "layer = 'tract' AND vintage = 2020", "name")}, {_PTS},
{membership_cte('mc', 'pts', 'ce')}, {membership_cte('m10', 'pts', 't10', 'name')}, {membership_cte('m20', 'pts', 't20', 'name')}
SELECT {", ".join("c." + x for x in MASTER_REPORT_COLUMNS)},
  m10.id AS GEOID_2010, m10.name AS NAME_2010, m20.id AS GEOID_2020, m20.name AS NAME_2020,
  c.X AS lon, c.Y AS lat, substr(c.df_zip, 1, 5) AS zip
FROM case_master c
JOIN (SELECT DISTINCT px, py FROM mc) k ON c.X = k.px AND c.Y = k.py
LEFT JOIN m10 ON c.X = m10.px AND c.Y = m10.py
LEFT JOIN m20 ON c.X = m20.px AND c.Y = m20.py
"""


def district_filing_profile(spark: SparkSession, data_dir: str, district: str = "101") -> DataFrame:
    """Per filing year (2017 on), filings inside one house district - in the map in force
    that year - with their claimed-amount profile and the district's survey figures."""
    m = _master(spark, data_dir).filter(F.col("X").isNotNull() & F.col("Y").isNotNull()
                                        & (F.year("filed_date") >= 2017))
    districts = _layer(spark, data_dir, "house_district").filter(F.col("id") == district)
    tagged = districts_in_force(m, districts, "X", "Y", "filed_date").filter(F.col("district_id").isNotNull())
    amount = parse_exact("amount", strip=",$")
    prof = rep.amount_profile(tagged, amount, F.year("filed_date"), positive_only=True)
    est = (read_table(spark, data_dir, "census_estimates")
           .filter((F.col("level") == "house_district") & (F.col("id") == district)
                   & F.col("variable").isin("rohh", "pop_u18", "bp_u18"))
           .groupBy("year").pivot("variable", ["rohh", "pop_u18", "bp_u18"]).agg(F.max("estimate")))
    return prof.join(est, "year", "left").select(
        "year", "count", "filing_amount_mean", "filing_amount_med", "amount_na_count", "amount_gt0_count",
        "amount_eq0_count", "rohh", "pop_u18", "bp_u18")


DISTRICT_FILING_PROFILE_SQL = f"""
WITH {edges_cte('he', "layer = 'house_district' AND id = '101'", "vintage")},
pts AS (SELECT DISTINCT X AS px, Y AS py FROM case_master WHERE X IS NOT NULL AND Y IS NOT NULL),
{membership_cte('m', 'pts', 'he', 'vintage')},
yv AS (SELECT y, max(v) AS v FROM (SELECT DISTINCT year(filed_date) AS y FROM case_master) ys,
        (SELECT DISTINCT vintage AS v FROM boundaries WHERE layer = 'house_district') vs WHERE v <= y GROUP BY y),
r AS (SELECT CAST(year(c.filed_date) AS INTEGER) AS year,
        CASE WHEN regexp_full_match(replace(replace(c.amount, ',', ''), '$', ''), '-?\\d+(\\.\\d+)?')
             THEN CAST(replace(replace(c.amount, ',', ''), '$', '') AS DOUBLE) END AS amt
      FROM case_master c JOIN yv ON year(c.filed_date) = yv.y AND yv.y - yv.v <= 1
      JOIN m ON c.X = m.px AND c.Y = m.py AND m.vintage = yv.v
      WHERE year(c.filed_date) >= 2017),
e AS (SELECT year, max(estimate) FILTER (WHERE variable = 'rohh') AS rohh,
        max(estimate) FILTER (WHERE variable = 'pop_u18') AS pop_u18, max(estimate) FILTER (WHERE variable = 'bp_u18') AS bp_u18
      FROM census_estimates WHERE level = 'house_district' AND id = '101' GROUP BY year)
SELECT r.year, count(*) AS count, avg(CASE WHEN amt > 0 THEN amt END) AS filing_amount_mean,
  median(CASE WHEN amt > 0 THEN amt END) AS filing_amount_med,
  CAST(count(*) FILTER (WHERE amt IS NULL) AS BIGINT) AS amount_na_count,
  CAST(count(*) FILTER (WHERE amt > 0) AS BIGINT) AS amount_gt0_count,
  CAST(count(*) FILTER (WHERE amt = 0) AS BIGINT) AS amount_eq0_count,
  any_value(e.rohh) AS rohh, any_value(e.pop_u18) AS pop_u18, any_value(e.bp_u18) AS bp_u18
FROM r LEFT JOIN e ON r.year = e.year GROUP BY r.year
"""
