"""Jobs over the daily court report rows (``party_rows``).

The row-level jobs return one row per report row keyed by (source_file, source_row);
the others de-duplicate, collapse to cases, list files or correct place names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.operators import matching
from docketflow.operators import party as ops
from docketflow.plans.sqlparts import REPORT_DATE, name_of
from docketflow.sources import workbooks
from docketflow.sources.tables import PARTY_CELLS, read_table


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "party_rows")


def clean_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claimed amounts without thousands separators; a zero claim is labelled as not
    for non-payment of rent."""
    return ops.clean_amounts(_rows(spark, data_dir))


CLEAN_AMOUNT_SQL = """
SELECT source_file, source_row, replace(monetary_amount, ',', '') AS amount,
  CASE WHEN replace(monetary_amount, ',', '') = '0' THEN 'Not Non-Payment of Rent'
       ELSE replace(monetary_amount, ',', '') END AS amount_filed
FROM party_rows
"""


def clean_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone numbers without spaces; placeholder numbers get a not-provided label."""
    return ops.clean_phones(_rows(spark, data_dir))


CLEAN_PHONE_SQL = """
WITH p AS (SELECT source_file, source_row, replace(pl_phone, ' ', '') AS a, replace(def_phone, ' ', '') AS b FROM party_rows)
SELECT source_file, source_row,
  CASE WHEN a = '0' OR a LIKE '%0000000' THEN 'Phone Number Not Provided' ELSE a END AS pl_phone,
  CASE WHEN b = '0' OR b LIKE '%0000000' THEN 'Phone Number Not Provided' ELSE b END AS def_phone
FROM p
"""


def normalize_court(spark: SparkSession, data_dir: str) -> DataFrame:
    """Court labels in 'Court n-m' form, court 3-3 folded into 3-2."""
    return ops.normalize_courts(_rows(spark, data_dir))


NORMALIZE_COURT_SQL = """
WITH c AS (SELECT source_file, source_row, court, replace(replace(court, 'J-P', 'Court'), 'JP', 'Court') AS r FROM party_rows)
SELECT source_file, source_row, court,
  regexp_replace(regexp_replace(CASE WHEN r = 'Court 3-3' THEN 'Court 3-2' ELSE r END, '\\s+', ' ', 'g'), '^ | $', '', 'g') AS court_label
FROM c
"""


def normalize_hearing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hearing times as HH:MM:SS from 12-hour or 24-hour-with-seconds text."""
    return ops.normalize_hearing_times(_rows(spark, data_dir))


HEARING_TIME_EXPR = """CASE
    WHEN regexp_full_match(appear_time, '\\d{1,2}:\\d{2} (AM|PM)')
         AND TRY_CAST(regexp_extract(appear_time, '^(\\d+):', 1) AS INT) BETWEEN 1 AND 12
         AND TRY_CAST(regexp_extract(appear_time, ':(\\d{2})', 1) AS INT) <= 59
      THEN printf('%02d:%02d:00',
             TRY_CAST(regexp_extract(appear_time, '^(\\d+):', 1) AS INT) % 12
               + CASE WHEN appear_time LIKE '%PM' THEN 12 ELSE 0 END,
             TRY_CAST(regexp_extract(appear_time, ':(\\d{2})', 1) AS INT))
    WHEN regexp_full_match(appear_time, '\\d{1,2}:\\d{2}:\\d{2}')
         AND TRY_CAST(regexp_extract(appear_time, '^(\\d+):', 1) AS INT) <= 23
         AND TRY_CAST(regexp_extract(appear_time, ':(\\d{2}):', 1) AS INT) <= 59
         AND TRY_CAST(regexp_extract(appear_time, ':(\\d{2})$', 1) AS INT) <= 59
      THEN printf('%02d:%02d:%02d', TRY_CAST(regexp_extract(appear_time, '^(\\d+):', 1) AS INT),
             TRY_CAST(regexp_extract(appear_time, ':(\\d{2}):', 1) AS INT),
             TRY_CAST(regexp_extract(appear_time, ':(\\d{2})$', 1) AS INT))
  END"""

NORMALIZE_HEARING_TIME_SQL = f"""
SELECT source_file, source_row, appear_time, {HEARING_TIME_EXPR} AS hearing_time FROM party_rows
"""


def hearing_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-hour docket slot of each hearing; early hours move to the afternoon."""
    return ops.hearing_slots(_rows(spark, data_dir))


HEARING_SLOT_SQL = f"""
WITH t AS (SELECT source_file, source_row, {HEARING_TIME_EXPR} AS hearing_time FROM party_rows)
SELECT source_file, source_row, hearing_time,
  CASE WHEN hearing_time IS NULL THEN 'Unassigned' ELSE
    printf('%02d:%02d:00',
      CASE WHEN CAST(substr(hearing_time, 1, 2) AS INT) < 8 THEN CAST(substr(hearing_time, 1, 2) AS INT) + 12
           ELSE CAST(substr(hearing_time, 1, 2) AS INT) END,
      CASE WHEN CAST(substr(hearing_time, 4, 2) AS INT) < 30 THEN 0 ELSE 30 END) END AS slot
FROM t
"""


def null_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholder texts as real NULLs: 'NULL' name parts, blank cities, zero amounts."""
    return ops.null_sentinels(_rows(spark, data_dir))


NULL_SENTINELS_SQL = """
SELECT source_file, source_row,
  CASE WHEN pl_first_name = 'NULL' THEN NULL ELSE pl_first_name END AS pl_first_name,
  CASE WHEN pl_middle_name = 'NULL' THEN NULL ELSE pl_middle_name END AS pl_middle_name,
  CASE WHEN pl_last_name = 'NULL' THEN NULL ELSE pl_last_name END AS pl_last_name,
  CASE WHEN df_first_name = 'NULL' THEN NULL ELSE df_first_name END AS df_first_name,
  CASE WHEN df_middle_name = 'NULL' THEN NULL ELSE df_middle_name END AS df_middle_name,
  CASE WHEN df_last_name = 'NULL' THEN NULL ELSE df_last_name END AS df_last_name,
  CASE WHEN pl_city IN ('', ' ') THEN NULL ELSE pl_city END AS pl_city,
  CASE WHEN def_city IN ('', ' ') THEN NULL ELSE def_city END AS def_city,
  CASE WHEN monetary_amount = '0' THEN NULL ELSE monetary_amount END AS monetary_amount
FROM party_rows
"""


def party_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display names of plaintiff and defendant from their name parts."""
    return ops.party_names(_rows(spark, data_dir))


PARTY_NAMES_SQL = f"""
SELECT source_file, source_row, {name_of('pl')} AS plaintiff_name, {name_of('df')} AS defendant_name FROM party_rows
"""


def title_case_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title-cased names, addresses and cities; words also start after '-' and '/'."""
    return ops.title_case_names(_rows(spark, data_dir))


def _title_sql(col: str) -> str:
    low = f"lower({col})"
    return (f"array_to_string(list_transform(range(1, length({low}) + 1), lambda i: CASE WHEN i = 1 "
            f"OR substring({low}, i - 1, 1) IN (' ', '-', '/') THEN upper(substring({low}, i, 1)) "
            f"ELSE substring({low}, i, 1) END), '')")


TITLE_CASE_NAMES_SQL = "SELECT source_file, source_row, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL ELSE {_title_sql(c)} END AS {c}" for c in ops.TITLE_COLUMNS) + " FROM party_rows"


def conform_daily_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cells typed: filing and hearing dates as DATE, amount as DECIMAL(18,2)."""
    return ops.conform_daily_types(_rows(spark, data_dir))


def _report_date_sql(col: str) -> str:
    t = f"trim({col})"
    return f"""CASE
    WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN try_strptime({t}, '%m/%d/%Y')::DATE
    WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({t}, '%Y-%m-%d')::DATE
    WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN try_strptime(substr({t}, 1, 10), '%Y-%m-%d')::DATE
    WHEN regexp_full_match({t}, '\\d{{1,5}}') THEN (DATE '1899-12-30' + CAST({t} AS INTEGER))
  END"""


CONFORM_DAILY_TYPES_SQL = f"""
SELECT source_file, source_row, case_number,
  {_report_date_sql('file_date')} AS file_date,
  {_report_date_sql('appear_date')} AS appear_date,
  CASE WHEN regexp_full_match(replace(monetary_amount, ',', ''), '-?\\d+(\\.\\d{{1,2}})?')
       THEN TRY_CAST(replace(monetary_amount, ',', '') AS DECIMAL(18,2)) END AS amount
FROM party_rows
"""


def dedupe_party_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows without exact repeats, each with its first file and row number."""
    return ops.dedupe_party_rows(_rows(spark, data_dir))


_CELLS = ", ".join(PARTY_CELLS)
DEDUPE_PARTY_ROWS_SQL = f"""
WITH o AS (SELECT *, {REPORT_DATE} AS rd FROM party_rows),
r AS (SELECT *, row_number() OVER (PARTITION BY {_CELLS}
        ORDER BY rd IS NULL, rd, source_file, source_row) AS rn FROM o)
SELECT source_file, source_row, {_CELLS} FROM r WHERE rn = 1
"""


def collapse_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per case: the first report row's case values and the ordered distinct
    plaintiff and defendant names with their counts."""
    return ops.collapse_cases(_rows(spark, data_dir))


_VALUES = ", ".join(ops.CASE_VALUE_COLUMNS)
COLLAPSE_CASES_SQL = f"""
WITH o AS (SELECT *, row_number() OVER (ORDER BY rd IS NULL, rd, source_file, source_row) AS ord
           FROM (SELECT *, {REPORT_DATE} AS rd, {name_of('pl')} AS pl_name, {name_of('df')} AS df_name FROM party_rows)),
f AS (SELECT case_number, {_VALUES}, row_number() OVER (PARTITION BY case_number ORDER BY ord) AS rn FROM o),
pn AS (SELECT case_number, pl_name AS name, min(ord) AS first FROM o GROUP BY ALL),
dn AS (SELECT case_number, df_name AS name, min(ord) AS first FROM o GROUP BY ALL),
pl AS (SELECT case_number, string_agg(name, ', ' ORDER BY first) AS pl_names, CAST(count(*) AS INTEGER) AS num_plaintiffs FROM pn GROUP BY 1),
dl AS (SELECT case_number, string_agg(name, ', ' ORDER BY first) AS def_names, CAST(count(*) AS INTEGER) AS num_defendants FROM dn GROUP BY 1)
SELECT f.case_number, {", ".join("f." + c for c in ops.CASE_VALUE_COLUMNS)}, pl_names, num_plaintiffs, def_names, num_defendants
FROM f JOIN pl USING (case_number) JOIN dl USING (case_number) WHERE rn = 1
"""


def report_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report file seen, with its report date, canonical name and row count."""
    return ops.report_file_manifest(_rows(spark, data_dir))


REPORT_FILE_MANIFEST_SQL = f"""
WITH f AS (SELECT source_file, count(*) AS rows FROM party_rows GROUP BY 1),
d AS (SELECT *, {REPORT_DATE} AS report_date FROM f)
SELECT source_file, report_date,
  CASE WHEN report_date IS NOT NULL THEN split_part(source_file, '_Daily_', 1) || '_Daily_' || strftime(report_date, '%m%d%Y') || '.xlsx' END AS canonical_name,
  rows
FROM d
"""


def _dictionary(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    return read_table(spark, data_dir, "name_lists").filter(F.col("list_name") == list_name).select("ordinal", "value")


def fuzzy_city_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defendant and plaintiff cities corrected to the nearest dictionary city
    (edit-distance limits 5 and 3)."""
    rows = _rows(spark, data_dir).select("source_file", "source_row", "def_city", "pl_city")
    fixed = matching.fuzzy_match(rows, {"def_city_fixed": ("def_city", 5), "pl_city_fixed": ("pl_city", 3)},
                                 _dictionary(spark, data_dir, "city"))
    return fixed.select("source_file", "source_row", "def_city", "def_city_fixed", "pl_city", "pl_city_fixed")


def _fuzzy_sql(list_name: str, cols: dict) -> str:
    keys = " UNION ".join(f"SELECT regexp_replace(upper({src}), '[^A-Z]', '', 'g') AS key FROM party_rows WHERE {src} IS NOT NULL"
                          for src, _ in cols.values())
    best = f"""b AS (SELECT key, value, dist FROM (
        SELECT key, value, levenshtein(key, value) AS dist,
               row_number() OVER (PARTITION BY key ORDER BY levenshtein(key, value), ordinal) AS rn
        FROM ({keys}) k, (SELECT ordinal, value FROM name_lists WHERE list_name = '{list_name}') d) WHERE rn = 1)"""
    outs, joins = [], []
    for i, (target, (src, limit)) in enumerate(cols.items()):
        res = f"b{i}.value" if limit is None else f"CASE WHEN b{i}.dist <= {limit} THEN b{i}.value ELSE b{i}.key END"
        outs.append(f"{src}, CASE WHEN {src} IS NULL THEN NULL ELSE {res} END AS {target}")
        joins.append(f"LEFT JOIN b b{i} ON b{i}.key = regexp_replace(upper({src}), '[^A-Z]', '', 'g')")
    return f"WITH {best} SELECT source_file, source_row, {', '.join(outs)} FROM party_rows {' '.join(joins)}"


FUZZY_CITY_MATCH_SQL = _fuzzy_sql("city", {"def_city_fixed": ("def_city", 5), "pl_city_fixed": ("pl_city", 3)})


def fuzzy_state_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defendant and plaintiff states forced to the nearest code of the state list."""
    rows = _rows(spark, data_dir).select("source_file", "source_row", "def_state", "pl_state")
    fixed = matching.fuzzy_match(rows, {"def_state_fixed": ("def_state", None), "pl_state_fixed": ("pl_state", None)},
                                 _dictionary(spark, data_dir, "state"))
    return fixed.select("source_file", "source_row", "def_state", "def_state_fixed", "pl_state", "pl_state_fixed")


FUZZY_STATE_MATCH_SQL = _fuzzy_sql("state", {"def_state_fixed": ("def_state", None), "pl_state_fixed": ("pl_state", None)})


def _geocoded_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapsed cases from the de-duplicated report rows, geocoded on the defendant's
    street address and ZIP."""
    cases = ops.collapse_cases(ops.dedupe_party_rows(_rows(spark, data_dir)))
    return matching.geocode(cases, read_table(spark, data_dir, "address_points"), "def_address1", "def_zip")


def geocode_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates, matched address and match score for each case's defendant address."""
    return _geocoded_cases(spark, data_dir).select(
        "case_number", "def_address1", "def_city", "def_zip", "geo_address", "geo_score",
        F.col("geo_lon").alias("lon"), F.col("geo_lat").alias("lat"))


def gate_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocoded cases with coordinates blanked where the score is under 96 or missing."""
    gated = matching.gate_geocodes(_geocoded_cases(spark, data_dir))
    return gated.select("case_number", "def_address1", "def_zip", "geo_score",
                        F.col("geo_lon").alias("lon"), F.col("geo_lat").alias("lat"))


def geocode_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct case addresses scoring under 98 or unscored, for manual review."""
    g = _geocoded_cases(spark, data_dir)
    return matching.review_queue(g.select(
        "case_number", F.col("def_address1").alias("df_address"), F.col("def_city").alias("df_city"),
        F.col("def_zip").alias("df_zip"), F.col("geo_lat").alias("lat"), F.col("geo_lon").alias("long"),
        "geo_score"), ["case_number", "df_address", "df_city", "df_zip", "lat", "long"])


def workbook_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The header cells of every intact report workbook under unique names: expected, extra or missing."""
    files = read_table(spark, data_dir, "report_workbooks").select(F.col("path").alias("source_file"), "content")
    found = workbooks.workbook_columns(files).where("error IS NULL")
    return found.select(F.col("source_file").alias("path"), "name", "position", "header", "status")
