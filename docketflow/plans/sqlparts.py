"""SQL fragments shared by the equivalent statements of the jobs (DuckDB dialect)."""

# Report date of a daily file from its name (MMDDYYYY or yyyy-MM-dd after '_Daily_').
REPORT_DATE = """CASE
    WHEN regexp_full_match(regexp_extract(source_file, '_Daily_(.*)\\.xlsx$', 1), '\\d{8}')
      THEN try_strptime(regexp_extract(source_file, '_Daily_(.*)\\.xlsx$', 1), '%m%d%Y')::DATE
    WHEN regexp_full_match(regexp_extract(source_file, '_Daily_(.*)\\.xlsx$', 1), '\\d{4}-\\d{2}-\\d{2}')
      THEN try_strptime(regexp_extract(source_file, '_Daily_(.*)\\.xlsx$', 1), '%Y-%m-%d')::DATE
  END"""


def name_of(prefix: str) -> str:
    """Display name from the three name parts, skipping NULL and 'NULL'."""
    parts = ", ".join(f"CASE WHEN {prefix}_{p}_name <> 'NULL' THEN {prefix}_{p}_name END"
                      for p in ("first", "middle", "last"))
    return f"concat_ws(' ', {parts})"


def feed_date(col: str) -> str:
    """Feed date: yyyy-MM-dd, M/d/yyyy, or the date part of an ISO timestamp."""
    return f"""CASE
    WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({col}, '%Y-%m-%d')::DATE
    WHEN regexp_full_match({col}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN try_strptime({col}, '%m/%d/%Y')::DATE
    WHEN regexp_matches({col}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}') THEN try_strptime(substr({col}, 1, 10), '%Y-%m-%d')::DATE
  END"""


def squish(expr: str) -> str:
    return f"regexp_replace(regexp_replace({expr}, '\\s+', ' ', 'g'), '^ | $', '', 'g')"


def title_words(expr: str) -> str:
    """Lower-case, then upper-case each character that starts a whitespace-separated word."""
    return (f"array_to_string(list_transform(range(1, length(lower({expr})) + 1), "
            f"lambda i: CASE WHEN i = 1 OR regexp_matches(substring(lower({expr}), i - 1, 1), '\\s') "
            f"THEN upper(substring(lower({expr}), i, 1)) ELSE substring(lower({expr}), i, 1) END), '')")


def extract_city(col: str) -> str:
    spaced = f"regexp_replace({col}, '[\\p{{P}}0-9]', ' ', 'g')"
    titled = title_words(squish(spaced))
    no_state = f"regexp_replace({titled}, '^(.*?)Tx', '\\1')"
    last = f"string_split({squish(no_state)}, ' ')[-1]"
    return f"CASE WHEN {col} IS NULL THEN NULL WHEN length({last}) = 1 THEN '' ELSE {last} END"


def extract_zip(col: str) -> str:
    cleaned = squish(f"regexp_replace(regexp_replace({col}, '\\p{{P}}', '', 'g'), '\\p{{L}}', ' ', 'g')")
    return f"CASE WHEN {col} IS NULL THEN NULL ELSE substr(string_split({cleaned}, ' ')[-1], 1, 5) END"


def harmonized(feeds: str = "county_filings") -> str:
    """The harmonised feed table as a sub-query."""
    return f"""(SELECT case_number,
    CASE feed WHEN 'A' THEN '90101' WHEN 'B' THEN '90103' WHEN 'C' THEN '90105' WHEN 'D' THEN '90107' END AS county_id,
    CASE WHEN regexp_extract(location, '(\\d+)', 1) <> '' THEN
      (CASE feed WHEN 'A' THEN '90101' WHEN 'B' THEN '90103' WHEN 'C' THEN '90105' WHEN 'D' THEN '90107' END)
      || '-' || regexp_extract(location, '(\\d+)', 1) END AS precinct_id,
    CASE WHEN feed = 'A' THEN subprecinct END AS subprecinct_id,
    {feed_date('date_filed')} AS date,
    CASE WHEN feed = 'A' AND regexp_full_match(amount, '-?\\d+(\\.\\d+)?') THEN TRY_CAST(amount AS DECIMAL(18,2)) END AS amount,
    {extract_zip('defendant_address')} AS zip_id,
    {extract_city('defendant_address')} AS city_id,
    lon, lat, plaintiff_name, plaintiff_address, feed, defendant_name, defendant_address
  FROM {feeds})"""
