import pytest

from docketflow.plans import reports
from tests.oracle import assert_same

CASES = [
    ("clean_amount", reports.clean_amount, reports.CLEAN_AMOUNT_SQL),
    ("clean_phone", reports.clean_phone, reports.CLEAN_PHONE_SQL),
    ("normalize_court", reports.normalize_court, reports.NORMALIZE_COURT_SQL),
    ("normalize_hearing_time", reports.normalize_hearing_time, reports.NORMALIZE_HEARING_TIME_SQL),
    ("hearing_slot", reports.hearing_slot, reports.HEARING_SLOT_SQL),
    ("null_sentinels", reports.null_sentinels, reports.NULL_SENTINELS_SQL),
    ("party_names", reports.party_names, reports.PARTY_NAMES_SQL),
    ("title_case_names", reports.title_case_names, reports.TITLE_CASE_NAMES_SQL),
    ("conform_daily_types", reports.conform_daily_types, reports.CONFORM_DAILY_TYPES_SQL),
    ("dedupe_party_rows", reports.dedupe_party_rows, reports.DEDUPE_PARTY_ROWS_SQL),
    ("collapse_cases", reports.collapse_cases, reports.COLLAPSE_CASES_SQL),
    ("report_file_manifest", reports.report_file_manifest, reports.REPORT_FILE_MANIFEST_SQL),
    ("fuzzy_city_match", reports.fuzzy_city_match, reports.FUZZY_CITY_MATCH_SQL),
    ("fuzzy_state_match", reports.fuzzy_state_match, reports.FUZZY_STATE_MATCH_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_equivalent_sql(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def test_manifest_odd_file_names(spark):
    from docketflow.operators import party
    # made-up report file names for the test
    rows = [("A_Daily_01052024.xlsx", 2), ("A_Daily_01052024.xlsx", 3), ("B_Daily_2024-01-06.xlsx", 2),
            ("C_Daily_13452024.xlsx", 2), ("notes.xlsx", 2)]
    df = spark.createDataFrame(rows, "source_file string, source_row long")
    got = {r.source_file: (r.report_date.isoformat() if r.report_date else None, r.canonical_name, r.rows)
           for r in party.report_file_manifest(df).collect()}
    assert got == {"A_Daily_01052024.xlsx": ("2024-01-05", "A_Daily_01052024.xlsx", 2),
                   "B_Daily_2024-01-06.xlsx": ("2024-01-06", "B_Daily_01062024.xlsx", 1),
                   "C_Daily_13452024.xlsx": (None, None, 1), "notes.xlsx": (None, None, 1)}
