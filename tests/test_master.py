import pytest

from docketflow.plans import master
from tests.oracle import assert_same

CASES = [
    ("positive_amount_profile", master.positive_amount_profile, master.POSITIVE_AMOUNT_PROFILE_SQL),
    ("amount_profile", master.amount_profile, master.AMOUNT_PROFILE_SQL),
    ("fallback_zip", master.fallback_zip, master.FALLBACK_ZIP_SQL),
    ("latest_filings", master.latest_filings, master.LATEST_FILINGS_SQL),
    ("recent_filings", master.recent_filings, master.RECENT_FILINGS_SQL),
    ("older_filings", master.older_filings, master.OLDER_FILINGS_SQL),
    ("hearing_docket", master.hearing_docket, master.HEARING_DOCKET_SQL),
    ("master_version_counts", master.master_version_counts, master.MASTER_VERSION_COUNTS_SQL),
    ("merge_case_notes", master.merge_case_notes, master.MERGE_CASE_NOTES_SQL),
    ("patch_annotations", master.patch_annotations, master.PATCH_ANNOTATIONS_SQL),
    ("point_in_tract", master.point_in_tract, master.POINT_IN_TRACT_SQL),
    ("points_within_county", master.points_within_county, master.POINTS_WITHIN_COUNTY_SQL),
    ("vintage_district_join", master.vintage_district_join, master.VINTAGE_DISTRICT_JOIN_SQL),
    ("research_tract_extract", master.research_tract_extract, master.RESEARCH_TRACT_EXTRACT_SQL),
    ("district_filing_profile", master.district_filing_profile, master.DISTRICT_FILING_PROFILE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_equivalent_sql(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def test_docket_wide_layout(spark):
    from pyspark.sql import functions as F
    from docketflow.operators import master_reports as rep
    # made-up hearings for the test
    rows = [("Court 1-1", "2024-12-02", "09:10:00"), ("Court 1-1", "2024-12-02", "13:40:00"),
            ("Court 1-1", "2024-12-03", "09:20:00"), ("Court 2-1", "2024-12-03", "noon"),
            ("Court 2-1", "2025-12-01", "09:00:00"), ("Court 2-1", "2024-11-30", "09:00:00")]
    m = spark.createDataFrame(rows, "court string, d string, appearance_time string").withColumn(
        "appearance_date", F.col("d").cast("date"))
    docket = rep.hearing_docket(m, "2024-12-01")
    wide = rep.docket_wide(docket).collect()
    assert wide[0].__fields__ == ["court", "appearance_time", "2024-12-02", "2024-12-03"]
    got = [tuple(r) for r in wide]
    assert got == [("Court 1-1", "09:00:00", 1, 1), (None, "13:30:00", 1, 0),
                   ("Court 2-1", "Unassigned", 0, 1), ("Total", "-", 2, 2)]
