import pytest

from docketflow.plans import census, ledger
from tests.oracle import assert_same

CASES = [
    ("missing_report_dates", ledger.missing_report_dates, ledger.MISSING_REPORT_DATES_SQL),
    ("mark_covered_dates", ledger.mark_covered_dates, ledger.MARK_COVERED_DATES_SQL),
    ("quarantine_report_files", ledger.quarantine_report_files, ledger.QUARANTINE_REPORT_FILES_SQL),
    ("survey_estimates_wide", census.survey_estimates_wide, census.SURVEY_ESTIMATES_WIDE_SQL),
    ("demographic_rates", census.demographic_rates, census.DEMOGRAPHIC_RATES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_equivalent_sql(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def test_missing_dates_edge_cases(spark):
    from pyspark.sql import functions as F
    from docketflow.operators import ledger as ops
    led = spark.createDataFrame([("2024-03-01",), ("2024-03-03",)], "d string").select(F.col("d").cast("date").alias("report_date"))
    got = [r.report_date.isoformat() for r in ops.missing_report_dates(led, "2024-03-06").orderBy("report_date").collect()]
    assert got == ["2024-03-04", "2024-03-05"]
    assert ops.missing_report_dates(led, "2024-03-04").count() == 0
    assert ops.missing_report_dates(led, "2024-03-01").count() == 0
    assert ops.missing_report_dates(led.limit(0), "2024-03-06").count() == 0
    assert ops.mark_covered_dates(led, "2024-03-05", "2024-03-01").count() == 0
