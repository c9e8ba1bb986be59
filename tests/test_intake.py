"""The daily run takes each report file once; the report rows here are made up for the test."""

from docketflow.plans import intake
from docketflow.sources.tables import MASTER_COLUMNS, PARTY_CELLS, read_table


def made_up_report(spark, file, **cells):
    row = {"case_number": "E1", "court": "JP 3-1", "file_date": "1/2/2025", "monetary_amount": "0", "pl_last_name": "ELM HOMES LLC",
           "df_last_name": "DOE", "def_address1": "12 OAK STT", "def_city": "ALLEN", "def_zip": "75002", **cells}
    schema = "source_file string, source_row long, " + ", ".join(f"{c} string" for c in PARTY_CELLS)
    return spark.createDataFrame([(file, 2, *[row.get(c) for c in PARTY_CELLS])], schema)


def test_recorded_files_are_not_taken_again(spark, odd_dir):
    ledger = read_table(spark, odd_dir, "report_ledger")
    old = ledger.where("path IS NOT NULL").first().path
    rows = made_up_report(spark, old).union(made_up_report(spark, "x_Daily_01032025.xlsx"))
    new = intake.new_rows(rows, ledger)
    assert [r.source_file for r in new.collect()] == ["x_Daily_01032025.xlsx"]
    after = intake.record_files(ledger, new)
    assert after.count() == ledger.count() + 1
    record = after.where("path = 'x_Daily_01032025.xlsx'").first()
    assert (str(record.report_date), record.status, record.rows) == ("2025-01-03", "archived", 1)
    assert intake.new_rows(rows, after).isEmpty()


def test_review_queue_keeps_coordinates_and_grows_once(spark, odd_dir):
    points = spark.createDataFrame([(1, "12 OAK ST", "75002", -97.0, 33.0)], "point_id long, address string, zip string, lon double, lat double")
    batch = intake.clean_batch(made_up_report(spark, "x_Daily_01032025.xlsx"), read_table(spark, odd_dir, "name_lists"), points)
    case = batch.select(*MASTER_COLUMNS, "geo_score").first()
    assert (case.geo_score, case.amount_filed) == (96, "Not Non-Payment of Rent")
    queue = intake.extend_queue(batch)
    assert [(r.lat, r.long) for r in queue.collect()] == [(33.0, -97.0)]
    stored = spark.createDataFrame([("E0", "1 Elm St", "Allen", "TX", "75002", None, None)], queue.schema)
    assert intake.extend_queue(batch, stored.union(queue)).count() == 2


def test_merged_master_is_the_version_written(spark, small_dir):
    found = intake.merge_master(spark, small_dir)
    assert found.inputFiles() and all("/case_master/" in f for f in found.inputFiles())
