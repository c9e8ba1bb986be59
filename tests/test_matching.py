"""Geocoding against the address reference table, and the daily intake's master merge."""

from pyspark.sql import functions as F


def test_merge_keeps_versions_and_drops_repeats(spark, odd_dir):
    from docketflow.plans import intake
    from docketflow.sources.tables import MASTER_COLUMNS, read_table
    master = read_table(spark, odd_dir, "case_master")
    batch = master.limit(5)
    merged = intake.merge_into_master(master, batch, read_table(spark, odd_dir, "case_notes"))
    assert merged.count() == merged.distinct().count()
    assert merged.columns == MASTER_COLUMNS
    assert merged.select("case_number").distinct().count() == master.select("case_number").distinct().count()
