"""Monthly filing statistics per area and the coverage checks over the feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Geography label -> column of the tagged case table, in published order.
MAP_GEOGRAPHIES = [("County", "county_id"), ("Precinct", "precinct_id"), ("Census Tract", "tract_id"),
                   ("Zip", "zip_id"), ("City Council", "council_id"), ("Elementary School", "elem_id"),
                   ("Middle School", "midd_id"), ("High School", "high_id")]
METRICS = ["tot_evic", "med_amount", "mean_amount"]


def _monthly(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Count, exact median and mean of ``amount`` per ``keys``, where zero counts as missing.

    Equal amounts are counted first, so that only distinct ones are gathered for a median, however many filings
    an area has.  The mean is taken over decimals, so it does not depend on the order of addition.
    """
    amount = F.when(F.col("amount") != 0, F.col("amount")).cast("decimal(38,6)").alias("amount")
    counted = rows.select(*keys, amount).groupBy(*keys, "amount").agg(F.count(F.lit(1)).alias("n"))
    known = F.sum(F.when(F.col("amount").isNotNull(), F.col("n")))
    return counted.groupBy(*keys).agg(F.sum("n").alias("tot_evic"), F.expr("percentile(cast(amount AS double), 0.5, n)").alias("med_amount"),
                                      (F.sum(F.col("amount") * F.col("n")).cast("double") / known).alias("mean_amount"))


def monthly_area_metrics(cases: DataFrame, area_col: str, date_col: str = "date", amount_col: str = "amount") -> DataFrame:
    """Per area and calendar month: filings (repeats included) and the median and mean
    claimed amount, where a zero amount counts as missing.  Empty areas are dropped."""
    rows = cases.filter(F.col(area_col).isNotNull() & (F.col(area_col) != ""))
    return _monthly(rows.select(F.col(area_col).alias("Name"), F.year(date_col).alias("Year"), F.month(date_col).alias("Month"),
                                F.col(amount_col).alias("amount")), ["Name", "Year", "Month"])


def multi_geography_metrics(cases: DataFrame, geographies=None, date_col: str = "date",
                            amount_col: str = "amount") -> DataFrame:
    """The monthly statistics for several geographies stacked in one table.

    Each case row is unpivoted into one (Geography, Name) row per geography and all are
    aggregated together, instead of one aggregation per geography.
    """
    geographies = geographies or MAP_GEOGRAPHIES
    pairs = F.array(*[F.struct(F.lit(label).alias("Geography"), F.col(col).cast("string").alias("Name"))
                      for label, col in geographies])
    rows = cases.select(F.year(date_col).alias("Year"), F.month(date_col).alias("Month"), F.col(amount_col).alias("amount"), F.inline(pairs))
    return _monthly(rows.filter("Name IS NOT NULL AND Name <> ''"), ["Name", "Geography", "Year", "Month"])


def metrics_long(stats: DataFrame) -> DataFrame:
    """One row per measure (tot_evic, med_amount, mean_amount) with a DOUBLE value."""
    return (stats.select("Name", "Geography", "Year", "Month",
                         *[F.col(m).cast("double").alias(m) for m in METRICS])
                 .unpivot(["Name", "Geography", "Year", "Month"], METRICS, "Metric", "value"))


def metrics_wide(long: DataFrame, names: list[str] | None = None) -> DataFrame:
    """One column per area name, one row per geography, year, month and measure.

    Pass ``names`` to fix the columns; otherwise the distinct names are read first (one
    small aggregate), so Spark's pivot-value discovery limit never applies.
    """
    if names is None:
        names = sorted(r[0] for r in long.select("Name").distinct().collect())
    return long.groupBy("Geography", "Year", "Month", "Metric").pivot("Name", names).agg(F.first("value"))


def pivot_counts(rows: DataFrame, row_col: Column, col: str, values: list[str], measure: Column | None = None,
                 row_name: str = "year") -> DataFrame:
    """Cross-tab of ``row_col`` by the given values of ``col``: counts, or the average of
    ``measure``.  Absent cells are NULL."""
    g = rows.groupBy(row_col.alias(row_name)).pivot(col, values)
    return g.count() if measure is None else g.agg(F.avg(measure))
