"""Reports over the stored case master: amount profiles, recency views, the hearing
docket and version counts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketflow.functions import dates


def _as_date(d) -> Column:
    if isinstance(d, (_dt.date, str)):
        return F.lit(str(d)).cast("date")
    return d


def amount_profile(df: DataFrame, amount: Column, group: Column, positive_only: bool,
                   total: Column | None = None) -> DataFrame:
    """Per group: rows, mean and exact median of amounts (> 0 only, or all non-NULL
    amounts), and counts of NULL, positive and zero amounts; optionally the exact total.

    ``amount`` should be an exact decimal so the mean does not depend on partitioning.
    """
    a = amount
    stat = F.when(a > 0, a) if positive_only else a
    aggs = [F.count(F.lit(1)).alias("count"),
            F.avg(stat).cast("double").alias("filing_amount_mean"),
            F.median(stat.cast("double")).alias("filing_amount_med"),
            F.count_if(a.isNull()).alias("amount_na_count"),
            F.count_if(a > 0).alias("amount_gt0_count"),
            F.count_if(a == 0).alias("amount_eq0_count")]
    if total is not None:
        aggs.append(F.coalesce(F.sum(total), F.lit(0)).cast("decimal(18,2)").alias("total_amount"))
    return df.groupBy(group.cast("int").alias("year")).agg(*aggs)


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in ``order`` without pulling all rows into one task.

    Rows are range-partitioned and sorted on ``order`` and checkpointed, which fixes
    the partitioning.  Each partition then numbers its rows and adds the row count of
    all earlier partitions, taken from a table with one row per partition.
    """
    from docketflow.session import cut_lineage
    ranged = cut_lineage(df.repartitionByRange(*order).sortWithinPartitions(*order))
    ranged = (ranged.withColumn("_pid", F.spark_partition_id())
                    .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    out = ranged.join(F.broadcast(offsets), "_pid")
    return out.select((F.col("_off") + F.col("_local") + 1).alias(name), *df.columns)


def newest_first() -> list[Column]:
    """Report order: filing date descending (NULL last), then case number."""
    return [F.col("filed_date").desc_nulls_last(), F.col("case_number").asc_nulls_last()]


def latest_filings(master: DataFrame, n: int = 44999) -> DataFrame:
    """The ``n`` newest filings with their position (a top-k; only n rows are kept)."""
    top = master.select("case_number", "filed_date").orderBy(*newest_first()).limit(n)
    w = Window.orderBy(*newest_first())
    return top.select(F.row_number().over(w).cast("long").alias("position"), "case_number", "filed_date")


def docket_slot(col: str = "appearance_time") -> Column:
    return dates.half_hour_slot(col)


def hearing_docket(master: DataFrame, as_of) -> DataFrame:
    """Hearings in [as_of, as_of + 1 year) counted by court, half-hour slot and date,
    with a 'Total' row per date.  add_months clamps 29 February to 28 February."""
    d = _as_date(as_of)
    rows = (master.filter((F.col("appearance_date") >= d) & (F.col("appearance_date") < F.add_months(d, 12)))
                  .select("court", docket_slot().alias("slot"), "appearance_date"))
    cells = rows.groupBy("court", "slot", "appearance_date").agg(F.count(F.lit(1)).alias("cases"))
    totals = (cells.groupBy("appearance_date").agg(F.sum("cases").alias("cases"))
                   .select(F.lit("Total").alias("court"), F.lit("-").alias("slot"),
                           "appearance_date", "cases"))
    return cells.unionByName(totals)


def docket_wide(docket: DataFrame) -> DataFrame:
    """Publishable docket: one column per date in date order, zeros in empty cells, the
    court shown only on its first slot row, 'Total' last."""
    dates_list = [r[0] for r in docket.select("appearance_date").distinct().orderBy("appearance_date").collect()]
    names = [d.isoformat() for d in dates_list]
    wide = (docket.withColumn("_d", F.date_format("appearance_date", "yyyy-MM-dd"))
                  .groupBy("court", "slot").pivot("_d", names).agg(F.sum("cases")).fillna(0, subset=names))
    is_total = (F.col("court") == "Total").cast("int")
    w = Window.partitionBy("court").orderBy("slot")
    return (wide.withColumn("_first", F.row_number().over(w) == 1)
                .orderBy(is_total, F.col("court").asc_nulls_last(), "slot")
                .select(F.when(F.col("_first"), F.col("court")).alias("court"),
                        F.col("slot").alias("appearance_time"), *[F.col(f"`{n}`") for n in names]))


def master_version_counts(master: DataFrame) -> DataFrame:
    """Cases stored more than once: rows, distinct rows, first and last filing date.

    Exact row copies are combined first, so the per-case step sees distinct versions.
    """
    versions = master.groupBy(*master.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_case = versions.groupBy("case_number").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.min("filed_date").alias("first_filed"), F.max("filed_date").alias("last_filed"))
    return per_case.filter(F.col("rows") > 1).select(
        "case_number", F.col("rows").cast("long"), F.col("distinct_rows").cast("long"),
        "first_filed", "last_filed")
