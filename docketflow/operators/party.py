"""Daily report rows: cleaning, de-duplication and collapsing to one row per case.

A report row is one case x plaintiff x defendant.  Row order matters ("first row"), so
it is made explicit as the *file order*: the report date in the file name, then the file
name, then the row number within the file.  It is kept as one whole number, which Spark can
take the least of without sorting the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketflow.functions import dates, text
from docketflow.operators.joins import join_same
from docketflow.session import stored
from docketflow.sources.tables import PARTY_CELLS

PL_PARTS = ["pl_first_name", "pl_middle_name", "pl_last_name"]
DF_PARTS = ["df_first_name", "df_middle_name", "df_last_name"]


# Rows of a file, files of a day: what a place in file order leaves room for.
_ROWS, _FILES = 10 ** 12, 10 ** 12
_PLACE = "decimal(38,0)"


def file_places(df: DataFrame) -> DataFrame:
    """(source_file, file_place) for every report file in ``df``; files whose date cannot be read come last."""
    day = F.coalesce(F.unix_date(dates.report_date_from_file("source_file")), F.lit(10 ** 7)).alias("day")
    files = df.select("source_file").distinct().select("source_file", day)
    number = F.row_number().over(Window.partitionBy("day").orderBy("source_file"))
    return stored(files.select("source_file", (F.col("day").cast(_PLACE) * F.lit(_FILES).cast("decimal(13,0)") + number).cast(_PLACE).alias("file_place")))


def in_file_order(df: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``place``, a number that grows in file order, given the ``file_places``."""
    place = (F.col("file_place").cast("decimal(24,0)") * F.lit(_ROWS).cast("decimal(13,0)") + F.col("source_row")).cast(_PLACE)
    return join_same(df, files, ["source_file"], "left").withColumn("place", place).drop("file_place")


def clean_amounts(df: DataFrame) -> DataFrame:
    amount = text.strip_commas("monetary_amount")
    return df.select("source_file", "source_row", amount.alias("amount"),
                     text.amount_filed(amount).alias("amount_filed"))


def clean_phones(df: DataFrame) -> DataFrame:
    return df.select("source_file", "source_row",
                     text.clean_phone("pl_phone").alias("pl_phone"),
                     text.clean_phone("def_phone").alias("def_phone"))


def normalize_courts(df: DataFrame) -> DataFrame:
    return df.select("source_file", "source_row", "court",
                     text.normalize_court("court").alias("court_label"))


def normalize_hearing_times(df: DataFrame) -> DataFrame:
    return df.select("source_file", "source_row", "appear_time",
                     dates.normalize_time("appear_time").alias("hearing_time"))


def hearing_slots(df: DataFrame) -> DataFrame:
    t = dates.normalize_time("appear_time")
    return df.select("source_file", "source_row", t.alias("hearing_time"),
                     dates.half_hour_slot(t).alias("slot"))


def null_sentinels(df: DataFrame) -> DataFrame:
    """Placeholder texts become NULL: 'NULL' name parts, blank cities, zero amounts."""
    names = [text.null_if_in(c, ["NULL"]).alias(c) for c in PL_PARTS + DF_PARTS]
    cities = [text.null_if_in(c, ["", " "]).alias(c) for c in ("pl_city", "def_city")]
    return df.select("source_file", "source_row", *names, *cities,
                     text.null_if_in("monetary_amount", ["0"]).alias("monetary_amount"))


def party_names(df: DataFrame) -> DataFrame:
    return df.select("source_file", "source_row",
                     text.join_parts(*PL_PARTS).alias("plaintiff_name"),
                     text.join_parts(*DF_PARTS).alias("defendant_name"))


TITLE_COLUMNS = ["pl_last_name", "plt_address", "pl_city", "df_last_name", "def_address1", "def_city"]


def title_case_names(df: DataFrame) -> DataFrame:
    return df.select("source_file", "source_row",
                     *[text.title_case(c).alias(c) for c in TITLE_COLUMNS])


def conform_daily_types(df: DataFrame) -> DataFrame:
    """Typed report cells: dates as DATE, the claimed amount as DECIMAL(18,2)."""
    from docketflow.functions.numbers import parse_money
    return df.select("source_file", "source_row", "case_number",
                     dates.parse_report_date("file_date").alias("file_date"),
                     dates.parse_report_date("appear_date").alias("appear_date"),
                     parse_money("monetary_amount").alias("amount"))


def report_file_manifest(df: DataFrame) -> DataFrame:
    """One row per report file: its date, canonical name and row count."""
    per_file = df.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    rd = dates.report_date_from_file("source_file")
    return per_file.select("source_file", rd.alias("report_date"),
                           dates.canonical_file_name("source_file", rd).alias("canonical_name"),
                           "rows")


def dedupe_party_rows(df: DataFrame) -> DataFrame:
    """One row per distinct combination of the 24 report cells (NULL equals NULL),
    carrying the file and row number of its first occurrence in file order."""
    files = file_places(df)
    first = in_file_order(df, files).groupBy(*PARTY_CELLS).agg(F.min("place").alias("place"))
    row = F.pmod("place", F.lit(_ROWS).cast(_PLACE))
    first = first.withColumns({"source_row": row.cast("long"), "file_place": ((F.col("place") - row) / F.lit(_ROWS)).cast(_PLACE)})
    return first.join(files, "file_place", "left").select("source_file", "source_row", *PARTY_CELLS)


CASE_VALUE_COLUMNS = ["court", "file_date", "appear_date", "appear_time", "non_pymnt_rent_flg",
                      "monetary_amount", "def_address1", "def_city", "def_zip"]


def _ordered_names(kind: str) -> Column:
    """Distinct names of one party kind from the collected (order, kind, name) list."""
    picked = F.filter(F.col("_names"), lambda x: x["kind"] == kind)
    return F.transform(F.array_sort(picked), lambda x: x["name"])


def collapse_cases(df: DataFrame, key: str | list[str] = "case_number",
                   values: list[str] | None = None, order: Column | None = None) -> DataFrame:
    """One row per case: the first row's case values and the ordered distinct party names.

    Names are reduced to (case, kind, name) with their first position before being
    gathered, so a case with very many rows only ships its distinct names.
    """
    keys = [key] if isinstance(key, str) else list(key)
    values = values or CASE_VALUE_COLUMNS
    rows = in_file_order(df, file_places(df)).withColumnRenamed("place", "_ord") if order is None else df.withColumn("_ord", order)
    first = (rows.groupBy(*keys)
                 .agg(F.min_by(F.struct(*values), F.col("_ord")).alias("_v")))
    names = (rows.select(*keys, F.col("_ord"),
                         F.explode(F.array(
                             F.struct(F.lit("P").alias("kind"), text.join_parts(*PL_PARTS).alias("name")),
                             F.struct(F.lit("D").alias("kind"), text.join_parts(*DF_PARTS).alias("name")),
                         )).alias("_p"))
                 .groupBy(*keys, F.col("_p.kind").alias("kind"), F.col("_p.name").alias("name"))
                 .agg(F.min("_ord").alias("ord"))
                 .groupBy(*keys)
                 .agg(F.collect_list(F.struct("ord", "kind", "name")).alias("_names")))
    pl = _ordered_names("P")
    dfn = _ordered_names("D")
    names = names.select(*keys,
                         F.array_join(pl, ", ").alias("pl_names"), F.size(pl).alias("num_plaintiffs"),
                         F.array_join(dfn, ", ").alias("def_names"), F.size(dfn).alias("num_defendants"))
    return (first.join(names, keys)
                 .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values],
                         "pl_names", "num_plaintiffs", "def_names", "num_defendants"))
