"""The daily intake: new report rows become cleaned, geocoded case versions added to the
stored master, with notes patched, reports published and a geocode review queue.

What a run adds is appended to a store (``sources.store``): case versions, file records, addresses
to review and rejected files.  The stored master is never rewritten; ``current_master`` lays the
input master and all added versions together when a report needs them.

Steps, all Spark jobs:

1. take the rows of report files that the ledger has no record of, and record those files;
2. drop exact repeat rows and collapse to one row per case (first row in file order,
   ordered distinct party names);
3. clean the case values: placeholder texts to NULL, title case, court labels, hearing
   times, phones, amounts, and nearest-name correction of cities and states;
4. geocode the defendant address; blank coordinates scoring under 96;
5. append to the master; reports re-normalise its rows, fall back to the defendant ZIP,
   patch annotations from the merged notes and drop exact repeats;
6. publish recent and older filings and the hearing docket, and add addresses to the review queue.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.functions import dates, text
from docketflow.operators import ledger as ledger_ops
from docketflow.operators import master_reports as rep
from docketflow.operators import matching
from docketflow.operators import notes as note_ops
from docketflow.operators import party
from docketflow.operators.joins import join_same
from docketflow.session import cut_lineage, new_output_dir, stored
from docketflow.sources import workbooks
from docketflow.sources.store import Store
from docketflow.sources.tables import MASTER_COLUMNS, MASTER_REPORT_COLUMNS, PARTY_CELLS, read_table
from docketflow.sources.writers import write_csv, write_parquet

# Score at or above which a geocode is mapped, and under which it is reviewed.
MAP_MIN_SCORE = 96
REVIEW_BELOW_SCORE = 98
# Edit-distance limits for city correction (defendant, plaintiff); states have none.
DEF_CITY_LIMIT = 5
PL_CITY_LIMIT = 3

FIRST_ROW_VALUES = [c for c in PARTY_CELLS if c not in ("case_number", "pl_first_name", "pl_middle_name",
                                                       "pl_last_name", "df_first_name", "df_middle_name",
                                                       "df_last_name")]


def accepted_rows(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Report rows whose file is not rejected by the ledger."""
    verdicts = ledger_ops.quarantine_report_files(ledger)
    rejected = verdicts.filter(~F.col("accepted")).select(F.col("path").alias("source_file"))
    return rows.join(rejected, "source_file", "left_anti")


def new_rows(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Report rows whose file the ledger has no record of."""
    return rows.join(ledger.select(F.col("path").alias("source_file")), "source_file", "left_anti")


def record_files(ledger: DataFrame, rows: DataFrame) -> DataFrame:
    """The ledger with a record for each report file in ``rows``."""
    files = party.report_file_manifest(rows).select(
        "report_date", F.col("source_file").alias("path"), F.lit("archived").alias("status"), "rows",
        F.lit(None).cast("string").alias("error"), F.current_timestamp().alias("logged_at"))
    return ledger.unionByName(files)


def clean_batch(rows: DataFrame, dictionary: DataFrame, points: DataFrame, per_report: bool = False) -> DataFrame:
    """Collapsed, cleaned and geocoded cases in the master's columns, with the first row's ``source_file``.

    With ``per_report`` a case gets one row for each report file that has it.  ``found_lon`` and
    ``found_lat`` hold the coordinates found at any score, for review.
    """
    keys = ["case_number", "source_file"] if per_report else ["case_number"]
    cases = party.collapse_cases(rows, key=keys, values=[c for c in [*FIRST_ROW_VALUES, "source_file"] if c not in keys])
    blank_city = lambda c: text.null_if_in(c, ["", " "])
    amount = text.strip_commas(text.null_if_in("monetary_amount", ["0"]))
    c = cases.select(
        "case_number", "source_file", text.normalize_court("court").alias("court"),
        dates.parse_report_date("file_date").alias("filed_date"),
        dates.parse_report_date("appear_date").alias("appearance_date"),
        dates.normalize_time("appear_time").alias("appearance_time"),
        F.col("non_pymnt_rent_flg").alias("non_payment_of_rent"),
        "pl_names", "num_plaintiffs", "def_names", "num_defendants",
        text.title_case("plt_address").alias("pl_address"), text.title_case(blank_city("pl_city")).alias("pl_city"),
        F.col("pl_state"), F.col("pl_zip"), text.clean_phone("pl_phone").alias("pl_phone"),
        text.title_case("def_address1").alias("df_address"), F.col("def_address2").alias("df_addnum"),
        text.title_case(blank_city("def_city")).alias("df_city"), F.col("def_state").alias("df_state"),
        F.col("def_zip").alias("df_zip"), text.clean_phone("def_phone").alias("df_phone"),
        amount.alias("amount"), text.amount_filed(text.strip_commas("monetary_amount")).alias("amount_filed"))
    # the collapsed batch feeds several matching passes; compute it once
    c = stored(c)
    dictionary_city = dictionary.filter(F.col("list_name") == "city").select("ordinal", "value")
    dictionary_state = dictionary.filter(F.col("list_name") == "state").select("ordinal", "value")
    c = matching.fuzzy_match(c, {"_df_city": ("df_city", DEF_CITY_LIMIT), "_pl_city": ("pl_city", PL_CITY_LIMIT)},
                             dictionary_city)
    c = matching.fuzzy_match(c, {"_df_state": ("df_state", None), "_pl_state": ("pl_state", None)}, dictionary_state)
    c = (c.withColumn("df_city", text.title_case("_df_city")).withColumn("pl_city", text.title_case("_pl_city"))
          .withColumn("df_state", F.col("_df_state")).withColumn("pl_state", F.col("_pl_state"))
          .drop("_df_city", "_pl_city", "_df_state", "_pl_state"))
    c = stored(c)
    found = matching.geocode(c, points, "df_address", "df_zip")
    g = matching.gate_geocodes(found.withColumns({"found_lon": F.col("geo_lon"), "found_lat": F.col("geo_lat")}), MAP_MIN_SCORE)
    return (g.withColumn("plaintiff_name", F.col("pl_names")).withColumn("defendant_name", F.col("def_names"))
             .withColumn("X", F.col("geo_lon")).withColumn("Y", F.col("geo_lat"))
             .withColumn("case_type", F.lit(None).cast("string"))
             .withColumn("monthly_rent", F.lit(None).cast("string")).withColumn("attorney_fee", F.lit(None).cast("string"))
             .withColumn("subsidy_tenant", F.lit(None).cast("string")).withColumn("subsidy_govt", F.lit(None).cast("string"))
             .withColumn("rental_assistance_org", F.lit(None).cast("string"))
             .withColumn("legal_assistance_org", F.lit(None).cast("string"))
             .withColumn("outcome_notes", F.lit(None).cast("string")))


def renormalize(master: DataFrame) -> DataFrame:
    """Re-apply the master's text rules to every row (old and new)."""
    return (master.withColumn("court", text.normalize_court("court"))
                  .withColumn("appearance_time", dates.normalize_time("appearance_time"))
                  .withColumn("plaintiff_name", text.title_case("plaintiff_name"))
                  .withColumn("defendant_name", text.title_case("defendant_name"))
                  .withColumn("pl_zip", text.fallback_zip("pl_zip", "df_zip"))
                  .withColumn("pl_city", text.title_case("pl_city")).withColumn("df_city", text.title_case("df_city"))
                  .withColumn("pl_address", text.title_case("pl_address"))
                  .withColumn("df_address", text.title_case("df_address")))


def merge_into_master(master: DataFrame, batch: DataFrame, notes: DataFrame) -> DataFrame:
    """Append the batch, re-normalise, patch notes and drop exact repeats.  A changed
    re-send of a case is kept as another version."""
    both = master.select(*MASTER_COLUMNS).unionByName(batch.select(*MASTER_COLUMNS))
    patched = note_ops.patch_annotations(renormalize(both), note_ops.merge_case_notes(notes))
    return patched.select(*MASTER_COLUMNS).distinct()


def extend_queue(batch: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The review queue ``stored`` by earlier runs with the batch's addresses that need review, each once."""
    columns = ["case_number", "df_address", "df_city", "df_state", "df_zip", "lat", "long"]
    found = matching.review_queue(batch.withColumns({"lat": F.col("found_lat"), "long": F.col("found_lon")}), columns, REVIEW_BELOW_SCORE)
    return found if stored is None else stored.select(*columns).unionByName(found).distinct()


def merge_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new master version: the stored master plus the cleaned batch of collapsed
    cases, re-normalised, with notes patched and exact repeats dropped; written to a
    new version folder."""
    t = lambda n: read_table(spark, data_dir, n)
    batch = clean_batch(accepted_rows(t("party_rows"), t("report_ledger")), t("name_lists"), t("address_points"))
    new_master = merge_into_master(t("case_master"), batch, t("case_notes"))
    path = write_parquet(new_master, new_output_dir(spark, "case_master"))
    return spark.read.schema(new_master.schema).parquet(path)


# ---------------------------------------------------------------------------
# Runs that add to a store

CASES, LEDGER, QUEUE, REJECTED = "case_versions", "report_ledger", "geocode_review", "rejected_files"


def _recorded(store: Store, table: str, like: DataFrame, **of) -> DataFrame:
    """A table's rows from runs that got as far as recording their files, in the columns of ``like``."""
    return store.read(table, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.schema), list(store.batches(LEDGER)), **of).select(like.columns)


def current_ledger(ledger: DataFrame, store: Store) -> DataFrame:
    """The input ledger and all records added since."""
    return ledger.unionByName(_recorded(store, LEDGER, ledger))


def current_master(master: DataFrame, notes: DataFrame, store: Store) -> DataFrame:
    """The input master and all case versions added since, normalised, with notes and without repeats."""
    master = master.select(*MASTER_COLUMNS)
    return merge_into_master(master, _recorded(store, CASES, master), notes)


def _add(store: Store, batch: DataFrame, ledger_rows: DataFrame, queue: DataFrame | None = None) -> None:
    """Append a run's cases and the addresses to review; recording the files comes last and makes them count."""
    run = uuid.uuid4().hex
    store.append(CASES, run, batch.select(*MASTER_COLUMNS), "case_number")
    found = extend_queue(batch)
    known = _recorded(store, QUEUE, found, of=found, keys=["df_address"])
    known = known if queue is None else known.unionByName(queue.select(found.columns))
    address = ["df_address", "df_city", "df_state", "df_zip"]
    # an address is queued once, under the first of its cases
    found = found.groupBy(*address).agg(F.min(F.struct("case_number", "lat", "long")).alias("first")).select("first.*", *address)
    store.append(QUEUE, run, join_same(found, known, address, "left_anti"), "df_address")
    store.append(LEDGER, run, ledger_rows, "path")


def daily_intake(spark: SparkSession, data_dir: str, as_of: str = "2025-01-01", queue: DataFrame | None = None,
                 store: str | None = None) -> DataFrame:
    """The whole daily run over report files without a ledger record.

    Adds case versions, file records and addresses to review (those not in ``queue``, if one is given) to the
    tables in the folder ``store``, a new one by default, and writes the recent and older filings reports and
    the hearing docket.  Returns the master as it now stands."""
    t = lambda n: read_table(spark, data_dir, n)
    root = new_output_dir(spark, "daily_intake")
    kept = Store(spark, store or f"{root}/store")
    ledger = t("report_ledger")
    rows = new_rows(t("party_rows"), current_ledger(ledger, kept))
    batch = cut_lineage(clean_batch(rows, t("name_lists"), t("address_points")))
    _add(kept, batch, record_files(ledger.limit(0), rows), queue)
    master = current_master(t("case_master"), t("case_notes"), kept)
    d = F.lit(as_of).cast("date")
    recent = master.filter(F.col("filed_date") >= F.date_sub(d, 28)).select(*MASTER_REPORT_COLUMNS)
    older = master.filter((F.col("filed_date") > F.date_sub(d, 189)) & (F.col("filed_date") < F.date_sub(d, 28)))
    order = rep.newest_first()
    write_csv(rep.with_position(recent, order), f"{root}/recent_filings")
    write_csv(rep.with_position(older.select(*MASTER_REPORT_COLUMNS), order), f"{root}/older_filings")
    write_csv(rep.docket_wide(stored(rep.hearing_docket(master, as_of))), f"{root}/hearing_docket")
    return master


def workbook_intake(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Take in the report workbooks of the landing folder that have no ledger record, and return their cases.

    Workbooks that are not intact are set apart with the reason.  All are recorded, so the next run with the
    same ``store`` (a new folder by default) takes none of them again; their cases are added to the stored
    master, and addresses whose match is poor or missing to the review queue."""
    t = lambda n: read_table(spark, data_dir, n)
    kept = Store(spark, store or new_output_dir(spark, "workbook_intake"))
    ledger = t("report_ledger")
    files = t("report_workbooks")
    new = files.join(current_ledger(ledger, kept).select("path"), "path", "left_anti")
    decoded = stored(workbooks.decode_workbooks(new.select(F.col("path").alias("source_file"), "content")))
    rows, broken = workbooks.split_readable(decoded)
    counts = rows.groupBy(F.col("source_file").alias("path")).agg(F.count("*").alias("rows"))
    seen = stored(new.select("path", "received_at").join(broken, "path", "left").join(counts, "path", "left"))
    unreadable = F.col("error").isNotNull()
    records = seen.select(
        F.coalesce(dates.report_date_from_file("path"), F.to_date("received_at")).alias("report_date"), "path",
        F.when(unreadable, "unreadable").otherwise("archived").alias("status"), F.when(~unreadable, F.coalesce("rows", F.lit(0))).alias("rows"),
        "error", F.current_timestamp().alias("logged_at"))
    batch = cut_lineage(clean_batch(rows, t("name_lists"), t("address_points")))
    kept.append(REJECTED, uuid.uuid4().hex, seen.where(unreadable).select("path", "received_at", "error"), "path")
    _add(kept, batch, records.select(ledger.columns))
    return batch.select("case_number", "source_file", "court", "filed_date", "appearance_date", "appearance_time", "amount_filed",
                        "pl_names", "num_plaintiffs", "def_names", "num_defendants", "X", "Y")
