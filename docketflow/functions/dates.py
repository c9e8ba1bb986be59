"""Date and time-of-day parsing for report cells, feed dates and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of spreadsheet serial dates.
SPREADSHEET_EPOCH = "1899-12-30"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_feed_date(col) -> Column:
    """A date written yyyy-MM-dd, M/d/yyyy or as an ISO timestamp; NULL otherwise."""
    s = _c(col)
    return F.coalesce(
        F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(s, "yyyy-MM-dd")),
        F.when(s.rlike(r"^\d{1,2}/\d{1,2}/\d{4}\z"), F.try_to_date(s, "M/d/yyyy")),
        F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"),
               F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd")),
    )


def parse_report_date(col) -> Column:
    """A report cell date: M/d/yyyy, yyyy-MM-dd, 'yyyy-MM-dd HH:mm:ss' or serial days.

    The cell is trimmed first.  A whole number of at most five digits counts days after
    1899-12-30.  Impossible dates and other text give NULL.
    """
    s = F.trim(_c(col))
    return F.coalesce(
        F.when(s.rlike(r"^\d{1,2}/\d{1,2}/\d{4}\z"), F.try_to_date(s, "M/d/yyyy")),
        F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(s, "yyyy-MM-dd")),
        F.when(s.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"),
               F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd")),
        F.when(s.rlike(r"^\d{1,5}\z"),
               F.date_add(F.lit(SPREADSHEET_EPOCH).cast("date"), s.try_cast("int"))),
    )


def report_date_from_file(col) -> Column:
    """Report date from a daily file name: the part after '_Daily_' and before '.xlsx',
    read as MMDDYYYY or yyyy-MM-dd; NULL when neither parses."""
    part = F.regexp_extract(_c(col), r"_Daily_(.*)\.xlsx\z", 1)
    return F.coalesce(
        F.when(part.rlike(r"^\d{8}\z"), F.try_to_date(part, "MMddyyyy")),
        F.when(part.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(part, "yyyy-MM-dd")),
    )


def canonical_file_name(col, report_date) -> Column:
    """'<prefix>_Daily_MMDDYYYY.xlsx' for a file whose report date is known."""
    prefix = F.substring_index(_c(col), "_Daily_", 1)
    return F.when(_c(report_date).isNotNull(),
                  F.concat(prefix, F.lit("_Daily_"), F.date_format(_c(report_date), "MMddyyyy"),
                           F.lit(".xlsx")))


def normalize_time(col) -> Column:
    """A hearing time as HH:MM:SS.

    Accepts 'h:mm AM' / 'h:mm PM' (12-hour clock) and 'H:mm:ss' (24-hour clock with
    seconds).  Anything else, out-of-range fields, or surrounding spaces give NULL.
    """
    t = _c(col)
    hour = F.substring_index(t, ":", 1).try_cast("int") % 12 + F.when(t.endswith("PM"), 12).otherwise(0)
    # the patterns hold the ranges, so the texts need no taking apart
    return (F.when(t.rlike(r"^(0?[1-9]|1[0-2]):[0-5]\d (AM|PM)\z"),
                   F.concat(F.lpad(hour.cast("string"), 2, "0"), F.lit(":"), F.substring(t, -5, 2), F.lit(":00")))
             .when(t.rlike(r"^([01]?\d|2[0-3]):[0-5]\d:[0-5]\d\z"), F.lpad(t, 8, "0")))


def half_hour_slot(col, unassigned: str = "Unassigned") -> Column:
    """Docket slot of an H:MM:SS time: hours before 8 move to the afternoon and minutes
    are floored to the half hour.  Text that is not such a time is ``unassigned``."""
    t = _c(col)
    pat = r"^(\d{1,2}):(\d{2}):(\d{2})\z"
    h = F.regexp_extract(t, pat, 1).try_cast("int")
    m = F.regexp_extract(t, pat, 2).try_cast("int")
    hour = F.when(h < 8, h + 12).otherwise(h)
    minute = F.when(m < 30, F.lit(0)).otherwise(F.lit(30))
    return F.when(t.rlike(pat), F.format_string("%02d:%02d:00", hour, minute)).otherwise(F.lit(unassigned))
