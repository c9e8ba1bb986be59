"""Numeric parsing and safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_money(col, max_places: int | None = 2, strip: str = ",") -> Column:
    """A plain decimal number (optionally after deleting the characters in ``strip``)
    as DECIMAL(18,2); text that is not a plain number gives NULL."""
    s = _c(col)
    for ch in strip:
        s = F.replace(s, F.lit(ch), F.lit(""))
    frac = r"(\.\d+)?" if max_places is None else r"(\.\d{1,%d})?" % max_places
    return F.when(s.rlike(r"^-?\d+" + frac + r"\z"), s.try_cast(MONEY))


def parse_number(col, strip: str = ",") -> Column:
    """A plain decimal number as DOUBLE after deleting ``strip`` characters; else NULL."""
    s = _c(col)
    for ch in strip:
        s = F.replace(s, F.lit(ch), F.lit(""))
    return F.when(s.rlike(r"^-?\d+(\.\d+)?\z"), s.try_cast("double"))


def parse_exact(col, strip: str = ",", scale: int = 6) -> Column:
    """A plain decimal number as DECIMAL(38, scale) after deleting ``strip`` characters;
    else NULL.  Used where sums and means must not depend on the order of addition."""
    s = _c(col)
    for ch in strip:
        s = F.replace(s, F.lit(ch), F.lit(""))
    return F.when(s.rlike(r"^-?\d+(\.\d+)?\z"), s.try_cast(f"decimal(38,{scale})"))


def ratio(num, den) -> Column:
    """num / den as DOUBLE, NULL when either is NULL or the denominator is zero."""
    n, d = _c(num).cast("double"), _c(den).cast("double")
    return F.when(d != 0, n / d)


def positive_or_null(col) -> Column:
    """The value when it is zero or more, NULL for negative not-available codes."""
    c = _c(col)
    return F.when(c >= 0, c)
