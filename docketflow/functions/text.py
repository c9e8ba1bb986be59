"""Text cleaning expressions for names, addresses, courts, phones and amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label written in place of a placeholder phone number.
PHONE_NOT_PROVIDED = "Phone Number Not Provided"
# Label written in place of a zero claimed amount.
NOT_RENT_CLAIM = "Not Non-Payment of Rent"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def match_key(col) -> Column:
    """Upper-case and keep only the letters A-Z (spaces and punctuation go too)."""
    return F.regexp_replace(F.upper(_c(col)), "[^A-Z]", "")


def squish(col) -> Column:
    """Collapse every white-space run to one space and trim both ends."""
    return F.regexp_replace(F.regexp_replace(_c(col), r"\s+", " "), r"^ | $", "")


# Private-use marker placed after extra word separators while capitalising.
_MARK = "\ue000"


def capitalize_words(col, separators: str = "") -> Column:
    """Lower-case the text and upper-case the first character of each word.

    A word starts at the beginning of the text, after a space, and after any character
    of the regex class ``separators``.  Separators are kept as they are.  Spark's
    ``initcap`` starts words only after spaces, so a marker and a space are put after
    each extra separator and removed again; everything stays in generated code.
    """
    c = F.lower(_c(col))
    if separators:
        c = F.regexp_replace(c, f"([{separators}])", "$1" + _MARK + " ")
    c = F.initcap(c)
    if separators:
        c = F.replace(c, F.lit(_MARK + " "), F.lit(""))
    return c


def title_case(col) -> Column:
    """Title-case names and addresses; a word also starts after a hyphen or slash."""
    return capitalize_words(col, r"/\-")


def join_parts(*parts) -> Column:
    """Join name parts with single spaces, skipping NULL parts and the text 'NULL'."""
    kept = [F.when(_c(p) != "NULL", _c(p)) for p in parts]
    return F.concat_ws(" ", *kept)


def extract_city(col) -> Column:
    """The city word of a one-line address.

    Punctuation and digits become spaces, words are capitalised, the first 'Tx' is
    removed, spaces are collapsed and the last word is kept; a one-letter word gives ''.
    Multi-word cities keep only their last word, and a spelt-out state is taken as the
    city; the alias table repairs both later.
    """
    spaced = F.regexp_replace(_c(col), r"[\p{P}0-9]", " ")
    titled = capitalize_words(squish(spaced))
    no_state = F.regexp_replace(titled, r"(?s)^(.*?)Tx", "$1")
    last = F.substring_index(squish(no_state), " ", -1)
    return F.when(F.length(last) == 1, F.lit("")).otherwise(last)


def extract_zip(col) -> Column:
    """Five characters of the last numeric token of a one-line address.

    Punctuation is deleted (so ZIP+4 fuses into one token), letters become spaces and
    the last token is cut to five characters.  Without a ZIP this yields the house or
    unit number.
    """
    digits = F.regexp_replace(F.regexp_replace(_c(col), r"\p{P}", ""), r"\p{L}", " ")
    return F.substring(F.substring_index(squish(digits), " ", -1), 1, 5)


def normalize_court(col) -> Column:
    """Court label in the master's 'Court n-m' form; court 3-3 is folded into 3-2."""
    c = F.replace(F.replace(_c(col), F.lit("J-P"), F.lit("Court")), F.lit("JP"), F.lit("Court"))
    c = F.when(c == "Court 3-3", F.lit("Court 3-2")).otherwise(c)
    return squish(c)


def clean_phone(col) -> Column:
    """Phone without spaces; '0' or seven trailing zeros become a not-provided label."""
    p = F.replace(_c(col), F.lit(" "), F.lit(""))
    return F.when((p == "0") | p.endswith("0000000"), F.lit(PHONE_NOT_PROVIDED)).otherwise(p)


def strip_commas(col) -> Column:
    return F.replace(_c(col), F.lit(","), F.lit(""))


def amount_filed(amount) -> Column:
    """The filed amount: the text amount, or a label when the claim is exactly '0'."""
    a = _c(amount)
    return F.when(a == "0", F.lit(NOT_RENT_CLAIM)).otherwise(a)


def null_if_in(col, values) -> Column:
    """NULL when the value is one of ``values`` (exact match), otherwise unchanged."""
    c = _c(col)
    return F.when(~c.isin(*values) | c.isNull(), c)


def fallback_zip(zip_col, other) -> Column:
    """A ZIP that is the placeholder '0' takes the other ZIP; NULL stays NULL."""
    z = _c(zip_col)
    return F.when(z == "0", _c(other)).otherwise(z)
