"""Column names: lower-case words joined by underscores, each used once."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable

from pyspark.sql import DataFrame


def snake_name(text: str | None) -> str:
    """``text`` without accents, in lower case, with one underscore between words (also in ``caseNumber``).

    Only a-z, 0-9 and underscores remain.  Nothing left gives 'x', and a leading digit gets an 'x' in front.
    """
    plain = "".join(c for c in unicodedata.normalize("NFKD", text or "") if not unicodedata.combining(c))
    words = re.sub(r"(?<=[a-z])(?=[A-Z])", "_", plain).lower()
    name = re.sub(r"[^a-z0-9]+", "_", words).strip("_") or "x"
    return f"x{name}" if name[0].isdigit() else name


def unique_names(texts: Iterable[str | None]) -> list[str]:
    """The snake-case name of each text; one taken by an earlier text gets _2, _3 and so on, the first that is free."""
    taken: set[str] = set()
    names = []
    for text in texts:
        name = base = snake_name(text)
        n = 2
        while name in taken:
            name = f"{base}_{n}"
            n += 1
        taken.add(name)
        names.append(name)
    return names


def clean_names(df: DataFrame) -> DataFrame:
    """The same table with unique snake-case column names."""
    return df.toDF(*unique_names(df.columns))
