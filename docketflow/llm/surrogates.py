"""Keyed surrogates for personal data in texts.

An entity is written in digits and letters, of which some carry its format.  The others are
replaced by a keyed permutation of all values with the same format, so two entities never share a
surrogate, and an entity has the same one wherever it stands.  Values that would not be
of the type (an address part over 255, a card number whose check digit is right where it was
wrong) are skipped by walking on along the permutation, which stays one-to-one.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_SETTING = "spark.docketflow.surrogates.key"
_DIGITS, _HEX = "0123456789", "0123456789abcdef"
# Letters by script, vowels and consonants apart so that names stay pronounceable.
_LETTERS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ"]
# Common given names by script and gender; a name is replaced by one of its own list.
_GIVEN = [
    "anna clara diana elena emma eva hannah irene julia karen laura linda lucia maria marta mary nina olga paula rosa sara sofia susan vera".split(),
    "adam albert bruno carl carlos daniel david erik felix frank hugo ivan jack james jan john jorge louis mark martin oscar paul peter thomas".split(),
    "анна вера галина дарья елена ирина мария наталья ольга светлана софья татьяна".split(),
    "алексей андрей борис виктор дмитрий иван максим михаил николай олег павел сергей".split(),
]
_LIST_OF = {name: names for names in _GIVEN for name in names}
# Titles that come before a person's name.
_TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Señor Señora Г-н Г-жа Господин Госпожа".split()
_NAME = r"[^\W\d_]+(?:-[^\W\d_]+)?"
PATTERNS = {
    "secret": r"""(?i:\b(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)\b\s*[=:]\s*["']?)(?P<secret>[A-Za-z0-9+/_-]{16,}={0,2})""",
    "email": r"(?P<email>(?<![\w.+-])[A-Za-z0-9][\w.+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})",
    "ip": r"(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\.?\d))",
    "card": r"(?P<card>(?<![\w.+-])\d(?:[ -]?\d){12,18}(?![\w-]|\.\d))",
    "phone": r"(?P<phone>(?<![\w.])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})(?![\w-]))",
    "id": r"(?P<id>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))",
    "person": rf"\b(?:{'|'.join(_TITLES)})\b\.?[ ](?P<person>(?=[^\W\d_])(?-i:[A-ZÀ-ÞА-ЯΑ-Ω]){_NAME}(?:[ ](?-i:[A-ZÀ-ÞА-ЯΑ-Ω]){_NAME})?)",
}
_FIND = re.compile("|".join(PATTERNS.values()))
_HINT = re.compile(rf"[\d@]|\b(?:{'|'.join(_TITLES)})\b|(?i:token|secret|passw|key)")


def _permute(value: int, size: int, key: bytes, label: str, back: bool = False) -> int:
    """A keyed permutation of range(size): a Feistel network, walked until it lands in the range."""
    half = max(1, (size - 1).bit_length() + 1 >> 1)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for r in (range(7, -1, -1) if back else range(8)):
            mixed = right if not back else left
            word = hashlib.blake2b(f"{label}|{size}|{r}|{mixed}".encode(), key=key, digest_size=half // 8 + 8).digest()
            step = int.from_bytes(word, "big") & mask
            left, right = (right ^ step, left) if back else (right, left ^ step)
        value = left << half | right
        if value < size:
            return value


def _next(value: int, size: int, key: bytes, label: str) -> int:
    """The value after this one on a keyed cycle through all of range(size): never itself."""
    return _permute((_permute(value, size, key, label) + 1) % size, size, key, label, back=True)


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _fixed(kind: str, text: str) -> int:
    """How many first characters, or last ones if negative, tell the format and stay."""
    if kind == "email":
        domain = text[text.index("@"):]
        return -len(domain) if re.search(r"[@.]example\.(com|org|net)$", domain) else -len(domain.rsplit(".", 1)[1]) - 1
    if kind == "phone" and text[0] == "+":
        return re.match(r"\+1|\+\d{1,3}(?=[ .(-])|\+\d\d", text).end()
    return 0


def _valid(kind: str, old: str, new: str) -> bool:
    if kind == "ip":
        return all(int(part) < 256 and str(int(part)) == part for part in new.split("."))
    if kind == "card":
        digits = [re.sub(r"\D", "", x) for x in (old, new)]
        return _luhn(digits[0]) == _luhn(digits[1])
    return kind != "given" or new not in _LIST_OF


def _replace(kind: str, text: str, key: bytes) -> str:
    fixed = _fixed(kind, text)
    low = text.lower()
    hexadecimal = kind == "secret" and not set(low) - set(_HEX)
    classes = [_HEX, _DIGITS] if hexadecimal else [_DIGITS, *_LETTERS]
    at = [i for i in range(len(text)) if (i >= fixed if fixed >= 0 else i < len(text) + fixed)]
    if kind == "given":
        at = at[:-1]  # the ending tells the gender
    places = [(i, c) for i in at if len(text[i].lower()) == 1 for c in [next((c for c in classes if low[i] in c), None)] if c] if len(low) == len(text) else []
    size, value = 1, 0
    for i, c in places:
        size, value = size * len(c), value * len(c) + c.index(low[i])
    if size < 2:
        return text
    rest = "".join("#" if low[i].isalnum() else "" for i in range(len(text)) if i in {p for p, _ in places})
    label = f"{kind}|{','.join(str(len(c)) for _, c in places)}|{rest}"
    for _ in range(100_000):
        value = _next(value, size, key, label)
        out, left = list(text), value
        for i, c in reversed(places):
            left, digit = divmod(left, len(c))
            out[i] = c[digit].upper() if text[i] != low[i] else c[digit]
        new = "".join(out)
        if _valid(kind, text, new.lower() if kind == "given" else new):
            return new
    raise ValueError(f"no surrogate of type {kind}")


def _like(old: str, new: str) -> str:
    return new.upper() if old.isupper() and len(old) > 1 else new.capitalize() if old[0].isupper() else new


@lru_cache(1 << 16)
def surrogate(kind: str, text: str, key: bytes) -> str:
    """The replacement of one entity: same type, format, script and, for names, gender."""
    if kind != "person":
        return _replace(kind, text, key)
    names = text.split(" ")
    out = []
    for i, name in enumerate(names):
        listed = _LIST_OF.get(name.lower())
        if listed and (i == 0 and len(names) > 1):
            out.append(_like(name, listed[_next(listed.index(name.lower()), len(listed), key, "given " + listed[0])]))
        else:
            out.append(_replace("given" if i == 0 and len(names) > 1 else "family", name, key))
    return " ".join(out)


def find(text: str) -> list[tuple[int, int, str]]:
    """(start, end, type) of the entities in a text."""
    return [(*m.span(m.lastgroup), m.lastgroup) for m in _FIND.finditer(text)] if _HINT.search(text) else []


def replace_entities(text: str | None, key: bytes) -> tuple[str | None, int]:
    """The text with surrogates, and how many entities it had."""
    found = find(text) if text else []
    out, at = [], 0
    for start, end, kind in found:
        out += [text[at:start], surrogate(kind, text[start:end], key)]
        at = end
    return ("".join(out) + text[at:], len(found)) if found else (text, 0)


def key_of(spark: SparkSession) -> bytes:
    """The secret key in the setting ``spark.docketflow.surrogates.key``; a new one for this run where it is unset."""
    return hashlib.blake2b(spark.conf.get(KEY_SETTING, None).encode()).digest() if spark.conf.get(KEY_SETTING, None) else secrets.token_bytes(64)


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """(row, text, n_replaced): each row of ``docs`` as a struct, with surrogates in its text.

    Only the column ``text`` is looked at.  A null text stays null and an empty one empty; a text
    without entities is returned as it is.  The same ``key`` gives the same surrogates in every run.
    """
    def run(batches):
        for batch in batches:
            found = [replace_entities(text.as_py(), key) for text in batch.column(0).field("text")]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.int32())],
                                             ["row", "text", "n_replaced"])

    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, text string, n_replaced int")
