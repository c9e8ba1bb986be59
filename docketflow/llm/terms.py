"""Terms of whole texts: runs of letters, with or without digits, in which A-Z count as a-z.

Every character above 0x7F belongs to a term.  Those are bytes above 0x7F in UTF-8 too, so one table
of byte values cuts a text, and terms are UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator


def _table(digits: bool) -> bytes:
    kept = lambda b: b > 0x7F or chr(b).isalpha() or digits and chr(b).isdigit()
    return bytes(ord(chr(b).lower()) if b < 0x80 and kept(b) else b if kept(b) else 0x20 for b in range(256))


LETTERS = _table(digits=False)
LETTERS_AND_DIGITS = _table(digits=True)
#: Bytes of a text that are cut into terms at a time.
_PIECE = 1 << 20


def terms(text: bytes | None, table: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of bounded size; none for null."""
    text = (text or b"").translate(table)
    at = 0
    while at < len(text):
        end = len(text)
        if end - at > _PIECE:
            end = text.rfind(b" ", at, at + _PIECE) + 1 or text.find(b" ", at + _PIECE) + 1 or end
        yield text[at:end].split()
        at = end
