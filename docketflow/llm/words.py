"""Words, shingles and windows of whole texts as arrays of 64-bit hashes.

A word is a run of characters other than the space and the characters 0x09 to 0x0D.
Those are single bytes in UTF-8, so words are found and hashed on the bytes of an Arrow
text column, many documents at a time, without making a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; a longer document is taken alone.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the splitmix64 generator)."""
    x = x + np.uint64((seed * 0xD1342543DE82EF95 + 0x2545F4914F6CDD1D) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64), 7)


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= CHUNK_BYTES:
            _powers[name] = have
    return have[:n]


class Chunk:
    """Some consecutive rows: their bytes, and each word's place, row and hash."""

    def __init__(self, data: np.ndarray, ends: np.ndarray, first_row: int, lower: bool, space: np.ndarray = _SPACE):
        self.data, self.ends, self.first_row, self.rows = data, ends, first_row, len(ends)
        space = space[data]
        begins = np.concatenate([[0], ends[:-1]])
        inner = ends[:-1][(ends[:-1] > 0) & (ends[:-1] < len(data))]
        word = ~space
        start = word.copy()
        start[1:] &= space[:-1]
        start[inner] = word[inner]
        stop = word.copy()
        stop[:-1] &= space[1:]
        stop[inner - 1] = word[inner - 1]
        self.start = np.flatnonzero(start)
        self.stop = np.flatnonzero(stop) + 1
        self.n_words = np.searchsorted(self.start, ends) - np.searchsorted(self.start, begins)
        self.row = np.repeat(np.arange(self.rows), self.n_words)
        #: Each row's first word.
        self.first_word = np.concatenate([[0], np.cumsum(self.n_words)]).astype(np.int64)
        value = _BYTE_VALUE[_LOWER[data] if lower else data]
        value *= _power("up", _BASE, len(data))
        np.add.accumulate(value, out=value)
        sums = np.concatenate([np.zeros(1, np.uint64), value])
        self._sums, self._down = sums, _power("down", _BASE_INVERSE, len(data) + 1)
        self.hash = self.spans(self.start, self.stop)

    def spans(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The hash of the bytes from each start to its stop."""
        return mix((self._sums[stop] - self._sums[start]) * self._down[start])

    def grams(self, n: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of every run of ``n`` words within one row."""
        count = len(self.hash) - n + 1
        if count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        words = mix(self.hash, seed) if seed else self.hash
        total = np.zeros(count, np.uint64)
        for i in range(n):
            total *= _BASE
            total += words[i:i + count]
        at = np.flatnonzero(self.row[:count] == self.row[n - 1:])
        return at, mix(total[at], n)


def chunks(text: pa.Array, lower: bool = False, space: np.ndarray = _SPACE) -> Iterator[Chunk]:
    """The rows of a text column in order, cut into chunks; null is taken as empty.

    ``lower`` hashes A-Z like a-z.  ``space`` tells for each byte value if it separates words.
    """
    if isinstance(text, pa.ChunkedArray):
        text = text.combine_chunks()
    text = text.cast(pa.large_string()).fill_null("")
    if not len(text):
        return
    _, offsets, data = text.buffers()
    offsets = np.frombuffer(offsets, np.int64)[text.offset:text.offset + len(text) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(text):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        yield Chunk(data[offsets[row]:offsets[end]], offsets[row + 1:end + 1] - offsets[row], row, lower, space)
        row = end
