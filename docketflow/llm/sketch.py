"""Count-min sketches over 64-bit hashes, built per partition and merged by Spark.

A sketch has two rows of ``2**bits`` cells.  A partition sends only the cells it touched,
as gaps between them of about one byte each, at most twice each; merging adds them up.
Estimates are never below the true count (up to two), so a test for repeated values
loses none of them.  The merged sketch that tasks get is one bit a cell: at most
``2 * 2**MAX_BITS / 8`` bytes, whatever the size of the input.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MAX_BITS = 28
_SEGMENT_BITS = 20
#: Hashes held by a task before their cells are sent on.
_HELD = 1 << 22
_MULTIPLIERS = (np.uint64(0x9FB21C651E98DF25), np.uint64(0xC2B2AE3D27D4EB4F))


def bits_for(values: int) -> int:
    """Cells for about twice as many values, within the bound."""
    return max(10, min(MAX_BITS, math.ceil(math.log2(2 * max(values, 1)))))


def _cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    return ((hashes * _MULTIPLIERS[row]) >> np.uint64(64 - bits)).astype(np.int64)


def _pieces(hashes: np.ndarray, bits: int) -> pa.RecordBatch:
    keys, gaps = [], []
    width = 1 << min(bits, _SEGMENT_BITS)
    for row in range(2):
        cells = np.sort(_cells(hashes, row, bits))
        cells = cells[np.concatenate([[True, True], cells[2:] != cells[:-2]])[:len(cells)]]
        edges = np.searchsorted(cells, np.arange(0, (1 << bits) + 1, width))
        for segment, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
            if a < b:
                gap = np.diff(cells[a:b], prepend=segment * width)
                fill = gap // 255
                out = np.full(len(gap) + int(fill.sum()), 255, np.uint8)
                out[np.cumsum(fill + 1) - 1] = gap % 255
                keys.append(row << 32 | segment)
                gaps.append(out.tobytes())
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(gaps, pa.binary())], ["segment", "gaps"])


def _merge(bits: int, least: int):
    width = 1 << min(bits, _SEGMENT_BITS)

    def out(segment, counts):
        yield pa.RecordBatch.from_arrays([pa.array([segment], pa.int64()),
                                          pa.array([np.packbits(counts >= least).tobytes()], pa.binary())], ["segment", "gaps"])

    def run(batches):
        now, counts = None, np.zeros(width, np.uint8)
        for batch in batches:
            for segment, gaps in zip(batch.column(0).to_pylist(), batch.column(1)):
                if segment != now:
                    if now is not None:
                        yield from out(now, counts)
                    now, counts = segment, np.zeros(width, np.uint8)
                gaps = np.frombuffer(gaps.as_buffer(), np.uint8)
                cells = np.cumsum(gaps, dtype=np.int64)[gaps != 255]
                again = np.concatenate([[False], cells[1:] == cells[:-1]])
                for part in (cells[~again], cells[again]):
                    counts[part] = np.minimum(counts[part] + 1, 2)
        if now is not None:
            yield from out(now, counts)

    return run


class Seen:
    """The merged sketch: which cells hold at least the asked count."""

    def __init__(self, bits: int, rows: list[np.ndarray]):
        self.bits, self.rows = bits, rows

    def test(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for row, marks in enumerate(self.rows):
            cells = _cells(hashes, row, self.bits)
            found &= (marks[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 > 0
        return found


def build(df: DataFrame, hashes: Callable[[pa.RecordBatch], Iterable[np.ndarray]], bits: int, least: int = 2) -> Seen:
    """Sketch the hashes of all rows; the result tells which occur at least ``least`` times (1 or 2)."""

    def run(batches: Iterator[pa.RecordBatch]):
        held, n = [], 0
        for batch in batches:
            for part in hashes(batch):
                held.append(part)
                n += len(part)
                if n >= _HELD:
                    yield _pieces(np.concatenate(held), bits)
                    held, n = [], 0
        if n:
            yield _pieces(np.concatenate(held), bits)

    schema = "segment long, gaps binary"
    merged = (df.mapInArrow(run, schema).repartition("segment").sortWithinPartitions("segment")
              .mapInArrow(_merge(bits, least), schema))
    width = 1 << min(bits, _SEGMENT_BITS)
    rows = [np.zeros(max(1, (1 << bits) // 8), np.uint8) for _ in range(2)]
    for segment, marks in merged.collect():
        at = (segment & 0xFFFFFFFF) * width // 8
        rows[segment >> 32][at:at + width // 8] = np.frombuffer(marks, np.uint8)
    return Seen(bits, rows)
