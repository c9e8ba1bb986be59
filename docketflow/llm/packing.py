"""Packing of tokenised documents into training sequences along a space-filling curve.

Each document's hashed word vector is projected to three dimensions.  Documents are sorted
by their place on a Hilbert curve through that space, so neighbours are alike, and are
laid end to end into sequences of equal length.  What is left at the end of a partition is cut into
sequences whose lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.llm.tokens import append_id, encoder, read_vocabulary
from docketflow.llm.words import Chunk, chunks, mix

LENGTH = 1024
END = 0
_AXES, _BITS, _FEATURES = 3, 10, 64
_PART_BYTES = 1 << 24
_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def hilbert(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of integers below ``2**bits``."""
    x = points.astype(np.int64).T.copy()
    axes = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(axes):
            turned = (x[i] >> level & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(flip)
    for level in range(bits - 1, -1, -1):
        for i in range(axes):
            key = key << 1 | (x[i] >> level & 1)
    return key


def curve_keys(chunk: Chunk, doc: np.ndarray) -> np.ndarray:
    """Each row's place on the curve; documents at one place are told apart by a hash of their id."""
    slot = (chunk.hash % np.uint64(_FEATURES)).astype(np.int64)
    sign = (chunk.hash >> np.uint64(63)).astype(np.float64) * 2 - 1
    vector = np.bincount(chunk.row * _FEATURES + slot, sign, chunk.rows * _FEATURES).reshape(chunk.rows, _FEATURES)
    vector /= np.maximum(np.sqrt((vector ** 2).sum(1, keepdims=True)), 1)
    direction = (mix(np.arange(_FEATURES * _AXES, dtype=np.uint64), 11) >> np.uint64(11)).astype(np.float64).reshape(_FEATURES, _AXES) / 2 ** 52 - 1
    place = np.tanh(1.5 * vector @ direction)
    points = ((place + 1) / 2 * ((1 << _BITS) - 1)).astype(np.int64)
    tie = (mix(doc.astype(np.int64).view(np.uint64), 12) >> np.uint64(32)).astype(np.int64)
    return hilbert(points, _BITS) << 32 | tie


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).fill_null(-1).to_numpy(zero_copy_only=False)


def _keys(batches):
    for batch in batches:
        doc = _ids(batch)
        for chunk in chunks(batch.column(1)):
            yield pa.RecordBatch.from_arrays([pa.array(curve_keys(chunk, doc[chunk.first_row:chunk.first_row + chunk.rows]))], ["key"])


def _encoded(vocabulary, cuts: np.ndarray):
    """(part, key, doc_id, ids) of each document; parts are ranges of the curve."""

    def run(batches):
        encode = encoder(vocabulary.value).encode
        for batch in batches:
            doc = _ids(batch)
            for chunk in chunks(batch.column(1)):
                key = curve_keys(chunk, doc[chunk.first_row:chunk.first_row + chunk.rows])
                ids, sizes = append_id(*encode(chunk, batch.column(1).slice(chunk.first_row, chunk.rows)), END)
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.searchsorted(cuts, key, "right")), pa.array(key), batch.column(0).slice(chunk.first_row, chunk.rows),
                     pa.array([ids[b - n:b].tobytes() for b, n in zip(ends.tolist(), sizes.tolist())], pa.binary())], ["part", "key", "doc_id", "ids"])

    return run


def _pieces(length: int):
    """Pieces of documents in sequences; a sequence's number holds its part's."""

    def lay(pieces, room, part, number):
        """Put pieces (doc_id, start, ids, doc_tokens) into sequences of ``room`` ids; they fill them exactly."""
        out, offset = [], 0
        for doc, start, ids, total in pieces:
            while len(ids):
                head = ids[:room - offset]
                out.append((doc, start, len(head), zlib.crc32(head.astype("<u4")), total, part << 40 | number, offset))
                ids, start, offset = ids[len(head):], start + len(head), offset + len(head)
                if offset == room:
                    offset, number = 0, number + 1
        return out, number

    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], [c.split()[0] for c in _PIECE.split(", ")])

    def split(pieces, count):
        """The first ``count`` ids of the pieces, and the rest."""
        head, rest = [], []
        for doc, start, ids, total in pieces:
            here = min(count, len(ids))
            if here:
                head.append((doc, start, ids[:here], total))
            if here < len(ids):
                rest.append((doc, start + here, ids[here:], total))
            count -= here
        return head, rest

    def finish(held, size, part, number):
        """Full sequences first, then ever shorter ones."""
        rows = []
        while size:
            room = min(length, 1 << (size.bit_length() - 1))
            count = size // room * room
            head, held = split(held, count)
            more, number = lay(head, room, part, number)
            rows += more
            size -= count
        return batch_of(rows)

    def run(batches):
        now, held, size, number = None, [], 0, 0
        for batch in batches:
            for part, doc, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3)):
                if part != now:
                    if size:
                        yield finish(held, size, now, number)
                    now, held, size, number = part, [], 0, 0
                ids = np.frombuffer(ids.as_buffer(), np.uint16)
                held.append((doc, 0, ids, len(ids)))
                size += len(ids)
                if size >= length << 8:
                    full, held = split(held, size // length * length)
                    rows, number = lay(full, length, now, number)
                    size %= length
                    yield batch_of(rows)
        if size:
            yield finish(held, size, now, number)

    return run


def pack(docs: DataFrame, length: int = LENGTH, vocabulary: str | None = None) -> DataFrame:
    """Pieces of all documents in sequences of ``length`` ids, a power of two.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.  A document's ids end with 0; a null
    or empty text has only that.  Every id lies in one piece.  Returns doc_id, start (the document's ids
    before the piece), length, ids_crc32 (of the ids as little-endian 32-bit integers), doc_tokens,
    sequence_id and offset.  Rows with the same id are documents of their own.
    """
    spark, source = docs.sparkSession, docs.select("doc_id", "text")
    parts = (source.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _PART_BYTES + 1
    cuts = np.zeros(0, np.int64)
    if parts > 1:
        found = source.mapInArrow(_keys, "key long").agg(F.percentile_approx("key", [i / parts for i in range(1, parts)], 100 * parts)).first()[0]
        cuts = np.unique(np.array(found, np.int64))
    encoded = source.mapInArrow(_encoded(spark.sparkContext.broadcast(read_vocabulary(vocabulary)), cuts), "part long, key long, doc_id long, ids binary")
    return encoded.repartition(parts, "part").sortWithinPartitions("part", "key", "doc_id").mapInArrow(_pieces(length), _PIECE)
