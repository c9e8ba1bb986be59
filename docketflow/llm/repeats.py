"""Removal of passages that occur earlier in a corpus.

A window is a run of consecutive words of one text.  A word is removed if a window that
covers it also starts earlier: in a document with a smaller id, or before it in the same
document.  A count-min sketch of all windows is merged from the partitions' sketches and
names the windows that may be repeated; a second pass groups exactly those, so none is
lost.  A task sends one record for each distinct window, so a passage that fills a third of
the corpus costs no more at the receiving side than any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.llm import sketch
from docketflow.llm.exchange import PACKED, by_bucket, pack
from docketflow.llm.words import chunks

WINDOW = 20
_PLACE = np.dtype([("doc", "<i8"), ("tie", "<u4"), ("start", "<i4")])
_RECORD = np.dtype([("a", "<u8"), ("b", "<u4"), *((f, _PLACE[f]) for f in _PLACE.names)])
_FIELDS = ("a", "b", "doc", "tie", "start")
#: Candidate windows that a task holds before it sends their first places on.
_HELD = 1 << 20
#: Bytes of text for each bucket of windows.
_BUCKET_BYTES = 1 << 22


def _split(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first place of each window, and all later places."""
    found = found[np.lexsort([found[f] for f in reversed(_FIELDS)])]
    same = np.ones(len(found), bool)
    same[:1] = False
    for f in ("a", "b"):
        same[1:] &= found[f][1:] == found[f][:-1]
    first = np.flatnonzero(~same)
    head = found[np.repeat(first, np.diff(np.append(first, len(found))))]
    later = np.zeros(len(found), bool)
    for f in ("doc", "tie", "start"):
        later |= found[f] != head[f]
    return found[~same], found[later]


def _pack_places(places: np.ndarray, buckets: int) -> pa.RecordBatch:
    places = places[list(_PLACE.names)].astype(_PLACE)
    places = places[np.lexsort((places["start"], places["tie"], places["doc"]))]
    return pack(places["doc"] % buckets, places)


def _later_places(buckets: int):
    """Of each window's first places in all tasks, those that come later, dealt by document."""

    def run(windows):
        held, n = [], 0
        for bucket, found in windows:
            held.append(_split(found)[1] if bucket >= 0 else found)
            n += len(held[-1])
            if n >= _HELD:
                yield _pack_places(np.concatenate(held), buckets)
                held, n = [], 0
        if n:
            yield _pack_places(np.concatenate(held), buckets)

    return run


def _by_document(documents):
    """(doc_id, tie, starts of covered windows) of each document."""
    for _, places in documents:
        places = places[np.lexsort((places["start"], places["tie"], places["doc"]))]
        new = np.ones(len(places), bool)
        new[1:] = (places["doc"][1:] != places["doc"][:-1]) | (places["tie"][1:] != places["tie"][:-1])
        cuts = np.append(np.flatnonzero(new), len(places))
        starts = [places["start"][a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(places["doc"][cuts[:-1]]), pa.array(places["tie"][cuts[:-1]].astype(np.int64)),
                                          pa.array(starts, pa.binary())], ["doc", "tie", "starts"])


def _candidates(seen, window: int, buckets: int):
    """First places by window, and places known to come later by a negative bucket."""

    def flush(held):
        first, later = _split(np.concatenate(held))
        first = first[np.lexsort((first["start"], first["doc"]))]
        yield pack((first["a"] % np.uint64(buckets)).astype(np.int64), first)
        if len(later):
            yield pack(-1 - later["doc"] % buckets, later)

    def run(batches):
        marks, held, n = seen.value, [], 0
        for batch in batches:
            doc, tie = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for chunk in chunks(batch.column(2)):
                at, a = chunk.grams(window)
                at = at[keep := marks.test(a)]
                found = np.zeros(len(at), _RECORD)
                row = chunk.row[at]
                found["a"], found["b"] = a[keep], chunk.grams(window, seed=1)[1][keep]
                found["doc"], found["tie"] = doc[chunk.first_row + row], tie[chunk.first_row + row]
                found["start"] = at - chunk.first_word[row]
                held.append(found)
                n += len(found)
                if n >= _HELD:
                    yield from flush(held)
                    held, n = [], 0
        if n:
            yield from flush(held)

    return run


def _kept(window: int):
    """(doc_id, text, starts of covered windows) to the words that stay."""

    def run(batches):
        for batch in batches:
            starts = batch.column(2)
            for chunk in chunks(batch.column(1)):
                change = np.zeros(len(chunk.hash) + 1, np.int64)
                for r in np.flatnonzero(chunk.n_words >= window):
                    if (covered := starts[chunk.first_row + int(r)]).is_valid:
                        at = np.unique(np.frombuffer(covered.as_buffer(), "<i4")) + chunk.first_word[r]
                        change[at] += 1
                        change[at + window] -= 1
                keep = np.cumsum(change[:-1]) == 0
                # a kept word is followed by one space, its last byte's successor if it has one
                size = (chunk.stop - chunk.start + 1)[keep]
                ends = np.cumsum(size)
                source = np.repeat(chunk.start[keep] - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)
                out = np.append(chunk.data, np.uint8(32))[source]
                out[ends - 1] = 32
                words = np.add.reduceat(np.append(keep, False), chunk.first_word[:-1]) * (chunk.n_words > 0)
                edge = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(words)])]
                texts = [out[a:max(a, b - 1)].tobytes().decode() for a, b in zip(edge[:-1], edge[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first_row, chunk.rows), pa.array(chunk.n_words.astype(np.int64)),
                     pa.array((chunk.n_words - words).astype(np.int64)), pa.array(texts, pa.string())],
                    ["doc_id", "n_words", "n_removed", "text"])

    return run


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document with the words that stay, joined by one space.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.  Returns one row a
    document: doc_id, n_words, n_removed, text.  A null text has no words; a text shorter
    than a window stays whole.  Rows with equal id and text are one document and get
    the same result; rows with an equal id and other texts come in the order of a hash of the
    text.  A null id counts as the smallest.
    """
    spark = docs.sparkSession
    source = docs.select(F.coalesce("doc_id", F.lit(-2**63)).alias("doc"),
                         (F.xxhash64("text").bitwiseAND(0xFFFFFFFF)).alias("tie"), "text", "doc_id")
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    hashes = lambda batch: (chunk.grams(window)[1] for chunk in chunks(batch.column(0)))
    seen = sketch.build(source.select("text"), hashes, sketch.bits_for(size // 8))
    marks = spark.sparkContext.broadcast(seen)
    buckets = size // _BUCKET_BYTES + 1

    found = source.select("doc", "tie", "text").mapInArrow(_candidates(marks, window, buckets), PACKED)
    later = by_bucket(found, _RECORD, _later_places(buckets), PACKED)
    covered = by_bucket(later, _PLACE, _by_document, "doc long, tie long, starts binary")
    return (source.join(covered, ["doc", "tie"], "left").select("doc_id", "text", "starts")
            .mapInArrow(_kept(window), "doc_id long, n_words long, n_removed long, text string"))
