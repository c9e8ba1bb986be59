"""Ranked lexical search of few items over many documents by dense matrix products.

Items are taken in tiles with a compact vocabulary of their own.  A tile of documents becomes a matrix
of term impacts over that vocabulary, and one product with the items' term weights scores every pair.
All numbers are whole.  Weights are split so that no sum within a product reaches 2**53, so float64 holds
them exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketflow.llm.terms import LETTERS_AND_DIGITS, terms
from docketflow.session import stored

K = 10
#: Terms of the items, with repeats, that are searched in one pass over the documents; a longer item goes alone.
BLOCK_TERMS = 1 << 17
#: Items and documents of a tile, at most, and terms multiplied at a time.
ITEMS = 64
DOCUMENTS = 2048
TERMS = 2048
# An impact is 10**9 * tf div (1000 * tf + 8 * m), so less than 10**6.
_SCALE, _TF, _LENGTH, _MOST = 10**9, 1000, 8, 10**6
# How much of a document's length counts, in percent.
_SLOPE = 75
_NO_ID = -2**63


def _blocks(items: DataFrame) -> Iterator[list[tuple[object, Counter]]]:
    """(item_id, its terms) of each item, in blocks of bounded size."""
    block, size = [], 0
    for item_id, text in items.select("item_id", F.encode("text", "UTF-8")).distinct().toLocalIterator():
        found = Counter()
        for piece in terms(text and bytes(text), LETTERS_AND_DIGITS):
            found.update(piece)
        if block and size + found.total() > BLOCK_TERMS:
            yield block
            block, size = [], 0
        if found:
            block.append((item_id, found))
            size += found.total()
    if block:
        yield block


def _texts(batch: pa.RecordBatch, column: int) -> Iterator[bytes | None]:
    return (text.as_py() for text in batch.column(column).cast(pa.large_string()).cast(pa.large_binary()))


def _known(text: bytes | None, row: dict[bytes, int]) -> tuple[int, np.ndarray, np.ndarray]:
    """A document's number of terms, and which known terms it holds, how often."""
    length, found = 0, Counter()
    for piece in terms(text, LETTERS_AND_DIGITS):
        length += len(piece)
        found.update(filter(None, map(row.get, piece)))
    return length, np.fromiter(found.keys(), np.int64, len(found)), np.fromiter(found.values(), np.int64, len(found))


def _count(shared):
    """(term, n): documents with each known term; under term 0 documents with any term, under -1 all terms."""

    def run(batches):
        row = shared.value
        n = np.zeros(len(row) + 1, np.int64)
        total = 0
        for batch in batches:
            for text in _texts(batch, 0):
                length, found, _ = _known(text, row)
                n[found] += 1
                n[0] += length > 0
                total += length
        held = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(held, -1)), pa.array(np.append(n[held], total))], ["term", "n"])

    return run


class _Tile:
    """Some items: the terms they use, and each term's weight in each item in parts that stay exact."""

    def __init__(self, first: int, items: list[Counter], row: dict[bytes, int], weight: np.ndarray):
        self.items = np.arange(first, first + len(items))
        self.used = np.unique([row[t] for item in items for t in item])
        left = np.zeros((len(items), len(self.used)), np.int64)
        for i, item in enumerate(items):
            known = np.array([row[t] for t in item])
            left[i, np.searchsorted(self.used, known)] = np.array(list(item.values())) * weight[known]
        self.parts = []
        while left.any():
            part = np.clip((2**53 - 1) // _MOST - (np.cumsum(left, 1) - left), 0, left)
            self.parts.append(part.astype(np.float64))
            left -= part

    def scores(self, documents: int, doc: np.ndarray, term: np.ndarray, impact: np.ndarray) -> np.ndarray:
        """Items by documents, from the (doc, term, impact) of a tile of documents."""
        place = np.searchsorted(self.used, term)
        held = np.append(self.used, 0)[place] == term
        place, doc, impact = place[held], doc[held], impact[held]
        total = np.zeros((len(self.items), documents), np.int64)
        for first in range(0, len(self.used), TERMS):
            now = (place >= first) & (place < first + TERMS)
            impacts = np.zeros((min(TERMS, len(self.used) - first), documents))
            impacts[place[now] - first, doc[now]] = impact[now]
            for part in self.parts:
                total += (part[:, first:first + TERMS] @ impacts).astype(np.int64)
        return total


def _tiles(items: list[Counter], row: dict[bytes, int], weight: np.ndarray) -> list[_Tile]:
    """Tiles of up to ``ITEMS`` items; one with very many terms ends its tile."""
    tiles, first, size = [], 0, 0
    for i, item in enumerate(items, 1):
        size += len(item)
        if i - first == ITEMS or size >= 2 * TERMS or i == len(items):
            tiles.append(_Tile(first, items[first:i], row, weight))
            first, size = i, 0
    return tiles


class _Best:
    """Each item's ``k`` best documents so far: higher scores first, then smaller ids."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.item, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, items: np.ndarray, docs: np.ndarray, scores: np.ndarray) -> None:
        # a document that ties with the last of the best may have the smaller id
        i, d = np.nonzero(scores >= self.least[items][:, None])
        if not len(i):
            return
        item, doc, score = (np.append(a, b) for a, b in ((self.item, items[i]), (self.doc, docs[d]), (self.score, scores[i, d])))
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        last = rank == self.k - 1
        self.least[item[last]] = score[last]
        keep = rank < self.k
        self.item, self.doc, self.score = item[keep], doc[keep], score[keep]


def _search(shared, k: int):
    """The best documents of a task for each item."""

    def run(batches):
        row, tiles, documents, total, items = shared.value
        best = _Best(items, k)
        held: list[tuple] = []

        def flush():
            ids, lengths, found, times = zip(*held)
            ids, sizes = np.array(ids, np.int64), np.fromiter(map(len, found), np.int64, len(found))
            doc, term, tf = np.repeat(np.arange(len(ids)), sizes), np.concatenate(found), np.concatenate(times)
            m = np.array([100 - _SLOPE + _SLOPE * n * documents // total for n in lengths], np.int64)
            impact = _SCALE * tf // (_TF * tf + _LENGTH * m[doc])
            for tile in tiles:
                best.add(tile.items, ids, tile.scores(len(ids), doc, term, impact))
            held.clear()

        for batch in batches:
            for doc_id, text in zip(batch.column(0).fill_null(_NO_ID).to_pylist(), _texts(batch, 1)):
                length, found, times = _known(text, row)
                if len(found):
                    held.append((doc_id, length, found, times))
                if len(held) == DOCUMENTS:
                    flush()
        if held:
            flush()
        yield pa.RecordBatch.from_arrays([pa.array(best.item), pa.array(best.doc, mask=best.doc == _NO_ID), pa.array(best.score)], ["item", "doc_id", "score"])

    return run


def _weights(counts: dict[int, int], terms_known: int) -> np.ndarray:
    documents = counts.get(0, 0)
    return np.array([0] + [math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(t, 0) + 1))) for t in range(1, terms_known + 1)], np.int64)


def _ranked(docs: DataFrame, block: list[tuple[object, Counter]], k: int) -> DataFrame:
    """(item, doc_id, score): for each item of a block, the best documents of every task."""
    context = docs.sparkSession.sparkContext
    row = {term: i for i, term in enumerate(dict.fromkeys(t for _, item in block for t in item), 1)}
    vocabulary = context.broadcast(row)
    counts = docs.select("text").mapInArrow(_count(vocabulary), "term long, n long").groupBy("term").agg(F.sum("n"))
    counts = dict(map(tuple, counts.collect()))
    weight = _weights(counts, len(row))
    tiles = _tiles([item for _, item in block], row, weight)
    shared = context.broadcast((row, tiles, counts.get(0, 0), counts.get(-1, 0), len(block)))
    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_search(shared, k), "item long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_first("doc_id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = K) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents that match each item best, those above 0 only.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are not read.
    Equal scores go to the smaller doc_id, a null id being the smallest.  Every row of ``docs`` is a document,
    also if its id or text occurs again.  Equal rows of ``items`` count once; rows with one
    item_id but other texts are ranked each on its own.  A null or empty text matches nothing.
    """
    spark = docs.sparkSession
    found = None
    for block in _blocks(items):
        ids = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)],
                                    f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        part = stored(_ranked(docs, block, k).join(ids, "item").select("item_id", "rank", "doc_id", "score"))
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).where("false")
    return found
