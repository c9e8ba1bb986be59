"""How far the sources of one language differ in their words.

One pass over the documents indexes terms in memory, group by group.  When a task's index is full, it is
spilled as runs sorted by term, one for each hash shard.  A shard's runs are merged with a heap into the
frequencies of each term, and terms in too few documents are dropped.  Most sources lack most terms, so
the distance of two sources starts from what it would be if they had none, and only the terms that one of
them has correct it.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketflow.llm.terms import LETTERS, terms
from docketflow.session import stored

#: Documents of a language that must hold a term.
LEAST = 30
#: Terms reported for each source.
TOP = 50
#: Occurrences added to each term's, and the unit of a share.
_ADD, _UNIT = 5, 10**9
#: Index entries that a task holds before it spills them, and entries of a piece of a run.
_HELD = 200_000
_PIECE = 1024
#: Terms by sources that are compared at a time.
_CELLS = 1 << 20

_RUN = ("shard long, lang string, first binary, terms array<binary>, documents array<long>, ends array<long>, source array<long>, n array<long>, "
        "names array<string>")
#: Kept terms, with an entry for each source that has one; ``size`` counts the terms.
_TERMS = "lang string, size long, term array<string>, lang_n array<long>, source array<string>, n array<long>"


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _sorted_runs(lang: str, index: dict[str, tuple[Counter, Counter]], shards: int) -> Iterator[pa.RecordBatch]:
    """The postings of a language as runs sorted by term, in pieces, dealt by a hash of the term."""
    sizes = [len(occurrences) for occurrences, _ in index.values()]
    if not sum(sizes):
        return
    numbers = lambda parts: np.fromiter(chain.from_iterable(parts), np.int64, sum(sizes))
    n = numbers(occurrences.values() for occurrences, _ in index.values())
    documents = numbers(map(held.__getitem__, occurrences) for occurrences, held in index.values())
    found = pa.array(list(chain.from_iterable(occurrences for occurrences, _ in index.values())), pa.binary()).dictionary_encode()
    words, word = found.dictionary, found.indices.to_numpy()
    order = pc.sort_indices(words).to_numpy()
    shard = np.fromiter(map(crc32, words.to_pylist()), np.int64, len(words)) % shards
    order = order[np.argsort(shard[order], kind="stable")]
    shard = shard[order]
    cuts = np.append(np.flatnonzero((np.arange(len(order)) - np.searchsorted(shard, shard)) % _PIECE == 0), len(order))
    place = np.argsort(order)
    posting = np.argsort(place[word], kind="stable")
    ends = np.cumsum(np.bincount(word)[order])
    begins = np.append(0, ends)[cuts]
    lists = lambda offsets, values: pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
    pieces = len(cuts) - 1
    yield pa.RecordBatch.from_arrays(
        [pa.array(shard[cuts[:-1]]), pa.array([lang] * pieces), words.take(pa.array(order[cuts[:-1]])), lists(cuts, words.take(pa.array(order))),
         lists(cuts, np.bincount(word, documents)[order].astype(np.int64)), lists(cuts, ends - np.repeat(begins[:-1], np.diff(cuts))),
         lists(begins, np.repeat(np.arange(len(sizes)), sizes)[posting]), lists(begins, n[posting]), pa.array([list(index)] * pieces)], _names(_RUN))


def _index(shards: int):
    """Index documents until memory is full, spill, and go on."""

    def run(batches):
        held: dict[str, dict[str, tuple[Counter, Counter]]] = {}
        size = 0
        for batch in batches:
            texts = batch.column(2).cast(pa.large_string()).cast(pa.large_binary())
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
                occurrences, documents = held.setdefault(lang, {}).setdefault(source, (Counter(), Counter()))
                before, distinct = len(occurrences), set()
                for piece in terms(text.as_py(), LETTERS):
                    occurrences.update(piece)
                    distinct.update(piece)
                documents.update(distinct)
                size += len(occurrences) - before
                if size >= _HELD:
                    for name, index in held.items():
                        yield from _sorted_runs(name, index, shards)
                    held, size = {}, 0
        for name, index in held.items():
            yield from _sorted_runs(name, index, shards)

    return run


def _merged(pieces: Iterator[tuple], least: int) -> Iterator[tuple[bytes, dict[str, int]]]:
    """Each term in at least ``least`` documents with its occurrences by source, from pieces ordered by first term.

    A piece is opened when the merge gets to its first term, so few are open at once.
    """
    heap: list[tuple] = []

    def advance(until: bytes | None):
        while heap and (until is None or heap[0][0] < until):
            term, documents, found = heap[0][0], 0, []
            while heap and heap[0][0] == term:
                _, serial, at, piece = heap[0]
                documents += piece[1][at]
                found.append((piece, at))
                if at + 1 < len(piece[0]):
                    heapq.heapreplace(heap, (piece[0][at + 1], serial, at + 1, piece))
                else:
                    heapq.heappop(heap)
            if documents >= least:
                n: Counter = Counter()
                for (_, _, ends, source, times, names), at in found:
                    held = slice(ends[at - 1] if at else 0, ends[at])
                    for i, count in zip(source[held].tolist(), times[held].tolist()):
                        n[names[i].as_py()] += count
                yield term, n

    for serial, piece in enumerate(pieces):
        yield from advance(piece[0][0])
        heapq.heappush(heap, (piece[0][0], serial, 0, piece))
    yield from advance(None)


def _merge(least: int):
    """The kept terms of each shard and language, many in a row."""

    def rows(batches):
        for batch in batches:
            for i, key in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                held, documents, ends, source, n, names = (batch.column(c)[i].values for c in range(3, 9))
                yield key, (held.to_numpy(zero_copy_only=False).tolist(), documents.to_numpy().tolist(), ends.to_numpy(), source.to_numpy(), n.to_numpy(), names)

    def out(lang, kept):
        flat = [(term.decode(), n.total(), source, count) for term, n in kept for source, count in n.items()]
        return pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([len(kept)]), *(pa.array([list(column)]) for column in zip(*flat))], _names(_TERMS))

    def run(batches):
        source = rows(batches)
        ahead = next(source, None)
        while ahead:
            now = ahead[0]

            def pieces():
                nonlocal ahead
                while ahead and ahead[0] == now:
                    piece, ahead = ahead[1], next(source, None)
                    yield piece

            kept = []
            for found in _merged(pieces(), least):
                kept.append(found)
                if len(kept) == _PIECE:
                    yield out(now[1], kept)
                    kept = []
            if kept:
                yield out(now[1], kept)

    return run


def _shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(unit * (n + add) / total) without overflow."""
    kind = np.int64 if n.max(initial=0) < 2**32 else object
    return (1 + _UNIT * (n.astype(kind) + _ADD) // total.astype(kind)).astype(np.int64)


def _corrections(batches):
    """(lang, source, others, change, turned): how the terms that a source has change its distance from each other one.

    Terms that both have are met from either side.  ``change`` is for (source, other), or if ``turned`` for
    (other, source), which meets those terms itself and gets only the rest from here.
    """
    held: dict[tuple[str, str], tuple[list[str], np.ndarray]] = {}

    def out():
        for (lang, source), (others, change) in held.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * 2), pa.array([source] * 2), pa.array([others] * 2), pa.array(list(change)), pa.array([False, True])],
                                             ["lang", "source", "others", "change", "turned"])
        held.clear()

    for batch in batches:
        for row in batch.to_pylist():
            names = {s: i for i, s in enumerate(row["sources"])}
            total = np.array(row["totals"], np.int64)
            none = _shares(np.zeros(len(total), np.int64), total)
            term = np.unique(row["term"], return_inverse=True)[1]
            source, n = np.array([names[s] for s in row["source"]]), np.array(row["n"], np.int64)
            share = _shares(n, total[source])
            step = max(1, _CELLS // len(names))
            for first in range(0, row["size"], step):
                now = (term >= first) & (term < first + step)
                shares = np.tile(none, (min(step, row["size"] - first), 1))
                has = np.zeros(shares.shape, bool)
                shares[term[now] - first, source[now]] = share[now]
                has[term[now] - first, source[now]] = True
                for a in np.unique(source[now]):
                    mine = has[:, a]
                    change = np.abs(shares[mine, a][:, None] - shares[mine]) - np.abs(none[a] - none)
                    both = np.stack([change.sum(0), np.where(has[mine], 0, change).sum(0)])
                    key = row["lang"], row["sources"][a]
                    held[key] = row["sources"], both + (held[key][1] if key in held else 0)
                    if len(held) * len(names) > _CELLS:
                        yield from out()
    yield from out()


def _share(n: str, total: str):
    """The share of a term as SQL; decimals keep large counts exact."""
    return F.expr(f"1 + cast({_UNIT} as decimal(10, 0)) * cast({n} + {_ADD} as decimal(20, 0)) div {total}")


def audit(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """How the sources of each language differ, and by which terms.

    ``docs`` has ``text``, ``lang`` and ``source``, where null counts as ''; other columns are not read.  A
    term's share in a group is ``p = 1 + floor(10**9 * (n + 5) / (N + 5 * V))``: n its occurrences there, N those of
    all V terms that at least ``least`` documents of the language hold.  Returns lang, source, part, item, value, rank:

    * part ``pair``: each other source of the language, with the sum of the differences in share over all terms;
    * part ``term``: the ``top`` terms whose share in the source is most above that in the language.

    Equal values rank by item.  A group without terms takes part like any other; an empty table gives no rows.
    """
    spark = docs.sparkSession
    source = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = source.mapInArrow(_index(shards), _RUN)
    kept = stored(runs.repartition(shards, "shard").sortWithinPartitions("shard", "lang", "first").mapInArrow(_merge(least), _TERMS))

    each = kept.select("lang", F.explode(F.arrays_zip("term", "lang_n", "source", "n")).alias("g")).select("lang", "g.*")
    found = each.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    size = (kept.groupBy("lang").agg(F.sum("size").alias("kept"))
            .join(found.groupBy("lang").agg(F.sum("n").alias("lang_n")), "lang"))
    groups = (source.select("lang", "source").distinct().join(found, ["lang", "source"], "left").join(size, "lang", "left")
              .select("lang", "source", F.coalesce("kept", F.lit(0)).alias("kept"),
                      F.expr(f"coalesce(n, 0) + {_ADD} * coalesce(kept, 0)").alias("total"), F.expr(f"lang_n + {_ADD} * kept").alias("lang_total")))
    groups = stored(groups)

    sides = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("s"))
    rows = kept.join(sides, "lang").select("lang", "size", "term", "source", "n", F.col("s.source").alias("sources"), F.col("s.total").alias("totals"))
    change = rows.mapInArrow(_corrections, "lang string, source string, others array<string>, change array<long>, turned boolean")
    change = change.select("lang", "source", "turned", F.explode(F.arrays_zip("others", "change")).alias("o"))
    change = (change.select("lang", F.when(F.col("turned"), F.col("o.others")).otherwise(F.col("source")).alias("source"),
                            F.when(F.col("turned"), F.col("source")).otherwise(F.col("o.others")).alias("item"), F.col("o.change").alias("change"))
              .groupBy("lang", "source", "item").agg(F.sum("change").alias("change")))
    # share of a term that the source lacks; without terms there is none
    side = groups.withColumn("p", F.when(F.col("kept") > 0, _share("0", "total")))
    pairs = (side.join(side.select("lang", F.col("source").alias("item"), F.col("p").alias("q")), "lang").where("source <> item")
             .join(change, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     F.expr("coalesce(kept * abs(p - q), 0) + coalesce(change, 0)").cast("long").alias("value")))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(by_value))

    above = each.join(groups, ["lang", "source"])
    above = above.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (_share("n", "total") - _share("lang_n", "lang_total")).cast("long").alias("value"))
    above = above.where("value > 0").withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top)
    return pairs.unionByName(above)
