"""Benchmark items inside documents, found with DataFrame functions alone.

A text is read as its lower-cased words.  Item-sized windows are laid over a document where
one of an item's rarest words stands; by the threshold, a window that is similar enough
must share one of them.  Windows and items get 64-bit SimHash fingerprints.  These are cut into
blocks, one more than the radius, so fingerprints within the radius agree in at
least one block and meet in an equi-join.  What is near is decided by the exact similarity of
weighted five-word shingles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 5
SIMILARITY = 0.8
#: Bits in which the fingerprints of a window and an item may differ.
RADIUS = 15
#: Item words that are told to all tasks at a time, about; more items are taken in further passes.
VOCABULARY = 100_000


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def simhash(words: Column) -> Column:
    """A 64-bit fingerprint: each bit is the majority of the words' hashes.

    Sixteen sums hold the counts of four bits each, in 16 bits; a window has fewer than 65536 words.
    """
    lanes = 0x0001000100010001
    zero = F.array(*[F.lit(0).cast("long")] * 16)
    add = lambda sums, word: F.transform(sums, lambda s, i: s + F.call_function("shiftright", F.xxhash64(word), i).bitwiseAND(lanes))
    sums = F.aggregate(words, zero, add)
    half = F.size(words)
    bits = [F.when(F.shiftrightunsigned(sums[i], 16 * k).bitwiseAND(0xFFFF) * 2 > half, F.lit((1 << (i + 16 * k)) - (1 << 64 if i + 16 * k == 63 else 0)))
            .otherwise(F.lit(0)).cast("long") for i in range(16) for k in range(4)]
    return reduce(Column.bitwiseOR, bits)


def shingles(words: Column) -> Column:
    """Distinct runs of five words; fewer words are one shingle."""
    many = F.transform(F.sequence(F.lit(1), F.size(words) - WORDS + 1), lambda i: F.array_join(F.slice(words, i, WORDS), " "))
    return F.when(F.size(words) >= WORDS, F.array_distinct(many)).otherwise(F.array(F.array_join(words, " ")))


def _weight(parts: Column) -> Column:
    """Longer shingles weigh more: by their characters."""
    return F.aggregate(parts, F.lit(0).cast("long"), lambda total, s: total + F.char_length(s))


def _blocks() -> Column:
    """(block number, its bits) of the fingerprint ``mark``: sixteen blocks of four bits for a radius of 15."""
    cuts = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.explode(F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("mark", a).bitwiseAND((1 << (b - a)) - 1).alias("bits"))
                               for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))]))


def _anchors(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(word, item_id, place, size): of each item's words the rarest in the corpus, as many as a similar window must share one of."""
    places = items.select("item_id", F.size("words").alias("size"), F.posexplode("words").alias("place", "word"))
    vocabulary = [r.word for r in places.select("word").distinct().collect()]
    seen = docs.select(F.explode(F.filter("words", lambda w: w.isin(vocabulary))).alias("word")).groupBy("word").count()
    # n shingles; at most a fifth of them, and so of the words, may differ
    need = F.floor((1 - F.lit(SIMILARITY)) * F.greatest(F.col("size") - WORDS + 1, F.lit(1))) + 1
    order = "row_number() over (partition by item_id order by coalesce(count, 0), place)"
    return places.join(seen, "word", "left").withColumn("rank", F.expr(order)).where(F.col("rank") <= need).select("word", "item_id", "place", "size")


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, similarity): the most similar window for each item that a document holds.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns are not read.
    Texts without words, null ones among them, hold nothing and are in nothing.  ``start`` counts the words
    before the window; of equal windows the first one is given.  Repeated rows of a document give one row an item.
    """
    docs = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0").distinct()
    passes = -(-(items.agg(F.sum(F.size("words"))).first()[0] or 0) // VOCABULARY) or 1
    return reduce(DataFrame.union, (_find(docs, items.where(F.pmod(F.xxhash64("words"), F.lit(passes)) == i)) for i in range(passes)))


def _find(docs: DataFrame, items: DataFrame) -> DataFrame:
    longest = items.agg(F.max(F.size("words"))).first()[0] or 1
    anchors = _anchors(docs, items)
    chosen = [r.word for r in anchors.select("word").distinct().collect()]
    hits = docs.select("doc_id", "words", F.explode(F.filter(F.transform("words", lambda w, i: F.when(w.isin(chosen), i)), lambda i: i.isNotNull())).alias("at"))
    # only the words around a hit go on
    near = hits.select("doc_id", "at", F.greatest(F.col("at") - longest, F.lit(0)).alias("from"), F.element_at("words", F.col("at") + 1).alias("word"),
                       F.slice("words", F.greatest(F.col("at") - longest, F.lit(0)) + 1, 2 * longest).alias("around"))
    start = F.greatest(F.col("at") - F.col("place"), F.lit(0))
    windows = (near.join(F.broadcast(anchors), "word").select("doc_id", start.alias("start"), "size", F.slice("around", start - F.col("from") + 1, F.col("size")).alias("window"))
               .distinct().withColumn("mark", simhash(F.col("window"))))
    marked = items.select("item_id", F.size("words").alias("size"), "words", simhash(F.col("words")).alias("mark"))
    left = windows.select("doc_id", "start", "size", "window", "mark", _blocks().alias("part"))
    right = marked.select("item_id", "size", "words", F.col("mark").alias("item_mark"), _blocks().alias("part"))
    close = (left.join(F.broadcast(right), ["size", "part"]).where(F.bit_count(F.col("mark").bitwiseXOR(F.col("item_mark"))) <= RADIUS)
             .select("doc_id", "item_id", "start", shingles(F.col("window")).alias("a"), shingles(F.col("words")).alias("b")))
    exact = close.withColumn("similarity", _weight(F.array_intersect("a", "b")) / _weight(F.array_union("a", "b"))).where(F.col("similarity") >= SIMILARITY)
    best = exact.groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best"))
    return best.select("doc_id", "item_id", (-F.col("best.back")).alias("start"), "best.similarity")
