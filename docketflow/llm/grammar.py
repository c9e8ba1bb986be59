"""Compressed files of token ids: a Re-Pair grammar for each shard of documents.

Documents are sorted by id and cut into shards.  In a shard the most frequent pairs of
neighbouring symbols are replaced by new symbols, again and again.  A shard is one row of a
Parquet table: its rules, the length each one expands to, the remaining symbols, and how many
symbols each document has, so any document can be decoded alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.llm.tokens import append_id, encoder, read_vocabulary
from docketflow.llm.words import chunks

END = 2
#: Ids of a shard, at least (the last one of a partition may have fewer).
SHARD_IDS = 1 << 22
#: Bytes of text that one task sorts and encodes.
_PART_BYTES = 1 << 25
#: Passes over a shard, rules a pass may add, and the least count of a pair that becomes one.
ROUNDS, RULES, LEAST = 6, 2500, 32
_SHARD = "first_doc long, part int, tokens long, doc_ids binary, doc_null binary, symbols_of binary, rules binary, lengths binary, symbols binary"


def compress(ids: np.ndarray, sizes: np.ndarray, size_of_vocabulary: int = 50257) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rules, symbols, symbols of each document); no rule spans two documents."""
    symbols, next_symbol, rules = ids.astype(np.uint16), size_of_vocabulary, []
    last = np.zeros(len(symbols), bool)  # of its document
    last[np.cumsum(sizes)[sizes > 0] - 1] = True
    slot_of = lambda pair: (pair * np.uint32(0x9E3779B1)) >> np.uint32(12)
    for _ in range(ROUNDS):
        pairs = symbols[:-1].astype(np.uint32) << np.uint32(16) | symbols[1:]
        found, count = np.unique(pairs[~last[:-1]], return_counts=True)
        room = min(RULES, (1 << 16) - next_symbol)
        found, count = found[count >= LEAST], count[count >= LEAST]
        best = found[np.argsort(-count, kind="stable")[:room]]
        if not len(best):
            break
        _, one = np.unique(slot_of(best), return_index=True)  # of pairs that share a slot one waits for a later pass
        best = best[one]
        pair_at, rule_at = np.zeros(1 << 20, np.uint32), np.zeros(1 << 20, np.uint16)
        pair_at[0] = 1  # no pair of slot 0
        pair_at[slot_of(best)], rule_at[slot_of(best)] = best, np.arange(len(best))
        hit = pair_at[slot_of(pairs)] == pairs
        hit &= ~last[:-1]
        # of overlapping hits every second one stands, counted from the left
        at = np.flatnonzero(hit)
        new_run = np.ones(len(at), bool)
        new_run[1:] = at[1:] != at[:-1] + 1
        begin = at[np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))]
        at = at[(at - begin) % 2 == 0]
        symbols[at] = next_symbol + rule_at[slot_of(pairs[at])]
        last[at] = last[at + 1]
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        symbols, last = symbols[stays], last[stays]
        rules.append(np.stack([best >> np.uint32(16), best & np.uint32(0xFFFF)], 1).astype(np.uint16))
        next_symbol += len(best)
    of = np.zeros(len(sizes), np.int32)
    of[sizes > 0] = np.diff(np.flatnonzero(last), prepend=-1)
    return np.concatenate(rules) if rules else np.zeros((0, 2), np.uint16), symbols, of


def lengths(rules: np.ndarray, size_of_vocabulary: int = 50257) -> np.ndarray:
    """Ids that each rule expands to."""
    out = np.ones(size_of_vocabulary + len(rules), np.int64)
    for i, (a, b) in enumerate(rules.tolist(), size_of_vocabulary):
        out[i] = out[a] + out[b]
    return out[size_of_vocabulary:].astype(np.int32)


def expand(rules: np.ndarray, symbols: np.ndarray, sizes: np.ndarray, size_of_vocabulary: int = 50257) -> np.ndarray:
    """The ids that ``symbols`` stand for; ``sizes`` are the rules' lengths."""
    size = np.concatenate([np.ones(size_of_vocabulary, np.int64), sizes])
    begin = np.concatenate([[0], np.cumsum(size)[:-1]])
    table = np.empty(int(size.sum()), np.uint16)
    table[:size_of_vocabulary] = np.arange(size_of_vocabulary)
    for i, (a, b) in enumerate(rules.tolist(), size_of_vocabulary):
        at, middle = begin[i], begin[i] + size[a]
        table[at:middle] = table[begin[a]:begin[a] + size[a]]
        table[middle:at + size[i]] = table[begin[b]:begin[b] + size[b]]
    count = size[symbols]
    ends = np.cumsum(count)
    source = np.repeat(begin[symbols] - (ends - count), count)
    source += np.arange(len(source))
    return table[source]


def _shards(vocabulary):
    """One row for each shard of documents that come sorted by id."""

    def out(held, part):
        doc, null, ids, sizes = (np.concatenate(x) for x in zip(*held))
        rules, symbols, of = compress(ids, sizes)
        values = [int(doc[0]), part, len(ids), doc.tobytes(), np.packbits(null).tobytes(), of.tobytes(), rules.tobytes(), lengths(rules).tobytes(), symbols.tobytes()]
        types = [pa.int64(), pa.int32(), pa.int64()] + [pa.binary()] * 6
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], [c.split()[0] for c in _SHARD.split(", ")])

    def run(batches):
        encode = encoder(vocabulary.value).encode
        held, n, part = [], 0, 0
        for batch in batches:
            null = batch.column(0).is_null().to_numpy(zero_copy_only=False)
            doc = batch.column(0).fill_null(-2**63).to_numpy(zero_copy_only=False)
            for chunk in chunks(batch.column(1)):
                rows = slice(chunk.first_row, chunk.first_row + chunk.rows)
                ids, sizes = append_id(*encode(chunk, batch.column(1).slice(chunk.first_row, chunk.rows)), END)
                held.append((doc[rows], null[rows], ids, sizes))
                n += len(ids)
                if n >= SHARD_IDS:
                    yield out(held, part)
                    held, n, part = [], 0, part + 1
        if held:
            yield out(held, part)

    return run


def write(docs: DataFrame, path: str, vocabulary: str | None = None) -> None:
    """Write the token ids of all texts to the new folder ``path``, in ascending order of doc_id.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.  Each document ends
    with the id 2; a null or empty text has only that.  Null ids come first; rows with the same id
    are documents of their own.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    (docs.select("doc_id", "text").repartitionByRange(size // _PART_BYTES + 1, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_shards(shared), _SHARD).write.option("compression", "zstd").parquet(path))


def read(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids): ids as little-endian 32-bit integers, start counts all ids before."""

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                part = lambda name, kind: np.frombuffer(row[name], kind)
                doc, of = part("doc_ids", np.int64), part("symbols_of", np.int32)
                null = np.unpackbits(part("doc_null", np.uint8), count=len(doc)).astype(bool)
                rules, sizes, symbols = part("rules", np.uint16).reshape(-1, 2), part("lengths", np.int32), part("symbols", np.uint16)
                ids = expand(rules, symbols, sizes).astype("<u4")
                size = np.concatenate([np.ones(50257, np.int64), sizes])
                ends = np.concatenate([[0], np.cumsum(size[symbols])])[np.cumsum(of)]
                begins = np.concatenate([[0], ends[:-1]])
                for i in range(0, len(doc), 1024):
                    a, b = begins[i:i + 1024], ends[i:i + 1024]
                    yield pa.RecordBatch.from_arrays([pa.array(doc[i:i + 1024], mask=null[i:i + 1024]), pa.array(a + row["start"]), pa.array(b - a),
                                                      pa.array([ids[x:y].tobytes() for x, y in zip(a, b)], pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    shards = spark.read.schema(_SHARD).parquet(path)
    # one short row a shard: the ids before it
    before = shards.select("first_doc", "part", "tokens").selectExpr("first_doc", "part", "sum(tokens) over (order by first_doc, part) - tokens as start")
    return shards.join(before, ["first_doc", "part"]).mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
