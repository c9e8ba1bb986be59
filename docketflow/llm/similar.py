"""Exact similarity join of texts on the Jaccard index of their word shingles.

Texts with equal shingle sets form one class.  Between classes, candidates come from a
size-aware prefix index: shingles are ordered with frequent ones last, and two sets that
reach the threshold must share shingles at the head of that order.  Small sets enumerate
the two-shingle subsets of their head, large sets scan the inverted list of each shingle
in it; the size at which one gives way to the other is the one with the least cost.

Links are needed only to know what is reachable, so a list never gives all its pairs.  First each
member meets its neighbour in a random order; the links found join the members into
components.  Then each member outside the list's largest component meets the nearest member of another
one, and at last all pairs across components that are left.  An exact bound from parity signatures
drops most unlinked pairs, and the shingle sets themselves decide the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.llm import sketch
from docketflow.llm.components import components
from docketflow.llm.exchange import PACKED, by_bucket, pack
from docketflow.llm.words import Chunk, chunks, mix
from docketflow.session import stored

WORDS = 5
PERCENT = 80
#: At most so many of the most frequent shingles are told to all tasks (16 bytes each).
FREQUENT = 1 << 19
#: A frequent shingle's list is dealt out in parts of about this many sets.
_PART = 50_000
_BUCKET_BYTES = 1 << 22
_HELD = 1 << 22
_SIGNATURE_BITS = 1024
_ENTRY = np.dtype([("key", "<u8"), ("node", "<i8"), ("n", "<i4"), ("whole", "u1")])


def shingle_sets(chunk: Chunk, words: int = WORDS) -> list[np.ndarray]:
    """Each row's sorted distinct shingles; a text with fewer words is one shingle."""
    at, grams = chunk.grams(words)
    cuts = np.searchsorted(chunk.row[at], np.arange(chunk.rows + 1))
    sets = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        x = np.sort(grams[a:b])
        sets.append(x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x)
    for n in range(1, words):
        if (rows := np.flatnonzero(chunk.n_words == n)).size:
            at, grams = chunk.grams(n)
            whole = dict(zip(at.tolist(), grams))
            for r in rows:
                sets[r] = np.array([whole[int(chunk.first_word[r])]], np.uint64)
    return sets


def _node(x: np.ndarray) -> int:
    """A 64-bit digest of a shingle set."""
    total = mix(np.array([mix(x, 3).sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(x, 4)) + np.uint64(len(x))]))
    return int(mix(total[:1] ^ (total[1:] << np.uint64(1))).view(np.int64)[0])


def _signature(x: np.ndarray, bits: int = _SIGNATURE_BITS) -> bytes:
    """For each of ``bits`` (a power of two) cells the parity of the shingles that fall in it."""
    return np.packbits(np.bincount((x >> np.uint64(20)).astype(np.int64) % bits, minlength=bits).astype(np.uint8) & 1).tobytes()


def _long_signature(x: np.ndarray) -> bytes | None:
    """A signature with a cell for each shingle at least, for sets that would fill the usual one."""
    return _signature(x, 1 << (len(x) - 1).bit_length()) if len(x) > _SIGNATURE_BITS else None


def _needed(n, percent: int):
    """Least overlap of a set of ``n`` with any set it is linked to."""
    return -(-percent * n // 100)


def _profiles(words: int):
    """(doc_id, n, node, signature, longer) of each row, and (shingle, count) of those frequent in this task."""

    def frequent(held):
        x, count = np.unique(np.concatenate(held), return_counts=True)
        keep = count >= 4
        n = int(keep.sum())
        return pa.RecordBatch.from_arrays([pa.nulls(n, pa.int64()), pa.array(count[keep].astype(np.int64)), pa.array(x[keep].view(np.int64)),
                                           pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary())], ["doc_id", "n", "node", "signature", "longer"])

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for chunk in chunks(batch.column(1), lower=True):
                sets = shingle_sets(chunk, words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first_row, chunk.rows), pa.array([len(x) for x in sets], pa.int64()),
                     pa.array([_node(x) if len(x) else None for x in sets], pa.int64()),
                     pa.array([_signature(x) for x in sets], pa.binary()), pa.array([_long_signature(x) for x in sets], pa.binary())],
                    ["doc_id", "n", "node", "signature", "longer"])
                held += sets
                size += sum(map(len, sets))
                if size >= _HELD:
                    yield frequent(held)
                    held, size = [], 0
        if size:
            yield frequent(held)

    return run


def boundary(sizes: dict[int, int], partners: float, percent: int = PERCENT) -> int:
    """The set size from which scanning lists costs less than enumerating two-shingle subsets.

    ``sizes`` counts sets by size; ``partners`` is the expected length of the list that a
    shingle meets.  Sets just below the boundary pay for both, since they may be linked to larger ones.
    """
    n = np.array(sorted(sizes), np.int64)
    count = np.array([sizes[int(x)] for x in n], np.float64)
    head = n - _needed(n, percent) + 1
    subsets, lists = count * head * (head + 1) / 2, count * head * (1 + partners)
    best = min(((subsets[n < b].sum() + lists[100 * n >= percent * b].sum(), int(b)) for b in np.unique(np.append(n[n <= 1000], 1))), default=(0, 1))
    return best[1]


def _entries(words: int, percent: int, border: int, common, buckets: int):
    """The keys of each distinct set: single shingles of its head, or two-shingle subsets."""

    def run(batches):
        shingles, counts = common.value
        seen: set[int] = set()
        for batch in batches:
            for chunk in chunks(batch.column(0), lower=True):
                found, parts = [], []
                for x in shingle_sets(chunk, words):
                    if not len(x) or (node := _node(x)) in seen:
                        continue
                    if len(seen) < 1 << 20:
                        seen.add(node)
                    n = len(x)
                    count = np.zeros(n, np.int64)
                    if len(shingles):
                        at = np.minimum(np.searchsorted(shingles, x), len(shingles) - 1)
                        count = np.where(shingles[at] == x, counts[at], 0)
                    order = np.lexsort((x, np.log2(count + 1).astype(np.int8)))
                    head = n - int(_needed(n, percent))
                    keys, often = [], []
                    if n < border:
                        o = order[:head + 2]
                        i, j = np.triu_indices(len(o), 1)
                        low, high = np.minimum(x[o[i]], x[o[j]]), np.maximum(x[o[i]], x[o[j]])
                        keys.append(mix(low, 1) ^ mix(high, 2))
                        often.append(np.minimum(count[o[i]], count[o[j]]))
                    if 100 * n >= percent * border:
                        o = order[:head + 1]
                        keys.append(x[o])
                        often.append(count[o])
                    entry = np.zeros(sum(map(len, keys)), _ENTRY)
                    entry["key"], entry["node"], entry["n"] = np.concatenate(keys), node, n
                    found.append(entry)
                    parts.append(np.concatenate(often) // _PART + 1)
                if found:
                    entry, part = np.concatenate(found), np.concatenate(parts).astype(np.uint64)
                    entry["whole"] = part == 1
                    salt = mix(entry["key"] ^ entry["node"].view(np.uint64), 5) % part
                    yield pack((mix(entry["key"] + salt, 6) % np.uint64(buckets)).astype(np.int64), entry)

    return run


def list_partners(frequent: np.ndarray, total: int, percent: int = PERCENT) -> float:
    """Expected partners in the list of a shingle at the head of the order.

    Heads take the rarest shingles first: those not among the ``frequent`` counts, taken to have
    one partner each, then the least frequent ones.
    """
    count = np.concatenate([[1], np.sort(frequent)]).astype(float)
    mass = np.concatenate([[max(0, total - frequent.sum())], count[1:]])
    left = np.clip((100 - percent) / 100 * total - (np.cumsum(mass) - mass), 0, mass)
    return float((left * count).sum() / max(left.sum(), 1))


_PAIRS = "a long, b long, n int"


def _pairs(percent: int):
    """Neighbours (a, b, null) in a bucket's lists, and the entries (list, node, n) of those with more than two members."""

    def one(found):
        found = found[np.lexsort((mix(found["node"].view(np.uint64), 8), found["key"]))]
        new = np.ones(len(found), bool)
        new[1:] = (found["key"][1:] != found["key"][:-1]) | (found["node"][1:] != found["node"][:-1])
        found = found[new]
        p, q = found[:-1], found[1:]
        near = (p["key"] == q["key"]) & (100 * np.minimum(p["n"], q["n"]).astype(np.int64) >= percent * np.maximum(p["n"], q["n"]).astype(np.int64))
        pairs = np.unique(np.stack([np.minimum(p["node"], q["node"])[near], np.maximum(p["node"], q["node"])[near]], 1), axis=0)
        _, first, size = np.unique(found["key"], return_index=True, return_counts=True)
        # lists with the same members are one; a part of a list that was dealt out keeps the list's name
        name = mix(np.add.reduceat(mix(found["node"].view(np.uint64), 10), first) + size.astype(np.uint64)) if len(found) else first.astype(np.uint64)
        name = np.where(found["whole"][first] == 1, name, found["key"][first])
        _, chosen = np.unique(name, return_index=True)
        chosen = chosen[(size[chosen] > 2) | (found["whole"][first[chosen]] == 0)]
        keep = np.repeat(np.isin(np.arange(len(size)), chosen), size)
        more, name = found[keep], np.repeat(name, size)[keep]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([pairs[:, 0], name.view(np.int64)])), pa.array(np.concatenate([pairs[:, 1], more["node"]])),
             pa.concat_arrays([pa.nulls(len(pairs), pa.int32()), pa.array(more["n"])])], ["a", "b", "n"])

    def work(buckets):
        for _, found in buckets:
            yield one(found)

    return work


def _across(percent: int, nearest: bool):
    """Pairs of different components within each list, within the bound; rows come sorted by list.

    ``nearest`` takes for each member outside the largest component only the partner with the closest signature.
    """

    def pairs(node, n, root, signature):
        _, label, size = np.unique(root, return_inverse=True, return_counts=True)
        rank = np.argsort(np.argsort(size, kind="stable"))[label]
        rows = np.flatnonzero(rank < len(size) - 1)
        step = max(1, (1 << 15) // len(node))
        for i in (rows[k:k + step, None] for k in range(0, len(rows), step)):
            differ = np.bitwise_count(signature[i] ^ signature[None]).sum(2, dtype=np.int64)
            near = ((rank > rank[i]) & (100 * np.minimum(n, n[i]) >= percent * np.maximum(n, n[i])) & (differ * (100 + percent) <= (n + n[i]) * (100 - percent)))
            if nearest:
                best = np.where(near, differ, 1 << 40).argmin(1)[:, None]
                near &= np.arange(len(node)) == best
            a, b = np.nonzero(near)
            if len(a):
                a = i[a, 0]
                yield np.stack([np.minimum(node[a], node[b]), np.maximum(node[a], node[b])], 1)

    def flush(out):
        found = np.unique(np.concatenate(out), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    def run(batches):
        held, out, n = None, [], 0
        for batch in [*batches, None]:
            if batch is not None and batch.num_rows:
                new = [batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(4)]
                new.append(np.frombuffer(b"".join(batch.column(4).to_pylist()), np.uint64).reshape(batch.num_rows, -1))
                held = new if held is None else [np.concatenate(x) for x in zip(held, new)]
            if held is None or not len(held[0]):
                continue
            cuts = np.concatenate([[0], np.flatnonzero(held[0][1:] != held[0][:-1]) + 1, [len(held[0])]])
            cuts = cuts if batch is None else cuts[:-1]
            for a, b in zip(cuts[:-1], cuts[1:]):
                for found in pairs(*(x[a:b] for x in held[1:])):
                    out.append(found)
                    n += len(found)
                    if n >= 1 << 18:
                        out = [np.unique(np.concatenate(out), axis=0)]
                        n = len(out[0])
                        if n >= 1 << 17:
                            yield flush(out)
                            out, n = [], 0
            held = [x[cuts[-1]:] for x in held]
        if out:
            yield flush(out)

    return run


def _within_bound(percent: int):
    """Pairs whose signatures allow the threshold: differing bits never outnumber differing shingles."""

    def differing(x: bytes, y: bytes) -> int:
        x, y = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
        folded = np.bitwise_xor.reduce(y.reshape(-1, len(x)), 0)  # the signature that y's set has with as few cells as x
        return int(np.bitwise_count(x ^ folded).sum(dtype=np.int64))

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x, y = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for i in (4, 5))
            n = batch.column(2).to_numpy() + batch.column(3).to_numpy()
            differ = np.bitwise_count(x ^ y).sum(1, dtype=np.int64)
            long_x, long_y = batch.column(6), batch.column(7)
            for i in np.flatnonzero((differ * (100 + percent) <= n * (100 - percent)) & (n > 2 * _SIGNATURE_BITS)):
                if long_x[i].is_valid and long_y[i].is_valid:
                    differ[i] = differing(long_x[i].as_py(), long_y[i].as_py())
            keep = pa.array(differ * (100 + percent) <= n * (100 - percent))
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(keep), batch.column(1).filter(keep)], ["a", "b"])

    return run


def _linked(words: int, percent: int):
    """Pairs whose shingle sets reach the threshold."""

    def run(batches):
        for batch in batches:
            sets = [[s for chunk in chunks(batch.column(i), lower=True) for s in shingle_sets(chunk, words)] for i in (2, 3)]
            shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets)], np.int64)
            total = np.array([len(x) + len(y) for x, y in zip(*sets)], np.int64) - shared
            keep = pa.array(100 * shared >= percent * total, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(keep), batch.column(1).filter(keep)], ["a", "b"])

    return run


def whole_lists(members: DataFrame) -> DataFrame:
    """Bring the rows of each ``list`` together in one partition, one list after the other.

    They are dealt by a hash of the list: Spark drops a repartition by the very key of a join before it,
    and where it splits that join for skew, a list would stay in pieces.
    """
    return members.repartition(F.xxhash64("list")).sortWithinPartitions("list")


def similar_texts(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Each row's shingle count and the component of texts it belongs to.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.  Texts are lower-cased
    (A-Z) and cut into words; two texts are linked when their shingle sets have a Jaccard
    index of at least ``percent`` / 100.  Returns doc_id, n_shingles and component_id, the
    smallest doc_id reachable by links.  A text without words (null, empty, white space)
    has no shingles and is its own component.  Repeated rows each get a row.  A null id
    never names a component unless all its members have none.
    """
    spark = docs.sparkSession
    source = docs.select("doc_id", "text")
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // _BUCKET_BYTES + 1
    found = stored(source.mapInArrow(_profiles(words), "doc_id long, n long, node long, signature binary, longer binary"))
    profile = found.where("signature is not null")
    often = (found.where("signature is null").groupBy("node").agg(F.sum("n").alias("n")).where("n >= 8")
             .orderBy(F.desc("n"), "node").limit(FREQUENT).toPandas())
    often = often.assign(key=often["node"].to_numpy(np.int64).view(np.uint64)).sort_values("key")
    common = spark.sparkContext.broadcast((often["key"].to_numpy(), often["n"].to_numpy(np.int64)))
    sizes = {r.n: r["count"] for r in profile.where("n > 0").groupBy("n").count().collect()}
    border = boundary(sizes, list_partners(often["n"].to_numpy(np.int64), sum(n * c for n, c in sizes.items()), percent), percent)

    lists = stored(by_bucket(source.select("text").mapInArrow(_entries(words, percent, border, common, buckets), PACKED),
                             _ENTRY, _pairs(percent), _PAIRS))
    sets = stored(profile.where("n > 0").groupBy("node").agg(F.first("n").alias("n"), F.first("signature").alias("signature"),
                                                             F.first("longer").alias("longer"), F.min("doc_id").alias("doc_id")))

    def verify(pairs: DataFrame) -> DataFrame:
        left = sets.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("signature").alias("sig_a"), F.col("longer").alias("long_a"))
        right = sets.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("signature").alias("sig_b"), F.col("longer").alias("long_b"))
        near = stored(pairs.distinct().join(left, "a").join(right, "b").select("a", "b", "n_a", "n_b", "sig_a", "sig_b", "long_a", "long_b")
                      .mapInArrow(_within_bound(percent), "a long, b long"))
        nodes = near.select(F.col("a").alias("node")).union(near.select("b")).distinct()
        ids = nodes.join(sets, "node").select("doc_id")
        wanted = spark.sparkContext.broadcast(sketch.build(ids, lambda b: [_id_hash(b.column(0))], sketch.bits_for(8 * nodes.count()), least=1))
        texts = stored(source.mapInArrow(_texts(wanted, words), "node long, text string").join(nodes, "node", "left_semi")
                            .groupBy("node").agg(F.first("text").alias("text")))
        both = (near.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
                .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"))
        return stored(both.select("a", "b", "text_a", "text_b").mapInArrow(_linked(words, percent), "a long, b long"))

    tried = lists.where("n is null").select("a", "b").distinct()
    roots = components(verify(tried))
    members = stored(lists.where("n is not null").select(F.col("a").alias("list"), F.col("b").alias("node"), "n").distinct())
    for nearest in (True, False):
        now = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        mixed = now.groupBy("list").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("list")
        rest = now.join(mixed, "list", "left_semi").join(sets.select("node", "signature"), "node")
        rest = (whole_lists(rest.select("list", "node", F.col("n").cast("long"), "root", "signature"))
                .mapInArrow(_across(percent, nearest), "a long, b long").distinct())
        rest = stored(rest.join(tried, ["a", "b"], "left_anti"))
        if rest.isEmpty():  # the nearest partners may all have been tried, the others not
            continue
        more = verify(rest)
        tried = tried.union(rest)
        if not more.isEmpty():
            roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))
    member = profile.select("doc_id", "n", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = member.where("node is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (member.join(first, "root", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def _id_hash(ids: pa.Array) -> np.ndarray:
    return mix(ids.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64), 9)


def _texts(wanted, words: int):
    """(node, text) of the rows whose id may be wanted, each node once a task."""

    def run(batches):
        seen: set[int] = set()
        for batch in batches:
            batch = batch.filter(pa.array(wanted.value.test(_id_hash(batch.column(0)))))
            for chunk in chunks(batch.column(1), lower=True):
                nodes = [_node(x) if len(x) else None for x in shingle_sets(chunk, words)]
                new = []
                for i, node in enumerate(nodes):
                    if node is not None and node not in seen:
                        seen.add(node)
                        new.append(i)
                yield pa.RecordBatch.from_arrays([pa.array([nodes[i] for i in new], pa.int64()),
                                                  batch.column(1).slice(chunk.first_row, chunk.rows).take(pa.array(new, pa.int64()))], ["node", "text"])

    return run
