"""Exact top-k search by inner product over an impact-ordered index.

Each block of vectors keeps its postings in segments by quantised impact: first all
components of the greatest magnitude, then those of half of it, and so on.  Queries add up
segments in that order.  A query stops once what is left can lift no vector outside a small set
into its top k; the members of that set are then scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

K = 5
#: Vectors of an index block, and queries searched together.
BLOCK = 8192
QUERIES = 1024


def _matrix(values: pa.Scalar, ids: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids.as_buffer(), np.int64)
    return ids, np.frombuffer(values.as_buffer(), np.int64).reshape(len(ids), -1)


def _blocks(size: int):
    """(dims, ids, vals) blocks of up to ``size`` vectors of one length."""

    def run(batches):
        held: dict[int, list] = {}

        def out(dims, part):
            return pa.RecordBatch.from_arrays([pa.array([dims], pa.int32()), pa.array([np.array([p[0] for p in part], np.int64).tobytes()], pa.binary()),
                                               pa.array([np.stack([p[1] for p in part]).astype(np.int64).tobytes()], pa.binary())], ["dims", "ids", "vals"])

        for batch in batches:
            for i, v in zip(batch.column(0).to_pylist(), batch.column(1)):
                v = v.values.to_numpy()
                part = held.setdefault(len(v), [])
                part.append((i, v))
                if len(part) == size:
                    yield out(len(v), held.pop(len(v)))
        for dims, part in held.items():
            yield out(dims, part)

    return run


def _floor(low: np.ndarray, k: int) -> np.ndarray:
    """For each row, a number that at least ``k`` of its entries reach: the k-th of the greatest entries of its parts."""
    parts = min(low.shape[1] // (2 * k), 32 * k)
    if parts > k:
        low = low[:, :low.shape[1] // parts * parts].reshape(len(low), -1, parts).max(1)
    return np.partition(low, low.shape[1] - k, 1)[:, low.shape[1] - k]


def search(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, vector) pairs that hold each query's ``k`` best vectors and all that tie with them."""
    size = np.abs(vectors)
    reach = float(np.abs(queries).max(initial=0)) * float(size.max(initial=0)) * max(1, vectors.shape[1])
    # the narrowest type in which all sums are exact
    kind = np.float32 if reach < 2 ** 23 else np.float64 if reach < 2 ** 52 else np.longdouble
    q, whole = queries.astype(kind), vectors.astype(kind)
    norm = np.sqrt((queries.astype(np.float64) ** 2).sum(1))
    active = np.arange(len(q))
    partial = np.zeros((len(q), len(vectors)), kind)
    found = []
    total = (vectors.astype(np.float64) ** 2).sum()
    level = 1 << max(0, int(size.max(initial=0)).bit_length() - 1)
    upper = None
    while len(active):
        left = np.where(size < level, vectors, 0).astype(np.float64) ** 2
        if level > 1 and left.sum() > total / 256:  # too much is left to rule out vectors: take the next segment along
            level >>= 1
            continue
        last = level <= 1
        segment = np.where((size >= level) & (size < upper) if upper else size >= level, whole, 0)
        now = partial[active] + q[active] @ segment.T if upper else q @ segment.T
        slack = 0 if last else (norm[active, None] * (np.sqrt(left.sum(1)) * (1 + 1e-6)) + 4).astype(kind)
        if len(vectors) > k:
            member = now + slack >= _floor(now - slack, k)[:, None]
        else:
            member = np.ones(now.shape, bool)
        done = member.sum(1) <= 8 * k if not last else np.ones(len(active), bool)
        i, j = np.nonzero(member & done[:, None])
        found.append(np.stack([active[i], j]))
        active = active[~done]
        partial[active] = now[~done]
        upper, level = level, level >> 1
    return tuple(np.concatenate(found, 1)) if found else (np.zeros(0, int),) * 2


def _search(k: int):
    """Each query block's best of each index block that the task holds."""

    def run(batches):
        for batch in batches:
            for query_ids, query_values, ids, values in zip(*batch.columns):
                (qi, q), (vi, v) = _matrix(query_values, query_ids), _matrix(values, ids)
                a, b = search(q, v, k + 1)  # the query itself may be among them
                other = qi[a] != vi[b]
                a, b = a[other], b[other]
                score = np.einsum("ij,ij->i", q[a], v[b])
                order = np.lexsort((vi[b], -score, a))
                a, b, score = a[order], b[order], score[order]
                rank = np.arange(len(a)) - np.searchsorted(a, a)
                keep = rank < k
                yield pa.RecordBatch.from_arrays([pa.array(qi[a[keep]]), pa.array(vi[b[keep]]), pa.array(score[keep])], ["query_id", "vec_id", "score"])

    return run


def nearest(vectors: DataFrame, is_query, k: int = K) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, from the other rows.

    ``vectors`` has ``vec_id`` and ``values`` (array of long); ``is_query`` is a condition on them.
    Returns query_id, rank, vec_id, score; equal scores go to the smaller vec_id.  Rows
    whose id or vector is null, or whose vector holds a null, take no part.  Of rows with the same id one
    counts, the one with the smallest vector.  Vectors of different lengths never meet.
    """
    clean = (vectors.where("vec_id is not null and values is not null and not exists(values, x -> x is null)")
             .groupBy("vec_id").agg(F.min("values").alias("values")))
    stripes = max(1, -(-vectors.count() // BLOCK))
    block = "dims int, ids binary, vals binary"
    index = clean.repartition(stripes, "vec_id").mapInArrow(_blocks(BLOCK), block).withColumn("stripe", F.pmod(F.xxhash64("ids"), F.lit(stripes)))
    ask = clean.where(is_query)
    ask = ask.repartition(max(1, -(-ask.count() // QUERIES)), "vec_id").mapInArrow(_blocks(QUERIES), block)
    ask = ask.select("dims", F.col("ids").alias("query_ids"), F.col("vals").alias("query_values"),
                     F.explode(F.sequence(F.lit(0).cast("long"), F.lit(stripes - 1).cast("long"))).alias("stripe"))
    # every query goes to every stripe, which Spark's size estimates leave out: by them it would broadcast the copies
    best = (ask.join(index.hint("merge"), ["stripe", "dims"]).select("query_ids", "query_values", "ids", "vals")
            .mapInArrow(_search(k), "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
