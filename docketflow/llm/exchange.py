"""Shuffling numpy records: many small records travel as one binary value per bucket.

The value holds the records' first bytes, then their second bytes, and so on: bytes that
hardly change from record to record lie together, and Spark's compression removes them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PACKED = "bucket long, records binary"


def _planes(records: np.ndarray) -> bytes:
    return np.ascontiguousarray(records).view(np.uint8).reshape(len(records), -1).T.tobytes()


def _records(planes: pa.Scalar, dtype: np.dtype) -> np.ndarray:
    flat = np.frombuffer(planes.as_buffer(), np.uint8).reshape(dtype.itemsize, -1)
    return np.ascontiguousarray(flat.T).view(dtype).reshape(-1)


def pack(bucket: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """One row (bucket, bytes of its records) for each bucket that has records."""
    order = np.argsort(bucket, kind="stable")
    bucket, records = bucket[order], records[order]
    cuts = np.concatenate([[0], np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, [len(bucket)]]) if len(bucket) else [0]
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[cuts[:-1]].astype(np.int64)),
         pa.array([_planes(records[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())], ["bucket", "records"])


def _groups(batches: Iterable[pa.RecordBatch], dtype: np.dtype) -> Iterator[tuple[int, np.ndarray]]:
    now, held = None, []
    for batch in batches:
        for bucket, records in zip(batch.column(0).to_pylist(), batch.column(1)):
            if bucket != now and held:
                yield now, np.concatenate(held)
                held = []
            now = bucket
            held.append(_records(records, dtype))
    if held:
        yield now, np.concatenate(held)


def by_bucket(packed: DataFrame, dtype: np.dtype,
              work: Callable[[Iterator[tuple[int, np.ndarray]]], Iterable[pa.RecordBatch]], schema: str) -> DataFrame:
    """Give ``work`` the (bucket, records) of each partition's buckets, one bucket in memory at a time."""
    return (packed.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(lambda batches: work(_groups(batches, dtype)), schema))
