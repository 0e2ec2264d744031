"""Frequencies of hashed items in a table of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BUCKETS = 1 << 20
_SLICE = 1 << 14


def bucket(hashes: np.ndarray) -> np.ndarray:
    """The bucket of each 64-bit hash."""
    return (hashes >> np.uint64(44)).astype(np.int64)


def bucket_counts(texts: DataFrame, hashes: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """How many of the ``hashes`` of all texts fall in each bucket. Every task counts its own
    texts, slices of the counts are summed in parallel, and only the sums reach the driver."""
    def rows(slices) -> Iterator[pa.RecordBatch]:
        slices = list(slices)
        yield pa.record_batch([pa.array([p for p, _ in slices], pa.int32()), pa.array([c.tobytes() for _, c in slices], pa.binary())],
                              ["part", "counts"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                total += np.bincount(bucket(hashes(batch.column(0).slice(at, 1000))), minlength=BUCKETS)
        yield from rows(enumerate(total.astype(np.uint32).reshape(-1, _SLICE)))

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                width = np.uint32 if len(counts) == 4 * _SLICE else np.int64
                total[part] = total.get(part, 0) + np.frombuffer(counts, width).astype(np.int64)
        yield from rows(total.items())

    schema = "part int, counts binary"
    out = np.zeros((BUCKETS // _SLICE, _SLICE), np.int64)
    for row in texts.mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).toLocalIterator():
        out[row.part] = np.frombuffer(row.counts, np.int64)
    return out.ravel()
