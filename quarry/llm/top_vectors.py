"""Exact nearest vectors by inner product, through a bit-sliced index.

A block of the index holds, for each component and each of its leading bits, a bitmap over
the block's vectors. A query's inner product with all vectors of a block is a sum of such
bitmaps, added with AND, OR and XOR on whole words. Reading the sum from its most
significant slice down gives the best vectors up to the rounding; all vectors that the
rounding leaves in doubt are then scored exactly."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import read_corpus_table

_BITS = 6  # leading bits of a component that the index holds


def signed_digits(value: int) -> list[tuple[int, bool]]:
    """Powers of two and whether each is subtracted, no two of them adjacent."""
    digits, power, rest, minus = [], 0, abs(value), value < 0
    while rest:
        if rest & 1:
            down = rest & 3 == 3
            digits.append((power, down != minus))
            rest += 1 if down else -1
        rest >>= 1
        power += 1
    return digits


def add_slices(terms: dict[int, list[np.ndarray]], width: int) -> list[np.ndarray]:
    """Slices of the sum, least significant first, of bitmaps listed by their power of two."""
    total, power = [], 0
    while power <= max(terms, default=-1):
        maps = terms[power]
        carry = terms[power + 1] if len(maps) > 1 else []
        while len(maps) > 2:
            a, b, c = maps.pop(), maps.pop(), maps.pop()
            odd = a ^ b
            carry.append((a & b) | (odd & c))
            maps.append(odd ^ c)
        if len(maps) == 2:
            a, b = maps
            carry.append(a & b)
            maps = [a ^ b]
        total.append(maps[0] if maps else np.zeros(width, np.uint64))
        power += 1
    return total


def _count(bitmap: np.ndarray) -> int:
    return int(np.bitwise_count(bitmap).sum())


def kth_value(slices: list[np.ndarray], valid: np.ndarray, k: int) -> int:
    """The ``k``-th largest of the sliced numbers."""
    value, above, level = 0, 0, valid
    for power in range(len(slices) - 1, -1, -1):
        ones = level & slices[power]
        n = _count(ones)
        if above + n >= k:
            level, value = ones, value | 1 << power
        else:
            level, above = level & ~slices[power], above + n
    return value


def at_least(slices: list[np.ndarray], valid: np.ndarray, value: int) -> np.ndarray:
    """Bitmap of the sliced numbers that are not below ``value``."""
    if value <= 0:
        return valid
    over, level = np.zeros_like(valid), valid
    for power in range(len(slices) - 1, -1, -1):
        if value >> power & 1:
            level = level & slices[power]
        else:
            over |= level & slices[power]
            level = level & ~slices[power]
    return over | level


class SlicedBlock:
    """Bit slices of a block of integer vectors, and the vectors themselves."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        low = vectors.min(axis=0)
        reach = int((vectors.max(axis=0) - low).max()) if vectors.size else 0
        self.shift = max(0, reach.bit_length() - _BITS)
        coarse = (vectors - low) >> self.shift
        self.width = -(-len(ids) // 64)
        self.valid = self._pack(np.ones((len(ids), 1), np.uint8))[0]
        self.slices = [self._pack((coarse >> b & 1).astype(np.uint8)) for b in range(min(_BITS, reach.bit_length()))]
        self.inverse = [~s for s in self.slices]

    def _pack(self, bits: np.ndarray) -> np.ndarray:
        """One bitmap per column."""
        room = np.zeros((bits.shape[1], self.width * 64), np.uint8)
        room[:, :len(bits)] = bits.T
        return np.packbits(room, axis=1, bitorder="little").view(np.uint64)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but those with the query's own id."""
        k_here = min(k + int((self.ids == query_id).sum()), len(self.ids))
        terms: dict[int, list[np.ndarray]] = defaultdict(list)
        for d, weight in enumerate(query.tolist()):
            for power, minus in signed_digits(weight):
                # taking a number away ranks like adding its complement
                for b, maps in enumerate(self.inverse if minus else self.slices):
                    terms[power + b].append(maps[d])
        total = add_slices(terms, self.width)
        doubt = int(np.abs(query).sum())  # the most that rounding hides, in steps of the index
        near = at_least(total, self.valid, kth_value(total, self.valid, k_here) - doubt)
        rows = np.flatnonzero(np.unpackbits(near.view(np.uint8), bitorder="little"))
        rows = rows[self.ids[rows] != query_id]
        scores = self.vectors[rows] @ query
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows][order], scores[order]


def whole_components(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of each component; null if the vector or a component is missing or
    not finite."""
    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    wide = vector.cast("array<double>")
    return F.when(F.forall(wide, usable), F.transform(wide, lambda x: F.floor(x * F.lit(float(scale)))))


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All of a task's vectors as one row; shorter vectors are filled up with zeros."""
    parts = [b for b in batches if b.num_rows]
    if not parts:
        return
    ids = np.concatenate([b.column(0).to_numpy(zero_copy_only=False) for b in parts]).astype(np.int64)
    flat = np.concatenate([b.column(1).flatten().to_numpy(zero_copy_only=False) for b in parts]).astype(np.int64)
    lengths = np.concatenate([b.column(1).value_lengths().to_numpy(zero_copy_only=False) for b in parts]).astype(np.int64)
    dims = max(1, int(lengths.max()))
    vectors = np.zeros((len(ids), dims), np.int64)
    vectors[np.arange(dims) < lengths[:, None]] = flat
    small = vectors.astype(np.int16) if np.abs(vectors).max(initial=0) < 1 << 15 else vectors
    yield pa.record_batch([pa.array([TaskContext.get().partitionId()]), pa.array([ids.tobytes()], pa.binary()),
                           pa.array([small.tobytes()], pa.binary()), pa.array([dims])], ["part", "ids", "vectors", "dims"])


def _unpacked(ids: bytes, vectors: bytes, dims: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    kind = np.int16 if len(vectors) == 2 * len(ids) * dims else np.int64
    return ids, np.frombuffer(vectors, kind).reshape(len(ids), dims).astype(np.int64)


def _search(k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, vectors = _unpacked(row["ids"], row["vectors"], row["dims"])
                block = SlicedBlock(ids, vectors)
                found = []
                for query_id, query in zip(*_unpacked(row["q_ids"], row["q_vectors"], row["q_dims"])):
                    wide = np.zeros(max(len(query), row["dims"]), np.int64)
                    wide[:len(query)] = query
                    near, scores = block.best(int(query_id), wide[:row["dims"]], k)
                    found.append((np.full(len(near), query_id), near, scores))
                if found:
                    yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])
    return run


def top_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, key: str = "vec_id",
                vector: str = "embedding", block_rows: int = 65536, query_rows: int = 1024) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each query, as
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; of equal scores, the smaller id
    comes first.

    Components count as floor(scale * x). A query isn't matched with rows of its own id.
    Vectors that are null or hold a missing or non-finite component, and rows without an id,
    take no part; shorter vectors count as filled up with zeros. Queries that repeat are
    answered once. Scores are exact as long as they fit in 64 bits.

    Every block of the index meets every block of queries in a task of its own and returns
    at most ``k`` rows per query, so no task or memory grows with the table."""
    def blocks(df: DataFrame, rows: int) -> tuple[DataFrame, int]:
        whole = df.select(F.col(f"`{key}`").cast("long").alias("id"),
                          whole_components(F.col(f"`{vector}`"), scale).alias("v")).dropna()
        n = max(1, -(-df.count() // rows))
        return whole.repartition(n).mapInArrow(_blocks, "part long, ids binary, vectors binary, dims long"), n

    index, n_blocks = blocks(vectors, block_rows)
    asked, n_asked = blocks(queries.dropDuplicates([key]), query_rows)
    asked = asked.select(F.col("part").alias("q_part"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"),
                         F.col("dims").alias("q_dims"), F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("part"))
    index = index.withColumn("q_part", F.explode(F.sequence(F.lit(0), F.lit(n_asked - 1))))
    near = index.join(asked, ["part", "q_part"]).mapInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return top_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0))
