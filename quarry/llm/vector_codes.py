"""Compression of vectors to one codebook index per part, in whole numbers throughout.

A part and the entries of its codebook are compared after a Walsh-Hadamard transform. The
transform keeps squared distances, times the length of a part, and gathers what is common to
neighbouring components in the first of its coefficients. Squared differences are added up
coefficient by coefficient, and an entry is out as soon as its sum passes the full distance
of an entry that looked good at the start. Nothing is rounded, so the nearest entry is exact."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import read_corpus_table, stored
from quarry.llm.top_vectors import whole_components

_ROWS = 4096  # parts compared with their codebook at a time
_REACH = 1 << 24  # larger components could overflow the sums of squares


def sequency_transform(size: int) -> np.ndarray:
    """Walsh-Hadamard matrix whose rows change sign 0, 1, 2, ... times; ``size`` is a power of two."""
    h = np.ones((1, 1), np.int64)
    while len(h) < size:
        h = np.block([[h, h], [h, -h]])
    return h[np.argsort((np.diff(h, axis=1) != 0).sum(axis=1))]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entry nearest to each part, of equals the first, and its squared distance."""
    width = parts.shape[1]
    size = 1 << max(0, width - 1).bit_length()
    transform = sequency_transform(size)[:, :width].T  # the missing rows meet zeros
    a, b = parts @ transform, entries @ transform
    first = (a[:, :1] - b[:, 0]) ** 2
    guess = first.argmin(axis=1)
    reach = ((a - b[guess]) ** 2).sum(axis=1)
    row, entry = np.nonzero(first <= reach[:, None])
    sums = first[row, entry]
    for c in range(1, size):
        sums = sums + (a[row, c] - b[entry, c]) ** 2
        near = sums <= reach[row]
        row, entry, sums = row[near], entry[near], sums[near]
    starts = np.flatnonzero(np.append(True, np.diff(row) != 0))
    least = np.minimum.reduceat(sums, starts)
    ties = np.flatnonzero(sums == np.repeat(least, np.diff(np.append(starts, len(row)))))
    best = ties[np.searchsorted(ties, starts)]
    return entry[best], least // size


def _matrices(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The vectors of each batch, in its last column, with zeros after shorter ones."""
    for batch in batches:
        column = batch.column(batch.num_columns - 1)
        lengths = column.value_lengths().to_numpy(zero_copy_only=False)
        out = np.zeros((batch.num_rows, width), np.int64)
        out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
        if out.size and np.abs(out).max() > _REACH:
            raise OverflowError(f"a scaled component is larger than {_REACH}")
        yield batch, out


def _assign(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of every part of every vector."""
    parts, _, width = codebooks.shape
    codes = np.empty((len(vectors), parts), np.int64)
    errors = np.empty_like(codes)
    for p in range(parts):
        column = vectors[:, p * width:(p + 1) * width]
        for at in range(0, len(vectors), _ROWS):
            codes[at:at + _ROWS, p], errors[at:at + _ROWS, p] = nearest_entries(column[at:at + _ROWS], codebooks[p])
    return codes, errors


def _sums(codebooks: np.ndarray) -> Callable:
    """A task's sums of parts and their numbers, one row per entry that was nearest to any."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, width + 1), np.int64)
        for _, vectors in _matrices(batches, parts * width):
            codes, _ = _assign(vectors, codebooks)
            for p in range(parts):
                members = np.column_stack([np.ones(len(vectors), np.int64), vectors[:, p * width:(p + 1) * width]])
                np.add.at(total, codes[:, p] + p * entries, members)
        used = np.flatnonzero(total[:, 0])
        yield pa.record_batch([pa.array(used), *(pa.array(c) for c in total[used].T)],
                              ["entry", "n", *(f"s{i}" for i in range(width))])
    return run


def fit_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks (part, entry, component) of ``vectors`` with columns ``id`` and ``whole``,
    whole numbers. They start as the vectors with the smallest ids, of equal ids with the
    smallest components. Each round gives every part to its nearest entry and moves entries to
    the mean of their parts, rounded down; an entry without parts stays.

    Only the codebooks and their sums travel between the driver and the tasks."""
    length = vectors.agg(F.max(F.size("whole"))).first()[0] or 0
    width = max(1, -(-length // parts))
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "whole").limit(entries).select("whole").toArrow()
    rows = [v for _, v in _matrices(first.combine_chunks().to_batches(), parts * width)]
    books = np.concatenate([*rows, np.zeros((0, parts * width), np.int64)]).reshape(-1, parts, width).transpose(1, 0, 2).copy()
    if not books.size:
        return books
    sums = [f"s{i}" for i in range(width)]
    for _ in range(rounds):
        moved = (vectors.select("whole").mapInArrow(_sums(books), f"entry long, n long, {', '.join(f'{s} long' for s in sums)}")
                 .groupBy("entry").agg(*(F.sum(c).alias(c) for c in ["n", *sums])))
        for entry, n, *total in moved.collect():
            books[divmod(entry, books.shape[1])] = np.array(total) // n
    return books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and position, as decimal numbers."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
                     key: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Every usable row of ``vectors`` in a column ``row``, with its ``code``, two hexadecimal
    digits per part, and ``error``, the squared distance between the vector and what its code
    stands for; and the codebooks.

    Components count as floor(scale * x) and must stay below 2**24 then. Rows whose vector is
    null or holds a missing or non-finite component are left out. Vectors are filled up with
    zeros to the longest one's length and to equal parts. Rows that repeat count each time;
    rows without a key are encoded, but start no codebook before others."""
    if entries > 256:
        raise ValueError("two hexadecimal digits hold at most 256 entries")
    kept = (vectors.select(F.struct(*[F.col(f"`{c}`") for c in vectors.columns]).alias("row"),
                           whole_components(F.col(f"`{vector}`"), scale).alias("whole")).where("whole is not null"))
    books = fit_codebooks(kept.select(F.col(f"row.`{key}`").alias("id"), "whole"), parts, entries, rounds)
    width = books.shape[0] * books.shape[2]

    @F.arrow_udf("struct<code: string, error: long>")
    def encode(whole: pa.Array) -> pa.Array:
        batch = pa.record_batch([whole], ["whole"])
        codes, errors = _assign(next(_matrices([batch], width))[1], books)
        digits = codes.astype(np.uint8).tobytes().hex()
        step = 2 * len(books)
        return pa.StructArray.from_arrays([pa.array([digits[i:i + step] for i in range(0, len(digits), step)], pa.string()),
                                           pa.array(errors.sum(axis=1))], ["code", "error"])

    return kept.select("row", encode("whole").alias("found")).select("row", "found.*"), books


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all vectors in 16 parts of 64 entries each, with the error of each vector and
    the errors summed over the vectors of its label."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    coded, books = compress_vectors(vectors)
    coded = stored(coded.select("row.vec_id", "row.label", "code", "error"), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(labels, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256")))
