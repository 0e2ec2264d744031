"""Token ids of a corpus in compressed files that can be read from any place.

A file holds segments of whole documents. All blocks of a segment share one frequency table;
each block is coded by itself with a range asymmetric numeral system whose many states run
side by side, so that one array operation codes one symbol of each. A block carries a
checksum of its ids and, at regular distances, the states from which decoding can start.

Segments are rows of a Parquet data set, which any store that Spark writes to can hold:
``part`` and ``first`` (place in the order of the ids), ``doc_ids``, ``lengths``, ``table``
and ``blocks``."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import read_corpus_table
from quarry.llm.tokens import encoder, vocabulary
from quarry.session import scratch_path

_SCALE = 20  # frequencies of a table add up to 2 ** _SCALE
_LOW = np.uint64(1 << 31)  # least value of a state between two symbols
_LANES = 4096  # states that run side by side
_BLOCK = 1 << 19  # ids of a block
_STRIDE = 32  # steps between checkpoints
_SEGMENT = 1 << 22  # ids of a segment, unless one document has more
_HEAD = struct.Struct("<IIIII")  # ids, lanes, checkpoints, words, checksum


class FrequencyTable:
    """How often each id occurs, scaled to a fixed sum, with every id that occurs above zero."""

    def __init__(self, symbols: np.ndarray, frequencies: np.ndarray):
        self.symbols, self.frequencies = symbols.astype(np.uint32), frequencies.astype(np.uint64)
        self.starts = np.concatenate([[0], np.cumsum(self.frequencies)[:-1]]).astype(np.uint64)

    @classmethod
    def of(cls, ids: np.ndarray) -> "FrequencyTable":
        counts = np.bincount(ids)
        symbols = np.flatnonzero(counts)
        exact = counts[symbols] * ((1 << _SCALE) / len(ids))
        scaled = np.maximum(1, exact.astype(np.int64))
        spare = (1 << _SCALE) - int(scaled.sum())
        order = np.argsort(-scaled)
        if spare >= 0:
            scaled[order[0]] += spare
        for i in order:  # rare ids were rounded up: the frequent ones pay for it
            if spare >= 0:
                break
            taken = min(-spare, int(scaled[i]) // 2)
            scaled[i] -= taken
            spare += taken
        return cls(symbols, scaled)

    def to_bytes(self) -> bytes:
        steps = np.diff(self.symbols, prepend=0).astype("<u4")
        return zlib.compress(np.concatenate([steps, self.frequencies.astype("<u4")]).tobytes(), 1)

    @classmethod
    def from_bytes(cls, data: bytes) -> "FrequencyTable":
        both = np.frombuffer(zlib.decompress(data), "<u4").reshape(2, -1)
        return cls(np.cumsum(both[0]), both[1])

    def encode(self, ids: np.ndarray) -> bytes:
        """One block. Symbols are coded last to first, so that decoding runs forward."""
        place = np.zeros(int(self.symbols[-1]) + 1, np.int64)
        place[self.symbols] = np.arange(len(self.symbols))
        at = place[ids]
        often, start = self.frequencies[at], self.starts[at]
        lanes = min(_LANES, len(ids))
        steps = -(-len(ids) // lanes)
        state, words, marks = np.full(lanes, _LOW, np.uint64), [], []
        for step in range(steps - 1, -1, -1):
            f, c = often[step * lanes:(step + 1) * lanes], start[step * lanes:(step + 1) * lanes]
            x = state[:len(f)]
            full = x >= f << np.uint64(63 - _SCALE)
            words.append(x[full].astype("<u4"))
            x = np.where(full, x >> np.uint64(32), x)
            whole = x // f
            state[:len(f)] = (whole << np.uint64(_SCALE)) + (x - whole * f) + c
            if step % _STRIDE == 0:
                marks.append(state.copy())
        words.reverse()
        before = np.concatenate([[0], np.cumsum([len(w) for w in words])])[:-1:_STRIDE].astype("<u4")
        stream = np.concatenate(words)
        head = _HEAD.pack(len(ids), lanes, len(marks), len(stream), zlib.crc32(ids.astype("<u4").tobytes()))
        return b"".join([head, before.tobytes(), np.concatenate(marks[::-1]).astype("<u8").tobytes(), stream.tobytes()])

    def decoder(self) -> np.ndarray:
        """Place in the table for every remainder of a state."""
        return np.repeat(np.arange(len(self.symbols)), self.frequencies.astype(np.int64))

    def decode(self, block: bytes, slots: np.ndarray, first: int = 0, last: int | None = None) -> np.ndarray:
        """The block's ids from ``first`` up to ``last``, decoded from the nearest checkpoint
        before them. Decoding the whole block compares its checksum."""
        n, lanes, marks, n_words, checksum = _HEAD.unpack_from(block)
        last = n if last is None else min(last, n)
        at = _HEAD.size
        before = np.frombuffer(block, "<u4", marks, at)
        states = np.frombuffer(block, "<u8", marks * lanes, at + 4 * marks)
        words = np.frombuffer(block, "<u4", n_words, at + 4 * marks + 8 * marks * lanes).astype(np.uint64)
        mark = first // lanes // _STRIDE
        state, read = states[mark * lanes:(mark + 1) * lanes].astype(np.uint64), int(before[mark])
        begin, out = mark * _STRIDE * lanes, []
        for at in range(begin, last, lanes):
            x = state[:min(lanes, n - at)]
            rest = x & np.uint64((1 << _SCALE) - 1)
            found = slots[rest.astype(np.int64)]
            out.append(self.symbols[found])
            x = self.frequencies[found] * (x >> np.uint64(_SCALE)) + rest - self.starts[found]
            low = np.flatnonzero(x < _LOW)
            x[low] = x[low] << np.uint64(32) | words[read:read + len(low)]
            read += len(low)
            state[:len(x)] = x
        ids = np.concatenate(out)[first - begin:last - begin] if out else np.zeros(0, np.uint32)
        if first == 0 and last == n and zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
            raise ValueError("a block of token ids doesn't match its checksum")
        return ids


_COLUMNS = "part long, first long, n_ids long, doc_ids array<long>, lengths array<long>, table binary, blocks array<binary>"


def _segments(path: str, end_id: int):
    ending = np.array([end_id], "<u4").tobytes()

    def segment(part: int, first: int, doc_ids: list, texts: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(texts), "<u4")
        table = FrequencyTable.of(ids)
        blocks = [table.encode(ids[at:at + _BLOCK]) for at in range(0, len(ids), _BLOCK)]
        values = [part, first, len(ids), doc_ids, [len(t) // 4 for t in texts], table.to_bytes(), blocks]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.binary())]
        return pa.record_batch([pa.array([v], t) for v, t in zip(values, types)],
                               ["part", "first", "n_ids", "doc_ids", "lengths", "table", "blocks"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encode = TaskContext.get().partitionId(), encoder(path).encode
        first = size = 0
        doc_ids, texts = [], []
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                for doc_id, ids in zip(some.column(0).to_pylist(), encode(some.column(1).to_pylist())):
                    doc_ids.append(doc_id)
                    texts.append(ids + ending)
                    size += len(ids) // 4 + 1
                    if size >= _SEGMENT:
                        yield segment(part, first, doc_ids, texts)
                        first, size, doc_ids, texts = first + size, 0, [], []
        if texts:
            yield segment(part, first, doc_ids, texts)
    return run


def write_token_files(docs: DataFrame, folder: str, vocabulary_path: str, end_id: int = 1, text: str = "text",
                      key: str = "doc_id") -> None:
    """Write the ids of all documents, each followed by ``end_id``, in ascending order of
    their keys to the new folder ``folder``. A null text counts as empty; rows without a key
    come first; rows of one key stand next to each other in any order.

    Ranges of keys are sorted and coded by separate tasks. A failed task is run again
    without leaving half a file."""
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").alias("text"))
               .repartitionByRange(n, "key").sortWithinPartitions("key"))
    ordered.mapInArrow(_segments(vocabulary_path, end_id), _COLUMNS).write.option("compression", "none").parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files at ``folder`` in ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids``, little-endian unsigned 32-bit."""
    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                table = FrequencyTable.from_bytes(row["table"])
                slots = table.decoder()
                ids = np.concatenate([table.decode(b, slots) for b in row["blocks"]]).astype("<u4")
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                for at in range(0, len(lengths), 1000):
                    some = slice(at, at + 1000)
                    texts = [ids[e - n:e].tobytes() for e, n in zip(ends[some].tolist(), lengths[some].tolist())]
                    yield pa.record_batch([pa.array(row["doc_ids"][some], pa.int64()), pa.array(row["base"] + ends[some] - lengths[some]),
                                           pa.array(lengths[some]), pa.array(texts, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    files = spark.read.schema(_COLUMNS).parquet(folder)
    before = F.sum("n").over(Window.orderBy("of").rowsBetween(Window.unboundedPreceding, -1))
    parts = (files.groupBy(F.col("part").alias("of")).agg(F.sum("n_ids").alias("n"))
             .select("of", F.coalesce(before, F.lit(0)).alias("before")))
    placed = files.join(parts, F.col("part") == F.col("of")).withColumn("base", F.col("before") + F.col("first"))
    return placed.select("base", "doc_ids", "lengths", "table", "blocks").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written to token files and read back: where each starts, how many ids it
    has, and their checksum."""
    folder = scratch_path(spark, "token-files")
    write_token_files(read_corpus_table(spark, data_dir, "documents"), folder, vocabulary("word_bpe_49k.json"))
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
