"""Packing documents into token sequences of one length, as few as possible.

Only the number of pieces of each length decides the packing, and there are no more lengths
than a sequence has tokens. So the packing is planned on the driver from that small table,
and each piece then reads its place from the plan by its length and its number among the
pieces of that length."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import read_corpus_table, stored
from quarry.llm.tokens import encoder, vocabulary


@dataclass
class Alike:
    """``n`` sequences filled with pieces of the same lengths."""

    n: int
    lengths: tuple[int, ...]


def best_configurations(sizes: Sequence[int], demand: Sequence[int], capacity: int,
                        rounds: int = 500) -> list[tuple[float, np.ndarray]]:
    """How often to use which combinations of a few sizes, so that all demand is met with the
    fewest sequences: the linear relaxation, solved by adding one combination at a time, the
    one that is worth most at the current prices of the sizes."""
    k = len(sizes)
    columns = np.diag([capacity // s for s in sizes]).astype(float)
    for _ in range(rounds):
        prices = np.linalg.solve(columns.T, np.ones(k))
        value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        by_size = np.array(sizes)
        for room in range(int(by_size.min()), capacity + 1):
            fits = by_size <= room
            worth = np.where(fits, value[room - by_size * fits] + prices, -1.0)
            i = int(worth.argmax())
            value[room], choice[room] = (worth[i], i) if worth[i] > value[room - 1] else (value[room - 1], -1)
        if value[capacity] <= 1 + 1e-7:
            break
        new, room = np.zeros(k), capacity
        while room > 0:
            if choice[room] < 0:
                room -= 1
            else:
                new[choice[room]] += 1
                room -= sizes[choice[room]]
        used, step = np.linalg.solve(columns, np.asarray(demand, float)), np.linalg.solve(columns, new)
        ratios = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        columns[:, int(ratios.argmin())] = new
    used = np.linalg.solve(columns, np.asarray(demand, float))
    return [(u, columns[:, i].astype(int)) for i, u in enumerate(used)]


def _large_pieces(counts: dict[int, int], capacity: int, groups: int) -> list[Alike]:
    """Pack large pieces by linear grouping; takes what it packs out of ``counts``.

    Lengths in falling order are cut into groups of equal cardinality and count as the
    largest of their group. Combinations of these few sizes are optimised and rounded down,
    and real pieces take the places of their group."""
    order = sorted(counts, reverse=True)
    total, members, sizes, filled = sum(counts.values()), [], [], 0
    for length in order:
        if len(members) <= filled * groups // max(1, total) and len(members) < groups:
            members.append([])
            sizes.append(length)
        members[-1].append(length)
        filled += counts[length]
    if not sizes:
        return []
    demand = [sum(counts[length] for length in m) for m in members]
    packed = []
    for uses, slots in best_configurations(sizes, demand, capacity):
        left = int(uses + 1e-6)
        wanted = [g for g in np.flatnonzero(slots) for _ in range(slots[g])]
        while left > 0:
            heads = {g: next((x for x in members[g] if counts[x]), None) for g in set(wanted)}
            if None in heads.values():
                break
            n = min(left, min(counts[heads[g]] // slots[g] for g in heads))
            if n:
                lengths = [heads[g] for g in wanted]
            else:  # the next pieces of a group differ in length
                n, lengths, spare = 1, [], dict(counts)
                for g in wanted:
                    length = next((x for x in members[g] if spare[x]), None)
                    if length is None:
                        break
                    spare[length] -= 1
                    lengths.append(length)
            for length in lengths:
                counts[length] -= n
            packed.append(Alike(n, tuple(lengths)))
            left -= n
    return packed


def plan_packing(counts: dict[int, int], capacity: int, groups: int = 64,
                 large: Sequence[float] = (0.5, 0.4, 0.2)) -> list[Alike]:
    """Sequences for ``counts[length]`` pieces of each length: the shortest of the plans that
    take pieces over these shares of a sequence for ``large``."""
    return min((_plan(counts, capacity, groups, share) for share in large), key=lambda plan: sum(alike.n for alike in plan))


def _plan(counts: dict[int, int], capacity: int, groups: int, large: float) -> list[Alike]:
    """Pieces longer than the share ``large`` of a sequence go first, by linear grouping; all
    others, longest first, go where they leave the least room."""
    counts = {length: n for length, n in counts.items() if n}
    big = {length: n for length, n in counts.items() if large * capacity < length < capacity}
    started = _large_pieces(big, capacity, groups)
    rest = {length: big.get(length, n) for length, n in counts.items()}
    by_room: list[list[Alike]] = [[] for _ in range(capacity + 1)]
    for alike in started:
        by_room[capacity - sum(alike.lengths)].append(alike)
    for length in sorted(rest, reverse=True):
        left = rest[length]
        while left:
            room = next((r for r in range(length, capacity + 1) if by_room[r]), None)
            alike = by_room[room].pop() if room is not None else Alike(left, ())
            room = capacity if room is None else room
            each = min(left, room // length)
            n = min(alike.n, left // each)
            if alike.n > n:
                by_room[room].append(Alike(alike.n - n, alike.lengths)) if alike.lengths else None
            by_room[room - each * length].append(Alike(n, alike.lengths + (length,) * each))
            left -= n * each
    return [alike for room in by_room for alike in room]


def _places(plan: list[Alike]) -> tuple[np.ndarray, ...]:
    """For runs of pieces of one length: length, first number, first sequence and offset."""
    runs, numbers, sequence = [], {}, 0
    for alike in plan:
        offset = 0
        for length in alike.lengths:
            runs.append((length, numbers.get(length, 0), sequence, offset))
            numbers[length] = numbers.get(length, 0) + alike.n
            offset += length
        sequence += alike.n
    table = np.array(sorted(runs), np.int64).reshape(-1, 4)
    return tuple(table.T)


def token_pieces(docs: DataFrame, vocabulary_path: str, capacity: int, end_id: int, text: str = "text",
                 key: str = "doc_id") -> DataFrame:
    """Every document's ids with ``end_id`` after them, cut into pieces of ``capacity`` ids of
    which the first may be shorter: ``doc_id``, ``piece``, ``start``, ``length`` and
    ``ids_crc32``, with ``task`` and ``turn``, the piece's number among those of its length
    in its task."""
    ending = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, turns, encode = TaskContext.get().partitionId(), {}, encoder(vocabulary_path).encode
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                for doc_id, ids in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist())):
                    ids += ending
                    n, start, piece = len(ids) // 4, 0, 0
                    while start < n:
                        length = (n - 1) % capacity + 1 if start == 0 else capacity
                        turn = turns[length] = turns.get(length, -1) + 1
                        rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), task, turn))
                        start, piece = start + length, piece + 1
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "turn"]
    types = [pa.int64(), pa.int32(), *[pa.int64()] * 5]
    return docs.select(F.col(f"`{key}`").cast("long"), F.col(f"`{text}`")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task long, turn long")


def pack_documents(docs: DataFrame, vocabulary_path: str, capacity: int = 1024, end_id: int = 2,
                   text: str = "text", key: str = "doc_id") -> DataFrame:
    """Place every document's pieces in sequences of at most ``capacity`` tokens: the columns
    of :func:`token_pieces` but the last two, with ``sequence_id`` and ``offset``.

    A null or empty text is just its end id. Rows that repeat are packed as often as they
    occur. An empty table has no pieces."""
    pieces = stored(token_pieces(docs, vocabulary_path, capacity, end_id, text, key), "token-pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    lengths, firsts, sequences, offsets = _places(plan_packing(counts, capacity))
    starts = lengths << 44 | firsts

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        length, number = (c.to_numpy(zero_copy_only=False) for c in (length, number))
        run = np.searchsorted(starts, length << 44 | number, "right") - 1
        return pa.StructArray.from_arrays([pa.array(sequences[run] + number - firsts[run]), pa.array(offsets[run])],
                                          ["sequence_id", "offset"])

    before = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    numbered = pieces.join(by_task.select("length", "task", F.coalesce(before, F.lit(0)).alias("before")), ["length", "task"])
    return (numbered.withColumn("place", place("length", F.col("before") + F.col("turn")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.*"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 byte-level tokens."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"))
