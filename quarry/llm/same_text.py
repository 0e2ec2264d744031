"""Exact duplicates: documents whose texts are equal once white space is gone.

A Grace hash: texts are first grouped inside each input task, then dealt to buckets by
their digest through the shuffle. A bucket that doesn't fit in memory is parted by further
digits of the digest into spill files, again and again until each part fits a hash table
that compares complete texts."""

from __future__ import annotations

import hashlib
import os
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import read_corpus_table

_BLANKS = b" \t\n\x0b\x0c\r"
_WAYS = 16  # spill files per level
_FLUSH = 1 << 20

# of a group: (-code points, doc_id is null, doc_id) of the row that stays, and its number of rows
Entry = tuple[bytes, bytes, tuple, int]


def _normal(text: str | None) -> bytes:
    return (text or "").encode().translate(None, _BLANKS)


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256(_normal(t)).digest() for t in batch.column(1).to_pylist()]
        yield pa.record_batch([batch.column(0), pa.array(digests, pa.binary())], ["doc_id", "digest"])


def _merge(table: dict[bytes, list], content: bytes, best: tuple, count: int, digest: bytes | None = None) -> bool:
    """Add to the group of ``content``; true if the group is new."""
    group = table.get(content)  # compares complete contents
    if group is None:
        table[content] = [best, count, digest]
        return True
    group[0] = min(group[0], best)
    group[1] += count
    return False


def _batch(entries: list[Entry], with_content: bool) -> pa.RecordBatch:
    best = [e[2] for e in entries]
    columns = {"digest": pa.array([e[0] for e in entries], pa.binary()),
               "chars": pa.array([-b[0] for b in best], pa.int64()),
               "keep_id": pa.array([None if b[1] else b[2] for b in best], pa.int64()),
               "group_size": pa.array([e[3] for e in entries], pa.int64())}
    if with_content:
        columns["content"] = pa.array([e[1] for e in entries], pa.binary())
    return pa.record_batch(list(columns.values()), list(columns))


def _sent(entries: Iterable[Entry], with_content: bool) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for entry in entries:
        held.append(entry)
        size += len(entry[1]) + 64
        if size > 4 * _FLUSH:
            yield _batch(held, with_content)
            held, size = [], 0
    if held:
        yield _batch(held, with_content)


def _drained(table: dict[bytes, list]) -> Iterator[Entry]:
    for content, (best, count, digest) in table.items():
        yield digest or hashlib.sha256(content).digest(), content, best, count
    table.clear()


def _group_locally(memory: int):
    """One row for each distinct text that a task meets while its table fits in memory."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, size = {}, 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                content = _normal(text)
                if _merge(table, content, (-len(text or ""), doc_id is None, doc_id or 0), 1):
                    size += len(content) + 200
            if size > memory:
                yield from _sent(_drained(table), True)
                size = 0
        yield from _sent(_drained(table), True)
    return run


def _parted(entries: Iterable[Entry], level: int, folder: str) -> list[str]:
    """Append each entry to the spill file that a digit of its digest names."""
    paths = [os.path.join(folder, f"{level}-{way}") for way in range(_WAYS)]
    files = [open(p, "wb") for p in paths]
    try:
        for entry in entries:
            digit = entry[0][-1 - level // 2] >> 4 * (level % 2) & 15
            pickle.dump(entry, files[digit], protocol=5)
    finally:
        for f in files:
            f.close()
    return paths


def _read_spill(path: str) -> Iterator[Entry]:
    with open(path, "rb") as f:
        while f.peek(1):
            yield pickle.load(f)


def grace_groups(entries: Iterable[Entry], memory: int, level: int = 0) -> Iterator[Entry]:
    """Merge entries of equal content. Once the table outgrows ``memory`` bytes, what it
    holds and all that follows is parted into spill files and each file is merged by
    itself; the files go as soon as they are read."""
    table, size, entries = {}, 0, iter(entries)
    for digest, content, best, count in entries:
        if _merge(table, content, best, count, digest):
            size += len(content) + 200
        if size > memory and len(table) > 1 and level < 48:
            break
    else:
        yield from _drained(table)
        return

    def everything() -> Iterator[Entry]:
        yield from _drained(table)
        yield from entries

    with tempfile.TemporaryDirectory(prefix="same-text-") as folder:
        for path in _parted(everything(), level, folder):
            yield from grace_groups(_read_spill(path), memory, level + 1)


def _group_buckets(memory: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def entries() -> Iterator[Entry]:
            for batch in batches:
                columns = (batch.column(n).to_pylist() for n in ("digest", "content", "chars", "keep_id", "group_size"))
                for digest, content, chars, keep, count in zip(*columns):
                    yield digest, content, (-chars, keep is None, keep or 0), count

        seen = set()
        for out in _sent(grace_groups(entries(), memory), False):
            for digest in out.column("digest").to_pylist():
                if digest in seen:
                    raise ValueError(f"different texts share the SHA-256 digest {digest.hex()}")
                seen.add(digest)
            yield out
    return run


def same_text_groups(docs: DataFrame, memory: int = 64 << 20, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For every row of ``docs``: its ``doc_id``, the ``digest`` of its text without white
    space, the ``keep_id`` of its group of equal texts and the ``group_size``.

    The row with the most code points stays, then the one with the smallest id; rows
    without an id come last. A null text equals an empty one. Rows that repeat, ids
    included, are separate members of one group.

    Equal texts of one task travel as a single row, so a group that holds a third of all
    rows costs one row per task. Rows get their group's result by digest, in a join that
    splits large groups; two different texts of one digest would raise an error."""
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    entry = "digest binary, chars long, keep_id long, group_size long"
    local = rows.mapInArrow(_group_locally(memory), entry + ", content binary")
    groups = local.repartition("digest").mapInArrow(_group_buckets(memory), entry)
    digests = rows.mapInArrow(_digests, "doc_id long, digest binary")
    return digests.join(groups.drop("chars"), "digest")


def drop_same_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of equal texts, with all columns of ``docs``. Of rows that
    share both the id that stays and the text, one is left."""
    keep = (same_text_groups(docs, key=key, text=text).where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
            .select(F.col("doc_id").alias("__id"), F.col("digest").alias("__digest")).distinct())
    bare = F.translate(F.coalesce(F.col(f"`{text}`"), F.lit("")), _BLANKS.decode(), "")
    return (docs.withColumn("__own", F.unhex(F.sha2(bare, 256)))
            .join(keep, F.col(f"`{key}`").eqNullSafe(F.col("__id")) & (F.col("__own") == F.col("__digest")))
            .dropDuplicates([key, "__own"]).drop("__own", "__id", "__digest"))


def same_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of equal texts and whether it stays."""
    groups = same_text_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                         F.lower(F.hex("digest")).alias("text_sha256"))
