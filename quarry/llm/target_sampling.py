"""Documents drawn so that their wording comes near that of a target corpus.

A document's features are its runs of up to ``longest`` consecutive words, hashed into
buckets. How much more frequent a bucket is in the target than in the documents is its gain;
a document's weight is the mean gain of its features, and Gumbel noise drawn from its key
turns the weights into a sample without replacement.

Line feeds part words. Texts are therefore cut into lines, the features of each different
line at hand are found once and count for all its occurrences, and the runs that go on from
one line into the next are added separately."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import read_corpus_table, stored
from quarry.llm.words import mix, text_bytes
from quarry.operators.ordering import rank_within

_WINDOW = 1 << 22  # bytes of text taken apart at a time
_LONG = 48  # features of more bytes get their checksum one by one
_BASE = 0x9E3779B97F4A7C15

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_INK = np.zeros(256, bool)  # bytes of words: digits, letters and all beyond ASCII
_INK[48:58] = _INK[65:91] = _INK[97:123] = _INK[128:] = True
_CODES = np.random.RandomState(13).randint(1, 1 << 63, 256, dtype=np.int64).astype(np.uint64)

_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = np.where(_CRC & 1, (_CRC >> 1) ^ np.uint32(0xEDB88320), _CRC >> 1)


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of byte ranges, the next byte of all of them in each step."""
    order = np.argsort(starts - ends, kind="stable")  # the longest first
    at, left = starts[order], (ends - starts)[order]
    out = np.empty(len(order), np.uint32)
    long = int((left > _LONG).sum())
    for i in range(long):
        out[order[i]] = zlib.crc32(data[at[i]:at[i] + left[i]].tobytes())
    at, left, order = at[long:], left[long:], order[long:]
    state = np.full(len(at), 0xFFFFFFFF, np.uint32)
    with_byte = len(left) - np.searchsorted(left[::-1], np.arange(1, _LONG + 1))
    for i, n in enumerate(with_byte.tolist()):
        state[:n] = _CRC[(state[:n] ^ data[at[:n] + i]) & 0xFF] ^ (state[:n] >> 8)
    out[order] = ~state
    return out


def _members(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions in the given stretches, one stretch after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The given words written one after the other with a space between them."""
    lengths = ends - starts + 1
    to = np.cumsum(lengths)
    out = np.append(data, np.uint8(32))[_members(starts, lengths)]
    out[to - 1] = 32
    return out, to - lengths, to - 1


@dataclass
class Lines:
    """A window of texts: which line is which of the different ones, their features, and the
    features that touch several lines."""

    texts: int
    text: np.ndarray  # text of each line
    same: np.ndarray  # each line's number among the different ones
    words: np.ndarray  # of each different line
    bucket: np.ndarray
    owner: np.ndarray  # the different line that has the feature
    across: np.ndarray  # buckets of features that touch several lines
    across_text: np.ndarray

    def totals(self, buckets: int) -> np.ndarray:
        """Features in each bucket."""
        times = np.bincount(self.same, minlength=len(self.words))
        own = np.bincount(self.bucket, times[self.owner], buckets)
        return own.astype(np.int64) + np.bincount(self.across, minlength=buckets)

    def sums(self, gains: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words, features and their summed gains of each text."""
        n = len(self.words)
        of_line = np.stack([self.words, np.bincount(self.owner, minlength=n), np.bincount(self.owner, gains[self.bucket], n)])
        words, features, gain = (np.bincount(self.text, c[self.same], self.texts).astype(np.int64) for c in of_line)
        return (words, features + np.bincount(self.across_text, minlength=self.texts),
                gain + np.bincount(self.across_text, gains[self.across], self.texts).astype(np.int64))


def _runs(data, starts, ends, text, line, longest: int, buckets: int, across: bool) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the runs of words within one text, and the number of each run's first word:
    those within one line or, if ``across``, those over several."""
    found, first = [], []
    for n in range(2 if across else 1, longest + 1):
        i = np.arange(max(0, len(starts) - n + 1))
        i = i[(text[i] == text[i + n - 1]) & ((line[i] != line[i + n - 1]) == across)]
        found.append(checksums(data, starts[i], ends[i + n - 1]) % np.uint32(buckets))
        first.append(i)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *found]).astype(np.int64), np.concatenate([none, *first]).astype(np.int64)


def _lines(data: np.ndarray, heads: np.ndarray, before: bytes, longest: int, buckets: int) -> tuple[Lines, bytes]:
    """The lines of ``data``, whose texts begin at ``heads``. ``before`` are the last words of
    the first text that came in the window before; those of the last text are returned."""
    starts = np.unique(np.concatenate([heads, np.flatnonzero(data[:-1] == 10) + 1]))
    ends = np.append(starts[1:], len(data))
    text = np.searchsorted(heads, starts, "right") - 1
    powers = np.full((2, len(data)), _BASE, np.uint64)
    powers[1] = pow(_BASE, -1, 1 << 64)
    powers[:, 0] = 1
    np.multiply.accumulate(powers, axis=1, out=powers)
    codes = np.where(data == 10, np.uint64(0), _CODES[data])  # with or without its line feed, a line is the same
    sums = np.append(np.uint64(0), np.cumsum(codes * powers[0]))
    _, one, same = np.unique(mix((sums[ends] - sums[starts]) * powers[1][starts]), return_index=True, return_inverse=True)

    lengths = ends[one] - starts[one] + 1
    data = np.append(data, np.uint8(10))[_members(starts[one], lengths)]
    borders = np.cumsum(lengths)
    data[borders - 1] = 10
    ink = np.concatenate([[False], _INK[data], [False]])
    edges = np.flatnonzero(ink[1:] != ink[:-1])
    at, to = edges[::2], edges[1::2]
    owner = np.searchsorted(borders, at, "right")
    words = np.bincount(owner, minlength=len(one))
    if longest > 1:
        data, at, to = _joined(data, at, to)
    bucket, run = _runs(data, at, to, owner, owner, longest, buckets, False)
    across = across_text = np.zeros(0, np.int64)
    if longest > 1:
        # a run over the end of a line holds at most its last and the next ones' first words
        edge = longest - 1
        n, first = words[same], (np.cumsum(words) - words)[same]
        place = np.concatenate([_members(first, np.minimum(n, edge)),
                                _members(first + np.maximum(n - edge, edge), np.maximum(np.minimum(n - edge, edge), 0))])
        line = np.concatenate([np.repeat(np.arange(len(n)), np.minimum(n, edge)),
                               np.repeat(np.arange(len(n)), np.maximum(np.minimum(n - edge, edge), 0))])
        order = np.argsort(line, kind="stable")
        place, line = place[order], line[order]
        carried = np.frombuffer(before, np.uint8)
        spaces = np.flatnonzero(carried == 32)
        at = np.concatenate([np.append(0, spaces + 1)[:len(spaces)], at[place] + len(carried)])
        to = np.concatenate([spaces, to[place] + len(carried)])
        of = np.concatenate([np.zeros(len(spaces), np.int64), text[line]])
        line = np.concatenate([np.full(len(spaces), -1), line])
        data, at, to = _joined(np.append(carried, data), at, to)
        across, run_text = _runs(data, at, to, of, line, longest, buckets, True)
        across_text = of[run_text]
        last = np.flatnonzero(of == len(heads) - 1)[-edge:]
        before = data[at[last[0]]:to[last[-1]] + 1].tobytes() if len(last) else b""
    return Lines(len(heads), text, same, words, bucket, owner[run], across, across_text), before


def line_features(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, Lines]]:
    """The rows and lines of one window of texts after the other. A window ends between
    texts or words, so memory doesn't grow with the length of a text."""
    data, offsets = text_bytes(texts)
    filled = np.flatnonzero(np.diff(offsets))
    starts = offsets[filled]
    at, reach, before = 0, _WINDOW, b""
    while at < len(data):
        end = min(at + reach, len(data))
        if end < len(data):
            gaps = np.flatnonzero(~_INK[data[at:end]])
            end = max(at + gaps[-1] + 1 if len(gaps) else at, starts[np.searchsorted(starts, end, "right") - 1])
            if end <= at:
                reach *= 2
                continue
        first, last = np.searchsorted(starts, at, "right") - 1, np.searchsorted(starts, end)
        here = starts[first:last]
        lines, before = _lines(_LOWER[data[at:end]], np.maximum(here, at) - at, before if here[0] < at else b"", longest, buckets)
        yield filled[first:last], lines
        at, reach = end, _WINDOW


def bucket_totals(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """Features of all ``texts``, a table of one column, in each bucket. Every task sends one
    row per bucket at most."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, lines in line_features(batch.column(0), longest, buckets):
                total += lines.totals(buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more frequent each bucket is in the target, one
    feature added to each bucket on both sides, rounded down."""
    s, t = documents.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def target_ranks(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
                 min_words: int = 20, seed: int = 2024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, ``n_features``, ``weight`` and ``score`` of every row of ``docs``, and the
    ``rank`` of those drawn: the best ``percent`` of all rows with at least ``min_words`` words.

    A-Z count as a-z, and a word is a run of ASCII letters, digits and characters beyond
    ASCII. Documents without words have the weight 0. Equal scores go to the smaller key. Rows
    without a key share one draw of noise and come last. Rows that repeat count and are ranked
    each for itself."""
    gains = bucket_gains(bucket_totals(docs.select(F.col(f"`{text}`")), longest, buckets),
                         bucket_totals(target, longest, buckets))

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weigh(texts: pa.Array) -> pa.Array:
        sums = np.zeros((3, len(texts)), np.int64)
        for rows, lines in line_features(texts, longest, buckets):
            sums[:, rows] += lines.sums(gains)
        sums[2] //= np.maximum(sums[1], 1)
        return pa.StructArray.from_arrays([pa.array(c) for c in sums], ["n_words", "n_features", "weight"])

    name = F.coalesce(F.col("key").cast("string"), F.lit(""))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), name), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = stored(docs.select(F.col(f"`{key}`").alias("key"), weigh(F.col(f"`{text}`")).alias("w"))
                    .select("key", "w.*", (F.col("w.weight") + noise).alias("score")), "target-weights")
    able = F.col("n_words") >= min_words
    drawn = scored.where(able).count() * percent // 100
    ranked = rank_within(scored.where(able), [F.col("score").desc(), F.col("key").asc_nulls_last()])
    rank = F.when(F.col("rank") < drawn, F.col("rank") + 1)
    return (ranked.withColumn("rank", rank).unionByName(scored.where(~able), allowMissingColumns=True)
            .select(F.col("key").alias(key), "n_features", "weight", "score", "rank"))


def draw_for_target(docs: DataFrame, target: DataFrame, key: str = "doc_id", **settings) -> DataFrame:
    """The rows of ``docs`` that :func:`target_ranks` draws, with all their columns. Rows that
    share a key stay together."""
    drawn = target_ranks(docs, target, key=key, **settings).where("rank is not null").select(F.col(f"`{key}`").alias("__drawn"))
    return docs.join(drawn, docs[f"`{key}`"].eqNullSafe(drawn["__drawn"]), "left_semi")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn towards the wording of the benchmark texts."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return target_ranks(docs, read_corpus_table(spark, data_dir, "benchmark").select("text"))
