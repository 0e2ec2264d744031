"""Scores of texts under an n-gram language model learned from a part of the corpus.

Texts are taken in batches. Each batch names every different n-gram of its texts once, with how
often it was learned there; the task that owns an n-gram adds these up for the whole corpus and
tells every batch the exact count. However frequent a word or a pair is, it is one entry per
batch. The model grows with the corpus and is never in one place: a batch receives the part that
its texts touch, as a compact trie, and looks them up in it.

A trie has one level for each length of n-gram. Keys and pointers are sorted, so they are
Elias-Fano sequences; probabilities are stored in one byte. The levels lie in a memory-mapped
file of the task."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from quarry.llm.tables import read_corpus_table, stored
from quarry.llm.words import mix, word_hashes

_EDGE = np.uint64(0x5DEECE66D1234567)  # before a text's first word and after its last
_PRIOR = 40.0  # occurrences of a context that weigh as much as the frequencies after a shorter one
_BATCH = 8 << 20  # bytes of text whose n-grams are asked for together, or owned by one task
_ROW = 64  # bytes that a text counts for besides its own
_CODES, _LEAST = 255, -9.0  # steps and lower end of the stored log10 probabilities
_LOW = np.uint64(0xFFFFFFFF)
_SLICE = 100_000  # n-grams looked up at a time


def _mapped(array: np.ndarray, file) -> np.ndarray:
    """The array's contents in a memory-mapped file."""
    at = file.seek(0, 2)
    at = file.seek(-(-at // 64) * 64)
    file.write(np.ascontiguousarray(array).tobytes())
    file.flush()
    return np.memmap(file, array.dtype, "r", at, array.shape) if array.size else array


class EliasFano:
    """A monotone sequence of unsigned integers: low bits as they are, high bits in unary."""

    def __init__(self, values: np.ndarray, file):
        values = values.astype(np.uint64)
        self.n = len(values)
        top = int(values[-1]) if self.n else 0
        self.low_bits = np.uint64(max(0, (top // max(1, self.n)).bit_length() - 1))
        mask = np.uint64((1 << int(self.low_bits)) - 1)
        width = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if int(self.low_bits) <= 8 * np.dtype(t).itemsize)
        self.low = _mapped((values & mask).astype(width), file)
        high = (values >> self.low_bits).astype(np.int64)
        self.top = int(high[-1]) if self.n else -1
        bits = np.zeros(-(-(self.n + self.top + 2) // 64) * 64, np.uint8)
        bits[high + np.arange(self.n)] = 1
        words = np.packbits(bits, bitorder="little").view(np.uint64)
        self.words = _mapped(words, file)
        self.zeros = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(words).astype(np.int64))])
        self.ones = np.arange(len(self.zeros)) * 64 - self.zeros

    def _select(self, before: np.ndarray, flip: bool, i: np.ndarray) -> np.ndarray:
        """Position of the ``i``-th one, or zero if ``flip``, from the counts before each word."""
        at = np.searchsorted(before, i, "right") - 1
        x = self.words[at] ^ np.uint64(0xFFFFFFFFFFFFFFFF if flip else 0)
        left, position = i - before[at], at * 64
        for width in (32, 16, 8, 4, 2, 1):
            part = x & np.uint64((1 << width) - 1)
            count = np.bitwise_count(part).astype(np.int64)
            on = left >= count
            left = np.where(on, left - count, left)
            position = position + np.where(on, width, 0)
            x = np.where(on, x >> np.uint64(width), part)
        return position

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        high = (self._select(self.ones, False, i) - i).astype(np.uint64)
        return high << self.low_bits | self.low[i].astype(np.uint64)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Index of the first element that isn't below each value."""
        values = values.astype(np.uint64)
        high = np.minimum((values >> self.low_bits), np.uint64(self.top + 1)).astype(np.int64)
        at = np.where(high > 0, self._select(self.zeros, True, np.maximum(high - 1, 0)) - high + 1, 0)
        end = np.where(high > self.top, self.n, self._select(self.zeros, True, np.minimum(high, self.top)) - high)
        low = values & np.uint64((1 << int(self.low_bits)) - 1)
        open_ = np.flatnonzero(at < end)
        while len(open_):  # halve the elements that share the high bits
            middle = (at[open_] + end[open_]) >> 1
            below = self.low[middle] < low[open_]
            at[open_] = np.where(below, middle + 1, at[open_])
            end[open_] = np.where(below, end[open_], middle)
            open_ = open_[at[open_] < end[open_]]
        return at


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in order, and the place of each value among them in 32 bits."""
    order = np.argsort(values).astype(np.int32)
    values = values[order]
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    places = np.empty(len(values), np.int32)
    places[order] = np.cumsum(first, dtype=np.int32) - 1
    return values[first], places


class Ngrams:
    """The different n-grams of some texts, up to ``order`` words long.

    ``keys[k]`` holds, in order, the place of the first words in the level before, shifted by 32
    bits, and the place of the last word among the words; the words themselves have their hashes.
    ``at[k]`` has the n-gram that ends at each token, or -1 where the text has begun too late.
    Every text has an edge before its first word, which isn't scored, and one after its last."""

    def __init__(self, texts: pa.Array, order: int):
        words, offsets = word_hashes(texts)
        n, lengths = len(offsets) - 1, np.diff(offsets) + 2
        self.doc = np.repeat(np.arange(n, dtype=np.int32), lengths)
        starts = (np.cumsum(lengths) - lengths).astype(np.int32)
        self.rank = np.arange(len(self.doc), dtype=np.int32) - starts[self.doc]
        tokens = np.full(len(self.doc), _EDGE)
        tokens[(self.rank > 0) & (self.rank < lengths[self.doc] - 1)] = words
        del words
        heads, word = _numbered(tokens)
        del tokens
        self.keys, self.at, self.hashes = [heads], [word], [heads]
        for k in range(1, order):
            ends = self.rank >= k
            keys = self.at[-1][np.flatnonzero(ends) - 1].astype(np.uint64)
            keys <<= np.uint64(32)
            keys |= word[ends].astype(np.uint64)
            at = np.full(len(word), -1, np.int32)
            keys, at[ends] = _numbered(keys)
            self.hashes.append(mix(self.hashes[-1][keys >> np.uint64(32)] * np.uint64(0x9E3779B97F4A7C15) + heads[keys & _LOW]))
            self.keys.append(keys)
            self.at.append(at)

    def names(self, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """One odd number for each word and an even one of ``bits`` upper bits for each longer
        n-gram, the same in all texts; and the places of the words, then of the others, by number."""
        words, longer = self.hashes[0] | np.uint64(1), np.concatenate([np.zeros(0, np.uint64), *self.hashes[1:]])
        longer &= ~np.uint64((1 << 64 - bits) - 1)
        return np.concatenate([words, longer]), np.concatenate([np.argsort(words), len(words) + np.argsort(longer, kind="stable")])

    def counts(self, learn: np.ndarray) -> np.ndarray:
        """How often each n-gram occurs in the texts where ``learn`` holds."""
        taken = learn[self.doc] & (self.rank > 0)
        return np.concatenate([np.bincount(at[taken & (at >= 0)], minlength=len(keys)) for at, keys in zip(self.at, self.keys)])


class NgramTrie:
    """Counts of n-grams as probabilities with a prior, in one compact level for each length."""

    def __init__(self, keys: list[np.ndarray], counts: list[np.ndarray], total: float, file):
        known = [c > 0 for c in counts]
        place = [np.cumsum(k) - 1 for k in known]
        self.unknown = 1 / total
        self.words = EliasFano(keys[0][known[0]], file)
        self.alone = _mapped((counts[0][known[0]] + 1) / total, file)
        self.levels = []
        for k in range(1, len(keys)):
            of = (keys[k][known[k]] >> np.uint64(32)).astype(np.int64)
            parent, before = place[k - 1][of], counts[k - 1][known[k - 1]]
            share = np.log10(counts[k][known[k]] / (counts[k - 1][of] + _PRIOR))
            self.levels.append((
                EliasFano(np.searchsorted(parent, np.arange(len(before) + 1)), file),
                EliasFano(parent.astype(np.uint64) << np.uint64(32) | place[0][keys[k][known[k]] & _LOW].astype(np.uint64), file),
                _mapped(np.round((1 - share / _LEAST) * _CODES).clip(0, _CODES).astype(np.uint8), file),
                _mapped((_PRIOR / (before + _PRIOR)).astype(np.float32), file)))

    def find_words(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each word in the first level, or -1."""
        if not self.words.n:
            return np.full(len(hashes), -1)
        at = np.minimum(self.words.successor(hashes), self.words.n - 1)
        return np.where(self.words[at] == hashes, at, -1)

    def find(self, k: int, parent: np.ndarray, word: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in level ``k`` of the n-grams that end in ``word`` after ``parent``, or -1, and
        the probabilities of these words, if they are ``shorter`` without the first word."""
        pointers, children, codes, rest = self.levels[k - 1]
        node, out = np.full(len(parent), -1), shorter.copy()
        old = np.flatnonzero(parent >= 0)
        out[old] *= rest[parent[old]]
        old = old[word[old] >= 0]
        if children.n and len(old):
            key = parent[old].astype(np.uint64) << np.uint64(32) | word[old].astype(np.uint64)
            child = children.successor(key)
            seen = np.flatnonzero(child < pointers[parent[old] + 1].astype(np.int64))
            seen = seen[children[child[seen]] == key[seen]]
            node[old[seen]] = child[seen]
            out[old[seen]] += 10 ** ((1 - codes[child[seen]] / _CODES) * _LEAST)
        return node, out

    def probabilities(self, grams: Ngrams) -> np.ndarray:
        """Of every token after the words before it, as many as the trie has levels for."""
        words = self.find_words(grams.keys[0])
        node, likely = words, np.full(len(words), self.unknown)
        likely[words >= 0] = self.alone[words[words >= 0]]
        out = likely[grams.at[0]]
        for k in range(1, len(grams.keys)):
            keys, at = grams.keys[k], grams.at[k]
            ends = np.flatnonzero(at >= 0)
            shorter = np.empty(len(keys))
            shorter[at[ends]] = likely[grams.at[k - 1][ends]]
            parent, word = node[keys >> np.uint64(32)], words[keys & _LOW]
            found = [self.find(k, parent[i:i + _SLICE], word[i:i + _SLICE], shorter[i:i + _SLICE]) for i in range(0, max(1, len(keys)), _SLICE)]
            node, likely = (np.concatenate(part) for part in zip(*found))
            out[ends] = likely[at[ends]]
        return out


def _in_batches(limit: int):
    """One compressed row for each batch of texts, named by the id of its first text. A batch
    ends before its texts exceed ``limit`` bytes; only a longer text exceeds them, in a batch
    of its own."""
    def whole(pieces: list[pa.RecordBatch], size: int) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, pieces[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(pa.Table.from_batches(pieces).combine_chunks())
        return pa.record_batch([pa.array([pieces[0].column(0)[0].as_py()], pa.int64()), pa.array([size], pa.int64()),
                                pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["name", "size", "texts"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, held = [], 0
        for batch in batches:
            start = 0
            for i, size in enumerate(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist()):
                if held and held + size > limit:
                    pieces += [batch.slice(start, i - start)] * (i > start)
                    yield whole(pieces, held)
                    pieces, held, start = [], 0, i
                held += size + _ROW
            pieces += [batch.slice(start)] * (batch.num_rows > start)
        if pieces:
            yield whole(pieces, held)
    return run


def _texts(compressed: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(compressed.as_buffer()).read_all()


def _packed(values: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones and so on: small numbers compress well."""
    planes = np.ascontiguousarray(values, np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    planes = pa.decompress(data[8:], 8 * int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _asked(parts: int, order: int, bits: int):
    """For each batch and each owner: the n-grams in order and how often they were learned."""
    edges = np.array([-(-(p << 64) // parts) for p in range(1, parts)], np.uint64)

    def asked(name: pa.Scalar, texts: pa.Table) -> pa.RecordBatch:
        grams = Ngrams(texts["text"], order)
        names, by_name = grams.names(bits)
        names, counts = names[by_name], grams.counts(texts["learn"].to_numpy())[by_name]
        n_words, rows = len(grams.keys[0]), []
        del grams, by_name
        for longer, start, end in ((False, 0, n_words), (True, n_words, len(names))):
            shift = np.uint64((64 - bits) * longer)
            cuts = [start, *(start + np.searchsorted(names[start:end], edges)).tolist(), end]
            rows += [(p, longer, _packed(np.diff(names[lo:hi] >> shift, prepend=np.uint64(0))), _packed(counts[lo:hi]))
                     for p, (lo, hi) in enumerate(zip(cuts, cuts[1:])) if lo < hi]
        part, longer, ngrams, learned = zip(*rows)
        return pa.record_batch([pa.array(part, pa.int32()), pa.repeat(name, len(rows)), pa.array(longer), pa.array(ngrams, pa.binary()),
                                pa.array(learned, pa.binary())], ["part", "name", "longer", "ngrams", "counts"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (asked(name, _texts(texts)) for batch in batches for name, texts in zip(batch.column("name"), batch.column("texts")))
    return run


def _summed(bits: int):
    """The counts over all batches, for each batch that asked. One row of an owner also has how
    many different words were learned, and how many tokens."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))]
        if not asked:
            return
        ngrams = [np.cumsum(_unpacked(row[3]), dtype=np.uint64) << np.uint64((64 - bits) * row[2]) for row in asked]
        cuts = np.cumsum([0, *map(len, ngrams)]).tolist()
        ngrams = np.concatenate(ngrams)
        different, which = _numbered(ngrams)
        del ngrams
        total = np.zeros(len(different), np.uint64)
        for row, lo, hi in zip(asked, cuts, cuts[1:]):
            total[which[lo:hi]] += _unpacked(row[4])  # a batch names an n-gram once
        words = total[different & np.uint64(1) == 1]
        for i, (row, lo, hi) in enumerate(zip(asked, cuts, cuts[1:])):
            first = i == 0
            yield pa.record_batch([pa.array([row[1]], pa.int64()), pa.array([row[0]], pa.int32()), pa.array([row[2]]),
                                   pa.array([_packed(total[which[lo:hi]])], pa.binary()),
                                   pa.array([int(np.count_nonzero(words)) * first]), pa.array([int(words.sum()) * first])],
                                  ["name", "part", "longer", "counts", "words", "tokens"])
    return run


def _scored(order: int, bits: int, total: float):
    """Sums over the tokens of each text, from the texts of a batch and the counts of their n-grams."""
    def run(batch: pa.Table, answers: pa.Table) -> pa.Table:
        texts = _texts(batch["texts"][0])
        grams = Ngrams(texts["text"], order)
        by_name = grams.names(bits)[1]
        counts = np.empty(len(by_name), np.int64)
        in_order = np.lexsort((answers["part"].to_numpy(), answers["longer"].to_numpy()))
        counts[by_name] = np.concatenate([_unpacked(answers["counts"][int(i)].as_py()) for i in in_order])
        counts = np.split(counts, np.cumsum([len(k) for k in grams.keys])[:-1])
        with tempfile.TemporaryFile() as file:
            likely = np.log10(NgramTrie(grams.keys, counts, total, file).probabilities(grams))
        scored, n = grams.rank > 0, texts.num_rows
        doc, of_word = grams.doc[scored], counts[0][grams.at[0][scored]]
        return pa.table({"row": texts["row"], "tokens": np.bincount(doc, minlength=n), "known": np.bincount(doc[of_word > 0], minlength=n),
                         "base": np.bincount(doc, np.log10((of_word + 1) / total), n), "score": np.bincount(doc, likely[scored], n)})
    return run


def score_texts(docs: DataFrame, learn: Column, text: str = "text", order: int = 3) -> DataFrame:
    """The log10 probability of every whole text of ``docs``, learned from the rows where
    ``learn`` holds. A word is judged by up to ``order - 1`` words before it.

    Every row comes back with its other columns in ``row``, its ``n_tokens`` (words and one
    end), ``n_known`` (tokens that occur in what was learned), ``train_tokens``,
    ``base_score`` (from counts of single words plus one) and ``score``. A null or empty text
    is just its end. If nothing is learned, all words are equally unlikely. Rows that repeat
    are scored each for itself. ``docs`` is read once and may give its rows in any order.

    What follows some words is smoothed with what follows them without the first, down to the
    exact frequency of the word by itself. Words are told apart by 64 bits; longer n-grams by
    as many as leave one in 100,000 or fewer with the count of another added to its own."""
    others = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c != text])
    rows = docs.select(F.monotonically_increasing_id().alias("id"), F.col(f"`{text}`").alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"), others.alias("row"))
    batches = stored(rows.mapInArrow(_in_batches(_BATCH), "name long, size long, texts binary"), "texts-to-score")
    size = batches.agg(F.sum("size")).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // _BATCH))
    bits = min(63, size.bit_length() + 16)
    answers = stored(batches.select("name", "texts").mapInArrow(_asked(parts, order, bits), "part int, name long, longer boolean, ngrams binary, counts binary")
                     .repartitionById(parts, F.col("part"))
                     .mapInArrow(_summed(bits), "name long, part int, longer boolean, counts binary, words long, tokens long"), "ngram-counts", batch_rows=100)
    words, trained = (n or 0 for n in answers.agg(F.sum("words"), F.sum("tokens")).first())
    schema = StructType([rows.schema["row"], *(StructField(n, LongType()) for n in ("tokens", "known")),
                         *(StructField(n, DoubleType()) for n in ("base", "score"))])
    sums = (batches.select("name", "texts").groupBy("name").cogroup(answers.select("name", "part", "longer", "counts").groupBy("name"))
            .applyInArrow(_scored(order, bits, float(trained + words + 1)), schema))
    return sums.select("row", F.col("tokens").alias("n_tokens"), F.col("known").alias("n_known"), F.lit(trained).cast("long").alias("train_tokens"),
                       F.col("base").alias("base_score"), "score")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them, by the checksum of their id, is held out
    from learning."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = score_texts(docs, ~held_out)
    return scored.select("row.doc_id", F.coalesce(F.crc32(F.col("row.doc_id").cast("string")) % 7 == 2, F.lit(False)).alias("held_out"),
                         "n_tokens", "n_known", "train_tokens", "base_score", "score")
