"""Documents linked by the Jaccard similarity of their sets of word n-grams.

The n-grams of a document are hashed into groups; its counts per group are a point. Two
sets share at most the sum, over all groups, of the smaller of their counts, and so do all
sets below two nodes of an R-tree whose boxes hold such points. Pairs that the bound leaves
are compared exactly.

One tree over a whole corpus would prune little, as the counts of unrelated documents lie
close together, and would not fit one machine. So trees are built for blocks of documents
that share one of their rarest n-grams. No link is lost by that: of two sets that are similar
enough, the first few n-grams in any common order have one in common."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.buckets import bucket, bucket_counts
from quarry.llm.components import components, labels
from quarry.llm.tables import read_corpus_table, stored
from quarry.llm.words import mix, ngram_hashes, word_hashes

_GROUPS = 64
_CLOSE = 256  # groups of the first bound, which decides whose texts travel
_MEMBERS = 8 << 20  # n-grams, of 8 bytes each, of the sets in one part of a group
_LEAF = 64  # points of a leaf, and children of a node


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct n-gram hashes of each text in ascending order."""
    words, offsets = word_hashes(texts)
    for lo, hi in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        found = np.sort(ngram_hashes(words[lo:hi], width))
        yield found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found


def ngram_levels(texts: DataFrame, width: int) -> np.ndarray:
    """How frequent the n-grams of each hash bucket are, from 0 (usual) up, counted over all
    documents."""
    counts = bucket_counts(texts, lambda column: np.concatenate([np.zeros(0, np.uint64), *_sets(column, width)]))
    usual = max(1.0, float(counts.mean()))
    return np.clip(3 * np.log2(np.maximum(counts, 1) / usual), 0, 255).astype(np.uint8)


def _points(sets: list[np.ndarray], groups: int = _GROUPS, skipped_bits: int = 0) -> np.ndarray:
    """Counts of each set's members in ``groups`` groups, a power of two."""
    out = np.zeros((len(sets), groups), np.int32)
    for row, s in zip(out, sets):
        row[:] = np.bincount((s >> np.uint64(skipped_bits) & np.uint64(groups - 1)).astype(np.int64), minlength=groups)
    return out


def packed_points(points: np.ndarray) -> list[bytes]:
    """Each row of counts in one byte per count, or in four if one needs them."""
    narrow, large = points.astype(np.uint8), points.max(axis=1, initial=0) > 255
    return [(p.astype(np.uint32) if wide else n).tobytes() for p, n, wide in zip(points, narrow, large)]


def unpacked_points(packed: list[bytes], groups: int) -> np.ndarray:
    """The counts of :func:`packed_points`, in one byte each if all of them are."""
    if all(len(p) == groups for p in packed):
        return np.frombuffer(b"".join(packed), np.uint8).reshape(-1, groups)
    return np.array([np.frombuffer(p, np.uint8 if len(p) == groups else np.uint32) for p in packed], np.uint32)


def enough(total: np.ndarray, percent: int) -> np.ndarray:
    """The least overlap of two sets with ``total`` members together and that similarity."""
    return -(-percent * total // (100 + percent))


class CountTree:
    """An R-tree over count vectors that links points of similar sets.

    ``forest`` finds enough links to connect what is connected: pairs that already are in one
    component, and nodes all of whose points are, aren't looked at again, so a large group
    of near copies costs about as much as its size."""

    def __init__(self, points: np.ndarray, percent: int, overlap: Callable[[int, np.ndarray], np.ndarray] | None = None):
        sizes = points.sum(axis=1)
        slabs = max(1, int(np.sqrt(len(points) / _LEAF)))
        slab = np.argsort(np.argsort(sizes, kind="stable"), kind="stable") * slabs // len(points)
        spread = points[:, points.var(axis=0).argmax()]
        self.order = np.lexsort((spread, slab))
        self.points, self.sizes = points[self.order], sizes[self.order]
        self.percent, self.overlap = percent, overlap
        self.parent = list(range(len(points)))
        self.links: list[tuple[int, int]] = []
        self.levels = [(self.points, self.sizes, self.sizes)]  # largest counts, smallest and largest sizes
        while len(self.levels[-1][0]) > _LEAF:
            tops, low, high = self.levels[-1]
            cuts = np.arange(0, len(tops), _LEAF)
            self.levels.append((np.maximum.reduceat(tops, cuts), np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)))

    def _root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def _possible(self, level: int, a: slice, b: slice) -> np.ndarray:
        """Which children of two nodes may hold similar sets."""
        tops, low, high = self.levels[level]
        shared = np.minimum(tops[a][:, None, :], tops[b][None, :, :]).sum(axis=2)
        # of a node, the smallest sets ask for the least overlap
        near = (100 * high[b][None, :] >= self.percent * low[a][:, None]) & (100 * high[a][:, None] >= self.percent * low[b][None, :])
        return near & (shared >= enough(low[a][:, None] + low[b][None, :], self.percent))

    def forest(self) -> list[tuple[int, int]]:
        everything = slice(0, _LEAF)
        self._visit(len(self.levels) - 1, everything, everything)
        return self.links

    def _visit(self, level: int, a: slice, b: slice) -> None:
        possible = self._possible(level, a, b)
        if a == b:
            possible = np.triu(possible, 1 if level == 0 else 0)
        if level == 0:
            self._link(possible, a.start, b.start)
            return
        pairs = np.argwhere(possible)
        for i, j in pairs[np.argsort(pairs[:, 1] - pairs[:, 0] + b.start - a.start, kind="stable")].tolist():
            i, j = (a.start + i) * _LEAF, (b.start + j) * _LEAF
            self._visit(level - 1, slice(i, i + _LEAF), slice(j, j + _LEAF))

    def _link(self, possible: np.ndarray, a: int, b: int) -> None:
        rows = np.flatnonzero(possible.any(axis=1))
        if not len(rows):
            return
        roots = np.array([self._root(b + j) for j in range(possible.shape[1])])
        for i in rows.tolist():
            own = self._root(a + i)
            others = np.flatnonzero(possible[i] & (roots != own))
            if len(others) and self.overlap is not None:
                shared = self.overlap(self.order[a + i], self.order[b + others])
                others = others[shared >= enough(self.sizes[a + i] + self.sizes[b + others], self.percent)]
            for j in others.tolist():
                root, own = self._root(b + j), self._root(a + i)
                if root != own:
                    self.parent[root] = own
                    self.links.append((int(self.order[a + i]), int(self.order[b + j])))
            if len(others):
                roots = np.array([self._root(b + j) for j in range(possible.shape[1])])


def _described(width: int, percent: int, levels: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets, firsts = list(_sets(part.column(1), width)), []
                for s in sets:
                    # rarest first; the place in this order also stands for the n-gram
                    order = np.sort(levels[bucket(s)].astype(np.uint64) << np.uint64(55) | s >> np.uint64(9))
                    firsts.append(order[:len(s) - -(-percent * len(s) // 100) + 1].astype(np.int64) if len(s) else [])
                yield pa.record_batch([
                    part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)),
                    pa.array(packed_points(_points(sets, _CLOSE)), pa.binary()),
                    pa.array(firsts, pa.list_(pa.int64()))], ["doc_id", "n", "set_id", "point", "firsts"])
    return run


def _columns(batches: Iterable[pa.RecordBatch]) -> list[pa.ChunkedArray]:
    parts = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(parts).columns if parts else []


def _runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Bounds of the runs of two or more equal values."""
    cuts = np.concatenate([[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]])
    many = np.flatnonzero(np.diff(cuts) > 1)
    return list(zip(cuts[many].tolist(), cuts[many + 1].tolist()))


def _blocks(most: int):
    """Sets that share an n-gram, once for each distinct list of sets. A list of more than
    ``most`` is cut in parts, and every two parts make a block."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = _columns(batches)
        if not columns:
            return
        keys, ids = (c.to_numpy() for c in columns)
        order = np.lexsort((ids, keys))
        keys, ids, seen, found = keys[order], ids[order], set(), []
        sums = np.concatenate([[0], np.cumsum(mix(ids.view(np.uint64)))]).astype(np.uint64)
        for lo, hi in _runs(keys):
            name = int((sums[hi:hi + 1] - sums[lo:lo + 1])[0]) ^ (hi - lo)
            if name in seen:
                continue
            seen.add(name)
            cuts = list(range(lo, hi, most)) + [hi]
            parts = [ids[a:b] for a, b in zip(cuts, cuts[1:])]
            meetings = [p for p in combinations(range(len(parts)), 2)] or [(0,)]
            for number, meeting in enumerate(meetings):
                block = np.concatenate([parts[i] for i in meeting])
                label = mix(np.array([name ^ number], np.uint64)).view(np.int64)
                found.append((np.repeat(label, len(block)), block))
        if found:
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found)], ["block", "set_id"])
    return run


def _whole_blocks(work: Callable[[list[pa.ChunkedArray]], Iterator[pa.RecordBatch]], size: int = 32 << 20):
    """Do ``work`` on the rows of a few whole blocks at a time, about ``size`` bytes or one
    block. Rows come sorted by their block."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_bytes = [], 0
        for batch in batches:
            held.append(batch)
            held_bytes += batch.nbytes
            if held_bytes >= size and batch.num_rows:
                rows = pa.Table.from_batches(held)
                blocks = rows.column(0).to_numpy()
                last = int(np.searchsorted(blocks, blocks[-1]))
                if last:
                    yield from work(rows.slice(0, last).columns)
                    held = rows.slice(last).to_batches()
                    held_bytes = sum(b.nbytes for b in held)
        columns = _columns(held)
        if columns:
            yield from work(columns)
    return run


def _possible_links(percent: int):
    """Links between sets that the bound doesn't part, as few as connect them."""
    def run(columns: list[pa.ChunkedArray]) -> Iterator[pa.RecordBatch]:
        blocks, ids = (c.to_numpy() for c in columns[:2])
        order = np.lexsort((ids, blocks))
        order = order[np.concatenate([[True], (blocks[order][1:] != blocks[order][:-1]) | (ids[order][1:] != ids[order][:-1])])]
        blocks, ids = blocks[order], ids[order]
        points = unpacked_points(columns[2].to_pylist(), _CLOSE)[order]
        sizes = points.sum(axis=1, dtype=np.int64)
        known, at = np.unique(ids, return_inverse=True)
        runs = _runs(blocks)
        small = np.zeros(len(ids) + _LEAF, bool)
        ends = np.zeros(len(ids), np.int64)
        left, right = [], []
        for lo, hi in runs:
            if hi - lo <= 8:
                small[lo:hi], ends[lo:hi] = True, hi
            else:
                for i, j in CountTree(points[lo:hi].astype(np.int32), percent).forest():
                    left.append([lo + i])
                    right.append([lo + j])
        for step in range(1, 8):  # all pairs of the many small blocks at once
            i = np.flatnonzero(small[:len(ids)] & (np.arange(len(ids)) + step < ends))
            for some in np.array_split(i, len(i) // 100_000 + 1):
                shared = np.minimum(points[some], points[some + step]).sum(axis=1, dtype=np.int64)
                good = some[shared >= enough(sizes[some] + sizes[some + step], percent)]
                left.append(good)
                right.append(good + step)
        a, b = (at[np.concatenate(side).astype(np.int64)] for side in (left, right))
        label = labels(a, b, len(known))
        moved = np.flatnonzero(label != np.arange(len(known)))
        yield pa.record_batch([pa.array(known[moved]), pa.array(known[label[moved]])], ["a", "b"])
    return _whole_blocks(run)


def _true_links(width: int, percent: int):
    """Links between the sets of texts that are similar enough, as few as connect them."""
    def run(columns: list[pa.ChunkedArray]) -> Iterator[pa.RecordBatch]:
        blocks, texts = columns[0].to_numpy(), columns[1]
        links = []
        for lo, hi in _runs(blocks):
            sets = {}
            for at in range(lo, hi, 1000):
                for s in _sets(texts.slice(at, min(1000, hi - at)), width):
                    sets.setdefault(xxhash.xxh3_64_intdigest(s.tobytes()), s)
            ids, sets = np.array(list(sets), np.uint64).view(np.int64), list(sets.values())
            if len(sets) == 2:
                shared = len(np.intersect1d(*sets, assume_unique=True))
                found = [(0, 1)] if shared >= enough(len(sets[0]) + len(sets[1]), percent) else []
            elif len(sets) > 2:
                found = CountTree(_points(sets), percent, _overlaps(sets, percent)).forest()
            else:
                found = []
            links += [(ids[i], ids[j]) for i, j in found]
        if links:
            yield pa.record_batch([pa.array(np.array(c, np.int64)) for c in zip(*links)], ["a", "b"])
    return _whole_blocks(run)


def _overlaps(sets: list[np.ndarray], percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Sizes of the overlaps of one set with some others: exact where they may be enough,
    else a bound that isn't. Counts in many more groups than the tree has give a close bound
    for near copies that lie around the threshold."""
    fine = _points(sets, 512, 20)
    sizes = np.array([len(s) for s in sets])

    def overlap(i: int, others: np.ndarray) -> np.ndarray:
        own, others = sets[i], np.asarray(others)
        shared = np.minimum(fine[others], fine[i]).sum(axis=1, dtype=np.int64)
        for at in np.flatnonzero(shared >= enough(sizes[i] + sizes[others], percent)).tolist():
            other = sets[others[at]]
            shared[at] = np.count_nonzero(own[np.minimum(np.searchsorted(own, other), len(own) - 1)] == other)
        return shared
    return overlap


def parts_of_groups(sets: DataFrame, most: int) -> DataFrame:
    """In how many ``parts`` each ``component`` is compared, so that a part has about ``most``
    sets and ``_MEMBERS`` members at most. ``n`` is the size of a set."""
    return sets.groupBy("component").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / most), F.ceil(F.sum("n") / _MEMBERS)).alias("parts"))


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80, most: int = 20_000, text: str = "text",
                      key: str = "doc_id") -> DataFrame:
    """For every row of ``docs``: its ``doc_id``, the size of its set of word n-grams in
    ``n_ngrams``, and in ``component_id`` the smallest id that links lead to, its own included.

    Two documents are linked if ``100 * shared >= percent * together``. Words are parted by
    ASCII white space, and A-Z count as a-z. A text of fewer than ``width`` words has one
    n-gram, the whole of it; a null, empty or blank text has none and is linked with nothing.
    Equal sets are one set for the join, so exact copies add nothing to its work. Rows that
    repeat are linked with each other; a missing id is never the smallest.

    About ``2 * most`` sets, and fewer long ones, are compared at once; a larger block is cut in
    parts that meet in pairs."""
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a given number keeps each task's share small
    levels = ngram_levels(rows.select("text"), width)
    sets = stored(rows.mapInArrow(_described(width, percent, levels),
                                  "doc_id long, n long, set_id long, point binary, firsts array<long>"), "ngram-sets")
    distinct = stored(sets.where("n > 0").dropDuplicates(["set_id"]), "distinct-sets")
    blocks = (distinct.select(F.explode("firsts").alias("first"), "set_id").repartition(tasks, "first")
              .mapInArrow(_blocks(most), "block long, set_id long"))
    possible = (blocks.join(distinct.select("set_id", "point"), "set_id").select("block", "set_id", "point")
                .repartition(tasks, "block").sortWithinPartitions("block").mapInArrow(_possible_links(percent), "a long, b long"))
    groups = components(possible)
    described = groups.join(distinct.select(F.col("set_id").alias("node"), F.col("doc_id").alias("of"), "n"), "node")
    sizes = parts_of_groups(described, most)
    part = F.pmod(F.col("node"), F.col("parts"))
    meetings = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: F.when(
        F.col("parts") == 1, F.col("component")).otherwise(F.xxhash64("component", F.least(part, other), F.greatest(part, other))))
    wanted = described.join(sizes, "component").select("of", F.explode(meetings).alias("block"))
    # texts travel rather than their sets, which are larger and can't be compressed
    links = (rows.join(wanted, F.col("doc_id").eqNullSafe(F.col("of"))).select("block", "text")
             .repartition(tasks, "block").sortWithinPartitions("block").mapInArrow(_true_links(width, percent), "a long, b long"))
    linked = components(links)
    grouped = (sets.select("doc_id", "n", "set_id").join(linked.withColumnRenamed("node", "set_id"), "set_id", "left")
               .withColumn("component", F.coalesce("component", "set_id")))
    smallest = grouped.where("n > 0").groupBy(F.col("component").alias("of")).agg(F.min("doc_id").alias("component_id"))
    return (grouped.join(smallest, (F.col("component") == F.col("of")) & (F.col("n") > 0), "left")
            .select("doc_id", F.col("n").alias("n_ngrams"), F.when(F.col("n") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word runs agree by 85 percent or more."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return similar_documents(docs, 4, 85).withColumnRenamed("n_ngrams", "n_shingles")
