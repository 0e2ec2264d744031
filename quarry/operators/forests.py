"""Random forests on coded features, grown level by level from counts.

Rows that agree in all features and the label are one row with a count, so the work follows
the number of different combinations. A bootstrap sample of n rows takes each row Poisson(1)
times, and n equal rows Poisson(n) times in all.

If one block holds all combinations, every tree grows within a task. Otherwise, for each level,
tasks count the sampled rows per tree, node, code and class, Spark adds the counts up by tree,
and every node takes its best split. Only the splits reach the driver; trees and depth bound
their number."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

BLOCK_ROWS = 250_000  # different combinations that are counted at a time
TASKS = 32            # tasks of a level at least: few blocks are shared out by trees


@dataclass
class CodedForest:
    """Trees over integer codes. The nodes of all trees are numbered together, roots first. A
    split node's children are ``child``, for codes up to ``cut``, and the node after it."""
    n_trees: int
    depth: int
    child: np.ndarray   # 0 for a leaf
    feature: np.ndarray
    cut: np.ndarray
    shares: np.ndarray  # of each class among a node's weighted rows
    featureImportances: DenseVector

    def predict(self, df: DataFrame, codes: Sequence[str], name: str = "prediction") -> DataFrame:
        """Add ``name``: the class with the highest mean share over all trees. A NULL code
        counts as higher than all others."""
        at, names = [df.columns.index(c) for c in codes], [*df.columns, name]

        def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = np.stack([batch.column(i).cast(pa.int64()).fill_null(2**31).to_numpy() for i in at])
                total = np.zeros((batch.num_rows, self.shares.shape[1]))
                for tree in range(self.n_trees):
                    total += self.shares[_reached(self.child, self.feature, self.cut, tree, x, self.depth)]
                yield pa.record_batch([*batch.columns, pa.array(total.argmax(axis=1).astype(float))], names)

        return df.mapInArrow(score, df.withColumn(name, F.lit(0.0)).schema)


def _reached(child: np.ndarray, feature: np.ndarray, cut: np.ndarray, tree: int, x: np.ndarray, steps: int) -> np.ndarray:
    """The node of ``tree`` that each column of ``x`` reaches in ``steps`` steps."""
    node, each = np.full(x.shape[1], tree), np.arange(x.shape[1])
    for _ in range(steps):
        first = child[node]
        if not first.any():
            break
        node = np.where(first > 0, first + (x[feature[node], each] > cut[node]), node)
    return node


def _packed(counts: DataFrame, columns: Sequence[str], n_trees: int) -> tuple[DataFrame, int, int]:
    """The counted rows packed in numbered blocks, each repeated for every range of trees that
    a task grows, the length of these ranges and the number of blocks."""
    blocks = max(1, math.ceil(counts.count() / BLOCK_ROWS))
    trees = min(n_trees, math.ceil(n_trees * blocks / TASKS))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
        if table:
            rows = np.stack([table[c].to_numpy() for c in columns])
            yield pa.record_batch([table["block"].chunk(0)[:1], pa.array([rows.tobytes()])], ["block", "rows"])

    laid = counts.select(*[F.col(f"`{c}`").cast("bigint") for c in columns]).repartition(blocks, *columns[:-1])
    rows = (laid.sortWithinPartitions(*columns[:-1]).withColumn("block", F.spark_partition_id())
            .mapInArrow(pack, "block int, rows binary"))
    ranges = F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1), F.lit(trees)))
    return materialize(rows.withColumn("first_tree", ranges).repartition(max(TASKS, blocks))), trees, blocks


def _drawn(n: np.ndarray, seed: int, tree: int, block: int, shared: Sequence[int] = (1,)) -> np.ndarray:
    """How often the bootstrap sample of ``tree`` takes each of the rows that occur ``n`` times.
    Samples are drawn one from another, each shared by so many successive trees."""
    for trees in shared:
        n = np.random.default_rng([seed, tree // trees, block, *([trees] if trees > 1 else [])]).poisson(n)
    return n


def _purity(n: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return ((n * weights) ** 2).sum(axis=-1) / np.maximum((n * weights).sum(axis=-1), 1e-300)


def _summed(key: np.ndarray, n: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different values of ``key``, all under ``size``, in ascending order, each with the sum of
    its ``n``, which are whole numbers over 0."""
    if size <= 8 * len(key):
        sums = np.bincount(key, n, size)
        found = np.flatnonzero(sums)
        return found, sums[found]
    bits = int(n.max()).bit_length()
    if size.bit_length() + bits < 63:  # sorting numbers is faster than sorting their places
        both = np.sort(key << bits | n.astype(np.int64))
        key, n = both >> bits, (both & ((1 << bits) - 1)).astype(float)
    else:
        by = key.argsort()
        key, n = key[by], n[by]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    return key[first], np.add.reduceat(n, first)


@dataclass
class _Tree:
    child: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    rows: np.ndarray   # of each class in a node
    gains: np.ndarray  # by feature


def _grow(x: np.ndarray, label: np.ndarray, n: np.ndarray, weights: np.ndarray, m: int, max_depth: int, min_leaf: int,
          seed: Sequence[int], to_the_end: bool = False) -> _Tree:
    """One tree on the rows that the columns of ``x`` (codes by feature) stand for, ``n`` equal
    ones each. Every node tries ``m`` features; with ``to_the_end``, one that they can't split
    tries the others too, and splits that gain nothing yet are taken."""
    used, k = n > 0, len(weights)
    least, never = (-1.0, -2.0) if to_the_end else (0.0, 0.0)
    x, label, n = x[:, used], label[used], n[used].astype(float)
    at = np.zeros(len(n), np.int64)  # each row's place among the nodes that may be split
    nodes, end = np.array([0]), 1
    total = np.bincount(label, n, k)[None]
    parts, gains = [(nodes, nodes * 0, nodes * 0, nodes * 0)], np.zeros(len(x))
    rows = [total]
    for level in range(max_depth):
        order = np.random.default_rng([*seed, level, 1]).random((len(nodes), len(x))).argsort(axis=1)
        before = _purity(total, weights)
        gain, feature, cut, left = np.full(len(nodes), least), np.full(len(nodes), -1), np.zeros(len(nodes), np.int64), np.zeros_like(total)

        def search(tried: np.ndarray) -> None:
            for f in range(len(x)):
                own = np.flatnonzero(tried[at, f])
                if not len(own):
                    continue
                size = int(x[f].max()) + 1
                key, rows_of = _summed((at[own] * size + x[f, own]) * k + label[own], n[own], len(nodes) * size * k)
                code = key // k
                last = np.flatnonzero(np.append(code[1:] != code[:-1], True))  # of each node and code
                sums = np.stack([np.cumsum(rows_of * (key - code * k == c))[last] for c in range(k)], axis=1)
                code = code[last]
                node = code // size
                first = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
                base = np.zeros_like(sums[first])
                base[1:] = sums[first[1:] - 1]
                length = np.diff(np.append(first, len(node)))
                one = sums - np.repeat(base, length, axis=0)
                other = total[node] - one
                allowed = (one.sum(axis=1) >= min_leaf) & (other.sum(axis=1) >= max(min_leaf, 1))
                g = np.where(allowed, _purity(one, weights) + _purity(other, weights) - before[node], never)
                top = np.flatnonzero(g == np.repeat(np.maximum.reduceat(g, first), length))
                top = top[np.append(True, node[top[1:]] != node[top[:-1]])]
                top = top[g[top] > np.maximum(gain[node[top]], least or 1e-12 * before[node[top]])]
                at_node = node[top]
                gain[at_node], feature[at_node], cut[at_node], left[at_node] = g[top], f, code[top] % size, one[top]

        search(order < m)
        if to_the_end:
            search((order >= m) & (feature < 0)[:, None])
        done = np.flatnonzero(feature >= 0)
        if not len(done):
            break
        np.add.at(gains, feature[done], np.maximum(gain[done], 0))
        first_child = np.zeros(len(nodes), np.int64)
        first_child[done] = end + 2 * np.arange(len(done))
        parts.append((nodes[done], first_child[done], feature[done], cut[done]))
        both = np.stack([left[done], total[done] - left[done]], axis=1).reshape(-1, k)
        rows.append(both)
        mixed = (both.sum(axis=1) >= 2 * min_leaf) & ((both > 0).sum(axis=1) > 1)
        place = np.where(mixed, mixed.cumsum() - 1, -1)
        split = np.flatnonzero(first_child[at] > 0)
        old = at[split]
        new = place[first_child[old] - end + (x[feature[old], split] > cut[old])]
        split, at = split[new >= 0], new[new >= 0]
        x, label, n = x[:, split], label[split], n[split]
        nodes, total = end + np.flatnonzero(mixed), both[mixed]
        end += len(both)
        if not len(nodes):
            break
    child, feature, cut = np.zeros(end, np.int64), np.zeros(end, np.int64), np.zeros(end, np.int64)
    for at_nodes, *values in parts:
        child[at_nodes], feature[at_nodes], cut[at_nodes] = values
    return _Tree(child, feature, cut, np.concatenate(rows), gains)


def _grown_in_tasks(packed: DataFrame, trees: int, n_trees: int, n_codes: int, weights: np.ndarray, m: int, max_depth: int,
                    min_leaf: int, seed: int) -> _Tree:
    """All trees, each grown by a task from the only block, with the nodes numbered together."""
    def grow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, packed_rows, first in (r.values() for batch in batches for r in batch.to_pylist()):
            x = np.frombuffer(packed_rows, np.int64).reshape(n_codes + 2, -1)
            for tree in range(first, min(first + trees, n_trees)):
                t = _grow(x[:-2], x[-2], _drawn(x[-1], seed, tree, block), weights, m, max_depth, min_leaf, [seed, tree])
                yield pa.record_batch([pa.array([tree], pa.int32()), *[pa.array([v.tobytes()]) for v in vars(t).values()]],
                                      ["tree", *vars(t)])

    found = packed.mapInArrow(grow, "tree int, child binary, feature binary, cut binary, rows binary, gains binary").collect()
    grown, end = [], n_trees
    for r in sorted(found, key=lambda r: r.tree):
        child, feature, cut = (np.frombuffer(v, np.int64) for v in (r.child, r.feature, r.cut))
        grown.append((np.where(child > 0, child + end - 1, 0), feature, cut, np.frombuffer(r.rows).reshape(len(child), -1)))
        end += len(child) - 1
    together = [np.concatenate([*[v[:1] for v in values], *[v[1:] for v in values]]) for values in zip(*grown)]
    return _Tree(*together, np.stack([np.frombuffer(r.gains) for r in sorted(found, key=lambda r: r.tree)]))


def _best_splits(h: np.ndarray, sizes: Sequence[int], weights: np.ndarray, tried: np.ndarray, min_leaf: int) -> np.ndarray:
    """Per node of ``h`` (node, code, class): feature (-1: none), cut, weighted Gini gain, and
    the rows of each class in the node and in its first child."""
    total = h[:, :sizes[0]].sum(axis=1)
    purity = lambda n: _purity(n, weights)
    found = np.column_stack([np.full(len(h), -1.0), np.zeros(len(h)), np.zeros(len(h)), total, np.zeros_like(total)])
    before, each, start = purity(total), np.arange(len(h)), 0
    for f, size in enumerate(sizes):
        if size > 1:
            left = h[:, start:start + size - 1].cumsum(axis=1)
            right = total[:, None] - left
            allowed = tried[:, f, None] & (left.sum(axis=2) >= min_leaf) & (right.sum(axis=2) >= min_leaf)
            gain = np.where(allowed, purity(left) + purity(right) - before[:, None], 0.0)
            cut = gain.argmax(axis=1)
            gain = gain[each, cut]
            better = gain > np.maximum(found[:, 2], 1e-12 * before)
            found[better] = np.column_stack([np.full(len(h), f), cut, gain, total, left[each, cut]])[better]
        start += size
    return found


def fit_coded_forest(counts: DataFrame, codes: Sequence[str], label: str, n: str, weights: Sequence[float],
                     n_trees: int = 100, max_depth: int = 10, min_leaf: int = 1, seed: int = 42) -> CodedForest:
    """A forest of Gini trees that predicts ``label`` (0, 1, ...) from ``codes`` (from 0, taken
    as numbers), fitted on the rows that ``counts`` stands for, each row there for ``n`` equal
    ones. Every tree has its own bootstrap sample, every node tries the square root of the
    number of features, and any two codes can be split. ``weights`` has one weight per class;
    ``min_leaf`` counts rows."""
    columns, m = [*codes, label, n], math.ceil(math.sqrt(len(codes)))
    top = counts.agg(*[F.max(f"`{c}`") for c in codes]).first()
    if top[0] is None:
        raise ValueError("no rows to fit")
    packed, trees, blocks = _packed(counts, columns, n_trees)
    weights = np.asarray(weights, float)
    if blocks == 1:
        t = _grown_in_tasks(packed, trees, n_trees, len(codes), weights, m, max_depth, min_leaf, seed)
    else:
        t, _ = _grown_by_level(packed, trees, n_trees, [int(v) + 1 for v in top], weights, m, max_depth, min_leaf, seed)
    weighted = t.rows * weights
    shares = weighted / np.maximum(weighted.sum(axis=1, keepdims=True), 1e-300)
    return CodedForest(n_trees, max_depth, t.child, t.feature, t.cut, shares, mean_importances(t.gains))


def mean_importances(gains: np.ndarray) -> DenseVector:
    """Each feature's mean share in the gain of a tree, from gains by tree and feature."""
    total = (gains / np.maximum(gains.sum(axis=1, keepdims=True), 1e-300)).sum(axis=0)
    return Vectors.dense(total / (total.sum() or 1.0))


def _grown_by_level(packed: DataFrame, trees: int, n_trees: int, sizes: Sequence[int], weights: np.ndarray, m: int,
                    max_depth: int, min_leaf: int, seed: int, shared: Sequence[int] = (1,), small: int = 0) -> tuple[_Tree, set[int]]:
    """All trees, grown together level by level, and the nodes that stay whole since they have at
    most ``small`` different rows. With ``small``, nodes that the features tried can't split try
    all others too."""
    k, n_codes = len(weights), len(sizes)
    width, starts = sum(sizes), np.cumsum([0, *sizes[:-1]])[:, None]
    child, feature, cut = (np.zeros(n_trees, np.int64) for _ in range(3))
    rows, gains = np.zeros((n_trees, k)), np.zeros((n_trees, n_codes))
    growing = [np.array([t]) for t in range(n_trees)]  # nodes of each tree that may be split
    whole: set[int] = set()
    for level in range(max_depth):
        place = np.full(len(child), -1)
        for nodes in growing:
            place[nodes] = np.arange(len(nodes))
        open_nodes = [len(nodes) for nodes in growing]

        def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, packed_rows, first in (r.values() for batch in batches for r in batch.to_pylist()):
                x = np.frombuffer(packed_rows, np.int64).reshape(n_codes + 2, -1)
                for tree in range(first, min(first + trees, n_trees)):
                    if open_nodes[tree]:
                        drawn = _drawn(x[-1], seed, tree, block, shared)
                        at = place[_reached(child, feature, cut, tree, x, level)]
                        use = (drawn > 0) & (at >= 0)
                        key = (at[use] * width + starts + x[:n_codes, use]) * k + x[-2, use]
                        h = np.bincount(key.ravel(), np.tile(drawn[use], n_codes), open_nodes[tree] * width * k)
                        h = np.append(h, np.bincount(at[use], minlength=open_nodes[tree]))
                        yield pa.record_batch([pa.array([tree], pa.int32()), pa.array([h.tobytes()])], ["tree", "counts"])

        def split(table: pa.Table) -> pa.Table:
            tree = table["tree"][0].as_py()
            h = sum(np.frombuffer(c.as_buffer()) for c in table["counts"])
            h, different = h[:-open_nodes[tree]].reshape(-1, width, k), h[-open_nodes[tree]:]
            order = np.random.default_rng([seed, tree, level, 1]).random((len(h), n_codes)).argsort(axis=1)
            found = _best_splits(h, sizes, weights, order < m, min_leaf)
            if small:
                stuck = found[:, 0] < 0
                found[stuck] = _best_splits(h[stuck], sizes, weights, (order >= m)[stuck], min_leaf)
            found[different <= small, 0] = -2
            return pa.table({"tree": pa.array([tree], pa.int32()), "splits": pa.array([found.tobytes()])})

        splits = (packed.mapInArrow(count, "tree int, counts binary").groupBy("tree")
                  .applyInArrow(split, "tree int, splits binary").collect())
        growing, parents = [np.array([], int)] * n_trees, growing
        new_rows, end = [rows], len(child)
        child, feature, cut = child.copy(), feature.copy(), cut.copy()
        for tree, found in sorted((r.tree, np.frombuffer(r.splits).reshape(-1, 3 + 2 * k)) for r in splits):
            if level == 0:
                rows[tree] = found[0, 3:3 + k]
            whole.update(parents[tree][found[:, 0] == -2].tolist())
            done = found[:, 0] >= 0
            nodes, found = parents[tree][done], found[done]
            child[nodes] = end + 2 * np.arange(len(nodes))
            feature[nodes], cut[nodes] = found[:, 0], found[:, 1]
            np.add.at(gains[tree], feature[nodes], found[:, 2])
            both = np.stack([found[:, 3 + k:], found[:, 3:3 + k] - found[:, 3 + k:]], axis=1).reshape(-1, k)
            new_rows.append(both)
            mixed = (both.sum(axis=1) >= 2 * min_leaf) & ((both > 0).sum(axis=1) > 1)
            growing[tree] = end + np.flatnonzero(mixed)
            end += len(both)
        rows = np.concatenate(new_rows)
        child, feature, cut = (np.append(a, np.zeros(end - len(a), np.int64)) for a in (child, feature, cut))
        if not any(map(len, growing)):
            break
    return _Tree(child, feature, cut, rows, gains), whole
