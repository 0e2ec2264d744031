"""Forests of fully grown trees that tell two classes apart, fitted on all rows.

Such trees have about as many nodes as rows, so they never reach the driver: a forest is a
table of tree parts, and a part's nodes are arrays in one row. If one block holds all different
rows, every tree is one part, grown by a task. Otherwise the top of each tree grows level by
level until a node has few enough different rows; these then meet in one task and grow on as a
part. A row to be scored follows, in each tree, the part whose region it lies in."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import forests
from quarry.operators.forests import _drawn, _grow, _grown_by_level, _packed, _reached, _Tree, mean_importances
from quarry.session import materialize

MAX_DEPTH = 200       # never met unless splits take single rows off
BINS = 256            # ranges in which values are told apart, if a feature has more of them
SCORED_ROWS = 50_000  # different rows that are scored at a time
PART = ("tree int, low binary, high binary, child binary, feature binary, cut binary, share binary, gains binary, "
        "depth int, trees int")
_ONE = 1 << 52        # shares are added up as whole numbers, so their order doesn't matter


def _value(feature: str) -> Column:
    """A feature as a number; a missing one counts as higher than all others."""
    return F.coalesce(F.col(f"`{feature}`").cast("double"), F.lit(float("inf")))


def _cuts(rows: DataFrame, features: Sequence[str], whole: Sequence[str]) -> list[np.ndarray]:
    """The values at which nodes can be split: between any two neighbouring values of a feature,
    or between quantiles if it has more than BINS values and isn't among ``whole``."""
    numbers = rows.select(*[F.col(f"`{f}`").cast("double").alias(f"x{i}") for i, f in enumerate(features)])
    n = numbers.agg(*[F.approx_count_distinct(c) for c in numbers.columns]).first()
    few = [c for c, f, different in zip(numbers.columns, features, n) if f in whole or different <= BINS]
    shares = [i / BINS for i in range(1, BINS)]
    found = numbers.agg(*[(F.collect_set(c) if c in few else F.percentile_approx(c, shares, 10_000)).alias(c)
                          for c in numbers.columns]).first()
    cuts = []
    for c in numbers.columns:
        values = np.unique(np.array(found[c] or [], float))
        cuts.append((values[1:] + values[:-1]) / 2 if c in few else values)
    return cuts


def _coded(rows: DataFrame, features: Sequence[str], label: str, cuts: list[np.ndarray]) -> DataFrame:
    """Different rows of codes and label, each with its number ``n``."""
    names = [*[f"x{i}" for i in range(len(features))], "label"]

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [pa.array(np.searchsorted(c, column.to_numpy(zero_copy_only=False))) for c, column in zip(cuts, batch.columns)]
            yield pa.record_batch([*codes, batch.columns[-1]], names)

    known = rows.where(F.col(f"`{label}`").isNotNull())
    values = known.select(*[_value(f).alias(n) for f, n in zip(features, names)], F.col(f"`{label}`").cast("bigint").alias("label"))
    return values.mapInArrow(code, ", ".join(f"{n} bigint" for n in names)).groupBy(*names).agg(F.count(F.lit(1)).alias("n"))


def _regions(top: _Tree, n_features: int, n_trees: int, cuts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Per node, the values above which and up to which its rows lie."""
    low, high = np.full((len(top.child), n_features), -np.inf), np.full((len(top.child), n_features), np.inf)
    for node in np.flatnonzero(top.child):
        first, f = top.child[node], top.feature[node]
        low[first:first + 2], high[first:first + 2] = low[node], high[node]
        high[first, f] = low[first + 1, f] = cuts[f][top.cut[node]]
    return low, high


@dataclass
class DeepForest:
    """The rows of ``parts`` hold the regions, nodes and gains of tree parts."""
    parts: DataFrame
    features: list[str]

    def save(self, path: str) -> None:
        self.parts.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, features: Sequence[str]) -> "DeepForest":
        return cls(spark.read.schema(PART).parquet(path), list(features))

    def importances(self) -> list[tuple[str, float]]:
        """Each feature's mean share in the Gini gain of a tree."""
        gains: dict[int, np.ndarray] = {}
        for r in self.parts.select("tree", "gains").orderBy("tree", "gains").toLocalIterator():
            gains[r.tree] = gains.get(r.tree, 0) + np.frombuffer(r.gains)
        return list(zip(self.features, map(float, mean_importances(np.stack(list(gains.values()))).toArray())))

    def predict(self, df: DataFrame, name: str = "prob_yes") -> DataFrame:
        """Add ``name``: the mean over all trees of the share of class 1. Rows with the same
        features are scored once."""
        keys = [f"__x{i}" for i in range(len(self.features))]
        keyed = df.withColumns({k: _value(f) for k, f in zip(keys, self.features)})
        different = materialize(keyed.select(*keys).distinct())
        blocks = max(1, math.ceil(different.count() / SCORED_ROWS))

        def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if batches := [b for b in batches if b.num_rows]:
                table = pa.Table.from_batches(batches)
                yield pa.record_batch([table["block"].chunk(0)[:1], pa.array([np.stack([table[k].to_numpy() for k in keys]).tobytes()])],
                                      ["block", "rows"])

        packed = materialize(different.repartition(blocks, *keys).sortWithinPartitions(*keys)
                             .withColumn("block", F.spark_partition_id()).mapInArrow(pack, "block int, rows binary"))

        def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, list] = {}
            full = lambda: pa.record_batch([pa.array([*sums], pa.int32()), *map(pa.array, zip(*[(x, s.tobytes()) for x, s in sums.values()]))],
                                           ["block", "rows", "sums"])
            for r in (r for batch in batches for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                x = np.frombuffer(r["rows"]).reshape(len(keys), -1)
                low, high, cut, share = (np.frombuffer(r[c]) for c in ("low", "high", "cut", "share"))
                child, feature = np.frombuffer(r["child"], np.int32), np.frombuffer(r["feature"], np.int8)
                inside = np.flatnonzero(((x > low[:, None]) & (x <= high[:, None])).all(axis=0))
                if r["block"] not in sums:
                    if len(sums) == 20:
                        yield full()
                        sums.clear()
                    sums[r["block"]] = [r["rows"], np.zeros(x.shape[1], np.int64)]
                reached = _reached(child, feature, cut, 0, x[:, inside], r["depth"])
                sums[r["block"]][1][inside] += np.rint(share[reached] * (_ONE / r["trees"])).astype(np.int64)
            if sums:
                yield full()

        def add(table: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(s.as_buffer(), np.int64) for s in table["sums"])
            x = np.frombuffer(table["rows"][0].as_buffer()).reshape(len(keys), -1)
            return pa.table([*map(pa.array, x), pa.array(np.round(total / _ONE, 12))], [*keys, name])

        tasks = F.lit(forests.TASKS)
        by_task = packed.withColumn("task", F.explode(F.sequence(F.lit(0), tasks - 1)))
        scored = (self.parts.withColumn("task", F.pmod("tree", tasks)).join(by_task, "task")
                  .mapInArrow(score, "block int, rows binary, sums binary").groupBy("block")
                  .applyInArrow(add, ", ".join(f"{c} double" for c in [*keys, name])))
        return keyed.join(scored, keys, "left").drop(*keys)


def fit_deep_forest(rows: DataFrame, features: Sequence[str], label: str, n_trees: int = 100, tried: int | None = None,
                    samples: Sequence[int] = (1,), seed: int = 42, whole: Sequence[str] = ()) -> DeepForest:
    """Gini trees that predict ``label`` (0 or 1), grown on all ``rows`` until no node can be
    split or has a depth of MAX_DEPTH. Every node tries ``tried`` features, by default the square root of
    their number, and the others only if these can't split it.

    Each tree has its own bootstrap sample. With ``samples`` (100, 1), it is drawn from a sample
    that 100 successive trees share; with (), trees grow on the rows themselves. See
    :func:`_cuts` for ``whole``."""
    m, weights, n = tried or math.ceil(math.sqrt(len(features))), np.ones(2), len(features)
    cuts = _cuts(rows, features, whole)
    counts = materialize(_coded(rows, features, label, cuts))
    if counts.isEmpty():
        raise ValueError("no rows to fit")
    packed, trees, blocks = _packed(counts, counts.columns, n_trees)

    def part(tree: int, t: _Tree, low: np.ndarray, high: np.ndarray, gains: np.ndarray) -> list[pa.Array]:
        """A part as one row: ``t`` with values in place of codes."""
        cut = np.zeros(len(t.child))
        for f in range(n):
            own = (t.child > 0) & (t.feature == f)
            cut[own] = cuts[f][t.cut[own]]
        share = t.rows[:, 1] / np.maximum(t.rows.sum(axis=1), 1)
        arrays = (low, high, t.child.astype(np.int32), t.feature.astype(np.int8), cut, share, gains)
        return [pa.array([tree], pa.int32()), *[pa.array([a.tobytes()]) for a in arrays],
                pa.array([MAX_DEPTH], pa.int32()), pa.array([n_trees], pa.int32())]

    names = [c.split()[0] for c in PART.split(", ")]
    if blocks == 1:
        def grow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, packed_rows, first in (r.values() for batch in batches for r in batch.to_pylist()):
                x = np.frombuffer(packed_rows, np.int64).reshape(n + 2, -1)
                for tree in range(first, min(first + trees, n_trees)):
                    t = _grow(x[:-2], x[-2], _drawn(x[-1], seed, tree, block, samples), weights, m, MAX_DEPTH, 1, [seed, tree], True)
                    yield pa.record_batch(part(tree, t, np.full(n, -np.inf), np.full(n, np.inf), t.gains), names)

        return DeepForest(packed.mapInArrow(grow, PART), list(features))

    top, small = _grown_by_level(packed, trees, n_trees, [len(c) + 1 for c in cuts], weights, m, MAX_DEPTH, 1, seed, samples,
                                 forests.BLOCK_ROWS)
    low, high = _regions(top, n, n_trees, cuts)

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, packed_rows, first in (r.values() for batch in batches for r in batch.to_pylist()):
            x = np.frombuffer(packed_rows, np.int64).reshape(n + 2, -1)
            for tree in range(first, min(first + trees, n_trees)):
                drawn = _drawn(x[-1], seed, tree, block, samples)
                at = _reached(top.child, top.feature, top.cut, tree, x, MAX_DEPTH)
                by = np.flatnonzero(drawn)[at[drawn > 0].argsort(kind="stable")]
                sent = np.vstack([x[:-1, by], drawn[by]]).astype(np.int32)
                starts = np.flatnonzero(np.append(True, at[by[1:]] != at[by[:-1]])) if len(by) else []
                for start, end in zip(starts, [*starts[1:], len(by)]):
                    own, node = sent[:, start:end], at[by[start]]
                    if node not in small:  # a leaf: only its classes matter
                        own = np.zeros((n + 2, 2), np.int32)
                        own[-2:] = [0, 1], np.bincount(sent[-2, start:end], sent[-1, start:end], 2)
                    yield pa.record_batch([pa.array([tree], pa.int32()), pa.array([node], pa.int64()), pa.array([own.tobytes()])],
                                          ["tree", "node", "rows"])

    def grow_on(table: pa.Table) -> pa.Table:
        tree, node = table["tree"][0].as_py(), table["node"][0].as_py()
        x = np.hstack([np.frombuffer(r.as_buffer(), np.int32).reshape(n + 2, -1) for r in table["rows"]]).astype(np.int64)
        x = x[:, np.lexsort(x)]
        t = _grow(x[:-2], x[-2], x[-1], weights, m, MAX_DEPTH, 1, [seed, tree, int(node)], True)
        return pa.table(part(tree, t, low[node], high[node], t.gains + top.gains[tree] * (node == first_leaf[tree])), names)

    first_leaf = []  # of each tree; its part has the gains of the top, too
    for node in range(n_trees):
        while top.child[node]:
            node = top.child[node]
        first_leaf.append(node)
    parts = packed.mapInArrow(route, "tree int, node bigint, rows binary").groupBy("tree", "node").applyInArrow(grow_on, PART)
    return DeepForest(parts, list(features))
