import math
import random

import numpy as np

from quarry.llm.top_vectors import SlicedBlock, nearest_vectors, top_vectors

SCHEMA = "vec_id long, embedding array<float>, extra string"


def expected(rows, queries, k=10):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in queries & whole.keys():
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:k]
        out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scored)}
    return out


def test_matches_brute_force(spark, sf_medium):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf_medium}/embeddings.parquet").collect()]
    got = {tuple(r) for r in nearest_vectors(spark, sf_medium).collect()}
    assert got == expected(rows, {i for i, _ in rows if i % 100 == 0})


def test_odd_vectors_ties_and_many_blocks(spark):
    rng = random.Random(3)
    rows = [(i, [np.float32(rng.choice([-0.5, 0.25, rng.gauss(0, 0.3)])).item() for _ in range(5)], "x") for i in range(300)]
    rows += [(300 + i, [0.5, 0.5, 0.5, 0.5, 0.5], None) for i in range(30)]
    rows += [(400, None, "x"), (401, [0.1, None, 0.2, 0.0, 0.0], "x"), (402, [float("nan")] * 5, "x"),
             (403, [float("inf")] * 5, "x"), (None, [1.0] * 5, "x"), (404, [1.0, 1.0], "short"), (405, [0.0] * 5, "zero"), (406, [], "empty")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {tuple(r) for r in top_vectors(df, df.where("vec_id % 20 = 0 or vec_id >= 400"), block_rows=70, query_rows=9).collect()}
    assert got == expected([r[:2] for r in rows], {i for i in range(407) if i % 20 == 0 or i >= 400})
    assert top_vectors(df.limit(0), df.limit(0)).count() == 0


def test_block_of_equal_vectors():
    block = SlicedBlock(np.arange(100), np.full((100, 3), 7))
    ids, scores = block.best(0, np.array([1, -2, 3]), 4)
    assert ids.tolist() == [1, 2, 3, 4] and scores.tolist() == [14] * 4
