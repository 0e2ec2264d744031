import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np

from quarry.llm.vector_codes import compress_vectors, nearest_entries, sequency_transform, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, parts=16, entries=64, rounds=2):
    """The same codes by comparing every part with every entry."""
    kept = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = -(-max(len(v) for _, v, _ in kept) // parts)
    cut = [[tuple((v + [0] * width * parts)[p * width:(p + 1) * width]) for p in range(parts)] for _, v, _ in kept]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for c in cut:
                members[nearest(c[p], book)[1]].append(c[p])
            for i, found in members.items():
                book[i] = tuple(sum(x) // len(found) for x in zip(*found))
    coded = [[nearest(c[p], books[p]) for p in range(parts)] for c in cut]
    label_error = Counter()
    for (_, _, label), code in zip(kept, coded):
        label_error[label] += sum(d for d, _ in code)
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return Counter((i, "".join(f"{e:02x}" for _, e in code), sum(d for d, _ in code), label_error[label], digest)
                   for (i, _, label), code in zip(kept, coded))


def test_matches_brute_force(spark, sf_small):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_small}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert Counter(tuple(r) for r in vector_codes(spark, sf_small).collect()) == expected(rows)


def test_odd_rows(spark, tmp_dir):
    rng = random.Random(5)
    rows = [(i, [rng.choice([-0.5, 0.25, 0.125]) for _ in range(35)], rng.choice([None, 1, 2])) for i in range(150)]
    rows += rows[:9] + [(7, [0.5] * 35, 1), (500, None, 1), (501, [0.5, None], 2), (502, [float("nan")] * 35, 1),
                        (503, [float("-inf")], None), (504, [], 3), (505, [0.25] * 3, 3)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_dir}/embeddings.parquet")
    assert Counter(tuple(r) for r in vector_codes(spark, tmp_dir).collect()) == expected(rows)


def test_few_or_no_rows_and_other_columns(spark):
    df = spark.createDataFrame([(2, [1.0, 2.0], 1), (None, [0.0, 0.5], 2)], SCHEMA).withColumnRenamed("label", "code")
    coded, books = compress_vectors(df, parts=2, entries=4)
    assert sorted((r.row.code, r.code, r.error) for r in coded.collect()) == [(1, "0000", 0), (2, "0101", 0)]
    assert books.tolist() == [[[256], [0]], [[512], [128]]]
    assert compress_vectors(df.limit(0))[0].count() == 0


def test_nearest_entries_with_ties_at_any_width():
    rng = np.random.RandomState(2)
    for width in (1, 2, 3, 5, 8, 13):
        parts, entries = rng.randint(-3, 4, (400, width)), rng.randint(-3, 4, (40, width))
        far = ((parts[:, None] - entries) ** 2).sum(axis=2)
        index, distance = nearest_entries(parts, entries)
        assert (index == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()
    changes = (np.diff(sequency_transform(16), axis=1) != 0).sum(axis=1)
    assert changes.tolist() == list(range(16))
