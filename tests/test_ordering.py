"""Distributed ranks, folds, splits and quantiles against plain Python."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from quarry.operators.features import (extend_dictionary, first_seen_dictionary,
                                       sorted_dictionary, split_stratified, stratified_folds)
from quarry.operators.ordering import contiguous_folds, rank_within, with_row_number
from quarry.operators.stats import exact_quantiles, iqr_bounds, ordered_values


def skewed(spark, n=2003):
    # one hot group with a third of the rows, a NULL group and several small ones
    rows = []
    for i in range(n):
        g = "hot" if i % 3 == 0 else (None if i % 7 == 0 else f"g{i % 5}")
        rows.append((i, g, float((i * 7919) % 1000)))
    return spark.createDataFrame(rows, "id long, g string, v double")


def test_rank_within_groups_matches_sorting(spark):
    df = skewed(spark).repartition(5)
    got = rank_within(df, ["v", "id"], ["g"], name="r").collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append(r)
    for rows in by_group.values():
        rows.sort(key=lambda r: (r.v, r.id))
        assert [r.r for r in rows] == list(range(len(rows)))


def test_row_number_is_a_permutation_in_order(spark):
    df = skewed(spark).repartition(7)
    got = sorted(with_row_number(df, ["v", "id"]).collect(), key=lambda r: (r.v, r.id))
    assert [r.row_number for r in got] == list(range(1, len(got) + 1))


def test_contiguous_folds_sizes(spark):
    for n in (3, 10, 12, 1003):
        df = spark.range(n).withColumn("k", (F.col("id") * 37) % 101)
        got = sorted(contiguous_folds(df, ["k", "id"], 5).collect(), key=lambda r: (r.k, r.id))
        folds = [r.fold for r in got]
        assert folds == sorted(folds)
        q, rem = divmod(n, 5)
        sizes = [folds.count(f) for f in range(5)]
        assert sizes == [q + 1] * rem + [q] * (5 - rem)


def test_stratified_split_exact_share_and_repeatable(spark):
    df = skewed(spark)
    a = split_stratified(df.repartition(3), "g", 0.3, 42)
    b = split_stratified(df.repartition(11), "g", 0.3, 42)
    c = split_stratified(df, "g", 0.3, 7)
    key = lambda r: (r.id,)
    ra, rb, rc = (sorted(x.collect(), key=key) for x in (a, b, c))
    assert [r.is_test for r in ra] == [r.is_test for r in rb]
    assert [r.is_test for r in ra] != [r.is_test for r in rc]
    counts = {}
    for r in ra:
        n, t = counts.get(r.g, (0, 0))
        counts[r.g] = (n + 1, t + int(r.is_test))
    for n, t in counts.values():
        assert t == int(n * 0.3)
    assert len(ra) == df.count()


def test_stratified_folds_balanced(spark):
    df = skewed(spark)
    got = stratified_folds(df.repartition(4), "g", 5, 42).collect()
    per = {}
    for r in got:
        per.setdefault(r.g, []).append(r.fold)
    for folds in per.values():
        sizes = [folds.count(f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1


def test_dictionaries(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, "b"), (4, "c"), (5, None)], "id long, x string")
    first = {r.value: r.code for r in first_seen_dictionary(df, "x", "id").collect()}
    assert first == {"b": 1, "a": 2, "c": 3}
    srt = {r.value: r.code for r in sorted_dictionary(df, "x").collect()}
    assert srt == {"a": 0, "b": 1, "c": 2, None: 3}
    years = spark.createDataFrame([(y,) for y in ("10", "9")], "y string")
    num = {r.value: r.code for r in sorted_dictionary(years, "y", numeric=True).collect()}
    assert num == {"9": 0, "10": 1}


def test_extend_dictionary_appends_after_existing(spark):
    d = spark.createDataFrame([(2022, 0), (2023, 1)], "value bigint, code int")
    ext = {r.value: r.code for r in extend_dictionary(d, [2025, 2023, 2024]).collect()}
    assert ext == {2022: 0, 2023: 1, 2024: 2, 2025: 3}
    again = {r.value: r.code for r in extend_dictionary(
        extend_dictionary(d, [2025]), [2025]).collect()}
    assert again == {2022: 0, 2023: 1, 2025: 2}


def test_quantiles_interpolate_like_linear_rule(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "x double")
    row = iqr_bounds(df, "x").collect()[0]
    assert (row.q1, row.q3, row.iqr) == (1.75, 5.5, 3.75)
    rng = random.Random(3)
    values = [rng.uniform(0, 100) for _ in range(501)]
    big = spark.createDataFrame([(v,) for v in values], "x double").repartition(6)
    q = spark.range(1).select(exact_quantiles(big, "x", [0.1, 0.5, 0.9]).alias("q")).collect()[0].q
    s = sorted(values)
    for p, got in zip((0.1, 0.5, 0.9), q):
        pos = (len(s) - 1) * p
        lo, frac = int(pos), pos - int(pos)
        want = s[lo] + (s[min(lo + 1, len(s) - 1)] - s[lo]) * frac
        assert abs(got - want) < 1e-9


def test_ordered_values_without_a_sort(spark):
    rng = np.random.default_rng(5)
    values = np.concatenate([np.full(3000, 7.5), rng.lognormal(0, 6, 2000), -rng.lognormal(0, 6, 500), [-1.7e308, 1.7e308, 5e-324, 0.0]])
    rng.shuffle(values)
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,), (float("nan"),)], "x double").repartition(5)
    for buckets in (4, 4096):
        at = [0, 1, 499, 500, 1500, len(values) // 2, len(values) - 2, len(values) - 1]
        got = ordered_values(df, "x", at, buckets)
        assert [got[p] for p in at] == np.sort(values)[at].tolist()
    empty = spark.range(1).select(exact_quantiles(df.limit(0), "x", [0.5]).alias("q")).first().q
    assert empty.p0 is None
