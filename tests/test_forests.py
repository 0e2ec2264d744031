"""The forest on coded features, on rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import forests
from quarry.operators.forests import fit_coded_forest
from quarry.plans import approvals as A


@pytest.fixture(scope="module")
def counts(spark):
    # class 1 where a >= 3 and b >= 2, else 0, with one row in ten of the other class; c says nothing
    rows = [(a, b, c, k, 9_000_000 if k == (a >= 3 and b >= 2) else 1_000_000)
            for a in range(6) for b in range(4) for c in range(3) for k in (0, 1)]
    return spark.createDataFrame(rows, "a int, b int, c int, label int, n bigint")


def test_forest_finds_the_rule_in_a_billion_counted_rows(counts):
    forest = fit_coded_forest(counts, ["a", "b", "c"], "label", "n", [1.0, 1.0], n_trees=15, max_depth=4, min_leaf=5)
    scored = forest.predict(counts.select("a", "b", "c").distinct(), ["a", "b", "c"]).collect()
    assert len(scored) == 72 and all(r.prediction == (r.a >= 3 and r.b >= 2) for r in scored)
    importance = forest.featureImportances.toArray()
    assert abs(importance.sum() - 1) < 1e-9 and importance[2] < 0.01 < min(importance[:2])


def test_forest_does_not_depend_on_partitions(counts):
    fit = lambda df: fit_coded_forest(df, ["a", "b", "c"], "label", "n", [1.0, 2.0], n_trees=5, max_depth=3)
    one, other = fit(counts.coalesce(1)), fit(counts.orderBy(F.desc("n")).repartition(5))
    assert np.array_equal(one.cut, other.cut) and np.array_equal(one.shares, other.shares)


def test_leaves_keep_their_least_size(spark):
    few = spark.createDataFrame([(0, 0, 3), (1, 1, 3)], "a int, label int, n bigint")
    assert not fit_coded_forest(few, ["a"], "label", "n", [1.0, 1.0], n_trees=5, min_leaf=20).child.any()


def test_equal_approvals_are_counted_and_scored_once(spark, sf_small):
    rows = A.prune_rare_ratings(spark, sf_small).select(*A.FEATURES, "filed_rating")
    copies = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(50)))).drop("copy")
    counts = A.count_rows(copies)
    assert counts.count() == rows.distinct().count() and counts.agg(F.sum("n_rows")).first()[0] == 50 * rows.count()
    model = A.fit_rating_model(counts, A.feature_dictionaries(rows), A.class_weights(rows, "filed_rating"), A.ForestSettings(n_trees=3))
    assert model.predict(copies).where("predicted_rating IS NOT NULL").count() == copies.count()


def test_trees_grow_within_one_job_however_deep(spark, counts):
    def jobs(depth):
        spark.sparkContext.setJobGroup(f"depth {depth}", "")
        fit_coded_forest(counts, ["a", "b", "c"], "label", "n", [1.0, 1.0], n_trees=5, max_depth=depth)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"depth {depth}"))
    assert jobs(2) == jobs(7)


def test_many_blocks_grow_the_same_kind_of_forest(counts, monkeypatch):
    monkeypatch.setattr(forests, "BLOCK_ROWS", 40)
    test_forest_finds_the_rule_in_a_billion_counted_rows(counts)


@pytest.mark.parametrize("size", [1_000, 1_000_000, 1 << 60])
def test_rows_are_added_up_alike_however_wide_the_keys(size):
    rng = np.random.default_rng(3)
    key, n = rng.integers(0, 500, 2_000) * (size // 1_000), rng.integers(1, 9, 2_000).astype(float)
    different, sums = forests._summed(key, n, size)
    assert np.array_equal(different, np.unique(key)) and sums.tolist() == [n[key == k].sum() for k in different]
