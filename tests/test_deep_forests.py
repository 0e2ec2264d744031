"""Fully grown forests, on rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators import forests
from quarry.operators.deep_forests import DeepForest, fit_deep_forest


@pytest.fixture(scope="module")
def rows(spark):
    # every tenth row has the answer of its own hash, so no rule explains all rows
    odd = F.pmod(F.xxhash64("id"), F.lit(10)) == 0
    rule = F.when(odd, F.pmod(F.xxhash64("id", F.lit(1)), F.lit(2))).otherwise(((F.col("a") > 90) & (F.col("b") > 60)).cast("int"))
    return (spark.range(30_000).withColumns({"a": (F.col("id") % 200).cast("double"), "b": F.floor(F.col("id") / 200).cast("double")})
            .withColumn("yes", rule)).persist()


@pytest.mark.parametrize("block_rows", [250_000, 4_000])
def test_a_tree_knows_every_row(rows, monkeypatch, block_rows):
    monkeypatch.setattr(forests, "BLOCK_ROWS", block_rows)
    tree = fit_deep_forest(rows, ["a", "b"], "yes", n_trees=1, tried=2, samples=())
    scored = tree.predict(rows)
    assert scored.count() == 30_000 and scored.where("abs(prob_yes - yes) > 0.01").isEmpty()


@pytest.mark.parametrize("block_rows", [250_000, 4_000])
def test_forest_finds_the_rule_and_can_be_stored(spark, rows, tmp_dir, monkeypatch, block_rows):
    monkeypatch.setattr(forests, "BLOCK_ROWS", block_rows)
    fit_deep_forest(rows, ["a", "b"], "yes", n_trees=20, samples=(10, 1)).save(f"{tmp_dir}/forest")
    forest = DeepForest.load(spark, f"{tmp_dir}/forest", ["a", "b"])
    scored = forest.predict(rows.select("a", "b", ((F.col("a") > 90) & (F.col("b") > 60)).cast("int").alias("rule")))
    assert scored.where("prob_yes not between 0 and 1").isEmpty()
    assert scored.where("(prob_yes > 0.5) != (rule = 1)").count() < 0.06 * 30_000
    assert abs(sum(v for _, v in forest.importances()) - 1) < 1e-9
    missing = forest.predict(spark.createDataFrame([(None, 100.0), (199.0, 100.0)], "a double, b double"))
    assert len({r.prob_yes for r in missing.collect()}) == 1
