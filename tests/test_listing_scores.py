"""Stored listing models and the predictions made with them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import listing_scores as P
from quarry.plans import listings as L
from quarry.sources.tables import read_table
from tests.oracle import spark_rows


def test_scores_come_from_the_stored_models(spark, sf_small, tmp_dir, monkeypatch):
    first = P.score_upcoming_listings(spark, sf_small, tmp_dir)
    upcoming = read_table(spark, sf_small, "listings").where(P.is_upcoming())
    assert first.count() == upcoming.count() > 0
    assert first.where("prob_yes not between 0 and 1").isEmpty()
    monkeypatch.setattr(P, "clean", lambda listings: pytest.fail("a stored model was fitted again"))
    assert spark_rows(P.score_upcoming_listings(spark, sf_small, tmp_dir)) == spark_rows(first)
    # a listing's own values decide: unknown places and missing values give no prediction
    one = upcoming.where("size is not null and bath is not null and total_sqft is not null").limit(1)
    models = P.StoredListingModels.load(P.TableSet(spark, tmp_dir))
    odd = models.score(one.withColumn("location", F.lit("nowhere")).unionByName(one.withColumn("bath", F.lit(None).cast("double"))))
    assert [(r.prob_yes is None) for r in odd.collect()] == [True, True]
    assert odd.where("predicted_price is null").count() >= 1


def test_reports_use_a_stored_forest(spark, sf_small, tmp_dir, monkeypatch):
    fitted = spark_rows(L.fit_purchase_forest(spark, sf_small, tmp_dir))
    monkeypatch.setattr(L, "fit_forest", lambda *a: pytest.fail("a stored model was fitted again"))
    assert spark_rows(L.fit_purchase_forest(spark, sf_small, tmp_dir)) == fitted
    total = L.purchase_confusion_matrix(spark, sf_small, tmp_dir).agg(F.sum("n")).first()[0]
    assert total == len(fitted)
    assert abs(sum(r.importance for r in L.purchase_feature_importances(spark, sf_small, tmp_dir).collect()) - 1) < 1e-9


def test_trees_are_grown_on_a_bounded_sample(spark, sf_small):
    table = L.clean_listings(spark, sf_small)
    few = {r.ID for r in L.tree_rows(table, L.TREE_FEATURES, 50).collect()}
    more = {r.ID for r in L.tree_rows(table.repartition(7), L.TREE_FEATURES, 60).collect()}
    assert len(few) == 50 and few < more
    assert L.tree_rows(table, L.TREE_FEATURES).count() == table.count()
