"""Queries without reference SQL, checked against brute-force computations or their laws."""

from __future__ import annotations

import json
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from quarry.operators.metrics import regression_metrics
from quarry.plans import listings as L
from quarry.plans import shortages as S


def test_correlations_equal_pandas(spark, sf_medium):
    clean = L.clean_listings(spark, sf_medium).toPandas()
    got = {(r.a, r.b): r.r for r in L.listing_correlations(spark, sf_medium).collect()}
    assert len(got) == len(L.CLEAN_COLUMNS) ** 2
    want = clean[L.CLEAN_COLUMNS].astype(float).corr()
    for (a, b), r in got.items():
        w = want.loc[a, b]
        if r is None:
            assert math.isnan(w) or clean[a].nunique() < 2 or clean[b].nunique() < 2
        else:
            assert abs(r - w) < 1e-9 and abs(r - got[(b, a)]) == 0


def test_approximate_quartiles_rank_error(spark, sf_medium):
    values = np.sort(pd.read_parquet(os.path.join(sf_medium, "listings.parquet")).price_per_sqft_usd.dropna())
    n = len(values)
    row = L.approx_price_quartiles(spark, sf_medium).collect()[0]
    for p, v in ((0.25, row.q1), (0.75, row.q3)):
        ranks = np.nonzero(values == v)[0]
        assert len(ranks) and min(abs(ranks - (n - 1) * p)) <= 0.01 * n


def test_standardized_training_rows(spark, sf_small):
    out = L.standardize_listing_features(spark, sf_small).filter(~F.col("is_test")).toPandas()
    for f in L.PURCHASE_FEATURES:
        if out[f].std(ddof=0) > 0:
            assert abs(out[f].mean()) < 1e-9 and abs(out[f].std(ddof=0) - 1) < 1e-9


def test_regression_metrics_match_numpy(spark, sf_small):
    pred = L.predict_listing_prices(spark, sf_small)
    pdf = pred.toPandas()
    row = regression_metrics(pred, "total_price", "predicted_price").collect()[0]
    err = pdf.total_price - pdf.predicted_price
    assert row.n_test == len(pdf)
    assert abs(row.mse - (err ** 2).mean()) <= 1e-9 * row.mse
    sst = ((pdf.total_price - pdf.total_price.mean()) ** 2).sum()
    assert abs(row.r2 - (1 - (err ** 2).sum() / sst)) < 1e-9


@pytest.fixture(scope="module")
def small_models(spark, sf_small):
    return L.ListingModels.from_listings(L.read_table(spark, sf_small, "listings"))


def test_bagging_and_vote_laws(small_models):
    bag = small_models.bagging(members=2).collect()
    assert {r.ensemble for r in bag} == {"trees", "logistic", "forests"}
    assert all(0.0 <= r.prob_yes <= 1.0 and r.predicted == int(r.prob_yes > 0.5) for r in bag)
    votes = small_models.voting(members=2).collect()
    n_test = small_models.test.count()
    assert len(votes) == n_test
    for r in votes:
        assert r.predicted == int(r.vote_trees + r.vote_logistic + r.vote_forests >= 2)


def test_shortage_dashboard_totals(spark, sf_small):
    table = S.clean_shortages(S.read_feed(spark, sf_small))
    dash = {(r.chart, r.category): r.shortages for r in S.dashboard(table).collect()}
    assert dash[("figure", "rows")] == table.count()
    assert sum(v for (c, _), v in dash.items() if c == "status") == table.count()
    presentations = dash[("figure", "presentations")]
    assert sum(v for (c, k), v in dash.items() if c == "figure" and k.startswith("latest ")) == presentations
