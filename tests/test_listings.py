"""Listing cleaning and models, checked against direct computations in NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.models import fit_least_squares, fit_least_squares_leave_one_out
from quarry.operators.stats import filter_group_sigma
from quarry.plans import listings as L


@pytest.fixture(scope="module")
def models(spark, sf_medium):
    return L.ListingModels.from_listings(L.read_table(spark, sf_medium, "listings"))


def test_group_sigma_edges(spark):
    df = spark.createDataFrame([("a", 10.0), ("a", 20.0), ("b", 7.0), ("c", 5.0), ("c", 5.0)], "g string, x double")
    assert [tuple(r) for r in filter_group_sigma(df, "g", "x").collect()] == [("a", 20.0)]


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 3))
    x = np.column_stack([x, x[:, 0] + x[:, 1]])            # collinear: least-norm solution
    y = 3 + x @ np.array([1.0, -2.0, 0.5, 0.0]) + rng.normal(scale=0.1, size=300)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(v),) for r, v in zip(x, y)],
                               "a double, b double, c double, d double, y double")
    fit = fit_least_squares(df, ["a", "b", "c", "d"], "y")
    xc, yc = x - x.mean(0), y - y.mean()
    w = np.linalg.pinv(xc) @ yc
    assert np.allclose(fit.coefficients, w, atol=1e-8)
    assert abs(fit.intercept - (y.mean() - x.mean(0) @ w)) < 1e-8
    folds = df.withColumn("fold", (F.monotonically_increasing_id() % 3).cast("int"))
    pdf = folds.toPandas()
    for f, sub_fit in fit_least_squares_leave_one_out(folds, ["a", "b", "c"], "y", "fold").items():
        tr = pdf[pdf.fold != f]
        xa = tr[["a", "b", "c"]].to_numpy()
        w2 = np.linalg.lstsq(np.column_stack([xa, np.ones(len(xa))]), tr.y.to_numpy(), rcond=None)[0]
        assert np.allclose(sub_fit.coefficients, w2[:3], atol=1e-8)


def test_split_is_a_function_of_id(spark, sf_medium):
    s1 = {r.ID: r.is_test for r in L.split_listings(spark, sf_medium).collect()}
    clean = L.clean_listings(spark, sf_medium)
    part = L.with_split(clean.filter(F.col("ID") % 2 == 0).repartition(3))
    for r in part.collect():
        assert s1[r.ID] == r.is_test
    n = len(s1)
    assert abs(sum(s1.values()) - 0.2 * n) <= max(2, 2 * n ** 0.5)


def test_logistic_matches_newton(models):
    train = models.train.select(*L.PURCHASE_FEATURES, "buying_decision").toPandas()
    x = np.column_stack([train[L.PURCHASE_FEATURES].to_numpy(float), np.ones(len(train))])
    y = np.where(train.buying_decision == 1, 1.0, -1.0)
    w = np.zeros(x.shape[1])
    reg = np.ones(x.shape[1]); reg[-1] = 0.0
    for _ in range(100):
        m = y * (x @ w)
        p = 1 / (1 + np.exp(m))
        grad = reg * w - x.T @ (y * p)
        hess = np.diag(reg) + (x * (p * (1 - p))[:, None]).T @ x
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    model = models.logistic()
    got = np.append(np.asarray(model.coefficients, dtype=float), model.intercept)
    assert np.allclose(got, w, rtol=1e-8, atol=1e-12)


def test_svm_reaches_the_minimum(models):
    scaled = models.scaled().filter(~F.col("is_test")).select(*L.PURCHASE_FEATURES, "buying_decision").toPandas()
    x = scaled[L.PURCHASE_FEATURES].to_numpy(float)
    y = np.where(scaled.buying_decision == 1, 1.0, -1.0)
    n = len(y)
    c = np.where(y > 0, n / (2 * (y > 0).sum()), n / (2 * (y < 0).sum()))

    def objective(w, b):
        return 0.5 * w @ w + (c * np.maximum(0, 1 - y * (x @ w + b))).sum()

    # dual coordinate descent with the bias as a unit constant feature
    xa = np.column_stack([x, np.ones(n)])
    alpha, w, q = np.zeros(n), np.zeros(xa.shape[1]), (xa * xa).sum(1)
    rng = np.random.default_rng(1)
    for _ in range(300):
        for i in rng.permutation(n):
            g = y[i] * (xa[i] @ w) - 1
            new = min(max(alpha[i] - g / q[i], 0.0), c[i])
            w += (new - alpha[i]) * y[i] * xa[i]
            alpha[i] = new
    svm = models.svm()
    coef = np.asarray(svm.coefficients, dtype=float)
    got = objective(coef, svm.intercept)
    assert got <= objective(w[:-1], w[-1]) * (1 + 1e-9)
    # convex with a unique minimizer: no direction, however small, lowers the objective
    for scale in (1e-6, 1e-4, 1e-2):
        for _ in range(100):
            step = rng.normal(size=7)
            step *= scale / np.linalg.norm(step)
            assert objective(coef + step[:6], svm.intercept + step[6]) >= got * (1 - 1e-12)


def test_naive_bayes_matches_numpy(models):
    params = {(r.label, r.feature): r for r in models.nb_params().collect()}
    train = models.train.select(*L.PURCHASE_FEATURES, "buying_decision").toPandas()
    eps = 1e-9 * train[L.PURCHASE_FEATURES].var(ddof=0).max()
    for label, sub in train.groupby("buying_decision"):
        for f in L.PURCHASE_FEATURES:
            p = params[(label, f)]
            assert abs(p.prior - len(sub) / len(train)) < 1e-12
            assert abs(p.mean - sub[f].mean()) < 1e-9 * max(1, abs(sub[f].mean()))
            assert abs(p.variance - (sub[f].var(ddof=0) + eps)) < 1e-9 * max(1, sub[f].var(ddof=0))


def test_forest_and_tree_beat_chance(models):
    forest = models.forest_predictions()
    acc = forest.agg(F.avg((F.col("predicted") == F.col("buying_decision")).cast("double"))).collect()[0][0]
    assert acc > 0.55
    tree = models.tree_predictions()
    acc_t = tree.agg(F.avg((F.col("predicted") == F.col("buying_decision")).cast("double"))).collect()[0][0]
    assert acc_t > 0.5
    imp = models.forest_importances()
    assert [n for n, _ in imp] == L.TREE_FEATURES and abs(sum(v for _, v in imp) - 1) < 1e-9


def test_cross_validated_r2_matches_direct(spark, sf_medium):
    clean = L.clean_listings(spark, sf_medium)
    got = {r.fold: r.r2 for r in L.cross_validated_r2(clean).collect()}
    folds = L.ordered_folds(clean, ["location", "ID"], 5).toPandas()
    for f in range(5):
        tr, te = folds[folds.fold != f], folds[folds.fold == f]
        xa = np.column_stack([tr[L.BASE].to_numpy(float), np.ones(len(tr))])
        w = np.linalg.lstsq(xa, tr.total_price.to_numpy(), rcond=None)[0]
        pred = np.column_stack([te[L.BASE].to_numpy(float), np.ones(len(te))]) @ w
        sse = ((te.total_price - pred) ** 2).sum()
        sst = ((te.total_price - te.total_price.mean()) ** 2).sum()
        assert abs(got[f] - (1 - sse / sst)) < 1e-6


def test_feature_selection_scores_like_the_fitted_models(spark, sf_small):
    table = L.clean(L.read_table(spark, sf_small, "listings")).table
    folds = L.ordered_folds(table, ["location", "ID"], 5)
    scores = L.FoldMoments.of(folds, L.PRICE_CANDIDATES, "total_price", "fold").r2(L.BASE)
    fitted = [r.r2 for r in L.cross_validated_r2(table).orderBy("fold").collect() if r.r2 is not None]
    assert scores == pytest.approx(fitted, rel=1e-6)
    steps = L.forward_selection(table)
    assert sorted(s[1] for s in steps) == sorted(L.PRICE_CANDIDATES)
    best = max(steps, key=lambda s: s[2])
    assert [s[4] for s in steps] == [s[0] <= best[0] for s in steps]


def test_comparison_of_all_models(spark, sf_small):
    small = L.ListingModels.from_listings(L.read_table(spark, sf_small, "listings"))
    rows = {r.model: r for r in small.comparison(members=1).collect()}
    assert rows.keys() == {"logistic", "svm", "naive_bayes", "tree", "forest", "voting"}
    assert {r.n_test for r in rows.values()} == {small.test.count()}
    nb = small.nb_predictions().agg(F.avg((F.col("predicted") == F.col("buying_decision")).cast("double"))).first()[0]
    assert abs(rows["naive_bayes"].accuracy - nb) < 1e-12
    votes = small.voting(1).where("predicted != CAST(vote_trees + vote_logistic + vote_forests >= 2 AS INT)")
    assert votes.isEmpty()
