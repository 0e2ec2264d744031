"""Approval ratings and the rating forest."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.plans import approvals as A
from tests.oracle import spark_rows


def approvals_frame(spark, rows):
    # approval rows made up for the test
    schema = ("Appl_No string, Applicant string, Therapeutic_Class string, Type string, "
              "SubmissionType string, Sub_Class string, Year bigint, Days double")
    return spark.createDataFrame(rows, schema)


def test_rating_thresholds(spark):
    days = [39.0, 40.0, 100.0, 101.0, 220.0, None]   # group mean of the non-NULL values is 100
    rows = [(str(i), "X", "C", "NDA", "ORIG", "S", 2020, d) for i, d in enumerate(days)]
    rows.append(("9", "X", "C", None, "ORIG", "S", 2020, 10.0))   # NULL key part gives medium
    got = {r.Appl_No: r.filed_rating for r in A.rate_speed(approvals_frame(spark, rows)).collect()}
    assert [got[str(i)] for i in range(6)] == ["high", "medium", "medium", "low", "low", "medium"]
    assert got["9"] == "medium"


def test_prune_keeps_repeated_ratings(spark):
    rows = [("1", "X", "C", "NDA", "ORIG", "S", 2020, 10.0), ("2", "X", "C", "NDA", "ORIG", "S", 2020, 200.0),
            ("3", "X", "C", "NDA", "ORIG", "S", 2020, 200.0), ("4", "X", "C", "NDA", "ORIG", "S", 2020, 200.0)]
    rated = A.rate_speed(approvals_frame(spark, rows))
    counts = {r.filed_rating: r["count"] for r in rated.groupBy("filed_rating").count().collect()}
    pruned = A.prune_rare(rated)
    assert pruned.count() == sum(n for n in counts.values() if n >= 2)


def test_split_and_weights_laws(spark, sf_small):
    split = A.split_approvals_stratified(spark, sf_small)
    pruned = A.prune_rare_ratings(spark, sf_small)
    assert split.count() == pruned.count()
    per = split.groupBy("filed_rating").agg(F.count(F.lit(1)).alias("n"),
                                            F.sum(F.col("is_test").cast("int")).alias("t")).collect()
    for r in per:
        assert abs(r.t - 0.3 * r.n) <= max(2, 2 * r.n ** 0.5)
    w = A.balanced_class_weights(spark, sf_small).collect()
    assert abs(sum(r.n_rows * r.weight for r in w) - pruned.count()) < 1e-6


def test_forest_importances_and_holdout(spark, sf_small):
    wf = A.prepare(A.read_table(spark, sf_small, "approvals"))
    settings = A.ForestSettings(n_trees=20)
    model, pred = A.holdout_predictions(wf, settings)
    imp = A.importances(model.model, A.FEATURES)
    assert abs(sum(v for _, v in imp) - 1) < 1e-9 and all(v >= 0 for _, v in imp)
    acc = A.accuracy(pred, "filed_rating", "predicted_rating").collect()[0].accuracy
    shares = pred.groupBy("filed_rating").count().collect()
    assert acc > max(r["count"] for r in shares) / sum(r["count"] for r in shares)
    report = {r.label: r for r in A.classification_report(pred, "filed_rating", "predicted_rating").collect()}
    cm = A.confusion_matrix(pred, "filed_rating", "predicted_rating").collect()
    total = sum(r.n for r in cm)
    assert total == pred.count() == report["accuracy"].support
    assert abs(sum(r.n for r in cm if r.actual == r.predicted) / total - report["accuracy"].f1) < 1e-12


def test_forecast_scores_future_years(spark, sf_small):
    fc = A.forecast(A.read_table(spark, sf_small, "approvals"), [2025, 2026],
                    A.ForestSettings(n_trees=10), with_cv=False)
    out = fc.predictions
    grid = A.future_scenario_grid(spark, sf_small, [2025, 2026])
    assert out.count() == grid.count()
    assert {r.predicted_rating for r in out.collect()} <= {"high", "medium", "low"}
    unseen = A.unseen_future_labels(spark, sf_small, [2025, 2026]).collect()
    assert {(r.feature, r.value) for r in unseen} == {("Year", "2025"), ("Year", "2026")}


def test_forecast_report_joins_holdout_and_folds(spark):
    pred = spark.createDataFrame([("high", "high"), ("high", "low"), ("low", "low"), ("low", "low")], "actual string, predicted string")
    folds = spark.createDataFrame([(0, 3, 0.5), (1, 2, 1.0)], "fold int, n_test bigint, accuracy double")
    rows = {(r.part, r.label): r for r in A.forecast_report(A.classification_report(pred, "actual", "predicted"), folds).collect()}
    assert len(rows) == 9 and rows["holdout", "all"].accuracy == 0.75 and rows["holdout", "all"].f1 is None
    assert rows["holdout", "high"].recall == 0.5 and rows["holdout", "high"].accuracy is None
    assert rows["folds", "1"].support == 2 and rows["folds", "mean"].accuracy == 0.75
    assert rows["folds", "deviation"].accuracy == 0.25 and rows["folds", "mean"].support is None


def test_folds_cover_all_rows(spark, sf_small):
    pruned = A.prune_rare_ratings(spark, sf_small)
    folds = A.cross_validate(pruned, A.feature_dictionaries(pruned), k=3, settings=A.ForestSettings(n_trees=3)).collect()
    assert [r.fold for r in folds] == [0, 1, 2] and sum(r.n_test for r in folds) == pruned.count()
    assert all(0 < r.accuracy <= 1 for r in folds)


def test_holdout_outcomes_count_every_prediction(spark, sf_small):
    wf, settings = A.prepare(A.read_table(spark, sf_small, "approvals")), A.ForestSettings(n_trees=3)
    _, pred = A.holdout_predictions(wf, settings)
    _, outcomes = A.holdout_outcomes(wf, settings)
    by = ["filed_rating", "predicted_rating"]
    assert spark_rows(outcomes) == spark_rows(pred.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows")))


def test_equal_approvals_of_several_folds_are_fitted_as_one(spark, monkeypatch):
    # 40 equal approvals of each of two classes, made up for the test
    rows = [(str(i), "X", f"C{i % 2}", "NDA", "ORIG", "S", 2020, 10.0 + 200 * (i % 2)) for i in range(80)]
    fitted, fit = [], A.fit_rating_model
    monkeypatch.setattr(A, "fit_rating_model", lambda counts, *a: fitted.append([r.n_rows for r in counts.collect()]) or fit(counts, *a))
    A.cross_validate(A.prune_rare(A.rate_speed(approvals_frame(spark, rows))), settings=A.ForestSettings(n_trees=2))
    assert fitted == [[32, 32]] * 5
