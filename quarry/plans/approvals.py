"""Approval speed: rate past submissions and forecast the rating of future filings.

Each approval is rated against the mean approval time of its (type, submission type,
sub class) group: ``high`` (fast) when more than 60 days under the mean, ``low`` (slow)
when over it, else ``medium``. A class-weighted random forest on therapeutic class,
type, submission type, sub class and year learns the rating; it is evaluated on a
stratified 30% hold-out and five stratified folds, then scores every observed
combination of the text features for future years.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.features import (class_weights, encode_with, extend_dictionary,
                                       shuffled_within, sorted_dictionary, stratified_folds)
from quarry.operators.forests import CodedForest, fit_coded_forest
from quarry.operators.metrics import accuracy, classification_report, confusion_matrix
from quarry.operators.models import importances, run_parallel
from quarry.operators.ordering import rank_within, stratified_systematic
from quarry.operators.relational import drop_rare_classes, scenario_grid
from quarry.operators.stats import rate_against_group, with_group_mean, rate_against_mean
from quarry.session import materialize, scratch_path
from quarry.sources.files import write_csv
from quarry.sources.stored import StoredTable
from quarry.sources.table_set import TableSet
from quarry.sources.tables import read_table

GROUP_KEY = ["Type", "SubmissionType", "Sub_Class"]
TEXT_FEATURES = ["Therapeutic_Class", "Type", "SubmissionType", "Sub_Class"]
FEATURES = [*TEXT_FEATURES, "Year"]
RATINGS = ["high", "low", "medium"]
FUTURE_YEARS = (2025,)
SEED = 42


@dataclass
class ForestSettings:
    """The rating forest: 200 trees of depth at most 10, at least 5 rows per leaf,
    class-balanced weights, seed 42. With that leaf size, no node of under 10 rows can
    split."""
    n_trees: int = 200
    max_depth: int = 10
    min_leaf: int = 5
    seed: int = SEED


# ---------------------------------------------------------------------------------------
# Ratings
# ---------------------------------------------------------------------------------------
def rate_speed(approvals: DataFrame) -> DataFrame:
    rated = rate_against_group(approvals, GROUP_KEY, "Days", below=60, above=0,
                               mean_name="group_mean_days", name="filed_rating")
    return rated.select("Appl_No", "Therapeutic_Class", "Type", "SubmissionType", "Sub_Class",
                        "Year", "Days", "group_mean_days", "filed_rating")


def rate_speed_by_year(approvals: DataFrame, band: float = 15) -> DataFrame:
    m = with_group_mean(approvals, ["Year"], "Days", "year_mean_days")
    return m.select("Appl_No", "Year", "Days", "year_mean_days",
                    rate_against_mean(F.col("Days"), F.col("year_mean_days"), band, band)
                    .alias("filed_rating"))


def prune_rare(rated: DataFrame) -> DataFrame:
    return drop_rare_classes(rated, "filed_rating", 2)


def days_stats(approvals: DataFrame) -> DataFrame:
    keyed = approvals.dropna(subset=GROUP_KEY)
    return keyed.groupBy(*GROUP_KEY).agg(F.count("Days").alias("n_days"),
                                         F.avg("Days").alias("mean_days"),
                                         F.stddev_pop("Days").alias("sd_days"))


def days_by_class_year(approvals: DataFrame) -> DataFrame:
    return approvals.groupBy("Therapeutic_Class", "Year").agg(
        F.count(F.lit(1)).alias("submissions"), F.avg("Days").alias("mean_days"))


# ---------------------------------------------------------------------------------------
# Encoding
# ---------------------------------------------------------------------------------------
def feature_dictionaries(rows: DataFrame) -> dict[str, DataFrame]:
    """Per feature, codes from 0 in ascending order (text by code point, Year
    numerically), NULL last. All five dictionaries come from one distributed sort of
    the distinct (feature, value) pairs, materialized once because every fit and
    prediction joins them."""
    parts = [rows.select(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value"),
                         (F.col(f).cast("double") if f == "Year" else F.lit(None).cast("double")).alias("num"))
             for f in FEATURES]
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    values = values.distinct()
    ranked = rank_within(values, [F.col("value").isNull(), "num", "value"], ["feature"], name="code")
    long = materialize(ranked.select("feature", "value", F.col("code").cast("int")))
    out = {}
    for f in FEATURES:
        kind = "bigint" if f == "Year" else "string"
        out[f] = long.filter(F.col("feature") == f).select(F.col("value").cast(kind).alias("value"), "code")
    return out


def dictionaries_long(dicts: dict[str, DataFrame]) -> DataFrame:
    parts = [d.select(F.lit(f).alias("feature"), F.col("value").cast("string").alias("value"),
                      F.col("code").cast("int").alias("code")) for f, d in dicts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def encode_features(df: DataFrame, dicts: dict[str, DataFrame]) -> DataFrame:
    """``df`` with the code of every feature; codes that it has already stay."""
    for f in FEATURES:
        if f"{f}_code" not in df.columns:
            df = encode_with(df, f, dicts[f], f"{f}_code")
    return df


def label_codes() -> dict[str, int]:
    return {r: i for i, r in enumerate(sorted(RATINGS))}


def with_label_code(df: DataFrame) -> DataFrame:
    codes = label_codes()
    expr = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(float(v)))])
    return df.withColumn("label", F.try_element_at(expr, F.col("filed_rating")))


def rating_of_prediction(col: str = "prediction") -> F.Column:
    names = sorted(RATINGS)
    expr = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(float(i)), F.lit(n))])
    return F.try_element_at(expr, F.col(col))


# ---------------------------------------------------------------------------------------
# The rating model
# ---------------------------------------------------------------------------------------
def count_rows(rows: DataFrame, *by: str) -> DataFrame:
    """The different rows of features and rating (and ``by``), each with how often it occurs:
    all that fitting and scoring need, and few rows however many approvals there are."""
    return rows.groupBy(*FEATURES, "filed_rating", *by).agg(F.count(F.lit(1)).alias("n_rows"))


@dataclass
class RatingModel:
    model: CodedForest
    dicts: dict[str, DataFrame]

    def score(self, rows: DataFrame) -> DataFrame:
        """Each of ``rows``, such as those of :func:`count_rows`, with its ``predicted_rating``."""
        scored = self.model.predict(encode_features(rows, self.dicts), [f"{f}_code" for f in FEATURES])
        return scored.withColumn("predicted_rating", rating_of_prediction())

    def predict(self, df: DataFrame) -> DataFrame:
        """``df`` with its ``predicted_rating``; rows with the same features are scored once."""
        scored = self.score(df.select(*FEATURES).distinct()).select(*[F.col(f).alias(f"__{f}") for f in FEATURES],
                                                                    "predicted_rating")
        same = reduce(Column.__and__, [df[f].eqNullSafe(scored[f"__{f}"]) for f in FEATURES])
        return df.join(scored, same, "left").drop(*[f"__{f}" for f in FEATURES])


def fit_rating_model(counts: DataFrame, dicts: dict[str, DataFrame], weights: DataFrame,
                     settings: ForestSettings = ForestSettings()) -> RatingModel:
    """Fit the weighted forest on the encoded features of the approvals in ``counts`` (see
    :func:`count_rows`). Every code boundary is a split candidate."""
    by_rating = {r.filed_rating: r.weight for r in weights.collect()}
    data = with_label_code(encode_features(counts, dicts)).where("label IS NOT NULL")
    return RatingModel(fit_coded_forest(
        data, [f"{f}_code" for f in FEATURES], "label", "n_rows", [by_rating.get(r, 0.0) for r in label_codes()],
        settings.n_trees, settings.max_depth, settings.min_leaf, settings.seed), dicts)


@dataclass
class RatingWorkflow:
    """The prepared inputs shared by the rating jobs, built on first use: the rated approvals
    are shuffled once, for the hold-out and the folds, and counted once."""
    pruned: DataFrame
    shuffled: DataFrame
    test_share: float
    k: int = 5

    @property
    def split(self) -> DataFrame:
        return self.shuffled.withColumn("is_test", stratified_systematic(F.col("place"), self.test_share)).drop("place")

    @cached_property
    def _counted(self) -> DataFrame:
        sides = self.shuffled.withColumns({"is_test": stratified_systematic(F.col("place"), self.test_share),
                                           "fold": F.pmod("place", F.lit(self.k)).cast("int")})
        return materialize(count_rows(sides, "is_test", "fold"))

    @cached_property
    def dicts(self) -> dict[str, DataFrame]:
        return feature_dictionaries(self._counted)

    @cached_property
    def counts(self) -> DataFrame:
        """The different rows by side and fold, with their codes (see :func:`count_rows`)."""
        return materialize(encode_features(self._counted, self.dicts))

    @cached_property
    def weights(self) -> DataFrame:
        return class_weights(self.counts, "filed_rating", "n_rows")

    @property
    def train(self) -> DataFrame:
        return self.split.filter(~F.col("is_test")).drop("is_test")

    @property
    def test(self) -> DataFrame:
        return self.split.filter(F.col("is_test")).drop("is_test")


def prepare(approvals: DataFrame, test: float = 0.3, seed: int = SEED) -> RatingWorkflow:
    pruned = prune_rare(rate_speed(approvals))
    rows = pruned.select(*FEATURES, "Days", "filed_rating")
    return RatingWorkflow(pruned, shuffled_within(rows, "filed_rating", seed), test)


def fit_on_training(wf: RatingWorkflow, settings: ForestSettings = ForestSettings()) -> RatingModel:
    """The forest fitted on all approvals outside the hold-out."""
    train = wf.counts.where(~F.col("is_test")).groupBy(*FEATURES, *[f"{f}_code" for f in FEATURES], "filed_rating")
    return fit_rating_model(train.agg(F.sum("n_rows").alias("n_rows")), wf.dicts, wf.weights, settings)


def holdout_predictions(wf: RatingWorkflow, settings: ForestSettings = ForestSettings()) -> tuple[RatingModel, DataFrame]:
    """The forest and each hold-out approval with its prediction."""
    model = fit_on_training(wf, settings)
    return model, model.predict(wf.test)


def holdout_outcomes(wf: RatingWorkflow, settings: ForestSettings = ForestSettings()) -> tuple[RatingModel, DataFrame]:
    """The forest and how many hold-out approvals (``n_rows``) have each rating and prediction."""
    model = fit_on_training(wf, settings)
    scored = model.score(wf.counts.where("is_test"))
    return model, materialize(scored.groupBy("filed_rating", "predicted_rating").agg(F.sum("n_rows").alias("n_rows")))


def cross_validate(pruned: DataFrame, dicts: dict[str, DataFrame] | None = None, k: int = 5, seed: int = SEED,
                   settings: ForestSettings = ForestSettings(), max_workers: int = 3) -> DataFrame:
    """Accuracy on each of ``k`` stratified shuffled folds; the forest of fold f is
    fitted on the other folds with balanced weights computed from them."""
    rows = pruned.select(*FEATURES, "Days", "filed_rating")
    counts = materialize(count_rows(stratified_folds(rows, "filed_rating", k, seed), "fold"))
    dicts = dicts or feature_dictionaries(counts)
    return fold_accuracies(materialize(encode_features(counts, dicts)), dicts, k, settings, max_workers)


def fold_accuracies(counts: DataFrame, dicts: dict[str, DataFrame], k: int = 5, settings: ForestSettings = ForestSettings(),
                    max_workers: int = 3) -> DataFrame:
    """:func:`cross_validate` on rows that are counted by ``fold`` and coded."""
    columns = [*FEATURES, *[f"{f}_code" for f in FEATURES], "filed_rating"]

    def one(f: int):
        train = counts.filter(F.col("fold") != f).groupBy(*columns).agg(F.sum("n_rows").alias("n_rows"))
        model = fit_rating_model(train, dicts, class_weights(train, "filed_rating", "n_rows"), settings)
        scored = model.score(counts.filter(F.col("fold") == f))
        acc = accuracy(scored, "filed_rating", "predicted_rating", "n_rows").collect()[0]
        return (f, int(acc["n_test"]), float(acc["accuracy"]) if acc["accuracy"] is not None else None)

    results = run_parallel([lambda f=f: one(f) for f in range(k)], max_workers)
    return counts.sparkSession.createDataFrame(results, "fold int, n_test bigint, accuracy double")


@dataclass
class Forecast:
    predictions: DataFrame
    report: DataFrame
    confusion: DataFrame
    folds: DataFrame | None
    importances: list


def forecast(approvals: DataFrame, years: Sequence[int] = FUTURE_YEARS,
             settings: ForestSettings = ForestSettings(), with_cv: bool = True) -> Forecast:
    """Rate, prune, encode, split, fit, evaluate, then score every observed combination
    of the text features for each future year. Future years get codes after the known
    ones."""
    wf = prepare(approvals)
    model, pred = holdout_outcomes(wf, settings)
    report = classification_report(pred, "filed_rating", "predicted_rating", times="n_rows")
    cm = confusion_matrix(pred, "filed_rating", "predicted_rating", times="n_rows")
    folds = fold_accuracies(wf.counts, wf.dicts, wf.k, settings) if with_cv else None
    grid = scenario_grid(wf.counts, TEXT_FEATURES, years)
    future = RatingModel(model.model, {**wf.dicts, "Year": extend_dictionary(wf.dicts["Year"], years)})
    scored = materialize(future.predict(grid).select(*TEXT_FEATURES, "Year", "predicted_rating"))
    return Forecast(scored, report, cm, folds, importances(model.model, FEATURES))


# ---------------------------------------------------------------------------------------
# Jobs over the raw tables
# ---------------------------------------------------------------------------------------
def _approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "approvals")


def rate_approval_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each approval rated high (fast), medium or low (slow) against its group's mean days."""
    return rate_speed(_approvals(spark, data_dir))


def rate_approval_speed_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each approval rated against its year's mean days, within a 15-day band."""
    return rate_speed_by_year(_approvals(spark, data_dir))


def rating_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of approvals per speed rating."""
    return rate_speed(_approvals(spark, data_dir)).groupBy("filed_rating").agg(
        F.count(F.lit(1)).alias("n"))


def prune_rare_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated approvals whose rating occurs at least twice, so a stratified split is possible."""
    return prune_rare(rate_speed(_approvals(spark, data_dir)))


def approval_days_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of approval days per type, submission type and sub class."""
    return days_stats(_approvals(spark, data_dir))


def approval_days_by_class_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval-time trend: submissions and mean days per therapeutic class and year."""
    return days_by_class_year(_approvals(spark, data_dir))


def encode_approval_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes from 0, in sorted order, for the five approval features."""
    return dictionaries_long(feature_dictionaries(prune_rare_ratings(spark, data_dir)))


def extend_year_encoding(spark: SparkSession, data_dir: str,
                         years: Sequence[int] = FUTURE_YEARS) -> DataFrame:
    """The Year dictionary extended with future years after the existing codes."""
    year_dict = sorted_dictionary(prune_rare_ratings(spark, data_dir), "Year", numeric=True)
    return extend_dictionary(year_dict, years).select(F.col("value").alias("Year"), "code")


def future_scenario_grid(spark: SparkSession, data_dir: str,
                         years: Sequence[int] = FUTURE_YEARS) -> DataFrame:
    """Observed combinations of the four text features crossed with each future year."""
    return scenario_grid(prune_rare_ratings(spark, data_dir), TEXT_FEATURES, years)


def unseen_future_labels(spark: SparkSession, data_dir: str,
                         years: Sequence[int] = FUTURE_YEARS) -> DataFrame:
    """Feature values in the future scenarios that the training rows never contain."""
    pruned = prune_rare_ratings(spark, data_dir)
    grid = scenario_grid(pruned, TEXT_FEATURES, years)

    def long(df: DataFrame) -> DataFrame:
        parts = [df.select(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value"))
                 for f in FEATURES]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.distinct()

    seen, wanted = long(pruned), long(grid)
    cond = (wanted["feature"] == seen["feature"]) & wanted["value"].eqNullSafe(seen["value"])
    return wanted.join(seen, cond, "left_anti")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced weights per rating: n / (classes x rows of the rating)."""
    return class_weights(prune_rare_ratings(spark, data_dir), "filed_rating")


def split_approvals_stratified(spark: SparkSession, data_dir: str, test: float = 0.3,
                               seed: int = SEED) -> DataFrame:
    """Rated approvals split 70/30 with each rating's share kept."""
    return prepare(_approvals(spark, data_dir), test, seed).split


def assign_approval_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Rated approvals dealt into five shuffled folds that keep each rating's share."""
    rows = prune_rare_ratings(spark, data_dir).select(*FEATURES, "Days", "filed_rating")
    return stratified_folds(rows, "filed_rating", k, seed)


def fit_rating_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importances of the weighted rating forest fitted on the 70% side."""
    wf = prepare(_approvals(spark, data_dir))
    model = fit_on_training(wf)
    return spark.createDataFrame(importances(model.model, FEATURES), "feature string, importance double")


def approval_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of the rating forest on the 30% hold-out."""
    _, pred = holdout_outcomes(prepare(_approvals(spark, data_dir)))
    return classification_report(pred, "filed_rating", "predicted_rating", times="n_rows")


def approval_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual versus predicted ratings on the hold-out, zero cells included."""
    _, pred = holdout_outcomes(prepare(_approvals(spark, data_dir)))
    return confusion_matrix(pred, "filed_rating", "predicted_rating", times="n_rows")


def cross_validate_rating_forest(spark: SparkSession, data_dir: str, summary_root: str | None = None) -> DataFrame:
    """Accuracy of the weighted rating forest on each of five stratified folds. Their mean and
    population deviation are stored as a table at ``summary_root`` (or in a fresh folder under
    the checkpoint directory)."""
    pruned = prune_rare_ratings(spark, data_dir)
    folds = cross_validate(pruned)
    StoredTable(spark, summary_root or scratch_path(spark, "rating-folds")).replace(fold_summary(folds))
    return folds


def fold_summary(folds: DataFrame) -> DataFrame:
    """Mean and population deviation of the fold accuracies, one row."""
    return folds.agg(F.avg("accuracy").alias("mean_accuracy"),
                     F.stddev_pop("accuracy").alias("sd_accuracy"))


def forecast_report(report: DataFrame, folds: DataFrame) -> DataFrame:
    """A hold-out report and fold accuracies as one table of (part, label) rows."""
    overall = F.col("label") == "accuracy"
    holdout = report.select(
        F.lit("holdout").alias("part"), F.when(overall, "all").otherwise(F.col("label")).alias("label"),
        "precision", "recall", F.when(~overall, F.col("f1")).alias("f1"), F.when(overall, F.col("f1")).alias("accuracy"), "support")

    def rows(of: DataFrame, label, value: str, support) -> DataFrame:
        none = F.lit(None).cast("double")
        return of.select(F.lit("folds").alias("part"), label.alias("label"), none.alias("precision"), none.alias("recall"),
                         none.alias("f1"), F.col(value).alias("accuracy"), support.cast("bigint").alias("support"))

    summary = fold_summary(folds)
    return (holdout.unionByName(rows(folds, F.col("fold").cast("string"), "accuracy", F.col("n_test")))
            .unionByName(rows(summary, F.lit("mean"), "mean_accuracy", F.lit(None)))
            .unionByName(rows(summary, F.lit("deviation"), "sd_accuracy", F.lit(None))))


def write_forecast(fc: Forecast, out_dir: str) -> TableSet:
    """Predictions, hold-out report, confusion matrix and fold accuracies as CSV files with
    headers in the :class:`TableSet` at ``out_dir``, replacing those of an earlier forecast all
    at once."""
    files = TableSet(fc.predictions.sparkSession, out_dir)
    parts = {"predictions": fc.predictions, "holdout_report": fc.report, "confusion_matrix": fc.confusion}
    if fc.folds is not None:
        parts |= {"fold_accuracy": fc.folds, "fold_summary": fold_summary(fc.folds)}
    for name, df in parts.items():
        write_csv(df, files.new(name))
    files.publish()
    return files


def forecast_approval_ratings(spark: SparkSession, data_dir: str,
                              years: Sequence[int] = FUTURE_YEARS, out_dir: str | None = None,
                              with_cv: bool = True) -> DataFrame:
    """Predicted speed rating for every observed combination and future year. The
    predictions and the evaluation (hold-out report, confusion matrix, five stratified
    folds with their mean and deviation) are written as CSV under ``out_dir`` (or a
    fresh folder under the checkpoint directory)."""
    fc = forecast(_approvals(spark, data_dir), years, with_cv=with_cv)
    write_forecast(fc, out_dir or scratch_path(spark, "approval-forecast"))
    return fc.predictions


def approval_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating forest's hold-out report and fold accuracies, with their mean and deviation."""
    wf = prepare(_approvals(spark, data_dir))
    _, pred = holdout_outcomes(wf)
    return forecast_report(classification_report(pred, "filed_rating", "predicted_rating", times="n_rows"), fold_accuracies(wf.counts, wf.dicts, wf.k))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views)
# ---------------------------------------------------------------------------------------
RATE_APPROVAL_SPEED_SQL = """
WITH m AS (SELECT Type, SubmissionType, Sub_Class, avg(Days) AS mean_days FROM approvals
           WHERE Type IS NOT NULL AND SubmissionType IS NOT NULL AND Sub_Class IS NOT NULL
           GROUP BY 1, 2, 3)
SELECT a.Appl_No, a.Therapeutic_Class, a.Type, a.SubmissionType, a.Sub_Class, a.Year, a.Days,
       m.mean_days AS group_mean_days,
       CASE WHEN a.Days < m.mean_days - 60 THEN 'high' WHEN a.Days > m.mean_days THEN 'low'
            ELSE 'medium' END AS filed_rating
FROM approvals a LEFT JOIN m ON a.Type = m.Type AND a.SubmissionType = m.SubmissionType
                             AND a.Sub_Class = m.Sub_Class
"""

RATE_APPROVAL_SPEED_BY_YEAR_SQL = """
WITH m AS (SELECT Year, avg(Days) AS mean_days FROM approvals GROUP BY 1)
SELECT a.Appl_No, a.Year, a.Days, m.mean_days AS year_mean_days,
       CASE WHEN a.Days < m.mean_days - 15 THEN 'high' WHEN a.Days > m.mean_days + 15 THEN 'low'
            ELSE 'medium' END AS filed_rating
FROM approvals a LEFT JOIN m ON a.Year = m.Year
"""

RATING_VALUE_COUNTS_SQL = f"SELECT filed_rating, count(*) AS n FROM ({RATE_APPROVAL_SPEED_SQL}) r GROUP BY 1"

PRUNE_RARE_RATINGS_SQL = f"""
WITH r AS ({RATE_APPROVAL_SPEED_SQL})
SELECT * FROM r WHERE filed_rating IN (SELECT filed_rating FROM r GROUP BY 1 HAVING count(*) >= 2)
"""

APPROVAL_DAYS_STATS_SQL = """
SELECT Type, SubmissionType, Sub_Class, count(Days) AS n_days, avg(Days) AS mean_days,
       stddev_pop(Days) AS sd_days
FROM approvals WHERE Type IS NOT NULL AND SubmissionType IS NOT NULL AND Sub_Class IS NOT NULL
GROUP BY 1, 2, 3
"""

APPROVAL_DAYS_BY_CLASS_YEAR_SQL = """
SELECT Therapeutic_Class, Year, count(*) AS submissions, avg(Days) AS mean_days
FROM approvals GROUP BY 1, 2
"""


def _dict_sql(feature: str, order: str) -> str:
    return (f"SELECT '{feature}' AS feature, CAST(v AS VARCHAR) AS value, "
            f"CAST(row_number() OVER (ORDER BY v IS NULL, {order}) - 1 AS INTEGER) AS code "
            f"FROM (SELECT DISTINCT {feature} AS v FROM p) d")


ENCODE_APPROVAL_FEATURES_SQL = (f"WITH p AS ({PRUNE_RARE_RATINGS_SQL}) "
                                + " UNION ALL ".join(
                                    [_dict_sql(f, "v")
                                     for f in FEATURES]))

EXTEND_YEAR_ENCODING_SQL = f"""
WITH p AS ({PRUNE_RARE_RATINGS_SQL}),
d AS (SELECT v AS Year, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT Year AS v FROM p) x)
SELECT * FROM d
UNION ALL
SELECT y, CAST((SELECT max(code) FROM d) + row_number() OVER (ORDER BY y) AS INTEGER)
FROM (SELECT 2025::BIGINT AS y) n WHERE y NOT IN (SELECT Year FROM d)
"""

FUTURE_SCENARIO_GRID_SQL = f"""
SELECT DISTINCT Therapeutic_Class, Type, SubmissionType, Sub_Class, 2025::BIGINT AS Year
FROM ({PRUNE_RARE_RATINGS_SQL}) p
"""

BALANCED_CLASS_WEIGHTS_SQL = f"""
WITH p AS ({PRUNE_RARE_RATINGS_SQL}), c AS (SELECT filed_rating, count(*) AS n_rows FROM p GROUP BY 1)
SELECT filed_rating, n_rows, (SELECT count(*) FROM p) / ((SELECT count(*) FROM c) * n_rows) AS weight FROM c
"""
