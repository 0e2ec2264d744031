"""Property listings: cleaning, price regression and purchase classifiers.

Raw listings become a numeric modelling table (mapped flags, parsed areas, first-seen
codes for location and energy rating, outliers removed, total price added). One
seeded 80/20 split by ID is shared by every model: a least-squares price model and
six purchase classifiers (logistic, linear SVM, Gaussian naive Bayes, tree, forest and
a hard vote of three bagged ensembles).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import round_half_even, total_price
from quarry.functions.text import extract_number, map_values, parse_range_midpoint, strip_text
from quarry.operators.deep_forests import DeepForest, fit_deep_forest
from quarry.operators.features import (encode_with, first_seen_dictionary, ordered_folds,
                                       split_by_hash, standardize, with_class_weights)
from quarry.operators.metrics import accuracy, classification_report, confusion_matrix, regression_metrics
from quarry.operators.models import (FoldMoments, LinearClassifier, assemble, fit_gaussian_nb, fit_least_squares,
                                     fit_least_squares_leave_one_out, fit_linear_svm, fit_logistic,
                                     majority_vote, nb_log_scores, run_parallel, with_bootstrap_samples)
from quarry.operators.stats import (approx_quantiles, correlation_matrix, describe_categorical,
                                    filter_group_sigma, filter_iqr, filter_ratio, iqr_bounds,
                                    table_profile)
from quarry.session import materialize, scratch_path
from quarry.sources.stored import StoredTable
from quarry.sources.table_set import TableSet
from quarry.sources.tables import read_table

# Text answers mapped to numbers; anything else becomes NULL (case matters).
YES_NO = {"Yes": 1, "No": 0}
YES_MAYBE_NO = {"Yes": 1.0, "Maybe": 0.5, "No": 0.0}

SEED = 42
TEST_SHARE = 0.2
MAX_TREE_ROWS = 20_000  # of a sample that one machine can hold
# The area filter divides by the cell count of the nine-column table it ran on.
RATIO_COLUMNS = 9
RATIO_LIMIT = 300

BASE = ["bath", "balcony", "BER", "renovation", "size"]
PURCHASE_FEATURES = [*BASE, "total_sqft"]
TREE_FEATURES = [*BASE, "location"]
BAGGING_FEATURES = ["location", "size", "total_sqft", "bath", "balcony", "BER", "renovation", "total_price"]
PRICE_CANDIDATES = ["location", "size", "total_sqft", "bath", "balcony", "BER", "renovation"]
CLEAN_COLUMNS = ["location", "size", "total_sqft", "bath", "balcony", "BER", "renovation",
                 "buying_decision", "price_per_sqft", "total_price"]


# ---------------------------------------------------------------------------------------
# Cleaning
# ---------------------------------------------------------------------------------------
def valued(listings: DataFrame) -> DataFrame:
    """First steps on single values: balcony NULL -> 0, flags to numbers, unit price rounded."""
    return listings.select(
        "ID", "property_scope", "availability", "location", "size", "total_sqft", "bath",
        F.coalesce(F.col("balcony"), F.lit(0.0)).alias("balcony"), "BER",
        map_values(F.col("Renovation_needed"), YES_MAYBE_NO).cast("double").alias("renovation"),
        map_values(F.col("buying_or_not_buying"), YES_NO).cast("int").alias("buying_decision"),
        round_half_even(F.col("price_per_sqft_usd")).alias("price_per_sqft"))


def measured(rows: DataFrame) -> DataFrame:
    """Areas parsed and locations stripped of white space."""
    return rows.withColumns({"total_sqft": parse_range_midpoint(F.col("total_sqft")),
                             "location": strip_text(F.col("location"))})


def parsed(listings: DataFrame) -> DataFrame:
    """The complete rows of :func:`valued`, then areas and locations as in :func:`measured`."""
    return measured(valued(listings).na.drop(how="any"))


@dataclass
class CleanListings:
    table: DataFrame
    locations: DataFrame
    ratings: DataFrame


def clean(listings: DataFrame) -> CleanListings:
    """The numeric modelling table, plus the location and BER code dictionaries."""
    df = parsed(listings)
    loc_dict = materialize(first_seen_dictionary(df, "location", "ID", start=1))
    ber_dict = materialize(first_seen_dictionary(df, "BER", "ID", start=1))
    df = encode_with(df, "location", loc_dict, "location_code")
    df = encode_with(df, "BER", ber_dict, "BER_code")
    df = df.drop("location", "BER", "property_scope", "availability").withColumnsRenamed(
        {"location_code": "location", "BER_code": "BER"})
    # the coded table feeds a count, the quartiles and the group statistics
    df = materialize(df)
    n = df.select(F.count(F.lit(1))).scalar()
    df = filter_ratio(df, "total_sqft", n * F.lit(RATIO_COLUMNS), RATIO_LIMIT)
    df = materialize(filter_iqr(df, "price_per_sqft", 1.5))
    df = filter_group_sigma(df, "location", "total_sqft", 1.0)
    df = df.withColumns({"size": extract_number(F.col("size")),
                         "total_price": total_price(F.col("price_per_sqft"), F.col("total_sqft"))})
    table = df.select(F.col("ID"), F.col("location").cast("bigint"), "size", "total_sqft", "bath",
                      "balcony", F.col("BER").cast("bigint"), "renovation",
                      F.col("buying_decision").cast("int"), "price_per_sqft", "total_price")
    return CleanListings(table, loc_dict, ber_dict)


def with_split(table: DataFrame, test: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """The shared hold-out: a row's side depends only on its ID and the seed."""
    return split_by_hash(table, ["ID"], test, seed)


# ---------------------------------------------------------------------------------------
# Models on the split table
# ---------------------------------------------------------------------------------------
def tree_rows(table: DataFrame, features: Sequence[str], max_rows: int = MAX_TREE_ROWS, seed: int = SEED) -> DataFrame:
    """Rows for trees of Spark ML, which the driver holds: all rows of ``table`` or, beyond
    ``max_rows``, those with the smallest hashes of ID. The models here grow on all rows instead."""
    chosen = table.orderBy(F.xxhash64(F.lit(seed), "ID"), "ID").limit(max_rows)
    return assemble(chosen, features).withColumn("label", F.col("buying_decision").cast("double"))


def fit_forest(table: DataFrame, seed: int = SEED) -> DeepForest:
    """The purchase forest: 100 fully grown trees on five listing features and location."""
    return fit_deep_forest(table, TREE_FEATURES, "buying_decision", seed=seed, whole=("location",))


@dataclass
class ListingModels:
    """Fits every listing model once per instance, on one persisted split table. With a
    ``store``, the forest found there is used instead of a new fit, and a new one is kept there."""
    data: DataFrame
    seed: int = SEED
    store: TableSet | None = None
    _cache: dict = field(default_factory=dict)

    @classmethod
    def from_listings(cls, listings: DataFrame, seed: int = SEED, store: TableSet | None = None) -> "ListingModels":
        return cls(materialize(with_split(clean(listings).table, TEST_SHARE, seed)), seed, store)

    @property
    def train(self) -> DataFrame:
        return self.data.filter(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        return self.data.filter(F.col("is_test"))

    def _once(self, key, make):
        if key not in self._cache:
            self._cache[key] = make()
        return self._cache[key]

    def n_train(self) -> int:
        return self._once("n_train", lambda: self.train.count())

    # price regression ------------------------------------------------------------------
    def price_fit(self):
        return self._once("price", lambda: fit_least_squares(self.train, BASE, "total_price"))

    def price_predictions(self) -> DataFrame:
        return self.test.select("ID", "total_price",
                                self.price_fit().predict().alias("predicted_price"))

    # logistic and SVM ----------------------------------------------------------------
    def logistic(self) -> LinearClassifier:
        """L2 logistic model (C = 1) on unscaled features."""
        return self._once("logistic", lambda: fit_logistic(self.train, PURCHASE_FEATURES, "buying_decision"))

    def scaled(self) -> DataFrame:
        return standardize(self.data, PURCHASE_FEATURES, ~F.col("is_test"))

    def svm(self) -> LinearClassifier:
        """Class-balanced linear support vector classifier (C = 1) on the scaled features."""
        return self._once("svm", lambda: fit_linear_svm(
            with_class_weights(self.scaled().filter(~F.col("is_test")), "buying_decision"),
            PURCHASE_FEATURES, "buying_decision", "weight"))

    def linear_predictions(self, which: str) -> DataFrame:
        model = self.logistic() if which == "logistic" else self.svm()
        rows = self.test if which == "logistic" else self.scaled().filter(F.col("is_test"))
        return rows.select("ID", "buying_decision", F.when(model.score() > 0, 1).otherwise(0).alias("predicted"))

    # naive Bayes ----------------------------------------------------------------------
    def nb_params(self) -> DataFrame:
        return self._once("nb", lambda: fit_gaussian_nb(
            self.train, PURCHASE_FEATURES, "buying_decision").persist())

    def nb_predictions(self) -> DataFrame:
        scores = nb_log_scores(self.nb_params(), PURCHASE_FEATURES)
        s0 = scores.get(0, F.lit(float("-inf")))
        s1 = scores.get(1, F.lit(float("-inf")))
        top = F.greatest(s0, s1)
        prob = F.exp(s1 - top) / (F.exp(s0 - top) + F.exp(s1 - top))
        return self.test.select("ID", "buying_decision", prob.alias("prob_yes"),
                                F.when(s1 > s0, 1).otherwise(0).alias("predicted"))

    # trees --------------------------------------------------------------------------
    def tree(self) -> DeepForest:
        return self._once("tree", lambda: fit_deep_forest(self.train, TREE_FEATURES, "buying_decision", 1, len(TREE_FEATURES), (),
                                                          self.seed, ("location",)))

    def forest(self) -> DeepForest:
        def make():
            store = self.store or TableSet(self.data.sparkSession, scratch_path(self.data.sparkSession, "purchase-forest"))
            if not store.exists("purchase_trees"):
                fit_forest(self.train, self.seed).save(store.new("purchase_trees"))
                store.publish()
            return DeepForest.load(store.spark, store.path("purchase_trees"), TREE_FEATURES)
        return self._once("forest", make)

    def _decided(self, model: DeepForest) -> DataFrame:
        return model.predict(self.test).select("ID", "buying_decision", "prob_yes",
                                               F.when(F.col("prob_yes") > 0.5, 1).otherwise(0).alias("predicted"))

    def tree_predictions(self) -> DataFrame:
        return self._decided(self.tree()).drop("prob_yes")

    def forest_predictions(self) -> DataFrame:
        return self._decided(self.forest())

    def forest_importances(self) -> list[tuple[str, float]]:
        return self.forest().importances()

    # bagging and voting --------------------------------------------------------------
    def _logistic_members(self, members: int, max_workers: int) -> Column:
        """Mean probability of a purchase by logistic models (C = 1), each fitted on a bootstrap
        sample. A sample with one answer only gives that answer."""
        rows = materialize(with_bootstrap_samples(self.train.select(*BAGGING_FEATURES, "buying_decision"), members))
        yes = F.col("buying_decision") > 0
        n = rows.agg(*[F.sum(F.when(side, F.col(f"times_{i}"))) for i in range(members) for side in (yes, ~yes)]).first()

        def member(i: int) -> Column:
            if not n[2 * i] or not n[2 * i + 1]:
                return F.lit(1.0 if n[2 * i] else 0.0)
            drawn = rows.where(F.col(f"times_{i}") > 0)
            return 1 / (1 + F.exp(-fit_logistic(drawn, BAGGING_FEATURES, "buying_decision", times=f"times_{i}").score()))

        return sum(run_parallel([lambda i=i: member(i) for i in range(members)], max_workers), F.lit(0.0)) / members

    def bagging(self, members: int = 10, max_workers: int = 4) -> DataFrame:
        """Three bootstrap ensembles of ``members`` each, every member fitted on a sample of all
        training rows: fully grown trees, logistic models, and forests of 100 trees, each of
        them grown on a sample of its forest's sample. An ensemble's score is the members' mean."""
        def make():
            def grown(n_trees: int, tried: int | None, samples: Sequence[int]) -> DeepForest:
                return fit_deep_forest(self.train, BAGGING_FEATURES, "buying_decision", n_trees, tried, samples, self.seed, ("location",))

            scored = self.test.withColumn("logistic", self._logistic_members(members, max_workers))
            scored = grown(members, len(BAGGING_FEATURES), (1,)).predict(scored, "trees")
            scored = grown(100 * members, None, (100, 1)).predict(scored, "forests")
            each = F.explode(F.array(*[F.struct(F.lit(k).alias("ensemble"), F.col(k).alias("p")) for k in ("trees", "logistic", "forests")]))
            mean = scored.select("ID", each.alias("e")).groupBy("ID", "e.ensemble").agg(F.avg("e.p").alias("prob_yes"))
            return materialize(mean.withColumn("predicted", F.when(F.col("prob_yes") > 0.5, 1).otherwise(0)))
        return self._once(("bagging", members), make)

    def voting(self, members: int = 10) -> DataFrame:
        bag = self.bagging(members)
        votes = bag.groupBy("ID").pivot("ensemble", ["trees", "logistic", "forests"]).agg(
            F.first("predicted"))
        votes = votes.select("ID", F.col("trees").alias("vote_trees"),
                             F.col("logistic").alias("vote_logistic"),
                             F.col("forests").alias("vote_forests"))
        out = self.test.select("ID", "buying_decision").join(votes, "ID", "left")
        return out.withColumn("predicted", majority_vote(
            [F.col("vote_trees"), F.col("vote_logistic"), F.col("vote_forests")]))

    def comparison(self, members: int = 10) -> DataFrame:
        preds = {"logistic": self.linear_predictions("logistic"), "svm": self.linear_predictions("svm"),
                 "naive_bayes": self.nb_predictions(), "tree": self.tree_predictions(),
                 "forest": self.forest_predictions(), "voting": self.voting(members)}
        parts = [accuracy(p, "buying_decision", "predicted").select(F.lit(m).alias("model"), "n_test", "accuracy")
                 for m, p in preds.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def cross_validated_r2(table: DataFrame, k: int = 5) -> DataFrame:
    """R² of the price regression on each contiguous fold (ordered by location code,
    then ID), fitted on the other folds. One aggregation pass yields all five fits."""
    folds = ordered_folds(table, ["location", "ID"], k)
    fits = fit_least_squares_leave_one_out(folds, BASE, "total_price", "fold")
    parts = []
    for f, fit in sorted(fits.items()):
        parts.append(folds.filter(F.col("fold") == f).select(
            F.lit(f).alias("fold"), "total_price", fit.predict().alias("predicted")))
    pred = parts[0]
    for p in parts[1:]:
        pred = pred.unionByName(p)
    err = F.col("total_price") - F.col("predicted")
    per = pred.groupBy("fold").agg(F.sum(err * err).alias("sse"),
                                   (F.var_pop("total_price") * F.count(F.lit(1))).alias("sst"))
    return per.select(F.col("fold").cast("int"),
                      F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).alias("r2"))


def forward_selection(table: DataFrame, candidates: Sequence[str] = PRICE_CANDIDATES, k: int = 5,
                      tie: float = 1e-9) -> list[tuple[int, str, float | None, float | None, bool]]:
    """Add the feature that gives the highest mean R² over the folds, one at a time: (step,
    feature, mean, deviation, chosen), chosen up to the best step. One pass over the rows
    yields the moments from which all fits and scores follow."""
    moments = FoldMoments.of(ordered_folds(table, ["location", "ID"], k), candidates, "total_price", "fold")
    taken, steps = [], []

    def mean(scores: list[float]) -> float:
        return float(np.mean(scores)) if scores else -np.inf

    while len(taken) < len(candidates):
        scored = {f: moments.r2([*taken, f]) for f in sorted(set(candidates) - set(taken))}
        top = max(map(mean, scored.values()))
        best = next(f for f, scores in scored.items() if mean(scores) >= top - tie)
        taken.append(best)
        steps.append((best, scored[best]))
    means = [mean(scores) for _, scores in steps]
    last = next((i for i, m in enumerate(means) if m >= max(means) - tie), 0)
    return [(i + 1, f, mean(scores) if scores else None, float(np.std(scores)) if scores else None, i <= last)
            for i, (f, scores) in enumerate(steps)]


# ---------------------------------------------------------------------------------------
# Jobs over the raw tables
# ---------------------------------------------------------------------------------------
def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(_listings(spark, data_dir)).table


def parse_listing_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw area text of each listing read as a number (midpoint for ranges)."""
    return _listings(spark, data_dir).select("ID", "total_sqft",
                                             parse_range_midpoint(F.col("total_sqft")).alias("area"))


def filter_area_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose area lies within one deviation of their location's mean."""
    df = _listings(spark, data_dir).select(
        "ID", strip_text(F.col("location")).alias("location"),
        parse_range_midpoint(F.col("total_sqft")).alias("area")).dropna(subset=["location", "area"])
    return filter_group_sigma(df, "location", "area", 1.0).select("ID", "location", "area")


def encode_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-seen codes (by smallest ID) for locations and energy ratings."""
    df = parsed(_listings(spark, data_dir))
    parts = [first_seen_dictionary(df, f, "ID").select(
        F.lit(f).alias("feature"), "value", F.col("code").cast("bigint"), F.col("first_ID").alias("first_id"))
        for f in ("location", "BER")]
    return parts[0].unionByName(parts[1])


def describe_property_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, unique values, top value and its frequency per property scope."""
    df = _listings(spark, data_dir).filter(F.col("location").isNotNull() & F.col("size").isNotNull()
                                           & F.col("property_scope").isNotNull())
    return describe_categorical(df.withColumn("__scope", F.col("property_scope")), "property_scope", "__scope")


def profile_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values per column of the raw listing table."""
    return table_profile(_listings(spark, data_dir))


def price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of the unit price, the IQR and the outlier fences."""
    return iqr_bounds(_listings(spark, data_dir), "price_per_sqft_usd", 1.5)


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the unit price from a mergeable sketch."""
    return approx_quantiles(_listings(spark, data_dir), "price_per_sqft_usd", [0.25, 0.75], ["q1", "q3"])


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric modelling table of the listings."""
    return _clean(spark, data_dir)


def listing_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r for every ordered pair of clean listing columns."""
    return correlation_matrix(_clean(spark, data_dir), CLEAN_COLUMNS)


def location_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location code: listings, unit-price mean and deviation, mean total price, buy share."""
    return _clean(spark, data_dir).groupBy("location").agg(
        F.count(F.lit(1)).alias("n"), F.avg("price_per_sqft").alias("mean_pps"),
        F.stddev_pop("price_per_sqft").alias("sd_pps"), F.avg("total_price").alias("mean_total_price"),
        F.avg("buying_decision").alias("buy_share"))


def split_listings(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """The shared 80/20 split of the clean listings, a function of ID and seed."""
    return with_split(_clean(spark, data_dir), TEST_SHARE, seed).select("ID", "is_test")


def assign_listing_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five contiguous folds ordered by location code and ID."""
    return ordered_folds(_clean(spark, data_dir), ["location", "ID"], k).select("ID", "fold")


def standardize_listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six purchase features as z-scores with training-row statistics."""
    data = with_split(_clean(spark, data_dir))
    return standardize(data, PURCHASE_FEATURES, ~F.col("is_test")).select(
        "ID", "is_test", *PURCHASE_FEATURES)


def select_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing features in the order in which they help most to predict the total price."""
    return spark.createDataFrame(forward_selection(_clean(spark, data_dir)),
                                 "step int, feature string, mean_r2 double, sd_r2 double, chosen boolean")


def price_area_series(spark: SparkSession, data_dir: str, location: int = 1) -> DataFrame:
    """Scatter data for one location: area, unit price and bedroom label."""
    df = _clean(spark, data_dir).filter((F.col("location") == location) &
                                        F.col("size").isin(1.0, 2.0, 3.0, 4.0, 5.0))
    return df.select("ID", "total_sqft", "price_per_sqft",
                     F.concat(F.col("size").cast("int").cast("string"), F.lit(" BHK")).alias("bhk"))


def _models(spark: SparkSession, data_dir: str, model_root: str | None = None) -> ListingModels:
    return ListingModels.from_listings(_listings(spark, data_dir), store=TableSet(spark, model_root) if model_root else None)


def fit_price_regression(spark: SparkSession, data_dir: str, split_root: str | None = None) -> DataFrame:
    """Least-squares coefficients of total price on the five base features. Which listings it
    was fitted on is stored as a table (ID, is_test) at ``split_root`` (or in a fresh folder
    under the checkpoint directory)."""
    models = _models(spark, data_dir)
    StoredTable(spark, split_root or scratch_path(spark, "listing-split")).replace(models.data.select("ID", "is_test"))
    return models.price_fit().terms(spark)


def predict_listing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted total price of the test listings."""
    return _models(spark, data_dir).price_predictions()


def price_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error and R-squared of the price model on the test listings."""
    return regression_metrics(_models(spark, data_dir).price_predictions(), "total_price", "predicted_price")


def cross_validate_price_regression(spark: SparkSession, data_dir: str, k: int = 5,
                                    summary_root: str | None = None) -> DataFrame:
    """R-squared of the price model on each of five contiguous folds. Their mean and population
    deviation are stored as a table at ``summary_root`` (or in a fresh folder under the
    checkpoint directory)."""
    folds = materialize(cross_validated_r2(_clean(spark, data_dir), k))
    StoredTable(spark, summary_root or scratch_path(spark, "price-folds")).replace(
        folds.agg(F.avg("r2").alias("mean_r2"), F.stddev_pop("r2").alias("sd_r2")))
    return folds


def fit_purchase_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the L2 logistic purchase model (C = 1)."""
    return _models(spark, data_dir).logistic().terms(spark)


def fit_purchase_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the class-balanced linear SVM on scaled features."""
    return _models(spark, data_dir).svm().terms(spark)


def fit_purchase_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes: class priors, feature means and variances."""
    return _models(spark, data_dir).nb_params()


def predict_purchase_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes purchase probability and decision for the test listings."""
    return _models(spark, data_dir).nb_predictions()


def fit_purchase_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully grown Gini tree predictions for the test listings."""
    return _models(spark, data_dir).tree_predictions()


def fit_purchase_forest(spark: SparkSession, data_dir: str, model_root: str | None = None) -> DataFrame:
    """100-tree forest probabilities and predictions for the test listings. The forest
    stored under ``model_root``, if given, is used or else put there."""
    return _models(spark, data_dir, model_root).forest_predictions()


def purchase_feature_importances(spark: SparkSession, data_dir: str, model_root: str | None = None) -> DataFrame:
    """Impurity importances of the purchase forest under its own feature names. The forest
    stored under ``model_root``, if given, is used or else put there."""
    return spark.createDataFrame(_models(spark, data_dir, model_root).forest_importances(),
                                 "feature string, importance double")


def purchase_confusion_matrix(spark: SparkSession, data_dir: str, model_root: str | None = None) -> DataFrame:
    """Actual versus predicted purchase decision of the forest, zero cells included. The forest
    stored under ``model_root``, if given, is used or else put there."""
    pred = _models(spark, data_dir, model_root).forest_predictions()
    return confusion_matrix(pred, "buying_decision", "predicted", labels=[0, 1])


def purchase_classification_report(spark: SparkSession, data_dir: str, model_root: str | None = None) -> DataFrame:
    """Precision, recall, F1 and support of the forest per purchase label. The forest
    stored under ``model_root``, if given, is used or else put there."""
    pred = _models(spark, data_dir, model_root).forest_predictions()
    return classification_report(pred, "buying_decision", "predicted", labels=[0, 1])


def fit_purchase_bagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-listing scores of three bootstrap ensembles (trees, logistic, forests)."""
    return _models(spark, data_dir).bagging()


def fit_purchase_voting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard majority vote of the three bagged ensembles on the test listings."""
    return _models(spark, data_dir).voting()


def compare_purchase_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy of the six purchase classifiers side by side."""
    return _models(spark, data_dir).comparison()


def evaluate_listing_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report table (section, item, value): correlations with the purchase decision,
    price-model metrics and cross-validated R², every classifier's test accuracy, and the
    forest's feature importances."""
    m = _models(spark, data_dir)
    corr = correlation_matrix(m.data, CLEAN_COLUMNS).filter(F.col("b") == "buying_decision").select(
        F.lit("correlation_with_buying_decision").alias("section"), F.col("a").alias("item"),
        F.col("r").alias("value"))
    metrics = regression_metrics(m.price_predictions(), "total_price", "predicted_price")
    reg = metrics.select(F.explode(F.array(
        F.struct(F.lit("price_regression").alias("section"), F.lit("mse").alias("item"), F.col("mse").alias("value")),
        F.struct(F.lit("price_regression").alias("section"), F.lit("r2").alias("item"),
                 F.col("r2").alias("value")))).alias("s")).select("s.*")
    cv = cross_validated_r2(m.data.drop("is_test")).select(
        F.lit("price_regression_cv").alias("section"), F.concat(F.lit("fold_"), F.col("fold").cast("string")).alias("item"),
        F.col("r2").alias("value"))
    acc = m.comparison().select(F.lit("test_accuracy").alias("section"), F.col("model").alias("item"),
                                F.col("accuracy").alias("value"))
    imp = spark.createDataFrame([("forest_importance", f, v) for f, v in m.forest_importances()],
                                "section string, item string, value double")
    return corr.unionByName(reg).unionByName(cv).unionByName(acc).unionByName(imp)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views)
# ---------------------------------------------------------------------------------------
_NUM = "'^[0-9]+(\\.[0-9]+)?$'"
_WS = "[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F}\\x{85}\\p{Z}]"
AREA_SQL_EXPR = f"""CASE
  WHEN len(string_split(total_sqft, '-')) = 2
       AND regexp_matches(trim(string_split(total_sqft, '-')[1]), {_NUM})
       AND regexp_matches(trim(string_split(total_sqft, '-')[2]), {_NUM})
    THEN (CAST(trim(string_split(total_sqft, '-')[1]) AS DOUBLE)
          + CAST(trim(string_split(total_sqft, '-')[2]) AS DOUBLE)) / 2
  WHEN regexp_matches(trim(total_sqft), {_NUM}) THEN CAST(trim(total_sqft) AS DOUBLE) END"""
STRIP_SQL_EXPR = f"regexp_replace(location, '^{_WS}+|{_WS}+$', '', 'g')"

PARSE_LISTING_AREA_SQL = f"SELECT ID, total_sqft, {AREA_SQL_EXPR} AS area FROM listings"

FILTER_AREA_BY_LOCATION_SQL = f"""
WITH a AS (SELECT ID, {STRIP_SQL_EXPR} AS location, {AREA_SQL_EXPR} AS area FROM listings),
k AS (SELECT * FROM a WHERE location IS NOT NULL AND area IS NOT NULL),
s AS (SELECT location, avg(area) AS m, stddev_pop(area) AS sd FROM k GROUP BY 1)
SELECT k.ID, k.location, k.area FROM k JOIN s USING (location)
WHERE k.area > s.m - s.sd AND k.area <= s.m + s.sd
"""

_MAPPED = """
SELECT ID, property_scope, availability, location, size, total_sqft, bath,
       coalesce(balcony, 0.0) AS balcony, BER,
       CASE Renovation_needed WHEN 'Yes' THEN 1.0 WHEN 'Maybe' THEN 0.5 WHEN 'No' THEN 0.0 END AS renovation,
       CASE buying_or_not_buying WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS buying_decision,
       round_even(price_per_sqft_usd * 100, 0) / 100 AS price_per_sqft
FROM listings"""

_COMPLETE = f"""
SELECT * FROM ({_MAPPED}) m WHERE ID IS NOT NULL AND property_scope IS NOT NULL
  AND availability IS NOT NULL AND location IS NOT NULL AND size IS NOT NULL
  AND total_sqft IS NOT NULL AND bath IS NOT NULL AND balcony IS NOT NULL AND BER IS NOT NULL
  AND renovation IS NOT NULL AND buying_decision IS NOT NULL AND price_per_sqft IS NOT NULL"""

_PARSED = f"""
SELECT * REPLACE ({AREA_SQL_EXPR} AS total_sqft, {STRIP_SQL_EXPR} AS location) FROM ({_COMPLETE}) c"""

ENCODE_LOCATIONS_SQL = f"""
WITH p AS ({_PARSED})
SELECT 'location' AS feature, location AS value,
       CAST(row_number() OVER (ORDER BY min(ID)) AS BIGINT) AS code, min(ID) AS first_id
FROM p GROUP BY location
UNION ALL
SELECT 'BER', BER, CAST(row_number() OVER (ORDER BY min(ID)) AS BIGINT), min(ID) FROM p GROUP BY BER
"""

CLEAN_LISTINGS_SQL = f"""
WITH p AS ({_PARSED}),
lc AS (SELECT location AS v, row_number() OVER (ORDER BY min(ID)) AS code FROM p GROUP BY 1),
bc AS (SELECT BER AS v, row_number() OVER (ORDER BY min(ID)) AS code FROM p GROUP BY 1),
e AS (SELECT p.*, lc.code AS loc_code, bc.code AS ber_code FROM p JOIN lc ON p.location = lc.v JOIN bc ON p.BER = bc.v),
r AS (SELECT * FROM e WHERE total_sqft / ({RATIO_COLUMNS} * (SELECT count(*) FROM e)) < {RATIO_LIMIT}),
q AS (SELECT quantile_cont(price_per_sqft, 0.25) AS q1, quantile_cont(price_per_sqft, 0.75) AS q3 FROM r),
i AS (SELECT r.* FROM r, q WHERE price_per_sqft BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)),
g AS (SELECT loc_code, avg(total_sqft) AS m, stddev_pop(total_sqft) AS sd FROM i GROUP BY 1),
o AS (SELECT i.* FROM i JOIN g USING (loc_code) WHERE total_sqft > m - sd AND total_sqft <= m + sd)
SELECT ID, CAST(loc_code AS BIGINT) AS location,
       TRY_CAST(NULLIF(regexp_extract(size, '([0-9]+)', 1), '') AS DOUBLE) AS size, total_sqft, bath,
       balcony, CAST(ber_code AS BIGINT) AS BER, renovation, CAST(buying_decision AS INTEGER) AS buying_decision,
       price_per_sqft, round_even(price_per_sqft * total_sqft * 100, 0) / 100 AS total_price
FROM o
"""

DESCRIBE_PROPERTY_SCOPE_SQL = """
SELECT property_scope, count(*) AS count, 1::BIGINT AS unique, property_scope AS top, count(*) AS freq
FROM listings WHERE location IS NOT NULL AND size IS NOT NULL AND property_scope IS NOT NULL GROUP BY 1
"""

PRICE_QUARTILES_SQL = """
WITH q AS (SELECT quantile_cont(price_per_sqft_usd, 0.25) AS q1, quantile_cont(price_per_sqft_usd, 0.75) AS q3
           FROM listings)
SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q
"""

LOCATION_PRICE_STATS_SQL = f"""
SELECT location, count(*) AS n, avg(price_per_sqft) AS mean_pps, stddev_pop(price_per_sqft) AS sd_pps,
       avg(total_price) AS mean_total_price, avg(buying_decision) AS buy_share
FROM ({CLEAN_LISTINGS_SQL}) c GROUP BY 1
"""

ASSIGN_LISTING_FOLDS_SQL = f"""
SELECT ID, CAST(ntile(5) OVER (ORDER BY location, ID) - 1 AS INTEGER) AS fold FROM ({CLEAN_LISTINGS_SQL}) c
"""

PRICE_AREA_SERIES_SQL = f"""
SELECT ID, total_sqft, price_per_sqft, CAST(CAST(size AS INTEGER) AS VARCHAR) || ' BHK' AS bhk
FROM ({CLEAN_LISTINGS_SQL}) c WHERE location = 1 AND size IN (1, 2, 3, 4, 5)
"""


def _profile_sql(cols: list[str]) -> str:
    parts = [f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count(\"{c}\") AS null_count, "
             f"count(DISTINCT \"{c}\") AS distinct_count FROM listings" for c in cols]
    return " UNION ALL ".join(parts)


PROFILE_LISTINGS_SQL = _profile_sql(["ID", "property_scope", "availability", "location", "size",
                                     "total_sqft", "bath", "balcony", "BER", "Renovation_needed",
                                     "buying_or_not_buying", "price_per_sqft_usd"])
