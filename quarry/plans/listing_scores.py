"""Price and purchase predictions for listings that aren't available yet.

The models are fitted once on the listings that are, and stored together with the codes that
they were fitted with; scoring reads them and never fits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import total_price
from quarry.functions.text import extract_number
from quarry.operators.deep_forests import DeepForest
from quarry.operators.features import encode_with
from quarry.operators.models import LinearFit, fit_least_squares
from quarry.plans.drugs import AS_OF
from quarry.plans.listings import BASE, TREE_FEATURES, clean, fit_forest, measured, valued
from quarry.session import scratch_path
from quarry.sources.table_set import TableSet
from quarry.sources.tables import read_table


def is_upcoming(as_of: str = AS_OF) -> Column:
    """Whether a listing's availability is a day after ``as_of``."""
    day = F.when(F.col("availability").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date("availability", "yyyy-MM-dd"))
    return F.coalesce(day > F.lit(as_of).cast("date"), F.lit(False))


@dataclass
class StoredListingModels:
    """The price regression, the purchase forest and the codes of locations and energy ratings."""
    price: LinearFit
    forest: DeepForest
    locations: DataFrame
    ratings: DataFrame

    @staticmethod
    def fit(listings: DataFrame, store: TableSet) -> None:
        """Fit both models on the clean rows of ``listings`` and make them the stored ones,
        together with their codes."""
        cleaned = clean(listings)
        table = store.write("model_rows", cleaned.table)
        store.write("locations", cleaned.locations.select("value", "code"))
        store.write("ratings", cleaned.ratings.select("value", "code"))
        store.write("price_terms", fit_least_squares(table, BASE, "total_price").terms(store.spark))
        fit_forest(table).save(store.new("purchase_trees"))
        store.publish()

    @classmethod
    def load(cls, store: TableSet) -> "StoredListingModels":
        terms = {r.term: r.coefficient for r in store.read("price_terms").collect()}
        return cls(LinearFit(BASE, [terms[f] for f in BASE], terms["intercept"]),
                   DeepForest.load(store.spark, store.path("purchase_trees"), TREE_FEATURES),
                   store.read("locations"), store.read("ratings"))

    def score(self, listings: DataFrame) -> DataFrame:
        """One row per listing with the predicted price and probability of a purchase. Values
        are read as for fitting, but no row is dropped: a prediction is NULL if it needs a
        value that is missing, or a location or rating without a code."""
        rows = measured(valued(listings)).withColumn("size", extract_number(F.col("size")))
        for name, codes in (("location", self.locations), ("BER", self.ratings)):
            rows = encode_with(rows, name, codes, "__code").drop(name).withColumnRenamed("__code", name)
        known = F.forall(F.array(*[F.col(f).cast("double") for f in TREE_FEATURES]), lambda v: v.isNotNull())
        scored = self.forest.predict(rows, "__yes")
        return scored.select("ID", total_price(F.col("price_per_sqft"), F.col("total_sqft")).alias("asking_price"),
                             self.price.predict().alias("predicted_price"),
                             F.when(known, F.col("__yes")).alias("prob_yes"), "buying_decision")


def score_upcoming_listings(spark: SparkSession, data_dir: str, model_root: str | None = None, as_of: str = AS_OF,
                            refit: bool = False) -> DataFrame:
    """Predictions for the listings that become available after ``as_of``. Models stored under
    ``model_root`` are used as they are; where there are none, or with ``refit``, they are first
    fitted on all other listings."""
    listings = read_table(spark, data_dir, "listings")
    store = TableSet(spark, model_root or scratch_path(spark, "listing-models"))
    if refit or not store.exists("purchase_trees"):
        StoredListingModels.fit(listings.where(~is_upcoming(as_of)), store)
    return StoredListingModels.load(store).score(listings.where(is_upcoming(as_of)))
