"""How likely each registered ingredient is to fall into shortage within a year.

A logistic model learns from past years: what was known of an ingredient's shortages on a
day, against whether a new one was posted in the year after it. Only feed rows received
before the as-of day take part in that, so the predictions are those that could have been
made then."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import parse_us_date
from quarry.operators.models import assemble, fit_model, probability_of
from quarry.plans.drugs import read_registry
from quarry.plans.episodes import compared, presentations
from quarry.plans.shortages import PRESENTATION, read_feed
from quarry.session import materialize, scratch_path
from quarry.sources.stored import StoredTable

RISK_AS_OF = "2025-01-01"
FEATURES = ["all_time", "last_three_years", "last_year", "makers"]


def posted_shortages(feed: DataFrame) -> DataFrame:
    """One row per presentation and day of initial posting: ``ingredient``, ``posted`` and
    ``known_at``, when its first row was received."""
    posted = presentations(feed).withColumn("posted", parse_us_date(F.col("Initial_Posting_Date")))
    return (posted.where(F.col("posted").isNotNull()).groupBy(*PRESENTATION, "ingredient", "posted")
            .agg(F.min("received_at").alias("known_at")).select("ingredient", "posted", "known_at"))


def _history(ingredients: DataFrame, shortages: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """For each ingredient and each of a few ``days``: its shortages known before the day, and
    those posted in the year from it on."""
    day = F.col("day")
    known = (F.col("posted") < day) & (F.col("known_at") < F.to_timestamp(F.concat(day.cast("string"), F.lit("T00:00:00Z"))))
    dated = F.explode(F.array(*[F.lit(d) for d in days])).alias("day")
    per = shortages.select("*", dated).groupBy("ingredient", "day").agg(
        F.count_if(known).alias("past"),
        F.count_if(known & (F.col("posted") >= F.add_months(day, -36))).alias("past_three"),
        F.count_if(known & (F.col("posted") >= F.add_months(day, -12))).alias("past_one"),
        F.count_if((F.col("posted") >= day) & (F.col("posted") < F.add_months(day, 12))).alias("new"))
    counts = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("past", "past_three", "past_one", "new")}
    joined = ingredients.select("*", dated).join(per, ["ingredient", "day"], "left").withColumns(counts)
    return joined.withColumns({"all_time": F.log1p("past"), "last_three_years": F.log1p("past_three"),
                               "last_year": F.log1p("past_one"), "makers": F.log1p("n_makers")})


def years_before(day: dt.date, years: int) -> dt.date:
    """The same day so many years earlier; 28 February where a year has no 29th."""
    try:
        return day.replace(year=day.year - years)
    except ValueError:
        return day.replace(year=day.year - years, day=28)


def shortage_risk(products: DataFrame, feed: DataFrame, as_of: str = RISK_AS_OF, years: int = 5) -> DataFrame:
    """Per registered ingredient: ``past_shortages`` known on ``as_of``, ``new_shortages`` of
    the year from then on, and ``risk``, the predicted probability of at least one.

    The model is fitted on the ``years`` years before ``as_of``."""
    start = dt.date.fromisoformat(as_of)
    ingredients = (products.groupBy(compared(F.col("Ingredient")).alias("ingredient"))
                   .agg(F.approx_count_distinct("Applicant_Full_Name").alias("n_makers")).where(F.col("ingredient").isNotNull()))
    shortages = materialize(posted_shortages(feed))
    then = shortages.where(F.col("known_at") < F.to_timestamp(F.lit(f"{as_of}T00:00:00Z")))
    learned = _history(ingredients, then, [years_before(start, y) for y in range(1, years + 1)])
    data = assemble(learned.withColumn("label", (F.col("new") > 0).cast("double")), FEATURES).select("features", "label")
    now = assemble(_history(ingredients, shortages, [start]), FEATURES)
    if data.isEmpty():
        return now.select("ingredient", F.col("past").alias("past_shortages"), F.col("new").alias("new_shortages"),
                          F.lit(0.0).alias("risk"))
    model = fit_model(LogisticRegression(regParam=1e-3), data)
    return model.transform(now).select("ingredient", F.col("past").alias("past_shortages"),
                                       F.col("new").alias("new_shortages"), probability_of(1).alias("risk"))


def risk_separation(risks: DataFrame) -> DataFrame:
    """How well the risks tell ingredients with a new shortage from the others: the number and
    mean risk of both, and the area under the ROC curve."""
    happened = F.col("new_shortages") > 0
    area = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
        risks.select("risk", happened.cast("double").alias("label")))
    return risks.agg(F.count_if(happened).alias("with_shortage"), F.count_if(~happened).alias("without_shortage"),
                     F.avg(F.when(happened, F.col("risk"))).alias("mean_risk_with"),
                     F.avg(F.when(~happened, F.col("risk"))).alias("mean_risk_without"),
                     F.lit(float(area)).alias("area_under_roc"))


def predict_shortage_risk(spark: SparkSession, data_dir: str, as_of: str = RISK_AS_OF,
                          report_root: str | None = None) -> DataFrame:
    """Shortage risk of every registered ingredient beside what happened. How well the risks
    separate the two outcomes is stored as a table at ``report_root`` (or in a fresh folder
    under the checkpoint directory)."""
    risks = materialize(shortage_risk(read_registry(spark, data_dir, "products"), read_feed(spark, data_dir), as_of))
    StoredTable(spark, report_root or scratch_path(spark, "shortage-risk-report")).replace(risk_separation(risks))
    return risks
