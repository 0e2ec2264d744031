"""Appraisal of listings by the most similar ones in their location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.listings import CLEAN_LISTINGS_SQL, clean_listings


def appraise(table: DataFrame, comparables: int = 5) -> DataFrame:
    """Each clean listing with a fair price: the median unit price of the ``comparables`` listings
    nearest in area, among those of its location and size, times its own area. Of equally near
    ones, smaller IDs come first. Without any, ``fair_price`` and ``ratio`` are NULL.

    Candidates are found once per distinct area. Of listings that share an area only the first
    few IDs can be chosen, and no listing needs more than a few areas on either side, so a
    location with most of the listings never meets itself row by row."""
    area = ["location", "size", "total_sqft"]
    first = F.row_number().over(Window.partitionBy(*area).orderBy("ID"))
    candidate = F.struct("ID", "total_sqft", "price_per_sqft")
    areas = (table.withColumn("first", first).where(F.col("first") <= comparables + 1)
             .groupBy(*area).agg(F.collect_list(candidate).alias("same")))
    around = Window.partitionBy("location", "size").orderBy("total_sqft").rowsBetween(-comparables, comparables)
    near = areas.select(*area, F.flatten(F.collect_list("same").over(around)).alias("near"))
    others = F.filter("near", lambda c: c["ID"] != F.col("ID"))
    nearest = F.slice(F.array_sort(F.transform(others, lambda c: F.struct(
        F.abs(c["total_sqft"] - F.col("total_sqft")).alias("distance"), c["ID"].alias("ID"), c["price_per_sqft"].alias("price")))),
        1, comparables)
    n, prices = F.size("prices"), F.col("prices")
    median = (F.get(prices, F.floor((n - 1) / 2).cast("int")) + F.get(prices, F.floor(n / 2).cast("int"))) / 2
    priced = (table.join(near, area, "left")
              .withColumn("prices", F.coalesce(F.array_sort(F.transform(nearest, lambda c: c["price"])), F.array().cast("array<double>")))
              .withColumn("fair_price", F.when(n > 0, median * F.col("total_sqft"))))
    return priced.select("ID", "total_price", n.alias("comparables"), "fair_price",
                         F.when(F.col("fair_price") != 0, F.col("total_price") / F.col("fair_price")).alias("ratio"))


def appraise_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asking price of every clean listing against the price of its five most similar ones."""
    return appraise(clean_listings(spark, data_dir))


APPRAISE_LISTINGS_SQL = f"""
WITH c AS MATERIALIZED ({CLEAN_LISTINGS_SQL}),
n AS (SELECT a.ID, b.price_per_sqft, row_number() OVER (PARTITION BY a.ID ORDER BY abs(b.total_sqft - a.total_sqft), b.ID) AS r
      FROM c a JOIN c b ON a.location = b.location AND a.size = b.size AND a.ID <> b.ID),
m AS (SELECT ID, count(*) AS n, median(price_per_sqft) AS price FROM n WHERE r <= 5 GROUP BY 1)
SELECT c.ID, total_price, CAST(coalesce(n, 0) AS INTEGER) AS comparables, price * total_sqft AS fair_price,
       total_price / nullif(price * total_sqft, 0) AS ratio
FROM c LEFT JOIN m ON c.ID = m.ID
"""
