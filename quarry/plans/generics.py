"""What makers of generics can offer and when: products that stand in for those in shortage,
and the day by which a generic of a protected brand must be filed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.missing import null_missing_tokens
from quarry.plans.drugs import AS_OF, read_registry
from quarry.plans.episodes import EPISODES_SQL, compared, protection_ends, shortage_episodes
from quarry.plans.shortages import PRESENTATION, read_feed
from quarry.plans.sqlparts import norm_all, parse_date as sql_parse_date
from quarry.sources.tables import read_table

PRODUCT_KEY = ("Appl_Type", "Appl_No", "Product_No")


def marketed(products: DataFrame) -> DataFrame:
    """The products that aren't discontinued, with ``ingredient`` as it is compared."""
    return products.where(F.coalesce(F.col("Type") != "DISCN", F.lit(True))).withColumn(
        "ingredient", compared(F.col("Ingredient")))


def shortage_substitutes(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Every open shortage with the products that can replace it: same ingredient and strength,
    rated therapeutically equivalent, from a maker who isn't short of them.

    A shortage without substitutes keeps one row. Makers that are short are taken out of the
    products before these meet the shortages, so the join yields only what is returned."""
    short = (shortage_episodes(feed).where(F.col("end_day").isNull())
             .select(*PRESENTATION, compared(F.col("ingredient")).alias("ingredient")))
    makers_short = short.select("ingredient", F.col("Drug_Strength").alias("Strength"),
                                F.col("Company_Name").alias("maker")).distinct()
    equivalent = marketed(products).where(F.col("TE_Code").startswith("A") & (F.length("TE_Code") >= 2)).select(
        "ingredient", "Strength", *PRODUCT_KEY, "Trade_Name", F.col("Applicant_Full_Name").alias("maker")).distinct()
    offers = (equivalent.join(makers_short, ["ingredient", "Strength", "maker"], "left_anti")
              .withColumnRenamed("Strength", "Drug_Strength"))
    return short.join(offers, ["ingredient", "Drug_Strength"], "left").select(
        *PRESENTATION, *PRODUCT_KEY, "Trade_Name", "maker")


def generic_filings(products: DataFrame, exclusivity: DataFrame, patents: DataFrame, class_lookup: DataFrame,
                    approvals: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """For each brand product still protected after ``as_of``, the last day to file a generic
    that is to be approved when the protection ends.

    Approval is expected to take the mean days of first generic applications in the product's
    therapeutic class, or in all classes if the class is unknown or has none yet."""
    day = F.lit(as_of).cast("date")
    brands = marketed(products).where(F.col("Appl_Type") == "N").select("Appl_No", "Product_No", "ingredient").distinct()
    protected = protection_ends(exclusivity, patents).where(F.col("protected_until") > day)
    classes = class_lookup.groupBy(F.col("Ingredient").alias("ingredient")).agg(
        F.min(F.regexp_replace(F.trim("Therapeutic_Class"), "-multi_class$", "")).alias("therapeutic_class"))
    first = approvals.where((F.col("Type") == "ANDA") & (F.col("SubmissionType") == "ORIG") & F.col("Days").isNotNull())
    by_class = first.groupBy(F.col("Therapeutic_Class").alias("therapeutic_class")).agg(F.avg("Days").alias("class_days"))
    overall = first.select(F.avg("Days")).scalar()
    planned = (brands.join(protected, "Appl_No").join(classes, "ingredient", "left").join(by_class, "therapeutic_class", "left")
               .withColumn("expected_days", F.coalesce("class_days", overall))
               .withColumn("file_by", F.date_sub("protected_until", F.ceil("expected_days").cast("int"))))
    return planned.select("Appl_No", "Product_No", "ingredient", "therapeutic_class", "protected_until", "expected_days",
                          "file_by", (F.col("file_by") < day).alias("too_late"))


def find_shortage_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equivalent products of other makers for every drug presentation in shortage."""
    return shortage_substitutes(read_feed(spark, data_dir), read_registry(spark, data_dir, "products"))


def plan_generic_filings(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The day by which a generic of each protected brand product must be filed."""
    return generic_filings(*[read_registry(spark, data_dir, t) for t in ("products", "exclusivity", "patents")],
                           *[null_missing_tokens(read_table(spark, data_dir, t)) for t in ("class_lookup", "approvals")], as_of)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views)
# ---------------------------------------------------------------------------------------
_MARKETED = f"""
p AS (SELECT DISTINCT * REPLACE (upper(trim(Ingredient)) AS Ingredient) FROM (
        SELECT {norm_all([*PRODUCT_KEY, "Ingredient", "Strength", "Trade_Name", "Type", "TE_Code", "Applicant_Full_Name"])}
        FROM products) x WHERE Type IS DISTINCT FROM 'DISCN')"""

SHORTAGE_SUBSTITUTES_SQL = f"""
WITH {EPISODES_SQL}, {_MARKETED},
s AS (SELECT * REPLACE (upper(trim(ingredient)) AS ingredient) FROM episodes WHERE end_day IS NULL),
o AS (SELECT * FROM p WHERE TE_Code LIKE 'A_%' AND NOT EXISTS (
        SELECT 1 FROM s WHERE s.ingredient = p.Ingredient AND s.Drug_Strength = p.Strength
                          AND s.Company_Name = p.Applicant_Full_Name))
SELECT DISTINCT Generic_Name, Company_Name, Drug_Dosage_Form, Drug_Strength, Appl_Type, Appl_No, Product_No, Trade_Name,
       Applicant_Full_Name AS maker
FROM s LEFT JOIN o ON s.ingredient = o.Ingredient AND s.Drug_Strength = o.Strength
"""

GENERIC_FILINGS_SQL = f"""
WITH {_MARKETED},
e AS (SELECT Appl_No, {sql_parse_date("Exclusivity_Date")} AS day FROM exclusivity UNION ALL
      SELECT Appl_No, {sql_parse_date("Patent_Expire_Date_Text")} FROM patents WHERE Delist_Flag IS DISTINCT FROM 'Y'),
until AS (SELECT Appl_No, max(day) AS day FROM e GROUP BY 1 HAVING max(day) > DATE '{AS_OF}'),
cl AS (SELECT Ingredient, min(regexp_replace(trim(Therapeutic_Class), '-multi_class$', '')) AS cls
       FROM (SELECT {norm_all(["Ingredient", "Therapeutic_Class"])} FROM class_lookup) x GROUP BY 1),
a AS (SELECT {norm_all(["Therapeutic_Class"])}, Days FROM approvals WHERE Type = 'ANDA' AND SubmissionType = 'ORIG'),
f AS (SELECT DISTINCT p.Appl_No, Product_No, p.Ingredient AS ingredient, cls AS therapeutic_class, day AS protected_until,
             coalesce((SELECT avg(Days) FROM a WHERE a.Therapeutic_Class = cls), (SELECT avg(Days) FROM a)) AS expected_days
      FROM p JOIN until ON p.Appl_No = until.Appl_No LEFT JOIN cl ON p.Ingredient = cl.Ingredient WHERE Appl_Type = 'N')
SELECT *, protected_until - CAST(ceil(expected_days) AS INTEGER) AS file_by,
       protected_until - CAST(ceil(expected_days) AS INTEGER) < DATE '{AS_OF}' AS too_late
FROM f
"""
