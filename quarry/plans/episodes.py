"""What the shortage feed says about single presentations and ingredients over time.

A presentation is a generic name with its company, dosage form and strength. Its updates
are turned into shortage episodes; its ingredient links it to the class lookup and to the
drug registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import parse_date, parse_us_date
from quarry.functions.missing import null_missing_tokens
from quarry.plans.drugs import AS_OF, read_registry
from quarry.plans.shortages import PRESENTATION, read_feed
from quarry.plans.sqlparts import norm_all, parse_date as sql_parse_date
from quarry.sources.tables import read_table


def compared(ingredient: Column) -> Column:
    """An ingredient as it is compared across tables: without outer spaces, upper-cased."""
    return F.upper(F.trim(ingredient))


def presentations(feed: DataFrame) -> DataFrame:
    """The feed with upper-cased generic names, and with ``ingredient``: the generic name
    without the dosage form at its end."""
    upper = feed.withColumn("Generic_Name", F.upper("Generic_Name"))
    name, form = F.col("Generic_Name"), F.concat(F.lit(" "), F.upper("Drug_Dosage_Form"))
    bare = F.substring(name, F.lit(1), F.length(name) - F.length(form))
    return upper.withColumn("ingredient", F.when(name.endswith(form), bare).otherwise(name))


def shortage_episodes(feed: DataFrame) -> DataFrame:
    """Longest runs of successive update days on which a presentation is ``Current``, with
    its ``ingredient``. ``end_day`` is the next update day after the run, NULL while the
    shortage is open. Of several rows of a day, the one received last counts.

    Updates are reduced to one row per presentation and day before they are put in order, so
    repeated rows of a busy presentation are summed up where they are read."""
    key = [*PRESENTATION, "ingredient"]
    updates = (presentations(feed).withColumn("update_day", parse_us_date(F.col("Date_of_Update")))
               .where(F.col("Status").isNotNull() & F.col("update_day").isNotNull()))
    received = F.struct(-F.unix_micros("received_at"), F.col("Status"))
    days = updates.groupBy(*key, "update_day").agg(F.min_by("Status", received).alias("state"))
    order = Window.partitionBy(*key).orderBy("update_day")
    current = F.col("state") == "Current"
    runs = days.withColumns({"next_day": F.lead("update_day").over(order),
                             "run": F.sum(F.when(current, 0).otherwise(1)).over(order)}).where(current)
    episodes = runs.groupBy(*key, "run").agg(
        F.min("update_day").alias("start_day"), F.max_by("next_day", "update_day").alias("end_day"),
        F.count(F.lit(1)).alias("updates"))
    return episodes.select(*key, "start_day", "end_day", F.datediff("end_day", "start_day").alias("days"), "updates")


def class_coverage(feed: DataFrame, class_lookup: DataFrame) -> DataFrame:
    """Per therapeutic category, how many presentations it has and what share of them has a
    class in the lookup. A presentation counts for every category that one of its rows
    names, or for the category NULL if none does."""
    named = F.filter(F.transform(F.split("Therapeutic_Category", ";"), lambda c: F.trim(c)), lambda c: c != "")
    per = presentations(feed).groupBy(*PRESENTATION, "ingredient").agg(
        F.array_distinct(F.flatten(F.collect_set(named))).alias("categories"))
    known = class_lookup.where(F.col("Therapeutic_Class") != "Unknown").select(
        F.col("Ingredient").alias("ingredient"), F.lit(1).alias("known")).distinct()
    counts = (per.join(known, "ingredient", "left").select(F.explode_outer("categories").alias("category"), "known")
              .groupBy("category").agg(F.count(F.lit(1)).alias("presentations"), F.count("known").alias("with_class")))
    return counts.withColumn("share", F.col("with_class") / F.col("presentations"))


def protection_ends(exclusivity: DataFrame, patents: DataFrame) -> DataFrame:
    """The latest exclusivity or patent date of each application; delisted patents don't count."""
    return (exclusivity.select("Appl_No", parse_date(F.col("Exclusivity_Date")).alias("day"))
            .unionByName(patents.where(F.coalesce(F.col("Delist_Flag") != "Y", F.lit(True)))
                         .select("Appl_No", parse_date(F.col("Patent_Expire_Date_Text")).alias("day")))
            .groupBy("Appl_No").agg(F.max("day").alias("protected_until")))


def generic_opportunities(products: DataFrame, exclusivity: DataFrame, patents: DataFrame, feed: DataFrame,
                          as_of: str = AS_OF) -> DataFrame:
    """Brand products without protection after ``as_of`` whose ingredient is in shortage.

    Protection ends with the latest exclusivity or patent date of the application; delisted
    patents don't count. Discontinued products take no part."""
    sold = products.where(F.coalesce(F.col("Type") != "DISCN", F.lit(True))).withColumn(
        "ingredient", compared(F.col("Ingredient")))
    protected = protection_ends(exclusivity, patents)
    short = (shortage_episodes(feed).where(F.col("end_day").isNull())
             .groupBy(compared(F.col("ingredient")).alias("ingredient")).agg(F.count(F.lit(1)).alias("open_shortages")))
    makers = sold.where(F.col("Appl_Type") == "A").groupBy("ingredient").agg(
        F.count_distinct("Applicant_Full_Name").alias("generic_makers"))
    brands = sold.where(F.col("Appl_Type") == "N").select("Appl_No", "Product_No", "ingredient", "Trade_Name").distinct()
    free = F.col("protected_until").isNull() | (F.col("protected_until") <= F.lit(as_of).cast("date"))
    return (brands.join(short, "ingredient").join(protected, "Appl_No", "left").where(free).join(makers, "ingredient", "left")
            .select("Appl_No", "Product_No", "ingredient", "Trade_Name", "protected_until", "open_shortages",
                    F.coalesce("generic_makers", F.lit(0)).cast("long").alias("generic_makers")))


# ---------------------------------------------------------------------------------------
# Jobs over the raw tables
# ---------------------------------------------------------------------------------------
def reconstruct_shortage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each drug presentation went into shortage, when it came out, and how long it lasted."""
    return shortage_episodes(read_feed(spark, data_dir)).drop("ingredient")


def shortage_class_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of shortage presentations whose ingredient has a stored class, per category."""
    return class_coverage(read_feed(spark, data_dir), null_missing_tokens(read_table(spark, data_dir, "class_lookup")))


def find_generic_opportunities(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Brand products in shortage that a generic maker could copy now."""
    return generic_opportunities(*[read_registry(spark, data_dir, t) for t in ("products", "exclusivity", "patents")],
                                 read_feed(spark, data_dir), as_of)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views)
# ---------------------------------------------------------------------------------------
_FEED_COLUMNS = [*PRESENTATION, "Status", "Date_of_Update", "Therapeutic_Category"]
PRESENTATIONS_SQL = f"""
f AS (SELECT {norm_all(_FEED_COLUMNS)}, received_at FROM shortages),
u AS (SELECT * REPLACE (upper(Generic_Name) AS Generic_Name),
             CASE WHEN ends_with(upper(Generic_Name), ' ' || upper(Drug_Dosage_Form))
                  THEN left(upper(Generic_Name), length(Generic_Name) - length(Drug_Dosage_Form) - 1)
                  ELSE upper(Generic_Name) END AS ingredient FROM f)"""

EPISODES_SQL = f"""
{PRESENTATIONS_SQL},
d AS (SELECT *, CAST(try_strptime(Date_of_Update, '%m/%d/%Y') AS DATE) AS day FROM u),
one AS (SELECT * FROM d WHERE Status IS NOT NULL AND day IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY Generic_Name, Company_Name, Drug_Dosage_Form, Drug_Strength, day
                                   ORDER BY received_at DESC, Status) = 1),
seen AS (SELECT *, lead(day) OVER w AS next_day, row_number() OVER w
                - row_number() OVER (PARTITION BY Generic_Name, Company_Name, Drug_Dosage_Form, Drug_Strength,
                                     Status = 'Current' ORDER BY day) AS run FROM one
         WINDOW w AS (PARTITION BY Generic_Name, Company_Name, Drug_Dosage_Form, Drug_Strength ORDER BY day)),
episodes AS (SELECT Generic_Name, Company_Name, Drug_Dosage_Form, Drug_Strength, ingredient, min(day) AS start_day,
                    CASE WHEN bool_or(next_day IS NULL) THEN NULL ELSE max(next_day) END AS end_day, count(*) AS updates
             FROM seen WHERE Status = 'Current' GROUP BY 1, 2, 3, 4, 5, run)"""

SHORTAGE_EPISODES_SQL = f"""
WITH {EPISODES_SQL}
SELECT Generic_Name, Company_Name, Drug_Dosage_Form, Drug_Strength, start_day, end_day,
       CAST(end_day - start_day AS INTEGER) AS days, updates
FROM episodes
"""

SHORTAGE_CLASS_COVERAGE_SQL = f"""
WITH {PRESENTATIONS_SQL},
p AS (SELECT DISTINCT Generic_Name, Company_Name, Drug_Dosage_Form, Drug_Strength, ingredient FROM u),
c AS (SELECT DISTINCT Generic_Name, Company_Name, Drug_Dosage_Form, Drug_Strength, category
      FROM (SELECT *, trim(unnest(string_split(Therapeutic_Category, ';'))) AS category FROM u) x WHERE category <> ''),
b AS (SELECT c.category, p.ingredient IN (SELECT Ingredient FROM class_lookup WHERE Therapeutic_Class <> 'Unknown') AS known
      FROM p LEFT JOIN c ON p.Generic_Name IS NOT DISTINCT FROM c.Generic_Name
                        AND p.Company_Name IS NOT DISTINCT FROM c.Company_Name
                        AND p.Drug_Dosage_Form IS NOT DISTINCT FROM c.Drug_Dosage_Form
                        AND p.Drug_Strength IS NOT DISTINCT FROM c.Drug_Strength)
SELECT category, count(*) AS presentations, count(*) FILTER (WHERE known) AS with_class,
       count(*) FILTER (WHERE known) / count(*) AS share
FROM b GROUP BY 1
"""

GENERIC_OPPORTUNITIES_SQL = f"""
WITH {EPISODES_SQL},
p AS (SELECT DISTINCT * REPLACE (upper(trim(Ingredient)) AS Ingredient) FROM (
        SELECT {norm_all(["Appl_No", "Appl_Type", "Product_No", "Ingredient", "Trade_Name", "Type", "Applicant_Full_Name"])}
        FROM products) x WHERE Type IS DISTINCT FROM 'DISCN'),
e AS (SELECT Appl_No, {sql_parse_date("Exclusivity_Date")} AS day FROM exclusivity UNION ALL
      SELECT Appl_No, {sql_parse_date("Patent_Expire_Date_Text")} FROM patents WHERE Delist_Flag IS DISTINCT FROM 'Y'),
until AS (SELECT Appl_No, max(day) AS day FROM e GROUP BY 1),
short AS (SELECT upper(trim(ingredient)) AS i, count(*) AS n FROM episodes WHERE end_day IS NULL GROUP BY 1),
makers AS (SELECT Ingredient AS i, count(DISTINCT Applicant_Full_Name) AS n FROM p WHERE Appl_Type = 'A' GROUP BY 1)
SELECT p.Appl_No, Product_No, Ingredient AS ingredient, Trade_Name, until.day AS protected_until,
       short.n AS open_shortages, coalesce(makers.n, 0) AS generic_makers
FROM p JOIN short ON p.Ingredient = short.i LEFT JOIN until ON p.Appl_No = until.Appl_No
       LEFT JOIN makers ON p.Ingredient = makers.i
WHERE Appl_Type = 'N' AND (until.day IS NULL OR until.day <= DATE '{AS_OF}')
"""
