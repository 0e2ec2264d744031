"""Drug shortages: the cleaned shortage table, its class enrichment and dashboard.

The feed is read as text with missing tokens as NULL, projected to its 14 reporting
columns and de-duplicated; a missing proprietary name takes the generic name; every
other gap becomes ``NONE``. The stored table is replaced in full on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import parse_us_date
from quarry.functions.missing import null_missing_tokens
from quarry.operators.cleaning import fill_sentinel
from quarry.operators.relational import enrich_from_lookup
from quarry.plans.sqlparts import SHORTAGE_COLS, norm_all
from quarry.session import scratch_path
from quarry.sources.files import write_snapshot
from quarry.sources.stored import StoredTable
from quarry.sources.tables import read_table

PRESENTATION = ["Generic_Name", "Company_Name", "Drug_Dosage_Form", "Drug_Strength"]


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shortage feed as text with missing-value tokens as NULL."""
    return null_missing_tokens(read_table(spark, data_dir, "shortages"))


def named_shortages(feed: DataFrame) -> DataFrame:
    """The 14 reporting columns, de-duplicated (NULLs equal), with a missing
    proprietary name taken from the generic name. This is the exported snapshot."""
    distinct = feed.select(*SHORTAGE_COLS).distinct()
    return distinct.withColumn("Proprietary_Name", F.coalesce("Proprietary_Name", "Generic_Name"))


def clean_shortages(feed: DataFrame) -> DataFrame:
    """:func:`named_shortages` with every remaining NULL as ``NONE``. Rows that became
    equal through the fills stay."""
    return fill_sentinel(named_shortages(feed), "NONE", SHORTAGE_COLS)


def build_table(feed: DataFrame, table_root: str | None = None,
                snapshot_path: str | None = None) -> DataFrame:
    """Clean the feed, export the snapshot taken before the ``NONE`` fill, and replace
    the stored table in full (a failed run leaves the previous version readable)."""
    if snapshot_path:
        write_snapshot(named_shortages(feed), snapshot_path)
    cleaned = clean_shortages(feed)
    if table_root:
        table = StoredTable(feed.sparkSession, table_root)
        table.replace(cleaned)
        return table.read()
    return cleaned


def ingredient_of(generic_name: Column, dosage_form: Column) -> Column:
    """The ingredient inside a generic name such as 'Amoxicillin sodium Tablet': the name
    without its trailing dosage form, upper-cased as the class lookup spells it."""
    name = F.trim(generic_name)
    suffix = F.concat(F.lit(" "), F.trim(dosage_form))
    has_form = F.lower(name).endswith(F.lower(suffix))
    bare = F.when(has_form, F.substring(name, F.lit(1), F.length(name) - F.length(suffix))).otherwise(name)
    return F.upper(F.trim(bare))


def enrich_class(table: DataFrame, class_lookup: DataFrame) -> DataFrame:
    """Attach ``therapeutic_class`` to every stored shortage row by the ingredient of its
    generic name (one class per ingredient, the smallest when the lookup has several);
    ``NONE`` names and unknown ingredients give NULL. Row count unchanged."""
    keyed = table.withColumn("__ingredient", F.when(F.col("Generic_Name") != "NONE",
                                                    ingredient_of(F.col("Generic_Name"),
                                                                  F.col("Drug_Dosage_Form"))))
    out = enrich_from_lookup(keyed, class_lookup, "__ingredient", "Therapeutic_Class",
                             lookup_key="Ingredient", out="therapeutic_class")
    return out.drop("__ingredient")


def dashboard(table: DataFrame) -> DataFrame:
    """The shortage dashboard as one long table (chart, category, shortages):

    * ``figure``: rows, distinct presentations, and presentations whose latest posted
      row is Current, Resolved or a discontinuation;
    * ``status``: rows per status;
    * ``therapeutic_category``: distinct presentations per category (a row listing two
      categories counts for both);
    * ``posting_year``: distinct presentations by year of initial posting;
    * ``company``: distinct presentations per company.
    """
    key = F.concat_ws("\u0001", *[F.col(c) for c in PRESENTATION])
    t = table.withColumn("__key", key)
    figures = t.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("__key").alias("presentations"))
    figures = figures.select(F.explode(F.array(
        F.struct(F.lit("figure").alias("chart"), F.lit("rows").alias("category"), F.col("rows").alias("shortages")),
        F.struct(F.lit("figure").alias("chart"), F.lit("presentations").alias("category"),
                 F.col("presentations").alias("shortages")))).alias("r")).select("r.*")
    # latest update day first, then the smallest status; rows without a usable day last
    day = parse_us_date(F.col("Date_of_Update"))
    preference = F.struct(F.coalesce(-F.unix_date(day), F.lit(1 << 30)).alias("d"), F.col("Status"))
    latest_status = t.groupBy("__key").agg(F.min_by("Status", preference).alias("s"))
    current = latest_status.groupBy(F.concat(F.lit("latest "), F.col("s")).alias("category")).agg(
        F.count(F.lit(1)).alias("shortages")).select(F.lit("figure").alias("chart"), "category", "shortages")
    status = t.groupBy(F.col("Status").alias("category")).agg(F.count(F.lit(1)).alias("shortages")).select(
        F.lit("status").alias("chart"), "category", "shortages")
    category = (t.select("__key", F.explode(F.split(F.col("Therapeutic_Category"), "; ")).alias("category"))
                .groupBy("category").agg(F.count_distinct("__key").alias("shortages"))
                .select(F.lit("therapeutic_category").alias("chart"), "category", "shortages"))
    year = (t.select("__key", F.year(parse_us_date(F.col("Initial_Posting_Date"))).cast("string").alias("category"))
            .groupBy("category").agg(F.count_distinct("__key").alias("shortages"))
            .select(F.lit("posting_year").alias("chart"), "category", "shortages"))
    company = (t.groupBy(F.col("Company_Name").alias("category")).agg(F.count_distinct("__key").alias("shortages"))
               .select(F.lit("company").alias("chart"), "category", "shortages"))
    out = figures
    for part in (current, status, category, year, company):
        out = out.unionByName(part)
    return out.withColumn("shortages", F.col("shortages").cast("bigint"))


# ---------------------------------------------------------------------------------------
# Jobs over the raw tables
# ---------------------------------------------------------------------------------------
def build_shortage_table(spark: SparkSession, data_dir: str, table_root: str | None = None,
                         snapshot_path: str | None = None) -> DataFrame:
    """Clean the feed into the stored shortage table (under ``table_root``, or a fresh
    folder under the checkpoint directory) and return the stored contents."""
    root = table_root or scratch_path(spark, "shortages")
    snap = snapshot_path or f"{root}_snapshot"
    return build_table(read_feed(spark, data_dir), root, snap)


def enrich_shortage_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned shortage table with the therapeutic class of each row's ingredient."""
    return enrich_class(clean_shortages(read_feed(spark, data_dir)),
                        read_table(spark, data_dir, "class_lookup"))


def shortage_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shortage dashboard's figures and charts as one long table."""
    return dashboard(clean_shortages(read_feed(spark, data_dir)))


BUILD_SHORTAGE_TABLE_SQL = f"""
WITH f AS (SELECT DISTINCT {norm_all(SHORTAGE_COLS)} FROM shortages)
SELECT coalesce(Proprietary_Name, Generic_Name, 'NONE') AS Proprietary_Name,
       {", ".join(f"coalesce({c}, 'NONE') AS {c}" for c in SHORTAGE_COLS[1:])}
FROM f
"""
