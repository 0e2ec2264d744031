"""Drug exclusivity: the exclusivity table, its distinct view and the dashboard.

The exclusivity table answers "when does each marketed drug lose exclusivity?". It
joins every product to all exclusivity and patent rows of its application, keeps one
row per distinct combination of the reported columns, drops discontinued products,
derives the expiry date (exclusivity date, else approval date), the signed days from
the as-of day and a status, fills the remaining gaps with ``NONE`` and attaches the
therapeutic class of the ingredient.

The dashboard reads the ten-column distinct view of that table. A *drug* there is the
text ``trade_name|df;route|strength|exclusivity_code``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import days_until, parse_date, truncate_month
from quarry.functions.exclusivity import (expiry_bucket, expiry_status, expiring_flag,
                                          timeline_span)
from quarry.functions.missing import null_missing_tokens
from quarry.functions.text import composite_key, format_label
from quarry.operators.cleaning import exclude_value, fill_sentinel, filter_members
from quarry.operators.relational import enrich_from_lookup, left_join_chain
from quarry.operators.stats import single_value
from quarry.plans.sqlparts import (EXCLUSIVITY_COLS, PATENT_COLS, PRODUCT_COLS, norm_all,
                                   parse_date as sql_parse_date)
from quarry.session import scratch_path
from quarry.sources.stored import StoredTable
from quarry.sources.table_set import TableSet
from quarry.sources.tables import read_table

AS_OF = "2026-01-01"
# Equivalence codes that mark a prescription product without an equivalent generic.
GAP_TE_CODES = ("A", "BC", "BD", "BP", "BS", "BX")
TIMELINE_START, TIMELINE_END, TIMELINE_ANCHOR = "2025-01-21", "2031-11-15", "2035-01-01"

# Columns of the exclusivity table, in order.
EE_COLUMNS = ["ingredient", "df_route", "strength", "type", "te_code", "applicant",
              "exclusivity_date", "trade_name", "exclusivity_code",
              "days_to_exclusivity_expiry", "status", "ex_date", "approval_date",
              "patent_expire_date_text", "therapeutic_class"]
# Columns of the distinct view the dashboard reads, in order.
VIEW_COLUMNS = ["ingredient", "status", "applicant", "days_to_exclusivity_expiry", "ex_date",
                "trade_name", "df_route", "exclusivity_code", "strength", "therapeutic_class"]


# ---------------------------------------------------------------------------------------
# Inputs
# ---------------------------------------------------------------------------------------
def read_registry(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A registry table (products, exclusivity or patents) as text with missing-value
    tokens turned into NULL."""
    return null_missing_tokens(read_table(spark, data_dir, name))


def merged_snapshot(products: DataFrame, exclusivity: DataFrame, patents: DataFrame) -> DataFrame:
    """Every product left-joined to all exclusivity rows and then all patent rows of its
    application (NULL application numbers match each other). Columns shared by products
    and exclusivity get ``_x`` / ``_y``; patents' columns keep their names."""
    merged = left_join_chain(products, [exclusivity], ["Appl_No"])
    merged = left_join_chain(merged, [patents], ["Appl_No"])
    order = ([c if c not in ("Appl_Type", "Product_No") else c + "_x" for c in products.columns]
             + [c if c not in ("Appl_Type", "Product_No") else c + "_y"
                for c in exclusivity.columns if c != "Appl_No"]
             + [c for c in patents.columns if c != "Appl_No"])
    return merged.select(*[F.col(f"`{c}`") for c in order])


def build_exclusivity_table(products: DataFrame, exclusivity: DataFrame, patents: DataFrame | None,
                            class_lookup: DataFrame | None, as_of: str | _dt.date = AS_OF) -> DataFrame:
    """The 15-column exclusivity table (inputs already have missing tokens as NULL).
    Without ``patents``, no row has a patent date and rows can repeat: enough for the
    dashboard's distinct view and for distinct counts, with one wide shuffle less.

    Only three exclusivity and patent columns reach the distinct projection, so these sides
    are projected and de-duplicated before the joins, which then don't multiply their
    repeated rows. Products are the wide side and are shuffled once, for the joins; their
    repeated rows go with the final de-duplication."""
    p = products.select("Appl_No", "Ingredient", "Applicant", "Trade_Name", "Type", "DF_Route",
                        "Strength", "TE_Code", "Approval_Date")
    e = exclusivity.select("Appl_No", "Exclusivity_Code", "Exclusivity_Date").distinct()
    if patents is None:
        joined = left_join_chain(p, [e], ["Appl_No"]).withColumn("Patent_Expire_Date_Text", F.lit(None).cast("string"))
    else:
        t = patents.select("Appl_No", "Patent_Expire_Date_Text").distinct()
        joined = left_join_chain(p, [e, t], ["Appl_No"])
    ee = joined.select("Ingredient", "Applicant", "Exclusivity_Date", "Trade_Name", "Type",
                       "Exclusivity_Code", "DF_Route", "Strength", "TE_Code",
                       "Patent_Expire_Date_Text", "Approval_Date")
    if patents is not None:
        ee = ee.distinct()
    ee = exclude_value(ee, "Type", "DISCN")
    ee = ee.toDF(*[c.lower() for c in ee.columns])
    ee = ee.withColumn("te_code", F.coalesce("te_code", F.lit("A")))
    approval_day = parse_date(F.col("approval_date"))
    ee = ee.withColumns({
        "ex_day": F.coalesce(parse_date(F.col("exclusivity_date")), approval_day),
        "approval_day": approval_day,
        "exclusivity_code": F.coalesce("exclusivity_code", F.lit("Not Specified")),
    })
    ee = ee.withColumn("days_to_exclusivity_expiry", days_until(F.col("ex_day"), as_of))
    ee = ee.filter(F.col("days_to_exclusivity_expiry").isNotNull())
    ee = ee.withColumns({
        "status": expiry_status(F.col("days_to_exclusivity_expiry")),
        "ex_date": F.date_format("ex_day", "yyyy-MM-dd"),
        "approval_date": F.date_format("approval_day", "yyyy-MM-dd"),
    }).drop("ex_day", "approval_day")
    text_cols = [c for c in EE_COLUMNS if c not in ("days_to_exclusivity_expiry", "therapeutic_class")]
    ee = fill_sentinel(ee, "NONE", text_cols)
    if class_lookup is not None:
        ee = enrich_from_lookup(ee, class_lookup, "ingredient", "Therapeutic_Class",
                                lookup_key="Ingredient", out="therapeutic_class")
    else:
        ee = ee.withColumn("therapeutic_class", F.lit(None).cast("string"))
    return ee.select(*EE_COLUMNS)


def exclusivity_view(ee: DataFrame) -> DataFrame:
    """The dashboard's distinct ten-column view, days as integer and ex_date as date.
    De-duplicating removes the patent fan-out."""
    view = ee.select(*VIEW_COLUMNS).distinct()
    return view.withColumns({
        "days_to_exclusivity_expiry": F.col("days_to_exclusivity_expiry").cast("double").cast("int"),
        "ex_date": F.try_to_date("ex_date", "yyyy-MM-dd"),
    })


def drug(view: DataFrame | None = None) -> Column:
    """The dashboard's drug key; NULL when any part is NULL."""
    return composite_key(["trade_name", "df_route", "strength", "exclusivity_code"])


def _classes_filter(view: DataFrame, classes: Iterable[str] | None) -> DataFrame:
    return filter_members(view, {"therapeutic_class": classes})


# ---------------------------------------------------------------------------------------
# Dashboard figures and charts
# ---------------------------------------------------------------------------------------
def kpi_total_drugs_of(view: DataFrame, classes: Iterable[str] | None = None) -> DataFrame:
    return _classes_filter(view, classes).agg(F.count_distinct(drug()).alias("total_drugs"))


def kpi_expired_drugs_of(view: DataFrame, classes: Iterable[str] | None = None) -> DataFrame:
    expired = F.when(F.col("days_to_exclusivity_expiry") <= 0, drug())
    return _classes_filter(view, classes).agg(F.count_distinct(expired).alias("expired_drugs"))


def kpi_expiring_soon_of(view: DataFrame, classes: Iterable[str] | None = None,
                         horizon: int = 180) -> DataFrame:
    soon = expiring_flag(F.col("days_to_exclusivity_expiry"), horizon) == 1
    return _classes_filter(view, classes).filter(soon).agg(F.count(F.lit(1)).alias("expiring_soon"))


def summary_by_class(view: DataFrame, classes: Iterable[str] | None = None,
                     horizon: int = 180) -> DataFrame:
    """The three figures per therapeutic class (NULL is its own class), from one row per drug."""
    days = F.col("days_to_exclusivity_expiry")
    drugs = _classes_filter(view, classes).groupBy("therapeutic_class", drug().alias("drug")).agg(
        F.max(days <= 0).alias("expired"), F.sum(expiring_flag(days, horizon)).alias("soon"))
    return drugs.groupBy("therapeutic_class").agg(
        F.count("drug").alias("total_drugs"),
        F.count_if(F.col("expired") & F.col("drug").isNotNull()).alias("expired_drugs"),
        F.sum("soon").cast("bigint").alias("expiring_soon"))


def gap_classes(ee: DataFrame, classes: Iterable[str] | None = None, n: int = 10,
                rank_after_filters: bool = False) -> DataFrame:
    """Prescription trade names lacking an equivalent generic, for the ``n`` largest
    classes. By default classes are ranked by all their distinct trade names and the
    gap count is taken afterwards, so a class can be chosen by its size and show a small
    count; ``rank_after_filters`` ranks by the gap count itself.

    Both counts come from one aggregation per class, then a top-n of that small result."""
    listed = list(classes or [])
    base = ee.filter(F.col("therapeutic_class").isNotNull())
    if listed:
        base = base.filter(F.col("therapeutic_class").isin(*listed))
    is_gap = (F.col("type") == "RX") & F.col("te_code").isin(*GAP_TE_CODES)
    if rank_after_filters:
        per_class = (base.filter(is_gap).groupBy("therapeutic_class")
                     .agg(F.count_distinct("trade_name").alias("gap_trade_names")))
        return (per_class.orderBy(F.col("gap_trade_names").desc(), F.col("therapeutic_class"))
                .limit(n))
    per_class = base.groupBy("therapeutic_class").agg(
        F.count_distinct("trade_name").alias("__size"),
        F.count_distinct(F.when(is_gap, F.col("trade_name"))).alias("gap_trade_names"))
    chosen = per_class.orderBy(F.col("__size").desc(), F.col("therapeutic_class")).limit(n)
    return (chosen.filter(F.col("gap_trade_names") >= 1)
            .orderBy(F.col("gap_trade_names").desc(), F.col("therapeutic_class"))
            .select("therapeutic_class", "gap_trade_names"))


def variations_by_ingredient(ee: DataFrame, cls: str | None = None) -> DataFrame:
    """Per ingredient: distinct forms/routes and strengths, with the chart label."""
    rows = ee.filter(F.col("therapeutic_class") == cls) if cls is not None else ee
    counts = rows.groupBy("ingredient").agg(
        F.count_distinct("df_route").alias("n_forms"),
        F.count_distinct("strength").alias("n_strengths"))
    return counts.withColumn("label", format_label(F.col("n_forms"), " df;route | ",
                                                   F.col("n_strengths"), " Strength | "))


def timeline(view: DataFrame, classes: Iterable[str] | None = None,
             start: str = TIMELINE_START, end: str = TIMELINE_END,
             codes: Iterable[str] | None = None, anchor: str = TIMELINE_ANCHOR) -> DataFrame:
    """Timeline bars per trade name, expiry month, bucket, span and days, with the
    single value (or '*') of ingredient, applicant, code and date."""
    kept = filter_members(view, {"therapeutic_class": classes, "exclusivity_code": codes})
    kept = kept.filter(F.col("ex_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    days = F.col("days_to_exclusivity_expiry")
    keyed = kept.withColumns({
        "month": truncate_month(F.col("ex_date")),
        "expiry_bucket": expiry_bucket(days),
        "span": timeline_span(F.col("ex_date"), days, anchor).cast("int"),
        "days": days.cast("int"),
        "ex_date_text": F.date_format("ex_date", "yyyy-MM-dd"),
    })
    return keyed.groupBy("trade_name", "month", "expiry_bucket", "span", "days").agg(
        single_value(F.col("ingredient")).alias("ingredient"),
        single_value(F.col("applicant")).alias("applicant"),
        single_value(F.col("exclusivity_code")).alias("exclusivity_code"),
        single_value(F.col("ex_date_text")).alias("ex_date"))


def bucket_counts(view: DataFrame) -> DataFrame:
    return (view.groupBy(expiry_bucket(F.col("days_to_exclusivity_expiry")).alias("expiry_bucket"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def generic_entry(view: DataFrame, horizon: int = 180) -> DataFrame:
    """One row per drug: 1 if any row has ended or ends within ``horizon`` days."""
    days = F.col("days_to_exclusivity_expiry")
    return (view.withColumn("drug", drug()).filter(F.col("drug").isNotNull()).groupBy("drug")
            .agg(F.max(F.when(days <= horizon, 1).otherwise(0)).alias("generic_entry"),
                 F.min(days).cast("int").alias("min_days")))


def expiry_calendar(view: DataFrame) -> DataFrame:
    """Distinct drugs losing exclusivity per class and month, after the as-of day."""
    future = view.filter(F.col("days_to_exclusivity_expiry") > 0)
    return (future.groupBy("therapeutic_class", truncate_month(F.col("ex_date")).alias("month"))
            .agg(F.count_distinct(drug()).alias("drugs")))


def applicant_exposure(view: DataFrame, horizon: int = 365) -> DataFrame:
    """Per applicant: distinct drugs, those expiring within ``horizon`` days, and the share."""
    days = F.col("days_to_exclusivity_expiry")
    soon = F.when((days > 0) & (days <= horizon), drug())
    per = view.groupBy("applicant").agg(F.count_distinct(drug()).alias("total_drugs"),
                                        F.count_distinct(soon).alias("expiring_drugs"))
    return per.withColumn("share", F.when(F.col("total_drugs") > 0,
                                          F.col("expiring_drugs") / F.col("total_drugs")))


def approximate_distincts(ee: DataFrame, cols: Sequence[str] = ("ingredient", "trade_name",
                                                                "applicant", "therapeutic_class"),
                          rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-NULL values per column, one pass."""
    wide = ee.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in cols])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("approx_distinct"))
            for c in cols]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def materialize_extract(ee: DataFrame, target: str) -> DataFrame:
    """Write the exclusivity table (``ee``) and its distinct view as Parquet under ``target``
    with a record of their row counts (``refresh_record``), replacing the extract of an earlier
    run: readers of the :class:`TableSet` there change to all three at once. Row counts come
    from the written files, so they are the rows that were actually written."""
    spark, tables, records = ee.sparkSession, TableSet(ee.sparkSession, target), []
    written = tables.write("ee", ee)
    records.append(("ee", written.count(), _dt.datetime.now(_dt.timezone.utc)))
    view = tables.write("exclusivity_view", exclusivity_view(written))
    records.append(("exclusivity_view", view.count(), _dt.datetime.now(_dt.timezone.utc)))
    record = tables.write("refresh_record", spark.createDataFrame(
        records, "table_name string, row_count bigint, refreshed_at timestamp").coalesce(1))
    tables.publish()
    return record


# ---------------------------------------------------------------------------------------
# Jobs over the raw tables
# ---------------------------------------------------------------------------------------
def _ee(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return build_exclusivity_table(read_registry(spark, data_dir, "products"),
                                   read_registry(spark, data_dir, "exclusivity"),
                                   read_registry(spark, data_dir, "patents"),
                                   read_table(spark, data_dir, "class_lookup"), as_of)


def _unpatented(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The exclusivity table, rows repeated, for figures that don't use patent dates or count its rows."""
    return build_exclusivity_table(read_registry(spark, data_dir, "products"),
                                   read_registry(spark, data_dir, "exclusivity"), None,
                                   read_table(spark, data_dir, "class_lookup"), as_of)


def _view(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return exclusivity_view(_unpatented(spark, data_dir, as_of))


def normalize_missing_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product file as text with missing-value tokens as NULL."""
    return read_registry(spark, data_dir, "products")


def merged_drug_snapshot(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The wide pre-cleaning snapshot, written as a new version of the Parquet file set
    at ``path`` (or a fresh folder under the checkpoint directory) and returned from the
    written files."""
    snap = merged_snapshot(read_registry(spark, data_dir, "products"),
                           read_registry(spark, data_dir, "exclusivity"),
                           read_registry(spark, data_dir, "patents"))
    table = StoredTable(spark, path or scratch_path(spark, "merged-drug-snapshot"))
    table.replace(snap)
    return table.read()


def parse_drug_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product approval dates parsed from their raw text."""
    p = read_table(spark, data_dir, "products")
    return p.select("Appl_No", "Product_No", "Approval_Date",
                    parse_date(F.col("Approval_Date")).alias("approval_day"))


def enrich_therapeutic_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored therapeutic class attached to every product row by ingredient."""
    p = read_registry(spark, data_dir, "products").select("Appl_No", "Product_No", "Ingredient")
    return enrich_from_lookup(p, read_table(spark, data_dir, "class_lookup"), "Ingredient",
                              "Therapeutic_Class", out="therapeutic_class")


def build_exclusivity(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The 15-column exclusivity table."""
    return _ee(spark, data_dir, as_of)


def exclusivity_view_of(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The dashboard's ten-column distinct view."""
    return _view(spark, data_dir, as_of)


def kpi_total_drugs(spark: SparkSession, data_dir: str, classes: Sequence[str] = ()) -> DataFrame:
    """Dashboard figure: distinct drugs in the exclusivity view, optionally for some classes."""
    return kpi_total_drugs_of(_view(spark, data_dir), classes)


def kpi_expired_drugs(spark: SparkSession, data_dir: str, classes: Sequence[str] = ()) -> DataFrame:
    """Dashboard figure: distinct drugs with at least one expired exclusivity row."""
    return kpi_expired_drugs_of(_view(spark, data_dir), classes)


def kpi_expiring_soon(spark: SparkSession, data_dir: str, classes: Sequence[str] = (),
                      horizon: int = 180) -> DataFrame:
    """Dashboard figure: view rows whose exclusivity ends within ``horizon`` days (rows, not drugs)."""
    return kpi_expiring_soon_of(_view(spark, data_dir), classes, horizon)


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three dashboard figures for every therapeutic class; also the class filter's value list."""
    return summary_by_class(_view(spark, data_dir))


def equivalence_gaps(spark: SparkSession, data_dir: str, classes: Sequence[str] = (),
                     n: int = 10) -> DataFrame:
    """Prescription trade names without an equivalent generic, for the ``n`` largest classes."""
    return gap_classes(_unpatented(spark, data_dir), classes, n)


def equivalence_gaps_ranked_after_filters(spark: SparkSession, data_dir: str,
                                          classes: Sequence[str] = (), n: int = 10) -> DataFrame:
    """The gap chart with classes ranked by their gap count instead of their size."""
    return gap_classes(_unpatented(spark, data_dir), classes, n, rank_after_filters=True)


def ingredient_variations(spark: SparkSession, data_dir: str, cls: str | None = None) -> DataFrame:
    """Drill-down: distinct forms/routes and strengths per ingredient, with the chart label."""
    return variations_by_ingredient(_unpatented(spark, data_dir), cls)


def exclusivity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timeline bars per trade name and expiry month inside the saved date range."""
    return timeline(_view(spark, data_dir))


def expiry_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """View rows per expiry bucket, from expired to exclusive for four more years."""
    return bucket_counts(_view(spark, data_dir))


def generic_entry_candidates(spark: SparkSession, data_dir: str, horizon: int = 180) -> DataFrame:
    """Per drug: 1 when its exclusivity has ended or ends within ``horizon`` days."""
    return generic_entry(_view(spark, data_dir), horizon)


def exclusivity_expiry_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct drugs losing exclusivity per class and month, after the as-of day."""
    return expiry_calendar(_view(spark, data_dir))


def applicant_expiry_exposure(spark: SparkSession, data_dir: str, horizon: int = 365) -> DataFrame:
    """Per applicant: distinct drugs, those expiring within ``horizon`` days, and the share."""
    return applicant_exposure(_view(spark, data_dir), horizon)


def approx_distinct_drug_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract metadata: approximate distinct ingredients, trade names, applicants and classes."""
    return approximate_distincts(_unpatented(spark, data_dir))


def materialize_exclusivity_extract(spark: SparkSession, data_dir: str,
                                    target: str | None = None) -> DataFrame:
    """Write the extract (to ``target`` or a fresh folder under the checkpoint
    directory) and return its refresh record."""
    return materialize_extract(_ee(spark, data_dir),
                               target or scratch_path(spark, "exclusivity-extract"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views)
# ---------------------------------------------------------------------------------------
_PD_EXCL = sql_parse_date("Exclusivity_Date")
_PD_APPR = sql_parse_date("Approval_Date")

EXCLUSIVITY_TABLE_SQL = f"""
WITH pr AS (SELECT {norm_all(PRODUCT_COLS)} FROM products),
ex AS (SELECT {norm_all(EXCLUSIVITY_COLS)} FROM exclusivity),
pa AS (SELECT {norm_all(PATENT_COLS)} FROM patents),
m AS (
  SELECT DISTINCT pr.Ingredient, pr.Applicant, ex.Exclusivity_Date, pr.Trade_Name, pr.Type,
         ex.Exclusivity_Code, pr.DF_Route, pr.Strength, pr.TE_Code, pa.Patent_Expire_Date_Text,
         pr.Approval_Date
  FROM pr LEFT JOIN ex ON pr.Appl_No IS NOT DISTINCT FROM ex.Appl_No
          LEFT JOIN pa ON pr.Appl_No IS NOT DISTINCT FROM pa.Appl_No),
d AS (
  SELECT *, coalesce({_PD_EXCL}, {_PD_APPR}) AS ex_d, {_PD_APPR} AS appr_d
  FROM m WHERE Type IS DISTINCT FROM 'DISCN'),
cl AS (SELECT Ingredient AS lk, min(Therapeutic_Class) AS cls FROM class_lookup GROUP BY 1),
ee AS (
  SELECT coalesce(Ingredient, 'NONE') AS ingredient, coalesce(DF_Route, 'NONE') AS df_route,
         coalesce(Strength, 'NONE') AS strength, coalesce(Type, 'NONE') AS type,
         coalesce(TE_Code, 'A') AS te_code, coalesce(Applicant, 'NONE') AS applicant,
         coalesce(Exclusivity_Date, 'NONE') AS exclusivity_date,
         coalesce(Trade_Name, 'NONE') AS trade_name,
         coalesce(Exclusivity_Code, 'Not Specified') AS exclusivity_code,
         CAST(ex_d - DATE '{AS_OF}' AS INTEGER) AS days_to_exclusivity_expiry,
         CASE WHEN ex_d - DATE '{AS_OF}' > 0 THEN 'yet to expire' ELSE 'expired' END AS status,
         strftime(ex_d, '%Y-%m-%d') AS ex_date,
         coalesce(strftime(appr_d, '%Y-%m-%d'), 'NONE') AS approval_date,
         coalesce(Patent_Expire_Date_Text, 'NONE') AS patent_expire_date_text
  FROM d WHERE ex_d IS NOT NULL)
SELECT ee.*, cl.cls AS therapeutic_class FROM ee LEFT JOIN cl ON ee.ingredient = cl.lk
"""

EXCLUSIVITY_VIEW_SQL = f"""
SELECT DISTINCT ingredient, status, applicant, days_to_exclusivity_expiry,
       CAST(ex_date AS DATE) AS ex_date, trade_name, df_route, exclusivity_code, strength,
       therapeutic_class
FROM ({EXCLUSIVITY_TABLE_SQL}) ee
"""

_DRUG = "(trade_name || '|' || df_route || '|' || strength || '|' || exclusivity_code)"

KPI_TOTAL_DRUGS_SQL = f"SELECT count(DISTINCT {_DRUG}) AS total_drugs FROM ({EXCLUSIVITY_VIEW_SQL}) v"

KPI_EXPIRED_DRUGS_SQL = (f"SELECT count(DISTINCT CASE WHEN days_to_exclusivity_expiry <= 0 "
                         f"THEN {_DRUG} END) AS expired_drugs FROM ({EXCLUSIVITY_VIEW_SQL}) v")

KPI_EXPIRING_SOON_SQL = (f"SELECT CAST(count_if(days_to_exclusivity_expiry > 0 AND "
                         f"days_to_exclusivity_expiry <= 180) AS BIGINT) AS expiring_soon "
                         f"FROM ({EXCLUSIVITY_VIEW_SQL}) v")

DASHBOARD_SUMMARY_SQL = f"""
SELECT therapeutic_class, count(DISTINCT {_DRUG}) AS total_drugs,
       count(DISTINCT CASE WHEN days_to_exclusivity_expiry <= 0 THEN {_DRUG} END) AS expired_drugs,
       CAST(count_if(days_to_exclusivity_expiry > 0 AND days_to_exclusivity_expiry <= 180) AS BIGINT)
         AS expiring_soon
FROM ({EXCLUSIVITY_VIEW_SQL}) v GROUP BY therapeutic_class
"""

_GAP = "type = 'RX' AND te_code IN ('A', 'BC', 'BD', 'BP', 'BS', 'BX')"

EQUIVALENCE_GAPS_SQL = f"""
WITH per AS (
  SELECT therapeutic_class, count(DISTINCT trade_name) AS size,
         count(DISTINCT CASE WHEN {_GAP} THEN trade_name END) AS gap_trade_names
  FROM ({EXCLUSIVITY_TABLE_SQL}) ee WHERE therapeutic_class IS NOT NULL
  GROUP BY therapeutic_class),
chosen AS (SELECT * FROM per ORDER BY size DESC, therapeutic_class LIMIT 10)
SELECT therapeutic_class, gap_trade_names FROM chosen WHERE gap_trade_names >= 1
"""

EQUIVALENCE_GAPS_RANKED_AFTER_FILTERS_SQL = f"""
SELECT therapeutic_class, count(DISTINCT trade_name) AS gap_trade_names
FROM ({EXCLUSIVITY_TABLE_SQL}) ee WHERE therapeutic_class IS NOT NULL AND {_GAP}
GROUP BY therapeutic_class ORDER BY gap_trade_names DESC, therapeutic_class LIMIT 10
"""

INGREDIENT_VARIATIONS_SQL = f"""
SELECT ingredient, count(DISTINCT df_route) AS n_forms, count(DISTINCT strength) AS n_strengths,
       CAST(count(DISTINCT df_route) AS VARCHAR) || ' df;route | ' ||
       CAST(count(DISTINCT strength) AS VARCHAR) || ' Strength | ' AS label
FROM ({EXCLUSIVITY_TABLE_SQL}) ee GROUP BY ingredient
"""

_BUCKET = """CASE WHEN d <= 0 THEN 'Expired' WHEN d <= 365 THEN 'Expiring Soon'
  WHEN d <= 730 THEN 'Expiring within 2 years' WHEN d <= 1095 THEN 'Expiring within 3 years'
  WHEN d >= 1096 THEN 'Exclusive for next 4 years' END"""


def _single(col: str) -> str:
    return (f"CASE WHEN min({col}) IS NULL THEN NULL WHEN min({col}) = max({col}) "
            f"THEN CAST(min({col}) AS VARCHAR) ELSE '*' END")


EXCLUSIVITY_TIMELINE_SQL = f"""
WITH v AS (SELECT *, days_to_exclusivity_expiry AS d FROM ({EXCLUSIVITY_VIEW_SQL}) x
           WHERE ex_date BETWEEN DATE '{TIMELINE_START}' AND DATE '{TIMELINE_END}')
SELECT trade_name, CAST(date_trunc('month', ex_date) AS DATE) AS month, {_BUCKET} AS expiry_bucket,
       CAST((DATE '{TIMELINE_ANCHOR}' - ex_date) + d AS INTEGER) AS span, CAST(d AS INTEGER) AS days,
       {_single('ingredient')} AS ingredient, {_single('applicant')} AS applicant,
       {_single('exclusivity_code')} AS exclusivity_code,
       {_single("strftime(ex_date, '%Y-%m-%d')")} AS ex_date
FROM v GROUP BY 1, 2, 3, 4, 5
"""

EXPIRY_BUCKET_COUNTS_SQL = f"""
SELECT {_BUCKET} AS expiry_bucket, count(*) AS row_count
FROM (SELECT days_to_exclusivity_expiry AS d FROM ({EXCLUSIVITY_VIEW_SQL}) x) v GROUP BY 1
"""

GENERIC_ENTRY_CANDIDATES_SQL = f"""
SELECT {_DRUG} AS drug, max(CASE WHEN days_to_exclusivity_expiry <= 180 THEN 1 ELSE 0 END) AS generic_entry,
       CAST(min(days_to_exclusivity_expiry) AS INTEGER) AS min_days
FROM ({EXCLUSIVITY_VIEW_SQL}) v WHERE {_DRUG} IS NOT NULL GROUP BY 1
"""

EXCLUSIVITY_EXPIRY_CALENDAR_SQL = f"""
SELECT therapeutic_class, CAST(date_trunc('month', ex_date) AS DATE) AS month,
       count(DISTINCT {_DRUG}) AS drugs
FROM ({EXCLUSIVITY_VIEW_SQL}) v WHERE days_to_exclusivity_expiry > 0 GROUP BY 1, 2
"""

APPLICANT_EXPIRY_EXPOSURE_SQL = f"""
SELECT applicant, count(DISTINCT {_DRUG}) AS total_drugs,
       count(DISTINCT CASE WHEN days_to_exclusivity_expiry > 0 AND days_to_exclusivity_expiry <= 365
                           THEN {_DRUG} END) AS expiring_drugs,
       CASE WHEN count(DISTINCT {_DRUG}) > 0 THEN
         count(DISTINCT CASE WHEN days_to_exclusivity_expiry > 0 AND days_to_exclusivity_expiry <= 365
                             THEN {_DRUG} END) / count(DISTINCT {_DRUG}) END AS share
FROM ({EXCLUSIVITY_VIEW_SQL}) v GROUP BY applicant
"""

NORMALIZE_MISSING_TOKENS_SQL = f"SELECT {norm_all(PRODUCT_COLS)} FROM products"

PARSE_DRUG_DATES_SQL = (f"SELECT Appl_No, Product_No, Approval_Date, {_PD_APPR} AS approval_day "
                        f"FROM products")

ENRICH_THERAPEUTIC_CLASS_SQL = f"""
WITH pr AS (SELECT {norm_all(['Appl_No', 'Product_No', 'Ingredient'])} FROM products),
cl AS (SELECT Ingredient AS lk, min(Therapeutic_Class) AS cls FROM class_lookup GROUP BY 1)
SELECT pr.Appl_No, pr.Product_No, pr.Ingredient, cl.cls AS therapeutic_class
FROM pr LEFT JOIN cl ON pr.Ingredient = cl.lk
"""

_SNAP_COLS = (["Ingredient", "DF_Route", "Trade_Name", "Applicant", "Strength"]
              + ['pr.Appl_Type AS Appl_Type_x', "pr.Appl_No", "pr.Product_No AS Product_No_x",
                 "TE_Code", "Approval_Date", "RLD", "RS", "Type", "Applicant_Full_Name",
                 "ex.Appl_Type AS Appl_Type_y", "ex.Product_No AS Product_No_y", "Exclusivity_Code",
                 "Exclusivity_Date", "pa.Appl_Type", "pa.Product_No", "Patent_No",
                 "Patent_Expire_Date_Text", "Drug_Substance_Flag", "Drug_Product_Flag",
                 "Patent_Use_Code", "Delist_Flag", "Submission_Date"])

MERGED_DRUG_SNAPSHOT_SQL = f"""
WITH pr AS (SELECT {norm_all(PRODUCT_COLS)} FROM products),
ex AS (SELECT {norm_all(EXCLUSIVITY_COLS)} FROM exclusivity),
pa AS (SELECT {norm_all(PATENT_COLS)} FROM patents)
SELECT {", ".join(_SNAP_COLS)}
FROM pr LEFT JOIN ex ON pr.Appl_No IS NOT DISTINCT FROM ex.Appl_No
        LEFT JOIN pa ON pr.Appl_No IS NOT DISTINCT FROM pa.Appl_No
"""
