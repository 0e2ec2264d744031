"""Typed copies of the raw registry files, with bad rows set aside."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import parse_date
from quarry.plans.drugs import read_registry
from quarry.plans.sqlparts import EXCLUSIVITY_COLS, PATENT_COLS, PRODUCT_COLS, norm_all, parse_date as sql_parse_date
from quarry.session import materialize, scratch_path
from quarry.sources.table_set import TableSet

# Date columns of each table; the one that must be readable for a row to be loaded comes first.
DATES = {"products": ["Approval_Date"], "exclusivity": ["Exclusivity_Date"],
         "patents": ["Patent_Expire_Date_Text", "Submission_Date"]}


def checked_rows(name: str, rows: DataFrame, products: DataFrame) -> DataFrame:
    """The distinct rows with ``copies``, how often each occurs, and ``reason``, why it can't
    be loaded. Products can always be loaded; rows of the other tables need a known
    application, and a readable date if they have one."""
    distinct = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    if name == "products":
        return distinct.withColumn("reason", F.lit(None).cast("string"))
    known = products.select(F.col("Appl_No").alias("__known")).distinct()
    date = F.col(DATES[name][0])
    reasons = F.concat_ws("; ", F.when(F.col("__known").isNull(), "unknown application"),
                          F.when(date.isNotNull() & parse_date(date).isNull(), "unreadable date"))
    return (distinct.join(known, F.col("Appl_No") == F.col("__known"), "left")
            .withColumn("reason", F.nullif(reasons, F.lit(""))).drop("__known"))


def refresh_registry(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Replace the stored tables ``<name>`` and ``<name>_quarantine`` of the :class:`TableSet`
    at ``root`` by the given products, exclusivity and patents, and report the row counts of each.

    Dates are stored as dates, all other text as it is. All six tables change at once, after
    the last of them is complete."""
    stored, reports = TableSet(tables["products"].sparkSession, root), []
    for name, rows in tables.items():
        checked = materialize(checked_rows(name, rows, tables["products"]))
        bad = F.col("reason").isNotNull()
        stored.write(f"{name}_quarantine", checked.where(bad).drop("copies"))
        stored.write(name, checked.where(~bad).drop("copies", "reason").withColumns({d: parse_date(F.col(d)) for d in DATES[name]}))
        reports.append(checked.agg(
            F.lit(name).alias("table_name"), F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_read"),
            F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated"),
            F.count_if(bad).alias("quarantined"), F.count_if(~bad).alias("loaded")))
    stored.publish()
    return reduce(DataFrame.unionByName, reports)


def refresh_registry_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Reload products, exclusivity and patents into typed tables under ``root`` (or a fresh
    folder under the checkpoint directory) and report the row counts."""
    return refresh_registry({t: read_registry(spark, data_dir, t) for t in DATES}, root or scratch_path(spark, "registry"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views)
# ---------------------------------------------------------------------------------------
def _counts_sql(name: str, columns: list[str], bad: str) -> str:
    rows = f"(SELECT {norm_all(columns)} FROM {name})"
    return f"""
SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_read,
       (SELECT count(*) FROM {name}) - count(*) AS repeated,
       count(*) FILTER (WHERE {bad}) AS quarantined, count(*) FILTER (WHERE NOT ({bad})) AS loaded
FROM (SELECT DISTINCT * FROM {rows} r) d"""


def _bad_sql(date: str) -> str:
    return (f"Appl_No IS NULL OR Appl_No NOT IN (SELECT Appl_No FROM products WHERE Appl_No IS NOT NULL) "
            f"OR ({date} IS NOT NULL AND ({sql_parse_date(date)}) IS NULL)")


REFRESH_REGISTRY_SQL = " UNION ALL ".join([
    _counts_sql("products", PRODUCT_COLS, "false"),
    _counts_sql("exclusivity", EXCLUSIVITY_COLS, _bad_sql("Exclusivity_Date")),
    _counts_sql("patents", PATENT_COLS, _bad_sql("Patent_Expire_Date_Text"))])
