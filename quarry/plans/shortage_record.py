"""A monthly record of the open shortages per therapeutic category.

Each month is stated as it was known at its end, from the updates received until then, so a
late update never changes an earlier month and every month can be added to the stored record
once and for all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import parse_us_date
from quarry.plans.episodes import PRESENTATIONS_SQL, presentations
from quarry.plans.shortages import PRESENTATION, read_feed
from quarry.session import scratch_path
from quarry.sources.parted import PartedTable

RECORD_COLUMNS = ["month", "category", "open_shortages", "opened", "closed"]


def monthly_shortages(feed: DataFrame) -> DataFrame:
    """Per month (its first day) and category: the presentations whose newest update is
    ``Current`` (``open_shortages``), how many of them weren't so a month before (``opened``),
    and how many were then but aren't now (``closed``).

    A presentation belongs to every category that one of its updates has named so far, or to
    NULL. The feed is reduced to one row per presentation and month in which an update came.
    From these follow the months in which a category's counts change, and only then are the
    months in between filled in, so rows don't multiply by the number of months."""
    updates = (presentations(feed).withColumn("update_day", parse_us_date(F.col("Date_of_Update")))
               .where(F.col("Status").isNotNull() & F.col("update_day").isNotNull())
               .withColumn("month", F.trunc("received_at", "month")))
    newest = F.struct(-F.unix_date("update_day"), -F.unix_micros("received_at"), F.col("Status").alias("status"))
    named = F.filter(F.transform(F.split("Therapeutic_Category", ";"), lambda c: F.trim(c)), lambda c: c != "")
    changes = updates.groupBy(*PRESENTATION, "month").agg(F.min(newest).alias("newest"), F.flatten(F.collect_set(named)).alias("named"))

    own = Window.partitionBy(*PRESENTATION).orderBy("month")
    states = changes.select(
        *PRESENTATION, "month", (F.min("newest").over(own)["status"] == "Current").cast("int").alias("open"),
        F.array_distinct(F.flatten(F.collect_list("named").over(own))).alias("categories"))
    states = states.withColumns({"before": F.coalesce(F.lag("open").over(own), F.lit(0)), "until": F.lead("month").over(own)})
    begin = F.struct("month", F.lit(1).alias("known"), "open", (F.col("open") > F.col("before")).cast("int").alias("opened"),
                     (F.col("open") < F.col("before")).cast("int").alias("closed"))
    end = F.struct(F.col("until").alias("month"), F.lit(-1).alias("known"), (-F.col("open")).alias("open"),
                   F.lit(0).alias("opened"), F.lit(0).alias("closed"))
    steps = (states.select(F.explode_outer("categories").alias("category"), F.array(begin, end).alias("steps"))
             .select("category", F.inline("steps")).where("month is not null")
             .groupBy("category", "month").agg(*(F.sum(c).alias(c) for c in ("known", "open", "opened", "closed"))))

    of = Window.partitionBy("category").orderBy("month")
    over = F.add_months(updates.select(F.max("month")).scalar(), 1)
    stretches = steps.select("category", "month", F.coalesce(F.lead("month").over(of), over).alias("until"), "opened", "closed",
                             F.sum("known").over(of).alias("known"), F.sum("open").over(of).alias("open_shortages")).where("known > 0")
    months = stretches.select("*", F.posexplode(F.sequence(
        "month", F.add_months("until", -1), F.expr("interval 1 month"))).alias("later", "at"))
    first = F.col("later") == 0
    return months.select(F.col("at").alias("month"), "category", "open_shortages",
                         F.when(first, F.col("opened")).otherwise(0).alias("opened"),
                         F.when(first, F.col("closed")).otherwise(0).alias("closed"))


def record_months(table: PartedTable, feed: DataFrame, until: str | None = None) -> list[str]:
    """Add the months that aren't in the stored record yet, up to the last that ends before
    ``until`` or, by default, the last with an update, and return them. Earlier months aren't
    written again, and a stopped run adds none."""
    months = monthly_shortages(feed)
    if until:
        months = months.where(F.add_months("month", 1) <= F.lit(until).cast("date"))
    return table.append(months, F.col("month"))


def record_monthly_shortages(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Bring the stored monthly record under ``table_root`` (or a fresh folder under the
    checkpoint directory) up to date with the feed and return it."""
    table = PartedTable(spark, table_root or scratch_path(spark, "monthly-shortages"))
    record_months(table, read_feed(spark, data_dir))
    return table.read().select(*RECORD_COLUMNS)


_KEY = "concat_ws('|', " + ", ".join(f"coalesce({c}, chr(1))" for c in PRESENTATION) + ")"

MONTHLY_SHORTAGES_SQL = f"""
WITH {PRESENTATIONS_SQL},
d AS (SELECT {_KEY} AS k, Status, received_at, Therapeutic_Category, CAST(try_strptime(Date_of_Update, '%m/%d/%Y') AS DATE) AS day
      FROM u WHERE Status IS NOT NULL AND day IS NOT NULL),
months AS (SELECT unnest(generate_series(date_trunc('month', min(received_at)), date_trunc('month', max(received_at)),
                                         INTERVAL 1 MONTH)) AS m FROM d),
seen AS (SELECT m, d.* FROM months JOIN d ON received_at < m + INTERVAL 1 MONTH),
state AS (SELECT m, k, Status = 'Current' AS open FROM seen
          QUALIFY row_number() OVER (PARTITION BY m, k ORDER BY day DESC, received_at DESC, Status) = 1),
turns AS (SELECT s.m, s.k, s.open, coalesce(p.open, false) AS before
         FROM state s LEFT JOIN state p ON p.k = s.k AND p.m = s.m - INTERVAL 1 MONTH),
c AS (SELECT DISTINCT m, k, category
      FROM (SELECT m, k, trim(unnest(string_split(Therapeutic_Category, ';'))) AS category FROM seen) x WHERE category <> '')
SELECT CAST(turns.m AS DATE) AS month, category, count(*) FILTER (WHERE open) AS open_shortages,
       count(*) FILTER (WHERE open AND NOT before) AS opened, count(*) FILTER (WHERE before AND NOT open) AS closed
FROM turns LEFT JOIN c ON turns.k = c.k AND turns.m = c.m GROUP BY 1, 2
"""
