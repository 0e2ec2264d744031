"""Latest posted state of each drug presentation, kept current as the feed arrives.

A presentation is (generic name, company, dosage form, strength), NULLs equal. Its
current row is the one with the latest update day, then the latest arrival time, then
the smallest status. Choosing that row is an associative, commutative and idempotent
reduction, so the stored result does not depend on how the feed is cut into batches,
on arrival order, on late rows, or on a batch being applied twice after a restart.

The stored table is a :class:`~quarry.sources.parted.PartedTable`: a batch adds its own rows
as a part and rewrites nothing, reading the latest state applies the rule to all parts, and
compacting the table leaves one row per presentation.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import parse_us_date
from quarry.functions.missing import null_missing_tokens
from quarry.session import scratch_path
from quarry.sources.parted import PartedTable
from quarry.sources.tables import SCHEMAS, read_table

PRESENTATION = ["Generic_Name", "Company_Name", "Drug_Dosage_Form", "Drug_Strength"]
STATE_COLUMNS = [*PRESENTATION, "Status", "update_day", "received_at", "Availability_Information"]


def prepare_updates(feed: DataFrame) -> DataFrame:
    """Feed rows with missing tokens as NULL and a usable update day (MM/dd/yyyy)."""
    text = [c for c in feed.columns if c != "received_at"]
    rows = null_missing_tokens(feed, text)
    rows = rows.withColumn("update_day", parse_us_date(F.col("Date_of_Update")))
    return rows.filter(F.col("update_day").isNotNull()).select(*STATE_COLUMNS)


def _preference():
    """Sort key whose minimum is the current row: latest day, latest arrival, smallest
    status (NULL last), then the availability text for a total order."""
    return F.struct(
        (-F.unix_date("update_day")).alias("d"),
        (-F.unix_micros("received_at")).alias("t"),
        F.col("Status").isNull().alias("sn"), F.col("Status").alias("s"),
        F.col("Availability_Information").isNull().alias("an"),
        F.col("Availability_Information").alias("a"))


def latest_per_presentation(rows: DataFrame) -> DataFrame:
    """One row per presentation: the preferred row. A partial aggregate per map task
    keeps only each task's best row per presentation before the shuffle."""
    best = rows.groupBy(*PRESENTATION).agg(
        F.min_by(F.struct(*[F.col(c) for c in STATE_COLUMNS]), _preference()).alias("__row"))
    return best.select("__row.*")


def latest_state(table: PartedTable) -> DataFrame:
    """The current row of every presentation in the stored table."""
    return latest_per_presentation(table.read())


def compact_latest(table: PartedTable) -> None:
    """Rewrite the stored table with the current row of every presentation alone. Each row
    keeps the name of the part that it came with."""
    best = F.min_by(F.struct(*STATE_COLUMNS, table.part), _preference())
    table.compact(lambda rows: rows.groupBy(*PRESENTATION).agg(best.alias("__row")).select("__row.*"))


def stream_latest(spark: SparkSession, source_dir: str, table_root: str, checkpoint: str,
                  max_files_per_trigger: int = 1, schema: str = SCHEMAS["shortages"],
                  file_glob: str | None = None) -> PartedTable:
    """Run the feed's Parquet files in ``source_dir`` (those matching ``file_glob``, if
    given) through a streaming query that adds every micro-batch to the stored table, named
    by the query and its number. Progress lives in ``checkpoint``: a restarted query resumes
    after the last finished batch, and a batch that is repeated after a crash is already
    there. Processes what is available, writes the latest state as a table, then stops."""
    table = PartedTable(spark, table_root)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = reader.parquet(source_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        query_id = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        table.append(prepare_updates(batch), F.lit(f"{query_id}/{batch_id}"))

    query = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    compact_latest(table)
    return table


def upsert_days(table: PartedTable, feed: DataFrame) -> list[str]:
    """Add the feed's rows to the stored table, one part per calendar day (UTC) of
    ``received_at``, and return the days that weren't in it yet. A day must be complete when it
    is added: later rows of the same day are taken for a repetition."""
    return table.append(prepare_updates(feed), F.to_date("received_at"))


# ---------------------------------------------------------------------------------------
# Jobs over the raw tables
# ---------------------------------------------------------------------------------------
def stream_shortage_latest(spark: SparkSession, data_dir: str, table_root: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Stream the shortage feed into the latest-state table and return that table."""
    root = table_root or scratch_path(spark, "shortage-latest")
    # a pattern may name a file as well as a folder of part files; a plain path must be a folder
    table = stream_latest(spark, f"{data_dir.rstrip('/')}/shortages[.]parquet", root, checkpoint or f"{root}_checkpoint")
    return latest_state(table)


def upsert_shortage_table(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Merge every day of the feed that is new into the stored table and return the current
    row of each presentation."""
    table = PartedTable(spark, table_root or scratch_path(spark, "shortage-upsert"))
    upsert_days(table, read_table(spark, data_dir, "shortages"))
    return latest_state(table)
