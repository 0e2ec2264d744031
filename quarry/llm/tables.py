"""Reading the corpus tables and passing data between steps through shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import scratch_path

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str, batch_rows: int = 2000) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back, so that later
    steps share one copy that outlives any executor. Rows travel to Python in small batches
    of ``batch_rows``, as each may hold a long text."""
    spark, path = df.sparkSession, scratch_path(df.sparkSession, name)
    rows = spark.conf.get(_BATCH_ROWS)
    spark.conf.set(_BATCH_ROWS, str(min(int(rows), batch_rows) if int(rows) > 0 else batch_rows))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_BATCH_ROWS, rows)
    return spark.read.schema(df.schema).parquet(path)
