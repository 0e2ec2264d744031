"""Relational databases through Spark's JDBC source. Connection options (URL, user,
credentials, driver) always come from the caller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import materialize


def read_table_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Scan a database table, split into parallel range reads when bounds are given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions or 8))
    return reader.load()


def read_query(spark: SparkSession, url: str, sql: str, properties: dict | None = None) -> DataFrame:
    """Use a SQL query run by the database as a source."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def append_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                 batch_size: int = 10000) -> None:
    """Bulk-insert every row into a database table."""
    writer = (df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def refresh_table_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Full refresh of a database table: truncate, then insert, keeping the table's DDL.

    The rows are materialized before the truncate starts so a failure while computing
    them cannot leave the table empty; the database write itself is not atomic."""
    staged = materialize(df)
    writer = (staged.write.format("jdbc").mode("overwrite").option("truncate", True)
              .option("url", url).option("dbtable", table))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
