"""Tables that grow by parts, and tables that change together."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.sources.parted import PartedTable
from quarry.sources.table_set import Manifest, TableSet


def rows(spark, *pairs):
    return spark.createDataFrame(list(pairs), "day string, x int")


def content(df):
    return sorted((r.day, r.x) for r in df.collect())


def files(root):
    return {os.path.join(at, f) for at, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_appending_writes_new_parts_only(spark, tmp_dir):
    table = PartedTable(spark, tmp_dir)
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.append(rows(spark, ("a", 1), ("b", 2), ("a", 1)), F.col("day")) == ["a", "b"]
    before = files(tmp_dir)
    assert table.append(rows(spark, ("b", 9), ("c", 3), (None, 4)), F.col("day")) == ["", "c"]
    assert before < files(tmp_dir)
    want = [("a", 1), ("a", 1), ("b", 2), ("c", 3)]
    assert content(table.read().where("day is not null")) == want and table.read().count() == 5
    assert table.append(rows(spark, ("c", 8)), F.col("day")) == [] and table.read().count() == 5
    table.compact()
    table.compact()
    assert content(table.read().where("day is not null")) == want and table.parts() == ["a", "b", "", "c"]
    assert table.append(rows(spark, ("a", 7), ("d", 5)), F.col("day")) == ["d"]
    assert table.read().count() == 6


def test_stopped_append_changes_nothing(spark, tmp_dir):
    table = PartedTable(spark, tmp_dir)
    table.append(rows(spark, ("a", 1)), F.col("day"))
    broken = rows(spark, ("b", 1), ("c", 0)).withColumn("x", F.when(F.col("x") > 0, F.col("x")).otherwise(F.raise_error(F.lit("stop")).cast("int")))
    with pytest.raises(Exception, match="stop"):
        table.append(broken, F.col("day"))
    assert content(table.read()) == [("a", 1)] and table.parts() == ["a"]
    assert table.append(rows(spark, ("b", 1), ("c", 2)), F.col("day")) == ["b", "c"]


def test_empty_table(spark, tmp_dir):
    table = PartedTable(spark, tmp_dir)
    assert table.append(spark.createDataFrame([], "day string, x int"), F.col("day")) == []
    assert table.read().count() == 0 and "x" in table.read().columns


def test_tables_change_together(spark, tmp_dir):
    tables = TableSet(spark, tmp_dir)
    tables.write("one", spark.range(3))
    tables.write("two", spark.range(4))
    assert not TableSet(spark, tmp_dir).exists("one")
    tables.publish()
    tables.write("one", spark.range(5))
    assert TableSet(spark, tmp_dir).read("one").count() == 3
    tables.publish()
    assert [TableSet(spark, tmp_dir).read(n).count() for n in ("one", "two")] == [5, 4]


def test_second_writer_is_noticed(spark, tmp_dir):
    manifest = Manifest(spark, tmp_dir)
    manifest.publish({"a": 1}, 0)
    with pytest.raises(RuntimeError, match="another run"):
        manifest.publish({"a": 2}, 0)
    assert manifest.read() == {"a": 1}
