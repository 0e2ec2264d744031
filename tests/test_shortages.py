"""Shortage table, stored-table refresh and the latest-state stream."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.plans import shortages as S
from quarry.plans.shortage_record import monthly_shortages, record_months
from quarry.sources.parted import PartedTable
from quarry.streaming import shortage_latest as SL
from tests.oracle import spark_rows


def test_stream_equals_batch_rule_and_restart_is_harmless(spark, sf_small, tmp_dir):
    root, ckpt = f"{tmp_dir}/latest", f"{tmp_dir}/ckpt"
    first = SL.stream_shortage_latest(spark, sf_small, root, ckpt)
    batch = SL.latest_per_presentation(SL.prepare_updates(S.read_table(spark, sf_small, "shortages")))
    assert spark_rows(first) == spark_rows(batch)
    again = SL.stream_shortage_latest(spark, sf_small, root, ckpt)
    assert spark_rows(again) == spark_rows(batch)


def test_daily_upsert_equals_stream_and_is_idempotent(spark, sf_small, tmp_dir):
    feed = S.read_table(spark, sf_small, "shortages")
    day = F.to_date("received_at")
    table = PartedTable(spark, f"{tmp_dir}/up")
    days = sorted({r.d for r in SL.prepare_updates(feed).select(day.alias("d")).distinct().collect()}, reverse=True)
    for d in days[:10]:                                  # the last days first, one at a time
        assert SL.upsert_days(table, feed.filter(day == F.lit(d))) == [str(d)]
    assert SL.upsert_days(table, feed) == sorted(str(d) for d in days[10:])
    assert sorted(table.parts()) == sorted(map(str, days))
    once = spark_rows(SL.latest_state(table))
    assert SL.upsert_days(table, feed.filter(day == F.lit(days[0]))) == []
    assert spark_rows(SL.latest_state(table)) == once
    assert once == spark_rows(SL.latest_per_presentation(SL.prepare_updates(feed)))
    SL.compact_latest(table)
    assert table.read().count() == len(once) and spark_rows(SL.latest_state(table)) == once
    assert SL.upsert_days(table, feed) == []
    assert spark_rows(SL.upsert_shortage_table(spark, sf_small, f"{tmp_dir}/up")) == once


def test_late_row_never_replaces_later_update(spark, tmp_dir):
    # shortage updates made up for the test
    schema = ("Generic_Name string, Company_Name string, Drug_Dosage_Form string, Drug_Strength string, "
              "Status string, Date_of_Update string, received_at timestamp, Availability_Information string")
    rows = [("g", "c", "f", "s", "Current", "03/01/2024", "2024-03-02 00:00:00", "new"),
            ("g", "c", "f", "s", "Resolved", "01/01/2024", "2024-05-01 00:00:00", "late"),
            ("g", "c", "f", "s", "Current", "NULL", "2024-06-01 00:00:00", "no day")]
    df = spark.createDataFrame(rows, schema.replace("received_at timestamp", "received_at string")).withColumn(
        "received_at", F.to_timestamp("received_at"))
    latest = SL.latest_per_presentation(SL.prepare_updates(df)).collect()
    assert len(latest) == 1 and latest[0].Availability_Information == "new"


def test_shortage_class_keeps_rows(spark, sf_small):
    table = S.clean_shortages(S.read_feed(spark, sf_small))
    enriched = S.enrich_class(table, S.read_table(spark, sf_small, "class_lookup"))
    assert enriched.count() == table.count()
    assert enriched.filter(F.col("therapeutic_class").isNotNull()).count() > 0.5 * table.count()


def test_stream_resumes_with_new_files(spark, sf_small, tmp_dir):
    feed = S.read_table(spark, sf_small, "shortages")
    early = feed.filter(F.col("received_at") < F.lit("2019-01-01").cast("timestamp"))
    late = feed.filter(F.col("received_at") >= F.lit("2019-01-01").cast("timestamp"))
    source, root, ckpt = f"{tmp_dir}/feed", f"{tmp_dir}/latest", f"{tmp_dir}/ckpt"
    early.coalesce(1).write.parquet(f"{source}/part=1")
    first = SL.stream_latest(spark, f"{source}/part=1", root, ckpt)
    assert spark_rows(SL.latest_state(first)) == spark_rows(SL.latest_per_presentation(SL.prepare_updates(early)))
    parts = first.parts()
    again = SL.stream_latest(spark, f"{source}/part=1", root, ckpt)
    assert again.parts() == parts          # nothing new: no merge, no double count
    late.coalesce(1).write.mode("append").parquet(f"{source}/part=1")
    grown = SL.stream_latest(spark, f"{source}/part=1", root, ckpt)
    assert spark_rows(SL.latest_state(grown)) == spark_rows(SL.latest_per_presentation(SL.prepare_updates(feed)))


def test_stream_reads_a_folder_of_part_files(spark, sf_small, tmp_dir):
    feed = S.read_table(spark, sf_small, "shortages")
    feed.repartition(3).write.parquet(f"{tmp_dir}/data/shortages.parquet")
    latest = SL.stream_shortage_latest(spark, f"{tmp_dir}/data", f"{tmp_dir}/latest")
    assert spark_rows(latest) == spark_rows(SL.latest_per_presentation(SL.prepare_updates(feed)))


def test_dashboard_counts_every_company(spark, sf_small):
    table = S.clean_shortages(S.read_feed(spark, sf_small))
    companies = S.dashboard(table).where("chart = 'company'")
    assert companies.count() == table.select("Company_Name").distinct().count()


def test_monthly_record_grows_without_rewriting(spark, sf_small, tmp_dir):
    feed, table = S.read_feed(spark, sf_small), PartedTable(spark, tmp_dir)
    early = record_months(table, feed.where("received_at < '2018-05-20'"), until="2018-05-01")
    assert early[-1] == "2018-04-01"
    before = spark_rows(table.read())
    later = record_months(table, feed)
    assert later[0] == "2018-05-01" and record_months(table, feed) == []
    assert spark_rows(table.read().where("month < '2018-05-01'")) == before
    assert spark_rows(table.read().drop("part")) == spark_rows(monthly_shortages(feed))
