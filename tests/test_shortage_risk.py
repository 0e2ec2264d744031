"""Shortage risk: what it learns from, and how well it separates."""

import datetime as dt

from pyspark.sql import functions as F

from quarry.plans import shortage_risk as K
from quarry.plans.drugs import read_registry
from quarry.plans.shortages import read_feed


def test_later_rows_do_not_change_the_risk(spark, odd_dir):
    products, feed = read_registry(spark, odd_dir, "products"), read_feed(spark, odd_dir)
    early = feed.where(F.col("received_at") < F.to_timestamp(F.lit("2025-01-01T00:00:00Z")))
    known = [{r.ingredient: (round(r.risk, 9), r.past_shortages) for r in K.shortage_risk(products, f).collect()} for f in (feed, early)]
    assert known[0] == known[1]


def test_leap_day(spark, odd_dir):
    assert K.years_before(dt.date(2024, 2, 29), 1) == dt.date(2023, 2, 28)
    assert K.years_before(dt.date(2024, 2, 29), 4) == dt.date(2020, 2, 29)
    risks = K.shortage_risk(read_registry(spark, odd_dir, "products"), read_feed(spark, odd_dir), "2024-02-29")
    assert risks.where("risk between 0 and 1").count() == risks.count() > 0
