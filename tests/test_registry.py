"""Refreshing the stored registry tables."""

from pyspark.sql import functions as F

from quarry.plans import registry as R
from quarry.sources.table_set import TableSet
from tests.oracle import spark_rows


def test_refresh_replaces_and_sets_bad_rows_aside(spark, odd_dir, tmp_dir):
    first = spark_rows(R.refresh_registry_tables(spark, odd_dir, tmp_dir))
    assert spark_rows(R.refresh_registry_tables(spark, odd_dir, tmp_dir)) == first
    for name, dates in R.DATES.items():
        table, bad = (TableSet(spark, tmp_dir).read(n) for n in (name, f"{name}_quarantine"))
        report = next(dict(zip(("loaded", "quarantined", "rows_read", "repeated"), (r[4], r[3], r[1], r[2])))
                      for r in first if r[0] == name)
        assert (table.count(), bad.count()) == (report["loaded"], report["quarantined"])
        assert report["rows_read"] == report["repeated"] + report["quarantined"] + report["loaded"]
        assert {dict(table.dtypes)[d] for d in dates} == {"date"}
        assert bad.where(F.col("reason").isNull()).count() == 0
