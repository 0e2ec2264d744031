"""Exclusivity pipeline rules on rows built by the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.plans import drugs
from quarry.sources.table_set import TableSet
from quarry.sources.tables import SCHEMAS
from tests.oracle import spark_rows


def frame(spark, name, rows):
    cols = [c.split()[0] for c in SCHEMAS[name].split(", ")]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, SCHEMAS[name])


def product(appl, **kw):
    # a registry row made up for the test
    base = {"Appl_No": appl, "Appl_Type": "N", "Product_No": "001", "RLD": "Yes", "RS": "No",
            "Applicant_Full_Name": "X", "Ingredient": "ING", "Trade_Name": "T", "Applicant": "A",
            "DF_Route": "TABLET;ORAL", "Strength": "1MG", "Type": "RX", "TE_Code": "AB",
            "Approval_Date": "Jan 1, 2020"}
    base.update(kw)
    return base


def test_snapshot_fans_out_and_null_keys_match(spark):
    p = frame(spark, "products", [product("1", Product_No="001"), product("1", Product_No="002"),
                                  product(None, Product_No="003")])
    e = frame(spark, "exclusivity", [{"Appl_No": "1", "Appl_Type": "N", "Product_No": "001"},
                                     {"Appl_No": "1", "Appl_Type": "N", "Product_No": "002"},
                                     {"Appl_No": None, "Appl_Type": "N", "Product_No": "009"}])
    t = frame(spark, "patents", [{"Appl_No": "1", "Patent_No": str(i), "Appl_Type": "N",
                                  "Product_No": "001"} for i in range(3)])
    snap = drugs.merged_snapshot(p, e, t)
    assert snap.filter(F.col("Appl_No") == "1").count() == 12
    nulls = snap.filter(F.col("Appl_No").isNull()).collect()
    assert len(nulls) == 1 and nulls[0].Product_No_y == "009" and nulls[0].Patent_No is None
    assert snap.columns[:8] == ["Ingredient", "DF_Route", "Trade_Name", "Applicant", "Strength",
                                "Appl_Type_x", "Appl_No", "Product_No_x"]


def test_exclusivity_table_rules(spark):
    p = frame(spark, "products", [
        product("1", TE_Code=None), product("1", TE_Code="A"),          # same row after the fill
        product("2", Type="DISCN"), product("3", Type=None),             # DISCN dropped, NULL kept
        product("4", Approval_Date="unknown"),                           # both dates unparsable
    ])
    e = frame(spark, "exclusivity", [{"Appl_No": "1", "Appl_Type": "N", "Product_No": "001",
                                      "Exclusivity_Code": "NCE", "Exclusivity_Date": "Mar 1, 2026"}])
    t = frame(spark, "patents", [])
    ee = drugs.build_exclusivity_table(p, e, t, None, "2026-01-01").collect()
    assert len(ee) == 3
    by = sorted(ee, key=lambda r: (r.type, r.days_to_exclusivity_expiry))
    first = [r for r in ee if r.exclusivity_code == "NCE"]
    assert len(first) == 2 and {r.te_code for r in first} == {"A"}
    assert first[0].days_to_exclusivity_expiry == 59 and first[0].status == "yet to expire"
    nul = [r for r in ee if r.type == "NONE"][0]
    assert nul.exclusivity_code == "Not Specified" and nul.ex_date == "2020-01-01"
    assert nul.status == "expired" and nul.exclusivity_date == "NONE"
    assert by


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_exclusivity_table_shuffles_products_for_one_join_and_one_distinct(spark, sf_small):
    aggregates = [a for a in plan(drugs.build_exclusivity(spark, sf_small)).splitlines() if "Aggregate [" in a]
    assert len([a for a in aggregates if "strength" in a.lower()]) == 1


def test_view_shuffles_wide_rows_for_one_join_and_one_distinct(spark, sf_small):
    aggregates = [a for a in plan(drugs.exclusivity_view_of(spark, sf_small)).splitlines() if "Aggregate [" in a]
    assert len([a for a in aggregates if "strength" in a.lower()]) == 1


def test_bucket_counts_count_repeated_products_once(spark):
    p = frame(spark, "products", [product("1"), product("1"), product("2", Strength="2MG", Approval_Date="Mar 1, 2026"),
                                  product("3", Strength=None, Approval_Date="Mar 1, 2026")])
    view = drugs.exclusivity_view(drugs.build_exclusivity_table(p, frame(spark, "exclusivity", []), None, None, "2026-01-01"))
    counts = drugs.bucket_counts(view)
    assert {tuple(r) for r in counts.collect()} == {("Expired", 1), ("Expiring Soon", 2)}
    aggregates = [a for a in plan(counts).splitlines() if "Aggregate [" in a]
    assert len([a for a in aggregates if "strength" in a.lower()]) == 1


def test_summary_counts_each_drug_once(spark):
    p = frame(spark, "products", [product("1"), product("1"), product("2", Strength="2MG", Approval_Date="Mar 1, 2026"),
                                  product("3", Strength=None, Approval_Date="Mar 1, 2026")])
    view = drugs.exclusivity_view(drugs.build_exclusivity_table(p, frame(spark, "exclusivity", []), None, None, "2026-01-01"))
    summary = drugs.summary_by_class(view)
    assert [tuple(r) for r in summary.collect()] == [(None, 3, 1, 2)] and "Expand" not in plan(summary)


def test_expiring_soon_drops_other_rows_before_the_distinct(spark):
    p = frame(spark, "products", [product("1"), product("1"), product("2", Strength="2MG", Approval_Date="Mar 1, 2026"),
                                  product("3", Strength=None, Approval_Date="Mar 1, 2026")])
    view = drugs.exclusivity_view(drugs.build_exclusivity_table(p, frame(spark, "exclusivity", []), None, None, "2026-01-01"))
    soon = drugs.kpi_expiring_soon_of(view)
    assert soon.first()[0] == 2 and "Filter" in plan(soon).split("Aggregate [")[2]


def test_gap_ranking_before_filters(spark):
    rows = [("A", "t1", "RX", "A"), ("A", "t2", "RX", "AB"), ("A", "t3", "OTC", "A"),
            ("B", "u1", "RX", "BX"), ("B", "u2", "RX", "BC")]
    ee = spark.createDataFrame(rows, "therapeutic_class string, trade_name string, type string, te_code string")
    got = [tuple(r) for r in drugs.gap_classes(ee, n=1).collect()]
    assert got == [("A", 1)]
    after = [tuple(r) for r in drugs.gap_classes(ee, n=1, rank_after_filters=True).collect()]
    assert after == [("B", 2)]


def test_timeline_single_values(spark):
    rows = [("T", "2026-03-05", 63, "a", "x", "C1"), ("T", "2026-03-05", 63, "a", "y", None),
            ("U", "2026-03-09", 67, None, "z", "C2")]
    view = spark.createDataFrame(rows, "trade_name string, ex_date string, days_to_exclusivity_expiry int, "
                                       "ingredient string, applicant string, exclusivity_code string")
    view = view.withColumn("ex_date", F.col("ex_date").cast("date")).withColumn(
        "therapeutic_class", F.lit("K"))
    got = {r.trade_name: r for r in drugs.timeline(view).collect()}
    assert got["T"].ingredient == "a" and got["T"].applicant == "*" and got["T"].exclusivity_code == "C1"
    assert got["U"].ingredient is None and got["U"].expiry_bucket == "Expiring Soon"
    assert str(got["T"].month) == "2026-03-01"


def test_extract_written_counted_and_refreshed(spark, sf_small, odd_dir, tmp_dir):
    for folder in (odd_dir, sf_small):                     # the second run replaces the first
        record = drugs.materialize_exclusivity_extract(spark, folder, f"{tmp_dir}/extract").collect()
        tables = TableSet(spark, f"{tmp_dir}/extract")
        ee = tables.read("ee")
        assert {r.table_name: r.row_count for r in record} == {
            "ee": ee.count(), "exclusivity_view": tables.read("exclusivity_view").count()}
        assert sorted(tables.read("refresh_record").collect()) == sorted(record)
        assert spark_rows(ee) == spark_rows(drugs.build_exclusivity(spark, folder))


def test_approx_distinct_within_tolerance(spark, sf_small):
    ee = drugs.build_exclusivity(spark, sf_small)
    approx = {r.column_name: r.approx_distinct for r in drugs.approx_distinct_drug_values(spark, sf_small).collect()}
    for c, v in approx.items():
        exact = ee.select(F.count_distinct(c)).collect()[0][0]
        assert abs(v - exact) <= max(2, 0.05 * exact)
