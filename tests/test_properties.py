"""Invariants over generated inputs, and plan checks."""

from __future__ import annotations

import contextlib
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators.features import extend_dictionary, split_stratified
from quarry.operators.ordering import rank_within
from quarry.plans import drugs, listings

rows_strategy = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(-5, 5)),
                         min_size=1, max_size=40)
slow = settings(max_examples=8, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


@slow
@given(rows=rows_strategy, parts=st.integers(1, 6))
def test_rank_ignores_partitioning(spark, rows, parts):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id long, g string, v long")
    got = {r.id: r.r for r in rank_within(df.repartition(parts), ["v", "id"], ["g"], "r").collect()}
    for g in {g for g, _ in rows}:
        members = sorted((v, i) for i, (gg, v) in enumerate(rows) if gg == g)
        assert [got[i] for _, i in members] == list(range(len(members)))


@slow
@given(rows=rows_strategy)
def test_split_is_disjoint_and_complete(spark, rows):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id long, g string, v long")
    out = split_stratified(df, "g", 0.3, 42).collect()
    assert sorted(r.id for r in out) == list(range(len(rows)))


@slow
@given(known=st.sets(st.integers(2000, 2030), min_size=1, max_size=8),
       new=st.lists(st.integers(2000, 2040), max_size=5))
def test_extending_never_changes_old_codes(spark, known, new):
    d = spark.createDataFrame([(y, i) for i, y in enumerate(sorted(known))], "value bigint, code int")
    ext = {r.value: r.code for r in extend_dictionary(d, new).collect()}
    assert all(ext[y] == i for i, y in enumerate(sorted(known)))
    assert sorted(ext.values()) == list(range(len(ext)))


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_no_python_evaluation_in_relational_jobs(spark, sf_small):
    for job in (drugs.equivalence_gaps, drugs.dashboard_summary, drugs.exclusivity_timeline,
                listings.clean_listings, listings.listing_correlations):
        plan = _plan(job(spark, sf_small))
        for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert marker not in plan, (job.__name__, marker)


def test_results_ignore_shuffle_partitions(spark, sf_small):
    from tests.oracle import spark_rows
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append((spark_rows(drugs.dashboard_summary(spark, sf_small)),
                            spark_rows(listings.clean_listings(spark, sf_small)),
                            spark_rows(listings.assign_listing_folds(spark, sf_small))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
