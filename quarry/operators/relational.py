"""Joins, de-duplication, top-k and set operations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_join_chain(base: DataFrame, others: Sequence[DataFrame], on: Sequence[str],
                    suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Left-join ``base`` to each of ``others`` in turn on ``on`` (NULL keys match each
    other). Non-key names present on both sides of a step get ``suffixes``; the key
    columns appear once. Rows fan out to every match (many-to-many).

    Spark turns null-safe equality into ordinary join keys, so each step is still a
    hash or sort-merge join planned (and skew-split) by AQE."""
    result = base
    for other in others:
        clash = [c for c in other.columns if c in result.columns and c not in on]
        left = result.withColumnsRenamed({c: c + suffixes[0] for c in clash})
        right = other.withColumnsRenamed({c: c + suffixes[1] for c in clash})
        r = right.withColumnsRenamed({k: f"__key_{k}" for k in on})
        cond = F.lit(True)
        for k in on:
            cond = cond & left[k].eqNullSafe(r[f"__key_{k}"])
        joined = left.join(r, cond, "left")
        result = joined.drop(*[f"__key_{k}" for k in on])
    return result


def enrich_from_lookup(df: DataFrame, lookup: DataFrame, key: str, value: str,
                       lookup_key: str | None = None, out: str | None = None) -> DataFrame:
    """Attach ``value`` from ``lookup`` by exact key. With several lookup rows for a
    key the smallest value (code-point order) is used, so the row count never changes;
    no match, or a NULL key, gives NULL.

    The lookup is reduced to one row per key first; AQE broadcasts it when its measured
    size is under the broadcast threshold and otherwise plans a sort-merge join whose
    hot keys on the fact side are split by the skew-join rule."""
    lk = lookup_key or key
    one = (lookup.filter(F.col(lk).isNotNull()).groupBy(F.col(lk).alias("__lk"))
           .agg(F.min(value).alias(out or value)))
    return df.join(one, df[key] == one["__lk"], "left").drop("__lk")


def filter_related(df: DataFrame, other: DataFrame, on: Sequence[str],
                   where: Column | None = None) -> DataFrame:
    """Rows of ``df`` that have at least one related row in ``other`` (after ``where``);
    never duplicates rows."""
    rel = other.where(where) if where is not None else other
    return df.join(rel.select(*on), list(on), "left_semi")


def drop_rare_classes(df: DataFrame, col: str, min_count: int = 2) -> DataFrame:
    """Keep rows whose ``col`` value occurs at least ``min_count`` times. The counts are
    a partial aggregate (one row per value), joined back as a semi-join."""
    keep = df.groupBy(col).count().filter(F.col("count") >= min_count).select(col)
    return df.join(keep, df[col].eqNullSafe(keep[col]), "left_semi")


def scenario_grid(df: DataFrame, cols: Sequence[str], years: Iterable[int],
                  year_col: str = "Year") -> DataFrame:
    """Distinct observed combinations of ``cols`` paired with every year in ``years``.
    The years are a short parameter list, so they are generated per row with
    ``explode`` rather than joined."""
    ys = sorted(set(int(y) for y in years))
    combos = df.select(*cols).distinct()
    return combos.withColumn(year_col, F.explode(F.array(*[F.lit(y).cast("bigint") for y in ys])))
