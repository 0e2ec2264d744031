"""Feature preparation: dictionary codes, splits, folds, scaling and class weights.

Order-dependent steps (first-seen codes, sorted codes, stratified splits, folds) use
:func:`quarry.operators.ordering.rank_within`, so no step funnels a whole table or a
whole class through one task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import (contiguous_folds, hash_unit, rank_within,
                                       stratified_systematic)


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def first_seen_dictionary(df: DataFrame, col: str, order_by: str, start: int = 1) -> DataFrame:
    """Codes from ``start`` for the distinct non-NULL values of ``col`` in order of their
    smallest ``order_by``; columns (value, code, first_<order_by>)."""
    firsts = (df.filter(_c(col).isNotNull()).groupBy(_c(col).alias("value"))
              .agg(F.min(_c(order_by)).alias("__first")))
    ranked = rank_within(firsts, ["__first", "value"], (), name="__r")
    return ranked.select("value", (F.col("__r") + start).alias("code"),
                         F.col("__first").alias(f"first_{order_by}"))


def sorted_dictionary(df: DataFrame, col: str, numeric: bool = False, start: int = 0) -> DataFrame:
    """Codes from ``start`` for the distinct values of ``col`` in ascending order (text
    by code point, numbers by value); NULL, if present, is coded after all others.
    Columns (value, code) with ``value`` in the column's own type."""
    values = df.select(_c(col).alias("value")).distinct()
    key = [F.col("value").isNull(), F.col("value").cast("double") if numeric else F.col("value")]
    ranked = rank_within(values, key, (), name="__r")
    return ranked.select("value", (F.col("__r") + start).cast("int").alias("code"))


def encode_with(df: DataFrame, col: str, dictionary: DataFrame, name: str) -> DataFrame:
    """Attach ``name`` = the dictionary code of ``col`` (NULL matches NULL)."""
    d = dictionary.select(F.col("value").alias("__v"), F.col("code").alias(name))
    return df.join(d, df[col].eqNullSafe(d["__v"]), "left").drop("__v")


def extend_dictionary(dictionary: DataFrame, values: Iterable, value_type: str = "bigint") -> DataFrame:
    """Append the ``values`` missing from ``dictionary`` in ascending order, with codes
    continuing after the largest existing code. Existing codes never change."""
    spark = dictionary.sparkSession
    wanted = sorted(set(values))
    new = spark.createDataFrame([(v,) for v in wanted], f"value {value_type}")
    unseen = new.join(dictionary.select("value"), "value", "left_anti")
    top = dictionary.select(F.coalesce(F.max("code"), F.lit(-1))).scalar()
    ranked = rank_within(unseen, ["value"], (), name="__r")
    appended = ranked.select("value", (top + 1 + F.col("__r")).cast("int").alias("code"))
    return dictionary.select("value", F.col("code").cast("int")).unionByName(appended)


def split_by_hash(df: DataFrame, key: Sequence[str], test: float = 0.2, seed: int = 42,
                  name: str = "is_test") -> DataFrame:
    """Bernoulli split: a row is a test row when a seeded hash of its ``key`` falls below
    ``test``. A row's side depends only on its key and the seed."""
    return df.withColumn(name, hash_unit(list(key), seed) < F.lit(float(test)))


def shuffled_within(df: DataFrame, label: str, seed: int = 42, name: str = "place") -> DataFrame:
    """Add ``name``: each row's place, from 0, among the rows of its ``label`` in a seeded hash
    order. :func:`split_stratified` and :func:`stratified_folds` follow from it."""
    cols = df.columns
    keyed = df.withColumn("__h", hash_unit(cols, seed))
    return rank_within(keyed, ["__h", *cols], [label], name=name).drop("__h")


def split_stratified(df: DataFrame, label: str, test: float = 0.3, seed: int = 42,
                     name: str = "is_test") -> DataFrame:
    """Stratified split: within each ``label`` class the rows are put in a seeded hash
    order and exactly floor(test * n_c) of them, evenly spread over that order, are test
    rows. Identical rows are interchangeable; the split repeats for a seed whatever the
    partitioning."""
    ranked = shuffled_within(df, label, seed, "__r")
    return ranked.withColumn(name, stratified_systematic(F.col("__r"), test)).drop("__r")


def stratified_folds(df: DataFrame, label: str, k: int = 5, seed: int = 42,
                     name: str = "fold") -> DataFrame:
    """Shuffled folds 0..k-1 that keep each class's share: rows of a class in seeded
    hash order are dealt to the folds in turn."""
    ranked = shuffled_within(df, label, seed, "__r")
    return ranked.withColumn(name, F.pmod(F.col("__r"), F.lit(k)).cast("int")).drop("__r")


def ordered_folds(df: DataFrame, order_by: Sequence[str], k: int = 5, name: str = "fold") -> DataFrame:
    """Contiguous, unshuffled folds in ``order_by`` order (see ``contiguous_folds``)."""
    return contiguous_folds(df, order_by, k, name)


def class_weights(df: DataFrame, label: str, times: str | None = None) -> DataFrame:
    """Balanced weights per class: n / (k * n_c). Columns (label, n_rows, weight). A row
    counts as often as its column ``times`` says, or once."""
    rows = F.sum(_c(times)) if times else F.count(F.lit(1))
    counts = df.groupBy(label).agg(rows.alias("n_rows"))
    n = df.select(rows).scalar()
    k = counts.select(F.count(F.lit(1))).scalar()
    return counts.withColumn("weight", n / (k * F.col("n_rows")))


def with_class_weights(df: DataFrame, label: str, name: str = "weight",
                       weights: DataFrame | None = None) -> DataFrame:
    w = (weights if weights is not None else class_weights(df, label)).select(
        F.col(label).alias("__l"), F.col("weight").alias(name))
    return df.join(w, df[label].eqNullSafe(w["__l"]), "left").drop("__l")


def standardize(df: DataFrame, cols: Sequence[str], fit_rows: Column | None = None) -> DataFrame:
    """z-scores with the mean and population deviation of the rows selected by
    ``fit_rows`` (all rows if None); a zero deviation scales by 1. The statistics are a
    one-row aggregate used as a scalar subquery."""
    basis = df.filter(fit_rows) if fit_rows is not None else df
    stats = basis.agg(*[F.avg(_c(c)).alias(f"m{i}") for i, c in enumerate(cols)],
                      *[F.stddev_pop(_c(c)).alias(f"s{i}") for i, c in enumerate(cols)])
    s = stats.select(F.struct(*stats.columns)).scalar()
    out = {}
    for i, c in enumerate(cols):
        sd = F.when(s[f"s{i}"] == 0, F.lit(1.0)).otherwise(s[f"s{i}"])
        out[c] = (_c(c) - s[f"m{i}"]) / sd
    return df.withColumns(out)
