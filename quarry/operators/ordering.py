"""Order-dependent operators without a single-task window.

A window with no PARTITION BY (or one partitioned by a hot key) sends every row of the
partition to one task. :func:`rank_within` instead range-partitions the rows on the
group and order keys, sorts each task's slice, and numbers rows locally; each task's
starting offset inside each group comes from a tiny aggregate with one row per
(task, group) boundary. A group holding a third of the table is spread over many
tasks like any other range. The locally numbered rows are checkpointed to the shared
checkpoint folder, so counts and positions always describe the same cut of the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

_LOW_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row position in its low 33 bits


def _col(c: Column | str) -> Column:
    return F.col(f"`{c}`") if isinstance(c, str) else c


def rank_within(df: DataFrame, order_by: Sequence[Column | str],
                partition_by: Sequence[str] = (), name: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row inside its ``partition_by`` group
    (or the whole table) in ``order_by`` order. Give a total order for a reproducible
    numbering; rows that tie are numbered in arbitrary order."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = list(partition_by)
    keys = [_col(g) for g in groups] + [_col(o) for o in order_by]
    laid = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
            .withColumn("__rw_mid", F.monotonically_increasing_id())
            .withColumn("__rw_task", F.shiftright("__rw_mid", 33))
            .withColumn("__rw_pos", F.col("__rw_mid").bitwiseAND(F.lit(_LOW_BITS)))
            .drop("__rw_mid"))
    # The numbering feeds two branches (per-task counts and the join back). Range
    # bounds are sampled from the input, whose row order after a shuffle is not fixed,
    # so a recomputation could cut the tasks differently: the numbered rows are written
    # once and both branches read the same copy.
    laid = materialize(laid)
    blocks = laid.groupBy("__rw_task", *groups).agg(F.count(F.lit(1)).alias("__rw_n"),
                                                  F.min("__rw_pos").alias("__rw_first"))
    earlier = Window.partitionBy(*groups).orderBy("__rw_task").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("__rw_before", F.coalesce(F.sum("__rw_n").over(earlier), F.lit(0)))
    blocks = blocks.select(F.col("__rw_task").alias("__rw_btask"),
                           *[F.col(f"`{g}`").alias(f"__rw_g{i}") for i, g in enumerate(groups)],
                           "__rw_before", "__rw_first")
    cond = laid["__rw_task"] == blocks["__rw_btask"]
    for i, g in enumerate(groups):
        cond = cond & laid[g].eqNullSafe(blocks[f"__rw_g{i}"])
    joined = laid.join(blocks, cond, "inner")
    out = joined.withColumn(name, (F.col("__rw_before") + F.col("__rw_pos") - F.col("__rw_first")).cast("bigint"))
    return out.drop("__rw_task", "__rw_pos", "__rw_btask", "__rw_before", "__rw_first",
                    *[f"__rw_g{i}" for i in range(len(groups))])


def with_row_number(df: DataFrame, order_by: Sequence[Column | str], name: str = "row_number",
                    start: int = 1) -> DataFrame:
    """Global position in ``order_by`` order, counted from ``start``."""
    ranked = rank_within(df, order_by, (), name="__rank")
    return ranked.withColumn(name, F.col("__rank") + F.lit(start)).drop("__rank")


def contiguous_folds(df: DataFrame, order_by: Sequence[Column | str], k: int = 5,
                     name: str = "fold") -> DataFrame:
    """Cut the ordered rows into ``k`` consecutive blocks numbered 0..k-1; the first
    n mod k blocks hold one extra row (``ntile`` semantics)."""
    ranked = rank_within(df, order_by, (), name="__r")
    n = df.select(F.count(F.lit(1))).scalar()
    q = F.floor(n / F.lit(k))
    rem = n - q * F.lit(k)
    big = q + 1
    cut = rem * big
    r = F.col("__r")
    fold = (F.when(r < cut, F.floor(r / big))
            .otherwise(rem + F.floor(F.try_divide(r - cut, q))))
    return ranked.withColumn(name, fold.cast("int")).drop("__r")


def hash_unit(cols: Sequence[Column | str], seed: int) -> Column:
    """A reproducible pseudo-random number in [0, 1) from the values of ``cols`` and
    ``seed``, independent of partitioning and run."""
    h = F.xxhash64(F.lit(int(seed)), *[_col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52)


def stratified_systematic(rank: Column, share: float) -> Column:
    """True for the rows whose 0-based ``rank`` makes floor(share * (rank + 1)) step
    up, so exactly floor(share * n) of a group's n rows are chosen. Used on ranks in
    hash order, this draws a stratified random sample of each group."""
    frac = Fraction(share).limit_denominator(100000)
    num, den = frac.numerator, frac.denominator
    hi = (rank + 1) * F.lit(num)
    lo = rank * F.lit(num)
    # floor(x / den) compared through x - (x mod den): exact in 64-bit integers
    return (hi - F.pmod(hi, F.lit(den))) > (lo - F.pmod(lo, F.lit(den)))
