"""Aggregations, profiles, quantiles and group-relative filters.

Group keys in these workloads have few values and one may hold a large share of the
rows, so group statistics are computed as partial aggregates and joined back rather
than with a window that would send a whole group to one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def describe_categorical(df: DataFrame, by: str, col: str) -> DataFrame:
    """Per group of ``by``: count of non-NULL ``col``, number of unique values, the most
    frequent value (ties to the smallest) and its frequency. Two partial aggregations."""
    per_value = (df.filter(_c(col).isNotNull())
                 .groupBy(_c(by).alias(by), _c(col).alias("__v")).agg(F.count(F.lit(1)).alias("__n")))
    return (per_value.groupBy(by).agg(
        F.sum("__n").cast("bigint").alias("count"),
        F.count(F.lit(1)).cast("bigint").alias("unique"),
        F.min_by("__v", F.struct(-F.col("__n"), F.col("__v"))).alias("top"),
        F.max("__n").cast("bigint").alias("freq")))


def table_profile(df: DataFrame, approximate: bool = False) -> DataFrame:
    """One row per column: row count, NULL count and distinct non-NULL values, from a
    single aggregation (``approx_count_distinct`` when ``approximate``)."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(_c(c).isNull()).alias(f"__null{i}"))
        d = F.approx_count_distinct(_c(c), 0.01) if approximate else F.count_distinct(_c(c))
        aggs.append(d.alias(f"__dist{i}"))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col("__rows").alias("row_count"),
                     F.col(f"__null{i}").cast("bigint").alias("null_count"),
                     F.col(f"__dist{i}").cast("bigint").alias("distinct_count"))
            for i, c in enumerate(df.columns)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def ordered_values(df: DataFrame, col: str, positions: Sequence[int], buckets: int = 4096) -> dict[int, float]:
    """The values of ``col`` at 0-based ``positions`` in ascending order, without a sort.

    The range that holds a position is cut into ``buckets`` by value, and one pass counts the
    rows of each with their smallest and largest value. The position then lies in one bucket,
    whose range is narrower by that factor, until a range holds a single value. A value that
    many rows share is only counted. Positions must be below the number of values; NULL and
    NaN aren't values."""
    x = _c(col).cast("double")
    values = df.select(x.alias("x")).where(x.isNotNull() & ~F.isnan(x))
    low, high = values.agg(F.min("x"), F.max("x")).first()
    ranges = {p: (0, low, high) for p in positions}  # rows before the range, its first and last value
    while wide := sorted({r for r in ranges.values() if r[1] < r[2]}):
        which = bucket = F.lit(None)
        for i, (_, lo, hi) in enumerate(wide):
            half = 0.5 if math.isinf(hi - lo) else 1.0
            part = (F.col("x") * half - lo * half) / (hi * half - lo * half)
            inside = F.col("x").between(lo, hi)
            which = F.when(inside, i).otherwise(which)
            bucket = F.when(inside, F.least(F.floor(part * buckets), F.lit(buckets - 1))).otherwise(bucket)
        counts = (values.select("x", which.alias("which"), bucket.alias("bucket")).where("which is not null")
                  .groupBy("which", "bucket").agg(F.count(F.lit(1)), F.min("x"), F.max("x")).orderBy("which", "bucket").collect())
        for p, found in ranges.items():
            if found not in wide:
                continue
            before = found[0]
            for i, _, n, lo, hi in counts:
                if wide[i] == found:
                    if p < before + n:
                        ranges[p] = (before, lo, hi)
                        break
                    before += n
    return {p: lo for p, (_, lo, _) in ranges.items()}


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> Column:
    """Linearly interpolated quantiles (position (n-1)p counted from 0) as one struct column
    with fields ``p0``, ``p1``, ... in the order of ``probs``; NULL if there are no values."""
    n = df.where(_c(col).isNotNull() & ~F.isnan(_c(col).cast("double"))).count()
    if not n:
        return F.struct(*[F.lit(None).cast("double").alias(f"p{i}") for i in range(len(probs))])
    at = [(n - 1) * float(p) for p in probs]
    found = ordered_values(df, col, sorted({f(a) for a in at for f in (math.floor, math.ceil)}))
    return F.struct(*[F.lit(found[math.floor(a)] + (found[math.ceil(a)] - found[math.floor(a)]) * (a - math.floor(a))).alias(f"p{i}")
                      for i, a in enumerate(at)])


def quantiles_row(df: DataFrame, col: str, probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """One row with the exact quantiles of ``col`` named by ``names``."""
    q = exact_quantiles(df, col, probs)
    return df.sparkSession.range(1).select(*[q[f"p{i}"].alias(n) for i, n in enumerate(names)])


def iqr_bounds(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """q1, q3, iqr and the fences q1 - k*iqr and q3 + k*iqr, as one row."""
    row = quantiles_row(df, col, [0.25, 0.75], ["q1", "q3"])
    iqr = F.col("q3") - F.col("q1")
    return row.select("q1", "q3", iqr.alias("iqr"), (F.col("q1") - k * iqr).alias("lower"),
                      (F.col("q3") + k * iqr).alias("upper"))


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float], names: Sequence[str],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (rank error about n / accuracy) from a mergeable sketch;
    each result is one of the input values."""
    q = F.percentile_approx(_c(col), list(probs), accuracy)
    return df.filter(_c(col).isNotNull()).agg(q.alias("__q")).select(
        *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def with_group_mean(df: DataFrame, by: Sequence[str], col: str, name: str) -> DataFrame:
    """Attach the mean of ``col`` over each ``by`` group; a NULL key part gives NULL.
    The means are a partial aggregate (one row per group) joined back."""
    means = (df.dropna(subset=list(by)).groupBy(*by)
             .agg(F.avg(_c(col)).alias(name)))
    means = means.select(*[_c(b).alias(f"__k{i}") for i, b in enumerate(by)], name)
    cond = F.lit(True)
    for i, b in enumerate(by):
        cond = cond & (df[b] == means[f"__k{i}"])
    return df.join(means, cond, "left").drop(*[f"__k{i}" for i in range(len(by))])


def rate_against_mean(value: Column, mean: Column, below: float, above: float) -> Column:
    """'high' when value < mean - below, 'low' when value > mean + above, else
    'medium' (NULL value or mean included)."""
    return (F.when(value < mean - F.lit(below), "high")
            .when(value > mean + F.lit(above), "low")
            .otherwise("medium"))


def rate_against_group(df: DataFrame, by: Sequence[str], col: str, below: float = 60,
                       above: float = 0, mean_name: str = "group_mean_days",
                       name: str = "filed_rating") -> DataFrame:
    with_mean = with_group_mean(df, by, col, mean_name)
    return with_mean.withColumn(name, rate_against_mean(_c(col), F.col(mean_name), below, above))


def filter_iqr(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Keep rows with ``col`` inside [q1 - k*iqr, q3 + k*iqr] (inclusive), quartiles
    taken over ``df``. The fences enter the filter as scalar subqueries."""
    q = exact_quantiles(df, col, [0.25, 0.75])
    q1, q3 = q["p0"], q["p1"]
    iqr = q3 - q1
    return df.filter(_c(col).between(q1 - k * iqr, q3 + k * iqr))


def filter_group_sigma(df: DataFrame, by: str, col: str, k: float = 1.0) -> DataFrame:
    """Keep rows with mean - k*sd < ``col`` <= mean + k*sd of their ``by`` group
    (population sd). The lower bound is strict, so single-row and constant groups vanish."""
    stats = df.groupBy(by).agg(F.avg(_c(col)).alias("__m"), F.stddev_pop(_c(col)).alias("__s"))
    stats = stats.withColumnRenamed(by, "__by")
    joined = df.join(stats, df[by] == stats["__by"], "inner")
    x, m, s = _c(col), F.col("__m"), F.col("__s")
    return joined.filter((x > m - k * s) & (x <= m + k * s)).drop("__by", "__m", "__s")


def filter_ratio(df: DataFrame, num: str, denom: Column, limit: float = 300) -> DataFrame:
    """Keep rows with num / denom < limit; NULL fails."""
    return df.filter(F.coalesce(F.try_divide(_c(num), denom) < F.lit(limit), F.lit(False)))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``cols`` as (a, b, r), over rows where both
    are non-NULL; NULL (never an error) when a column is constant or rows are too few.
    All pairs come from one aggregation pass; r(a, a) is exactly 1 when defined."""
    aggs = []
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    for i, j in pairs:
        a, b = _c(cols[i]), _c(cols[j])
        aggs += [F.regr_sxy(b, a).alias(f"__sxy{i}_{j}"), F.regr_sxx(b, a).alias(f"__sxx{i}_{j}"),
                 F.regr_syy(b, a).alias(f"__syy{i}_{j}"), F.regr_count(b, a).alias(f"__n{i}_{j}")]
    wide = df.agg(*aggs)
    rows = []
    for i, j in pairs:
        sxy, sxx, syy, n = (F.col(f"__sxy{i}_{j}"), F.col(f"__sxx{i}_{j}"),
                            F.col(f"__syy{i}_{j}"), F.col(f"__n{i}_{j}"))
        defined = (n >= 2) & (sxx > 0) & (syy > 0)
        r = F.when(defined, F.lit(1.0) if i == j else
                   F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / F.sqrt(sxx * syy))))
        rows.append(F.struct(F.lit(cols[i]).alias("a"), F.lit(cols[j]).alias("b"), r.alias("r")))
        if i != j:
            rows.append(F.struct(F.lit(cols[j]).alias("a"), F.lit(cols[i]).alias("b"), r.alias("r")))
    return wide.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def single_value(c: Column) -> Column:
    """The group's value when its non-NULL values are all equal, NULL when all are NULL,
    otherwise '*'."""
    lo, hi = F.min(c), F.max(c)
    return F.when(lo.isNull(), F.lit(None).cast("string")).when(lo == hi, lo.cast("string")).otherwise("*")
