"""Evaluation: accuracy, confusion matrix, per-class report and regression scores.

Every metric is an aggregate over the prediction table; per-class tables have at most
(number of labels)^2 rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(pred: DataFrame, actual: str, predicted: str, times: str | None = None) -> DataFrame:
    """One row: n and the share of rows whose prediction equals the label. A row counts as
    often as its column ``times`` says, or once."""
    n = F.col(times) if times else F.lit(1)
    hits, rows = F.sum(F.when(F.col(actual) == F.col(predicted), n).otherwise(0)), F.coalesce(F.sum(n), F.lit(0))
    return pred.agg(rows.alias("n_test"), F.try_divide(hits, rows).alias("accuracy"))


def confusion_matrix(pred: DataFrame, actual: str, predicted: str,
                     labels: Sequence | None = None, out: Sequence[str] = ("actual", "predicted", "n"),
                     times: str | None = None) -> DataFrame:
    """Counts per (actual, predicted) pair over the labels present in either column (or
    the given ``labels``), zero cells included. A row counts as often as its column ``times``
    says, or once. The label grid is generated from the
    small label list, not by joining tables."""
    a, p, n = out
    counts = pred.groupBy(F.col(actual).alias(a), F.col(predicted).alias(p)).agg(
        (F.sum(times) if times else F.count(F.lit(1))).alias(n))
    if labels is not None:
        arr = F.array(*[F.lit(x) for x in labels])
        grid = pred.sparkSession.range(1).select(F.explode(arr).alias(a))
        grid = grid.select(a, F.explode(arr).alias(p))
    else:
        present = (counts.select(F.col(a).alias("l")).union(counts.select(F.col(p).alias("l")))
                   .filter(F.col("l").isNotNull()).agg(F.array_sort(F.collect_set("l")).alias("ls")))
        grid = present.select(F.explode("ls").alias(a), "ls").select(a, F.explode("ls").alias(p))
    return (grid.join(counts, [a, p], "left")
            .withColumn(n, F.coalesce(F.col(n), F.lit(0)).cast("bigint")))


def classification_report(pred: DataFrame, actual: str, predicted: str,
                          labels: Sequence | None = None, zero_division: float = 0.0, times: str | None = None) -> DataFrame:
    """Precision, recall, F1 and support per label, then 'accuracy', 'macro avg' and
    'weighted avg' rows; 0/0 gives ``zero_division``. Labels are reported as text. A row counts
    as often as its column ``times`` says, or once."""
    cm = confusion_matrix(pred, actual, predicted, labels, times=times)
    per = cm.groupBy(F.col("actual").alias("label")).agg(
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).alias("tp"),
        F.sum("n").alias("support"))
    pcount = cm.groupBy(F.col("predicted").alias("label")).agg(F.sum("n").alias("pred_n"))
    per = per.join(pcount, "label", "full")
    zd = F.lit(float(zero_division))
    tp = F.coalesce(F.col("tp"), F.lit(0)).cast("double")
    prec = F.coalesce(F.try_divide(tp, F.col("pred_n").cast("double")), zd)
    rec = F.coalesce(F.try_divide(tp, F.col("support").cast("double")), zd)
    per = per.select(F.col("label").cast("string").alias("label"), prec.alias("precision"),
                     rec.alias("recall"), tp.alias("tp"),
                     F.coalesce(F.col("support"), F.lit(0)).cast("bigint").alias("support"))
    per = per.withColumn("f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                                        F.col("precision") + F.col("recall")), zd))
    total = F.sum("support")
    summary = per.agg(
        total.alias("n"), F.sum("tp").alias("correct"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / total).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / total).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / total).alias("wf"))
    rows = F.array(
        F.struct(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), (F.col("correct") / F.col("n")).alias("f1"),
                 F.col("n").cast("bigint").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"),
                 F.col("mr").alias("recall"), F.col("mf").alias("f1"),
                 F.col("n").cast("bigint").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), F.col("wp").alias("precision"),
                 F.col("wr").alias("recall"), F.col("wf").alias("f1"),
                 F.col("n").cast("bigint").alias("support")))
    extra = summary.select(F.explode(rows).alias("r")).select("r.*")
    return per.select("label", "precision", "recall", "f1", "support").unionByName(extra)


def regression_metrics(pred: DataFrame, actual: str, predicted: str) -> DataFrame:
    """n, mean squared error, and R² = 1 - SSE/SST (NULL when SST is 0)."""
    err = F.col(actual) - F.col(predicted)
    agg = pred.agg(F.count(F.lit(1)).alias("n_test"), F.avg(err * err).alias("mse"),
                   F.sum(err * err).alias("__sse"),
                   (F.var_pop(actual) * F.count(F.lit(1))).alias("__sst"))
    r2 = F.when(F.col("__sst") > 0, 1 - F.col("__sse") / F.col("__sst"))
    return agg.select("n_test", "mse", r2.alias("r2"))
