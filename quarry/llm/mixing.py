"""Mixing corpus sources to target weights by repeating and thinning documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import read_corpus_table


def word_count(text: Column) -> Column:
    """Number of words, parted by ASCII white space; none for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1),
                   max_repeats: float = 3.0) -> DataFrame:
    """Target size of every source, from one row ``(source, source_size)`` per source.

    Sources in code-point order, null last, take the weights in turn. Together the targets
    are as large as all sources together; none is above ``max_repeats`` times its source,
    and what such a source can't take goes to the others by weight.

    If the sources are put in order of (limit / weight), those that reach their limit come
    first. The share of one unit of weight is then what the limited ones leave over,
    divided by the weight of the rest, and can be read off running sums."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limited = sizes.withColumn("weight", weight).withColumn(
        "limit", F.col("source_size") * F.lit(float(max_repeats)))
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    unit = limited.withColumn("unit", left / rest)
    # the first source under its limit sets the unit for itself and all after it
    free = F.min(F.when(F.col("unit") * F.col("weight") <= F.col("limit"),
                        F.struct(F.col("limit") / F.col("weight"), F.col("unit").alias("unit")))).over(everything)
    return unit.select("source", "source_size", F.coalesce(
        F.least("limit", free["unit"] * F.col("weight")), F.col("limit")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3.0,
                seed: int = 17, text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """How often the mix takes each document, so that every source comes near its target.

    A source's repetition rate is its target divided by its size in words. Each document is
    taken floor(rate) times, and once more if a number drawn from a hash of ``seed``, its
    key and its text is under the rate's fraction: reruns agree, whatever the partitioning.

    Every row of ``docs`` comes back once in a column ``row``, with its ``size``,
    ``source_size``, ``target`` and ``copies``. Sources are summed before the shuffle, and
    the join with them splits a frequent source. A null text has no words; a source without
    words has the target 0 and its documents are not taken. Rows that repeat are drawn
    alike."""
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.col(f"`{source}`").alias("source"), word_count(F.col(f"`{text}`")).alias("size"),
                        F.xxhash64(F.lit(seed), F.col(f"`{key}`"), F.col(f"`{text}`")).alias("draw"))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights,
                             max_repeats).withColumnRenamed("source", "of")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    draw = F.pmod(F.col("draw"), F.lit(1 << 53)) / float(1 << 53)
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    return (sized.join(targets, F.col("source").eqNullSafe(F.col("of")))
            .select("row", "size", "source_size", "target", copies.alias("copies")))


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken."""
    return (mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select("row.*"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all documents takes."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("row.doc_id", "size", "source_size", "target",
                                    (F.col("copies") * F.col("size")).alias("taken"))
