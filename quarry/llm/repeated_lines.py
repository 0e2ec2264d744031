"""Removal of lines that many documents share (menus, notices, licence headers)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import read_corpus_table

_BLANKS = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(_BLANKS))
    plain = F.octet_length(bare) == F.char_length(bare)
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1,
                        text: str = "text") -> DataFrame:
    """Remove from every document all lines whose key has at least ``min_chars`` code
    points and occurs in at least ``min_docs`` documents.

    Every row of ``docs`` comes back once with all its columns, ``text`` holding the other
    lines joined by line feeds, in a column ``row``; beside it stand ``n_lines`` and
    ``n_dropped``. A null or empty text is one empty line. Repeated rows count as separate
    documents; an empty table gives an empty result.

    Each document sends one 64-bit hash per distinct line to the count, which is summed
    before the shuffle, so a line that stands in every document is as cheap as any other.
    Lines are matched with the hashes over the threshold in a join that splits frequent
    keys, and come together again by document and position."""
    columns = docs.columns
    others = [F.col(f"`{c}`") for c in columns if c != text]
    lines = F.split(F.coalesce(F.col(f"`{text}`"), F.lit("")), "\n", -1)

    def key_hash(line: Column) -> Column:
        key = line_key(line)
        return F.when(F.char_length(key) >= min_chars, F.xxhash64(key))

    common = (docs.select(F.explode(F.array_distinct(F.transform(lines, key_hash))).alias("hash"))
              .where("hash is not null").groupBy("hash").count()
              .where(F.col("count") >= min_docs).select("hash", F.lit(True).alias("common")))
    numbered = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("rest"), lines.alias("lines"),
                           F.monotonically_increasing_id().alias("id"))
    placed = numbered.select("id", "rest", F.posexplode("lines").alias("pos", "line"))
    marked = placed.select("id", "pos", "line", F.when(F.col("pos") == 0, F.col("rest")).alias("rest"),
                           key_hash(F.col("line")).alias("hash")).join(common, "hash", "left")
    whole = marked.groupBy("id").agg(
        F.first("rest", ignorenulls=True).alias("rest"), F.count(F.lit(1)).alias("n_lines"),
        F.count("common").alias("n_dropped"),
        F.sort_array(F.collect_list(F.when(F.col("common").isNull(), F.struct("pos", "line")))).alias("kept"))
    row = [F.array_join("kept.line", "\n").alias(c) if c == text else F.col(f"rest.`{c}`").alias(c)
           for c in columns]
    return whole.select(F.struct(*row).alias("row"), "n_lines", "n_dropped")


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's line counts and the hash of what is left once lines found in ten
    or more documents are gone."""
    out = drop_repeated_lines(read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
    return out.select("row.doc_id", "n_lines", "n_dropped", F.sha2("row.text", 256).alias("kept_sha256"))
