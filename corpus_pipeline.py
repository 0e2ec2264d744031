"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the documents that the one before kept and
returns those that it keeps, with the same columns; the last returns their places in token
sequences. ``run`` applies them to the ``documents`` table, with each step's result written
to shared storage before the next one starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.languages import UNDETERMINED, fit_language_model, identify
from quarry.llm.mixing import mix_sources, repeated
from quarry.llm.packing import pack_documents
from quarry.llm.same_text import drop_same_texts
from quarry.llm.similar_sets import similar_documents
from quarry.llm.tables import read_corpus_table, stored
from quarry.llm.tokens import vocabulary


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and texts in which two languages are equally likely. If no
    document names its language, only null texts and texts without letters are dropped."""
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(model, F.col("text"), min_lead=0.02)
    judged = docs.withColumn("__found", found)
    return judged.where((F.col("__found.lang_pred") != UNDETERMINED) & ~F.col("__found.ambiguous")).drop("__found")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the longest of the documents whose texts differ in white space only."""
    return drop_same_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    first = (similar_documents(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
             .select(F.col("doc_id").alias("__first")))
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("__first")), "left_semi")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and thin documents so that their sources reach their target weights."""
    return repeated(mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all documents in sequences of 1024 tokens."""
    return pack_documents(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("keep known languages", keep_known_languages),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix),
    ("pack sequences", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``data_dir``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
