"""Language of each text by error-correcting output codes.

Every language has a codeword of +1 and -1. For each position of the codewords a binary
classifier on character n-grams says how much a text looks like the languages that have +1
there. A text gets the language whose codeword costs the least, summed over all positions;
if another codeword is nearly as near, the text is marked as ambiguous."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import read_corpus_table
from quarry.llm.words import text_bytes

UNDETERMINED = "und"
_BINS = 4096
_FOLD = np.arange(256, dtype=np.int32)
_FOLD[65:91] += 32
_FOLD[:33] = _FOLD[48:58] = 32  # white space, control characters and digits


def ngram_profile(texts: pa.Array) -> np.ndarray:
    """One unit vector per text: square roots of the counts of its hashed byte pairs and
    triples. It covers the whole text; an empty text has the zero vector."""
    data, offsets = text_bytes(texts)
    out = np.zeros((len(offsets) - 1, _BINS), np.float32)
    for i, (lo, hi) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        codes = _FOLD[data[lo:hi]]
        if len(codes) > 1:
            pairs = codes[:-1] * 263 + codes[1:]
            counts = np.bincount(pairs & _BINS - 1, minlength=_BINS)
            if len(codes) > 2:
                triples = (pairs[:-1] * 31 + codes[2:]) * 40503 >> 7
                counts += np.bincount(triples & _BINS - 1, minlength=_BINS)
            row = np.sqrt(counts, dtype=np.float32)
            out[i] = row / np.sqrt(counts.sum())
    return out


def codewords(n: int) -> np.ndarray:
    """``n`` rows of +1 and -1 that differ in about half their positions: rows of a Hadamard
    matrix, without the positions that are the same in all of them."""
    h = np.ones((1, 1), int)
    while len(h) < 2 * n:
        h = np.block([[h, h], [h, -h]])
    rows = h[1:n + 1]
    return rows[:, np.abs(rows.sum(axis=0)) < n]


@dataclass
class LanguageModel:
    """Codewords of the languages and the weights of one linear classifier per position."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    steepness: float = 4.0

    def probabilities(self, profiles: np.ndarray) -> np.ndarray:
        """A share for each language, from the logistic loss between the classifiers'
        outputs and its codeword."""
        outputs = self.steepness * (profiles @ self.weights[:-1] + self.weights[-1])
        loss = np.stack([np.logaddexp(0, -outputs * code).sum(axis=1) for code in self.codes], axis=1)
        likely = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return likely / likely.sum(axis=1, keepdims=True)


def fit_language_model(labelled: DataFrame, per_language: int = 400, text: str = "text",
                       lang: str = "lang", ridge: float = 0.1) -> LanguageModel:
    """Fit the classifiers on at most ``per_language`` texts of each language, chosen by a
    hash of the text; the sample bounds what reaches the driver. Rows without a text or a
    language don't take part."""
    chosen = (labelled.select(F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("text"))
              .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
              .withColumn("turn", F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")))
              .where(F.col("turn") <= per_language).select("lang", "text"))

    def profiles(batches):
        for batch in batches:
            rows = ngram_profile(batch.column(1))
            yield pa.record_batch([batch.column(0), pa.array([r.tobytes() for r in rows], pa.binary())], ["lang", "profile"])

    sample = chosen.mapInArrow(profiles, "lang string, profile binary").toArrow()
    names = sample.column(0).to_pylist()
    languages = sorted(set(names))
    codes = codewords(len(languages))
    if not codes.shape[1]:
        return LanguageModel(languages, np.zeros((len(languages), 0), int), np.zeros((_BINS + 1, 0), np.float32))
    x = np.ones((len(names), _BINS + 1), np.float32)
    for row, profile in zip(x, sample.column(1)):
        row[:-1] = np.frombuffer(profile.as_buffer(), np.float32)
    of = np.array([languages.index(n) for n in names])
    share = 1 / np.bincount(of)[of]  # each language weighs the same
    root = np.sqrt(share / len(languages) * len(x))[:, None].astype(np.float32)
    x *= root
    dual = np.linalg.solve((x @ x.T).astype(np.float64) + ridge * np.eye(len(x)), codes[of] * root)
    return LanguageModel(languages, codes, x.T @ dual.astype(np.float32))


def identify(model: LanguageModel, text: Column, min_lead: float = 0.2) -> Column:
    """Struct of ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for a text.

    ``ambiguous`` says that the best language leads the next by less than ``min_lead``. A
    null text, a text without letters, and any text if the model knows no language get
    ``und`` with the score 0, not marked as ambiguous."""
    names = np.array(model.languages or [UNDETERMINED], object)

    @F.arrow_udf("struct<lang_pred: string, score: double, ambiguous: boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        if model.languages:
            shares = model.probabilities(ngram_profile(texts))
        else:
            shares = np.zeros((len(texts), 1))
        best = shares.argmax(axis=1)
        order = np.sort(shares, axis=1)
        lead = order[:, -1] - order[:, -2] if shares.shape[1] > 1 else np.ones(len(texts))
        return pa.StructArray.from_arrays(
            [pa.array(names[best], pa.string()), pa.array(order[:, -1].astype(float)), pa.array(lead < min_lead)],
            ["lang_pred", "score", "ambiguous"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("ambiguous"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(nothing)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of the documents, by the checksum of their id,
    is held out from learning."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.*")
