import zlib

import numpy as np

from quarry.llm.languages import codewords, fit_language_model, identify, languages
from tests.llm.rows import ODD, documents, frame
from pyspark.sql import functions as F


def test_held_out_accuracy(spark, sf_medium):
    labels = {r.doc_id: r for r in documents(spark, sf_medium).collect()}
    rows = languages(spark, sf_medium).collect()
    assert len(rows) == len(labels)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in rows)
    hits = [r.lang_pred == labels[r.doc_id].lang for r in rows if r.held_out and labels[r.doc_id].lang]
    print(np.mean(hits))
    assert np.mean(hits) > 0.97


def test_codewords_lie_apart():
    for n in (2, 3, 4, 9, 30):
        codes = codewords(n)
        apart = [(codes[i] != codes[j]).sum() for i in range(n) for j in range(i)]
        assert len(codes) == n and min(apart) >= max(1, codes.shape[1] // 3)


def test_odd_rows(spark):
    docs = frame(spark, ODD + [(1, "12 34 !?", "en", "a", 1)])
    for known in (docs, docs.where("false"), docs.where("lang = 'en'")):
        model = fit_language_model(known)
        got = {r.doc_id: r.f for r in docs.select("doc_id", identify(model, F.col("text")).alias("f")).collect()}
        assert all(got[d].lang_pred == "und" and got[d].score == 0 for d in (900, 901, 902, 1))
        assert (got[905].lang_pred == "en") == bool(model.languages)
    assert frame(spark, []).select(identify(model, F.col("text"))).count() == 0
