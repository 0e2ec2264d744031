import math
import tempfile
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm.ngram_scores import EliasFano, _asked, _in_batches, _texts, _unpacked, score_texts, text_scores
from tests.llm.rows import ODD, documents, frame


def expected(rows, held_out):
    texts = [(t or "").encode().lower().split() + [None] for _, t in rows]
    counts = Counter(w for (d, _), t in zip(rows, texts) if not held_out(d) for w in t)
    n, v = sum(counts.values()), len(counts)
    return sorted(((d, len(t), sum(counts[w] > 0 for w in t), n, round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t), 5))
                   for (d, _), t in zip(rows, texts)), key=str)


def rounded(rows):
    return sorted(((r[0], r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in rows), key=str)


def test_base_and_held_out_scores(spark, sf_medium):
    rows = [(r.doc_id, r.text) for r in documents(spark, sf_medium).collect()]
    held_out = lambda d: zlib.crc32(str(d).encode()) % 7 == 2
    got = text_scores(spark, sf_medium).collect()
    assert rounded(got) == expected(rows, held_out)
    unseen = [r for r in got if r.held_out]
    assert len(unseen) > 50 and all(r.score < 0 for r in got)
    print(sum(r.score for r in unseen), sum(r.base_score for r in unseen))
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_odd_rows(spark):
    docs = frame(spark, ODD, 1)
    got = score_texts(docs, F.lit(True)).select("row.doc_id", "*").collect()
    assert rounded(got) == expected([r[:2] for r in ODD], lambda d: False)
    assert all(math.isfinite(r.score) for r in score_texts(docs, F.lit(False)).collect())
    assert score_texts(frame(spark, []), F.lit(True)).count() == 0


def plain_scores(texts, order):
    """Scores of all texts, learned from all of them, from counts in dictionaries."""
    texts = [[None, *t.split(), None] for t in texts]
    counts = Counter(tuple(t[i - k:i + 1]) for t in texts for i in range(1, len(t)) for k in range(min(order, i + 1)))
    total = sum(n for g, n in counts.items() if len(g) == 1) + sum(len(g) == 1 for g in counts) + 1

    def likely(gram):
        if len(gram) == 1:
            return (counts[gram] + 1) / total
        return (counts[gram] + 40 * likely(gram[1:])) / (counts[gram[:-1]] + 40)
    return [sum(math.log10(likely(tuple(t[max(0, i - order + 1):i + 1]))) for i in range(1, len(t))) for t in texts]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_follow_exact_counts(spark, order, monkeypatch):
    monkeypatch.setattr("quarry.llm.ngram_scores._BATCH", 4096)  # several batches and owners
    rng = np.random.default_rng(4)  # made-up words, one of them in every other place
    texts = [" ".join("the" if i % 2 else f"w{rng.zipf(1.3) % 5000}" for i in range(rng.integers(0, 60))) for _ in range(400)]
    got = score_texts(frame(spark, [(i, t, "en", "a", len(t)) for i, t in enumerate(texts)], 1), F.lit(True), order=order)
    scores = dict(got.select("row.doc_id", "score").collect())
    for i, wanted in enumerate(plain_scores(texts, order)):
        assert abs(scores[i] - wanted) <= 0.02 * len(texts[i].split()) + 0.02


def test_two_words_before_count(spark):
    """Made-up texts in which only the word before the last tells what follows."""
    rows = [(i, t, "en", "a", 1) for i, t in enumerate(["a x b", "c x d"] * 200 + ["a x d"])]
    scores = dict(score_texts(frame(spark, rows, 1), F.lit(True)).select("row.doc_id", "score").collect())
    assert scores[0] > scores[400] + 0.5


def test_batches_end_before_their_limit():
    """A run of long texts, one of them over the limit, among short ones; all made up."""
    sizes = [10] * 50 + [3000] * 9 + [20_000] + [10] * 50
    texts, n = pa.array(["x" * n for n in sizes]), len(sizes)
    rows = pa.record_batch([pa.array(range(n)), texts, pa.array([True] * n)], ["id", "text", "learn"])
    out = pa.Table.from_batches(_in_batches(8000)(rows.slice(i, 40) for i in range(0, n, 40)))
    parts = [_texts(t) for t in out["texts"]]
    assert pa.concat_tables(parts).equals(pa.Table.from_batches([rows]))
    assert out["name"].to_pylist() == [p["id"][0].as_py() for p in parts]
    held = sorted(sum(map(len, p["text"].to_pylist())) for p in parts)
    assert held[-1] == 20_000 and held[-2] <= 8000 and len(held) <= 8


def test_rows_in_changing_order_keep_their_scores(spark):
    """Made-up texts whose length is their id, read in another order each time."""
    docs = frame(spark, [(i, "w " * i, "en", "a", i) for i in range(300)]).orderBy(F.rand())
    got = score_texts(docs, F.lit(True)).select("row.doc_id", "n_tokens").collect()
    assert len(got) == 300 and all(r.n_tokens == r.doc_id + 1 for r in got)


def test_frequent_words_are_sent_once_a_batch():
    texts = pa.array(["the cat the dog " * 5000] * 20)
    batch = pa.record_batch([pa.array(range(20)), texts, pa.array([True] * 20)], ["id", "text", "learn"])
    sent = pa.Table.from_batches(_asked(7, 2, 50)(_in_batches(1 << 30)([batch])))
    assert sum(len(_unpacked(n)) for n in sent["ngrams"].to_pylist()) == 4 + 6  # words and edge; pairs


def test_a_large_vocabulary_leaves_scores_exact(spark):
    """More different words than 2^20, all made up: without context, the score is that of single words."""
    texts = [("the " * 9 + " ".join(f"{i}-{j}" for j in range(3000))) for i in range(400)] + ["the the the"]
    rows = score_texts(frame(spark, [(i, t, "en", "a", 1) for i, t in enumerate(texts)], 1), F.lit(True), order=1).collect()
    assert len(rows) == 401 and all(abs(r.score - r.base_score) < 1e-4 for r in rows)


@pytest.mark.parametrize("top", [1, 50, 10**6, 2**63])
def test_sequences_find_successors(top):
    rng = np.random.default_rng(8)
    for n in (1, 7, 5000):
        values = np.sort(rng.integers(0, top, n, dtype=np.uint64))
        with tempfile.TemporaryFile() as file:
            sequence = EliasFano(values, file)
            assert (sequence[np.arange(n)] == values).all()
            asked = np.concatenate([values, rng.integers(0, 2 * top, 300, dtype=np.uint64)])
            assert (sequence.successor(asked) == np.searchsorted(values, asked)).all()
