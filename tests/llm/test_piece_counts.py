import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from quarry.llm import piece_counts
from quarry.llm.piece_counts import count_tokens, counter, document_tokens
from quarry.llm.tokens import vocabulary
from tests.llm.rows import ODD, documents, frame

MODEL = "piece_bpe_32k.model"


def expected(texts):
    library = SentencePieceProcessor(model_file=vocabulary(MODEL))
    return [len(ids) for ids in library.encode([t or "" for t in texts])]


def odd_texts():
    rng = random.Random(1)
    letters = ["a", "b", "e", "r", " ", "  ", "\n", "t", "h", "▁", "x", "é", "日", "本", "Ａ", "\t", "0", "1", ".", "<s>"]
    texts = [None, "", " ", "x" * 5000, " " * 3000, "ab" * 4000, "</s><unk> <0x41>"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 200))) for _ in range(2000)]
    return texts + ["".join(chr(rng.choice([rng.randint(1, 0xD7FF), rng.randint(0xE000, 0x10FFFF), rng.randint(1, 127)]))
                            for _ in range(50)) for _ in range(200)]


@pytest.mark.parametrize("window", [300, 5000, 1 << 21])
def test_counts_equal_the_library_for_any_window(monkeypatch, window):
    monkeypatch.setattr(piece_counts, "_WINDOW", window)
    texts = odd_texts()
    assert counter(vocabulary(MODEL)).count(pa.array(texts)).tolist() == expected(texts)


def test_stretches_finished_one_by_one(monkeypatch):
    monkeypatch.setattr(piece_counts, "_STEPS", 2)
    texts = odd_texts()[:500]
    assert counter(vocabulary(MODEL)).count(pa.array(texts)).tolist() == expected(texts)


def test_very_long_text(spark):
    text = "Some words, 12 numbers\nand lines. " * 200_000 + "z" * 100_000
    got = count_tokens(frame(spark, [(1, text, None, None, None)]), vocabulary(MODEL)).first()
    assert (got.n_bytes, got.n_tokens, got.over_limit) == (len(text), *expected([text]), True)


def test_all_documents(spark, sf_medium):
    rows = documents(spark, sf_medium).collect()
    want = {(r.doc_id, len((r.text or "").encode()), n, n > 4096) for r, n in zip(rows, expected([r.text for r in rows]))}
    assert {tuple(r) for r in document_tokens(spark, sf_medium).collect()} == want


def test_odd_rows_keep_all_their_columns(spark):
    named = frame(spark, ODD).withColumnsRenamed({"lang": "row", "source": "n_tokens"})
    got = count_tokens(named, vocabulary(MODEL), limit=3).collect()
    assert sorted(map(repr, [tuple(r.row) for r in got])) == sorted(map(repr, ODD))
    assert [r.n_tokens for r in got] == expected([r.row.text for r in got])
    assert all(r.over_limit == (r.n_tokens > 3) for r in got)
    assert count_tokens(frame(spark, []), vocabulary(MODEL)).count() == 0
