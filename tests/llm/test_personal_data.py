import hashlib
import re

from pyspark.sql import functions as F

from quarry.llm import personal_data as module
from quarry.llm.personal_data import KINDS, find_personal_data, personal_data
from tests.llm.rows import ODD, documents, frame

PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def valid(kind, hit):
    digits = [int(c) for c in hit if c.isdigit()]
    if kind == 1:
        return all(int(p) <= 255 for p in hit.split("."))
    if kind == 2:
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == 0 or 8 <= len(digits) <= 15


def expected(text):
    return [(k, m.start(), m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text or "")
            if valid(k, m.group())]


def test_strict_spans_match_direct_search(spark, sf_medium):
    texts = {r.doc_id: r.text for r in documents(spark, sf_medium).collect()}
    rows = personal_data(spark, sf_medium).collect()
    assert {r.doc_id for r in rows} == texts.keys() and len(rows) == len(texts)
    for r in rows:
        base = [f"{KINDS[k]}:{a}:{b}" for k, a, b in expected(texts[r.doc_id])]
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        spans = r.spans.split(",") if r.spans else []
        assert set(base) <= set(spans) and len(spans) == r.n_email + r.n_ip + r.n_card + r.n_phone
    assert sum(r.n_email for r in rows) > 5


def test_odd_texts(spark):
    """All addresses and numbers are made up for the test."""
    texts = ["é a@b.c-d..x@y.z, q@w@e.r.t @x.y a@b", "1.2.3.4.5.6.7.8 300.1.1.1 001.2.3.004 1.2.3",
             "4111 1111-1111 1111 and 4111 1111 1111 1112; 41111111111111111111111111", "+1 (988) 555-2485 +12 +1 2 3 4 5 6 7 8)",
             "7" * 30000, "+" + "7 " * 5000, "a" * 30000 + "@", "x.1@y.zz\n+49 30 1234567\t10.0.0.1", "日本 a@b.co 日本 +33 1 23 45 67 89",
             "+1  2  3  4  5  6  7  8"]
    rows = ODD + [(i, t, "en", "a", 1) for i, t in enumerate(texts)]
    by_id = {}
    for r in rows:
        by_id.setdefault(r[0], set()).add(tuple(expected(r[1])))
    got = find_personal_data(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    assert all(tuple(map(tuple, r.base)) in by_id[r.row.doc_id] for r in got)
    assert find_personal_data(frame(spark, [])).count() == 0


def test_trees_learn_from_all_proposals(spark, monkeypatch):
    """The addresses are made up for the test."""
    kept, stored = {}, module.stored
    monkeypatch.setattr(module, "stored", lambda df, name: kept.setdefault(name, stored(df, name)))
    texts = spark.range(24_000).select(F.col("id").alias("doc_id"), F.format_string("mail n%d@example.org or x%d@here", "id", "id").alias("text"))
    assert find_personal_data(texts).count() == 24_000
    assert kept["span-examples"].agg(F.sum("n")).first()[0] == kept["spans"].where("not strict").count() == 48_000
