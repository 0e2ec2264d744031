import hashlib
from collections import Counter

from quarry.llm.repeated_lines import drop_repeated_lines, without_repeated_lines
from tests.llm.rows import ODD, documents, frame

BLANKS = " \t\n\x0b\x0c\r"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(texts, min_docs=10):
    keys = [[line.strip(BLANKS).translate(FOLD) for line in (t or "").split("\n")] for t in texts]
    seen = Counter(k for ks in keys for k in set(ks))
    out = []
    for t, ks in zip(texts, keys):
        kept = [line for line, k in zip((t or "").split("\n"), ks) if not k or seen[k] < min_docs]
        out.append((len(ks), len(ks) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return out


def test_matches_direct_count(spark, sf_small):
    docs = {r.doc_id: r.text for r in documents(spark, sf_small).collect()}
    got = {r.doc_id: tuple(r)[1:] for r in without_repeated_lines(spark, sf_small).collect()}
    assert got == dict(zip(docs, expected(docs.values())))
    assert any(n for _, n, _ in got.values())


def test_odd_rows_and_frequent_lines(spark):
    rows = ODD + [(i, f"  NOTICE É \nown {i}\n\nNotice É\t", "en", "a", 1) for i in range(12)] \
        + [(50 + i, "notice é", "en", "a", 1) for i in range(9)]
    out = drop_repeated_lines(frame(spark, rows)).collect()
    assert Counter((r.row.doc_id, r.n_lines, r.n_dropped, hashlib.sha256(r.row.text.encode()).hexdigest())
                   for r in out) == Counter((r[0], *e) for r, e in zip(rows, expected([r[1] for r in rows])))
    assert {r.row.source for r in out if r.row.doc_id == 900} == {None}


def test_empty_table(spark):
    assert drop_repeated_lines(frame(spark, [])).count() == 0
