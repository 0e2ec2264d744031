import hashlib
from collections import Counter, defaultdict

from quarry.llm.same_text import drop_same_texts, grace_groups, same_text, same_text_groups
from tests.llm.rows import ODD, documents, frame


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")].append((doc_id, text or ""))
    out = []
    for content, members in groups.items():
        keep = min(members, key=lambda m: (-len(m[1]), m[0] is None, m[0] or 0))[0]
        out += [(d, keep, len(members), hashlib.sha256(content.encode()).hexdigest()) for d, _ in members]
    return Counter(out)


def test_matches_direct_grouping(spark, sf_medium):
    rows = [(r.doc_id, r.text) for r in documents(spark, sf_medium).collect()]
    got = same_text(spark, sf_medium).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected(rows)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_odd_rows_with_little_memory(spark):
    rows = ODD + [(i, f"te xt {i % 40}" + " " * (i % 3), "en", "a", 1) for i in range(400)]
    got = same_text_groups(frame(spark, rows), memory=2000).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.digest.hex()) for r in got) == expected([r[:2] for r in rows])
    left = drop_same_texts(frame(spark, rows)).collect()
    assert Counter(r.doc_id for r in left) == Counter(
        {d: 1 for d, keep, _, _ in expected([r[:2] for r in rows]) if d == keep} | {906: 2})
    assert same_text_groups(frame(spark, [])).count() == 0


def test_spilling_compares_whole_contents():
    """Entries made up to share one digest stay apart by content."""
    entries = [(b"d" * 32, b"one" * 50, (-3, False, 5), 1), (b"d" * 32, b"two" * 50, (-3, False, 4), 1)] * 3
    got = sorted(grace_groups(entries, memory=100))
    assert [(e[1][:3], e[3]) for e in got] == [(b"one", 3), (b"two", 3)]
