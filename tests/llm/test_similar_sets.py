import random

import numpy as np
import pyarrow as pa

from quarry.llm.components import components, labels
from quarry.llm.similar_sets import (CountTree, _overlaps, _points, _possible_links, linked_documents, packed_points,
                                     parts_of_groups, similar_documents, unpacked_points)
from tests.llm.rows import ODD, documents, frame


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(rows, width, percent):
    """Compare all pairs that share a shingle and join what is linked."""
    sets = [shingles(t, width) for _, t in rows]
    group = list(range(len(rows)))
    holders = {}
    for i, s in enumerate(sets):
        for x in s:
            holders.setdefault(x, []).append(i)
    for i, j in {(min(h[0], k), k) for h in holders.values() for k in h[1:]} | {
            (a, b) for h in holders.values() for a in h for b in h if a < b}:
        shared = len(sets[i] & sets[j])
        if i != j and 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
            a, b = group[i], group[j]
            if a != b:
                group = [a if g == b else g for g in group]
    least = {}
    for g, (doc_id, _) in zip(group, rows):
        least[g] = min((x for x in (least.get(g), doc_id) if x is not None), default=None)
    return sorted(((d, len(s), least[g]) for g, s, (d, _) in zip(group, sets, rows)), key=str)


def test_matches_all_pairs(spark, sf_medium):
    rows = [(r.doc_id, r.text) for r in documents(spark, sf_medium).collect()]
    got = sorted(map(tuple, linked_documents(spark, sf_medium).collect()), key=str)
    assert got == expected(rows, 4, 85)
    assert sum(c != d for d, _, c in got) > 10


def test_odd_rows_and_a_large_group_in_parts(spark):
    """Near copies of one made-up text at all distances around the threshold."""
    rng = random.Random(4)
    base, rows = [f"w{i}" for i in range(120)], list(ODD)
    for i in range(150):
        words = list(base)
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(120)] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(words), "en", "a", 1))
    got = similar_documents(frame(spark, rows), most=20).collect()
    assert sorted(map(tuple, got), key=str) == expected([r[:2] for r in rows], 5, 80)
    assert similar_documents(frame(spark, [])).count() == 0


def test_long_texts_are_compared_in_more_parts(spark, monkeypatch):
    sets = spark.createDataFrame([(1, 20_000)] * 2000 + [(2, 100)] * 2000, "component long, n long")
    parts = dict(parts_of_groups(sets, 20_000).select("component", "parts").collect())
    assert 40_000_000 / parts[1] <= 8 << 20 and parts[2] == 1
    monkeypatch.setattr("quarry.llm.similar_sets._MEMBERS", 500)
    words = [f"w{i}" for i in range(200)]  # near copies of one made-up text
    rows = [(i, " ".join(words[:i] + ["x"] + words[i + 1:]), "en", "a", 1) for i in range(0, 200, 5)]
    got = similar_documents(frame(spark, rows)).collect()
    assert sorted(map(tuple, got), key=str) == expected([r[:2] for r in rows], 5, 80)


def test_tree_connects_what_all_pairs_connect():
    rng = np.random.default_rng(5)
    base = [rng.integers(0, 2**63, 200).astype(np.uint64) for _ in range(6)]
    sets = []
    for i in range(500):
        own = base[i % 6].copy()
        own[rng.integers(0, 200, rng.integers(0, 30))] = rng.integers(0, 2**63)
        sets.append(np.unique(own))
    overlap = _overlaps(sets, 85)
    pairs = [(i, j) for i in range(500) for j in range(i) if 100 * overlap(i, [j])[0] >= 85 * (len(sets[i]) + len(sets[j]) - overlap(i, [j])[0])]
    want = labels(*np.array(pairs).T, 500)
    assert (labels(*np.array(CountTree(_points(sets), 85, overlap).forest()).T, 500) == want).all()


def test_components(spark):
    rng = random.Random(6)
    names = [rng.getrandbits(63) - 2**62 for _ in range(600)]
    links = [(i, i + 1) for i in range(30)] + [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)] + [(500, i) for i in range(501, 600)]
    got = dict(map(tuple, components(spark.createDataFrame([(names[a], names[b]) for a, b in links], "a long, b long")).collect()))
    want = labels(*np.array(links).T, 600)
    members = {}
    for n in {x for a, b in links if a != b for x in (a, b)}:
        members.setdefault(want[n], []).append(names[n])
    assert got == {n: min(m) for m in members.values() for n in m}


def test_large_counts_keep_their_link():
    rng = np.random.RandomState(4)
    a = rng.randint(70_000, 90_000, 256)
    points = np.stack([a, a + rng.randint(0, 900, 256), rng.randint(0, 200, 256)])
    packed = packed_points(points)
    assert [len(p) for p in packed] == [1024, 1024, 256]
    assert (unpacked_points(packed, 256) == points).all() and (unpacked_points(packed[2:], 256) == points[2:]).all()
    batch = pa.record_batch([pa.array([5, 5, 5]), pa.array([1, 2, 3]), pa.array(packed, pa.binary())], ["block", "set_id", "point"])
    links = [tuple(r.values()) for b in _possible_links(95)(iter([batch])) for r in b.to_pylist()]
    assert links == [(2, 1)]
