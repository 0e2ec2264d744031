import math

import pytest

from quarry.llm.mixing import mix_sources, repeated, source_mix
from tests.llm.rows import ODD, documents, frame


def filled(sizes, weights=(5, 2, 1), most=3):
    """Share out by weight, hold back what exceeds a limit and share it again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, free, left = dict.fromkeys(names, 0.0), set(names), float(sum(sizes.values()))
    while left > 1e-9 and free:
        unit = left / sum(weight[s] for s in free)
        for s in free:
            target[s] += unit * weight[s]
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in free)
        full = {s for s in free if target[s] >= most * sizes[s]}
        target |= {s: float(most * sizes[s]) for s in full}
        free -= full
    return target


def test_targets_and_copies(spark, sf_medium):
    rows = source_mix(spark, sf_medium).collect()
    texts = {r.doc_id: r for r in documents(spark, sf_medium).collect()}
    sizes = {}
    for r in rows:
        assert r["size"] == len((texts[r.doc_id].text or "").encode().split())
        sizes[texts[r.doc_id].source] = sizes.get(texts[r.doc_id].source, 0) + r["size"]
    want = filled(sizes)
    for r in rows:
        source = texts[r.doc_id].source
        assert r.source_size == sizes[source] and r.target == pytest.approx(want[source])
        rate = r.target / r.source_size
        assert r.taken in (math.floor(rate) * r["size"], math.ceil(rate) * r["size"]) and r.taken <= 3 * r["size"]
    assert sum(r.taken for r in rows) == pytest.approx(sum(sizes.values()), rel=0.1)


def test_reruns_agree_and_odd_rows(spark):
    rows = ODD + [(i, "word " * (1 + i % 7), "en", "hot" if i % 3 else f"s{i % 5}", 1) for i in range(300)]
    one, two = (mix_sources(frame(spark, rows, n)) for n in (2, 7))
    key = lambda r: (str(r.row), r["size"], r.copies)
    assert sorted(map(key, one.collect())) == sorted(map(key, two.collect()))
    assert one.count() == len(rows)
    assert repeated(one).count() == sum(r.copies for r in one.collect())
    assert mix_sources(frame(spark, [])).count() == 0
