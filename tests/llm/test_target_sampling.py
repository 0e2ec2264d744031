import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import target_sampling
from quarry.llm.target_sampling import checksums, documents_like_benchmark, draw_for_target, line_features, target_ranks
from tests.llm.rows import ODD, documents, frame

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets_of(text, longest, buckets):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]


def expected(docs, target, longest=1, buckets=10_000, percent=10, min_words=20, seed=2024):
    """The same from a plain pass over all texts."""
    found = [(i, *buckets_of(t, longest, buckets)) for i, t in docs]
    s = Counter(b for _, _, bs in found for b in bs)
    t = Counter(b for text in target for b in buckets_of(text, longest, buckets)[1])
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets)))) for b in range(buckets)]
    rows = []
    for i, words, bs in found:
        weight = sum(gain[b] for b in bs) // len(bs) if bs else 0
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((words, i, len(bs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[0] >= min_words), key=lambda r: (-r[4], r[1] is None, r[1]))
    drawn = len(able) * percent // 100
    out = [(*r[1:], n + 1 if n < drawn else None) for n, r in enumerate(able)]
    return Counter(out + [(*r[1:], None) for r in rows if r[0] < min_words])


def test_all_documents(spark, sf_medium):
    docs = [(r.doc_id, r.text) for r in documents(spark, sf_medium).collect()]
    target = [r.text for r in spark.read.parquet(f"{sf_medium}/benchmark.parquet").collect()]
    assert Counter(tuple(r) for r in documents_like_benchmark(spark, sf_medium).collect()) == expected(docs, target)


@pytest.mark.parametrize("longest", [1, 3])
def test_odd_rows_and_longer_runs(spark, longest):
    rng = random.Random(4)
    rows = ODD + [(i, "".join(rng.choice(["a", "B", "c1", " ", "\n", "\n", ", ", "é"]) for _ in range(60)), None, None, i)
                  for i in range(200)]
    target = spark.createDataFrame([("a b\nc",), (None,), ("",), ("é a a",)], "text string")
    named = frame(spark, rows).withColumnsRenamed({"lang": "rank", "source": "key"})
    settings = {"longest": longest, "buckets": 50, "percent": 30, "min_words": 5, "seed": 9}
    got = target_ranks(named, target, **settings)
    want = expected([r[:2] for r in rows], [r.text for r in target.collect()], **settings)
    assert Counter(tuple(r) for r in got.collect()) == want
    kept = Counter(r.doc_id for r in draw_for_target(named, target, **settings).collect())
    assert kept.keys() == {r[0] for r in want if r[4] is not None}
    assert target_ranks(frame(spark, []), target).count() == 0
    assert target_ranks(named, target.limit(0)).count() == len(rows)


@pytest.mark.parametrize("window", [7, 100, 1 << 22])
def test_features_do_not_depend_on_windows(monkeypatch, window):
    monkeypatch.setattr(target_sampling, "_WINDOW", window)
    rng = random.Random(8)
    texts = [None, "", "\n", "x" * 300, "one line only"] + [
        "".join(rng.choice(["ab", "c", " ", "\n", "same line here\n", "日本"]) for _ in range(rng.randint(0, 80))) for _ in range(60)]
    for longest in (1, 2, 4):
        total, words, features, gains = np.zeros(97, int), *np.zeros((3, len(texts)), int)
        for rows, lines in line_features(pa.array(texts), longest, 97):
            total += lines.totals(97)
            for sums, more in zip((words, features, gains), lines.sums(np.arange(97))):
                sums[rows] += more
        found = [buckets_of(t, longest, 97) for t in texts]
        assert total.tolist() == np.bincount([b for _, bs in found for b in bs], minlength=97).tolist()
        assert words.tolist() == [n for n, _ in found]
        assert features.tolist() == [len(bs) for _, bs in found]
        assert gains.tolist() == [sum(bs) for _, bs in found]


def test_checksums():
    data = np.frombuffer(bytes(range(256)), np.uint8)
    starts, ends = np.array([0, 5, 9, 200, 3]), np.array([0, 6, 200, 256, 51])
    assert checksums(data, starts, ends).tolist() == [zlib.crc32(bytes(range(a, b))) for a, b in zip(starts, ends)]
