import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from quarry.llm.packing import pack_documents, packed_documents, plan_packing
from quarry.llm.tokens import vocabulary
from tests.llm.rows import ODD, documents, frame


def check(rows, texts, capacity):
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    want = Counter()
    for doc_id, text in texts:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        want.update((doc_id, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:])))
    assert Counter(tuple(r)[:5] for r in rows) == want
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    for places in held.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(held), sum(r.length for r in rows) / capacity


def test_all_documents(spark, sf_medium):
    texts = [(r.doc_id, r.text) for r in documents(spark, sf_medium).collect()]
    used, least = check(packed_documents(spark, sf_medium).collect(), texts, 1024)
    assert used <= least * 1.01 + 1


def test_odd_rows_and_small_sequences(spark):
    check(pack_documents(frame(spark, ODD), vocabulary("byte_bpe_50k.json"), 16).collect(), [r[:2] for r in ODD], 16)
    assert pack_documents(frame(spark, []), vocabulary("byte_bpe_50k.json")).count() == 0


def test_plans_are_whole_and_tight():
    rng = random.Random(1)
    for spread in ((1, 1024), (300, 700), (340, 345), (1, 90), (513, 1023)):
        counts = Counter(rng.randint(*spread) for _ in range(20000))
        plan = plan_packing(dict(counts), 1024)
        got = Counter()
        for alike in plan:
            assert alike.n > 0 and sum(alike.lengths) <= 1024
            for length in alike.lengths:
                got[length] += alike.n
        assert got == counts
        halves = sum(n for length, n in counts.items() if length > 512)
        used, least = sum(a.n for a in plan), max(halves, sum(k * n for k, n in counts.items()) / 1024)
        print(spread, used, least)
        assert spread == (340, 345) or used <= least * 1.05 + 1


def optimum(lengths, capacity):
    """The fewest sequences, by trying every way to place the pieces."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for j in {r: j for j, r in enumerate(rooms) if r >= lengths[i]}.values():
            place(i + 1, rooms[:j] + [rooms[j] - lengths[i]] + rooms[j + 1:])
        place(i + 1, rooms + [capacity - lengths[i]])

    place(0, [])
    return best


def test_small_plans_are_near_the_optimum():
    rng, more = random.Random(2), 0
    for _ in range(60):
        lengths = sorted((rng.randint(1, 20) for _ in range(9)), reverse=True)
        used = sum(a.n for a in plan_packing(Counter(lengths), 20))
        more += used - optimum(lengths, 20)
        assert used <= optimum(lengths, 20) + 1
    assert more <= 6
