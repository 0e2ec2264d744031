"""Words of whole texts as 64-bit hashes, computed for a batch of texts at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return; A-Z count as a-z. The work is done on the Arrow buffer of the batch, so
no Python object is made per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WINDOW = 1 << 19  # bytes hashed at a time
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODES = np.random.RandomState(7).randint(1, 1 << 63, 256, dtype=np.int64).astype(np.uint64)
_CODES[65:91] = _CODES[97:123]

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, _WINDOW), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the ``len + 1`` offsets of its texts; a null is
    an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the batch in order, and the ``len + 1`` offsets that say
    which words belong to which text."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    ink = ~_SPACE[data]
    first = ink.copy()
    first[1:] &= ~ink[:-1]
    last = ink.copy()
    last[:-1] &= ~ink[1:]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    first[heads] = ink[heads]  # a text's first byte starts a word even if the text before ends in one
    tails = offsets[1:][offsets[1:] > 0] - 1
    last[tails] = ink[tails]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        lo = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, lo + _WINDOW, "right")))
        hi = ends[to - 1]
        size = int(hi - lo)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_CODES[data[lo:hi]] * _power_table(_BASE, size)[:size], out=sums[1:])
        s, e = starts[at:to] - lo, ends[at:to] - lo
        out[at:to] = mix((sums[e] - sums[s]) * _power_table(_INVERSE, size)[s] + (e - s).astype(np.uint64))
        at = to
    return out, np.searchsorted(starts, offsets)


def ngram_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words; fewer words form one run."""
    n = len(words)
    if n == 0:
        return words
    span = min(width, n)
    h = np.full(n - span + 1, span, np.uint64)
    for i in range(span):
        h = mix(h * np.uint64(_BASE) + words[i:n - span + 1 + i])
    return h
