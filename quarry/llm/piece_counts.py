"""Token counts of whole texts by a SentencePiece BPE vocabulary, without making tokens.

The vocabulary joins neighbouring symbols, best rank first and of equals the leftmost, until
no joined pair is a piece. A text is first cut wherever no piece holds two neighbouring
characters side by side, as no joining can cross such a place. The different stretches of a
window of text are then held as ragged arrays, one flat array of symbols with their
lengths, and every stretch joins its lowest-ranked pair in the same step. What is left at
the end is counted, once per stretch however often it occurs."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quarry.llm.tables import read_corpus_table
from quarry.llm.tokens import vocabulary
from quarry.llm.words import mix, text_bytes

_WINDOW = 1 << 21  # bytes of text held as arrays at a time
_STEPS = 64  # joint steps, after which the few long stretches left are finished one by one
_SPACE = "▁"  # what stands for a space in pieces
_BASE = 0x9E3779B97F4A7C15
_PROBE = "a  ﬁ　é\t½ ​\n b "
_NONE = np.iinfo(np.int32).max

_counters: dict[str, "PieceCounter"] = {}


def counter(path: str) -> "PieceCounter":
    """The worker's counter for the vocabulary file at ``path``."""
    if path not in _counters:
        _counters[path] = PieceCounter(path)
    return _counters[path]


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all members of the given stretches, one stretch after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class PieceCounter:
    """Counts the pieces of texts. Symbols are numbered with single characters first; a
    character without a piece is minus the number of its UTF-8 bytes, which are its tokens."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        if model.normalize(_PROBE) != _SPACE + _PROBE.replace(" ", _SPACE):
            raise ValueError(f"{path}: only vocabularies that leave texts as they are can be counted")
        ids = [i for i in range(model.get_piece_size())
               if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
        scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
        pieces = sorted(scores, key=lambda p: (len(p) > 1, p))
        number = {p: i for i, p in enumerate(pieces)}
        chars = sum(len(p) == 1 for p in pieces)
        if not number.keys() >= {c for p in pieces for c in p}:
            raise ValueError(f"{path}: a piece holds a character without a piece of its own")

        self.symbol = np.full(0x110000, -4, np.int32)
        for bytes_, end in ((3, 0x10000), (2, 0x800), (1, 0x80)):
            self.symbol[:end] = -bytes_
        self.symbol[[ord(p) for p in pieces[:chars]]] = np.arange(chars)
        self.space = number[_SPACE]
        self.symbol[32] = self.space
        self.beside = np.zeros((chars + 4, chars + 4), bool)  # the last four: characters without a piece
        for p in pieces[chars:]:
            at = [number[c] for c in p]
            self.beside[at[:-1], at[1:]] = True
        if np.delete(self.beside[:, self.space], self.space).any():
            raise ValueError(f"{path}: pieces go on after a space")
        self.code = np.random.RandomState(11).randint(1, 1 << 63, chars + 4, dtype=np.int64).astype(np.uint64)

        order = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        rank = np.array([order[scores[p]] for p in pieces])
        pairs = sorted((number[p[:i]] * len(pieces) + number[p[i:]], number[p]) for p in pieces[chars:]
                       for i in range(1, len(p)) if p[:i] in number and p[i:] in number)
        self.size = len(pieces)
        self.pairs = np.array([k for k, _ in pairs], np.int64)
        self.joined = np.array([p for _, p in pairs], np.int32)
        self.rank = np.append(rank[self.joined], _NONE).astype(np.int32)
        # A joined pair can open a better one, or one as good, to be taken before the rest
        # of its rank: stretches join these ranks one pair at a time.
        self.single = np.zeros(len(order), bool)
        for part in np.divmod(self.pairs, self.size):
            sooner = self.rank[:-1] <= rank[part]
            self.single[rank[part[sooner]]] = True
        ties = np.bincount(rank[chars:], minlength=len(order)) > 1
        self.single |= ties

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The number of each pair, or the number of pairs if it can't be joined."""
        key = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.pairs, key)
        found = self.pairs[np.minimum(at, len(self.pairs) - 1)] == key
        return np.where(found, at, len(self.pairs)).astype(np.int32)

    def left_over(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """How many symbols each stretch of ``lengths`` keeps when all pairs are joined."""
        out = lengths.copy()
        which = np.arange(len(lengths))
        last = np.cumsum(lengths) - 1
        pair = np.append(self._pair(symbols[:-1], symbols[1:]), len(self.pairs)).astype(np.int32)
        pair[last] = len(self.pairs)
        for _ in range(_STEPS):
            rank = self.rank[pair]
            low = np.minimum.reduceat(rank, np.cumsum(lengths) - lengths) if len(lengths) else rank
            going = low != _NONE
            if not going.all():
                out[which[~going]] = lengths[~going]
                stay = np.repeat(going, lengths)
                symbols, pair, rank = symbols[stay], pair[stay], rank[stay]
                which, lengths, low = which[going], lengths[going], low[going]
            if not len(which):
                return out
            owner = np.repeat(np.arange(len(which)), lengths)
            at = np.flatnonzero(rank == low[owner])
            of = owner[at]
            # of pairs that overlap, every second one is joined, from the left
            n = np.arange(len(at))
            run = np.append(True, np.diff(at) != 1)
            take = (n - np.maximum.accumulate(np.where(run, n, 0))) % 2 == 0
            first = np.append(True, np.diff(of) != 0)
            take &= first | ~self.single[low[of]]
            at, of = at[take], of[take]
            symbols[at] = self.joined[pair[at]]
            pair[at] = pair[at + 1]  # for a stretch's last symbol, which has no pair
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            symbols, pair = symbols[stay], pair[stay]
            lengths = lengths - np.bincount(of, minlength=len(which))
            at = at - np.arange(len(at))
            ends = np.zeros(len(symbols) + 1, bool)
            ends[np.cumsum(lengths) - 1] = ends[-1] = True
            new = np.concatenate([at, at - 1])
            new = new[~ends[new]]
            pair[new] = self._pair(symbols[new], symbols[new + 1])
        ends = np.cumsum(lengths)
        for w, end, n in zip(which, ends, lengths):
            out[w] = self._finish(symbols[end - n:end].tolist())
        return out

    def _finish(self, symbols: list[int]) -> int:
        """The same for one stretch, with a queue of its pairs."""
        after, before, queue = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1)), []
        left = len(symbols)

        def offer(i: int, pair: int) -> None:
            if pair < len(self.joined):
                heapq.heappush(queue, (int(self.rank[pair]), i, symbols[i], symbols[after[i]], int(self.joined[pair])))

        for i, pair in enumerate(self._pair(np.array(symbols[:-1]), np.array(symbols[1:])).tolist()):
            offer(i, pair)
        while queue:
            _, i, a, b, joined = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != a or j == len(symbols) or symbols[j] != b:
                continue
            symbols[i], symbols[j] = joined, -1
            after[i] = after[j]
            if after[j] < len(symbols):
                before[after[j]] = i
            left -= 1
            around = [k for k in (before[i], i) if k >= 0 and after[k] < len(symbols)]
            for k in around:
                offer(k, int(self._pair(np.array([symbols[k]]), np.array([symbols[after[k]]]))[0]))
        return left

    def _window(self, data: np.ndarray, heads: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Tokens of the texts that begin at ``starts`` in ``data``; those in ``heads`` do so
        with their first character and get the space that goes before every text."""
        chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        place = np.append(0, np.cumsum((data & 0xC0) != 0x80))[starts]
        symbols = np.insert(self.symbol[chars], place[heads], self.space)
        place = place + np.cumsum(heads) - heads
        cut = np.append(True, ~self.beside[symbols[:-1], symbols[1:]])
        cut[place] = True
        at = np.flatnonzero(cut)
        lengths = np.diff(np.append(at, len(symbols)))
        tokens = np.where(symbols[at] < 0, -symbols[at], 1).astype(np.int64)
        more = np.flatnonzero(lengths > 1)
        if len(more):
            from_, to = at[more], at[more] + lengths[more]
            steps = np.full(len(symbols), _BASE, np.uint64)
            steps[0] = 1
            back = np.full(len(symbols), pow(_BASE, -1, 1 << 64), np.uint64)
            back[0] = 1
            sums = np.append(np.uint64(0), np.cumsum(self.code[symbols] * np.multiply.accumulate(steps)))
            hashes = mix((sums[to] - sums[from_]) * np.multiply.accumulate(back)[from_] + lengths[more].astype(np.uint64))
            _, one, same = np.unique(hashes, return_index=True, return_inverse=True)
            tokens[more] = self.left_over(symbols[_ragged(from_[one], lengths[more][one])], lengths[more][one])[same]
        total = np.append(0, np.cumsum(tokens))[np.searchsorted(at, np.append(place, len(symbols)))]
        return np.diff(total)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; a null or empty text has none. Windows end between texts or
        before a space, so memory doesn't grow with the length of a text."""
        data, offsets = text_bytes(texts)
        out = np.zeros(len(offsets) - 1, np.int64)
        filled = np.flatnonzero(np.diff(offsets))
        starts = offsets[filled]
        at, reach = 0, _WINDOW
        while at < len(data):
            end = min(at + reach, len(data))
            if end < len(data):
                before = data[at:end - 1]
                spaces = np.flatnonzero((data[at + 1:end] == 32) & (before != 32) & (before != _SPACE.encode()[-1]))
                text = starts[np.searchsorted(starts, end, "right") - 1]
                end = max(at + 1 + spaces[-1] if len(spaces) else at, text)
                if end <= at:
                    reach *= 2
                    continue
            first, last = np.searchsorted(starts, at, "right") - 1, np.searchsorted(starts, end)
            here = starts[first:last]
            out[filled[first:last]] += self._window(data[at:end], here >= at, np.maximum(here, at) - at)
            at, reach = end, _WINDOW
        return out


def token_count(text: Column, path: str) -> Column:
    """Number of tokens of a text by the SentencePiece BPE vocabulary at ``path``, as the
    library encodes it without begin and end tokens; names of special tokens in a text are
    ordinary text. A null or empty text has none."""
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(counter(path).count(texts))

    return count(text)


def count_tokens(docs: DataFrame, path: str, limit: int = 4096, text: str = "text") -> DataFrame:
    """Every row of ``docs`` in a column ``row``, with the length of its text in bytes
    (``n_bytes``) and tokens (``n_tokens``), and whether it has more than ``limit`` tokens
    (``over_limit``). A null text counts as empty. Rows keep their partition."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.coalesce(F.octet_length(F.col(f"`{text}`")), F.lit(0)).cast("long").alias("n_bytes"),
                        token_count(F.col(f"`{text}`"), path).alias("n_tokens"))
    return whole.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, to see which are longer than a context of 4096."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, vocabulary("piece_bpe_32k.model")).select("row.doc_id", "n_bytes", "n_tokens", "over_limit")
