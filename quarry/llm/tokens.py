"""Token ids of whole texts through the ``tokenizers`` library.

Both supported kinds of vocabulary split a text before each single space, so the ids of a
text are the ids of its pieces in order. Pieces repeat far more often than texts: each
worker remembers the ids of pieces it has met and only new pieces reach the tokenizer.
Texts whose white space is unusual, or that may hold the name of a special token, are
encoded whole, so the ids always equal those of the whole text."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Sequence

import numpy as np
from tokenizers import Tokenizer

_ODD_SPACE = ("\r", "  ", " \n", "\n ", "\n\n")
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")  # white space to Python alone
_REMEMBERED = 400_000  # pieces per worker
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@[-`{-~]{0,3})")  # letters, then marks other than an apostrophe
# byte-level vocabularies write bytes that don't print as the characters from 256 on
_BYTE_SIGNS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}

_encoders: dict[str, "PieceEncoder"] = {}


def encoder(path: str) -> "PieceEncoder":
    """The worker's encoder for the vocabulary file at ``path``."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Known(dict):
    """Ids by piece; pieces met once the memory is full last for one batch only."""

    def __init__(self):
        super().__init__()
        self.passing: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        return self.passing[piece]


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without adding special tokens. The
    name of a special token in a text becomes its id, as the library does by default."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        # what names of special tokens begin with, up to their first letter
        self.special = {re.match(r"[^A-Za-z]*", t.content)[0] for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.model = self.tokenizer.model
        self.drops_space = self.whole("a b") == self.whole("a  b")
        self.space = "" if self.drops_space else chr(_BYTE_SIGNS[32])  # what stands for a space before a word
        self.known = _Known()
        self.marks: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        """The ids of ``text`` encoded in one go."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _pieces(self, text: str) -> list[str] | None:
        """The pieces of ``text``, or None if it must be encoded whole. A piece stands for
        itself after one space, unless it starts with a line feed or, at the start of a
        text, a carriage return."""
        if any(mark in text for mark in self.special):
            return None
        if self.drops_space:
            return None if any(c in text for c in _SEPARATORS) else text.split()
        if text[0] in " \n" or text[-1] in " \n" or any(c in text for c in _ODD_SPACE):
            return None
        return ("\r" + text.replace("\n", " \n")).split(" ")

    def _of_word(self, word: str, before: str = "") -> bytes:
        """The ids of one word to the vocabulary, which needs no further splitting."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTE_SIGNS)
        return array("I", [t.id for t in self.model.tokenize(before + word)]).tobytes()

    def _learn(self, new: list[str]) -> None:
        ids, others = {}, []
        for p in new:
            plain = _PLAIN.fullmatch(p)
            if not plain:
                others.append(p)
                continue
            word, marks = plain.groups()
            found = ids.get(word) or self.known.get(word)
            if found is None:
                found = ids[word] = self._of_word(word.lower() if self.drops_space else word, self.space)
            if marks:
                if marks not in self.marks:
                    self.marks[marks] = self._of_word(marks)
                ids[p] = found + self.marks[marks]
        texts = others if self.drops_space else [
            p[1:] if p[0] == "\r" else p if p[0] == "\n" else " " + p for p in others]
        for p, found in zip(others, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids[p] = array("I", found.ids).tobytes()
        self.known.passing = {}
        if len(self.known) < _REMEMBERED:
            self.known.update(ids)
        else:
            self.known.passing = ids

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        cut = [self._pieces(t) if t else [] for t in texts]
        new = set().union(*(c for c in cut if c)).difference(self.known)
        if new:
            self._learn(list(new))
        ids = self.known.__getitem__
        return [self.whole(t) if c is None else b"".join(map(ids, c)) for t, c in zip(texts, cut)]
