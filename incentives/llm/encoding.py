"""Token ids of whole texts, from a public tokenizer's JSON file.

Words are encoded once and remembered, since a tokenizer that never joins
characters across the start of a space gives every word the same ids
wherever it stands.  Byte-level and word-level BPE tokenizers do so.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

REMEMBERED = 300_000
"""Words that one Python worker keeps; later ones are encoded anew each time."""
LONGEST = 64
"""Characters of the longest word that is kept."""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The contents of a tokenizer file in ``folder``, which defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?#$%&*]{0,8})").fullmatch
_LINES = re.compile(r"\S+(?:\n\S+)+").fullmatch
_ENCODED = {b: 289 + i for i, b in enumerate([*range(0x7F, 0xA1), 0xAD])}
"""Byte-level tokenizers write these bytes above 0x7E as other characters."""


class _Words(dict):
    """Ids of words as little-endian 32-bit integers, filled when first asked for.

    ``space`` stands before each word.  ``starts`` holds the words that begin
    a line and so have no space before them; by default they are the same.
    """

    def __init__(self, tokenizer: Tokenizer, lower: bool, remembered: int, space: str = "", starts: _Words | None = None):
        self._tokenizer, self._lower, self._remembered, self._space = tokenizer, lower, remembered, space
        self._prefix = "Ġ" if space else ""
        self._starts = self if starts is None else starts
        self._pieces = tokenizer.model.tokenize
        self._marks = lru_cache(10_000)(self._encoded)
        self._line_end = self._encoded("\n")

    def _encoded(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _letters(self, letters: str) -> bytes:
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(_ENCODED)
        ids = [t.id for t in self._pieces(self._prefix + letters)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        if plain := _PLAIN(word):
            # Letters are one piece, which the model takes as it is; marks after them are another.
            letters, marks = plain.groups()
            if self._lower:
                letters = letters.lower()
            if letters == word:
                ids = self._letters(word)
            else:
                ids = self[letters] + self._marks(marks)
        elif _LINES(word):
            # A line end between words is a piece of its own, or dropped.
            first, *rest = word.split("\n")
            return self._line_end.join([self[first], *map(self._starts.__getitem__, rest)])
        else:
            ids = self._encoded(self._space + word)
        if len(self) < self._remembered and len(word) <= LONGEST:
            self[word] = ids
        return ids


class Encoder:
    """Encodes texts to ids, packed as little-endian 32-bit integers."""

    def __init__(self, definition: str, remembered: int = REMEMBERED):
        self._tokenizer = Tokenizer.from_str(definition)
        # Whether a space before a word is part of its first token.
        self._keeps_spaces = self._tokenizer.encode(" a", add_special_tokens=False).ids != \
            self._tokenizer.encode("a", add_special_tokens=False).ids
        lower = self._tokenizer.encode("A", add_special_tokens=False).ids == \
            self._tokenizer.encode("a", add_special_tokens=False).ids
        self._starts = self._words = _Words(self._tokenizer, lower, remembered)
        if self._keeps_spaces:
            self._words = _Words(self._tokenizer, lower, remembered, " ", self._starts)
        self._unclear = re.compile(r"\s ").search

    def __call__(self, text: str) -> bytes:
        if not self._keeps_spaces:
            return b"".join(map(self._words.__getitem__, text.split(" ")))
        if self._unclear(text) or text.endswith(" "):
            # Runs of spaces are split in ways that depend on what follows.
            return self.whole(text)
        first, *rest = text.split(" ")
        return self._starts[first] + b"".join(map(self._words.__getitem__, rest))

    def whole(self, text: str) -> bytes:
        """Ids of a text given to the tokenizer in one piece."""
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes() if text else b""


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder for each tokenizer and Python worker."""
    return Encoder(definition)
