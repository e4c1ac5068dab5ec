"""Token ids of whole texts, with repeated words encoded once."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

#: Words, and pieces of words, kept per process; a full store is emptied, which only costs time.
KEPT_WORDS = 1_000_000
#: Longer ones are encoded each time: text without spaces is one "word" a sentence, rarely met again.
KEPT_LENGTH = 32


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


#: How byte-level vocabularies cut a text into the pieces that their merges stay in.
_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: printable ones stand for
    themselves, the others for code points from 256 on, in order."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class _Pieces(dict):
    """The ids of pieces; each is merged when it is first met. Long ones are not kept."""

    def __init__(self, model):
        self._model, self._letters = model, byte_letters()

    def __missing__(self, piece: str) -> bytes:
        merged = self._model.tokenize(piece.encode().decode("latin-1").translate(self._letters))
        ids = array("I", [t.id for t in merged]).tobytes()
        if len(piece) <= KEPT_LENGTH:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[piece] = ids
        return ids

    def join(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, _PIECE.findall(text)))


class _TouchesSpace(Exception):
    """A word is empty or has white space at an end, so the space beside it is no border."""


def _blank(letter: str) -> bool:
    return letter.isspace() or letter in "\u180e\u200b\ufeff"


class _Words(dict):
    """The ids of words with the space ahead of them. Long ones are not kept."""

    def __init__(self, pieces: _Pieces):
        self._pieces = pieces

    def __missing__(self, word: str) -> bytes:
        if not word or _blank(word[0]) or _blank(word[-1]):
            raise _TouchesSpace
        ids = self._pieces.join(" " + word)
        if len(word) <= KEPT_LENGTH:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts to little-endian 32-bit ids, equal to those of the whole text at once.

    A byte-level vocabulary never merges across a space that stands between two visible
    characters, so a text is looked up word by word, each with the space before it. Texts with spaces
    beside other white space are looked up piece by piece. With ``plain``, the strings of special tokens are
    ordinary text.
    """

    def __init__(self, vocabulary: str, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(vocabulary)
        special = [] if plain else [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(special)) if special else None
        self._pieces = _Pieces(self._tokenizer.model)
        self._words = _Words(self._pieces)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self._special and self._special.search(text):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *words = text.split(" ")
        if first and words and _blank(first[-1]):
            return self._pieces.join(text)
        try:
            return self._pieces.join(first) + b"".join(map(self._words.__getitem__, words))
        except _TouchesSpace:
            return self._pieces.join(text)


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str, plain: bool = False) -> WordEncoder:
    """The encoder of this process, so that later tasks find the words of earlier ones."""
    return WordEncoder(vocabulary, plain)
