"""Encoding with a tokenizers file whose tokens never hold white space.

Such a tokenizer treats words apart, so a worker keeps the ids of the words it
has met and runs the tokenizer's own steps (normalise, cut, merge) only on new
ones.  The result equals encoding the whole text at once.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledgerlens.llm.remembered import Remembered



# Western European letters, then at most one full stop or comma.
_SIMPLE = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)").fullmatch


class WordTokenizer:
    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = Remembered(self._word)
        self.pieces = Remembered(self._piece)
        # Whether simple words are lower-cased and cut before the mark, so that they need no cutting here.
        self.bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.simple = [cut for cut, _ in self._cuts("Ab Été, ÀÖØÞß.")] == [
            self.bytes.pre_tokenize_str(cut)[0][0] for cut in ("ab", "été", ",", "àöøþß", ".")]

    def _cuts(self, text: str) -> list:
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))

    def _piece(self, piece: str) -> bytes:
        return array("I", [t.id for t in self.tokenizer.model.tokenize(piece)]).tobytes()

    def _letters(self, letters: str) -> bytes:
        return self.pieces[letters if letters.isascii() else self.bytes.pre_tokenize_str(letters)[0][0]]

    def _whole(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        if self.simple and (match := _SIMPLE(word)):
            letters, mark = match.groups()
            ids = self._letters(letters.lower())
            return ids + self.pieces[mark] if mark else ids
        if any(token in word for token in self.special):
            return self._whole(word)
        return b"".join([self.pieces[piece] for piece, _ in self._cuts(word)])

    def encode(self, text: str) -> bytes:
        """The ids of a text as unsigned 32-bit integers."""
        self.words.trim()
        self.pieces.trim()
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def worker_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer that this worker process keeps between tasks."""
    return WordTokenizer(definition)
