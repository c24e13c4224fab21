"""Subword ids of whole texts, fast enough for a corpus.

Subword vocabularies cut a text at blanks first and never merge across such a
cut. The ids of each blank-separated piece are therefore found once per worker
by the ``tokenizers`` library and remembered; a text is a join of known pieces.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cache

import regex
from tokenizers import Tokenizer

from arbline.llm.byte_bpe import SPLIT, Known, as_characters

#: A worker remembers so many pieces and, below them, so many words and signs.
KNOWN_PIECES, KNOWN_WORDS = 600_000, 200_000

#: How byte-level vocabularies write a space.
SPACE_MARK = as_characters(b" ")

#: Characters that Python takes for blanks and the vocabularies do not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
#: A space that does not start a word.
_WIDE_GAP = re.compile(r" (?=\s|\Z)")
_PIECES = re.compile(r" ?\S+|\s+(?!\S)|\s")
#: Latin letters and common signs: no character here combines with the one before it.
_LATIN = re.compile("[\n!-\u024f\u2010-\u2027\u2030-\u205e\u20ac]+")


class Subwords:
    """Encoder for one vocabulary file of the ``tokenizers`` library."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.drops_blanks = self._whole(" a \n") == self._whole("a")
        self.small = self._whole("Ab") == self._whole("ab")
        steps = json.loads(self.tokenizer.to_str())["pre_tokenizer"].get("pretokenizers", [{}])
        self.cut = regex.compile(steps[0].get("pattern", {}).get("Regex", SPLIT))
        model = self.tokenizer.model
        self.ids = lambda characters: array("I", [t.id for t in model.tokenize(characters)]).tobytes()
        self.words = Known(lambda word: self.ids(as_characters(word.encode())), KNOWN_WORDS)
        self.plain = Known(self._piece, KNOWN_PIECES)
        self.after_space = Known(lambda piece: self._piece(piece, " "), KNOWN_PIECES)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _piece(self, piece: str, before: str = "") -> bytes:
        """Ids of a piece. In Latin script only letter case matters to the tokenizer's text rules, so its
        words go straight to the vocabulary's model; other pieces take the whole way."""
        if piece.isascii() and piece.isalpha():
            return self.ids((SPACE_MARK if before else "") + (piece.lower() if self.small else piece))
        if not _LATIN.fullmatch(piece):
            return self._whole(before + piece)
        piece = "".join(map(str.lower, piece)) if self.small else before + piece
        if piece[len(before):].isalpha():
            return self.ids(as_characters(piece.encode()))
        return b"".join(map(self.words.__getitem__, self.cut.findall(piece)))

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit numbers."""
        if _SEPARATORS.search(text):
            return self._whole(text)
        if self.drops_blanks:
            return b"".join(map(self.plain.__getitem__, text.split()))
        if _WIDE_GAP.search(text):
            return b"".join(map(self.plain.__getitem__, _PIECES.findall(text)))
        first, *rest = text.split(" ")
        return self.plain[first] + b"".join(map(self.after_space.__getitem__, rest))


@cache
def subwords(path: str) -> Subwords:
    """The encoder of a vocabulary file, made once in each worker."""
    return Subwords(path)


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
