"""64-bit hashes of the words of many texts at once.

A batch of texts is one run of UTF-8 bytes. Word limits and a rolling
polynomial over the bytes give every word's hash with a few NumPy passes, so
no Python code runs per word. ASCII capitals hash like small letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: The bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII byte that is no letter or digit.
NON_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

#: Texts are hashed in runs of about so many bytes, which keeps the arrays in a processor's cache.
RUN_BYTES = 1 << 19

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


class Words(NamedTuple):
    """Word hashes of several texts; text i has hashes[offsets[i]:offsets[i + 1]]."""

    hashes: np.ndarray
    offsets: np.ndarray

    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def distinct(x: np.ndarray) -> np.ndarray:
    """The values of ``x`` in order, once each."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])] if len(x) else x


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


_CODES = _byte_codes()
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, 0 to n - 1."""
    global _powers
    if len(_powers[0]) < n:
        steps = [np.full(n, p, np.uint64) for p in (_MULTIPLIER, _INVERSE)]
        for s in steps:
            s[0] = 1
        _powers = tuple(np.multiply.accumulate(s) for s in steps)
    return _powers


def _hash_run(data: np.ndarray, offsets: np.ndarray, blank: np.ndarray, head: int | None) -> Words:
    n = len(data)
    if not n:
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    word = ~blank[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    inner = offsets[(offsets > 0) & (offsets < n)]
    first[inner] = word[inner]
    last[inner - 1] = word[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    if head:
        ends = np.minimum(ends, starts + head - 1)
    powers, inverses = _powers_to(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[data] * powers[:n], out=sums[1:])
    hashes = mix((sums[ends + 1] - sums[starts]) * inverses[starts])
    return Words(hashes, np.searchsorted(starts, offsets))


def byte_runs(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut texts into runs: the first text's place, the run's bytes, and where each text starts in them.

    A null text counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, places, values = texts.buffers()
    places = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(places, places[at] + RUN_BYTES, side="right")) - 1)
        yield at, data[places[at]:places[to]], places[at:to + 1] - places[at]
        at = to


def hash_words(texts: pa.Array | pa.ChunkedArray, separators: bytes = BLANKS,
               head: int | None = None) -> Iterator[tuple[int, Words]]:
    """Word hashes of the texts, run by run, with the place of each run's first text.

    With ``head``, only a word's first so many bytes count.
    """
    blank = np.zeros(256, bool)
    blank[list(separators)] = True
    for at, data, offsets in byte_runs(texts):
        yield at, _hash_run(data, offsets, blank, head)


def word_groups(words: Words, gaps: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of word groups that stay in one text, and the text of each.

    ``gaps`` has the distance of each further word from the first: (1,) gives
    pairs, (1, 2) runs of three, (2,) pairs that skip a word.
    """
    reach = gaps[-1] if gaps else 0
    text = words.texts()
    n = max(0, len(text) - reach)
    inside = text[:n] == text[reach:reach + n]
    hashes = words.hashes[:n]
    for gap in gaps:
        hashes = hashes * np.uint64(_MULTIPLIER) + words.hashes[gap:gap + n] + np.uint64(gap)
    return mix(hashes[inside]), text[:n][inside]
