"""Byte-level BPE: whole texts to token ids, and ids back to the texts' bytes.

A vocabulary file lists byte strings with their ranks. The ``tokenizers``
library merges characters, not bytes, so every byte stands for one printable
character while it works. Texts are cut by a split pattern, each cut is encoded
on its own, and a worker remembers the cuts that it has seen.

A token can end inside a character. Its offsets then cover the whole character,
and decoding joins bytes before anything is read as text.

Odd input: a null or empty text has no tokens; null ids decode to no bytes;
rows that repeat are encoded each; texts of any length are encoded whole; an
empty table gives no rows. Other columns are left out, so their names do not matter.
"""

from __future__ import annotations

import base64
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import models

#: Where texts are cut before any merge: contractions, then words, numbers and signs with the blank before them, then blanks.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A worker holds at most so many cuts; the older half is forgotten when there are more. Longer ones are never held.
KNOWN_CUTS, LONGEST_CUT = 1 << 18, 40
#: Rows that are worked on at once, so that memory does not follow the size of Arrow batches.
ROWS = 500


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte: itself if it prints, else one from U+0100 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in prints]
    return {b: chr(b) for b in prints} | {b: chr(0x100 + i) for i, b in enumerate(others)}


CHARACTERS = "".join(character for _, character in sorted(byte_characters().items()))


def as_characters(data: bytes) -> str:
    return charmap_decode(data, "strict", CHARACTERS)[0]


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their ranks, which are their ids: a base64 text and a number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def byte_tokens(path: str) -> dict[int, bytes]:
    """The bytes of each id."""
    return {rank: token for token, rank in read_ranks(path).items()}


def merge_of(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes] | None:
    """The two parts that make a token when only lower ranks have been merged, or None if it has more."""
    parts, limit = [token[i:i + 1] for i in range(len(token))], ranks[token]
    while len(parts) > 2:
        rank, at = min((ranks.get(parts[i] + parts[i + 1], limit), i) for i in range(len(parts) - 1))
        if rank >= limit:
            return None
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


class Known(dict):
    """Values by text, worked out by ``find`` when first asked for."""

    def __init__(self, find, most: int = KNOWN_CUTS) -> None:
        self.find, self.most = find, most

    def __missing__(self, text: str):
        found = self.find(text)
        if len(text) <= LONGEST_CUT:
            if len(self) >= self.most:
                for old in [key for key, _ in zip(self, range(self.most // 2))]:
                    del self[old]
            self[text] = found
        return found


class ByteBpe:
    """Encoder and decoder for one file of byte ranks."""

    def __init__(self, path: str, split: str = SPLIT) -> None:
        ranks = read_ranks(path)
        merges = [merge_of(token, ranks) for token in sorted(ranks, key=ranks.get) if len(token) > 1]
        self.model = models.BPE(vocab={as_characters(token): rank for token, rank in ranks.items()},
                                merges=[tuple(map(as_characters, pair)) for pair in merges if pair], ignore_merges=True)
        self.tokens = byte_tokens(path)
        self.cut = regex.compile(split)
        self.ids = Known(lambda cut: array("I", [t.id for t in self.model.tokenize(as_characters(cut.encode()))]).tobytes())
        self.spans = Known(self._spans)

    def _spans(self, cut: str) -> np.ndarray:
        """Each token's first character in the cut and the one after its last."""
        data = np.frombuffer(cut.encode(), np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1  # the character that each byte belongs to
        ends = np.cumsum([len(self.tokens[i]) for i in memoryview(self.ids[cut]).cast("I")])
        return np.stack([character[np.append(0, ends[:-1])], character[ends - 1] + 1], 1)

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit numbers."""
        return b"".join(map(self.ids.__getitem__, self.cut.findall(text)))

    def offsets(self, text: str) -> np.ndarray:
        """Where each token starts and ends in the text, in characters."""
        found = [self.spans[m.group()] + m.start() for m in self.cut.finditer(text)]
        return np.concatenate(found) if found else np.zeros((0, 2), np.int64)


@cache
def byte_bpe(path: str, split: str = SPLIT) -> ByteBpe:
    """The encoder of a vocabulary file, made once in each worker."""
    return ByteBpe(path, split)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            yield batch.slice(at, ROWS)


def _lists(values: np.ndarray, lengths: list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(values, pa.int32()))


def encode_texts(documents: DataFrame, vocabulary: str, split: str = SPLIT, offsets: bool = False) -> DataFrame:
    """Token ids of every row of ``documents`` (doc_id, text): doc_id, ids.

    With ``offsets`` also ``starts`` and ``ends``: the characters of the text that each token covers.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(vocabulary, split)
        for batch in _slices(batches):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            ids = [bpe.encode(text) for text in texts]
            lengths = [len(i) // 4 for i in ids]
            columns = {"doc_id": batch.column(0), "ids": _lists(np.frombuffer(b"".join(ids), np.int32), lengths)}
            if offsets:
                spans = np.concatenate([np.zeros((0, 2), np.int64), *map(bpe.offsets, texts)])
                columns |= {"starts": _lists(spans[:, 0], lengths), "ends": _lists(spans[:, 1], lengths)}
            yield pa.record_batch(columns)

    schema = "doc_id bigint, ids array<int>" + (", starts array<int>, ends array<int>" if offsets else "")
    return documents.select(documents["doc_id"].cast("bigint"), "text").mapInArrow(encode, schema)


def decode_ids(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``data``, the bytes that ``ids`` stand for, to each row of ``tokens``.

    An id that the vocabulary lacks raises KeyError.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = byte_tokens(vocabulary).__getitem__
        for batch in _slices(batches):
            data = [b"".join(map(token, ids or [])) for ids in batch.column("ids").to_pylist()]
            yield batch.append_column("data", pa.array(data, pa.binary()))

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in tokens.dtypes)
    return tokens.mapInArrow(decode, f"{kinds}, data binary")
