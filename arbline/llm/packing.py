"""Pack tokenised documents into training sequences of a fixed length.

Each document's ids and an end id are cut only where they exceed a sequence.
Pieces then arrive at bounded-space best-fit packers, one per partition: a
packer keeps a fixed number of sequences open, puts a piece where it leaves
the least room, and closes the fullest sequence when it needs a new one. Its
memory does not depend on how many pieces it sees.

Odd input: a null or empty text is the end id alone; a null id is kept; rows
that repeat are packed each; an empty table gives no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from arbline.llm.subwords import subwords

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 4096
END = b"\0\0\0\0"

_PIECE = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]


class BestFit:
    """Bounded-space best fit; ``place`` gives the sequence and the offset for a length."""

    def __init__(self, capacity: int, open_sequences: int) -> None:
        self.capacity, self.most = capacity, open_sequences
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.rooms = 0  # bit r is set while a sequence with room r is open
        self.open = self.made = 0

    def _take(self, room: int) -> int:
        found = self.by_room[room].pop()
        if not self.by_room[room]:
            self.rooms ^= 1 << room
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        fitting = self.rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.capacity, self.made
            self.made += 1
        left = room - length
        if left:
            if self.open == self.most:
                self._take((self.rooms & -self.rooms).bit_length() - 1)
            self.by_room[left].append(sequence)
            self.rooms |= 1 << left
            self.open += 1
        return sequence, self.capacity - room


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``capacity`` ids: doc_id, piece, start, length and the CRC-32 of the ids."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = subwords(vocabulary).encode
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = memoryview(encode(text.as_py() or "") + END)
                for at in range(0, len(ids), 4 * capacity):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc, at // 4 // capacity, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pa.record_batch([pa.array(c, t) for c, (_, t) in zip(zip(*rows), _PIECE)], [n for n, _ in _PIECE])

    return (documents.select(documents["doc_id"].cast("bigint"), "text")
            .mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"))


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, first = BestFit(capacity, open_sequences), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [packer.place(n) for n in batch.column("length").to_pylist()]
            yield (batch.append_column("sequence_id", pa.array([first + s for s, _ in placed], pa.int64()))
                   .append_column("offset", pa.array([o for _, o in placed], pa.int64())))

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return (pieces.repartition("doc_id", "piece").sortWithinPartitions("ids_crc32", "doc_id", "piece")
            .mapInArrow(pack, f"{kinds}, sequence_id bigint, offset bigint"))


def pack_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Training sequences of all ``documents`` (doc_id, text): one row per piece with its place."""
    return pack_pieces(token_pieces(documents, vocabulary))
