"""Token-id files whose documents can be read one at a time.

A file is a run of independent Zstandard frames, one per document, then two
skippable frames: the document ids, and the seek table of the public seekable
format with each frame's sizes and checksum. Any Zstandard tool can unpack such
a file; ``TokenFile`` reads the tables and then only the frames it is asked for.

Odd input: a null or empty text is the end id alone; documents with a null id
come first; repeated ids are written each; an empty table gives no files.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbline.llm.subwords import subwords

END = b"\0\0\0\0"
#: Magic numbers of the Zstandard format: skippable frames, and the end of a seek table.
SKIPPABLE, SEEK_FRAME, SEEK_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
NO_ID = -(1 << 63)


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or an address."""
    if re.match(r"\w+:/", folder):
        return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))
    return fs.LocalFileSystem(), folder


class TokenFileWriter:
    """Writes one file, document by document."""

    def __init__(self, out) -> None:
        self.out, self.pack = out, zstandard.ZstdCompressor(level=1).compress
        self.documents, self.entries = [], []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.pack(ids)
        self.out.write(frame)
        self.documents.append(NO_ID if doc_id is None else doc_id)
        self.entries.append(struct.pack("<III", len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))

    def finish(self) -> None:
        ids = np.array(self.documents, "<i8").tobytes()
        table = b"".join(self.entries) + struct.pack("<IBI", len(self.entries), 0x80, SEEK_END)
        self.out.write(struct.pack("<II", SKIPPABLE, len(ids)) + ids + struct.pack("<II", SEEK_FRAME, len(table)) + table)


class TokenFile:
    """Random access to a file's documents."""

    def __init__(self, source) -> None:
        self.source = source
        end = source.size()
        source.seek(end - 9)
        n, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEK_END:
            raise ValueError("no seek table at the end of the file")
        source.seek(end - 9 - 12 * n - 8 - 8 * n)
        tail = source.read(20 * n)
        self.documents = np.frombuffer(tail[:8 * n], "<i8")
        sizes = np.frombuffer(tail[8 * n + 8:] + source.read(8), "<u4")[:3 * n].reshape(-1, 3)
        self.packed, self.plain, self.checks = sizes.T.astype(np.int64)
        self.starts = np.cumsum(self.packed) - self.packed

    def read(self, place: int) -> bytes:
        """Ids of the document at a place; raises ValueError if they are damaged."""
        self.source.seek(int(self.starts[place]))
        ids = zstandard.ZstdDecompressor().decompress(self.source.read(int(self.packed[place])),
                                                      max_output_size=int(self.plain[place]))
        if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != self.checks[place]:
            raise ValueError(f"document {self.documents[place]} is damaged")
        return ids


def write_token_files(documents: DataFrame, vocabulary: str, folder: str) -> DataFrame:
    """Write ``documents`` (doc_id, text) in order of their ids; returns the list of files.

    ``folder`` must be one that all executors share. The list is kept beside
    the files: shard (their order), path, documents, tokens. A task that runs
    again replaces its own file by the same content.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = subwords(vocabulary).encode, TaskContext.get().partitionId()
        store, root = open_store(folder)
        name, draft, writer, tokens = f"{root}/tokens-{shard:06d}.zst", f"{root}/draft-{uuid.uuid4().hex}", None, 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if writer is None:
                    store.create_dir(root, recursive=True)
                    writer = TokenFileWriter(store.open_output_stream(draft, compression=None))
                ids = encode(text.as_py() or "") + END
                writer.add(doc, ids)
                tokens += len(ids) // 4
        if writer:
            writer.finish()
            writer.out.close()
            store.move(draft, name)
            yield pa.record_batch([pa.array([shard], pa.int64()), pa.array([name.removeprefix(root + "/")]),
                                   pa.array([len(writer.documents)], pa.int64()), pa.array([tokens], pa.int64())],
                                  ["shard", "path", "documents", "tokens"])

    spark = documents.sparkSession
    (documents.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, "shard bigint, path string, documents bigint, tokens bigint")
     .write.parquet(f"{folder}/files.parquet"))
    return list_token_files(spark, folder)


def list_token_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/files.parquet")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in the files: doc_id, start (ids before it), n_tokens, and the ids as 32-bit numbers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                with store.open_input_file(f"{root}/{path}") as source:
                    file = TokenFile(source)
                    lengths = file.plain // 4
                    starts = start + np.cumsum(lengths) - lengths
                    for at in range(0, len(lengths), 1000):
                        ids = [file.read(i) for i in range(at, min(at + 1000, len(lengths)))]
                        docs = file.documents[at:at + 1000]
                        yield pa.record_batch([pa.array(docs, mask=docs == NO_ID), pa.array(starts[at:at + 1000]),
                                               pa.array(lengths[at:at + 1000]), pa.array(ids, pa.binary())],
                                              ["doc_id", "start", "n_tokens", "ids"])

    # One row per file, so that one ordered window over all files stays small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    files = list_token_files(spark, folder).select("shard", "path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    # Without a number, so short a list would be merged into one task.
    tasks = max(1, min(files.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))))
    return files.repartition(tasks, "path").mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def id_checksums(tokens: DataFrame) -> DataFrame:
    """Replace the ids by their unsigned CRC-32."""
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
