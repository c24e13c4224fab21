"""Work through sorted groups that may be larger than a task.

Rows are dealt to tasks by ranges of their order, so a large group spans
several neighbouring partitions. A first pass sums up what each partition
holds of the groups at its two ends; from those few rows follows what each
partition must know of its neighbours, and a second pass does the work.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame


def in_order(rows: DataFrame, *order: Column | str) -> DataFrame:
    """``rows`` in order over all partitions, kept in the shared checkpoint folder so
    that every pass sees the same partitions."""
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The sorted rows of each group; the first column tells groups apart, and null is one of them."""
    held, last = [], None
    for batch in batches:
        if not len(batch):
            continue
        keys, nulls = batch.column(0).fill_null(0).to_numpy(), batch.column(0).is_null().to_numpy(zero_copy_only=False)
        new = np.flatnonzero((keys[1:] != keys[:-1]) | (nulls[1:] != nulls[:-1])) + 1
        if held and (keys[0], nulls[0]) != last:
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip([0, *new], [*new, len(batch)]):
            if start:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
        last = keys[-1], nulls[-1]
    if held:
        yield pa.Table.from_batches(held)


def joined_digests(rows: DataFrame, key: str, order: str, text: str, separator: str) -> DataFrame:
    """SHA-256 of each key's texts, joined in order: key, sha256.

    A hash needs its texts one after another, so a key's rows pass through one
    task; they are never held there.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, running = None, None
        for batch in batches:
            done = []
            for value, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if running is None or value != last:
                    if running:
                        done.append((last, running.hexdigest()))
                    last, running = value, hashlib.sha256(text.encode())
                else:
                    running.update((separator + text).encode())
            yield from packed(done)
        if running:
            yield from packed([(last, running.hexdigest())])

    def packed(done: list[tuple]) -> Iterator[pa.RecordBatch]:
        if done:
            keys, digests = zip(*done)
            yield pa.record_batch([pa.array(keys, kind), pa.array(digests)], [key, "sha256"])

    kind = pa.binary() if dict(rows.dtypes)[key] == "binary" else pa.int64()
    return (rows.repartition(key).sortWithinPartitions(key, order).select(key, text)
            .mapInArrow(digest, f"`{key}` {dict(rows.dtypes)[key]}, sha256 string"))
