"""Groups of near-duplicate documents: MinHash bands, sequential Bayesian pruning, exact checks.

Texts become sets of word shingles; equal sets are one text from then on. Texts
that share a band of their MinHash signature are candidates, and candidates
that hang together form a cluster. Inside a cluster, signatures are compared a
batch of hashes at a time: a pair is dropped once the posterior probability
that it reaches the threshold falls below a chosen miss probability. What
remains is checked on the full sets. Large clusters are compared in pairs of
bounded blocks, and only confirmed links that join something new come out.

Odd input: a null or empty text, or one without words, has an empty set and is
linked with nothing; a text shorter than a shingle is one shingle; rows that
repeat an id are one document with one decision; rows without an id take no
part in links; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbline.llm.components import connected_components
from arbline.llm.hashing import distinct, hash_words, mix, word_groups
from arbline.llm.tables import written

#: Hashes in a band; the number of bands follows from the threshold.
BAND_HASHES = 7
#: Chance that a pair at the threshold shares no band, and that a batch of hashes drops it.
MISS = 1e-4
#: Most documents of a cluster in one block, and texts of small clusters that are compared in one go.
BLOCK, TOGETHER = 512, 2000


def bands_for(percent: int) -> int:
    """Bands that let a pair at the threshold slip with probability MISS."""
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** BAND_HASHES))


@cache
def least_matches(hashes: int, percent: int) -> int:
    """Fewest equal hashes out of ``hashes`` that leave a chance over MISS to reach the threshold.

    With a uniform prior, that chance after m matches is the probability of at
    most m successes in hashes + 1 trials.
    """
    t, n, total = percent / 100, hashes + 1, 0.0
    for m in range(n + 1):
        total += math.comb(n, m) * t ** m * (1 - t) ** (n - m)
        if total >= MISS:
            return m
    return n


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's distinct shingles as ordered 64-bit hashes."""
    sets = []
    for _, run in hash_words(texts):
        hashes, text = word_groups(run, tuple(range(1, words)))
        limits = np.searchsorted(text, np.arange(len(run.offsets)))
        counts = np.diff(run.offsets)
        for i, n in enumerate(counts):
            if n >= words:
                sets.append(distinct(hashes[limits[i]:limits[i + 1]]))
            elif n:
                own = run.hashes[run.offsets[i]:run.offsets[i + 1]]
                sets.append(np.array([int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "little")], np.uint64))
            else:
                sets.append(np.zeros(0, np.uint64))
    return sets


def signatures(sets: list[np.ndarray], hashes: int) -> np.ndarray:
    """MinHash signatures, a row for each set; an empty set has a row of zeros."""
    found = np.zeros((len(sets), hashes), np.uint32)
    full = [i for i, s in enumerate(sets) if len(s)]
    random = np.random.default_rng(17).integers(0, 1 << 32, (hashes, 2), np.uint32)
    for at in range(0, len(full), 64):
        part = full[at:at + 64]
        low = (np.concatenate([sets[i] for i in part]) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0, *(len(sets[i]) for i in part[:-1])])
        for h, (a, b) in enumerate(random):
            found[part, h] = np.minimum.reduceat(low * (a | np.uint32(1)) + b, starts)
    return found


def profile(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, a fingerprint of the shingle set, and the keys of its bands."""
    bands = bands_for(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                sets = shingle_sets(part.column(1), words)
                rows = signatures(sets, bands * BAND_HASHES).astype(np.uint64).reshape(len(sets), bands, BAND_HASHES)
                keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), rows.shape[:2])
                for h in range(BAND_HASHES):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, h])
                yield pa.record_batch([
                    part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array(list(keys.view(np.int64)), pa.list_(pa.int64()))], ["doc_id", "n_shingles", "print", "keys"])

    return (documents.select(documents["doc_id"].cast("bigint"), "text")
            .mapInArrow(describe, "doc_id bigint, n_shingles bigint, print binary, keys array<bigint>"))


def confirm(ids: np.ndarray, sets: list[np.ndarray], left: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links of one cluster at the threshold that join documents not yet joined.

    Rows with ``left`` are compared with those without; if all rows are alike,
    with each other.
    """
    hashes = bands_for(percent) * BAND_HASHES
    prints, group = signatures(sets, hashes), list(range(len(ids)))
    sizes = np.array([len(s) for s in sets])

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    links = []
    across = left.any() and not left.all()
    for i in np.flatnonzero(left) if across else range(len(ids)):
        others = np.flatnonzero(~left) if across else np.arange(i + 1, len(ids))
        others = others[100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])]
        same = np.zeros(len(others), int)
        for at in range(0, hashes, 4 * BAND_HASHES):
            to = min(at + 4 * BAND_HASHES, hashes)
            same += (prints[others, at:to] == prints[i, at:to]).sum(1)
            kept = same >= least_matches(to, percent)
            others, same = others[kept], same[kept]
        for j in others[np.argsort(-same, kind="stable")]:
            if root(i) != root(j):
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                    group[root(j)] = root(i)
                    links.append((int(ids[i]), int(ids[j])))
    return links


def compare_clusters(documents: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) between the documents of each cluster (node, component)."""
    sizes = clusters.groupBy("component").agg(F.count("*").alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK)
    total = clusters.count()
    # A large cluster is dealt to blocks, each pair of which is a task's work; small clusters share one.
    own = F.pmod(F.xxhash64("node", F.lit(3)), F.col("blocks"))
    members = (clusters.join(sizes, "component").withColumn("blocks", blocks).withColumn("own", own)
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
               .select(F.col("node").alias("doc_id"), "component", (F.col("own") < F.col("other")).alias("left"),
                       F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                       F.when(F.col("blocks") > 1, -1 - F.col("component"))
                       .otherwise(F.pmod(F.xxhash64("component"), F.lit(max(1, total // TOGETHER)))).alias("bin")))

    def compare(table: pa.Table) -> pa.Table:
        ids, cluster = table["doc_id"].to_numpy(), table["component"].to_numpy()
        left = table["left"].to_numpy()
        sets = shingle_sets(table["text"], words)
        order, links = np.argsort(cluster, kind="stable"), []
        for part in np.split(order, np.flatnonzero(np.diff(cluster[order])) + 1):
            links += confirm(ids[part], [sets[i] for i in part], left[part], percent)
        return pa.table([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    # The list of members grows with the documents, so it is never broadcast, however small it is today.
    texts = documents.select(documents["doc_id"].cast("bigint"), "text").join(members.hint("merge"), "doc_id")
    return texts.groupBy("bin", "low", "high").applyInArrow(compare, "a bigint, b bigint")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of every row of ``documents`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Documents are linked if their sets share at least ``percent`` per cent of
    their union; a group is all that links reach, named by its smallest id,
    which is the one to keep.
    """
    described = written(profile(documents, words, percent), "shingles")
    first = described.where("print IS NOT NULL").groupBy("print").agg(F.min("doc_id").alias("first"))
    grouped = described.select("doc_id", "n_shingles", "print").join(first, "print", "left")
    distinct_texts = described.join(first, "print").where("doc_id = first").select("doc_id", F.explode("keys").alias("key"))
    shared = distinct_texts.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("top")).where("b < top")
    candidates = distinct_texts.join(shared, "key").select(F.col("doc_id").alias("a"), "b")
    links = compare_clusters(documents, connected_components(candidates), words, percent)
    groups = connected_components(links).select(F.col("node").alias("first"), "component")
    return (grouped.join(groups, "first", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
