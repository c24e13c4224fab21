"""Approximate nearest neighbours along several Hilbert curves.

Vectors are projected to a few dimensions, shifted, and ordered along a Hilbert
curve; each curve uses a projection and a shift of its own. Equal shares of a
curve are its segments. A query is compared with the rows of its own segment
and of the neighbouring ones on every curve, and the finds are merged and
ranked by the exact distance of the original vectors.

The window is a share of all rows, so that recall does not fall as data grows.
Vectors that form clusters need few neighbours; vectors without structure need
the wide default.

Odd input: incomplete and zero vectors take no part; vectors are only compared
with those of the same length. Of equal vectors only the k + 1 with the
smallest ids can be found, which are all that a result can hold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arbline.llm.vectors import best, clean_vectors, matrix, query_blocks, search_cells

CURVES = 8
DIMENSIONS, BITS = 4, 12
#: Segments of a curve, and how many on either side of its own a query visits.
SEGMENTS, NEIGHBOURS = 40, 4
ROW_BLOCK = 4096


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of integer points; one row per point, each number below 2 ** bits."""
    axes = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    for bit in range(bits - 1, 0, -1):  # undo the turns and mirrors of the larger cubes
        low = (1 << bit) - 1
        for i, axis in enumerate(axes):
            upper = (axis >> bit) & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[i] = axis ^ swap
            axes[0] = axes[0] ^ np.where(upper, low, swap)
    for i in range(1, len(axes)):  # Gray code
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    index = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | ((axis ^ turn) >> bit) & 1
    return index


def curve_keys(vectors: np.ndarray, scale: float) -> np.ndarray:
    """Each vector's place on every curve; ``scale`` is the spread of a component."""
    keys = []
    for curve in range(CURVES):
        random = np.random.default_rng((curve, vectors.shape[1]))
        axes = np.linalg.qr(random.standard_normal((vectors.shape[1], DIMENSIONS)))[0]
        places = (vectors @ axes / scale + random.uniform(0, 1, axes.shape[1]) + 4) / 9
        keys.append(hilbert_index(np.clip(places * (1 << BITS), 0, (1 << BITS) - 1), BITS))
    return np.stack(keys, 1)


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray,
            k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` nearest rows of another id by Euclidean distance."""
    found = []
    for own, query in zip(query_ids, queries):
        at = np.flatnonzero(ids != own)
        distance = np.sqrt(((rows[at] - query) ** 2).sum(1))
        if len(at) > k:
            near = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1])
            at, distance = at[near], distance[near]
        order = np.lexsort((ids[at], distance))[:k]
        found.append((np.full(len(order), own), ids[at][order], distance[order]))
    return tuple(np.concatenate(x) for x in zip(*found))


def nearest_neighbours(table: DataFrame, queries: DataFrame, k: int = 10, neighbours: int = NEIGHBOURS) -> DataFrame:
    """About the ``k`` nearest rows of ``table`` (vec_id, embedding) to every query: query_id, rank, vec_id, score."""
    rows, queries = (clean_vectors(x).where(F.exists("vector", lambda v: v != 0)) for x in (table, queries))
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    count, scale = rows.agg(F.count("*"), F.sqrt(F.avg(squares / F.size("vector")))).first()
    if not count:
        return table.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")

    def keys(vectors: pa.Array) -> pa.Array:
        found = np.zeros((len(vectors), CURVES), np.int64)
        sizes = vectors.value_lengths().to_numpy()
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            found[at] = curve_keys(matrix(vectors.take(pa.array(at))), scale)
        return pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), CURVES).cast(pa.list_(pa.int64()))

    def on_curves(vectors: DataFrame) -> DataFrame:
        return vectors.select("*", F.posexplode(F.arrow_udf(keys, "array<bigint>")("vector")).alias("curve", "key"))

    equal = Window.partitionBy("vector").orderBy("vec_id")
    rows = on_curves(rows.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1))
    shares = F.array(*[F.lit(i / SEGMENTS) for i in range(1, SEGMENTS)])
    limits = rows.groupBy("curve").agg(F.percentile_approx("key", shares, 10_000).alias("limits"))
    limits = F.broadcast(limits)  # one row per curve

    def segments(points: DataFrame) -> DataFrame:
        return (points.join(limits, "curve")
                .withColumn("segment", F.size(F.filter("limits", lambda x: x < F.col("key")))).drop("limits", "key"))

    chunks = max(1, -(-count // (SEGMENTS * ROW_BLOCK)))
    queries, blocks = query_blocks(queries, queries.count())

    def cell(segment: str, chunk: str) -> Column:
        return ((F.col("curve") * SEGMENTS + F.col(segment)) * chunks + F.col(chunk)).cast("bigint")

    rows = (segments(rows).withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.lit(chunks)))
            .withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))))
            .select("vec_id", "vector", "block", cell("segment", "chunk").alias("cell")))
    queries = (segments(on_curves(queries))
               .withColumn("visited", F.explode(F.sequence(F.greatest(F.col("segment") - neighbours, F.lit(0)),
                                                           F.least(F.col("segment") + neighbours, F.lit(SEGMENTS - 1)))))
               .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
               .select("vec_id", "vector", "block", cell("visited", "chunk").alias("cell")))
    found = search_cells(rows, queries, lambda *x: nearest(*x, k), "double")
    return best(found.distinct(), k, ascending=True)
