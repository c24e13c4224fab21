"""Exact top-k inner products with a bit-sliced index.

Components become integers, floor(1024 x). A coarse copy of each attribute is
kept as bit slices: one bitmap per binary digit over a block of rows. A query's
coarse scores of all rows come from adding shifted slices with bitmap
arithmetic; the k-th largest is found from the most significant slice downward.
Rows that the coarse rounding leaves undecided are scored exactly, so the
result is exact.

Odd input: incomplete vectors take no part; vectors are only compared with
those of the same length; rows that repeat an id compete each; ties go to the
smaller id. Scores must fit 64 bits.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbline.llm.hashing import distinct
from arbline.llm.vectors import best, clean_vectors, query_blocks, search_cells

SCALE = 1024
#: Binary digits of a coarse component's size, and rows in a block.
COARSE_BITS = 6
ROW_BLOCK = 2048


def coarse(x: np.ndarray) -> tuple[np.ndarray, int, float]:
    """Round to COARSE_BITS digits: the rounded numbers, their step, and the longest error of any row."""
    step = 1
    while np.abs(x).max(initial=0) >= step * ((1 << COARSE_BITS) - 1):
        step *= 2
    rounded = (x + step // 2) // step
    return rounded, step, float(np.sqrt(((x - rounded * step).astype(float) ** 2).sum(1).max(initial=0)))


def bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack a row of flags into 64-bit words."""
    packed = np.packbits(flags, bitorder="little")
    return np.pad(packed, (0, -len(packed) % 8)).view(np.uint64)


def sliced_scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Bit slices, least significant first, of every query's scores plus a constant of its own.

    The first axis is the slice, then query, then 64 rows a word. An attribute
    is shifted to be non-negative; a negative factor takes its complement.
    """
    digits, most = COARSE_BITS + 1, (1 << COARSE_BITS + 1) - 1
    shifted = rows + (1 << COARSE_BITS)
    size = np.abs(queries)
    total = int(size.sum(1).max()) * most
    sums = np.zeros((max(1, total.bit_length()), len(queries), -(-rows.shape[0] // 64)), np.uint64)
    flip = np.where(queries < 0, ~np.uint64(0), np.uint64(0))
    for j in range(rows.shape[1]):
        slices = [bitmaps((shifted[:, j] >> d) & 1 == 1)[None] ^ flip[:, j, None] for d in range(digits)]
        for b in range(int(size[:, j].max()).bit_length()):
            chosen = np.where((size[:, j] >> b) & 1 == 1, ~np.uint64(0), np.uint64(0))[:, None]
            carry = None
            for at in range(b, len(sums)):
                if at - b < digits:
                    add = slices[at - b] & chosen
                    half = sums[at] ^ add
                    both = sums[at] & add
                    sums[at] = half if carry is None else half ^ carry
                    carry = both if carry is None else both | (half & carry)
                else:
                    both = sums[at] & carry
                    sums[at] ^= carry
                    carry = both
                    if not carry.any():
                        break
    return sums


def kth_largest(sums: np.ndarray, alive: np.ndarray, k: int) -> np.ndarray:
    """The k-th largest score of each query among the rows in ``alive``, from the top slice downward."""
    above, level = np.zeros_like(sums[0]), np.broadcast_to(alive, sums[0].shape).copy()
    value = np.zeros(len(above), np.int64)
    for at in range(len(sums) - 1, -1, -1):
        with_bit = level & sums[at]
        enough = np.bitwise_count(above | with_bit).sum(1) >= k
        value |= enough.astype(np.int64) << at
        above = np.where(enough[:, None], above, above | with_bit)
        level = np.where(enough[:, None], with_bit, level & ~sums[at])
    return value


def at_least(sums: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Bitmap of the rows whose score is at least each query's ``least``."""
    above, level = np.zeros_like(sums[0]), np.full_like(sums[0], ~np.uint64(0))
    for at in range(len(sums) - 1, -1, -1):
        wanted = ((least >> at) & 1 == 1)[:, None]
        above |= np.where(wanted, np.uint64(0), level & sums[at])
        level &= np.where(wanted, sums[at], ~sums[at])
    return above | level


def top_products(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` largest products with the rows of another id; at least, and not cut among ties."""
    queries, rows = np.floor(queries * SCALE).astype(np.int64), np.floor(rows * SCALE).astype(np.int64)
    # A query's own row may be among the largest.
    k += int(np.bincount(np.searchsorted(distinct(ids), ids)).max())
    small_q, step_q, error_q = coarse(queries)
    small_r, step_r, error_r = coarse(rows)
    sums = sliced_scores(small_q, small_r)
    alive = bitmaps(np.ones(len(rows), bool))
    # By Cauchy's inequality a coarse score is off by no more than this.
    length_q = np.sqrt((queries.astype(float) ** 2).sum(1))
    length_r = np.sqrt((small_r.astype(float) ** 2).sum(1).max()) * step_r
    slack = 2 * (length_q * error_r + length_r * error_q) / (step_q * step_r)
    least = np.maximum(0, kth_largest(sums, alive, k) - np.ceil(slack).astype(np.int64) - 1)
    open_rows = np.unpackbits((at_least(sums, least) & alive).view(np.uint8), axis=1, bitorder="little")[:, :len(rows)]
    found = []
    for q in range(len(queries)):
        at = np.flatnonzero(open_rows[q])
        at = at[ids[at] != query_ids[q]]
        score = rows[at] @ queries[q]
        order = np.lexsort((ids[at], -score))[:k]
        found.append((np.full(len(order), query_ids[q]), ids[at][order], score[order]))
    return tuple(np.concatenate(x) for x in zip(*found))


def top_k_products(table: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest integer inner products of every query with the rows of ``table`` (vec_id, embedding).

    Gives query_id, rank, vec_id and score. A query that occurs several times is
    answered once; repeated rows of ``table`` each take a rank of their own.
    """
    rows, queries = clean_vectors(table), clean_vectors(queries).distinct()
    cells = max(1, -(-rows.count() // ROW_BLOCK))
    queries, blocks = query_blocks(queries, queries.count())
    rows = (rows.withColumn("cell", F.pmod(F.xxhash64("vec_id"), F.lit(cells)))
            .withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))))
    queries = queries.withColumn("cell", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(cells - 1).cast("bigint"))))
    found = search_cells(rows, queries, lambda *x: top_products(*x, k), "bigint")
    return best(found, k, ascending=False)
