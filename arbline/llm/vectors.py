"""What the vector searches share: clean vectors, blocks of queries and rows, and the final ranking."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Most queries in one block; rows are blocked by the searches.
QUERY_BLOCK = 1024

#: query ids, query vectors, row ids, row vectors -> query id, row id and score of each find
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def clean_vectors(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """vec_id and vector of the rows whose vector is complete: not null or empty, every component finite."""
    table = table.select(F.col("vec_id").cast("bigint"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.coalesce(finite, F.lit(False)))


def query_blocks(queries: DataFrame, count: int) -> tuple[DataFrame, int]:
    """Deal ``count`` queries to blocks of bounded size."""
    blocks = max(1, -(-count // QUERY_BLOCK))
    return queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))), blocks


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of equal length as a matrix."""
    flat = column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(len(column), -1)


def search_cells(rows: DataFrame, queries: DataFrame, search: Search, score: str) -> DataFrame:
    """Run ``search`` on every cell: rows and queries (vec_id, vector) that share ``cell``, ``block`` and their length.

    ``score`` is the score's SQL type.
    """
    def find(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(), (), ()]
        if len(left) and len(right):
            found = search(right["vec_id"].to_numpy(), matrix(right["vector"]), left["vec_id"].to_numpy(), matrix(left["vector"]))
        kinds = (pa.int64(), pa.int64(), pa.float64() if score == "double" else pa.int64())
        return pa.table([pa.array(x, t) for x, t in zip(found, kinds)], ["query_id", "vec_id", "score"])

    keys = ("cell", "block", "size")
    rows, queries = (x.withColumn("size", F.size("vector")) for x in (rows, queries))
    return rows.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(find, f"query_id bigint, vec_id bigint, score {score}")


def best(found: DataFrame, k: int, ascending: bool) -> DataFrame:
    """Each query's ``k`` best finds with their rank; ties go to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.col("score").asc() if ascending else F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
