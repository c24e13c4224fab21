"""A keyed serving store in catalog tables: last write per row key wins.

Each write (a daily run or a micro-batch) owns a ``version`` partition and
replaces all of it, so retrying a write never adds to it, and a retry without
rows leaves none. Readers resolve each row key to the row of its greatest
version. Rows are sorted by key inside each file, so a key lookup reads few row
groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arbline.sources.partitioned import open_table, replace_partition, table_name


def open_view(spark: SparkSession, root: str, view: str, schema: StructType) -> str:
    """Create the view of rows with ``schema`` (which has ``rowkey``)."""
    return open_table(spark, root, view, StructType(schema.fields).add("version", "string"), ["version"], "serving")


def upsert(rows: DataFrame, root: str, view: str, version: str) -> None:
    """Make ``rows`` (one per ``rowkey``) version ``version`` of the view.

    Rows with an empty key are skipped. Versions must grow with time: ``yyyy-MM-dd``
    days for daily runs, batch ids for micro-batches.
    """
    keyed = rows.where(F.col("rowkey").isNotNull() & (F.length("rowkey") > 0))
    name = open_view(rows.sparkSession, root, view, rows.schema)
    replace_partition(keyed.sortWithinPartitions("rowkey"), name, "version", version)


def _resolve(stored: DataFrame, rank: list[Column] | None) -> DataFrame:
    """One row per key: the latest version's, or the first by ``rank``.

    Most keys live in a single version. Only the key column is shuffled to find
    the keys written more than once; rows of the other keys pass straight
    through, and just the rows of repeated keys are shuffled and resolved.
    """
    repeated = stored.groupBy("rowkey").agg(F.count(F.lit(1)).alias("_writes")) \
        .where(F.col("_writes") > 1).select("rowkey")
    once = stored.join(repeated, "rowkey", "left_anti")
    row = F.struct(*[F.col(c) for c in stored.columns])
    kept = F.max_by(row, F.col("version")) if rank is None else F.min_by(row, F.struct(*rank))
    resolved = stored.join(repeated, "rowkey", "left_semi").groupBy("rowkey").agg(kept.alias("_row")) \
        .select(*[F.col("_row")[c].alias(c) for c in stored.columns])
    return once.select(*stored.columns).unionByName(resolved)


def read_view(spark: SparkSession, root: str, view: str, with_version: bool = False,
              rank: list[Column] | None = None) -> DataFrame:
    """The view as of now: for each row key, the row of its latest version.

    With ``rank`` (ascending sort keys over stored columns), the kept row is
    instead the first by ``rank`` across all versions, for views whose rule is
    "best candidate" rather than "last write" (such as live signals, where one
    key can get candidates in several micro-batches).
    """
    stored = spark.table(table_name(root, view))
    cols = [c for c in stored.columns if c != "version"]
    out = _resolve(stored, rank).select(*cols, "version")
    return out if with_version else out.drop("version")
