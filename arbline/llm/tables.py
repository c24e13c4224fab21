"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from arbline.session import new_workspace


def written(table: DataFrame, label: str) -> DataFrame:
    """Write ``table`` once as Parquet where all executors can read it, and read it back.

    Later steps then neither repeat its work nor depend on the executors that did it.
    """
    spark, path = table.sparkSession, new_workspace(table.sparkSession, label)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def free_name(table: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``table`` has no such column."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name
