"""Result history: catalog tables partitioned by run and output day.

A daily run owns ``run_day=<archive day>`` and replaces all of it, so a rerun on
corrected input leaves none of the earlier run's rows behind and touches no
other run's, even where they share an output ``dt``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arbline.sources.partitioned import open_table, replace_partition, table_name


def open_history(spark: SparkSession, root: str, table: str, schema: StructType) -> str:
    """Create the history table of rows with ``schema`` (which has ``dt``)."""
    schema = StructType(schema.fields).add("run_day", "string")
    return open_table(spark, root, table, schema, ["run_day", "dt"], "history")


def write_history(rows: DataFrame, root: str, table: str, run_day: str) -> None:
    """Make ``rows`` the history of archive day ``run_day``.

    Every task writes its own rows into the day folders they belong to, so a
    large day is written by as many tasks as produced it."""
    name = open_history(rows.sparkSession, root, table, rows.schema)
    replace_partition(rows, name, "run_day", run_day)


def read_history(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The whole history table, with ``dt`` as a date and ``run_day`` as text."""
    return spark.table(table_name(root, table))
