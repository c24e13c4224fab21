"""Catalog tables under a root folder, replaced one partition at a time.

The tables of a root live in a database named after the folder, so they can be
queried by name. Each is created with its schema before the first write: a
table that nothing was written to reads as empty.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_name(root: str, table: str) -> str:
    """The catalog name of a root's table: ``<folder>.<table>``."""
    folder = root.rstrip("/").rsplit("/", 1)[-1]
    return f"`{re.sub(r'[^0-9A-Za-z]', '_', folder).lower()}`.`{table}`"


def open_database(spark: SparkSession, root: str) -> None:
    """Create the root's database. Two roots whose folders have the same name
    cannot share a catalog."""
    database, root = table_name(root, "").split(".")[0], root.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} COMMENT {{root}} LOCATION {{root}}", root=root)
    if spark.catalog.getDatabase(database.strip("`")).description != root:
        raise ValueError(f"database {database} belongs to another folder than {root}")


def open_table(spark: SparkSession, root: str, table: str, schema: StructType,
               partition_by: list[str], folder: str = "") -> str:
    """Create the table unless the catalog has it, and return its name.

    Files that an earlier session left in its folder become part of it."""
    open_database(spark, root)
    name = table_name(root, table)
    if not spark.catalog.tableExists(name):
        location = "/".join(x for x in (root.rstrip("/"), folder, table) if x)
        spark.createDataFrame([], schema).write.mode("append").partitionBy(*partition_by).parquet(location)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        keys = ", ".join(f"`{c}`" for c in partition_by)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY ({keys}) "
                  "LOCATION {location}", location=location)
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name


def replace_partition(rows: DataFrame, name: str, column: str, value: str) -> None:
    """Make ``rows`` all that the table holds where its first partition column
    ``column`` is ``value``; no rows leave nothing there."""
    spark = rows.sparkSession
    others = [c.name for c in spark.catalog.listColumns(name) if c.isPartition and c.name != column]
    data = [c for c in spark.table(name).columns if c != column and c not in others]
    spec = ", ".join([f"`{column}` = {{value}}", *[f"`{c}`" for c in others]])
    spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT * FROM {{rows}}",
              value=value, rows=rows.select(*data, *others))
