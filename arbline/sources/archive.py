"""Raw JSON-line archives: read, register as day-partitioned tables, scan one
day, list days, peek, and write.

An archive is a table of ``(line string, dt string)``: one JSON message per row
and the archive day it arrived in. Two physical layouts are supported:

* ``table``: a columnar table (Parquet) with both columns; a day filter is
  pushed into the scan.
* ``text``: JSON-line text files under ``<root>/dt=yyyy-MM-dd/``, the layout the
  ingestion side writes; a day filter prunes whole partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arbline.sources.partitioned import open_database, open_table, table_name

ARCHIVE_SCHEMA = "line string, dt string"

# Session setting: partitions to deal small archives to before they are parsed.
PARSE_PARTITIONS = "spark.arbline.parsePartitions"

# Ends each message in text archives that the library writes. JSON cannot hold
# this character unescaped, so messages that span several lines stay whole.
RECORD_SEPARATOR = "\x1e"

# Catalog table names under which each archive kind is registered.
RAW_TABLE_NAMES = {"bbo": "raw_bbo_json", "depth": "raw_depth_json", "trade": "raw_trades_json"}


def read_archive(spark: SparkSession, path: str, layout: str = "table",
                 line_sep: str = RECORD_SEPARATOR) -> DataFrame:
    """The archive at ``path`` as ``(line, dt)``. Pass ``line_sep="\\n"`` for text
    archives with a message on each line."""
    if layout == "table":
        return spark.read.parquet(path).select("line", "dt")
    if layout == "text":
        return spark.read.schema(ARCHIVE_SCHEMA).option("lineSep", line_sep).text(path)
    raise ValueError(f"unknown archive layout {layout!r}")


def spread_for_parsing(lines: DataFrame) -> DataFrame:
    """Deal a batch input to as many partitions as the session setting
    ``PARSE_PARTITIONS`` says before CPU-heavy decoding. It helps with a few
    small files that cannot be split; unset, as it should be for large
    archives, the files' own splits are used and nothing is shuffled."""
    partitions = lines.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return lines if lines.isStreaming or not partitions else lines.repartition(int(partitions))


def scan_day(archive: DataFrame, day: str) -> DataFrame:
    """Rows of one archive day. ``day`` is compared as a value, never pasted
    into SQL text, so quotes or semicolons in it simply match nothing."""
    return archive.where(F.col("dt") == F.lit(day))


def scan_days(archive: DataFrame, days: list[str]) -> DataFrame:
    """Rows of several archive days."""
    return archive.where(F.col("dt").isin([F.lit(d) for d in days]))


def list_partitions(archive: DataFrame, kind: str) -> DataFrame:
    """``kind, dt, lines``: each archive day present with its row count."""
    return archive.groupBy("dt").agg(F.count(F.lit(1)).alias("lines")) \
        .select(F.lit(kind).alias("kind"), "dt", "lines")


def sample_lines(archive: DataFrame, n: int = 5) -> DataFrame:
    """Up to ``n`` unchanged archive rows, whichever Spark reaches first."""
    return archive.limit(n)


def write_archive(lines: DataFrame, root: str, mode: str = "append") -> None:
    """Write JSON messages ``(line, dt)`` as text under ``root/dt=.../``.

    Each task writes its own rows (sorted by day, so one open file at a time)
    into the day folders; no day is funnelled through a single task.
    """
    lines.select("line", "dt").sortWithinPartitions("dt").write.mode(mode) \
        .option("lineSep", RECORD_SEPARATOR).partitionBy("dt").text(root)


def land_archive_table(lines: DataFrame, root: str, name: str) -> DataFrame:
    """Write archive rows, of any text, as Parquet by ``dt`` under ``root`` and
    register them there as table ``name``, with their days as partitions."""
    spark = lines.sparkSession
    lines.select("line", "dt").sortWithinPartitions("dt").write.mode("append").partitionBy("dt") \
        .parquet(f"{root.rstrip('/')}/{name}")
    return spark.table(open_table(spark, root, name, StructType.fromDDL(ARCHIVE_SCHEMA), ["dt"]))


def register_archive_table(spark: SparkSession, root: str, name: str, location: str,
                           line_sep: str = "\\n") -> DataFrame:
    """Register the text archive at ``location`` in place as table ``name`` of
    the root's database and discover its day partitions. ``line_sep`` is
    spelled as in SQL text. An existing table is not replaced."""
    open_database(spark, root)
    table = table_name(root, name)
    spark.sql(f"CREATE TABLE {table} (line STRING, dt STRING) USING text OPTIONS (lineSep '{line_sep}') "
              "PARTITIONED BY (dt) LOCATION {location}", location=location)
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return spark.table(table)


def table_partitions(spark: SparkSession, root: str, name: str) -> list[str]:
    """The ``dt`` values the catalog knows for a registered archive table."""
    return [row[0].split("=", 1)[1] for row in spark.sql(f"SHOW PARTITIONS {table_name(root, name)}").collect()]


def dead_letter_path(root: str) -> str:
    return f"{root.rstrip('/')}/dead_letters"


def write_dead_letters(rejects: DataFrame, root: str) -> None:
    """Append rejected archive rows (``kind, dt, line, reason``) to the
    dead-letter table, partitioned by kind and archive day."""
    rejects.sortWithinPartitions("kind", "dt").write.mode("append").partitionBy("kind", "dt") \
        .parquet(dead_letter_path(root))


def read_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema("line string, reason string, kind string, dt string") \
        .parquet(dead_letter_path(root)).select("kind", "dt", "line", "reason")
