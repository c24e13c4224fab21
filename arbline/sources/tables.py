"""Reading the input tables of a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``):
the three raw archives ``quote_lines``, ``book_lines`` and ``trade_lines``, the
venue-native ``venue_trades``, the ``markets`` symbol map, and ``feed_lines``, a
recorded live feed of all kinds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arbline.sources.archive import read_archive

QUOTE_LINES = "quote_lines"
BOOK_LINES = "book_lines"
TRADE_LINES = "trade_lines"
VENUE_TRADES = "venue_trades"
MARKETS = "markets"
FEED_LINES = "feed_lines"

ARCHIVE_TABLES = {"bbo": QUOTE_LINES, "depth": BOOK_LINES, "trade": TRADE_LINES}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """The path under which a stream finds a table's files. As a pattern it may name a
    folder of files or, unlike a plain path, a single file."""
    return f"{folder.rstrip('/')}/{name}[.]parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def quote_archive(spark: SparkSession, folder: str) -> DataFrame:
    return read_archive(spark, table_path(folder, QUOTE_LINES))


def book_archive(spark: SparkSession, folder: str) -> DataFrame:
    return read_archive(spark, table_path(folder, BOOK_LINES))


def trade_archive(spark: SparkSession, folder: str) -> DataFrame:
    return read_archive(spark, table_path(folder, TRADE_LINES))


def archive_of(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return read_archive(spark, table_path(folder, ARCHIVE_TABLES[kind]))
