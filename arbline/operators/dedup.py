"""One quote per venue, symbol and millisecond; one book per venue, symbol and
second. The kept row is chosen by an explicit order, so reruns agree.

Both are ``groupBy`` + ``min_by`` over an ordering struct: a declarative
aggregate, so Spark combines duplicates map-side before the shuffle. NULL key
values group together, as ``groupBy`` treats them as equal.

The pairing join that follows shuffles on its own, coarser key. That leaves a
shuffle right below the join, which Spark can split where one symbol's second
is much busier than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _nulls_last(*cols: str) -> list[Column]:
    out: list[Column] = []
    for name in cols:
        out += [F.col(name).isNull(), F.col(name)]
    return out


def _keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    columns = df.columns
    row = F.struct(*[F.col(c) for c in columns])
    kept = df.groupBy(*keys).agg(F.min_by(row, F.struct(*order)).alias("_kept"))
    return kept.select(*[F.col("_kept")[c].alias(c) for c in columns])


def dedup_quotes(quotes: DataFrame) -> DataFrame:
    """One quote per (exchange, symbol, ts_ms): the smallest ``ingest_id``
    (text order, NULL last), then the smallest bid, bid size, ask, ask size
    and archive day. Exact repeats collapse. Labels are compared exactly."""
    order = _nulls_last("ingest_id", "bid_price", "bid_qty", "ask_price", "ask_qty", "dt")
    return _keep_first(quotes, ["exchange", "symbol", "ts_ms"], order)


def dedup_books(books: DataFrame) -> DataFrame:
    """One book per (exchange, symbol, time_sec): the smallest
    ``(ts_ms, ingest_id)`` with NULL last, then the smallest archive day, then
    the levels themselves so equal keys still resolve the same way."""
    order = _nulls_last("ts_ms", "ingest_id", "dt", "asks", "bids")
    return _keep_first(books, ["exchange", "symbol", "time_sec"], order)
