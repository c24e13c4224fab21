"""Align the two venues in time: same-second pairs and the live ±tolerance
interval pairs.

Same-second alignment is an equi-join on ``(symbol, time_sec)``. The interval
pairing is a band join: with the symbol as the only equality, Spark would
test the range on every pair of a symbol's quotes (quadratic per symbol, and
all of a hot symbol's rows in one task). Here each quote carries a
time bin of width ``2 * tolerance``; a Binance quote is sent to the (at most
two) bins its window touches, a Kraken quote to its own bin, and the equi-join
on ``(symbol, bin)`` keeps the exact range test as a residual. Every pair is
produced exactly once because each Kraken quote lives in one bin.

Both sides grow with the archives, so every join asks for a merge join: none of
them is collected on the driver and broadcast, however small a day may be.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbline.config import DEFAULTS
from arbline.functions.decoding import floor_div, touched_bins

QUOTE_SIDE_COLUMNS = ("ts_ms", "bid_price", "bid_qty", "ask_price", "ask_qty")
_QUOTE_RENAMES = {"ts_ms": "ts_ms", "bid_price": "bid", "bid_qty": "bid_qty",
                  "ask_price": "ask", "ask_qty": "ask_qty"}


def _venue(df: DataFrame, venue: str, prefix: str,
           extra: tuple[str, ...] = ()) -> tuple[DataFrame, list[Column]]:
    """One venue's quotes and its side columns renamed with ``prefix``."""
    cols = [F.col(c).alias(f"{prefix}_{_QUOTE_RENAMES[c]}") for c in QUOTE_SIDE_COLUMNS]
    cols += [F.col(c).alias(f"{prefix}_{c}") for c in extra]
    return df.where(F.col("exchange") == F.lit(venue)), cols


def pairable(rows: DataFrame, venue_a: str = DEFAULTS.venue_a, venue_b: str = DEFAULTS.venue_b) -> DataFrame:
    """Quotes or books that can pair within a second: of either venue, with a
    symbol and a time. Applied before repeats are removed, it keeps all others
    out of every shuffle."""
    return rows.where(F.col("exchange").isin(venue_a, venue_b) & F.col("symbol").isNotNull()
                      & F.col("time_sec").isNotNull())


def quote_pairs(quotes: DataFrame, venue_a: str = DEFAULTS.venue_a,
                venue_b: str = DEFAULTS.venue_b) -> DataFrame:
    """Every (venue A quote, venue B quote) of the same symbol and second.

    ``m`` and ``n`` quotes in one second give ``m * n`` rows. Columns:
    ``symbol, time_sec, b_ts_ms, k_ts_ms`` and each side's bid, bid size, ask
    and ask size prefixed ``b_`` (venue A) and ``k_`` (venue B).
    """
    a, a_cols = _venue(quotes, venue_a, "b")
    b, b_cols = _venue(quotes, venue_b, "k")
    left = a.select("symbol", "time_sec", *a_cols)
    right = b.select("symbol", "time_sec", *b_cols)
    return left.join(right.hint("merge"), ["symbol", "time_sec"]).select(
        "symbol", "time_sec", "b_ts_ms", "k_ts_ms", "b_bid", "b_bid_qty", "b_ask", "b_ask_qty",
        "k_bid", "k_bid_qty", "k_ask", "k_ask_qty")


def interval_pairs(quotes: DataFrame, tolerance_ms: int = DEFAULTS.tolerance_ms,
                   venue_a: str = DEFAULTS.venue_a, venue_b: str = DEFAULTS.venue_b,
                   extra: tuple[str, ...] = ("ingest_id",)) -> DataFrame:
    """Every (venue A quote, venue B quote) of the same symbol with
    ``|a.ts_ms - b.ts_ms| <= tolerance_ms``, both bounds inclusive.

    Repeated input rows give repeated pairs. Columns as ``quote_pairs``
    without ``time_sec``, plus each side's ``extra`` columns.
    """
    width = 2 * tolerance_ms
    a, a_cols = _venue(quotes, venue_a, "b", extra)
    b, b_cols = _venue(quotes, venue_b, "k", extra)
    left = a.where(F.col("symbol").isNotNull() & F.col("ts_ms").isNotNull()).select(
        "symbol", F.explode(touched_bins(F.col("ts_ms"), tolerance_ms)).alias("bin"), *a_cols)
    right = b.where(F.col("symbol").isNotNull() & F.col("ts_ms").isNotNull()).select(
        "symbol", floor_div(F.col("ts_ms"), width).alias("bin"), *b_cols)
    joined = left.join(right.hint("merge"), ["symbol", "bin"]).where(
        F.abs(F.col("b_ts_ms") - F.col("k_ts_ms")) <= tolerance_ms)
    return joined.select(
        "symbol", "b_ts_ms", "k_ts_ms", "b_bid", "b_bid_qty", "b_ask", "b_ask_qty",
        "k_bid", "k_bid_qty", "k_ask", "k_ask_qty", *[f"{side}_{name}" for side in "bk" for name in extra])


def book_pairs(books: DataFrame, venue_a: str = DEFAULTS.venue_a,
               venue_b: str = DEFAULTS.venue_b, extra: tuple[str, ...] = ()) -> DataFrame:
    """Venue A and venue B books of the same symbol and second (one each per
    key after ``dedup_books``). Columns ``symbol, time_sec`` and each side's
    ``ts_ms, asks, bids`` (plus ``extra``) prefixed ``b_`` and ``k_``."""
    side_cols = ("ts_ms", "asks", "bids") + tuple(extra)
    left = books.where(F.col("exchange") == F.lit(venue_a)).select(
        "symbol", "time_sec", *[F.col(c).alias(f"b_{c}") for c in side_cols])
    right = books.where(F.col("exchange") == F.lit(venue_b)).select(
        "symbol", "time_sec", *[F.col(c).alias(f"k_{c}") for c in side_cols])
    return left.join(right.hint("merge"), ["symbol", "time_sec"])
