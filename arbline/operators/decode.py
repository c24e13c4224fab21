"""Decode raw archive lines into typed quotes, books and trades.

Each archive row is ``(line, dt)``: one JSON message as text and the archive
day it arrived in. Decoding parses each line once, keeps the raw text of every
field it reads, then types it with strict rules (see ``functions.decoding``).
Lines that are not a JSON object are dropped here and reported by
``dead_letters``. Every pipeline's clock is the ingestion time
``ts_ingest_ms``, never the venue's event time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbline.config import KIND_BOOK, KIND_QUOTE, KIND_TRADE
from arbline.sources.archive import spread_for_parsing
from arbline.functions.decoding import (book_side, compute_once, floor_div, json_long, json_text, object_fields,
                                        parse_objects, strict_double)

_ENVELOPE = ("exchange", "symbol", "ts_ingest_ms", "ingest_id")
QUOTE_NUMBERS = ("bid_price", "bid_qty", "ask_price", "ask_qty")
BOOK_ARRAY_FIELDS = ("asks", "bids")

QUOTE_COLUMNS = ["exchange", "symbol", "ts_ms", "time_sec", "bid_price", "bid_qty",
                 "ask_price", "ask_qty", "ingest_id", "dt"]
BOOK_COLUMNS = ["exchange", "symbol", "ts_ms", "time_sec", "asks", "bids", "ingest_id", "dt"]
TRADE_COLUMNS = ["exchange", "symbol", "ts_ms", "time_sec", "trade_id", "price", "qty",
                 "side", "ingest_id", "dt"]


def _parsed(archive: DataFrame, numbers=(), levels=(), texts=(), keep=("dt",), event_type=None) -> DataFrame:
    """Objects of an archive as columns: the envelope and the ``keep`` columns, ``numbers``
    and ``levels`` still as raw texts, ``texts`` as JSON strings.

    A mixed feed's messages are told apart by their exact ``event_type``. The parsed
    object itself goes no further. Spark takes its variants for very wide, so dropping them
    later would make it estimate the rest as tiny and broadcast whole archives in joins."""
    j, kind = F.col("j"), ("event_type",) if event_type else ()
    parsed = parse_objects(spread_for_parsing(archive), numbers, levels, _ENVELOPE + texts + kind, keep)
    if event_type:
        parsed = parsed.where(json_text(j["event_type"]) == event_type)
    return compute_once(parsed, keep, {
        "exchange": json_text(j["exchange"]), "symbol": json_text(j["symbol"]),
        "ts_ms": json_long(j["ts_ingest_ms"]), "ingest_id": json_text(j["ingest_id"]),
        **{name: j[name] for name in (*numbers, *levels)}, **{name: json_text(j[name]) for name in texts}}) \
        .withColumn("time_sec", floor_div(F.col("ts_ms"), 1000))


def decode_quotes(archive: DataFrame, keep: tuple[str, ...] = ("dt",), event_type: str | None = None) -> DataFrame:
    """Typed best bid/offer quotes, one row per line that is a JSON object.

    Prices and sizes accept a JSON number or a string holding a plain decimal;
    other text, NaN, Infinity, null or a missing field give NULL. Names must be
    JSON strings, the time a JSON integer or a string of digits. Zero and
    negative values are kept. No row is dropped for a NULL field. ``keep`` names
    the archive's columns that stay, ``event_type`` the messages to take from a mixed feed.
    """
    return _parsed(archive, QUOTE_NUMBERS, keep=keep, event_type=event_type).select(
        *QUOTE_COLUMNS[:4], *[strict_double(F.col(name)).alias(name) for name in QUOTE_NUMBERS], "ingest_id", *keep)


def decode_books(archive: DataFrame, keep: tuple[str, ...] = ("dt",), event_type: str | None = None) -> DataFrame:
    """Typed order-book snapshots with price levels in stored order."""
    return _parsed(archive, levels=BOOK_ARRAY_FIELDS, keep=keep, event_type=event_type).select(
        *BOOK_COLUMNS[:4], book_side(F.col("asks")).alias("asks"), book_side(F.col("bids")).alias("bids"), "ingest_id", *keep)


def decode_trades(archive: DataFrame, keep: tuple[str, ...] = ("dt",), event_type: str | None = None) -> DataFrame:
    """Typed trades with no dedup and no NULL filter; ``side`` is kept as sent."""
    return _parsed(archive, ("price", "qty"), texts=("trade_id", "side"), keep=keep, event_type=event_type).select(
        *TRADE_COLUMNS[:4], "trade_id", strict_double(F.col("price")).alias("price"),
        strict_double(F.col("qty")).alias("qty"), "side", "ingest_id", *keep)


def decode_books_and_trades(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Books and trades of a mixed feed in one pass, told apart by ``event_type``."""
    messages = _parsed(feed, levels=BOOK_ARRAY_FIELDS, texts=("side", "event_type"), keep=keep).select(
        "exchange", "symbol", "ts_ms", "time_sec", "event_type", "side", book_side(F.col("asks")).alias("asks"), book_side(F.col("bids")).alias("bids"),
        "ingest_id", *keep)
    return messages.where(F.col("event_type").isin(KIND_BOOK, KIND_TRADE))


def usable_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes the batch jobs can price: the bid must be present."""
    return quotes.where(F.col("bid_price").isNotNull())


def usable_books(books: DataFrame) -> DataFrame:
    """Books the batch jobs can pair: the venue must be named."""
    return books.where(F.col("exchange").isNotNull())


def rejection(kind: str, j: Column, line: Column) -> Column:
    """Why a job for ``kind`` cannot use a message, or NULL if it can.

    ``j`` is ``line`` read by ``object_fields`` with the fields
    that ``kind`` needs, ``exchange`` as a typed one. ``unparsable``: the line is not a JSON object (any
    kind). Quotes: ``missing_bid`` when the bid does not decode. Books:
    ``missing_exchange`` when no venue is named, else ``bad_levels`` when a
    side is present, whatever it holds, but does not decode to levels. Trades
    are rejected only as unparsable.
    """
    reason = F.when(j.isNull(), "unparsable")
    if kind == KIND_QUOTE:
        return reason.when(strict_double(j["bid_price"]).isNull(), "missing_bid")
    if kind == KIND_BOOK:
        bad_sides = [j[s].isNull() & F.array_contains(F.json_object_keys(line), s) for s in BOOK_ARRAY_FIELDS]
        return reason.when(json_text(j["exchange"]).isNull(), "missing_exchange").when(bad_sides[0] | bad_sides[1], "bad_levels")
    if kind == KIND_TRADE:
        return reason
    raise ValueError(f"unknown archive kind {kind!r}")


def with_rejection(kind: str, archive: DataFrame) -> DataFrame:
    """``dt``, ``line`` and the ``reason`` for which a job cannot use it; each line is parsed once."""
    line = F.col("line")
    fields = {KIND_QUOTE: (("bid_price",), (), ()), KIND_BOOK: ((), BOOK_ARRAY_FIELDS, ("exchange",))}
    parsed = compute_once(archive, ("dt", "line"), {"j": object_fields(line, *fields.get(kind, (("exchange",),)))})
    return compute_once(parsed, ("dt", "line"), {"reason": rejection(kind, F.col("j"), line)})


def dead_letters(kind: str, archive: DataFrame) -> DataFrame:
    """Archive rows a job cannot use, with the first reason that applies (see ``rejection``)."""
    return with_rejection(kind, archive).where(F.col("reason").isNotNull()) \
        .select(F.lit(kind).alias("kind"), "dt", "line", "reason")
