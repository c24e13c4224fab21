"""Normalise venue-native trade records into canonical trade events.

A record passes when its ``(venue, source_symbol)`` names a listed market
exactly, its price and size are plain decimal texts of finite numbers above
zero, and its taker side resolves by the venue's own convention. Failing
records are kept aside with the first reason that applies.

The market map is small and fixed in size; it is broadcast only after its row
count is checked, otherwise the join falls back to a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbline.functions.decoding import strict_double
from arbline.functions.timetext import utc_day_text

c = F.col

# Markets broadcast to every task only below this many rows.
MAX_BROADCAST_MARKETS = 100_000

EVENT_COLUMNS = ["event_type", "exchange", "symbol", "source_symbol", "ts_event_ms", "ts_ingest_ms",
                 "ingest_id", "trade_id", "price", "qty", "side"]


def taker_side(venue: Column, is_buyer_maker: Column, side_code: Column) -> Column:
    """The taker's side by venue convention: on binance a buyer-maker trade
    was a taker sell; kraken sends ``b``/``s``; norvex sends ``buy``/``sell``."""
    return (F.when(venue == "binance",
                   F.when(is_buyer_maker, F.lit("sell")).when(~is_buyer_maker, F.lit("buy")))
            .when(venue == "kraken",
                  F.when(side_code == "b", F.lit("buy")).when(side_code == "s", F.lit("sell")))
            .when(venue == "norvex",
                  F.when(side_code.isin("buy", "sell"), side_code)))


def market_lookup(markets: DataFrame, checked_rows: int | None = None) -> DataFrame:
    """The ``(exchange, source_symbol) -> symbol`` map, broadcast if small."""
    m = markets.select(c("exchange").alias("_m_exchange"), c("source_symbol").alias("_m_source"),
                       c("symbol").alias("_m_symbol"))
    rows = checked_rows if checked_rows is not None else markets.count()
    return F.broadcast(m) if rows <= MAX_BROADCAST_MARKETS else m


def classify(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every record with its canonical fields and ``reason`` (NULL if it passes)."""
    joined = records.join(lookup, (c("venue") == c("_m_exchange")) & (c("source_symbol") == c("_m_source")), "left")
    price = strict_double(c("price"))
    qty = strict_double(c("qty"))
    side = taker_side(c("venue"), c("is_buyer_maker"), c("side_code"))
    reason = (F.when(c("_m_symbol").isNull(), F.lit("unknown_market"))
              .when(~(price > 0) | price.isNull(), F.lit("bad_price"))
              .when(~(qty > 0) | qty.isNull(), F.lit("bad_qty"))
              .when(side.isNull(), F.lit("bad_side")))
    return joined.select(
        F.lit("trade").alias("event_type"), c("venue").alias("exchange"), c("_m_symbol").alias("symbol"),
        "source_symbol", c("event_ms").alias("ts_event_ms"), c("recv_ms").alias("ts_ingest_ms"),
        c("recv_id").cast("string").alias("ingest_id"), c("trade_ref").alias("trade_id"),
        price.alias("price"), qty.alias("qty"), side.alias("side"), reason.alias("reason"),
        "recv_id", "venue", c("price").alias("raw_price"), c("qty").alias("raw_qty"),
        "is_buyer_maker", "side_code")


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where(c("reason").isNull()).select(*EVENT_COLUMNS)


def rejected(classified: DataFrame) -> DataFrame:
    """Failing records as they arrived, with their reason."""
    return classified.where(c("reason").isNotNull()).select(
        "recv_id", "venue", "source_symbol", c("trade_id").alias("trade_ref"), "raw_price", "raw_qty",
        "is_buyer_maker", "side_code", c("ts_event_ms").alias("event_ms"),
        c("ts_ingest_ms").alias("recv_ms"), "reason")


def normalise(records: DataFrame, markets: DataFrame) -> DataFrame:
    """Canonical trade events for the records that pass. Redeliveries stay."""
    return accepted(classify(records, market_lookup(markets)))


def archive_lines(events: DataFrame) -> DataFrame:
    """Canonical events as archive rows: ``ingest_id``, ``dt`` (UTC day of
    ingestion) and ``line``, a JSON object with every field (NULL as null)."""
    line = F.to_json(F.struct(*[c(x) for x in EVENT_COLUMNS]), {"ignoreNullFields": "false"})
    return events.select("ingest_id", utc_day_text(c("ts_ingest_ms")).alias("dt"), line.alias("line"))
