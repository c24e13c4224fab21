"""Serving projections: one row per row key, typed columns plus ``cells``.

``cells`` maps ``family:qualifier`` names to the text of a column's value; a
NULL value leaves its cell out. Numbers use Spark's text form, which parses
back to exactly the typed value. When several results share a row key, the
kept one is chosen by an explicit order, so the view is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

c = F.col

# Cell name -> column it holds, for each view.
BBO_CELLS = {"time:val": "readable_time", "info:sym": "symbol", "info:dir": "direction",
             "trade_info:buy": "buy_price", "trade_info:sell": "sell_price",
             "trade_info:qty": "trade_qty", "profit_metrics:profit": "profit_usdt",
             "profit_metrics:roi": "roi_pct"}
DEPTH_CELLS = {"time:val": "readable_time", "info:sym": "symbol", "info:dir": "direction",
               "trade_info:cost_used_usdt": "cost_used_usdt", "trade_info:base_qty": "base_qty",
               "depth_metrics:vwap_buy": "vwap_buy", "depth_metrics:vwap_sell": "vwap_sell",
               "depth_metrics:levels_buy": "levels_buy", "depth_metrics:levels_sell": "levels_sell",
               "profit_metrics:roi_depth_500_pct": "roi_depth_500_pct",
               "profit_metrics:profit_depth_500_usdt": "profit_depth_500_usdt"}
CONFIRMED_CELLS = {"time:val": "readable_time", "info:sym": "symbol", "info:dir": "direction",
                   "confirm:both_sides_traded": "both_sides_traded",
                   "profit_metrics:profit_depth_500_usdt": "profit_depth_500_usdt",
                   "trade_info:buy_count": "buy_trade_count",
                   "trade_info:sell_count": "sell_trade_count"}
LIVE_CELLS = {"time:val": "readable_time", "info:sym": "symbol", "info:dir": "direction",
              "info:volume": "exec_volume", "signal:roi": "roi_4dp",
              "signal:profit_usdt": "profit_2dp"}

BBO_VIEW_COLUMNS = ["rowkey", "readable_time", "symbol", "direction", "buy_price", "sell_price",
                    "trade_qty", "profit_usdt", "roi_pct"]
DEPTH_VIEW_COLUMNS = ["rowkey", "readable_time", "symbol", "direction", "cost_used_usdt", "base_qty",
                      "vwap_buy", "vwap_sell", "levels_buy", "levels_sell", "roi_depth_500_pct",
                      "profit_depth_500_usdt"]
CONFIRMED_VIEW_COLUMNS = ["rowkey", "readable_time", "symbol", "direction", "both_sides_traded",
                          "profit_depth_500_usdt", "buy_trade_count", "sell_trade_count"]
LIVE_VIEW_COLUMNS = ["rowkey", "readable_time", "symbol", "direction", "exec_volume", "roi_4dp",
                     "profit_2dp"]


def cells(mapping: dict[str, str]) -> Column:
    """``map<string,string>`` of the given cells, leaving out NULL values."""
    entries = []
    for name, col in mapping.items():
        entries += [F.lit(name), c(col).cast(T.StringType())]
    return F.map_filter(F.create_map(*entries), lambda k, v: v.isNotNull())


def desc_nulls_last(name: str) -> list[Column]:
    return [c(name).isNull(), -c(name)]


def asc_nulls_last(name: str) -> list[Column]:
    return [c(name).isNull(), c(name)]


def keep_one_per_key(rows: DataFrame, order: list[Column], key: str = "rowkey") -> DataFrame:
    """The first row per ``key`` by ``order`` (a partial aggregate, so hot
    keys are reduced map-side before the shuffle)."""
    cols = rows.columns
    kept = rows.groupBy(key).agg(F.min_by(F.struct(*[c(x) for x in cols]), F.struct(*order)).alias("_row"))
    return kept.select(*[c("_row")[x].alias(x) for x in cols])


def bbo_view(opportunities: DataFrame) -> DataFrame:
    """Best-quote opportunities by ``symbol|second``: highest profit, then
    highest return, then smallest prices, size and quote times."""
    order = desc_nulls_last("profit_usdt") + desc_nulls_last("roi_pct")
    for name in ("buy_price", "sell_price", "trade_qty", "b_ts_ms", "k_ts_ms"):
        order += asc_nulls_last(name)
    kept = keep_one_per_key(opportunities.where(non_empty_key()), order)
    return kept.select(*BBO_VIEW_COLUMNS, cells(BBO_CELLS).alias("cells"))


def depth_view(opportunities: DataFrame) -> DataFrame:
    """Depth opportunities by ``symbol|second`` (already one per key)."""
    order = desc_nulls_last("profit_depth_500_usdt")
    kept = keep_one_per_key(opportunities.where(non_empty_key()), order)
    return kept.select(*DEPTH_VIEW_COLUMNS, cells(DEPTH_CELLS).alias("cells"))


def confirmed_view(confirmed_rows: DataFrame) -> DataFrame:
    """Confirmed opportunities by ``symbol|second``: highest profit, then most
    buy trades, most sell trades, earliest buy bar, earliest sell bar."""
    order = desc_nulls_last("profit_depth_500_usdt") + desc_nulls_last("buy_trade_count") \
        + desc_nulls_last("sell_trade_count") + asc_nulls_last("buy_bar_sec") + asc_nulls_last("sell_bar_sec")
    kept = keep_one_per_key(confirmed_rows.where(non_empty_key()), order)
    return kept.select(*CONFIRMED_VIEW_COLUMNS, cells(CONFIRMED_CELLS).alias("cells"))


def round_shortest(value: Column, digits: int) -> Column:
    """Round half to even at ``digits`` decimals, applied to the shortest
    decimal text of the double (so 2.675 rounds to 2.68, as written). Values
    of 1e20 and more have no decimals and stay as they are."""
    as_decimal = value.cast(T.StringType()).try_cast(T.DecimalType(38, 18))
    return F.coalesce(F.bround(as_decimal, digits).cast(T.DoubleType()), value)


# Columns the live view keeps beside its own so candidates written by
# different micro-batches can be ranked again when the view is read.
LIVE_RANK_COLUMNS = ["profit_usdt", "roi_pct", "k_ts_ms"]


def live_rank() -> list[Column]:
    """Best live candidate first: highest profit, then highest return, then
    earliest Kraken quote."""
    return desc_nulls_last("profit_usdt") + desc_nulls_last("roi_pct") + asc_nulls_last("k_ts_ms")


def live_view(signals: DataFrame, keep_rank: bool = False) -> DataFrame:
    """Live signals by ``symbol|quote ms``: highest profit, then highest
    return, then earliest Kraken quote; return and profit rounded to 4 and 2
    decimals. ``keep_rank`` also keeps the ranking columns, for stores that
    merge candidates from several writes."""
    kept = keep_one_per_key(signals.where(non_empty_key()), live_rank())
    rounded = kept.withColumn("roi_4dp", round_shortest(c("roi_pct"), 4)) \
        .withColumn("profit_2dp", round_shortest(c("profit_usdt"), 2))
    extra = LIVE_RANK_COLUMNS if keep_rank else []
    return rounded.select(*LIVE_VIEW_COLUMNS, cells(LIVE_CELLS).alias("cells"), *extra)


def non_empty_key() -> Column:
    return c("rowkey").isNotNull() & (F.length(c("rowkey")) > 0)
