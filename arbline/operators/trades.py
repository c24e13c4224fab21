"""Trade bars and the confirmation of depth opportunities by later trades.

An opportunity at second ``t`` is confirmed when taker buys traded on its buy
venue and taker sells on its sell venue within ``[t, t + horizon]`` seconds.

The range condition would make Spark compare every opportunity with every bar
of its symbol and venue. Instead bars carry a time bin of width
``horizon + 1`` seconds; an opportunity is sent to the (at most two) bins its
window touches and joined on ``(symbol, exchange, bin)``, keeping the exact
range test as a residual. Each bar sits in one bin, so each match is found once.

Opportunities and bars both grow with the archives, so their joins are merge joins:
nothing is collected on the driver and broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbline.config import DEFAULTS
from arbline.functions.decoding import floor_div
from arbline.functions.timetext import utc_day

c = F.col

BAR_COLUMNS = ["symbol", "exchange", "time_sec", "side", "trade_count", "trade_qty", "vwap"]


def trade_bars(trades: DataFrame) -> DataFrame:
    """Per-second bars per symbol, venue and side (text compared exactly).

    ``trade_count`` counts rows; ``trade_qty`` sums non-NULL sizes;
    ``notional`` sums ``qty * price`` over rows with both present; ``vwap`` is
    ``notional / trade_qty`` (NULL when that is NULL or 0). A trade without a
    price still counts and still adds its size to the divisor.
    """
    bars = trades.groupBy("symbol", "exchange", "time_sec", "side").agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.sum("qty").alias("trade_qty"),
        F.sum(c("qty") * c("price")).alias("notional"))
    return bars.withColumn("vwap", F.try_divide(c("notional"), c("trade_qty")))


def leg_matches(opportunities: DataFrame, bars: DataFrame, side: str, venue_col: str,
                prefix: str, horizon_s: int = DEFAULTS.horizon_s) -> DataFrame:
    """Each (opportunity, bar) where the bar has ``side`` exactly, trades on the
    opportunity's ``venue_col`` venue and the same symbol, and its second lies
    in ``[time_sec, time_sec + horizon_s]``. Columns: ``symbol, time_sec`` and
    the bar's ``bar_sec, trade_count, trade_qty, vwap, notional`` prefixed."""
    width = horizon_s + 1
    opp = opportunities.select(
        "symbol", "time_sec", c(venue_col).alias("_venue"),
        F.explode(F.array_distinct(F.array(floor_div(c("time_sec"), width),
                                           floor_div(c("time_sec") + horizon_s, width)))).alias("_bin"))
    leg = bars.where(c("side") == F.lit(side)).select(
        c("symbol").alias("_bar_symbol"), c("exchange").alias("_bar_venue"),
        floor_div(c("time_sec"), width).alias("_bar_bin"),
        c("time_sec").alias(f"{prefix}_bar_sec"), c("trade_count").alias(f"{prefix}_trade_count"),
        c("trade_qty").alias(f"{prefix}_trade_qty"), c("vwap").alias(f"{prefix}_trade_vwap"),
        c("notional").alias(f"{prefix}_notional"))
    cond = (c("symbol") == c("_bar_symbol")) & (c("_venue") == c("_bar_venue")) \
        & (c("_bin") == c("_bar_bin")) \
        & c(f"{prefix}_bar_sec").between(c("time_sec"), c("time_sec") + horizon_s)
    return opp.join(leg.hint("merge"), cond).drop("_venue", "_bin", "_bar_symbol", "_bar_venue", "_bar_bin")


def leg_totals(opportunities: DataFrame, bars: DataFrame, horizon_s: int = DEFAULTS.horizon_s) -> DataFrame:
    """Per opportunity and leg: matching bars, those of the opportunity's own
    UTC day, trades, size and notional.

    Each leg is aggregated on its own before the legs are combined, so the
    ``buy bars x sell bars`` product is never built. Opportunities without any
    match get zeros.
    """
    legs = []
    for side, venue_col, prefix in (("buy", "buy_exchange", "buy"), ("sell", "sell_exchange", "sell")):
        m = leg_matches(opportunities, bars, side, venue_col, prefix, horizon_s)
        legs.append(m.groupBy("symbol", "time_sec").agg(
            F.count(F.lit(1)).alias(f"{prefix}_bars"),
            F.count_if(utc_day(c(f"{prefix}_bar_sec")) == utc_day(c("time_sec"))).alias(f"{prefix}_day_bars"),
            F.sum(f"{prefix}_trade_count").alias(f"{prefix}_trade_count"),
            F.sum(f"{prefix}_trade_qty").alias(f"{prefix}_trade_qty"),
            F.sum(f"{prefix}_notional").alias(f"{prefix}_notional")))
    out = opportunities.join(legs[0].hint("merge"), ["symbol", "time_sec"], "left") \
        .join(legs[1].hint("merge"), ["symbol", "time_sec"], "left")
    zero_long = ["buy_bars", "buy_day_bars", "buy_trade_count", "sell_bars", "sell_day_bars", "sell_trade_count"]
    zero_double = ["buy_trade_qty", "buy_notional", "sell_trade_qty", "sell_notional"]
    return out.fillna(0, subset=zero_long).fillna(0.0, subset=zero_double)


def confirmed(legs: DataFrame) -> DataFrame:
    """Opportunities with at least one buy bar and one sell bar."""
    return legs.where((c("buy_bars") > 0) & (c("sell_bars") > 0))


def summarise_confirmed(legs: DataFrame) -> DataFrame:
    """One row per confirmed opportunity with horizon totals per leg."""
    return confirmed(legs).select(
        "rowkey", "symbol", "time_sec", "direction", "profit_depth_500_usdt",
        "buy_bars", "buy_trade_count", "buy_trade_qty",
        F.coalesce(F.try_divide(c("buy_notional"), c("buy_trade_qty")), F.lit(0.0)).alias("buy_trade_vwap"),
        "sell_bars", "sell_trade_count", "sell_trade_qty",
        F.coalesce(F.try_divide(c("sell_notional"), c("sell_trade_qty")), F.lit(0.0)).alias("sell_trade_vwap"))


CONFIRMED_COLUMNS = ["rowkey", "readable_time", "symbol", "time_sec", "direction", "buy_exchange",
                     "sell_exchange", "cost_used_usdt", "base_qty", "depth_vwap_buy", "depth_vwap_sell",
                     "levels_buy", "levels_sell", "roi_depth_500_pct", "profit_depth_500_usdt",
                     "buy_bar_sec", "sell_bar_sec", "buy_trade_count", "buy_trade_qty",
                     "buy_trade_vwap", "sell_trade_count", "sell_trade_qty", "sell_trade_vwap",
                     "both_sides_traded"]


def confirmed_pairs(opportunities: DataFrame, bars: DataFrame,
                    horizon_s: int = DEFAULTS.horizon_s) -> DataFrame:
    """One row per (opportunity, buy bar, sell bar) within the horizon.

    Opportunities lacking either leg give no row. A bar's NULL size or VWAP is
    reported as 0.0. Summing profit over these rows overcounts; use
    ``summarise_confirmed`` for one row per opportunity.
    """
    buys = leg_matches(opportunities, bars, "buy", "buy_exchange", "buy", horizon_s).drop("buy_notional")
    sells = leg_matches(opportunities, bars, "sell", "sell_exchange", "sell", horizon_s).drop("sell_notional")
    rows = opportunities.withColumnRenamed("vwap_buy", "depth_vwap_buy") \
        .withColumnRenamed("vwap_sell", "depth_vwap_sell") \
        .join(buys.hint("merge"), ["symbol", "time_sec"]).join(sells.hint("merge"), ["symbol", "time_sec"])
    rows = rows.fillna(0.0, subset=["buy_trade_qty", "buy_trade_vwap", "sell_trade_qty", "sell_trade_vwap"])
    return rows.withColumn("both_sides_traded", (c("buy_trade_count") > 0) & (c("sell_trade_count") > 0)) \
        .select(*CONFIRMED_COLUMNS)
