"""Trade bars and confirmation windows on hand-built trades."""

from __future__ import annotations

from pyspark.sql import functions as F

from arbline.operators import trades

TRADE = "symbol string, exchange string, time_sec bigint, side string, price double, qty double"
BAR = "symbol string, exchange string, time_sec bigint, side string, trade_count bigint, trade_qty double, " \
      "notional double, vwap double"
OPP = "rowkey string, readable_time string, symbol string, time_sec bigint, direction string, " \
      "buy_exchange string, sell_exchange string, cost_used_usdt double, base_qty double, vwap_buy double, " \
      "vwap_sell double, levels_buy bigint, levels_sell bigint, roi_depth_500_pct double, " \
      "profit_depth_500_usdt double, unsold_base_qty double"

T = 1704153550


def opportunity(spark):
    return spark.createDataFrame([("ETH/USDT|1704153550000", "2024-01-01 23:59:10", "ETH/USDT", T,
                                   "Binance -> Kraken", "binance", "kraken", 500.0, 4.0, 125.0, 145.0, 2, 2,
                                   16.0, 80.0, 0.0)], OPP)


def bar(spark, rows):
    return spark.createDataFrame([("ETH/USDT", ex, t, side, 1, 1.0, 100.0, 100.0) for ex, t, side in rows], BAR)


def test_bar_counts_volume_and_vwap(spark):
    df = spark.createDataFrame([("ETH/USDT", "binance", T, "buy", 100.0, 1.0),
                                ("ETH/USDT", "binance", T, "buy", 102.0, 3.0),
                                ("ETH/USDT", "binance", T, "buy", None, 2.0)], TRADE)
    r = trades.trade_bars(df).collect()[0]
    assert (r["trade_count"], r["trade_qty"]) == (3, 6.0)
    assert r["vwap"] == (100.0 + 306.0) / 6.0


def test_horizon_is_inclusive_and_rows_are_buy_bars_times_sell_bars(spark):
    bars = bar(spark, [("binance", T - 1, "buy"), ("binance", T, "buy"), ("binance", T + 20, "buy"),
                       ("binance", T + 21, "buy"), ("kraken", T + 5, "sell"), ("kraken", T + 6, "sell")])
    rows = trades.confirmed_pairs(opportunity(spark), bars).collect()
    assert len(rows) == 4
    assert {r["rowkey"] for r in rows} == {"ETH/USDT|1704153550000"}
    assert {(r["buy_bar_sec"], r["sell_bar_sec"]) for r in rows} == {
        (T, T + 5), (T, T + 6), (T + 20, T + 5), (T + 20, T + 6)}
    summary = trades.summarise_confirmed(trades.leg_totals(opportunity(spark), bars)).collect()[0]
    assert (summary["buy_bars"], summary["sell_bars"]) == (2, 2)


def test_one_leg_only_confirms_nothing(spark):
    bars = bar(spark, [("binance", T, "buy"), ("binance", T + 3, "buy")])
    assert trades.confirmed_pairs(opportunity(spark), bars).collect() == []
    assert trades.confirmed(trades.leg_totals(opportunity(spark), bars)).collect() == []


def test_wrong_venue_or_side_text_does_not_match(spark):
    bars = bar(spark, [("kraken", T, "buy"), ("binance", T, "BUY"), ("binance", T, "sell"), ("kraken", T, "sell")])
    assert trades.confirmed_pairs(opportunity(spark), bars).collect() == []


def test_same_day_bars_miss_a_confirmation_that_crosses_midnight(spark):
    midnight = 1704153600  # 2024-01-02 00:00:00 UTC
    opp = opportunity(spark).withColumn("time_sec", F.lit(midnight - 10).cast("long"))
    bars = spark.createDataFrame([("ETH/USDT", "binance", midnight - 5, "buy", 1, 1.0, 100.0, 100.0),
                                  ("ETH/USDT", "kraken", midnight + 5, "sell", 1, 1.0, 100.0, 100.0)], BAR)
    assert trades.confirmed(trades.leg_totals(opp, bars)).count() == 1
    legs = trades.leg_totals(opp, bars).first()
    assert legs.buy_day_bars == 0 or legs.sell_day_bars == 0
