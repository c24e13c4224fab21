"""Best-quote scoring on hand-built quote pairs."""

from __future__ import annotations

import pytest

from arbline.operators import quotes

PAIR = ("symbol string, b_ts_ms bigint, k_ts_ms bigint, b_bid double, b_bid_qty double, "
        "b_ask double, b_ask_qty double, k_bid double, k_bid_qty double, k_ask double, k_ask_qty double")


def pair(spark, b_bid, b_bid_qty, b_ask, b_ask_qty, k_bid, k_bid_qty, k_ask, k_ask_qty, symbol="ETH/USDT"):
    return spark.createDataFrame([(symbol, 1704153550000, 1704153550200, b_bid, b_bid_qty, b_ask, b_ask_qty,
                                   k_bid, k_bid_qty, k_ask, k_ask_qty)], PAIR)


def signals(df, fee=0.0, keep=False):
    return quotes.score_signals(df, fee, keep_profit_direction=keep).collect()


def test_buy_binance_sell_kraken(spark):
    rows = signals(pair(spark, 990.0, 1.0, 1000.0, 1.5, 1100.0, 0.5, 1110.0, 2.0))
    assert len(rows) == 1
    assert rows[0]["direction"] == "Binance->Kraken"
    assert rows[0]["exec_volume"] == 0.5
    assert rows[0]["profit_usdt"] == 50.0


def test_buy_kraken_sell_binance(spark):
    rows = signals(pair(spark, 50050.0, 2.0, 50100.0, 1.0, 49900.0, 1.0, 50000.0, 0.1, "BTC/USDT"))
    assert rows[0]["direction"] == "Kraken->Binance"
    assert round(rows[0]["profit_usdt"], 2) == 5.0


def test_efficient_market_has_no_signal(spark):
    assert signals(pair(spark, 99.0, 10.0, 100.0, 10.0, 98.0, 10.0, 101.0, 10.0, "SOL/USDT")) == []


def test_fee_lowers_profit_but_not_return(spark):
    row = signals(pair(spark, 990.0, 1.0, 1000.0, 1.5, 1100.0, 0.5, 1110.0, 2.0), fee=0.001)[0]
    assert row["profit_usdt"] == pytest.approx(48.95)
    assert row["roi_pct"] == pytest.approx(10.0)


def test_profit_and_label_can_disagree(spark):
    # Binance quotes its own bid above its ask: the larger profit is B->K,
    # the larger gross return is K->B, and the label follows the return.
    row = signals(pair(spark, 103.0, 1.0, 100.0, 10.0, 101.0, 10.0, 100.0, 1.0), keep=True)[0]
    assert row["profit_usdt"] == 10.0
    assert row["direction"] == "Kraken->Binance"
    assert row["roi_pct"] == pytest.approx(3.0)
    assert row["exec_volume"] == 1.0
    assert row["profit_direction"] == "Binance->Kraken"


def test_null_ask_sends_the_choice_to_the_other_direction(spark):
    assert signals(pair(spark, 990.0, 1.0, 1000.0, 1.5, 1100.0, 0.5, None, 2.0)) == []


def test_null_size_means_the_other_venue_size(spark):
    row = signals(pair(spark, 990.0, 1.0, 1000.0, 1.5, 1100.0, None, 1110.0, 2.0))[0]
    assert row["exec_volume"] == 1.5
    assert row["profit_usdt"] == 150.0


def test_gross_scoring_keeps_zero_size(spark):
    df = spark.createDataFrame([("ETH/USDT", 1704153550, 1704153550000, 1704153550400, 1999.0, 1.0, 2000.0, 0.0,
                                 2001.0, 1.0, 2002.0, 1.0)],
                               "symbol string, time_sec bigint, b_ts_ms bigint, k_ts_ms bigint, b_bid double, "
                               "b_bid_qty double, b_ask double, b_ask_qty double, k_bid double, k_bid_qty double, "
                               "k_ask double, k_ask_qty double")
    row = quotes.score_gross(df).collect()[0]
    assert row["direction"] == "Binance->Kraken"
    assert row["trade_qty"] == 0.0 and row["profit_usdt"] == 0.0
    assert row["rowkey"] == "ETH/USDT|1704153550000"
    assert row["readable_time"] == "2024-01-01 23:59:10"


def test_higher_fee_never_adds_signals(spark):
    rows = [("X", 1, 2, 100.0 + i % 7, 1.0, 100.5 + i % 5, 2.0, 101.0 + i % 3, 1.5, 101.2 + i % 4, 1.0)
            for i in range(60)]
    df = spark.createDataFrame(rows, PAIR)
    assert quotes.score_signals(df, 0.001).count() <= quotes.score_signals(df, 0.0).count()
