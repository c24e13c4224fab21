"""Live totals and live confirmation: redelivery, restarts, and what a short memory reports when."""

from __future__ import annotations

import json
import tempfile
from collections import Counter

from arbline.operators import align, decode, quotes, summaries
from arbline.streaming import live_bbo, live_confirmation, live_totals

START = 1_773_446_400_000
HOUR = 3_600_000
SCHEMA = "line string, arrive_ms bigint"


def message(kind, venue, after, **fields):
    # Made-up messages; each is received 100 ms after it was sent.
    body = {"event_type": kind, "exchange": venue, "symbol": "ETH/USDT", "ts_ingest_ms": START + after,
            "ingest_id": f"{venue}{after}", **fields}
    return json.dumps(body), START + after + 100


def quote(venue, after):
    price = 100.0 if venue == "binance" else 110.0
    return message("bbo", venue, after, bid_price=price, bid_qty=1.0, ask_price=price + 1, ask_qty=1.0)


def book(venue, after, price):
    return message("depth", venue, after, asks=[{"price": price + 1, "qty": 100}], bids=[{"price": price, "qty": 100}])


def trade(venue, side, after):
    return message("trade", venue, after, side=side, price=None, qty="1")


def deliver(spark, start, steps, watermark="1 minute"):
    """Run a job over each step's messages, restarting it every time; returns its folder."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for rows in steps:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/in")
        start(live_bbo.feed_lines(spark, f"{root}/in"), root, f"{root}/ck", watermark=watermark,
              available_now=True).awaitTermination()
    return root


def test_totals_count_redelivered_quotes_once_and_wait_for_the_hour_to_close(spark):
    first = [quote("binance", 1000), quote("kraken", 1500), quote("kraken", 2500), quote("binance", HOUR - 500)]
    second = [first[0], first[3], quote("kraken", HOUR + 400), quote("binance", HOUR + 5000), quote("kraken", HOUR + 5000)]
    root = deliver(spark, live_totals.start_hourly_totals, [first, second])
    assert live_totals.read_hourly_totals(spark, root).count() == 0
    spark.createDataFrame([quote("binance", 2 * HOUR - 100_000), quote("kraken", 2 * HOUR - 100_000)], SCHEMA) \
        .write.mode("append").parquet(f"{root}/in")
    resume = lambda: live_totals.start_hourly_totals(live_bbo.feed_lines(spark, f"{root}/in"), root, f"{root}/ck",
                                                     watermark="1 minute", available_now=True).awaitTermination()
    resume()
    assert [r.signals for r in live_totals.read_hourly_totals(spark, root).collect()] == [3]
    live_bbo.close_feed(spark, f"{root}/in", START + 4 * HOUR)
    resume()
    got = {r.hour: r for r in live_totals.read_hourly_totals(spark, root).collect()}
    lines = spark.read.parquet(f"{root}/in").select("line").distinct()
    signals = quotes.score_signals(align.interval_pairs(decode.decode_quotes(lines, (), "bbo")))
    want = summaries.rollup(signals.selectExpr("*", "b_ts_ms div 1000 AS time_sec"), "hour", "profit_usdt", "roi_pct").collect()
    assert len(want) == len(got) == 2
    for r in want:
        x = got[r.hour]
        assert (x.signals, x.max_profit_usdt) == (r.opportunities, r.max_profit_usdt)
        assert abs(x.total_profit_usdt - r.total_profit_usdt) < 1e-9 and abs(x.mean_roi_pct - r.mean_roi_pct) < 1e-9


def test_confirmation_counts_trades_of_the_horizon_across_restarts(spark):
    second = 1000
    books = [book("binance", 0, 100.0), book("kraken", 300, 110.0), book("kraken", 900, 90.0),  # the later book of a second loses
             book("binance", 40 * second, 100.0), book("kraken", 40 * second, 110.0),
             book("binance", 70 * second, 110.0), book("kraken", 70 * second, 100.0),
             book("binance", 90 * second, 100.0), book("kraken", 91 * second, 110.0)]           # not the same second
    trades = [trade("binance", "buy", 0), trade("binance", "buy", 20_999), trade("binance", "buy", 21_000),
              trade("kraken", "sell", 7_000), trade("kraken", "SELL", 8_000), trade("kraken", "buy", 9_000),
              trade("binance", "buy", 45 * second),
              trade("kraken", "buy", 71 * second), trade("binance", "sell", 90 * second)]
    ahead = [(trade("kraken", "sell", 900 * HOUR)[0], START)]  # a broken clock must not close any window
    root = deliver(spark, live_confirmation.start_confirmations,
                   [books[:2] + trades[:1], ahead + books[2:] + trades[1:4], trades[:4] + books[:1] + trades[4:]])
    live_bbo.close_feed(spark, f"{root}/in", START + HOUR)
    for _ in range(2):
        live_confirmation.start_confirmations(live_bbo.feed_lines(spark, f"{root}/in"), root, f"{root}/ck",
                                              watermark="1 minute", available_now=True).awaitTermination()
    got = live_confirmation.read_confirmations(spark, root).collect()
    assert Counter((r.time_sec - START // 1000, r.buy_exchange, r.buy_trade_count, r.sell_trade_count, r.confirmed,
                    r.seconds_to_confirm) for r in got) == Counter([
        (0, "binance", 2, 1, True, 7), (40, "binance", 1, 0, False, None), (70, "kraken", 1, 1, True, 20)])


def test_an_empty_feed_gives_no_rows(spark):
    for start, read in ((live_totals.start_hourly_totals, live_totals.read_hourly_totals),
                        (live_confirmation.start_confirmations, live_confirmation.read_confirmations)):
        assert read(spark, deliver(spark, start, [[]])).count() == 0
