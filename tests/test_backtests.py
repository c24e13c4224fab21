"""Trade sizes, best prices and replays, each against a plain search or replay of the same rows."""

from __future__ import annotations

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import support
from arbline.functions.bookwalk import best_size
from arbline.functions.decoding import LEVEL_SCHEMA
from arbline.plans import queries


def worth(side, qty):
    """What a size costs or earns on one side, walked from its first level."""
    total = 0.0
    for price, size in side:
        take = min(size, qty)
        total, qty = total + take * price, qty - take
    return total


def best_by_search(asks, bids):
    asks, bids = ([(p, q) for p, q in side if p and q and p > 0 and q > 0] for side in (asks, bids))
    ends = [list(itertools.accumulate(q for _, q in side)) for side in (asks, bids)]
    most = min((e[-1] if e else 0.0) for e in ends)
    sizes = sorted({s for s in ends[0] + ends[1] if s <= most + 1e-12})
    found = [(worth(bids, s) - worth(asks, s), s) for s in sizes] + [(0.0, 0.0)]
    top = max(p for p, _ in found)
    return min((s, p) for p, s in found if p >= top - 1e-6)


level = st.one_of(st.just((None, 1.0)), st.tuples(st.integers(-1, 9).map(float), st.integers(0, 5).map(lambda q: q / 4)))


@settings(max_examples=8, deadline=None)
@given(books=st.lists(st.tuples(st.lists(level, max_size=6), st.lists(level, max_size=6)), min_size=1, max_size=30))
def test_best_size_equals_a_search_over_all_sizes(spark, books):
    side = LEVEL_SCHEMA.simpleString()
    rows = spark.createDataFrame([(i, *b) for i, b in enumerate(books)], f"n int, asks {side}, bids {side}").coalesce(1)
    got = {r.n: (r.best.qty, r.best.profit) for r in rows.select("n", best_size(F.col("asks"), F.col("bids")).alias("best")).collect()}
    for i, (asks, bids) in enumerate(books):
        assert got[i] == pytest.approx(best_by_search(asks, bids), abs=1e-9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_best_size_never_earns_less_than_a_fixed_budget(spark, folder):
    folder = support.data_dir(folder)
    sized = {(r.symbol, r.time_sec): r.profit_usdt for r in queries.best_trade_size(spark, folder).collect()}
    fixed = queries.depth_arbitrage(spark, folder).where("unsold_base_qty < 1e-9").collect()
    assert all(sized.get((r.symbol, r.time_sec), 0.0) >= r.profit_depth_500_usdt - 1e-6 for r in fixed)


def listed_quotes(spark, folder):
    markets = spark.read.parquet(f"{folder}/markets.parquet").select("exchange", "symbol").distinct()
    rows = queries.quote_dedup(spark, folder).where("ts_ms IS NOT NULL").join(markets, ["exchange", "symbol"]).collect()
    return sorted(rows, key=lambda r: (r.symbol, r.ts_ms))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_best_prices_equal_a_replay_in_time_order(spark, folder):
    folder, want = support.data_dir(folder), set()
    for symbol, quotes in itertools.groupby(listed_quotes(spark, folder), key=lambda r: r.symbol):
        last = {}
        for now, rows in itertools.groupby(quotes, key=lambda r: r.ts_ms):
            last |= {r.exchange: r for r in rows}
            held = sorted((v, r) for v, r in last.items() if now - r.ts_ms <= 2000)
            bids = [(-r.bid_price, v) for v, r in held if (r.bid_price or 0) > 0]
            asks = [(r.ask_price, v) for v, r in held if (r.ask_price or 0) > 0]
            bid, ask = min(bids, default=(None, None)), min(asks, default=(None, None))
            want.add((symbol, now, None if bid[0] is None else -bid[0], bid[1], *ask, len(held)))
    got = [tuple(r) for r in queries.best_price_all_venues(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_delays_equal_a_replay_of_each_order(spark):
    folder = support.data_dir("sf0.01")
    quotes = {}
    for r in queries.quote_dedup(spark, folder).where("ts_ms IS NOT NULL").collect():
        quotes.setdefault((r.symbol, r.exchange), []).append((r.ts_ms, r.bid_price, r.ask_price))
    want = {}
    for o in queries.bbo_arbitrage(spark, folder).collect():
        for delay in (0, 100, 500, 1000, 2000):
            moment = max(o.b_ts_ms, o.k_ts_ms) + delay
            b, k = (max(q for q in quotes[o.symbol, v] if q[0] <= moment) for v in ("binance", "kraken"))
            sell, buy = (k[1], b[2]) if o.direction == "Binance->Kraken" else (b[1], k[2])
            gain = 0.0 if None in (o.trade_qty, sell, buy) else o.trade_qty * (sell - buy)
            row = want.setdefault((o.symbol, delay), [0, 0, 0, 0.0, 0.0])
            for i, x in enumerate((1, (b[0], k[0]) != (o.b_ts_ms, o.k_ts_ms), gain > 0, o.profit_usdt or 0.0, gain)):
                row[i] += x
    got = {(r.symbol, r.delay_ms): list(r)[2:] for r in queries.execution_delay_backtest(spark, folder).collect()}
    assert got.keys() == want.keys() and got
    assert all(got[key] == pytest.approx(want[key], abs=2e-6) for key in want)


def test_funds_run_out_on_one_side(spark):
    from arbline.operators.studies import inventory_backtest
    columns = ("symbol string, time_sec bigint, buy_exchange string, sell_exchange string, cost_used_usdt double, base_qty double, "
               "unsold_base_qty double, profit_depth_500_usdt double, vwap_buy double")
    there, back = ("binance", "kraken", 500.0, 5.0, 0.0, 10.0, 100.0), ("kraken", "binance", 500.0, 5.0, 1.0, 2.0, 100.0)
    rows = [("A", t, *there) for t in (3, 1, 2)] + [("A", 4, *back), ("A", 5, *there), ("B", 9, *there)]
    got = sorted(map(tuple, inventory_backtest(spark.createDataFrame(rows, columns)).collect()))
    # Two trades empty one side; a trade the other way allows a fourth.
    assert got == [("A", 5, 4, 32.0, 3, 2.0, 21.0, 2030.0, 0.0), ("B", 1, 1, 10.0, None, 500.0, 15.0, 1510.0, 5.0)]
    assert inventory_backtest(spark.createDataFrame([], columns)).count() == 0
