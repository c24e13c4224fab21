"""Order-book walks and depth round trips on hand-built books."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from arbline.functions.bookwalk import buy_fill, sell_fill
from arbline.operators import books

LEVELS = "array<struct<price:double,qty:double>>"


def walk_buy(spark, levels, amount):
    df = spark.createDataFrame([(levels,)], f"levels {LEVELS}")
    return df.select(buy_fill(F.col("levels"), amount).alias("f")).collect()[0]["f"]


def walk_sell(spark, levels, amount):
    df = spark.createDataFrame([(levels,)], f"levels {LEVELS}")
    return df.select(sell_fill(F.col("levels"), F.lit(float(amount))).alias("f")).collect()[0]["f"]


@pytest.mark.parametrize("levels, base, vwap, cost, used", [
    ([(100.0, 2.0), (150.0, 4.0)], 4.0, 125.0, 500.0, 2),
    ([(100.0, 5.0), (101.0, 1.0)], 5.0, 100.0, 500.0, 1),
    ([(100.0, 1.0)], 1.0, 100.0, 100.0, 1),
    ([None, (0.0, 5.0), (100.0, -1.0), (None, 1.0), (125.0, 8.0)], 4.0, 125.0, 500.0, 1),
    ([(150.0, 2.0), (100.0, 9.0)], 4.0, 125.0, 500.0, 2),
    (None, 0.0, 0.0, 0.0, 0),
    ([], 0.0, 0.0, 0.0, 0),
])
def test_buy_walk(spark, levels, base, vwap, cost, used):
    f = walk_buy(spark, levels, 500.0)
    assert (f["base_qty"], f["vwap_buy"], f["cost_used"], f["levels_buy"]) == (base, vwap, cost, used)


@pytest.mark.parametrize("levels, revenue, vwap, used", [
    ([(160.0, 1.0), (140.0, 5.0)], 580.0, 145.0, 2),
    ([(160.0, 1.0)], 160.0, 160.0, 1),
    (None, 0.0, 0.0, 0),
    ([], 0.0, 0.0, 0),
])
def test_sell_walk(spark, levels, revenue, vwap, used):
    f = walk_sell(spark, levels, 4.0)
    assert (f["revenue"], f["vwap_sell"], f["levels_sell"]) == (revenue, vwap, used)


PAIR_SCHEMA = (f"symbol string, time_sec bigint, b_asks {LEVELS}, b_bids {LEVELS}, "
               f"k_asks {LEVELS}, k_bids {LEVELS}")


def depth(spark, b_asks, b_bids, k_asks, k_bids, fee=0.0):
    pairs = spark.createDataFrame([("ETH/USDT", 1704153550, b_asks, b_bids, k_asks, k_bids)], PAIR_SCHEMA)
    pairs = pairs.withColumn("b_fill", buy_fill(F.col("b_asks"))).withColumn("k_fill", buy_fill(F.col("k_asks")))
    return books.score_depth(pairs, fee).collect()


def test_depth_round_trip(spark):
    rows = depth(spark, [(100.0, 2.0), (150.0, 4.0)], [(90.0, 5.0)], [(200.0, 5.0)],
                 [(160.0, 1.0), (140.0, 5.0)])
    assert len(rows) == 1
    r = rows[0]
    assert r["direction"] == "Binance -> Kraken"
    assert (r["buy_exchange"], r["sell_exchange"]) == ("binance", "kraken")
    assert r["profit_depth_500_usdt"] == 80.0 and r["roi_depth_500_pct"] == 16.0
    assert r["unsold_base_qty"] == 0.0


def test_depth_round_trip_with_fee(spark):
    r = depth(spark, [(100.0, 2.0), (150.0, 4.0)], [(90.0, 5.0)], [(200.0, 5.0)],
              [(160.0, 1.0), (140.0, 5.0)], fee=0.001)[0]
    assert r["profit_depth_500_usdt"] == pytest.approx(78.92)
    assert r["roi_depth_500_pct"] == pytest.approx(15.784)


def test_thin_bids_leave_base_unsold_and_no_opportunity(spark):
    assert depth(spark, [(100.0, 2.0), (150.0, 4.0)], [(90.0, 5.0)], [(200.0, 5.0)], [(160.0, 1.0)]) == []


level = st.one_of(st.none(), st.tuples(st.one_of(st.none(), st.floats(-5, 500, allow_nan=False)),
                                       st.one_of(st.none(), st.floats(-1, 20, allow_nan=False))))


@settings(max_examples=25, deadline=None)
@given(levels=st.lists(level, max_size=8), budget=st.floats(1, 5000, allow_nan=False))
def test_buy_walk_laws(spark, levels, budget):
    f = walk_buy(spark, levels, budget)
    assert f["cost_used"] <= budget * (1 + 1e-12)
    used = [p for p, q in (lv for lv in levels if lv) if p and q and p > 0 and q > 0]
    if f["base_qty"] > 0:
        assert min(used) * (1 - 1e-9) <= f["vwap_buy"] <= max(used) * (1 + 1e-9)
    else:
        assert f["vwap_buy"] == 0.0
