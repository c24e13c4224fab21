"""Odd times and numbers: the smallest and largest long, huge values, and lines with more than an object."""

import json

import pytest
from pyspark.sql import functions as F

from arbline.functions.decoding import floor_div, strict_double, touched_bins
from arbline.operators import align, decode
from arbline.operators.views import round_shortest

SMALLEST, LARGEST = -(1 << 63), (1 << 63) - 1


def quote_line(venue, ts):
    # A made-up quote.
    return json.dumps({"exchange": venue, "symbol": "ETH/USDT", "ts_ingest_ms": ts, "ingest_id": f"{venue}{ts}",
                       "bid_price": 10, "bid_qty": 1, "ask_price": 11, "ask_qty": 1})


def test_division_and_bins_cover_all_longs(spark):
    values = [SMALLEST, SMALLEST + 1, -2001, -2000, -1, 0, 1999, 2000, 3999, LARGEST]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    rows = df.select("v", floor_div(F.col("v"), 1000).alias("q"), touched_bins(F.col("v"), 2000).alias("bins")).collect()
    for r in rows:
        assert r.q == r.v // 1000
        assert set(r.bins) == {(r.v - 2000) // 4000, (r.v + 2000) // 4000}


def test_extreme_times_pair_without_failing(spark):
    times = [SMALLEST, 0, 1_773_446_400_000_000, LARGEST]
    lines = spark.createDataFrame([(quote_line(v, t), "2026-03-14") for v in ("binance", "kraken") for t in times], "line string, dt string")
    pairs = align.interval_pairs(decode.decode_quotes(lines)).collect()
    assert sorted(r.b_ts_ms for r in pairs) == sorted(times) and all(r.b_ts_ms == r.k_ts_ms for r in pairs)


@pytest.mark.parametrize("after", ["] junk }", '],[{"a":1}', ',{"a":1}', " junk", '],{"a":1}'])
def test_lines_with_more_than_an_object_are_rejected(spark, after):
    good = quote_line("kraken", 5)
    lines = spark.createDataFrame([(good, "d"), (good + after, "d")], "line string, dt string")
    assert decode.decode_quotes(lines).count() == 1


def test_numbers_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("5.5",), ("5.5\n",)], "t string")
    assert [r[0] for r in df.select(strict_double(F.col("t"))).collect()] == [5.5, None]


def test_huge_values_are_kept_when_rounding(spark):
    df = spark.createDataFrame([(1e25,), (2.675,), (None,)], "x double")
    assert [r[0] for r in df.select(round_shortest(F.col("x"), 2)).collect()] == [1e25, 2.68, None]
