"""Strict decoding of raw lines. The lines are made up for the test; several
are deliberately broken."""

from __future__ import annotations

from arbline.operators import decode

GOOD = ('{"exchange":"binance","symbol":"ETH/USDT","ts_ingest_ms":1704153550000,"ingest_id":"a",'
        '"bid_price":"1999.5","bid_qty":"0.25","ask_price":2000.5,"ask_qty":0.125}')


def lines(spark, *texts):
    return spark.createDataFrame([(t, "2024-01-01") for t in texts], "line string, dt string")


def test_quoted_and_bare_numbers_decode_alike(spark):
    row = decode.decode_quotes(lines(spark, GOOD)).collect()[0]
    assert (row["bid_price"], row["bid_qty"], row["ask_price"], row["ask_qty"]) == (1999.5, 0.25, 2000.5, 0.125)
    assert (row["ts_ms"], row["time_sec"]) == (1704153550000, 1704153550)


def test_only_whole_json_objects_are_decoded(spark):
    broken = ["{oops", "", "null", "[1,2]", GOOD + " trailing", GOOD + "]", GOOD + GOOD, "'x'",
              '{"exchange":"binance","bid_price":NaN}']
    out = decode.decode_quotes(lines(spark, GOOD, *broken)).collect()
    assert len(out) == 1


def test_bad_numbers_become_null_and_rows_stay(spark):
    text = ('{"exchange":"kraken","symbol":"ETH/USDT","ts_ingest_ms":"n/a","bid_price":"abc",'
            '"bid_qty":"NaN","ask_price":"Infinity","ask_qty":"","meta":"\\u00e9 x"}')
    row = decode.decode_quotes(lines(spark, text)).collect()[0]
    assert row["ts_ms"] is None and row["time_sec"] is None
    assert [row[c] for c in ("bid_price", "bid_qty", "ask_price", "ask_qty")] == [None] * 4


def test_numbers_accept_sign_fraction_and_exponent(spark):
    text = '{"bid_price":"-1.5e2","bid_qty":"+3","ask_price":"0.5","ask_qty":"1e400"}'
    row = decode.decode_quotes(lines(spark, text)).collect()[0]
    assert (row["bid_price"], row["bid_qty"], row["ask_price"], row["ask_qty"]) == (-150.0, 3.0, 0.5, None)


def test_book_levels_keep_order_and_reject_pairs(spark):
    good = ('{"exchange":"kraken","symbol":"ETH/USDT","ts_ingest_ms":1,'
            '"asks":[{"price":"2","qty":"1"},null,{"price":1,"qty":"x"}],"bids":[]}')
    pairs = '{"exchange":"kraken","asks":[["2001","1"]]}'
    a, b = decode.decode_books(lines(spark, good, pairs)).orderBy("ts_ms").collect()
    assert b["asks"] == [(2.0, 1.0), None, (1.0, None)] and b["bids"] == []
    assert a["asks"] is None and a["bids"] is None


def test_dead_letters_give_the_first_reason(spark):
    rows = decode.dead_letters("bbo", lines(spark, "{oops", GOOD, '{"bid_price":"abc"}')).collect()
    assert sorted(r["reason"] for r in rows) == ["missing_bid", "unparsable"]
    books = decode.dead_letters("depth", lines(spark, '{"asks":[]}', '{"exchange":"x","asks":[[1,2]]}',
                                               '{"exchange":"x","asks":[]}')).collect()
    assert sorted(r["reason"] for r in books) == ["bad_levels", "missing_exchange"]


def test_names_must_be_text_and_times_whole_numbers(spark):
    # Made-up messages with values of the wrong JSON type.
    message = ('{"exchange": %s, "symbol": %s, "ts_ingest_ms": %s, "ingest_id": 7, "bid_price": "1.5"}')
    cases = [('5', '{"a": 1}', '"-5"'), ('"5"', '"x"', '-5'), ('null', 'true', '5.0'), ('"kraken"', '["x"]', '"12"'),
             ('""', '"\\u00e9"', '99999999999999999999')]
    got = decode.decode_quotes(lines(spark, *[message % case for case in cases])).select("exchange", "symbol", "ts_ms", "ingest_id", "bid_price")
    assert [tuple(r) for r in got.collect()] == [
        (None, None, None, None, 1.5), ("5", "x", -5, None, 1.5), (None, None, None, None, 1.5),
        ("kraken", None, 12, None, 1.5), ("", "é", None, None, 1.5)]
