"""Market studies, feed routing and the backfill report on small built inputs."""

from __future__ import annotations

import support
from arbline.operators import decode, studies
from arbline.plans import daily
from arbline.session import new_workspace
from arbline.sources import tables
from arbline.streaming import feed_router

HOUR = 1704070800  # a full hour, in epoch seconds


def test_episodes_run_across_hours_and_end_after_a_gap(spark):
    seconds = [HOUR - 2, HOUR - 1, HOUR + 1, HOUR + 1, HOUR + 4]
    rows = spark.createDataFrame([("ETH/USDT", "a", s, 1.0 * i, None) for i, s in enumerate(seconds)],
                                 "symbol string, direction string, time_sec bigint, roi_pct double, profit_usdt double")
    found = studies.opportunity_episodes(rows).orderBy("start_sec").collect()
    assert [tuple(r)[2:] for r in found] == [(HOUR - 2, HOUR + 1, 4, 3, 4, 3.0, None), (HOUR + 4, HOUR + 4, 1, 1, 1, 4.0, None)]


def test_a_move_is_seen_after_a_long_silence(spark):
    quotes = spark.createDataFrame(
        [("binance", "ETH/USDT", t, bid, 3.0) for t, bid in ((0, 1.0), (10, 1.0), (900_000, 2.0), (900_001, 1.5))],
        "exchange string, symbol string, ts_ms bigint, bid_price double, ask_price double")
    moves = studies.price_moves(quotes).orderBy("ts_ms").collect()
    assert [(m.ts_ms, m.up) for m in moves] == [(900_000, True), (900_001, False)]


def test_a_side_that_is_no_list_is_reported(spark):
    # Deliberately damaged messages, made up for this test.
    sides = ['"asks":"x"', '"asks":{"price":1}', '"bids":null', '"asks":[{"price":1,"qty":1}]', '"other":1']
    lines = spark.createDataFrame([(f'{{"exchange":"x",{side}}}', "2026-03-14") for side in sides], "line string, dt string")
    assert {r.line for r in decode.dead_letters("depth", lines).where("reason = 'bad_levels'").collect()} \
        == {f'{{"exchange":"x",{side}}}' for side in sides[:3]}


def test_a_restarted_router_loses_and_repeats_nothing(spark):
    root = new_workspace(spark, "router-test")
    # Made-up messages; the second one spans two lines.
    parts = [[(1, 0, '{"event_type":"trade"}'), (2, 0, '{"event_type":\n"bbo","bid_price":1}')],
             [(3, 0, '{"event_type":"BBO"}'), (4, 0, "{oops"), (5, 0, '{"event_type":"depth"}')]]
    for part in parts:
        spark.createDataFrame(part, feed_router.FEED_SCHEMA).write.mode("append").parquet(f"{root}/inbox")
        feed = spark.readStream.schema(feed_router.FEED_SCHEMA).parquet(f"{root}/inbox")
        feed_router.start_router(feed, f"{root}/topics", f"{root}/checkpoint").awaitTermination()
    found = feed_router.read_routed(spark, f"{root}/topics").orderBy("feed_offset").collect()
    assert [(r.feed_offset, r.destination, r.reason) for r in found] == [
        (1, "crypto.trades", None), (2, "crypto.bbo", None), (3, "crypto.deadletter", "unknown_type"),
        (4, "crypto.deadletter", "unparsable"), (5, "crypto.deadletter", "missing_exchange")]
    assert found[1].line == parts[0][1][2]


def test_a_second_backfill_leaves_the_report_unchanged(spark):
    folder, root = support.data_dir("sf0.001"), new_workspace(spark, "backfill-test")
    archives = [f(spark, folder) for f in (tables.quote_archive, tables.book_archive, tables.trade_archive)]
    reports = []
    for _ in range(2):
        daily.backfill_all(spark, *archives, root)
        reports.append(sorted(daily.history_report(spark, root).collect()))
    assert reports[0] == reports[1] and reports[0]
    assert all(r.quote_and_depth_seconds <= r.depth_seconds >= r.confirmed_seconds for r in reports[0])
