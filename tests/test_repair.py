"""Signals lost to late quotes: found from the feed alone, and repaired in a real job's outputs."""

from __future__ import annotations

import json
import os
import tempfile

from arbline.streaming import live_bbo, repair

HOUR = 3_600_000
START = 1_773_446_400_000


def quote(venue, ts):
    # A made-up quote that profits against the other venue's.
    price = 100.0 if venue == "binance" else 110.0
    return json.dumps({"event_type": "bbo", "exchange": venue, "symbol": "ETH/USDT", "ts_ingest_ms": ts, "ingest_id": f"{venue}{ts}",
                       "bid_price": price, "bid_qty": 1.0, "ask_price": price + 1, "ask_qty": 1.0})


def test_repair_adds_exactly_what_a_job_lost(spark):
    minute = 60_000
    arrivals = [  # (step, venue, time after the start)
        (0, "binance", minute), (0, "kraken", minute + 500), (0, "binance", 30 * minute), (0, "kraken", 50 * minute),
        (1, "kraken", 30 * minute + 100),                           # its pair was forgotten
        (1, "binance", 50 * minute - 15_000), (1, "kraken", 50 * minute - 15_500),  # behind, but within the watermark
        (1, "binance", 70 * minute), (2, "kraken", 50 * minute), (2, "kraken", 70 * minute + 200), (2, "binance", 50 * minute + 300)]
    feed = [(START + (step + 1) * HOUR - 1000, quote(venue, START + after)) for step, venue, after in arrivals]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{root}/in/dt=2026-03-14")
    for step in range(3):
        with open(f"{root}/in/dt=2026-03-14/{step}.txt", "w") as out:
            out.write("\n".join(line for arrive, line in feed if (arrive - START) // HOUR == step))
        lines = live_bbo.folder_lines(spark, f"{root}/in", line_sep="\n")
        live_bbo.start_live_job(lines, root, f"{root}/ck", available_now=True).awaitTermination()
    times = lambda rows: sorted((r.b_ts_ms - START, r.k_ts_ms - START) for r in rows.select("b_ts_ms", "k_ts_ms").collect())
    table = spark.createDataFrame(feed + feed[:3], "arrive_ms bigint, line string")
    complete, emitted = repair.complete_signals(table), times(live_bbo.read_signal_log(spark, root))
    lost = times(repair.lost_signals(table))
    assert lost == [(30 * minute, 30 * minute + 100), (50 * minute + 300, 50 * minute)]
    assert sorted(emitted + lost) == times(complete)
    for _ in range(2):
        repair.repair_live_outputs(spark, root, complete)
        assert times(live_bbo.read_signal_log(spark, root)) == times(complete)
        assert {r.rowkey for r in live_bbo.read_live_view(spark, root).collect()} == {r.rowkey for r in complete.collect()}


def test_a_quote_is_late_only_if_all_its_deliveries_were(spark):
    old, new = quote("kraken", START), quote("binance", START + 500)
    ahead = quote("kraken", START + HOUR // 2)
    rows = [(START + 100, new), (START + HOUR // 2, ahead), (START + HOUR, old)]
    make = lambda rows: spark.createDataFrame(rows, "arrive_ms bigint, line string")
    assert [r.late_venue for r in repair.lost_signals(make(rows)).collect()] == ["kraken"]
    assert repair.lost_signals(make(rows + [(START + 200, old)])).count() == 0
    assert repair.lost_signals(make([])).count() == 0
