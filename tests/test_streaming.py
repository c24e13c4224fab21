"""Live pairing semantics: inclusive tolerance, watermark drops, state that
survives restarts, and equality with the batch interval join."""

from __future__ import annotations

import json
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arbline.operators import align
from arbline.plans import queries
from arbline.sources import archive
from arbline.streaming import live_bbo


def quote_line(venue, ts):
    # A made-up quote message for the test.
    return json.dumps({"exchange": venue, "symbol": "ETH/USDT", "ts_ingest_ms": ts, "ingest_id": f"{venue}{ts}",
                       "bid_price": 100.0, "bid_qty": 1.0, "ask_price": 101.0, "ask_qty": 1.0})


def test_late_rows_are_dropped_and_state_outlives_restarts(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox, checkpoint = os.path.join(root, "in"), os.path.join(root, "ck")
    os.makedirs(inbox)
    steps = [
        ([("binance", 10000), ("kraken", 8000), ("kraken", 12000), ("kraken", 12001)], {(10000, 8000), (10000, 12000)}),
        ([("binance", 100000)], set()),
        ([("binance", 11000)], set()),
        ([("binance", 101000), ("kraken", 100000)], {(100000, 100000), (101000, 100000)}),
        ([("binance", 10500), ("kraken", 10500)], set()),
        ([("kraken", 99000)], {(100000, 99000), (101000, 99000)}),
    ]
    emitted: list[set] = []
    state_rows = []

    def collect(batch, batch_id):
        emitted.append({(r["b_ts_ms"], r["k_ts_ms"]) for r in batch.collect()})

    for i, (arrivals, expected) in enumerate(steps):
        with open(os.path.join(inbox, f"step{i}.json"), "w") as fh:
            fh.write("\n".join(quote_line(v, t) for v, t in arrivals) + "\n")
        lines = spark.readStream.schema("line string").text(inbox).selectExpr("line", "'d' AS dt")
        emitted.clear()
        q = live_bbo.live_pairs(lines).writeStream.foreachBatch(collect) \
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        q.awaitTermination()
        got = set().union(*emitted) if emitted else set()
        assert got == expected, f"step {i + 1}"
        state_rows.append(q.lastProgress["stateOperators"][0]["numRowsTotal"])
    # Step 2 moves the watermark to 80 s: the first step's quotes leave the
    # join state, and only the newest quote (kept in its two bins) remains.
    assert state_rows[1] < state_rows[0] and state_rows[1] <= 2


def run_live(spark, folder, **layout):
    """Run the live job over what a folder holds, and return the quote times of all its signals so far."""
    lines = live_bbo.folder_lines(spark, f"{folder}/in", **layout)
    live_bbo.start_live_job(lines, folder, f"{folder}/ck", available_now=True).awaitTermination()
    return sorted((r.b_ts_ms, r.k_ts_ms) for r in live_bbo.read_signal_log(spark, folder).collect())


def crossed(venue, ts):
    # A made-up quote that profits against the other venue's.
    price = 100.0 if venue == "binance" else 110.0
    return json.dumps({"exchange": venue, "symbol": "ETH/USDT", "ts_ingest_ms": ts, "ingest_id": f"{venue}{ts}",
                       "bid_price": price, "bid_qty": 1.0, "ask_price": price + 1, "ask_qty": 1.0})


def test_a_clock_in_the_future_silences_nobody(spark):
    day, minute = 1773446400000, 60000  # 2026-03-14
    future = 4102444800000  # 2100
    found = {}
    for name, wrong in (("honest", []), ("broken", [crossed("kraken", future), crossed("binance", day + 86400000 * 3)])):
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        for step in range(3):
            quotes = [crossed("binance", day + step * minute), crossed("kraken", day + step * minute + 500)]
            archive.write_archive(spark.createDataFrame([(q, "2026-03-14") for q in quotes + (wrong if step == 0 else [])],
                                                        "line string, dt string").coalesce(1), f"{root}/in")
            found[name] = run_live(spark, root)
    assert found["honest"] == found["broken"] == [(day + i * minute, day + i * minute + 500) for i in range(3)]


def test_stream_over_a_written_archive_reads_every_message(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    texts = ['{"a":\n1}', '{"b": 2}', "junk", '{"c": 3}', ""]
    archive.write_archive(spark.createDataFrame([(t, "2026-03-14") for t in texts], "line string, dt string"), f"{root}/in")
    query = live_bbo.folder_lines(spark, f"{root}/in").writeStream.format("memory").queryName("messages").trigger(availableNow=True).start()
    query.awaitTermination()
    assert sorted(r.line for r in spark.table("messages").collect()) == sorted(texts)


quote = st.tuples(st.sampled_from(["binance", "kraken", "norvex"]), st.sampled_from(["A", "B"]),
                  st.integers(0, 20000))


@settings(max_examples=15, deadline=None)
@given(rows=st.lists(quote, max_size=40))
def test_binned_interval_join_equals_brute_force(spark, rows):
    df = spark.createDataFrame([(v, s, t, float(i), 1.0, 1.0, 1.0, str(i)) for i, (v, s, t) in enumerate(rows)],
                               "exchange string, symbol string, ts_ms bigint, bid_price double, bid_qty double, "
                               "ask_price double, ask_qty double, ingest_id string")
    got = sorted((r["b_ingest_id"], r["k_ingest_id"]) for r in align.interval_pairs(df).collect())
    frame = pd.DataFrame(rows, columns=["v", "s", "t"]).reset_index()
    a, b = frame[frame.v == "binance"], frame[frame.v == "kraken"]
    both = a.merge(b, on="s")
    both = both[(both.t_x - both.t_y).abs() <= 2000]
    assert got == sorted(zip(both.index_x.astype(str), both.index_y.astype(str)))


def test_live_job_emits_exactly_the_batch_signals(spark):
    # sf0.1 holds quotes stamped with ingestion time 0 on both venues: they
    # pair in the batch join and must not be taken for late rows.
    from arbline.plans import queries
    import support
    folder = support.data_dir("sf0.1")
    live = queries.live_bbo_signals(spark, folder)
    batch = queries.bbo_signals(spark, folder)
    assert live.exceptAll(batch).count() == 0
    assert batch.exceptAll(live).count() == 0


def test_live_view_keeps_the_best_candidate_across_batches(spark):
    from arbline.session import new_workspace
    from arbline.sources import serving
    from arbline.config import VIEW_LIVE
    from arbline.operators import views
    root = new_workspace(spark, "live-view-test")
    schema = ("rowkey string, readable_time string, symbol string, b_ts_ms bigint, k_ts_ms bigint, "
              "direction string, exec_volume double, profit_usdt double, roi_pct double")
    first = spark.createDataFrame([("X|1", "t", "X", 1, 5, "Binance->Kraken", 1.0, 9.0, 1.0)], schema)
    later = spark.createDataFrame([("X|1", "t", "X", 1, 6, "Binance->Kraken", 1.0, 3.0, 1.0),
                                   ("X|2", "t", "X", 2, 7, "Kraken->Binance", 2.0, 4.0, 2.0)], schema)
    serving.upsert(views.live_view(first, keep_rank=True), root, VIEW_LIVE, "000000000000")
    serving.upsert(views.live_view(later, keep_rank=True), root, VIEW_LIVE, "000000000001")
    got = {r["rowkey"]: r["profit_2dp"] for r in live_bbo.read_live_view(spark, root).collect()}
    assert got == {"X|1": 9.0, "X|2": 4.0}


def test_archive_and_trade_streams_write_nothing_twice_on_restart(spark):
    from arbline.session import new_workspace
    from arbline.sources import archive, tables
    from arbline.streaming import archive_stream, trades_stream
    import support
    folder = support.data_dir("sf0.001")
    root = new_workspace(spark, "restart-test")
    counts = []
    for _ in range(2):
        lines = live_bbo.folder_lines(spark, folder, layout="table", file_glob="quote_lines.parquet")
        for q in archive_stream.start_archiver(lines, f"{root}/bbo", f"{root}/dead", f"{root}/ck"):
            q.awaitTermination()
        records = spark.readStream.schema(trades_stream.VENUE_TRADE_SCHEMA) \
            .option("pathGlobFilter", "venue_trades.parquet").parquet(folder)
        trades_stream.start_trade_normaliser(records, tables.read_table(spark, folder, "markets"), root,
                                             f"{root}/ck-trades").awaitTermination()
        counts.append((archive.read_archive(spark, f"{root}/bbo", layout="text").count(),
                       trades_stream.read_events(spark, root).count()))
    assert counts[0] == counts[1] and counts[0][0] > 0 and counts[0][1] > 0


def test_streamed_trade_ingest_archives_the_batch_lines(spark):
    from arbline.plans import queries
    from arbline.session import new_workspace
    from arbline.sources import archive, tables
    from arbline.streaming import trades_stream
    import support
    folder = support.data_dir("sf0.01")
    root = new_workspace(spark, "ingest-stream-test")
    records = spark.readStream.schema(trades_stream.VENUE_TRADE_SCHEMA) \
        .option("pathGlobFilter", "venue_trades.parquet").parquet(folder)
    for q in trades_stream.start_trade_ingest(records, tables.read_table(spark, folder, "markets"),
                                              f"{root}/trade", f"{root}/dead", f"{root}/ck"):
        q.awaitTermination()
    streamed = archive.read_archive(spark, f"{root}/trade", layout="text")
    batch = queries.trade_ingest_job(spark, folder).select("line", "dt")
    parse = "from_json(line, 'ingest_id string, price double, qty double, side string') AS j"
    assert streamed.selectExpr(parse, "dt").exceptAll(batch.selectExpr(parse, "dt")).count() == 0
    assert streamed.count() == batch.count() > 0
    assert spark.read.parquet(f"{root}/dead").count() > 0


def test_restarted_live_view_matches_one_run(spark):
    from arbline.plans import queries
    import support
    folder = support.data_dir("sf0.01")
    restarted_root = queries.new_workspace(spark, "restart-view")
    arrivals = live_bbo.time_ordered_arrivals(queries.tables.quote_archive(spark, folder), 4)
    queries._replay_arrivals(spark, queries.materialize(arrivals), 4, restarted_root)
    from pyspark.sql import functions as F
    as_entries = F.array_sort(F.map_entries("cells"))
    restarted = live_bbo.read_live_view(spark, restarted_root).withColumn("cells", as_entries)
    single = queries.live_signal_view(spark, folder).withColumn("cells", as_entries)
    assert restarted.exceptAll(single).count() == 0 and single.exceptAll(restarted).count() == 0


def test_time_ordered_arrivals_never_go_back_in_time(spark):
    from pyspark.sql import functions as F
    from arbline.functions.decoding import object_fields, json_long
    from arbline.sources import tables
    import support
    archive = tables.quote_archive(spark, support.data_dir("sf0.01"))
    tagged = live_bbo.time_ordered_arrivals(archive, 4)
    assert tagged.count() == archive.count()
    ts = json_long(object_fields(F.col("line"), typed_fields=("ts_ingest_ms",))["ts_ingest_ms"])
    spans = tagged.select("arrival", ts.alias("ts")).where(F.col("ts").isNotNull()) \
        .groupBy("arrival").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).orderBy("arrival").collect()
    assert len(spans) >= 2
    for earlier, later in zip(spans, spans[1:]):
        assert later["lo"] >= earlier["hi"]


@pytest.mark.parametrize("split", [False, True])
def test_streams_read_tables_of_one_file_and_of_several(spark, tmp_path, split):
    table = tmp_path / "quote_lines.parquet"
    lines = [quote_line("binance", 1773446400000 + i) for i in range(6)]
    rows = pa.table({"line": lines, "dt": ["2026-03-14"] * 6})
    if split:
        table.mkdir()
        for i in (0, 3):
            pq.write_table(rows.slice(i, 3), table / f"part-{i}.parquet")
    else:
        pq.write_table(rows, table)
    assert sorted(r.line for r in queries.quote_archive_stream(spark, str(tmp_path)).collect()) == lines
