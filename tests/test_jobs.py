"""Multi-run jobs against reference SQL assembled per archive day, the trade
ingest archive, and the approximate rollups against exact counts."""

from __future__ import annotations

import datetime
import json
import math

import pytest
from pyspark.sql import functions as F

import support
from arbline.plans import queries
from arbline.plans import reference_sql as sql


@pytest.fixture(scope="module")
def folder():
    return support.data_dir("sf0.01")


def days_of(con, table):
    return [r[0] for r in con.execute(f"SELECT DISTINCT dt FROM {table} ORDER BY dt").fetchall()]


def test_multi_day_backfill(spark, folder):
    con = support.duck(folder)
    expected = con.execute(sql.multi_day_backfill(days_of(con, "quote_lines"))).df()
    actual = queries.multi_day_backfill(spark, folder).drop("processed_at").toPandas()
    support.assert_same_rows(actual, expected)


def test_history_rerun_keeps_each_day_once(spark, folder):
    con = support.duck(folder)
    expected = con.execute(sql.history_after_reruns(days_of(con, "book_lines"))).df()
    actual = queries.history_rerun_overwrite(spark, folder).drop("processed_at").toPandas()
    support.assert_same_rows(actual, expected)


def test_serving_upsert_latest_run_wins(spark, folder):
    con = support.duck(folder)
    expected = con.execute(sql.serving_upsert(days_of(con, "quote_lines"))).df()
    actual = queries.serving_upsert(spark, folder).drop("cells").toPandas()
    support.assert_same_rows(actual, expected)


def test_daily_batch_run_reports_rows_written(spark, folder):
    expected = support.duck(folder).execute(sql.daily_batch_run("2026-03-15")).df()
    support.assert_same_rows(queries.daily_batch_run(spark, folder).toPandas(), expected)


def test_trade_ingest_lines_parse_back_to_events(spark, folder):
    events = {r["ingest_id"]: r.asDict() for r in queries.normalise_trades(spark, folder).collect()}
    archived = queries.trade_ingest_job(spark, folder).collect()
    assert len(archived) == len(events)
    for row in archived:
        parsed = json.loads(row["line"])
        assert parsed == events[row["ingest_id"]]
        day = datetime.datetime.fromtimestamp(parsed["ts_ingest_ms"] // 1000, datetime.timezone.utc)
        assert row["dt"] == day.strftime("%Y-%m-%d")


def test_distinct_keys_within_ten_percent(spark, folder):
    approx = queries.daily_distinct_keys_approx(spark, folder)
    exact = queries.bbo_arbitrage(spark, folder).groupBy(
        F.to_date(F.col("readable_time")).alias("day"), "symbol").agg(F.countDistinct("rowkey").alias("exact"))
    rows = approx.join(exact, ["day", "symbol"], "full").collect()
    assert rows and all(abs(r["approx_keys"] - r["exact"]) <= 0.1 * r["exact"] for r in rows)


def test_roi_quantiles_are_group_values_of_the_right_rank(spark, folder):
    q = {(r["hour"], r["symbol"]): r for r in queries.hourly_roi_quantiles_approx(spark, folder).collect()}
    groups: dict = {}
    for r in queries.bbo_arbitrage(spark, folder).select(
            F.date_trunc("hour", F.timestamp_seconds("time_sec")).alias("hour"), "symbol", "roi_pct").collect():
        groups.setdefault((r["hour"], r["symbol"]), []).append(r["roi_pct"])
    assert set(q) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert q[key]["n"] == n
        for col, frac in (("roi_p50", 0.5), ("roi_p90", 0.9), ("roi_p99", 0.99)):
            tolerance = math.ceil(0.01 * n)
            target = math.ceil(frac * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q[key][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= tolerance, (key, col)


def test_missing_day_returns_nothing_and_writes_nothing(spark, folder):
    from arbline.plans import daily
    from arbline.session import new_workspace
    from arbline.sources import history, tables
    root = new_workspace(spark, "empty-day")
    runs = [daily.run_bbo_day(spark, tables.quote_archive(spark, folder), "2030-01-01", root),
            daily.run_depth_day(spark, tables.book_archive(spark, folder), "2030-01-01", root),
            daily.run_confirmation_day(spark, tables.book_archive(spark, folder),
                                       tables.trade_archive(spark, folder), "2030-01-01", root)]
    for run in runs:
        assert not run.wrote and run.rows.count() == 0
        assert history.read_history(spark, root, run.table).count() == 0
        assert not history.read_history(spark, root, run.table).inputFiles()


def test_raw_sample_returns_unchanged_table_rows(spark, folder):
    from arbline.sources import tables
    sample = queries.raw_sample(spark, folder)
    assert sample.count() == 5
    assert sample.exceptAll(tables.quote_archive(spark, folder)).count() == 0


def test_late_data_replay_only_drops_pairs(spark, folder):
    replayed = queries.live_signals_late_data(spark, folder)
    assert replayed.select("batch_id").distinct().count() >= 1
    signals = replayed.drop("batch_id")
    assert signals.exceptAll(queries.bbo_signals(spark, folder)).count() == 0
    assert signals.count() > 0
