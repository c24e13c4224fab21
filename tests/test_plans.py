"""Physical plans: day filters reach the scan, no Python UDFs, no nested-loop
or Cartesian joins, each book fold once, and one scan for the venue self-join."""

from __future__ import annotations

import re

import pytest

import support
from arbline.plans import daily, queries
from arbline.sources import archive, tables


def spark_plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return support.data_dir("sf0.01")


def test_day_filter_is_pushed_into_the_table_scan(spark, folder):
    lines = archive.scan_day(tables.quote_archive(spark, folder), "2026-03-15")
    plan = spark_plan(daily.best_quotes_of(lines))
    assert "PushedFilters: [IsNotNull(dt), EqualTo(dt,2026-03-15)]" in plan


def test_day_filter_prunes_text_partitions(spark, folder):
    root = spark.sparkContext.getCheckpointDir() + "/plan-test-archive"
    archive.write_archive(tables.quote_archive(spark, folder), root, mode="overwrite")
    lines = archive.scan_day(archive.read_archive(spark, root, layout="text"), "2026-03-15")
    plan = spark_plan(lines)
    assert re.search(r"PartitionFilters: \[[^\]]*dt#\d+ = 2026-03-15", plan)
    assert lines.count() == archive.scan_day(tables.quote_archive(spark, folder), "2026-03-15").count()


@pytest.mark.parametrize("name", ["bbo_arbitrage", "interval_pairs", "bbo_signals", "depth_arbitrage",
                                  "depth_budget_ladder", "buy_leg_matches", "confirmed_pairs",
                                  "confirmed_summary", "normalise_trades", "dead_letters"])
def test_no_python_and_no_quadratic_joins(spark, folder, name):
    plan = spark_plan(getattr(queries, name)(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert node not in plan, node


def test_each_book_walk_runs_once(spark, folder):
    plan = spark_plan(queries.depth_arbitrage(spark, folder))
    # Two buy walks (one per venue's books, before pairing) and two sell walks.
    assert plan.count("aggregate(") == 4


def test_venue_self_join_scans_quotes_once(spark, folder):
    plan = final_plan(queries.bbo_arbitrage(spark, folder)).split("Initial Plan")[0]
    assert "ReusedExchange" in plan
    assert plan.count("from_json") == 1


def test_rows_that_cannot_pair_are_left_out_before_any_shuffle(spark, folder):
    for name in ("bbo_arbitrage", "depth_arbitrage"):
        plan = spark_plan(getattr(queries, name)(spark, folder))
        below = plan[plan.rindex("SortAggregate"):] if "SortAggregate" in plan else plan[plan.rindex("Aggregate"):]
        assert "IN (binance,kraken)" in below and "isnotnull" in below.lower(), name


def test_a_busy_second_is_paired_by_several_tasks(spark):
    from pyspark.sql import functions as F
    from arbline.operators import align
    quotes = spark.range(6000).select(
        F.when(F.col("id") % 20 == 0, "kraken").otherwise("binance").alias("exchange"),
        F.when(F.col("id") < 5600, "ETH/USDT").otherwise(F.concat(F.lit("S"), F.col("id") % 97)).alias("symbol"),
        F.lit(1).alias("time_sec"), F.col("id").alias("ts_ms"),
        *[F.rand(i).alias(c) for i, c in enumerate(("bid_price", "bid_qty", "ask_price", "ask_qty"))])
    quotes = quotes.repartition(16)
    low = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
           "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
           "spark.sql.shuffle.partitions": "24", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in low}
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        # The sum keeps the quotes' columns in the shuffle.
        tasks = align.quote_pairs(quotes).withColumn("task", F.spark_partition_id()).groupBy("task").agg(
            F.count_if(F.col("symbol") == "ETH/USDT").alias("count"),
            F.sum(F.expr("b_bid + b_bid_qty + b_ask + k_bid + k_bid_qty + k_ask"))).where("count > 0").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(t["count"] for t in tasks) == 280 * 5320
    assert len(tasks) > 1


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    """A folder with made-up archives of all kinds, and the size of the smallest in bytes."""
    root = tmp_path_factory.mktemp("archives")
    message = """printf('{"exchange":"%s","symbol":"S%d","ts_ingest_ms":%d,"ingest_id":"%s","bid_price":%.4f,"bid_qty":%.4f,"ask_price":%.4f,
        "ask_qty":%.4f,"price":"%.4f","qty":"1","side":"%s","asks":[{"price":1,"qty":900}],"bids":[{"price":2,"qty":900}]}',
        if(id % 2 = 0, 'binance', 'kraken'), id % 7, 1773446400000 + id * 50, uuid(), rand(), rand(), rand(), rand(), rand(), if(id % 3 = 0, 'sell', 'buy'))"""
    for name in tables.ARCHIVE_TABLES.values():
        spark.range(0, 4000, 1, 1).selectExpr(f"{message} AS line", "'2026-03-14' AS dt").write.parquet(f"{root}/{name}.parquet")
    return str(root), min(sum(f.stat().st_size for f in root.glob(f"{name}.parquet/*.parquet")) for name in tables.ARCHIVE_TABLES.values())


@pytest.mark.parametrize("name", [
    "bbo_signals",
    "bbo_signals_with_fee",
    "interval_pairs",
    "latest_signal_per_symbol",
    "venue_lead_lag",
    "mislabeled_signals",
    "depth_arbitrage",
    "bbo_arbitrage",
    "quote_pairs",
    "daily_bbo_summary",
    "confirmed_pairs",
    "opportunity_episodes",
    "hourly_summary",
    "hourly_roi_quantiles_approx",
])
def test_archives_beyond_the_broadcast_threshold_are_not_broadcast(spark, archives, name):
    folder, size = archives
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size // 10)
        plan = spark_plan(getattr(queries, name)(spark, folder))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


@pytest.mark.parametrize("name", ["quote_pairs", "interval_pairs", "book_pairs", "confirmed_pairs", "confirmed_summary", "buy_leg_matches",
                                  "venue_lead_lag", "execution_delay_backtest"])
def test_joins_send_no_table_through_the_driver(spark, archives, name):
    plan = final_plan(getattr(queries, name)(spark, archives[0])).split("Initial Plan")[0]
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_day_parameter_is_a_value_not_sql(spark, folder):
    # Made-up hostile day text: it must match nothing rather than widen the scan.
    assert queries.raw_day_scan(spark, folder, "2026-03-15' OR '1'='1").count() == 0
    assert queries.raw_day_scan(spark, folder, "1999-01-01").count() == 0


def test_registered_archives_expose_their_days_as_partitions(spark, folder):
    from arbline.session import new_workspace
    root = new_workspace(spark, "registered")
    lines = tables.quote_archive(spark, folder)
    assert archive.land_archive_table(lines, root, "raw_bbo_json").exceptAll(lines).count() == 0
    days = sorted(r[0] for r in tables.quote_archive(spark, folder).select("dt").distinct().collect())
    assert sorted(archive.table_partitions(spark, root, "raw_bbo_json")) == days


def test_live_join_state_is_keyed_by_symbol_and_time_bin(spark, folder):
    from arbline.streaming import live_bbo
    from arbline.session import new_workspace
    lines = live_bbo.folder_lines(spark, folder, layout="table", file_glob="quote_lines.parquet")
    root = new_workspace(spark, "live-plan")
    q = live_bbo.live_pairs(lines).writeStream.format("noop").option("checkpointLocation", root) \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    plan = q._jsq.explainInternal(True)
    assert "EventTimeWatermark" in plan
    join = [line for line in plan.splitlines() if "StreamingSymmetricHashJoin" in line]
    assert join and "a_bin" in join[0] and "k_bin" in join[0]
