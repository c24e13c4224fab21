"""Laws over the small scale: results do not depend on partitioning, and a
fee never adds an opportunity or raises its profit."""

from __future__ import annotations

import pytest

import support
from arbline.plans import queries


@pytest.fixture(scope="module")
def folder():
    return support.data_dir("sf0.01")


@pytest.mark.parametrize("name", ["bbo_arbitrage", "depth_arbitrage", "confirmed_summary", "quote_dedup"])
def test_results_do_not_depend_on_shuffle_partitions(spark, folder, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = getattr(queries, name)(spark, folder).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = getattr(queries, name)(spark, folder).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    support.assert_same_rows(many, one, rel=0.0)


def test_depth_fee_never_adds_or_raises(spark, folder):
    free = {r["rowkey"]: r["profit_depth_500_usdt"] for r in queries.depth_arbitrage(spark, folder).collect()}
    for r in queries.depth_arbitrage_with_fee(spark, folder).collect():
        assert r["rowkey"] in free and r["profit_depth_500_usdt"] <= free[r["rowkey"]]


def test_budget_ladder_matches_depth_at_500(spark, folder):
    ladder = queries.depth_budget_ladder(spark, folder).toPandas()
    assert (ladder.cost_used_usdt <= ladder.budget_usdt * (1 + 1e-12)).all()
    at_500 = ladder[ladder.budget_usdt == 500.0]
    depth = queries.depth_arbitrage(spark, folder).toPandas()
    assert sorted(zip(at_500.symbol, at_500.time_sec, at_500.profit_usdt)) == \
        sorted(zip(depth.symbol, depth.time_sec, depth.profit_depth_500_usdt))
