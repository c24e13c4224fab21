"""Hour and day rollups, the latest opportunity per symbol, and approximate
distinct keys and return quantiles for dashboards.

All groupings are declarative aggregates, so Spark combines partial results
map-side before shuffling; the approximate ones keep bounded sketches per group
instead of every value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbline.functions.timetext import utc_day, utc_hour_start

c = F.col


def rollup(results: DataFrame, bucket: str, profit_col: str, roi_col: str) -> DataFrame:
    """Per time bucket (``hour`` or ``day`` of ``time_sec``), symbol and
    direction: count, total and largest profit, and mean return."""
    if bucket == "hour":
        key = utc_hour_start(c("time_sec")).alias("hour")
    elif bucket == "day":
        key = utc_day(c("time_sec")).alias("day")
    else:
        raise ValueError(f"unknown bucket {bucket!r}")
    return results.groupBy(key, "symbol", "direction").agg(
        F.count(F.lit(1)).alias("opportunities"),
        F.sum(profit_col).alias("total_profit_usdt"),
        F.max(profit_col).alias("max_profit_usdt"),
        F.avg(roi_col).alias("mean_roi_pct"))


def latest_per_symbol(results: DataFrame, order_col: str = "time_sec") -> DataFrame:
    """The row with the largest ``order_col`` for each symbol."""
    cols = results.columns
    latest = results.groupBy("symbol").agg(
        F.max_by(F.struct(*[c(x) for x in cols]), c(order_col)).alias("_row"))
    return latest.select(*[c("_row")[x].alias(x) for x in cols])


def distinct_keys_per_day(results: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct row keys per UTC day and symbol (HyperLogLog++)."""
    return results.groupBy(utc_day(c("time_sec")).alias("day"), "symbol").agg(
        F.approx_count_distinct("rowkey", rsd).cast("double").alias("approx_keys"))


def roi_quantiles_per_hour(results: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ``roi_pct`` per UTC
    hour and symbol, with the exact row count."""
    q = F.percentile_approx("roi_pct", [0.5, 0.9, 0.99], accuracy)
    return results.groupBy(utc_hour_start(c("time_sec")).alias("hour"), "symbol").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")) \
        .select("hour", "symbol", "n", c("_q")[0].alias("roi_p50"), c("_q")[1].alias("roi_p90"),
                c("_q")[2].alias("roi_p99"))


def confirmation_rate(legs: DataFrame) -> DataFrame:
    """Share of opportunities confirmed per UTC day and symbol. ``legs`` is
    ``trades.leg_totals``: one row per opportunity with its leg totals."""
    flagged = legs.select("symbol", "time_sec",
                          ((c("buy_bars") > 0) & (c("sell_bars") > 0)).cast("long").alias("_ok"))
    return flagged.groupBy(utc_day(c("time_sec")).alias("day"), "symbol").agg(
        F.count(F.lit(1)).alias("opportunities"), F.sum("_ok").alias("confirmed")) \
        .withColumn("confirmed_share", c("confirmed") / c("opportunities"))
