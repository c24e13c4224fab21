"""The daily batch jobs: best quotes, depth, and trade confirmation.

Each job reads one archive day (a pushed-down or partition-pruned filter on
``dt``), records its rows in a history table partitioned by output day, and
upserts its serving view with the run day as version. Both replace what an
earlier run of the day wrote, also when the day now has no result. The scored result is checkpointed once to the shared folder, so the
history write, the serving write and the returned rows do not recompute the
plan, and a lost executor does not send the job back to the raw archive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbline.config import (DEFAULTS, HISTORY_BBO, HISTORY_CONFIRMED, HISTORY_DEPTH, VIEW_BBO,
                            VIEW_CONFIRMED, VIEW_DEPTH)
from arbline.operators import align, books, decode, dedup, quotes, trades, views
from arbline.session import materialize
from arbline.sources import history, serving
from arbline.sources.archive import scan_day, scan_days

c = F.col

BBO_HISTORY_COLUMNS = ["symbol", "direction", "buy_price", "sell_price", "trade_qty", "profit_usdt",
                       "roi_pct", "readable_time"]
DEPTH_HISTORY_COLUMNS = ["rowkey", "readable_time", "symbol", "direction", "cost_used_usdt", "base_qty",
                         "vwap_buy", "vwap_sell", "levels_buy", "levels_sell", "roi_depth_500_pct",
                         "profit_depth_500_usdt"]
CONFIRMED_HISTORY_COLUMNS = ["rowkey", "readable_time", "symbol", "direction", "buy_exchange",
                             "sell_exchange", "cost_used_usdt", "base_qty", "depth_vwap_buy",
                             "depth_vwap_sell", "levels_buy", "levels_sell", "roi_depth_500_pct",
                             "profit_depth_500_usdt", "buy_trade_count", "buy_trade_qty",
                             "buy_trade_vwap", "sell_trade_count", "sell_trade_qty",
                             "sell_trade_vwap", "both_sides_traded"]


@dataclass
class RunResult:
    """What one daily run wrote: its history rows (none when the day had no result)."""
    table: str
    day: str
    rows: DataFrame
    wrote: bool


def _stamp(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*columns, F.current_timestamp().alias("processed_at"),
                       F.to_date(c("readable_time")).alias("dt"))


def _open_tables(spark: SparkSession, root: str, table: str, view: str, scored: DataFrame,
                 columns: list[str], view_rows) -> None:
    history.open_history(spark, root, table, _stamp(scored, columns).schema)
    serving.open_view(spark, root, view, view_rows(scored).schema)


def _finish(spark: SparkSession, root: str, table: str, view: str, day: str,
            scored: DataFrame, columns: list[str], view_rows) -> RunResult:
    scored = materialize(scored)
    history.write_history(_stamp(scored, columns), root, table, day)
    serving.upsert(view_rows(scored), root, view, day)
    written = history.read_history(spark, root, table).where(c("run_day") == F.lit(day)).drop("run_day")
    return RunResult(table, day, written, not scored.isEmpty())


def best_quotes_of(quote_lines: DataFrame) -> DataFrame:
    """Gross best-quote opportunities from archive rows (any day selection)."""
    q = dedup.dedup_quotes(align.pairable(decode.usable_quotes(decode.decode_quotes(quote_lines))))
    return quotes.score_gross(align.quote_pairs(q))


def depth_of(book_lines: DataFrame, budget: float = DEFAULTS.budget,
             fee: float = DEFAULTS.fee) -> DataFrame:
    """Depth opportunities from archive rows (any day selection)."""
    b = dedup.dedup_books(align.pairable(decode.usable_books(decode.decode_books(book_lines))))
    return books.depth_opportunities(b, budget, fee)


def run_bbo_day(spark: SparkSession, quote_archive: DataFrame, day: str, root: str) -> RunResult:
    """Pair one archive day's venue quotes by second and record every pair
    with a positive gross return."""
    return _finish(spark, root, HISTORY_BBO, VIEW_BBO, day, best_quotes_of(scan_day(quote_archive, day)),
                   BBO_HISTORY_COLUMNS, views.bbo_view)


def run_depth_day(spark: SparkSession, book_archive: DataFrame, day: str, root: str,
                  budget: float = DEFAULTS.budget, fee: float = DEFAULTS.fee) -> RunResult:
    """Price a round trip through one archive day's paired books and record
    the profitable ones."""
    scored = depth_of(scan_day(book_archive, day), budget, fee)
    return _finish(spark, root, HISTORY_DEPTH, VIEW_DEPTH, day, scored, DEPTH_HISTORY_COLUMNS, views.depth_view)


def confirmations_of(book_lines: DataFrame, trade_lines: DataFrame,
                     horizon_s: int = DEFAULTS.horizon_s) -> DataFrame:
    """Confirmed (opportunity, buy bar, sell bar) rows from archive rows.

    Opportunities and bars each feed two joins, so each is computed once into
    the shared folder before the joins."""
    bars = materialize(trades.trade_bars(decode.decode_trades(trade_lines)))
    return trades.confirmed_pairs(materialize(depth_of(book_lines)), bars, horizon_s)


def run_confirmation_day(spark: SparkSession, book_archive: DataFrame, trade_archive: DataFrame,
                         day: str, root: str, trade_days: list[str] | None = None) -> RunResult:
    """Confirm one day's depth opportunities against trades on both legs.

    Trades come from ``trade_days`` (default: the same day only, so the last
    seconds of a day can miss confirmations; pass the next day too to see
    them)."""
    book_lines = scan_day(book_archive, day)
    trade_lines = scan_days(trade_archive, trade_days or [day])
    return _finish(spark, root, HISTORY_CONFIRMED, VIEW_CONFIRMED, day,
                   confirmations_of(book_lines, trade_lines), CONFIRMED_HISTORY_COLUMNS, views.confirmed_view)


def archive_days(archive: DataFrame) -> list[str]:
    """The archive days present, ascending (one small aggregate)."""
    return [r[0] for r in archive.select("dt").distinct().orderBy("dt").collect()]


def backfill_bbo(spark: SparkSession, quote_archive: DataFrame, root: str) -> list[RunResult]:
    """Run the best-quote job once per archive day, in day order."""
    _open_tables(spark, root, HISTORY_BBO, VIEW_BBO, best_quotes_of(quote_archive), BBO_HISTORY_COLUMNS,
                 views.bbo_view)
    return [run_bbo_day(spark, quote_archive, day, root) for day in archive_days(quote_archive)]


def backfill_depth(spark: SparkSession, book_archive: DataFrame, root: str) -> list[RunResult]:
    """Run the depth job once per archive day, in day order."""
    _open_tables(spark, root, HISTORY_DEPTH, VIEW_DEPTH, depth_of(book_archive), DEPTH_HISTORY_COLUMNS,
                 views.depth_view)
    return [run_depth_day(spark, book_archive, day, root) for day in archive_days(book_archive)]


def backfill_all(spark: SparkSession, quote_archive: DataFrame, book_archive: DataFrame,
                 trade_archive: DataFrame, root: str) -> list[str]:
    """Run all three daily jobs for every day that any archive has; returns the days."""
    _open_tables(spark, root, HISTORY_CONFIRMED, VIEW_CONFIRMED,
                 trades.confirmed_pairs(depth_of(book_archive), trades.trade_bars(decode.decode_trades(trade_archive))),
                 CONFIRMED_HISTORY_COLUMNS, views.confirmed_view)
    _open_tables(spark, root, HISTORY_DEPTH, VIEW_DEPTH, depth_of(book_archive), DEPTH_HISTORY_COLUMNS, views.depth_view)
    _open_tables(spark, root, HISTORY_BBO, VIEW_BBO, best_quotes_of(quote_archive), BBO_HISTORY_COLUMNS, views.bbo_view)
    archives = quote_archive.select("dt").union(book_archive.select("dt")).union(trade_archive.select("dt"))
    days = archive_days(archives)
    for day in days:
        run_bbo_day(spark, quote_archive, day, root)
        run_depth_day(spark, book_archive, day, root)
        run_confirmation_day(spark, book_archive, trade_archive, day, root)
    return days


def history_report(spark: SparkSession, root: str) -> DataFrame:
    """Per history day and symbol, how many opportunity seconds each history
    holds, and the profit of the confirmed ones, each second counted once."""
    none = F.lit(None).cast("double")
    found = None
    for table in (HISTORY_BBO, HISTORY_DEPTH, HISTORY_CONFIRMED):
        profit = c("profit_depth_500_usdt") if table == HISTORY_CONFIRMED else none
        rows = history.read_history(spark, root, table).select(
            c("dt").alias("day"), "symbol", "readable_time", F.lit(table).alias("stage"), profit.alias("profit"))
        found = rows if found is None else found.unionByName(rows)
    quoted, deep, sure = (F.bool_or(c("stage") == t) for t in (HISTORY_BBO, HISTORY_DEPTH, HISTORY_CONFIRMED))
    seconds = found.groupBy("day", "symbol", "readable_time").agg(
        quoted.alias("quoted"), deep.alias("deep"), sure.alias("sure"), F.max("profit").alias("profit"))
    return seconds.groupBy("day", "symbol").agg(
        F.count_if("quoted").alias("quote_seconds"), F.count_if("deep").alias("depth_seconds"),
        F.count_if(c("quoted") & c("deep")).alias("quote_and_depth_seconds"),
        F.count_if("sure").alias("confirmed_seconds"),
        F.coalesce(F.sum("profit"), F.lit(0.0)).alias("confirmed_profit_usdt"))


def daily_run(spark: SparkSession, quote_archive: DataFrame, book_archive: DataFrame,
              trade_archive: DataFrame, day: str, root: str) -> DataFrame:
    """Run the three daily jobs for ``day`` and report rows written per
    history table and output day. A job with nothing to write reports
    nothing and does not stop the others."""
    results = [run_bbo_day(spark, quote_archive, day, root),
               run_depth_day(spark, book_archive, day, root),
               run_confirmation_day(spark, book_archive, trade_archive, day, root)]
    reports = [r.rows.groupBy("dt").agg(F.count(F.lit(1)).alias("rows"))
               .select(F.lit(r.table).alias("table_name"), "dt", "rows") for r in results]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
