"""One callable per named query: ``(spark, folder) -> DataFrame``.

``folder`` is a data folder holding the input tables (see
``arbline.sources.tables``). Each callable composes library operators over the
whole tables; jobs that write history or serving tables write them into a fresh
folder under the session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arbline.config import (DEFAULTS, HISTORY_BBO, HISTORY_DEPTH, KIND_BOOK, KIND_QUOTE, KIND_TRADE,
                            VIEW_BBO, VIEW_CONFIRMED, VIEW_DEPTH)
from arbline.operators import (align, asof, books, decode, dedup, normalise, quality, quotes, studies, summaries,
                               trades, views)
from arbline.plans import daily
from arbline.session import materialize, new_workspace
from arbline.sources import archive as arch
from arbline.sources import history, serving, tables
from arbline.streaming import archive_stream, feed_router, live_bbo, live_confirmation, live_totals, repair, trades_stream

DEFAULT_DAY = "2026-03-15"
# Fee per leg charged by the fee-charging variants of the signal and depth queries.
CHARGED_FEE = 0.0005


# ---------------------------------------------------------------- raw archives

def raw_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Archive days of each raw archive with their line counts."""
    parts = [arch.list_partitions(tables.archive_of(spark, folder, kind), kind)
             for kind in (KIND_QUOTE, KIND_BOOK, KIND_TRADE)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def raw_day_scan(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The raw quote lines of one archive day; a missing day gives no rows."""
    return arch.scan_day(tables.quote_archive(spark, folder), day).select("line")


def raw_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five raw quote archive rows."""
    return arch.sample_lines(tables.quote_archive(spark, folder), 5)


def dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Route the archive rows the jobs reject, with a reason, to the
    dead-letter table, and read it back."""
    root = new_workspace(spark, "dead-letters")
    for kind in (KIND_QUOTE, KIND_BOOK, KIND_TRADE):
        arch.write_dead_letters(decode.dead_letters(kind, tables.archive_of(spark, folder, kind)), root)
    return arch.read_dead_letters(spark, root)


# ---------------------------------------------------------------- decoding

def decode_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return decode.decode_quotes(tables.quote_archive(spark, folder))


def decode_books(spark: SparkSession, folder: str) -> DataFrame:
    return decode.decode_books(tables.book_archive(spark, folder))


def decode_trades(spark: SparkSession, folder: str) -> DataFrame:
    return decode.decode_trades(tables.trade_archive(spark, folder))


def quote_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.dedup_quotes(decode.usable_quotes(decode_quotes(spark, folder)))


def book_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.dedup_books(decode.usable_books(decode_books(spark, folder)))


# ---------------------------------------------------------------- best quotes

def _pairable_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.dedup_quotes(align.pairable(decode.usable_quotes(decode_quotes(spark, folder))))


def quote_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return align.quote_pairs(_pairable_quotes(spark, folder))


def bbo_arbitrage(spark: SparkSession, folder: str) -> DataFrame:
    return quotes.score_gross(quote_pairs(spark, folder))


def interval_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return align.interval_pairs(decode_quotes(spark, folder), DEFAULTS.tolerance_ms)


def bbo_signals(spark: SparkSession, folder: str) -> DataFrame:
    return quotes.score_signals(interval_pairs(spark, folder), fee=DEFAULTS.fee)


def bbo_signals_with_fee(spark: SparkSession, folder: str) -> DataFrame:
    return quotes.score_signals(interval_pairs(spark, folder), fee=CHARGED_FEE)


def mislabeled_signals(spark: SparkSession, folder: str) -> DataFrame:
    scored = quotes.score_signals(interval_pairs(spark, folder), fee=DEFAULTS.fee,
                                  keep_profit_direction=True)
    return quotes.mislabeled(scored)


# ---------------------------------------------------------------- order books

def _pairable_books(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.dedup_books(align.pairable(decode.usable_books(decode_books(spark, folder))))


def book_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return align.book_pairs(_pairable_books(spark, folder)).select(
        "symbol", "time_sec", "b_ts_ms", "k_ts_ms", "b_asks", "b_bids", "k_asks", "k_bids")


def book_buy_fill(spark: SparkSession, folder: str) -> DataFrame:
    return books.buy_fills(book_dedup(spark, folder), DEFAULTS.budget)


def book_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return books.round_trips(book_dedup(spark, folder), DEFAULTS.budget)


def depth_arbitrage(spark: SparkSession, folder: str) -> DataFrame:
    return books.depth_opportunities(_pairable_books(spark, folder), DEFAULTS.budget, DEFAULTS.fee)


def depth_arbitrage_with_fee(spark: SparkSession, folder: str) -> DataFrame:
    return books.depth_opportunities(_pairable_books(spark, folder), DEFAULTS.budget, CHARGED_FEE)


LADDER_BUDGETS = [100.0, 500.0, 2000.0, 10000.0]


def depth_budget_ladder(spark: SparkSession, folder: str) -> DataFrame:
    return books.budget_ladder(align.book_pairs(_pairable_books(spark, folder)), LADDER_BUDGETS)


# ---------------------------------------------------------------- trades and confirmation

def _bars(spark: SparkSession, folder: str) -> DataFrame:
    return trades.trade_bars(decode_trades(spark, folder))


def trade_bars(spark: SparkSession, folder: str) -> DataFrame:
    return _bars(spark, folder).select(*trades.BAR_COLUMNS)


def _opportunities_and_bars(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Depth opportunities and trade bars, each computed once: both feed
    several joins of the confirmation queries."""
    return materialize(depth_arbitrage(spark, folder)), materialize(_bars(spark, folder))


def buy_leg_matches(spark: SparkSession, folder: str) -> DataFrame:
    opps, bars = _opportunities_and_bars(spark, folder)
    matches = trades.leg_matches(opps, bars, "buy", "buy_exchange", "buy")
    return opps.select("rowkey", "symbol", "time_sec", "buy_exchange") \
        .join(matches.hint("merge"), ["symbol", "time_sec"], "left") \
        .select("rowkey", "symbol", "time_sec", "buy_exchange", F.col("buy_bar_sec").alias("bar_sec"),
                "buy_trade_count", "buy_trade_qty", "buy_trade_vwap")


def confirmed_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return trades.confirmed_pairs(*_opportunities_and_bars(spark, folder))


def confirmed_summary(spark: SparkSession, folder: str) -> DataFrame:
    return trades.summarise_confirmed(trades.leg_totals(*_opportunities_and_bars(spark, folder)))


def cross_midnight_confirmations(spark: SparkSession, folder: str) -> DataFrame:
    legs = trades.confirmed(trades.leg_totals(*_opportunities_and_bars(spark, folder)))
    return legs.where((F.col("buy_day_bars") == 0) | (F.col("sell_day_bars") == 0)) \
        .select("rowkey", "symbol", "time_sec", "direction", "profit_depth_500_usdt")


def confirmation_rate_daily(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.confirmation_rate(trades.leg_totals(*_opportunities_and_bars(spark, folder)))


# ---------------------------------------------------------------- rollups

def hourly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.rollup(bbo_arbitrage(spark, folder), "hour", "profit_usdt", "roi_pct")


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.rollup(depth_arbitrage(spark, folder), "day", "profit_depth_500_usdt",
                            "roi_depth_500_pct")


def daily_bbo_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts, total and best profit, and mean return of gross
    best-quote opportunities per symbol and direction."""
    return summaries.rollup(bbo_arbitrage(spark, folder), "day", "profit_usdt", "roi_pct")


def hourly_depth_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts, total and best profit, and mean return of depth
    opportunities per symbol and direction."""
    return summaries.rollup(depth_arbitrage(spark, folder), "hour", "profit_depth_500_usdt",
                            "roi_depth_500_pct")


def latest_signal_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """The newest live signal of each symbol, from the live serving view."""
    view = views.live_view(bbo_signals(spark, folder)).drop("cells") \
        .withColumn("b_ts_ms", F.element_at(F.split("rowkey", r"\|"), -1).cast("long"))
    return summaries.latest_per_symbol(view, "b_ts_ms").drop("b_ts_ms")


def latest_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.latest_per_symbol(depth_arbitrage(spark, folder))


def daily_distinct_keys_approx(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.distinct_keys_per_day(bbo_arbitrage(spark, folder))


def hourly_roi_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.roi_quantiles_per_hour(bbo_arbitrage(spark, folder))


# ---------------------------------------------------------------- studies

def opportunity_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return studies.opportunity_episodes(bbo_arbitrage(spark, folder))


def venue_lead_lag(spark: SparkSession, folder: str) -> DataFrame:
    return studies.venue_lead_lag(_pairable_quotes(spark, folder).where(F.col("ask_price").isNotNull()))


def depth_slippage_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return studies.depth_slippage(book_dedup(spark, folder))


def depth_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return studies.depth_backtest(materialize(depth_arbitrage(spark, folder)), decode_trades(spark, folder))


def inventory_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return studies.inventory_backtest(depth_arbitrage(spark, folder))


def best_trade_size(spark: SparkSession, folder: str) -> DataFrame:
    return books.best_trade_sizes(book_pairs(spark, folder))


def best_price_all_venues(spark: SparkSession, folder: str) -> DataFrame:
    """Best bid and ask over the venues and symbols that the market map lists."""
    markets = tables.read_table(spark, folder, tables.MARKETS).select("exchange", "symbol").distinct()
    listed = decode.usable_quotes(decode_quotes(spark, folder)).where("ts_ms IS NOT NULL").join(markets, ["exchange", "symbol"], "left_semi")
    venues = [row.exchange for row in markets.select("exchange").distinct().collect()]  # a handful
    return asof.best_prices(dedup.dedup_quotes(listed), venues)


def execution_delay_backtest(spark: SparkSession, folder: str) -> DataFrame:
    kept = materialize(_pairable_quotes(spark, folder))
    return asof.delay_backtest(materialize(quotes.score_gross(align.quote_pairs(kept))), kept)


# ---------------------------------------------------------------- serving views

def _written_view(spark: SparkSession, rows: DataFrame, view: str, label: str) -> DataFrame:
    root = new_workspace(spark, label)
    serving.upsert(rows, root, view, "0")
    return serving.read_view(spark, root, view)


def serving_bbo_view(spark: SparkSession, folder: str) -> DataFrame:
    return _written_view(spark, views.bbo_view(bbo_arbitrage(spark, folder)), VIEW_BBO, "bbo-view")


def serving_depth_view(spark: SparkSession, folder: str) -> DataFrame:
    return _written_view(spark, views.depth_view(depth_arbitrage(spark, folder)), VIEW_DEPTH, "depth-view")


def serving_confirmed_view(spark: SparkSession, folder: str) -> DataFrame:
    rows = trades.confirmed_pairs(*_opportunities_and_bars(spark, folder))
    return _written_view(spark, views.confirmed_view(rows), VIEW_CONFIRMED, "confirmed-view")


def live_signal_view(spark: SparkSession, folder: str) -> DataFrame:
    """The live serving view as the live job leaves it: every micro-batch
    upserts its signals, and the best candidate per key is kept."""
    root = _run_live_job(spark, folder, DEFAULTS.fee)
    return live_bbo.read_live_view(spark, root)


def latest_signals(spark: SparkSession, folder: str, limit: int = DEFAULTS.serving_limit) -> DataFrame:
    """The last ``limit`` live signals in key order, with reader defaults."""
    view = live_signal_view(spark, folder)
    return view.orderBy(F.col("rowkey").desc()).limit(limit).select(
        "rowkey", F.coalesce("readable_time", F.lit("N/A")).alias("time"),
        F.coalesce("symbol", F.lit("Unknown")).alias("symbol"),
        F.coalesce(F.col("cells")["info:dir"], F.lit("--")).alias("direction"),
        F.coalesce("profit_2dp", F.lit(0.0)).alias("profit"))


def first_confirmed(spark: SparkSession, folder: str, limit: int = DEFAULTS.serving_limit) -> DataFrame:
    """The first ``limit`` confirmed opportunities in key order."""
    view = serving_confirmed_view(spark, folder)
    return view.orderBy("rowkey").limit(limit).select(
        "rowkey", "symbol", F.col("buy_trade_count").alias("buy_count"),
        F.col("sell_trade_count").alias("sell_count"), F.col("profit_depth_500_usdt").alias("profit"))


def serving_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily best-quote job for every archive day in order; each run
    upserts the serving view, and later runs win on shared keys."""
    root = new_workspace(spark, "bbo-upsert")
    daily.backfill_bbo(spark, tables.quote_archive(spark, folder), root)
    view = serving.read_view(spark, root, VIEW_BBO, with_version=True)
    return view.select("rowkey", F.col("version").alias("written_dt"), *views.BBO_VIEW_COLUMNS[1:], "cells")


# ---------------------------------------------------------------- daily jobs

def batch_bbo_day(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    root = new_workspace(spark, "bbo-day")
    return daily.run_bbo_day(spark, tables.quote_archive(spark, folder), day, root).rows \
        .select(*daily.BBO_HISTORY_COLUMNS, "processed_at", "dt")


def depth_arbitrage_day(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    root = new_workspace(spark, "depth-day")
    return daily.run_depth_day(spark, tables.book_archive(spark, folder), day, root).rows \
        .select(*daily.DEPTH_HISTORY_COLUMNS, "processed_at", "dt")


def trade_confirmation_day(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    root = new_workspace(spark, "confirm-day")
    return daily.run_confirmation_day(spark, tables.book_archive(spark, folder),
                                      tables.trade_archive(spark, folder), day, root).rows \
        .select(*daily.CONFIRMED_HISTORY_COLUMNS, "processed_at", "dt")


def _next_day(day: str) -> str:
    return (datetime.date.fromisoformat(day) + datetime.timedelta(days=1)).isoformat()


def trade_confirmation_day_next(spark: SparkSession, folder: str, day: str = "2026-03-14") -> DataFrame:
    root = new_workspace(spark, "confirm-day-next")
    return daily.run_confirmation_day(spark, tables.book_archive(spark, folder),
                                      tables.trade_archive(spark, folder), day, root,
                                      trade_days=[day, _next_day(day)]).rows \
        .select(*daily.CONFIRMED_HISTORY_COLUMNS, "processed_at", "dt")


def multi_day_backfill(spark: SparkSession, folder: str) -> DataFrame:
    root = new_workspace(spark, "bbo-backfill")
    daily.backfill_bbo(spark, tables.quote_archive(spark, folder), root)
    return history.read_history(spark, root, HISTORY_BBO) \
        .select(*daily.BBO_HISTORY_COLUMNS, "processed_at", "dt", "run_day")


def history_rerun_overwrite(spark: SparkSession, folder: str, rerun_day: str = DEFAULT_DAY) -> DataFrame:
    root = new_workspace(spark, "depth-rerun")
    archive = tables.book_archive(spark, folder)
    daily.backfill_depth(spark, archive, root)
    daily.run_depth_day(spark, archive, rerun_day, root)
    return history.read_history(spark, root, HISTORY_DEPTH) \
        .select(*daily.DEPTH_HISTORY_COLUMNS, "processed_at", "dt", "run_day")


def history_backfill_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fill all three histories day by day, then report from the tables how
    many opportunities survive each stage."""
    root = new_workspace(spark, "full-backfill")
    daily.backfill_all(spark, tables.quote_archive(spark, folder), tables.book_archive(spark, folder),
                       tables.trade_archive(spark, folder), root)
    return daily.history_report(spark, root)


def daily_batch_run(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    root = new_workspace(spark, "daily-run")
    return daily.daily_run(spark, tables.quote_archive(spark, folder), tables.book_archive(spark, folder),
                           tables.trade_archive(spark, folder), day, root)


# ---------------------------------------------------------------- raw tables and quality

def raw_tables_register(spark: SparkSession, folder: str) -> DataFrame:
    """Land each archive as a catalog table partitioned by ``dt`` and read the
    three tables back with their kind."""
    root = new_workspace(spark, "raw-archive")
    out = None
    for kind in (KIND_QUOTE, KIND_BOOK, KIND_TRADE):
        registered = arch.land_archive_table(tables.archive_of(spark, folder, kind), root,
                                             arch.RAW_TABLE_NAMES[kind])
        rows = registered.select(F.lit(kind).alias("kind"), "line", "dt")
        out = rows if out is None else out.unionByName(rows)
    return out


def raw_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    reports = [quality.quality_report(kind, tables.archive_of(spark, folder, kind))
               for kind in (KIND_QUOTE, KIND_BOOK, KIND_TRADE)]
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


# ---------------------------------------------------------------- venue trades

def normalise_trades(spark: SparkSession, folder: str) -> DataFrame:
    return normalise.normalise(tables.read_table(spark, folder, tables.VENUE_TRADES),
                               tables.read_table(spark, folder, tables.MARKETS))


def trade_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise venue trades, archive canonical lines by day under
    ``trade/dt=.../`` and rejected records with reasons; return the archived
    rows with their ingest ids."""
    root = new_workspace(spark, "trade-ingest")
    classified = normalise.classify(tables.read_table(spark, folder, tables.VENUE_TRADES),
                                    normalise.market_lookup(tables.read_table(spark, folder, tables.MARKETS)))
    classified = classified.checkpoint(eager=True)
    lines = normalise.archive_lines(normalise.accepted(classified))
    arch.write_archive(lines.select("line", "dt"), f"{root}/trade")
    normalise.rejected(classified).write.mode("append").parquet(f"{root}/dead_letters/trade")
    archived = arch.read_archive(spark, f"{root}/trade", layout="text")
    return archived.select(F.get_json_object("line", "$.ingest_id").alias("ingest_id"), "dt", "line")


# ---------------------------------------------------------------- streams

def _quote_stream(spark: SparkSession, folder: str) -> DataFrame:
    return live_bbo.folder_lines(spark, tables.stream_path(folder, tables.QUOTE_LINES), layout="table")


def _run_live_job(spark: SparkSession, folder: str, fee: float, runs: int = 1) -> str:
    root = new_workspace(spark, "live-bbo")
    for _ in range(runs):
        q = live_bbo.start_live_job(_quote_stream(spark, folder), root, f"{root}/checkpoint", fee,
                                    available_now=True)
        q.awaitTermination()
    return root


def _run_live(spark: SparkSession, folder: str, fee: float, runs: int = 1) -> DataFrame:
    return live_bbo.read_signal_log(spark, _run_live_job(spark, folder, fee, runs))


def live_bbo_signals(spark: SparkSession, folder: str) -> DataFrame:
    return _run_live(spark, folder, DEFAULTS.fee)


def live_bbo_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the archive through the live job until caught up, twice on the
    same checkpoint: the second replay finds nothing new and adds nothing."""
    return _run_live(spark, folder, DEFAULTS.fee, runs=2)


RESTART_ARRIVALS = 4


def live_bbo_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver the quote archive in several arrivals ordered by ingestion time
    and stop the live job after each one, restarting it on the same
    checkpoint. The union of what the runs emitted has no loss and no repeat:
    it equals one uninterrupted run over the same lines."""
    root = new_workspace(spark, "live-restart")
    arrivals = live_bbo.time_ordered_arrivals(tables.quote_archive(spark, folder), RESTART_ARRIVALS)
    _replay_arrivals(spark, materialize(arrivals), RESTART_ARRIVALS, root)
    return live_bbo.read_signal_log(spark, root)


def _replay_arrivals(spark: SparkSession, arrivals: DataFrame, count: int, root: str) -> None:
    """Land arrivals one at a time and, after each, run the live job on the same
    checkpoint until it has processed what arrived; the job stops and restarts
    at every arrival."""
    inbox = f"{root}/arrivals"
    for arrival in range(max(count, 1)):
        live_bbo.land_arrival(arrivals, inbox, arrival)
        lines = live_bbo.folder_lines(spark, inbox, layout="table").select("line", "dt")
        q = live_bbo.start_live_job(lines, root, f"{root}/checkpoint", DEFAULTS.fee, available_now=True)
        q.awaitTermination()


def live_signals_late_data(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the quote archive one arrival day per micro-batch: quotes that
    arrive more than the watermark delay behind the newest ingestion time seen
    are dropped, and join state older than the watermark is evicted. Returns
    the signals emitted, with the micro-batch that emitted each."""
    root = new_workspace(spark, "live-late")
    tagged, days = live_bbo.day_arrivals(tables.quote_archive(spark, folder))
    _replay_arrivals(spark, materialize(tagged), days, root)
    return live_bbo.read_signal_log(spark, root, with_batch=True)


def live_signal_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The signals that late quotes of the recorded feed cost the live job.

    Its log and view start with what it could emit; the repair then adds the rest."""
    root = new_workspace(spark, "live-repair")
    complete = materialize(repair.complete_signals(tables.read_table(spark, folder, tables.FEED_LINES)))
    live_bbo.batch_writer(root)(complete.where("late_venue IS NULL").drop("late_venue"), 0)
    repair.repair_live_outputs(spark, root, complete)
    return complete.where("late_venue IS NOT NULL")


# A recorded feed is replayed with so long a memory that none of its messages is late.
REPLAY_WATERMARK_DAYS = 3650
DAY_MS = 86_400_000


def _replay_feed(spark: SparkSession, folder: str, root: str, start: Callable[..., StreamingQuery]) -> None:
    """Run a live job over the recorded feed, then end the feed so that the job
    reports what it still holds; it restarts on its checkpoint in between."""
    closing = f"{root}/closing"
    spark.createDataFrame([], "line string, arrive_ms bigint").write.parquet(closing)
    last = tables.read_table(spark, folder, tables.FEED_LINES).agg(F.max("arrive_ms")).first()[0] or 0
    for end in (None, last + (REPLAY_WATERMARK_DAYS + 2) * DAY_MS):
        if end:
            live_bbo.close_feed(spark, closing, end)
        feed = live_bbo.feed_lines(spark, tables.stream_path(folder, tables.FEED_LINES), closing)
        start(feed, root, f"{root}/checkpoint", watermark=f"{REPLAY_WATERMARK_DAYS} days",
              available_now=True).awaitTermination()


def live_hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly totals of the recorded feed's signals, as the live job reports them."""
    root = new_workspace(spark, "live-totals")
    _replay_feed(spark, folder, root, live_totals.start_hourly_totals)
    return live_totals.read_hourly_totals(spark, root)


def live_trade_confirmation(spark: SparkSession, folder: str) -> DataFrame:
    """The recorded feed's depth opportunities, each confirmed by later trades or not."""
    root = new_workspace(spark, "live-confirmation")
    _replay_feed(spark, folder, root, live_confirmation.start_confirmations)
    return live_confirmation.read_confirmations(spark, root)


def live_signals_with_fee(spark: SparkSession, folder: str) -> DataFrame:
    return _run_live(spark, folder, CHARGED_FEE)


def trade_normalise_stream(spark: SparkSession, folder: str) -> DataFrame:
    root = new_workspace(spark, "trade-stream")
    records = spark.readStream.schema(trades_stream.VENUE_TRADE_SCHEMA) \
        .parquet(tables.stream_path(folder, tables.VENUE_TRADES))
    q = trades_stream.start_trade_normaliser(records, tables.read_table(spark, folder, tables.MARKETS), root,
                                             f"{root}/checkpoint")
    q.awaitTermination()
    return trades_stream.read_events(spark, root)


def feed_routing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Route the recorded feed and read back where every message went."""
    root = new_workspace(spark, "feed")
    feed = spark.readStream.schema(feed_router.FEED_SCHEMA).parquet(tables.stream_path(folder, tables.FEED_LINES))
    feed_router.start_router(feed, f"{root}/topics", f"{root}/checkpoint").awaitTermination()
    return feed_router.read_routed(spark, f"{root}/topics")


def quote_archive_stream(spark: SparkSession, folder: str) -> DataFrame:
    root = new_workspace(spark, "quote-archive")
    for q in archive_stream.start_archiver(_quote_stream(spark, folder), f"{root}/bbo",
                                           f"{root}/dead_letters/bbo", f"{root}/checkpoint"):
        q.awaitTermination()
    return arch.read_archive(spark, f"{root}/bbo", layout="text")
