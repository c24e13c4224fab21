"""Live confirmation of depth opportunities by the trades that follow them.

An opportunity of second ``t`` looks at the trades of ``t`` to ``t + 20``. These
are a sliding window of 21 seconds that starts at ``t``, so one windowed
aggregate holds all that is needed: both venues' books of the window's first
second, and counts of its trades. No streams are joined, and the state of a
window is a few numbers and at most two books, however many trades it sees. The
row appears once the watermark has passed the window, and the state goes with it.

Messages without a symbol or a time take no part, nor do those whose clock runs
further ahead of their arrival than ``CLOCK_SLACK_MS``: they would close the
windows of all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arbline.config import DEFAULTS, KIND_BOOK, KIND_TRADE
from arbline.functions.bookwalk import buy_fill
from arbline.functions.decoding import compute_once
from arbline.functions.timetext import millis_to_event_time
from arbline.operators import books, decode
from arbline.sources.partitioned import open_table, replace_partition, table_name
from arbline.streaming.live_bbo import CLOCK_SLACK_MS, EVENT_TIME_SHIFT_MS

c = F.col

CONFIRMATIONS = "confirmations"
COUNTS = ["buy_trade_count", "sell_trade_count", "confirmed", "seconds_to_confirm"]
CONFIRMATION_COLUMNS = ["rowkey", "symbol", "time_sec", "direction", "buy_exchange", "sell_exchange",
                        "profit_depth_500_usdt", *COUNTS]
VENUES = {"b": DEFAULTS.venue_a, "k": DEFAULTS.venue_b}


def _messages(feed: DataFrame, watermark: str) -> DataFrame:
    """Books and trades of both venues with their event time, each line once."""
    digest = feed.withColumn("digest", F.unhex(F.md5("line")))
    believed = F.try_subtract(c("ts_ms"), F.lit(CLOCK_SLACK_MS)) <= c("arrive_ms")
    event_time = millis_to_event_time(F.try_add(c("ts_ms"), F.lit(EVENT_TIME_SHIFT_MS)))
    return decode.decode_books_and_trades(digest, ("arrive_ms", "digest")) \
        .where(believed & c("symbol").isNotNull() & c("exchange").isin(*VENUES.values())) \
        .withColumn("event_time", event_time).where(c("event_time").isNotNull()) \
        .withWatermark("event_time", watermark).dropDuplicatesWithinWatermark(["digest"])


def _window_state(start: Column) -> list[Column]:
    """Per venue: the book of the window's first second, and number and first second of its trades by side."""
    order = [x for name in ("ts_ms", "ingest_id", "asks", "bids") for x in (c(name).isNull(), c(name))]
    out = []
    for prefix, venue in VENUES.items():
        at = c("exchange") == venue
        is_book = at & (c("event_type") == KIND_BOOK)
        out.append(F.min_by(F.when(is_book, F.struct("asks", "bids")), F.when(is_book, F.struct(*order))).alias(f"{prefix}_book"))
        for side in ("buy", "sell"):
            trade = at & (c("event_type") == KIND_TRADE) & (c("side") == side)
            out += [F.count_if(trade).alias(f"{prefix}_{side}s"),
                    F.min(F.when(trade, c("time_sec") - start)).alias(f"{prefix}_{side}_after")]
    return out


def live_confirmations(feed: DataFrame, fee: float = DEFAULTS.fee, watermark: str = DEFAULTS.watermark,
                       horizon_s: int = DEFAULTS.horizon_s) -> DataFrame:
    """One row per depth opportunity in a stream of ``(line, arrive_ms)``, confirmed or not."""
    spread = _messages(feed, watermark).withColumn("window", F.window("event_time", f"{horizon_s + 1} seconds", "1 second"))
    start = F.unix_seconds(c("window.start")) - EVENT_TIME_SHIFT_MS // 1000
    needed = (c("event_type") == KIND_TRADE) | (c("time_sec") == start)
    state = spread.where(needed).groupBy("window", "symbol").agg(*_window_state(start)) \
        .where(c("b_book").isNotNull() & c("k_book").isNotNull()).withColumn("time_sec", start)
    legs = [f"{p}_{s}{x}" for p in VENUES for s in ("buy", "sell") for x in ("s", "_after")]
    pairs = state.select("symbol", "time_sec", *legs, *[c(f"{p}_book.{s}").alias(f"{p}_{s}") for p in VENUES for s in ("asks", "bids")])
    filled = compute_once(pairs, ["symbol", "time_sec", *legs, "b_bids", "k_bids"],
                          {f"{p}_fill": buy_fill(c(f"{p}_asks"), DEFAULTS.budget) for p in VENUES})
    found = books.score_depth(filled, fee, keep=tuple(legs))
    from_a = c("buy_exchange") == DEFAULTS.venue_a

    def leg(name: str) -> tuple[Column, Column]:
        return F.when(from_a, c(f"b_buy{name}")).otherwise(c(f"k_buy{name}")), \
            F.when(from_a, c(f"k_sell{name}")).otherwise(c(f"b_sell{name}"))

    (buys, sells), (buy_after, sell_after) = leg("s"), leg("_after")
    both = (buys > 0) & (sells > 0)
    return found.select(*CONFIRMATION_COLUMNS[:-len(COUNTS)], buys.alias(COUNTS[0]), sells.alias(COUNTS[1]),
                        both.alias(COUNTS[2]), F.when(both, F.greatest(buy_after, sell_after)).alias(COUNTS[3]))


def start_confirmations(feed: DataFrame, root: str, checkpoint: str, fee: float = DEFAULTS.fee,
                        watermark: str = DEFAULTS.watermark, available_now: bool = False,
                        trigger_interval: str = "1 minute") -> StreamingQuery:
    """Start the job; each micro-batch writes a partition of its own, and replaces it when it is replayed."""
    rows = live_confirmations(feed, fee, watermark)
    table = open_table(feed.sparkSession, root, CONFIRMATIONS,
                       rows.withColumn("batch_id", F.lit(0).cast("bigint")).schema, ["batch_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_partition(batch, table, "batch_id", str(batch_id))

    writer = rows.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()


def read_confirmations(spark: SparkSession, root: str) -> DataFrame:
    """Every opportunity reported so far."""
    return spark.table(table_name(root, CONFIRMATIONS)).select(*CONFIRMATION_COLUMNS)
