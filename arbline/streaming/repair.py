"""Find the signals that the live job lost to late quotes, and add them to its outputs.

The live job forgets quotes once the watermark has passed them, so a quote that
arrives later gives no signal. A nightly run pairs the complete feed again:
``lost_signals`` tells from the feed alone which signals that costs, and
``repair_live_outputs`` adds whatever a job's own log lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbline.config import DEFAULTS, KIND_QUOTE, VIEW_LIVE
from arbline.functions.decoding import floor_div
from arbline.operators import align, decode, quotes, views
from arbline.sources import serving
from arbline.sources.partitioned import replace_partition, table_name
from arbline.streaming.live_bbo import SIGNAL_LOG, event_ms

c = F.col

STEP_MS = 3_600_000
WATERMARK_MS = 20_000
# The log partition of repaired signals; micro-batches count from zero.
REPAIR_BATCH = "-1"


def feed_quotes(feed: DataFrame, step_ms: int = STEP_MS, watermark_ms: int = WATERMARK_MS) -> DataFrame:
    """The quotes of a mixed feed (``line, arrive_ms``), identical lines once, with ``late``.

    The feed is taken in steps of arrival time. A message is late if an earlier step
    held an event more than the watermark delay after it, and a quote is late if all
    its deliveries were. Of each line only its hash is shuffled.
    """
    sent = decode.decode_quotes(feed.withColumn("copy_of", F.xxhash64("line")), ("arrive_ms", "copy_of"), KIND_QUOTE) \
        .withColumn("step", floor_div(c("arrive_ms"), step_ms)).withColumn("event", event_ms(c("arrive_ms")))
    # One row for each step of the feed, so that one window over all of them stays small.
    newest = sent.groupBy("step").agg(F.max("event").alias("newest"))
    before = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    marks = newest.select("step", (F.max("newest").over(before) - watermark_ms).alias("mark"))
    late = F.coalesce(F.coalesce("event", F.lit(0)) <= c("mark"), F.lit(False))
    quote = ["exchange", "symbol", "ts_ms", "bid_price", "bid_qty", "ask_price", "ask_qty", "copy_of"]
    pairable = c("exchange").isin(DEFAULTS.venue_a, DEFAULTS.venue_b) & c("symbol").isNotNull() & c("ts_ms").isNotNull()
    return sent.where(pairable).join(marks, "step").groupBy(*quote).agg(F.bool_and(late).alias("late"))


def complete_signals(feed: DataFrame, fee: float = DEFAULTS.fee) -> DataFrame:
    """All signals of a feed, and in ``late_venue`` whose quote came too late for
    the live job: a venue, ``both``, or NULL for a signal that it could emit."""
    pairs = align.interval_pairs(feed_quotes(feed), extra=("late",))
    late_venue = F.when(c("b_late") & c("k_late"), "both").when(c("b_late"), DEFAULTS.venue_a).when(c("k_late"), DEFAULTS.venue_b)
    return quotes.score_signals(pairs.withColumn("late_venue", late_venue), fee, keep=("late_venue",))


def lost_signals(feed: DataFrame, fee: float = DEFAULTS.fee) -> DataFrame:
    """The signals of a feed that the live job cannot have emitted."""
    return complete_signals(feed, fee).where(c("late_venue").isNotNull())


def repair_live_outputs(spark: SparkSession, root: str, complete: DataFrame) -> None:
    """Add to the live job's log and view those of the ``complete`` signals that the job did not emit.

    They have a log partition and a view version of their own, which every repair
    replaces, so a second repair changes nothing.
    """
    log = table_name(root, SIGNAL_LOG)
    emitted = spark.table(log).where(c("batch_id") != int(REPAIR_BATCH)).select(*quotes.SIGNAL_COLUMNS)
    missing = complete.select(*quotes.SIGNAL_COLUMNS).exceptAll(emitted).checkpoint()
    replace_partition(missing, log, "batch_id", REPAIR_BATCH)
    serving.upsert(views.live_view(missing, keep_rank=True), root, VIEW_LIVE, "repair")
