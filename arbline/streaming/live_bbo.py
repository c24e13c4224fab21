"""Live best-quote signals: pair the venues' quotes as they arrive on a stream.

Plan: decode each message (same decoder as the batch jobs), derive the event
time from the ingestion clock with milliseconds (shifted by a constant, see
``EVENT_TIME_SHIFT_MS``, and never later than the message's arrival, so that no
wrong clock moves the watermark past honest quotes), declare the watermark once
*before* splitting by venue (so either venue's progress advances it), pair
quotes of the same symbol within the tolerance, and score them with fees.

The pairing is a stream-stream inner join. Besides the symbol, both sides carry
a time bin (width ``2 * tolerance``; venue A quotes go to the two bins their
window touches), so one hot symbol's join state is spread over many tasks. The
event-time range condition stays in the join, which is what lets Spark evict
state once the watermark passes and drop rows that arrive behind it.

Each micro-batch is written idempotently: the signals go to a log partition
named by the batch id and the serving view gets a version named by it, both
overwritten if the batch is replayed after a failure. The view keeps each
batch's ranking columns, and readers keep the best candidate per key across
batches, so splitting the input into more batches never changes the view. Progress lives in the
checkpoint, so a restart resumes where the last run stopped.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from arbline.config import DEFAULTS, KIND_QUOTE, KIND_TRADE, VIEW_LIVE
from arbline.functions.decoding import floor_div, json_long, object_fields, touched_bins
from arbline.functions.timetext import millis_to_event_time, utc_day_text
from arbline.operators import decode, quotes, views
from arbline.sources import serving
from arbline.sources.archive import ARCHIVE_SCHEMA, RECORD_SEPARATOR
from arbline.sources.partitioned import open_table, replace_partition, table_name

c = F.col

# The table of every signal emitted, partitioned by micro-batch.
SIGNAL_LOG = "signals"

# Spark starts every streaming query with its watermark at the epoch and treats
# rows at or before the watermark as late, even in the first micro-batch. The
# archive holds ingestion times of 0 (a damaged clock) that still pair with each
# other, so the event-time column carries the ingestion clock shifted by a
# fixed century. Lateness and the join range only compare event times with
# each other, so the shift changes neither; outputs keep the real ``ts_ms``.
EVENT_TIME_SHIFT_MS = 100 * 365 * 86_400_000

# How far a venue's clock may run ahead of a message's arrival and still be believed.
CLOCK_SLACK_MS = 20_000
DAY_MS = 86_400_000


def kafka_lines(spark: SparkSession, servers: str, topic: str,
                starting_offsets: str = "earliest") -> DataFrame:
    """Messages of a Kafka topic as ``(line, dt, arrive_ms)``; the broker's receive
    time is the arrival. Needs the Kafka connector on the classpath."""
    raw = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers) \
        .option("subscribe", topic).option("startingOffsets", starting_offsets).load()
    return raw.select(c("value").cast("string").alias("line"),
                      F.date_format(c("timestamp"), "yyyy-MM-dd").alias("dt"),
                      F.unix_millis(c("timestamp")).alias("arrive_ms"))


def folder_lines(spark: SparkSession, folder: str, layout: str = "text",
                 file_glob: str | None = None, max_files_per_trigger: int | None = None,
                 line_sep: str = RECORD_SEPARATOR) -> DataFrame:
    """New files of a folder as a stream of ``(line, dt, arrive_ms)``: text archives
    under ``dt=`` partitions, or Parquet archive tables (``layout='table'``).

    Pass ``line_sep="\\n"`` for text files with a message on each line. A message
    has arrived by the time its file was last written."""
    reader = spark.readStream.schema(ARCHIVE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.option("lineSep", line_sep).text(folder) if layout == "text" else reader.parquet(folder)
    return files.select("line", "dt", F.unix_millis(c("_metadata.file_modification_time")).alias("arrive_ms"))


def feed_lines(spark: SparkSession, *folders: str) -> DataFrame:
    """Recorded feeds (Parquet, ``line, arrive_ms``) as one stream of ``(line, dt, arrive_ms)``."""
    parts = [spark.readStream.schema("line string, arrive_ms bigint").parquet(folder) for folder in folders]
    return reduce(DataFrame.unionByName, parts).select("line", utc_day_text(c("arrive_ms")).alias("dt"), "arrive_ms")


def close_feed(spark: SparkSession, folder: str, at_ms: int) -> None:
    """End a recorded feed: a quote and a trade of each venue, sent and received at ``at_ms``.

    They move the watermark there, so that a job reports what it still holds. They
    have no prices and give no results.
    """
    rows = [(json.dumps({"event_type": kind, "exchange": venue, "symbol": "", "ts_ingest_ms": at_ms}), at_ms)
            for venue in (DEFAULTS.venue_a, DEFAULTS.venue_b) for kind in (KIND_QUOTE, KIND_TRADE)]
    spark.createDataFrame(rows, "line string, arrive_ms bigint").coalesce(1).write.mode("append").parquet(folder)


def event_ms(arrival: Column) -> Column:
    """When a quote happened, as far as its arrival allows; NULL for a clock so far
    ahead that it must be broken. A NULL arrival sets no limit."""
    believed = arrival.isNull() | (F.try_subtract(c("ts_ms"), F.lit(CLOCK_SLACK_MS)) <= arrival)
    return F.when(c("ts_ms").isNotNull() & believed, F.least(c("ts_ms"), arrival))


def _event_time(lines: DataFrame) -> Column:
    """The event time of a stream's quotes. They arrived at ``arrive_ms``, if the
    stream has it, and at the latest at the end of the day ``dt``. A quote with a broken
    clock, or a time that no timestamp can hold, gets a fixed early time."""
    day_end = (F.unix_date(F.try_to_date(c("dt"), "yyyy-MM-dd")).cast("bigint") + 1) * DAY_MS
    arrival = F.least(day_end, c("arrive_ms")) if "arrive_ms" in lines.columns else day_end
    shift = F.lit(EVENT_TIME_SHIFT_MS)
    return F.coalesce(millis_to_event_time(F.try_add(event_ms(arrival), shift)), F.timestamp_millis(shift))


def live_pairs(lines: DataFrame, tolerance_ms: int = DEFAULTS.tolerance_ms,
               watermark: str = DEFAULTS.watermark, venue_a: str = DEFAULTS.venue_a,
               venue_b: str = DEFAULTS.venue_b, event_type: str | None = None, once: bool = False) -> DataFrame:
    """Streaming venue A x venue B quote pairs within the tolerance.

    Pairs are always held to the exact times; event times only say when a quote
    can be forgotten. ``event_type`` names the messages to take from a mixed feed.
    With ``once``, a line that is delivered again within the watermark delay is ignored;
    lines are told apart by a 128-bit digest, so the state holds no texts.
    """
    keep = tuple(x for x in ("dt", "arrive_ms") if x in lines.columns)
    if once:
        lines, keep = lines.withColumn("digest", F.unhex(F.md5("line"))), (*keep, "digest")
    q = decode.decode_quotes(lines, keep, event_type) \
        .withColumn("event_time", _event_time(lines)).withWatermark("event_time", watermark)
    if once:
        q = q.dropDuplicatesWithinWatermark(["digest"])
    width = 2 * tolerance_ms
    side_cols = ["ts_ms", "bid_price", "bid_qty", "ask_price", "ask_qty", "event_time"]
    names = {"ts_ms": "ts_ms", "bid_price": "bid", "bid_qty": "bid_qty", "ask_price": "ask",
             "ask_qty": "ask_qty", "event_time": "time"}
    a = q.where(c("exchange") == F.lit(venue_a)).select(
        c("symbol").alias("symbol"),
        F.explode(touched_bins(c("ts_ms"), tolerance_ms)).alias("a_bin"),
        *[c(x).alias(f"b_{names[x]}") for x in side_cols])
    b = q.where(c("exchange") == F.lit(venue_b)).select(
        c("symbol").alias("k_symbol"), floor_div(c("ts_ms"), width).alias("k_bin"),
        *[c(x).alias(f"k_{names[x]}") for x in side_cols])
    # A quote ahead of its arrival has an event time up to the slack before its own time.
    tol = F.expr(f"INTERVAL {int(tolerance_ms + CLOCK_SLACK_MS)} MILLISECONDS")
    return a.join(b, (c("symbol") == c("k_symbol")) & (c("a_bin") == c("k_bin"))
                  & (c("b_time") >= c("k_time") - tol) & (c("b_time") <= c("k_time") + tol)
                  & (F.abs(c("b_ts_ms") - c("k_ts_ms")) <= tolerance_ms))


def live_signals(lines: DataFrame, fee: float = DEFAULTS.fee, tolerance_ms: int = DEFAULTS.tolerance_ms,
                 watermark: str = DEFAULTS.watermark) -> DataFrame:
    """Streaming fee-aware signals from a stream of archive rows."""
    return quotes.score_signals(live_pairs(lines, tolerance_ms, watermark), fee)


def _open_outputs(spark: SparkSession, root: str, signals: DataFrame) -> str:
    serving.open_view(spark, root, VIEW_LIVE, views.live_view(signals, keep_rank=True).schema)
    return open_table(spark, root, SIGNAL_LOG, StructType(signals.schema.fields).add("batch_id", "long"),
                      ["batch_id"])


def batch_writer(root: str):
    """``foreachBatch`` sink: log the batch's signals and upsert the view.

    Empty batches write nothing. A replayed batch replaces its own log
    partition and view version, so it changes nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        log = _open_outputs(batch.sparkSession, root, batch)
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                replace_partition(batch, log, "batch_id", str(batch_id))
                serving.upsert(views.live_view(batch, keep_rank=True), root, VIEW_LIVE, f"{batch_id:012d}")
        finally:
            batch.unpersist()
    return write


def start_live_job(lines: DataFrame, root: str, checkpoint: str, fee: float = DEFAULTS.fee,
                   available_now: bool = False, trigger_interval: str = "1 minute",
                   query_name: str | None = None) -> StreamingQuery:
    """Start the live job. With ``available_now`` it processes everything
    available at start and stops; otherwise it runs continuously, with one
    partition written to each output per trigger."""
    signals = live_signals(lines, fee)
    _open_outputs(lines.sparkSession, root, lines.sparkSession.createDataFrame([], signals.schema))
    writer = signals.writeStream.foreachBatch(batch_writer(root)) \
        .option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()


def read_live_view(spark: SparkSession, root: str) -> DataFrame:
    """The live serving view: per row key, the best candidate any micro-batch
    wrote (a key can get candidates in several batches)."""
    view = serving.read_view(spark, root, VIEW_LIVE, rank=views.live_rank())
    return view.select(*views.LIVE_VIEW_COLUMNS, "cells")


def read_signal_log(spark: SparkSession, root: str, with_batch: bool = False) -> DataFrame:
    """Every signal the job emitted, across all runs."""
    cols = quotes.SIGNAL_COLUMNS + (["batch_id"] if with_batch else [])
    return spark.table(table_name(root, SIGNAL_LOG)).select(*cols)


def time_ordered_arrivals(archive: DataFrame, arrivals: int) -> DataFrame:
    """Tag each archive row with an arrival number so that arrivals follow
    ingestion time: every row of arrival ``i + 1`` is at or after every row of
    arrival ``i``, so replaying arrivals in order never puts a row behind the
    watermark. Boundaries are approximate quantiles of the ingestion time
    (a bounded sketch, not a sort); rows without a usable time arrive first."""
    ts = json_long(object_fields(c("line"), typed_fields=("ts_ingest_ms",))["ts_ingest_ms"])
    tagged = archive.withColumn("_ts", ts)
    cuts = sorted(set(tagged.approxQuantile("_ts", [i / arrivals for i in range(1, arrivals)], 0.001)))
    arrival = F.lit(0)
    for i, cut in enumerate(cuts):
        arrival = F.when(c("_ts") >= F.lit(int(cut)), F.lit(i + 1)).otherwise(arrival)
    return tagged.withColumn("arrival", F.when(c("_ts").isNull(), F.lit(0)).otherwise(arrival)).drop("_ts")


def land_arrival(arrivals: DataFrame, folder: str, arrival: int) -> None:
    """Write one arrival's archive rows under ``folder``."""
    arrivals.where(c("arrival") == arrival).select("line", "dt").write.mode("append") \
        .parquet(f"{folder.rstrip('/')}/arrival={arrival}")


def day_arrivals(archive: DataFrame) -> tuple[DataFrame, int]:
    """Tag each archive row with its archive day's rank as ``arrival``, so a
    replay can deliver the days in the order they arrived. Returns the tagged
    rows and the number of days."""
    days = archive.select("dt").distinct().orderBy("dt").collect()
    ranks = archive.sparkSession.createDataFrame([(d[0], i) for i, d in enumerate(days)], "dt string, arrival int")
    return archive.join(ranks, "dt"), len(days)
