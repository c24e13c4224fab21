"""Live hourly totals of best-quote signals, with redelivered quotes counted once.

One streaming query drops repeated lines, pairs the venues' quotes, and adds up
their signals by hour. An hour is reported once the watermark has passed its
end, and its state is released then. A restart on the same checkpoint resumes
with all three states, so a line that is delivered again after it changes nothing.

A quote whose clock ran far ahead of its arrival has no place in event time. Its
signals are added up apart, so an hour can be reported in parts;
``read_hourly_totals`` joins them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arbline.config import DEFAULTS, KIND_QUOTE
from arbline.functions.decoding import floor_div
from arbline.functions.timetext import utc_hour_start
from arbline.operators import quotes
from arbline.sources.partitioned import open_table, replace_partition, table_name
from arbline.streaming.live_bbo import live_pairs

c = F.col

TOTALS = "hourly_totals"
TOTALS_SCHEMA = ("hour timestamp, symbol string, direction string, signals bigint, profit double, "
                 "max_profit double, roi double, roi_count bigint, batch_id bigint")


def hourly_totals(feed: DataFrame, fee: float = DEFAULTS.fee, watermark: str = DEFAULTS.watermark) -> DataFrame:
    """Streaming totals of a mixed feed (``line, dt, arrive_ms``), in parts that can be added up."""
    pairs = live_pairs(feed, watermark=watermark, event_type=KIND_QUOTE, once=True)
    # An aggregate over a stream takes one event time: that of venue A's quote.
    signals = quotes.score_signals(pairs, fee, keep=("b_time",))
    hour = utc_hour_start(floor_div(c("b_ts_ms"), 1000)).alias("hour")
    return signals.groupBy(F.window("b_time", "1 hour"), hour, "symbol", "direction").agg(
        F.count(F.lit(1)).alias("signals"), F.sum("profit_usdt").alias("profit"),
        F.max("profit_usdt").alias("max_profit"), F.sum("roi_pct").alias("roi"),
        F.count("roi_pct").alias("roi_count")).drop("window")


def start_hourly_totals(feed: DataFrame, root: str, checkpoint: str, fee: float = DEFAULTS.fee,
                        watermark: str = DEFAULTS.watermark, available_now: bool = False,
                        trigger_interval: str = "1 minute") -> StreamingQuery:
    """Start the job; every micro-batch that closes hours writes a partition of its own."""
    spark = feed.sparkSession
    schema = spark.createDataFrame([], TOTALS_SCHEMA).schema
    table = open_table(spark, root, TOTALS, schema, ["batch_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_partition(batch, table, "batch_id", str(batch_id))

    writer = hourly_totals(feed, fee, watermark).writeStream.outputMode("append").foreachBatch(write) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()


def read_hourly_totals(spark: SparkSession, root: str) -> DataFrame:
    """The hours reported so far: one row for each hour, symbol and direction."""
    return spark.table(table_name(root, TOTALS)).groupBy("hour", "symbol", "direction").agg(
        F.sum("signals").alias("signals"), F.sum("profit").alias("total_profit_usdt"),
        F.max("max_profit").alias("max_profit_usdt"),
        F.try_divide(F.sum("roi"), F.sum("roi_count")).alias("mean_roi_pct"))
