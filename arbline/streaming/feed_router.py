"""Route a mixed live feed by event type to quote, book and trade outputs.

Every message gets exactly one destination. Each destination is a folder of its
own, partitioned by arrival day, so the accepted ones are at the same time the
archive of their kind. All are written by one file sink, whose commit log makes
a restarted query lose and repeat no message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arbline.config import KIND_BOOK, KIND_QUOTE, KIND_TRADE
from arbline.functions.decoding import compute_once, floor_div, json_text, object_fields
from arbline.functions.timetext import utc_day
from arbline.operators.decode import BOOK_ARRAY_FIELDS, rejection

c = F.col

FEED_SCHEMA = "feed_offset bigint, arrive_ms bigint, line string"
TOPICS = {KIND_QUOTE: "crypto.bbo", KIND_BOOK: "crypto.depth", KIND_TRADE: "crypto.trades"}
DEAD_LETTERS = "crypto.deadletter"
ROUTED_SCHEMA = "feed_offset bigint, reason string, line string, destination string, dt string"


def route(feed: DataFrame) -> DataFrame:
    """``feed_offset, reason, line, destination, dt`` of every message.

    ``event_type`` is compared exactly. Messages that are no JSON object, have
    no known type, or could not be used by the jobs of their kind go to the
    dead letters with a reason; the reason is NULL for all others.
    """
    message = ["feed_offset", "arrive_ms", "line"]
    j, line = c("j"), c("line")
    parsed = compute_once(feed, message, {
        "j": object_fields(line, ("bid_price",), BOOK_ARRAY_FIELDS, ("event_type", "exchange"))})
    kind = json_text(j["event_type"])
    reason = F.when(j.isNull(), "unparsable").when(~F.coalesce(kind.isin(*TOPICS), F.lit(False)), "unknown_type")
    for name in TOPICS:
        reason = reason.when(kind == name, rejection(name, j, line))
    topic = F.element_at(F.create_map(*[F.lit(x) for pair in TOPICS.items() for x in pair]), kind)
    routed = compute_once(parsed, message, {"reason": reason, "topic": topic})
    return routed.select("feed_offset", "reason", "line",
                         F.when(c("reason").isNull(), c("topic")).otherwise(DEAD_LETTERS).alias("destination"),
                         utc_day(floor_div(c("arrive_ms"), 1000)).cast("string").alias("dt"))


def start_router(feed: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                 trigger_interval: str = "1 minute") -> StreamingQuery:
    """Route a stream of messages into ``<root>/destination=<topic>/dt=<day>/``."""
    writer = route(feed).writeStream.format("parquet").option("path", root) \
        .option("checkpointLocation", checkpoint).partitionBy("destination", "dt")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()


def read_routed(spark: SparkSession, root: str) -> DataFrame:
    """All routed messages: ``feed_offset, destination, reason, line``."""
    return spark.read.schema(ROUTED_SCHEMA).parquet(root).select("feed_offset", "destination", "reason", "line")
