"""Archive a message stream as JSON-line text partitioned by ingestion day.

Lines that are JSON objects with a usable ingestion time are written unchanged
under ``<root>/dt=yyyy-MM-dd/`` (the UTC day of ``ts_ingest_ms``), regrouping
late arrivals by the day they belong to. Other lines go to a dead-letter table
with a reason. Both outputs are Spark file sinks: their commit logs make a
restarted query write no line twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arbline.functions.decoding import object_fields, json_long
from arbline.functions.timetext import utc_day_text
from arbline.sources.archive import RECORD_SEPARATOR

c = F.col


def with_ingest_day(lines: DataFrame) -> DataFrame:
    """``line``, ``dt`` of arrival, and ``ingest_dt`` (NULL when the line is
    not a JSON object or its ingestion time does not decode)."""
    j = object_fields(c("line"), typed_fields=("ts_ingest_ms",))
    return lines.select("line", "dt", utc_day_text(json_long(j["ts_ingest_ms"])).alias("ingest_dt"))


def start_archiver(lines: DataFrame, archive_root: str, dead_letter_root: str, checkpoint_root: str,
                   available_now: bool = True) -> list[StreamingQuery]:
    tagged = with_ingest_day(lines)
    good = tagged.where(c("ingest_dt").isNotNull()).select("line", c("ingest_dt").alias("dt"))
    bad = tagged.where(c("ingest_dt").isNull()).select("line", "dt", F.lit("no_ingest_time").alias("reason"))
    queries = []
    for df, fmt, path, name in ((good, "text", archive_root, "archive"),
                                (bad, "parquet", dead_letter_root, "dead_letters")):
        w = df.writeStream.format(fmt).option("path", path) \
            .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{name}").partitionBy("dt")
        if fmt == "text":
            w = w.option("lineSep", RECORD_SEPARATOR)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="0 seconds")
        queries.append(w.start())
    return queries
