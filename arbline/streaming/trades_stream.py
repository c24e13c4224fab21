"""Streaming normalisation and archiving of venue trade records.

Records stream in; the market map is a static table joined to each micro-batch
(broadcast after a size check). Each batch appends its canonical events and its
rejected records (with reasons) to partitions named by the batch id, which a
replay overwrites, so the checkpointed query writes every record once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from arbline.operators import normalise
from arbline.sources.archive import RECORD_SEPARATOR
from arbline.sources.partitioned import open_table, replace_partition, table_name

VENUE_TRADE_SCHEMA = ("recv_id bigint, venue string, source_symbol string, trade_ref string, "
                      "price string, qty string, is_buyer_maker boolean, side_code string, "
                      "event_ms bigint, recv_ms bigint")


EVENTS = "trade_events"
REJECTS = "trade_dead_letters"


def _open_outputs(spark: SparkSession, root: str, outputs: dict[str, DataFrame]) -> dict[str, str]:
    return {table: open_table(spark, root, table, StructType(rows.schema.fields).add("batch_id", "long"),
                              ["batch_id"]) for table, rows in outputs.items()}


def start_trade_normaliser(records: DataFrame, markets: DataFrame, root: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    lookup = normalise.market_lookup(markets)

    def outputs(rows: DataFrame) -> dict[str, DataFrame]:
        return {EVENTS: normalise.accepted(rows), REJECTS: normalise.rejected(rows)}

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = normalise.classify(batch, lookup).persist()
        try:
            rows = outputs(classified)
            for table, name in _open_outputs(batch.sparkSession, root, rows).items():
                replace_partition(rows[table], name, "batch_id", str(batch_id))
        finally:
            classified.unpersist()

    _open_outputs(records.sparkSession, root, outputs(normalise.classify(records, lookup)))
    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_events(spark: SparkSession, root: str) -> DataFrame:
    return spark.table(table_name(root, EVENTS)).select(*normalise.EVENT_COLUMNS)


def start_trade_ingest(records: DataFrame, markets: DataFrame, archive_root: str, dead_letter_root: str,
                       checkpoint_root: str, available_now: bool = True) -> list[StreamingQuery]:
    """Stream venue records into the canonical trade archive: JSON lines under
    ``archive_root/dt=yyyy-MM-dd/`` and failing records with their reason
    under ``dead_letter_root``. Both are Spark file sinks, whose commit logs
    make a restarted query write no record twice."""
    classified = normalise.classify(records, normalise.market_lookup(markets))
    lines = normalise.archive_lines(normalise.accepted(classified)).select("line", "dt")
    rejects = normalise.rejected(classified)
    queries = []
    for df, fmt, path, name, parts in ((lines, "text", archive_root, "archive", ["dt"]),
                                       (rejects, "parquet", dead_letter_root, "dead_letters", [])):
        w = df.writeStream.format(fmt).option("path", path) \
            .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{name}")
        if parts:
            w = w.partitionBy(*parts)
        if fmt == "text":
            w = w.option("lineSep", RECORD_SEPARATOR)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="0 seconds")
        queries.append(w.start())
    return queries
