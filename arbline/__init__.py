"""Cross-venue market-data arbitrage analytics on Spark.

The package turns raw JSON-line archives of best quotes, order-book snapshots
and trades into arbitrage opportunities, confirms them against the trades that
followed, and publishes day-partitioned history and keyed serving views.

Layout:

* ``functions``  column expressions: strict JSON and number decoding, time text,
  row keys and the order-book walks.
* ``sources``    archives, history tables and the versioned serving store.
* ``operators``  DataFrame -> DataFrame steps (decode, dedup, align, score,
  bars, confirmation, summaries, serving projections).
* ``plans``      the daily batch jobs and one callable per named query.
* ``streaming``  Structured Streaming jobs (live signals, trade normalisation,
  quote archiving).
"""

from arbline.config import Defaults

__all__ = ["Defaults"]
