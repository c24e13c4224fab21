"""Every query returns its stated columns and no error when a market has no
opportunity, and when there are no rows at all."""

from __future__ import annotations

import pytest

import support
from arbline.plans import queries
from arbline.sources import tables

JOBS = ["serving_bbo_view", "serving_depth_view", "serving_confirmed_view", "serving_upsert", "first_confirmed",
        "latest_signals", "multi_day_backfill", "history_rerun_overwrite", "live_bbo_signals", "live_signal_view",
        "live_signals_late_data", "live_bbo_restart", "trade_normalise_stream", "daily_batch_run",
        "quote_archive_stream", "raw_tables_register", "dead_letters", "trade_ingest_job"]


@pytest.fixture(scope="module", params=["one venue", "no rows"])
def quiet(tmp_path_factory, request):
    """The tables without any line of one venue, or without rows."""
    folder = tmp_path_factory.mktemp("quiet")
    con = support.duck(support.data_dir("sf0.001"))
    for name in (*tables.ARCHIVE_TABLES.values(), tables.VENUE_TRADES, tables.MARKETS):
        keep = "false" if request.param == "no rows" else "NOT lower(line) LIKE '%kraken%'" \
            if name in tables.ARCHIVE_TABLES.values() else "true"
        con.execute(f"COPY (SELECT * FROM {name} WHERE {keep}) TO '{folder}/{name}.parquet' (FORMAT parquet)")
    return str(folder)


@pytest.mark.parametrize("name", JOBS)
def test_nothing_to_find_gives_an_answer(spark, quiet, name):
    rows = getattr(queries, name)(spark, quiet)
    signals = not name.startswith(("raw", "dead", "trade", "quote"))
    assert rows.columns and (rows.count() == 0 or not signals)
