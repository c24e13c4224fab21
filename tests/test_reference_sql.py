"""Each query with reference SQL equals it, row for row, on the small scale
and on the deliberately damaged tables (nulls, repeats, broken lines)."""

from __future__ import annotations

import pytest

import support
from arbline.plans import queries
from arbline.plans.reference_sql import BY_QUERY, PARTIAL


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return support.data_dir(request.param)


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_reference_sql(spark, folder, name):
    expected = support.duck(folder).execute(BY_QUERY[name]).df()
    actual = getattr(queries, name)(spark, folder).toPandas()
    support.assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", sorted(PARTIAL))
def test_query_matches_reference_sql_on_stated_columns(spark, folder, name):
    sql, unstated = PARTIAL[name]
    expected = support.duck(folder).execute(sql).df()
    actual = getattr(queries, name)(spark, folder).drop(*unstated).toPandas()
    support.assert_same_rows(actual, expected)


STREAMED = {
    "live_bbo_replay": "bbo_signals",
    "live_bbo_restart": "bbo_signals",
    "live_signals_with_fee": "bbo_signals_with_fee",
    "trade_normalise_stream": "normalise_trades",
}


@pytest.mark.parametrize("name", sorted(STREAMED))
def test_streamed_query_matches_its_batch_reference(spark, name):
    folder = support.data_dir("sf0.01")
    expected = support.duck(folder).execute(BY_QUERY[STREAMED[name]]).df()
    support.assert_same_rows(getattr(queries, name)(spark, folder).toPandas(), expected)
