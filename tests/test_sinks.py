"""History reruns, the versioned serving store and serving cells."""

from __future__ import annotations

from pyspark.sql import functions as F

import support
from arbline.operators import views
from arbline.plans import queries
from arbline.session import new_workspace
from arbline.sources import archive, history, serving
from arbline.sources.partitioned import table_name


def test_later_versions_win_and_retries_replace(spark):
    root = new_workspace(spark, "serving-test")
    v1 = spark.createDataFrame([("k1", 1.0), ("k2", 2.0), ("", 9.0)], "rowkey string, x double")
    v2 = spark.createDataFrame([("k2", 20.0), ("k3", 30.0)], "rowkey string, x double")
    serving.upsert(v1, root, "t", "2026-03-14")
    serving.upsert(v2, root, "t", "2026-03-15")
    serving.upsert(v2, root, "t", "2026-03-15")
    got = {r["rowkey"]: (r["x"], r["version"]) for r in serving.read_view(spark, root, "t", True).collect()}
    assert got == {"k1": (1.0, "2026-03-14"), "k2": (20.0, "2026-03-15"), "k3": (30.0, "2026-03-15")}


def test_cells_parse_back_to_typed_values(spark):
    folder = support.data_dir("sf0.01")
    view = views.bbo_view(queries.bbo_arbitrage(spark, folder)).collect()
    assert len({r["rowkey"] for r in view}) == len(view)
    for r in view[:200]:
        for cell, col in views.BBO_CELLS.items():
            value = r[col]
            text = r["cells"].get(cell)
            if value is None:
                assert text is None
            elif isinstance(value, float):
                assert float(text) == value
            else:
                assert text == str(value)


def test_rerun_replaces_only_its_own_rows(spark):
    folder = support.data_dir("sf0.01")
    history = queries.history_rerun_overwrite(spark, folder).toPandas()
    assert not history.duplicated(["rowkey", "run_day"]).any()
    per_day = sum(queries.depth_arbitrage_day(spark, folder, day).count()
                  for day in history["run_day"].unique())
    assert len(history) == per_day


def test_serving_row_cells(spark):
    row = spark.createDataFrame(
        [("ETH|12345", "2026-01-12 12:00:00", "ETH", "Binance->Kraken", 2000.0, 2010.0, 1.5, 12.5, 0.45)],
        "rowkey string, readable_time string, symbol string, direction string, buy_price double, "
        "sell_price double, trade_qty double, profit_usdt double, roi_pct double")
    cells = row.select(views.cells(views.BBO_CELLS).alias("c")).collect()[0]["c"]
    assert cells["info:sym"] == "ETH" and cells["info:dir"] == "Binance->Kraken"
    assert cells["trade_info:buy"] == "2000.0" and cells["trade_info:sell"] == "2010.0"
    assert cells["profit_metrics:profit"] == "12.5"
    assert len(cells) == 8


def test_retries_without_rows_leave_none(spark):
    root = new_workspace(spark, "retry-test")
    rows = spark.createDataFrame([("k1", 1.0, "2026-03-14"), ("k2", 2.0, "2026-03-15")],
                                 "rowkey string, x double, dt string").withColumn("dt", F.to_date("dt"))
    for day in ("2026-03-14", "2026-03-15"):
        history.write_history(rows, root, "h", day)
        serving.upsert(rows.withColumn("x", F.col("x") + F.lit(day[-2:]).cast("int")), root, "v", day)
    # The corrected run has one output day fewer.
    history.write_history(rows.where("rowkey = 'k1'"), root, "h", "2026-03-14")
    assert sorted((r["rowkey"], r["run_day"]) for r in history.read_history(spark, root, "h").collect()) == [
        ("k1", "2026-03-14"), ("k1", "2026-03-15"), ("k2", "2026-03-15")]
    history.write_history(rows.limit(0), root, "h", "2026-03-15")
    serving.upsert(rows.limit(0), root, "v", "2026-03-15")
    assert [r["run_day"] for r in history.read_history(spark, root, "h").collect()] == ["2026-03-14"]
    assert {r["rowkey"]: r["x"] for r in serving.read_view(spark, root, "v").collect()} == {"k1": 15.0, "k2": 16.0}


def test_tables_outlive_the_catalog_entry(spark):
    root = new_workspace(spark, "reopen-test")
    rows = spark.createDataFrame([("k1", 1.0)], "rowkey string, x double")
    serving.upsert(rows, root, "v", "1")
    spark.sql(f"DROP TABLE {table_name(root, 'v')}")
    serving.upsert(rows.withColumn("rowkey", F.lit("k2")), root, "v", "2")
    assert sorted(r["rowkey"] for r in serving.read_view(spark, root, "v").collect()) == ["k1", "k2"]


def test_messages_that_span_lines_stay_whole(spark):
    root = new_workspace(spark, "multi-line")
    lines = spark.createDataFrame([('{\n "a": 1\r\n}', "2026-03-14"), ("", "2026-03-14"), ("{}", "2026-03-15")],
                                  archive.ARCHIVE_SCHEMA)
    archive.write_archive(lines, f"{root}/text")
    for read in (archive.read_archive(spark, f"{root}/text", layout="text"),
                 archive.land_archive_table(lines, root, "lines")):
        assert sorted(map(tuple, read.collect())) == sorted(map(tuple, lines.collect()))
