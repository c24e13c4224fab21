"""Score aligned best quotes for cross-venue arbitrage.

Two scorings exist and both are kept as they are:

* gross (daily batch): direction by return, no fees, keep positive return;
* fee-aware (live): profit net of fees chooses ``profit_usdt``, while the
  direction, return and volume follow the larger *gross* return. The two can
  disagree; ``mislabeled`` finds those rows.

Every direction choice is "A->B if strictly greater, otherwise B->A", so ties
and NULL comparisons go to B->A. ``least`` skips a NULL size, so a missing size
means the other venue's size. Divisions by zero give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbline.config import BBO_A_TO_B, BBO_B_TO_A, DEFAULTS
from arbline.functions.timetext import millis_text, row_key, second_row_key, second_text

c = F.col


def _gross_return(bid: Column, ask: Column) -> Column:
    return F.try_divide(bid - ask, ask)


def score_gross(pairs: DataFrame) -> DataFrame:
    """Gross best-quote arbitrage on same-second pairs; keeps ``roi_pct > 0``.

    ``roi = (sell bid - buy ask) / buy ask``, ``roi_pct = roi * 100``,
    ``trade_qty = least(buy ask size, sell bid size)`` and
    ``profit_usdt = trade_qty * (sell_price - buy_price)``.
    """
    roi_ab = _gross_return(c("k_bid"), c("b_ask"))
    roi_ba = _gross_return(c("b_bid"), c("k_ask"))
    a_to_b = roi_ab > roi_ba
    buy_price = F.when(a_to_b, c("b_ask")).otherwise(c("k_ask"))
    sell_price = F.when(a_to_b, c("k_bid")).otherwise(c("b_bid"))
    trade_qty = F.when(a_to_b, F.least(c("b_ask_qty"), c("k_bid_qty"))) \
        .otherwise(F.least(c("k_ask_qty"), c("b_bid_qty")))
    scored = pairs.select(
        second_row_key(c("symbol"), c("time_sec")).alias("rowkey"),
        second_text(c("time_sec")).alias("readable_time"),
        "symbol", "time_sec", "b_ts_ms", "k_ts_ms",
        F.when(a_to_b, F.lit(BBO_A_TO_B)).otherwise(F.lit(BBO_B_TO_A)).alias("direction"),
        buy_price.alias("buy_price"), sell_price.alias("sell_price"),
        trade_qty.alias("trade_qty"),
        (F.when(a_to_b, roi_ab).otherwise(roi_ba) * 100).alias("roi_pct"),
    )
    return scored.withColumn("profit_usdt", c("trade_qty") * (c("sell_price") - c("buy_price"))) \
        .where(c("roi_pct") > 0) \
        .select("rowkey", "readable_time", "symbol", "time_sec", "b_ts_ms", "k_ts_ms", "direction",
                "buy_price", "sell_price", "trade_qty", "profit_usdt", "roi_pct")


def signal_terms(pairs: DataFrame, fee: float = DEFAULTS.fee) -> DataFrame:
    """Both directions' volume, net profit and gross return on interval pairs."""
    return pairs.select(
        "*",
        F.least(c("b_ask_qty"), c("k_bid_qty")).alias("_vol_ab"),
        F.least(c("k_ask_qty"), c("b_bid_qty")).alias("_vol_ba"),
    ).select(
        "*",
        (c("_vol_ab") * (c("k_bid") * (1 - fee) - c("b_ask") * (1 + fee))).alias("_profit_ab"),
        (c("_vol_ba") * (c("b_bid") * (1 - fee) - c("k_ask") * (1 + fee))).alias("_profit_ba"),
        (F.try_divide(c("k_bid") - c("b_ask"), c("b_ask")) * 100).alias("_roi_ab"),
        (F.try_divide(c("b_bid") - c("k_ask"), c("k_ask")) * 100).alias("_roi_ba"),
    )


SIGNAL_COLUMNS = ["rowkey", "readable_time", "symbol", "b_ts_ms", "k_ts_ms", "direction",
                  "exec_volume", "profit_usdt", "roi_pct"]


def score_signals(pairs: DataFrame, fee: float = DEFAULTS.fee,
                  keep_profit_direction: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fee-aware signals on interval pairs; keeps ``profit_usdt > 0``.

    ``profit = volume * (sell bid * (1 - fee) - buy ask * (1 + fee))`` per
    direction; ``profit_usdt`` is the larger one. ``direction``, ``roi_pct``
    (gross, in percent) and ``exec_volume`` follow the larger gross return.
    ``rowkey`` is ``symbol|venue-A quote ms`` and ``readable_time`` the venue A
    quote time with its milliseconds.
    """
    terms = signal_terms(pairs, fee)
    by_roi = c("_roi_ab") > c("_roi_ba")
    by_profit = c("_profit_ab") > c("_profit_ba")
    out = terms.select(
        row_key(c("symbol"), c("b_ts_ms")).alias("rowkey"),
        millis_text(c("b_ts_ms")).alias("readable_time"),
        "symbol", "b_ts_ms", "k_ts_ms",
        F.when(by_roi, F.lit(BBO_A_TO_B)).otherwise(F.lit(BBO_B_TO_A)).alias("direction"),
        F.when(by_roi, c("_vol_ab")).otherwise(c("_vol_ba")).alias("exec_volume"),
        F.when(by_profit, c("_profit_ab")).otherwise(c("_profit_ba")).alias("profit_usdt"),
        F.when(by_roi, c("_roi_ab")).otherwise(c("_roi_ba")).alias("roi_pct"),
        F.when(by_profit, F.lit(BBO_A_TO_B)).otherwise(F.lit(BBO_B_TO_A)).alias("profit_direction"),
        *keep,
    ).where(c("profit_usdt") > 0)
    return out if keep_profit_direction else out.select(*SIGNAL_COLUMNS, *keep)


def mislabeled(signals_with_profit_direction: DataFrame) -> DataFrame:
    """Signals whose reported profit belongs to the other direction than
    their label (possible when a venue's own bid is above its ask)."""
    return signals_with_profit_direction.where(c("profit_direction") != c("direction"))
