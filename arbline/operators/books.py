"""Price fixed-size trades through order books and find depth arbitrage.

A round trip spends the budget through one venue's asks and sells the base
bought through the other venue's bids. Thin asks reduce the spend; thin bids
leave base unsold, which earns nothing while its cost is still charged.

The buy walk depends only on the book, so it runs once per book before the
books are paired; the sell walks depend on the other venue's fill and run once
per pair. All walks are JVM-side array folds (``functions.bookwalk``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbline.config import DEFAULTS, DEPTH_A_TO_B, DEPTH_B_TO_A
from arbline.functions.bookwalk import PROFIT_TIE, best_size, buy_fill, sell_fill
from arbline.functions.decoding import compute_once
from arbline.functions.timetext import second_row_key, second_text
from arbline.operators.align import book_pairs

c = F.col

DEPTH_COLUMNS = ["rowkey", "readable_time", "symbol", "time_sec", "direction", "buy_exchange",
                 "sell_exchange", "cost_used_usdt", "base_qty", "vwap_buy", "vwap_sell",
                 "levels_buy", "levels_sell", "roi_depth_500_pct", "profit_depth_500_usdt",
                 "unsold_base_qty"]


def with_buy_fill(books: DataFrame, budget: float | Column = DEFAULTS.budget) -> DataFrame:
    """Add ``fill``: the result of spending ``budget`` through the book's asks."""
    return books.withColumn("fill", buy_fill(c("asks"), budget))


def buy_fills(books: DataFrame, budget: float = DEFAULTS.budget) -> DataFrame:
    """One row per book: ``base_qty, vwap_buy, cost_used, levels_buy``."""
    return with_buy_fill(books, budget).select(
        "exchange", "symbol", "time_sec", "fill.base_qty", "fill.vwap_buy", "fill.cost_used",
        "fill.levels_buy")


def round_trips(books: DataFrame, budget: float = DEFAULTS.budget) -> DataFrame:
    """Buy ``budget`` through a book's asks and sell it straight back through
    the same book's bids: what crossing the spread costs at that size."""
    filled = compute_once(with_buy_fill(books, budget), ["exchange", "symbol", "time_sec", "bids", "fill"],
                          {"sell": sell_fill(c("bids"), c("fill.base_qty"))})
    return filled.select(
        "exchange", "symbol", "time_sec", c("fill.cost_used").alias("cost_used"),
        c("fill.base_qty").alias("base_qty"), c("sell.revenue").alias("revenue"),
        c("sell.vwap_sell").alias("vwap_sell"), c("sell.levels_sell").alias("levels_sell"),
        (c("fill.base_qty") - c("sell.sold")).alias("unsold_qty"),
        (c("fill.cost_used") - c("sell.revenue")).alias("round_trip_cost"))


def score_depth(pairs: DataFrame, fee: float = DEFAULTS.fee,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Both round trips of each book pair; the better one if it profits.

    ``pairs`` carries ``b_fill``/``k_fill`` (buy fills at the budget) and
    ``b_bids``/``k_bids``. ``profit = sell revenue * (1 - fee) - buy cost *
    (1 + fee)`` per direction; A->B only when strictly larger. ``roi`` is
    ``profit / cost_used * 100`` (NULL when nothing was spent). Keeps
    ``profit > 0``.
    """
    walked = compute_once(pairs, ["symbol", "time_sec", "b_fill", "k_fill", *keep], {
        "k_sell": sell_fill(c("k_bids"), c("b_fill.base_qty")),
        "b_sell": sell_fill(c("b_bids"), c("k_fill.base_qty")),
    })
    profit_ab = c("k_sell.revenue") * (1 - fee) - c("b_fill.cost_used") * (1 + fee)
    profit_ba = c("b_sell.revenue") * (1 - fee) - c("k_fill.cost_used") * (1 + fee)
    scored = walked.select("*", profit_ab.alias("_p_ab"), profit_ba.alias("_p_ba"))
    a_to_b = c("_p_ab") > c("_p_ba")

    def pick(ab: str, ba: str) -> Column:
        return F.when(a_to_b, c(ab)).otherwise(c(ba))

    profit = pick("_p_ab", "_p_ba")
    cost = pick("b_fill.cost_used", "k_fill.cost_used")
    out = scored.select(
        second_row_key(c("symbol"), c("time_sec")).alias("rowkey"),
        second_text(c("time_sec")).alias("readable_time"),
        "symbol", "time_sec",
        F.when(a_to_b, F.lit(DEPTH_A_TO_B)).otherwise(F.lit(DEPTH_B_TO_A)).alias("direction"),
        F.when(a_to_b, F.lit(DEFAULTS.venue_a)).otherwise(F.lit(DEFAULTS.venue_b)).alias("buy_exchange"),
        F.when(a_to_b, F.lit(DEFAULTS.venue_b)).otherwise(F.lit(DEFAULTS.venue_a)).alias("sell_exchange"),
        cost.alias("cost_used_usdt"),
        pick("b_fill.base_qty", "k_fill.base_qty").alias("base_qty"),
        pick("b_fill.vwap_buy", "k_fill.vwap_buy").alias("vwap_buy"),
        pick("k_sell.vwap_sell", "b_sell.vwap_sell").alias("vwap_sell"),
        pick("b_fill.levels_buy", "k_fill.levels_buy").alias("levels_buy"),
        pick("k_sell.levels_sell", "b_sell.levels_sell").alias("levels_sell"),
        (F.try_divide(profit, cost) * 100).alias("roi_depth_500_pct"),
        profit.alias("profit_depth_500_usdt"),
        (pick("b_fill.base_qty", "k_fill.base_qty") - pick("k_sell.sold", "b_sell.sold")).alias("unsold_base_qty"),
        *keep,
    )
    return out.where(c("profit_depth_500_usdt") > 0)


def depth_opportunities(books: DataFrame, budget: float = DEFAULTS.budget,
                        fee: float = DEFAULTS.fee) -> DataFrame:
    """Depth arbitrage from deduplicated books (one per venue, symbol and second)."""
    pairs = book_pairs(with_buy_fill(books, budget), extra=("fill",))
    return score_depth(pairs, fee).select(*DEPTH_COLUMNS)


def budget_ladder(pairs: DataFrame, budgets: list[float], fee: float = DEFAULTS.fee) -> DataFrame:
    """Depth arbitrage of each book pair at several budgets.

    The pairs are formed once; each is then priced at every budget, so the
    books are shuffled once whatever the number of budgets.
    """
    laddered = pairs.select("*", F.explode(F.array(*[F.lit(float(b)) for b in budgets])).alias("budget_usdt"))
    laddered = compute_once(laddered, ["symbol", "time_sec", "b_bids", "k_bids", "budget_usdt"], {
        "b_fill": buy_fill(c("b_asks"), c("budget_usdt")),
        "k_fill": buy_fill(c("k_asks"), c("budget_usdt")),
    })
    scored = score_depth(laddered, fee, keep=("budget_usdt",))
    return scored.select("symbol", "time_sec", "budget_usdt", "direction", "cost_used_usdt", "base_qty",
                         "unsold_base_qty", c("profit_depth_500_usdt").alias("profit_usdt"),
                         c("roi_depth_500_pct").alias("roi_pct"))


def best_trade_sizes(pairs: DataFrame) -> DataFrame:
    """For each book pair, the size and direction that earn most, without a budget or fees.

    Pairs that earn nothing at any size give no row.
    """
    sized = compute_once(pairs, ["symbol", "time_sec"], {"ab": best_size(c("b_asks"), c("k_bids")),
                                                         "ba": best_size(c("k_asks"), c("b_bids"))})
    a_to_b = c("ab.profit") > c("ba.profit")
    best = sized.select("symbol", "time_sec", F.when(a_to_b, DEPTH_A_TO_B).otherwise(DEPTH_B_TO_A).alias("direction"),
                        F.when(a_to_b, c("ab")).otherwise(c("ba")).alias("best"))
    return best.where(c("best.profit") > PROFIT_TIE).select(
        "symbol", "time_sec", "direction", c("best.qty").alias("best_qty"), c("best.cost").alias("cost_usdt"),
        c("best.revenue").alias("revenue_usdt"), c("best.profit").alias("profit_usdt"),
        (c("best.profit") / c("best.cost") * 100).alias("roi_pct"))
