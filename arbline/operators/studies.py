"""Studies of past markets: how long opportunities last, which venue leads, what
size costs, and what promised profits were worth at traded prices or with limited funds."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arbline.config import DEFAULTS
from arbline.functions.decoding import compute_once, floor_div, touched_bins
from arbline.functions.timetext import utc_day, utc_hour_start
from arbline.operators import trades
from arbline.operators.books import with_buy_fill

c = F.col

# Milliseconds of quotes that one window sorts when looking for moves.
MOVE_SLICE_MS = 60_000


def _merge_runs(runs: DataFrame, gap_s: int, within: list[str]) -> DataFrame:
    """Merge runs of seconds whose distance is at most ``gap_s``, per ``within``."""
    order = Window.partitionBy(*within).orderBy("start_sec")
    starts = F.coalesce(c("start_sec") - F.lag("end_sec").over(order) > gap_s, F.lit(True))
    numbered = runs.withColumn("starts", starts.cast("long")).withColumn("run", F.sum("starts").over(order))
    return numbered.groupBy(*within, "run").agg(
        F.min("start_sec").alias("start_sec"), F.max("end_sec").alias("end_sec"),
        F.sum("active_seconds").alias("active_seconds"), F.sum("opportunities").alias("opportunities"),
        F.max("best_roi_pct").alias("best_roi_pct"), F.max("best_profit_usdt").alias("best_profit_usdt")).drop("run")


def opportunity_episodes(opportunities: DataFrame, gap_s: int = 2) -> DataFrame:
    """Longest runs of opportunity seconds of a symbol and direction in which
    each second is at most ``gap_s`` after the one before.

    Seconds are merged within each hour first, so that a long history of one
    symbol is never sorted as a whole; only the hours' runs are merged again.
    """
    market = ["symbol", "direction"]
    seconds = opportunities.groupBy(*market, "time_sec").agg(
        F.count(F.lit(1)).alias("opportunities"), F.max("roi_pct").alias("best_roi_pct"),
        F.max("profit_usdt").alias("best_profit_usdt"))
    runs = seconds.select(*market, floor_div(c("time_sec"), 3600).alias("hour"), c("time_sec").alias("start_sec"),
                          c("time_sec").alias("end_sec"), F.lit(1).cast("long").alias("active_seconds"),
                          "opportunities", "best_roi_pct", "best_profit_usdt")
    episodes = _merge_runs(_merge_runs(runs, gap_s, [*market, "hour"]), gap_s, market)
    return episodes.select(*market, "start_sec", "end_sec", (c("end_sec") - c("start_sec") + 1).alias("duration_sec"),
                           "active_seconds", "opportunities", "best_roi_pct", "best_profit_usdt")


def price_moves(quotes: DataFrame) -> DataFrame:
    """Quotes whose mid price differs from that of the same venue's and symbol's
    quote before: ``exchange, symbol, ts_ms, up``.

    ``quotes`` holds one quote per venue, symbol and millisecond. Each slice of
    time is sorted on its own, and its first quote is compared with the last
    one of the slice before, so a busy symbol is spread over many tasks.
    """
    market = ["exchange", "symbol"]
    mids = quotes.select(*market, "ts_ms", floor_div(c("ts_ms"), MOVE_SLICE_MS).alias("slice"),
                         ((c("bid_price") + c("ask_price")) / 2).alias("mid"))
    last = mids.groupBy(*market, "slice").agg(F.max_by("mid", "ts_ms").alias("last"))
    before = last.select(*market, "slice", F.lag("last").over(Window.partitionBy(*market).orderBy("slice")).alias("last"))
    own = F.lag("mid").over(Window.partitionBy(*market, "slice").orderBy("ts_ms"))
    compared = mids.withColumn("own", own).join(before.hint("merge"), [*market, "slice"]) \
        .withColumn("previous", F.coalesce("own", "last"))
    return compared.where(c("mid") != c("previous")).select(*market, "ts_ms", (c("mid") > c("previous")).alias("up"))


def venue_lead_lag(quotes: DataFrame, tolerance_ms: int = DEFAULTS.tolerance_ms, venue_a: str = DEFAULTS.venue_a,
                   venue_b: str = DEFAULTS.venue_b) -> DataFrame:
    """Per symbol and hour, which venue moves first when both move the same way
    within the tolerance; every combination of such moves counts."""
    moves = price_moves(quotes)
    a = moves.where(c("exchange") == venue_a).select(
        "symbol", "up", c("ts_ms").alias("a_ms"), F.explode(touched_bins(c("ts_ms"), tolerance_ms)).alias("bin"))
    b = moves.where(c("exchange") == venue_b).select(
        "symbol", "up", c("ts_ms").alias("b_ms"), floor_div(c("ts_ms"), 2 * tolerance_ms).alias("bin"))
    lead = c("b_ms") - c("a_ms")
    pairs = a.join(b.hint("merge"), ["symbol", "up", "bin"]).where(F.abs(lead) <= tolerance_ms)
    a_first, b_first = c(f"{venue_a}_first"), c(f"{venue_b}_first")
    return pairs.groupBy("symbol", utc_hour_start(floor_div(F.least("a_ms", "b_ms"), 1000)).alias("hour")).agg(
        F.count_if(lead > 0).alias(f"{venue_a}_first"), F.count_if(lead < 0).alias(f"{venue_b}_first"),
        F.count_if(lead == 0).alias("same_time"), F.avg(lead).alias("mean_lead_ms")) \
        .withColumn("leader", F.when(a_first > b_first, venue_a).when(a_first < b_first, venue_b).otherwise("none"))


def _best_ask(asks: Column) -> Column:
    usable = F.filter(asks, lambda level: (level["price"] > 0) & (level["qty"] > 0))
    return F.array_min(F.transform(usable, lambda level: level["price"]))


def depth_slippage(books: DataFrame, budget: float = DEFAULTS.budget) -> DataFrame:
    """Per venue, symbol and hour, how far the average price of spending
    ``budget`` lies above the best ask, in per cent; each book weighs the same."""
    market = ["exchange", "symbol", "time_sec"]
    books = books.where(c("symbol").isNotNull() & c("time_sec").isNotNull())
    priced = compute_once(with_buy_fill(books, budget), market, {"fill": c("fill"), "best_ask": _best_ask(c("asks"))})
    slippage = (c("fill.vwap_buy") - c("best_ask")) / c("best_ask") * 100
    return priced.where(c("fill.base_qty") > 0) \
        .groupBy("exchange", "symbol", utc_hour_start(c("time_sec")).alias("hour")).agg(
            F.count(F.lit(1)).alias("books"), F.count_if(c("fill.unfilled")).alias("unfilled_books"),
            F.round(F.greatest(F.avg(slippage), F.lit(0.0)), 6).alias("mean_slippage_pct"))


def depth_backtest(opportunities: DataFrame, trade_rows: DataFrame, horizon_s: int = DEFAULTS.horizon_s) -> DataFrame:
    """Per day and symbol, the profit that order books promised and the profit
    at the average prices traded on both legs in the seconds that followed.

    Only opportunities with trades on both legs are tested. ``opportunities``
    feeds several joins, so pass a table that is already computed.
    """
    bars = trades.trade_bars(trade_rows.where((c("price") > 0) & (c("qty") > 0)))
    legs = trades.leg_totals(opportunities, bars, horizon_s)
    buy, sell = (F.try_divide(c(f"{leg}_notional"), c(f"{leg}_trade_qty")) for leg in ("buy", "sell"))
    tested = (c("buy_bars") > 0) & (c("sell_bars") > 0)
    traded = (c("base_qty") - c("unsold_base_qty")) * sell - c("base_qty") * buy
    total = lambda profit: F.coalesce(F.sum(F.when(tested, profit)), F.lit(0.0))
    return legs.groupBy(utc_day(c("time_sec")).alias("day"), "symbol").agg(
        F.count(F.lit(1)).alias("opportunities"), F.count_if(tested).alias("tested"),
        total(c("profit_depth_500_usdt")).alias("promised_profit_usdt"),
        F.round(total(traded), 6).alias("traded_profit_usdt"))


# Funds that each venue starts with, in quote currency and in coins of the same worth.
START_FUNDS = 1000.0
# A shortfall under this share of an amount is rounding.
SHORTFALL = 1e-6


class Funds:
    """Cash and coins of one symbol on both venues while its opportunities are replayed."""

    def __init__(self, symbol: str, price: float, venues: tuple[str, str], funds: float) -> None:
        self.symbol, self.cash, self.coins = symbol, dict.fromkeys(venues, funds), dict.fromkeys(venues, funds / price)
        self.seen = self.traded = 0
        self.profit, self.first_skipped = 0.0, None

    def offer(self, second: int, buy: str, sell: str, cost: float, bought: float, unsold: float, profit: float) -> None:
        self.seen += 1
        sold = bought - unsold
        if self.cash[buy] < cost * (1 - SHORTFALL) or self.coins[sell] < sold * (1 - SHORTFALL):
            self.first_skipped = second if self.first_skipped is None else self.first_skipped
            return
        self.traded += 1
        self.profit += profit
        self.cash[buy] -= cost
        self.coins[buy] += bought
        self.coins[sell] -= sold
        self.cash[sell] += cost + profit

    def row(self) -> tuple:
        held = [round(side[venue], digits) for venue in self.cash for side, digits in ((self.cash, 6), (self.coins, 8))]
        return self.symbol, self.seen, self.traded, self.profit, self.first_skipped, *held


def inventory_backtest(opportunities: DataFrame, funds: float = START_FUNDS, venue_a: str = DEFAULTS.venue_a,
                       venue_b: str = DEFAULTS.venue_b) -> DataFrame:
    """Per symbol, how many depth opportunities can be traded, in time order, before a venue
    runs out of cash or coins, and what they earn.

    What can be traded depends on every trade before, so a symbol is replayed by one
    task, row by row; it holds nothing but the balances.
    """
    columns = ["symbol", "time_sec", "buy_exchange", "sell_exchange", "cost_used_usdt", "base_qty", "unsold_base_qty",
               "profit_depth_500_usdt", "vwap_buy"]
    schema = ["symbol string", "opportunities bigint", "traded bigint", "profit_usdt double", "first_skipped_sec bigint"] \
        + [f"{venue}_{side} double" for venue in (venue_a, venue_b) for side in ("usdt", "base")]
    names, kinds = zip(*[column.split() for column in schema])
    types = [{"string": pa.string(), "bigint": pa.int64(), "double": pa.float64()}[kind] for kind in kinds]

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, done = None, []
        for batch in batches:
            for symbol, *offer, price in zip(*[column.to_pylist() for column in batch.columns]):
                if held is None or held.symbol != symbol:
                    done += [held.row()] if held else []
                    held = Funds(symbol, price, (venue_a, venue_b), funds)
                held.offer(*offer)
        done += [held.row()] if held else []
        yield pa.record_batch([pa.array(values, kind) for values, kind in zip(zip(*done) if done else [[]] * len(types), types)], list(names))

    return opportunities.select(*columns).repartition("symbol").sortWithinPartitions("symbol", "time_sec") \
        .mapInArrow(replay, ", ".join(schema))
