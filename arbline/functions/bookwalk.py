"""Walking an order book level by level, as JVM-side array folds.

Both walks visit levels in stored order (never sorted), skip a level that is
NULL or has a missing or non-positive price or size (and do not count it), and
stop once the amount left is at or below the fill epsilon. A partly used level
counts as one level. A NULL or empty side fills nothing.

``aggregate`` cannot exit early, so each step is guarded by the amount left;
the fold stays inside the JVM instead of crossing into a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arbline.config import DEFAULTS
from arbline.functions.decoding import LEVEL_SCHEMA


def _levels(side: Column) -> Column:
    return F.coalesce(side, F.array().cast(LEVEL_SCHEMA))


def _usable(level: Column, left: Column, epsilon: float) -> Column:
    return (left > F.lit(epsilon)) & level.isNotNull() \
        & (level["price"] > 0) & (level["qty"] > 0)


def buy_fill(asks: Column, budget: Column | float = DEFAULTS.budget,
             epsilon: float = DEFAULTS.fill_epsilon) -> Column:
    """Spend ``budget`` of quote currency through ``asks``.

    Per level: ``take = min(price * qty, left)``; ``cost_used += take``;
    ``base_qty += take / price``; ``left -= take``. Returns a struct
    ``base_qty, vwap_buy, cost_used, levels_buy, unfilled`` where ``vwap_buy``
    is ``cost_used / base_qty`` or 0 when nothing was bought, and ``unfilled``
    says that the asks ran out before the budget did.
    """
    budget_col = budget if isinstance(budget, Column) else F.lit(float(budget))
    start = F.struct(budget_col.cast("double").alias("left"), F.lit(0.0).alias("cost"),
                     F.lit(0.0).alias("base"), F.lit(0).cast("long").alias("levels"))

    def step(acc: Column, level: Column) -> Column:
        take = F.least(level["price"] * level["qty"], acc["left"])
        return F.when(_usable(level, acc["left"], epsilon), F.struct(
            (acc["left"] - take).alias("left"),
            (acc["cost"] + take).alias("cost"),
            (acc["base"] + take / level["price"]).alias("base"),
            (acc["levels"] + 1).alias("levels"),
        )).otherwise(acc)

    def finish(acc: Column) -> Column:
        return F.struct(
            acc["base"].alias("base_qty"),
            F.when(acc["base"] > 0, acc["cost"] / acc["base"]).otherwise(F.lit(0.0)).alias("vwap_buy"),
            acc["cost"].alias("cost_used"),
            acc["levels"].alias("levels_buy"),
            (acc["left"] > F.lit(epsilon)).alias("unfilled"),
        )

    return F.aggregate(_levels(asks), start, step, finish)


def sell_fill(bids: Column, base_qty: Column,
              epsilon: float = DEFAULTS.fill_epsilon) -> Column:
    """Sell ``base_qty`` of the base asset through ``bids``.

    Per level: ``take = min(qty, left)``; ``revenue += take * price``;
    ``sold += take``; ``left -= take``. Returns a struct
    ``revenue, vwap_sell, levels_sell, sold`` where ``vwap_sell`` is
    ``revenue / sold`` or 0 when nothing was sold.
    """
    start = F.struct(F.coalesce(base_qty.cast("double"), F.lit(0.0)).alias("left"),
                     F.lit(0.0).alias("revenue"), F.lit(0.0).alias("sold"),
                     F.lit(0).cast("long").alias("levels"))

    def step(acc: Column, level: Column) -> Column:
        take = F.least(level["qty"], acc["left"])
        return F.when(_usable(level, acc["left"], epsilon), F.struct(
            (acc["left"] - take).alias("left"),
            (acc["revenue"] + take * level["price"]).alias("revenue"),
            (acc["sold"] + take).alias("sold"),
            (acc["levels"] + 1).alias("levels"),
        )).otherwise(acc)

    def finish(acc: Column) -> Column:
        return F.struct(
            acc["revenue"].alias("revenue"),
            F.when(acc["sold"] > 0, acc["revenue"] / acc["sold"]).otherwise(F.lit(0.0)).alias("vwap_sell"),
            acc["levels"].alias("levels_sell"),
            acc["sold"].alias("sold"),
        )

    return F.aggregate(_levels(bids), start, step, finish)


# Profits this close count as equal, in quote currency.
PROFIT_TIE = 1e-6


def best_size(asks: Column, bids: Column) -> Column:
    """The size that earns most when bought through ``asks`` and sold through ``bids``.

    Both sides are walked together, in stored order and over usable levels: each step
    trades until either level ends, so profit is known at every size where its slope
    can change. Sizes whose profits tie count as equal, and the smallest wins. Returns a struct
    ``qty, cost, revenue, profit``, all zero if a side has no usable level.
    """
    usable = lambda side: F.filter(_levels(side), lambda level: level.isNotNull() & (level["price"] > 0) & (level["qty"] > 0))
    books = F.struct(usable(asks).alias("asks"), usable(bids).alias("bids"))
    at = lambda side, place: F.get(side, place)["qty"]

    def walk(book: Column, goal: Column) -> Column:
        """The first size that earns the goal; with a goal out of reach, the best size seen."""
        start = F.struct(F.lit(0).alias("i"), F.lit(0).alias("j"), at(book["asks"], F.lit(0)).alias("ask_left"),
                         at(book["bids"], F.lit(0)).alias("bid_left"), F.lit(0.0).alias("qty"), F.lit(0.0).alias("cost"),
                         F.lit(0.0).alias("revenue"), F.struct(*[F.lit(0.0).alias(x) for x in ("qty", "cost", "revenue", "profit")]).alias("best"))

        def step(acc: Column, _: Column) -> Column:
            take = F.least(acc["ask_left"], acc["bid_left"])
            ask_ends, bid_ends = acc["ask_left"] == take, acc["bid_left"] == take
            qty = acc["qty"] + take
            cost = acc["cost"] + take * F.get(book["asks"], acc["i"])["price"]
            revenue = acc["revenue"] + take * F.get(book["bids"], acc["j"])["price"]
            better = (acc["best"]["profit"] < goal) & (revenue - cost > acc["best"]["profit"])
            found = F.struct(qty.alias("qty"), cost.alias("cost"), revenue.alias("revenue"), (revenue - cost).alias("profit"))
            return F.when(acc["ask_left"].isNotNull() & acc["bid_left"].isNotNull(), F.struct(
                (acc["i"] + ask_ends.cast("int")).alias("i"), (acc["j"] + bid_ends.cast("int")).alias("j"),
                F.when(ask_ends, at(book["asks"], acc["i"] + 1)).otherwise(acc["ask_left"] - take).alias("ask_left"),
                F.when(bid_ends, at(book["bids"], acc["j"] + 1)).otherwise(acc["bid_left"] - take).alias("bid_left"),
                qty.alias("qty"), cost.alias("cost"), revenue.alias("revenue"),
                F.when(better, found).otherwise(acc["best"]).alias("best"))).otherwise(acc)

        steps = F.sequence(F.lit(1), F.greatest(F.size(book["asks"]) + F.size(book["bids"]), F.lit(1)))
        return F.aggregate(steps, start, step, lambda acc: acc["best"])

    most = F.transform(F.array(books), lambda book: F.struct(book.alias("book"), walk(book, F.lit(float("inf")))["profit"].alias("most")))
    return F.get(F.transform(most, lambda x: walk(x["book"], x["most"] - PROFIT_TIE)), 0)
