"""What each venue quoted last, at any moment: best prices over all venues, and what
an order meets that arrives late.

Quotes are carried forward in time. Each slice of a symbol's time is sorted on its
own, and what it inherits follows from one row for each slice before it, so a busy
symbol is spread over many tasks and no pair of quotes is ever compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arbline.config import BBO_A_TO_B, DEFAULTS
from arbline.functions.decoding import floor_div

c = F.col

SLICE_MS = 60_000
# How long a venue's quote counts for the best price.
HOLD_MS = 2000
DELAYS_MS = (0, 100, 500, 1000, 2000)


def latest_quotes(quotes: DataFrame, venues: list[str], moments: DataFrame | None = None) -> DataFrame:
    """For each moment, the latest quote of every venue at or before it: ``symbol, ts_ms`` and a
    struct ``at, bid_price, ask_price`` named after each venue, NULL if it has not quoted yet.

    ``quotes`` holds one quote per venue, symbol and millisecond. Moments are those of all
    quotes, or the distinct ``symbol, ts_ms`` of ``moments``.
    """
    fields = ["symbol", "ts_ms", "exchange", "bid_price", "ask_price"]
    rows = quotes.where(c("exchange").isin(venues)).select(*fields, F.lit(moments is None).alias("asked"))
    if moments is not None:
        none = [F.lit(None).cast(kind).alias(name) for name, kind in (("exchange", "string"), ("bid_price", "double"), ("ask_price", "double"))]
        rows = rows.unionByName(moments.select("symbol", "ts_ms", *none, F.lit(True).alias("asked")))
    quote = F.struct(c("ts_ms").alias("at"), "bid_price", "ask_price")
    at = rows.groupBy("symbol", "ts_ms").agg(F.bool_or("asked").alias("asked"), *[
        F.max(F.when(c("exchange") == venue, quote)).alias(venue) for venue in venues]) \
        .withColumn("slice", floor_div(c("ts_ms"), SLICE_MS))
    so_far = Window.partitionBy("symbol", "slice").orderBy("ts_ms").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("symbol").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    # The largest struct of a slice is its latest quote, as it begins with the time.
    slices = at.groupBy("symbol", "slice").agg(*[F.max(venue).alias(venue) for venue in venues]) \
        .select("symbol", "slice", *[F.last(venue, True).over(before).alias(f"{venue}_before") for venue in venues])
    held = at.select("symbol", "slice", "ts_ms", "asked", *[F.last(venue, True).over(so_far).alias(venue) for venue in venues])
    return held.where("asked").join(slices.hint("merge"), ["symbol", "slice"]).select(
        "symbol", "ts_ms", *[F.coalesce(venue, f"{venue}_before").alias(venue) for venue in venues])


def best_prices(quotes: DataFrame, venues: list[str], hold_ms: int = HOLD_MS) -> DataFrame:
    """The highest bid and the lowest ask at every moment a venue quotes, and who offers them.

    A quote holds until its venue's next one, but no longer than ``hold_ms``. Equal
    prices go to the alphabetically first venue.
    """
    venues = sorted(venues)
    holds = {venue: c("ts_ms") - c(venue)["at"] <= hold_ms for venue in venues}

    def offers(price: str, sign: int) -> Column:
        """Offers such that the least one is the best."""
        return F.array_min(F.array(*[F.when(holds[v] & (c(v)[price] > 0), F.struct((c(v)[price] * sign).alias("price"), F.lit(v).alias("exchange")))
                                     for v in venues]))

    best = latest_quotes(quotes, venues).select("symbol", "ts_ms", offers("bid_price", -1).alias("bid"), offers("ask_price", 1).alias("ask"),
                                                sum(F.coalesce(holds[v], F.lit(False)).cast("bigint") for v in venues).alias("venues"))
    return best.select("symbol", "ts_ms", (-c("bid.price")).alias("best_bid"), c("bid.exchange").alias("bid_exchange"),
                       c("ask.price").alias("best_ask"), c("ask.exchange").alias("ask_exchange"), "venues")


def delay_backtest(opportunities: DataFrame, quotes: DataFrame, delays_ms: tuple[int, ...] = DELAYS_MS,
                   venue_a: str = DEFAULTS.venue_a, venue_b: str = DEFAULTS.venue_b) -> DataFrame:
    """Per symbol and delay, what best-quote opportunities promised and what they earn at
    the prices that an order meets so much later.

    ``opportunities`` is read twice, so pass a table that is already computed.
    """
    seen = opportunities.select("symbol", "direction", "trade_qty", "profit_usdt", "b_ts_ms", "k_ts_ms",
                                F.explode(F.array(*[F.lit(d).cast("bigint") for d in delays_ms])).alias("delay_ms")) \
        .withColumn("ts_ms", F.try_add(F.greatest("b_ts_ms", "k_ts_ms"), c("delay_ms")))
    met = seen.join(latest_quotes(quotes, [venue_a, venue_b], seen.select("symbol", "ts_ms").distinct()).hint("merge"), ["symbol", "ts_ms"])
    a, b = c(venue_a), c(venue_b)
    gain = F.when(c("direction") == BBO_A_TO_B, b["bid_price"] - a["ask_price"]).otherwise(a["bid_price"] - b["ask_price"])
    met = met.withColumn("delayed", F.coalesce(c("trade_qty") * gain, F.lit(0.0)))
    total = lambda name: F.round(F.coalesce(F.sum(name), F.lit(0.0)), 6)
    return met.groupBy("symbol", "delay_ms").agg(
        F.count(F.lit(1)).alias("opportunities"),
        F.count_if((a["at"] != c("b_ts_ms")) | (b["at"] != c("k_ts_ms"))).alias("requoted"),
        F.count_if(c("delayed") > 0).alias("still_profitable"),
        total("profit_usdt").alias("promised_profit_usdt"), total("delayed").alias("delayed_profit_usdt"))
