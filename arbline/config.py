"""Business parameters shared by batch and streaming jobs.

Every value is a keyword default of the functions that use it; this module only
gives them one place and a name.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Defaults:
    # Quote currency spent per depth round trip (USDT).
    budget: float = 500.0
    # Fee charged per leg, as a fraction of notional.
    fee: float = 0.0
    # Stream join tolerance between the two venues' quotes, in milliseconds.
    tolerance_ms: int = 2000
    # Watermark delay on quote ingestion time for the live job.
    watermark: str = "20 seconds"
    # Confirmation horizon in seconds after an opportunity, inclusive.
    horizon_s: int = 20
    # A book walk stops once the amount left is at or below this.
    fill_epsilon: float = 1e-12
    # The venue pair compared: buy/sell labels follow this order.
    venue_a: str = "binance"
    venue_b: str = "kraken"
    # Rows returned by the serving readers.
    serving_limit: int = 5


DEFAULTS = Defaults()

# Direction labels. Best-quote jobs write them without spaces, depth jobs with.
BBO_A_TO_B = "Binance->Kraken"
BBO_B_TO_A = "Kraken->Binance"
DEPTH_A_TO_B = "Binance -> Kraken"
DEPTH_B_TO_A = "Kraken -> Binance"

# Archive kinds and the event_type each carries.
KIND_QUOTE = "bbo"
KIND_BOOK = "depth"
KIND_TRADE = "trade"

# History tables and serving views written by the daily and live jobs.
HISTORY_BBO = "arbitrage_bbo_batch"
HISTORY_DEPTH = "arbitrage_depth_batch"
HISTORY_CONFIRMED = "arbitrage_trades_confirmed_batch"
VIEW_BBO = "arbitrage_results"
VIEW_DEPTH = "arbitrage_depth_results"
VIEW_CONFIRMED = "arbitrage_trade_confirmed"
VIEW_LIVE = "arbitrage_bbo_signals"
