"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each constant is one self-contained query over views named like the input
tables (``quote_lines``, ``book_lines``, ``trade_lines``, ``venue_trades``,
``markets``). The tests run them in DuckDB and compare with the Spark queries
of the same name. They restate the decoding and pricing rules independently of
the Spark code: DuckDB's own JSON reader and typing decide what a line holds.
"""

from __future__ import annotations

DECIMAL_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _text(field: str) -> str:
    return f"CASE WHEN json_type(line, '$.{field}') = 'VARCHAR' THEN json_extract_string(line, '$.{field}') END"


def _num_at(doc: str, path: str) -> str:
    raw = (f"CASE WHEN json_type({doc}, '{path}') IN ('DOUBLE', 'UBIGINT', 'BIGINT') "
           f"THEN TRY_CAST(json_extract_string({doc}, '{path}') AS DOUBLE) "
           f"WHEN json_type({doc}, '{path}') = 'VARCHAR' "
           f"AND regexp_full_match(json_extract_string({doc}, '{path}'), '{DECIMAL_RE}') "
           f"THEN TRY_CAST(json_extract_string({doc}, '{path}') AS DOUBLE) END")
    return f"CASE WHEN isfinite({raw}) THEN {raw} END"


def _num(field: str) -> str:
    return _num_at("line", f"$.{field}")


_TS = ("CASE WHEN json_type(line, '$.ts_ingest_ms') IN ('UBIGINT', 'BIGINT') "
       "THEN TRY_CAST(json_extract_string(line, '$.ts_ingest_ms') AS BIGINT) "
       "WHEN json_type(line, '$.ts_ingest_ms') = 'VARCHAR' "
       "AND regexp_full_match(json_extract_string(line, '$.ts_ingest_ms'), '[0-9]+') "
       "THEN TRY_CAST(json_extract_string(line, '$.ts_ingest_ms') AS BIGINT) END")


def _floor_div(expr: str, n: int) -> str:
    return f"(({expr}) - ((({expr}) % {n}) + {n}) % {n}) // {n}"


def _objects(table: str) -> str:
    return (f"SELECT line, dt FROM {table} "
            f"WHERE (CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT'")


def _envelope() -> str:
    return (f"{_text('exchange')} AS exchange, {_text('symbol')} AS symbol, "
            f"{_TS} AS ts_ms, {_floor_div(_TS, 1000)} AS time_sec")


def _second_text(seconds: str) -> str:
    return f"strftime(make_timestamp(({seconds}) * 1000000), '%Y-%m-%d %H:%M:%S')"


def _millis_text(ms: str) -> str:
    return (f"{_second_text(_floor_div(ms, 1000))} || CASE WHEN ({ms}) % 1000 = 0 THEN '' "
            f"ELSE '.' || rtrim(lpad(CAST(({ms}) % 1000 AS VARCHAR), 3, '0'), '0') END")


# Typed quotes: one row per line that is a JSON object.
DECODE_QUOTES = f"""
WITH o AS ({_objects('quote_lines')})
SELECT {_envelope()},
       {_num('bid_price')} AS bid_price, {_num('bid_qty')} AS bid_qty,
       {_num('ask_price')} AS ask_price, {_num('ask_qty')} AS ask_qty,
       {_text('ingest_id')} AS ingest_id, dt
FROM o
"""

# Typed trades, no dedup and no NULL filter.
DECODE_TRADES = f"""
WITH o AS ({_objects('trade_lines')})
SELECT {_envelope()}, {_text('trade_id')} AS trade_id, {_num('price')} AS price, {_num('qty')} AS qty,
       {_text('side')} AS side, {_text('ingest_id')} AS ingest_id, dt
FROM o
"""

# One quote per venue, symbol and millisecond.
QUOTE_DEDUP = f"""
WITH d AS ({DECODE_QUOTES}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY exchange, symbol, ts_ms
      ORDER BY ingest_id NULLS LAST, bid_price NULLS LAST, bid_qty NULLS LAST,
               ask_price NULLS LAST, ask_qty NULLS LAST, dt NULLS LAST) AS rn
  FROM d WHERE bid_price IS NOT NULL)
SELECT exchange, symbol, ts_ms, time_sec, bid_price, bid_qty, ask_price, ask_qty, ingest_id, dt
FROM r WHERE rn = 1
"""

# Every Binance x Kraken quote pair of the same symbol and second.
QUOTE_PAIRS = f"""
WITH q AS ({QUOTE_DEDUP})
SELECT b.symbol, b.time_sec, b.ts_ms AS b_ts_ms, k.ts_ms AS k_ts_ms,
       b.bid_price AS b_bid, b.bid_qty AS b_bid_qty, b.ask_price AS b_ask, b.ask_qty AS b_ask_qty,
       k.bid_price AS k_bid, k.bid_qty AS k_bid_qty, k.ask_price AS k_ask, k.ask_qty AS k_ask_qty
FROM q b JOIN q k ON b.symbol = k.symbol AND b.time_sec = k.time_sec
WHERE b.exchange = 'binance' AND k.exchange = 'kraken'
"""

# Gross best-quote arbitrage on same-second pairs.
BBO_ARBITRAGE = f"""
WITH p AS ({QUOTE_PAIRS}),
s AS (
  SELECT *, (k_bid - b_ask) / NULLIF(b_ask, 0) AS roi_bk, (b_bid - k_ask) / NULLIF(k_ask, 0) AS roi_kb FROM p),
c AS (
  SELECT *, COALESCE(roi_bk > roi_kb, false) AS bk FROM s),
o AS (
  SELECT symbol || '|' || CAST(time_sec * 1000 AS VARCHAR) AS rowkey,
         {_second_text('time_sec')} AS readable_time,
         symbol, time_sec, b_ts_ms, k_ts_ms,
         CASE WHEN bk THEN 'Binance->Kraken' ELSE 'Kraken->Binance' END AS direction,
         CASE WHEN bk THEN b_ask ELSE k_ask END AS buy_price,
         CASE WHEN bk THEN k_bid ELSE b_bid END AS sell_price,
         CASE WHEN bk THEN least(b_ask_qty, k_bid_qty) ELSE least(k_ask_qty, b_bid_qty) END AS trade_qty,
         (CASE WHEN bk THEN roi_bk ELSE roi_kb END) * 100 AS roi_pct
  FROM c)
SELECT rowkey, readable_time, symbol, time_sec, b_ts_ms, k_ts_ms, direction, buy_price, sell_price,
       trade_qty, trade_qty * (sell_price - buy_price) AS profit_usdt, roi_pct
FROM o WHERE roi_pct > 0
"""

# Every Binance x Kraken quote of the same symbol within two seconds.
INTERVAL_PAIRS = f"""
WITH q AS ({DECODE_QUOTES})
SELECT b.symbol, b.ts_ms AS b_ts_ms, k.ts_ms AS k_ts_ms,
       b.bid_price AS b_bid, b.bid_qty AS b_bid_qty, b.ask_price AS b_ask, b.ask_qty AS b_ask_qty,
       k.bid_price AS k_bid, k.bid_qty AS k_bid_qty, k.ask_price AS k_ask, k.ask_qty AS k_ask_qty,
       b.ingest_id AS b_ingest_id, k.ingest_id AS k_ingest_id
FROM q b JOIN q k ON b.symbol = k.symbol AND abs(b.ts_ms - k.ts_ms) <= 2000
WHERE b.exchange = 'binance' AND k.exchange = 'kraken'
"""


def _signals(fee: str, extra: str = "", where: str = "") -> str:
    return f"""
WITH p AS ({INTERVAL_PAIRS}),
t AS (
  SELECT *, least(b_ask_qty, k_bid_qty) AS vol_bk, least(k_ask_qty, b_bid_qty) AS vol_kb FROM p),
u AS (
  SELECT *,
    vol_bk * (k_bid * (1.0::DOUBLE - {fee}::DOUBLE) - b_ask * (1.0::DOUBLE + {fee}::DOUBLE)) AS profit_bk,
    vol_kb * (b_bid * (1.0::DOUBLE - {fee}::DOUBLE) - k_ask * (1.0::DOUBLE + {fee}::DOUBLE)) AS profit_kb,
    (k_bid - b_ask) / NULLIF(b_ask, 0) * 100 AS roi_bk,
    (b_bid - k_ask) / NULLIF(k_ask, 0) * 100 AS roi_kb
  FROM t),
v AS (
  SELECT *, COALESCE(roi_bk > roi_kb, false) AS by_roi, COALESCE(profit_bk > profit_kb, false) AS by_profit FROM u)
SELECT symbol || '|' || CAST(b_ts_ms AS VARCHAR) AS rowkey, {_millis_text('b_ts_ms')} AS readable_time,
       symbol, b_ts_ms, k_ts_ms,
       CASE WHEN by_roi THEN 'Binance->Kraken' ELSE 'Kraken->Binance' END AS direction,
       CASE WHEN by_roi THEN vol_bk ELSE vol_kb END AS exec_volume,
       CASE WHEN by_profit THEN profit_bk ELSE profit_kb END AS profit_usdt,
       CASE WHEN by_roi THEN roi_bk ELSE roi_kb END AS roi_pct{extra}
FROM v WHERE (CASE WHEN by_profit THEN profit_bk ELSE profit_kb END) > 0 {where}
"""


# Fee-aware signals on interval pairs, fee 0 and fee 0.0005.
BBO_SIGNALS = _signals("0.0")
BBO_SIGNALS_WITH_FEE = _signals("0.0005")
# Signals whose profit belongs to the other direction than their label.
MISLABELED_SIGNALS = _signals(
    "0.0",
    extra=",\n       CASE WHEN by_profit THEN 'Binance->Kraken' ELSE 'Kraken->Binance' END AS profit_direction",
    where="AND by_profit <> by_roi")

# Per-second trade bars per symbol, venue and side.
TRADE_BARS = f"""
WITH t AS ({DECODE_TRADES})
SELECT symbol, exchange, time_sec, side, count(*) AS trade_count, sum(qty) AS trade_qty,
       sum(qty * price) / NULLIF(sum(qty), 0) AS vwap
FROM t GROUP BY symbol, exchange, time_sec, side
"""

# Hourly rollup of gross best-quote opportunities.
HOURLY_SUMMARY = f"""
WITH a AS ({BBO_ARBITRAGE})
SELECT make_timestamp((time_sec - time_sec % 3600) * 1000000) AS hour, symbol, direction,
       count(*) AS opportunities, sum(profit_usdt) AS total_profit_usdt,
       max(profit_usdt) AS max_profit_usdt, avg(roi_pct) AS mean_roi_pct
FROM a GROUP BY ALL
"""

# Archive days with their line counts.
RAW_PARTITIONS = """
SELECT 'bbo' AS kind, dt, count(*) AS lines FROM quote_lines GROUP BY dt
UNION ALL SELECT 'depth', dt, count(*) FROM book_lines GROUP BY dt
UNION ALL SELECT 'trade', dt, count(*) FROM trade_lines GROUP BY dt
"""

RAW_DAY_SCAN = "SELECT line FROM quote_lines WHERE dt = '2026-03-15'"

# Raw rows of the three archives with their kind.
RAW_TABLES_REGISTER = """
SELECT 'bbo' AS kind, line, dt FROM quote_lines
UNION ALL SELECT 'depth', line, dt FROM book_lines
UNION ALL SELECT 'trade', line, dt FROM trade_lines
"""

# Canonical trade events from venue records.
NORMALISE_TRADES = f"""
WITH r AS (
  SELECT v.*, m.symbol AS m_symbol,
    CASE WHEN regexp_full_match(v.price, '{DECIMAL_RE}') THEN TRY_CAST(v.price AS DOUBLE) END AS p,
    CASE WHEN regexp_full_match(v.qty, '{DECIMAL_RE}') THEN TRY_CAST(v.qty AS DOUBLE) END AS q,
    CASE WHEN v.venue = 'binance' THEN CASE WHEN v.is_buyer_maker THEN 'sell'
                                            WHEN NOT v.is_buyer_maker THEN 'buy' END
         WHEN v.venue = 'kraken' THEN CASE v.side_code WHEN 'b' THEN 'buy' WHEN 's' THEN 'sell' END
         WHEN v.venue = 'norvex' AND v.side_code IN ('buy', 'sell') THEN v.side_code END AS s
  FROM venue_trades v JOIN markets m ON v.venue = m.exchange AND v.source_symbol = m.source_symbol)
SELECT 'trade' AS event_type, venue AS exchange, m_symbol AS symbol, source_symbol,
       event_ms AS ts_event_ms, recv_ms AS ts_ingest_ms, CAST(recv_id AS VARCHAR) AS ingest_id,
       trade_ref AS trade_id, p AS price, q AS qty, s AS side
FROM r WHERE isfinite(p) AND p > 0 AND isfinite(q) AND q > 0 AND s IS NOT NULL
"""


_LEVELS = "STRUCT(price DOUBLE, qty DOUBLE)[]"


def _side(field: str) -> str:
    elems = f"json_extract(line, '$.{field}[*]')"
    typed = (f"list_transform({elems}, lambda e: CASE WHEN json_type(e) = 'NULL' THEN NULL "
             f"ELSE struct_pack(price := {_num_at('e', '$.price')}, qty := {_num_at('e', '$.qty')}) END)")
    return (f"CASE WHEN json_type(line, '$.{field}') = 'ARRAY' AND "
            f"len(list_filter({elems}, lambda e: json_type(e) NOT IN ('OBJECT', 'NULL'))) = 0 "
            f"THEN {typed}::{_LEVELS} END")


def _buy(asks: str, budget: str) -> str:
    take = "least(lvl.price * lvl.qty, acc.left_amt)"
    step = (f"CASE WHEN acc.left_amt > 1e-12 AND lvl IS NOT NULL AND lvl.price > 0 AND lvl.qty > 0 "
            f"THEN struct_pack(left_amt := acc.left_amt - {take}, cost := acc.cost + {take}, "
            f"base := acc.base + {take} / lvl.price, levels := acc.levels + 1) ELSE acc END")
    start = f"struct_pack(left_amt := ({budget})::DOUBLE, cost := 0.0::DOUBLE, base := 0.0::DOUBLE, levels := 0::BIGINT)"
    return f"list_reduce(coalesce({asks}, []::{_LEVELS}), lambda acc, lvl: {step}, {start})"


def _sell(bids: str, base: str) -> str:
    take = "least(lvl.qty, acc.left_amt)"
    step = (f"CASE WHEN acc.left_amt > 1e-12 AND lvl IS NOT NULL AND lvl.price > 0 AND lvl.qty > 0 "
            f"THEN struct_pack(left_amt := acc.left_amt - {take}, revenue := acc.revenue + {take} * lvl.price, "
            f"sold := acc.sold + {take}, levels := acc.levels + 1) ELSE acc END")
    start = (f"struct_pack(left_amt := coalesce(({base})::DOUBLE, 0.0), revenue := 0.0::DOUBLE, "
             f"sold := 0.0::DOUBLE, levels := 0::BIGINT)")
    return f"list_reduce(coalesce({bids}, []::{_LEVELS}), lambda acc, lvl: {step}, {start})"


def _vwap(num: str, den: str) -> str:
    return f"CASE WHEN {den} > 0 THEN {num} / {den} ELSE 0.0 END"


# Typed order-book snapshots with levels in stored order.
DECODE_BOOKS = f"""
WITH o AS ({_objects('book_lines')})
SELECT {_envelope()}, {_side('asks')} AS asks, {_side('bids')} AS bids, {_text('ingest_id')} AS ingest_id, dt
FROM o
"""

# One book per venue, symbol and second.
BOOK_DEDUP = f"""
WITH d AS ({DECODE_BOOKS}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY exchange, symbol, time_sec
      ORDER BY ts_ms NULLS LAST, ingest_id NULLS LAST, dt NULLS LAST, asks NULLS LAST, bids NULLS LAST) AS rn
  FROM d WHERE exchange IS NOT NULL)
SELECT exchange, symbol, ts_ms, time_sec, asks, bids, ingest_id, dt FROM r WHERE rn = 1
"""

BOOK_PAIRS = f"""
WITH q AS ({BOOK_DEDUP})
SELECT b.symbol, b.time_sec, b.ts_ms AS b_ts_ms, k.ts_ms AS k_ts_ms, b.asks AS b_asks, b.bids AS b_bids,
       k.asks AS k_asks, k.bids AS k_bids
FROM q b JOIN q k ON b.symbol = k.symbol AND b.time_sec = k.time_sec
WHERE b.exchange = 'binance' AND k.exchange = 'kraken'
"""

# 500 USDT spent through each book's asks.
BOOK_BUY_FILL = f"""
WITH f AS (SELECT exchange, symbol, time_sec, {_buy('asks', '500')} AS a FROM ({BOOK_DEDUP}))
SELECT exchange, symbol, time_sec, a.base AS base_qty, {_vwap('a.cost', 'a.base')} AS vwap_buy,
       a.cost AS cost_used, a.levels AS levels_buy
FROM f
"""

# Buy 500 USDT through the asks and sell it back through the same book's bids.
BOOK_ROUND_TRIP = f"""
WITH f AS (SELECT exchange, symbol, time_sec, bids, {_buy('asks', '500')} AS a FROM ({BOOK_DEDUP})),
s AS (SELECT *, {_sell('bids', 'a.base')} AS b FROM f)
SELECT exchange, symbol, time_sec, a.cost AS cost_used, a.base AS base_qty, b.revenue AS revenue,
       {_vwap('b.revenue', 'b.sold')} AS vwap_sell, b.levels AS levels_sell, a.base - b.sold AS unsold_qty,
       a.cost - b.revenue AS round_trip_cost
FROM s
"""


def _depth(fee: str, budget: str = "500", ladder: bool = False) -> str:
    budgets = "(VALUES (100.0), (500.0), (2000.0), (10000.0)) AS lb(budget_usdt)"
    source = f"({BOOK_PAIRS}) p" + (f" CROSS JOIN {budgets}" if ladder else "")
    bud = "budget_usdt" if ladder else budget
    head = ("symbol, time_sec, budget_usdt, direction, cost_used_usdt, base_qty, unsold_base_qty, "
            "profit AS profit_usdt, roi AS roi_pct" if ladder else
            "symbol || '|' || CAST(time_sec * 1000 AS VARCHAR) AS rowkey, "
            f"{_second_text('time_sec')} AS readable_time, symbol, time_sec, direction, buy_exchange, "
            "sell_exchange, cost_used_usdt, base_qty, vwap_buy, vwap_sell, levels_buy, levels_sell, "
            "roi AS roi_depth_500_pct, profit AS profit_depth_500_usdt, unsold_base_qty")
    return f"""
WITH f AS (
  SELECT *, {_buy('b_asks', bud)} AS bf, {_buy('k_asks', bud)} AS kf{', budget_usdt' if ladder else ''}
  FROM {source}),
s AS (SELECT *, {_sell('k_bids', 'bf.base')} AS ks, {_sell('b_bids', 'kf.base')} AS bs FROM f),
x AS (SELECT *, ks.revenue * (1.0::DOUBLE - {fee}::DOUBLE) - bf.cost * (1.0::DOUBLE + {fee}::DOUBLE) AS p_bk,
                bs.revenue * (1.0::DOUBLE - {fee}::DOUBLE) - kf.cost * (1.0::DOUBLE + {fee}::DOUBLE) AS p_kb FROM s),
y AS (SELECT *, COALESCE(p_bk > p_kb, false) AS bk FROM x),
z AS (
  SELECT *,
    CASE WHEN bk THEN 'Binance -> Kraken' ELSE 'Kraken -> Binance' END AS direction,
    CASE WHEN bk THEN 'binance' ELSE 'kraken' END AS buy_exchange,
    CASE WHEN bk THEN 'kraken' ELSE 'binance' END AS sell_exchange,
    CASE WHEN bk THEN bf.cost ELSE kf.cost END AS cost_used_usdt,
    CASE WHEN bk THEN bf.base ELSE kf.base END AS base_qty,
    CASE WHEN bk THEN {_vwap('bf.cost', 'bf.base')} ELSE {_vwap('kf.cost', 'kf.base')} END AS vwap_buy,
    CASE WHEN bk THEN {_vwap('ks.revenue', 'ks.sold')} ELSE {_vwap('bs.revenue', 'bs.sold')} END AS vwap_sell,
    CASE WHEN bk THEN bf.levels ELSE kf.levels END AS levels_buy,
    CASE WHEN bk THEN ks.levels ELSE bs.levels END AS levels_sell,
    CASE WHEN bk THEN p_bk ELSE p_kb END AS profit,
    CASE WHEN bk THEN bf.base - ks.sold ELSE kf.base - bs.sold END AS unsold_base_qty
  FROM y)
SELECT {head} FROM (SELECT *, profit / NULLIF(cost_used_usdt, 0) * 100 AS roi FROM z) WHERE profit > 0
"""


# Depth round-trip arbitrage at fee 0 and 0.0005, and at four budgets.
DEPTH_ARBITRAGE = _depth("0.0")
DEPTH_ARBITRAGE_WITH_FEE = _depth("0.0005")
DEPTH_BUDGET_LADDER = _depth("0.0", ladder=True)

# Daily rollup and latest row per symbol of depth opportunities.
DAILY_SUMMARY = f"""
WITH a AS ({DEPTH_ARBITRAGE})
SELECT CAST(make_timestamp(time_sec * 1000000) AS DATE) AS day, symbol, direction,
       count(*) AS opportunities, sum(profit_depth_500_usdt) AS total_profit_usdt,
       max(profit_depth_500_usdt) AS max_profit_usdt, avg(roi_depth_500_pct) AS mean_roi_pct
FROM a GROUP BY ALL
"""

LATEST_PER_SYMBOL = f"""
WITH a AS ({DEPTH_ARBITRAGE})
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY time_sec DESC) AS rn FROM a)
WHERE rn = 1
"""


def _leg(side: str, venue: str, prefix: str) -> str:
    return f"""
SELECT o.symbol, o.time_sec, b.time_sec AS {prefix}_bar_sec, b.trade_count AS {prefix}_trade_count,
       b.trade_qty AS {prefix}_trade_qty, b.vwap AS {prefix}_trade_vwap, b.notional AS {prefix}_notional
FROM opp o JOIN bars b ON b.side = '{side}' AND b.exchange = o.{venue} AND b.symbol = o.symbol
 AND b.time_sec BETWEEN o.time_sec AND o.time_sec + 20"""


_CONFIRM_BASE = f"""
opp AS ({DEPTH_ARBITRAGE}),
bars AS (
  SELECT symbol, exchange, time_sec, side, count(*) AS trade_count, sum(qty) AS trade_qty,
         sum(qty * price) AS notional, sum(qty * price) / NULLIF(sum(qty), 0) AS vwap
  FROM ({DECODE_TRADES}) GROUP BY ALL),
buy AS ({_leg('buy', 'buy_exchange', 'buy')}),
sell AS ({_leg('sell', 'sell_exchange', 'sell')})"""

# Each depth opportunity with its buy-side bars in the next 20 seconds.
BUY_LEG_MATCHES = f"""
WITH {_CONFIRM_BASE}
SELECT o.rowkey, o.symbol, o.time_sec, o.buy_exchange, b.buy_bar_sec AS bar_sec, b.buy_trade_count,
       b.buy_trade_qty, b.buy_trade_vwap
FROM opp o LEFT JOIN buy b ON o.symbol = b.symbol AND o.time_sec = b.time_sec
"""

# Every (opportunity, buy bar, sell bar) within the horizon.
CONFIRMED_PAIRS = f"""
WITH {_CONFIRM_BASE}
SELECT o.rowkey, o.readable_time, o.symbol, o.time_sec, o.direction, o.buy_exchange, o.sell_exchange,
       o.cost_used_usdt, o.base_qty, o.vwap_buy AS depth_vwap_buy, o.vwap_sell AS depth_vwap_sell,
       o.levels_buy, o.levels_sell, o.roi_depth_500_pct, o.profit_depth_500_usdt,
       b.buy_bar_sec, s.sell_bar_sec, b.buy_trade_count, coalesce(b.buy_trade_qty, 0.0) AS buy_trade_qty,
       coalesce(b.buy_trade_vwap, 0.0) AS buy_trade_vwap, s.sell_trade_count,
       coalesce(s.sell_trade_qty, 0.0) AS sell_trade_qty, coalesce(s.sell_trade_vwap, 0.0) AS sell_trade_vwap,
       b.buy_trade_count > 0 AND s.sell_trade_count > 0 AS both_sides_traded
FROM opp o JOIN buy b ON o.symbol = b.symbol AND o.time_sec = b.time_sec
JOIN sell s ON o.symbol = s.symbol AND o.time_sec = s.time_sec
"""


def _leg_totals(prefix: str) -> str:
    return f"""
SELECT symbol, time_sec, count(*) AS {prefix}_bars, sum({prefix}_trade_count) AS {prefix}_trade_count,
       coalesce(sum({prefix}_trade_qty), 0.0) AS {prefix}_trade_qty,
       coalesce(sum({prefix}_notional), 0.0) AS {prefix}_notional
FROM {prefix} GROUP BY symbol, time_sec"""


# One row per confirmed opportunity with horizon totals per leg.
CONFIRMED_SUMMARY = f"""
WITH {_CONFIRM_BASE},
bt AS ({_leg_totals('buy')}), st AS ({_leg_totals('sell')})
SELECT o.rowkey, o.symbol, o.time_sec, o.direction, o.profit_depth_500_usdt,
       bt.buy_bars, bt.buy_trade_count, bt.buy_trade_qty,
       coalesce(bt.buy_notional / NULLIF(bt.buy_trade_qty, 0), 0.0) AS buy_trade_vwap,
       st.sell_bars, st.sell_trade_count, st.sell_trade_qty,
       coalesce(st.sell_notional / NULLIF(st.sell_trade_qty, 0), 0.0) AS sell_trade_vwap
FROM opp o JOIN bt ON o.symbol = bt.symbol AND o.time_sec = bt.time_sec
JOIN st ON o.symbol = st.symbol AND o.time_sec = st.time_sec
"""

# Share of depth opportunities confirmed per UTC day and symbol.
CONFIRMATION_RATE_DAILY = f"""
WITH {_CONFIRM_BASE},
ok AS (SELECT DISTINCT b.symbol, b.time_sec FROM buy b JOIN sell s ON b.symbol = s.symbol AND b.time_sec = s.time_sec)
SELECT CAST(make_timestamp(o.time_sec * 1000000) AS DATE) AS day, o.symbol, count(*) AS opportunities,
       count(ok.symbol) AS confirmed, count(ok.symbol) / count(*) AS confirmed_share
FROM opp o LEFT JOIN ok ON o.symbol = ok.symbol AND o.time_sec = ok.time_sec
GROUP BY ALL
"""

# Opportunities that only next-day trades confirm.
CROSS_MIDNIGHT_CONFIRMATIONS = f"""
WITH {_CONFIRM_BASE},
same AS (
  SELECT DISTINCT b.symbol, b.time_sec FROM buy b JOIN sell s ON b.symbol = s.symbol AND b.time_sec = s.time_sec
  WHERE b.buy_bar_sec // 86400 = b.time_sec // 86400 AND s.sell_bar_sec // 86400 = s.time_sec // 86400),
anyday AS (SELECT DISTINCT b.symbol, b.time_sec FROM buy b JOIN sell s ON b.symbol = s.symbol AND b.time_sec = s.time_sec)
SELECT o.rowkey, o.symbol, o.time_sec, o.direction, o.profit_depth_500_usdt
FROM opp o JOIN anyday a ON o.symbol = a.symbol AND o.time_sec = a.time_sec
WHERE NOT EXISTS (SELECT 1 FROM same x WHERE x.symbol = o.symbol AND x.time_sec = o.time_sec)
"""



def _rejects(kind: str, table: str, reason: str) -> str:
    return f"""
SELECT '{kind}' AS kind, dt, line, {reason} AS reason FROM (
  SELECT line, dt, (CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT' AS is_obj FROM {table})
WHERE {reason} IS NOT NULL"""


def _bad_side(field: str) -> str:
    return (f"coalesce(json_type(line, '$.{field}') <> 'ARRAY' OR len(list_filter(json_extract(line, '$.{field}[*]'), "
            f"lambda e: json_type(e) NOT IN ('OBJECT', 'NULL'))) > 0, false)")


_BBO_REASON = (f"CASE WHEN NOT coalesce(is_obj, false) THEN 'unparsable' "
               f"WHEN ({_num('bid_price')}) IS NULL THEN 'missing_bid' END")
_DEPTH_REASON = (f"CASE WHEN NOT coalesce(is_obj, false) THEN 'unparsable' "
                 f"WHEN coalesce(json_type(line, '$.exchange'), '') <> 'VARCHAR' "
                 f"THEN 'missing_exchange' "
                 f"WHEN {_bad_side('asks')} OR {_bad_side('bids')} THEN 'bad_levels' END")
_TRADE_REASON = "CASE WHEN NOT coalesce(is_obj, false) THEN 'unparsable' END"

# Rejected archive rows with the first reason that applies.
DEAD_LETTERS = (_rejects("bbo", "quote_lines", _BBO_REASON) + "\nUNION ALL"
                + _rejects("depth", "book_lines", _DEPTH_REASON) + "\nUNION ALL"
                + _rejects("trade", "trade_lines", _TRADE_REASON))

# Per archive and day: lines, distinct lines, unparsable and rejected lines.
RAW_QUALITY_REPORT = f"""
WITH raw AS (
  SELECT 'bbo' AS kind, line, dt FROM quote_lines
  UNION ALL SELECT 'depth', line, dt FROM book_lines
  UNION ALL SELECT 'trade', line, dt FROM trade_lines),
rej AS (SELECT kind, dt, count(*) AS rejected FROM ({DEAD_LETTERS}) GROUP BY ALL),
agg AS (
  SELECT kind, dt, count(*) AS lines, count(DISTINCT line) AS distinct_lines,
         count(*) FILTER (WHERE NOT coalesce((CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT', false))
           AS unparsable
  FROM raw GROUP BY ALL)
SELECT a.kind, a.dt, a.lines, a.distinct_lines, a.unparsable, coalesce(r.rejected, 0) AS rejected
FROM agg a LEFT JOIN rej r ON a.kind = r.kind AND a.dt = r.dt
"""


def for_days(query: str, days: dict[str, list[str]]) -> str:
    """``query`` with the named archive tables restricted to the given days."""
    ctes = ", ".join(f"{t} AS (SELECT * FROM main.{t} WHERE dt IN ({', '.join(repr(d) for d in ds)}))"
                     for t, ds in days.items())
    return f"WITH {ctes} SELECT * FROM ({query})"


def _stamped(query: str, columns: str) -> str:
    return f"SELECT {columns}, CAST(readable_time AS DATE) AS dt FROM ({query})"


BBO_HISTORY_COLUMNS = "symbol, direction, buy_price, sell_price, trade_qty, profit_usdt, roi_pct, readable_time"
DEPTH_HISTORY_COLUMNS = ("rowkey, readable_time, symbol, direction, cost_used_usdt, base_qty, vwap_buy, vwap_sell, "
                         "levels_buy, levels_sell, roi_depth_500_pct, profit_depth_500_usdt")
CONFIRMED_HISTORY_COLUMNS = ("rowkey, readable_time, symbol, direction, buy_exchange, sell_exchange, cost_used_usdt, "
                             "base_qty, depth_vwap_buy, depth_vwap_sell, levels_buy, levels_sell, roi_depth_500_pct, "
                             "profit_depth_500_usdt, buy_trade_count, buy_trade_qty, buy_trade_vwap, "
                             "sell_trade_count, sell_trade_qty, sell_trade_vwap, both_sides_traded")

# Daily jobs for 2026-03-15 (and 2026-03-14 with next-day trades), without
# the run-time column processed_at.
BATCH_BBO_DAY = for_days(_stamped(BBO_ARBITRAGE, BBO_HISTORY_COLUMNS), {"quote_lines": ["2026-03-15"]})
DEPTH_ARBITRAGE_DAY = for_days(_stamped(DEPTH_ARBITRAGE, DEPTH_HISTORY_COLUMNS), {"book_lines": ["2026-03-15"]})
TRADE_CONFIRMATION_DAY = for_days(_stamped(CONFIRMED_PAIRS, CONFIRMED_HISTORY_COLUMNS),
                                  {"book_lines": ["2026-03-15"], "trade_lines": ["2026-03-15"]})
TRADE_CONFIRMATION_DAY_NEXT = for_days(_stamped(CONFIRMED_PAIRS, CONFIRMED_HISTORY_COLUMNS),
                                       {"book_lines": ["2026-03-14"], "trade_lines": ["2026-03-14", "2026-03-15"]})


def _first_per_key(query: str, order: str, columns: str) -> str:
    return (f"SELECT {columns} FROM (SELECT *, row_number() OVER (PARTITION BY rowkey ORDER BY {order}) AS rn "
            f"FROM ({query}) WHERE rowkey IS NOT NULL AND rowkey <> '') WHERE rn = 1")


# Serving views: typed columns only (the text of each cell is open).
SERVING_BBO_VIEW = _first_per_key(
    BBO_ARBITRAGE,
    "profit_usdt DESC NULLS LAST, roi_pct DESC NULLS LAST, buy_price NULLS LAST, sell_price NULLS LAST, "
    "trade_qty NULLS LAST, b_ts_ms NULLS LAST, k_ts_ms NULLS LAST",
    "rowkey, readable_time, symbol, direction, buy_price, sell_price, trade_qty, profit_usdt, roi_pct")
SERVING_DEPTH_VIEW = _first_per_key(
    DEPTH_ARBITRAGE, "profit_depth_500_usdt DESC NULLS LAST",
    "rowkey, readable_time, symbol, direction, cost_used_usdt, base_qty, vwap_buy, vwap_sell, levels_buy, "
    "levels_sell, roi_depth_500_pct, profit_depth_500_usdt")
SERVING_CONFIRMED_VIEW = _first_per_key(
    CONFIRMED_PAIRS,
    "profit_depth_500_usdt DESC NULLS LAST, buy_trade_count DESC NULLS LAST, sell_trade_count DESC NULLS LAST, "
    "buy_bar_sec NULLS LAST, sell_bar_sec NULLS LAST",
    "rowkey, readable_time, symbol, direction, both_sides_traded, profit_depth_500_usdt, buy_trade_count, "
    "sell_trade_count")


def _round_text(x: str, digits: int) -> str:
    return f"CAST(round_even(TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 18)), {digits}) AS DOUBLE)"


LIVE_SIGNAL_VIEW = _first_per_key(
    BBO_SIGNALS, "profit_usdt DESC NULLS LAST, roi_pct DESC NULLS LAST, k_ts_ms NULLS LAST",
    f"rowkey, readable_time, symbol, direction, exec_volume, {_round_text('roi_pct', 4)} AS roi_4dp, "
    f"{_round_text('profit_usdt', 2)} AS profit_2dp")

# The serving readers: last five live signals and first five confirmed ones.
LATEST_SIGNALS = f"""
SELECT rowkey, coalesce(readable_time, 'N/A') AS time, coalesce(symbol, 'Unknown') AS symbol,
       coalesce(direction, '--') AS direction, coalesce(profit_2dp, 0.0) AS profit
FROM ({LIVE_SIGNAL_VIEW}) ORDER BY rowkey DESC LIMIT 5
"""
FIRST_CONFIRMED = f"""
SELECT rowkey, symbol, buy_trade_count AS buy_count, sell_trade_count AS sell_count,
       profit_depth_500_usdt AS profit
FROM ({SERVING_CONFIRMED_VIEW}) ORDER BY rowkey LIMIT 5
"""

# Quote lines regrouped by the UTC day of their ingestion time.
QUOTE_ARCHIVE_STREAM = f"""
WITH o AS ({_objects('quote_lines')})
SELECT line, strftime(make_timestamp(({_floor_div(_TS, 1000)}) * 1000000), '%Y-%m-%d') AS dt
FROM o WHERE ({_TS}) IS NOT NULL
"""


def per_run(query: str, table: str, days: list[str], columns: str) -> str:
    """``query`` run once per archive day of ``table``, each row tagged with
    ``run_day``: the union of the daily runs."""
    return "\nUNION ALL\n".join(
        f"SELECT {columns}, '{d}' AS run_day FROM ({for_days(query, {table: [d]})})" for d in days)


def multi_day_backfill(days: list[str]) -> str:
    """Best-quote history after one daily run per archive day."""
    return per_run(_stamped(BBO_ARBITRAGE, BBO_HISTORY_COLUMNS), "quote_lines", days, "*")


def history_after_reruns(days: list[str]) -> str:
    """Depth history after one run per archive day and any reruns: each day's
    rows once."""
    return per_run(_stamped(DEPTH_ARBITRAGE, DEPTH_HISTORY_COLUMNS), "book_lines", days, "*")


def serving_upsert(days: list[str]) -> str:
    """The best-quote view after one daily run per day in order: per key, the
    row of the latest run that wrote it."""
    runs = per_run(SERVING_BBO_VIEW, "quote_lines", days, "*")
    return (f"SELECT rowkey, run_day AS written_dt, readable_time, symbol, direction, buy_price, sell_price, "
            f"trade_qty, profit_usdt, roi_pct FROM (SELECT *, row_number() OVER (PARTITION BY rowkey "
            f"ORDER BY run_day DESC) AS rn FROM ({runs})) WHERE rn = 1")


def daily_batch_run(day: str) -> str:
    """Rows written per history table and output day by one day's three jobs."""
    parts = [("arbitrage_bbo_batch", for_days(_stamped(BBO_ARBITRAGE, BBO_HISTORY_COLUMNS), {"quote_lines": [day]})),
             ("arbitrage_depth_batch", for_days(_stamped(DEPTH_ARBITRAGE, DEPTH_HISTORY_COLUMNS),
                                                {"book_lines": [day]})),
             ("arbitrage_trades_confirmed_batch", for_days(_stamped(CONFIRMED_PAIRS, CONFIRMED_HISTORY_COLUMNS),
                                                           {"book_lines": [day], "trade_lines": [day]}))]
    return "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, dt, count(*) AS rows FROM ({q}) GROUP BY dt"
                                for t, q in parts)


# Day rollup of best-quote opportunities and hour rollup of depth ones.
DAILY_BBO_SUMMARY = f"""
WITH a AS ({BBO_ARBITRAGE})
SELECT CAST(make_timestamp(time_sec * 1000000) AS DATE) AS day, symbol, direction,
       count(*) AS opportunities, sum(profit_usdt) AS total_profit_usdt,
       max(profit_usdt) AS max_profit_usdt, avg(roi_pct) AS mean_roi_pct
FROM a GROUP BY ALL
"""
HOURLY_DEPTH_SUMMARY = f"""
WITH a AS ({DEPTH_ARBITRAGE})
SELECT make_timestamp((time_sec - time_sec % 3600) * 1000000) AS hour, symbol, direction,
       count(*) AS opportunities, sum(profit_depth_500_usdt) AS total_profit_usdt,
       max(profit_depth_500_usdt) AS max_profit_usdt, avg(roi_depth_500_pct) AS mean_roi_pct
FROM a GROUP BY ALL
"""
# Newest live signal of each symbol.
LATEST_SIGNAL_PER_SYMBOL = f"""
SELECT * EXCLUDE (rn, ms) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ms DESC) AS rn
  FROM (SELECT *, CAST(split_part(rowkey, '|', -1) AS BIGINT) AS ms FROM ({LIVE_SIGNAL_VIEW})))
WHERE rn = 1
"""

# Runs of opportunity seconds that lie at most two seconds apart.
OPPORTUNITY_EPISODES = f"""
WITH s AS (
  SELECT symbol, direction, time_sec, count(*) AS n, max(roi_pct) AS roi, max(profit_usdt) AS profit
  FROM ({BBO_ARBITRAGE}) GROUP BY ALL),
g AS (SELECT *, coalesce(time_sec - lag(time_sec) OVER w > 2, true)::INT AS starts FROM s
      WINDOW w AS (PARTITION BY symbol, direction ORDER BY time_sec)),
e AS (SELECT *, sum(starts) OVER (PARTITION BY symbol, direction ORDER BY time_sec) AS episode FROM g)
SELECT symbol, direction, min(time_sec) AS start_sec, max(time_sec) AS end_sec,
       max(time_sec) - min(time_sec) + 1 AS duration_sec, count(*) AS active_seconds,
       CAST(sum(n) AS BIGINT) AS opportunities, max(roi) AS best_roi_pct, max(profit) AS best_profit_usdt
FROM e GROUP BY symbol, direction, episode
"""

# Which venue's mid price moves first when both move the same way within two seconds.
VENUE_LEAD_LAG = f"""
WITH q AS (
  SELECT exchange, symbol, ts_ms, (bid_price + ask_price) / 2 AS mid FROM ({QUOTE_DEDUP})
  WHERE exchange IN ('binance', 'kraken') AND symbol IS NOT NULL AND ts_ms IS NOT NULL AND ask_price IS NOT NULL),
m AS (SELECT *, mid - lag(mid) OVER (PARTITION BY exchange, symbol ORDER BY ts_ms) AS step FROM q),
p AS (
  SELECT b.symbol, b.ts_ms AS b_ms, k.ts_ms AS k_ms FROM m b JOIN m k ON b.symbol = k.symbol
  AND b.exchange = 'binance' AND k.exchange = 'kraken' AND b.step * k.step > 0 AND abs(b.ts_ms - k.ts_ms) <= 2000)
SELECT symbol, make_timestamp((least(b_ms, k_ms) // 3600000) * 3600000000) AS hour,
       count(*) FILTER (WHERE b_ms < k_ms) AS binance_first, count(*) FILTER (WHERE b_ms > k_ms) AS kraken_first,
       count(*) FILTER (WHERE b_ms = k_ms) AS same_time, avg(k_ms - b_ms) AS mean_lead_ms,
       CASE sign(sum(sign(k_ms - b_ms))) WHEN 1 THEN 'binance' WHEN -1 THEN 'kraken' ELSE 'none' END AS leader
FROM p GROUP BY ALL
"""

# How far the average price of 500 USDT lies above the best ask.
DEPTH_SLIPPAGE_HOURLY = f"""
WITH f AS (
  SELECT exchange, symbol, time_sec, {_buy('asks', '500')} AS a,
         list_min(list_transform(list_filter(asks, lambda l: l.price > 0 AND l.qty > 0), lambda l: l.price)) AS best
  FROM ({BOOK_DEDUP}) WHERE symbol IS NOT NULL AND time_sec IS NOT NULL)
SELECT exchange, symbol, make_timestamp((time_sec // 3600) * 3600000000) AS hour, count(*) AS books,
       count(*) FILTER (WHERE a.left_amt > 1e-12) AS unfilled_books,
       round(greatest(avg((a.cost / a.base - best) / best * 100), 0), 6) AS mean_slippage_pct
FROM f WHERE a.base > 0 GROUP BY ALL
"""

# Promised profit against the profit at the average prices traded afterwards.
DEPTH_BACKTEST = f"""
WITH o AS ({DEPTH_ARBITRAGE}), t AS (SELECT * FROM ({DECODE_TRADES}) WHERE price > 0 AND qty > 0),
r AS (
  SELECT o.*, (SELECT sum(price * qty) / sum(qty) FROM t WHERE t.side = 'buy' AND t.exchange = o.buy_exchange
               AND t.symbol = o.symbol AND t.time_sec BETWEEN o.time_sec AND o.time_sec + 20) AS buy,
         (SELECT sum(price * qty) / sum(qty) FROM t WHERE t.side = 'sell' AND t.exchange = o.sell_exchange
          AND t.symbol = o.symbol AND t.time_sec BETWEEN o.time_sec AND o.time_sec + 20) AS sell FROM o)
SELECT CAST(make_timestamp(time_sec * 1000000) AS DATE) AS day, symbol, count(*) AS opportunities,
       count(buy + sell) AS tested,
       coalesce(sum(profit_depth_500_usdt) FILTER (WHERE buy + sell IS NOT NULL), 0.0) AS promised_profit_usdt,
       round(coalesce(sum((base_qty - unsold_base_qty) * sell - base_qty * buy), 0.0), 6) AS traded_profit_usdt
FROM r GROUP BY ALL
"""

# Where each message of the live feed goes, and why the unusable ones do not.
FEED_ROUTING_JOB = f"""
WITH f AS (
  SELECT feed_offset, line, (CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT' AS is_obj FROM feed_lines),
k AS (SELECT *, CASE WHEN is_obj THEN line ->> '$.event_type' END AS kind FROM f),
r AS (
  SELECT *, CASE WHEN NOT coalesce(is_obj, false) THEN 'unparsable'
                 WHEN kind = 'trade' THEN NULL WHEN kind = 'bbo' THEN {_BBO_REASON} WHEN kind = 'depth' THEN {_DEPTH_REASON}
                 ELSE 'unknown_type' END AS reason FROM k)
SELECT feed_offset, CASE WHEN reason IS NOT NULL THEN 'crypto.deadletter' WHEN kind = 'trade' THEN 'crypto.trades'
       ELSE 'crypto.' || kind END AS destination, reason, line FROM r
"""

# Queries whose reference leaves out columns the SQL cannot state: the run
# time (processed_at) and the text of serving cells.
PARTIAL = {
    "batch_bbo_day": (BATCH_BBO_DAY, ["processed_at"]),
    "depth_arbitrage_day": (DEPTH_ARBITRAGE_DAY, ["processed_at"]),
    "trade_confirmation_day": (TRADE_CONFIRMATION_DAY, ["processed_at"]),
    "trade_confirmation_day_next": (TRADE_CONFIRMATION_DAY_NEXT, ["processed_at"]),
    "serving_bbo_view": (SERVING_BBO_VIEW, ["cells"]),
    "serving_depth_view": (SERVING_DEPTH_VIEW, ["cells"]),
    "serving_confirmed_view": (SERVING_CONFIRMED_VIEW, ["cells"]),
    "live_signal_view": (LIVE_SIGNAL_VIEW, ["cells"]),
}

BY_QUERY = {
    "decode_quotes": DECODE_QUOTES,
    "decode_trades": DECODE_TRADES,
    "quote_dedup": QUOTE_DEDUP,
    "quote_pairs": QUOTE_PAIRS,
    "bbo_arbitrage": BBO_ARBITRAGE,
    "interval_pairs": INTERVAL_PAIRS,
    "bbo_signals": BBO_SIGNALS,
    "bbo_signals_with_fee": BBO_SIGNALS_WITH_FEE,
    "mislabeled_signals": MISLABELED_SIGNALS,
    "trade_bars": TRADE_BARS,
    "hourly_summary": HOURLY_SUMMARY,
    "raw_partitions": RAW_PARTITIONS,
    "raw_day_scan": RAW_DAY_SCAN,
    "raw_tables_register": RAW_TABLES_REGISTER,
    "normalise_trades": NORMALISE_TRADES,
    "decode_books": DECODE_BOOKS,
    "book_dedup": BOOK_DEDUP,
    "book_pairs": BOOK_PAIRS,
    "book_buy_fill": BOOK_BUY_FILL,
    "book_round_trip": BOOK_ROUND_TRIP,
    "depth_arbitrage": DEPTH_ARBITRAGE,
    "depth_arbitrage_with_fee": DEPTH_ARBITRAGE_WITH_FEE,
    "depth_budget_ladder": DEPTH_BUDGET_LADDER,
    "daily_summary": DAILY_SUMMARY,
    "latest_per_symbol": LATEST_PER_SYMBOL,
    "buy_leg_matches": BUY_LEG_MATCHES,
    "confirmed_pairs": CONFIRMED_PAIRS,
    "confirmed_summary": CONFIRMED_SUMMARY,
    "confirmation_rate_daily": CONFIRMATION_RATE_DAILY,
    "cross_midnight_confirmations": CROSS_MIDNIGHT_CONFIRMATIONS,
    "dead_letters": DEAD_LETTERS,
    "raw_quality_report": RAW_QUALITY_REPORT,
    "latest_signals": LATEST_SIGNALS,
    "first_confirmed": FIRST_CONFIRMED,
    "quote_archive_stream": QUOTE_ARCHIVE_STREAM,
    "daily_bbo_summary": DAILY_BBO_SUMMARY,
    "hourly_depth_summary": HOURLY_DEPTH_SUMMARY,
    "latest_signal_per_symbol": LATEST_SIGNAL_PER_SYMBOL,
    "opportunity_episodes": OPPORTUNITY_EPISODES,
    "venue_lead_lag": VENUE_LEAD_LAG,
    "depth_slippage_hourly": DEPTH_SLIPPAGE_HOURLY,
    "depth_backtest": DEPTH_BACKTEST,
    "feed_routing_job": FEED_ROUTING_JOB,
}
