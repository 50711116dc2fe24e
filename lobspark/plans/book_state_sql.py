"""Plain DuckDB statements of the per-stock book-state results, for checking the Spark plans."""

from __future__ import annotations

from ..schema import NUMERIC_COLS
from .factor_sql import clean_rows

_ORDER = ", ".join(["trade_time", "recv_ts"] + NUMERIC_COLS)
_ORDER_DESC = ", ".join(f"{c} DESC" for c in ["trade_time", "recv_ts"] + NUMERIC_COLS)
_W_FIRST = f"row_number() OVER (PARTITION BY stock, trading_day ORDER BY {_ORDER})"
_W_LAST = f"row_number() OVER (PARTITION BY stock, trading_day ORDER BY {_ORDER_DESC})"
_MID = "(CAST(ap1 AS DOUBLE) + CAST(bp1 AS DOUBLE)) / 2"
_QUOTED = ("(trade_time BETWEEN 93000 AND 113000 OR trade_time BETWEEN 130000 AND 150000) "
           "AND bp1 > 0 AND ap1 > 0")
_DEPTHS = "bv1 + bv2 + bv3 + bv4 + bv5 AS bid_depth, av1 + av2 + av3 + av4 + av5 AS ask_depth"

# Mid open, high, low and close per stock and day.
MID_OHLC_DAILY_SQL = f"""WITH {clean_rows()},
o AS (SELECT *, {_MID} AS mid, {_W_FIRST} AS rf, {_W_LAST} AS rl FROM clean WHERE {_QUOTED})
SELECT stock, trading_day, count(*) AS n_rows, max(mid) FILTER (WHERE rf = 1) AS open_mid,
  max(mid) AS high_mid, min(mid) AS low_mid, max(mid) FILTER (WHERE rl = 1) AS close_mid
FROM o GROUP BY stock, trading_day"""

# The last snapshot at or before the close.
CLOSING_BOOK_STATE_SQL = f"""WITH {clean_rows()},
o AS (SELECT *, {_W_LAST} AS rl FROM clean WHERE trade_time > 0 AND trade_time <= 150000)
SELECT stock, trading_day, trade_time, recv_ts, bp1, bv1, ap1, av1, {_DEPTHS} FROM o WHERE rl = 1"""

# The last call-auction snapshot and whether it is crossed.
OPENING_AUCTION_STATE_SQL = f"""WITH {clean_rows()},
o AS (SELECT *, {_W_LAST} AS rl FROM clean WHERE trade_time BETWEEN 91500 AND 92500)
SELECT stock, trading_day, trade_time, bp1, bv1, ap1, av1, {_DEPTHS},
  bp1 > 0 AND ap1 > 0 AND ap1 <= bp1 AS crossed
FROM o WHERE rl = 1"""

# Realized variance of log mid returns per stock and day.
REALIZED_VOLATILITY_DAILY_SQL = f"""WITH {clean_rows()},
o AS (SELECT stock, trading_day, {_MID} AS mid,
        lag({_MID}) OVER (PARTITION BY stock, trading_day ORDER BY {_ORDER}) AS pm
      FROM clean WHERE {_QUOTED})
SELECT stock, trading_day, count(*) - 1 AS n_returns, coalesce(sum(pow(ln(mid / pm), 2)), 0) AS rv
FROM o GROUP BY stock, trading_day"""

# Mean volumes and empty-price shares per stock, day and level.
DEPTH_PROFILE_BY_LEVEL_SQL = f"""WITH {clean_rows()}
""" + "\nUNION ALL\n".join(
    f"""SELECT stock, trading_day, {i} AS level, count(*) AS n_rows, avg(bv{i}) AS mean_bid_vol,
  avg(av{i}) AS mean_ask_vol, avg(CASE WHEN bp{i} = 0 THEN 1e0 ELSE 0e0 END) AS empty_bid_share,
  avg(CASE WHEN ap{i} = 0 THEN 1e0 ELSE 0e0 END) AS empty_ask_share
FROM clean GROUP BY stock, trading_day""" for i in range(1, 11))

# Longest silence between continuous-session snapshot times, lunch cut out.
SNAPSHOT_GAP_REPORT_SQL = f"""WITH {clean_rows()},
t AS (SELECT stock, trading_day, trade_time,
        (trade_time // 10000) * 3600 + ((trade_time // 100) % 100) * 60 + trade_time % 100
          - CASE WHEN trade_time >= 130000 THEN 5399 ELSE 0 END AS s
      FROM (SELECT DISTINCT stock, trading_day, trade_time FROM clean
            WHERE trade_time BETWEEN 93000 AND 113000 OR trade_time BETWEEN 130000 AND 150000)),
g AS (SELECT *, s - lag(s) OVER (PARTITION BY stock, trading_day ORDER BY s, trade_time) AS gap FROM t)
SELECT stock, trading_day, count(*) AS n_times, CAST(coalesce(max(gap), 0) AS INTEGER) AS max_gap_s,
  count(*) FILTER (WHERE gap > 30) AS n_gaps_30
FROM g GROUP BY stock, trading_day"""

_NO_ASK = " AND ".join(f"ap{i} = 0 AND av{i} = 0" for i in range(1, 6))
_NO_BID = " AND ".join(f"bp{i} = 0 AND bv{i} = 0" for i in range(1, 6))

# Runs of consecutive rows with the same book side empty.
ONE_SIDED_EPISODES_SQL = f"""WITH {clean_rows()},
s AS (SELECT *, CASE WHEN ({_NO_ASK}) AND NOT ({_NO_BID}) THEN 'ask'
                     WHEN ({_NO_BID}) AND NOT ({_NO_ASK}) THEN 'bid' END AS side,
        {_W_FIRST} AS pos FROM clean),
r AS (SELECT *, pos - row_number() OVER (PARTITION BY stock, trading_day, side ORDER BY pos) AS island
      FROM s WHERE side IS NOT NULL),
e AS (SELECT stock, trading_day, side, island, min(pos) AS first_pos, arg_min(trade_time, pos) AS start_time,
        arg_max(trade_time, pos) AS end_time, count(*) AS n_rows
      FROM r GROUP BY stock, trading_day, side, island)
SELECT stock, trading_day, CAST(row_number() OVER (PARTITION BY stock, trading_day ORDER BY first_pos) AS INTEGER)
  AS episode_no, side, start_time, end_time, n_rows
FROM e"""
