"""Plain SQL statements of the trading jobs' results, for checking the Spark plans (DuckDB, view ``book_snapshots``)."""

from __future__ import annotations

from ..schema import FACTOR_NAMES, NUMERIC_COLS
from .cross_section_sql import FACTOR_RANK_IC_SQL
from .factor_sql import SNAPSHOT_FACTORS_SQL, clean_rows

_CONTINUOUS = "(trade_time BETWEEN 93000 AND 113000 OR trade_time BETWEEN 130000 AND 150000)"
_DAY = f"(PARTITION BY stock, trading_day ORDER BY trade_time, recv_ts, {', '.join(NUMERIC_COLS)})"

# Trade bars per stock, day and minute, from last prices and running totals.
TRADE_MINUTE_BARS_SQL = f"""WITH {clean_rows("num_trades IS NOT NULL AND total_volume IS NOT NULL AND total_value IS NOT NULL")},
numbered AS (
  SELECT *, trade_time // 100 AS minute, row_number() OVER {_DAY} AS i
  FROM clean WHERE {_CONTINUOUS} AND last_px > 0 AND stock <> 0
),
bars AS (
  SELECT stock, trading_day, minute, arg_min(last_px, i) AS open_px, max(last_px) AS high_px, min(last_px) AS low_px,
    arg_max(last_px, i) AS close_px, arg_max(num_trades, i) AS t, arg_max(total_volume, i) AS v, arg_max(total_value, i) AS a
  FROM numbered GROUP BY ALL
),
gains AS (
  SELECT *, t - coalesce(lag(t) OVER w, 0) AS trades, v - coalesce(lag(v) OVER w, 0) AS volume, a - coalesce(lag(a) OVER w, 0) AS value
  FROM bars WINDOW w AS (PARTITION BY stock, trading_day ORDER BY minute)
)
SELECT stock, trading_day, minute, open_px, high_px, low_px, close_px, trades, volume, value,
  CASE WHEN volume > 0 THEN value::DOUBLE / volume END AS vwap
FROM gains"""

# Slope and squared correlation of minute mid moves on minute order flow, per stock and day.
ORDER_FLOW_PRICE_IMPACT_SQL = f"""WITH {clean_rows()},
steps AS (
  SELECT *, lag(struct_pack(bp1 := bp1, bv1 := bv1, ap1 := ap1, av1 := av1)) OVER {_DAY} AS p
  FROM clean WHERE {_CONTINUOUS} AND bp1 > 0 AND ap1 > 0 AND stock <> 0
),
minutes AS (
  SELECT stock, trading_day, trade_time // 100 AS minute,
    sum(CASE WHEN p IS NULL THEN 0 ELSE if(bp1 >= p.bp1, bv1, 0) - if(bp1 <= p.bp1, p.bv1, 0)
      - if(ap1 <= p.ap1, av1, 0) + if(ap1 >= p.ap1, p.av1, 0) END)::DOUBLE AS flow,
    sum(CASE WHEN p IS NULL THEN 0 ELSE (ap1 + bp1 - p.ap1 - p.bp1) / 2e0 END) AS move
  FROM steps GROUP BY ALL
)
SELECT stock, trading_day, count(*) AS n_minutes,
  CASE WHEN count(*) >= 3 AND min(flow) < max(flow) THEN regr_slope(move, flow) END AS impact,
  CASE WHEN count(*) >= 3 AND min(flow) < max(flow) AND min(move) < max(move) THEN corr(move, flow) ** 2 END AS r2
FROM minutes GROUP BY stock, trading_day"""


def _side(side: str) -> str:
    levels = ", ".join(f"{{'p': {side}p{i}, 'v': {side}v{i}}}" for i in range(1, 11))
    return f"""SELECT id, amount, sum(greatest(least(value, amount * 1e4 - before), 0) / p) AS shares, sum(value) AS held
  FROM (SELECT id, p, p::DOUBLE * v AS value,
          coalesce(sum(p::DOUBLE * v) OVER (PARTITION BY id ORDER BY level ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
        FROM (SELECT id, unnest(range(1, 11)) AS level, unnest([{levels}], recursive := true) FROM quoted)
        WHERE p > 0 AND v > 0), amounts
  GROUP BY id, amount"""


# Mean cost in basis points of buying and at once selling three amounts, per stock and day.
ROUND_TRIP_COST_SQL = f"""WITH {clean_rows()},
amounts AS (SELECT unnest([20000, 100000, 500000])::BIGINT AS amount),
quoted AS MATERIALIZED (
  SELECT row_number() OVER () AS id, * FROM clean WHERE {_CONTINUOUS} AND bp1 > 0 AND ap1 > 0 AND stock <> 0
),
buys AS ({_side("a")}),
sells AS ({_side("b")}),
costs AS (
  SELECT stock, trading_day, a.amount, CASE WHEN b.held >= a.amount * 1e4 AND s.held >= a.amount * 1e4
    THEN (a.amount * 1e4 / b.shares - a.amount * 1e4 / s.shares) / ((ap1 + bp1) / 2e0) * 1e4 END AS cost
  FROM quoted CROSS JOIN amounts a LEFT JOIN buys b USING (id, amount) LEFT JOIN sells s USING (id, amount)
)
SELECT stock, trading_day, amount, count(*) AS n_rows, count(cost) AS n_filled, avg(cost) AS mean_cost_bp
FROM costs GROUP BY ALL"""

# Daily return of buying the fifth of stocks with the highest imbalance and selling the lowest, every five minutes.
IMBALANCE_BACKTEST_SQL = f"""WITH {clean_rows()},
times AS (
  SELECT m // 60 * 10000 + m % 60 * 100 AS t, lead(m // 60 * 10000 + m % 60 * 100) OVER (ORDER BY m) AS u
  FROM (SELECT unnest(range(575, 691, 5) || range(785, 901, 5)) AS m)
),
numbered AS (
  SELECT stock, trading_day, trade_time, bp1, ap1, row_number() OVER {_DAY} AS i,
    (bv1 + bv2 + bv3 + bv4 + bv5 - av1 - av2 - av3 - av4 - av5)::DOUBLE
      / (bv1 + bv2 + bv3 + bv4 + bv5 + av1 + av2 + av3 + av4 + av5 + 1e-7) AS alpha_5
  FROM clean WHERE stock <> 0 AND trade_time BETWEEN 93000 AND 150000
),
books AS (
  SELECT stock, trading_day, t, u, arg_max(struct_pack(bp1 := bp1, ap1 := ap1, alpha_5 := alpha_5), i) AS q
  FROM numbered JOIN times ON trade_time <= t GROUP BY ALL
),
ranked AS (
  SELECT x.trading_day, x.t, x.q AS b, y.q AS c, (y.q.ap1 + y.q.bp1) / (x.q.ap1 + x.q.bp1)::DOUBLE - 1 AS rise,
    count(*) OVER (PARTITION BY x.trading_day, x.t) AS n,
    row_number() OVER (PARTITION BY x.trading_day, x.t ORDER BY x.q.alpha_5, x.stock) AS i
  FROM books x JOIN books y ON x.stock = y.stock AND x.trading_day = y.trading_day AND x.u = y.t
  WHERE x.q.bp1 > 0 AND x.q.ap1 > 0 AND y.q.bp1 > 0 AND y.q.ap1 > 0
),
periods AS (
  SELECT trading_day, t, count(*) AS k,
    avg(rise) FILTER (i > n - n // 5) - avg(rise) FILTER (i <= n // 5) AS gross,
    avg(c.bp1 / b.ap1::DOUBLE - 1) FILTER (i > n - n // 5) + avg(1 - c.ap1 / b.bp1::DOUBLE) FILTER (i <= n // 5) AS net
  FROM ranked WHERE i <= n // 5 OR i > n - n // 5 GROUP BY ALL
)
SELECT trading_day, count(*) AS n_periods, sum(k) AS n_positions, sum(gross) AS gross_return, sum(net) AS net_return
FROM periods GROUP BY trading_day"""

_UNPIVOT = "\n  UNION ALL ".join(
    f"SELECT trading_day, stock, '{f}' AS factor, avg({f}) AS x FROM used WHERE stock <> 0 GROUP BY ALL" for f in FACTOR_NAMES)

# Stocks ranked by standardized factor means, weighted by each factor's mean rank correlation on earlier days.
STOCK_RANKING_SQL = f"""WITH used AS MATERIALIZED (
  SELECT * FROM ({SNAPSHOT_FACTORS_SQL}) WHERE trading_day IN (SELECT cal_day FROM exchange_calendar WHERE is_open)
),
days AS (SELECT DISTINCT trading_day FROM used),
ics AS MATERIALIZED ({FACTOR_RANK_IC_SQL}),
weights AS (
  SELECT d.trading_day, i.factor, avg(i.ic) AS w
  FROM days d JOIN ics i ON i.trading_day < d.trading_day AND i.trading_day IN (FROM days) GROUP BY ALL
),
means AS (
  {_UNPIVOT}
),
scored AS (
  SELECT *, avg(x) OVER (PARTITION BY trading_day, factor) AS m,
    CASE WHEN min(x) OVER (PARTITION BY trading_day, factor) < max(x) OVER (PARTITION BY trading_day, factor)
      THEN stddev_pop(x) OVER (PARTITION BY trading_day, factor) END AS s
  FROM means
)
SELECT trading_day, stock, sum(coalesce(w, 0) * coalesce((x - m) / s, 0)) AS score,
  CAST(row_number() OVER (PARTITION BY trading_day ORDER BY sum(coalesce(w, 0) * coalesce((x - m) / s, 0)) DESC, stock) AS INTEGER) AS rank
FROM scored LEFT JOIN weights USING (trading_day, factor)
WHERE trading_day > (SELECT min(trading_day) FROM days)
GROUP BY trading_day, stock"""
