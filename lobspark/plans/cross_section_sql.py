"""Plain DuckDB statements of the per-snapshot analytics, for checking the Spark plans."""

from __future__ import annotations

from itertools import combinations

from ..schema import FACTOR_NAMES, NUMERIC_COLS
from .factor_sql import _factor_rows

_ROWS = _factor_rows()
_FWD = "n_mid - mid"

# Per snapshot: mid and the change to the next snapshot of the day.
FORWARD_MID_RETURN_SQL = f"""{_ROWS}
SELECT stock, code, trading_day, trade_time, recv_ts, mid, {_FWD} AS fwd_mid_change FROM finite"""

# Relative spread and imbalance standardized within each day and bucket.
CROSS_SECTION_ZSCORES_SQL = f"""{_ROWS},
s AS (SELECT *, avg(alpha_2) OVER b AS m2, stddev_pop(alpha_2) OVER b AS s2,
        avg(alpha_5) OVER b AS m5, stddev_pop(alpha_5) OVER b AS s5,
        min(alpha_2) OVER b = max(alpha_2) OVER b AS c2, min(alpha_5) OVER b = max(alpha_5) OVER b AS c5
      FROM finite WINDOW b AS (PARTITION BY trading_day, bucket_time))
SELECT stock, code, trading_day, trade_time, recv_ts, bucket_time,
  CASE WHEN NOT c2 THEN (alpha_2 - m2) / s2 END AS z_alpha_2,
  CASE WHEN NOT c5 THEN (alpha_5 - m5) / s5 END AS z_alpha_5
FROM s"""

# Exact medians per day and bucket.
CROSS_SECTION_MEDIAN_SQL = f"""{_ROWS}
SELECT trading_day, bucket_time, count(*) AS n_rows, median(alpha_2) AS median_alpha_2,
  median(alpha_5) AS median_alpha_5
FROM finite GROUP BY trading_day, bucket_time"""

# Imbalance deciles per day by least rank.
FACTOR_DECILE_RETURNS_SQL = f"""{_ROWS},
f AS (SELECT *, {_FWD} AS fwd FROM finite WHERE n_mid IS NOT NULL),
r AS (SELECT *, rank() OVER (PARTITION BY trading_day ORDER BY alpha_5) AS rk,
        count(*) OVER (PARTITION BY trading_day) AS n FROM f)
SELECT trading_day, CAST(floor(10 * (rk - 1) / n) + 1 AS INTEGER) AS decile, count(*) AS n_rows,
  avg(alpha_5) AS mean_alpha_5, avg(fwd) AS mean_fwd_mid_change
FROM r GROUP BY ALL"""

# The five snapshots with the largest absolute imbalance per day and bucket.
TOP_IMBALANCE_STOCKS_SQL = f"""{_ROWS},
r AS (SELECT *, row_number() OVER (PARTITION BY trading_day, bucket_time
        ORDER BY abs(alpha_5) DESC, stock, trade_time, recv_ts) AS rk FROM finite)
SELECT trading_day, bucket_time, CAST(rk AS INTEGER) AS rank, stock, trade_time, alpha_5 FROM r WHERE rk <= 5"""

# The ten stocks with the widest mean relative spread per day.
WIDEST_SPREAD_STOCKS_SQL = f"""{_ROWS},
s AS (SELECT stock, trading_day, count(*) AS n_rows, avg(alpha_2) AS mean_rel_spread FROM finite
      GROUP BY ALL HAVING count(*) >= 20),
r AS (SELECT *, row_number() OVER (PARTITION BY trading_day ORDER BY mean_rel_spread DESC, stock) AS rk FROM s)
SELECT trading_day, CAST(rk AS INTEGER) AS rank, stock, n_rows, mean_rel_spread FROM r WHERE rk <= 10"""

_DAY_ORDER = ", ".join(["trade_time", "recv_ts"] + NUMERIC_COLS + ["code"])

# Lag-one autocorrelation of the imbalance per stock and day.
FACTOR_AUTOCORRELATION_SQL = f"""{_ROWS},
p AS (SELECT stock, trading_day, alpha_5 AS y,
        lag(alpha_5) OVER (PARTITION BY stock, trading_day ORDER BY {_DAY_ORDER}) AS x FROM finite)
SELECT stock, trading_day, count(x) AS n_pairs,
  CASE WHEN count(x) >= 3 AND min(x) < max(x) AND min(y) FILTER (WHERE x IS NOT NULL)
    < max(y) FILTER (WHERE x IS NOT NULL) THEN corr(y, x) END AS acf1
FROM p GROUP BY stock, trading_day"""

_PAIRS = list(combinations(FACTOR_NAMES, 2))

# Pearson correlation of every pair of factors per day.
FACTOR_CORRELATION_DAILY_SQL = f"""{_ROWS},
a AS (SELECT trading_day, count(*) AS n,
  {", ".join(f"min({f}) = max({f}) AS c_{f}" for f in FACTOR_NAMES)},
  {", ".join(f"corr({x}, {y}) AS r_{x}_{y}" for x, y in _PAIRS)}
  FROM finite GROUP BY trading_day)
""" + "\nUNION ALL\n".join(
    f"SELECT trading_day, '{x}' AS factor_a, '{y}' AS factor_b, n, "
    f"CASE WHEN NOT c_{x} AND NOT c_{y} THEN r_{x}_{y} END AS corr FROM a" for x, y in _PAIRS)

# Rank correlation of each factor with the next mid change, per day.
FACTOR_RANK_IC_SQL = f"""{_ROWS},
f AS (SELECT *, {_FWD} AS fwd FROM finite WHERE n_mid IS NOT NULL),
l AS ({" UNION ALL ".join(f"SELECT trading_day, '{f}' AS factor, {f} AS x, fwd FROM f" for f in FACTOR_NAMES)}),
r AS (SELECT trading_day, factor,
        rank() OVER (PARTITION BY trading_day, factor ORDER BY x)
          + (count(*) OVER (PARTITION BY trading_day, factor, x) - 1) / 2 AS rx,
        rank() OVER (PARTITION BY trading_day, factor ORDER BY fwd)
          + (count(*) OVER (PARTITION BY trading_day, factor, fwd) - 1) / 2 AS ry
      FROM l)
SELECT trading_day, factor, count(*) AS n,
  CASE WHEN count(*) >= 3 AND min(rx) < max(rx) AND min(ry) < max(ry) THEN corr(rx, ry) END AS ic
FROM r GROUP BY trading_day, factor"""

# Snapshots far from their stock-day's median relative spread.
ROBUST_OUTLIERS_SQL = f"""{_ROWS},
m AS (SELECT stock, trading_day, median(alpha_2) AS m FROM finite GROUP BY ALL),
d AS (SELECT f.*, m.m, abs(f.alpha_2 - m.m) AS dev FROM finite f JOIN m USING (stock, trading_day)),
mad AS (SELECT stock, trading_day, median(dev) AS mad FROM d GROUP BY ALL)
SELECT stock, code, trading_day, trade_time, recv_ts, alpha_2, m, mad
FROM d JOIN mad USING (stock, trading_day) WHERE mad > 0 AND dev > 10 * mad"""

# The value at rank max(1, ceil(q n)) of each day's relative spread and imbalance.
APPROX_FACTOR_QUANTILES_SQL = f"""{_ROWS},
l AS (SELECT trading_day, 'alpha_2' AS factor, alpha_2 AS v FROM finite
      UNION ALL SELECT trading_day, 'alpha_5', alpha_5 FROM finite),
r AS (SELECT *, row_number() OVER (PARTITION BY trading_day, factor ORDER BY v) AS rn,
        count(*) OVER (PARTITION BY trading_day, factor) AS n FROM l),
q AS (SELECT unnest([0.01e0, 0.5e0, 0.99e0]) AS q)
SELECT trading_day, factor, q, v AS value FROM r JOIN q ON rn = greatest(ceil(q * n), 1)"""

# The ten stocks with the most snapshots per day.
APPROX_TOP_ACTIVE_STOCKS_SQL = """WITH c AS (
  SELECT trading_day, COALESCE(TRY_CAST(NULLIF(regexp_extract(code, '^([0-9]+)', 1), '') AS INTEGER), 0) AS stock,
    count(*) AS n_est FROM book_snapshots GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY trading_day ORDER BY n_est DESC, stock) AS rk FROM c)
SELECT trading_day, CAST(rk AS INTEGER) AS rank, stock, n_est FROM r WHERE rk <= 10"""

_SESS = "trade_time BETWEEN 93000 AND 113000 OR trade_time BETWEEN 130000 AND 150000"
_GRID = """grid AS (
  SELECT CAST((s // 3600) * 10000 + ((s // 60) % 60) * 100 + s % 60 AS INTEGER) AS grid_time
  FROM (SELECT unnest(range(34200, 41401, 3)) AS s UNION ALL SELECT unnest(range(46800, 54001, 3)))
)"""


def _asof(cols: str) -> str:
    from .factor_sql import clean_rows, _measures
    return f"""WITH {_GRID}, {clean_rows()}, {_measures(5)},
last_at AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY stock, trading_day, trade_time
                                 ORDER BY {_DAY_ORDER.replace(", ", " DESC, ")} DESC) AS rk
    FROM measured WHERE {_SESS}) WHERE rk = 1),
spans AS (
  SELECT *, lead(trade_time) OVER (PARTITION BY stock, trading_day ORDER BY trade_time) AS nt FROM last_at),
carried AS (
  SELECT s.*, g.grid_time FROM spans s JOIN grid g
    ON g.grid_time >= s.trade_time AND (s.nt IS NULL OR g.grid_time < s.nt))"""


# Each stock's best quotes carried onto the 3-second grid.
GRID_ASOF_PANEL_SQL = f"""{_asof("")}
SELECT stock, trading_day, grid_time, trade_time AS src_time, bp1, bv1, ap1, av1 FROM carried"""

# Mean single-snapshot factors over stocks' as-of books per grid point.
GRID_ASOF_FACTOR_SERIES_SQL = f"""{_asof("")}
SELECT trading_day, grid_time, count(*) AS n_stocks,
  avg(CAST(ap1 AS DOUBLE) - CAST(bp1 AS DOUBLE)) AS alpha_1,
  avg((CAST(ap1 AS DOUBLE) - CAST(bp1 AS DOUBLE)) / (mid + 1e-7)) AS alpha_2,
  avg(mid) AS alpha_3,
  avg((CAST(bv1 AS DOUBLE) - CAST(av1 AS DOUBLE)) / (CAST(bv1 AS DOUBLE) + CAST(av1 AS DOUBLE) + 1e-7)) AS alpha_4,
  avg((bid_depth - ask_depth) / (bid_depth + ask_depth + 1e-7)) AS alpha_5,
  avg(bid_depth) AS alpha_6, avg(ask_depth) AS alpha_7, avg(bid_depth - ask_depth) AS alpha_8,
  avg(bid_depth / (ask_depth + 1e-7)) AS alpha_9,
  avg((CAST(t_bid_vol AS DOUBLE) - CAST(t_ask_vol AS DOUBLE))
      / (CAST(t_bid_vol AS DOUBLE) + CAST(t_ask_vol AS DOUBLE) + 1e-7)) AS alpha_10,
  avg(bid_notional / (bid_depth + 1e-7)) AS alpha_11, avg(ask_notional / (ask_depth + 1e-7)) AS alpha_12,
  avg((bid_notional + ask_notional) / (bid_depth + ask_depth + 1e-7)) AS alpha_13,
  avg(ask_notional / (ask_depth + 1e-7) - bid_notional / (bid_depth + 1e-7)) AS alpha_14,
  avg((bid_depth - ask_depth) / 5e0) AS alpha_15,
  avg((bid_wdepth - ask_wdepth) / (bid_wdepth + ask_wdepth + 1e-7)) AS alpha_16,
  avg((CAST(ap1 AS DOUBLE) - CAST(bp1 AS DOUBLE)) / (bid_depth + ask_depth + 1e-7)) AS alpha_20
FROM carried GROUP BY trading_day, grid_time"""
