"""Plain SQL statements of the factor job's results, for checking the Spark plans.

Each constant is one self-contained query over a view ``book_snapshots``
with the table's columns, written for DuckDB. It
uses the textbook formulation (an unpartitioned-by-chunk ``lag`` over each
stock) so that it is an independent statement of the result, not a copy of
the plan.
"""

from __future__ import annotations

from ..schema import NUMERIC_COLS


def _sum(parts: list[str]) -> str:
    return " + ".join(parts)


def _weight(i: int) -> str:
    return "0.333333e0" if i == 3 else f"(1e0 / {i})"


def clean_rows(where: str = "true") -> str:
    """A CTE ``clean``: snapshots that meet a condition on the table, with ``stock`` and missing numbers as 0."""
    nums = ",\n    ".join(f"COALESCE({c}, 0) AS {c}" for c in NUMERIC_COLS)
    return f"""clean AS (
  SELECT
    COALESCE(TRY_CAST(NULLIF(regexp_extract(code, '^([0-9]+)', 1), '') AS INTEGER), 0) AS stock,
    code, trading_day, trade_time, recv_ts,
    {nums}
  FROM book_snapshots WHERE {where}
)"""


def _measures(levels: int) -> str:
    rng = range(1, levels + 1)
    bd = _sum([f"CAST(bv{i} AS DOUBLE)" for i in rng])
    ad = _sum([f"CAST(av{i} AS DOUBLE)" for i in rng])
    bn = _sum([f"CAST(bp{i} AS DOUBLE) * CAST(bv{i} AS DOUBLE)" for i in rng])
    an = _sum([f"CAST(ap{i} AS DOUBLE) * CAST(av{i} AS DOUBLE)" for i in rng])
    bw = _sum([f"CAST(bv{i} AS DOUBLE) * {_weight(i)}" for i in rng])
    aw = _sum([f"CAST(av{i} AS DOUBLE) * {_weight(i)}" for i in rng])
    return f"""measured AS (
  SELECT *,
    {bd} AS bid_depth,
    {ad} AS ask_depth,
    {bn} AS bid_notional,
    {an} AS ask_notional,
    (CAST(ap1 AS DOUBLE) + CAST(bp1 AS DOUBLE)) / 2 AS mid,
    {bw} AS bid_wdepth,
    {aw} AS ask_wdepth,
    ({bd}) / (({ad}) + 1e-7) AS depth_ratio
  FROM clean
)"""


def _order(partition: str, cols: list[str] | None = None) -> str:
    # The code's spelling breaks ties between rows equal in everything else,
    # as in the Spark jobs, so the previous-row and next-row orders agree.
    cols = ", ".join(cols or ["trading_day", "trade_time", "recv_ts"] + NUMERIC_COLS + ["code"])
    return f"PARTITION BY {partition} ORDER BY {cols}"


def _factor_rows(levels: int = 5, partition: str = "stock", where: str = "",
                 clean: str | None = None, order_cols: list[str] | None = None) -> str:
    order = _order(partition, order_cols)
    return f"""WITH {clean or clean_rows()},
{_measures(levels)},
lagged AS (
  SELECT *,
    LAG(trade_time) OVER ({order}) AS p_time,
    LAG(ap1) OVER ({order}) AS p_ap1,
    LAG(mid) OVER ({order}) AS p_mid,
    LAG(depth_ratio) OVER ({order}) AS p_dr,
    CASE WHEN LEAD(trading_day) OVER ({order}) = trading_day THEN LEAD(mid) OVER ({order}) END AS n_mid
  FROM measured {where}
),
factors AS (
  SELECT *,
    CAST(CASE
      WHEN (CAST(trade_time AS BIGINT) // 10000) * 3600 + ((CAST(trade_time AS BIGINT) // 100) % 100) * 60
           + CAST(trade_time AS BIGINT) % 100 < 32400 THEN 32400
      WHEN (CAST(trade_time AS BIGINT) // 10000) * 3600 + ((CAST(trade_time AS BIGINT) // 100) % 100) * 60
           + CAST(trade_time AS BIGINT) % 100 <= 41400
        THEN (CAST(trade_time AS BIGINT) // 10000) * 3600 + ((CAST(trade_time AS BIGINT) // 100) % 100) * 60
           + CAST(trade_time AS BIGINT) % 100
      WHEN (CAST(trade_time AS BIGINT) // 10000) * 3600 + ((CAST(trade_time AS BIGINT) // 100) % 100) * 60
           + CAST(trade_time AS BIGINT) % 100 < 46800 THEN 41400
      WHEN (CAST(trade_time AS BIGINT) // 10000) * 3600 + ((CAST(trade_time AS BIGINT) // 100) % 100) * 60
           + CAST(trade_time AS BIGINT) % 100 <= 54000
        THEN (CAST(trade_time AS BIGINT) // 10000) * 3600 + ((CAST(trade_time AS BIGINT) // 100) % 100) * 60
           + CAST(trade_time AS BIGINT) % 100
      ELSE 54000 END AS BIGINT) AS bucket_s,
    CAST(ap1 AS DOUBLE) - CAST(bp1 AS DOUBLE) AS alpha_1,
    (CAST(ap1 AS DOUBLE) - CAST(bp1 AS DOUBLE)) / (mid + 1e-7) AS alpha_2,
    mid AS alpha_3,
    (CAST(bv1 AS DOUBLE) - CAST(av1 AS DOUBLE)) / (CAST(bv1 AS DOUBLE) + CAST(av1 AS DOUBLE) + 1e-7) AS alpha_4,
    (bid_depth - ask_depth) / (bid_depth + ask_depth + 1e-7) AS alpha_5,
    bid_depth AS alpha_6,
    ask_depth AS alpha_7,
    bid_depth - ask_depth AS alpha_8,
    bid_depth / (ask_depth + 1e-7) AS alpha_9,
    (CAST(t_bid_vol AS DOUBLE) - CAST(t_ask_vol AS DOUBLE))
      / (CAST(t_bid_vol AS DOUBLE) + CAST(t_ask_vol AS DOUBLE) + 1e-7) AS alpha_10,
    bid_notional / (bid_depth + 1e-7) AS alpha_11,
    ask_notional / (ask_depth + 1e-7) AS alpha_12,
    (bid_notional + ask_notional) / (bid_depth + ask_depth + 1e-7) AS alpha_13,
    ask_notional / (ask_depth + 1e-7) - bid_notional / (bid_depth + 1e-7) AS alpha_14,
    (bid_depth - ask_depth) / {float(levels)}e0 AS alpha_15,
    (bid_wdepth - ask_wdepth) / (bid_wdepth + ask_wdepth + 1e-7) AS alpha_16,
    CASE WHEN p_time IS NULL OR p_time = 0 THEN 0e0 ELSE CAST(ap1 AS DOUBLE) - CAST(p_ap1 AS DOUBLE) END AS alpha_17,
    CASE WHEN p_time IS NULL OR p_time = 0 THEN 0e0 ELSE mid - p_mid END AS alpha_18,
    CASE WHEN p_time IS NULL OR p_time = 0 THEN 0e0 ELSE depth_ratio - p_dr END AS alpha_19,
    (CAST(ap1 AS DOUBLE) - CAST(bp1 AS DOUBLE)) / (bid_depth + ask_depth + 1e-7) AS alpha_20
  FROM lagged
),
finite AS (
  SELECT *, CAST((bucket_s // 3600) * 10000 + ((bucket_s // 60) % 60) * 100 + bucket_s % 60 AS INTEGER) AS bucket_time
  FROM factors
  WHERE {" AND ".join(f"abs(alpha_{k}) < 'Infinity'::DOUBLE" for k in range(1, 21))}
)"""


def _series(levels: int = 5, partition: str = "stock", where: str = "",
            clean: str | None = None, order_cols: list[str] | None = None) -> str:
    means = ",\n  ".join(f"avg(alpha_{k}) AS alpha_{k}" for k in range(1, 21))
    return f"""{_factor_rows(levels, partition, where, clean, order_cols)}
SELECT trading_day, bucket_time, count(*) AS n_rows,
  {means}
FROM finite
GROUP BY trading_day, bucket_time"""


# Mean of the 20 factors per trading day and session bucket.
FACTOR_SERIES_SQL = _series()
# The same with the previous row confined to the trading day.
FACTOR_SERIES_DAILY_RESET_SQL = _series(partition="stock, trading_day")
# The same over all ten book levels.
FACTOR_SERIES_LEVELS_10_SQL = _series(levels=10)
# The same after keeping only days 20140101..20250104 before the lag.
FACTOR_SERIES_BOUNDED_DAYS_SQL = _series(where="WHERE trading_day BETWEEN 20140101 AND 20250104")
# Each snapshot with its bucket and factors.
SNAPSHOT_FACTORS_SQL = f"""{_factor_rows()}
SELECT stock, code, trading_day, trade_time, recv_ts, bucket_time,
  {", ".join(f"alpha_{k}" for k in range(1, 21))}
FROM finite"""



def _previous(partition: str) -> str:
    order = _order(partition)
    return f"""WITH {clean_rows()},
{_measures(5)},
lagged AS (
  SELECT stock, code, trading_day, trade_time, recv_ts,
    LAG(trade_time) OVER ({order}) AS p_time,
    LAG(ap1) OVER ({order}) AS p_ap1,
    LAG(mid) OVER ({order}) AS p_mid,
    LAG(depth_ratio) OVER ({order}) AS p_dr
  FROM measured
)
SELECT stock, code, trading_day, trade_time, recv_ts,
  CASE WHEN p_time <> 0 THEN p_time END AS prev_trade_time,
  CASE WHEN p_time <> 0 THEN p_ap1 END AS prev_ap1,
  CASE WHEN p_time <> 0 THEN p_mid END AS prev_mid,
  CASE WHEN p_time <> 0 THEN p_dr END AS prev_depth_ratio
FROM lagged"""


# Each snapshot with its stock's previous row's time, ap1, mid and depth ratio.
PREVIOUS_SNAPSHOT_SQL = _previous("stock")
# The same with the previous row taken within the trading day only.
PREVIOUS_SNAPSHOT_DAILY_SQL = _previous("stock, trading_day")

# Per snapshot, the shared book measures over levels 1-5.
BOOK_MEASURES_SQL = f"""WITH {clean_rows()},
{_measures(5)}
SELECT stock, code, trading_day, trade_time, recv_ts, bid_depth, ask_depth, bid_notional,
  ask_notional, mid, bid_wdepth, ask_wdepth, depth_ratio
FROM measured"""

# Per day and bucket, the mean best spread and mean mid change.
SPREAD_MID_CHANGE_MEANS_SQL = f"""{_factor_rows()}
SELECT trading_day, bucket_time, count(*) AS n_rows, avg(alpha_1) AS mean_spread,
  avg(alpha_18) AS mean_mid_change
FROM finite GROUP BY trading_day, bucket_time"""

# Per day and bucket, the row count and the sums of the 20 factors.
PARTIAL_SUMS_SQL = f"""{_factor_rows()}
SELECT trading_day, bucket_time, count(*) AS n,
  {", ".join(f"sum(alpha_{k}) AS sum_alpha_{k}" for k in range(1, 21))}
FROM finite GROUP BY trading_day, bucket_time"""

# Per day: rows in, and rows with a non-finite factor.
FINITE_FILTER_COUNTS_SQL = f"""{_factor_rows()}
SELECT f.trading_day, f.n_in, f.n_in - coalesce(k.n_kept, 0) AS n_dropped
FROM (SELECT trading_day, count(*) AS n_in FROM factors GROUP BY trading_day) f
LEFT JOIN (SELECT trading_day, count(*) AS n_kept FROM finite GROUP BY trading_day) k
  ON f.trading_day = k.trading_day"""

# Per day and bucket: rows, distinct stocks, stocks with several rows.
BUCKET_COVERAGE_SQL = f"""{_factor_rows()},
per_stock AS (
  SELECT trading_day, bucket_time, stock, count(*) AS n FROM finite
  GROUP BY trading_day, bucket_time, stock
)
SELECT trading_day, bucket_time, sum(n) AS n_rows, count(*) AS n_stocks,
  count(*) FILTER (WHERE n > 1) AS n_multi
FROM per_stock GROUP BY trading_day, bucket_time"""

# Month-day and time labels of each day and bucket of the factor series.
TIME_LABELS_SQL = f"""{_factor_rows()}
SELECT DISTINCT trading_day, bucket_time, lpad(CAST(trading_day % 10000 AS VARCHAR), 4, '0') AS mmdd,
  lpad(CAST(bucket_time AS VARCHAR), 6, '0') AS time_label
FROM finite"""

def bucket_sql(t: str) -> str:
    s = (f"((CAST({t} AS BIGINT) // 10000) * 3600 + ((CAST({t} AS BIGINT) // 100) % 100) * 60"
         f" + CAST({t} AS BIGINT) % 100)")
    c = (f"CASE WHEN {s} < 32400 THEN 32400 WHEN {s} <= 41400 THEN {s} WHEN {s} < 46800 THEN 41400 "
         f"WHEN {s} <= 54000 THEN {s} ELSE 54000 END")
    return f"CAST(({c}) // 3600 * 10000 + (({c}) // 60) % 60 * 100 + ({c}) % 60 AS INTEGER)"


def _daily_lines(series_sql: str) -> str:
    floats = ", ".join(f"CAST(alpha_{k} AS FLOAT) AS alpha_{k}" for k in range(1, 21))
    return f"""SELECT mmdd, CAST(row_number() OVER (PARTITION BY mmdd ORDER BY trading_day, bucket_time) AS INTEGER)
  AS line_no, lpad(CAST(bucket_time AS VARCHAR), 6, '0') AS tradeTime, {floats}
FROM (SELECT *, lpad(CAST(trading_day % 10000 AS VARCHAR), 4, '0') AS mmdd FROM ({series_sql}))"""


def daily_lines(series_sql: str) -> str:
    """The daily files' data lines of a factor series statement."""
    return _daily_lines(series_sql)


# The daily files' data lines: per month-day file, the factor series in day and time order.
DAILY_FACTOR_FILES_SQL = _daily_lines(_series())

# Per daily file, its number of data lines.
FACTOR_JOB_RESTART_SQL = f"""SELECT mmdd || '.csv' AS file_name, count(*) AS n_lines
FROM ({DAILY_FACTOR_FILES_SQL}) GROUP BY mmdd"""

# Daily files of all days, then those month-days that a run on days from
# 20250106 on produces, replaced by that run's series.
DAILY_FILES_DAY_OVERWRITE_SQL = f"""WITH first_run AS ({DAILY_FACTOR_FILES_SQL}),
second_run AS ({_daily_lines(_series(where="WHERE trading_day >= 20250106"))})
SELECT * FROM second_run
UNION ALL
SELECT * FROM first_run WHERE mmdd NOT IN (SELECT mmdd FROM second_run)"""


def feed_series(clean_ctes: str) -> str:
    """The factor series of parsed feed rows given as CTEs ending in ``clean``."""
    return _series(clean=clean_ctes, order_cols=["trading_day", "trade_time", "recv_time", "file_path", "line_no"])


def feed_rows(clean_ctes: str) -> str:
    """CTEs ending in ``finite``, the factor rows of parsed feed rows given as CTEs ending in ``clean``."""
    return _factor_rows(clean=clean_ctes, order_cols=["trading_day", "trade_time", "recv_time", "file_path", "line_no"])


def snapshot_series(where: str) -> str:
    """The factor series of those snapshots that meet a condition."""
    return _series(where=f"WHERE {where}")


# Each distinct raw time with its clamped session bucket.
SESSION_BUCKET_SQL = f"""SELECT trade_time, {bucket_sql("trade_time")} AS bucket_time
FROM (SELECT DISTINCT trade_time FROM book_snapshots)"""

# Each distinct code spelling with the integer of its leading digits.
CODE_NORMALIZE_SQL = """SELECT code,
  COALESCE(TRY_CAST(NULLIF(regexp_extract(code, '^([0-9]+)', 1), '') AS INTEGER), 0) AS stock
FROM (SELECT DISTINCT code FROM book_snapshots)"""

# Snapshots of days 20140101..20250104.
DAY_RANGE_FILTER_SQL = """SELECT code, trading_day, trade_time, recv_ts FROM book_snapshots
WHERE trading_day BETWEEN 20140101 AND 20250104"""
