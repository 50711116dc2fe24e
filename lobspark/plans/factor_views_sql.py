"""Plain DuckDB statements of the grouped factor views, for checking the Spark plans."""

from __future__ import annotations

from .factor_sql import _factor_rows

_STOCK = "COALESCE(TRY_CAST(NULLIF(regexp_extract({c}, '^([0-9]+)', 1), '') AS INTEGER), 0)"
_MEANS = ", ".join(f"avg(alpha_{k}) AS alpha_{k}" for k in range(1, 21))

# Per stock and day: rows, time range, spread and imbalance statistics.
STOCK_DAY_SUMMARY_SQL = f"""{_factor_rows()}
SELECT stock, trading_day, count(*) AS n_rows, min(trade_time) AS first_time, max(trade_time) AS last_time,
  avg(alpha_1) AS mean_spread, min(alpha_1) AS min_spread, max(alpha_1) AS max_spread,
  avg(alpha_2) AS mean_rel_spread, avg(alpha_5) AS mean_imbalance, avg(alpha_6) AS mean_bid_depth,
  avg(alpha_7) AS mean_ask_depth
FROM finite GROUP BY stock, trading_day"""

# Per stock, day and minute, the mean factors.
STOCK_MINUTE_FACTORS_SQL = f"""{_factor_rows()}
SELECT stock, trading_day, CAST(bucket_time // 100 AS INTEGER) AS minute, count(*) AS n_rows, {_MEANS}
FROM finite GROUP BY ALL"""

# Per day and minute, the mean of the factor series' bucket means.
FACTOR_SERIES_MINUTE_BARS_SQL = f"""{_factor_rows()},
series AS (SELECT trading_day, bucket_time, {_MEANS} FROM finite GROUP BY trading_day, bucket_time)
SELECT trading_day, CAST(bucket_time // 100 AS INTEGER) AS minute, count(*) AS n_buckets, {_MEANS}
FROM series GROUP BY ALL"""

# By minute over all days and stocks.
INTRADAY_SPREAD_PROFILE_SQL = f"""{_factor_rows()}
SELECT CAST(bucket_time // 100 AS INTEGER) AS minute, count(*) AS n_rows, avg(alpha_2) AS mean_rel_spread,
  avg(alpha_20) AS mean_spread_per_depth, avg(alpha_6 + alpha_7) AS mean_depth, avg(alpha_5) AS mean_imbalance
FROM finite GROUP BY ALL"""

_MEMBERS = f"""members AS (
  SELECT index_code, {_STOCK.format(c='code')} AS stock, from_day, to_day, weight FROM index_members
)"""

# Per index, day and bucket, the mean factors over member rows.
INDEX_FACTOR_SERIES_SQL = f"""{_factor_rows()}, {_MEMBERS}
SELECT m.index_code, f.trading_day, f.bucket_time, count(*) AS n_rows,
  {", ".join(f"avg(f.alpha_{k}) AS alpha_{k}" for k in range(1, 21))}
FROM finite f JOIN (
  SELECT DISTINCT f2.stock, f2.trading_day, m2.index_code FROM (SELECT DISTINCT stock, trading_day FROM finite) f2
  JOIN members m2 ON m2.stock = f2.stock AND m2.from_day <= f2.trading_day
    AND (m2.to_day IS NULL OR f2.trading_day <= m2.to_day)
) m ON m.stock = f.stock AND m.trading_day = f.trading_day
GROUP BY m.index_code, f.trading_day, f.bucket_time"""

# Per index, day and bucket, the weight-weighted mean factors over member rows.
INDEX_WEIGHTED_FACTOR_SERIES_SQL = f"""{_factor_rows()}, {_MEMBERS},
mw AS (
  SELECT f2.stock, f2.trading_day, m2.index_code, max(m2.weight) AS w
  FROM (SELECT DISTINCT stock, trading_day FROM finite) f2
  JOIN members m2 ON m2.stock = f2.stock AND m2.from_day <= f2.trading_day
    AND (m2.to_day IS NULL OR f2.trading_day <= m2.to_day)
  GROUP BY ALL HAVING max(m2.weight) IS NOT NULL
)
SELECT mw.index_code, f.trading_day, f.bucket_time, count(*) AS n_rows, sum(mw.w) AS sum_weight,
  {", ".join(f"sum(mw.w * f.alpha_{k}) / sum(mw.w) AS alpha_{k}" for k in range(1, 21))}
FROM finite f JOIN mw ON mw.stock = f.stock AND mw.trading_day = f.trading_day
GROUP BY mw.index_code, f.trading_day, f.bucket_time"""

# Per industry, day and bucket, the mean factors.
INDUSTRY_FACTOR_SERIES_SQL = f"""{_factor_rows()}
SELECT coalesce(i.industry, 'unknown') AS industry, f.trading_day, f.bucket_time, count(*) AS n_rows,
  {", ".join(f"avg(f.alpha_{k}) AS alpha_{k}" for k in range(1, 21))}
FROM finite f LEFT JOIN instruments i ON upper(trim(f.code)) = i.code
GROUP BY ALL"""
