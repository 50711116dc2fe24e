"""Plain SQL statements of the version history and of the run comparison, for checking the Spark plans (DuckDB)."""

from __future__ import annotations

from ..schema import FACTOR_NAMES, NUMERIC_COLS
from ..sources import feed_sql
from . import factor_sql

_ORDER = f"(PARTITION BY stock, trading_day, trade_time ORDER BY recv_ts, {', '.join(NUMERIC_COLS)})"

# Every version of each stock's book at each time, with the period in which it was the latest known.
VERSION_HISTORY_SQL = f"""WITH {factor_sql.clean_rows()},
marked AS (
  SELECT *, hash({', '.join(NUMERIC_COLS)}) AS h, lag(h) OVER {_ORDER} AS p FROM clean WHERE stock <> 0
),
numbered AS (
  SELECT *, count(*) FILTER (p IS NULL OR p <> h) OVER {_ORDER} AS version_no FROM marked
),
versions AS (
  SELECT stock, trading_day, trade_time, version_no, min(recv_ts) AS known_from, count(*) AS n_rows,
    any_value(bp1) AS bp1, any_value(bv1) AS bv1, any_value(ap1) AS ap1, any_value(av1) AS av1
  FROM numbered GROUP BY ALL
)
SELECT *, lead(known_from) OVER (PARTITION BY stock, trading_day, trade_time ORDER BY version_no) AS known_to FROM versions"""

_NEW = feed_sql.FEED_FACTOR_SERIES_SQL.replace("FROM quote_lines", "FROM archive_lines")
_OLD = _NEW.replace("FROM measured ", "FROM measured WHERE trading_day BETWEEN 20140101 AND 20250104").replace(
    "PARTITION BY stock ORDER BY trading_day, trade_time, recv_time, file_path, line_no", "PARTITION BY file_path, stock ORDER BY line_no")
_PAIRS = "\n  UNION ALL ".join(
    f"SELECT trading_day, '{f}' AS factor, a.{f} AS old, b.{f} AS new FROM old a FULL JOIN new b USING (trading_day, bucket_time)"
    for f in FACTOR_NAMES)

# Per day and factor, how far the archive's factor means lie from those of a run that reads file by file.
RUN_ACCEPTANCE_SQL = f"""WITH new AS MATERIALIZED ({_NEW}),
old AS MATERIALIZED ({_OLD}),
gaps AS (SELECT *, abs(new - old) AS gap, gap > 0.01e0 * abs(old) + 1e-6 AS beyond FROM ({_PAIRS}))
SELECT trading_day, factor, count(gap) AS n_buckets, count(*) - count(gap) AS n_missing, count(*) FILTER (beyond) AS n_beyond,
  max(gap) FILTER (beyond) AS max_diff, n_missing = 0 AND n_beyond = 0 AS accepted
FROM gaps GROUP BY trading_day, factor"""
