"""Plain SQL statement of the nightly index run's factor means, for checking the Spark plan (DuckDB)."""

from __future__ import annotations

from ..schema import FACTOR_NAMES
from ..sources import feed_sql
from . import factor_sql

_USED = f"""{feed_sql.SPLIT},
parsed AS ({feed_sql.PARSED_ROWS}),
clean AS (
  SELECT p.code AS stock, p.* FROM parsed p JOIN split s USING (file_path, line_no)
  WHERE p.trading_day IN (SELECT cal_day FROM exchange_calendar WHERE is_open)
    AND upper(trim(coalesce(s.f[5], ''))) IN (SELECT code FROM instruments)
)"""

# Factor means of the feed lines of IX300's members, lines of closed days and unknown codes set aside first.
NIGHTLY_INDEX_FACTOR_RUN_SQL = f"""{factor_sql.feed_rows(_USED)}
SELECT trading_day, bucket_time, count(*) AS n_rows, {", ".join(f"avg({f}) AS {f}" for f in FACTOR_NAMES)}
FROM finite r
WHERE EXISTS (SELECT 1 FROM index_members m WHERE m.index_code = 'IX300'
  AND TRY_CAST(NULLIF(regexp_extract(m.code, '^([0-9]+)', 1), '') AS INTEGER) = r.stock
  AND m.from_day <= r.trading_day AND (m.to_day IS NULL OR m.to_day >= r.trading_day))
GROUP BY trading_day, bucket_time"""
