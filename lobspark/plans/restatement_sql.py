"""Plain SQL statement of the restated factor means, for checking the Spark plan (DuckDB)."""

from __future__ import annotations

from ..schema import FACTOR_NAMES
from . import factor_sql

_ARRIVED = "recv_ts <= try_strptime(CAST(trading_day AS VARCHAR), '%Y%m%d') + INTERVAL '15:30:00'"
_PAIRS = "\nUNION ALL\n".join(
    f"SELECT trading_day, bucket_time, '{f}' AS factor, a.{f} AS first_value, b.{f} AS final_value "
    "FROM final b LEFT JOIN first a USING (trading_day, bucket_time)" for f in FACTOR_NAMES)

# Means that snapshots arriving after 15:30:00 added or moved by more than 1 percent.
LATE_DATA_RESTATEMENT_SQL = f"""WITH first AS MATERIALIZED ({factor_sql.snapshot_series(_ARRIVED)}),
final AS MATERIALIZED ({factor_sql.FACTOR_SERIES_SQL})
SELECT * FROM ({_PAIRS})
WHERE first_value IS NULL OR abs(final_value - first_value) > 0.01e0 * abs(first_value) + 1e-6"""
