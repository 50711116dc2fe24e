"""Plain DuckDB statements of the monitoring reports, for checking the Spark plans.

Views: ``book_snapshots``, ``instruments``, ``index_members`` and
``exchange_calendar`` with the tables' columns.
"""

from __future__ import annotations

from ..schema import NUMERIC_COLS, SNAPSHOT_COLS

_STOCK = "COALESCE(TRY_CAST(NULLIF(regexp_extract({c}, '^([0-9]+)', 1), '') AS INTEGER), 0)"
_EVENT_OK = """(try_strptime(CAST(trading_day AS VARCHAR), '%Y%m%d') IS NOT NULL
  AND length(CAST(trading_day AS VARCHAR)) = 8 AND trade_time >= 0 AND trade_time // 10000 <= 23
  AND (trade_time // 100) % 100 <= 59 AND trade_time % 100 <= 59)"""
_EVENT_TS = f"""CASE WHEN {_EVENT_OK} THEN
  CAST(strptime(CAST(trading_day AS VARCHAR), '%Y%m%d') AS TIMESTAMP)
  + to_seconds(CAST((trade_time // 10000) * 3600 + ((trade_time // 100) % 100) * 60 + trade_time % 100 AS BIGINT))
  END"""

# Distinct snapshot rows with their number of copies.
SNAPSHOT_DEDUP_SQL = f"SELECT {', '.join(SNAPSHOT_COLS)}, count(*) AS n_copies FROM book_snapshots GROUP BY ALL"

# Per day: rows, distinct rows, repeats, distinct rows sharing code and time.
DUPLICATE_SNAPSHOT_REPORT_SQL = f"""WITH d AS ({SNAPSHOT_DEDUP_SQL}),
t AS (SELECT trading_day, code, trade_time, sum(n_copies) AS r, count(*) AS k FROM d GROUP BY ALL)
SELECT trading_day, CAST(sum(r) AS BIGINT) AS n_rows, CAST(sum(k) AS BIGINT) AS n_distinct,
  CAST(sum(r) - sum(k) AS BIGINT) AS n_repeats,
  CAST(coalesce(sum(k) FILTER (WHERE k > 1), 0) AS BIGINT) AS n_shared_time
FROM t GROUP BY trading_day"""

# Per day: rows, rows without event time, late (over 300 s), worst delay, early rows.
LATE_ARRIVAL_REPORT_SQL = f"""WITH d AS (
  SELECT trading_day, (epoch_us(recv_ts) - epoch_us({_EVENT_TS})) / 1e6 AS delay FROM book_snapshots
)
SELECT trading_day, count(*) AS n_rows, count(*) FILTER (WHERE delay IS NULL) AS n_no_event_time,
  count(*) FILTER (WHERE delay > 300) AS n_late, max(delay) AS max_delay_s,
  count(*) FILTER (WHERE delay < 0) AS n_early
FROM d GROUP BY trading_day"""


def _all_zero(prefixes: tuple[str, str]) -> str:
    return " AND ".join(f"coalesce({p}{i}, 0) = 0" for i in range(1, 6) for p in prefixes)


# Per day: rows with each kind of defect.
DATA_QUALITY_SUMMARY_SQL = f"""SELECT trading_day, count(*) AS n_rows,
  count(*) FILTER (WHERE {' OR '.join(f'{c} IS NULL' for c in NUMERIC_COLS)}) AS n_null_field,
  count(*) FILTER (WHERE NOT (trade_time BETWEEN 91500 AND 92500 OR trade_time BETWEEN 93000 AND 113000
                             OR trade_time BETWEEN 130000 AND 150000)) AS n_off_session,
  count(*) FILTER (WHERE trade_time = 0) AS n_zero_time,
  count(*) FILTER (WHERE NOT regexp_full_match(code, '[0-9]{{6}}\\.(SZ|SH)')) AS n_bad_code,
  count(*) FILTER (WHERE {' OR '.join(f'coalesce({c} < 0, false)' for c in NUMERIC_COLS)}) AS n_negative,
  count(*) FILTER (WHERE {_all_zero(('ap', 'av'))}) AS n_no_ask,
  count(*) FILTER (WHERE {_all_zero(('bp', 'bv'))}) AS n_no_bid,
  count(*) FILTER (WHERE bp1 > 0 AND ap1 > 0 AND ap1 <= bp1) AS n_crossed
FROM book_snapshots GROUP BY trading_day"""

# Code spellings that match no instrument after trimming and upper-casing.
UNKNOWN_INSTRUMENT_REPORT_SQL = """SELECT code, count(*) AS n_rows, min(trading_day) AS first_day,
  max(trading_day) AS last_day
FROM book_snapshots WHERE upper(trim(code)) NOT IN (SELECT code FROM instruments) GROUP BY code"""

# Per instrument and day, snapshots outside the listing period.
LISTING_PERIOD_CHECK_SQL = """SELECT i.code, s.trading_day, i.list_day, i.delist_day, count(*) AS n_rows
FROM book_snapshots s JOIN instruments i ON upper(trim(s.code)) = i.code
WHERE s.trading_day < i.list_day OR (i.delist_day IS NOT NULL AND s.trading_day > i.delist_day)
GROUP BY ALL"""

# Snapshot days that are not open trading days.
CALENDAR_DAY_CHECK_SQL = """SELECT s.trading_day,
  CASE WHEN c.cal_day IS NULL THEN 'not_in_calendar' ELSE 'closed' END AS reason, count(*) AS n_rows
FROM book_snapshots s LEFT JOIN exchange_calendar c ON s.trading_day = c.cal_day
WHERE c.cal_day IS NULL OR NOT c.is_open GROUP BY ALL"""

# Index joins and leaves inside the calendar's range.
INDEX_MEMBERSHIP_CHANGES_SQL = f"""WITH e AS (
  SELECT index_code, {_STOCK.format(c='code')} AS stock, 'join' AS kind, from_day AS change_day FROM index_members
  UNION ALL
  SELECT index_code, {_STOCK.format(c='code')}, 'leave', to_day FROM index_members WHERE to_day IS NOT NULL
)
SELECT DISTINCT index_code, stock, kind, CAST(change_day AS INTEGER) AS change_day FROM e
WHERE change_day BETWEEN (SELECT min(cal_day) FROM exchange_calendar) AND (SELECT max(cal_day) FROM exchange_calendar)"""

# Per index and open day, member stocks in force and their greatest weight.
INDEX_MEMBERSHIP_ASOF_SQL = f"""SELECT m.index_code, c.cal_day, {_STOCK.format(c='m.code')} AS stock,
  max(m.weight) AS weight
FROM index_members m JOIN exchange_calendar c
  ON c.is_open AND m.from_day <= c.cal_day AND (m.to_day IS NULL OR c.cal_day <= m.to_day)
GROUP BY ALL"""

# Per index and open day: members, covered members, missing members.
INDEX_COVERAGE_REPORT_SQL = f"""WITH a AS ({INDEX_MEMBERSHIP_ASOF_SQL}),
seen AS (SELECT DISTINCT {_STOCK.format(c='code')} AS stock, CAST(trading_day AS BIGINT) AS cal_day
         FROM book_snapshots)
SELECT a.index_code, a.cal_day, count(*) AS n_members, count(seen.stock) AS n_covered,
  count(*) - count(seen.stock) AS n_missing
FROM a LEFT JOIN seen ON a.stock = seen.stock AND a.cal_day = seen.cal_day
GROUP BY a.index_code, a.cal_day"""

# The curated table's content: distinct rows with a valid event time.
EVENT_TIME_OK = _EVENT_OK
EVENT_TS = _EVENT_TS
