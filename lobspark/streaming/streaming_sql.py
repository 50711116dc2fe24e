"""Plain DuckDB statements of what the streaming jobs' final results equal, over the whole tables."""

from __future__ import annotations

from ..plans.book_state_sql import ONE_SIDED_EPISODES_SQL
from ..plans.factor_sql import clean_rows, _series
from ..plans.reports_sql import EVENT_TIME_OK, EVENT_TS

# The factor series of rows that have an event time and arrived at most 600 s after it.
STREAMING_LATE_DROP_MEANS_SQL = _series(
    where=f"WHERE {EVENT_TIME_OK} AND (epoch_us(recv_ts) - epoch_us({EVENT_TS})) / 1e6 <= 600")

_EVENTS = f"""{clean_rows()},
ev AS (SELECT *, {EVENT_TS} AS event_ts FROM clean WHERE {EVENT_TIME_OK})"""

# Per stock and one-minute event-time window: rows, mean spread and relative spread.
STREAMING_SPREAD_WINDOWS_SQL = f"""WITH {_EVENTS}
SELECT stock, time_bucket(INTERVAL 1 MINUTE, event_ts) AS window_start, count(*) AS n_rows,
  avg(CAST(ap1 AS DOUBLE) - CAST(bp1 AS DOUBLE)) AS mean_spread,
  avg((CAST(ap1 AS DOUBLE) - CAST(bp1 AS DOUBLE)) / ((CAST(ap1 AS DOUBLE) + CAST(bp1 AS DOUBLE)) / 2 + 1e-7))
    AS mean_rel_spread
FROM ev GROUP BY ALL"""

_BD = " + ".join(f"CAST(bv{i} AS DOUBLE)" for i in range(1, 6))
_AD = " + ".join(f"CAST(av{i} AS DOUBLE)" for i in range(1, 6))

# Per stock, five-minute windows sliding by one minute: rows and mean five-level imbalance.
SLIDING_IMBALANCE_WINDOWS_SQL = f"""WITH {_EVENTS},
w AS (SELECT stock, time_bucket(INTERVAL 1 MINUTE, event_ts) - k * INTERVAL 1 MINUTE AS window_start,
        (({_BD}) - ({_AD})) / (({_BD}) + ({_AD}) + 1e-7) AS imb
      FROM ev, (SELECT unnest(range(5)) AS k))
SELECT stock, window_start, count(*) AS n_rows, avg(imb) AS mean_imbalance FROM w GROUP BY ALL"""

# Per stock, sessions of rows no more than 60 s apart.
ACTIVITY_SESSION_WINDOWS_SQL = f"""WITH {_EVENTS},
g AS (SELECT stock, event_ts,
        CASE WHEN lag(event_ts) OVER (PARTITION BY stock ORDER BY event_ts) IS NULL
               OR event_ts - lag(event_ts) OVER (PARTITION BY stock ORDER BY event_ts) > INTERVAL 60 SECOND
             THEN 1 ELSE 0 END AS starts
      FROM ev),
s AS (SELECT *, sum(starts) OVER (PARTITION BY stock ORDER BY event_ts
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT stock, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS n_rows
FROM s GROUP BY stock, sid"""

# Episode starts of the one-sided book runs.
STREAMING_LIMIT_ALERTS_SQL = f"""SELECT stock, trading_day, episode_no, side, start_time
FROM ({ONE_SIDED_EPISODES_SQL})"""

# Each distinct snapshot row once.
STREAMING_DEDUP_SQL = "SELECT DISTINCT * FROM book_snapshots"
