"""Trading-day and session-time expressions.

Days are ``YYYYMMDD`` integers and times ``HHMMSS`` integers in local
exchange time, so no time zone is ever involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trading sessions in seconds of day: 09:00:00-11:30:00 and 13:00:00-15:00:00.
MORNING_OPEN = 9 * 3600
MORNING_CLOSE = 11 * 3600 + 30 * 60
AFTERNOON_OPEN = 13 * 3600
AFTERNOON_CLOSE = 15 * 3600

# Continuous-trading and call-auction windows as HHMMSS bounds.
CONTINUOUS = ((93000, 113000), (130000, 150000))
CALL_AUCTION = (91500, 92500)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(c: Column, n: int) -> Column:
    """Integer division of a non-negative integer column by a positive constant."""
    return F.floor(c / F.lit(n)).cast("long")


def hhmmss_to_seconds(t: Column | str) -> Column:
    """``HHMMSS`` to seconds of day, without checking minutes or seconds.

    93075 reads as 9:30:75, i.e. 34275 s; a time with milliseconds appended
    (``HHMMSSmmm``) reads as a very large hour.
    """
    t = _col(t).cast("long")
    return idiv(t, 10000) * 3600 + (idiv(t, 100) % 100) * 60 + t % 100


def seconds_to_hhmmss(s: Column | str) -> Column:
    s = _col(s).cast("long")
    return (idiv(s, 3600) * 10000 + (idiv(s, 60) % 60) * 100 + s % 60).cast("int")


SESSIONS = ((MORNING_OPEN, MORNING_CLOSE), (AFTERNOON_OPEN, AFTERNOON_CLOSE))


def session_bucket(t: Column | str, sessions: tuple[tuple[int, int], ...] = SESSIONS) -> Column:
    """Clamp a raw ``HHMMSS`` time into the trading sessions.

    ``sessions`` are (open, close) pairs in seconds of day, in time order.
    With the default sessions, before 09:00:00 gives 09:00:00, the lunch
    break gives 11:30:00 and after 15:00:00 gives 15:00:00; every other
    second is kept as it is (no grid snapping), and seconds carry into
    minutes (93075 gives 93115).
    """
    if isinstance(t, str):
        return F.expr(session_bucket_sql(t, sessions))
    s = hhmmss_to_seconds(t)
    clamped = F.when(s < sessions[0][0], F.lit(sessions[0][0]))
    for i, (_, close) in enumerate(sessions):
        clamped = clamped.when(s <= close, s)
        if i + 1 < len(sessions):
            clamped = clamped.when(s < sessions[i + 1][0], F.lit(close))
    clamped = clamped.otherwise(F.lit(sessions[-1][1]))
    return seconds_to_hhmmss(clamped)


def session_bucket_sql(t: str, sessions: tuple[tuple[int, int], ...] = SESSIONS) -> str:
    """SQL text of :func:`session_bucket` for a column name."""
    v = f"CAST({t} AS BIGINT)"
    s = f"(({v} DIV 10000) * 3600 + (({v} DIV 100) % 100) * 60 + {v} % 100)"
    parts = [f"WHEN {s} < {sessions[0][0]} THEN {sessions[0][0]}"]
    for i, (_, close) in enumerate(sessions):
        parts.append(f"WHEN {s} <= {close} THEN {s}")
        if i + 1 < len(sessions):
            parts.append(f"WHEN {s} < {sessions[i + 1][0]} THEN {close}")
    c = f"(CASE {' '.join(parts)} ELSE {sessions[-1][1]} END)"
    return f"CAST(({c} DIV 3600) * 10000 + (({c} DIV 60) % 60) * 100 + {c} % 60 AS INT)"


def mmdd_label(day: Column | str) -> Column:
    """Month-day of a ``YYYYMMDD`` day as 4 digits (``20250102`` gives ``0102``)."""
    return F.lpad((_col(day) % 10000).cast("string"), 4, "0")


def time_label(t: Column | str) -> Column:
    """A ``HHMMSS`` integer as six digits with leading zeros (93000 gives ``093000``)."""
    return F.lpad(_col(t).cast("string"), 6, "0")


def in_continuous_session(t: Column | str) -> Column:
    t = _col(t)
    return t.between(*CONTINUOUS[0]) | t.between(*CONTINUOUS[1])


def event_time(day: Column | str, t: Column | str) -> Column:
    """Local timestamp of a ``YYYYMMDD`` day and ``HHMMSS`` time.

    NULL unless the day is a real calendar date and the time a valid
    ``HHMMSS`` (hours 0-23, minutes and seconds 0-59).
    """
    day, t = _col(day).cast("long"), _col(t).cast("long")
    hh, mm, ss = idiv(t, 10000), idiv(t, 100) % 100, t % 100
    valid = (t >= 0) & (hh <= 23) & (mm <= 59) & (ss <= 59) & (day >= 10000101) & (day <= 99991231)
    ts = F.try_make_timestamp_ntz(
        years=idiv(day, 10000).cast("int"),
        months=(idiv(day, 100) % 100).cast("int"),
        days=(day % 100).cast("int"),
        hours=hh.cast("int"),
        mins=mm.cast("int"),
        secs=ss.cast("int"),
    )
    return F.when(valid, ts)
