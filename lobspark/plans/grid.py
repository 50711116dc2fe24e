"""Snapshots resampled to a regular 3-second grid, carrying each stock's last book forward.

Grid points are every 3 seconds of 09:30:00-11:30:00 and 13:00:00-15:00:00
(``GRID_POINTS`` of them, numbered from 0). A stock-day's rows are reduced to
one row per distinct ``trade_time`` (its last row in the day's order); each
such row covers the grid points from its own time up to, not including, the
stock's next time that day. Times compare as ``HHMMSS`` integers, so the
number of grid points before a time is plain integer arithmetic and no range
join is needed. Distinct times of a stock-day are bounded by the session
length, which bounds the one window used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.factors import book_measures, level_factors
from ..functions.times import in_continuous_session, seconds_to_hhmmss
from ..schema import level_cols
from ..sources.snapshots import prepare_snapshots
from .book_state import order_key

STEP = 3
MORNING = (93000, 113000, 9 * 3600 + 30 * 60)
AFTERNOON = (130000, 150000, 13 * 3600)
SESSION_POINTS = 2 * 3600 // STEP + 1
GRID_POINTS = 2 * SESSION_POINTS
PER_HOUR = 60 * 60 // STEP
PER_MINUTE = 60 // STEP

GRID_FACTORS = [f"alpha_{k}" for k in list(range(1, 17)) + [20]]


def _points_before(t: Column) -> Column:
    """Number of valid ``HHMMSS`` times on the 3-second grid of a whole day that are below ``t``."""
    t = t.cast("long")
    h = F.floor(t / 10000)
    m = F.floor(t / 100) % 100
    s = t % 100
    in_minute = F.when(m < 60, F.ceil(F.least(s, F.lit(60)) / STEP)).otherwise(F.lit(0))
    return h * PER_HOUR + F.least(m, F.lit(60)) * PER_MINUTE + in_minute


def grid_index_at_or_after(t: Column) -> Column:
    """Index of the first grid point at or after ``t`` (``GRID_POINTS`` when there is none; NULL for NULL)."""
    before = _points_before(t)
    morning = F.least(F.greatest(before - F.lit(MORNING[0] // 10000 * PER_HOUR + 30 * PER_MINUTE), F.lit(0)),
                      F.lit(SESSION_POINTS))
    afternoon = F.least(F.greatest(before - F.lit(AFTERNOON[0] // 10000 * PER_HOUR), F.lit(0)),
                        F.lit(SESSION_POINTS))
    return F.when(t.isNotNull(), (morning + afternoon).cast("int"))


def grid_time(i: Column) -> Column:
    """``HHMMSS`` of grid point ``i``."""
    secs = F.when(i < SESSION_POINTS, F.lit(MORNING[2]) + STEP * i).otherwise(
        F.lit(AFTERNOON[2]) + STEP * (i - SESSION_POINTS))
    return seconds_to_hhmmss(secs)


def asof_rows(snapshots: DataFrame, fields: list[str]) -> DataFrame:
    """Per stock, day and grid point with an as-of row: ``grid_time``, ``src_time`` and ``fields``."""
    rows = prepare_snapshots(snapshots).where(in_continuous_session("trade_time"))
    keys = ["stock", "trading_day"]
    per_time = rows.groupBy(*keys, "trade_time").agg(
        F.max_by(F.struct(*[F.col(f) for f in fields]), order_key()).alias("_r"))
    w = Window.partitionBy(*keys).orderBy("trade_time")
    nxt = F.lead("trade_time").over(w)
    spans = per_time.select(
        *keys, "trade_time", "_r",
        grid_index_at_or_after(F.col("trade_time")).alias("_lo"),
        F.coalesce(grid_index_at_or_after(nxt), F.lit(GRID_POINTS)).alias("_hi"),
    ).where(F.col("_hi") > F.col("_lo"))
    points = spans.select(*keys, F.col("trade_time").alias("src_time"), "_r",
                          F.explode(F.sequence("_lo", F.col("_hi") - 1)).alias("_i"))
    return points.select(*keys, grid_time(F.col("_i")).alias("grid_time"), "src_time", "_r.*")


def asof_panel(snapshots: DataFrame) -> DataFrame:
    """Each stock's best bid and ask carried onto the 3-second grid within each day."""
    return asof_rows(snapshots, ["bp1", "bv1", "ap1", "av1"])


def asof_factor_series(snapshots: DataFrame) -> DataFrame:
    """Per day and grid point, the mean over stocks of the single-snapshot factors of each as-of book."""
    fields = ["t_bid_vol", "t_ask_vol"] + level_cols(5)
    panel = asof_rows(snapshots, fields)
    factors = panel.withColumns(book_measures(5)).withColumns(level_factors(5))
    return factors.groupBy("trading_day", "grid_time").agg(
        F.count(F.lit(1)).alias("n_stocks"), *[F.avg(f).alias(f) for f in GRID_FACTORS])
