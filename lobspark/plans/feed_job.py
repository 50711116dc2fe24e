"""The factor job on raw feed lines: parse, validate, then the cross-sectional factor means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.factors import EPS, book_measures
from ..functions.times import SESSIONS
from ..schema import CHANGE_FACTORS, level_cols
from ..session import materialize
from ..sources.feed import parse_lines
from .factor_job import add_factors, filter_days, series_from_rows, with_previous

# Order of a stock's rows: day, time, the arrival-time text, then the line's place in the feed.
FEED_ORDER = ["trading_day", "trade_time", "recv_time", "file_path", "line_no"]


def feed_factor_rows(lines: DataFrame, levels: int = 5, reset_daily: bool = False, strict: bool = False,
                     day_range: tuple[int | None, int | None] | None = None,
                     sessions: tuple[tuple[int, int], ...] = SESSIONS, lag: int = 1, eps: float = EPS,
                     factors: list[str] | None = None) -> DataFrame:
    """Factor rows of the accepted feed lines; every line is its own row (``n_copies`` 1).

    ``levels`` above 5 also reads the deeper book levels from the lines.
    ``strict`` drops lines with a missing or empty used field, and ``day_range``
    keeps the days between two, both before previous rows are found. The change
    factors look ``lag`` rows back, ``eps`` is added to every denominator, and
    ``factors`` names the factors to compute (all 20 by default); without a
    change factor among them no previous rows are looked up. The
    typed rows feed two branches of the plan (the per-minute edge table and
    the chunk window), so they are written once as a table and read back
    rather than parsed from text twice.
    """
    numeric = ["t_bid_vol", "t_ask_vol"] + level_cols(max(levels, 5))
    parsed = parse_lines(lines, strict=strict, levels=max(levels, 5))
    if day_range is not None:
        parsed = filter_days(parsed, *day_range)
    rows = parsed.select(F.col("code").alias("stock"), *FEED_ORDER, *numeric, F.lit(1).cast("long").alias("n_copies"))
    return typed_factor_rows(rows, levels, reset_daily, sessions, lag, eps, factors)


def typed_factor_rows(rows: DataFrame, levels: int = 5, reset_daily: bool = False,
                      sessions: tuple[tuple[int, int], ...] = SESSIONS, lag: int = 1, eps: float = EPS,
                      factors: list[str] | None = None) -> DataFrame:
    """Factor rows of typed feed rows; see :func:`feed_factor_rows` for the options."""
    if factors is None or set(factors) & set(CHANGE_FACTORS):
        rows = with_previous(materialize(rows, "feed-rows"), levels, reset_daily, order=FEED_ORDER, lag=lag, eps=eps)
    else:
        rows = rows.withColumns(book_measures(levels, names=["mid", "depth_ratio"], eps=eps))
    return add_factors(rows, levels, sessions, eps, factors)


def feed_factor_series(lines: DataFrame, levels: int = 5, factors: list[str] | None = None, **options) -> DataFrame:
    """Per day and session bucket, the mean of the chosen factors (all 20 by default) over the accepted feed lines.

    ``options`` are those of :func:`feed_factor_rows`.
    """
    return series_from_rows(feed_factor_rows(lines, levels, factors=factors, **options), factors)
