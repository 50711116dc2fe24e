"""The factor job: snapshots to per-snapshot factors to cross-sectional means.

Plan shape: one shuffle brings the snapshots of each stock and minute together.
There they are collapsed to distinct rows with a copy count, each distinct row
gets its previous row through the chunked neighbour operator, the 20 factors
are plain column expressions, and the means are a partial/final hash aggregate
over (trading_day, bucket_time).

Repeated rows are never expanded on the way to a mean: of ``k`` equal rows the
first has the previous distinct row as its predecessor and the other ``k-1``
have their twin, whose change factors are 0. So a distinct row adds ``k``
times its one-snapshot factors, and its change factors once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.factors import EPS, all_finite, book_measures, change_factors, level_factors
from ..functions.times import SESSIONS, session_bucket
from ..operators.sequence import Neighbor, collapse_copies, expand_copies, separate_copies, with_neighbors
from ..schema import CHANGE_FACTORS, EVENT_ORDER, FACTOR_NAMES
from ..sources.snapshots import prepare_snapshots, snapshots_by_minute

PREV_VALUES = ["trade_time", "ap1", "mid", "depth_ratio"]
# The inclusive day range of twelve-bit day keys, 2014-01-01 to 2025-01-04, for runs that bound days.
BOUNDED_DAY_RANGE = (20140101, 20250104)


def filter_days(df: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Keep rows whose ``trading_day`` lies in ``[start, end]``; a missing bound is open.

    Days are compared as integers, so an impossible date inside the range stays.
    """
    if start is not None:
        df = df.where(F.col("trading_day") >= start)
    if end is not None:
        df = df.where(F.col("trading_day") <= end)
    return df


def cleaned_snapshots(snapshots: DataFrame, keep_code: bool = False,
                      day_range: tuple[int | None, int | None] | None = None) -> DataFrame:
    """Snapshot rows with ``stock`` and NULL numbers read as 0 (copies still present)."""
    base = prepare_snapshots(snapshots)
    if day_range is not None:
        base = filter_days(base, *day_range)
    if not keep_code:
        base = base.drop("code")
    return base


def distinct_snapshots(snapshots: DataFrame, keep_code: bool = False,
                       day_range: tuple[int | None, int | None] | None = None) -> DataFrame:
    """Cleaned snapshot rows, one per distinct row, with ``n_copies``.

    Without ``keep_code`` rows that differ only in the code's spelling (same
    stock) collapse too; they are interchangeable for every factor.
    """
    return collapse_copies(cleaned_snapshots(snapshots_by_minute(snapshots), keep_code, day_range))


def with_previous(distinct: DataFrame, levels: int = 5, reset_daily: bool = False,
                  order: list[str] | None = None, lag: int = 1, eps: float = EPS, with_next: bool = False) -> DataFrame:
    """Add ``mid``, ``depth_ratio`` and the values ``prev_*`` of the row ``lag`` rows earlier.

    The previous row is the stock's prior distinct row ordered by day, time,
    arrival time and then every numeric column; it crosses lunch and, unless
    ``reset_daily``, days. A previous row at time 0 counts as none. With a
    ``lag`` over 1 copies of a row are earlier rows too, so up to ``lag`` of
    them become rows of their own. ``with_next`` adds ``next_mid``, the mid of the
    stock's next distinct row of the day.
    """
    if lag > 1:
        distinct = separate_copies(distinct, lag)
    d = distinct.withColumns(book_measures(levels, names=["mid", "depth_ratio"], eps=eps))
    wanted = [Neighbor(PREV_VALUES, "prev_", across_days=not reset_daily, lag=lag)]
    if with_next:
        wanted.append(Neighbor(["mid"], "next_", "next", across_days=False))
    # The copy count never decides the order of distinct rows. With separated copies it orders them.
    out = with_neighbors(d, (order or EVENT_ORDER) + ["n_copies"], wanted)
    absent = F.col("prev_trade_time").isNull() | (F.col("prev_trade_time") == 0)
    return out.withColumns({f"prev_{v}": F.when(~absent, F.col(f"prev_{v}")) for v in PREV_VALUES})


def add_factors(rows: DataFrame, levels: int = 5, sessions: tuple[tuple[int, int], ...] = SESSIONS,
                eps: float = EPS, factors: list[str] | None = None) -> DataFrame:
    """Book measures, the chosen factors (all 20 by default) and the validity flags of each distinct row.

    ``valid_first``: the first copy's factors are all finite; ``valid_rest``:
    a later copy's are (its change factors are 0, so only the one-snapshot
    factors matter). Only the chosen factors count.
    """
    chosen = FACTOR_NAMES if factors is None else factors
    level = [f for f in chosen if f not in CHANGE_FACTORS]
    rest = ["bid_depth", "ask_depth", "bid_notional", "ask_notional", "bid_wdepth", "ask_wdepth"]
    out = rows.withColumns(book_measures(levels, names=rest, eps=eps))
    exprs = level_factors(levels, eps) | (change_factors("prev_") if len(level) < len(chosen) else {})
    out = out.withColumns({f: exprs[f] for f in chosen})
    return out.withColumns({
        "bucket_time": session_bucket("trade_time", sessions),
        "valid_rest": all_finite(level),
        "valid_first": all_finite(chosen),
    })


def factor_rows(snapshots: DataFrame, levels: int = 5, reset_daily: bool = False,
                day_range: tuple[int | None, int | None] | None = None,
                keep_code: bool = False, sessions: tuple[tuple[int, int], ...] = SESSIONS,
                lag: int = 1, eps: float = EPS, factors: list[str] | None = None, with_next: bool = False) -> DataFrame:
    """Distinct snapshot rows with their factors, before any averaging.

    ``lag`` is how many rows the change factors look back, ``eps`` the number
    added to every denominator, and ``factors`` the choice of factors to compute.
    ``with_next`` adds ``next_mid``, the mid of the stock's next distinct row of the day.
    Without a change factor or ``with_next`` no other rows are looked up, and the
    rows stay in their minutes (see :func:`..operators.sequence.by_minute`).
    """
    distinct = distinct_snapshots(snapshots, keep_code=keep_code, day_range=day_range)
    if factors is not None and not with_next and not set(factors) & set(CHANGE_FACTORS):
        return add_factors(distinct.withColumns(book_measures(levels, names=["mid", "depth_ratio"], eps=eps)), levels, sessions, eps, factors)
    rows = with_previous(distinct, levels, reset_daily, order=row_order(keep_code), lag=lag, eps=eps, with_next=with_next)
    return add_factors(rows, levels, sessions, eps, factors)


def row_order(keep_code: bool = False) -> list[str]:
    """A stock's row order: day, time, arrival, every numeric column, then the code's spelling when kept.

    The spelling only breaks ties between rows equal in everything else, so
    that every pass over the same rows (previous row, next row) orders them
    the same way.
    """
    return EVENT_ORDER + (["code"] if keep_code else [])


def series_from_rows(rows: DataFrame, factors: list[str] | None = None) -> DataFrame:
    """Cross-sectional means per day and bucket from distinct factor rows."""
    keys = ["trading_day", "bucket_time"]
    return means_from_sums(weighted_sums(rows, keys, factors), keys, factors)


def weighted_sums(rows: DataFrame, by: list[str | Column], factors: list[str] | None = None,
                  weight: Column | None = None) -> DataFrame:
    """Per group: ``n`` valid snapshot rows and ``sum_alpha_k`` over them (copies included).

    With ``weight`` each row's terms are multiplied by it and ``sum_weight``
    (the weight summed over valid rows) is added.
    """
    factors = FACTOR_NAMES if factors is None else factors
    count = "(CAST(valid_first AS BIGINT) + CAST(valid_rest AS BIGINT) * (n_copies - 1))"
    aggs = [F.expr(f"sum({count})").alias("n")]
    if weight is not None:
        rows = rows.withColumn("_weight", weight)
        aggs.append(F.expr(f"sum(_weight * {count})").alias("sum_weight"))
    for f in factors:
        term = f"(CASE WHEN valid_first THEN {f} ELSE 0.0D END)"
        if f not in CHANGE_FACTORS:
            term = f"({term} + CASE WHEN valid_rest THEN {f} * (n_copies - 1) ELSE 0.0D END)"
        aggs.append(F.expr(f"sum({term if weight is None else f'_weight * {term}'})").alias(f"sum_{f}"))
    return rows.groupBy(*by).agg(*aggs).where(F.col("n") > 0)


def any_valid() -> Column:
    """True when at least one copy of a distinct factor row survives the non-finite check."""
    return F.col("valid_first") | (F.col("valid_rest") & (F.col("n_copies") > 1))


def means_from_sums(sums: DataFrame, keys: list[str], factors: list[str] | None = None,
                    count_name: str = "n_rows") -> DataFrame:
    """Divide summed factors by the row count: the cross-sectional mean."""
    factors = FACTOR_NAMES if factors is None else factors
    return sums.select(
        *keys,
        F.col("n").cast("long").alias(count_name),
        *[(F.col(f"sum_{f}") / F.col("n")).alias(f) for f in factors],
    )


def factor_series(snapshots: DataFrame, levels: int = 5, reset_daily: bool = False,
                  day_range: tuple[int | None, int | None] | None = None,
                  factors: list[str] | None = None,
                  sessions: tuple[tuple[int, int], ...] = SESSIONS) -> DataFrame:
    """Mean of each factor over all snapshots of each trading day and session bucket.

    Unweighted over rows: a stock seen twice in a bucket counts twice, a
    missing stock is not filled in, and a bucket without rows has no row.
    ``factors`` picks the mean columns (all 20 by default); rows with any
    non-finite factor are left out either way. ``sessions`` are the trading
    sessions that times are clamped into, as seconds of the day.
    """
    rows = factor_rows(snapshots, levels, reset_daily, day_range, sessions=sessions)
    keys = ["trading_day", "bucket_time"]
    return means_from_sums(weighted_sums(rows, keys, factors), keys, factors)


def partial_sums(snapshots: DataFrame, **kwargs) -> DataFrame:
    """Mergeable partials of the factor series: per day and bucket, ``n`` and ``sum_alpha_k``."""
    rows = factor_rows(snapshots, **kwargs)
    sums = weighted_sums(rows, ["trading_day", "bucket_time"])
    return sums.select("trading_day", "bucket_time", F.col("n").cast("long").alias("n"),
                       *[f"sum_{f}" for f in FACTOR_NAMES])


def merge_partials(*partials: DataFrame) -> DataFrame:
    """Combine partial tables into means: total sum over total count, never a mean of means."""
    union = partials[0]
    for p in partials[1:]:
        union = union.unionByName(p)
    keys = ["trading_day", "bucket_time"]
    merged = union.groupBy(*keys).agg(
        F.sum("n").alias("n"), *[F.sum(f"sum_{f}").alias(f"sum_{f}") for f in FACTOR_NAMES]
    )
    return means_from_sums(merged, keys)


def snapshot_factors(snapshots: DataFrame, levels: int = 5, reset_daily: bool = False,
                     day_range: tuple[int | None, int | None] | None = None,
                     factors: list[str] | None = None, lag: int = 1, eps: float = EPS) -> DataFrame:
    """Each snapshot (repeats kept) with its stock, bucket and the chosen factors, all 20 by default.

    Rows with a non-finite factor among them are left out. Copies after the first of a
    repeated row take their twin as previous row, so their change factors are 0.
    """
    chosen = FACTOR_NAMES if factors is None else factors
    rows = factor_rows(snapshots, levels, reset_daily, day_range, keep_code=True, lag=lag, eps=eps, factors=chosen)
    rows = expand_copies(rows)
    later = F.col("copy_no") > 1
    rows = rows.withColumns({f: F.when(later, F.lit(0.0)).otherwise(F.col(f)) for f in CHANGE_FACTORS if f in chosen})
    rows = rows.where(F.when(later, F.col("valid_rest")).otherwise(F.col("valid_first")))
    return rows.select("stock", "code", "trading_day", "trade_time", "recv_ts", "bucket_time", *chosen)


def previous_rows(snapshots: DataFrame, reset_daily: bool = False) -> DataFrame:
    """Each snapshot (repeats kept) with its stock's previous row's time, ``ap1``, mid and depth ratio.

    All four are NULL without a previous row or when that row's time is 0.
    Of ``k`` equal rows the first follows the previous distinct row and each
    later copy follows its twin.
    """
    distinct = distinct_snapshots(snapshots, keep_code=True)
    rows = expand_copies(with_previous(distinct, reset_daily=reset_daily, order=row_order(True)))
    later = F.col("copy_no") > 1
    own_ok = F.col("trade_time") != 0
    prev = {
        "prev_trade_time": F.col("trade_time"),
        "prev_ap1": F.col("ap1"),
        "prev_mid": F.col("mid"),
        "prev_depth_ratio": F.col("depth_ratio"),
    }
    outs = [
        F.when(later, F.when(own_ok, own)).otherwise(F.col(name)).alias(name)
        for name, own in prev.items()
    ]
    return rows.select("stock", "code", "trading_day", "trade_time", "recv_ts",
                       outs[0].cast("int"), outs[1].cast("long"), *outs[2:])


def finite_filter_counts(snapshots: DataFrame) -> DataFrame:
    """Per trading day: ``n_in`` snapshot rows and ``n_dropped``, those with a non-finite factor."""
    rows = factor_rows(snapshots)
    first = (~F.col("valid_first")).cast("long")
    rest = (~F.col("valid_rest")).cast("long") * (F.col("n_copies") - 1)
    return rows.groupBy("trading_day").agg(
        F.sum("n_copies").cast("long").alias("n_in"),
        F.sum(first + rest).cast("long").alias("n_dropped"),
    )


def valid_copies() -> Column:
    """How many copies of a distinct factor row survive the non-finite check."""
    return F.col("valid_first").cast("long") + F.col("valid_rest").cast("long") * (F.col("n_copies") - 1)


def bucket_coverage(snapshots: DataFrame) -> DataFrame:
    """Per day and bucket of the factor series: rows, distinct stocks, stocks with several rows."""
    rows = factor_rows(snapshots).withColumn("_n", valid_copies())
    per_stock = rows.groupBy("trading_day", "bucket_time", "stock").agg(F.sum("_n").alias("_n"))
    per_stock = per_stock.where(F.col("_n") > 0)
    return per_stock.groupBy("trading_day", "bucket_time").agg(
        F.sum("_n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_stocks"),
        F.count(F.when(F.col("_n") > 1, F.lit(1))).alias("n_multi"),
    )
