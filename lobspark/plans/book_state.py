"""Per stock and day: prices, book state at the open and close, volatility, depth and activity.

Orders within a stock's day are by ``trade_time``, ``recv_ts`` and then the
numeric columns in table order, with NULL numbers read as 0. "First" and
"last" rows are ``min_by``/``max_by`` aggregates over that order, which
combine partially on the map side, so a busy stock-day never has to sit in
one task. Sequence work (returns, episodes) goes through the chunked
operators of :mod:`..operators.sequence`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import hhmmss_to_seconds, in_continuous_session
from ..operators.sequence import collapse_copies, with_neighbor, with_running_totals
from ..schema import EVENT_ORDER, NUMERIC_COLS, level_cols
from ..sources.snapshots import prepare_snapshots, snapshots_by_minute

KEYS = ["stock", "trading_day"]


def order_key() -> Column:
    """The within-day order of a stock's rows as one comparable struct."""
    return F.struct(*[F.col(c) for c in ["trade_time", "recv_ts"] + NUMERIC_COLS])


def _mid() -> Column:
    return (F.col("ap1").cast("double") + F.col("bp1").cast("double")) / 2


def _quoted_continuous(rows: DataFrame) -> DataFrame:
    return rows.where(in_continuous_session("trade_time") & (F.col("bp1") > 0) & (F.col("ap1") > 0))


def mid_ohlc(snapshots: DataFrame) -> DataFrame:
    """Open, high, low and close of the mid over continuous-session rows with both sides quoted."""
    rows = _quoted_continuous(prepare_snapshots(snapshots)).withColumn("_mid", _mid())
    return rows.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min_by("_mid", order_key()).alias("open_mid"),
        F.max("_mid").alias("high_mid"),
        F.min("_mid").alias("low_mid"),
        F.max_by("_mid", order_key()).alias("close_mid"),
    )


def _depths(levels: int = 5) -> dict[str, Column]:
    return {
        "bid_depth": sum((F.col(f"bv{i}") for i in range(2, levels + 1)), F.col("bv1")),
        "ask_depth": sum((F.col(f"av{i}") for i in range(2, levels + 1)), F.col("av1")),
    }


def last_book(snapshots: DataFrame, lo: int, hi: int, fields: list[str]) -> DataFrame:
    """Per stock and day, ``fields`` of the last row with ``lo <= trade_time <= hi``."""
    rows = prepare_snapshots(snapshots).where(F.col("trade_time").between(lo, hi)).withColumns(_depths())
    picked = rows.groupBy(*KEYS).agg(F.max_by(F.struct(*[F.col(f) for f in fields]), order_key()).alias("_r"))
    return picked.select(*KEYS, "_r.*")


def closing_state(snapshots: DataFrame) -> DataFrame:
    """The last snapshot at or before 15:00:00 (time above 0) of each stock and day."""
    return last_book(snapshots, 1, 150000,
                     ["trade_time", "recv_ts", "bp1", "bv1", "ap1", "av1", "bid_depth", "ask_depth"])


def opening_auction_state(snapshots: DataFrame) -> DataFrame:
    """The last call-auction snapshot (09:15:00-09:25:00) and whether its book is crossed."""
    out = last_book(snapshots, 91500, 92500,
                    ["trade_time", "bp1", "bv1", "ap1", "av1", "bid_depth", "ask_depth"])
    crossed = (F.col("bp1") > 0) & (F.col("ap1") > 0) & (F.col("ap1") <= F.col("bp1"))
    return out.withColumn("crossed", crossed)


def realized_variance(snapshots: DataFrame) -> DataFrame:
    """Sum of squared log mid returns between consecutive quoted continuous-session rows."""
    rows = _quoted_continuous(prepare_snapshots(snapshots_by_minute(snapshots))).drop("code")
    distinct = collapse_copies(rows).withColumn("mid", _mid())
    paired = with_neighbor(distinct, ["mid"], EVENT_ORDER, direction="prev", across_days=False)
    r2 = F.coalesce(F.pow(F.log(F.col("mid") / F.col("prev_mid")), 2), F.lit(0.0))
    return paired.groupBy(*KEYS).agg(
        (F.sum("n_copies") - 1).cast("long").alias("n_returns"),
        F.sum(r2).alias("rv"),
    )


def depth_profile(snapshots: DataFrame, levels: int = 10) -> DataFrame:
    """Per stock, day and level: mean bid and ask volume and the share of empty bid and ask prices.

    One aggregate per stock-day builds all levels' sums; the levels are then
    unfolded from that one small row.
    """
    rows = prepare_snapshots(snapshots, cols=level_cols(levels))
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i in range(1, levels + 1):
        aggs += [
            F.sum(f"bv{i}").alias(f"_bv{i}"),
            F.sum(f"av{i}").alias(f"_av{i}"),
            F.count(F.when(F.col(f"bp{i}") == 0, F.lit(1))).alias(f"_eb{i}"),
            F.count(F.when(F.col(f"ap{i}") == 0, F.lit(1))).alias(f"_ea{i}"),
        ]
    per_day = rows.groupBy(*KEYS).agg(*aggs)
    n = F.col("n_rows")
    unfolded = per_day.select(*KEYS, "n_rows", F.explode(F.array(*[
        F.struct(
            F.lit(i).alias("level"),
            (F.col(f"_bv{i}") / n).alias("mean_bid_vol"),
            (F.col(f"_av{i}") / n).alias("mean_ask_vol"),
            (F.col(f"_eb{i}") / n).alias("empty_bid_share"),
            (F.col(f"_ea{i}") / n).alias("empty_ask_share"),
        )
        for i in range(1, levels + 1)
    ])).alias("_l"))
    return unfolded.select(*KEYS, "_l.level", "n_rows", "_l.mean_bid_vol", "_l.mean_ask_vol",
                           "_l.empty_bid_share", "_l.empty_ask_share")


LUNCH_SECONDS = 13 * 3600 - (11 * 3600 + 30 * 60)


def gap_report(snapshots: DataFrame, long_gap_s: int = 30) -> DataFrame:
    """Per stock and day, the longest silence between continuous-session snapshot times.

    The lunch break is cut out, so 11:30:00 and 13:00:00 are one second
    apart. Distinct ``HHMMSS`` values inside the session ranges are at most
    about 40,000, so each stock-day's window partition stays bounded.
    """
    rows = prepare_snapshots(snapshots, cols=[]).where(in_continuous_session("trade_time"))
    times = rows.select(*KEYS, "trade_time").distinct()
    secs = hhmmss_to_seconds("trade_time")
    secs = F.when(F.col("trade_time") >= 130000, secs - LUNCH_SECONDS + 1).otherwise(secs)
    times = times.withColumn("s", secs)
    w = Window.partitionBy(*KEYS).orderBy("s", "trade_time")
    gaps = times.withColumn("_gap", F.col("s") - F.lag("s").over(w))
    return gaps.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_times"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("max_gap_s"),
        F.count(F.when(F.col("_gap") > long_gap_s, F.lit(1))).alias("n_gaps_30"),
    )


def _side() -> Column:
    """'ask' when levels 1-5 have no ask, 'bid' when no bid; NULL otherwise (both or neither)."""
    no_ask = F.lit(True)
    no_bid = F.lit(True)
    for i in range(1, 6):
        no_ask = no_ask & (F.col(f"ap{i}") == 0) & (F.col(f"av{i}") == 0)
        no_bid = no_bid & (F.col(f"bp{i}") == 0) & (F.col(f"bv{i}") == 0)
    return F.when(no_ask & ~no_bid, F.lit("ask")).when(no_bid & ~no_ask, F.lit("bid"))


def one_sided_episodes(snapshots: DataFrame) -> DataFrame:
    """Maximal runs of a stock-day's consecutive rows with the same book side empty.

    Gaps and islands: along the day, the running row count minus the running
    count of rows with a given empty side is constant within a run of that
    side and changes between runs. All counts come from one pass of the
    chunked running-total operator; the final numbering only sees one row
    per episode.
    """
    rows = prepare_snapshots(snapshots_by_minute(snapshots)).drop("code")
    distinct = collapse_copies(rows).withColumn("side", _side())
    n = F.col("n_copies")
    counted = with_running_totals(distinct, {
        "_pos_all": n,
        "_pos_ask": F.when(F.col("side") == "ask", n).otherwise(F.lit(0)),
        "_pos_bid": F.when(F.col("side") == "bid", n).otherwise(F.lit(0)),
    }, EVENT_ORDER)
    own = F.when(F.col("side") == "ask", F.col("_pos_ask")).otherwise(F.col("_pos_bid"))
    sided = counted.where(F.col("side").isNotNull()).withColumn("_island", F.col("_pos_all") - own)
    runs = sided.groupBy(*KEYS, "side", "_island").agg(
        F.min("_pos_all").alias("_first"),
        F.min_by("trade_time", order_key()).alias("start_time"),
        F.max_by("trade_time", order_key()).alias("end_time"),
        F.sum("n_copies").cast("long").alias("n_rows"),
    )
    w = Window.partitionBy(*KEYS).orderBy("_first")
    return runs.select(*KEYS, F.row_number().over(w).cast("int").alias("episode_no"), "side",
                       "start_time", "end_time", "n_rows")
