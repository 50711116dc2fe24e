"""Grouped views of the per-snapshot factors: per stock and day, per minute, per index or industry.

All views start from the distinct factor rows of :func:`factor_job.factor_rows`
(one row per distinct snapshot with its copy count and validity flags) and
aggregate them with copy weights, so repeated rows count each time without
ever being expanded, and every aggregate combines partially on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import master_code, stock_number
from ..schema import FACTOR_NAMES
from .factor_job import any_valid, factor_rows, factor_series, means_from_sums, weighted_sums


def stock_day_summary(snapshots: DataFrame) -> DataFrame:
    """Per stock and day: rows, time range, spread and imbalance statistics."""
    rows = factor_rows(snapshots)
    keys = ["stock", "trading_day"]
    sums = weighted_sums(rows, keys, ["alpha_1", "alpha_2", "alpha_5", "alpha_6", "alpha_7"])
    valid = rows.where(any_valid())
    ranges = valid.groupBy(*keys).agg(
        F.min("trade_time").alias("first_time"),
        F.max("trade_time").alias("last_time"),
        F.min("alpha_1").alias("min_spread"),
        F.max("alpha_1").alias("max_spread"),
    )
    n = F.col("n")
    return sums.join(ranges, keys).select(
        *keys, n.cast("long").alias("n_rows"), "first_time", "last_time",
        (F.col("sum_alpha_1") / n).alias("mean_spread"), "min_spread", "max_spread",
        (F.col("sum_alpha_2") / n).alias("mean_rel_spread"),
        (F.col("sum_alpha_5") / n).alias("mean_imbalance"),
        (F.col("sum_alpha_6") / n).alias("mean_bid_depth"),
        (F.col("sum_alpha_7") / n).alias("mean_ask_depth"),
    )


def _minute():
    return F.floor(F.col("bucket_time") / 100).cast("int")


def stock_minute_factors(snapshots: DataFrame) -> DataFrame:
    """Per stock, day and minute (``HHMM`` of the bucket), the mean of each factor."""
    rows = factor_rows(snapshots).withColumn("minute", _minute())
    keys = ["stock", "trading_day", "minute"]
    return means_from_sums(weighted_sums(rows, keys), keys)


def minute_bars(snapshots: DataFrame) -> DataFrame:
    """The factor series resampled per day and minute: the mean of the bucket means."""
    series = factor_series(snapshots).withColumn("minute", _minute())
    return series.groupBy("trading_day", "minute").agg(
        F.count(F.lit(1)).alias("n_buckets"), *[F.avg(f).alias(f) for f in FACTOR_NAMES]
    )


def intraday_spread_profile(snapshots: DataFrame) -> DataFrame:
    """By minute of the day over all days and stocks: relative spread, spread per depth, depth, imbalance."""
    rows = factor_rows(snapshots).withColumns({"minute": _minute(), "depth": F.col("alpha_6") + F.col("alpha_7")})
    sums = weighted_sums(rows, ["minute"], ["alpha_2", "alpha_20", "depth", "alpha_5"])
    n = F.col("n")
    return sums.select(
        "minute", n.cast("long").alias("n_rows"),
        (F.col("sum_alpha_2") / n).alias("mean_rel_spread"),
        (F.col("sum_alpha_20") / n).alias("mean_spread_per_depth"),
        (F.col("sum_depth") / n).alias("mean_depth"),
        (F.col("sum_alpha_5") / n).alias("mean_imbalance"),
    )


def member_days(snapshots: DataFrame, members: DataFrame) -> DataFrame:
    """(index_code, stock, trading_day) for each stock-day of the snapshots in force in an index.

    ``weight`` is the greatest non-null weight of the spells in force. The
    stock-days are collapsed first, so the range condition on days only
    meets one row per stock and day, joined on the stock.
    """
    stock_days = snapshots.select(stock_number("code").alias("stock"), "trading_day").distinct()
    spells = members.select("index_code", stock_number("code").alias("stock"), "from_day", "to_day", "weight")
    in_force = (F.col("from_day") <= F.col("trading_day")) & (
        F.col("to_day").isNull() | (F.col("trading_day") <= F.col("to_day"))
    )
    joined = stock_days.join(spells, "stock").where(in_force)
    return joined.groupBy("index_code", "stock", "trading_day").agg(F.max("weight").alias("weight"))


def index_factor_series(snapshots: DataFrame, members: DataFrame) -> DataFrame:
    """Per index, day and bucket, the mean factors over that day's member rows."""
    rows = factor_rows(snapshots).join(member_days(snapshots, members), ["stock", "trading_day"])
    keys = ["index_code", "trading_day", "bucket_time"]
    return means_from_sums(weighted_sums(rows, keys), keys)


def index_weighted_factor_series(snapshots: DataFrame, members: DataFrame) -> DataFrame:
    """Per index, day and bucket, the index-weight-weighted mean factors over member rows."""
    mem = member_days(snapshots, members).where(F.col("weight").isNotNull())
    rows = factor_rows(snapshots).join(mem, ["stock", "trading_day"])
    keys = ["index_code", "trading_day", "bucket_time"]
    sums = weighted_sums(rows, keys, weight=F.col("weight"))
    return sums.select(*keys, F.col("n").cast("long").alias("n_rows"), "sum_weight",
                       *[(F.col(f"sum_{f}") / F.col("sum_weight")).alias(f) for f in FACTOR_NAMES])


def industry_factor_series(snapshots: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per industry, day and bucket, the mean factors; unmatched codes or NULL industries are 'unknown'."""
    rows = factor_rows(snapshots, keep_code=True)
    master = instruments.select(F.col("code").alias("_mcode"), F.col("industry").alias("_industry"))
    joined = rows.join(master, master_code("code") == F.col("_mcode"), "left")
    joined = joined.withColumn("industry", F.coalesce("_industry", F.lit("unknown")))
    keys = ["industry", "trading_day", "bucket_time"]
    return means_from_sums(weighted_sums(joined, keys), keys)
