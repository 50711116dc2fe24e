"""Comparing a factor run with the one it replaces, under the accepted error."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.factors import book_measures
from ..schema import FACTOR_NAMES, FEED_NUMERIC
from ..session import materialize
from ..sources.feed import parse_lines
from .factor_job import BOUNDED_DAY_RANGE, PREV_VALUES, add_factors, filter_days, series_from_rows
from .feed_job import FEED_ORDER, typed_factor_rows

KEYS = ["trading_day", "bucket_time"]


def file_order_factor_rows(rows: DataFrame) -> DataFrame:
    """Factor rows as of a run that reads every file on its own, line by line.

    The previous row is then the stock's last line before in the same file,
    whatever its time.
    """
    rows = rows.withColumns(book_measures(names=["mid", "depth_ratio"]))
    before = F.lag(F.struct(*PREV_VALUES)).over(Window.partitionBy("file_path", "stock").orderBy("line_no"))
    rows = rows.withColumn("_before", before)
    known = F.col("_before.trade_time") != 0
    return add_factors(rows.withColumns({f"prev_{v}": F.when(known, F.col(f"_before.{v}")) for v in PREV_VALUES}).drop("_before"))


def compare_series(new: DataFrame, old: DataFrame, relative: float = 0.01, absolute: float = 1e-6) -> DataFrame:
    """Per trading day and factor, how far the means of two factor series lie apart.

    n_buckets are in both series and n_missing in one only; n_beyond differ by
    more than the accepted error, max_diff being the greatest of those differences.
    A day is accepted for a factor when nothing is missing or beyond.
    """
    both = new.select(*KEYS, F.struct(*FACTOR_NAMES).alias("_new")).join(
        old.select(*KEYS, F.struct(*FACTOR_NAMES).alias("_old")), KEYS, "full")
    pairs = F.inline(F.array(*[
        F.struct(F.lit(f).alias("factor"), F.col(f"_new.{f}").alias("new"), F.col(f"_old.{f}").alias("old")) for f in FACTOR_NAMES]))
    gap = F.abs(F.col("new") - F.col("old"))
    beyond = F.when(gap > relative * F.abs("old") + absolute, gap)
    report = both.select(*KEYS, pairs).groupBy("trading_day", "factor").agg(
        F.count(gap).alias("n_buckets"), F.count_if(gap.isNull()).alias("n_missing"), F.count(beyond).alias("n_beyond"),
        F.max(beyond).alias("max_diff"))
    return report.withColumn("accepted", (F.col("n_missing") == 0) & (F.col("n_beyond") == 0))


def accept_feed_run(lines: DataFrame) -> DataFrame:
    """Compare today's factor run on feed lines with one in file order over the bounded day range.

    The lines are parsed once; both runs start from the same typed rows.
    """
    typed = parse_lines(lines).select(F.col("code").alias("stock"), *FEED_ORDER, *FEED_NUMERIC, F.lit(1).cast("long").alias("n_copies"))
    typed = materialize(typed, "typed-lines")
    old = series_from_rows(file_order_factor_rows(filter_days(typed, *BOUNDED_DAY_RANGE)))
    return compare_series(series_from_rows(typed_factor_rows(typed)), old)
