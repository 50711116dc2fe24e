"""The versions of each book: what was known about a stock's snapshot at which moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.sequence import collapse_copies
from ..schema import NUMERIC_COLS
from ..sources.snapshots import prepare_snapshots

BOOK = ["stock", "trading_day", "trade_time"]


def version_history(snapshots: DataFrame) -> DataFrame:
    """Every version of each stock's book at each time, with the period in which it was the latest known.

    Rows of one stock, day and time in order of arrival; a new version starts
    where any number changes. ``known_to`` is when the next version arrived, NULL
    for the last, so a reader who takes the version in force at some moment sees
    no later correction. Exact repeats only add to ``n_rows``.
    """
    rows = collapse_copies(prepare_snapshots(snapshots).drop("code").where("stock <> 0"))
    arrival = Window.partitionBy(*BOOK).orderBy("recv_ts", *NUMERIC_COLS)
    numbers = F.struct(*NUMERIC_COLS)
    before = F.lag(numbers).over(arrival)
    rows = rows.withColumn("_new", (before.isNull() | (before != numbers)).cast("int"))
    rows = rows.withColumn("version_no", F.sum("_new").over(arrival.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    best = ["bp1", "bv1", "ap1", "av1"]
    versions = rows.groupBy(*BOOK, "version_no").agg(
        F.min("recv_ts").alias("known_from"), F.sum("n_copies").alias("n_rows"), *[F.first(c).alias(c) for c in best])
    following = F.lead("known_from").over(Window.partitionBy(*BOOK).orderBy("version_no"))
    return versions.select(*BOOK, "version_no", "known_from", following.alias("known_to"), "n_rows", *best)
