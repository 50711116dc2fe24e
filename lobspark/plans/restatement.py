"""Restating published factor files when snapshots arrive after the day's cut-off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.times import event_time, mmdd_label
from ..schema import FACTOR_NAMES
from ..session import materialize
from ..sources.daily_files import write_daily_files
from .factor_job import factor_series

KEYS = ["trading_day", "bucket_time"]


def arrived_by(cutoff: int) -> Column:
    """Whether a snapshot arrived by ``cutoff`` (``HHMMSS``) on its own trading day; not for days that are no real dates."""
    return F.col("recv_ts") <= event_time("trading_day", F.lit(cutoff))


def changed_means(first: DataFrame, final: DataFrame, relative: float = 0.01, absolute: float = 1e-6) -> DataFrame:
    """Factor means of ``final`` that are new or differ from ``first`` by more than the accepted error.

    One row per trading_day, bucket_time and factor with first_value (NULL where
    the first series lacks the bucket) and final_value.
    """
    before = first.select(*KEYS, F.struct(*FACTOR_NAMES).alias("_first"))
    both = final.join(before, KEYS, "left")
    pairs = F.explode(F.array(*[
        F.struct(F.lit(f).alias("factor"), F.col(f"_first.{f}").alias("first_value"), F.col(f).alias("final_value"))
        for f in FACTOR_NAMES]))
    old, new = F.col("first_value"), F.col("final_value")
    return both.select(*KEYS, pairs.alias("_p")).select(*KEYS, "_p.*").where(
        old.isNull() | (F.abs(new - old) > relative * F.abs(old) + absolute))


def restate_late_data(snapshots: DataFrame, output: str, cutoff: int = 153000) -> DataFrame:
    """Publish daily factor files as of the cut-off, restate them with all snapshots, and list what changed.

    The first files hold the factor series of the snapshots that arrived by
    ``cutoff`` on their trading day. Only the files of month-days with a listed
    change are written again; all others stay as they were published.
    """
    first = materialize(factor_series(snapshots.where(arrived_by(cutoff))), "first-series")
    write_daily_files(first, output)
    final = materialize(factor_series(snapshots), "final-series")
    changes = materialize(changed_means(first, final), "changed-means")
    changed_files = changes.select(mmdd_label("trading_day").alias("_mmdd")).distinct()
    restated = final.join(changed_files, mmdd_label("trading_day") == F.col("_mmdd"), "left_semi")
    write_daily_files(restated, output, replace="days")
    return changes
