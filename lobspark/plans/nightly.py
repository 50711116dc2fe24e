"""The nightly run: a night's feed lines to published factor files of one index's members.

Every line is classified once, into one written table, and all outputs come
from it: rejected lines and set-aside rows with their reasons, the factor
means, and a count of lines per file that must add up. The factors are
aggregated per file first, so the means and the counts of averaged lines are
two sums over one small table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import master_code, stock_number
from ..schema import FACTOR_NAMES, FEED_NUMERIC, FEED_POS
from ..session import materialize
from ..sources.daily_files import write_daily_files
from ..sources.feed import field_at, reject_reason, typed_fields
from .factor_job import means_from_sums, weighted_sums
from .feed_job import FEED_ORDER, typed_factor_rows

QUARANTINE, SET_ASIDE, DAILY_FILES, FILE_COUNTS = "quarantine", "set_aside", "daily", "file_counts"


def classify_lines(lines: DataFrame, instruments: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every line once with its typed fields, ``fate`` and ``reason``.

    Fates: ``rejected`` (the parser refuses the line; reasons as in the
    quarantine), ``set_aside`` (``closed_day``: not an open day of the
    calendar, else ``unknown_code``: not in the instrument master after
    trimming and upper-casing) and ``used``.
    """
    known = instruments.select(F.col("code").alias("_known")).distinct()
    open_days = calendar.where("is_open").select(F.col("cal_day").cast("int").alias("_open")).distinct()
    typed = reject_reason(lines).select(
        "file_path", "line_no", "line", F.col("reason").alias("_rejected"), *typed_fields(),
        master_code(F.coalesce(field_at(F.col("_f"), FEED_POS["code"]), F.lit(""))).alias("_code"))
    joined = typed.join(known, F.col("_code") == F.col("_known"), "left").join(
        open_days, F.col("trading_day") == F.col("_open"), "left")
    aside = F.when(F.col("_open").isNull(), "closed_day").when(F.col("_known").isNull(), "unknown_code")
    fate = F.when(F.col("_rejected").isNotNull(), "rejected").when(aside.isNotNull(), "set_aside").otherwise("used")
    return joined.select("*", fate.alias("fate"), F.coalesce("_rejected", aside).alias("reason")).drop(
        "_rejected", "_code", "_known", "_open")


def in_force(rows: DataFrame, spells: DataFrame, how: str) -> DataFrame:
    """Rows (``stock``, ``trading_day``) with, for a semi join, or without a membership spell that covers their day."""
    covers = (F.col("stock") == F.col("_member")) & (F.col("from_day") <= F.col("trading_day")) & (
        F.col("to_day").isNull() | (F.col("to_day") >= F.col("trading_day")))
    return rows.join(spells, covers, how)


def run_index_job(lines: DataFrame, instruments: DataFrame, members: DataFrame, calendar: DataFrame,
                  output: str, index_code: str = "IX300") -> DataFrame:
    """Publish the daily factor files of ``index_code``'s members under ``output``; returns the factor means.

    Previous rows are looked up among all used lines before members are chosen.
    Writes four things, each replaced as a whole: ``quarantine`` and
    ``set_aside`` (tables of file_path, line_no, reason, line), ``daily`` (one
    ``MMDD.csv`` a month-day) and ``file_counts`` (per file: n_lines, n_rejected,
    n_set_aside, n_not_member and n_averaged; the last four add up to the first).
    """
    classified = materialize(classify_lines(lines, instruments, calendar), "classified-lines")
    for fate, name in (("rejected", QUARANTINE), ("set_aside", SET_ASIDE)):
        classified.where(F.col("fate") == fate).select("file_path", "line_no", "reason", "line").write.mode(
            "overwrite").parquet(os.path.join(output, name))

    spells = members.where(F.col("index_code") == index_code).select(
        stock_number("code").alias("_member"), "from_day", "to_day").distinct()
    used = classified.where("fate = 'used'").withColumnRenamed("code", "stock")
    factors = typed_factor_rows(used.select("stock", *FEED_ORDER, *FEED_NUMERIC, F.lit(1).cast("long").alias("n_copies")))
    keys = ["trading_day", "bucket_time"]
    per_file = materialize(weighted_sums(in_force(factors, spells, "left_semi"), [*keys, "file_path"]), "file-sums")

    sums = per_file.groupBy(*keys).agg(F.sum("n").alias("n"), *[F.sum(f"sum_{f}").alias(f"sum_{f}") for f in FACTOR_NAMES])
    series = means_from_sums(sums, keys)
    write_daily_files(series, os.path.join(output, DAILY_FILES))

    others = in_force(used.groupBy("file_path", "stock", "trading_day").agg(F.count(F.lit(1)).alias("n")), spells, "left_anti")
    counted = classified.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("fate") == "rejected").alias("n_rejected"),
        F.count_if(F.col("fate") == "set_aside").alias("n_set_aside"))
    for rows, name in ((others, "n_not_member"), (per_file, "n_averaged")):
        counted = counted.join(rows.groupBy("file_path").agg(F.sum("n").alias(name)), "file_path", "left")
    counted.fillna(0).write.mode("overwrite").parquet(os.path.join(output, FILE_COUNTS))
    return series
