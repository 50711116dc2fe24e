"""Snapshot table reader and the standard clean-up applied before any factor."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import stock_number_sql
from ..operators.sequence import CHUNK, by_minute
from ..schema import NUMERIC_COLS


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, e.g. ``book_snapshots``."""
    return spark.read.parquet(table_path(folder, name))


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "book_snapshots")


def snapshots_by_minute(df: DataFrame) -> DataFrame:
    """Snapshots with ``stock``, those of one stock and minute together (see :func:`..operators.sequence.by_minute`).

    Columns are moved as they are stored and prepared afterwards: Spark compiles
    one loop for reading and sending a row, and a short one runs many times faster.
    """
    return by_minute(df.withColumn("stock", F.expr(stock_number_sql("code"))))


def prepare_snapshots(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Add ``stock`` and read empty numeric fields as 0.

    ``cols`` limits the numeric columns that are kept (all 52 by default), so
    the Parquet scan reads only those. The key columns are kept as stored, and so
    is the place of rows from :func:`snapshots_by_minute`.
    """
    cols = NUMERIC_COLS if cols is None else cols
    keep = ["trading_day", "trade_time", "recv_ts", "code"]
    placed = CHUNK in df.columns
    return df.selectExpr(
        *(["stock", CHUNK] if placed else [f"{stock_number_sql('code')} AS stock"]),
        *keep,
        *[f"CAST(coalesce({c}, 0) AS BIGINT) AS {c}" for c in cols],
    )
