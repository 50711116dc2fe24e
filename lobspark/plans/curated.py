"""Curated snapshot table: exact repeats collapsed, partitioned by trading day.

Rows whose day and time do not form a real local date-time go to a
quarantine table with the same layout. Both tables are written with dynamic
partition overwrite, so loading a day again replaces that day's partition
and reruns leave the same content. Each load also writes one marker row
without copies for each of its days, so that a day's old partition is replaced
even where the new load has no row for it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import stock_number
from ..functions.times import event_time
from ..operators.sequence import collapse_copies
from ..schema import SNAPSHOT_COLS

CURATED = "curated"
QUARANTINE = "quarantine"


def distinct_with_counts(snapshots: DataFrame) -> DataFrame:
    """One row per distinct snapshot (all 57 columns, NULLs equal) with ``stock`` and ``n_copies``."""
    rows = collapse_copies(snapshots.select(*SNAPSHOT_COLS))
    return rows.select(*SNAPSHOT_COLS, stock_number("code").alias("stock"), "n_copies")


def load_snapshots(snapshots: DataFrame, path: str) -> None:
    """Write the curated and quarantine tables under ``path`` (replacing the loaded days)."""
    rows = distinct_with_counts(snapshots)
    ok = event_time("trading_day", "trade_time").isNotNull()
    markers = snapshots.select("trading_day").distinct().withColumn("n_copies", F.lit(0).cast("long"))
    for name, cond in ((CURATED, ok), (QUARANTINE, ~ok)):
        (rows.where(cond).unionByName(markers, allowMissingColumns=True).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("trading_day").parquet(os.path.join(path, name)))


def read_curated(spark, path: str, name: str = CURATED) -> DataFrame:
    """The curated (or quarantine) table in snapshot column order."""
    df = spark.read.parquet(os.path.join(path, name)).where("n_copies > 0")
    return df.select(F.col("trading_day").cast("int"), *SNAPSHOT_COLS[1:], "stock", "n_copies")


# The curated table: distinct rows with a real date-time, with stock and copy count.
CURATED_SNAPSHOTS_SQL = f"""SELECT {", ".join(SNAPSHOT_COLS)},
  COALESCE(TRY_CAST(NULLIF(regexp_extract(code, '^([0-9]+)', 1), '') AS INTEGER), 0) AS stock,
  count(*) AS n_copies
FROM book_snapshots
WHERE try_strptime(CAST(trading_day AS VARCHAR), '%Y%m%d') IS NOT NULL AND length(CAST(trading_day AS VARCHAR)) = 8
  AND trade_time >= 0 AND trade_time // 10000 <= 23 AND (trade_time // 100) % 100 <= 59 AND trade_time % 100 <= 59
GROUP BY ALL"""
