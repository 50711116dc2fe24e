"""Day-at-a-time maintenance of the factor series' partial table.

A state folder holds two Parquet tables, both partitioned by ``trading_day``:

``partials``
    Per day and bucket, ``n`` and ``sum_alpha_1..20`` (see
    :func:`factor_job.partial_sums`).
``last_rows``
    Per stock and applied day, the stock's last distinct snapshot row of that
    day, all columns kept, so that the next day's first row finds its
    previous row without rereading history.

Applying a day reads only that day's snapshots and the stored last rows of
earlier days, and replaces both tables' partitions of that day (dynamic
partition overwrite). Applying the same day again therefore replaces rather
than adds, and a stopped run is repaired by running it again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import EVENT_ORDER, FACTOR_NAMES
from ..operators.sequence import by_minute, collapse_copies
from .factor_job import add_factors, cleaned_snapshots, means_from_sums, weighted_sums, with_previous

PARTIALS = "partials"
LAST_ROWS = "last_rows"
_SEED = "_seed"


def _write_day(df: DataFrame, path: str, day: int) -> None:
    """Replace the stored rows of ``day``; a marker row of nulls replaces them where there are no new ones."""
    marker = df.sparkSession.createDataFrame([(day,)], "trading_day int")
    (df.unionByName(marker, allowMissingColumns=True).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("trading_day").parquet(path))


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def apply_day(spark: SparkSession, snapshots: DataFrame, day: int, state: str, levels: int = 5) -> None:
    """Apply the snapshots of ``day`` to the state folder ``state``.

    ``snapshots`` may hold any days; only ``day`` is read (the filter reaches
    the scan). A stock's first row of the day takes as previous row the
    stock's last row of the latest earlier applied day, which joins the day's
    rows as a seed row and is left out of the sums.
    """
    raw = cleaned_snapshots(snapshots.where(F.col("trading_day") == day))
    cols = raw.columns
    marked = raw.withColumn(_SEED, F.lit(False))
    last_path = os.path.join(state, LAST_ROWS)
    if _exists(spark, last_path):
        stored = spark.read.parquet(last_path).where((F.col("trading_day") < day) & F.col("stock").isNotNull())
        # The group's stock is known not to be null. One out of the struct is not, and Spark would then check the seeds
        # for one of the two uses of the day's rows only, and read and move all rows once for each.
        seeds = stored.groupBy("stock").agg(
            F.max_by(F.struct(*EVENT_ORDER), F.col("trading_day")).alias("_r")
        ).select("stock", "_r.*").withColumn(_SEED, F.lit(True))
        marked = marked.unionByName(seeds.select(*marked.columns))
    factors = add_factors(with_previous(collapse_copies(by_minute(marked)), levels), levels)
    sums = weighted_sums(factors.where(~F.col(_SEED)), ["trading_day", "bucket_time"])
    _write_day(sums.select("trading_day", "bucket_time", "n", *[f"sum_{f}" for f in FACTOR_NAMES]),
               os.path.join(state, PARTIALS), day)

    order = F.struct(*[F.col(c) for c in EVENT_ORDER])
    last = raw.groupBy("stock").agg(F.max_by(F.struct(*cols), order).alias("_r")).select("_r.*")
    _write_day(last, last_path, day)


def stored_series(spark: SparkSession, state: str) -> DataFrame:
    """The factor means per day and bucket from the stored partial table."""
    sums = spark.read.parquet(os.path.join(state, PARTIALS)).where("n > 0")
    sums = sums.withColumn("trading_day", F.col("trading_day").cast("int"))
    return means_from_sums(sums, ["trading_day", "bucket_time"])
