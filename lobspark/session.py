"""Spark session helpers shared by the jobs."""

from __future__ import annotations

import gc
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_collectors: list[list[str]] = []


def get_session(master: str | None = None, app_name: str = "lobspark", **conf: str) -> SparkSession:
    """Return the active session, or build one with settings suited to the jobs.

    Adaptive execution stays on so shuffle partitions coalesce and skewed
    partitions split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    A cluster names it in ``spark.checkpoint.dir``, and that setting is used
    as it is. Only a local-mode session without the setting gets a private
    temporary folder; anywhere else a missing setting is an error, because a
    machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="lobspark-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint root for one run's intermediate data."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


@contextmanager
def written_tables(paths: list[str]) -> Iterator[None]:
    """Adds the path of every table that :func:`materialize` writes inside the block to ``paths``."""
    _collectors.append(paths)
    try:
        yield
    finally:
        _collectors.remove(paths)


def drop_tables(spark: SparkSession, paths: list[str]) -> None:
    """Delete tables listed by :func:`written_tables` and let Spark free the shuffle files of plans that are gone."""
    for path in paths:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    paths.clear()
    gc.collect()
    spark._jvm.System.gc()


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table under the shared checkpoint folder and continue from it.

    Used where one intermediate feeds several branches of a plan: it is
    computed once instead of once per branch, and its lineage is cut, so a
    lost executor costs a re-read rather than a recomputation from the scan.
    A written table (rather than ``DataFrame.checkpoint``) is computed once
    and stays columnar and compressed.
    """
    path = scratch_path(df.sparkSession, name)
    for paths in _collectors:
        paths.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
