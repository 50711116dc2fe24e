"""The per-day CSV sink of the factor series, and its reader.

Each output file is ``MMDD.csv``: a header ``tradeTime,alpha_1,...,alpha_20``
and one line per bucket, ascending by day and time, with ``tradeTime`` as
six digits and the factors as 32-bit floats. Days of different years that
share a month-day share a file (the day's year is not in the file).

Spark writes the files (one task per month-day, so each file is sorted
and whole) into ``mmdd=MMDD/`` folders through its normal job commit, and
each finished part file is then renamed to ``MMDD.csv`` with the Hadoop file
system API. Rows never pass through the driver.

Replacement follows Spark's overwrite modes: ``replace="all"`` clears the
whole folder first (so days absent from the run disappear, as do leftovers
of an attempt that stopped midway); ``replace="days"`` uses dynamic partition
overwrite and replaces only the month-days present in the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import mmdd_label, time_label
from ..schema import FACTOR_NAMES

_DIR_PREFIX = "mmdd="


def daily_lines(series: DataFrame) -> DataFrame:
    """The factor series in file form: ``mmdd`` and the file's columns, in file order.

    ``series`` needs ``trading_day``, ``bucket_time`` and ``alpha_1..alpha_20``.
    One shuffle puts each month-day in one task; the sort keeps day then time.
    """
    rows = series.select(
        mmdd_label("trading_day").alias("mmdd"),
        "trading_day",
        "bucket_time",
        time_label("bucket_time").alias("tradeTime"),
        *[F.col(f).cast("float").alias(f) for f in FACTOR_NAMES],
    )
    ordered = rows.repartition("mmdd").sortWithinPartitions("mmdd", "trading_day", "bucket_time")
    return ordered.drop("trading_day", "bucket_time")


def write_daily_files(series: DataFrame, path: str, replace: str = "all") -> None:
    """Write one ``MMDD.csv`` per month-day of ``series`` under ``path``.

    ``replace="all"`` replaces the folder's whole content; ``replace="days"``
    replaces only the files of month-days in ``series`` and keeps the others.
    """
    if replace not in ("all", "days"):
        raise ValueError("replace must be 'all' or 'days'")
    # The series has one row per day and bucket, so it is kept for the two uses below: the
    # list of month-days this run writes (only their folders are renamed) and the write.
    series = series.persist()
    days = sorted(r[0] for r in series.select(mmdd_label("trading_day").alias("m")).distinct().collect())
    writer = (
        daily_lines(series).write.partitionBy("mmdd")
        .mode("overwrite")
        .option("header", "true")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .option("partitionOverwriteMode", "dynamic" if replace == "days" else "static")
    )
    writer.csv(path)
    series.unpersist()
    _rename_parts(series.sparkSession, path, days)


def _hadoop(spark: SparkSession, path: str):
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, conf, p, p.getFileSystem(conf)


def _rename_parts(spark: SparkSession, path: str, days: list[str]) -> None:
    """Move each ``mmdd=MMDD/part-*.csv`` written by this run (month-days ``days``) to ``MMDD.csv``.

    The rename replaces an existing ``MMDD.csv`` in one step; the emptied
    ``mmdd=MMDD`` folder, made by this run, is then removed.
    """
    jvm, conf, root, fs = _hadoop(spark, path)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(root.toUri(), conf)
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    for day in days:
        folder = jvm.org.apache.hadoop.fs.Path(root, _DIR_PREFIX + day)
        name = folder.getName()
        parts = [f.getPath() for f in fs.listStatus(folder) if f.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
        target = jvm.org.apache.hadoop.fs.Path(root, name[len(_DIR_PREFIX):] + ".csv")
        fc.rename(parts[0], target, overwrite)
        fs.delete(folder, True)


def read_daily_files(spark: SparkSession, path: str) -> DataFrame:
    """The data lines of every ``MMDD.csv`` under ``path``.

    Columns: ``mmdd``, ``line_no`` (1 = first line after the header),
    ``tradeTime`` and the 20 factors as floats. Each file is read whole by
    one task, which keeps line numbers exact; a file holds one month-day.
    """
    files = (
        spark.read.text(path.rstrip("/") + "/*.csv", wholetext=True)
        .select(F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.csv$", 1).alias("mmdd"),
                F.split(F.regexp_replace("value", "\n$", ""), "\n", -1).alias("_lines"))
    )
    lines = files.select("mmdd", F.posexplode("_lines").alias("line_no", "line")).where(F.col("line_no") > 0)
    arr = F.split("line", ",", -1)
    return lines.select(
        "mmdd",
        F.col("line_no").cast("int"),
        arr[0].alias("tradeTime"),
        *[arr[i + 1].cast("float").alias(f) for i, f in enumerate(FACTOR_NAMES)],
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Every file under ``path``, recursively, with its number of data lines.

    Hidden and temporary entries are listed too (a leftover ``_temporary``
    or staging folder shows up); only the file system's own checksum files
    are skipped. ``n_lines`` counts the lines after the header of an
    ``MMDD.csv`` and is 0 for any other file.
    """
    jvm, conf, root, fs = _hadoop(spark, path)
    names = []
    prefix = fs.makeQualified(root).toUri().getPath().rstrip("/") + "/"
    it = fs.listFiles(root, True)
    while it.hasNext():
        name = it.next().getPath().toUri().getPath()[len(prefix):]
        base = name.rsplit("/", 1)[-1]
        if not (base.startswith(".") and base.endswith(".crc")):
            names.append(name)
    listed = spark.createDataFrame([(n,) for n in names], "file_name string")
    counts = read_daily_files(spark, path).groupBy(F.concat("mmdd", F.lit(".csv")).alias("file_name")).agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    out = listed.join(counts, "file_name", "left")
    return out.select("file_name", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"))
