"""Helpers shared by the corpus operators: whole-table numbering and skew-safe lookups."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import materialize

#: A group larger than this share of all rows is spread over several join keys.
HEAVY_SHARE = 1 / 1000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def number_rows(df: DataFrame, *order: str, name: str = "position") -> DataFrame:
    """Number all rows from 0 without gaps in the given order.

    Spark's range-partitioned sort orders the rows and one small row per
    partition carries the counts before it, so no task sees the whole table.
    End ``order`` with a unique column, or equal rows are numbered in any order.
    """
    stored = materialize(df.sort(*order).withColumn("_at", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_at", 33)
    counts = stored.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    return (stored.withColumn("_part", part).join(F.broadcast(before), "_part")
            .withColumn(name, F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1))
            .drop("_part", "_before", "_at"))


def attach_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, spread_by: str, total: int,
                  how: str = "inner") -> DataFrame:
    """Join rows with the one row of their group, where a group may hold a large share of all rows.

    ``size`` is the group's row count and ``total`` the count of all rows. At
    most 1 / HEAVY_SHARE groups are heavy, so the list of them is small enough
    to broadcast; their rows are dealt over several join keys by a hash of
    ``spread_by``, and their group row is repeated once for each.
    """
    piece = max(100, int(total * HEAVY_SHARE))
    pieces = F.ceil(F.col(size) / F.lit(piece)).cast("int")
    heavy = groups.where(F.col(size) > piece).select(F.col(key).alias("_heavy"), pieces.alias("_pieces"))
    dealt = (rows.join(F.broadcast(heavy), F.col(key) == F.col("_heavy"), "left")
             .withColumn("_piece", F.pmod(F.xxhash64(spread_by), F.coalesce("_pieces", F.lit(1))).cast("int"))
             .drop("_heavy", "_pieces"))
    repeated = groups.withColumn("_piece", F.explode(F.sequence(F.lit(0), F.greatest(pieces, F.lit(1)) - 1)))
    return dealt.join(repeated, [key, "_piece"], how).drop("_piece")
