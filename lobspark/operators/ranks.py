"""Exact ranks, medians and weighted moments within groups, safe under skew.

``value_ranks`` works on distinct values with their counts (repeated values
collapse on the map side). Spark range-partitions them by group and value, each
partition ranks its own part of a group, and a small table with one row for each
part carries the totals of the parts before it. No group has to be sorted by
one task, however large it is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def value_ranks(df: DataFrame, group_cols: list[str], value_col: str, weight_col: str | None = None) -> DataFrame:
    """Distinct (group, value) rows with ``w`` (their total weight), ``below`` and ``n``.

    ``below`` is the total weight of the group's smaller values and ``n`` the
    group's total weight, so a value's ascending ranks run from
    ``below + 1`` to ``below + w``. NULL values are left out; NULL group keys
    form a group.
    """
    weight = F.lit(1) if weight_col is None else F.col(weight_col)
    values = df.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(F.sum(weight).alias("w"))
    parts = materialize(values.repartitionByRange(*group_cols, value_col).withColumn("_part", F.spark_partition_id()))
    group = Window.partitionBy(*group_cols)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (parts.groupBy(*group_cols, "_part").agg(F.sum("w").alias("_t"))
              .select(*[F.col(c).alias(f"_g_{c}") for c in group_cols], F.col("_part").alias("_p"),
                      F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_before"), F.sum("_t").over(group).alias("n")))
    smaller = Window.partitionBy(*group_cols, "_part").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    inside = parts.withColumn("_inside", F.coalesce(F.sum("w").over(smaller), F.lit(0)))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in group_cols], F.col("_part") == F.col("_p"))
    return inside.join(totals, same).select(
        *group_cols, value_col, "w", (F.col("_before") + F.col("_inside")).alias("below"), "n")


def group_median(df: DataFrame, group_cols: list[str], value_col: str, weight_col: str | None = None,
                 out: str | None = None) -> DataFrame:
    """Exact median per group (the mean of the two middle values for an even count), and ``n``.

    ``n`` is the group's total weight of non-NULL values. The middle values are
    found by their ranks (see :func:`value_ranks`).
    """
    ranked = value_ranks(df, group_cols, value_col, weight_col)
    lower, upper = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    middle = ranked.where((F.col("below") < upper) & (F.col("below") + F.col("w") >= lower))
    return middle.groupBy(*group_cols).agg(F.avg(value_col).alias(out or f"median_{value_col}"), F.first("n").alias("n"))


def centered_moments(df: DataFrame, group_cols: list[str], cols: list[str], pairs: list[tuple[str, str]],
                     weight_col: str, few: bool = False) -> DataFrame:
    """Per group: ``n`` (total weight), and weighted centered sums for Pearson correlations.

    Two passes keep the sums exact enough for any scale: the weighted means
    per group come first and are joined back, then ``ss_<c>`` (squares) and
    ``sp_<a>_<b>`` (cross products) are summed around them. ``ss_<c>`` is
    exactly 0 for a column that is constant in the group (checked with its
    least and greatest value, not through rounding). With ``few`` groups, such
    as one a day, their means are sent to every task, and no row is moved.
    """
    w = F.col(weight_col)
    means = df.groupBy(*group_cols).agg(
        F.sum(w).alias("n"), *[(F.sum(w * F.col(c)) / F.sum(w)).alias(f"_m_{c}") for c in cols],
        *[(F.min(c) == F.max(c)).alias(f"_const_{c}") for c in cols],
    )
    joined = df.join(F.broadcast(means) if few else means, group_cols)
    dev = {c: F.col(c) - F.col(f"_m_{c}") for c in cols}
    return joined.groupBy(*group_cols).agg(
        F.first("n").alias("n"),
        *[F.first(f"_m_{c}").alias(f"_m_{c}") for c in cols],
        *[F.when(F.first(f"_const_{c}"), F.lit(0.0)).otherwise(F.sum(w * dev[c] * dev[c])).alias(f"ss_{c}")
          for c in cols],
        *[F.sum(w * dev[a] * dev[b]).alias(f"sp_{a}_{b}") for a, b in pairs],
    )


def pearson(sp: Column, ssa: Column, ssb: Column) -> Column:
    """Correlation from centered sums; NULL when either side is constant."""
    return F.when((ssa > 0) & (ssb > 0), sp / F.sqrt(ssa * ssb))
