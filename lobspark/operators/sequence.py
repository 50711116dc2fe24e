"""Neighbouring rows of a stock's snapshot sequence, safe under key skew.

A plain ``lag(...) OVER (PARTITION BY stock ORDER BY ...)`` sends all of a
stock's history to one task, so a single hot instrument (one fund can carry a
large share of the feed) becomes one enormous sort. Here the sequence is cut
into chunks of one stock, one day and one minute of ``trade_time``; a chunk
holds at most the snapshots a stock produces in a minute. The neighbours of a
chunk's first (or last) rows come from a small per-chunk table (one row per
stock and minute of history, whatever the number of snapshots), ordered per
stock and joined to the chunk.

Whole rows are wide, so they are moved once (see :func:`by_minute`). Exact
repeated rows are collapsed where they arrive (see :func:`collapse_copies`),
before anything is sorted, so a row repeated a huge number of times takes no
more memory than any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"


def collapse_copies(df: DataFrame, count_col: str = "n_copies") -> DataFrame:
    """One row per distinct row of ``df`` with its number of occurrences.

    The count is combined on the map side before a shuffle, so repeats of one
    row never gather in a single task. Rows that :func:`by_minute` has brought
    together are counted in place. NULLs compare equal.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def expand_copies(df: DataFrame, count_col: str = "n_copies", index_col: str = "copy_no") -> DataFrame:
    """Undo :func:`collapse_copies`: repeat each row ``count_col`` times, numbering copies from 1."""
    return df.withColumn(index_col, F.explode(F.sequence(F.lit(1), F.col(count_col).cast("int"))))


def separate_copies(df: DataFrame, most: int, count_col: str = "n_copies") -> DataFrame:
    """Rows of their own for up to ``most`` copies of each row; the last of them stands for all further copies.

    A row that looks ``most`` rows back then meets the same values as among all
    copies, while no row is repeated more than ``most`` times.
    """
    rows = F.least(F.col(count_col), F.lit(most))
    out = df.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), rows.cast("long"))))
    left = F.when(F.col("_copy") == rows, F.col(count_col) - F.col("_copy") + 1).otherwise(F.lit(1))
    return out.withColumn(count_col, left.cast("long")).drop("_copy")


def minute_chunk(time_col: str = "trade_time") -> Column:
    """Chunk number of a raw ``HHMMSS`` time within its day; never decreases as time grows."""
    return F.floor(F.col(time_col) / F.lit(100)).cast("long")


def by_minute(df: DataFrame, part_col: str = "stock", day_col: str = "trading_day", time_col: str = "trade_time") -> DataFrame:
    """Bring the rows of one stock, day and minute together and add the minute as a column.

    Everything that works within a minute can follow without moving the rows again:
    :func:`collapse_copies`, :func:`with_neighbors` and :func:`with_running_totals`.
    """
    return df.withColumn(CHUNK, minute_chunk(time_col)).repartition(part_col, day_col, CHUNK)


@dataclass(frozen=True)
class Neighbor:
    """Which row to look at: the one ``lag`` rows before (or after) each row, and the ``values`` to take from it."""

    values: list[str]
    prefix: str
    direction: str = "prev"
    across_days: bool = True
    lag: int = 1

    def __post_init__(self) -> None:
        if self.lag < 1:
            raise ValueError("lag must be at least 1")
        if self.direction not in ("prev", "next"):
            raise ValueError("direction must be 'prev' or 'next'")


def with_neighbor(df: DataFrame, values: list[str], order_cols: list[str], *, direction: str = "prev", across_days: bool = True,
                  prefix: str | None = None, lag: int = 1, **columns: str) -> DataFrame:
    """Attach the values of the row ``lag`` rows before (or after) each row (see :func:`with_neighbors`).

    The default ``prefix`` is ``prev_`` or ``next_``.
    """
    wanted = Neighbor(values, f"{direction}_" if prefix is None else prefix, direction, across_days, lag)
    return with_neighbors(df, order_cols, [wanted], **columns)


def with_neighbors(df: DataFrame, order_cols: list[str], wanted: list[Neighbor], *, part_col: str = "stock",
                   day_col: str = "trading_day", time_col: str = "trade_time") -> DataFrame:
    """Attach the values of other rows of each row's sequence.

    A sequence is ``part_col``'s rows ordered by ``day_col`` and then by
    ``order_cols`` (which must start with ``time_col``). Without
    ``across_days`` each day starts a new sequence. The new columns are
    ``prefix + v`` for each ``v`` in ``values``; they are NULL on a
    sequence's first (for ``prev``) or last (for ``next``) ``lag`` rows. Rows
    equal in every order column are ordered arbitrarily among themselves.
    Rows that :func:`by_minute` has brought together are not moved again.
    """
    within = [F.col(c) for c in order_cols if c != day_col]
    key = [part_col, day_col, CHUNK]
    rows = df if CHUNK in df.columns else by_minute(df, part_col, day_col, time_col)
    chunk = Window.partitionBy(*key)
    ordered = chunk.orderBy(*within)

    # The rows of every chunk next to the following (or previous) one, farthest first. This table has one row
    # per stock and minute of history, so its windows stay small.
    marked, edges = rows, []
    for i, x in enumerate(wanted):
        back, vals = x.direction == "prev", F.struct(*x.values)
        if x.lag == 1:
            pick = F.max_by if back else F.min_by
            edges.append(F.array(pick(vals, F.struct(*within))).alias(f"_v{i}"))
        else:
            from_edge = chunk.orderBy(*[c.desc() if back else c.asc() for c in within])
            marked = marked.withColumn(f"_at{i}", -F.row_number().over(from_edge))
            near = F.when(F.col(f"_at{i}") >= -x.lag, F.struct(f"_at{i}", vals.alias("_r")))
            edges.append(F.sort_array(F.collect_list(near))["_r"].alias(f"_v{i}"))
    edge = marked.groupBy(*key).agg(*edges)
    for i, x in enumerate(wanted):
        way = F.asc if x.direction == "prev" else F.desc
        sequence = Window.partitionBy(part_col).orderBy(way(day_col), way(CHUNK))
        near = F.collect_list(F.struct(F.col(day_col).alias("_day"), f"_v{i}")).over(sequence.rowsBetween(-x.lag, -1))
        # Days are told apart here: a window for each day would let Spark move the whole rows once more for this table.
        edge = edge.withColumn(f"_n{i}", near)
        if not x.across_days:
            edge = edge.withColumn(f"_n{i}", F.filter(f"_n{i}", lambda e: e["_day"] == F.col(day_col)))
        edge = edge.withColumn(f"_n{i}", F.flatten(F.col(f"_n{i}._v{i}")))
    outside = edge.select(*key, *[f"_n{i}" for i in range(len(wanted))])

    # A row looks within its own chunk first, and beyond its start (or end) in the rows of the chunks next to it.
    at = F.row_number().over(ordered)
    places = {"_first": at} | ({"_last": F.count(F.lit(1)).over(chunk) - at + 1} if any(x.direction == "next" for x in wanted) else {})
    inside = {f"_i{i}": (F.lag if x.direction == "prev" else F.lead)(F.struct(*x.values), x.lag).over(ordered) for i, x in enumerate(wanted)}
    both = rows.withColumns(places | inside).join(outside, key, "left")
    found = {}
    for i, x in enumerate(wanted):
        place = F.col("_first" if x.direction == "prev" else "_last")
        beyond = F.get(f"_n{i}", (F.size(f"_n{i}") - 1 - x.lag + place).cast("int"))
        found |= {x.prefix + v: F.when(place > x.lag, F.col(f"_i{i}")[v]).otherwise(beyond[v]) for v in x.values}
    return both.select(*[c for c in df.columns if c != CHUNK], *[c.alias(name) for name, c in found.items()])


def with_running_totals(
    df: DataFrame,
    weights: dict[str, Column | str],
    order_cols: list[str],
    *,
    part_cols: list[str] | None = None,
    day_col: str = "trading_day",
    time_col: str = "trade_time",
    across_days: bool = False,
) -> DataFrame:
    """Add one running sum per entry of ``weights`` (output name to weight), the row itself included.

    A sequence is the rows of one ``part_cols`` value and one day, ordered by
    ``order_cols`` (which start with ``time_col``); with ``across_days`` the
    sums run on over the part's whole history, day after day. As in
    :func:`with_neighbor`, the work is cut into one-minute chunks: each chunk
    learns the totals of the chunks before it from a small per-chunk table,
    then sums within itself, so no sequence has to fit in one task. Rows that
    :func:`by_minute` has brought together are not moved again.
    """
    part_cols = part_cols or ["stock"]
    within = [c for c in order_cols if c != day_col]
    key = [*part_cols, day_col, CHUNK]
    names = list(weights)
    if CHUNK not in df.columns:
        df = df.withColumn(CHUNK, minute_chunk(time_col)).repartition(*key)
    # Rows without a day or time have no place in a sequence. Left out here, they are left out of both uses alike.
    df = df.where(F.col(day_col).isNotNull() & F.col(CHUNK).isNotNull())
    rows = df.withColumns({f"_w_{n}": (F.col(w) if isinstance(w, str) else w) for n, w in weights.items()})
    totals = rows.groupBy(*key).agg(*[F.sum(f"_w_{n}").alias(f"_t_{n}") for n in names])
    if across_days:
        before = Window.partitionBy(*part_cols).orderBy(day_col, CHUNK)
    else:
        before = Window.partitionBy(*part_cols, day_col).orderBy(CHUNK)
    before = before.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*key, *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}")
                                    for n in names])
    upto = Window.partitionBy(*key).orderBy(*within).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = rows.join(offsets, key)
    out = joined.withColumns({n: F.col(f"_o_{n}") + F.sum(f"_w_{n}").over(upto) for n in names})
    return out.drop(CHUNK, *[f"_w_{n}" for n in names], *[f"_o_{n}" for n in names])
