"""Even shards that keep linked documents together, by balanced label propagation.

Documents are linked through groups. In each round a group votes for the shard
that holds most of its documents and still has room, and its other documents
move there as far as the shard's quota allows, large groups first. Groups that
are still split then go whole to any shard with room, until none fits anywhere.
The other documents fill the shards to exactly even row counts.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .common import attach_groups, number_rows

#: Most rounds of moves; they end earlier when no document moves.
ROUNDS = 8
#: A group larger than this share of a shard is cut, so that each part fits in one.
MOST_OF_SHARD = 0.9


def pick(values: list[int], index: Column) -> Column:
    """The value at an index from 0."""
    return F.element_at(F.array(*map(F.lit, values)), (index + 1).cast("int")).cast("long")


def propagate(members: DataFrame, shards: int, room: int, total: int) -> DataFrame:
    """Move documents (node, group, size, shard) to the shard of their group; adds ``settled``."""
    free = [room] * shards
    for _ in range(ROUNDS):
        here = members.groupBy("group", "size", "shard").agg(F.count(F.lit(1)).alias("n"))
        fits = F.col("size") <= pick(free, F.col("shard"))
        best = F.max(F.struct((fits | (F.col("n") * 2 > F.col("size"))).alias("fits"), "n", F.xxhash64("group", "shard").alias("tie"), "shard"))
        votes = here.groupBy("group", "size").agg(best.alias("best")).select("group", F.col("size").alias("votes"), F.col("best.shard").alias("target"))
        # Whole groups share a turn; turns go from the largest groups to the smallest.
        turn = (63 - F.floor(F.log2("size"))) * 16 + F.pmod(F.xxhash64("group"), F.lit(16))
        wishes = materialize(attach_groups(members, votes, "group", "votes", "node", total).drop("votes").withColumn("turn", turn.cast("int")), "wishes")
        free = [room] * shards
        last, moved, full = [-1] * shards, 0, set()
        demand = wishes.groupBy("target", "turn").agg(F.count(F.lit(1)).alias("n"), F.sum((F.col("shard") != F.col("target")).cast("long")).alias("moving"))
        for target, turn_, n, moving in sorted(map(tuple, demand.collect())):
            if n > free[target]:
                full.add(target)
            if target not in full:
                free[target] -= n
                last[target] = turn_
                moved += moving
        settled = F.col("turn") <= pick(last, F.col("target"))
        members = wishes.select("node", "group", "size", F.when(settled, F.col("target")).otherwise(F.col("shard")).alias("shard"), settled.alias("settled"))
        if not moved:
            break
    return members


def whole_places(sizes: dict[int, int], free: list[int]) -> list[tuple[int, int, int, int]]:
    """Rows (rows, first, last, shard): groups of so many rows, numbered first to last, that go whole to a shard.

    The largest groups are placed first, so a group without a place fits nowhere in the end.
    """
    free, places = free.copy(), []
    for size in sorted(sizes, reverse=True):
        first = 0
        for shard in sorted(range(len(free)), key=free.__getitem__):
            fitting = min(sizes[size] - first, free[shard] // size)
            if fitting:
                places.append((size, first, first + fitting - 1, shard))
                first += fitting
                free[shard] -= fitting * size
    return places


def place_refused(members: DataFrame, shards: int, room: int, total: int) -> DataFrame:
    """Give every group that is not settled a shard that takes it whole, or none; adds ``place``.

    The driver gets one count for each size of group, however many groups there are.
    """
    free = [room] * shards
    for row in members.where("settled").groupBy("shard").count().collect():
        free[row["shard"]] -= row["count"]
    refused = members.where("NOT settled")
    groups = materialize(refused.groupBy("group").agg(F.count(F.lit(1)).alias("rows")), "refused-groups")
    sizes = {row["rows"]: row["count"] for row in groups.groupBy("rows").count().collect()}
    places = members.sparkSession.createDataFrame(whole_places(sizes, free) or [(0, 0, -1, 0)], "rows long, first long, last long, place int")
    before, start = [], 0
    for size in sorted(sizes):
        before.append((size, start))
        start += sizes[size]
    starts = members.sparkSession.createDataFrame(before or [(0, 0)], "rows long, start long")
    numbered = number_rows(groups, "rows", "group").join(F.broadcast(starts), "rows").withColumn("number", F.col("position") - F.col("start"))
    placed = numbered.join(F.broadcast(places), "rows").where("number BETWEEN first AND last").select("group", "rows", "place")
    found = attach_groups(refused, materialize(placed, "placed-groups"), "group", "rows", "node", total, how="left")
    return (members.where("settled").select("node", "group", F.col("shard").alias("place"))
            .union(found.select("node", "group", "place")))


def balanced_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Put every row into a shard: all its columns, and ``shard`` and ``slot``.

    ``docs`` has a column ``group``, a long that linked rows share (null: not
    linked), and is read several times, so it should be stored. Row counts of
    shards differ by one at most, and slots number a shard's rows from 0 without
    gaps. Rows may be repeated; an empty table gives an empty result.
    """
    total = docs.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    rows = materialize(docs.withColumn("node", F.monotonically_increasing_id()), "nodes")
    sizes = rows.where("group IS NOT NULL").groupBy("group").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    linked = attach_groups(rows.select("node", "group"), materialize(sizes, "group-sizes"), "group", "size", "node", total)
    parts = F.ceil(F.col("size") / (MOST_OF_SHARD * max(1, total // shards)))
    members = linked.select("node", F.when(parts > 1, F.xxhash64("group", F.pmod(F.xxhash64("node"), parts))).otherwise(F.col("group")).alias("group"),
                            F.ceil(F.col("size") / parts).alias("size"), F.pmod(F.xxhash64("node", F.lit(1)), F.lit(shards)).cast("int").alias("shard"))
    moved = materialize(propagate(materialize(members, "members"), shards, total // shards, total), "moved")
    placed = place_refused(moved, shards, total // shards, total).select("node", F.col("group").alias("part"), F.col("place").alias("shard"))

    # One order of all rows: shard by shard the whole groups, then groups that fit nowhere, then rows without links.
    unlinked = F.col("shard").isNull()
    ordered = number_rows(rows.join(placed, "node", "left").select(
        *rows.columns, F.coalesce("shard", F.lit(shards)).alias("shard"), F.col("part").isNull().alias("late"), "part"),
        "shard", "late", "part", "node")
    found = {r["shard"]: r["count"] for r in ordered.groupBy("shard").count().collect()}
    counts = [found.get(s, 0) for s in range(shards + 1)]
    kept = [min(c, q) for c, q in zip(counts, quotas)]
    starts = [sum(counts[:s]) for s in range(shards + 1)]
    over = [sum(c - k for c, k in zip(counts[:s], kept)) for s in range(shards + 1)]
    gaps = [sum(q - k for q, k in zip(quotas[:s], kept)) for s in range(shards)]
    rank = F.col("position") - pick(starts, F.col("shard"))
    stays = rank < pick([*kept, 0], F.col("shard"))
    waiting = pick(over, F.col("shard")) + rank - pick([*kept, 0], F.col("shard"))
    free = reduce(add, [(F.col("_waiting") >= g).cast("int") for g in gaps]) - 1
    return (ordered.withColumn("_rank", rank).withColumn("_stays", stays).withColumn("_waiting", waiting).withColumn("_free", free)
            .withColumn("slot", F.when(F.col("_stays"), F.col("_rank")).otherwise(
                pick(kept, F.greatest("_free", F.lit(0))) + F.col("_waiting") - pick(gaps, F.greatest("_free", F.lit(0)))))
            .withColumn("shard", F.when(F.col("_stays"), F.col("shard")).otherwise(F.col("_free")).cast("int"))
            .select(*docs.columns, "shard", "slot"))
