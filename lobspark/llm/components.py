"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach, as rows ``node``, ``root``.

    ``edges`` has two long columns, ``a`` and ``b``. Alternates two steps until
    nothing changes: every node links its larger neighbours to the smallest
    node near it, then its smaller neighbours. The number of rounds grows with
    the logarithm of a component's size. Each step is one aggregate and one
    join, so a node with very many neighbours is never gathered in one place,
    and each round is written to the shared checkpoint folder.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                        "edges")
    before = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        large = materialize(large, "large-star")
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        linked = large.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = materialize(linked.union(smallest.select("a", F.col("m").alias("b"))).distinct(), "small-star")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
