"""Connected components of a large, sparse graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.operators.tables import materialize

#: Up to this many edges, one task does a round faster than an exchange.
FEW_EDGES = 10_000


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable id (``root``) of every id on an edge.

    ``edges`` holds pairs of longs in ``a`` and ``b``, in either direction
    and possibly repeated; no edges give no rows.  Alternating large-star and
    small-star steps bring every component to a star around its smallest id
    in a number of rounds that grows with the logarithm of its size.  Each
    round groups and joins on ids, never gathers a node's neighbours, and is
    written to the shared checkpoint folder.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    if edges.count() <= FEW_EDGES:  # in one partition, rounds need no exchange
        edges = materialize(edges.coalesce(1))

    def both_of(frame: DataFrame, one: Column, other: Column) -> DataFrame:
        return frame.select(F.inline(F.array(one, other)))

    state = None
    while state != (state := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()):
        both = both_of(edges, F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b").distinct()
        parents = large.groupBy("a").agg(F.min("b").alias("root"))
        root = F.col("root").alias("b")
        small = both_of(large.join(parents, "a"), F.struct("a", root), F.struct(F.col("b").alias("a"), root))
        edges = materialize(small.where("a <> b").distinct())
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct()
    )
