"""Connected components of a graph of any size, in rounds that grow with the logarithm of its longest chain.

Two steps alternate until the edges stop changing: every node links its larger
neighbours to its smallest one, then its smaller neighbours and itself. Each
step keeps the components and shortens the way to their smallest node, so a
chain of any length is joined, and no round count limits it. A node with very
many neighbours is only ever reduced to a minimum, never to pairs of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(edges: DataFrame) -> DataFrame:
    """For each ``a`` the smallest of itself and its neighbours ``b``, beside every edge."""
    low = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    # dealt out anew, so that the join's sides are plain exchanges and a node with very many edges can be split
    return edges.join(low.hint("rebalance"), "a")


def _larger_neighbours(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()


def _smaller_neighbours(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    linked = _to_smallest(down)
    return linked.select("a", F.col("low").alias("b")).unionByName(linked.select(F.col("b").alias("a"), F.col("low").alias("b"))).where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with an edge to another; ``component`` is its smallest node.

    ``edges`` has two integer columns, in either direction and repeated at
    will. Each round is checkpointed, so ``spark.checkpoint.dir`` must be set.
    """
    a, b = edges.columns
    state = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct().checkpoint()
    seen = None
    while True:
        digest = state.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
        if digest == seen or not digest[0]:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = digest
        state = _smaller_neighbours(_larger_neighbours(state)).checkpoint()
