"""Connected components of a graph stored as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.session import cut_lineage


def _point_to_smallest(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node next to it.

    With ``smaller_only`` a node links its smaller neighbours and itself, else
    its larger ones.  Both keep the components and together flatten them.
    """
    if smaller_only:
        sides = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    else:
        sides = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).toDF("node", "near")
    lowest = sides.groupBy("node").agg(F.least("node", F.min("near")).alias("lowest"))
    linked = (sides.where("near < node" if smaller_only else "near > node").join(lowest, "node")
              .select(F.col("near").alias("a"), F.col("lowest").alias("b")))
    if smaller_only:
        linked = linked.unionAll(lowest.select(F.col("node").alias("a"), F.col("lowest").alias("b")))
    return linked.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (its first two columns).

    A component is named by its smallest node.  Edges may repeat, point either
    way or join a node to itself (then the node is left out unless it has other
    edges).  Each round is written to the checkpoint folder; the number of
    rounds grows with the logarithm of the longest chain.
    """
    edges = cut_lineage(edges.toDF("a", "b").where("a <> b").distinct())
    state = None
    while True:
        edges = _point_to_smallest(edges, smaller_only=False)
        edges = cut_lineage(_point_to_smallest(edges, smaller_only=True))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                edges.select("b", "b").distinct())
        state = now
