"""Connected components of an edge table of any size.

Every round replaces the edges by stars: each node is tied to the smallest
node among its neighbours, first for larger neighbours, then for smaller ones.
Distances at least halve in effect, so the number of rounds grows with the
logarithm of the longest chain. Rounds go on until the edges stay the same;
there is no limit. Each round's edges are checkpointed to the shared folder,
so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tillstar.session import checkpoint_root


def _nearest(edges: DataFrame, smallest: Column) -> DataFrame:
    """Adds ``root``, the smallest neighbour of ``src``; the join splits a hub's rows."""
    least = edges.groupBy("src").agg(smallest.alias("root"))
    return edges.join(least, "src")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of an undirected edge table (src, dst):
    label is the smallest node of its component. Edges with a null end are
    ignored; a node whose only edge leads to itself is its own component."""
    checkpoint_root(edges.sparkSession)
    edges = edges.select("src", "dst").filter("src is not null and dst is not null").distinct().checkpoint()
    current = (edges.filter("src != dst")
               .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    before = None
    while True:
        both = current.unionByName(current.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        larger = (_nearest(both, F.min(F.least("src", "dst"))).filter("dst > src")
                  .select(F.col("dst").alias("src"), F.col("root").alias("dst")).distinct())
        nearest = _nearest(larger, F.min("dst"))
        current = (nearest.select(F.explode(F.array(F.struct(F.col("dst").alias("src"), F.col("root").alias("dst")),
                                                    F.struct("src", F.col("root").alias("dst")))).alias("e"))
                   .select("e.src", "e.dst").filter("src != dst").distinct().checkpoint())
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if state == before:
            break
        before = state
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    return (nodes.join(current.withColumnRenamed("src", "node"), "node", "left")
            .select("node", F.coalesce("dst", "node").alias("label")))
