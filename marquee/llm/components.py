"""Connected components of a graph held as an edge table.

Each round, every node points at its smallest neighbour and the graph is
contracted along these pointers. Nodes are compared by a hash of their id, so
that a chain of ascending ids shrinks by a constant share per round instead of
by one node; the number of rounds grows with the logarithm of the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import cut


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of all nodes of ``edges`` (u, v: long, not null).

    ``component`` is the smallest node id reachable, the node itself included.
    An empty edge table gives an empty result; loops and repeated edges are
    harmless. Only one count per round reaches the driver.
    """
    edges = cut(edges)
    # xxhash64 of one long is a bijection, so hashed ids are still unique.
    open_edges = cut(edges.where("u <> v").select(
        F.xxhash64("u").alias("u"), F.xxhash64("v").alias("v")).distinct())
    nodes = edges.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    labels = nodes.select("node", F.xxhash64("node").alias("root"))
    while not open_edges.isEmpty():
        both = open_edges.select(F.explode(F.array(
            F.struct(F.col("u").alias("root"), F.col("v").alias("to")),
            F.struct(F.col("v").alias("root"), F.col("u").alias("to")))).alias("e")).select("e.*")
        pointer = cut(both.groupBy("root").agg(F.min("to").alias("to"))
                      .select("root", F.least("root", "to").alias("to")))
        labels = cut(labels.join(pointer, "root", "left")
                     .select("node", F.coalesce("to", "root").alias("root")))
        start = pointer.select(F.col("root").alias("u"), F.col("to").alias("pu"))
        end = pointer.select(F.col("root").alias("v"), F.col("to").alias("pv"))
        open_edges = cut(open_edges.join(start, "u").join(end, "v").where("pu <> pv")
                         .select(F.col("pu").alias("u"), F.col("pv").alias("v")).distinct())
    smallest = labels.groupBy("root").agg(F.min("node").alias("component"))
    return labels.join(cut(smallest), "root").select("node", "component")
