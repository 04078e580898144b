"""Connected components of an undirected graph given as an edge DataFrame.

Alternating large-star and small-star steps: each step links a node's neighbours to the
smallest of them instead of to the node itself, so distances shrink by a constant factor
and the number of rounds grows with the logarithm of the longest path.  What ends up is
one star per component, with the smallest node at its centre.

A step is a ``min`` per node, which is reduced before the shuffle, and a join back to the
edges.  A node with very many edges is never gathered in one task: Spark splits the join's
hot partitions.  Edges are checkpointed every round, so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.sources.tables import shared_scratch


def _link_to_smallest(edges: DataFrame, which: F.Column) -> DataFrame:
    """Per node ``src``: link the neighbours that ``which`` picks to the smallest one.

    ``src`` itself counts as a neighbour.
    """
    smallest = edges.groupBy("src").agg(F.min("dst").alias("low"))
    smallest = smallest.select("src", F.least("src", "low").alias("low"))
    return (
        edges.join(smallest, "src")
        .where(which)
        .select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        .unionByName(smallest.select("src", F.col("low").alias("dst")))
        .where("src != dst")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node (``src`` or ``dst``) with the smallest node of its component.

    Returns ``node, component``.  Edges may repeat, point both ways or join a node to
    itself; edges with a null end are left out.
    """
    shared_scratch(edges.sparkSession)
    edges = edges.select("src", "dst").dropna().checkpoint()
    back = F.col("dst").alias("src"), F.col("src").alias("dst")
    stars, state = edges.where("src != dst").distinct(), None
    while True:
        both = stars.unionByName(stars.select(*back)).distinct()
        large = _link_to_smallest(both, F.col("dst") > F.col("src"))
        downward = large.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        stars = _link_to_smallest(downward.distinct(), F.lit(True)).checkpoint()
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if now == state:
            break
        state = now
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    found = stars.select(F.col("src").alias("node"), F.col("dst").alias("low"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("low", "node").alias("component"))
