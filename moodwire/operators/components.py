"""Connected components of a link table, in a logarithmic number of rounds.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014). Each round points nodes at the
smallest node known among their neighbours, so chains shrink geometrically
instead of by one link a round. Rounds are written to the checkpoint folder;
minima are combined before each shuffle, and no node's neighbours are ever
gathered into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.config import cut_lineage


def _point_to_smallest(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """One star step over ``(a, b)`` with a > b; returns edges in the same form."""
    if keep_larger:  # neighbours on both sides see the node's smallest neighbour
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges
    smallest = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = near.join(smallest, "a")
    if keep_larger:
        out = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .unionByName(smallest.select("a", F.col("m").alias("b")))
    return out.where(F.col("a") > F.col("b")).distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)`` that is not its component's smallest.

    ``component`` is the smallest node reachable over the links, taken as
    undirected. Links with a null end or from a node to itself are ignored.
    """
    edges = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, edges = None, cut_lineage(edges)
    while True:
        after = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
        edges = cut_lineage(_point_to_smallest(_point_to_smallest(edges, True), False))
