"""Near-duplicate message texts: exact Jaccard similarity on token-triple shingles.

Steps, all distributed:

1. Each distinct text with at least ``min_tokens`` tokens becomes its set of
   shingles (consecutive token triples, as 64-bit hashes) and a number. Texts
   with identical shingle sets are collapsed into one node first (similarity 1),
   which removes the large groups of copied bot posts before any pair is formed.
   From here on only numbers travel, however long the texts are.
2. Candidates come from prefix filtering (Chaudhuri et al., ICDE 2006):
   shingles are ordered globally by rarity, and two sets with Jaccard >= t must
   share a shingle among the first ``|s| - ceil(t |s|) + 1`` shingles of each.
   Members of a small prefix group are paired; a size filter
   (``t |a| <= |b| <= |a| / t``) prunes the pairs, and every one left is verified.
   Larger groups are searched in tiles of bounded size instead
   (:mod:`moodwire.operators.tiles`), so the pairs formed stay in proportion to the texts.
3. Connected components of the verified links name the clusters.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwire.config import cut_lineage
from moodwire.functions.sentiment import tokens
from moodwire.operators.components import smallest_reachable
from moodwire.operators.frames import where_computed
from moodwire.operators.tiles import dealt_over_tiles, linked_groups

#: Prefix groups of up to so many members are paired; larger ones are searched in tiles.
PAIRED = 32
TILE_SHINGLES = 200_000


def shingle_sets(texts: DataFrame, min_tokens: int = 8) -> DataFrame:
    """``(id, text, shingles)`` for distinct texts with at least ``min_tokens`` tokens."""
    t = texts.select("text").where(F.col("text").isNotNull()).distinct().withColumn("_tok", tokens(F.col("text")))
    t = where_computed(t, F.size("_tok") >= min_tokens)
    triples = F.transform(F.sequence(F.lit(0), F.size("_tok") - 3),
                          lambda i: F.xxhash64(F.col("_tok")[i], F.col("_tok")[i + 1], F.col("_tok")[i + 2]))
    return t.select(F.monotonically_increasing_id().alias("id"), "text",
                    F.array_sort(F.array_distinct(triples)).alias("shingles"))


_EPS = 1e-9


def _prefixes(nodes: DataFrame, threshold: float) -> DataFrame:
    """``(node, n, sh)``: each node's prefix shingles under the global rarity order."""
    exploded = nodes.select("node", F.size("shingles").alias("n"), F.explode("shingles").alias("sh"))
    freq = exploded.groupBy("sh").agg(F.count(F.lit(1)).alias("df"))
    ranked = exploded.join(freq, "sh").withColumn(
        "rank", F.row_number().over(Window.partitionBy("node").orderBy("df", "sh")))
    # Small tolerances keep float rounding (0.8 * 5 = 4.000000000000001) from
    # shortening a prefix or failing a size check at the exact threshold.
    prefix_len = (F.col("n") - F.ceil(F.col("n") * F.lit(threshold) - F.lit(_EPS)) + 1)
    # A shingle that no other set has can't be shared.
    return ranked.where((F.col("rank") <= prefix_len) & (F.col("df") > 1)).select("node", "n", "sh")


def _sizes_compatible(n_a, n_b, threshold: float):
    return (n_b >= n_a * F.lit(threshold) - F.lit(_EPS)) & (n_a >= n_b * F.lit(threshold) - F.lit(_EPS))


def _verify(candidates: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Keep candidate pairs ``(a, b)`` whose shingle sets have Jaccard >= ``threshold``."""
    pairs = candidates.join(nodes.select(F.col("node").alias("a"), F.col("shingles").alias("sa")).hint("merge"), "a") \
        .join(nodes.select(F.col("node").alias("b"), F.col("shingles").alias("sb")).hint("merge"), "b")
    inter = F.size(F.array_intersect("sa", "sb"))
    union = F.size("sa") + F.size("sb") - inter
    return pairs.where(inter >= F.lit(threshold) * union - F.lit(_EPS)).select("a", "b")


def paired_links(groups: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Verified links between all members of each of ``groups (sh, node, n)``."""
    left = groups.select("sh", F.col("node").alias("a"), F.col("n").alias("n_a"))
    right = groups.select("sh", F.col("node").alias("b"), F.col("n").alias("n_b"))
    pairs = left.join(right, "sh").where(
        (F.col("a") < F.col("b")) & _sizes_compatible(F.col("n_a"), F.col("n_b"), threshold))
    return _verify(pairs.select("a", "b").distinct(), nodes, threshold)


def _tile_links(percent: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        root = linked_groups(list(rows["shingles"]), percent)
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"a": ids, "b": ids[root]})[root != np.arange(len(root))]
    return run


def tiled_links(groups: DataFrame, nodes: DataFrame, threshold: float, tile_shingles: int = TILE_SHINGLES) -> DataFrame:
    """Links that connect the similar members of each of ``groups (block, node, n)``."""
    members = cut_lineage(groups.select("block", F.col("node").alias("id"), F.col("n").alias("n_shingles")).distinct())
    sets, percent = nodes.withColumnRenamed("node", "id"), round(100 * threshold, 9)
    return sets.join(dealt_over_tiles(members, tile_shingles).hint("merge"), "id").groupBy("block", "x", "y") \
        .applyInPandas(lambda rows: _tile_links(percent)(rows), "a long, b long")


def near_duplicate_clusters(texts: DataFrame, threshold: float = 0.8, min_tokens: int = 8, paired: int = PAIRED,
                            tile_shingles: int = TILE_SHINGLES) -> DataFrame:
    """``(text, cluster_id, size)`` for texts in clusters of at least two distinct texts.

    ``cluster_id`` is the smallest text of the cluster in code point order.
    Every similar pair shares a prefix shingle, so the links within the prefix
    groups connect every cluster.
    """
    sets = cut_lineage(shingle_sets(texts, min_tokens))
    # One node per distinct shingle set. Joins that carry texts or sets are sorted on both sides
    # at any size: these are far larger in memory than their files suggest.
    nodes = cut_lineage(sets.groupBy("shingles").agg(F.min("id").alias("node")))
    prefix = cut_lineage(_prefixes(nodes, threshold))
    shared = prefix.groupBy("sh").agg(F.count(F.lit(1)).alias("members"), F.min("node").alias("block"))
    groups = cut_lineage(prefix.join(shared.where("members > 1"), "sh"))
    links = paired_links(groups.where(F.col("members") <= paired), nodes, threshold).unionByName(
        tiled_links(groups.where(F.col("members") > paired), nodes, threshold, tile_shingles))
    copies = sets.join(nodes.hint("merge"), "shingles").where(F.col("id") != F.col("node")) \
        .select(F.col("id").alias("a"), F.col("node").alias("b"))
    found = smallest_reachable(links.unionByName(copies))
    # The smallest number of a component has no row of its own in ``found``.
    member = found.select(F.col("node").alias("id"), "component").unionByName(
        found.select(F.col("component").alias("id"), "component").distinct())
    named = cut_lineage(sets.select("id", "text").join(member.hint("merge"), "id"))
    clusters = named.groupBy("component").agg(F.min("text").alias("cluster_id"), F.count(F.lit(1)).alias("size"))
    return named.join(clusters.hint("merge"), "component").select("text", "cluster_id", "size")
