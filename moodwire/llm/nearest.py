"""Exact top-k inner-product search with a KD-tree per shard.

Vectors are dealt over shards by a hash of their id. A task splits its shard at
medians into a tree whose nodes keep tight bounding boxes. The largest inner
product that a query can have in a box bounds everything below the node, so each
query visits nodes best first and stops once no bound reaches its k-th score.

A query first searches one shard. The k-th score found there goes along to
all other shards, which can then skip most boxes from the start. Queries travel
in blocks, so a task holds one shard and one block, whatever the table's size.

Components become integers (``floor(scale * x)``), which makes scores exact;
they must fit in 64 bits. Vectors that are null or hold a null or
non-finite component take no part, and only vectors of equal length are compared.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.config import cut_lineage

SHARD_ROWS = 8192
LEAF_ROWS = 64
_FOUND = "query_id long, vec_id long, score long"


def integer_vectors(vectors: DataFrame, id_col: str, vec_col: str, scale: int) -> DataFrame:
    """``(id, vec, width)`` of the usable vectors, with integer components."""
    x = F.col("raw").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return vectors.select(F.col(id_col).alias("id"), F.col(vec_col).alias("raw")) \
        .where(F.col("id").isNotNull() & F.col("raw").isNotNull() & finite) \
        .select("id", F.transform(x, lambda v: F.floor(v * F.lit(float(scale)))).alias("vec"), F.size("raw").alias("width"))


class Tree:
    """Median splits along each node's widest side; children of node n are 2n+1 and 2n+2."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.ids, self.points = ids, points
        self.leaves: dict[int, np.ndarray] = {}
        self.low: dict[int, np.ndarray] = {}
        self.high: dict[int, np.ndarray] = {}
        ahead = [(0, np.arange(len(ids)))]
        while ahead:
            node, rows = ahead.pop()
            self.low[node], self.high[node] = points[rows].min(0), points[rows].max(0)
            if len(rows) <= LEAF_ROWS:
                self.leaves[node] = rows
                continue
            side = np.argmax(self.high[node] - self.low[node]) if points.shape[1] else 0
            if points.shape[1]:
                rows = rows[np.argpartition(points[rows, side], len(rows) // 2)]
            ahead += [(2 * node + 1, rows[:len(rows) // 2]), (2 * node + 2, rows[len(rows) // 2:])]

    def bounds(self, queries: np.ndarray) -> tuple[dict[int, int], np.ndarray]:
        """The largest inner product that each query can have in each node's box."""
        nodes = list(self.low)
        low, high = np.array([self.low[n] for n in nodes]), np.array([self.high[n] for n in nodes])
        return {n: i for i, n in enumerate(nodes)}, np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T

    def search(self, query_id: int, query: np.ndarray, at: dict[int, int], bound: np.ndarray, k: int,
               floor: float) -> list[tuple[int, int]]:
        """Up to k (score, -id) of at least ``floor``, best first."""
        best: list[tuple[int, int]] = []
        ahead = [(-bound[at[0]], 0)]
        while ahead:
            most, node = heapq.heappop(ahead)
            if -most < floor:
                break
            if node not in self.leaves:
                for child in (2 * node + 1, 2 * node + 2):
                    if bound[at[child]] >= floor:
                        heapq.heappush(ahead, (-bound[at[child]], child))
                continue
            rows = self.leaves[node]
            scores = self.points[rows] @ query
            near = scores >= floor
            best += [(int(s), -int(i)) for s, i in zip(scores[near], self.ids[rows[near]], strict=True) if i != query_id]
            best = heapq.nlargest(k, best)
            if len(best) == k:
                floor = max(floor, best[-1][0])
        return best


def _search_shard(k: int):
    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            points, asked = np.stack(rows["vec"].to_numpy()), np.stack(queries["vec"].to_numpy())
            largest = float(np.abs(points).max(initial=0)) * float(np.abs(asked).max(initial=0)) * max(1, points.shape[1])
            if largest < 2 ** 53:  # then doubles hold every sum exactly, and multiply much faster
                points, asked = points.astype(float), asked.astype(float)
            tree = Tree(rows["id"].to_numpy(), points)
            at, bound = tree.bounds(asked)
            floors = queries["floor"].fillna(-np.inf)
            for q, vec, b, floor in zip(queries["id"], asked, bound, floors, strict=True):
                found += [(q, -i, s) for s, i in tree.search(q, vec, at, b, k, floor)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])
    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: int = 256, id_col: str = "vec_id",
          vec_col: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query row's k best other rows, ties to the smaller id.

    Ids are whole numbers. ``is_query`` is a condition on the column ``id``. Rows with a query's own id
    are not its candidates.
    """
    rows = cut_lineage(integer_vectors(vectors, id_col, vec_col, scale))
    shards = max(1, -(-rows.count() // shard_rows))
    spread = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    dealt = rows.withColumn("shard", spread)
    queries = cut_lineage(rows.where(is_query).withColumn("home", spread))
    blocks = max(1, -(-queries.count() // shard_rows))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int"))
    dealt = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(asked: DataFrame) -> DataFrame:
        keys = ["width", "shard", "block"]
        return asked.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInPandas(
            lambda a, b: _search_shard(k)(a, b), _FOUND)

    first = cut_lineage(_best(search(queries.withColumn("shard", F.col("home")).withColumn(
        "floor", F.lit(None).cast("double"))), k))
    floors = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("floor"))
    others = queries.join(floors, "id", "left").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))) \
        .where(F.col("shard") != F.col("home"))
    return _best(first.drop("rank").unionByName(search(others)), k).select("query_id", "rank", "vec_id", "score")
