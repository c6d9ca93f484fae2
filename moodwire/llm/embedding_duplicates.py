"""Near-duplicate embeddings through an index of permutations of pivots.

Pivots are reference points. A vector is described by its nearest ones in order: close
vectors have nearly the same neighbours among the pivots, other vectors share few.

1. *Pivots* come from a sample of the vectors whose size doesn't depend on the table.
   Sampled vectors close to an earlier pivot are left out, so that a large group of
   near-copies, however much of the sample it fills, doesn't blur the descriptions.
2. *Copies.* Equal vectors with equal labels are one node with a weight.
3. *Lists.* A node is a member of its nearest pivot's list and visits the lists of its next
   ones. In a list, members look for nodes that share enough pivots with them, and only
   these are compared. A pair that meets in two lists is counted in one.
4. A list above a stated size is dealt over tiles such that any two of its nodes share one.
   All its pairs are still looked at, and memory is bounded.
5. Components over the links name each vector's group.

Every link that is reported is confirmed in double precision. What can be missed is a pair
whose descriptions differ too much: in trials with 0.1 to 0.5 million pairs of cosine 0.98 and
more none was. Vectors that are null, zero, or hold a null or non-finite component,
and those without a label, are linked with nothing. Vectors of different lengths aren't either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.config import cut_lineage
from moodwire.operators.components import smallest_reachable

PIVOTS, SAMPLE, MOST_ALIKE = 1024, 4096, 0.8
NEAREST, SHARED = 8, 3
TILE_ROWS = 2048


def unit_vectors(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Rows of length 1 in double precision, cut or filled up with zeros to ``width`` components if it is given."""
    vectors = [np.asarray(v.values, float) for v in column]
    width = len(vectors[0]) if width is None else width
    rows = np.zeros((len(vectors), width))
    for row, v in zip(rows, vectors, strict=True):
        row[:len(v)] = v[:width]
    for size in (lambda r: np.abs(r).max(1, initial=0), lambda r: np.linalg.norm(r, axis=1)):  # the first avoids overflow
        length = size(rows)[:, None]
        rows = np.divide(rows, length, out=np.zeros_like(rows), where=length > 0)
    return rows


def choose_pivots(nodes: DataFrame) -> np.ndarray:
    """Up to ``PIVOTS`` of ``SAMPLE`` nodes, no two of them of a cosine above ``MOST_ALIKE``."""
    sample = nodes.orderBy(F.xxhash64("node"), "node").limit(SAMPLE).select("vec").toArrow()["vec"]
    if not len(sample):
        return np.zeros((0, 0))
    found = unit_vectors(sample, max(len(v) for v in sample))
    kept = np.zeros((PIVOTS, found.shape[1]))
    count = 0
    for v in found:
        if count < PIVOTS and (kept[:count] @ v).max(initial=-1) <= MOST_ALIKE:
            kept[count] = v
            count += 1
    return kept[:count]


def _describe(pivots: np.ndarray):
    """Adds ``near``, the numbers of a node's nearest pivots in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            closeness = unit_vectors(batch["vec"], pivots.shape[1]) @ pivots.T
            near = np.argsort(-closeness, axis=1, kind="stable")[:, :NEAREST].astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(list(near), pa.list_(pa.int32()))], ["node", "near"])
    return run


def linked(vectors: np.ndarray, near: np.ndarray, pivot: int, side: np.ndarray, copies: np.ndarray,
           least: float) -> tuple[np.ndarray, np.ndarray]:
    """Each node's linked vectors in a pivot's list, and the first node that it reaches over them.

    If ``side`` has two values, only nodes with different ones are compared.
    """
    n, home, cross = len(vectors), near[:, 0], side.min() != side.max()
    pivots, codes = np.unique(near, return_inverse=True)
    codes = codes.reshape(near.shape)
    lists = np.split(np.argsort(codes, axis=None, kind="stable") // near.shape[1], np.cumsum(np.bincount(codes.ravel()))[:-1])
    needed = min(SHARED, near.shape[1])
    total, first = np.zeros(n, np.int64), np.arange(n)
    for at in np.flatnonzero(home == pivot):
        found = np.flatnonzero(np.bincount(np.concatenate([lists[c] for c in codes[at]]), minlength=n) >= needed)
        elsewhere = (home[found] < pivot) & (home[found, None] == near[at]).any(1)
        new = ((home[found] != pivot) | (found > at)) & ~elsewhere & ((side[found] != side[at]) | (not cross))
        found = found[new]
        found = found[vectors[found] @ vectors[at] >= least]
        if len(found):
            total[found] += copies[at]
            total[at] += copies[found].sum()
            joined = np.unique(first[[at, *found]])
            first[np.isin(first, joined)] = joined[0]
    return total, first


def _search(least: float):
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("node").combine_chunks()
        column = {n: rows[n].to_numpy() for n in ("node", "cell", "part", "copies")}
        total, first = linked(unit_vectors(rows["vec"]), np.stack(rows["near"].to_numpy()), column["cell"][0], column["part"],
                              column["copies"], least)
        kept = total > 0
        return pa.table({"a": column["node"][kept], "b": column["node"][first[kept]], "links": total[kept]})
    return run


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vec_col: str = "embedding", label_col: str = "label",
                           least: float = 0.98, tile_rows: int = TILE_ROWS) -> DataFrame:
    """``(id, n_links, group)`` for every row: other vectors of its label with a cosine of at least ``least``, and the smallest id reachable.

    Rows that repeat an id count as vectors of their own. A row without an id can link others, and has their group.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vec_col).alias("vec"))
    usable = F.col("label").isNotNull() & F.forall("vec", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))) \
        & F.exists("vec", lambda v: v != 0)
    rows = rows.withColumn("prints", F.when(usable, F.struct(F.xxhash64("vec"), F.xxhash64(F.lit(1), "vec"))))
    nodes = cut_lineage(rows.where("prints is not null").groupBy("label", "prints").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("vec").alias("vec"))
        .withColumn("node", F.monotonically_increasing_id()))
    described = cut_lineage(nodes.mapInArrow(_describe(choose_pivots(nodes)), "node long, near array<int>"))

    cell = ["label", "width", "cell"]
    visits = nodes.select("node", "label", F.size("vec").alias("width")).join(described, "node") \
        .select("node", "label", "width", F.explode("near").alias("cell"))
    sizes = visits.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / F.lit(tile_rows)).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    tiles = visits.join(sizes, cell).select(
        "node", *cell, part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")) \
        .withColumns({"x": F.least("part", "other"), "y": F.greatest("part", "other")})
    # Sorted on both sides at any size: the lists grow with the table.
    links = cut_lineage(nodes.select("node", "copies", "vec").join(described, "node").join(tiles.hint("merge"), "node")
                        .groupBy(*cell, "x", "y").applyInArrow(_search(least), "a long, b long, links long"))

    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    grouped = nodes.select("node", "label", "prints", "first", "copies").join(counts, "node", "left") \
        .join(smallest_reachable(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = grouped.groupBy("component").agg(F.min("first").alias("group"))
    found = grouped.join(names, "component").select(
        "label", "prints", "group", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.select("id", "label", "prints").join(found, ["label", "prints"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("group", "id").alias("group"))
