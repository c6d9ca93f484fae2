"""Near-duplicate texts by min-max hashing, with every link confirmed on the full shingle sets.

1. *Signatures.* Each hash function is evaluated once per shingle and gives two
   signature values, the smallest and the largest (Ji et al., "Min-Max Hash for
   Jaccard Similarity", 2013), so 80 functions fill 32 bands of 5 values. Two
   sets of similarity 0.8 share no band with a probability of 3 in a million.
2. *Copies.* Texts with equal sets are one node, named by the smallest id, so a
   large group of copies goes no further.
3. *Blocks.* Members of a band's bucket meet in the block of the bucket's
   smallest id, which is dealt over tiles of bounded size.
4. *Links.* Each tile is searched for links, see :mod:`moodwire.operators.tiles`.
5. Components over the edges name each text's group.

Null and empty texts have no shingles and are linked with nothing. A row with a
null id takes no part and has itself as its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.config import cut_lineage
from moodwire.llm.shingles import shingle_sets
from moodwire.llm.text_arrays import blocks, mix, utf8
from moodwire.operators.components import smallest_reachable
from moodwire.operators.tiles import dealt_over_tiles, linked_groups

FUNCTIONS, ROWS = 80, 5
TILE_SHINGLES = 1_000_000
_ODD = mix(np.arange(1, 2 * FUNCTIONS + 1, dtype=np.uint64))
_XOR, _TIMES = _ODD[:FUNCTIONS].astype(np.uint32), _ODD[FUNCTIONS:].astype(np.uint32) | np.uint32(1)
_PLACE = mix(np.arange(100, 100 + ROWS, dtype=np.uint64)) | np.uint64(1)


def band_keys(shingles: np.ndarray, piece: int = 1 << 14) -> np.ndarray:
    """One 64-bit key for each band of a set's min-max signature."""
    low, high = np.full(FUNCTIONS, 0xFFFFFFFF, np.uint32), np.zeros(FUNCTIONS, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), piece):
        values = (short[at:at + piece, None] ^ _XOR) * _TIMES
        low, high = np.minimum(low, values.min(0)), np.maximum(high, values.max(0))
    bands = np.concatenate((low, high)).reshape(-1, ROWS).astype(np.uint64)
    return mix((bands * _PLACE).sum(1) + np.arange(len(bands), dtype=np.uint64)).view(np.int64)


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for begin, end in blocks(offsets):
                at = offsets[begin:end + 1]
                sets = shingle_sets(data[at[0]:at[-1]], at - at[0], words)
                prints = np.array([(mix(s).sum(), mix(s ^ np.uint64(77)).sum()) for s in sets], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(begin, end - begin),
                    pa.array([len(s) for s in sets], pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]),
                    pa.array([band_keys(s) if len(s) else np.zeros(0, np.int64) for s in sets], pa.list_(pa.int64())),
                ], ["id", "n_shingles", "print_a", "print_b", "bands"])
    return run


def _tile_links(words: int, percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        data, offsets = utf8(pa.array(rows["text"], pa.large_string()))
        root = linked_groups(shingle_sets(data, offsets, words), percent)
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"a": ids, "b": ids[root]})[root != np.arange(len(root))]
    return run


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                          percent: int = 80, tile_shingles: int = TILE_SHINGLES) -> DataFrame:
    """``(id, n_shingles, group)`` for every row: the smallest id reachable over links of ``percent`` Jaccard similarity."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    signed = cut_lineage(texts.mapInArrow(
        _signatures(words), f"id {kind}, n_shingles long, print_a long, print_b long, bands array<long>"))
    same = ["n_shingles", "print_a", "print_b"]
    full = signed.where((F.col("n_shingles") > 0) & F.col("id").isNotNull())
    firsts = cut_lineage(full.groupBy(*same).agg(F.min("id").alias("first")))
    copies = full.select("id", *same).join(firsts, same).select(F.col("id").alias("a"), F.col("first").alias("b"))

    nodes = full.join(firsts.select(F.col("first").alias("id")).distinct(), "id", "left_semi")
    buckets = nodes.select("id", "n_shingles", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("id").alias("block"), F.count(F.lit(1)).alias("members")) \
        .where("members > 1")
    members = cut_lineage(buckets.join(shared, "band").select("block", "id", "n_shingles").distinct())
    tiles = dealt_over_tiles(members, tile_shingles)
    # Sorted on both sides at any size: the tiles grow with the corpus.
    links = texts.join(tiles.hint("merge"), "id").groupBy("block", "x", "y").applyInPandas(
        lambda rows: _tile_links(words, percent)(rows), f"a {kind}, b {kind}")
    groups = smallest_reachable(links.unionByName(copies))
    return signed.select("id", "n_shingles").join(groups.withColumnRenamed("node", "id"), "id", "left") \
        .select("id", "n_shingles", F.coalesce("component", "id").alias("group"))
