"""Links within large groups of sets, found in tiles of bounded size.

A group above a stated size is dealt over tiles, such that any two members share a tile;
memory is bounded and no pair is lost. Within a tile, a search from set to set compares
each reached set only with those not reached yet. A group of near-copies therefore costs a
few passes instead of all pairs, and gives one link a member.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_groups(sets: list[np.ndarray], percent: float) -> np.ndarray:
    """The index of the first set in each set's component, linking sets of at least that Jaccard percentage."""
    root = np.arange(len(sets))
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    mine = np.split(codes, np.cumsum(sizes)[:-1])
    flag = np.zeros(codes.max() + 1, np.int64)
    left = np.arange(len(sets))  # not reached yet
    while len(left):
        seed, left = left[0], left[1:]
        ahead = [seed]
        flat = np.concatenate([mine[i] for i in left]) if len(left) else codes[:0]
        while ahead and len(left):
            at = ahead.pop()
            flag[mine[at]] = 1
            common = np.add.reduceat(flag[flat], np.cumsum(sizes[left]) - sizes[left])
            flag[mine[at]] = 0
            near = 100 * common >= percent * (sizes[at] + sizes[left] - common)
            if near.any():
                root[left[near]] = seed
                ahead.extend(left[near])
                flat = flat[np.repeat(~near, sizes[left])]
                left = left[~near]
    return root


def dealt_over_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """``(id, block, x, y)``: the tiles of each of ``members (block, id, n_shingles)``."""
    parts = members.groupBy("block").agg(F.ceil(F.sum("n_shingles") / F.lit(tile_shingles)).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    return members.join(parts, "block").select(
        "id", "block", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")) \
        .select("id", "block", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"))
