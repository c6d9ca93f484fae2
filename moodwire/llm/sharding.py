"""Stable shards by jump consistent hashing (Lamping and Veach, 2014).

A row's shard follows from its key and the number of shards alone, without a
table of ring positions. With one more shard, only about one row in that many
moves, always into the new shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCKS = 256


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, 0 to ``shards`` - 1, of each 64-bit key."""
    state, shard, ahead = keys.astype(np.uint64), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    while (moving := ahead < shards).any():
        shard = np.where(moving, ahead, shard)
        state = np.where(moving, state * np.uint64(2862933555777941757) + np.uint64(1), state)
        leap = (shard + 1) * (float(1 << 31) / ((state >> np.uint64(33)).astype(float) + 1))
        ahead = np.where(moving, np.minimum(leap, shards).astype(np.int64), ahead)
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key of any type; all null keys share one shard."""
    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy().view(np.uint64), shards))

    return jump(F.xxhash64(key))


def with_slots(rows: DataFrame, key_col: str, shard_col: str = "shard") -> DataFrame:
    """Number each shard's rows from 0 without gaps.

    A shard is numbered in blocks by a hash of the key, so no task sorts a whole
    shard; the blocks' offsets come from their counts. Rows with equal keys are
    numbered in any order.
    """
    block = F.pmod(F.xxhash64(F.lit("slot"), F.col(key_col)), F.lit(_BLOCKS)).cast("int")
    blocked = rows.withColumn("_block", block)
    counts = blocked.groupBy(shard_col, "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(shard_col).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(shard_col, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(shard_col, "_block").orderBy(key_col)) - 1
    # At most one row for each shard and block, so this side stays small at any input size.
    return blocked.withColumn("_place", place).join(F.broadcast(offsets), [shard_col, "_block"]) \
        .withColumn("slot", F.col("_before") + F.col("_place")).drop("_block", "_place", "_before")


def write_shards(docs: DataFrame, key_col: str, shards: int, path: str) -> None:
    """Write ``docs`` as Parquet with one folder a shard."""
    docs.withColumn("shard", shard_of(F.col(key_col), shards)).write.partitionBy("shard").parquet(path)
