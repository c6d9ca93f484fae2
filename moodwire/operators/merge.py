"""Upsert and reconciliation of result-table rows keyed by (timestamp, channel, text)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT_KEY = ["timestamp", "channel", "text"]


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def merge_scored(existing: DataFrame, incoming: DataFrame, keys: list[str] = RESULT_KEY) -> DataFrame:
    """Existing rows whose key no incoming row has (repeats kept), plus one row per incoming key.

    A null channel matches a null channel. Merging the same input twice gives
    the same rows.
    """
    once = incoming.dropDuplicates(keys)
    kept = existing.join(once, _null_safe_on(existing, once, keys), "left_anti")
    return kept.unionByName(once.select(*existing.columns))


def reconcile(expected: DataFrame, actual: DataFrame, keys: list[str] = RESULT_KEY) -> DataFrame:
    """Keys whose row counts differ between two bags of rows: 'missing' or 'extra'."""
    e = expected.groupBy(*keys).agg(F.count(F.lit(1)).alias("expected"))
    a = actual.groupBy(*keys).agg(F.count(F.lit(1)).alias("actual"))
    j = e.join(a, _null_safe_on(e, a, keys), "full_outer")
    out = j.select(*[F.coalesce(e[k], a[k]).alias(k) for k in keys],
                   F.coalesce(e["expected"], F.lit(0)).alias("expected"),
                   F.coalesce(a["actual"], F.lit(0)).alias("actual"))
    return out.where(F.col("expected") != F.col("actual")).withColumn(
        "status", F.when(F.col("actual") < F.col("expected"), F.lit("missing")).otherwise(F.lit("extra")))


def source_overlap(batch_rows: DataFrame, stream_rows: DataFrame, keys: list[str] = RESULT_KEY) -> DataFrame:
    """Keys present in both loads' rows, with how many rows each load writes for them.

    Both sides are counted per key first (map-side partial aggregation), so a
    key repeated a million times costs one row per task before the join.
    """
    b = batch_rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("batch_rows"))
    s = stream_rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("stream_rows"))
    j = b.join(s, _null_safe_on(b, s, keys), "inner")
    return j.select(*[b[k].alias(k) for k in keys], "batch_rows", "stream_rows")
