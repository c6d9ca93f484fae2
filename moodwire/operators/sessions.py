"""Conversation sessions: runs of a channel's messages without a long silence.

A session ends where the gap to the next message exceeds ``gap_seconds``.
The plan never puts a whole channel into one task: messages are bucketed by
(channel, UTC hour), each bucket finds its own session starts with a window
function, and only a tiny per-bucket summary (first/last time, last start) is
ordered per channel to carry sessions across bucket borders. A channel with a
third of all traffic is thus spread over as many tasks as it has hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwire.config import cut_lineage

BUCKET_MICROS = 3_600_000_000


def conversation_sessions(messages: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """One row per session: channel, session_start, session_end, messages, avg_score, min_score.

    ``messages`` needs ``channel``, ``ts_seconds`` and ``score``; rows with a null
    channel or time are ignored.
    """
    gap = gap_seconds * 1_000_000
    m = messages.where(F.col("channel").isNotNull() & F.col("ts_seconds").isNotNull()).select(
        "channel", F.round(F.col("ts_seconds") * F.lit(1_000_000.0)).cast("long").alias("t"), "score")
    m = m.withColumn("bucket", F.floor(F.col("t") / F.lit(BUCKET_MICROS)).cast("long"))
    # The plan below reads the messages three times; compute them once.
    m = cut_lineage(m)

    # RANGE frames treat messages with equal times as peers, so ties always
    # fall into the same session whatever order the sort leaves them in.
    in_bucket = Window.partitionBy("channel", "bucket").orderBy("t")
    m = m.withColumn("prev_t", F.max("t").over(in_bucket.rangeBetween(Window.unboundedPreceding, -1)))

    # Per-bucket summary, ordered per channel: small (channels x hours).
    buckets = m.groupBy("channel", "bucket").agg(F.min("t").alias("first_t"), F.max("t").alias("last_t"))
    by_bucket = Window.partitionBy("channel").orderBy("bucket")
    buckets = buckets.withColumn("prev_last_t", F.lag("last_t").over(by_bucket))

    m = m.join(buckets.select("channel", "bucket", "prev_last_t"), ["channel", "bucket"])
    before = F.coalesce(F.col("prev_t"), F.col("prev_last_t"))
    m = m.withColumn("starts", before.isNull() | (F.col("t") - before > F.lit(gap)))

    # Latest session start inside each bucket, carried forward across buckets.
    starts = m.where("starts").groupBy("channel", "bucket").agg(F.max("t").alias("last_start"))
    summary = buckets.select("channel", "bucket").join(starts, ["channel", "bucket"], "left")
    carried = Window.partitionBy("channel").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("carry_in", F.max("last_start").over(carried))

    running = in_bucket.rangeBetween(Window.unboundedPreceding, 0)
    m = m.join(summary.select("channel", "bucket", "carry_in"), ["channel", "bucket"]) \
        .withColumn("session", F.coalesce(F.max(F.when(F.col("starts"), F.col("t"))).over(running),
                                          F.col("carry_in")))
    return m.groupBy("channel", "session").agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.count(F.lit(1)).alias("messages"),
        F.avg("score").alias("avg_score"), F.min("score").alias("min_score"),
    ).select("channel", F.timestamp_micros("first_t").alias("session_start"),
             F.timestamp_micros("last_t").alias("session_end"), "messages", "avg_score", "min_score")
