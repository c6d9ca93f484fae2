"""Streaming reports over the saved deliveries, each run as a real stream.

Each function reads ``stream_deliveries`` with ``readStream`` (explicit
schema), drains it with an available-now trigger into a fresh folder below the
session's checkpoint folder, and returns the final state as a DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.config import new_work_dir
from moodwire.operators.deliveries import first_arrivals
from moodwire.operators.sessions import conversation_sessions as _sessions
from moodwire.plans.loads import ensure_quarantine_table
from moodwire.plans.messages import lexicon_scorer
from moodwire.sources.tables import read_delivery_stream, read_payload_table, table_path
from moodwire.streaming import jobs


def _stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_delivery_stream(spark, table_path(base_dir, "stream_deliveries"))


def streaming_window_sentiment(spark: SparkSession, base_dir: str, window_seconds: int = 60) -> DataFrame:
    """Per channel and one-minute arrival window: messages, mean score, negatives."""
    out = new_work_dir(spark, "window-sentiment")
    jobs.window_sentiment(_stream(spark, base_dir), lexicon_scorer(spark, base_dir), out,
                          window_seconds).awaitTermination()
    state = jobs.read_state(spark, out, ["window_start", "channel"])
    return state.select("window_start", "channel", "messages",
                        (F.col("score_sum") / F.col("messages")).alias("avg_score"), "negative")


def streaming_sliding_negative_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of negative messages over ten-minute windows sliding by one minute."""
    out = new_work_dir(spark, "sliding-negative")
    jobs.sliding_negative_rate(_stream(spark, base_dir), lexicon_scorer(spark, base_dir), out).awaitTermination()
    state = jobs.read_state(spark, out, ["window_start"])
    return state.select("window_start", "messages", "negative",
                        (F.col("negative") / F.col("messages")).alias("negative_share"))


def streaming_negative_alerts(spark: SparkSession, base_dir: str, min_negative: int = 3,
                              min_share: float = 0.5) -> DataFrame:
    """Channel and five-minute windows where negative messages pile up.

    The stream appends alerts to a table of their own as windows close. The
    result is read from the window counts, so it has the last window and all
    late deliveries, too.
    """
    run = uuid.uuid4().hex[:10]
    table, alerts = f"window_counts_{run}", f"negative_alerts_{run}"
    for name in (table, alerts):
        ensure_quarantine_table(spark, name, "window_start TIMESTAMP, channel STRING, messages BIGINT, negative BIGINT, "
                                             "min_score DOUBLE", new_work_dir(spark, name))
    jobs.count_negative_windows(spark, _stream(spark, base_dir), lexicon_scorer(spark, base_dir), table,
                                new_work_dir(spark, "negative-alerts"), alerts_table=alerts,
                                min_negative=min_negative, min_share=min_share).awaitTermination()
    return jobs.negative_alerts(spark.table(table), min_negative, min_share)


def streaming_channel_running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running message count, mean score, magnitude and last arrival per channel."""
    out = new_work_dir(spark, "running-totals")
    jobs.channel_running_totals(_stream(spark, base_dir), lexicon_scorer(spark, base_dir), out).awaitTermination()
    state = jobs.read_state(spark, out, ["channel"])
    return state.select("channel", "messages", (F.col("score_sum") / F.col("messages")).alias("avg_score"),
                        "total_magnitude", "last_arrival")


def streaming_latest_message_per_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest message of each channel by message time."""
    out = new_work_dir(spark, "latest-message")
    jobs.latest_message_per_channel(_stream(spark, base_dir), lexicon_scorer(spark, base_dir),
                                    out).awaitTermination()
    state = jobs.read_state(spark, out, ["channel"])
    return state.select("channel", "m.ts_seconds", "m.text", "m.score", "m.magnitude")


def streaming_watermark_window_counts(spark: SparkSession, base_dir: str, window_seconds: int = 60,
                                      delay: str = "10 minutes") -> DataFrame:
    """Per-minute message counts that drop rows arriving later than the watermark allows."""
    out = new_work_dir(spark, "watermark-counts")
    jobs.watermark_window_counts(_stream(spark, base_dir), out, window_seconds, delay).awaitTermination()
    return jobs.read_state(spark, out, ["window_start"])


def conversation_sessions(spark: SparkSession, base_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each channel's first-delivered messages, split at 30 minutes of silence."""
    deliveries = read_payload_table(spark, base_dir, "stream_deliveries")
    scored = jobs.scored_messages(first_arrivals(deliveries), lexicon_scorer(spark, base_dir))
    return _sessions(scored, gap_seconds)
