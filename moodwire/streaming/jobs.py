"""Structured Streaming jobs over queue deliveries.

All jobs share :func:`scored_messages`, the same parse -> time -> score chain the
loads use. Aggregating jobs run in *update* mode with the aggregation state in
the checkpoint, and write each micro-batch's changed rows through
:class:`~moodwire.sinks.tables.ChangelogSink`; :func:`read_state` reads the
current value of every key back. No job sets a watermark unless its purpose is
to drop late rows, so results equal a batch run over the same deliveries.

A state store holds one row per live key (window x channel, or channel); jobs
meant to run for months should pass ``late_tolerance`` to bound it, which
trades completeness for memory exactly as a watermark does.
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwire.operators.frames import where_computed
from moodwire.operators.parse import message_times, parsed_messages, with_parsed
from moodwire.plans.loads import STREAM_QUARANTINE_DDL, ensure_quarantine_table, outputs_from_parsed
from moodwire.config import delete_path, path_exists
from moodwire.operators.deliveries import first_arrivals
from moodwire.sinks.tables import ChangelogSink, StreamAppend, append_once, latest_rows, require_table


#: Up to so many ids of one batch go to every task (about 16 MB).
BROADCAST_IDS = 1_000_000


def scored_messages(deliveries: DataFrame, scorer) -> DataFrame:
    """Scored, timed messages of a (streaming or batch) delivery frame.

    Keeps ``message_id``, ``arrival_time`` and ``publish_time``; rows that a load
    would reject (null text, unusable time, no score) are left out.
    """
    parsed = with_parsed(deliveries)
    messages = parsed_messages(parsed, "message_id", "arrival_time", "publish_time")
    timed = where_computed(message_times(messages), F.col("text").isNotNull() & F.col("timestamp").isNotNull())
    scored = scorer(timed, "text")
    return where_computed(scored, F.col("score").isNotNull() & F.col("magnitude").isNotNull())


def _run(df: DataFrame, sink, checkpoint: str, output_mode: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).foreachBatch(sink) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _with_late_tolerance(df: DataFrame, late_tolerance: str | None) -> DataFrame:
    return df.withWatermark("arrival_time", late_tolerance) if late_tolerance else df


def window_sentiment(deliveries: DataFrame, scorer, out_dir: str, window_seconds: int = 60,
                     late_tolerance: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Per channel: messages, mean score and negatives in tumbling arrival windows."""
    scored = _with_late_tolerance(scored_messages(deliveries, scorer), late_tolerance)
    agg = scored.groupBy(F.window("arrival_time", f"{window_seconds} seconds").alias("w"), "channel").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("score").alias("score_sum"),
        F.count_if(F.col("score") < 0).cast("long").alias("negative"))
    rows = agg.select(F.col("w.start").alias("window_start"), "channel", "messages", "score_sum", "negative")
    return _run(rows, ChangelogSink(f"{out_dir}/log"), f"{out_dir}/checkpoint", "update", available_now)


def sliding_negative_rate(deliveries: DataFrame, scorer, out_dir: str, window_seconds: int = 600,
                          slide_seconds: int = 60, late_tolerance: str | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Messages and negatives over sliding arrival windows (each message in window/slide windows)."""
    scored = _with_late_tolerance(scored_messages(deliveries, scorer), late_tolerance)
    w = F.window("arrival_time", f"{window_seconds} seconds", f"{slide_seconds} seconds")
    agg = scored.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("score") < 0).cast("long").alias("negative"))
    rows = agg.select(F.col("w.start").alias("window_start"), "messages", "negative")
    return _run(rows, ChangelogSink(f"{out_dir}/log"), f"{out_dir}/checkpoint", "update", available_now)


def count_negative_windows(spark: SparkSession, deliveries: DataFrame, scorer, table: str, checkpoint_dir: str,
                           window_seconds: int = 300, horizon: str = "24 hours", available_now: bool = True,
                           alerts_table: str | None = None, min_negative: int = 3,
                           min_share: float = 0.5) -> StreamingQuery:
    """Append each batch's counts per channel and tumbling window to ``table``, first deliveries only.

    A window that several batches reach has a row from each; :func:`negative_alerts` adds them up.
    Alerts are appended to ``alerts_table``, when given, as their windows close.
    """
    for name in (table, alerts_table):
        if name:
            require_table(spark, name)
    scorer.map_column()
    stream = hashlib.sha256(checkpoint_dir.encode()).hexdigest()[:16]

    def alert(first: DataFrame, batch_id: int) -> None:
        alerts = new_alerts(first, spark.table(table), spark.table(alerts_table), window_seconds, min_negative, min_share)
        append_once(spark, alerts, alerts_table, f"alerts-{stream}-{batch_id}")

    def counts(parsed: DataFrame) -> dict[str, DataFrame]:
        scored = outputs_from_parsed(parsed, scorer, table, None, keep=("arrival_time",))[table]
        agg = scored.where(F.col("channel").isNotNull()).groupBy(
            F.window("arrival_time", f"{window_seconds} seconds").alias("w"), "channel").agg(
            F.count(F.lit(1)).alias("messages"), F.count_if(F.col("score") < 0).alias("negative"),
            F.min("score").alias("min_score"))
        return {table: agg.withColumn("window_start", F.col("w.start"))}

    return _append_first_deliveries(spark, deliveries, counts, checkpoint_dir, horizon, available_now,
                                    alert if alerts_table else None)


def new_alerts(batch: DataFrame, counts: DataFrame, sent: DataFrame, window_seconds: int, min_negative: int = 3,
               min_share: float = 0.5) -> DataFrame:
    """Alerts that are due after ``batch``, whose windows are in ``counts`` already, and not yet in ``sent``.

    A window closes once a later one has rows. Only windows that this batch
    reached are looked at, and the newest one before them, which was still
    open. A late delivery can raise an alert of an old window, but doesn't change
    or withdraw one that was sent.
    """
    start = F.unix_micros("window_start")
    oldest = F.lit(batch.agg(F.min(F.unix_micros("arrival_time"))).first()[0]).cast("long")
    ends = F.max(start), F.max(F.when(start + window_seconds * 1_000_000 <= oldest, start))
    # Parquet skips the older windows; all are read only after a pause of over a day.
    newest, before = counts.where(F.col("window_start") >= F.timestamp_micros(oldest - 86_400_000_000)).agg(*ends).first()
    if before is None:
        newest, before = counts.agg(*ends).first()
    due = counts.where(F.col("window_start") < F.timestamp_micros(F.lit(newest).cast("long")))
    if before is not None:
        due = due.where(F.col("window_start") >= F.timestamp_micros(F.lit(before)))
    return negative_alerts(due, min_negative, min_share).join(sent, ["window_start", "channel"], "left_anti")


def negative_alerts(counts: DataFrame, min_negative: int = 3, min_share: float = 0.5) -> DataFrame:
    """Channels and windows with many negative messages, both in number and in share."""
    windows = counts.groupBy("window_start", "channel").agg(
        F.sum("messages").alias("messages"), F.sum("negative").alias("negative"), F.min("min_score").alias("min_score"))
    return windows.where((F.col("negative") >= min_negative) & (F.col("negative") / F.col("messages") >= min_share))


def channel_running_totals(deliveries: DataFrame, scorer, out_dir: str,
                           available_now: bool = True) -> StreamingQuery:
    """Running per-channel count, score sum, magnitude sum and latest arrival."""
    scored = scored_messages(deliveries, scorer)
    agg = scored.groupBy("channel").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("score").alias("score_sum"),
        F.sum("magnitude").alias("total_magnitude"), F.max("arrival_time").alias("last_arrival"))
    return _run(agg, ChangelogSink(f"{out_dir}/log"), f"{out_dir}/checkpoint", "update", available_now)


def latest_message_per_channel(deliveries: DataFrame, scorer, out_dir: str,
                               available_now: bool = True) -> StreamingQuery:
    """The newest message of each channel by message time; late old messages never win."""
    scored = scored_messages(deliveries, scorer).where(F.col("channel").isNotNull())
    newest = F.max(F.struct("ts_seconds", "arrival_time", "message_id", "position", "text", "score", "magnitude"))
    agg = scored.groupBy("channel").agg(newest.alias("m"))
    return _run(agg, ChangelogSink(f"{out_dir}/log"), f"{out_dir}/checkpoint", "update", available_now)


def watermark_window_counts(deliveries: DataFrame, out_dir: str, window_seconds: int = 60,
                            delay: str = "10 minutes", available_now: bool = True) -> StreamingQuery:
    """Parsed-message counts per arrival window, dropping rows later than the watermark allows.

    Append mode: a window is written once, when the watermark passes its end.
    """
    parsed = with_parsed(deliveries.withWatermark("arrival_time", delay))
    agg = parsed.groupBy(F.window("arrival_time", f"{window_seconds} seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum(F.size("_parsed.messages")).cast("long").alias("messages"))
    rows = agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "deliveries", "messages")
    return _run(rows, ChangelogSink(f"{out_dir}/log"), f"{out_dir}/checkpoint", "append", available_now)


class SeenIds:
    """Record of the message ids of past batches, each kept for ``horizon_seconds`` after its publish time.

    Batch n's folder covers as many batches up to n as the lowest set bit of n + 1
    says (a Fenwick tree). So the ids before a batch lie in a few folders, and an id is
    written again only when folders merge, not with every batch. What a folder holds
    depends on n alone: a repeated batch finds the same record as the first time.
    """

    def __init__(self, spark: SparkSession, folder: str, horizon_seconds: int):
        self.spark, self.folder, self.horizon = spark, folder, horizon_seconds
        self.written: set[int] = set()
        self.merged: dict[int, list[int]] = {}  # by the batch that merged them

    def _folders(self, begin: int, end: int) -> list[int]:
        """The folders that together hold the ids of the batches from ``begin`` to before ``end``."""
        found = []
        while end > begin:
            found.append(end - 1)
            end -= end & -end
        return [n for n in found if path_exists(self.spark, f"{self.folder}/{n}")]

    def _read(self, folders: list[int]) -> DataFrame:
        return self.spark.read.schema("message_id long, publish_time timestamp").parquet(*[f"{self.folder}/{n}" for n in folders])

    def new_ones(self, arrived: DataFrame, batch_id: int) -> DataFrame:
        """The deliveries whose ids no batch before has on record. The record is scanned, and not shuffled for a small batch."""
        folders = self._folders(0, batch_id)
        if not folders:
            return arrived
        ids = arrived.select("message_id")
        known = self._read(folders).join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "message_id", "left_semi")
        return arrived.join(known.select("message_id").distinct(), "message_id", "left_anti")

    def add(self, new: DataFrame, batch_id: int) -> None:
        """Record the ids of a batch, together with those of the folders that its own replaces."""
        ids, count = new.select("message_id", "publish_time"), batch_id + 1
        parts = self._folders(count - (count & -count), batch_id)
        if parts:
            newest = ids.agg(F.max("publish_time")).first()[0]
            ids = ids.unionByName(self._read(parts))
            if newest is not None:
                ids = ids.where(F.col("publish_time") >= F.lit(newest) - F.expr(f"INTERVAL {self.horizon} SECONDS"))
        ids.write.mode("overwrite").parquet(f"{self.folder}/{batch_id}")
        for before in [b for b in self.merged if b < batch_id]:  # these batches can't be repeated any more
            for n in self.merged.pop(before):
                delete_path(self.spark, f"{self.folder}/{n}")
        self.merged.setdefault(batch_id, [n for n in parts if n in self.written])
        self.written = self.written - set(parts) | {batch_id}


class FirstDeliveryAppend:
    """``foreachBatch`` writer that appends what the first delivery of each message id gives.

    ``transform`` turns the parsed deliveries into the rows of each table.
    Within a micro-batch the earliest arrival of each id is taken exactly
    (``min_by``); ids that :class:`SeenIds` has on record are skipped.
    ``then(first deliveries, batch id)`` (optional) runs after each append, and
    again if the batch is repeated.
    """

    def __init__(self, spark: SparkSession, transform, checkpoint_dir: str, horizon_seconds: int, then=None):
        self.then = then
        self.seen = SeenIds(spark, f"{checkpoint_dir}/seen-ids", horizon_seconds)
        self.append = StreamAppend(spark, transform, f"{checkpoint_dir}/commits", prepare=with_parsed)

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        arrived = first_arrivals(batch_df).persist(StorageLevel.MEMORY_AND_DISK)
        first = self.seen.new_ones(arrived, batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.seen.add(first, batch_id)
            self.append(first, batch_id)
            if self.then:
                self.then(first, batch_id)
        finally:
            first.unpersist()
            arrived.unpersist()


def deduplicated_load(spark: SparkSession, deliveries: DataFrame, scorer, target_table: str,
                      checkpoint_dir: str, horizon: str = "24 hours", quarantine_table: str | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Streaming load writing each queue message once despite redeliveries and duplicate rows.

    The first arrival of each message id is kept; ids are remembered for
    ``horizon`` after their publish time (a redelivery later than that would
    count again).
    """
    require_table(spark, target_table)
    if quarantine_table:
        ensure_quarantine_table(spark, quarantine_table, STREAM_QUARANTINE_DDL, f"{checkpoint_dir}/quarantine-table")
    if hasattr(scorer, "map_column"):
        scorer.map_column()
    return _append_first_deliveries(
        spark, deliveries, lambda parsed: outputs_from_parsed(parsed, scorer, target_table, quarantine_table),
        checkpoint_dir, horizon, available_now)


def _append_first_deliveries(spark: SparkSession, deliveries: DataFrame, transform, checkpoint_dir: str,
                             horizon: str, available_now: bool, then=None) -> StreamingQuery:
    seconds = int(spark.sql(f"SELECT unix_seconds(timestamp_seconds(0) + INTERVAL {horizon})").first()[0])
    sink = FirstDeliveryAppend(spark, transform, checkpoint_dir, seconds, then)
    return _run(deliveries, sink, f"{checkpoint_dir}/state", "append", available_now)


def log_messages(spark: SparkSession, deliveries: DataFrame, table: str, checkpoint_dir: str,
                 horizon: str = "24 hours", available_now: bool = True) -> StreamingQuery:
    """Append the messages of each first delivery to ``table``, unscored, for :func:`day_archives`."""
    require_table(spark, table)

    def messages(parsed: DataFrame) -> dict[str, DataFrame]:
        rows = parsed_messages(parsed, "message_id", "arrival_time")
        return {table: where_computed(message_times(rows), F.col("timestamp").isNotNull())}

    return _append_first_deliveries(spark, deliveries, messages, checkpoint_dir, horizon, available_now)


def read_state(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """Current value of every key written by one of the aggregating jobs."""
    return latest_rows(spark, f"{out_dir}/log", keys)
