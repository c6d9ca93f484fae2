"""What is still to be fetched: stretches of channel history, and answers of the hosted sentiment service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.functions.documents import whole_json
from moodwire.operators.export import channel_directory, counted_histories


def _exact_time(ts: Column) -> Column:
    """Epoch seconds as text to a timestamp, exact to the microsecond."""
    return F.timestamp_micros((ts.try_cast("decimal(24,6)") * 1000000).cast("long"))


def channel_horizons(lists: DataFrame) -> DataFrame:
    """When each channel was last listed, and its name then. Of a run's saved lists the earliest counts."""
    runs = channel_directory(lists).where(F.col("channel_id").isNotNull()) \
        .groupBy("team_id", "channel_id", "export_run_id") \
        .agg(F.min(F.struct("fetched_at", "response_id", "name")).alias("l"))
    newest = F.max(F.struct("l.fetched_at", "export_run_id", "l.name")).alias("n")
    return runs.groupBy("team_id", "channel_id").agg(newest).select(
        "team_id", "channel_id", F.col("n.name").alias("channel"), F.col("n.fetched_at").alias("horizon"))


def history_gaps(histories: DataFrame, lists: DataFrame) -> DataFrame:
    """The stretches of each channel's history, up to its last listing, that no saved history covers.

    A history covers the time from its oldest message to its fetch, or everything before its fetch if no
    older messages exist. The horizon joins as one more, empty stretch, so a gap always lies
    right before a stretch. Only the two ends of each history are shuffled.
    """
    times = F.filter(F.transform("_b.messages", lambda m: _exact_time(m["ts"])), lambda t: t.isNotNull())
    more = F.coalesce(F.col("_b.has_more"), F.lit(False))
    covered = counted_histories(histories, lists).select(
        "team_id", "channel_id", more.alias("more"), F.array_min(times).alias("oldest"), F.col("fetched_at").alias("end"))
    covered = covered.where(~F.col("more") | (F.col("oldest") <= F.col("end"))).select(
        "team_id", "channel_id", F.when(F.col("more"), F.col("oldest")).alias("start"), "end", (~F.col("more")).alias("all"))
    horizons = channel_horizons(lists)
    ends = horizons.select("team_id", "channel_id", F.col("horizon").alias("start"), F.col("horizon").alias("end"),
                           F.lit(False).alias("all"))
    before = Window.partitionBy("team_id", "channel_id").orderBy(F.asc_nulls_first("start"), "end") \
        .rowsBetween(Window.unboundedPreceding, -1)
    stretches = covered.unionByName(ends).withColumn("gap_start", F.max("end").over(before))
    gaps = stretches.where(~F.col("all") & (F.col("gap_start").isNull() | (F.col("gap_start") < F.col("start"))))
    return gaps.join(horizons, ["team_id", "channel_id"]).where(F.col("start") <= F.col("horizon")).select(
        "team_id", "channel_id", "channel", "gap_start", F.col("start").alias("gap_end"))


def response_outcomes(responses: DataFrame) -> DataFrame:
    """For each text's hash: the number of saved responses, whether any is an answer, and the latest one's error status."""
    numbers = {"allowNonNumericNumbers": "false"}
    body = F.from_json(whole_json(F.col("body")), "documentSentiment struct<magnitude: double, score: double>", numbers)
    status = F.try_variant_get(F.try_parse_json(whole_json(F.col("body"))), "$.error.status", "string")
    answer = body["documentSentiment"]
    read = responses.select("text_sha256", "requested_at", "response_id", status.alias("status"),
                            (answer["score"].isNotNull() & answer["magnitude"].isNotNull()).alias("answered"))
    return read.groupBy("text_sha256").agg(
        F.count(F.lit(1)).alias("failures"), F.max(F.coalesce("answered", F.lit(False))).alias("answered"),
        F.max(F.struct("requested_at", "response_id", "status"))["status"].alias("last_error"))


def unanswered_texts(texts: DataFrame, responses: DataFrame) -> DataFrame:
    """Each distinct ``text`` without an answer of the hosted service, with its uses and its failed requests.

    Repeats are counted before the join, so a text that is posted everywhere moves once from each task.
    """
    counted = texts.where(F.col("text").isNotNull()).groupBy("text").agg(F.count(F.lit(1)).alias("messages"))
    found = counted.withColumn("text_sha256", F.sha2("text", 256)).join(response_outcomes(responses), "text_sha256", "left")
    return found.where(~F.coalesce("answered", F.lit(False))).select(
        "text", "text_sha256", "messages", F.coalesce("failures", F.lit(0)).alias("failures"), "last_error")
