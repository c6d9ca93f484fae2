"""Scored messages kept in step with the chat, one export run after another.

Three tables hold the state:

* the **scored table** has one row for each message that is still in the chat and has text;
* the **absent table** remembers messages without a row, deleted ones above all, so that no
  later run restores them. It holds no text;
* the **applied table** lists the histories applied so far and the times that each covers. It
  is written last, so a run that stops half-way is simply applied again.

A message counts as deleted by the rule of :func:`moodwire.operators.export.deleted_messages`,
judged over all histories applied so far. The result is therefore the same in
whichever portions the histories arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.config import cut_lineage
from moodwire.functions.timefmt import utc_second_text
from moodwire.operators.export import counted_histories, covered_since, later_coverage
from moodwire.sinks.tables import in_table_order, replace_table_rows, require_table

SCORED_HISTORY_DDL = ("team_id STRING, channel_id STRING, ts STRING, timestamp STRING, channel STRING, text STRING, "
                      "score DOUBLE, magnitude DOUBLE, fetched_at TIMESTAMP, response_id BIGINT")
ABSENT_MESSAGES_DDL = ("team_id STRING, channel_id STRING, ts STRING, deleted BOOLEAN, fetched_at TIMESTAMP, "
                       "response_id BIGINT")
APPLIED_HISTORIES_DDL = ("response_id BIGINT, team_id STRING, channel_id STRING, channel STRING, fetched_at TIMESTAMP, "
                         "since DOUBLE")

KEY = ["team_id", "channel_id", "ts"]


def unapplied_histories(histories: DataFrame, lists: DataFrame, applied: DataFrame) -> DataFrame:
    """Counted histories that are not in ``applied``, with the time they cover and the texts they hold."""
    new = histories.join(applied.select("response_id"), "response_id", "left_anti")
    held = F.transform("_b.messages", lambda m: F.struct(m["ts"].alias("ts"), m["text"].alias("text")))
    return counted_histories(new, lists).select(
        "response_id", "team_id", "channel_id", "channel", "fetched_at",
        covered_since(F.col("_b.has_more"), F.col("_b.messages")).alias("since"), held.alias("messages"))


def current_messages(new: DataFrame, scored: DataFrame, absent: DataFrame, applied: DataFrame) -> DataFrame:
    """The last known version of every message, whether it is deleted, and the scores of its earlier text.

    ``known`` is the text that the scores belong to; it is null for a message without scores.
    """
    at = F.struct("fetched_at", "response_id").alias("at")
    none = F.lit(None)
    prior = F.struct(F.col("text").alias("known"), "score", "magnitude")
    seen = new.select("team_id", "channel_id", at, F.explode_outer("messages").alias("m")) \
        .select("team_id", "channel_id", F.col("m.ts").alias("ts"), "at", F.col("m.text").alias("text"),
                none.cast("struct<known: string, score: double, magnitude: double>").alias("prior")) \
        .where(utc_second_text(F.col("ts").try_cast("double")).isNotNull())
    versions = seen.unionByName(scored.select(*KEY, at, "text", prior.alias("prior"))) \
        .unionByName(absent.select(*KEY, at), allowMissingColumns=True)
    latest = versions.groupBy(*KEY).agg(F.max(F.struct("at", "text")).alias("v"), F.max("prior").alias("prior"))
    covers = applied.unionByName(new.drop("messages")).select("team_id", "channel_id", at, "since", "channel")
    time = F.col("ts").try_cast("double")
    return latest.select(*KEY, "v.at", "v.text", "prior.*") \
        .join(later_coverage(covers), ["team_id", "channel_id", "at"]) \
        .select(*KEY, "channel", "at.*", "text", "known", "score", "magnitude", utc_second_text(time).alias("timestamp"),
                F.coalesce(F.col("later_since") <= time, F.lit(False)).alias("deleted"))


def sync_scored_history(spark: SparkSession, histories: DataFrame, lists: DataFrame, scorer, scored_table: str,
                        absent_table: str, applied_table: str) -> int:
    """Apply the saved histories that are new since the last run; returns how many there were.

    New messages are added, edited ones scored anew and deleted ones removed; all rows of a channel
    take its newest name. Only new or changed texts are scored. Histories that failed, or whose
    channel no list of their run names, are left for a later run, which may bring the list.
    """
    for table in (scored_table, absent_table, applied_table):
        require_table(spark, table)
    new = cut_lineage(unapplied_histories(histories, lists, spark.table(applied_table)))
    count = new.select("response_id").distinct().count()
    if not count:
        return 0
    messages = cut_lineage(current_messages(new, *map(spark.table, (scored_table, absent_table, applied_table))))
    has_row = ~F.col("deleted") & F.col("text").isNotNull()
    shown = messages.where(has_row)
    same = F.col("known").isNotNull() & (F.col("known") == F.col("text"))
    scored = scorer(shown.where(~same).drop("score", "magnitude"), "text")
    replace_table_rows(spark, messages.where(~has_row), absent_table)
    replace_table_rows(spark, shown.where(same).unionByName(scored), scored_table)
    in_table_order(spark, new, applied_table).write.insertInto(applied_table)
    return count
