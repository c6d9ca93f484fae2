"""Archive files of streamed messages, one per UTC day of arrival and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.functions.timefmt import utc_date
from moodwire.sinks.files import write_files

MESSAGE_LOG_DDL = ("message_id BIGINT, arrival_time TIMESTAMP, position INT, ts_seconds DOUBLE, text STRING, "
                   "channel STRING")


def day_archives(messages: DataFrame) -> DataFrame:
    """``(day, channel, messages)`` in order of arrival; messages without a channel share one row a day.

    A row becomes one file, so a channel's day is as large as one task must hold.
    """
    seconds = F.col("ts_seconds").cast("decimal(20,6)").cast("string")
    entry = F.struct("arrival_time", "message_id", "position", seconds.alias("timestamp"), "text", "channel")
    days = messages.groupBy(utc_date(F.col("arrival_time")).alias("day"), "channel").agg(
        F.sort_array(F.collect_list(entry)).alias("m"))
    return days.select("day", "channel", F.transform("m", lambda m: F.struct(
        m["timestamp"].alias("timestamp"), m["text"].alias("text"), m["channel"].alias("channel"))).alias("messages"))


def write_day_archives(archives: DataFrame, out_dir: str) -> None:
    """One JSON array file per row below ``day=/file=``, replacing only the days and channels given.

    Folders carry a hash of the channel: names differ by case alone, or are too long for a file system.
    Only files named ``part-0.txt`` are replaced, so the folder shouldn't hold archives that another writer left there.
    """
    folder = F.concat(F.lit("day="), F.col("day").cast("string"), F.lit("/file="),
                      F.coalesce(F.sha2("channel", 256), F.lit("none")))
    write_files(archives.select(folder.alias("folder"), F.lit("part-0.txt").alias("name"),
                                F.to_json("messages").alias("value")), out_dir)
