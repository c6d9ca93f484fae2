"""The two loads of the result table.

* **Batch**: archive files -> messages -> sentiment -> replace every row of the
  existing result table. Rejected files and messages go to a quarantine table;
  all outputs come from one parse and one staged write.
* **Streaming**: queue deliveries -> fixed arrival windows -> messages ->
  sentiment -> append to the existing result table, checkpointed.

Both run the same transformations (:func:`score_messages`). The plans are
narrow end to end: parse is a projection plus a generator, scoring a
projection with the lexicon inlined, so no step shuffles apart from the
``file_id`` de-duplication of listed archive copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwire.config import delete_path, new_work_dir, path_exists
from moodwire.operators.parse import (archive_files_once, message_times, parsed_messages, rejects,
                                      split_scorable, with_parsed)
from moodwire.schemas import RESULT_COLUMNS
from moodwire.operators.merge import merge_scored
from moodwire.sinks.tables import StreamAppend, in_table_order, replace_table_rows, require_table
from moodwire.sources.tables import read_archive_folder

QUARANTINE_DDL = "source STRING, id BIGINT, raw STRING, lost STRING, kept INT, reason STRING"
FOLDER_QUARANTINE_DDL = f"{QUARANTINE_DDL}, path STRING"
STREAM_QUARANTINE_DDL = "id BIGINT, arrival_time TIMESTAMP, raw STRING, lost STRING, kept INT, reason STRING"


def ensure_quarantine_table(spark: SparkSession, table: str, ddl: str, location: str | None = None) -> None:
    """Create a job's own table, such as its quarantine, if it is missing (result tables are never created)."""
    if spark.catalog.tableExists(table):
        return
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet{where}")


def score_messages(messages: DataFrame, scorer, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Time and score parsed messages; returns (result rows with the columns to ``keep``, unscorable messages)."""
    timed = message_times(messages)
    scored = scorer(timed, "text")
    good, bad = split_scorable(scored)
    return good.select(*keep, *RESULT_COLUMNS), bad


def _message_rejects(bad: DataFrame, source: str, id_col: str) -> DataFrame:
    return bad.select(
        F.lit(source).alias("source"),
        F.col(id_col).cast("long").alias("id"),
        F.to_json(F.struct("ts_seconds", "text", "channel")).alias("raw"),
        F.lit("message").alias("lost"),
        F.col("position").alias("kept"),
        F.col("_reject").alias("reason"),
    )


def batch_rows(files: DataFrame, scorer) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(result rows, rejected files, rejected messages) of archive files."""
    parsed = with_parsed(archive_files_once(files.select("file_id", "path", "body")), "body")
    messages = parsed_messages(parsed, "file_id", "path")
    rows, bad = score_messages(messages, scorer)
    return rows, rejects(parsed, "file", "file_id", "body"), _message_rejects(bad, "file", "file_id")


def batch_items(files: DataFrame, scorer) -> DataFrame:
    """Every output of the batch load from one parse: result rows and quarantine rows.

    Each archive file yields its kept messages plus, when it lost anything, one
    reject row carrying the file body, all from a single outer generator. The
    ``kind`` column tells ``row`` (a scored result), ``file_reject`` and
    ``message_reject`` apart.
    """
    parsed = with_parsed(archive_files_once(files.select("file_id", "path", "body")), "body")
    none_int, none_double, none_str = F.lit(None).cast("int"), F.lit(None).cast("double"), F.lit(None).cast("string")
    messages = F.transform(F.col("_parsed.messages"), lambda m: F.struct(
        m["position"].alias("position"), m["ts_seconds"].alias("ts_seconds"), m["text"].alias("text"),
        m["channel"].alias("channel"), none_str.alias("raw"), none_str.alias("lost"), none_int.alias("kept"),
        none_str.alias("reason")))
    lost = F.when(F.col("_parsed.lost").isNotNull(), F.array(F.struct(
        none_int.alias("position"), none_double.alias("ts_seconds"), none_str.alias("text"), none_str.alias("channel"),
        F.col("body").alias("raw"), F.col("_parsed.lost").alias("lost"), F.col("_parsed.kept").alias("kept"),
        F.col("_parsed.reason").alias("reason")))).otherwise(F.array())
    items = parsed.select("file_id", "path", F.inline_outer(F.concat(messages, lost)))
    items = items.where(F.col("position").isNotNull() | F.col("lost").isNotNull())
    scored = scorer(message_times(items), "text")
    unscorable = (F.when(F.col("text").isNull(), F.lit("null_text"))
                  .when(F.col("timestamp").isNull(), F.lit("bad_time"))
                  .when(F.col("score").isNull() | F.col("magnitude").isNull(), F.lit("unscorable")))
    kind = F.when(F.col("lost").isNotNull(), F.lit("file_reject")) \
        .when(unscorable.isNotNull(), F.lit("message_reject")).otherwise(F.lit("row"))
    return scored.select(
        "file_id", "path", *RESULT_COLUMNS, "ts_seconds", "position", "raw", "lost", "kept",
        F.coalesce(F.col("reason"), unscorable).alias("reason"), kind.alias("kind"))


def run_batch_load(spark: SparkSession, files: DataFrame, scorer, target_table: str,
                   quarantine_table: str | None = None) -> int:
    """Replace all rows of ``target_table`` with the scored archive messages.

    Fails before doing any work if the target does not exist. All outputs are
    computed in one pass and staged as Parquet. Rejects are then appended to
    ``quarantine_table`` (created if missing) when given, with the file's path if
    the table has a column for it; replacing the rows is the last step, so a failure anywhere leaves the old ones. Returns the number
    of rows written.
    """
    require_table(spark, target_table)
    staging = new_work_dir(spark, "staged-batch")
    items = batch_items(files, scorer)
    try:
        items.write.partitionBy("kind").parquet(staging)
        staged = spark.read.schema(items.schema).parquet(staging)
        if quarantine_table:
            ensure_quarantine_table(spark, quarantine_table, QUARANTINE_DDL, new_work_dir(spark, "quarantine"))
            rejected = staged.where(F.col("kind") != "row").select(
                F.lit("file").alias("source"), F.col("file_id").alias("id"),
                F.when(F.col("kind") == "file_reject", F.col("raw"))
                .otherwise(F.to_json(F.struct("ts_seconds", "text", "channel"))).alias("raw"),
                F.when(F.col("kind") == "file_reject", F.col("lost")).otherwise(F.lit("message")).alias("lost"),
                F.when(F.col("kind") == "file_reject", F.col("kept")).otherwise(F.col("position")).alias("kept"),
                "reason", "path")
            in_table_order(spark, rejected, quarantine_table).write.insertInto(quarantine_table)
            spark.catalog.refreshTable(quarantine_table)
        return replace_table_rows(spark, staged.where(F.col("kind") == "row"), target_table)
    finally:
        if path_exists(spark, staging):
            delete_path(spark, staging)


def run_folder_load(spark: SparkSession, pattern: str, scorer, target_table: str, quarantine_table: str) -> int:
    """Run the batch load over every file that a path pattern matches, whatever its name.

    Rejected files, empty ones included, go to ``quarantine_table`` with their path and reason.
    """
    require_table(spark, target_table)
    ensure_quarantine_table(spark, quarantine_table, FOLDER_QUARANTINE_DDL, new_work_dir(spark, "quarantine"))
    return run_batch_load(spark, read_archive_folder(spark, pattern), scorer, target_table, quarantine_table)


def stream_batch_outputs(batch: DataFrame, scorer, target_table: str, quarantine_table: str | None,
                         message_rejects_table: str | None = None) -> dict[str, DataFrame]:
    """The rows one micro-batch of deliveries adds to each table.

    Rejected payloads and cut tails go to ``quarantine_table``; single messages
    that cannot be scored (null text, unusable time) to ``message_rejects_table``,
    or also to ``quarantine_table`` if there is no other.
    """
    return outputs_from_parsed(with_parsed(batch), scorer, target_table, quarantine_table, message_rejects_table)


def outputs_from_parsed(parsed: DataFrame, scorer, target_table: str, quarantine_table: str | None,
                        message_rejects_table: str | None = None, keep: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """The rows an already parsed batch of deliveries adds to each table."""
    messages = parsed_messages(parsed, "message_id", "arrival_time")
    rows, bad = score_messages(messages, scorer, keep)
    out = {target_table: rows}
    if quarantine_table:
        out[quarantine_table] = rejects(parsed, "stream", "message_id", "payload", "arrival_time").select(
            "id", "arrival_time", "raw", "lost", "kept", "reason")
    if message_rejects_table or quarantine_table:
        unscorable = bad.select(
            F.col("message_id").alias("id"), "arrival_time",
            F.to_json(F.struct("ts_seconds", "text", "channel")).alias("raw"),
            F.lit("message").alias("lost"), F.col("position").alias("kept"),
            F.col("_reject").alias("reason"))
        if message_rejects_table:
            out[message_rejects_table] = unscorable
        else:
            out[quarantine_table] = out[quarantine_table].unionByName(unscorable)
    return out


def start_streaming_load(spark: SparkSession, deliveries: DataFrame, scorer, target_table: str,
                         checkpoint_dir: str, quarantine_table: str | None = None,
                         window_seconds: int = 5, available_now: bool = True,
                         message_rejects_table: str | None = None) -> StreamingQuery:
    """Append scored stream messages to the existing ``target_table``.

    Deliveries are assigned to tumbling ``window_seconds`` windows of
    ``arrival_time`` before parsing; the window changes no output row. No
    watermark is set and nothing is de-duplicated: redeliveries, retries and
    late rows all yield their messages. Progress lives in ``checkpoint_dir``.
    """
    require_table(spark, target_table)
    for table, folder in ((quarantine_table, "quarantine-table"), (message_rejects_table, "message-rejects")):
        if table:
            ensure_quarantine_table(spark, table, STREAM_QUARANTINE_DDL, f"{checkpoint_dir}/{folder}")
    if hasattr(scorer, "map_column"):
        scorer.map_column()  # resolve the lexicon once, on the driver, before the first batch
    windowed = deliveries.withColumn("window", F.window("arrival_time", f"{window_seconds} seconds"))
    sink = StreamAppend(spark, lambda p: outputs_from_parsed(p, scorer, target_table, quarantine_table,
                                                             message_rejects_table),
                        f"{checkpoint_dir}/commits", prepare=with_parsed)
    writer = windowed.writeStream.foreachBatch(sink).option("checkpointLocation", f"{checkpoint_dir}/state")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def merge_into_result_table(spark: SparkSession, incoming: DataFrame, target_table: str) -> int:
    """Upsert scored rows into the existing result table by (timestamp, channel, text).

    The merged rows are staged before the table is replaced, so reading the
    table while rewriting it is safe and a failure leaves the old rows.
    """
    require_table(spark, target_table)
    merged = merge_scored(spark.table(target_table), incoming.select(*RESULT_COLUMNS))
    return replace_table_rows(spark, merged, target_table)


def rescore_result_table(spark: SparkSession, scorer, target_table: str) -> int:
    """Score every text stored in the result table anew, for instance after the lexicon changed.

    Rows stay as they are but for their scores. The old rows survive a failure.
    """
    require_table(spark, target_table)
    texts = spark.table(target_table).drop("score", "magnitude")
    return replace_table_rows(spark, scorer(texts, "text"), target_table)


ARCHIVE_ROWS_DDL = ("path STRING, position INT, timestamp STRING, channel STRING, text STRING, score DOUBLE, "
                    "magnitude DOUBLE")
ARCHIVE_VERSIONS_DDL = "file_id BIGINT, path STRING, modified_at TIMESTAMP, accepted BOOLEAN"


def load_archive_changes(spark: SparkSession, files: DataFrame, scorer, rows_table: str, versions_table: str,
                         quarantine_table: str) -> int:
    """Score the archive files that are new since the last run; returns how many there were.

    Each ``file_id`` is one version of the file at its path, and runs get the
    versions in order of ``modified_at``. The last accepted one of a path
    replaces all rows of that path; rejected ones change nothing. The versions
    are recorded last: a run repeated after a failure gives the same rows, but may
    list its rejects again.
    """
    for table in (rows_table, versions_table, quarantine_table):
        require_table(spark, table)
    new = archive_files_once(files.select("file_id", "path", "body", "modified_at")) \
        .join(spark.table(versions_table).select("file_id"), "file_id", "left_anti")
    staging = new_work_dir(spark, "archive-changes")
    try:
        with_parsed(new, "body").write.parquet(staging)
        parsed = spark.read.parquet(staging)
        versions = parsed.select("file_id", "path", "modified_at", F.col("_parsed.accepted").alias("accepted"))
        count = versions.count()
        if not count:
            return 0
        newest = versions.where("accepted").groupBy("path").agg(
            F.max(F.struct("modified_at", "file_id"))["file_id"].alias("file_id"))
        messages = parsed_messages(parsed.join(newest.select("file_id"), "file_id", "left_semi"), "file_id", "path")
        rows, bad = score_messages(messages, scorer, ("path", "position"))
        rejects(parsed, "file", "file_id", "body").unionByName(_message_rejects(bad, "file", "file_id")) \
            .write.insertInto(quarantine_table)
        unchanged = spark.table(rows_table).join(newest.select("path"), "path", "left_anti")
        replace_table_rows(spark, unchanged.unionByName(rows), rows_table)
        versions.write.insertInto(versions_table)
        return count
    finally:
        if path_exists(spark, staging):
            delete_path(spark, staging)
