"""Payload parsing as DataFrame operators, for batch and streaming frames alike.

Each operator is a narrow projection plus an outer generator, so it adds no
shuffle and works unchanged on ``readStream`` frames. The only shuffle is the
de-duplication of listed archive copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.functions.payload import classify_elements, parse_elements, payload_shape
from moodwire.functions.timefmt import utc_second_text
from moodwire.operators.frames import where_computed
from moodwire.schemas import RESULT_COLUMNS


def with_parsed(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add a ``_parsed`` struct column describing the payload.

    The parsed array and the per-element descriptions are separate columns, so
    each is computed once per row (see :mod:`moodwire.functions.payload`).
    """
    staged = df.withColumn("_shape", payload_shape(F.col(payload_col)))
    staged = staged.withColumn("_elements", classify_elements(F.col("_shape")))
    parsed = staged.withColumn("_parsed", parse_elements(F.col(payload_col), F.col("_shape"), F.col("_elements")))
    return parsed.drop("_shape", "_elements")


def parsed_messages(parsed: DataFrame, *keep: str) -> DataFrame:
    """One row per kept message of an already parsed frame.

    ``inline_outer`` plus a filter, rather than ``inline``: the optimizer infers
    a non-empty-array filter from an inner generator and would push a copy of
    the whole parse below any repartition, parsing every payload twice.
    """
    rows = parsed.select(*keep, F.inline_outer(F.col("_parsed.messages")))
    return rows.where(F.col("position").isNotNull())


def parse_deliveries(deliveries: DataFrame) -> DataFrame:
    """Message rows of delivered payloads: one per kept element, every delivery row counted."""
    return parsed_messages(with_parsed(deliveries), "message_id", "arrival_time")


def archive_files_once(files: DataFrame) -> DataFrame:
    """Keep one row per ``file_id``: listed copies of a file repeat the whole row."""
    return files.dropDuplicates(["file_id"])


def parse_archive_files(files: DataFrame) -> DataFrame:
    """Message rows of archive file bodies (one payload per distinct file)."""
    once = archive_files_once(files.select("file_id", "path", "body"))
    return parsed_messages(with_parsed(once, "body"), "file_id", "path")


def rejects(parsed: DataFrame, source: str, id_col: str, raw_col: str, *extra: str) -> DataFrame:
    """Quarantine rows of a parsed frame: payloads rejected whole or cut short."""
    return where_computed(parsed, F.col("_parsed.lost").isNotNull()).select(
        F.lit(source).alias("source"),
        F.col(id_col).cast("long").alias("id"),
        F.col(raw_col).alias("raw"),
        F.col("_parsed.lost").alias("lost"),
        F.col("_parsed.kept").alias("kept"),
        F.col("_parsed.reason").alias("reason"),
        *extra,
    )


def delivery_rejects(deliveries: DataFrame) -> DataFrame:
    return rejects(with_parsed(deliveries), "stream", "message_id", "payload")


def file_rejects(files: DataFrame) -> DataFrame:
    once = archive_files_once(files.select("file_id", "path", "body"))
    return rejects(with_parsed(once, "body"), "file", "file_id", "body")


def message_times(messages: DataFrame) -> DataFrame:
    """Add the result table's UTC second text as ``timestamp``."""
    return messages.withColumn("timestamp", utc_second_text(F.col("ts_seconds")))


def result_rows(scored: DataFrame) -> DataFrame:
    """Project scored, timed messages to the result table's five columns."""
    return scored.select(*RESULT_COLUMNS)


def split_scorable(scored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split timed, scored messages into result rows and unscorable rejects.

    A message is unscorable when its text is null, its time is unusable, or the
    scorer returned no score.
    """
    reason = (F.when(F.col("text").isNull(), F.lit("null_text"))
              .when(F.col("timestamp").isNull(), F.lit("bad_time"))
              .when(F.col("score").isNull() | F.col("magnitude").isNull(), F.lit("unscorable")))
    flagged = scored.withColumn("_reject", reason)
    good = where_computed(flagged, F.col("_reject").isNull()).drop("_reject")
    bad = where_computed(flagged, F.col("_reject").isNotNull())
    return good, bad
