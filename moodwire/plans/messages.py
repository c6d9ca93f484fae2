"""Message-level jobs over the saved tables: parse, time, score, quarantine.

Every function takes the session and the folder holding the saved tables and
returns a DataFrame; nothing is collected except the size-checked lexicon.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.config import new_work_dir
from moodwire.functions.timefmt import utc_second_text
from moodwire.operators import parse
from moodwire.operators.lexicon import normalized_lexicon as _normalized_lexicon
from moodwire.operators.score import LexiconScorer
from moodwire.sinks.tables import replace_table_rows
from moodwire.sources.tables import read_payload_table, read_table


def lexicon_scorer(spark: SparkSession, base_dir: str) -> LexiconScorer:
    return LexiconScorer(read_table(spark, base_dir, "lexicon"))


def normalized_lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    """One valence per cleaned term of the editable lexicon."""
    return _normalized_lexicon(read_table(spark, base_dir, "lexicon"))


def parse_stream_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message rows of every delivery row (repeats included), losing what the rules lose."""
    deliveries = read_payload_table(spark, base_dir, "stream_deliveries").select("message_id", "arrival_time", "payload")
    return parse.parse_deliveries(deliveries).select(
        "message_id", "arrival_time", "position", "ts_seconds", "text", "channel")


def parse_archive_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message rows of every distinct archive file, under the payload rules."""
    files = read_table(spark, base_dir, "archive_files")
    return parse.parse_archive_files(files).select("file_id", "path", "position", "ts_seconds", "text", "channel")


def quarantine_bad_payloads(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Write every rejected payload or cut-off tail of the stream and the archive files to a table of rejects.

    Each has a reason. The rows of an earlier run in the same ``table`` are replaced.
    """
    from moodwire.plans.loads import QUARANTINE_DDL, ensure_quarantine_table

    deliveries = read_payload_table(spark, base_dir, "stream_deliveries").select("message_id", "payload")
    files = read_table(spark, base_dir, "archive_files")
    name = table or f"payload_rejects_{uuid.uuid4().hex[:10]}"
    ensure_quarantine_table(spark, name, QUARANTINE_DDL, new_work_dir(spark, name))
    replace_table_rows(spark, parse.delivery_rejects(deliveries).unionByName(parse.file_rejects(files)), name)
    return spark.table(name)


def utc_message_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """The result table's UTC second text of every parsed stream message."""
    return parse_stream_payloads(spark, base_dir).select(
        "message_id", "position", "ts_seconds", utc_second_text(F.col("ts_seconds")).alias("timestamp"))


def score_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon score and magnitude of every parsed stream message with text."""
    messages = parse_stream_payloads(spark, base_dir).where(F.col("text").isNotNull())
    scored = lexicon_scorer(spark, base_dir)(messages, "text")
    return scored.select("message_id", "position", "text", "score", "magnitude")


def result_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys of the result table whose counts differ from what the batch load would write."""
    from moodwire.operators.merge import reconcile
    from moodwire.plans.loads import batch_rows

    expected, _, _ = batch_rows(read_table(spark, base_dir, "archive_files"), lexicon_scorer(spark, base_dir))
    actual = read_table(spark, base_dir, "sentiment_output")
    return reconcile(expected, actual).select(
        "timestamp", "channel", "text", "expected", "actual", "status")


def approx_top_terms(spark: SparkSession, base_dir: str, k: int = 4000) -> DataFrame:
    """Heavy-hitter tokens of all streamed message texts, from one bounded-memory pass."""
    from moodwire.functions.sentiment import tokens
    from moodwire.operators.approx import heavy_hitters

    texts = parse_stream_payloads(spark, base_dir).where(F.col("text").isNotNull())
    words = texts.select(F.explode_outer(tokens(F.col("text"))).alias("token")).where(F.col("token").isNotNull())
    return heavy_hitters(words, k)


def source_overlap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages that both the batch load (archive files) and the streaming load (deliveries) would write.

    Running both loads into one table, as the two jobs are documented to do,
    stores such a message once from each source; this report finds them.
    """
    from moodwire.operators.merge import source_overlap
    from moodwire.plans.loads import batch_rows, stream_batch_outputs

    scorer = lexicon_scorer(spark, base_dir)
    batch, _, _ = batch_rows(read_table(spark, base_dir, "archive_files"), scorer)
    stream = stream_batch_outputs(read_payload_table(spark, base_dir, "stream_deliveries"), scorer, "stream", None)["stream"]
    return source_overlap(batch, stream)
