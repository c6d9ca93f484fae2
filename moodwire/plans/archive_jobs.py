"""Jobs that keep archive files, their scored rows and the stream in step."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.config import cut_lineage, new_work_dir
from moodwire.functions.timefmt import epoch_millis
from moodwire.operators.day_archives import MESSAGE_LOG_DDL, day_archives, write_day_archives
from moodwire.operators.parse import archive_files_once, with_parsed
from moodwire.plans import loads
from moodwire.plans.messages import lexicon_scorer
from moodwire.sources.tables import read_delivery_stream, read_table, table_path
from moodwire.streaming import jobs


def archive_load_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the batch load does with every archive file: its status, and the messages it holds, keeps and writes."""
    files = archive_files_once(read_table(spark, base_dir, "archive_files").select("file_id", "path", "body"))
    parsed = with_parsed(files, "body").select("file_id", "path", "_parsed.*")
    status = (F.when(~F.col("accepted"), "rejected").when(F.col("lost") == "tail", "cut")
              .when(F.col("elements") == 0, "empty").otherwise("loaded"))
    written = F.filter("messages", lambda m: m["text"].isNotNull() & epoch_millis(m["ts_seconds"]).isNotNull())
    return parsed.select("file_id", "path", status.alias("status"), "elements", "kept", F.size(written).alias("written"))


def incremental_archive_load(spark: SparkSession, base_dir: str, name: str | None = None) -> DataFrame:
    """Scored rows of the archive as it stands; a rerun under the same ``name`` scores only new file versions."""
    table = name or f"archive_rows_{uuid.uuid4().hex[:10]}"
    tables = {table: loads.ARCHIVE_ROWS_DDL, f"{table}_versions": loads.ARCHIVE_VERSIONS_DDL,
              f"{table}_rejects": loads.QUARANTINE_DDL}
    for own, ddl in tables.items():
        loads.ensure_quarantine_table(spark, own, ddl, new_work_dir(spark, own))
    loads.load_archive_changes(spark, read_table(spark, base_dir, "archive_files"), lexicon_scorer(spark, base_dir),
                               *tables)
    return spark.table(table)


def archive_streamed_messages(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save streamed messages as archive files that the batch load can read; returns what the files hold."""
    out, table = out_dir or new_work_dir(spark, "day-archives"), f"message_log_{uuid.uuid4().hex[:10]}"
    loads.ensure_quarantine_table(spark, table, MESSAGE_LOG_DDL, new_work_dir(spark, table))
    jobs.log_messages(spark, read_delivery_stream(spark, table_path(base_dir, "stream_deliveries")), table,
                      new_work_dir(spark, "message-log")).awaitTermination()
    archives = cut_lineage(day_archives(spark.table(table)))
    write_day_archives(archives, out)
    return archives
