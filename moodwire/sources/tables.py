"""Readers of the saved inputs: Parquet tables, archive folders, delivery streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.config import is_file
from moodwire.schemas import DELIVERY_SCHEMA
from moodwire.sources.files import Connect, connect, read_files


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A saved table ``<base_dir>/<name>.parquet`` (a file or a folder of parts)."""
    return spark.read.parquet(table_path(base_dir, name))


def read_payload_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A saved table of payloads, whose parsing takes far longer than reading.

    A small file is one split however many cores there are, so its rows are
    dealt over the cores. A table of many splits is left alone.
    """
    table = read_table(spark, base_dir, name)
    cores = spark.sparkContext.defaultParallelism
    return table.repartition(cores) if table.rdd.getNumPartitions() < cores else table


def read_archive_folder(spark: SparkSession, pattern: str, connect: Connect = connect) -> DataFrame:
    """Every file matched by ``pattern`` as one payload row ``(file_id, path, body, modified_at)``.

    Files are read whole (one row per file, never split into lines); the id is
    a 64-bit hash of the full path. Tasks list the folders and read the files
    (see :mod:`moodwire.sources.files`), so names that start with ``_`` and empty
    files are there, too. ``connect`` can name another way to reach the file system.
    """
    return read_files(spark, pattern, connect).select(
        F.xxhash64("path").alias("file_id"), "path", "body", F.col("modified").alias("modified_at"))


def read_delivery_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                         schema=DELIVERY_SCHEMA) -> DataFrame:
    """Queue deliveries as a streaming frame with an explicit schema.

    ``path`` is a folder (or glob) that Parquet delivery files land in, or one
    such file. Any other source with the same columns (for instance Kafka's
    ``value`` and ``timestamp`` renamed to ``payload`` and ``arrival_time``)
    plugs into the same transformations. A single file can only be read by
    one task, so its rows are spread over all cores before parsing.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):  # a stream source watches a folder or a pattern
        return reader.parquet(f"{path[:-1]}[{path[-1]}]").repartition(spark.sparkContext.defaultParallelism)
    return reader.parquet(path)


def read_payload_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """A stream of payload files dropped into ``folder``: one payload per file.

    Files are read whole; ``arrival_time`` is the file's modification time and
    ``message_id`` a 64-bit hash of its path, so the result has the delivery
    columns the streaming jobs use.
    """
    raw = spark.readStream.text(folder, wholetext=True)
    return raw.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("message_id"),
        F.lit(None).cast("string").alias("ordering_key"),
        F.col("value").alias("payload"),
        F.col("_metadata.file_modification_time").alias("publish_time"),
        F.col("_metadata.file_modification_time").alias("arrival_time"),
        F.lit(None).cast("int").alias("delivery_attempt"),
    )


def deliveries_from_kafka(records: DataFrame) -> DataFrame:
    """Map a Kafka source frame (``key``, ``value``, ``partition``, ``offset``, ``timestamp``) to deliveries.

    The message id combines partition and offset; the record key, when set,
    is the publisher's ordering key.
    """
    return records.select(
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("message_id"),
        F.col("key").cast("string").alias("ordering_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("publish_time"),
        F.col("timestamp").alias("arrival_time"),
        F.lit(None).cast("int").alias("delivery_attempt"),
    )
