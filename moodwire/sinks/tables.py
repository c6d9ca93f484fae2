"""Table sinks of the loads, for existing unpartitioned Parquet tables.

* :func:`replace_table_rows` writes the new rows to a folder beside the table's
  and then points the table to it. That switch is one catalog change, so the
  table has either all old or all new rows. A stated number of earlier versions
  stays; :func:`earlier_versions` lists them.
* :class:`StreamAppend` appends each micro-batch exactly once. A batch is first
  written to a hidden folder in the table's own. Renaming that folder shows all
  its rows at once, however many files it holds. A batch that is repeated after a
  stop finds its folder under either name.
* Neither sink ever creates the table: a missing table fails the job before
  any work is done.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.config import delete_path, list_names, move, path_exists, touch


class MissingTableError(RuntimeError):
    pass


def require_table(spark: SparkSession, table: str) -> list[str]:
    """The target's column names, in order; fails if the table does not exist."""
    if not spark.catalog.tableExists(table):
        raise MissingTableError(f"target table {table!r} does not exist; the job never creates it")
    return spark.table(table).columns


def in_table_order(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """The table's columns, by name, in its order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spark.table(table).schema])


def table_location(spark: SparkSession, table: str) -> str:
    """The folder of an unpartitioned table."""
    if any(c.isPartition for c in spark.catalog.listColumns(table)):
        raise ValueError(f"{table!r} is partitioned; its files can't be replaced or added one by one")
    return _described(spark, table)["Location"].rstrip("/")


def _described(spark: SparkSession, table: str) -> dict[str, str]:
    return {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}


_VERSION = re.compile(r"-rows-[0-9a-f]{12}$")
_written: dict[str, list[str]] = {}  # the version folders that this process wrote for each table, oldest first


def replace_table_rows(spark: SparkSession, df: DataFrame, table: str, keep: int = 1) -> int:
    """Replace every row of ``table`` with ``df``, which may read it; returns the number of rows written.

    The last ``keep`` versions before the new one stay, so that queries which still read them
    can end. Older ones go once the table shows the new rows, if this process wrote them.
    """
    require_table(spark, table)
    base = _VERSION.sub("", table_location(spark, table))
    folder = f"{base}-rows-{uuid.uuid4().hex[:12]}"
    in_table_order(spark, df, table).write.parquet(folder)
    written = spark.read.schema(spark.table(table).schema).parquet(folder).count()
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
    versions = _written.setdefault(base, [])
    versions.append(folder)
    while len(versions) > keep + 1:
        delete_path(spark, versions.pop(0))
    return written


def earlier_versions(spark: SparkSession, table: str) -> list[str]:
    """Folders beside the table's own that hold the rows of earlier versions, also those of earlier processes.

    Nothing reads them once the queries that started before the last replacement have ended.
    """
    location = table_location(spark, table)
    parent, name = _VERSION.sub("", location).rsplit("/", 1)
    own = re.compile(re.escape(name) + f"({_VERSION.pattern})?")
    found = [f"{parent}/{n}" for n in list_names(spark, parent) if own.fullmatch(n)]
    return [f for f in found if f != location]


def append_once(spark: SparkSession, df: DataFrame, table: str, name: str) -> None:
    """Append ``df`` to ``table`` unless a batch of this ``name`` is there already."""
    folder = table_location(spark, table)
    staged, final = f"{folder}/_batches/{name}", f"{folder}/batch-{name}"
    if not path_exists(spark, final):
        if not path_exists(spark, f"{staged}/_SUCCESS"):
            in_table_order(spark, df, table).write.mode("overwrite").parquet(staged)
        move(spark, staged, final)
    if "recursiveFileLookup=true" not in _described(spark, table).get("Storage Properties", ""):
        spark.sql(f"ALTER TABLE {table} SET SERDEPROPERTIES ('recursiveFileLookup' = 'true')")  # to read the batches' folders
    spark.catalog.refreshTable(table)


class StreamAppend:
    """``foreachBatch`` writer appending each micro-batch to existing tables.

    ``transform(frame)`` returns a dict ``{table: DataFrame}``; every frame is
    appended to its table. ``prepare(batch_df)`` (optional) computes the work
    the outputs share, such as the parse; its result is persisted for the
    writes and released after, so several tables cost one parse.
    ``commit_dir`` names the stream and holds one marker per finished batch,
    which spares a repeated batch the work of computing its rows.
    """

    def __init__(self, spark: SparkSession, transform, commit_dir: str, prepare=None):
        self.spark = spark
        self.transform = transform
        self.commit_dir = commit_dir
        self.prepare = prepare

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        marker = f"{self.commit_dir}/{batch_id}"
        if path_exists(self.spark, marker):
            return
        stream = hashlib.sha256(self.commit_dir.encode()).hexdigest()[:16]
        shared = (self.prepare(batch_df) if self.prepare else batch_df).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for table, frame in self.transform(shared).items():
                require_table(self.spark, table)
                append_once(self.spark, frame, table, f"{stream}-{batch_id}")
        finally:
            shared.unpersist()
        touch(self.spark, marker)


class ChangelogSink:
    """``foreachBatch`` writer for streaming aggregates in update mode.

    Each micro-batch's updated rows are written to ``<path>/batch=<id>``
    (overwritten if the batch is replayed, so it is idempotent). The current
    state of every key is the row from its latest batch, see :func:`latest_rows`.
    """

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")


def latest_rows(spark: SparkSession, path: str, keys: list[str], schema=None) -> DataFrame:
    """The newest row of every key in a changelog folder."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    log = reader.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "batch"]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
