"""Many small files, each written by the task that holds its contents.

Spark's own writers move every folder into place from the master process after the
last task, one by one, which takes far longer than the writing once there are
hundreds of thousands. Here a file is complete as soon as its task has renamed it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.config import qualified
from moodwire.sources.files import Connect, connect, split_root


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt by ``keys`` over all shuffle partitions, however few bytes they have: each row costs a file."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def _written(root: str, top: str, connect: Connect):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, start = connect(root + "/")
        for batch in batches:
            for folder, name, value in zip(*(batch[c].to_pylist() for c in ("folder", "name", "value")), strict=True):
                inside = f"{start.rstrip('/')}{top}/{folder}"
                files.create_dir(inside, recursive=True)
                staged = f"{inside}/.{name}.{uuid.uuid4().hex}"
                with files.open_output_stream(staged) as out:
                    out.write(value.encode())
                files.move(staged, f"{inside}/{name}")
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64())], ["files"])
    return run


def write_files(contents: DataFrame, out_dir: str, connect: Connect = connect) -> int:
    """Write each row of ``contents (folder, name, value)`` to its own file below ``out_dir``; returns their number.

    A file of the same folder and name is replaced at once, all others stay. After a stop, writing
    the same rows again completes the folder. ``connect`` can name another way to reach the file system.
    """
    root, top = split_root(qualified(contents.sparkSession, out_dir))
    done = spread(contents, "folder").mapInArrow(_written(root, top.rstrip("/"), connect), "files long")
    return done.agg(F.sum("files")).first()[0] or 0
