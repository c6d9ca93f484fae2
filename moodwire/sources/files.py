"""Folders of small files, listed and read by tasks.

Spark's own file readers leave out names that start with an underscore, and list
folders before a job starts. Here a pattern is followed level by level: each task
lists some of the folders found so far, and the files they hold are then dealt over tasks
by size. The master process handles no file names, however many there are.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.config import cut_lineage, qualified

#: How much a task reads. Opening a file counts as much as reading ``FILE_COST`` bytes.
TASK_BYTES, FILE_COST = 128 << 20, 4 << 20
#: Gives the file system of ``scheme://authority`` and the path of its root.
Connect = Callable[[str], tuple[FileSystem, str]]
_MARKER = "_SUCCESS"


def connect(root: str) -> tuple[FileSystem, str]:
    """The file system that Arrow has for a root, with credentials from the environment of the task."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", root))


def name_pattern(glob: str) -> re.Pattern:
    r"""Names matched by ``*``, ``?``, ``[a-z]``, ``[^a-z]``, ``{one,two}`` and ``\`` before a plain character.

    As in a shell, a wildcard at the start doesn't match a dot.
    """
    plain, depth, out = {"*": ".*", "?": "."}, 0, "" if glob.startswith(".") else r"(?!\.)"
    for token in re.findall(r"\\.|\[[^\]]+\]|.", glob, re.DOTALL):
        depth += (token == "{") - (token == "}" and depth > 0)
        if token in plain:
            out += plain[token]
        elif token == "{":
            out += "(?:"
        elif token == "," and depth:
            out += "|"
        elif token == "}":
            out += ")"
        elif len(token) > 1 and token[0] == "[":
            out += "[" + re.sub("^!", "^", token[1:-1]).replace("\\", "\\\\") + "]"
        else:
            out += re.escape(token[-1])
    return re.compile(out, re.DOTALL)


def split_root(path: str) -> tuple[str, str]:
    """``scheme://authority`` of a qualified path, and the rest."""
    scheme, authority, rest = re.match(r"([^:/]+):(?://([^/]*))?(/.*)", path, re.DOTALL).groups()
    return f"{scheme}://{authority or ''}", rest


def _split(pattern: str) -> tuple[str, str, list[str]]:
    """``scheme://authority``, the folder before the first wildcard, and the names that follow it."""
    root, path = split_root(pattern)
    names = [n for n in path.split("/") if n]
    fixed = 0
    while fixed < len(names) - 1 and not re.search(r"[*?\[{\\]", names[fixed]):
        fixed += 1
    return root, "/" + "/".join(names[:fixed]), names[fixed:]


def _encoded(root: str, path: str) -> str:
    """A path as Spark's readers write it."""
    quoted = re.sub(r'[\x00-\x20"#%<>?\[\\\]^`{|}\x7f]', lambda m: f"%{ord(m.group()):02X}", path)
    return (root[:-2] if root.endswith("//") else root) + quoted


def _matching(root: str, glob: str, last: bool, connect: Connect):
    """Lists folders: those in them that match ``glob`` or, at the ``last`` level, the matching files and the files of matching folders."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (files, top), wanted = connect(root + "/"), name_pattern(glob)

        def inside(folder: str) -> list[FileInfo]:
            return files.get_file_info(FileSelector(folder, allow_not_found=True))

        for batch in batches:
            for folder in batch["path"].to_pylist():
                found = [i for i in inside(top.rstrip("/") + folder) if wanted.fullmatch(i.base_name)]
                if last:
                    deeper = [f for i in found if i.type == FileType.Directory for f in inside(i.path)]
                    found = [i for i in [*found, *(f for f in deeper if not f.base_name.startswith("."))]
                             if i.type == FileType.File and i.base_name != _MARKER]
                else:
                    found = [i for i in found if i.type == FileType.Directory]
                paths = [i.path[len(top.rstrip("/")):] for i in found]
                yield pa.RecordBatch.from_arrays([
                    pa.array(paths, pa.string()), pa.array([i.size for i in found], pa.int64()),
                    pa.array([i.mtime_ns and i.mtime_ns // 1_000_000 for i in found], pa.int64())], ["path", "size", "modified"])
    return run


def _contents(root: str, connect: Connect):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = connect(root + "/")
        for batch in batches:
            for path, modified in zip(batch["path"].to_pylist(), batch["modified"].to_pylist(), strict=True):
                with files.open_input_stream(top.rstrip("/") + path) as source:
                    yield pa.RecordBatch.from_arrays([
                        pa.array([_encoded(root, path)]), pa.array([source.read()], pa.binary()), pa.array([modified], pa.int64())],
                        ["path", "body", "modified"])
    return run


def read_files(spark: SparkSession, pattern: str, connect: Connect = connect) -> DataFrame:
    """``(path, body, modified)`` of every file that ``pattern`` matches, empty ones included.

    A folder that the pattern matches stands for its files. Names that start with a dot and
    the ``_SUCCESS`` markers of Spark's writers are left out. No match gives no rows.
    """
    root, start, names = _split(qualified(spark, pattern))
    found = spark.createDataFrame([(start,)], "path string")
    for level, name in enumerate(names, 1):
        found = found.repartition("path").mapInArrow(_matching(root, name, level == len(names), connect),
                                                     "path string, size long, modified long")
    listed = cut_lineage(found)
    total = listed.agg(F.sum(F.col("size") + FILE_COST)).first()[0] or 0
    return listed.repartition(-(-total // TASK_BYTES) or 1, "path") \
        .mapInArrow(_contents(root, connect), "path string, body binary, modified long") \
        .select("path", F.col("body").cast("string").alias("body"), F.timestamp_millis("modified").alias("modified"))
