"""Readable messages of payloads and files that the loads rejected or cut.

The normal loads take all of a payload or nothing, up to its first unusable element. Here each
element stands for itself, and reading goes as far as the payload is JSON. Spark has no parser that
returns what comes before an error, so a small decoder reads the rejects, in Arrow batches.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.config import cut_lineage
from moodwire.functions.payload import DECIMAL_NUMBER
from moodwire.operators.parse import message_times
from moodwire.schemas import RESULT_COLUMNS
from moodwire.sinks.tables import append_once, require_table

SALVAGED = "source string, id long, raw_hash long, position int, ts_seconds double, text string, channel string"
UNREADABLE_DDL = "source STRING, id BIGINT, raw STRING, reason STRING"

# A string in either kind of quotes; one in double quotes may lack its end.
_QUOTED = re.compile(r"""\"[^\"\\]*(?:\\.[^\"\\]*)*\"?|'([^'\\]*(?:\\.[^'\\]*)*)'""", re.DOTALL)
_SPACE = re.compile(r"[ \t\r\n]*")
_DECIMAL = re.compile(DECIMAL_NUMBER, re.ASCII)


class _Number(str):
    """A JSON number as it was written."""


def _no_constant(name: str):
    raise ValueError(name)


def _first_values(pairs: list[tuple]) -> dict:
    """An object in which the first of several equal keys counts, as in the normal loads."""
    return dict(reversed(pairs))


_DECODER = json.JSONDecoder(parse_int=_Number, parse_float=_Number, parse_constant=_no_constant,
                            object_pairs_hook=_first_values)


def _double_quoted(found: re.Match) -> str:
    inner = found[1]
    if inner is None:
        return found[0]
    return '"' + re.sub(r'\\.|"', lambda m: {"\\'": "'", '"': '\\"'}.get(m[0], m[0]), inner, flags=re.DOTALL) + '"'


def readable_elements(raw: str | None) -> Iterator:
    """The elements of a JSON array, or one single object, up to where the text is no longer JSON."""
    text = _QUOTED.sub(_double_quoted, raw or "")
    at = _SPACE.match(text).end()
    listed = text.startswith("[", at)
    if not listed and not text.startswith("{", at):
        return
    at += listed
    while True:
        try:
            element, at = _DECODER.raw_decode(text, _SPACE.match(text, at).end())
        except (ValueError, RecursionError):
            return
        yield element
        at = _SPACE.match(text, at).end()
        if not listed or not text.startswith(",", at):
            return
        at += 1


def _message(element) -> tuple[float, str, str | None] | None:
    """Time, text and channel of an element that holds a usable message."""
    if not isinstance(element, dict):
        return None
    time, text, channel = (element.get(k) for k in ("timestamp", "text", "channel"))
    if not isinstance(time, str) or not _DECIMAL.match(time) or not isinstance(text, str):
        return None
    return float(time), text, channel if isinstance(channel, str) else None


def _salvage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["source", "id", "raw_hash", "position", "ts_seconds", "text", "channel"]
    types = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.float64(), pa.string(), pa.string()]
    for batch in batches:
        for row in batch.to_pylist():
            found = [(row["source"], row["id"], row["raw_hash"], i, *m) for i, e in enumerate(readable_elements(row["raw"]))
                     if i >= row["kept"] and (m := _message(e))]
            if found:
                columns = [[_encodable(v) for v in c] for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _encodable(value):
    """Half of a surrogate pair, which UTF-8 can't hold, becomes a question mark."""
    return value.encode("utf-8", "replace").decode() if isinstance(value, str) else value


def salvaged_messages(rejects: DataFrame) -> DataFrame:
    """One row per message that can still be read from quarantined payloads ``(source, id, raw, kept)``.

    Elements that the normal load kept don't count again. ``raw_hash`` tells payloads of one id apart. Null or empty ``raw`` gives nothing.
    """
    return rejects.select("source", "id", "raw", F.xxhash64("raw").alias("raw_hash"), F.coalesce("kept", F.lit(0)).alias("kept")).mapInArrow(_salvage, SALVAGED)


def salvage_rejects(spark: SparkSession, rejects: DataFrame, scorer, target_table: str, unreadable_table: str,
                    batch: str) -> DataFrame:
    """Append the messages of one ``batch`` of rejects to the result table; returns them with their origin.

    Repeating a batch of the same name appends nothing twice. Payloads that gave no message are
    appended to ``unreadable_table``.
    """
    for table in (target_table, unreadable_table):
        require_table(spark, table)
    timed = message_times(salvaged_messages(rejects)).where(F.col("timestamp").isNotNull())
    rows = cut_lineage(scorer(timed, "text").select("source", "id", "raw_hash", "position", *RESULT_COLUMNS))
    payload = ["source", "id", "raw_hash"]
    useless = rejects.withColumn("raw_hash", F.xxhash64("raw")).join(rows.select(*payload), payload, "left_anti")
    append_once(spark, useless, unreadable_table, batch)
    append_once(spark, rows, target_table, batch)
    return rows.drop("raw_hash")
