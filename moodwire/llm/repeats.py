"""Removal of byte strings that occurred earlier in the corpus, by prefix doubling.

A byte goes if it lies in a string of ``length`` bytes that also starts
earlier: in a document with a smaller id, or earlier in the same one.

Prefix doubling ranks each position by the text that follows it, and gets the
rank over 2h bytes from the pair of ranks at offsets 0 and h. Here a rank is a
64-bit fingerprint, equal exactly where the following bytes are equal, so ranks
at growing offsets are paired within a document and Spark only sorts to compare
documents. It does so at three lengths, keeping fewer positions each time:

1. *Anchors* (32 bytes). Every string of ``length`` bytes names the position
   in it whose 32-byte rank is smallest; equal strings name the same one. Strings
   that start one after another and share their anchor form a *run*. Sorted by
   anchor rank, a run whose anchor is unique holds no repeat and is dropped.
2. *Runs.* Of equal runs, all but the earliest are repeats throughout. Each task
   settles its own copies first and sends one run on, so a passage that a third
   of all documents share is sorted once per block of texts, not once per copy.
3. *Strings* (``length`` bytes). The earliest runs of an anchor that also occurs in
   a different run are compared string by string. Where these runs are too many to
   hold at once, Spark sorts their strings instead.

Null texts count as empty. Rows that share an id are texts of their own, told apart by
a row number; a text without an id is left as it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from moodwire.config import cut_lineage
from moodwire.llm.text_arrays import blocks, mix, utf8

ANCHOR = 32
GROUP_RUNS = 20_000
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_TIMES = np.uint64(0x9E3779B97F4A7C15)
_SETTLED, _OPEN = 0, 1
_RUNS = "a long, r long, id long, start int"  # start is -1 - start for a settled run, which has its length in r
_SPANS = "rank long, id long, start int, n int, kind int"
_PIECES = "a long, id long, start int, piece binary"


def ranks(data: np.ndarray, length: int) -> dict[int, np.ndarray]:
    """Fingerprints of the strings of ``ANCHOR`` and of ``length`` bytes at each position, by doubling."""
    found, last, size = {}, _BYTE[data], 1
    while size < length:
        step = min(size, length - size)
        last = mix(last[:len(last) - step] * _TIMES + last[step:]) if len(last) > step else last[:0]
        size += step
        if size in (ANCHOR, length):
            found[size] = last
    return found


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def block_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs in a block of texts: ``(anchor rank, run rank, row, start in the row, number of strings)``."""
    rank = ranks(data, length)
    whole = rank[length]
    if not len(whole):
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    # The high bits order anchors, the low ones prefer the leftmost of equals.
    bits = np.uint64(len(data).bit_length())
    near = rank[ANCHOR][:len(data) - ANCHOR + 1]
    named = _sliding_minimum(near >> bits << bits | np.arange(len(near), dtype=np.uint64), length - ANCHOR + 1)
    anchor = (named & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(whole)]
    fits = np.arange(len(whole)) + length <= offsets[row + 1]
    new = np.ones(len(whole), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    begin = np.flatnonzero(new & fits)
    closing = np.flatnonzero(np.append(new[1:] | ~fits[1:], True) & fits)
    n = closing - begin + 1
    run = mix(mix(whole[begin] + n.astype(np.uint64)) + whole[closing])
    return near[anchor[begin]], run, row[begin], begin - offsets[row[begin]], n


def _same_as_before(*keys: np.ndarray) -> np.ndarray:
    same = np.zeros(len(keys[0]), bool)
    same[1:] = np.logical_and.reduce([k[1:] == k[:-1] for k in keys])
    return same


def _batch(schema: str, *columns) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields, strict=True)],
                                      [name for name, _ in fields])


def _spread(doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """A rank for rows that only pass through a sort, which deals them out evenly."""
    return mix(doc.astype(np.uint64) * _TIMES + start.astype(np.uint64)).view(np.int64)


def _joined(doc: np.ndarray, start: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans with those that follow on each other made one."""
    order = np.lexsort((start, doc))
    doc, start, n = doc[order], start[order], n[order]
    first = np.ones(len(doc), bool)
    first[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + n[:-1])
    return doc[first], start[first], np.add.reduceat(n, np.flatnonzero(first)) if len(n) else n


def _settled(doc: np.ndarray, start: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    doc, start, n = _joined(doc, start, n)
    return _batch(_SPANS, _spread(doc, start), doc, start, n, np.full(len(doc), _SETTLED))


def _runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("body"))
            ids = batch.column("id").to_numpy()
            for begin, end in blocks(offsets):
                at = offsets[begin:end + 1]
                a, r, row, start, n = block_runs(data[at[0]:at[-1]], at - at[0], length)
                doc, r = ids[begin:end][row], (r << np.uint64(8) | n.astype(np.uint64)).view(np.int64)
                order = np.lexsort((start, doc, r))
                a, r, doc, start, n = (x[order] for x in (a.view(np.int64), r, doc, start, n))
                copy = _same_as_before(r)
                yield _batch(_RUNS, *(x[~copy] for x in (a, r, doc, start)))
                doc, start, n = _joined(doc[copy], start[copy], n[copy])
                yield _batch(_RUNS, _spread(doc, start), n, doc, -1 - start)
    return run


def _settle_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads runs sorted by anchor, run, id and start; gives repeats, and runs to look into."""
    held, unsettled = None, False  # the last earliest run
    for batch in batches:
        a, r, doc, start = (batch.column(i).to_numpy() for i in range(4))
        known = start < 0
        yield _settled(doc[known], -1 - start[known], r[known])
        a, r, doc, start = (x[~known] for x in (a, r, doc, start))
        if not len(a):
            continue
        if held:
            a, r, doc, start = (np.append(h, x) for h, x in zip(held, (a, r, doc, start), strict=True))
        copy = _same_as_before(a, r)
        yield _settled(doc[copy], start[copy], r[copy] & 255)
        a, r, doc, start = (x[~copy] for x in (a, r, doc, start))
        shared = _same_as_before(a)
        shared[:-1] |= shared[1:]
        shared[0] |= unsettled
        held, unsettled = (a[-1], r[-1], doc[-1], start[-1]), bool(shared[-1])
        out = np.append(shared[:-1], False)
        yield _batch(_SPANS, a[out], doc[out], start[out], r[out] & 255, np.full(out.sum(), _OPEN))
    if unsettled:
        yield _batch(_SPANS, [held[0]], [held[2]], [held[3]], [held[1] & 255], [_OPEN])


def _pieces(length: int):
    """The text of each run to look into."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, runs in zip(*(batch.column(c) for c in ("id", "body", "runs")), strict=True):
                raw, runs = text.as_py().encode(), runs.as_py()
                yield _batch(_PIECES, [s["rank"] for s in runs], [doc.as_py()] * len(runs), [s["start"] for s in runs],
                             [raw[s["start"]:s["start"] + s["n"] + length - 1] for s in runs])
    return run


def _settle_strings(length: int, group_runs: int):
    """Reads runs' texts sorted by anchor; gives repeated strings, and the strings of anchors with too many runs."""
    def strings(rows: pa.Table) -> tuple[np.ndarray, ...]:
        raw = rows["piece"].to_pylist()
        sizes = np.array([len(p) for p in raw])
        n, begin = sizes - length + 1, np.cumsum(sizes) - sizes
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        rank = ranks(np.frombuffer(b"".join(raw), np.uint8), length)[length][np.repeat(begin, n) + inside]
        doc, start = (np.repeat(rows[c].to_numpy(), n) for c in ("id", "start"))
        order = np.lexsort((start + inside, doc, rank))
        return rank[order], doc[order], (start + inside)[order]

    def settle(rows: pa.Table, whole: bool) -> Iterator[pa.RecordBatch]:
        if len(rows):
            rank, doc, start = strings(rows)
            copy = _same_as_before(rank)
            yield _settled(doc[copy], start[copy], np.ones(copy.sum(), np.int64))
            if not whole:
                yield _batch(_SPANS, rank[~copy].view(np.int64), doc[~copy], start[~copy], np.ones((~copy).sum()),
                             np.full((~copy).sum(), _OPEN))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, large = None, None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            while len(rows):
                a = rows["a"].to_numpy()
                if a[0] == large:  # more of an anchor whose first runs are gone already
                    end = int(np.searchsorted(a, large, "right"))
                    yield from settle(rows[:end], False)
                    rows = rows[end:]
                    continue
                last = int(np.searchsorted(a, a[-1]))
                yield from settle(rows[:last], True)
                rows = rows[last:]
                if len(rows) <= group_runs:
                    break
                large = a[-1]
            rest = rows
        if rest is not None:
            yield from settle(rest, True)
    return run


def _settle_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads strings sorted by kind, rank, id and start; gives all but the first of each rank."""
    last = None
    for batch in batches:
        rank, doc, start, n, kind = (batch.column(i).to_numpy() for i in range(5))
        known = kind == _SETTLED
        yield _settled(doc[known], start[known], n[known])
        rank, doc, start, n = (x[~known] for x in (rank, doc, start, n))
        if len(rank):
            copy = _same_as_before(rank)
            copy[0] = rank[0] == last
            last = rank[-1]
            yield _settled(doc[copy], start[copy], n[copy])


def repeated_strings(texts: DataFrame, length: int, group_runs: int = GROUP_RUNS) -> DataFrame:
    """``(id, start, n)``: starts of strings of ``length`` bytes that occurred earlier, n in a row."""
    runs = cut_lineage(texts.mapInArrow(_runs(length), _RUNS).repartition("a").sortWithinPartitions(
        "a", "r", "id", "start").mapInArrow(_settle_runs, _SPANS))
    unsettled = runs.where(F.col("kind") == _OPEN).groupBy("id").agg(F.collect_list(F.struct("rank", "start", "n")).alias("runs"))
    strings = texts.join(unsettled, "id").select(*texts.columns, "runs").mapInArrow(_pieces(length), _PIECES) \
        .repartition("a").sortWithinPartitions("a").mapInArrow(_settle_strings(length, group_runs), _SPANS)
    settled = strings.repartition("rank").sortWithinPartitions("kind", "rank", "id", "start").mapInArrow(_settle_open, _SPANS)
    return runs.where(F.col("kind") == _SETTLED).unionByName(settled).select("id", "start", "n")


def _without_spans(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, spans = [], [], []
            for text, found in zip(batch.column("body").to_pylist(), batch.column("found").to_pylist(), strict=True):
                text = (text or "").encode()
                change = np.zeros(len(text) + 1, np.int32)
                for s in found or ():
                    change[s["start"]] += 1
                    change[s["start"] + s["n"] + length - 1] -= 1
                gone = np.cumsum(change[:-1]) > 0
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
                removed.append(int(gone.sum()))
                spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.int64())], ["id", "kept", "n_removed", "n_spans"])
    return run


def numbered(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``_row``, a unique number in the order of the ids; null for a row without an id.

    Unique whole numbers are such ids themselves. Otherwise the rows are sorted, those of
    one id by a hash of their text, and written, so that each later read finds the same numbers.
    """
    key = F.col(id_col)
    if isinstance(docs.schema[id_col].dataType, IntegralType) and docs.where(key.isNotNull()).groupBy(key).count().where("count > 1").isEmpty():
        return docs.withColumn("_row", key)
    ordered = docs.orderBy(key, F.xxhash64(text_col), F.monotonically_increasing_id())
    return cut_lineage(ordered.withColumn("_row", F.when(key.isNotNull(), F.monotonically_increasing_id())))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100,
                    group_runs: int = GROUP_RUNS) -> DataFrame:
    """``(id, kept, n_removed, n_spans)``: each text's remaining bytes, and what was taken out in how many runs."""
    if not ANCHOR < length < ANCHOR + 255:  # a run's number of strings takes one byte
        raise ValueError(f"length must be from {ANCHOR + 1} to {ANCHOR + 254} bytes")
    rows = numbered(docs.select(F.col(id_col).alias("name"), F.col(text_col).alias("body")), "name", "body") \
        .select(F.col("_row").alias("id"), "name", "body")
    texts = rows.where("id is not null")  # the same rows for both joins, so that Spark shuffles the texts once
    found = repeated_strings(texts, length, group_runs).groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("found"))
    without_id = rows.where("id is null").withColumn("found", F.lit(None).cast("array<struct<start:int,n:int>>"))
    marked = texts.join(found, "id", "left").unionByName(without_id)
    return marked.select(F.col("name").alias("id"), "body", "found").mapInArrow(
        _without_spans(length), f"id {docs.schema[id_col].dataType.simpleString()}, kept binary, n_removed long, n_spans long")


def as_text(kept: Column) -> Column:
    """Remaining bytes as text, without the characters that a cut has left incomplete."""
    @F.pandas_udf("string")
    def decoded(values: pd.Series) -> pd.Series:
        return values.map(lambda b: b.decode(errors="ignore"), na_action="ignore")

    return decoded(kept)
