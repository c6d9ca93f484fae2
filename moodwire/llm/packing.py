"""Pack tokenised documents into training sequences of balanced attention cost.

A sequence costs time linear in its tokens plus, for attention, quadratic in each
of its pieces. Documents are dealt in descending length, each to the cheapest
sequence that has room for it; one that fits nowhere is cut over the cheapest
sequences with any room. A group of documents gets just as many sequences as its
tokens need, so at most the equivalent of one sequence in a group is padding.

Each task packs its own documents group by group. Nothing is shuffled, and memory
holds one group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.byte_pairs import SPLIT_PATTERN, read_ranks

GROUP_TOKENS = 1 << 20


@lru_cache(maxsize=1)
def _encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


def document_tokens(text: str | None, ranks_path: str, end_id: int) -> np.ndarray:
    """A document's token ids and the id that ends it."""
    return np.array([*_encoding(ranks_path).encode_ordinary(text or ""), end_id], "<u4")


def pack(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that hold every token once."""
    count = -(-sum(lengths) // capacity)
    used, cost = np.zeros(count, np.int64), np.zeros(count)
    pieces = []

    def put(doc: int, start: int, length: int, to: int) -> None:
        pieces.append((doc, start, length, to, int(used[to])))
        used[to] += length
        cost[to] += length + length * length / capacity

    whole, rests = 0, []
    for doc, length in enumerate(lengths):
        for start in range(0, length - capacity + 1, capacity):  # full sequences of one document
            put(doc, start, capacity, whole)
            whole += 1
        if rest := length % capacity:
            rests.append((rest, doc, length - rest))
    for rest, doc, start in sorted(rests, key=lambda r: (-r[0], r[1])):
        while rest:
            room = capacity - used
            fits = room >= rest
            to = int(np.where(fits if fits.any() else room > 0, cost, np.inf).argmin())
            part = min(rest, int(room[to]))
            put(doc, start, part, to)
            start, rest = start + part, rest - part
    return pieces


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = 2048, end_id: int = 1, id_col: str = "doc_id",
                   text_col: str = "text", tokens: Callable[[str | None, str, int], np.ndarray] = document_tokens) -> DataFrame:
    """``(id, start, length, doc_tokens, sequence_id, offset, ids)``, one row a piece.

    ``ids`` holds the piece's token ids as little-endian 32-bit numbers. A null
    text counts as empty: its document is the end id alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, kind = TaskContext.get().partitionId() << 33, None
        ids, encoded, total = [], [], 0

        def packed() -> pa.RecordBatch:
            rows = [(ids[d], start, n, len(encoded[d]), sequence + to, offset, encoded[d][start:start + n].tobytes())
                    for d, start, n, to, offset in pack([len(e) for e in encoded], capacity)]
            types = [kind, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                              ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            kind = batch["id"].type
            for doc, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                ids.append(doc)
                encoded.append(tokens(text.as_py(), ranks_path, end_id))
                total += len(encoded[-1])
                if total >= GROUP_TOKENS:
                    yield packed()
                    sequence += -(-total // capacity)
                    ids, encoded, total = [], [], 0
        if ids:
            yield packed()

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, start long, length long, "
                                  "doc_tokens long, sequence_id long, offset long, ids binary")
