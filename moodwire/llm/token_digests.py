"""Encode texts in tasks and report digests of the token ids and of the decoded bytes."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.byte_pairs import load_codec

TEXTS_CHARS = 1 << 20


def groups(sizes: list[int], limit: int) -> Iterator[slice]:
    """Neighbouring items of about ``limit`` in sum."""
    begin = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield slice(begin, i)
            begin, total = i, 0
        total += size
    if begin < len(sizes):
        yield slice(begin, len(sizes))


def encoded_digests(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, ids_sha256, decoded_sha256)``; a null text counts as empty.

    The ids' digest is over their decimal forms, joined by single spaces.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(ranks_path)
        decimal = {i: str(i) for i in codec.tokens}
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in groups([len(t or "") for t in texts], TEXTS_CHARS):
                encoded = codec.encode_all(texts[part])
                yield pa.RecordBatch.from_arrays([
                    batch["id"].slice(part.start, part.stop - part.start), pa.array([len(ids) for ids in encoded], pa.int64()),
                    pa.array([sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest() for ids in encoded]),
                    pa.array([sha256(codec.decode(ids)).hexdigest() for ids in encoded])],
                    ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
