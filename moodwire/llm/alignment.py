"""Align the tokens that two tokenizers make of the same texts, and count which tokens meet.

Byte offsets where tokens of both sides end cut a text into groups. Tokens of the two
sides that share a group are linked. How many documents link two ids, over the whole
corpus, tells which token of one vocabulary stands for which of the other.

1. *Fragments.* A range of a text yields its tokens in groups, of which the first and
   the last are open: what lies next to the range may belong to them. Joining two
   fragments merges the two open groups that meet, so joining is associative.
   Ranges of very long texts are spread over tasks and joined as a tree.
2. *Blocks.* Neighbouring documents are one row, which names each of its pairs of ids
   once and refers to them by number. Only these names are shuffled for the counts,
   not the links of every document.
3. *Counts.* Documents per pair, and the highest count of each id, come from sums over
   blocks. A block gets back the counts of its own pairs alone.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwire.config import cut_lineage
from moodwire.llm.byte_pairs import SPLIT_PATTERN, read_ranks

RANGE_CHARS = 1 << 16
BLOCK_TOKENS = 1 << 20
LONGEST_WORD = 1 << 10
FAN_IN = 16
# Neither tokenizer joins characters over the start of a word, and a word with its space is encoded as within the text.
_WORD_START = re.compile(r"(?<=\S)(?= [\s\S])")
_PARTS = ["a", "b", "a_sizes", "b_sizes"]
_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_SUMMARY = pa.struct([*((n, pa.int64()) for n in _COUNTS), ("groups_sha256", pa.string()), ("pairs", pa.int32())])


@dataclass
class Fragment:
    """Ids of both sides, and how many of them each group holds. The first and the last group are open."""

    a: np.ndarray
    b: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray

    def __add__(self, other: Fragment) -> Fragment:
        def merged(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            return np.concatenate((x[:-1], [x[-1] + y[0]], y[1:]))
        return Fragment(np.concatenate((self.a, other.a)), np.concatenate((self.b, other.b)),
                        merged(self.a_sizes, other.a_sizes), merged(self.b_sizes, other.b_sizes))


def fragment(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray) -> Fragment:
    """Tokens of one range, given where each ends."""
    cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
    return Fragment(a, b, *(np.diff(np.searchsorted(ends, cuts, "right"), prepend=0, append=len(ends)) for ends in (a_ends, b_ends)))


class Tokenizers:
    """A byte-level BPE vocabulary (a) and a sentencepiece model (b), which puts a space before a text itself."""

    def __init__(self, ranks_path: str, pieces_path: str):
        ranks = read_ranks(ranks_path)
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_bytes[list(ranks.values())] = [len(t) for t in ranks]
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        self.b_tokens = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                         for i, p in enumerate(map(self.b.id_to_piece, range(len(self.b))))]
        self.b_bytes = np.array([len(t) for t in self.b_tokens])
        names = [[f"{i}{end}" for i in range(n) for end in ends]
                 for n, ends in ((len(self.a_bytes), ",|"), (len(self.b_bytes), ",;"))]
        self.names = np.array([*names[0], *names[1]], object)

    def align(self, words: str, skip: int = 0, take: int | None = None) -> Fragment | None:
        """Tokens of ``words`` (which start with a space) that end after ``skip`` bytes and within the ``take`` bytes that follow.

        None if a side's tokens are not the bytes of ``words``.
        """
        a = self.a.encode_to_numpy(words).astype(np.int64)
        b = self.b.encode(words[1:])
        if b"".join([self.b_tokens[i] for i in b]) != words.encode():
            return None
        kept = []
        for ids, sizes in ((a, self.a_bytes), (np.array(b, np.int64), self.b_bytes)):
            ends = np.cumsum(sizes[ids])
            span = slice(*np.searchsorted(ends, (skip, ends[-1] if take is None else skip + take), "right"))
            kept += [ids[span], ends[span]]
        return fragment(*kept)

    def groups_text(self, whole: Fragment) -> str:
        """``a1,a2|b1;a3|b2,b3``: decimal ids, groups separated by semicolons."""
        places = np.zeros(len(whole.a) + len(whole.b), np.int64)
        a_done, b_done = np.cumsum(whole.a_sizes), np.cumsum(whole.b_sizes)
        for ids, sizes, done, others, first in ((whole.a, whole.a_sizes, a_done, b_done - whole.b_sizes, 0),
                                                (whole.b, whole.b_sizes, b_done, a_done, 2 * len(self.a_bytes))):
            code = first + 2 * ids
            code[done - 1] += 1
            places[np.arange(len(ids)) + np.repeat(others, sizes)] = code
        return "".join(self.names[places].tolist())[:-1]


@lru_cache(maxsize=1)
def load_tokenizers(ranks_path: str, pieces_path: str) -> Tokenizers:
    return Tokenizers(ranks_path, pieces_path)


def _closed(whole: Fragment) -> Fragment:
    """A whole text's fragment without the empty group after its last token."""
    return Fragment(whole.a, whole.b, whole.a_sizes[:-1], whole.b_sizes[:-1])


def links(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(group, pair, times)`` of the links; a pair is a's id in the high and b's in the low 32 bits.

    Ids that a group repeats are counted before they are paired, so a long run of one
    character without a common end costs no more than its distinct ids.
    """
    one = (a_sizes == 1) & (b_sizes == 1)
    a_group, b_group = np.repeat(np.arange(len(a_sizes)), a_sizes), np.repeat(np.arange(len(b_sizes)), b_sizes)
    in_a, in_b = one[a_group], one[b_group]
    ua, ta = np.unique(a_group[~in_a] << 32 | a[~in_a], return_counts=True)
    ub, tb = np.unique(b_group[~in_b] << 32 | b[~in_b], return_counts=True)
    partners = np.bincount(ub >> 32, minlength=len(b_sizes))
    first = np.cumsum(partners) - partners
    width = partners[ua >> 32]
    left = np.repeat(np.arange(len(ua)), width)
    right = np.arange(len(left)) - np.repeat(np.cumsum(width) - width, width) + first[ua[left] >> 32]
    low = (1 << 32) - 1
    return (np.concatenate((np.flatnonzero(one), ua[left] >> 32)),
            np.concatenate((a[in_a] << 32 | b[in_b], (ua[left] & low) << 32 | ub[right] & low)),
            np.concatenate((np.ones(int(one.sum()), np.int64), ta[left] * tb[right])))


def _block(ids: list, found: list[Fragment | None], names: Tokenizers, kind: pa.DataType) -> pa.RecordBatch:
    """One row that holds the documents ``ids``, the pairs they link, and each document's own pairs by number."""
    whole = [_closed(f) if f is not None else Fragment(*[np.zeros(0, np.int64)] * 4) for f in found]
    a, b, a_sizes, b_sizes = (np.concatenate([getattr(f, n) for f in whole]) for n in _PARTS)
    group, pair, times = links(a, b, a_sizes, b_sizes)
    doc = np.repeat(np.arange(len(whole)), [len(f.a_sizes) for f in whole])
    pairs, number = np.unique(pair, return_inverse=True)
    own, at = np.unique(doc[group] * max(1, len(pairs)) + number, return_inverse=True)
    total = np.zeros(len(own), np.int64)
    np.add.at(total, at, times)
    owner, number = np.divmod(own, max(1, len(pairs)))
    per_group = a_sizes * b_sizes
    n_links = np.zeros(len(whole), np.int64)
    np.add.at(n_links, doc, per_group)
    n_pairs = np.bincount(owner, minlength=len(whole))
    rows = [{"n_a": len(f.a), "n_b": len(f.b), "n_groups": len(f.a_sizes), "n_links": n, "pairs": p,
             "groups_sha256": sha256(names.groups_text(f).encode()).hexdigest() if len(f.a) else ""}
            for f, n, p in zip(whole, n_links.tolist(), n_pairs.tolist(), strict=True)]
    return pa.RecordBatch.from_arrays([
        pa.array([ids], pa.list_(kind)), pa.array([rows], pa.list_(_SUMMARY)), pa.array([pairs], pa.list_(pa.int64())),
        pa.array([np.bincount(number, minlength=len(pairs))], pa.list_(pa.int64())),
        pa.array([number.astype("<i4").tobytes()], pa.binary()), pa.array([total.astype("<i8").tobytes()], pa.binary()),
    ], ["ids", "docs", "pairs", "pair_docs", "numbers", "times"])


def _blocks(batches: Iterator[pa.RecordBatch], both: Tokenizers,
            read: Callable[[pa.RecordBatch], Iterator[Fragment | None]]) -> Iterator[pa.RecordBatch]:
    """Blocks of about ``BLOCK_TOKENS`` tokens from the fragments that ``read`` finds in each batch."""
    ids, found, tokens, kind = [], [], 0, None
    for batch in batches:
        kind = batch["id"].type
        for i, whole in zip(batch["id"].to_pylist(), read(batch), strict=True):
            ids.append(i)
            found.append(whole)
            tokens += len(whole.a) + len(whole.b) if whole else 1
            if tokens >= BLOCK_TOKENS:
                yield _block(ids, found, both, kind)
                ids, found, tokens = [], [], 0
    if ids:
        yield _block(ids, found, both, kind)


def ranges(words: str, size: int) -> Iterator[tuple[str, int, int]]:
    """Ranges of about ``size`` characters: the whole words around each, the bytes of these before it, and its own bytes.

    A range that would end in a very long word ends after it, so that such a word is encoded once.
    """
    starts = np.array([0, *(m.start() for m in _WORD_START.finditer(words)), len(words)])
    edges = np.arange(0, len(words), size)
    word = np.searchsorted(starts, edges, "right") - 1
    edges = np.unique([*np.where((starts[word + 1] - starts[word] > LONGEST_WORD) & (edges > 0), starts[word + 1], edges), len(words)])
    for begin, end in zip(edges[:-1], edges[1:], strict=True):
        first, last = starts[np.searchsorted(starts, begin, "right") - 1], starts[np.searchsorted(starts, end)]
        yield words[first:last], len(words[first:begin].encode()), len(words[begin:end].encode())


def _long_fragments(texts: DataFrame, paths: tuple[str, str], size: int, most: int) -> DataFrame:
    """``(id, a, b, a_sizes, b_sizes)`` of long texts, whose ranges are encoded and joined in many tasks. ``b`` null: no tokens."""
    kind = texts.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (row, text) in enumerate(zip(batch["row"].to_pylist(), batch["text"].to_pylist(), strict=True)):
                for part, (words, skip, take) in enumerate(ranges(" " + text, size)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row]), batch["id"].slice(i, 1), *(pa.array([v], t) for v, t in (
                            (part, pa.int32()), (words, pa.string()), (skip, pa.int64()), (take, pa.int64())))],
                        ["row", "id", "part", "words", "skip", "take"])

    def packed(row, own: pa.Array, part: int, f: Fragment | None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([row]), own, pa.array([part], pa.int32()),
             *(pa.array([None if f is None else getattr(f, n).astype("<i4").tobytes()], pa.binary()) for n in _PARTS)],
            ["row", "id", "part", *_PARTS])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = load_tokenizers(*paths)
        for batch in batches:
            for i, r in enumerate(batch.drop_columns(["id"]).to_pylist()):
                yield packed(r["row"], batch["id"].slice(i, 1), r["part"], both.align(r["words"], r["skip"], r["take"]))

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        parts = [_unpacked(r) for r in table.select(_PARTS).to_pylist()]
        whole = None if any(p is None for p in parts) else reduce(Fragment.__add__, parts)
        own = table["id"].slice(0, 1).combine_chunks()
        return pa.Table.from_batches([packed(table["row"][0].as_py(), own, table["part"][0].as_py() // FAN_IN, whole)])

    schema = f"row long, id {kind}, part int, a binary, b binary, a_sizes binary, b_sizes binary"
    done = texts.withColumn("row", F.monotonically_increasing_id()) \
        .mapInArrow(cut, f"row long, id {kind}, part int, words string, skip long, take long") \
        .repartition("row", "part").mapInArrow(encode, schema)
    while most > 1:
        done = done.groupBy("row", F.floor(F.col("part") / FAN_IN)).applyInArrow(join, schema)
        most = -(-most // FAN_IN)
    return done


def _unpacked(row: dict) -> Fragment | None:
    arrays = [row[n] for n in _PARTS]
    return None if arrays[0] is None else Fragment(*(np.frombuffer(x, "<i4").astype(np.int64) for x in arrays))


def aligned_blocks(docs: DataFrame, ranks_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text",
                   range_chars: int = RANGE_CHARS) -> DataFrame:
    """All documents in blocks; see ``pair_counts`` and ``document_links`` for what to do with them."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    schema = (f"ids array<{kind}>, docs array<struct<n_a:long,n_b:long,n_groups:long,n_links:long,groups_sha256:string,pairs:int>>, "
              "pairs array<long>, pair_docs array<long>, numbers binary, times binary")
    paths = (ranks_path, pieces_path)

    def from_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = load_tokenizers(*paths)
        yield from _blocks(batches, both, lambda batch: (
            both.align(" " + text.as_py()) if text.as_py() else None for text in batch["text"]))

    def from_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _blocks(batches, load_tokenizers(*paths), lambda batch: map(_unpacked, batch.select(_PARTS).to_pylist()))

    size = F.coalesce(F.length("text"), F.lit(0))
    longest = texts.agg(F.max(size)).first()[0] or 0
    blocks = texts.where(size <= range_chars).mapInArrow(from_texts, schema)
    if longest > range_chars:
        most = -(-(longest + 1) // range_chars)
        blocks = blocks.unionByName(_long_fragments(texts.where(size > range_chars), paths, range_chars, most).mapInArrow(from_fragments, schema))
    return cut_lineage(blocks.withColumn("block", F.monotonically_increasing_id()))


def pair_counts(blocks: DataFrame) -> DataFrame:
    """``(a, b, docs, best)``: how many documents link two ids, and whether no other b has more for this a."""
    counted = blocks.select(F.explode(F.arrays_zip("pairs", "pair_docs")).alias("p")) \
        .groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.pair_docs").alias("docs")) \
        .select(F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)).alias("b"), "docs")
    return counted.withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy("a")))


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, row in enumerate(batch.select(["numbers", "times", "scores"]).to_pylist()):
            docs = batch["docs"][at].values
            number, times = np.frombuffer(row["numbers"], "<i4"), np.frombuffer(row["times"], "<i8")
            scores = np.array(row["scores"] or [], np.int64)[number]
            ends = np.cumsum(docs.field("pairs").to_numpy())
            sums = [np.diff(np.concatenate(([0], np.cumsum(times * x)))[ends], prepend=0) for x in (scores & 1, scores >> 1)]
            yield pa.RecordBatch.from_arrays(
                [batch["ids"][at].values, *(docs.field(n) for n in _COUNTS), *map(pa.array, sums), docs.field("groups_sha256")],
                ["id", *_COUNTS, "n_best", "count_sum", "groups_sha256"])


def document_links(blocks: DataFrame, counts: DataFrame) -> DataFrame:
    """``(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)`` for every document.

    ``n_best`` counts the links to one of the b's that an a meets most, ``count_sum`` adds up the documents of all links.
    A text that is null, empty, or not exactly what a side's tokens spell has no tokens and an empty digest.
    """
    score = F.struct("pair", (F.shiftleft("docs", 1) + F.col("best").cast("long")).alias("score"))
    named = counts.withColumn("pair", F.shiftleft("a", 32).bitwiseOR(F.col("b")))
    # Sorted on both sides at any size: all of these grow with the corpus.
    scores = blocks.select("block", F.explode("pairs").alias("pair")).join(named.hint("merge"), "pair") \
        .groupBy("block").agg(F.array_sort(F.collect_list(score))["score"].alias("scores"))
    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    return blocks.select("block", "ids", "docs", "numbers", "times").join(scores.hint("merge"), "block", "left").mapInArrow(
        _scored, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
