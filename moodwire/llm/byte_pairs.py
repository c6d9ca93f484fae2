"""Byte-level BPE encoding and decoding on padded NumPy matrices.

Texts are split by a pattern and each distinct piece is encoded once. Pieces of
similar length form the rows of a padded matrix of token ids. In each round every
row merges its leftmost pair of lowest rank; the merged column is squeezed out,
the two new pairs are looked up in a hash table, and finished rows leave. A piece
of over ``LONG`` bytes would need as many rounds over as many columns, so it
takes its merges from a heap instead, in the same order.
"""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache
from itertools import chain

import numpy as np
import regex

#: Splits a text into words with their leading space, numbers, symbols and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG = 512
CACHED_PIECES = 400_000
_ROWS = 1 << 14
_NONE = np.int32(2 ** 31 - 1)
_FREE = np.uint64(2 ** 64 - 1)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from lines of base64 and number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class PairTable:
    """Merged token of each pair of tokens, in an open-addressing hash table."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        self.bits = int(len(pairs)).bit_length() + 2
        self.keys = np.full(1 << self.bits, _FREE, np.uint64)
        self.merged = np.full(1 << self.bits, _NONE, np.int32)
        slot = self._slot(pairs)
        while len(pairs):
            free = self.keys[slot] == _FREE
            taken, first = np.unique(slot[free], return_index=True)
            first = np.flatnonzero(free)[first]
            self.keys[taken], self.merged[taken] = pairs[first], merged[first]
            pairs, merged, slot = (np.delete(x, first) for x in (pairs, merged, slot))
            slot = slot + 1 & (1 << self.bits) - 1

    def _slot(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged token of each pair, or a number above all tokens; negative ids stand for padding."""
        pairs = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64) & np.uint64(0xFFFFFFFF)
        slot = self._slot(pairs)
        found = np.where(self.keys[slot] == pairs, self.merged[slot], _NONE)
        missed = np.nonzero((self.keys[slot] != pairs) & (self.keys[slot] != _FREE))
        while len(missed[0]):
            slot[missed] = slot[missed] + 1 & (1 << self.bits) - 1
            at, want = self.keys[slot[missed]], pairs[missed]
            hit = at == want
            found[tuple(m[hit] for m in missed)] = self.merged[slot[missed][hit]]
            missed = tuple(m[~hit & (at != _FREE)] for m in missed)
        return found


class BytePairCodec:
    """Encodes and decodes with a table of ranks, which also serve as token ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.tokens = dict(zip(ranks.values(), ranks, strict=True))
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        merges = [(ranks[t[:i]] << 32 | ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t))
                  if t[:i] in ranks and t[i:] in ranks]
        pairs, merged = zip(*merges, strict=True) if merges else ((), ())
        self.pairs = PairTable(np.array(pairs, np.uint64), np.array(merged, np.int32))
        self.cache: dict[str, tuple[int, ...]] = {}

    def _encode_matrix(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        width = max(map(len, pieces))
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        size = np.array([len(p) for p in pieces])
        ids = np.where(np.arange(width) < size[:, None], self.bytes[raw], np.int32(-1))
        rank = self.pairs(ids[:, :-1], ids[:, 1:])
        out: list[tuple[int, ...]] = [()] * len(pieces)
        row = np.arange(len(pieces))
        while len(row):
            best = rank.argmin(1) if rank.shape[1] else np.zeros(len(row), np.int64)
            new = rank[np.arange(len(row)), best] if rank.shape[1] else np.full(len(row), _NONE)
            done = new == _NONE
            for i, tokens, n in zip(row[done].tolist(), ids[done].tolist(), size[done].tolist(), strict=True):
                out[i] = tuple(tokens[:n])
            ids, rank, row, best, new, size = (x[~done] for x in (ids, rank, row, best, new, size))
            if not len(row):
                break
            at, size = np.arange(len(row)), size - 1
            ids[at, best] = new
            keep = np.ones(ids.shape, bool)
            keep[at, best + 1] = False
            ids = ids[keep].reshape(len(row), -1)
            keep = np.ones(rank.shape, bool)
            keep[at, best] = False
            rank = rank[keep].reshape(len(row), -1)
            for left in (best - 1, best):  # the merged token's pairs with its neighbours
                some = (left >= 0) & (left < rank.shape[1])
                a, l = at[some], left[some]
                rank[a, l] = self.pairs(ids[a, l], ids[a, l + 1])
        return out

    def _encode_long(self, piece: bytes) -> tuple[int, ...]:
        ids = self.bytes[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        tokens, ranks = self.tokens, self.ranks
        first = self.pairs(np.array(ids[:-1]), np.array(ids[1:]))
        heap = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(first.tolist()) if r != _NONE]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue  # one of the two has been merged meanwhile
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (r := ranks.get(tokens[ids[a]] + tokens[ids[b]])) is not None:
                    heapq.heappush(heap, (r, a, ids[a], ids[b]))
        return tuple(x for x in ids if x >= 0)

    def _learn(self, pieces: set[str]) -> None:
        by_width: dict[int, list[str]] = {}
        for piece in pieces:
            raw = piece.encode("utf-8", "replace")
            if raw in self.ranks:
                self.cache[piece] = (self.ranks[raw],)
            elif len(raw) > LONG:
                self.cache[piece] = self._encode_long(raw)
            else:
                by_width.setdefault((len(raw) + 3) // 4, []).append(piece)
        for same in by_width.values():
            for at in range(0, len(same), _ROWS):
                part = same[at:at + _ROWS]
                self.cache.update(zip(part, self._encode_matrix([p.encode("utf-8", "replace") for p in part]), strict=True))

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a text; none for a null or empty one."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str | None]) -> list[list[int]]:
        """Token ids of each text; new pieces of all texts are merged together."""
        split = [self.split(t) if t else [] for t in texts]
        if len(self.cache) > CACHED_PIECES:
            self.cache.clear()
        self._learn({p for pieces in split for p in pieces if p not in self.cache})
        return [list(chain.from_iterable(map(self.cache.__getitem__, pieces))) for pieces in split]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def load_codec(path: str) -> BytePairCodec:
    """The codec of a rank file, built once in each Python worker."""
    return BytePairCodec(read_ranks(path))
