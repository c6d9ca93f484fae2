"""Sets of word shingles as sorted 64-bit hashes.

Words are runs of characters other than space and the ASCII controls tab to
carriage return, with A-Z lower-cased. A text with fewer words than a shingle
has one shingle, its whole word sequence; a text without words has none.
"""

from __future__ import annotations

import numpy as np

from moodwire.llm.text_arrays import mix

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_CODE = mix(_LOWER + np.uint64(1))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of the texts in ``data``, and the texts' offsets into these."""
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    ends = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), ends
    at = np.arange(len(data))
    place = at - np.maximum.accumulate(np.where(first, at, 0))
    powers = np.cumprod(np.full(int(place.max()) + 1, _STEP, np.uint64))
    return mix(np.add.reduceat(_CODE[data] * powers[place] * inside, starts)), ends


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``words`` words, sorted."""
    hashes, ends = word_hashes(data, offsets)
    found = []
    for begin, end in zip(ends[:-1], ends[1:], strict=True):
        h = hashes[begin:end]
        width = min(words, len(h))
        joined = h[:max(0, len(h) - width + 1)]
        for k in range(1, width):
            joined = mix(joined * _STEP + h[k:len(h) - width + 1 + k])
        # A short text's only shingle differs from any full one by its word count.
        found.append(np.unique(joined ^ np.uint64(words - width)))
    return found
