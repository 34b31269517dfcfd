"""Vectorised hashing of white-space separated words and word shingles.

The functions work on the raw UTF-8 buffer of an Arrow string column, so a task
never builds a Python object per word.  A word is a run of bytes other than
space and the control characters 9 to 13; A-Z count as a-z.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 21
SHINGLE_WORDS = 5

_BASE = np.uint64(0x5851F42D4C957F2D)
_INVERSE = np.uint64(pow(0x5851F42D4C957F2D, -1, 1 << 64))

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += np.uint64(32)
LOWER += np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class Words(NamedTuple):
    """All words of a column buffer: their hashes, first bytes and the bytes after their last."""

    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    """Each text's first word, and at the end the number of words."""


class WordHasher:
    """Hashes all words of a column buffer, a bounded piece of bytes at a time."""

    def __init__(self) -> None:
        self._up = self._down = np.zeros(0, dtype=np.uint64)

    def _piece(self, raw: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first byte, last byte, hash) of each word; a word ends at each edge."""
        if len(raw) > len(self._up):
            self._up, self._down = _powers(_BASE, len(raw)), _powers(_INVERSE, len(raw))
        inside = ~SPACE[raw]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = edges[(edges > 0) & (edges < len(raw))]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        first, last = np.flatnonzero(begins), np.flatnonzero(ends)
        if not len(first):
            return first, last, np.zeros(0, dtype=np.uint64)
        total = np.cumsum(LOWER[raw] * self._up[: len(raw)], dtype=np.uint64)
        before = np.where(first > 0, total[first - 1], np.uint64(0))
        return first, last, mix((total[last] - before) * self._down[first])

    def __call__(self, raw: np.ndarray, offsets: np.ndarray) -> Words:
        firsts, lasts, hashes, at = [], [], [], 0
        while at < len(raw):
            size = PIECE_BYTES
            while (end := at + size) < len(raw):
                gaps = np.flatnonzero(SPACE[raw[at:end]])
                edge = offsets[np.searchsorted(offsets, end, side="right") - 1]
                if (cut := max(edge, at + gaps[-1] + 1 if len(gaps) else 0)) > at:
                    end = int(cut)
                    break
                size *= 2
            end = min(end, len(raw))
            first, last, hashed = self._piece(raw[at:end], offsets[(offsets > at) & (offsets < end)] - at)
            firsts.append(first + at)
            lasts.append(last + at)
            hashes.append(hashed)
            at = end
        if not firsts:
            none = np.zeros(0, dtype=np.int64)
            return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), dtype=np.int64))
        begins = np.concatenate(firsts)
        return Words(np.concatenate(hashes), begins, np.concatenate(lasts) + 1, np.searchsorted(begins, offsets))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def chain(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of `length` words."""
    n = len(words) - length + 1
    out = np.full(max(n, 0), length, dtype=np.uint64)
    for k in range(length):
        out = mix(out * np.uint64(3) + words[k : k + len(out)])
    return out


def shingle_sets(texts: pa.Array, hasher: WordHasher, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; a shorter text is one shingle."""
    words, _, _, bounds = hasher(*text_buffer(texts))
    runs = chain(words, width)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(runs[a : b - width + 1]))
        else:
            sets.append(chain(words[a:b], b - a) if b > a else words[:0])
    return sets
