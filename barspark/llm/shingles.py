"""Hashed word shingles of many texts at once, straight from Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

#: Bytes of text hashed at a time; a longer text is hashed alone.
SLICE_BYTES = 1 << 19
#: Most texts worked on at a time, which bounds what is held for each text however short they are.
SLICE_ROWS = 1 << 10

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PLACE = np.random.default_rng(5).integers(1, 1 << 63, SHINGLE_WORDS, np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class _Powers:
    """Powers of the hash base and of its inverse, kept as long as the longest slice so far."""

    def __init__(self) -> None:
        self.up = self.down = np.empty(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(_BASE, n), _powers(_BASE_INVERSE, n)
        return self.up[:n], self.down


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows as (first row, end row, UTF-8 bytes, byte offset of each row and the end)."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(ends, ends[first] + slice_bytes, "right")) - 1)
        end = min(end, first + SLICE_ROWS)
        yield first, end, data[ends[first] : ends[end]], ends[first : end + 1] - ends[first]
        first = end


def word_hashes(data: np.ndarray, bounds: np.ndarray, powers: _Powers) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word (A-Z lower-cased, split at ASCII white space); also the first word of each row and the end."""
    n = len(data)
    if not n:
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    word = ~_SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1] | edge[1:n]
    ends = word.copy()
    ends[:-1] &= ~word[1:] | edge[1:n]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = powers.upto(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * up, out=total[1:])
    return mix((total[stops] - total[starts]) * down[starts]), np.searchsorted(starts, bounds)


def shingle_sets(column: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingle hashes per row, for runs of rows: (first row, hashes, offset of each row and the end).

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    powers = _Powers()
    for first, _, data, bounds in text_slices(column):
        hashes, rows = word_hashes(data, bounds, powers)
        counts = np.diff(rows)
        joined = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for j in range(words):
            joined += hashes[j : j + len(joined)] * _PLACE[j]
        sets = []
        for start, count in zip(rows[:-1].tolist(), counts.tolist()):
            if count >= words:
                own = np.sort(joined[start : start + count - words + 1])
                sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
            elif count:
                sets.append((hashes[start : start + count] * _PLACE[:count]).sum(keepdims=True) + np.uint64(count))
            else:
                sets.append(hashes[:0])
        yield first, mix(np.concatenate(sets)), np.concatenate(([0], np.cumsum([len(s) for s in sets])))
