"""Whole-batch views of Arrow text columns: bytes, words and window fingerprints.

Texts of a batch are handled as one byte array with offsets, so numpy works on
megabytes at a time and no Python string is made per row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_MASK = (1 << 64) - 1


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n + 1 offsets into them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type)
                                  or pa.types.is_large_string(column.type) else b"")
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes each; a longer text is a range of its own."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
        yield lo, min(hi, n)
        lo = min(hi, n)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each text.

    A word is a maximal run of bytes other than space, tab, line feed, vertical
    tab, form feed and carriage return; no word spans two texts.
    """
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    before = np.empty(len(data) + 1, bool)
    before[0] = before[-1] = False
    before[1:] = inside
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside & (~before[:-1] | cut[:-1]))
    after = np.append(inside[1:], False)
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=2)
def _symbols(which: int) -> np.ndarray:
    return np.random.default_rng(71 + which).integers(0, 1 << 64, 256, np.uint64)


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(which: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    have = _powers.get(which)
    if have is None or len(have[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        tables = []
        for base in (_BASES[which], pow(_BASES[which], -1, 1 << 64)):
            steps = np.full(size, np.uint64(base))
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        have = tables[0], tables[1]
        if size <= 4 * BLOCK_BYTES:
            _powers[which] = have
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class Fingerprints:
    """64-bit fingerprints of any window of a symbol sequence, by polynomial prefix sums.

    ``which`` picks one of two independent families.  Bytes are first mapped to
    random 64-bit symbols; wider symbols are taken as they are.
    """

    def __init__(self, symbols: np.ndarray, which: int = 0):
        if symbols.dtype == np.uint8:
            symbols = _symbols(which)[symbols]
        powers, self._inverse = _power_tables(which, len(symbols) + 1)
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * powers[:len(symbols)], out=self._sums[1:])

    def windows(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Fingerprints of the windows [start, end), which depend on their content only."""
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])
