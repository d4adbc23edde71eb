"""Removing every long byte string that occurs twice, by sorting sampled suffixes.

Suffixes are sampled where their own first bytes say so.  Their prefixes are
sorted bucket by bucket to find common ones, and the state of all other
suffixes is induced from the sampled ones around them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from revlens.llm.repeats import Windows, repeated_windows, with_reach

LENGTH = 400
REACH = 160  # no place is farther than this from the next sampled one
GRAM = 8
ONE_IN = 32


class ByteStrings(Windows):
    """Strings of ``LENGTH`` bytes, sampled where a hash of eight bytes is low.

    A place without such a hash in its next ``REACH`` places is sampled too.
    """

    length = LENGTH
    short = LENGTH - REACH

    def symbols(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return data, offsets

    def selected(self, symbols: np.ndarray) -> np.ndarray:
        low = np.zeros(len(symbols), bool)
        if len(symbols) >= GRAM:
            grams = np.ndarray(len(symbols) - GRAM + 1, "<u8", np.ascontiguousarray(symbols), strides=(1,))
            low[:len(grams)] = (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40) < (1 << 24) // ONE_IN
        return with_reach(low, REACH)

    def sampled(self, offsets: np.ndarray, selected: np.ndarray) -> np.ndarray:
        return np.flatnonzero(selected)

    def possible(self, size: int, sampled: np.ndarray, marked: np.ndarray) -> np.ndarray:
        # All short strings inside a repeated one repeat too, so one that doesn't rules out the start.
        single = np.zeros(size + REACH + 2, np.int32)
        single[sampled[~marked] + 1] = 1
        counts = np.cumsum(single)
        return counts[REACH + 1:REACH + 1 + size] == counts[:size]


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte covered by a string of ``LENGTH`` bytes that also starts elsewhere.

    Returns (``id_col``, n_bytes, n_removed, starts, ends, kept): the removed runs
    and the bytes left over, which may cut a character.  Overlapping copies in
    one text count, copies are judged on the input, null texts are empty, and
    shorter texts stay whole.
    """
    def finish(data: np.ndarray, offsets: np.ndarray, gone: np.ndarray) -> list[pa.Array]:
        sizes = np.diff(offsets)
        before = np.concatenate([[0], np.cumsum(gone)])
        edge = np.zeros(len(gone) + 1, bool)
        edge[offsets] = True
        run = np.flatnonzero(gone & (edge[:-1] | ~np.append(False, gone[:-1])))
        end = np.flatnonzero(gone & (edge[1:] | ~np.append(gone[1:], False))) + 1
        lists = np.searchsorted(run, offsets).astype(np.int32)
        base = np.repeat(offsets[:-1], np.diff(lists))
        kept = data[~gone].tobytes()
        cuts = offsets - before[offsets]
        return [pa.array(sizes), pa.array(before[offsets[1:]] - before[offsets[:-1]]),
                pa.ListArray.from_arrays(lists, run - base), pa.ListArray.from_arrays(lists, end - base),
                pa.array([kept[a:b] for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())]

    return repeated_windows(docs, ByteStrings(), finish, "n_bytes long, n_removed long,"
                            " starts array<long>, ends array<long>, kept binary", id_col, text_col)
