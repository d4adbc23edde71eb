"""Removing every long word sequence that occurs twice, by difference-cover anchors.

Short word windows are hashed only at places whose number modulo a period
belongs to a difference cover.  Wherever two copies of a passage lie, some place
near its start is in the cover for both, so they share that anchor; the match is
then extended to whole windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from revlens.llm.repeats import Windows, repeated_windows, with_reach
from revlens.llm.text import Fingerprints, word_bounds

LENGTH = 35
PERIOD = 21
COVER = (3, 6, 7, 12, 14)  # every difference modulo 21 occurs among these


class Passages(Windows):
    """Windows of ``LENGTH`` words, anchored at the difference cover."""

    length = LENGTH
    short = LENGTH - PERIOD + 1

    def symbols(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, ends, first = word_bounds(data, offsets)
        return Fingerprints(data).windows(starts, ends), first

    def sampled(self, offsets: np.ndarray, selected: np.ndarray) -> np.ndarray:
        place = np.arange(len(selected)) - np.repeat(offsets[:-1], np.diff(offsets))
        return np.flatnonzero(np.isin(np.arange(PERIOD), COVER)[place % PERIOD])

    def possible(self, size: int, sampled: np.ndarray, marked: np.ndarray) -> np.ndarray:
        near = np.zeros(size + PERIOD, np.int32)
        near[sampled[marked] + PERIOD] = 1
        counts = np.cumsum(np.append(near, np.zeros(PERIOD, np.int32)))
        return counts[2 * PERIOD - 1:2 * PERIOD - 1 + size] > counts[PERIOD - 1:PERIOD - 1 + size]

    def selected(self, symbols: np.ndarray) -> np.ndarray:
        return with_reach(symbols % np.uint64(4) == 0, PERIOD - 1)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each word covered by ``LENGTH`` words in a row that also start elsewhere.

    Returns (``id_col``, n_words, n_removed, kept): the words left over, joined by
    one space.  Words lie between ASCII white space and are compared unchanged.
    Copies inside one text count, all are judged on the input, null texts have
    no words, and shorter texts stay whole.
    """
    def finish(data: np.ndarray, offsets: np.ndarray, gone: np.ndarray) -> list[pa.Array]:
        starts, ends, first = word_bounds(data, offsets)
        before = np.concatenate([[0], np.cumsum(gone)])
        starts, ends = starts[~gone], ends[~gone]
        # Copy every kept word with one place behind it for a space.
        sizes = ends - starts + 1
        to = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(to[-1]) + np.repeat(starts - to[:-1], sizes)
        out = np.append(data, np.uint8(32))[at]
        out[to[1:] - 1] = 32
        out, cuts = out.tobytes(), to[first - before[first]]
        return [pa.array(np.diff(first)), pa.array(before[first[1:]] - before[first[:-1]]),
                pa.array([out[a:max(a, b - 1)] for a, b in zip(cuts[:-1], cuts[1:])],
                         pa.binary()).cast(pa.string())]

    return repeated_windows(docs, Passages(), finish, "n_words long, n_removed long, kept string",
                            id_col, text_col)
