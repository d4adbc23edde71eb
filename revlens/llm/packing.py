"""Packing documents into training sequences along a space-filling curve.

Documents with similar tokens get nearby keys on a Hilbert curve.  Laying all
texts end to end in that order and cutting at the sequence length puts related
documents side by side and leaves padding only where a partition ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens import workspace
from revlens.llm.tokens import TextEncoder

AXES = 3
AXIS_BITS = 20
LEVELS = 257  # quantiles of each axis
ENCODE_ROWS = 256


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of integer points with ``bits`` bits an axis."""
    x = points.astype(np.int64).T.copy()
    axes = len(x)
    # Undo the turns of the curve, from the largest cube to the smallest.
    for level in range(bits - 1, 0, -1):
        side, below = 1 << level, (1 << level) - 1
        for axis in range(axes):
            high = (x[axis] & side) != 0
            swap = np.where(high, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(high, below, swap)
            x[axis] ^= swap
    for axis in range(1, axes):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(axes):
            key = key << 1 | x[axis] >> level & 1
    return key


@lru_cache(maxsize=1)
def _directions() -> np.ndarray:
    """A random number between -32768 and 32767 for each axis and hashed token id."""
    return np.random.default_rng(41).integers(-32768, 32768, (AXES, 1 << 16), np.int32)


def token_directions(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Mean direction of each text's hashed token ids along a few random axes.

    The texts lie end to end in ``ids``, each with an end token.  That token counts
    only in texts without another, or it would draw all short texts together.
    """
    ends = np.append(starts[1:], len(ids)) - 1
    hashed = ids & ids.dtype.type(0xFFFF)
    means = []
    for axis in _directions():
        steps = axis[hashed]
        steps[ends[ends > starts]] = 0
        means.append(np.add.reduceat(steps, starts, dtype=np.int64) / np.maximum(ends - starts, 1))
    return np.stack(means, axis=1)


def curve_keys(points: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Hilbert key of each point, with every axis spread evenly by its quantiles ``levels``.

    Long texts have means near the centre and short ones far from it; by rank,
    both fill the curve's cube, and texts sort by content more than by length.
    """
    spread = np.linspace(0, (1 << AXIS_BITS) - 1, levels.shape[1])
    return hilbert_keys(np.stack([np.interp(axis, level, spread) for axis, level in zip(points.T, levels)], axis=1),
                        AXIS_BITS)


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack the ids of all texts into sequences of at most ``length`` tokens.

    Returns one row per piece of a document: (``id_col``, start, length, tokens,
    doc_tokens, sequence_id, offset), with ``tokens`` as little-endian unsigned
    32-bit integers.  Every document ends with ``end_id``, so null and empty
    texts are one token.  Repeated rows are packed as often as they occur, and an
    empty table gives an empty result.  Only the last sequence of a partition is
    shorter than ``length``.  Texts are encoded once, before they are sorted:
    their ids take less room than the texts.
    """
    kind = dict(docs.dtypes)[id_col]
    axes = [f"axis{i}" for i in range(AXES)]

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TextEncoder(tokenizer)
        end = np.array([end_id], encode.dtype).tobytes()
        for batch in batches:
            for lo in range(0, len(batch), ENCODE_ROWS):
                part = batch.slice(lo, ENCODE_ROWS)
                packed = [ids + end for ids in encode.encode(part.column(1).to_pylist())]
                sizes = np.array([len(ids) for ids in packed]) // encode.dtype.itemsize
                points = token_directions(np.frombuffer(b"".join(packed), encode.dtype), np.cumsum(sizes) - sizes)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *map(pa.array, points.T), pa.array(sizes), pa.array(packed, pa.binary())],
                    ["id", *axes, "n", "tokens"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, filled = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for lo in range(0, len(batch), ENCODE_ROWS):
                part = batch.slice(lo, ENCODE_ROWS)
                rows = []
                for row, (total, packed) in enumerate(zip(part.column(1).to_pylist(), part.column(2).to_pylist())):
                    ids = np.frombuffer(packed, f"<u{len(packed) // total}").astype("<u4").tobytes()
                    start = 0
                    while start < total:
                        size = min(length - filled, total - start)
                        rows.append((row, start, size, ids[4 * start:4 * (start + size)], total,
                                     sequence, filled))
                        start, filled = start + size, filled + size
                        if filled == length:
                            sequence, filled = sequence + 1, 0
                row, *rest = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), *map(pa.array, rest)],
                    [id_col, "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"])

    encoded = workspace.materialize(docs.sparkSession, docs.select(id_col, text_col).mapInArrow(
        encode_texts, f"id {kind}, {' double, '.join(axes)} double, n long, tokens binary"), "encoded_texts")
    levels = np.array(encoded.approxQuantile(axes, np.linspace(0, 1, LEVELS).tolist(), 0.5 / LEVELS))

    def place(*columns: pa.Array) -> pa.Array:
        return pa.array(curve_keys(np.stack([column.to_numpy() for column in columns], axis=1), levels))

    place.__annotations__ = {"columns": pa.Array, "return": pa.Array}
    encoded = encoded.withColumn("curve_key", F.arrow_udf(place, "long")(*axes))
    return (encoded.select("curve_key", "id", "n", "tokens").repartitionByRange("curve_key", "id").sortWithinPartitions("curve_key", "id")
            .select("id", "n", "tokens")
            .mapInArrow(pack, f"{id_col} {kind}, start long, length long, tokens binary,"
                              " doc_tokens long, sequence_id long, offset long"))
