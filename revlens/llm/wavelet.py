"""Wavelet matrices of token ids: one compressed file per shard of documents.

A shard holds one plane of bits per binary digit of its ids, the highest digit
first.  Each next plane lists the ids with a 0 in the digit before those with a
1.  With running counts of ones, the planes alone give any token, the number of
times an id occurs, and where, without unpacking the shard.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens import workspace
from revlens.llm.tokens import shared_encoder

MAGIC = b"WVM1"
STEP = 512  # bits between two stored counts of ones
SHARD_TOKENS = 1 << 20
DECODE_ROWS = 256


class WaveletMatrix:
    """Token ids as bit planes; all positions and occurrence numbers count from 0."""

    def __init__(self, n: int, planes: np.ndarray, counts: np.ndarray, zeros: np.ndarray):
        self.n, self._planes, self._counts, self._zeros = n, planes, counts, zeros

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        n, digits = len(ids), max(1, int(ids.max()).bit_length()) if len(ids) else 1
        planes = np.zeros((digits, -(-n // STEP) * STEP // 8), np.uint8)
        zeros = np.zeros(digits, np.int64)
        rest = ids
        for level in range(digits):
            ones = (rest & rest.dtype.type(1 << (digits - 1 - level))) != 0
            packed = np.packbits(ones)
            planes[level, :len(packed)] = packed
            low = rest[~ones]
            zeros[level] = len(low)
            rest = np.concatenate([low, rest[ones]])
        per_step = np.bitwise_count(planes).reshape(digits, -1, STEP // 8).sum(axis=2, dtype=np.uint32)
        counts = np.zeros((digits, per_step.shape[1] + 1), np.uint32)
        np.cumsum(per_step, axis=1, out=counts[:, 1:])
        return cls(n, planes, counts, zeros)

    def to_bytes(self) -> bytes:
        """Header, zeros per plane, counts of ones, planes."""
        return b"".join([MAGIC, struct.pack("<qi", self.n, len(self._planes)), self._zeros.tobytes(),
                         self._counts.tobytes(), self._planes.tobytes()])

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        if data[:4] != MAGIC:
            raise ValueError("not a wavelet matrix")
        n, digits = struct.unpack_from("<qi", data, 4)
        steps, at = -(-n // STEP), 16
        zeros = np.frombuffer(data, "<i8", digits, at)
        at += zeros.nbytes
        counts = np.frombuffer(data, "<u4", digits * (steps + 1), at).reshape(digits, -1)
        at += counts.nbytes
        planes = np.frombuffer(data, np.uint8, digits * steps * STEP // 8, at).reshape(digits, -1)
        return cls(n, planes, counts, zeros)

    def _ones(self, level: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        step, plane = end // STEP, self._planes[level]
        whole = int(self._counts[level, step]) + int(np.bitwise_count(plane[step * STEP // 8:end // 8]).sum())
        return whole + (int(plane[end // 8]) >> (8 - end % 8)).bit_count() if end % 8 else whole

    def _bit(self, level: int, at: int) -> int:
        return int(self._planes[level, at // 8]) >> (7 - at % 8) & 1

    def access(self, at: int) -> int:
        """The id at a position."""
        if not 0 <= at < self.n:
            raise IndexError(at)
        value = 0
        for level in range(len(self._planes)):
            bit, ones = self._bit(level, at), self._ones(level, at)
            at = int(self._zeros[level]) + ones if bit else at - ones
            value = value * 2 + bit
        return value

    def _span(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of an id before ``end`` lie below the last plane."""
        lo, hi = 0, end if 0 <= token < 1 << len(self._planes) else 0
        for level in range(len(self._planes)):
            a, b = self._ones(level, lo), self._ones(level, hi)
            if token >> (len(self._planes) - 1 - level) & 1:
                lo, hi = int(self._zeros[level]) + a, int(self._zeros[level]) + b
            else:
                lo, hi = lo - a, hi - b
        return lo, hi

    def rank(self, token: int, end: int) -> int:
        """How often an id occurs before a position."""
        lo, hi = self._span(token, min(max(end, 0), self.n))
        return hi - lo

    def count(self, token: int) -> int:
        """How often an id occurs."""
        return self.rank(token, self.n)

    def select(self, token: int, k: int) -> int:
        """The position of occurrence number ``k`` of an id."""
        lo, hi = self._span(token, self.n)
        if not 0 <= k < hi - lo:
            raise IndexError(k)
        at = lo + k
        for level in reversed(range(len(self._planes))):
            one = token >> (len(self._planes) - 1 - level) & 1
            at = self._find(level, one, at - int(self._zeros[level]) if one else at)
        return at

    def _find(self, level: int, bit: int, k: int) -> int:
        """The position of number ``k`` among the ones or the zeros of a plane."""
        before = self._counts[level].astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * STEP - before
        step = int(np.searchsorted(before, k, "right")) - 1
        bits = np.unpackbits(self._planes[level, step * STEP // 8:(step + 1) * STEP // 8])
        return step * STEP + int(np.flatnonzero(bits == bit)[k - before[step]])

    def decode(self) -> np.ndarray:
        """All ids in order, from the last plane up."""
        kind = np.uint16 if len(self._planes) <= 16 else np.uint32
        values = np.zeros(self.n, kind)
        for level in reversed(range(len(self._planes))):
            ones = np.unpackbits(self._planes[level], count=self.n).view(bool)
            above = np.empty_like(values)
            zeros = int(self._zeros[level])
            above[~ones] = values[:zeros]
            above[ones] = values[zeros:] | kind(1 << (len(self._planes) - 1 - level))
            values = above
        return values


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1,
                       id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write the ids in ascending id order, in shards.

    Each text's ids are followed by ``end_id``; a null text counts as empty.  A
    row of the written Parquet table is one shard: its place (shard), the ids
    and lengths of its documents, and the wavelet matrix of all their tokens.
    A shard is closed once it holds ``SHARD_TOKENS``.  Null ids come first,
    repeated ids stay separate documents, and no rows give no shard.
    """
    kind = dict(docs.dtypes)[id_col]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared_encoder(tokenizer)
        end = np.array([end_id], encode.dtype).tobytes()
        place = TaskContext.get().partitionId() << 32
        names, lengths, tokens, held = [], [], [], 0

        def shard() -> pa.RecordBatch:
            built = WaveletMatrix.build(np.frombuffer(b"".join(tokens), encode.dtype))
            return pa.RecordBatch.from_arrays(
                [pa.array([place]), pa.array([names]), pa.array([lengths], pa.list_(pa.int64())),
                 pa.array([built.to_bytes()], pa.binary())], ["shard", "ids", "lengths", "tokens"])

        for batch in batches:
            for lo in range(0, len(batch), DECODE_ROWS):
                part = batch.slice(lo, DECODE_ROWS)
                for name, ids in zip(part.column(0).to_pylist(), encode.encode(part.column(1).to_pylist())):
                    names.append(name)
                    tokens.append(ids + end)
                    lengths.append(len(tokens[-1]) // encode.dtype.itemsize)
                    held += lengths[-1]
                    if held >= SHARD_TOKENS:
                        yield shard()
                        place, names, lengths, tokens, held = place + 1, [], [], [], 0
        if names:
            yield shard()

    (docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
     .mapInArrow(write, f"shard long, ids array<{kind}>, lengths array<bigint>, tokens binary")
     .write.parquet(path))


def read_token_shards(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Read documents back from shards: (``id_col``, start, n_tokens, tokens).

    ``start`` counts the tokens of all earlier documents; ``tokens`` holds the
    ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(path)
    kind = dict(shards.dtypes)["ids"][len("array<"):-1]
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # Written first, so that Spark knows this side's size when it plans the join.
    starts = workspace.materialize(spark, shards.select("shard", total.alias("n")).select(
        F.col("shard").alias("place"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")),
        "shard_starts")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in range(len(batch)):
                names = batch.column(1)[shard].values
                ends = np.cumsum(batch.column(2)[shard].values.to_numpy())
                ids = WaveletMatrix.from_bytes(batch.column(3)[shard].as_py()).decode().astype("<u4")
                for lo in range(0, len(names), DECODE_ROWS):
                    to = ends[lo:lo + DECODE_ROWS]
                    start = np.concatenate([ends[lo - 1:lo] if lo else [0], to[:-1]]).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(to), batch.column(0)[shard].as_py())),
                         names[lo:lo + DECODE_ROWS], pa.array(start), pa.array(to - start),
                         pa.array([ids[a:b].tobytes() for a, b in zip(start, to)], pa.binary())],
                        ["shard", id_col, "at", "n_tokens", "tokens"])

    return (shards.mapInArrow(
        read, f"shard long, {id_col} {kind}, at long, n_tokens long, tokens binary")
        .join(starts, F.col("shard") == F.col("place"))
        .select(id_col, (F.col("first") + F.col("at")).alias("start"), "n_tokens", "tokens"))
