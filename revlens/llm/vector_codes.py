"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found in a tree (a GNAT).  A node holds a few split points,
deals its other entries to the nearest of them, and stores how near and how far
each split point is from every child's entries.  By the triangle inequality, the
distances from a query to the split points rule out whole children.  Distances are
integers; only the test that rules children out rounds, and always in their favour.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens import workspace
from revlens.llm.vectors import matrix

SPLITS = 8
ROUNDING = 2.0 ** -48   # far more than the error of a square root or a sum of three
LARGEST = 2.0 ** 27     # scaled components below this keep all sums of squares exact
CODE_ROWS = 4096


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two integer matrices."""
    return ((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2)


class EntryTree:
    """Nearest codebook entry of many integer vectors at once; ties go to the lower number."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None):
        numbers = np.arange(len(entries)) if numbers is None else numbers
        splits = [0]
        apart = squared_distances(entries, entries[:1])[:, 0]
        while len(splits) < min(SPLITS, len(entries)):
            apart[splits[-1]] = -1
            splits.append(int(apart.argmax()))
            apart = np.minimum(apart, squared_distances(entries, entries[splits[-1:]])[:, 0])
        self._points, self._numbers = entries[splits], numbers[splits]
        rest = np.delete(np.arange(len(entries)), splits)
        distances = squared_distances(entries[rest], self._points)
        owner = distances.argmin(axis=1)
        # Children by split point, each with its nearest and farthest distance from every split point.
        self._children = []
        for split in np.unique(owner):
            mine = owner == split
            reach = np.sqrt(distances[mine])
            self._children.append((int(split), EntryTree(entries[rest[mine]], numbers[rest[mine]]),
                                   reach.min(axis=0), reach.max(axis=0)))

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry of each row, and the squared distance to it."""
        number = np.full(len(queries), np.iinfo(np.int64).max)
        squared = np.full(len(queries), np.iinfo(np.int64).max)
        self._visit(queries, np.arange(len(queries)), number, squared)
        return number, squared

    def _visit(self, queries: np.ndarray, rows: np.ndarray, number: np.ndarray, squared: np.ndarray) -> None:
        distances = squared_distances(queries[rows], self._points)
        for found, name in zip(distances.T, self._numbers):
            closer = (found < squared[rows]) | ((found == squared[rows]) & (name < number[rows]))
            squared[rows[closer]], number[rows[closer]] = found[closer], name
        if not self._children:
            return
        home = distances.argmin(axis=1)
        reach = np.sqrt(distances)
        for at_home in (True, False):  # the nearest child first: what it finds rules out more of the others
            for split, child, low, high in self._children:
                best = np.sqrt(squared[rows])[:, None]
                gap = np.maximum(low - reach, reach - high) - best
                possible = (gap <= ROUNDING * (reach + high + best)).all(axis=1)
                chosen = rows[possible & ((home == split) == at_home)]
                if len(chosen):
                    child._visit(queries, chosen, number, squared)


@dataclass
class VectorCodes:
    """Codes of a table of vectors, and the codebook entries by part, number and position."""

    rows: DataFrame
    codebooks: np.ndarray


def codable(vector: Column, scale: int) -> Column:
    """Whether a vector has components, and each is finite and small enough for exact sums."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * scale < LARGEST)), F.lit(False))


def _parts(vectors: np.ndarray, parts: int, scale: int) -> np.ndarray:
    """Vectors as integers, by part, row and position."""
    whole = np.floor(vectors * scale).astype(np.int64)
    return whole.reshape(len(whole), parts, -1).transpose(1, 0, 2)


def encode_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
                   id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = ()) -> VectorCodes:
    """Code every vector with codebooks fitted to all of them.

    Components are multiplied by ``scale`` and rounded down.  A part's codebook
    starts as that part of the ``entries`` smallest ids, or of all vectors if there
    are fewer; each round assigns all parts to their nearest entry and moves the
    entries to the rounded-down means.  Returns rows (``id_col``, ``keep`` columns,
    code with one byte for each part, error as the squared distance).

    Vectors that are null or empty, or hold a null, non-finite or extremely large
    component (``LARGEST``), stay out.  All others must have one length, a multiple
    of ``parts``.  Repeated rows count and are coded as often as they occur; rows
    with equal ids start codebooks in the order of their vectors, null ids last.
    An empty table gives no rows and no codebooks.
    """
    spark = vectors.sparkSession
    kinds = dict(vectors.dtypes)
    usable = vectors.where(codable(F.col(vector_col), scale))
    first = usable.select(id_col, vector_col).orderBy(F.col(id_col).asc_nulls_last(), vector_col).limit(entries).collect()
    schema = ", ".join(f"`{name}` {kinds[name]}" for name in (id_col, *keep)) + ", code binary, error long"
    if not first:
        return VectorCodes(spark.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64))
    codebooks = _parts(np.array([row[vector_col] for row in first], np.float64), parts, scale).copy()

    def assigned(column: pa.Array, trees: list[EntryTree]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        for lo in range(0, len(column), CODE_ROWS):
            values = _parts(matrix(column.slice(lo, CODE_ROWS)), parts, scale)
            found = [tree.nearest(part) for tree, part in zip(trees, values)]
            yield lo, values, np.stack([number for number, _ in found]), np.stack([far for _, far in found])

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many parts each entry has, and their sums, as numbered cells."""
        trees = [EntryTree(book) for book in codebooks]
        cells = np.zeros((parts, len(first), 1 + codebooks.shape[2]), np.int64)
        for batch in batches:
            for _, values, numbers, _ in assigned(batch.column(0), trees):
                for part in range(parts):
                    np.add.at(cells[part, :, 0], numbers[part], 1)
                    np.add.at(cells[part, :, 1:], numbers[part], values[part])
        used = np.flatnonzero(np.repeat(cells[:, :, 0] > 0, cells.shape[2]))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(cells.ravel()[used])], ["cell", "total"])

    for _ in range(rounds):
        cells = np.zeros(codebooks.shape[:2] + (1 + codebooks.shape[2],), np.int64)
        moved = usable.select(vector_col).mapInArrow(totals, "cell long, total long").groupBy("cell").agg(F.sum("total"))
        for cell, total in moved.collect():  # one number for each component of the codebooks
            cells.flat[cell] = total
        counts = cells[:, :, :1]
        codebooks = np.where(counts > 0, cells[:, :, 1:] // np.maximum(counts, 1), codebooks)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(book) for book in codebooks]
        for batch in batches:
            for lo, _, numbers, far in assigned(batch.column(0), trees):
                codes = [row.tobytes() for row in numbers.T.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays(
                    [*(column.slice(lo, CODE_ROWS) for column in batch.columns[1:]),
                     pa.array(codes, pa.binary()), pa.array(far.sum(axis=0))], [id_col, *keep, "code", "error"])

    coded = usable.select(vector_col, id_col, *keep).mapInArrow(code, schema)
    return VectorCodes(workspace.materialize(spark, coded, "vector_codes"), codebooks)
