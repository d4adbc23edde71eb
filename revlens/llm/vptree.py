"""Nearest-neighbour search with one vantage-point tree per shard.

A tree node halves its vectors by their distance to one of them, the vantage
point.  A search skips a half that the triangle inequality rules out.  A
``relax`` factor above one skips halves more eagerly, and one searches exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens import workspace
from revlens.llm.vectors import matrix, packed, usable

LEAF = 64
SHARD_ROWS = 16_384
QUERY_ROWS = 1_024


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of ``a`` to every row of ``b``, from plain differences."""
    out = np.empty((len(a), len(b)))
    for i, row in enumerate(a):
        out[i] = np.sqrt(np.square(b - row).sum(axis=1))
    return out


class VantagePointTree:
    """A tree over the rows of a matrix, kept as flat arrays so that it can be stored.

    ``order`` lists the rows leaf by leaf; a node covers order[lo:hi], its
    vantage point is order[lo], and the nearer half ends at the middle.
    """

    def __init__(self, points: np.ndarray, order: np.ndarray, radii: np.ndarray):
        self.points, self.order, self.radii = points, order, radii

    @classmethod
    def build(cls, points: np.ndarray) -> VantagePointTree:
        order, radii = np.arange(len(points)), np.zeros(len(points))
        spans = [(0, len(points))]
        while spans:
            lo, hi = spans.pop()
            if hi - lo <= LEAF:
                continue
            rest = order[lo + 1:hi]
            away = distances(points[order[lo]][None], points[rest])[0]
            half = len(rest) // 2
            split = np.argpartition(away, half)
            order[lo + 1:hi] = rest[split]
            radii[lo] = away[split[half]]
            middle = lo + 1 + half
            spans += [(lo + 1, middle), (middle, hi)]
        return cls(points, order, radii)

    def search(self, queries: np.ndarray, k: int, ids: np.ndarray, skip: np.ndarray,
               relax: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest (distances, ids) of each query, ties to smaller ids.

        ``skip`` holds an id that each query may not find.  Unused places have
        distance infinity.
        """
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)

        def offer(who: np.ndarray, rows: np.ndarray, away: np.ndarray) -> None:
            names = np.broadcast_to(ids[rows], away.shape)
            away = np.where(names == skip[who][:, None], np.inf, away)
            near = np.concatenate([best[who], away], axis=1)
            names = np.concatenate([found[who], names], axis=1)
            names = np.where(np.isinf(near), np.iinfo(np.int64).max, names)
            first = np.lexsort((names, near), axis=1)[:, :k]
            best[who] = np.take_along_axis(near, first, 1)
            found[who] = np.take_along_axis(names, first, 1)

        todo = [(0, len(self.points), np.arange(len(queries)), np.zeros(len(queries)))]
        while todo:
            lo, hi, who, least = todo.pop()
            # ``least`` is how near a vector of this half can be; equal distances stay in the race.
            who = who[least * relax <= best[who, -1] * (1 + 1e-12) + 1e-12]
            if lo >= hi or not len(who):
                continue
            if hi - lo <= LEAF:
                rows = self.order[lo:hi]
                offer(who, rows, distances(queries[who], self.points[rows]))
                continue
            vantage = self.order[lo:lo + 1]
            away = distances(queries[who], self.points[vantage])
            offer(who, vantage, away)
            gap, middle = away[:, 0] - self.radii[lo], lo + 1 + (hi - lo - 1) // 2
            near = (lo + 1, middle, who, np.maximum(gap, 0))
            far = (middle, hi, who, np.maximum(-gap, 0))
            todo += [far, near] if np.median(gap) < 0 else [near, far]
        return best, found


def build_shards(spark: SparkSession, vectors: DataFrame, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """Write one tree per shard of at most ``SHARD_ROWS`` vectors to the shared folder.

    Rows whose vector is null, zero or has a null or non-finite component stay
    out.  All other vectors must have one length.  Rows are dealt by a hash of
    their id.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, points = [], []

        def shard(n: int) -> pa.RecordBatch:
            all_ids, all_points = np.concatenate(ids), np.concatenate(points)
            ids[:], points[:] = [all_ids[n:]], [all_points[n:]]
            tree = VantagePointTree.build(all_points[:n])
            return pa.RecordBatch.from_pydict({
                "n": [n], "ids": [packed(all_ids[:n])], "points": [packed(tree.points)],
                "order": [packed(tree.order)], "radii": [packed(tree.radii)]})

        for batch in batches:
            ids.append(batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64))
            points.append(matrix(batch.column(1)))
            while sum(map(len, ids)) >= SHARD_ROWS:
                yield shard(SHARD_ROWS)
        if left := sum(map(len, ids)):
            yield shard(left)

    rows = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(id_col, vector_col)
    return workspace.materialize(spark, rows.repartition(F.xxhash64(id_col)).mapInArrow(
        build, "n long, ids binary, points binary, order binary, radii binary"), "vptree")


def nearest(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 10,
            relax: float = 1.0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of every query row, by Euclidean distance.

    Returns (query_id, rank from 1, ``id_col``, score), ties to smaller ids, and
    all candidates if there are fewer than ``k``.  Unusable vectors neither ask
    nor answer, equal vectors find each other, and an empty table gives an empty
    result.  Blocks of queries meet every shard, and each pair is one bounded
    piece of work that returns at most ``k`` rows per query.
    """
    shards = build_shards(spark, vectors, id_col, vector_col)

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), QUERY_ROWS):
                part = batch.slice(lo, QUERY_ROWS)
                yield pa.RecordBatch.from_pydict({
                    "query_ids": [packed(part.column(0).to_numpy(zero_copy_only=False).astype(np.int64))],
                    "queries": [packed(matrix(part.column(1)))]})

    queries = (vectors.where(is_query & usable(F.col(vector_col)) & F.col(id_col).isNotNull())
               .select(id_col, vector_col)
               .mapInArrow(block, "query_ids binary, queries binary"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], np.int64)
                points = np.frombuffer(row["points"]).reshape(row["n"], -1)
                tree = VantagePointTree(points, np.frombuffer(row["order"], np.int64),
                                        np.frombuffer(row["radii"]))
                asked = np.frombuffer(row["query_ids"], np.int64)
                near, names = tree.search(np.frombuffer(row["queries"]).reshape(len(asked), -1),
                                          k, ids, asked, relax)
                real = np.isfinite(near)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(asked, real.sum(axis=1))), pa.array(names[real]),
                     pa.array(near[real])], ["query_id", id_col, "score"])

    met = shards.repartition(F.xxhash64("ids")).join(queries, F.lit(True)).mapInArrow(
        search, f"query_id long, {id_col} long, score double")
    order = Window.partitionBy("query_id").orderBy("score", id_col)
    return (met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", id_col, "score"))
