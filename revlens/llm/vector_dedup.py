"""Near-duplicate vectors: spherical k-means cells, compared in blocks inside each cell."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import workspace
from revlens.llm.components import connected_components
from revlens.llm.vectors import matrix, packed, usable

CELL_ROWS = 4_096
BLOCK_ROWS = 2_048
SAMPLE_ROWS = 20_000
MOST_CELLS = 1_000


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.square(rows).sum(axis=1, keepdims=True))


def spherical_kmeans(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """``k`` unit centroids at most, by cosine; an empty cell keeps its centroid."""
    rows = unit(rows)
    centres = np.unique(rows[np.linspace(0, len(rows) - 1, k).astype(int)], axis=0)
    for _ in range(rounds):
        cell = (rows @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, rows)
        filled = np.abs(sums).max(axis=1) > 0
        centres[filled] = unit(sums[filled])
    return centres


def at_border(rows: np.ndarray, own: np.ndarray, centres: np.ndarray, reach: float) -> np.ndarray:
    """Whether each unit row of cell ``own`` could lie within ``reach`` of a vector of each of ``centres``' cells.

    Such a vector lies on the other side of the plane between the two centres, so
    the row is no farther than ``reach`` from that plane.
    """
    apart = np.sqrt(np.maximum(2 - 2 * centres @ own, 0))
    return (rows @ own)[:, None] - rows @ centres.T <= reach * apart + 1e-9


def local_hubs(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id in the component of each row and column of a link matrix."""
    far = np.iinfo(np.int64).max
    while True:
        new_left = np.minimum(left, np.where(links, right[None, :], far).min(axis=1, initial=far))
        new_right = np.minimum(right, np.where(links, new_left[:, None], far).min(axis=0, initial=far))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def near_duplicate_vectors(spark: SparkSession, vectors: DataFrame, threshold: float = 0.98,
                           id_col: str = "vec_id", vector_col: str = "embedding",
                           group_col: str = "label") -> DataFrame:
    """Link vectors of one group whose cosine is at least ``threshold``.

    Returns one row per input row: (``id_col``, n_links, component_id, kept).
    Equal vectors are compared once and counted as often as they occur.  Rows
    with a null group, or a vector that is null, zero or has a null or
    non-finite component, link with nothing and are kept.  Other vectors must
    have one length.  Centroids are fitted on at most ``SAMPLE_ROWS`` vectors;
    every vector is placed in cells, and no pair above the threshold is missed.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(group_col).alias("part"),
                          F.col(vector_col).alias("vector"))
    sound = rows.where(usable(F.col("vector")) & F.col("part").isNotNull())
    crowded = sound.groupBy("part").agg(F.ceil(F.count("*") / CELL_ROWS).alias("cells")).where("cells > 1")
    cells = crowded.agg(F.max("cells")).first()[0] or 1
    sample = matrix(sound.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("vector").toArrow().column(0))
    if not len(sample):
        return vectors.select(id_col, F.lit(0).cast("long").alias("n_links"),
                              F.col(id_col).alias("component_id"), F.lit(True).alias("kept"))
    centres = spherical_kmeans(sample, int(min(MOST_CELLS, len(sample), cells)))
    reach = float(np.sqrt(2 - 2 * threshold))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                near = unit(matrix(batch.column("vector"))) @ centres.T
                near[np.arange(len(centres)) >= batch.column("cells").to_numpy()[:, None]] = -np.inf
                yield batch.append_column("cell", pa.array(near.argmax(axis=1)))

    kind = dict(rows.dtypes)
    number = np.float32 if kind["vector"] == "array<float>" else np.float64
    # A label has as many cells as its size asks for, so small labels are not torn apart.
    texts = (sound.groupBy("part", "vector").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
             .join(F.broadcast(crowded), "part", "left")
             .select("part", "vector", "rep", "copies", F.coalesce("cells", F.lit(1)).alias("cells")))
    placed = texts.mapInArrow(place, f"part {kind['part']}, vector {kind['vector']}, rep {kind['id']}, copies long,"
                                     " cells long, cell long")
    full = (placed.groupBy("part", "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
            .where("blocks > 1"))

    def pack(table: pa.Table) -> pa.Table:
        points, cell = matrix(table.column("vector")), table.column("cell")[0].as_py()
        others = centres[:table.column("cells")[0].as_py()]
        return pa.table({
            "part": table.column("part")[:1], "cell": table.column("cell")[:1], "block": table.column("block")[:1],
            "near": pa.array([np.flatnonzero(at_border(unit(points), centres[cell], others, reach).any(axis=0))]),
            "ids": [packed(table.column("rep").to_numpy())], "copies": [packed(table.column("copies").to_numpy())],
            "points": [packed(points.astype(number))]})

    blocks = workspace.materialize(
        spark, placed.join(F.broadcast(full), ["part", "cell"], "left")
        .withColumn("block", F.pmod(F.xxhash64("rep"), F.coalesce("blocks", F.lit(1))))
        .select("part", "cell", "cells", "block", "rep", "copies", "vector")
        .groupBy("part", "cell", "block")
        .applyInArrow(pack, f"part {kind['part']}, cell long, block long, near array<long>, ids binary,"
                            " copies binary, points binary"), "vector_blocks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sides = []
                for own, other in (("", "2"), ("2", "")):
                    if row[f"ids{own}"] is None:
                        continue
                    ids, copies = (np.frombuffer(row[f"{name}{own}"], np.int64) for name in ("ids", "copies"))
                    points = unit(np.frombuffer(row[f"points{own}"], number).reshape(len(ids), -1).astype(np.float64))
                    if row[f"cell{other}"] not in (None, row[f"cell{own}"]):
                        close = at_border(points, centres[row[f"cell{own}"]], centres[[row[f"cell{other}"]]], reach)[:, 0]
                        ids, copies, points = ids[close], copies[close], points[close]
                    sides.append((ids, copies, points))
                (ids, copies, a), (ids2, copies2, b) = sides[0], sides[-1]
                links = a @ b.T >= threshold
                links &= ids[:, None] != ids2[None, :]
                some, some2 = links.any(axis=1), links.any(axis=0)
                links, ids, ids2 = links[some][:, some2], ids[some], ids2[some2]
                hub, hub2 = local_hubs(links, ids, ids2)
                found = [(ids, links @ copies2[some2], hub), (ids2, copies[some] @ links, hub2)]
                for names, n, hubs in found[:len(sides)]:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names), pa.array(n.astype(np.int64)), pa.array(hubs)], ["id", "n", "hub"])

    # Every block meets itself, and those blocks of its label that hold vectors in reach.  The second
    # kind are read again for each meeting, not copied.
    columns = ["cell", "ids", "copies", "points"]
    other = blocks.select(*[F.col(c).alias(c + "2") for c in ("part", "block", *columns)])
    in_reach = F.exists("near", lambda cell: (cell == F.col("cell2")) & (F.col("part") == F.col("part2")))
    later = (F.col("cell") < F.col("cell2")) | ((F.col("cell") == F.col("cell2")) & (F.col("block") < F.col("block2")))
    met = blocks.join(other, in_reach & later)
    alone = blocks.select(*columns, *[F.lit(None).cast(t).alias(c + "2") for c, t in blocks.select(*columns).dtypes])
    found = workspace.materialize(
        spark, met.select(*alone.columns).unionByName(alone).mapInArrow(compare, "id long, n long, hub long"),
        "vector_links")
    components = connected_components(spark, found.select(F.col("id").alias("a"), F.col("hub").alias("b")))
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    # Equal vectors are told by 128 bits of hashes here, so that no vector is moved again.
    marked = rows.select("id", F.when(usable(F.col("vector")), F.col("part")).alias("part"),
                         F.xxhash64("vector").alias("hash"), F.xxhash64(F.lit(1), "vector").alias("hash2"))
    same = ["part", "hash", "hash2"]
    copies = marked.where("part is not null").groupBy(*same).agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
    known = (copies.join(counts, copies["rep"] == counts["id"], "left").drop("id")
             .join(components, copies["rep"] == components["id"], "left").drop("id"))
    linked = marked.join(known, same, "left")
    component = F.coalesce("component", "rep", "id")
    return linked.select(
        F.col("id").alias(id_col),
        (F.coalesce("n", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))
