"""Reproducible train / test assignment.

``randomSplit`` depends on how rows are partitioned, so the same seed can
send a row to a different side after a repartition.  Here a row's side is a
function of the seed and its key only: the first 32 bits of
``md5("<seed>:<key>")`` as a fraction of 2^32, compared with the weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..constants import SPLIT_SEED


def split_fraction(key: Column, seed: int = SPLIT_SEED) -> Column:
    """A uniform value in [0, 1) derived from ``seed`` and ``key`` alone."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def row_key(cols: Sequence[str]) -> Column:
    """A key over whole row content; equal rows get equal keys (and so one side)."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def assign_split(df: DataFrame, weights: Sequence[float], seed: int = SPLIT_SEED,
                 key: str | None = None, names: Sequence[str] = ("train", "test"),
                 col: str = "split") -> DataFrame:
    """Add column ``col`` naming each row's side; weights are normalised."""
    key_col = F.col(key) if key else row_key(df.columns)
    u = split_fraction(key_col, seed)
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[len(weights) - 1])
    for name, bound in reversed(list(zip(names, bounds))):
        expr = F.when(u < F.lit(bound), F.lit(name)).otherwise(expr)
    return df.withColumn(col, expr)


def split(df: DataFrame, weights: Sequence[float], seed: int = SPLIT_SEED,
          key: str | None = None) -> list[DataFrame]:
    """Split ``df`` into ``len(weights)`` disjoint, complete parts."""
    names = [f"part{i}" for i in range(len(weights))]
    tagged = assign_split(df, weights, seed, key, names, "_split")
    return [tagged.filter(F.col("_split") == n).drop("_split") for n in names]
