"""Connected components of a link table, by repeated jumps to smaller ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import workspace


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id, from rows (a, b).

    Returns (id, component) for every id in ``links``; ids without links do not
    appear.  Repeated links and links of an id to itself are harmless.  In every
    round each id points its larger neighbours, and then its smaller ones, to
    the smallest id around it, so chains shorten by about half.  All tables stay
    on the executors, and each round is written to the shared folder, so a lost
    executor costs one round.
    """
    edges = workspace.materialize(
        spark, links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a > b").distinct(), "links")
    size = edges.agg(F.count("*"), F.sum(F.col("b").cast("decimal(38,0)"))).first()
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy(F.col("a").alias("id")).agg(
            F.least(F.min("b"), F.first("a")).alias("least"))
        # Each id hangs its larger neighbours below the smallest id around it.
        large = (edges.join(smallest, edges["b"] == smallest["id"])
                 .select("a", F.col("least").alias("b")).distinct())
        # Then it hangs its smaller neighbours, and itself, below the smallest of them.
        lowest = large.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("least"))
        small = (large.join(lowest, large["a"] == lowest["id"])
                 .select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(lowest.select("id", "least")).where("a > b").distinct())
        edges = workspace.materialize(spark, small, "links")
        now = edges.agg(F.count("*"), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if now == size:
            break
        size = now
    return (edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))
