"""Mixing sources to target weights, by exact budgets along a random order.

Every source gets a budget of words (or any size).  Its documents are put in a
random but repeatable order; the budget takes whole passes over the source, and
then the documents up to the exact point where the rest of the budget ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens import workspace

WORD = r"[^\x20\x09-\x0D]+"
KEY_RANGES = 4096


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                   share: float = 1.0, most_repeats: float = 3.0) -> DataFrame:
    """Target size of each source, from rows (source, source_size).

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` of all sizes in proportion.  A target stops at ``most_repeats``
    times its source's size, and what it leaves is shared again by weight.
    ``share`` over ``most_repeats`` gives every source its ceiling.  The table
    has one row per source, so its ordering is a small task.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("place") % len(weights) + 1).cast("int"))
    ranked = (sizes
              .withColumn("place", F.row_number().over(
                  Window.orderBy(F.col("source").isNull(), "source")) - 1)
              .withColumn("weight", weight)
              .withColumn("ceiling", F.col("source_size") * F.lit(float(most_repeats)))
              .withColumn("full_at", F.col("ceiling") / F.col("weight")))
    earlier = Window.orderBy("full_at", "place").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = (F.sum("source_size").over(everything) * F.lit(float(share))
            - F.coalesce(F.sum("ceiling").over(earlier), F.lit(0.0)))
    of = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    # The level at which sources fill up is the first one that the next source does not reach.
    levels = ranked.withColumn("level", left / of)
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return levels.withColumn("common", level).select(
        "source", "source_size", "place",
        F.when(F.col("common").isNull(), F.col("ceiling"))
         .otherwise(F.least("ceiling", F.col("common") * F.col("weight"))).alias("target"))


def mix_sources(spark: SparkSession, docs: DataFrame, size: Column, id_col: str = "doc_id",
                source_col: str = "source", weights: tuple[float, ...] = (5, 2, 1),
                share: float = 1.0, most_repeats: float = 3.0, seed: int = 17) -> DataFrame:
    """How much of every document the mix takes.

    Returns (``id_col``, source, size, source_size, target, taken), one row per
    input row; ``taken`` counts repeats, and sums to the rounded target in every
    source.  Null sources form a source of their own, null and empty texts have
    size 0 and nothing is taken of them, repeated rows count as rows, and an
    empty table gives an empty result.  Prefix sums run in two steps, over
    ranges of the random key and inside each range, so a source holding most of
    the rows is spread over ``KEY_RANGES`` groups.
    """
    sized = workspace.materialize(spark, docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        size.alias("size"),
        F.xxhash64(F.col(id_col), F.lit(seed)).alias("key"))
        .withColumn("key_range", F.pmod(F.shiftright("key", 40), F.lit(KEY_RANGES))), "mixing")
    ranges = sized.groupBy("source", "key_range").agg(F.sum("size").alias("range_size"))
    sources = source_targets(
        ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")),
        weights, share, most_repeats)
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    earlier = Window.partitionBy("source").orderBy("key_range").rowsBetween(
        Window.unboundedPreceding, -1)
    ranges = (ranges.withColumn("before_range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
              .withColumnRenamed("source", "range_source").withColumnRenamed("key_range", "range"))
    plan = (ranges.join(sources, F.col("range_source").eqNullSafe(F.col("source")))
            .select("range_source", "range", "before_range", "source_size", "target", "place",
                    passes.alias("passes"),
                    (budget - passes * F.col("source_size")).alias("rest")))
    inside = (Window.partitionBy("place", "key_range").orderBy("key", "id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    before = F.col("before_range") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - before))
    return (sized.join(plan, sized["source"].eqNullSafe(plan["range_source"])
                       & (sized["key_range"] == plan["range"]))
            .select(F.col("id").alias(id_col), sized["source"], "size", "source_size", "target",
                    (F.col("passes") * F.col("size") + part).cast("long").alias("taken")))
