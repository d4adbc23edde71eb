"""How well the sarcasm model, trained on forum comments, judges reviews.

Reviews carry no sarcasm labels.  A second model tells reviews from comments, and
the accuracy on comments that look like reviews stands in for the missing one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..constants import SARCASM_CLASSES, SARCASM_SPLIT, SPLIT_SEED
from ..functions.decisions import sarcasm_verdict
from ..models.bundle import Bundle
from ..models.training import REG_PARAM, class1_probability, fit_label_lr
from ..operators.aggregates import count_if, ratio
from ..operators.dedup import distinct_by_key
from ..operators.numbering import number_rows
from ..operators.split import assign_split, split_fraction
from ..sources.tables import Tables
from ..workspace import materialize
from .encoding import sarcasm_input_rows
from .training import trained_bundle

GROUPS = 10
ROUNDS = 20  # L-BFGS iterations of the model that tells reviews from comments


def review_likeness(texts: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Add ``likeness``: the probability that a text is a review, by its features alone.

    ``texts`` is a stored table with ``half`` (0 or 1), ``is_review`` (0 or 1) and the
    features ``vector``.  Each half is judged by a model trained on the other, so equal
    texts must share a half.  With an empty other half nothing is known, and the likeness is 0.5.
    """
    filled = {row.half for row in texts.select("half").distinct().collect()}
    judged = []
    for half in sorted(filled):
        mine = texts.filter(F.col("half") == half)
        if 1 - half in filled:
            model = fit_label_lr(texts.filter(F.col("half") != half), rounds, REG_PARAM, label="is_review")
            judged.append(class1_probability(model.transform(mine), "likeness").select(*texts.columns, "likeness"))
        else:
            judged.append(mine.withColumn("likeness", F.lit(0.5)))
    return reduce(DataFrame.unionByName, judged, texts.limit(0).withColumn("likeness", F.lit(0.5)))


def even_group(number: Column, total: int, groups: int = GROUPS) -> Column:
    """Group of row ``number`` (from 1) of ``total``: sizes differ by at most one, larger groups first."""
    size, larger = divmod(total, groups)
    in_larger = larger * (size + 1)
    group = F.floor((number - 1) / (size + 1)) + 1
    if size:
        group = F.when(number <= in_larger, group).otherwise(F.floor((number - 1 - in_larger) / size) + larger + 1)
    return group.cast("int")


def quality_by_likeness(comments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Accuracy on comments in ten groups of rising likeness to reviews, and the reviews in each group's range.

    ``comments`` has ``comment_id, likeness, label`` and ``correct``; ``reviews`` has
    ``likeness``.  A review belongs to the highest group whose smallest likeness it
    reaches, else to group 1.  Without comments there are no groups and no rows.
    """
    spark = comments.sparkSession
    numbered = number_rows(comments, ["likeness", "comment_id"], "number")
    grouped = numbered.withColumn("likeness_group", even_group(F.col("number"), numbered.count()))
    found = grouped.groupBy("likeness_group").agg(
        F.count(F.lit(1)).alias("comments"), ratio(count_if(F.col("correct")), F.count(F.lit(1))).alias("accuracy"),
        ratio(count_if(F.col("label") == 0), F.count(F.lit(1))).alias("constant_baseline"),
        F.min("likeness").alias("least"))
    groups = found.orderBy("likeness_group").collect()  # ten rows at most
    place = F.lit(1)
    for group in groups[1:]:
        place = F.when(F.col("likeness") >= group.least, group.likeness_group).otherwise(place)
    counts = {row.place: row["count"] for row in reviews.groupBy(place.alias("place")).count().collect()}
    total = sum(counts.values())
    estimate = sum(g.accuracy * counts.get(g.likeness_group, 0) for g in groups) / total if total else None
    return spark.createDataFrame(
        [(g.likeness_group, g.comments, counts.get(g.likeness_group, 0), g.accuracy, g.constant_baseline, estimate)
         for g in groups],
        "likeness_group int, comments long, reviews long, accuracy double, constant_baseline double, "
        "estimated_accuracy double")


def judged_texts(comments: DataFrame, reviews: DataFrame, bundle: Bundle) -> DataFrame:
    """Comments and reviews with the features the sarcasm model sees, its verdict on each, and their halves.

    ``comments`` has ``comment_id, label, review`` (the text), and ``reviews`` has ``review``.
    """
    both = comments.withColumn("is_review", F.lit(0)).unionByName(
        reviews.withColumn("is_review", F.lit(1)), allowMissingColumns=True)
    half = F.floor(split_fraction(F.lower("review"), SPLIT_SEED) * 2).cast("int")
    scored = class1_probability(bundle.model.transform(both.withColumn("half", half)))
    says = F.when(sarcasm_verdict("p1") == SARCASM_CLASSES[1], 1).otherwise(0)
    return scored.select("comment_id", "label", "is_review", "half", "vector", (says == F.col("label")).alias("correct"))


def sarcasm_quality_on_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sarcasm bundle's accuracy on stored reviews from the test comments that resemble them."""
    bundle = trained_bundle(spark, data_dir, "sarcasm")
    tested = assign_split(sarcasm_input_rows(spark, data_dir), SARCASM_SPLIT, SPLIT_SEED, key="comment_id")
    comments = tested.filter(F.col("split") == "test").select("comment_id", "label", F.col("comment").alias("review"))
    reviews = distinct_by_key(Tables(spark, data_dir).reviews.select("review_id", F.col("text").alias("review"))
                              .filter(F.col("review").isNotNull()), "review_id").drop("review_id")
    texts = materialize(spark, judged_texts(comments, reviews, bundle), "judged_texts")
    likely = materialize(spark, review_likeness(texts).drop("vector"), "review_likeness")
    return quality_by_likeness(likely.filter("is_review = 0"), likely.filter("is_review = 1"))
