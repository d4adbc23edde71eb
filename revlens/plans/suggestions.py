"""Which category names fit a business, judged by how other businesses use them.

A name fits when many businesses advertise it and when the business's reviews
keep using words that go with it elsewhere.  This finds names that a business
advertises without support, and fitting names that it leaves out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import word_set
from ..operators.dedup import distinct_by_key
from ..operators.numbering import number_rows
from ..sources.tables import Tables
from ..workspace import materialize
from .claims import business_claims

SUGGESTED = 5        # names suggested to each business beyond those it advertises
USUAL_SHARE = 0.1    # a word is usual for a business when this share of its reviews has it
LEAST_SHARED = 3     # businesses that must join a word and a name before the word speaks for the name
LEAST_SIGMAS = 6.0   # by how many standard deviations they must exceed what chance would give
PRIOR = 0.5          # businesses added to both counts before they are compared
STEPS = 20           # scores are whole steps of 1/20 of a natural logarithm, so sums do not depend on their order


def _steps(odds: Column) -> Column:
    return F.floor(F.log(odds) * STEPS)


def usual_words(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """``(business_id, word, reviews)``: the words that a tenth of a business's reviews use.

    A null word stands for the review itself, so each business with a text has
    one such row.  A business has at most ten times as many usual words as its
    average review has words, however many reviews there are.
    """
    texts = distinct_by_key(reviews.select("review_id", "business_id", "text").filter(F.col("text").isNotNull()),
                            "review_id")
    # Upper case first: some letters, such as the sharp s, have no single counterpart in the other case.
    words = F.concat(F.array(F.lit(None).cast("string")), word_set(F.upper("text")))
    counted = (texts.select("business_id", F.explode(words).alias("word"))
               .groupBy("business_id", "word").agg(F.count(F.lit(1)).alias("mentions"))
               .join(businesses.select("business_id"), "business_id", "left_semi"))
    counted = materialize(reviews.sparkSession, counted, "business_words")
    totals = counted.filter(F.col("word").isNull()).select("business_id", F.col("mentions").alias("reviews"))
    return (counted.join(totals, "business_id").filter(F.col("mentions") >= F.col("reviews") * USUAL_SHARE)
            .select("business_id", "word", "reviews"))


def word_evidence(usual: DataFrame, claims: DataFrame, businesses: int) -> DataFrame:
    """``(word, category, for_others, for_own)``: how strongly a usual word speaks for a name, in steps.

    The business being judged is taken out of the counts: ``for_others`` applies
    where it does not advertise the name, ``for_own`` where it does.  Pairs that
    chance could explain are left out, which keeps this table small.  ``businesses``
    is the number of businesses with a review text.
    """
    judged = usual.filter(F.col("word").isNull()).select("business_id")
    used = usual.filter(F.col("word").isNotNull()).select("business_id", "word")
    users = used.groupBy("word").agg(F.count(F.lit(1)).alias("users"))
    named = claims.join(judged, "business_id")
    claimants = named.groupBy("category").agg(F.count(F.lit(1)).alias("claimants"))
    both = (named.join(used, "business_id").groupBy("word", "category").agg(F.count(F.lit(1)).alias("both"))
            .filter(F.col("both") >= LEAST_SHARED))
    usual_share = (F.col("users") - 1) / F.lit(float(max(businesses - 1, 1)))

    def evidence(own: int) -> Column:
        found, chance = F.col("both") - own, (F.col("claimants") - own) * usual_share
        beyond = found - chance >= LEAST_SIGMAS * F.sqrt(chance * (1 - usual_share))
        return F.when((found >= LEAST_SHARED) & beyond,
                      F.greatest(_steps((found + PRIOR) / (chance + PRIOR)), F.lit(0))).otherwise(0)

    return (both.join(users, "word").join(claimants, "category")
            .select("word", "category", evidence(0).alias("for_others"), evidence(1).alias("for_own"))
            .filter((F.col("for_others") > 0) | (F.col("for_own") > 0)))


def suggest_names(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Rank all advertised names for each business with a review text, best fit first.

    Returns ``business_id, category, advertised, rank, fit, reviews``: each name the
    business advertises, and the five best-ranked others.  Equal fits go by name.

    Most names have no evidence at a given business and keep their common order
    there, by number of businesses.  So only names with evidence, or advertised by
    the business itself, are scored: each leaves its place in the common order and enters at its own
    score.  Work grows with those names, not with businesses times names.
    """
    spark = reviews.sparkSession
    claims = materialize(spark, business_claims(businesses), "business_claims")
    usual = materialize(spark, usual_words(reviews, businesses), "usual_words")
    judged = usual.filter(F.col("word").isNull()).select("business_id", "reviews")
    total = judged.count()
    counts = claims.groupBy("category").agg(F.count(F.lit(1)).alias("claimants"))
    names = counts.withColumns({"common": _steps(F.col("claimants") + 1), "own": _steps(F.col("claimants"))})
    names = number_rows(names.withColumn("_down", -F.col("common")), ["_down", "category"], "place").drop("_down")

    # One row per business and name that has evidence there or is advertised there.
    evidence = materialize(spark, word_evidence(usual, claims, total), "word_evidence")
    found = (usual.join(evidence, "word").groupBy("business_id", "category")
             .agg(F.sum("for_others").alias("for_others"), F.sum("for_own").alias("for_own")))
    advertised = claims.join(judged.select("business_id"), "business_id").withColumn("advertised", F.lit(True))
    moved = (found.join(advertised, ["business_id", "category"], "full")
             .withColumn("advertised", F.coalesce("advertised", F.lit(False)))
             .filter(F.col("advertised") | (F.col("for_others") > 0)).join(names, "category"))
    score = F.when(F.col("advertised"), F.col("own") + F.coalesce("for_own", F.lit(0))).otherwise(
        F.col("common") + F.col("for_others"))
    moved = materialize(spark, moved.select("business_id", "category", "advertised", "common", "place",
                                            score.alias("score")), "scored_names")

    # How many names of the common order lie ahead of each score and name that occurs.
    spots = (moved.select("score", "category").distinct().withColumn("listed", F.lit(0))
             .unionByName(names.select(F.col("common").alias("score"), "category", F.lit(1).alias("listed"))))
    spots = spots.groupBy("score", "category").agg(F.sum("listed").alias("listed"))
    higher = spots.groupBy("score").agg(F.sum("listed").alias("n"))
    higher = higher.select("score", (F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")).alias("higher"))
    equal = F.sum("listed").over(Window.partitionBy("score").orderBy("category")) - F.col("listed")
    spots = (spots.withColumn("equal", equal).join(higher, "score")
             .select("score", "category", (F.col("higher") + F.col("equal")).alias("ahead")))

    # The first names of the common order, enough of them to hold five that have not moved.
    moves = moved.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    places = judged.join(moves, "business_id", "left").select(
        "business_id", F.explode(F.sequence(F.lit(1), F.coalesce("n", F.lit(0)) + SUGGESTED)).alias("place"))
    stayed = (places.join(names, "place").join(moved, ["business_id", "category"], "left_anti")
              .select("business_id", "category", F.lit(False).alias("advertised"), F.col("common").alias("score"),
                      (F.col("place") - 1).alias("ahead"), F.lit(0).alias("change")))
    entered = moved.join(spots, ["score", "category"]).select(
        "business_id", "category", "advertised", "score", "ahead", F.lit(1).alias("change"))
    left = moved.select("business_id", "category", "advertised", F.col("common").alias("score"),
                        F.lit(None).cast("long").alias("ahead"), F.lit(-1).alias("change"))
    order = Window.partitionBy("business_id").orderBy(F.desc("score"), "category", F.desc("change"))
    changes = F.coalesce(F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = (entered.unionByName(stayed).unionByName(left)
              .withColumn("rank", (F.col("ahead") + changes + 1).cast("int")).filter(F.col("ahead").isNotNull()))
    turn = F.row_number().over(Window.partitionBy("business_id", "advertised").orderBy("rank"))
    odds = F.exp(F.col("score") / STEPS)
    return (ranked.withColumn("turn", turn).filter(F.col("advertised") | (F.col("turn") <= SUGGESTED))
            .join(judged, "business_id")
            .select("business_id", "category", "advertised", "rank", (odds / (odds + total)).alias("fit"), "reviews"))


def description_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names each business advertises, and five it might, ranked by how well they fit its reviews."""
    t = Tables(spark, data_dir)
    return suggest_names(t.reviews, t.businesses)
