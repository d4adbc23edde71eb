"""Scoring the stored review base with the trained bundles, and reports on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..constants import AD_VERDICTS, SARCASM_CLASSES
from ..functions.decisions import ad_verdict, sarcasm_verdict
from ..functions.text import category_names
from ..models.scoring import score
from ..operators.aggregates import count_if, ratio
from ..operators.dedup import distinct_by_key
from ..sources.tables import Tables
from ..workspace import materialize
from .encoding import review_category_rows
from .training import trained_bundle


def sarcasm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sarcasm probability and verdict of every distinct review with text."""
    bundle = trained_bundle(spark, data_dir, "sarcasm")
    r = distinct_by_key(Tables(spark, data_dir).reviews.select("review_id", "business_id", "text")
                        .filter(F.col("text").isNotNull()), "review_id")
    scored = score(r.withColumn("review", F.lower("text")), bundle)
    return scored.select("review_id", "business_id", F.col("p1").alias("p_sarcasm"),
                         sarcasm_verdict("p1").alias("predict_label"))


def sarcasm_by_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of reviews flagged sarcastic, and mean sarcasm probability, per star rating.

    Sarcastic praise and sarcastic complaints sit at opposite ends of the
    scale, so this shows where the model finds sarcasm in the review base.
    """
    bundle = trained_bundle(spark, data_dir, "sarcasm")
    r = distinct_by_key(Tables(spark, data_dir).reviews.select("review_id", "review_stars", "text")
                        .filter(F.col("text").isNotNull()), "review_id")
    scored = score(r.withColumn("review", F.lower("text")), bundle)
    out = scored.groupBy("review_stars").agg(
        F.count(F.lit(1)).alias("reviews"),
        count_if(sarcasm_verdict("p1") == SARCASM_CLASSES[1]).alias("sarcastic"),
        F.avg("p1").alias("mean_p_sarcasm"))
    return out.select("review_stars", "reviews", "sarcastic", ratio("sarcastic", "reviews").alias("share"),
                      "mean_p_sarcasm")


def review_sarcasm_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and store every review with the sarcasm bundle."""
    return materialize(spark, sarcasm_scores(spark, data_dir), "review_sarcasm_backfill")


def ad_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad score and verdict of every review against each listing of its business."""
    bundle = trained_bundle(spark, data_dir, "ad")
    t = Tables(spark, data_dir)
    rows = review_category_rows(t.reviews, t.businesses)
    rows = rows.withColumn("review", F.lower("text")).withColumn("description", F.lower("categories"))
    scored = score(rows, bundle, description="description")
    return scored.select("review_id", "business_id", "categories", F.col("p1").alias("score"),
                         ad_verdict("p1").alias("predict_label"))


def ad_pair_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and store every review-description pair with the ad bundle."""
    return materialize(spark, ad_scores(spark, data_dir), "ad_pair_backfill")


def sarcasm_share_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each business's reviews flagged as sarcastic."""
    s = sarcasm_scores(spark, data_dir).filter(F.col("business_id").isNotNull())
    out = s.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        count_if(F.col("predict_label") == SARCASM_CLASSES[1]).alias("sarcastic"))
    return out.withColumn("share", ratio("sarcastic", "reviews"))


def false_ad_share_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses whose reviews most often suggest a false or exaggerated description.

    Scored rows, which are small, are shuffled by review before they are counted.  That
    leaves adaptive execution free to split the join, and so the scoring, of a business
    with a large part of all reviews.
    """
    s = ad_scores(spark, data_dir).drop("categories").repartition("review_id")
    out = s.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        count_if(F.col("predict_label") == AD_VERDICTS[0]).alias("false_ads"),
        F.avg("score").alias("mean_score"))
    return out.select("business_id", "pairs", "false_ads", ratio("false_ads", "pairs").alias("share"),
                      "mean_score")


def ad_verdict_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of false-advertising verdicts per category name."""
    s = ad_scores(spark, data_dir)
    named = s.select("predict_label", F.explode(category_names("categories")).alias("category"))
    out = named.groupBy("category").agg(
        F.count(F.lit(1)).alias("pairs"),
        count_if(F.col("predict_label") == AD_VERDICTS[0]).alias("false_ads"))
    return out.withColumn("share", ratio("false_ads", "pairs"))


def log_rescore_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many logged verdicts the current bundles would change."""
    t = Tables(spark, data_dir)
    s_bundle = trained_bundle(spark, data_dir, "sarcasm")
    a_bundle = trained_bundle(spark, data_dir, "ad")
    s = score(t.sarcasm_log.select(F.col("predict_label").alias("logged_label"),
                                   F.lower("review").alias("review")), s_bundle)
    s = s.select(F.lit("sarcasm").alias("log"), "logged_label", sarcasm_verdict("p1").alias("new_label"))
    a = score(t.ad_log.select(F.col("predict_label").alias("logged_label"),
                              F.lower("review").alias("review"),
                              F.lower("description").alias("description")), a_bundle,
              description="description")
    a = a.select(F.lit("ad").alias("log"), "logged_label", ad_verdict("p1").alias("new_label"))
    return s.unionByName(a).groupBy("log", "logged_label", "new_label").agg(F.count(F.lit(1)).alias("rows"))
