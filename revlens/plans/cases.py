"""Evidence behind verdicts: the reviews that speak against a description, and the words behind a verdict."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..constants import AD_VERDICTS, SARCASM_CLASSES
from ..functions.decisions import ad_verdict, sarcasm_verdict
from ..functions.text import word_set
from ..models.bundle import Bundle
from ..models.scoring import score
from ..operators.dedup import distinct_by_key
from ..sources.requests import distinct_requests
from ..sources.tables import Tables
from ..streaming.scoring import score_requests
from ..workspace import materialize
from .backfill import ad_pair_backfill
from .training import trained_bundle

REVIEWS_PER_CASE = 5
WORDS_PER_VERDICT = 3

_WORD = r"\p{L}\p{N}_"
# Marks and control characters are dropped before texts are encoded, so they join what they separate.
_ENCODED_WORD = rf"[{_WORD}][{_WORD}\p{{M}}[\p{{C}}&&[^\t\n\r]]]*"


def strongest_reviews(scores: DataFrame, per_business: int = REVIEWS_PER_CASE) -> DataFrame:
    """The lowest-scoring reviews of each business among flagged (review, listing) scores.

    Returns ``business_id, rank, review_id, categories, score, flagged``, where
    ``flagged`` counts the business's distinct reviews.  A review scored against
    several listings counts with its lowest score.  Spark keeps only the first few
    rows of a business in each task before it ranks them, so a business with many
    flagged reviews stays small.
    """
    lowest = scores.groupBy("business_id", "review_id").agg(F.min(F.struct("score", "categories")).alias("least"))
    lowest = materialize(scores.sparkSession, lowest.select("business_id", "review_id", "least.*"), "flagged_reviews")
    order = Window.partitionBy("business_id").orderBy("score", "review_id")
    first = lowest.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= per_business)
    flagged = lowest.groupBy("business_id").agg(F.count(F.lit(1)).alias("flagged"))
    return first.join(flagged, "business_id").select(
        "business_id", "rank", "review_id", "categories", "score", "flagged")


def false_ad_case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five reviews that speak most strongly against each suspected business's description.

    Reviews the sarcasm bundle flags are marked, since their words may mean the
    opposite; only the reviews of a case are judged for that.
    """
    flagged = ad_pair_backfill(spark, data_dir).filter(F.col("predict_label") == AD_VERDICTS[0])
    cases = strongest_reviews(flagged.select("business_id", "review_id", "score", "categories"))
    texts = distinct_by_key(Tables(spark, data_dir).reviews.select("review_id", "text", "review_stars")
                            .filter(F.col("text").isNotNull()), "review_id")
    found = cases.join(texts, "review_id").withColumn("_lower", F.lower("text"))
    judged = score(found, trained_bundle(spark, data_dir, "sarcasm"), review="_lower", out="_p")
    return judged.select("business_id", "rank", "review_id", "categories", "score", "text", "review_stars",
                         F.coalesce(sarcasm_verdict("_p") == SARCASM_CLASSES[1], F.lit(False)).alias("sarcastic"),
                         "flagged")


def _suspicion(task: str, p1: Column) -> Column:
    """Probability of the verdict that is reported: sarcasm, or false advertising."""
    return p1 if task == "sarcasm" else 1 - p1


def explain_verdicts(scored: DataFrame, bundle: Bundle, words: int = WORDS_PER_VERDICT) -> DataFrame:
    """The words of each flagged request's review without which it would look less suspicious.

    ``scored`` are results of ``score_requests`` for the bundle's task.  Every word
    is deleted in turn and the rest scored again: ``effect`` is how far suspicion
    falls, and ``decisive`` whether the verdict changes.  An encoded text holds at
    most ``seq_len`` words, so words found only after that many have no effect and
    are not scored; a long review costs no more tries than a short one.
    """
    task = bundle.task
    verdict, reported = ((sarcasm_verdict, SARCASM_CLASSES[1]) if task == "sarcasm" else (ad_verdict, AD_VERDICTS[0]))
    flagged = scored.filter(F.col("predict_label") == reported).select(
        "request_id", "endpoint", _suspicion(task, F.col("p1")).alias("suspicion"),
        F.lower("review").alias("text"), F.lower("description").alias("about"))
    near = word_set(F.concat_ws(" ", F.slice(
        F.regexp_extract_all("text", F.lit(_ENCODED_WORD), 0), 1, bundle.seq_len)))
    flagged = materialize(scored.sparkSession, flagged.withColumn("near", near).withColumn(
        "far", F.slice(F.array_sort(F.array_except(word_set("text"), "near")), 1, words)), "flagged_requests")
    key = ["request_id", "endpoint", "suspicion"]
    tried = flagged.select(*key, "text", "about", F.explode("near").alias("word"))
    alone = F.concat(F.lit(f"(?<![{_WORD}])"), F.col("word"), F.lit(f"(?![{_WORD}])"))
    tried = tried.withColumn("text", F.regexp_replace("text", alone, F.lit("")))
    again = score(tried, bundle, review="text", description="about" if task == "ad" else None)
    effects = again.select(*key, "word", (F.col("suspicion") - _suspicion(task, F.col("p1"))).alias("effect"),
                           (verdict("p1") != reported).alias("decisive"))
    without = flagged.select(*key, F.explode("far").alias("word"), F.lit(0.0).alias("effect"),
                             F.lit(False).alias("decisive"))
    order = Window.partitionBy("request_id").orderBy(F.desc("effect"), "word")
    ranked = effects.unionByName(without).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= words).select(
        "request_id", "endpoint", "rank", "word", "suspicion", "effect", "decisive")


def verdict_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three words that carried each Sarcasm or False_Advertisement verdict of the service."""
    requests = distinct_requests(Tables(spark, data_dir).score_requests)
    parts = []
    for task in ("sarcasm", "ad"):
        bundle = trained_bundle(spark, data_dir, task)
        parts.append(explain_verdicts(score_requests(requests, bundle, task), bundle))
    return parts[0].unionByName(parts[1])
