"""What businesses claim in their descriptions, and whether their reviews mention it.

A claim is one category name in a business's description.  A review mentions it
when the two share a word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import category_names, word_set
from ..operators.aggregates import ratio
from ..sources.tables import Tables
from ..workspace import materialize


def business_claims(businesses: DataFrame) -> DataFrame:
    """``(business_id, category)``: every name a business advertises, once over all its listings."""
    return businesses.select("business_id", F.explode(category_names("categories")).alias("category")).distinct()


def claim_support(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per claim: the business's reviews, those mentioning it, and their share.

    A business's claims are stored as one row, so a review meets all of them in one
    join, and only the claims it mentions become rows.  The stored table's size tells
    Spark whether to broadcast it, which saves shuffling the texts.  Texts are compared before
    repeated reviews are removed: what is shuffled afterwards is an id and the names
    found.  That shuffle goes by review, which leaves adaptive execution free to
    split the join of a business with a large part of all reviews.
    """
    claims = business_claims(businesses)
    listed = (claims.groupBy("business_id")
              .agg(F.collect_list(F.struct("category", word_set("category").alias("words"))).alias("claims"))
              .withColumn("claim_words", F.array_distinct(F.flatten("claims.words"))))
    listed = materialize(reviews.sparkSession, listed, "business_claims")
    texts = reviews.select("review_id", "business_id", "text").filter(F.col("text").isNotNull())
    shared = texts.join(listed, "business_id").select(
        "review_id", "business_id", "claims", F.array_intersect("claim_words", word_set("text")).alias("shared"))
    mentioned = F.transform(F.filter("claims", lambda c: F.arrays_overlap(c["words"], F.col("shared"))),
                            lambda c: c["category"])
    judged = shared.select("review_id", "business_id", F.array_sort(mentioned).alias("mentioned"))
    judged = judged.repartition("review_id").distinct()
    # Each review gives one row without a name, which counts the review itself.
    counted = (judged.select("business_id", F.explode(F.concat(
                   F.array(F.lit(None).cast("string")), F.col("mentioned"))).alias("category"))
               .groupBy("business_id", "category").agg(F.count(F.lit(1)).alias("n")))
    totals = counted.filter(F.col("category").isNull()).select("business_id", F.col("n").alias("reviews"))
    mentions = counted.filter(F.col("category").isNotNull()).withColumnRenamed("n", "mentions")
    none = F.lit(0).cast("long")
    out = (claims.join(totals, "business_id", "left").join(mentions, ["business_id", "category"], "left")
           .withColumns({"reviews": F.coalesce("reviews", none), "mentions": F.coalesce("mentions", none)}))
    return out.select("business_id", "category", "reviews", "mentions", ratio("mentions", "reviews").alias("share"))


def description_claim_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many reviews of each business mention each category it advertises."""
    t = Tables(spark, data_dir)
    return claim_support(t.reviews, t.businesses)


# Reviews and mentions per claim, in DuckDB SQL over views named after the tables.
DESCRIPTION_CLAIM_SUPPORT_SQL = r"""
WITH raw AS (
  SELECT business_id, unnest(string_split(categories, ',')) AS name FROM businesses WHERE categories IS NOT NULL
), claims AS (
  SELECT DISTINCT business_id, trim(name, ' ' || chr(9) || chr(10) || chr(13)) AS category FROM raw
  WHERE trim(name, ' ' || chr(9) || chr(10) || chr(13)) <> ''
), c AS (
  SELECT *, regexp_extract_all(lower(category), '[\p{L}\p{N}_]+') AS cw FROM claims
), r AS (
  SELECT DISTINCT review_id, business_id,
         regexp_extract_all(lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '[\p{L}\p{N}_]+') AS tw
  FROM reviews WHERE text IS NOT NULL
)
SELECT c.business_id, c.category, count(r.review_id) AS reviews,
       count(r.review_id) FILTER (WHERE list_has_any(tw, cw)) AS mentions,
       count(r.review_id) FILTER (WHERE list_has_any(tw, cw)) / nullif(count(r.review_id), 0)::DOUBLE AS share
FROM c LEFT JOIN r USING (business_id) GROUP BY 1, 2
"""
