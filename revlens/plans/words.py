"""Word statistics over the review base and business categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import category_names, word_set, words
from ..operators.dedup import distinct_by_key
from ..sources.tables import Tables


def _texts(reviews: DataFrame, *cols: str) -> DataFrame:
    r = reviews.select("review_id", *cols, "text").filter(F.col("text").isNotNull())
    return distinct_by_key(r, "review_id")


def review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised words of every review, in order, repeats kept."""
    r = _texts(Tables(spark, data_dir).reviews)
    return r.select("review_id", words("text").alias("words"))


def top_words(reviews: DataFrame, k: int = 300) -> DataFrame:
    """The ``k`` most frequent words with occurrences and reviews containing them.

    Each review yields its words and, marked apart, its distinct words, so one
    aggregation with map-side sums gives both counts and no (review, word) pair
    is shuffled; the top-k is taken per partition before the final merge.
    """
    split = _texts(reviews).select(words("text").alias("words"))
    marked = split.select(F.explode(F.concat(
        F.transform("words", lambda w: F.struct(w.alias("word"), F.lit(1).alias("n"), F.lit(0).alias("first"))),
        F.transform(F.array_distinct("words"), lambda w: F.struct(
            w.alias("word"), F.lit(0).alias("n"), F.lit(1).alias("first"))))).alias("w")).select("w.*")
    per_word = marked.groupBy("word").agg(F.sum("n").alias("occurrences"), F.sum("first").alias("reviews"))
    top = per_word.orderBy(F.desc("occurrences"), F.asc("word")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("occurrences"), F.asc("word")))
    return top.select(rank.cast("int").alias("rank"), "word", "occurrences", "reviews")


def top_review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 300 most frequent normalised words across all reviews."""
    return top_words(Tables(spark, data_dir).reviews, 300)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses and reviews carrying each category name.

    Reviews are counted per business first (one row per business), so the
    review table is never exploded by category.
    """
    t = Tables(spark, data_dir)
    named = (t.businesses.filter(F.col("categories").isNotNull())
             .select("business_id", F.explode(category_names("categories")).alias("category"))
             .distinct())
    per_business = (t.reviews.select("review_id", "business_id")
                    .filter(F.col("business_id").isNotNull())
                    .groupBy("business_id").agg(F.countDistinct("review_id").alias("n")))
    j = named.join(per_business, "business_id", "left")
    return j.groupBy("category").agg(F.count(F.lit(1)).alias("businesses"),
                                     F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("reviews"))


def approx_distinct_words_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct review words per business, and its number of reviews.

    Counted exactly in two map-side-combined aggregations: distinct
    (business, word) pairs, hashed on both so a business holding a third of
    all reviews spreads over every task, then one count per business.  A
    fixed-size sketch per business (``approx_count_distinct``) would emit a
    multi-kilobyte buffer for every business present in every task, which
    costs more than the pairs themselves when businesses are many and small,
    so the exact count is also the cheaper one at scale.
    """
    t = Tables(spark, data_dir)
    r = _texts(t.reviews.filter(F.col("business_id").isNotNull()), "business_id")
    reviews = r.groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews"))
    pairs = (r.select("business_id", F.explode(word_set("text")).alias("word"))
             .distinct()
             .groupBy("business_id").agg(F.count(F.lit(1)).alias("distinct_words")))
    out = reviews.join(pairs, "business_id", "left")
    return out.select("business_id", "reviews",
                      F.coalesce("distinct_words", F.lit(0)).cast("long").alias("distinct_words"))


_WORDS_CTE = r"""
WITH r AS (SELECT DISTINCT review_id, business_id, text FROM reviews WHERE text IS NOT NULL),
w AS (SELECT review_id, business_id,
             unnest(regexp_extract_all(lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '[\p{L}\p{N}_]+')) AS word FROM r)
"""

# Normalised words per review, in DuckDB SQL over views named after the tables.
REVIEW_WORDS_SQL = r"""
SELECT review_id, regexp_extract_all(lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '[\p{L}\p{N}_]+') AS words
FROM (SELECT DISTINCT review_id, text FROM reviews WHERE text IS NOT NULL)
"""

# The 300 most frequent review words, in DuckDB SQL.
TOP_REVIEW_WORDS_SQL = _WORDS_CTE + """
SELECT (row_number() OVER (ORDER BY count(*) DESC, word))::INT AS rank, word,
       count(*) AS occurrences, count(DISTINCT review_id) AS reviews
FROM w GROUP BY word ORDER BY count(*) DESC, word LIMIT 300
"""

# Category names with business and review counts, in DuckDB SQL.
CATEGORY_COUNTS_SQL = """
WITH raw AS (SELECT business_id, unnest(string_split(categories, ',')) AS raw
             FROM businesses WHERE categories IS NOT NULL),
named AS (SELECT DISTINCT business_id, trim(raw, ' \t\n\r') AS category FROM raw
          WHERE trim(raw, ' \t\n\r') <> '')
SELECT category, count(DISTINCT n.business_id) AS businesses,
       count(DISTINCT r.review_id) AS reviews
FROM named n LEFT JOIN reviews r ON r.business_id = n.business_id
GROUP BY category
"""
