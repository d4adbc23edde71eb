"""Word overlap between reviews and their businesses' category descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..constants import OVERLAP_THRESHOLD
from ..functions.text import category_names, word_set
from ..operators.dedup import distinct_by_key
from ..sources.tables import Tables

QUANTILES = (0.5, 0.75, 0.9, 0.95, 0.99)
BANDS_PER_UNIT = 20


def overlap_pairs(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Distinct reviews with text, joined to every business row with categories:
    ``review_id, business_id, categories, text_words, category_words,
    shared_words, shared, jaccard``."""
    r = distinct_by_key(reviews.select("review_id", "business_id", "text")
                        .filter(F.col("text").isNotNull() & F.col("business_id").isNotNull()),
                        "review_id")
    b = (businesses.filter(F.col("categories").isNotNull())
         .select("business_id", "categories", word_set("categories").alias("_cw")))
    j = r.join(b, "business_id").withColumn("_tw", word_set("text"))
    shared = F.array_sort(F.array_intersect("_tw", "_cw"))
    j = j.select("review_id", "business_id", "categories",
                 F.size("_tw").alias("text_words"), F.size("_cw").alias("category_words"),
                 shared.alias("shared_words"))
    j = j.withColumn("shared", F.size("shared_words"))
    union = F.col("text_words") + F.col("category_words") - F.col("shared")
    return j.withColumn("jaccard", F.when(union > 0, F.col("shared").cast("double") / union))


def overlap_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jaccard overlap of every review with each listing of its business."""
    t = Tables(spark, data_dir)
    return overlap_pairs(t.reviews, t.businesses).drop("shared")


def overlap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched pairs per overlap band of width 0.05, with those passing the cut.

    The band index is integer arithmetic on the word counts, so a Jaccard of
    exactly k/20 always lands in band k/20.
    """
    t = Tables(spark, data_dir)
    p = overlap_pairs(t.reviews, t.businesses)
    union = F.col("text_words") + F.col("category_words") - F.col("shared")
    band_index = F.when(union > 0, F.expr(
        f"(shared * {BANDS_PER_UNIT}) div (text_words + category_words - shared)"))
    return (p.withColumn("band", band_index / F.lit(float(BANDS_PER_UNIT)))
             .groupBy("band")
             .agg(F.count(F.lit(1)).alias("pairs"),
                  F.count(F.when(F.col("jaccard") > OVERLAP_THRESHOLD, 1)).alias("passing")))


def overlap_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category name: matched pairs, mean overlap and the share passing the cut.

    Shows which kinds of business descriptions reviews echo, and so where the
    labelling threshold keeps or starves pairs.  Names are trimmed, non-empty
    and counted once per pair.
    """
    t = Tables(spark, data_dir)
    p = overlap_pairs(t.reviews, t.businesses).filter(F.col("jaccard").isNotNull())
    named = p.select("jaccard", F.explode(category_names("categories")).alias("category"))
    out = named.groupBy("category").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("jaccard").alias("mean_jaccard"),
        F.count(F.when(F.col("jaccard") > OVERLAP_THRESHOLD, 1)).alias("passing"))
    return out.withColumn("passing_share", F.col("passing") / F.col("pairs"))


def approx_overlap_quantiles(spark: SparkSession, data_dir: str,
                             quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the non-null Jaccard values, with the exact count.

    ``percentile_approx`` merges fixed-size sketches per partition, so the cost
    does not grow with the number of pairs; rank error is at most 1/accuracy.
    """
    t = Tables(spark, data_dir)
    p = overlap_pairs(t.reviews, t.businesses).filter(F.col("jaccard").isNotNull())
    agg = p.agg(F.percentile_approx("jaccard", list(quantiles), accuracy).alias("v"),
                F.count(F.lit(1)).alias("pairs"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return (agg.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("value"))).alias("z"), "pairs")
               .select(F.col("z.q").alias("q"), F.col("z.value").alias("value"), "pairs"))


_PAIRS_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM reviews WHERE text IS NOT NULL),
p AS (
  SELECT r.review_id, r.business_id, b.categories,
         list_distinct(regexp_extract_all(lower(regexp_replace(replace(r.text, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '[\p{L}\p{N}_]+')) AS tw,
         list_distinct(regexp_extract_all(lower(regexp_replace(replace(b.categories, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '[\p{L}\p{N}_]+')) AS cw
  FROM r JOIN businesses b ON r.business_id = b.business_id
  WHERE b.categories IS NOT NULL
),
s AS (
  SELECT review_id, business_id, categories, len(tw)::INTEGER AS text_words,
         len(cw)::INTEGER AS category_words,
         list_sort(list_intersect(tw, cw)) AS shared_words,
         len(list_intersect(tw, cw)) AS shared
  FROM p
)
"""

# Overlap scores in DuckDB SQL over views named after the tables.
OVERLAP_SCORES_SQL = _PAIRS_SQL + r"""
SELECT review_id, business_id, categories, text_words, category_words, shared_words,
       shared * 1.0 / nullif(text_words + category_words - shared, 0) AS jaccard
FROM s
"""

# Overlap histogram in DuckDB SQL over views named after the tables.
OVERLAP_HISTOGRAM_SQL = _PAIRS_SQL + r"""
SELECT (shared * 20) // nullif(text_words + category_words - shared, 0) / 20.0 AS band,
       count(*) AS pairs,
       count(*) FILTER (WHERE shared * 1.0 / nullif(text_words + category_words - shared, 0) > 0.05)
         AS passing
FROM s GROUP BY 1
"""

# Overlap per category name, in DuckDB SQL over views named after the tables.
OVERLAP_BY_CATEGORY_SQL = _PAIRS_SQL + r""",
j AS (
  SELECT row_number() OVER () AS pid, categories,
         shared * 1.0 / nullif(text_words + category_words - shared, 0) AS jaccard
  FROM s
),
raw AS (SELECT pid, jaccard, unnest(string_split(categories, ',')) AS raw FROM j WHERE jaccard IS NOT NULL),
named AS (SELECT DISTINCT pid, jaccard, trim(raw, ' 	
') AS category FROM raw
          WHERE trim(raw, ' 	
') <> '')
SELECT category, count(*) AS pairs, avg(jaccard) AS mean_jaccard,
       count(*) FILTER (WHERE jaccard > 0.05) AS passing,
       count(*) FILTER (WHERE jaccard > 0.05) * 1.0 / count(*) AS passing_share
FROM named GROUP BY category
"""
