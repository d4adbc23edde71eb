"""The ad-task training set: reviews matched to their business descriptions.

A review is labelled when its words overlap its business's category words
(Jaccard strictly above 0.05); the label compares the review's stars with
its business's and its author's average.  Join, filter and label form one
Catalyst plan with no Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..constants import OVERLAP_THRESHOLD
from ..functions.labels import weak_label
from ..functions.text import jaccard_of_sets, word_set
from ..operators.filters import REQUIRED_FOR_LABEL, filter_overlap, require_columns, select_pairs
from ..operators.joins import with_business, with_user
from ..sources.csv import read_csv, write_csv
from ..sources.tables import Tables
from ..workspace import new_run_dir

_CAT_WORDS = "_category_words"


def build_labelled_pairs(reviews: DataFrame, businesses: DataFrame, users: DataFrame,
                         threshold: float = OVERLAP_THRESHOLD,
                         keep: Sequence[str] = ()) -> DataFrame:
    """``(text, categories, label)`` for every complete joined review whose overlap
    with its business's categories exceeds ``threshold``; repeats are kept.

    ``keep`` names extra review or business columns to carry (e.g. ``business_id``).
    Category words are computed once per business row, before the join, so a
    hot business is tokenized once rather than once per review.
    """
    review_cols = {"business_id", "user_id", "text", "review_stars"}
    r = reviews.select(*sorted(review_cols | {k for k in keep if k in reviews.columns}))
    b_extra = [k for k in keep if k in businesses.columns and k not in review_cols]
    b = businesses.select("business_id", "categories", "business_stars", *b_extra,
                          word_set("categories").alias(_CAT_WORDS))
    u = users.select("user_id", "average_stars")

    joined = with_business(r, b)
    complete = require_columns(joined, [c for c in REQUIRED_FOR_LABEL if c != "average_stars"])
    overlapping = filter_overlap(complete, "text", _CAT_WORDS, threshold, b_is_word_set=True)
    labelled = require_columns(with_user(overlapping, u), ["average_stars"])
    return select_pairs(labelled.withColumn("label", weak_label()), keep)


PAIRS_SCHEMA = T.StructType([T.StructField("text", T.StringType()),
                             T.StructField("categories", T.StringType()),
                             T.StructField("label", T.StringType())])


def write_labelled_pairs(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Build the labelled pairs of ``data_dir``, write them as a headed CSV folder at
    ``path`` (failing if it exists) and return the folder read back."""
    t = Tables(spark, data_dir)
    write_csv(build_labelled_pairs(t.reviews, t.businesses, t.users), path)
    return read_csv(spark, path, PAIRS_SCHEMA)


def labelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled ad-task pairs of the tables in ``data_dir``, as written to CSV."""
    return write_labelled_pairs(spark, data_dir, new_run_dir(spark, "labelled_pairs") + "/pairs")


# The same labelled pairs in DuckDB SQL over views named after the tables, used
# as an independent check of the Spark plan.
LABELLED_PAIRS_CTE = r"""
WITH joined AS (
  SELECT r.text, b.categories, r.review_stars, b.business_stars, u.average_stars, r.user_id, r.review_date,
         list_distinct(regexp_extract_all(lower(regexp_replace(replace(r.text, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '[\p{L}\p{N}_]+')) AS tw,
         list_distinct(regexp_extract_all(lower(regexp_replace(replace(b.categories, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '[\p{L}\p{N}_]+')) AS cw
  FROM reviews r
  LEFT JOIN businesses b ON r.business_id = b.business_id
  LEFT JOIN users u ON r.user_id = u.user_id
  WHERE r.text IS NOT NULL AND b.categories IS NOT NULL AND r.user_id IS NOT NULL
    AND r.business_id IS NOT NULL AND r.review_stars IS NOT NULL
    AND b.business_stars IS NOT NULL AND u.average_stars IS NOT NULL
), labelled AS (
  SELECT *, CASE WHEN review_stars > business_stars THEN 'True_Sampling'
                 WHEN review_stars < average_stars THEN 'Hard_Negative_Sampling'
                 ELSE 'Soft_Negative_Sampling' END AS label
  FROM joined
  WHERE len(list_intersect(tw, cw)) * 1.0
        / nullif(len(tw) + len(cw) - len(list_intersect(tw, cw)), 0) > 0.05
)
"""

LABELLED_PAIRS_SQL = LABELLED_PAIRS_CTE + "SELECT text, categories, label FROM labelled"


SWEEP_THRESHOLDS = (0.0, 0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3)


def overlap_threshold_sweep(spark: SparkSession, data_dir: str,
                            thresholds: Sequence[float] = SWEEP_THRESHOLDS) -> DataFrame:
    """How many pairs of each weak label each candidate overlap cut would keep.

    The complete joined rows are scored once; every threshold is a
    conditional count in the same aggregation, so the sweep costs one pass.
    """
    from pyspark.sql import functions as F

    t = Tables(spark, data_dir)
    r = t.reviews.select("business_id", "user_id", "text", "review_stars")
    b = t.businesses.select("business_id", "categories", "business_stars",
                            word_set("categories").alias(_CAT_WORDS))
    u = t.users.select("user_id", "average_stars")
    complete = require_columns(with_user(with_business(r, b), u), REQUIRED_FOR_LABEL)
    scored = complete.select(weak_label().alias("label"),
                             jaccard_of_sets(word_set("text"), _CAT_WORDS).alias("jaccard"))
    aggs = [F.count(F.when(F.col("jaccard") > th, 1)).alias(f"t{i}") for i, th in enumerate(thresholds)]
    wide = scored.groupBy("label").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(float(th)).alias("threshold"), F.col(f"t{i}").alias("pairs"))
                     for i, th in enumerate(thresholds)])
    return wide.select("label", F.explode(rows).alias("s")).select("s.threshold", "label", "s.pairs")


# Pairs kept per label at each candidate cut, in DuckDB SQL over views named after the tables.
OVERLAP_THRESHOLD_SWEEP_SQL = r"""
WITH joined AS (
  SELECT r.review_stars, b.business_stars, u.average_stars,
         list_distinct(regexp_extract_all(lower(regexp_replace(replace(r.text, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '[\p{L}\p{N}_]+')) AS tw,
         list_distinct(regexp_extract_all(lower(regexp_replace(replace(b.categories, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '[\p{L}\p{N}_]+')) AS cw
  FROM reviews r JOIN businesses b ON r.business_id = b.business_id
  JOIN users u ON r.user_id = u.user_id
  WHERE r.text IS NOT NULL AND b.categories IS NOT NULL AND r.review_stars IS NOT NULL
    AND b.business_stars IS NOT NULL AND u.average_stars IS NOT NULL
), s AS (
  SELECT CASE WHEN review_stars > business_stars THEN 'True_Sampling'
              WHEN review_stars < average_stars THEN 'Hard_Negative_Sampling'
              ELSE 'Soft_Negative_Sampling' END AS label,
         len(list_intersect(tw, cw)) * 1.0
           / nullif(len(tw) + len(cw) - len(list_intersect(tw, cw)), 0) AS jaccard
  FROM joined
), th AS (SELECT unnest([0.0, 0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3])::DOUBLE AS threshold)
SELECT threshold, label, count(*) FILTER (WHERE jaccard > threshold) AS pairs
FROM th, (SELECT DISTINCT label FROM s) l LEFT JOIN s USING (label)
GROUP BY threshold, label
"""
