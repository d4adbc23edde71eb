"""Data-quality reports on the raw tables: what the labelling filters and
joins drop, re-sent copies, orphans, relisted businesses and corpus nulls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregates import count_if, ratio, unpivot_counts
from ..operators.dedup import distinct_by_key
from ..operators.filters import REQUIRED_FOR_LABEL
from ..operators.joins import with_business, with_user
from ..sources.tables import Tables
from ..workspace import materialize
from .label_reports import constant_baseline


def null_report(df: DataFrame, cols: Sequence[str], total_name: str, total_is_any: bool) -> DataFrame:
    """One row per column: rows where it is null and rows where it is the only
    null among ``cols``; plus a summary row named ``total_name``.

    With ``total_is_any`` the summary holds (rows with any null, all rows);
    otherwise (all rows, rows with no null).  One pass, one aggregate row.
    """
    nulls = [F.col(c).isNull().cast("int") for c in cols]
    n_null = sum(nulls[1:], nulls[0])
    aggs = []
    for c, isnull in zip(cols, nulls):
        aggs += [count_if(isnull == 1).alias(f"{c}__null_rows"),
                 count_if((isnull == 1) & (n_null == 1)).alias(f"{c}__only_reason")]
    if total_is_any:
        aggs += [count_if(n_null > 0).alias(f"{total_name}__null_rows"),
                 F.count(F.lit(1)).alias(f"{total_name}__only_reason")]
    else:
        aggs += [F.count(F.lit(1)).alias(f"{total_name}__null_rows"),
                 count_if(n_null == 0).alias(f"{total_name}__only_reason")]
    wide = df.agg(*aggs)
    return unpivot_counts(wide, [*cols, total_name], ["null_rows", "only_reason"])


def null_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many joined review rows each required labelling column removes."""
    t = Tables(spark, data_dir)
    r = t.reviews.select("business_id", "user_id", "text", "review_stars")
    b = t.businesses.select("business_id", "categories", "business_stars")
    u = t.users.select("user_id", "average_stars")
    joined = with_user(with_business(r, b), u)
    return null_report(joined, REQUIRED_FOR_LABEL, "all", total_is_any=False)


def comment_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many corpus rows the drop-any-null step removes, and which columns cause it."""
    comments = Tables(spark, data_dir).forum_comments
    return null_report(comments, comments.columns, "any", total_is_any=True)


def review_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per review_id, written as a table; re-sent copies are identical,
    so any copy is kept."""
    return materialize(spark, distinct_by_key(Tables(spark, data_dir).reviews, "review_id"), "review_dedup")


def find_orphans(reviews: DataFrame, businesses: DataFrame, users: DataFrame) -> DataFrame:
    """Reviews whose non-null business_id or user_id matches no row of the business or user table.

    Each check is a left join against the distinct key set, which Spark
    broadcasts when small and otherwise shuffles once by key.
    """
    r = distinct_by_key(reviews.select("review_id", "business_id", "user_id"), "review_id")
    bk = businesses.select("business_id").distinct().withColumn("_b", F.lit(True))
    uk = users.select("user_id").distinct().withColumn("_u", F.lit(True))
    j = r.join(bk, "business_id", "left").join(uk, "user_id", "left")
    j = j.select("review_id", "business_id", "user_id",
                 (F.col("business_id").isNotNull() & F.col("_b").isNull()).alias("missing_business"),
                 (F.col("user_id").isNotNull() & F.col("_u").isNull()).alias("missing_user"))
    return j.filter(F.col("missing_business") | F.col("missing_user"))


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews pointing to a business or user missing from the business or user tables."""
    t = Tables(spark, data_dir)
    return find_orphans(t.reviews, t.businesses, t.users)


def duplicate_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relisted business ids and the extra rows they add to a reviews join."""
    t = Tables(spark, data_dir)
    dups = (t.businesses.groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.countDistinct("business_stars").alias("star_values"))
            .filter(F.col("listings") >= 2))
    counts = t.reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("review_rows"))
    out = dups.join(counts, "business_id", "left").fillna(0, ["review_rows"])
    return out.select("business_id", "listings", "star_values", "review_rows",
                      (F.col("review_rows") * (F.col("listings") - 1)).alias("extra_rows"))


def comment_label_by_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance of the sarcasm corpus per forum."""
    c = Tables(spark, data_dir).forum_comments
    out = c.groupBy("subreddit").agg(F.count(F.lit(1)).alias("comments"),
                                     count_if(F.col("label") == 1).alias("sarcastic"))
    return out.withColumn("share", ratio("sarcastic", "comments"))


def sarcasm_constant_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of always predicting Not_Sarcasm on the complete corpus."""
    c = Tables(spark, data_dir).forum_comments.na.drop()
    out = constant_baseline(c, "label", 1)
    return out.select("rows", F.col("hits").alias("sarcastic_rows"),
                      (F.lit(1.0) - F.col("baseline")).alias("baseline"))


# Null counts of the labelling join, in DuckDB SQL over views named after the tables.
NULL_FILTER_REPORT_SQL = """
WITH j AS (
  SELECT r.text, b.categories, r.user_id, r.business_id, r.review_stars, b.business_stars,
         u.average_stars
  FROM reviews r LEFT JOIN businesses b ON r.business_id = b.business_id
  LEFT JOIN users u ON r.user_id = u.user_id
), n AS (
  SELECT *, (text IS NULL)::INT + (categories IS NULL)::INT + (user_id IS NULL)::INT
          + (business_id IS NULL)::INT + (review_stars IS NULL)::INT
          + (business_stars IS NULL)::INT + (average_stars IS NULL)::INT AS k
  FROM j
)
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL AND k = 1) AS only_reason FROM n"
    for c in REQUIRED_FOR_LABEL) + """
UNION ALL SELECT 'all', count(*), count(*) FILTER (WHERE k = 0) FROM n
"""

_COMMENT_COLS = ("comment_id", "label", "comment", "author", "subreddit", "score", "ups",
                 "downs", "date", "created_utc", "parent_comment")

# Null counts of the comment corpus, in DuckDB SQL.
COMMENT_NULL_REPORT_SQL = (
    "WITH n AS (SELECT *, " + " + ".join(f"({c} IS NULL)::INT" for c in _COMMENT_COLS)
    + " AS k FROM forum_comments)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
        f"count(*) FILTER (WHERE {c} IS NULL AND k = 1) AS only_reason FROM n"
        for c in _COMMENT_COLS)
    + "\nUNION ALL SELECT 'any', count(*) FILTER (WHERE k > 0), count(*) FROM n\n")

# One row per review id, in DuckDB SQL.
REVIEW_DEDUP_SQL = "SELECT DISTINCT * FROM reviews"

# Orphan reviews, in DuckDB SQL.
ORPHAN_REVIEWS_SQL = """
WITH r AS (SELECT DISTINCT review_id, business_id, user_id FROM reviews),
f AS (
  SELECT review_id, business_id, user_id,
         business_id IS NOT NULL AND business_id NOT IN (SELECT business_id FROM businesses)
           AS missing_business,
         user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users) AS missing_user
  FROM r
)
SELECT * FROM f WHERE missing_business OR missing_user
"""

# Relisted businesses, in DuckDB SQL.
DUPLICATE_BUSINESSES_SQL = """
WITH d AS (
  SELECT business_id, count(*) AS listings, count(DISTINCT business_stars) AS star_values
  FROM businesses GROUP BY business_id HAVING count(*) >= 2
), c AS (SELECT business_id, count(*) AS review_rows FROM reviews GROUP BY business_id)
SELECT d.business_id, listings, star_values, coalesce(review_rows, 0) AS review_rows,
       coalesce(review_rows, 0) * (listings - 1) AS extra_rows
FROM d LEFT JOIN c ON d.business_id = c.business_id
"""

# Class balance per forum, in DuckDB SQL.
COMMENT_LABEL_BY_SUBREDDIT_SQL = """
SELECT subreddit, count(*) AS comments, count(*) FILTER (WHERE label = 1) AS sarcastic,
       count(*) FILTER (WHERE label = 1) * 1.0 / count(*) AS share
FROM forum_comments GROUP BY subreddit
"""

# Always-Not_Sarcasm accuracy on the complete corpus, in DuckDB SQL.
SARCASM_CONSTANT_BASELINE_SQL = """
WITH c AS (SELECT * FROM forum_comments WHERE """ + " AND ".join(
    f"{c} IS NOT NULL" for c in _COMMENT_COLS) + """)
SELECT count(*) AS rows, count(*) FILTER (WHERE label = 1) AS sarcastic_rows,
       1 - count(*) FILTER (WHERE label = 1) * 1.0 / count(*) AS baseline
FROM c
"""
