"""Reports over the labelled ad-task pairs: class balance, baselines and the
label mix per business, category and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..constants import HARD_NEGATIVE, SOFT_NEGATIVE, TRUE_SAMPLING, TRUTH_CUTOFF
from ..functions.labels import soft_target
from ..functions.text import category_names
from ..functions.time import month_utc
from ..operators.aggregates import count_if, ratio, share_within
from ..operators.filters import drop_incomplete
from ..sources.tables import Tables
from .labelling import build_labelled_pairs


def _label_counts() -> list:
    lab = F.col("label")
    return [F.count(F.lit(1)).alias("pairs"),
            count_if(lab == TRUE_SAMPLING).alias("true_sampling"),
            count_if(lab == SOFT_NEGATIVE).alias("soft_negative"),
            count_if(lab == HARD_NEGATIVE).alias("hard_negative")]


def _pairs(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    t = Tables(spark, data_dir)
    return build_labelled_pairs(t.reviews, t.businesses, t.users, keep=keep)


def label_balance(pairs: DataFrame) -> DataFrame:
    """Rows per weak label with its soft target and share of all pairs."""
    counts = pairs.groupBy("label").agg(F.count(F.lit(1)).alias("pairs"))
    counts = counts.withColumn("target", soft_target("label"))
    return share_within(counts, "pairs").select("label", "target", "pairs", "share")


def ad_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance of the ad training set."""
    return label_balance(_pairs(spark, data_dir))


def constant_baseline(df: DataFrame, truth: str, cls: int) -> DataFrame:
    """Accuracy of always predicting class ``cls``: ``rows, hits, baseline``."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  count_if(F.col(truth) == cls).alias("hits")) \
             .withColumn("baseline", ratio("hits", "rows"))


def ad_constant_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of always predicting Real on the complete labelled pairs."""
    pairs = drop_incomplete(_pairs(spark, data_dir))
    truth = (soft_target("label") >= TRUTH_CUTOFF).cast("int")
    out = constant_baseline(pairs.withColumn("_truth", truth), "_truth", 1)
    return out.select("rows", F.col("hits").alias("real_rows"), "baseline")


def weak_label_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weak-label mix of each business's overlapping reviews.

    Aggregation is partial per task before the shuffle, so a business holding
    a large share of all reviews costs one row per task, not one task.
    """
    pairs = _pairs(spark, data_dir, keep=("business_id",))
    out = pairs.groupBy("business_id").agg(*_label_counts())
    return out.withColumn("true_share", ratio("true_sampling", "pairs"))


def weak_label_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weak-label mix per category name (trimmed, non-empty, once per row)."""
    pairs = _pairs(spark, data_dir)
    named = pairs.select("label", F.explode(category_names("categories")).alias("category"))
    out = named.groupBy("category").agg(*_label_counts())
    return out.withColumn("true_share", ratio("true_sampling", "pairs"))


def weak_label_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weak-label mix per UTC calendar month of the review date."""
    pairs = _pairs(spark, data_dir, keep=("review_date",))
    return pairs.groupBy(month_utc("review_date").alias("month")).agg(*_label_counts())


_PAIRS_CTE = r"""
WITH joined AS (
  SELECT r.business_id, r.review_date, r.text, b.categories, r.review_stars, b.business_stars,
         u.average_stars,
         list_distinct(regexp_extract_all(lower(regexp_replace(replace(r.text, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '[\p{L}\p{N}_]+')) AS tw,
         list_distinct(regexp_extract_all(lower(regexp_replace(replace(b.categories, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '[\p{L}\p{N}_]+')) AS cw
  FROM reviews r
  JOIN businesses b ON r.business_id = b.business_id
  JOIN users u ON r.user_id = u.user_id
  WHERE r.text IS NOT NULL AND b.categories IS NOT NULL AND r.review_stars IS NOT NULL
    AND b.business_stars IS NOT NULL AND u.average_stars IS NOT NULL
),
pairs AS (
  SELECT business_id, review_date, text, categories,
         CASE WHEN review_stars > business_stars THEN 'True_Sampling'
              WHEN review_stars < average_stars THEN 'Hard_Negative_Sampling'
              ELSE 'Soft_Negative_Sampling' END AS label
  FROM joined
  WHERE len(list_intersect(tw, cw)) * 1.0
        / nullif(len(tw) + len(cw) - len(list_intersect(tw, cw)), 0) > 0.05
)
"""
_COUNTS = """count(*) AS pairs,
       count(*) FILTER (WHERE label = 'True_Sampling') AS true_sampling,
       count(*) FILTER (WHERE label = 'Soft_Negative_Sampling') AS soft_negative,
       count(*) FILTER (WHERE label = 'Hard_Negative_Sampling') AS hard_negative"""

# Label balance of the labelled pairs, in DuckDB SQL over views named after the tables.
AD_LABEL_BALANCE_SQL = _PAIRS_CTE + """
SELECT label,
       (CASE label WHEN 'True_Sampling' THEN 0.6 WHEN 'Soft_Negative_Sampling' THEN 0.2 ELSE 0.1 END)::DOUBLE
         AS target,
       count(*) AS pairs, count(*) * 1.0 / sum(count(*)) OVER () AS share
FROM pairs GROUP BY label
"""

# Always-Real accuracy on the labelled pairs, in DuckDB SQL.
AD_CONSTANT_BASELINE_SQL = _PAIRS_CTE + """
SELECT count(*) AS rows, count(*) FILTER (WHERE label = 'True_Sampling') AS real_rows,
       count(*) FILTER (WHERE label = 'True_Sampling') * 1.0 / count(*) AS baseline
FROM pairs
"""

# Label mix per business, in DuckDB SQL.
WEAK_LABEL_BY_BUSINESS_SQL = _PAIRS_CTE + f"""
SELECT business_id, {_COUNTS},
       count(*) FILTER (WHERE label = 'True_Sampling') * 1.0 / count(*) AS true_share
FROM pairs GROUP BY business_id
"""

# Label mix per category name, in DuckDB SQL.
WEAK_LABEL_BY_CATEGORY_SQL = _PAIRS_CTE + f""",
numbered AS (SELECT row_number() OVER () AS rid, label, categories FROM pairs),
raw AS (SELECT rid, label, unnest(string_split(categories, ',')) AS raw FROM numbered),
named AS (
  SELECT DISTINCT rid, label, trim(raw, ' \t\n\r') AS category FROM raw
  WHERE trim(raw, ' \t\n\r') <> ''
)
SELECT category, {_COUNTS},
       count(*) FILTER (WHERE label = 'True_Sampling') * 1.0 / count(*) AS true_share
FROM named GROUP BY category
"""

# Label mix per UTC month of the review date, in DuckDB SQL.
WEAK_LABEL_BY_MONTH_SQL = _PAIRS_CTE + f"""
SELECT date_trunc('month', review_date AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS month, {_COUNTS}
FROM pairs GROUP BY 1
"""
