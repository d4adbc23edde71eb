"""How users and the deployed advertising model change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..constants import AD_ENDPOINT, AD_VERDICTS, HARD_NEGATIVE
from ..functions.time import month_utc, utc_date
from ..operators.aggregates import count_if, ratio
from ..operators.dedup import distinct_by_key
from ..operators.quantiles import exact_quantiles
from ..sources.requests import distinct_requests
from ..sources.tables import Tables
from ..streaming.scoring import score_requests
from ..workspace import materialize
from .labelling import LABELLED_PAIRS_CTE, build_labelled_pairs
from .training import trained_bundle

SCORE_PERCENTS = {"p10": 10, "p50": 50, "p90": 90}


def user_stars_by_year(reviews: DataFrame, businesses: DataFrame, users: DataFrame) -> DataFrame:
    """Per user and UTC year: mean stars of the year and so far, beside the stored average and the labels given.

    Reviews count once each, with their stars; labelled pairs count as often as
    labelling repeats them.  So each is summed to one row per user and year before
    they meet, and running means need only those few rows of a user.
    """
    year = F.year(utc_date("review_date")).alias("year")
    rated = distinct_by_key(reviews.select("review_id", "user_id", "review_stars", "review_date").filter(
        F.col("user_id").isNotNull() & F.col("review_stars").isNotNull()), "review_id")
    yearly = rated.groupBy("user_id", year).agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("review_stars").alias("stars"))
    known = users.select("user_id", "average_stars").filter(F.col("average_stars").isNotNull())
    # Dealt by date first: grouping straight after the join by user would keep a busy user in one task.
    labels = (build_labelled_pairs(reviews, businesses, users, keep=["user_id", "review_date"])
              .select("user_id", "review_date", "label").repartition("review_date")
              .groupBy("user_id", year).agg(F.count(F.lit(1)).alias("pairs"),
                                            count_if(F.col("label") == HARD_NEGATIVE).alias("hard_negatives")))
    so_far = Window.partitionBy("user_id").orderBy("year")
    none = F.lit(0).cast("long")
    return (yearly.withColumn("mean_to_date", F.sum("stars").over(so_far) / F.sum("reviews").over(so_far))
            .join(known, "user_id").join(labels, ["user_id", "year"], "left")
            .select("user_id", "year", "reviews", (F.col("stars") / F.col("reviews")).alias("mean_stars"),
                    "mean_to_date", "average_stars", F.coalesce("pairs", none).alias("pairs"),
                    F.coalesce("hard_negatives", none).alias("hard_negatives")))


def user_star_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's stars over the years against their stored average, with the hard negatives it caused."""
    t = Tables(spark, data_dir)
    return user_stars_by_year(t.reviews, t.businesses, t.users)


def score_drift(scored: DataFrame) -> DataFrame:
    """Requests, verdict share and exact score quantiles per UTC month of sending.

    ``scored`` has one row per request with ``sent_at``, ``p1`` (null where a
    request could not be scored) and ``predict_label``.
    """
    rows = scored.select(month_utc("sent_at").alias("month"), "p1", "predict_label")
    months = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("requests"), F.count("p1").alias("scored"),
        count_if(F.col("predict_label") == AD_VERDICTS[0]).alias("false_ads"), F.avg("p1").alias("mean_score"))
    return months.join(exact_quantiles(rows, ["month"], "p1", SCORE_PERCENTS), "month", "left").select(
        "month", "requests", "scored", "false_ads", ratio("false_ads", "scored").alias("false_share"),
        "mean_score", *SCORE_PERCENTS)


def ad_bundle_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score distribution and verdict share of the advertising bundle per month of request."""
    requests = distinct_requests(Tables(spark, data_dir).score_requests.filter(F.col("endpoint") == AD_ENDPOINT))
    scored = score_requests(requests, trained_bundle(spark, data_dir, "ad"), "ad")
    return score_drift(materialize(spark, scored.select("sent_at", "p1", "predict_label"), "ad_bundle_drift"))


# Each user's stars and labels per year, in DuckDB SQL over views named after the tables.
USER_STAR_DRIFT_SQL = LABELLED_PAIRS_CTE + """,
pairs AS (
  SELECT user_id, year(review_date AT TIME ZONE 'UTC') AS year, count(*) AS pairs,
         count(*) FILTER (WHERE label = 'Hard_Negative_Sampling') AS hard_negatives
  FROM labelled GROUP BY 1, 2
), rated AS (
  SELECT DISTINCT r.review_id, r.user_id, r.review_stars, year(r.review_date AT TIME ZONE 'UTC') AS year, u.average_stars
  FROM reviews r JOIN users u USING (user_id) WHERE r.review_stars IS NOT NULL AND u.average_stars IS NOT NULL
), to_date AS (
  SELECT a.user_id, a.year, avg(b.review_stars) AS mean_to_date
  FROM (SELECT DISTINCT user_id, year FROM rated) a JOIN rated b ON a.user_id = b.user_id AND b.year <= a.year
  GROUP BY 1, 2
)
SELECT r.user_id, r.year, count(*) AS reviews, avg(r.review_stars) AS mean_stars,
       any_value(mean_to_date) AS mean_to_date, any_value(average_stars) AS average_stars,
       coalesce(any_value(p.pairs), 0) AS pairs, coalesce(any_value(p.hard_negatives), 0) AS hard_negatives
FROM rated r JOIN to_date USING (user_id, year) LEFT JOIN pairs p USING (user_id, year)
GROUP BY 1, 2
"""
