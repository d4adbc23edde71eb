"""The two equi-joins that attach business and user attributes to reviews.

No join strategy is forced: Spark broadcasts a side only when its measured
size is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise
shuffles, with adaptive execution splitting a hot business or user key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_business(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Left outer join of reviews to businesses on ``business_id``; a relisted
    business yields one row per listing."""
    return reviews.join(businesses, "business_id", "left")


def with_user(df: DataFrame, users: DataFrame) -> DataFrame:
    """Left outer join of a review table to users on ``user_id``."""
    return df.join(users, "user_id", "left")
