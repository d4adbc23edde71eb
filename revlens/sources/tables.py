"""Declared schemas of the service's tables and a reader that applies them.

Reading with a declared schema skips inference passes and keeps column
types stable across files; Parquet then prunes columns and pushes filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVIEWS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("review_stars", T.DoubleType()),
    T.StructField("useful", T.IntegerType()),
    T.StructField("funny", T.IntegerType()),
    T.StructField("cool", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("review_date", T.TimestampType()),
])

BUSINESSES = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("business_stars", T.DoubleType()),
    T.StructField("review_count", T.IntegerType()),
    T.StructField("is_open", T.IntegerType()),
    T.StructField("categories", T.StringType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("review_count", T.IntegerType()),
    T.StructField("yelping_since", T.TimestampType()),
    T.StructField("average_stars", T.DoubleType()),
    T.StructField("fans", T.IntegerType()),
])

FORUM_COMMENTS = T.StructType([
    T.StructField("comment_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("comment", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("ups", T.IntegerType()),
    T.StructField("downs", T.IntegerType()),
    T.StructField("date", T.StringType()),
    T.StructField("created_utc", T.TimestampType()),
    T.StructField("parent_comment", T.StringType()),
])

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

SARCASM_LOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("review", T.StringType()),
    T.StructField("predict_label", T.StringType()),
])

AD_LOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("review", T.StringType()),
    T.StructField("predict_label", T.StringType()),
])

VOCAB_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("token", T.StringType()),
])

TRAIN_CONFIGS = T.StructType([
    T.StructField("config_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("gpu_id", T.StringType()),
    T.StructField("seq_len", T.IntegerType()),
    T.StructField("lr", T.DoubleType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("submitted_at", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "reviews": REVIEWS,
    "businesses": BUSINESSES,
    "users": USERS,
    "forum_comments": FORUM_COMMENTS,
    "score_requests": SCORE_REQUESTS,
    "sarcasm_log": SARCASM_LOG,
    "ad_log": AD_LOG,
    "vocab_lines": VOCAB_LINES,
    "train_configs": TRAIN_CONFIGS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet in ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, folder).reviews``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
