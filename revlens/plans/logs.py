"""Reports over the two prediction logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregates import share_within
from ..sources.tables import Tables


def log_verdict_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of each verdict in each log."""
    t = Tables(spark, data_dir)
    both = (t.sarcasm_log.select(F.lit("sarcasm").alias("log"), "predict_label")
            .unionByName(t.ad_log.select(F.lit("ad").alias("log"), "predict_label")))
    counts = both.groupBy("log", "predict_label").agg(F.count(F.lit(1)).alias("rows"))
    return share_within(counts, "rows", by=["log"])


def repeated_entries(log: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """Groups of log rows with equal ``keys`` seen two or more times."""
    out = (log.groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("times"),
                F.countDistinct("predict_label").alias("labels"),
                F.min("id").alias("first_id"), F.max("id").alias("last_id"))
           .filter(F.col("times") >= 2))
    if "description" not in keys:
        out = out.withColumn("description", F.lit(None).cast("string"))
    return out.select(F.lit(name).alias("log"), "review", "description", "times", "labels",
                      "first_id", "last_id")


def log_repeated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests logged more than once and whether their verdicts agree."""
    t = Tables(spark, data_dir)
    return (repeated_entries(t.sarcasm_log, "sarcasm", ["review"])
            .unionByName(repeated_entries(t.ad_log, "ad", ["description", "review"])))


# Verdict shares of both logs, in DuckDB SQL over views named after the tables.
LOG_VERDICT_SHARE_SQL = """
WITH b AS (
  SELECT 'sarcasm' AS log, predict_label FROM sarcasm_log
  UNION ALL SELECT 'ad', predict_label FROM ad_log
)
SELECT log, predict_label, count(*) AS rows,
       count(*) * 1.0 / sum(count(*)) OVER (PARTITION BY log) AS share
FROM b GROUP BY log, predict_label
"""

# Repeated log entries, in DuckDB SQL.
LOG_REPEATED_REVIEWS_SQL = """
SELECT 'sarcasm' AS log, review, NULL::VARCHAR AS description, count(*) AS times,
       count(DISTINCT predict_label) AS labels, min(id) AS first_id, max(id) AS last_id
FROM sarcasm_log GROUP BY review HAVING count(*) >= 2
UNION ALL
SELECT 'ad', review, description, count(*), count(DISTINCT predict_label), min(id), max(id)
FROM ad_log GROUP BY description, review HAVING count(*) >= 2
"""
