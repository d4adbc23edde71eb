"""The two prediction logs and the reply bodies of scoring requests.

A log is a Parquet folder only ever appended to.  Each append goes into its
own sub-folder named by a batch number, written with overwrite, so
re-running a batch after a failure replaces its rows instead of adding
them again.  Reading the folder gives the whole log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..constants import AD_ENDPOINT
from .directory import exists
from .tables import AD_LOG, SARCASM_LOG

LOG_SCHEMAS = {"sarcasm": SARCASM_LOG, "ad": AD_LOG}
BATCH_COL = "batch_id"


def log_rows(df: DataFrame, task: str) -> DataFrame:
    """The log columns of logged rows (``logged`` true) of a scored request table."""
    valid = df.filter(F.col("logged"))
    if task == "ad":
        return valid.select(F.col("log_id").alias("id"), F.col("description_stored").alias("description"),
                            F.col("review_stored").alias("review"), "predict_label")
    return valid.select(F.col("log_id").alias("id"), F.col("review_stored").alias("review"), "predict_label")


def append_log(df: DataFrame, target: str, batch: int) -> None:
    """Write one batch of log rows into ``target``; re-writing a batch replaces it."""
    df.write.mode("overwrite").parquet(f"{target}/{BATCH_COL}={batch}")


def read_log(spark: SparkSession, target: str, task: str) -> DataFrame:
    """All rows of a log folder."""
    return spark.read.schema(LOG_SCHEMAS[task]).parquet(target).select(*LOG_SCHEMAS[task].fieldNames())


def next_log_id(spark: SparkSession, target: str, task: str) -> int:
    """One more than the largest id in the log (1 if there is no log yet).

    A log that exists but cannot be read is an error: starting again at 1 would
    repeat ids.
    """
    if not exists(spark, target):
        return 1
    return int(read_log(spark, target, task).agg(F.max("id")).first()[0] or 0) + 1


def response_body(endpoint: str = "endpoint") -> Column:
    """JSON reply of a request: its inputs as received and its verdict, nulls kept."""
    opts = {"ignoreNullFields": "false"}
    srd = F.to_json(F.struct("review", "predict_label"), opts)
    fead = F.to_json(F.struct("description", "review", "predict_label"), opts)
    return F.when(F.col(endpoint) == AD_ENDPOINT, fead).otherwise(srd)
