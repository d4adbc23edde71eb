"""Validation of training configurations, with defaults for missing options."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..constants import (AD_MODEL_NAME, DEFAULT_BATCH_SIZE, DEFAULT_EPOCHS, DEFAULT_LR,
                         DEFAULT_SEQ_LEN, SARCASM_MODEL_NAME)
from ..sources.tables import Tables

MAX_SEQ_LEN = 512


def check_configs(configs: DataFrame) -> DataFrame:
    """Task, filled-in options and the first failing check (or ``valid``) per config."""
    name = F.col("model_name")
    task = (F.when(name == AD_MODEL_NAME, F.lit("ad"))
            .when(name == SARCASM_MODEL_NAME, F.lit("sarcasm")))
    c = configs.select(
        "config_id", task.alias("task"),
        F.coalesce("seq_len", F.lit(DEFAULT_SEQ_LEN)).cast("int").alias("seq_len"),
        F.coalesce("lr", F.lit(DEFAULT_LR)).cast("double").alias("lr"),
        F.coalesce("batch_size", F.lit(DEFAULT_BATCH_SIZE)).cast("int").alias("batch_size"),
        F.coalesce("epoch", F.lit(DEFAULT_EPOCHS)).cast("int").alias("epoch"),
        "gpu_id")
    status = (F.when(F.col("task").isNull(), F.lit("unknown_model"))
              .when((F.col("seq_len") < 1) | (F.col("seq_len") > MAX_SEQ_LEN), F.lit("bad_seq_len"))
              .when(~(F.col("lr") > 0), F.lit("bad_lr"))
              .when(~(F.col("batch_size") > 0), F.lit("bad_batch_size"))
              .when(F.col("epoch") < 1, F.lit("bad_epoch"))
              .otherwise(F.lit("valid")))
    return c.withColumn("status", status)


def train_config_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checked training configurations of ``data_dir``."""
    return check_configs(Tables(spark, data_dir).train_configs)


# Checked configurations, in DuckDB SQL over views named after the tables.
TRAIN_CONFIG_CHECK_SQL = """
WITH c AS (
  SELECT config_id,
         CASE model_name WHEN 'bert_siamese' THEN 'ad' WHEN 'bert_sarcasm' THEN 'sarcasm' END AS task,
         coalesce(seq_len, 64) AS seq_len, coalesce(lr, 2e-5) AS lr,
         coalesce(batch_size, 128) AS batch_size, coalesce(epoch, 10) AS epoch, gpu_id
  FROM train_configs
)
SELECT *, CASE WHEN task IS NULL THEN 'unknown_model'
               WHEN seq_len < 1 OR seq_len > 512 THEN 'bad_seq_len'
               WHEN NOT lr > 0 THEN 'bad_lr'
               WHEN NOT batch_size > 0 THEN 'bad_batch_size'
               WHEN epoch < 1 THEN 'bad_epoch'
               ELSE 'valid' END AS status
FROM c
"""
