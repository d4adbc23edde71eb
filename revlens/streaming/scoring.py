"""Classifying scoring requests and logging the valid ones.

``score_requests`` is one DataFrame function used unchanged on a table or
on a stream: parse the payload, validate, encode the lower-cased texts,
score with the task's bundle and name the verdict.  The streaming job runs
it per micro-batch after the exactly-once dedup, writes every result and
appends valid rows to the task's log, both idempotently per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..constants import AD_ENDPOINT, SARCASM_ENDPOINT
from ..functions.decisions import ad_verdict, sarcasm_verdict
from ..models.bundle import Bundle
from ..models.scoring import score
from ..plans.training import trained_bundle
from ..operators.validation import label_fits, validate
from ..sources.logs import (BATCH_COL, LOG_SCHEMAS, append_log, log_rows, next_log_id,
                            response_body)
from ..sources.requests import parse_requests
from ..sources.tables import SCORE_REQUESTS, Tables, table_path
from ..workspace import new_run_dir
from .dedup import dedup_requests
from .sources import read_stream, run_to_end

ENDPOINTS = {"sarcasm": SARCASM_ENDPOINT, "ad": AD_ENDPOINT}
RESULT_COLUMNS = ("request_id", "endpoint", "sent_at", "received_at", "review", "description",
                  "review_stored", "description_stored", "p1", "predict_label", "reject_reason",
                  "logged", "log_id", "response")


def score_requests(requests: DataFrame, bundle: Bundle, task: str, id_base: int = 1) -> DataFrame:
    """Scored, validated requests of one task.

    A request missing a required text (or with a malformed body) gets no
    verdict; blank and NUL-bearing texts are still scored but not logged.
    ``log_id = id_base + request_id`` is the id a logged row receives, and
    ``response`` is the reply body.
    """
    df = validate(parse_requests(requests.filter(F.col("endpoint") == ENDPOINTS[task])))
    if task == "ad":
        scorable = F.col("parse_ok") & F.col("review").isNotNull() & F.col("description").isNotNull()
        src = (df.withColumn("_r", F.lower(F.coalesce("review", F.lit(""))))
                 .withColumn("_d", F.lower(F.coalesce("description", F.lit("")))))
        scored = score(src, bundle, review="_r", description="_d")
        verdict = ad_verdict("p1")
    else:
        scorable = F.col("parse_ok") & F.col("review").isNotNull()
        src = df.withColumn("_r", F.lower(F.coalesce("review", F.lit(""))))
        scored = score(src, bundle, review="_r")
        verdict = sarcasm_verdict("p1")
    scored = (scored.withColumn("p1", F.when(scorable, F.col("p1")))
                    .withColumn("predict_label", F.when(scorable, verdict)))
    reason = F.coalesce(F.col("reject_reason"),
                        F.when(~label_fits("predict_label"), F.lit("bad_label")))
    scored = scored.withColumn("reject_reason", reason)
    scored = scored.withColumn("logged", F.col("reject_reason").isNull())
    scored = scored.withColumn("log_id", F.when(F.col("logged"), F.lit(id_base) + F.col("request_id")))
    return scored.withColumn("response", response_body()).select(*RESULT_COLUMNS)


def start_scoring_stream(spark: SparkSession, source: str, bundle: Bundle, task: str, results: str,
                         log: str, checkpoint: str,
                         max_files_per_trigger: int | None = None):
    """Start the scoring stream of ``task`` over the request feed at ``source``.

    Results go to ``results/batch_id=N`` and logged rows to ``log/batch_id=N``;
    a replayed batch overwrites both, so no request is logged twice.
    New log ids start above the largest id already in ``log``.
    """
    id_base = next_log_id(spark, log, task)
    requests = read_stream(spark, source, SCORE_REQUESTS, max_files_per_trigger)
    stream = dedup_requests(requests.filter(F.col("endpoint") == ENDPOINTS[task]))

    def process(batch: DataFrame, batch_id: int) -> None:
        out = f"{results}/{BATCH_COL}={batch_id}"
        score_requests(batch, bundle, task, id_base).write.mode("overwrite").parquet(out)
        append_log(log_rows(spark.read.parquet(out), task), log, batch_id)

    return (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def seed_log(spark: SparkSession, earlier: DataFrame, log: str, task: str) -> None:
    """Start log folder ``log`` with the rows of an existing log."""
    append_log(earlier.select(*LOG_SCHEMAS[task].fieldNames()), log, -1)


def read_results(spark: SparkSession, results: str) -> DataFrame:
    return spark.read.parquet(results).drop(BATCH_COL)


def run_scoring_job(spark: SparkSession, data_dir: str, task: str) -> tuple[DataFrame, str]:
    """Score the request feed of ``data_dir`` for ``task`` into a fresh log that starts
    with the task's earlier log rows; returns the results and the log folder."""
    bundle = trained_bundle(spark, data_dir, task)
    run = new_run_dir(spark, f"{task}_scoring_stream")
    t = Tables(spark, data_dir)
    seed_log(spark, t.sarcasm_log if task == "sarcasm" else t.ad_log, f"{run}/log", task)
    q = start_scoring_stream(spark, table_path(data_dir, "score_requests"), bundle, task,
                             f"{run}/results", f"{run}/log", f"{run}/checkpoint")
    run_to_end(q)
    return read_results(spark, f"{run}/results"), f"{run}/log"


def sarcasm_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify arriving sarcasm requests, log the valid ones and answer every one."""
    results, _ = run_scoring_job(spark, data_dir, "sarcasm")
    return results.select("request_id", "review", "predict_label", "reject_reason", "logged")


def ad_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify arriving review-description requests, log the valid ones and answer every one."""
    results, _ = run_scoring_job(spark, data_dir, "ad")
    return results.select("request_id", "review", "description", "predict_label", "reject_reason",
                          "logged")
