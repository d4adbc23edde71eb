"""Hourly monitoring of the scoring service, kept current as requests stream in.

Each aggregation runs in update mode keyed by (endpoint, hour of sending)
with no watermark, so a request arriving hours late still lands in its own
hour; the state holds one row per endpoint and hour.  Changed rows are
written per micro-batch, and now and then all rows, so that the current counts
can be read from a few snapshots however long a stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..constants import AD_VERDICTS, SARCASM_CLASSES
from ..functions.time import hour_utc, seconds_between
from ..models.bundle import Bundle
from ..operators.aggregates import count_if
from ..operators.validation import validate
from ..plans.training import trained_bundle
from ..sources.requests import parse_requests
from ..sources.tables import SCORE_REQUESTS, table_path
from ..workspace import new_run_dir
from .dedup import start_request_dedup
from .scoring import score_requests
from .sources import latest_rows, read_stream, run_to_end, snapshot_writer

KEYS = ["endpoint", "hour"]


def _start(agg: DataFrame, out: str, checkpoint: str):
    return (agg.writeStream.outputMode("update").foreachBatch(snapshot_writer(out, KEYS))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def verdict_counts(results: DataFrame) -> DataFrame:
    """Per endpoint and hour: requests, logged, and positive, negative and unlabelled verdicts."""
    lab = F.col("predict_label")
    return results.groupBy("endpoint", hour_utc("sent_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        count_if(F.col("logged")).alias("logged"),
        count_if(lab.isin(SARCASM_CLASSES[1], AD_VERDICTS[0])).alias("positive"),
        count_if(lab.isin(SARCASM_CLASSES[0], AD_VERDICTS[1])).alias("negative"),
        count_if(lab.isNull()).alias("unlabelled"))


def distinct_request_feed(spark: SparkSession, source: str, run: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the exactly-once dedup stream of the feed at ``source`` into ``run/requests``
    and return that table as a stream.

    Reading a file sink's folder as a stream follows the sink's commit log,
    so consumers see each committed request once and keep no dedup state.
    """
    out = f"{run}/requests"
    run_to_end(start_request_dedup(spark, source, out, f"{run}/checkpoint-requests", max_files_per_trigger))
    return read_stream(spark, out, SCORE_REQUESTS, max_files_per_trigger)


def update_verdicts(spark: SparkSession, source: str, sarcasm: Bundle, ad: Bundle, run: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Verdict counts per endpoint and hour of all requests that have arrived at ``source``.

    ``run`` keeps the streams' progress and counts; a later call continues from there.
    """
    requests = distinct_request_feed(spark, source, run, max_files_per_trigger)
    results = score_requests(requests, sarcasm, "sarcasm").unionByName(score_requests(requests, ad, "ad"))
    run_to_end(_start(verdict_counts(results), f"{run}/counts", f"{run}/checkpoint"))
    return latest_rows(spark, f"{run}/counts", KEYS)


def verdict_stream_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict counts per endpoint and hour over the scored request stream."""
    return update_verdicts(spark, table_path(data_dir, "score_requests"), trained_bundle(spark, data_dir, "sarcasm"),
                           trained_bundle(spark, data_dir, "ad"), new_run_dir(spark, "verdict_stream_hourly"))


def update_volume(spark: SparkSession, source: str, run: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests, rejections, retries and the largest delay per endpoint and hour of all
    requests that have arrived at ``source``.

    One stream counts every delivery of the raw feed, while another removes
    repeats; a third then counts the distinct requests, and retries are the
    difference.  ``run`` keeps the streams' progress and counts; a later call
    continues from there.
    """
    raw = read_stream(spark, source, SCORE_REQUESTS, max_files_per_trigger)
    deliveries = raw.groupBy("endpoint", hour_utc("sent_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("deliveries"))
    counting = _start(deliveries, f"{run}/deliveries", f"{run}/checkpoint-deliveries")
    distinct = validate(parse_requests(distinct_request_feed(spark, source, run, max_files_per_trigger)))
    volume = distinct.groupBy("endpoint", hour_utc("sent_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        F.max(seconds_between("sent_at", "received_at")).alias("max_delay_s"))
    run_to_end(_start(volume, f"{run}/volume", f"{run}/checkpoint-volume"))
    run_to_end(counting)
    d = latest_rows(spark, f"{run}/deliveries", KEYS)
    v = latest_rows(spark, f"{run}/volume", KEYS)
    return v.join(d, KEYS).select(*KEYS, "requests", "rejected",
                                  (F.col("deliveries") - F.col("requests")).alias("retries"), "max_delay_s")


def request_volume_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, rejections, retries and the largest delay per endpoint and hour."""
    return update_volume(spark, table_path(data_dir, "score_requests"), new_run_dir(spark, "request_volume_hourly"))
