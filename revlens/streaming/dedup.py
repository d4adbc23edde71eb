"""An exactly-once request stream from an at-least-once feed.

A request is emitted the first time its id arrives, whatever its timestamps
say: requests may arrive in any order, and no watermark discards late ones.
State holds one key per request id, so a large feed should keep it in RocksDB
(``spark.sql.streaming.stateStore.providerClass``).  The file sink records each
micro-batch in its log, so a restart neither repeats nor loses requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import SCORE_REQUESTS, table_path
from ..workspace import new_run_dir
from .sources import read_stream, run_to_end


def dedup_requests(stream: DataFrame) -> DataFrame:
    """Each request id once, the first time it arrives."""
    return stream.dropDuplicates(["request_id"])


def start_request_dedup(spark: SparkSession, source: str, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None):
    """Start the dedup stream from ``source`` into the Parquet table ``out``."""
    stream = read_stream(spark, source, SCORE_REQUESTS, max_files_per_trigger)
    return (dedup_requests(stream).writeStream.format("parquet")
            .option("path", out).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def request_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dedup stream over the request feed and return the written table."""
    run = new_run_dir(spark, "request_stream_dedup")
    run_to_end(start_request_dedup(spark, table_path(data_dir, "score_requests"), f"{run}/requests",
                                   f"{run}/checkpoint"))
    return spark.read.schema(SCORE_REQUESTS).parquet(f"{run}/requests")
