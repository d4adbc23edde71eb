"""Streaming file sources and snapshot sinks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.directory import exists, list_entries

SNAPSHOT_COL = "batch_id"
FULL_EVERY = 16


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file-stream source accepts for ``path``: a folder as is, a single
    file as a glob matching only that file (the source needs a folder base)."""
    if _is_dir(spark, path):
        return path
    parent, name = path.rstrip("/").rsplit("/", 1)
    return f"{parent}/[{name[0]}]{name[1:]}"


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file or folder read as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def _newest_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of every key with the largest batch number, without that number."""
    values = [c for c in df.columns if c not in keys and c != SNAPSHOT_COL]
    newest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(SNAPSHOT_COL)).alias("_v"))
    return newest.select(*keys, "_v.*")


def _snapshots(spark: SparkSession, path: str, before: int | None = None) -> list[str]:
    """The complete snapshot folders that hold the current rows: the newest full one and those after it."""
    numbers = sorted((int(name.split("=")[1]) for name in list_entries(spark, path)), reverse=True) \
        if exists(spark, path) else []
    chosen = []
    for number in numbers:
        folder = f"{path}/{SNAPSHOT_COL}={number}"
        if (before is None or number < before) and exists(spark, f"{folder}/_SUCCESS"):
            chosen.append(folder)
            if number % FULL_EVERY == 0:
                break
    return chosen


def snapshot_writer(path: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing the changed rows of each batch to ``path/batch_id=N``.

    Every ``FULL_EVERY``-th snapshot also takes over the unchanged rows of those
    before it, so the current result never needs more than ``FULL_EVERY`` of them.
    A replayed batch starts from the same earlier snapshots and replaces its own
    folder, so the sink is idempotent across restarts.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        earlier = _snapshots(df.sparkSession, path, batch_id) if batch_id % FULL_EVERY == 0 else []
        if earlier:
            known = df.sparkSession.read.option("basePath", path).parquet(*earlier)
            df = _newest_rows(known.unionByName(df.withColumn(SNAPSHOT_COL, F.lit(batch_id))), keys)
        df.write.mode("overwrite").parquet(f"{path}/{SNAPSHOT_COL}={batch_id}")
    return write


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current result of an update-mode aggregation written by ``snapshot_writer``."""
    return _newest_rows(spark.read.option("basePath", path).parquet(*_snapshots(spark, path)), keys)


def run_to_end(query, timeout_s: float | None = None) -> None:
    """Wait for an available-now query to finish and surface its failure."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish")
    if query.exception() is not None:
        raise query.exception()
