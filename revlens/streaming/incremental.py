"""Keeping the labelled-pair table current as reviews arrive.

Reviews are read as a stream and joined to the (static) business and user
tables with exactly the batch labelling plan; pairs are appended through
the file sink, whose commit log makes a restart resume without loss or
repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.labelling import build_labelled_pairs
from ..sources.tables import REVIEWS, Tables, table_path
from ..workspace import new_run_dir
from .sources import read_stream, run_to_end


def start_incremental_pairs(spark: SparkSession, reviews_source: str, businesses: DataFrame,
                            users: DataFrame, out: str, checkpoint: str,
                            max_files_per_trigger: int | None = None):
    """Start appending labelled pairs of newly arrived reviews to ``out``."""
    reviews = read_stream(spark, reviews_source, REVIEWS, max_files_per_trigger)
    pairs = build_labelled_pairs(reviews, businesses, users)
    return (pairs.writeStream.format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def labelled_pairs_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental labelling over the review feed and return the accumulated table."""
    run = new_run_dir(spark, "labelled_pairs_incremental")
    t = Tables(spark, data_dir)
    run_to_end(start_incremental_pairs(spark, table_path(data_dir, "reviews"), t.businesses, t.users,
                                       f"{run}/pairs", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/pairs").select("text", "categories", "label")
