"""Exact quantiles of groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import materialize


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, percents: Mapping[str, int]) -> DataFrame:
    """Per group of ``by``, the smallest value that at least a given percentage of its values do not exceed.

    ``percents`` maps result columns to whole percentages.  Null values are
    ignored, and a group without any other gives no row.

    No task gathers a group.  Equal values are counted first; the counts are
    sorted by range over all tasks and stored, so that each range is fixed; how many
    values lie in earlier ranges then completes the running counts inside each range.
    """
    counted = df.filter(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    sorted_counts = materialize(df.sparkSession, counted.repartitionByRange(*by, value)
                                .withColumn("_range", F.spark_partition_id()), "quantiles")
    ranges = sorted_counts.groupBy(*by, "_range").agg(F.sum("_n").alias("_in_range"))
    group = Window.partitionBy(*by)
    ranges = ranges.select(*by, "_range", F.sum("_in_range").over(group).alias("_all"),
                           (F.sum("_in_range").over(group.orderBy("_range")) - F.col("_in_range")).alias("_before"))
    inside = F.sum("_n").over(Window.partitionBy(*by, "_range").orderBy(value))
    running = (sorted_counts.withColumn("_inside", inside).join(ranges, [*by, "_range"])
               .withColumn("_upto", F.col("_before") + F.col("_inside")))
    return running.groupBy(*by).agg(*[
        F.min(F.when(F.col("_upto") * 100 >= F.col("_all") * percent, F.col(value))).alias(name)
        for name, percent in percents.items()])
