"""Numbering the rows of a whole table in order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import materialize


def number_rows(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: 1 for the first row by the columns ``order``, 2 for the next, and so on.

    ``order`` must tell all rows apart.  The rows are sorted by range over all tasks
    and stored, so that each range is fixed; how many rows lie in earlier ranges
    then completes the numbers inside each range.  No task sees the whole table.
    """
    ranged = materialize(df.sparkSession, df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()),
                         "numbered_rows")
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = sizes.select("_range", (F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (ranged.withColumn("_inside", inside).join(before, "_range")
            .withColumn(name, F.col("_before") + F.col("_inside")).drop("_range", "_inside", "_before"))
