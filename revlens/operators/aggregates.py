"""Small aggregation helpers shared by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as a bigint (0 for no rows)."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long"), F.lit(0).cast("long"))


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; null when ``den`` is 0 or null."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num.cast("double"), den.cast("double"))


def share_within(df: DataFrame, count_col: str, by: Sequence[str] = (), name: str = "share") -> DataFrame:
    """Add ``count / sum(count)`` within groups ``by``.

    Meant for already aggregated, small tables (one row per class or label):
    the window over ``by`` then moves only those rows.
    """
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return df.withColumn(name, ratio(F.col(count_col), F.sum(count_col).over(w)))


def unpivot_counts(df: DataFrame, names: Sequence[str], value_cols: Sequence[str],
                   name_col: str = "column") -> DataFrame:
    """Turn one wide aggregate row with columns ``<name>__<value>`` into one row per name."""
    rows = [F.struct(F.lit(n).alias(name_col),
                     *[F.col(f"{n}__{v}").alias(v) for v in value_cols]) for n in names]
    return df.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
