"""Headed CSV folders that round-trip arbitrary text.

Default CSV options split multi-line values, trim outer spaces and confuse
empty strings with null.  These options keep every value: quotes are
escaped by doubling, null is written as ``\\N``, outer white space is kept,
and reading is multi-line.  Timestamps carry microseconds and an offset.
A multi-line CSV file cannot be split across tasks, so large intermediate
tables should stay in Parquet; CSV is for exchange.

CSV has no null of its own and Spark's reader cannot tell a quoted empty
field from a missing one, so null needs a marker: ``\\N``, as in common
database dumps.  A text made of backslashes and a final ``N`` gets one more
backslash when written and loses it when read, so every text comes back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKEN = "\\N"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def _texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with every string column changed."""
    return df.select(*[change(df[f"`{f.name}`"]).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else df[f"`{f.name}`"] for f in df.schema])


def _escaped(text: Column) -> Column:
    return F.when(text.rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), text)).otherwise(text)


def _unescaped(text: Column) -> Column:
    return F.when(text.rlike(r"\A\\{2,}N\z"), F.substring(text, 2, 2 ** 31 - 1)).otherwise(text)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a headed CSV folder; by default fail if ``path`` exists."""
    (_texts(df, _escaped).write.mode(mode)
       .options(**_COMMON)
       .option("emptyValue", '""')
       .option("quoteAll", "true")
       .option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false")
       .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headed CSV file or folder, with ``schema`` or else inferred types."""
    reader = (spark.read.options(**_COMMON)
              .option("multiLine", "true")
              .option("emptyValue", "")
              .option("mode", "FAILFAST"))
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    return _texts(reader.csv(path), _unescaped)
