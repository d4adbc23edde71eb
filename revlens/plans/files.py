"""CSV exchange of the raw tables: a lossless round trip and a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.csv import read_csv, write_csv
from ..sources.directory import read_tables
from ..sources.tables import SCHEMAS, Tables
from ..workspace import new_run_dir

FOLDER_TABLES = ("reviews", "businesses", "users", "forum_comments")


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw reviews as a headed CSV folder and read them back with their schema."""
    path = new_run_dir(spark, "csv_roundtrip") + "/reviews"
    write_csv(Tables(spark, data_dir).reviews, path)
    return read_csv(spark, path, SCHEMAS["reviews"])


def write_table_folder(spark: SparkSession, data_dir: str, folder: str, suffix: str = "2026.csv") -> None:
    """Write each of the four main tables as ``<table>.<suffix>`` below ``folder``.

    Each entry is a CSV folder of part files, so writing stays parallel; the
    loader treats a folder entry like a file.
    """
    t = Tables(spark, data_dir)
    for name in FOLDER_TABLES:
        write_csv(getattr(t, name), f"{folder}/{name}.{suffix}")


def table_directory_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a folder of table files and count the rows of each table by name."""
    folder = new_run_dir(spark, "table_directory_load")
    write_table_folder(spark, data_dir, folder)
    tables = read_tables(spark, folder, SCHEMAS)
    counts = [df.select(F.lit(name).alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("rows"))
              for name, df in sorted(tables.items())]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Row counts of the four tables, in DuckDB SQL over views named after the tables.
TABLE_DIRECTORY_LOAD_SQL = """
SELECT 'reviews' AS name, count(*) AS rows FROM reviews
UNION ALL SELECT 'businesses', count(*) FROM businesses
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'forum_comments', count(*) FROM forum_comments
"""

# The raw reviews, which the round trip must reproduce, in DuckDB SQL.
CSV_ROUNDTRIP_SQL = "SELECT * FROM reviews"
