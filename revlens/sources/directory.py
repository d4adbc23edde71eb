"""A folder of table files, each registered under the text before its first dot."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .csv import read_csv


def _location(spark: SparkSession, path: str):
    """The file system and path object of ``path``."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    fs, found = _location(spark, path)
    return fs.exists(found)


def file_states(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and time of change of ``path``, or of each file in that folder."""
    fs, found = _location(spark, path)
    return sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(found))


def list_entries(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders directly inside ``folder`` (any Hadoop file system)."""
    fs, path = _location(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(path)]
    return sorted(n for n in names if not n.startswith((".", "_")))


def table_name(entry: str) -> str:
    """``reviews.2019.csv`` is table ``reviews``."""
    return entry.split(".", 1)[0]


def read_tables(spark: SparkSession, folder: str,
                schemas: Mapping[str, T.StructType] | None = None,
                register: bool = True) -> dict[str, DataFrame]:
    """Load each CSV entry of ``folder`` as a table named by its file name's text
    before the first dot, with a declared schema where one is given, and
    register each as a temporary view.  Two entries with one name are an error."""
    tables: dict[str, DataFrame] = {}
    for entry in list_entries(spark, folder):
        name = table_name(entry)
        if name in tables:
            raise ValueError(f"two entries of {folder} map to table {name!r}")
        schema = (schemas or {}).get(name)
        tables[name] = read_csv(spark, f"{folder.rstrip('/')}/{entry}", schema)
        if register:
            tables[name].createOrReplaceTempView(name)
    return tables
