"""Word-piece vocabularies: one token per line, the id is the line number.

A token repeated on a later line keeps the id of its first line; the later
line's id then maps to no token.  Tokens are stripped of outer white space
(carriage returns included).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip_space
from ..functions.wordpiece import CLS, MAX_VOCAB_ENTRIES, PAD, SEP, UNK


def read_vocabulary_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, token)`` of a UTF-8 text file, numbered from 0.

    The file is read whole, which is right for a vocabulary (bounded, a few
    hundred kilobytes); a final newline does not make an extra line.
    """
    whole = spark.read.text(path, wholetext=True)
    lines = whole.select(F.posexplode(F.split(F.regexp_replace("value", r"\n$", ""), "\n", -1)))
    return lines.select(F.col("pos").cast("long").alias("line_no"), F.col("col").alias("token"))


def vocabulary_table(lines: DataFrame) -> DataFrame:
    """``(token, token_id, lines)``: one row per distinct stripped token."""
    t = lines.select(strip_space("token").alias("token"), "line_no")
    return t.groupBy("token").agg(F.min("line_no").cast("int").alias("token_id"),
                                  F.count(F.lit(1)).cast("int").alias("lines"))


@dataclass
class Vocabulary:
    """A vocabulary shipped to executors as a broadcast token-to-id map."""

    mapping: Broadcast
    specials: dict[str, int]
    size: int


def broadcast_vocabulary(spark: SparkSession, table: DataFrame) -> Vocabulary:
    """Broadcast a ``(token, token_id)`` table after checking its size."""
    n = table.count()
    if n > MAX_VOCAB_ENTRIES:
        raise ValueError(f"vocabulary has {n} entries, more than {MAX_VOCAB_ENTRIES}")
    mapping = {r["token"]: int(r["token_id"]) for r in table.select("token", "token_id").collect()}
    missing = [s for s in (PAD, UNK, CLS, SEP) if s not in mapping]
    if missing:
        raise ValueError(f"vocabulary lacks control tokens {missing}")
    specials = {s: mapping[s] for s in (PAD, UNK, CLS, SEP)}
    return Vocabulary(spark.sparkContext.broadcast(mapping), specials, n)


# Vocabularies already broadcast in this process, by the path they were read from.
_LOADED: dict[str, Vocabulary] = {}


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """The broadcast vocabulary stored as a ``(token, token_id)`` Parquet table at ``path``."""
    key = f"{spark.sparkContext.applicationId}:{path}"
    if key not in _LOADED:
        _LOADED[key] = broadcast_vocabulary(spark, spark.read.parquet(path))
    return _LOADED[key]


# Vocabulary table in DuckDB SQL over a view named vocab_lines.
VOCABULARY_TABLE_SQL = """
SELECT regexp_replace(token, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS token,
       min(line_no)::INT AS token_id, count(*)::INT AS lines
FROM vocab_lines GROUP BY 1
"""
