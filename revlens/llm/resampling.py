"""Drawing documents that read like a target collection, by importance weights.

Words and pairs of neighbouring words are hashed into buckets.  A bucket's gain is
the log ratio of its share in the target to its share in the documents.  A document
weighs the mean gain of its words and pairs, and adding Gumbel noise to the weights
turns the highest scores into a random draw in proportion to them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens import workspace
from revlens.llm.text import blocks, text_bytes

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
BLOCK_BYTES = 1 << 20


def text_features(data: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every word, and of every pair of neighbouring words, of a batch.

    The texts are joined with a line end between them, so that one search finds
    all words.  Where each text starts then tells which pairs reach across two.
    """
    joined = np.insert(data, offsets[1:-1], ord("\n")).tobytes().lower()
    found = list(WORD.finditer(joined))
    words = [*map(re.Match.group, found)]
    starts = np.fromiter(map(re.Match.start, found), np.int64, len(found))
    text = np.searchsorted(offsets[:-1] + np.arange(len(offsets) - 1), starts, "right") - 1
    single = [*map(crc32, words)]
    # A checksum can be continued: that of "a b" is that of "b", begun with that of "a ".
    spaced = map(crc32, [b" "] * len(words), single)
    double = np.fromiter(map(crc32, words[1:], spaced), np.int64)
    together = text[1:] == text[:-1]
    return (np.concatenate([text, text[1:][together]]),
            np.concatenate([np.array(single, np.int64), double[together]]) % buckets)


def _blocks(column: pa.Array, buckets: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = text_bytes(column)
    for lo, hi in blocks(offsets, BLOCK_BYTES):
        part = offsets[lo:hi + 1]
        yield lo, hi, *text_features(data[part[0]:part[-1]], part - part[0], buckets)


def feature_counts(texts: DataFrame, text_col: str = "text", buckets: int = 10_000) -> np.ndarray:
    """How many words and pairs of a whole table fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, _, found in _blocks(batch.column(0), buckets):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    rows = texts.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in rows.collect():  # at most one row for each bucket
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the source."""
    n, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_source + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of standard Gumbel noise that depends on the seed and key only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(2.0 ** 32)
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
             buckets: int = 10_000, id_col: str = "doc_id", text_col: str = "text",
             target_col: str = "text") -> DataFrame:
    """Weigh every document by its likeness to ``target``, and draw ``percent`` of those long enough.

    Returns (``id_col``, n_features, weight, score, rank), one row per input row.
    ``rank`` counts the drawn documents from 1, highest score first, ties to smaller
    ids; it is null for all others, as for those under ``least_words`` words.  Null
    texts and texts without a word have no features and weight 0, repeated rows are
    drawn one by one, a null id counts as an empty one for the noise and comes first
    in ties, and an empty table gives an empty result; an empty target favours
    what is rare in the documents.

    Ranks need no global sort: scores are few whole numbers, so counting them tells
    how many documents lie above each, and the noise spreads documents over them.
    """
    gains = bucket_gains(feature_counts(docs, text_col, buckets), feature_counts(target, target_col, buckets))
    kind = dict(docs.dtypes)[id_col]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, text, found in _blocks(batch.column(1), buckets):
                n = np.bincount(text, minlength=hi - lo)
                total = np.bincount(text, gains[found], minlength=hi - lo).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(n), pa.array(total // np.maximum(n, 1))],
                    ["id", "n_features", "weight"])

    weighed = docs.select(id_col, text_col).mapInArrow(weigh, f"id {kind}, n_features long, weight long")
    scored = workspace.materialize(docs.sparkSession, weighed.withColumns({
        "score": F.col("weight") + gumbel_noise(F.col("id"), seed),
        "long_enough": F.col("n_features") >= 2 * least_words - 1}), "resampling")

    everything = Window.partitionBy()
    levels = scored.where("long_enough").groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    levels = levels.select(
        F.col("score").alias("level"), F.floor(F.sum("n").over(everything) * percent / 100).alias("drawn"),
        (F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")).alias("above"))
    inside = F.row_number().over(Window.partitionBy("long_enough", "score").orderBy("id", "n_features"))
    place = F.col("above") + F.col("inside")
    return (scored.withColumn("inside", inside).join(levels, F.col("score") == F.col("level"), "left")
            .select(F.col("id").alias(id_col), "n_features", "weight", "score",
                    F.when(F.col("long_enough") & (place <= F.col("drawn")), place).alias("rank")))
