"""Fixed-width features of an encoded text or pair for the stand-in classifiers.

Each non-padding piece id becomes a term tagged with its segment
(``0:2023``, ``1:2023``), each pair of adjacent pieces in one segment a
term such as ``0:2023_2017``, and an id present in both segments of a pair
also becomes ``b:2023``; so a linear model sees review words and phrases,
description words and their overlap.  Terms are hashed into a sparse vector by ``HashingTF``.
All stages are persistable.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.feature import HashingTF
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from ..constants import DEFAULT_WIDTH
from ..functions.wordpiece import terms


class SequenceTerms(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``terms`` from struct column ``features``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("terms", terms("features"))


def terms_stage() -> SequenceTerms:
    """Stage adding ``terms`` from struct column ``features``."""
    return SequenceTerms()


def hashing_stage(width: int = DEFAULT_WIDTH, out: str = "vector") -> HashingTF:
    """Stage hashing ``terms`` into a sparse vector column ``out``."""
    return HashingTF(inputCol="terms", outputCol=out, numFeatures=width)


def featurize(df: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``terms`` and ``vector`` to a table with an encoding struct ``features``."""
    return hashing_stage(width).transform(terms_stage().transform(df))
