"""The encoding pipeline stage."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param.shared import HasInputCols, HasOutputCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..constants import DEFAULT_SEQ_LEN, DEFAULT_WIDTH
from ..functions.wordpiece import encode, vectors
from ..sources.vocabulary import load_vocabulary


class SequenceEncoder(Transformer, HasInputCols, HasOutputCol,
                      DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``outputCol`` = struct ``(indices, segments)``: one text column encoded
    alone, or two encoded as a pair, at length ``maxLen``, with the vocabulary
    stored as a ``(token, token_id)`` Parquet table at ``vocabularyPath``.
    Input texts are lower-cased first.  Every other column is kept."""

    maxLen = Param(Params._dummy(), "maxLen", "encoded length", TypeConverters.toInt)
    vocabularyPath = Param(Params._dummy(), "vocabularyPath",
                           "Parquet (token, token_id) vocabulary", TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols=None, outputCol="features", maxLen=DEFAULT_SEQ_LEN,
                 vocabularyPath=None):
        super().__init__()
        self._setDefault(outputCol="features", maxLen=DEFAULT_SEQ_LEN)
        self._set(**self._input_kwargs)

    @keyword_only
    def setParams(self, inputCols=None, outputCol="features", maxLen=DEFAULT_SEQ_LEN,
                  vocabularyPath=None):
        return self._set(**self._input_kwargs)

    def setMaxLen(self, value: int) -> "SequenceEncoder":
        return self._set(maxLen=value)

    def getMaxLen(self) -> int:
        return self.getOrDefault(self.maxLen)

    def setVocabularyPath(self, value: str) -> "SequenceEncoder":
        return self._set(vocabularyPath=value)

    def getVocabularyPath(self) -> str:
        return self.getOrDefault(self.vocabularyPath)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        spark = SparkSession.active()
        vocab = load_vocabulary(spark, self.getVocabularyPath())
        cols = self.getInputCols()
        lowered = [f"_lc{i}" for i in range(len(cols))]
        tmp = dataset
        for c, lc in zip(cols, lowered):
            tmp = tmp.withColumn(lc, F.lower(F.col(c)))
        out = encode(tmp, lowered, vocab.mapping, vocab.specials, self.getMaxLen(), self.getOutputCol())
        return out.drop(*lowered)


class SequenceVectors(SequenceEncoder):
    """Adds ``outputCol`` = the hashed terms of one text column or a pair, as a sparse vector of ``width``.

    The vector is that of ``SequenceEncoder``, ``SequenceTerms`` and ``HashingTF`` in turn, in one step.
    """

    width = Param(Params._dummy(), "width", "length of the vectors", TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCols=None, outputCol="vector", maxLen=DEFAULT_SEQ_LEN, vocabularyPath=None,
                 width=DEFAULT_WIDTH):
        given = self._input_kwargs
        super().__init__()
        self._setDefault(outputCol="vector", width=DEFAULT_WIDTH)
        self._set(**given)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vocab = load_vocabulary(SparkSession.active(), self.getVocabularyPath())
        cols = self.getInputCols()
        lowered = [f"_lc{i}" for i in range(len(cols))]
        tmp = dataset.withColumns({lc: F.lower(F.col(c)) for c, lc in zip(cols, lowered)})
        found = vectors(lowered, vocab.mapping, vocab.specials, self.getMaxLen(), self.getOrDefault(self.width))
        return tmp.withColumn(self.getOutputCol(), found).drop(*lowered)
