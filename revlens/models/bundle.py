"""Model bundles: a fitted pipeline, its configuration and its vocabulary.

Layout of a bundle folder: ``model/`` (a ``PipelineModel``), ``config/``
(a one-row JSON table) and ``vocabulary/`` (the ``(token, token_id)``
Parquet table the encoder reads).  Spark's writers create the folders.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from ..operators.encoder import SequenceEncoder


@dataclass
class Bundle:
    model: PipelineModel
    config: dict
    path: str | None = None

    @property
    def seq_len(self) -> int:
        return int(self.config["seq_len"])

    @property
    def task(self) -> str:
        return self.config["task"]


def save_vocabulary(vocabulary: DataFrame, path: str) -> str:
    """Write the ``(token, token_id)`` table into bundle folder ``path``."""
    vocab_path = f"{path}/vocabulary"
    vocabulary.select("token", "token_id").write.parquet(vocab_path)
    return vocab_path


def save_bundle(spark: SparkSession, model: PipelineModel, config: dict, path: str,
                vocabulary: DataFrame | None = None) -> str:
    """Write ``model`` and ``config`` (and ``vocabulary`` unless already there)
    below ``path``; returns ``path``."""
    vocab_path = save_vocabulary(vocabulary, path) if vocabulary is not None else f"{path}/vocabulary"
    for stage in model.stages:
        if isinstance(stage, SequenceEncoder):
            stage.setVocabularyPath(vocab_path)
    model.write().save(f"{path}/model")
    spark.createDataFrame([(json.dumps(config, sort_keys=True),)], "config string") \
        .write.text(f"{path}/config")
    return path


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Read a bundle written by ``save_bundle``; the encoder reads the bundle's own
    vocabulary and the configuration's ``seq_len``."""
    model = PipelineModel.load(f"{path}/model")
    config = json.loads(spark.read.text(f"{path}/config").first()["value"])
    for stage in model.stages:
        if isinstance(stage, SequenceEncoder):
            stage.setVocabularyPath(f"{path}/vocabulary")
            stage.setMaxLen(int(config["seq_len"]))
    return Bundle(model, config, path)
