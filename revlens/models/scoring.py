"""Scoring tables or micro-batches with a bundle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .bundle import Bundle
from .training import class1_probability


def score(df: DataFrame, bundle: Bundle, review: str = "review", description: str | None = None,
          out: str = "p1") -> DataFrame:
    """Add ``out`` = class-1 probability of each row under ``bundle``.

    ``review`` (and for the ad task ``description``) name the text columns the
    bundle reads; other columns, including any existing ``review`` or
    ``description``, come back unchanged.
    """
    cols = df.columns
    if bundle.task == "ad" and description is None:
        raise ValueError("the ad task scores (review, description) pairs")
    src, restore = df, {}
    for target, source in (("review", review), ("description", description)):
        if source is None or source == target:
            continue
        if target in cols:
            src = src.withColumnRenamed(target, f"__kept_{target}")
            restore[f"__kept_{target}"] = target
        src = src.withColumn(target, F.col(source))
    scored = class1_probability(bundle.model.transform(src), out)
    added = {"features", "terms", "vector", "rawPrediction", "probability", "prediction",
             "review", "description"}
    scored = scored.drop(*[c for c in scored.columns
                           if c in added and (c not in cols or c in restore.values())])
    for kept, target in restore.items():
        scored = scored.withColumnRenamed(kept, target)
    return scored


def predict_batch(model_fn, input_cols: list[str], seq_len: int, batch_size: int = 128) -> Column:
    """A column scoring ``input_cols`` (``indices``, ``segments`` arrays of length
    ``seq_len``) with a user model, batched through Arrow by ``predict_batch_udf``.

    ``model_fn`` is a zero-argument factory, called once per Python worker, that
    returns a function from the two NumPy arrays (batch x ``seq_len``) to one
    probability per row; so a network trained elsewhere can score whole tables.
    """
    from pyspark.ml.functions import predict_batch_udf
    udf = predict_batch_udf(model_fn, return_type=T.DoubleType(), batch_size=batch_size,
                            input_tensor_shapes=[[seq_len] for _ in input_cols])
    return udf(*[F.col(c) for c in input_cols])
