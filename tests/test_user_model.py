"""Scoring encoded rows with a model supplied by the user, batched through Arrow."""

import os

import numpy as np
from pyspark.sql import functions as F

from revlens.models.scoring import predict_batch
from revlens.plans.encoding import encode_comments


def test_user_model_matches_formula(spark):
    def make_model():
        # A fixed formula standing in for a trained network: the sigmoid of the
        # mean of (id % 7 - 3) over non-padding positions.
        def predict(indices: np.ndarray, segments: np.ndarray) -> np.ndarray:
            mask = indices != 0
            vals = np.where(mask, indices % 7 - 3, 0).sum(axis=1) / np.maximum(mask.sum(axis=1), 1)
            return 1.0 / (1.0 + np.exp(-vals))
        return predict

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    enc = encode_comments(spark, folder)
    scored = enc.withColumn("p", predict_batch(make_model, ["indices", "segments"], 64))
    nonpad = F.filter("indices", lambda i: i != 0)
    mean = F.aggregate(nonpad, F.lit(0.0), lambda acc, i: acc + (i % 7 - 3)) / F.greatest(F.size(nonpad), F.lit(1))
    want = scored.withColumn("q", 1.0 / (1.0 + F.exp(-mean)))
    worst = want.select(F.max(F.abs(F.col("p") - F.col("q")))).first()[0]
    assert worst < 1e-12 and want.filter(F.col("p").isNull()).count() == 0
