"""Models: soft targets are recovered, a planted signal is learned, a reloaded
bundle scores the same, and the trained jobs report sensible quality."""

import math
import os

from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from revlens.models.bundle import load_bundle
from revlens.models.scoring import score
from revlens.models.training import TrainConfig, class1_probability, fit_soft_target_lr, train_sarcasm
from revlens.sources.tables import Tables
from revlens.sources.vocabulary import vocabulary_table
from revlens.workspace import new_run_dir


def test_soft_targets_recovered(spark):
    df = spark.createDataFrame([(Vectors.dense([1.0, 0.0]), 0.6), (Vectors.dense([0.0, 1.0]), 0.2),
                                (Vectors.dense([0.0, 0.0]), 0.1)], ["vector", "target"])
    m = fit_soft_target_lr(df, rounds=200, reg_param=0.0)
    got = [r.p1 for r in class1_probability(m.transform(df)).collect()]
    for g, want in zip(got, [0.6, 0.2, 0.1]):
        assert math.isclose(g, want, abs_tol=1e-4)


def _comments(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    t = Tables(spark, folder)
    return t, t.forum_comments.na.drop()


def test_planted_signal_and_reload(spark):
    t, rows = _comments(spark)
    # The marker word is made up for the test and planted in every positive comment.
    planted = rows.withColumn("comment", F.when(F.col("label") == 1, F.concat(F.lit("zorbly "), "comment"))
                              .otherwise(F.col("comment")))
    path = new_run_dir(spark, "test-bundle")
    result = train_sarcasm(spark, planted, vocabulary_table(t.vocab_lines), TrainConfig(task="sarcasm"), path)
    micro = {r.report_row: r for r in result.report.collect()}["micro"]
    assert micro.accuracy > 0.95
    reloaded = load_bundle(spark, path)
    assert reloaded.seq_len == 64 and reloaded.task == "sarcasm"
    sample = planted.select("comment_id", F.lower("comment").alias("review"))
    a = score(sample, result.bundle).select("comment_id", F.col("p1").alias("a"))
    b = score(sample, reloaded).select("comment_id", F.col("p1").alias("b"))
    diffs = a.join(b, "comment_id").select(F.max(F.abs(F.col("a") - F.col("b")))).first()[0]
    assert diffs < 1e-12


def test_score_keeps_original_columns(spark):
    t, rows = _comments(spark)
    path = new_run_dir(spark, "test-bundle")
    result = train_sarcasm(spark, rows, vocabulary_table(t.vocab_lines), TrainConfig(task="sarcasm", epoch=2),
                           path)
    df = spark.createDataFrame([(1, "Oh Great", "oh great")], "id int, review string, low string")
    out = score(df, result.bundle, review="low").first()
    assert out.review == "Oh Great" and 0.0 <= out.p1 <= 1.0 and set(out.asDict()) == {"id", "review", "low", "p1"}
