"""Laws of the training, history, reload and evaluation jobs."""

import math
import os

import pytest
from pyspark.sql import functions as F

from revlens.plans import encoding, training


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_ad_training_report(spark, folder):
    rep = training.ad_model_training(spark, folder).collect()
    n = encoding.ad_model_inputs(spark, folder).count()
    by_split = {}
    for r in rep:
        assert 0 <= r.precision <= 1 and 0 <= r.recall <= 1 and 0 <= r.f1 <= 1
        if r.report_row in ("Fake", "Real") and r.cutoff == 0.4:
            by_split[r.split] = by_split.get(r.split, 0) + r.support
    assert sum(by_split.values()) == n
    for split in ("train", "test"):
        recall = [r.recall for r in sorted((r for r in rep if r.split == split and r.report_row == "Real"),
                                           key=lambda r: r.cutoff)]
        assert recall == sorted(recall, reverse=True)
        micro = [r for r in rep if r.split == split and r.report_row == "micro"]
        assert all(math.isclose(r.precision, r.accuracy) for r in micro)


def test_history_laws(spark, folder):
    hist = training.training_history(spark, folder, rounds=10).collect()
    assert {r.round for r in hist} == set(range(1, 11))
    support = {}
    for r in hist:
        key = (r.task, r.split, r.cutoff, r.report_row)
        support.setdefault(key, set()).add(r.support)
        assert 0 <= r.accuracy <= 1 and 0 <= r.f1 <= 1
    assert all(len(v) == 1 for v in support.values())
    final = {r.report_row: r for r in training.sarcasm_model_training(spark, folder).collect()}
    last = {r.report_row: r for r in hist if r.task == "sarcasm" and r.round == 10}
    for name, r in final.items():
        assert math.isclose(r.f1, last[name].f1, abs_tol=1e-9) and r.support == last[name].support


def test_bundle_reload(spark, folder):
    df = training.model_bundle_reload(spark, folder)
    row = df.agg(F.max(F.abs(F.col("p_saved") - F.col("p_reloaded"))).alias("d"),
                 F.min("seq_len").alias("lo"), F.max("seq_len").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    assert row.d <= 1e-12 and row.lo == row.hi == 64
    assert row.n == encoding.sarcasm_model_inputs(spark, folder).count()


def test_bundle_evaluation_supports(spark, folder):
    rep = {r.report_row: r for r in training.bundle_evaluation(spark, folder).collect()}
    rows = encoding.sarcasm_input_rows(spark, folder)
    assert rep["micro"].support == rows.count()
    assert rep["Sarcasm"].support == rows.filter("label = 1").count()
