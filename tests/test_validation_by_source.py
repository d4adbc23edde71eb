"""Cross-validation by source, and training without sarcastic reviews."""

import math
import os

import pytest
from pyspark.sql import functions as F

from revlens.models import registry
from revlens.models.training import TrainConfig
from revlens.plans import encoding, validation
from revlens.plans.training import vocabulary_rows


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_laws_of_unseen_source_validation(spark, folder):
    found = validation.unseen_source_validation(spark, folder).collect()
    inputs = {"ad": encoding.ad_input_rows(spark, folder).select(F.col("categories").alias("source")),
              "sarcasm": encoding.sarcasm_input_rows(spark, folder).select(F.col("subreddit").alias("source"))}
    for task, rows in inputs.items():
        mine, total, n = [r for r in found if r.task == task], rows.count(), rows.distinct().count()
        assert len({r.fold for r in mine}) == len(mine) <= 5
        assert sum(r.test_rows for r in mine) == total and sum(r.sources for r in mine) == n
        for r in mine:
            assert r.train_rows + r.test_rows == total and abs(r.sources - n / 5) <= 1.6 * math.sqrt(n)
            assert 0 <= r.accuracy <= 1 and 0 <= r.macro_f1 <= 1 and 0 <= r.constant_baseline <= 1


def test_no_source_helps_to_judge_itself(spark, folder, monkeypatch):
    """Record what each model is trained on."""
    seen, fit = [], validation.fit_task

    def watched(task, feats, rounds, reg_param):
        used = {r.source for r in feats.filter("split = 'train'").select("source").distinct().collect()}
        held = {r.source for r in feats.filter("split = 'test'").select("source").distinct().collect()}
        seen.append((used, held))
        return fit(task, feats, 1, reg_param)

    monkeypatch.setattr(validation, "fit_task", watched)
    rows = encoding.sarcasm_input_rows(spark, folder)
    found = validation.validate_by_source(spark, "sarcasm", rows, "subreddit", vocabulary_rows(spark, folder),
                                          TrainConfig(task="sarcasm"))
    assert found.count() == len(seen) > 1
    assert all(used and held and not used & held for used, held in seen)
    every = {r.subreddit for r in rows.select("subreddit").distinct().collect()}
    assert set().union(*(held for _, held in seen)) == every and all(used | held == every for used, held in seen)


def test_a_single_source_cannot_be_judged(spark, folder):
    rows = encoding.sarcasm_input_rows(spark, folder).withColumn("subreddit", F.lit("one"))
    row, = validation.validate_by_source(spark, "sarcasm", rows, "subreddit", vocabulary_rows(spark, folder),
                                         TrainConfig(task="sarcasm")).collect()
    assert (row.sources, row.train_rows, row.test_rows) == (1, 0, rows.count())
    assert row.accuracy is None and row.macro_f1 is None and 0 < row.constant_baseline < 1


def test_training_without_sarcasm(spark, folder):
    found = {r.training_set: r for r in validation.ad_training_without_sarcasm(spark, folder).collect()}
    every, plain = found["all"], found["without_sarcasm"]
    assert 0 < plain.train_pairs < every.train_pairs
    assert plain.test_pairs == every.test_pairs and plain.constant_baseline == every.constant_baseline
    assert all(0 <= r.accuracy <= 1 and r.log_loss > 0 for r in found.values())
    config = TrainConfig(task="ad", extra={"training_set": "without_sarcasm"})
    bundles = registry.registry_dir(spark, folder, "ad", config.seq_len, config.epoch, config)
    name = max(os.listdir(f"{bundles}/_complete"))
    saved = registry.load_bundle(spark, f"{bundles}/{name}")
    assert saved.config["extra"] == {"training_set": "without_sarcasm"} and saved.task == "ad"
    assert registry.registry_dir(spark, folder, "ad", config.seq_len, config.epoch) != bundles
