"""Case files, verdict explanations and model releases against plain versions."""

import os
import re

import pytest
from pyspark.sql import functions as F

from revlens.models import registry
from revlens.models.scoring import score
from revlens.models.training import TrainConfig
from revlens.plans import backfill, cases, encoding, release
from revlens.plans.training import trained_bundle
from revlens.streaming.scoring import score_requests


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_strongest_reviews(spark):
    rows = [("b", f"r{i}", 0.1 + i % 4 / 100, "Tea") for i in range(9)] + [
        ("b", "r0", 0.05, "Bars"), ("b", "r0", 0.05, "Zoo"), ("c", "r1", 0.3, "Tea")]
    found = cases.strongest_reviews(spark.createDataFrame(rows, "business_id string, review_id string, "
                                                                "score double, categories string"), 3)
    assert sorted(map(tuple, found.collect())) == [
        ("b", 1, "r0", "Bars", 0.05, 9), ("b", 2, "r4", "Tea", 0.1, 9), ("b", 3, "r8", "Tea", 0.1, 9),
        ("c", 1, "r1", "Tea", 0.3, 1)]


def test_case_files(spark, folder):
    found = cases.false_ad_case_files(spark, folder).collect()
    shares = {r.business_id: r for r in backfill.false_ad_share_by_business(spark, folder).collect() if r.false_ads}
    assert {r.business_id for r in found} == set(shares)
    by_business = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        by_business.setdefault(r.business_id, []).append(r)
    sarcastic = {r.review_id for r in backfill.sarcasm_scores(spark, folder).collect() if r.predict_label == "Sarcasm"}
    for mine in by_business.values():
        assert [r["rank"] for r in mine] == list(range(1, min(5, mine[0].flagged) + 1))
        assert [r.score for r in mine] == sorted(r.score for r in mine) and mine[-1].score < 0.4
        assert all(r.sarcastic == (r.review_id in sarcastic) and r.text is not None for r in mine)


@pytest.mark.parametrize("task", ["sarcasm", "ad"])
def test_explanations_equal_deleting_each_word(spark, folder, task):
    """Made-up reviews: repeated words, words inside others, accents apart from their letters, and a long text."""
    bundle = trained_bundle(spark, folder, task)
    texts = ["The food, the FOOD and foods the end", "cafét x_y good", "...", "",
             "of course it was great " + "really " * 80 + "aardvark zebra", "good"]
    requests = spark.createDataFrame(
        [(i, "/application/srd/" if task == "sarcasm" else "/application/fead/", t, "Tea, Bars")
         for i, t in enumerate(texts)], "request_id long, endpoint string, review string, description string")
    payload = F.to_json(F.struct("review", "description"))
    requests = requests.select("request_id", "endpoint", F.current_timestamp().alias("sent_at"),
                               F.current_timestamp().alias("received_at"), payload.alias("payload"))
    reported = "Sarcasm" if task == "sarcasm" else "False_Advertisement"
    scored = score_requests(requests, bundle, task).withColumn("predict_label", F.lit(reported))
    found = {}
    for r in cases.explain_verdicts(scored, bundle).orderBy("rank").collect():
        found.setdefault(r.request_id, []).append((r.word, round(r.effect, 9)))
    tries = []
    for i, text in enumerate(texts):
        lowered = text.lower()
        tries.append((i, None, lowered))
        tries += [(i, word, re.sub(rf"(?<![^\W]){word}(?![^\W])", "", lowered))
                  for word in set(re.findall(r"[^\W]+", lowered))]
    table = spark.createDataFrame([(*row, "tea, bars") for row in tries], "i int, word string, t string, d string")
    p1 = {(r.i, r.word): r.p1 if task == "sarcasm" else 1 - r.p1
          for r in score(table, bundle, review="t", description="d" if task == "ad" else None).collect()}
    for i in range(len(texts)):
        effects = sorted((-round(p1[i, None] - p, 9), word) for (n, word), p in p1.items() if n == i and word)
        assert [(word, -effect) for effect, word in effects[:3]] == found.get(i, [])


def test_parts_keep_equal_texts_together(spark, folder):
    for task, rows in (("ad", encoding.ad_input_rows(spark, folder)), ("sarcasm", encoding.sarcasm_input_rows(spark, folder))):
        parts = release.in_parts(rows, task)
        assert parts.groupBy(*release.TEXTS[task]).agg(F.countDistinct("part").alias("n")).filter("n > 1").count() == 0
        assert {r.part for r in parts.select("part").distinct().collect()} == set(release.PARTS)


def test_best_choice():
    def row(config_id, cutoff, f1):
        return {"config_id": config_id, "cutoff": cutoff, "choice_macro_f1": f1}
    rows = [row(3, 0.1, 0.5), row(2, 0.3, 0.7), row(2, 0.2, 0.7), row(5, 0.1, 0.7), row(1, 0.1, None)]
    assert release.best_choice(rows) is rows[2] and release.best_choice([]) is None
    assert release.best_choice(rows[4:]) is rows[4]


def test_release(spark, folder):
    found = release.model_release(spark, folder).collect()
    totals = {"ad": encoding.ad_input_rows(spark, folder).count(), "sarcasm": encoding.sarcasm_input_rows(spark, folder).count()}
    for task, total in totals.items():
        mine = [r for r in found if r.task == task]
        chosen, = [r for r in mine if r.released]
        assert chosen.choice_macro_f1 == max(r.choice_macro_f1 for r in mine)
        assert all(r.train_rows + r.choice_rows + r.final_rows == total for r in mine)
        assert all((r.final_accuracy is None) == (not r.released) for r in mine)
        folders = os.listdir(os.path.join(registry.stable_dir(spark, "bundles", task)))
        saved = [registry.load_bundle(spark, f"{registry.stable_dir(spark, 'bundles', task)}/{key}/{name}").config
                 for key in folders for name in os.listdir(f"{registry.stable_dir(spark, 'bundles', task)}/{key}/_complete")]
        released = [c["extra"]["release"] for c in saved if "release" in c["extra"]]
        assert {"config_id": chosen.config_id, "cutoff": chosen.cutoff} in released
        assert TrainConfig(task=task).extra == {}
