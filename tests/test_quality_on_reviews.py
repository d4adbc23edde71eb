"""The sarcasm model's accuracy on reviews, estimated from comments that resemble them."""

import os
import random

import pytest
from pyspark.sql import functions as F

from revlens.plans import training, transfer
from revlens.sources.tables import Tables


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("name", ["sf0.01", "odd", "sf0.1"])
def test_counts_and_accuracy_agree_with_the_training_report(spark, name):
    rows = transfer.sarcasm_quality_on_reviews(spark, folder(name)).orderBy("likeness_group").collect()
    report = training.sarcasm_model_training(spark, folder(name)).filter("report_row = 'micro'").first()
    comments, reviews = sum(r.comments for r in rows), sum(r.reviews for r in rows)
    assert comments == report.support
    assert reviews == Tables(spark, folder(name)).reviews.filter("text is not null").select("review_id").distinct().count()
    assert sum(r.accuracy * r.comments for r in rows) / comments == pytest.approx(report.accuracy)
    assert {r.estimated_accuracy for r in rows} == {rows[0].estimated_accuracy}
    assert rows[0].estimated_accuracy == pytest.approx(sum(r.accuracy * r.reviews for r in rows) / reviews)
    if comments >= 500:
        assert rows[9].reviews > sum(r.reviews for r in rows[:5])


@pytest.mark.parametrize("comments, reviews", [(0, 4), (1, 4), (7, 0), (10, 30), (47, 60)])
def test_groups_equal_a_plain_version(spark, comments, reviews):
    rng = random.Random(comments)
    said = [(i, rng.choice([0.1, 0.2, 0.5, 0.5, 0.9]), rng.randint(0, 1), rng.random() < 0.7) for i in range(comments)]
    read = [(rng.choice([0.05, 0.2, 0.4, 0.5, 0.95]),) for _ in range(reviews)]
    found = transfer.quality_by_likeness(
        spark.createDataFrame(said, "comment_id long, likeness double, label int, correct boolean"),
        spark.createDataFrame(read, "likeness double")).collect()
    ordered, groups = sorted(said, key=lambda c: (c[1], c[0])), []
    for g in range(10):
        size = comments // 10 + (g < comments % 10)
        if size:
            groups.append(ordered[:size])
            ordered = ordered[size:]
    places = [max([g for g, group in enumerate(groups) if like >= group[0][1]], default=0) for like, in read]
    assert [(r.likeness_group, r.comments, r.reviews) for r in found] == [
        (g + 1, len(group), places.count(g)) for g, group in enumerate(groups)]
    for r, group in zip(found, groups):
        assert r.accuracy == pytest.approx(sum(c[3] for c in group) / len(group))
        assert r.constant_baseline == pytest.approx(sum(c[2] == 0 for c in group) / len(group))
        assert (r.estimated_accuracy is None) == (reviews == 0)


def test_no_text_helps_to_judge_itself_or_an_equal_text(spark, monkeypatch):
    """Record which texts each model is trained on."""
    bundle = training.trained_bundle(spark, folder("sf0.01"), "sarcasm")
    texts = [f"made-up text {i % 20}" for i in range(60)]
    comments = spark.createDataFrame([(i, i % 2, t) for i, t in enumerate(texts)], "comment_id long, label int, review string")
    reviews = spark.createDataFrame([(t.upper(),) for t in texts[:30]], "review string")
    judged = transfer.judged_texts(comments, reviews, bundle).withColumn("seen", F.col("vector").cast("string"))
    seen, fit = [], transfer.fit_label_lr

    def watched(train, *args, **options):
        seen.append({r.seen for r in train.select("seen").distinct().collect()})
        return fit(train, *args, **options)

    monkeypatch.setattr(transfer, "fit_label_lr", watched)
    found = transfer.review_likeness(judged)
    assert found.count() == 90 and len(seen) == 2 and seen[0] and seen[1] and not seen[0] & seen[1]
    assert transfer.review_likeness(judged.filter("half = 0")).select("likeness").distinct().collect() == [(0.5,)]
    assert transfer.review_likeness(judged.limit(0)).count() == 0
