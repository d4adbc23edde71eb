"""Review-pair encodings, the configuration grid and the ad and sarcasm reports, against plain recounts."""

import os

import pytest
from pyspark.sql import functions as F

from revlens.functions.wordpiece import PieceEncoder
from revlens.models.training import stored_features
from revlens.plans import backfill, encoding, release, training
from revlens.sources.tables import Tables


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def encoded(vocab, first, second=None, size=64):
    """``indices`` and ``segments`` by dropping the last piece of the longer text until both fit."""
    split = PieceEncoder(vocab.mapping.value).pieces
    cls, sep = vocab.specials["[CLS]"], vocab.specials["[SEP]"]
    a, b = split(first), split(second) if second is not None else None
    while len(a) + len(b or []) > size - (2 if b is None else 3):
        (a if b is None or len(a) > len(b) else b).pop()
    ids = [cls, *a, sep] + ([*b, sep] if b is not None else [])
    kinds = [0] * (len(a) + 2) + [1] * (len(b) + 1 if b is not None else 0)
    return ids + [0] * (size - len(ids)), kinds + [0] * (size - len(kinds))


def test_review_pairs_and_model_inputs(spark, folder):
    vocab = encoding.vocabulary(spark, folder)
    pairs = encoding.encode_review_pairs(spark, folder).collect()
    t = Tables(spark, folder)
    texts = {r.review_id: r.text for r in t.reviews.select("review_id", "text").collect()}
    assert len(pairs) == encoding.review_category_rows(t.reviews, t.businesses).count() > 0
    for r in pairs:
        assert (r.indices, r.segments) == encoded(vocab, texts[r.review_id], r.categories)
    for r in encoding.ad_model_inputs(spark, folder).collect():
        assert (r.indices, r.segments) == encoded(vocab, r.text.lower(), r.categories.lower())
    comments = {r.comment_id: r for r in encoding.sarcasm_input_rows(spark, folder).collect()}
    inputs = encoding.sarcasm_model_inputs(spark, folder).collect()
    assert len(inputs) == len(comments)
    for r in inputs:
        source = comments[r.comment_id]
        assert (r.indices, r.segments, r.label) == (*encoded(vocab, source.comment.lower()), source.label)


def test_config_grid_takes_every_valid_length(spark, folder, tmp_path):
    for name in os.listdir(folder):
        if name != "train_configs.parquet":
            os.symlink(os.path.join(folder, name), tmp_path / name)
    lengths = [("bert_siamese", 1), ("bert_siamese", 3), ("bert_sarcasm", 1), ("bert_sarcasm", 2),
               ("bert_sarcasm", 512), ("bert_sarcasm", 513)]
    schema = Tables(spark, folder).train_configs.schema
    rows = [{"config_id": i, "model_name": name, "seq_len": size, "epoch": 1} for i, (name, size) in enumerate(lengths)]
    spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema) \
        .write.parquet(str(tmp_path / "train_configs.parquet"))
    got = {r.config_id: r for r in training.config_grid_training(spark, str(tmp_path)).collect()}
    assert sorted(got) == list(range(6))
    assert [got[i].status for i in range(6)] == ["trained"] * 5 + ["bad_seq_len"]
    assert all(0 <= got[i].test_accuracy <= 1 for i in range(2, 5)) and got[5].test_accuracy is None


def test_ad_reports_count_every_pair(spark, folder):
    pairs = encoding.ad_input_rows(spark, folder)
    labels = {r.label: r["count"] for r in pairs.groupBy("label").count().collect()}
    by_label = {r.label: r for r in training.ad_score_by_label(spark, folder).collect()}
    assert {name: r.pairs for name, r in by_label.items()} == labels
    below = sum(r.below_cutoff for r in by_label.values())
    report = [r for r in training.ad_bundle_evaluation(spark, folder).collect() if r.cutoff == 0.4]
    support = {r.report_row: r.support for r in report}
    assert support["micro"] == sum(labels.values()) == support["Fake"] + support["Real"]
    assert support["Real"] == pairs.filter("target >= 0.4").count()
    fake = next(r for r in report if r.report_row == "Fake")
    assert below * fake.precision == pytest.approx(fake.recall * fake.support)


def test_shares_follow_the_scores(spark, folder):
    t = Tables(spark, folder)
    stars = t.reviews.filter("text IS NOT NULL").dropDuplicates(["review_id"]).groupBy("review_stars").count()
    flagged = backfill.sarcasm_scores(spark, folder).filter("predict_label = 'Sarcasm'").count()
    got = backfill.sarcasm_by_stars(spark, folder).collect()
    assert {r.review_stars: r.reviews for r in got} == {r.review_stars: r["count"] for r in stars.collect()}
    assert sum(r.sarcastic for r in got) == flagged
    want = {}
    for r in backfill.ad_scores(spark, folder).collect():
        for name in {part.strip() for part in r.categories.split(",")} - {""}:
            pairs, fake = want.get(name, (0, 0))
            want[name] = pairs + 1, fake + (r.score < 0.4)
    assert {r.category: (r.pairs, r.false_ads) for r in backfill.ad_verdict_by_category(spark, folder).collect()} == want


def test_sequence_features_hash_every_text(spark, folder):
    t = Tables(spark, folder)
    got = training.sequence_features(spark, folder)
    counts = {r.kind: r["count"] for r in got.groupBy("kind").count().collect()}
    assert counts == {"comment": t.forum_comments.filter("comment IS NOT NULL").count(),
                      "review_pair": encoding.review_category_rows(t.reviews, t.businesses).count()}
    for r in got.filter(F.size("terms") > 0).limit(200).collect():
        assert r.vector.numNonzeros() <= len(set(r.terms)) and sum(r.vector.values) == len(r.terms)


def test_grid_and_release_match_reviews_once(spark, folder, monkeypatch):
    plans = []

    def stop_after_reading(spark, task, rows, *args, **options):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        raise InterruptedError

    for module, job in ((training, training.config_grid_training), (release, release.model_release)):
        monkeypatch.setattr(module, "task_features", stop_after_reading)
        with pytest.raises(InterruptedError):
            job(spark, folder)
    assert len(plans) == 2 and not any("Join" in plan for plan in plans)
    stored, fresh = (job(spark, folder) for job in (encoding.stored_ad_input_rows, encoding.ad_input_rows))
    assert stored.dtypes == fresh.dtypes and sorted(stored.collect()) == sorted(fresh.collect())


def test_fits_read_only_their_rows(spark, tmp_path):
    rows = spark.createDataFrame([(i, "train" if i % 4 else "test") for i in range(40)], "n int, split string")
    stored = stored_features(spark, rows, str(tmp_path / "rows"))
    train = stored.filter("split = 'train'")
    assert sorted(train.select("n", "split").collect()) == [(i, "train") for i in range(40) if i % 4]
    assert train.inputFiles() and sorted(stored.dtypes) == sorted(rows.dtypes)
    assert "PartitionFilters: [isnotnull(split" in train._jdf.queryExecution().executedPlan().toString()
    assert stored_features(spark, rows.limit(0), str(tmp_path / "none")).count() == 0
