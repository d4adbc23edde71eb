"""The joins and aggregations give the same answers when nothing is broadcast,
as on a cluster where the business and user tables exceed the broadcast limit,
and adaptive execution splits the hot business key."""

import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from revlens.plans import backfill, claims, drift, label_reports, labelling, overlap, words

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def no_broadcast(spark):
    old = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("job,sql", [
    (labelling.labelled_pairs, labelling.LABELLED_PAIRS_SQL),
    (overlap.overlap_scores, overlap.OVERLAP_SCORES_SQL),
    (label_reports.weak_label_by_business, label_reports.WEAK_LABEL_BY_BUSINESS_SQL),
    (words.category_counts, words.CATEGORY_COUNTS_SQL),
    (claims.description_claim_support, claims.DESCRIPTION_CLAIM_SUPPORT_SQL),
    (drift.user_star_drift, drift.USER_STAR_DRIFT_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_shuffle_joins(no_broadcast, job, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    df = job(no_broadcast, folder)
    assert_same(df, folder, sql)


def test_plan_uses_sort_merge_join(no_broadcast):
    from revlens.plans.labelling import build_labelled_pairs
    from revlens.sources.tables import Tables
    t = Tables(no_broadcast, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    df = build_labelled_pairs(t.reviews, t.businesses, t.users)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def split_join(df):
    """Whether adaptive execution split a join of this executed query."""
    return "SortMergeJoin(skew=true)" in df._jdf.queryExecution().executedPlan().toString()


def test_join_of_a_busy_business_is_split(no_broadcast):
    texts = [(f"r{i}", "hot" if i % 5 else f"b{i}", f"fine tea {i} " * 50) for i in range(4000)]
    reviews = no_broadcast.createDataFrame(texts, "review_id string, business_id string, text string").repartition(8)
    businesses = no_broadcast.createDataFrame(
        [("hot", "Tea, Coffee 77"), ("b5", "Tea"), ("b5", " Tea ,Bars"), ("none", "Bars")],
        "business_id string, categories string")
    found = claims.claim_support(reviews, businesses)
    got = {(r.business_id, r.category): (r.reviews, r.mentions, r.share) for r in found.collect()}
    assert got == {("hot", "Tea"): (3200, 3200, 1.0), ("hot", "Coffee 77"): (3200, 1, 1 / 3200),
                   ("b5", "Tea"): (1, 1, 1.0), ("b5", "Bars"): (1, 0, 0.0), ("none", "Bars"): (0, 0, None)}
    assert split_join(found)


def test_join_of_a_busy_user_is_split(no_broadcast):
    no_broadcast.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")  # texts are gone by then
    rows = [(f"r{i}", "hot" if i % 5 else f"u{i}", f"b{i % 900}", 3.0, f"tea {i * 7919 ** 9}", i) for i in range(4000)]
    reviews = no_broadcast.createDataFrame(
        rows, "review_id string, user_id string, business_id string, review_stars double, text string, n int") \
        .selectExpr("*", "timestamp_seconds(n * 100000) review_date").repartition(8)
    businesses = no_broadcast.createDataFrame([(f"b{i}", "Tea", 4.0) for i in range(900)],
                                              "business_id string, categories string, business_stars double")
    users = no_broadcast.createDataFrame([("hot", 4.0), ("u5", 2.0)], "user_id string, average_stars double")
    found = drift.user_stars_by_year(reviews, businesses, users)
    got = found.collect()
    assert sum(r.pairs for r in got) == sum(r.reviews for r in got) == 3201
    assert sum(r.hard_negatives for r in got) == 3200 and split_join(found)


def test_scoring_of_a_busy_business_is_split(no_broadcast, monkeypatch, tmp_path):
    monkeypatch.setattr(backfill, "trained_bundle", lambda *args: None)
    monkeypatch.setattr(backfill, "score", lambda rows, *args, **options: rows.withColumn("p1", F.length("review") / 1000))
    texts = [(f"r{i}", "hot" if i % 5 else f"b{i}", f"tea {i * 7919 ** 9} " * 15) for i in range(4000)]
    no_broadcast.createDataFrame(texts, "review_id string, business_id string, text string") \
        .repartition(8).write.parquet(str(tmp_path / "reviews.parquet"))
    no_broadcast.createDataFrame([("hot", "Tea"), ("b5", "Tea"), ("b5", "Bars")], "business_id string, categories string") \
        .write.parquet(str(tmp_path / "businesses.parquet"))
    found = backfill.false_ad_share_by_business(no_broadcast, str(tmp_path))
    want = sum(len(text) < 400 for _, business, text in texts if business == "hot")
    got = {r.business_id: (r.pairs, r.false_ads) for r in found.collect()}
    assert set(got) == {"hot", "b5"} and got["hot"] == (3200, want) and got["b5"][0] == 2
    assert split_join(found)
