"""Laws of the backfill, share and rescore reports."""

import os

import pytest
from pyspark.sql import functions as F

from revlens.plans import backfill
from revlens.sources.tables import Tables


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_rescore_sums_match_logs(spark, folder):
    got = backfill.log_rescore_agreement(spark, folder)
    t = Tables(spark, folder)
    for name, log in (("sarcasm", t.sarcasm_log), ("ad", t.ad_log)):
        want = {r.predict_label: r["count"] for r in log.groupBy("predict_label").count().collect()}
        have = {r.logged_label: r.rows for r in got.filter(F.col("log") == name)
                .groupBy("logged_label").agg(F.sum("rows").alias("rows")).collect()}
        assert have == want


def test_backfill_verdict_laws(spark, folder):
    s = backfill.review_sarcasm_backfill(spark, folder)
    assert s.filter((F.col("p_sarcasm") > 0.5) != (F.col("predict_label") == "Sarcasm")).count() == 0
    assert s.count() == s.select("review_id").distinct().count()
    a = backfill.ad_pair_backfill(spark, folder)
    assert a.filter((F.col("score") < 0.4) != (F.col("predict_label") == "False_Advertisement")).count() == 0
    assert a.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_false_ad_share_law(spark, folder):
    shares = backfill.false_ad_share_by_business(spark, folder)
    mins = backfill.ad_scores(spark, folder).groupBy("business_id").agg(F.min("score").alias("lo"))
    j = shares.join(mins, "business_id")
    assert j.filter((F.col("share") == 0) != (F.col("lo") >= 0.4)).count() == 0


def test_sarcasm_share_reviews_fixed_by_data(spark, folder):
    got = {r.business_id: r.reviews for r in backfill.sarcasm_share_by_business(spark, folder).collect()}
    r = Tables(spark, folder).reviews.filter("text IS NOT NULL AND business_id IS NOT NULL")
    want = {x.business_id: x.n for x in r.groupBy("business_id").agg(F.countDistinct("review_id").alias("n")).collect()}
    assert got == want
