"""Plan shape of the labelling job, split reproducibility, and the error bounds
of the approximate reports against exact answers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from revlens.functions.text import word_set
from revlens.operators.split import assign_split
from revlens.plans import overlap, requests, training, words
from revlens.plans.labelling import build_labelled_pairs
from revlens.sources.tables import Tables


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_labelling_plan_is_jvm_only_with_inner_joins(spark, folder):
    t = Tables(spark, folder)
    plan = build_labelled_pairs(t.reviews, t.businesses, t.users)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "Python" not in plan and "Scan ExistingRDD" not in plan
    assert "LeftOuter" not in plan and "Inner" in plan
    assert "PushedFilters: [IsNotNull(text)" in plan or "IsNotNull(text)" in plan
    assert "ReadSchema: struct<user_id:string,business_id:string,review_stars:double,text:string>" in plan


def test_split_is_stable_and_balanced(spark, folder):
    rows = Tables(spark, folder).forum_comments.na.drop().select("comment_id")
    a = assign_split(rows.repartition(2), (0.33, 0.67), 1234, key="comment_id")
    b = assign_split(rows.repartition(7, "comment_id"), (0.33, 0.67), 1234, key="comment_id")
    assert a.exceptAll(b).count() == 0
    n = rows.count()
    share = a.filter(F.col("split") == "train").count() / n
    assert abs(share - 0.33) <= 3 * math.sqrt(0.33 * 0.67 / n)
    other = assign_split(rows, (0.33, 0.67), 99, key="comment_id")
    assert other.exceptAll(a).count() > 0
    job = training.train_test_split(spark, folder)
    assert job.count() == n and set(r[0] for r in job.select("split").distinct().collect()) == {"train", "test"}


def test_approx_distinct_words_within_bounds(spark, folder):
    got = {r.business_id: r for r in words.approx_distinct_words_by_business(spark, folder).collect()}
    r = Tables(spark, folder).reviews.select("review_id", "business_id", "text").distinct() \
        .filter("business_id IS NOT NULL AND text IS NOT NULL")
    counts = r.groupBy("business_id").agg(F.countDistinct("review_id").alias("k"))
    vocab = (r.select("business_id", F.explode_outer(word_set("text")).alias("w"))
             .groupBy("business_id").agg(F.countDistinct("w").alias("n")))
    exact = counts.join(vocab, "business_id")
    within5 = 0
    rows = exact.collect()
    for e in rows:
        g = got[e.business_id]
        assert g.reviews == e.k
        if e.n <= 100:
            assert g.distinct_words == e.n
        assert abs(g.distinct_words - e.n) <= 0.10 * e.n
        within5 += abs(g.distinct_words - e.n) <= 0.05 * e.n
    assert within5 >= 0.95 * len(rows)


def _rank_bounds(values, q, slack):
    values = sorted(values)
    n = len(values)
    lo = values[max(0, math.ceil((q - slack) * n) - 1)]
    hi = values[min(n - 1, math.ceil((q + slack) * n) - 1)]
    return lo, hi


def test_approx_overlap_quantiles(spark, folder):
    vals = [r.jaccard for r in overlap.overlap_scores(spark, folder).collect() if r.jaccard is not None]
    for r in overlap.approx_overlap_quantiles(spark, folder).collect():
        lo, hi = _rank_bounds(vals, r.q, 0.01)
        assert r.pairs == len(vals) and lo <= r.value <= hi


def test_approx_delay_quantiles(spark, folder):
    req = Tables(spark, folder).score_requests.distinct().collect()
    for r in requests.approx_request_delay_quantiles(spark, folder).collect():
        d = [(x.received_at - x.sent_at).total_seconds() for x in req if x.endpoint == r.endpoint]
        lo, hi = _rank_bounds(d, r.q, 0.001)
        assert r.requests == len(d) and lo - 1e-6 <= r.delay_s <= hi + 1e-6
