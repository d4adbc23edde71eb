"""The parts of the scoring results that the data alone decides equal SQL."""

import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from revlens.plans import requests
from revlens.streaming import hourly, scoring


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_sarcasm_stream_fixed_columns(spark, folder):
    df = scoring.sarcasm_scoring_stream(spark, folder)
    fixed = df.select("request_id", "review", "reject_reason", "logged",
                      F.col("predict_label").isNotNull().alias("has_verdict"))
    assert_same(fixed, folder, requests.SARCASM_RESULT_FIXED_SQL)
    assert df.filter(F.col("predict_label").isNotNull()
                     & ~F.col("predict_label").isin("Sarcasm", "Not_Sarcasm")).count() == 0


def test_ad_stream_fixed_columns(spark, folder):
    df = scoring.ad_scoring_stream(spark, folder)
    fixed = df.select("request_id", "review", "description", "reject_reason", "logged",
                      F.col("predict_label").isNotNull().alias("has_verdict"))
    assert_same(fixed, folder, requests.AD_RESULT_FIXED_SQL)


def test_verdict_hourly_fixed_counts(spark, folder):
    df = hourly.verdict_stream_hourly(spark, folder)
    assert df.filter(F.col("positive") + F.col("negative") + F.col("unlabelled") != F.col("requests")).count() == 0
    assert_same(df.select("endpoint", "hour", "requests", "logged", "unlabelled"), folder,
                requests.VERDICT_HOURLY_FIXED_SQL)


def test_responses_echo_inputs(spark, folder):
    import json
    got = {r.request_id: (r.endpoint, json.loads(r.response))
           for r in requests.scoring_responses(spark, folder).collect()}
    parsed = {r.request_id: r for r in requests.request_parsing(spark, folder).collect()}
    assert set(got) == set(parsed)
    for rid, (endpoint, body) in got.items():
        p = parsed[rid]
        keys = {"review", "predict_label"} | ({"description"} if endpoint == "/application/fead/" else set())
        assert set(body) == keys and body["review"] == p.review
        if "description" in body:
            assert body["description"] == p.description
