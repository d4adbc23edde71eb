"""Quantiles, drift reports and hourly monitors against plain counts."""

import math
import os
import random

import pytest

from oracle import assert_same
from revlens.operators.quantiles import exact_quantiles
from revlens.plans import drift
from revlens.plans.requests import REQUEST_VOLUME_HOURLY_SQL, VERDICT_HOURLY_FIXED_SQL
from revlens.plans.training import trained_bundle
from revlens.sources.tables import Tables, table_path
from revlens.streaming import hourly, sources
from revlens.workspace import new_run_dir
from test_streams import split_feed, stage


def data(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_quantiles_equal_a_sort(spark):
    draw = random.Random(6)
    groups = {"many": [draw.random() for _ in range(5000)], "ties": [0.5] * 900 + [0.25] * 100, "one": [0.7],
              "ten": [i / 10 for i in range(10)], None: [0.1, 0.2]}
    rows = [(name, value) for name, values in groups.items() for value in values] + [("nulls", None), ("one", None)]
    table = spark.createDataFrame(rows, "name string, score double").repartition(5)
    percents = {"low": 10, "mid": 50, "high": 90}
    found = {r.name: (r.low, r.mid, r.high) for r in exact_quantiles(table, ["name"], "score", percents).collect()}
    assert found.pop(None, None) in (None, (0.1, 0.1, 0.2))
    del groups[None]
    assert found == {name: tuple(sorted(values)[math.ceil(len(values) * p / 100) - 1] for p in percents.values())
                     for name, values in groups.items()}


def test_ad_bundle_drift_counts_every_request(spark):
    folder = data("odd")
    found = drift.ad_bundle_drift(spark, folder).collect()
    requests = Tables(spark, folder).score_requests.filter("endpoint = '/application/fead/'")
    assert sum(r.requests for r in found) == requests.select("request_id").distinct().count()
    for r in found:
        assert r.month.day == 1 and r.scored <= r.requests and 0 <= r.p10 <= r.p50 <= r.p90 <= 1
        assert r.false_share == r.false_ads / r.scored and (r.p50 < 0.4) == (r.false_share >= 0.5)


def test_month_without_a_score(spark):
    scored = spark.createDataFrame([("2026-07-03 10:00:00", None, None), ("2026-08-31 23:59:59", 0.3, "False_Advertisement")],
                                   "t string, p1 double, predict_label string").selectExpr(
        "cast(t as timestamp) sent_at", "p1", "predict_label")
    july, august = drift.score_drift(scored).orderBy("month").collect()
    assert tuple(july)[1:] == (1, 0, 0, None, None, None, None, None)
    assert tuple(august)[1:] == (1, 1, 1, 1.0, 0.3, 0.3, 0.3, 0.3)


def test_running_mean_of_a_user(spark):
    """Made-up reviews: repeats count once, and years without a review have no row."""
    reviews = spark.createDataFrame(
        [("a", "u", "b", 5.0, "tea", "2020-12-31 23:00:00"), ("a", "u", "b", 5.0, "tea", "2020-12-31 23:00:00"),
         ("c", "u", "b", 1.0, "tea", "2022-01-01 00:00:00"), ("d", "u", "x", 3.0, None, "2022-05-01 00:00:00"),
         ("e", "u", "b", None, "tea", "2023-05-01 00:00:00"), ("f", "v", "b", 4.0, "tea", "2022-05-01 00:00:00")],
        "review_id string, user_id string, business_id string, review_stars double, text string, t string")
    reviews = reviews.selectExpr("*", "cast(t as timestamp) review_date")
    businesses = spark.createDataFrame([("b", "Tea", 5.0)], "business_id string, categories string, business_stars double")
    users = spark.createDataFrame([("u", 4.0), ("v", None)], "user_id string, average_stars double")
    found = drift.user_stars_by_year(reviews, businesses, users).orderBy("year").collect()
    assert [tuple(r) for r in found] == [("u", 2020, 1, 5.0, 5.0, 4.0, 2, 0), ("u", 2022, 2, 2.0, 3.0, 4.0, 1, 1)]


@pytest.mark.parametrize("monitor", ["volume", "verdicts"])
def test_monitors_survive_restarts(spark, monkeypatch, monitor):
    """Files that step back in time, in many batches over several runs, give the counts of one pass."""
    monkeypatch.setattr(sources, "FULL_EVERY", 3)
    folder, run = data("odd"), new_run_dir(spark, "test-monitor")
    parts = split_feed(table_path(folder, "score_requests"), f"{run}/prepared", 8)[::-1]
    os.makedirs(f"{run}/feed")

    def update():
        if monitor == "volume":
            return hourly.update_volume(spark, f"{run}/feed", run, max_files_per_trigger=1)
        return hourly.update_verdicts(spark, f"{run}/feed", trained_bundle(spark, folder, "sarcasm"),
                                      trained_bundle(spark, folder, "ad"), run, max_files_per_trigger=1)

    for some in (parts[:5], parts[5:], []):
        stage(some, f"{run}/feed")
        counts = update()
    if monitor == "volume":
        assert_same(counts, folder, REQUEST_VOLUME_HOURLY_SQL)
    else:
        assert_same(counts.select("endpoint", "hour", "requests", "logged", "unlabelled"), folder,
                    VERDICT_HOURLY_FIXED_SQL)
    table = f"{run}/{'volume' if monitor == 'volume' else 'counts'}"
    assert len(os.listdir(table)) > 6 and len(sources._snapshots(spark, table)) <= 3


def test_incomplete_snapshot_is_ignored(spark, monkeypatch):
    monkeypatch.setattr(sources, "FULL_EVERY", 2)
    path = new_run_dir(spark, "test-snapshots")
    write = sources.snapshot_writer(path, ["k"])
    for batch, rows in enumerate([[(1, 10), (2, 20)], [(2, 21)], [(3, 30)], [(1, 11)]]):
        write(spark.createDataFrame(rows, "k int, v int"), batch)
    assert len(sources._snapshots(spark, path)) == 2
    write(spark.createDataFrame([(3, 30)], "k int, v int"), 2)  # a replay changes nothing
    os.makedirs(f"{path}/batch_id=4")
    assert {r.k: r.v for r in sources.latest_rows(spark, path, ["k"]).collect()} == {1: 11, 2: 21, 3: 30}
