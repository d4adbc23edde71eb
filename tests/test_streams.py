"""Streams equal their batch counterparts, and a restart neither repeats nor loses rows."""

import os

import pyarrow.parquet as pq
import pytest

from revlens.models.training import TrainConfig, train_ad, train_sarcasm
from revlens.plans.encoding import ad_input_rows, sarcasm_input_rows
from revlens.plans.labelling import build_labelled_pairs
from revlens.sources.logs import read_log
from revlens.sources.tables import Tables, table_path
from revlens.sources.vocabulary import vocabulary_table
from revlens.streaming.dedup import start_request_dedup
from revlens.streaming.incremental import start_incremental_pairs
from revlens.streaming.scoring import (read_results, score_requests, seed_log,
                                       start_scoring_stream)
from revlens.streaming.sources import run_to_end
from revlens.workspace import new_run_dir


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def split_feed(src: str, dest: str, parts: int) -> list[str]:
    """Write the rows of ``src`` in order as ``parts`` files; return their paths."""
    table = pq.read_table(src)
    n = table.num_rows
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        p = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), p)
        paths.append(p)
    return paths


def stage(paths, feed):
    """Move the prepared files into the feed folder, making them visible to the stream."""
    for p in paths:
        os.replace(p, os.path.join(feed, os.path.basename(p)))


def test_dedup_restart(spark, folder):
    run = new_run_dir(spark, "test-dedup")
    parts = split_feed(table_path(folder, "score_requests"), f"{run}/prepared", 5)
    os.makedirs(f"{run}/feed")
    stage(parts[:2], f"{run}/feed")
    run_to_end(start_request_dedup(spark, f"{run}/feed", f"{run}/out", f"{run}/ckpt", max_files_per_trigger=1))
    first = spark.read.parquet(f"{run}/out").count()
    run_to_end(start_request_dedup(spark, f"{run}/feed", f"{run}/out", f"{run}/ckpt", max_files_per_trigger=1))
    assert spark.read.parquet(f"{run}/out").count() == first
    stage(parts[2:], f"{run}/feed")
    run_to_end(start_request_dedup(spark, f"{run}/feed", f"{run}/out", f"{run}/ckpt", max_files_per_trigger=1))
    out = spark.read.parquet(f"{run}/out")
    want = Tables(spark, folder).score_requests.distinct()
    assert out.count() == out.select("request_id").distinct().count()
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0


@pytest.mark.parametrize("task", ["sarcasm", "ad"])
def test_scoring_stream_restart(spark, folder, task):
    t = Tables(spark, folder)
    run = new_run_dir(spark, f"test-{task}-stream")
    trainer, rows = (train_sarcasm, sarcasm_input_rows) if task == "sarcasm" else (train_ad, ad_input_rows)
    bundle = trainer(spark, rows(spark, folder), vocabulary_table(t.vocab_lines),
                     TrainConfig(task=task, epoch=3), f"{run}/bundle").bundle
    earlier = t.sarcasm_log if task == "sarcasm" else t.ad_log
    seed_log(spark, earlier, f"{run}/log", task)
    parts = split_feed(table_path(folder, "score_requests"), f"{run}/prepared", 4)
    os.makedirs(f"{run}/feed")

    def go():
        run_to_end(start_scoring_stream(spark, f"{run}/feed", bundle, task, f"{run}/results", f"{run}/log",
                                        f"{run}/ckpt", max_files_per_trigger=1))

    stage(parts[:2], f"{run}/feed")
    go()
    go()
    stage(parts[2:], f"{run}/feed")
    go()
    results = read_results(spark, f"{run}/results")
    batch = score_requests(t.score_requests.distinct(), bundle, task)
    cols = ["request_id", "review", "description", "predict_label", "reject_reason", "logged"]
    assert results.count() == results.select("request_id").distinct().count()
    assert results.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(results.select(*cols)).count() == 0
    log = read_log(spark, f"{run}/log", task)
    valid = batch.filter("logged").count()
    assert log.count() == earlier.count() + valid
    assert log.select("id").distinct().count() == log.count()
    assert log.join(earlier, list(earlier.columns), "left_anti").count() == valid


def test_incremental_pairs_restart(spark, folder):
    t = Tables(spark, folder)
    run = new_run_dir(spark, "test-incremental")
    parts = split_feed(table_path(folder, "reviews"), f"{run}/prepared", 3)
    os.makedirs(f"{run}/feed")
    stage(parts[:1], f"{run}/feed")

    def go():
        run_to_end(start_incremental_pairs(spark, f"{run}/feed", t.businesses, t.users, f"{run}/out",
                                           f"{run}/ckpt", max_files_per_trigger=1))

    go()
    stage(parts[1:], f"{run}/feed")
    go()
    go()
    out = spark.read.parquet(f"{run}/out").select("text", "categories", "label")
    want = build_labelled_pairs(t.reviews, t.businesses, t.users)
    assert out.count() == want.count()
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0


def test_dedup_keeps_requests_that_arrive_out_of_order(spark):
    """Every request once, though arrival times step back by months between files."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    run = new_run_dir(spark, "test-dedup-order")
    parts = split_feed(table_path(folder, "score_requests"), f"{run}/prepared", 5)
    os.makedirs(f"{run}/feed")
    for some in (parts[:2], parts[2:]):
        stage(some, f"{run}/feed")
        run_to_end(start_request_dedup(spark, f"{run}/feed", f"{run}/out", f"{run}/ckpt",
                                       max_files_per_trigger=1))
    out = spark.read.parquet(f"{run}/out")
    want = Tables(spark, folder).score_requests.select("request_id").distinct()
    assert out.count() == out.select("request_id").distinct().count() == want.count()
