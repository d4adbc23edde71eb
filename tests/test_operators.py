"""Operator-level behaviour on small made-up tables."""

import os

from revlens.operators.filters import drop_incomplete, filter_overlap, require_columns, select_pairs
from revlens.operators.joins import with_business
from revlens.operators.metrics import accuracy
from revlens.plans.label_reports import constant_baseline
from revlens.sources.vocabulary import read_vocabulary_lines, vocabulary_table
from revlens.workspace import new_run_dir


def test_vocabulary_file(spark):
    folder = new_run_dir(spark, "test-vocab")
    os.makedirs(folder)
    path = os.path.join(folder, "vocab.txt")
    # A made-up vocabulary file with a trailing space, a carriage return, a
    # repeated token and an empty line.
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("[PAD]\n[UNK] \n[CLS]\r\n[SEP]\ntea\n\ntea\n##s\n")
    lines = read_vocabulary_lines(spark, path)
    assert lines.count() == 8
    got = {r.token: (r.token_id, r.lines) for r in vocabulary_table(lines).collect()}
    assert got == {"[PAD]": (0, 1), "[UNK]": (1, 1), "[CLS]": (2, 1), "[SEP]": (3, 1), "tea": (4, 2),
                   "": (5, 1), "##s": (7, 1)}


def test_filters(spark):
    df = spark.createDataFrame(
        [("good tea", "Tea", "x", 1.0), ("slow", "Hotels", None, 2.0), ("tea time", "Tea", "y", None)],
        "text string, categories string, label string, extra double")
    assert filter_overlap(df, "text", "categories").count() == 2
    assert select_pairs(df.na.fill("z", ["label"])).columns == ["text", "categories", "label"]
    assert require_columns(df, ["text", "categories"]).count() == 3
    assert drop_incomplete(df).count() == 1


def test_relisted_business_doubles_rows(spark):
    reviews = spark.createDataFrame([("r1", "b1"), ("r2", "b2")], "review_id string, business_id string")
    businesses = spark.createDataFrame([("b1", 3.0), ("b1", 3.5)], "business_id string, business_stars double")
    out = with_business(reviews, businesses)
    assert out.filter("review_id = 'r1'").count() == 2
    assert out.filter("review_id = 'r2'").first().business_stars is None


def test_accuracy_and_baseline(spark):
    df = spark.createDataFrame([(1, 1), (0, 1), (1, 1), (0, 0)], "truth int, pred int")
    assert accuracy(df, "truth", "pred").first().accuracy == 0.75
    assert constant_baseline(df, "truth", 1).first().baseline == 0.5
