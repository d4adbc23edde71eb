"""Word overlap, weak labels, soft targets and verdicts on small made-up rows."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revlens.functions.decisions import ad_verdict, argmax_label, binarize, sarcasm_verdict
from revlens.functions.labels import soft_target, weak_label
from revlens.functions.text import category_names, jaccard, shared_words, word_set, words

OVERLAP_CASES = [  # made-up texts and category strings
    ("Great tea, great cake", "Tea & Cake", 2 / 3),
    ("slow service", "Hotels", 0.0),
    ("Café au lait", "café", 1 / 3),
    ("cafe", "café", 0.0),
    ("we've wi_fi", "ve, wi, fi", 1 / 5),
    ("a b c d e f g h i j k l m n o p q r s t", "a", 1 / 20),
    ("a b c d e f g h i j k l m n o p q r s", "a", 1 / 19),
    ("!!!", "&", None),
]


def test_jaccard_cases(spark):
    df = spark.createDataFrame(OVERLAP_CASES, "a string, b string, want double")
    got = df.select("want", jaccard("a", "b").alias("j")).collect()
    for r in got:
        if r.want is None:
            assert r.j is None
        else:
            assert math.isclose(r.j, r.want, abs_tol=1e-12)


def test_words_unicode(spark):
    df = spark.createDataFrame([("İyi ΟΔΟΣ we've wi_fi ½ x²",)], "t string")
    assert df.select(words("t")).first()[0] == ["i", "yi", "οδος", "we", "ve", "wi_fi", "½", "x²"]


@settings(max_examples=25, deadline=None)
@given(st.text(alphabet="abcAB éÉ,.'_", max_size=30), st.text(alphabet="abcAB éÉ,.'_", max_size=30))
def test_jaccard_laws(spark, a, b):
    df = spark.createDataFrame([(a, b)], "a string, b string")
    r = df.select(jaccard("a", "b").alias("ab"), jaccard("b", "a").alias("ba"),
                  jaccard(F.upper("a"), "b").alias("up")).first()
    assert r.ab == r.ba
    assert r.ab is None or 0.0 <= r.ab <= 1.0
    assert r.up == r.ab


def test_shared_words_sorted(spark):
    df = spark.createDataFrame([("b a c é", "é c a z")], "x string, y string")
    assert df.select(shared_words(word_set("x"), word_set("y"))).first()[0] == ["a", "c", "é"]


def test_category_names(spark):
    df = spark.createDataFrame([(" Tea ,Cake,, Tea,\tbar ,",)], "c string")
    assert df.select(category_names("c")).first()[0] == ["Tea", "Cake", "bar"]


@pytest.mark.parametrize("r,b,u,label,target", [
    (5, 4, 3, "True_Sampling", 0.6), (4, 3.5, 4.5, "True_Sampling", 0.6),
    (4, 4, 4.5, "Hard_Negative_Sampling", 0.1), (4, 4, 4, "Soft_Negative_Sampling", 0.2),
    (2, 4, 3, "Hard_Negative_Sampling", 0.1), (3, 4, 2, "Soft_Negative_Sampling", 0.2)])
def test_weak_label(spark, r, b, u, label, target):
    df = spark.createDataFrame([(float(r), float(b), float(u))],
                               "review_stars double, business_stars double, average_stars double")
    got = df.select(weak_label().alias("l")).select("l", soft_target("l").alias("t")).first()
    assert got.l == label and got.t == target


def test_soft_target_numbers_and_unknown(spark):
    df = spark.createDataFrame([("0.55",), ("junk",), ("True_Sampling_x",)], "l string")
    assert [r[0] for r in df.select(soft_target("l")).collect()] == [0.6, None, None]


def test_verdicts(spark):
    df = spark.createDataFrame([([0.7, 0.3],), ([0.5, 0.5],), ([0.2, 0.8],)], "p array<double>")
    assert [r[0] for r in df.select(argmax_label("p")).collect()] == \
        ["Not_Sarcasm", "Not_Sarcasm", "Sarcasm"]
    s = spark.createDataFrame([(0.39,), (0.4,), (None,), (float("nan"),)], "s double")
    assert [r[0] for r in s.select(ad_verdict("s")).collect()] == \
        ["False_Advertisement", "True_Advertisement", None, None]
    assert [r[0] for r in s.select(binarize("s", 0.4)).collect()] == [0, 1, None, None]
    p = spark.createDataFrame([(0.5,), (0.51,)], "p double")
    assert [r[0] for r in p.select(sarcasm_verdict("p")).collect()] == ["Not_Sarcasm", "Sarcasm"]
