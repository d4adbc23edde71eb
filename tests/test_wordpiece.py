"""Word-piece encoding: fixed cases, the pair truncation rule, and agreement
with an independent WordPiece implementation on the corpus."""

import math
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revlens.functions.wordpiece import PieceEncoder, encode, pieces, vectors
from revlens.models.features import featurize, terms_stage
from revlens.operators.encoder import SequenceEncoder, SequenceVectors
from revlens.plans.encoding import vocabulary
from revlens.sources.tables import Tables
from revlens.sources.vocabulary import broadcast_vocabulary, vocabulary_table

TOKENS = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "good", "tea", "##s", "cafe", ",", "!", "un", "##want",
          "##ed", "shop"]

CASES = [  # made-up texts; first text, second text, length, expected ids and segments
    ("Good teas!", None, 8, [2, 4, 5, 6, 9, 3, 0, 0], [0] * 8),
    ("Café", None, 4, [2, 7, 3, 0], [0] * 4),
    ("unwanted teas", None, 5, [2, 10, 11, 12, 3], [0] * 5),
    ("unwantx", None, 4, [2, 1, 3, 0], [0] * 4),
    ("good tea", "shop", 8, [2, 4, 5, 3, 13, 3, 0, 0], [0, 0, 0, 0, 1, 1, 0, 0]),
    ("good tea", "tea shop", 6, [2, 4, 5, 3, 5, 3], [0, 0, 0, 0, 1, 1]),
    ("good teas !", "cafe , tea shop", 8, [2, 4, 5, 6, 3, 7, 8, 3], [0, 0, 0, 0, 0, 1, 1, 1]),
]


@pytest.fixture(scope="module")
def small_vocab(spark):
    table = spark.createDataFrame(list(enumerate(TOKENS)), "token_id int, token string")
    return broadcast_vocabulary(spark, table)


@pytest.mark.parametrize("a,b,max_len,indices,segments", CASES)
def test_fixed_cases(spark, small_vocab, a, b, max_len, indices, segments):
    df = spark.createDataFrame([(a, b)], "a string, b string")
    cols = ["a"] if b is None else ["a", "b"]
    got = encode(df, cols, small_vocab.mapping, small_vocab.specials, max_len).first()["features"]
    assert got["indices"] == indices and got["segments"] == segments


def test_literal_sep_is_text_and_long_words_unknown(small_vocab):
    enc = PieceEncoder(small_vocab.mapping.value)
    assert enc.pieces("[SEP]") == [1, 1, 1]
    assert enc.pieces("tea" * 40) == [1]


def step_by_step(a, b, n):
    while a + b > n:
        if a > b:
            a -= 1
        else:
            b -= 1
    return a, b


@settings(max_examples=200, deadline=None)
@given(st.integers(0, 80), st.integers(0, 80), st.integers(3, 70))
def test_pair_truncation_formula(a, b, max_len):
    n = max_len - 3
    ka = min(a, max(n - b, math.ceil(n / 2)))
    kb = min(b, n - ka)
    assert (ka, kb) == step_by_step(a, b, n)


def test_pair_truncation_in_spark(spark, small_vocab):
    rows = [(" ".join(["tea"] * a), " ".join(["shop"] * b)) for a in range(0, 9) for b in range(0, 9)]
    df = spark.createDataFrame(rows, "a string, b string")
    out = encode(df, ["a", "b"], small_vocab.mapping, small_vocab.specials, 9).collect()
    for r in out:
        a, b = len(r.a.split()), len(r.b.split())
        ka, kb = step_by_step(a, b, 6)
        idx = r.features["indices"]
        assert idx[:ka + 2] == [2] + [5] * ka + [3]
        assert idx[ka + 2:ka + kb + 3] == [13] * kb + [3]
        assert len(idx) == 9 and r.features["segments"].count(1) == kb + 1


def independent_tokenizer(vocab):
    from tokenizers import Tokenizer, models, normalizers, pre_tokenizers
    tok = Tokenizer(models.WordPiece(vocab=dict(vocab), unk_token="[UNK]", max_input_chars_per_word=100))
    tok.normalizer = normalizers.BertNormalizer(clean_text=True, handle_chinese_chars=True,
                                                strip_accents=True, lowercase=True)
    tok.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return tok


def test_agrees_with_independent_wordpiece(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    vocab = vocabulary(spark, folder)
    t = Tables(spark, folder)
    texts = (t.forum_comments.select(F.col("comment").alias("t"))
             .unionByName(t.reviews.select(F.col("text").alias("t"))).filter(F.col("t").isNotNull()))
    got = texts.select("t", pieces(F.lower("t"), vocab.mapping, 100_000).alias("p")).collect()
    tok = independent_tokenizer(vocab.mapping.value)
    ids = tok.encode_batch([r.t.lower() for r in got], add_special_tokens=False)
    mismatched = [r.t for r, e in zip(got, ids) if r.p["ids"] != e.ids]
    assert len(mismatched) <= len(got) // 200, mismatched[:3]
    assert all(r.p["n"] == len(r.p["ids"]) for r in got)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="aZ9 .,!\t\n\r\x00\x0b\x1c\x1f\x85 　é́日本😀ßİΣ‐— ", max_size=40))
def test_fast_paths_follow_the_character_rule(text):
    import unicodedata
    from revlens.functions.wordpiece import _chunk_words, basic_words
    assert basic_words(text) == _chunk_words(unicodedata.normalize("NFD", text.lower()))


def test_terms_are_computed_once_under_a_filter(spark):
    rows = [(1, [101, 7, 8, 7, 102, 7, 9, 102, 0], [0, 0, 0, 0, 0, 1, 1, 1, 0]), (2, None, None), (3, [101] + [0] * 8, [0] * 9)]
    df = spark.createDataFrame(rows, "id int, indices array<int>, segments array<int>")
    encoded = df.withColumn("features", F.when(F.col("indices").isNotNull(), F.struct("indices", "segments")))
    found = {r["id"]: r["terms"] for r in terms_stage().transform(encoded).collect()}
    assert found == {
        1: ["0:101", "0:7", "0:8", "0:7", "0:102", "1:7", "1:9", "1:102",
            "0:101_7", "0:7_8", "0:8_7", "0:7_102", "1:7_9", "1:9_102", "b:7", "b:102"],
        2: None, 3: ["0:101"]}
    marked = df.withColumn("features", F.struct(F.reverse("indices").alias("indices"), "segments"))
    long = terms_stage().transform(marked).filter((F.size("terms") > 3) & (F.col("terms")[0] != "x"))
    assert long._jdf.queryExecution().optimizedPlan().toString().count("reverse(") == 1


@pytest.mark.parametrize("max_len", [1, 2, 3, 9, 64])
@pytest.mark.parametrize("cols", [["a"], ["a", "b"]])
def test_vectors_in_one_step_equal_hashed_terms(spark, tmp_path, cols, max_len):
    """Corpus texts and made-up ones: empty, missing, without spaces, with accents, joined by control characters."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    t = Tables(spark, folder)
    path = str(tmp_path / "vocabulary")
    vocabulary_table(t.vocab_lines).write.parquet(path)
    odd = [("", "Tea"), ("Tea", ""), ("a" * 200, "日本 é"), ("Good\x00 Tea\u3000GOOD tea", "good, TEA"), ("the " * 90, "the " * 90)]
    df = spark.createDataFrame(odd, "a string, b string").unionByName(
        t.reviews.select(F.col("text").alias("a"), F.substring("text", 20, 60).alias("b")).filter("text is not null"))
    one_step = SequenceVectors(inputCols=cols, maxLen=max_len, vocabularyPath=path, width=1 << 12,
                               outputCol="found")
    both = featurize(SequenceEncoder(inputCols=cols, maxLen=max_len, vocabularyPath=path).transform(df), 1 << 12)
    both = one_step.transform(both).select("vector", "found").collect()
    assert len(both) > 100 and all(r.vector == r.found for r in both)
    missing = one_step.transform(spark.createDataFrame([(None, "tea"), ("tea", "tea")], "a string, b string"))
    assert [r.found is None for r in missing.orderBy(F.col("a").isNotNull()).collect()] == [True, False]


def test_texts_equal_up_to_a_nul_are_told_apart(spark, small_vocab):
    """Made-up texts of one batch that differ only after a NUL character."""
    df = spark.createDataFrame([(1, "good \x00tea"), (2, "good \x00shop"), (3, None)], "id int, a string").coalesce(1)
    found = df.select("id", pieces("a", small_vocab.mapping, 9)["ids"].alias("ids"))
    vector = vectors(["a"], small_vocab.mapping, small_vocab.specials, 9, 1 << 12)
    assert {r.id: r.ids for r in found.collect()} == {1: [4, 5], 2: [4, 13], 3: None}
    first, second, missing = (r.v for r in df.select("id", vector.alias("v")).orderBy("id").collect())
    assert first != second and missing is None
