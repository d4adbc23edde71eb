"""Stages of the corpus pipeline on unusual tables."""

import collections
import random

import pytest

import corpus_pipeline


def test_texts_stay_when_no_document_names_its_language(spark):
    docs = spark.createDataFrame([(1, "the cat", None), (2, "12 !?", None), (3, None, None), (4, "der Hund", None)],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_languages(spark, docs, "").collect()
    assert sorted(tuple(r) for r in kept) == [(1, "the cat", None), (4, "der Hund", None)]


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n))


def odd_documents(spark):
    """Made-up rows: a near copy that shares its id with another text, null ids, equal rows, and null and empty texts."""
    story = sentence(1)
    rows = [(1, story), (2, story + " again"), (2, sentence(2)), (None, sentence(3)), (None, sentence(4)),
            (5, sentence(5)), (5, sentence(5)), (6, None), (7, "")]
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)


def test_near_duplicates_are_judged_by_row(spark):
    kept = corpus_pipeline.drop_near_duplicates(spark, odd_documents(spark), "")
    assert kept.columns == odd_documents(spark).columns
    found = collections.Counter((r.doc_id, r.text) for r in kept.collect())
    family = [(1, sentence(1)), (2, sentence(1) + " again")]
    assert sum(found.pop(row, 0) for row in family) == 1
    assert found == collections.Counter([(2, sentence(2)), (None, sentence(3)), (None, sentence(4)), (5, sentence(5)),
                                         (6, None), (7, "")])


def test_mixing_neither_loses_nor_multiplies_rows(spark):
    """A single source takes each of its texts once; texts without a word add nothing to a mix."""
    mixed = corpus_pipeline.mix_sources(spark, odd_documents(spark), "")
    expected = collections.Counter((r.doc_id, r.text) for r in odd_documents(spark).collect() if r.text)
    assert collections.Counter((r.doc_id, r.text) for r in mixed.collect()) == expected


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_an_empty_table(spark, name, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), "").count() == 0


def test_whole_pipeline(spark, tmp_path):
    """Every text with a letter is packed once, apart from near copies."""
    odd_documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    whole = collections.Counter(r.doc_id for r in packed if r.start == 0)
    assert sum(whole.values()) == 5 and whole[None] == 2 and whole[5] == 1
    assert sum(r.length for r in packed) == sum(r.doc_tokens for r in packed if r.start == 0)
