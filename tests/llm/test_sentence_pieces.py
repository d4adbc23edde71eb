"""Piece ids against the sentencepiece library on whole texts."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from revlens.llm import sentence_pieces
from revlens.llm.sentence_pieces import LONGEST_JOINT, PieceModel, encode_texts

# Invented texts with spaces, control characters, unknown characters and words that look like pieces.
PARTS = [*"abZé,.'▁ ▁  \n\t-0日本🙂\x00ﬁ　", "the", "ing", "    ", "<s>", "<unk>", "<0x0A>", "", "a" * 70, "xyzt" * 30]


@pytest.fixture(scope="module")
def model_file(tokenizers_dir):
    return os.path.join(tokenizers_dir, "piece_bpe_32k.model")


def random_texts(n):
    draw = random.Random(3)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 25))) for _ in range(n)]


def test_equals_library_on_random_texts(model_file):
    model, texts = PieceModel(model_file), random_texts(5000)
    ids = model.encode_segments([part for text in texts for part in model.segments(text)])
    for text, expected in zip(texts, SentencePieceProcessor(model_file=model_file).encode(texts)):
        assert np.frombuffer(b"".join([ids[part] for part in model.segments(text)]), np.int32).tolist() == expected


def test_both_agendas_merge_alike(model_file):
    model = PieceModel(model_file)
    segments = sorted({part for text in random_texts(500) for part in model.segments(text)
                       if len(part) <= LONGEST_JOINT})
    symbols, sizes = model._merge_jointly(segments)
    joint = np.split(symbols, np.cumsum(sizes)[:-1])
    assert [part.tolist() for part in joint] == [model._merge_alone(segment) for segment in segments]


def test_check_notices_a_wrong_merge(model_file):
    model = PieceModel(model_file)
    model._places = model._places[::-1].copy()
    with pytest.raises(RuntimeError):
        model.encode_segments([" international", " understanding"])


def test_table(spark, model_file):
    texts = [None, "", " ", "same text", "same text", "word " * 20_000 + "x" * 5000, *random_texts(300)]
    rows = [(i if i != 1 else None, text, "x", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, decoded int").repartition(3)
    library = SentencePieceProcessor(model_file=model_file)
    found = {row.doc_id: row for row in encode_texts(docs, model_file).collect()}
    assert len(found) == len(texts)
    for i, text, *_ in rows:
        expected = library.encode(text or "")
        assert found[i].ids == expected and found[i].decoded == library.decode(expected)
    assert encode_texts(docs.limit(0), model_file).count() == 0


def test_a_full_memo_changes_nothing(model_file, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "MEMO_SEGMENTS", 5)
    monkeypatch.setattr(sentence_pieces, "BLOCK_CHARS", 50)
    texts, memo = [None, *random_texts(300)], {}
    blocks = sentence_pieces._encoded_blocks(texts, PieceModel(model_file), memo)
    found = [np.frombuffer(ids, np.int32).tolist() for block in blocks for ids in block]
    assert found == SentencePieceProcessor(model_file=model_file).encode([text or "" for text in texts])
    assert len(memo) <= 5
