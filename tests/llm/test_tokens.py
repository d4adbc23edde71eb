"""Token shards and packed sequences against encoding whole texts."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from revlens.llm.packing import hilbert_keys, pack_documents
from revlens.llm.tokens import TextEncoder
from revlens.llm.wavelet import WaveletMatrix, read_token_shards, write_token_shards
from revlens.workspace import new_run_dir

TEXTS = ["Hello, world!  It's  fine.\n\n New line ", None, "", " ", "\x1ca\x1c b\x85c  d  e", "<|endoftext|> x",
         "é é ́a ǅ 12 345", "word " * 5000, "don't\tstop\r\n", "same", "same", "日本語 テキスト 🙂🙂"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_encode_like_whole_texts(tokenizers_dir, name):
    path = os.path.join(tokenizers_dir, name)
    encoder, whole = TextEncoder(path), Tokenizer.from_file(path)
    for text, ids in zip(TEXTS, encoder.encode(TEXTS)):
        assert np.frombuffer(ids, encoder.dtype).tolist() == whole.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_random_texts_encode_like_whole_texts(tokenizers_dir, name):
    path, draw = os.path.join(tokenizers_dir, name), random.Random(5)
    parts = [*"abZé,.'’…²½5_-<|>×中ⅷ \u0301\u2028\u3000\x1c\x85\n\t  ", "'s", "'ll", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 25))) for _ in range(5000)]
    encoder, whole = TextEncoder(path), Tokenizer.from_file(path)
    expected = [np.array(found.ids, encoder.dtype).tobytes()
                for found in whole.encode_batch(texts, add_special_tokens=False)]
    assert encoder.encode(texts) == expected


def test_many_words_are_encoded_in_one_call(tokenizers_dir, monkeypatch):
    """Made-up words, also with the mark that separates words inside a call."""
    encoder = TextEncoder(os.path.join(tokenizers_dir, "word_bpe_49k.json"))
    whole, calls, ids_of = Tokenizer.from_file(os.path.join(tokenizers_dir, "word_bpe_49k.json")), [], encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda texts: calls.extend(texts) or ids_of(texts))
    for texts in ([f"Word{i} née{i}, x" for i in range(1000)], ["a\0b \0 c", "\0", "d \0\0 e", "f"]):
        want = [whole.encode(text, add_special_tokens=False).ids for text in texts]
        assert [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder.encode(texts)] == want
        if len(texts) == 1000:
            assert len(calls) < 200


def test_wavelet_matrix():
    ids = np.random.default_rng(1).integers(0, 300, 3000).astype(np.uint16)
    stored = WaveletMatrix.from_bytes(WaveletMatrix.build(ids).to_bytes())
    assert (stored.decode() == ids).all()
    for token in (0, 7, 299):
        at = np.flatnonzero(ids == token)
        assert stored.count(token) == len(at)
        assert [stored.select(token, k) for k in range(len(at))] == at.tolist()
        assert stored.rank(token, 1000) == (at < 1000).sum()
    assert [stored.access(i) for i in range(0, 3000, 97)] == ids[::97].tolist()
    assert stored.count(5000) == 0 and len(WaveletMatrix.build(ids[:0]).decode()) == 0


def documents(spark):
    return spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, start string")


def whole_ids(path):
    found = Tokenizer.from_file(path).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)
    return {i * 3: [*x.ids, 1] for i, x in enumerate(found)}


def test_shards_return_every_document(spark, tokenizers_dir):
    path, out = os.path.join(tokenizers_dir, "word_bpe_49k.json"), new_run_dir(spark, "test-shards")
    write_token_shards(documents(spark), out, path)
    start = 0
    rows = sorted(read_token_shards(spark, out).collect())
    want = whole_ids(path)
    assert [r["doc_id"] for r in rows] == sorted(want)
    for row in rows:
        assert np.frombuffer(row["tokens"], "<u4").tolist() == want[row["doc_id"]]
        assert (row["start"], row["n_tokens"]) == (start, len(want[row["doc_id"]]))
        start += row["n_tokens"]


def test_packing_keeps_every_token_once(spark, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    rows = pack_documents(documents(spark), path, length=64).collect()
    for doc_id, ids in whole_ids(path).items():
        pieces = sorted((r["start"], r["tokens"]) for r in rows if r["doc_id"] == doc_id)
        assert np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist() == ids
    for sequence in {r["sequence_id"] for r in rows}:
        at = 0
        for row in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert row["offset"] == at
            at += row["length"]
        assert at <= 64
    assert pack_documents(documents(spark).limit(0), path).count() == 0


def test_hilbert_curve_visits_neighbours():
    points = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    order = np.argsort(hilbert_keys(points, 3))
    assert (np.abs(np.diff(points[order], axis=0)).sum(axis=1) == 1).all()


def test_neighbours_share_content_more_than_length(spark, tokenizers_dir):
    """Made-up texts on 20 topics with lengths from 5 to 1,000 words: ranges of the curve stay even."""
    draw = random.Random(12)
    topics = [[f"{a}{b}" for a in "bdfgklmn" for b in draw.sample(["ar", "eto", "ilu", "osa", "umi", "yx"], 3)] for _ in range(20)]
    topic = [draw.randrange(20) for _ in range(3000)]
    rows = [(i, " ".join(draw.choices(topics[t], k=int(5 * 200 ** draw.random())))) for i, t in enumerate(topic)]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"),
                            os.path.join(tokenizers_dir, "byte_bpe_50k.json"))
    first = packed.where("start = 0").orderBy("sequence_id", "offset").collect()
    sizes = np.array([r.doc_tokens for r in first])
    assert abs(np.corrcoef(np.log(sizes[1:]), np.log(sizes[:-1]))[0, 1]) < 0.5
    ranges = np.add.reduceat(sizes, np.arange(0, 3000, 75))
    assert ranges.max() < 2.2 * ranges.mean()
    same = np.mean([topic[a.doc_id] == topic[b.doc_id] for a, b in zip(first, first[1:])])
    assert same > 0.25  # 0.05 by chance
