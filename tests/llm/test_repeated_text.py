"""Removal of repeated bytes and passages against a brute-force search of all windows."""

import random
import re
from collections import Counter

import numpy as np

from revlens.llm.byte_dedup import remove_repeated_bytes
from revlens.llm.passage_dedup import remove_repeated_passages


def repeated(sequences, length):
    """Which places any window that occurs twice covers."""
    counts = Counter(s[i:i + length] for s in sequences for i in range(len(s) - length + 1))
    out = []
    for s in sequences:
        gone = np.zeros(len(s), bool)
        for i in range(len(s) - length + 1):
            if counts[s[i:i + length]] > 1:
                gone[i:i + length] = True
        out.append(gone)
    return out


def made_up_texts():
    """Random texts around shared passages just below, at and above both lengths."""
    rng = random.Random(5)

    def prose(n):
        return "".join(rng.choice("abcdefg  é") for _ in range(n))

    shared = [prose(n) for n in (380, 398, 400, 402, 430, 900)]
    texts = [prose(rng.randint(0, 200)) + rng.choice(shared)[rng.randint(0, 40):] + prose(rng.randint(0, 90))
             + rng.choice(shared) for _ in range(80)]
    return texts + [None, "", " ", "a" * 1000, "ab" * 700, "x" * 399, "one " * 34, "two " * 36]


def table(spark, texts):
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, bucket int")


def test_bytes(spark):
    texts = made_up_texts()
    rows = {r["doc_id"]: r for r in remove_repeated_bytes(table(spark, texts)).collect()}
    data = [(t or "").encode() for t in texts]
    for i, (text, gone) in enumerate(zip(data, repeated(data, 400))):
        assert (rows[i]["n_bytes"], rows[i]["n_removed"]) == (len(text), gone.sum())
        assert bytes(rows[i]["kept"]) == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert [x for a, b in zip(rows[i]["starts"], rows[i]["ends"]) for x in range(a, b)] == list(np.flatnonzero(gone))


def test_passages(spark):
    texts = made_up_texts()
    rows = {r["doc_id"]: r for r in remove_repeated_passages(table(spark, texts)).collect()}
    words = [tuple(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    for i, (text, gone) in enumerate(zip(words, repeated(words, 35))):
        assert (rows[i]["n_words"], rows[i]["n_removed"]) == (len(text), gone.sum())
        assert rows[i]["kept"] == " ".join(w for w, g in zip(text, gone) if not g)


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(f"word{i}" for i in range(80))
    rows = spark.createDataFrame([(1, text), (1, text), (None, "alone")], "doc_id long, text string")
    assert sorted(r["n_removed"] for r in remove_repeated_passages(rows).collect()) == [0, 80, 80]
    for operator in (remove_repeated_bytes, remove_repeated_passages):
        assert operator(rows.limit(0)).count() == 0
