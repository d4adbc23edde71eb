"""Importance draws against a plain version that walks every text."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from revlens.llm.resampling import resample


def plain_features(text, buckets):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [crc32(run.encode()) % buckets for run in runs]


def plain_draw(docs, target, percent, least, buckets=10_000):
    found = [(i, *plain_features(text, buckets)) for i, text in docs]
    s = Counter(b for _, _, features in found for b in features)
    t = Counter(b for text in target for b in plain_features(text, buckets)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
            for b in s}
    rows = []
    for i, words, features in found:
        weight = sum(gain[b] for b in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(features), weight,
                     weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, words])
    able = sorted((row for row in rows if row[5] >= least), key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = rank
    return sorted((tuple(row[:5]) for row in rows), key=repr)


def test_draw_equals_plain_version(spark):
    draw = random.Random(8)
    # Invented words, some with capitals, accents, digits and marks inside.
    vocabulary = ["the", "The", "É", "é", "x_y", "12", "naïve", "日本", "ΑΒ", "don't", "a\x00b", "K", "end.\n"]
    docs = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(0, 60)))) for i in range(600)]
    docs += [(700, None), (701, ""), (702, "..."), (703, "the " * 300_000), (None, "the end"), (5, docs[5][1])]
    target = ["the naïve end", None, "12 12 日本"]
    table = spark.createDataFrame([(i, text, 0, "x") for i, text in docs],
                                  "doc_id long, text string, score int, rank string").repartition(4)
    wanted = spark.createDataFrame([(text,) for text in target], "text string")
    found = resample(table, wanted, percent=30, least_words=18)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect()), key=repr) == plain_draw(docs, target, 30, 18)


def test_draw_prefers_the_target(spark):
    draw = random.Random(2)
    own, other = [f"own{i}" for i in range(50)], [f"other{i}" for i in range(50)]
    docs = [(i, " ".join(draw.choices(own if i % 4 == 0 else other, k=40))) for i in range(800)]
    target = [(" ".join(draw.choices(own, k=40)),) for _ in range(50)]
    found = resample(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(target, "text string"))
    drawn = [row.doc_id for row in found.where("rank is not null").collect()]
    assert len(drawn) == 200 and sum(i % 4 == 0 for i in drawn) > 150


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a b " * 20)], "doc_id long, text string")
    assert resample(empty, one).count() == 0
    assert [row["rank"] for row in resample(one, empty, percent=100).collect()] == [1]
