"""Vector search, vector dedup and near-duplicate texts against brute force."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from revlens.llm import vector_dedup
from revlens.llm.components import connected_components
from revlens.llm.near_dedup import (agreeing_samples, common_words, least_agreement, near_duplicates, signatures,
                                    similarities, similarity, texts_of)
from revlens.llm.text import text_bytes
from revlens.llm.vector_dedup import near_duplicate_vectors
from revlens.llm.vptree import nearest


def vectors(spark):
    """Clustered vectors with copies, near copies, and unusable ones at the end."""
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(300, 8))
    rows[100:130] = rows[:30] + rng.normal(size=(30, 8)) * 0.05
    rows[130:150] = rows[5]
    table = [(i, [float(x) for x in v], i % 3) for i, v in enumerate(rows)]
    table += [(900, None, 0), (901, [0.0] * 8, 0), (902, [1.0] * 7 + [None], 0), (903, [float("nan")] * 8, 0),
              (904, [float(x) for x in rows[5]], None)]
    return table, spark.createDataFrame(table, "vec_id long, embedding array<double>, label int")


def test_nearest_is_exact(spark):
    table, df = vectors(spark)
    points = {i: np.array(v) for i, v, _ in table if i < 900 or i == 904}
    rows = nearest(spark, df, F.col("vec_id") % 20 == 0, k=5).collect()
    for query in [i for i in points if i % 20 == 0]:
        want = sorted((float(np.sqrt(np.square(points[query] - v).sum())), i) for i, v in points.items() if i != query)
        got = sorted((r["rank"], r["score"], r["vec_id"]) for r in rows if r["query_id"] == query)
        assert [(s, i) for _, s, i in got] == want[:5]
    assert not {r["query_id"] for r in rows} & {900}
    assert nearest(spark, df.limit(0), F.lit(True)).count() == 0


def components(nodes, links):
    group = {n: n for n in nodes}
    while True:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
        if not changed:
            return group


def test_vector_groups_are_complete(spark):
    table, df = vectors(spark)
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in table if i < 900}
    label = {i: part for i, _, part in table}
    links = [(a, b) for a in unit for b in unit if a < b and label[a] == label[b] and unit[a] @ unit[b] >= 0.98]
    groups = components([i for i, _, _ in table], links)
    rows = near_duplicate_vectors(spark, df).collect()
    assert {r["vec_id"]: r["component_id"] for r in rows} == groups
    assert all(r["n_links"] == sum(r["vec_id"] in link for link in links) for r in rows)


def test_vectors_of_many_cells_are_stored_once(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(1500, 32))
    rows[800:1200] = rows[:400] + rng.normal(size=(400, 32)) * rng.uniform(0.02, 0.3, size=(400, 1))
    df = spark.createDataFrame([(i, v.tolist(), int(i % 400 < 40)) for i, v in enumerate(rows)],
                               "vec_id long, embedding array<double>, label int")
    written, store = [], vector_dedup.workspace.materialize

    def spy(session, table, name):
        written.append(store(session, table, name))
        return written[-1]

    monkeypatch.setattr(vector_dedup.workspace, "materialize", spy)
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", 100)
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 40)
    got = {r["vec_id"]: (r["component_id"], r["n_links"]) for r in near_duplicate_vectors(spark, df).collect()}
    stored = sum(len(value) for table in written for row in table.collect() for value in row if isinstance(value, (bytes, bytearray)))
    assert stored < 1.5 * rows.nbytes
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    label = np.arange(1500) % 400 < 40
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    groups = components(range(1500), [(int(a), int(b)) for a, b in zip(*np.nonzero(near)) if a < b])
    assert near.sum() > 200
    assert got == {i: (groups[i], near[i].sum()) for i in range(1500)}


def test_components_of_a_chain_and_random_links(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 140)] + [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(90)]
    want = components({n for a, b in links if a != b for n in (a, b)}, [x for x in links if x[0] != x[1]])
    found = connected_components(spark, spark.createDataFrame(links, "a long, b long"))
    assert {r["id"]: r["component"] for r in found.collect()} == want


def test_near_duplicate_texts(spark):
    rng = random.Random(4)
    base = [[f"w{rng.randrange(5000)}" for _ in range(300)] for _ in range(30)]
    rows = [(i, " ".join(words)) for i, words in enumerate(base)]
    rows += [(100 + i, " ".join([*words[:150], "changed", *words[151:]])) for i, words in enumerate(base[:10])]
    rows += [(200 + i, " ".join(words[:150])) for i, words in enumerate(base[10:20])]  # half a text is not near
    rows += [(300, rows[0][1]), (301, None), (302, ""), (303, " "), (304, "two words"), (305, "two words")]
    found = near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    groups = {r["doc_id"]: r["group_id"] for r in found.collect()}
    want = {i: i for i, _ in rows} | {100 + i: i for i in range(10)} | {300: 0, 305: 304}
    assert groups == want


def test_texts_without_candidates_are_dropped_before_a_shuffle(spark):
    text = spark.createDataFrame([(i % 4000 or None, f"text {i}") for i in range(5000)], "id long, text string")
    ids = spark.createDataFrame([(i,) for i in [*range(0, 6000, 7), 7, 14, None]], "id long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the ids were too many to broadcast
    try:
        found = texts_of(text, ids)
        got = sorted(tuple(row) for row in found.collect())
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert got == sorted((i % 4000, f"text {i}") for i in range(5000) if i % 4000 and i % 4000 % 7 == 0)
    assert 0 <= plan.find("SortMergeJoin") < plan.find("BroadcastHashJoin")  # the outer join comes first


def test_close_pairs_among_texts_of_one_template(spark):
    rng = random.Random(6)

    def changed(words, places):
        return [f"n{rng.randrange(10**9)}" if i in places else word for i, word in enumerate(words)]

    template = [f"t{i}" for i in range(300)]
    rows = []
    for pair in range(200):  # forms filled in differently, each sent twice with two small changes
        places = rng.sample(range(0, 300, 6), 6)
        form = changed(template, places[:4])
        rows += [(2 * pair + i, " ".join(changed(form, places[4 + i:5 + i]))) for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = pa.array([text for _, text in rows])
    near = similarities(texts, texts, common_words(docs, "text"))
    i, j = np.triu_indices(len(rows), 1)
    assert np.abs(near[i, j] - similarity(texts.take(pa.array(i)), texts.take(pa.array(j)),
                                          common_words(docs, "text"))).max() < 1e-9
    want = components(range(len(rows)), [(a, b) for a, b in zip(i.tolist(), j.tolist()) if near[a, b] >= 0.8])
    assert len(set(want.values())) > 150
    assert {r["doc_id"]: r["group_id"] for r in near_duplicates(spark, docs).collect()} == want


def plain_similarity(a, b, texts):
    """Weighted Jaccard similarity of two texts by its definition, over Python strings."""
    held = [set(text.split()) for text in texts]

    def rarity(word):
        return np.log1p(len(texts) / sum(word in words for words in held))

    def weights(text):
        words, out = text.split(), {}
        for i in range(max(len(words) - 4, 1)):
            run = tuple(words[i:i + 5])
            out[run] = out.get(run, 0) + sum(map(rarity, run)) / len(run)
        return out

    x, y = weights(a), weights(b)
    shared = sum(min(x[run], y[run]) for run in x.keys() & y.keys())
    return shared / (sum(x.values()) + sum(y.values()) - shared)


def test_samples_agree_as_often_as_texts_are_similar(spark):
    rng = random.Random(9)
    base = [f"w{rng.randrange(90)}" for _ in range(400)]
    texts = [" ".join(base)] + [" ".join("x" if rng.random() < rate else word for word in base)
                                for rate in (0.005, 0.01, 0.02, 0.04, 0.1, 0.3) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    common = common_words(docs, "text")
    column = pa.array(texts)
    near = similarity(pa.array(texts[:1] * len(texts)), column, common)
    assert np.allclose(near, [plain_similarity(texts[0], text, texts) for text in texts], atol=1e-4)
    samples = [[int(x) for x in signature[12:]] for signature in signatures(*text_bytes(column), common)]
    table = spark.createDataFrame([(i, samples[0], own) for i, own in enumerate(samples)],
                                  "i int, a array<bigint>, b array<bigint>")
    agree = np.array([r.n for r in table.select("i", agreeing_samples(F.col("a"), F.col("b")).alias("n")).orderBy("i").collect()])
    assert agree[0] == 48 and np.abs(agree / 48 - near).mean() < 0.08
    assert (agree[near >= 0.8] >= least_agreement(0.8)).all() and (agree[near < 0.3] < least_agreement(0.8)).all()
