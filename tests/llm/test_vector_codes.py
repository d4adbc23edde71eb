"""Vector codes against a plain k-means over Python integers."""

import math
import random

import numpy as np
import pytest

from revlens.llm.vector_codes import EntryTree, encode_vectors, squared_distances


def distance(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks of (id, vector) rows sorted by id."""
    whole = [[math.floor(256 * x) for x in vector] for _, vector in rows]
    size = len(whole[0]) // parts
    cut = [[row[p * size:(p + 1) * size] for row in whole] for p in range(parts)]
    books = [column[:entries] for column in cut]
    for step in range(rounds + 1):
        codes = [[min(range(len(book)), key=lambda e: (distance(value, book[e]), e)) for value in column]
                 for column, book in zip(cut, books)]
        if step < rounds:
            for column, code, book in zip(cut, codes, books):
                for entry in range(len(book)):
                    mine = [value for value, found in zip(column, code) if found == entry]
                    if mine:
                        book[entry] = [sum(axis) // len(mine) for axis in zip(*mine)]
    errors = [sum(distance(cut[p][i], books[p][codes[p][i]]) for p in range(parts)) for i in range(len(rows))]
    return [bytes(code[i] for code in codes) for i in range(len(rows))], errors, books


@pytest.mark.parametrize("spread", [2, 9, 1000])
@pytest.mark.parametrize("n", [1, 7, 64, 200])
def test_tree_finds_the_nearest_entry(spread, n):
    draw = np.random.default_rng(n + spread)
    entries, queries = draw.integers(-spread, spread, (n, 3)), draw.integers(-spread, spread, (500, 3))
    number, squared = EntryTree(entries).nearest(queries)
    apart = squared_distances(queries, entries)
    assert (number == apart.argmin(axis=1)).all() and (squared == apart.min(axis=1)).all()


def test_tree_rules_out_children():
    draw = np.random.default_rng(4)
    centres = draw.integers(-9000, 9000, (8, 3))
    entries = (centres[:, None] + draw.integers(-20, 20, (8, 30, 3))).reshape(-1, 3)
    tree, seen = EntryTree(entries), []
    for _, child, _, _ in tree._children:
        child._visit = lambda queries, rows, *rest: seen.append(len(rows))
    tree.nearest(entries)
    assert sum(seen) < 2 * len(entries)  # of 8 children each


@pytest.mark.parametrize("n", [5, 400])
def test_codes_equal_plain_version(spark, n):
    draw = random.Random(n)
    rows = [(i * 3, [draw.choice([draw.gauss(0, 0.3), 0.25, -0.5]) for _ in range(8)]) for i in range(n)]
    rows[3] = rows[2]
    codes, errors, books = plain_codes(rows, 4, 16, 2)
    odd = [(1, None), (2, []), (4, [0.1] * 7 + [None]), (5, [float("nan")] * 8), (7, [float("inf")] * 8),
           (8, [1e30] * 8)]
    mixed = [(i, vector, "a", 0) for i, vector in rows + odd]
    draw.shuffle(mixed)
    table = spark.createDataFrame(mixed, "vec_id long, embedding array<float>, code string, error int")
    exact = table.selectExpr("vec_id", "cast(embedding as array<double>) embedding", "code as label", "error as cell")
    rounded = {row.vec_id: row.embedding for row in exact.collect()}
    codes, errors, books = plain_codes([(i, rounded[i]) for i, _ in rows], 4, 16, 2)
    found = encode_vectors(table.repartition(3), parts=4, entries=16)
    assert found.codebooks.tolist() == books
    assert sorted((row.vec_id, bytes(row.code), row.error) for row in found.rows.collect()) == sorted(
        zip([i for i, _ in rows], codes, errors))


def test_nothing_to_code(spark):
    table = spark.createDataFrame([(1, None, 2)], "vec_id long, embedding array<float>, label int")
    found = encode_vectors(table, keep=("label",))
    assert found.rows.columns == ["vec_id", "label", "code", "error"]
    assert found.rows.count() == 0 and found.codebooks.size == 0
