"""Vector codes against plain integer arithmetic."""

import math
import random

import numpy as np

from tradeloom.llm.vector_codes import encode_vectors, fit_codebooks, nearest_entries


def brute_force(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in sorted(vectors.items())}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in list(cut)[:entries]] for p in range(parts)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(books[p]))

    for _ in range(rounds):
        found = [{} for _ in range(parts)]
        for v in cut.values():
            for p, part in enumerate(v):
                found[p].setdefault(nearest(p, part)[1], []).append(part)
        books = [[tuple(sum(c) // len(g[k]) for c in zip(*g[k])) if k in g else book[k] for k in range(len(book))] for g, book in zip(found, books)]
    best = {i: [nearest(p, part) for p, part in enumerate(v)] for i, v in cut.items()}
    return books, {i: ("".join(f"{k:02x}" for _, k in b), sum(d for d, _ in b)) for i, b in best.items()}


def test_codes_equal_plain_arithmetic(spark):
    pick = random.Random(3)
    # Few distinct values give ties, repeated parts and entries that no part uses.
    vectors = {i: [pick.choice([-0.3, -0.001, 0.0, 0.0039, 0.2]) if i % 2 else pick.uniform(-1, 1) for _ in range(8)] for i in range(300)}
    rows = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], "vec_id LONG, embedding ARRAY<DOUBLE>, code STRING").repartition(5)
    books, length = fit_codebooks(rows, parts=4, entries=10)
    expected_books, expected = brute_force(vectors, 4, 10, 2)
    assert [[tuple(entry) for entry in book] for book in books.tolist()] == expected_books
    assert {r.vec_id: (r.code, r.error) for r in encode_vectors(rows, books, length).collect()} == expected


def test_odd_vectors_have_defined_results(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(1, [0.5, 0.5, 0.5]), (2, None), (3, [nan, 0.0, 0.0]), (4, [inf, 0.0, 0.0]), (5, [None, 0.0, 0.0]), (6, []), (7, [1.0]), (8, [1e300, 0.0, 0.0]), (1, [0.5, 0.5, 0.5])]
    rows = spark.createDataFrame(odd, "vec_id LONG, embedding ARRAY<DOUBLE>")
    books, length = fit_codebooks(rows, parts=2, entries=2, rounds=1)
    got = sorted(((r.vec_id, r.code) for r in encode_vectors(rows, books, length).collect()))
    # Equal entries tie, so the first one takes all vectors and moves away; the second stays where it was.
    assert length == 3 and got == [(1, "0101"), (1, "0101"), (6, None), (7, None), (8, "0000")]
    empty = rows.limit(0)
    assert encode_vectors(empty, *fit_codebooks(empty)).collect() == []


def test_trie_distances_over_several_runs_of_leaves():
    pick = np.random.default_rng(1)
    points = np.unique(pick.integers(-9, 9, (20_000, 4)), axis=0)
    entries = pick.integers(-9, 9, (7, 4))
    distances = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    nearest, distance = nearest_entries(points, entries)
    assert len(points) > 8192 and (nearest == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()
