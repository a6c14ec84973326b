"""Spelling variants against a brute-force search. All words here are made up for the tests."""

import random
from collections import Counter

import numpy as np

from tradeloom.llm.spelling_variants import letter_runs, near_words, spelling_variants


def edits_apart_by_one(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words(count: int, letters: str, lengths: range) -> list[str]:
    pick = random.Random(4)
    words = {"".join(pick.choices(letters, k=pick.choice(lengths))) for _ in range(count)}
    for word in sorted(words)[: count // 2]:
        at = pick.randrange(len(word))
        words |= {word[:at] + word[at + 1:], word[:at] + pick.choice(letters) + word[at:], word[:at] + pick.choice(letters) + word[at + 1:]}
    return sorted(words)


def test_near_words_equal_brute_force_over_many_cells(spark):
    # Few letters give many anagrams, and one word is longer than the counted letters.
    words = made_up_words(300, "abcd", range(6, 12)) + ["é" + "xy" * 50, "xy" * 50, "xy" * 49 + "yy"]
    rows = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word STRING, n LONG")
    got = Counter((r.word, r.near, r.near_n) for r in near_words(rows, cell_size=40).collect())
    assert got == Counter((a, b, i) for a in words for i, b in enumerate(words) if edits_apart_by_one(a, b))


def test_forms_lead_from_rare_to_frequent_words(spark):
    uses = {"letters": 125, "lettters": 25, "letttters": 5, "lettera": 25, "Letterz": 30, "letterq": 30, "almost": 6, "alnost": 5, "shorts": 4, "short": 50}
    runs = spark.createDataFrame([(1, w, 0) for w, n in uses.items() for _ in range(n)], "doc_id LONG, run STRING, n INT")
    got = {r.word: tuple(r)[1:] for r in spelling_variants(runs).collect()}
    assert got == {
        "letters": (None, "letters", 125, 4, None), "lettters": ("letters", "letters", 25, 2, 125), "letttters": ("lettters", "letters", 5, 1, 25),
        "lettera": ("letters", "letters", 25, 3, 125), "letterz": (None, "letterz", 30, 3, None), "letterq": (None, "letterq", 30, 3, None),
        "almost": (None, "almost", 6, 1, None), "alnost": (None, "alnost", 5, 1, None)}


def test_runs_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "Éa-b1c\u0100d", "x"), (3, "long" * 5000, "x")], "doc_id LONG, text STRING, run STRING")
    assert sorted((r.doc_id, r.run) for r in letter_runs(docs).collect()) == [(3, "b"), (3, "c"), (3, "d"), (3, "long" * 5000), (3, "Éa")]
    assert spelling_variants(letter_runs(docs.limit(0))).collect() == []


def test_no_reachable_point_is_pruned():
    from tradeloom.llm.spelling_variants import grow, letter_counts, letters_of, reach
    import pandas as pd
    words = pd.Series([w for w in made_up_words(400, "abcde", range(8, 9)) if len(w) == 8])
    points = letter_counts(letters_of(words, 8), 8)
    leaves: list[np.ndarray] = []
    tree = grow(points, 5, leaves)
    seen = {(int(row), int(other)) for leaf, rows in reach(tree, points, edited=True) for row in rows for other in leaves[leaf]}
    assert all((i, j) in seen for i, a in enumerate(words) for j, b in enumerate(words) if edits_apart_by_one(a, b))
    assert len(seen) < len(words) ** 2 / 2
