"""Targets of a source mix against a plain water-filling calculation."""

import pytest

from tradeloom.llm.mixing import mix_sources, source_targets


def shared_out(sizes: dict, weights: list[float], budget: float, most: int) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, target, open_ = budget * sum(sizes.values()), {}, set(names)
    while open_:
        level = left / sum(weight[n] for n in open_)
        full = {n for n in open_ if level * weight[n] > most * sizes[n]}
        if not full:
            return target | {n: level * weight[n] for n in open_}
        target |= {n: most * sizes[n] for n in full}
        left -= sum(most * sizes[n] for n in full)
        open_ -= full
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 300, "b": 100, "c": 200}, {"a": 100, "b": 100, "c": 100, "d": 100}, {"a": 10, "b": 500, "c": 20, None: 30},
    {"a": 0, "b": 0, "c": 5}, {"only": 7}, {"a": 60, "b": 20, "c": 1000, "d": 60, "e": 20}])
def test_targets_equal_plain_water_filling(spark, sizes):
    rows = spark.createDataFrame([(name, part) for name, size in sizes.items() for part in (size // 2, size - size // 2)], "source STRING, size LONG")
    got = {r.source: r.target for r in source_targets(rows, [3, 1, 2], 1.5, 2).collect()}
    assert got == pytest.approx(shared_out(sizes, [3, 1, 2], 1.5, 2))


def test_every_source_meets_its_target(spark):
    docs = [(i, "abc"[i % 3], "word " * (3, 1, 2)[i % 3] * 10) for i in range(90)]
    mixed = mix_sources(spark.createDataFrame(docs, "doc_id LONG, source STRING, text STRING"), [3, 1, 2], 1.5, 2).collect()
    taken = {s: sum(r.taken for r in mixed if r.source == s) for s in "abc"}
    assert taken == {"a": 1350, "b": 450, "c": 900} and all(r.taken <= 2 * r.size for r in mixed)
