"""Operators over whole collections of documents, against brute force on small made-up rows."""

import random
import re
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tradeloom.llm import languages, mixing, near_duplicates, repeated_lines, secret_scan, top_k

DOCS = "doc_id LONG, text STRING, lang STRING, source STRING"


def docs_of(spark, texts, lang="en", sources=("a",)):
    return spark.createDataFrame([(i, t, lang, sources[i % len(sources)]) for i, t in enumerate(texts)], DOCS)


def test_cuckoo_filter_finds_and_forgets():
    hashes = np.random.default_rng(1).integers(0, 2 ** 63, 20_000, dtype=np.uint64)
    held = repeated_lines.CuckooFilter()
    held.add(hashes[:10_000])
    held = repeated_lines.CuckooFilter(held.save())
    assert held.contains(hashes[:10_000]).all() and held.contains(hashes[10_000:]).mean() < 0.01
    held.remove(hashes[:5_000])
    assert held.contains(hashes[5_000:10_000]).all() and held.contains(hashes[:5_000]).mean() < 0.01


def test_lines_come_back_when_their_keeper_goes(spark):
    shared = "A line that two documents hold"
    docs = docs_of(spark, [f"{shared}\nfirst", f" {shared.upper()}\t\nsecond\nshort", "short", None, ""])
    kept = lambda index, d: {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in repeated_lines.drop_repeated_lines(d, index).collect()}
    index = repeated_lines.insert(None, docs.filter("doc_id = 0"))
    index = repeated_lines.insert(index, docs.filter("doc_id > 0"))
    assert kept(index, docs) == {0: (f"{shared}\nfirst", 2, 0), 1: ("second\nshort", 3, 1), 2: ("short", 1, 0), 3: ("", 1, 0), 4: ("", 1, 0)}
    index = repeated_lines.remove(index, docs.filter("doc_id = 0"))
    assert kept(index, docs.filter("doc_id > 0"))[1][2] == 0
    assert repeated_lines.drop_repeated_lines(docs.limit(0), repeated_lines.insert(None, docs.limit(0))).count() == 0


def test_a_line_falsely_taken_for_seen_leaves_the_marks_of_others(spark):
    key = lambda text: xxhash.xxh3_128_digest(text.lower().encode())
    high = lambda texts: np.array([int.from_bytes(key(t)[:8], "big") for t in texts], dtype=np.uint64)
    shard = lambda text: int.from_bytes(key(text)[8:], "big", signed=True) % int(spark.conf.get("spark.sql.shuffle.partitions"))
    held = [t for t in (f"a line that stays {i}" for i in range(8_000)) if shard(t) == 0]
    seen = repeated_lines.CuckooFilter()
    seen.add(high(held))
    others = [f"a line that goes {i}" for i in range(300_000)]
    mistaken = [t for t, known in zip(others, seen.contains(high(others))) if known and shard(t) == 0]
    assert mistaken
    texts = ["\n".join(held), "\n".join(mistaken), "\n".join(held)]
    docs = docs_of(spark, texts)
    index = repeated_lines.insert(repeated_lines.insert(None, docs.filter("doc_id = 0")), docs.filter("doc_id = 1"))
    index = repeated_lines.insert(repeated_lines.remove(index, docs.filter("doc_id = 1")), docs.filter("doc_id = 2"))
    last = repeated_lines.drop_repeated_lines(docs.filter("doc_id = 2"), index).first()
    assert last.n_dropped == len(held)


def test_signature_estimate_spares_links_at_the_threshold(spark):
    # 36 of 112 minima differ, five standard errors more than expected of two texts that are 80 % alike.
    sides = {f"{s}_n_shingles": 500 for s in "ab"} | {f"{s}_{n}": 0 for s in "ab" for n in near_duplicates._SIGNATURE}
    row = spark.createDataFrame([sides | {"a_low_0": 2 ** 36 - 1}])
    row = row.withColumns({f"{s}_flipped": F.array_repeat(F.lit(0).cast("long"), 16) for s in "ab"})
    assert row.select(near_duplicates._likely(80)).first()[0]


def test_later_links_join_components(spark):
    pick = random.Random(6)
    pairs = [sorted(pick.sample(range(60), 2), reverse=True) for _ in range(40)]
    first, later = (spark.createDataFrame(part, "a LONG, b LONG") for part in (pairs[:25], pairs[25:]))
    of = lambda components: sorted(map(tuple, components.collect()))
    assert of(near_duplicates._joined(near_duplicates._components(first), later)) == of(near_duplicates._components(first.union(later)))


def test_near_duplicates_equal_brute_force(spark):
    pick = random.Random(5)
    base = [[str(pick.randint(0, 10 ** 6)) for _ in range(60)] for _ in range(4)]
    texts = [None, "", "one", "ONE", "one two", "one  two\n"]
    for _ in range(80):
        words = list(pick.choice(base))
        for _ in range(pick.randint(0, 5)):
            words[pick.randrange(60)] = str(pick.randint(0, 10 ** 6))
        texts.append(" ".join(words))

    def pairs(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 2]) for i in range(len(words) - 1)} or ({tuple(words)} if words else set())

    sets, component = [pairs(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    got = near_duplicates.near_duplicates(docs_of(spark, texts), shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), component[i], component[i] == i) for i, s in enumerate(sets)}


def test_mix_meets_targets_within_two_passes(spark):
    pick = random.Random(6)
    texts = [None, ""] + ["w " * pick.randint(1, 60) for _ in range(200)]
    rows = mixing.mix_sources(docs_of(spark, texts, sources=("c", None, "a", "b", "b", "b")), [3, 1, 2], 1.5, 2).collect()
    sizes, taken = Counter(), Counter()
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    assert abs(sum(taken.values()) - 1.5 * sum(sizes.values())) <= len(sizes)
    targets = {r.source: r.target for r in rows}
    assert all(abs(taken[s] - targets[s]) <= 1 for s in targets)
    weights = {"a": 3, "b": 1, "c": 2, None: 3}
    free = {round(targets[s] / weights[s], 3) for s in targets if targets[s] < 2 * sizes[s] - 1e-6}
    assert len(free) == 1 and all(2 * sizes[s] / weights[s] <= min(free) + 1e-3 for s in targets if targets[s] >= 2 * sizes[s] - 1e-6)
    assert mixing.mix_sources(docs_of(spark, []), [1], 1.0).count() == 0


def test_top_k_equals_brute_force_with_ties(spark):
    pick = random.Random(7)
    vectors = [[pick.choice([-0.5, 0.25, 0.5, 1.01]) for _ in range(3)] for _ in range(120)] + [None, [1.0, None, 0.0], [float("nan")] * 3]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id LONG, embedding ARRAY<FLOAT>").repartition(5)
    got = [tuple(r) for r in top_k.top_k(table, F.col("vec_id") % 10 == 0, k=4).collect()]
    whole = {i: [int(np.floor(256 * float(np.float32(x)))) for x in v] for i, v in enumerate(vectors[:120])}
    want = []
    for q in range(0, 120, 10):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:4]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)]
    assert sorted(got) == want
    assert top_k.top_k(table.limit(0), F.lit(True)).count() == 0


def prose(pick, n):
    return " ".join(pick.choice(["river", "stone", "winter", "the", "and", "slowly", "garden", "they", "walked"]) for _ in range(n)) + "."



def test_languages_weigh_text_against_address(spark):
    known = [("en", "the river and the stone were there " * 20), ("de", "der fluss und die steine waren nicht dort " * 20), (None, "x")]
    page = lambda lang, text: f'<html lang="{lang}"><body>{text}</body></html>'
    rows = [(i, f"https://a{i % 3}.example/{i}", page("de", "die steine und der fluss")) for i in range(12)]
    rows += [(20, "https://b.example/", page("en", "the stone and the river")), (21, "https://a1.example/x", None), (22, None, "")]
    got = {r.page_id: r.lang for r in languages.identify_languages(
        spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING"), spark.createDataFrame(known, "lang STRING, text STRING")).collect()}
    assert len(got) == 15 and got[0] == "de" and got[20] == "en" and got[21] == "de"


def test_secret_scan_learns_from_checked_findings(spark):
    # The credentials are made up for this test.
    pick = random.Random(9)
    digits = lambda n, of="0123456789abcdef": "".join(pick.choices(of, k=n))
    texts = [f"some words password={digits(18)} follow" for _ in range(40)] + [f"order number {digits(16, '0123456789')} came" for _ in range(40)]
    docs = docs_of(spark, texts + [None, "", "nothing here"])
    found = secret_scan.candidates(docs)
    assert found.count() == 80
    checked = found.filter("doc_id % 2 = 0").withColumn("secret", (F.col("doc_id") < 40).cast("int"))
    judged = secret_scan.scan(docs, checked).collect()
    assert all(r.is_secret == (r.doc_id < 40) for r in judged) and len(judged) == 80
    assert re.fullmatch("[0-9a-f]{64}", judged[0].value_sha256)


def test_every_secret_of_a_word_is_a_candidate(spark):
    # The credentials are made up for this test.
    texts = [
        '{"aws_secret_access_key":"wJalrXUtnFEMIK7MDENGbPxRfiCY","user":"someone","db_password":"hunter2x"}',
        "https://internal-service.example/?token=9f86d081884c7d65&page=2&secret=correcthorse",
        "a=1f3870be274f6c49;b=b3e31a0661d9a9f5==;c=short",
        "password = swordfish and 'api_key': 'opensesame' but colour: crimson",
    ]
    found = {}
    for r in secret_scan.candidates(docs_of(spark, texts)).collect():
        found.setdefault(r.doc_id, set()).add(r.value)
    assert found[0] == {"wJalrXUtnFEMIK7MDENGbPxRfiCY", "hunter2x"}
    assert found[1] == {"9f86d081884c7d65", "correcthorse"}
    assert found[2] == {"1f3870be274f6c49", "b3e31a0661d9a9f5=="}
    assert found[3] == {"swordfish", "opensesame"}
    described = secret_scan.describe(secret_scan.candidates(docs_of(spark, texts)), spark.createDataFrame([], "part STRING"))
    assert all(r.assigned == 1 and r.named == (r.doc_id != 2) for r in described.collect())
