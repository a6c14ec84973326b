import os

import duckdb

from tradeloom.operators.leaf_titles import labelled_titles
from tradeloom.operators.quantiles import group_median
from tradeloom.plans.matching import complete_missing_leaves, leaf_accuracy, product_url_clusters
from tradeloom.sources.tables import read_table


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_url_clusters_match_union_find(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    rows = duckdb.connect().execute(
        f"SELECT trim(url, ' '), trim(product, ' '), trim(sub_category, ' ') "
        f"FROM '{data_dir}/listing_feed.parquet' WHERE trim(url, ' ') <> ''").fetchall()
    nodes = {u for u, _, _ in rows}
    first = {}
    pairs = []
    for url, product, sub in rows:
        if product is None:
            continue
        key = (product, sub)
        if key in first:
            pairs.append((first[key], url))
        else:
            first[key] = url
    roots = _union_find(pairs, nodes)
    sizes = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    got = {r.url: (r.cluster, r.size) for r in product_url_clusters(spark, data_dir).collect()}
    assert got == {n: (roots[n], sizes[roots[n]]) for n in nodes}


def test_leaf_classifier_beats_majority_leaf(spark, data_root):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tradeloom.plans.matching import _labelled, leaf_classifier_accuracy

    data_dir = os.path.join(data_root, "sf0.01")
    accuracy = leaf_classifier_accuracy(spark, data_dir, holdout=0.2, seed=11)
    rows = _labelled(spark, data_dir).filter("_labelled").select(
        "category", "sub_category", "sub_sub_category", "product", "url").distinct()
    test = (F.abs(F.xxhash64(F.lit(11), "product", "url")) % 1000) / 1000.0 < 0.2
    train = rows.filter(~test)
    top = train.groupBy("category", "sub_category", "sub_sub_category").count().withColumn(
        "r", F.row_number().over(Window.partitionBy("category", "sub_category").orderBy(F.desc("count"), "sub_sub_category"))
    ).filter("r = 1").select("category", "sub_category", F.col("sub_sub_category").alias("guess"))
    held = rows.filter(test).join(top, ["category", "sub_category"], "left")
    baseline = held.agg(F.avg(F.coalesce(F.col("guess") == F.col("sub_sub_category"), F.lit(False)).cast("double"))).first()[0]
    assert accuracy > baseline


def test_near_duplicates_group_reordered_and_padded_names(spark, tmp_path):
    from tradeloom.plans.matching import near_duplicate_products

    rows = [
        ("C", "S", "L", "Steel Saw 5 mm", "₹ 5", "/a", "f"),
        ("C", "S", "L", "  saw steel 5 MM ", "₹ 5", "/b", "f"),
        ("C", "S", "L", "Steel-Saw, 5mm", "₹ 5", "/c", "f"),
        ("C", "T", "L", "Saw Steel 5 mm", "₹ 5", "/d", "f"),
        ("C", "S", "L", "Drill", "₹ 5", "/e", "f"),
        ("C", "S", "L", None, "₹ 5", "/f", "f"),
    ]
    df = spark.createDataFrame(rows, "category STRING, sub_category STRING, sub_sub_category STRING, product STRING, "
                                     "price STRING, url STRING, feed_file STRING")
    folder = str(tmp_path)
    df.write.parquet(os.path.join(folder, "listing_feed.parquet"))
    got = sorted((r.sub_category, r.product, r.variants) for r in near_duplicate_products(spark, folder).collect())
    assert got == [("S", "  saw steel 5 MM ", 2), ("S", "Steel Saw 5 mm", 2)]


def test_near_duplicates_find_one_word_and_one_letter_changes(spark, tmp_path):
    """Made-up names: planted changes of one word or letter are found, other names are left alone."""
    from tradeloom.plans.matching import near_duplicate_products

    names = ["Steel Saw Heavy Duty", "steel saw heavy duty new", "Copper Wire Roll", "Coper wire roll", "Copper Wine Roll", "Drill 5 mm", "Drill 6 mm",
             "Brass Pump", "Pump", "Oil Lamp Kaveri", "Oil Lamp Apex"]
    rows = [("C", sub, "L", name, "5", "/a", "f") for sub in ("S", None) for name in names] + [("C", "S", "L", "Copper wire, roll", "5", "/a", "f")]
    spark.createDataFrame(rows, "category STRING, sub_category STRING, sub_sub_category STRING, product STRING, price STRING, url STRING, feed_file STRING") \
        .write.parquet(f"{tmp_path}/listing_feed.parquet")
    got = {(r.sub_category, r.product): (r.near_signature, r.change) for r in near_duplicate_products(spark, str(tmp_path)).collect()}
    expected = {"Steel Saw Heavy Duty": ("duty heavy new saw steel", "word"), "steel saw heavy duty new": ("duty heavy saw steel", "word"),
                "Coper wire roll": ("copper roll wire", "letter"), "Copper Wine Roll": ("copper roll wire", "letter")}
    assert {name: near for (sub, name), near in got.items() if sub is None and name != "Copper Wire Roll"} == expected
    assert got["S", "Copper wire, roll"] == got["S", "Copper Wire Roll"] and got["S", "Copper Wire Roll"][1] == "letter" and len(got) == 11


def test_nearest_names_equal_a_comparison_of_all_pairs_and_only_numbers_are_shuffled(spark):
    """Made-up names of few letters, so that many are one edit apart."""
    import random

    from tradeloom.operators.near_names import nearest_names

    def one_letter(a, b):
        if len(a) == len(b):
            return len(a) >= 4 and sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(a) >= 4 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    def edits(a, b):
        a, b = a.split(" "), b.split(" ")
        short, long = sorted((a, b), key=len)
        if len(long) >= 3 and any(long[:i] + long[i + 1:] == short for i in range(len(long))):
            yield True
        rests = [(a[:i] + a[i + 1:] == b[:j] + b[j + 1:], a[i], b[j]) for i in range(len(a)) for j in range(len(b))]
        if any(same and one_letter(x, y) and (x + y).isalpha() for same, x, y in rests):
            yield False

    rng = random.Random(4)
    words = ["".join(rng.choice("ab\u00e9") for _ in range(rng.choice((2, 4, 5)))) for _ in range(12)] + ["aaa5", "aaa6"]
    names = sorted({(scope, " ".join(sorted(rng.choices(words, k=rng.choice((1, 2, 3)))))) for scope in (-7, 7) for _ in range(150)})
    places = {name: place for place, name in enumerate(names)}
    expected = set()
    for (scope, a), place in places.items():
        near = [(other, of_word) for (of, b), other in places.items() if of == scope and a != b for of_word in edits(a, b)]
        if near:
            expected.add((place, *max(near)))
    found = nearest_names(spark.createDataFrame([(*name, place) for name, place in places.items()], "scope long, name string, place long"))
    assert len(expected) > 100 and set(map(tuple, found.collect())) == expected


def test_leaf_model_does_not_repeat_clues_for_every_sub_category(spark):
    """Made-up titles: the same traits in more sub-categories add leaves, but no clues."""
    from tradeloom.operators.leaf_titles import assign_leaves, learn_leaves

    def model(sub_categories):
        rows = [(0, "C", f"Pumps{n}", f"{trait} Pumps{n}", f"Apex {trait} Pumps{n}") for n in range(sub_categories) for trait in ("Brass", "Steel")]
        return learn_leaves(spark.createDataFrame(rows, "listing_id long, category string, sub_category string, leaf string, product string"))

    few, many = model(2), model(20)
    assert (few[0].count(), many[0].count()) == (4, 40)
    assert few[1].count() == many[1].count() > 0
    asked = spark.createDataFrame([(1, "C", "Pumps7", "New steel Pumps7"), (2, "C", "Pumps8", "brass")], "listing_id long, category string, sub_category string, product string")
    assert sorted(map(tuple, assign_leaves(asked, many).collect())) == [(1, "Steel Pumps7"), (2, "Brass Pumps8")]


def test_components_on_a_long_chain_and_isolated_nodes(spark):
    from tradeloom.operators.graph import connected_components

    n = 300
    names = [f"u{i:04d}" for i in range(n)]
    # links u(i) - u(i+1) through group g(i); reversed so the smallest label starts far from most nodes
    links = [(names[i], f"g{i}") for i in range(n - 1)] + [(names[i + 1], f"g{i}") for i in range(n - 1)]
    nodes = spark.createDataFrame([(x,) for x in reversed(names)] + [("lonely",)], "url STRING")
    memberships = spark.createDataFrame(links, "url STRING, grp STRING")
    got = {r.url: r.component for r in connected_components(nodes, memberships, "url", ["grp"]).collect()}
    assert got == {**{x: "u0000" for x in names}, "lonely": "lonely"}


def test_hidden_leaves_are_found_from_their_names(spark, data_root):
    titles = labelled_titles(read_table(spark, os.path.join(data_root, "sf0.1"), "listing_titles"))
    result = leaf_accuracy(titles).first()
    assert result.tested > 1000 and result.right > 0.8


def test_every_listing_gets_a_leaf_of_its_sub_category(spark, tmp_path):
    """Made-up titles: odd ones get a leaf too, and letter case and outer white space don't matter."""
    known = [("M", "Pumps", "Steel Pumps", "Rustproof Pumps"), ("M", "Pumps", "Pumps, 12 V", "12V Pumps"), ("M", "Valves", "Steel Valves", "Valves Rustproof"),
             ("M", "Valves", "Brass Valves", "Golden Valves"), ("M", "Valves", "Brass Valves", "Golden Valves big")]
    unknown = {("M", "Pumps", None, " acme RUSTPROOF pumps\n"): "Steel Pumps", ("M", "Pumps ", "", "Pumps 12 V"): "Pumps, 12 V", ("M", "Valves", " ", "Rustproof"): "Steel Valves",
               ("M", "Valves", None, None): "Brass Valves", ("M", "Fans", None, "Fans"): "Brass Valves", (None, "Pumps", None, "12 V"): "Brass Valves"}
    rows = [(i, *r) for i, r in enumerate([*known, *unknown])]
    spark.createDataFrame(rows, "listing_id LONG, category STRING, sub_category STRING, sub_sub_category STRING, product STRING").write.parquet(f"{tmp_path}/listing_titles.parquet")
    got = {r.listing_id: (r.leaf, r.predicted) for r in complete_missing_leaves(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert got == {**{i: (r[2], False) for i, r in enumerate(known)}, **{i + len(known): (leaf, True) for i, leaf in enumerate(unknown.values())}}
    assert spark.read.json(f"{tmp_path}/out/accuracy").count() == 1


def test_median_of_a_hot_group_is_exact(spark):
    import random
    import statistics

    pick = random.Random(2)
    groups = {"hot": [round(pick.uniform(0, 1e6), 2) for _ in range(4000)], "even": [1.0, 1.0, 2.0, 50.0], "one": [7.5], None: [-3.0, 0.0, 1e-9, 4.0], "same": [5.0] * 9}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in [*values, None]], "g STRING, v DOUBLE")
    assert {r.g: r.median for r in group_median(df, ["g"], "v").collect()} == {g: statistics.median(values) for g, values in groups.items()}
