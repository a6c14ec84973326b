"""Product matching over the listing feed: URL clusters, near-duplicate names, and leaf assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.text import trim_spaces
from tradeloom.operators.graph import connected_components
from tradeloom.operators.leaf_titles import assign_leaves, labelled_titles, learn_leaves
from tradeloom.operators.near_names import nearest_names
from tradeloom.session import cut_lineage, scratch_path
from tradeloom.sources.tables import read_table


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_feed")


def product_url_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of product URLs that are the same item under different links: two URLs are linked when rows
    carrying them share a non-null product name and the same sub-category (after a U+0020 trim); clusters follow
    links through any number of steps. Each URL gets its cluster's smallest URL and the cluster size."""
    rows = _listings(spark, data_dir).select(
        trim_spaces("url").alias("url"), trim_spaces("product").alias("product"),
        trim_spaces("sub_category").alias("sub_category"),
    ).filter(F.col("url").isNotNull() & (F.col("url") != ""))
    nodes = rows.select("url").distinct()
    links = rows.filter(F.col("product").isNotNull())
    comp = connected_components(nodes, links, "url", ["product", "sub_category"])
    sizes = comp.groupBy("component").agg(F.count("*").alias("size"))
    return comp.join(sizes, "component").select("url", F.col("component").alias("cluster"), "size")


def name_signature(col: str = "product"):
    """Order- and spacing-free form of a name: lower-cased letter/digit runs, sorted, joined by one space."""
    tokens = F.filter(F.split(F.lower(F.col(col)), r"[^\p{L}\p{N}]+"), lambda t: t != "")
    return F.array_join(F.array_sort(tokens), " ")


def near_duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names within one sub-category that are near copies of others: equal up to word order, case, punctuation and
    padding (the same ``signature``), or one word longer or shorter, or one letter apart.

    One row for each distinct name with the number of name variants of its signature and the listing rows carrying it.
    ``near_signature`` is the most listed signature one edit away, and ``change`` says whether a word or a letter differs.
    Edited forms of every signature meet by their hashes; no pairs of names are formed.
    """
    rows = _listings(spark, data_dir).select(
        trim_spaces("category").alias("category"), trim_spaces("sub_category").alias("sub_category"),
        F.col("product")).filter(F.col("product").isNotNull())
    rows = rows.withColumn("signature", name_signature()).filter(F.col("signature") != "")
    per_name = cut_lineage(rows.groupBy("category", "sub_category", "signature", "product").agg(F.count("*").alias("listings")))
    scope = ["category", "sub_category"]
    signatures = per_name.groupBy(*scope, "signature").agg(F.count("*").alias("variants"), F.sum("listings").alias("n"))
    # Written once, so that places stay the same. They grow with the listings, then with the signature.
    signatures = cut_lineage(signatures.orderBy("n", "signature").withColumn("place", F.monotonically_increasing_id()))
    # Hashing skips nulls, so each column tells if it is one.
    scope_number = F.xxhash64(*[part for c in scope for part in (F.col(c), F.col(c).isNull())])
    near = nearest_names(signatures.select(scope_number.alias("scope"), F.col("signature").alias("name"), "place"))
    other = signatures.select(F.col("place").alias("near"), F.col("signature").alias("near_signature"))
    change = F.when(F.col("of_word"), "word").otherwise("letter").alias("change")
    near = near.join(other, "near").select("place", "near_signature", change)
    known = signatures.join(near, "place", "left").filter("variants >= 2 OR near_signature IS NOT NULL")
    known = known.select(*[F.col(c).alias(f"_{c}") for c in (*scope, "signature")], "variants", "near_signature", "change")
    found = per_name.join(known, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*scope, "signature")])
    return found.select(*scope, "product", "signature", "variants", "listings", "near_signature", "change")


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _listings(spark, data_dir).select(
        *[trim_spaces(c).alias(c) for c in ("category", "sub_category", "sub_sub_category", "product", "url")])
    leaf = F.col("sub_sub_category")
    return rows.filter(F.col("product").isNotNull()).withColumn(
        "_labelled", leaf.isNotNull() & (leaf != ""))


def leaf_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a leaf category for every listing whose leaf is missing (null or empty), from a naive Bayes model
    of product-name tokens learned on the listings that have one, within the same sub-category. A name that is listed
    many times in a sub-category is scored once."""
    from tradeloom.operators.classifier import predict, train

    rows = _labelled(spark, data_dir)
    training = rows.filter("_labelled").select("category", "sub_category", "sub_sub_category", "product", "url") \
        .distinct()
    model = train(training)
    todo = rows.filter(~F.col("_labelled")).select("category", "sub_category", "product", "url")
    scope = ["category", "sub_category", "product"]
    # Name ids are fixed by writing the names once, since they are read by two branches of the plan.
    names = cut_lineage(todo.select(*scope).distinct().withColumn("_id", F.monotonically_increasing_id()))
    named = names.join(predict(model, names, "_id"), "_id").select(*[F.col(c).alias(f"_{c}") for c in scope], "predicted_leaf", "confidence")
    return todo.join(named, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in scope]).select(*todo.columns, "predicted_leaf", "confidence")


def leaf_classifier_accuracy(spark: SparkSession, data_dir: str, holdout: float = 0.2, seed: int = 11) -> float:
    """Share of held-out labelled listings whose leaf the model trained on the rest predicts correctly. Listings
    are split by a seeded hash of product and URL, so repeated listings stay on one side."""
    from tradeloom.operators.classifier import predict, train

    rows = _labelled(spark, data_dir).filter("_labelled").select(
        "category", "sub_category", "sub_sub_category", "product", "url").distinct()
    bucket = (F.abs(F.xxhash64(F.lit(seed), "product", "url")) % 1000) / 1000.0
    rows = cut_lineage(rows.withColumn("_test", bucket < holdout).withColumn("_id", F.monotonically_increasing_id()))
    model = train(rows.filter(~F.col("_test")))
    test = rows.filter("_test")
    pred = predict(model, test.select("_id", "category", "sub_category", "product", "url"), "_id")
    scored = test.join(pred, "_id")
    return scored.agg(F.avg(F.coalesce(F.col("predicted_leaf") == F.col("sub_sub_category"), F.lit(False))
                            .cast("double"))).first()[0]


def complete_missing_leaves(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Give every listing without a leaf the one that its product name points to, learned from those that have one.

    The share of right leaves among labelled listings kept out of the learning is written to ``out_dir/accuracy``.
    """
    titles = labelled_titles(read_table(spark, data_dir, "listing_titles"))
    out = (out_dir or scratch_path(spark, "completed-leaves")).rstrip("/")
    leaf_accuracy(titles).write.mode("overwrite").json(f"{out}/accuracy")
    labelled = titles.filter("leaf IS NOT NULL")
    predicted = assign_leaves(titles.filter("leaf IS NULL").drop("leaf"), learn_leaves(labelled))
    completed = labelled.select("listing_id", "leaf", F.lit(False).alias("predicted")).unionByName(predicted.withColumn("predicted", F.lit(True)))
    completed.write.mode("overwrite").parquet(f"{out}/leaves")
    return spark.read.schema(completed.schema).parquet(f"{out}/leaves")


def leaf_accuracy(titles: DataFrame, one_in: int = 10) -> DataFrame:
    """(tested, right): how many labelled titles were hidden, and the share that got exactly their own leaf back."""
    labelled = titles.filter("leaf IS NOT NULL")
    hidden = F.pmod(F.xxhash64("listing_id"), F.lit(one_in)) == 0
    given = assign_leaves(labelled.filter(hidden).drop("leaf"), learn_leaves(labelled.filter(~hidden))).withColumnRenamed("leaf", "given")
    same = F.coalesce(F.col("given") == F.col("leaf"), F.lit(False)).cast("double")
    return labelled.join(given, "listing_id").agg(F.count("*").alias("tested"), F.avg(same).alias("right"))
