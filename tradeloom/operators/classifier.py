"""Assign a leaf category to a product name: multinomial naive Bayes over name tokens, per sub-category.

The model is a table, not an object on the Spark driver: token counts per leaf of a sub-category, and
per leaf its listing count and token total. Prediction joins a listing's tokens to the counts of its own
sub-category, so only leaves that share a token with the name are scored (a sub-category's most frequent leaf
stands in when none does), and the best leaf is picked with an aggregate. Everything is joins and aggregates, so
model size and scoring work grow with the data across the cluster, never on one machine.

Score of leaf ``l`` for a name with tokens ``t1..tn`` in sub-category ``s`` (add-one smoothing, vocabulary ``V_s``):
``log(D_l / D_s) + sum_i log(c(t_i, l) + 1) - n * log(T_l + V_s)``.

A name meets many leaves of a large sub-category, so those rows hold no text: sub-categories, leaves and tokens go by
64-bit hashes until the leaf's score is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCOPE = ("category", "sub_category")


def name_tokens(col: str = "product", url: str | None = None):
    """Lower-cased runs of letters and digits of any script; optionally the listing URL as one more token."""
    words = F.filter(F.split(F.lower(F.col(col)), r"[^\p{L}\p{N}]+"), lambda t: t != "")
    if url is None:
        return words
    link = F.when(F.col(url).isNotNull() & (F.col(url) != ""), F.array(F.concat(F.lit("\u0000url "), F.col(url))))
    return F.concat(words, F.coalesce(link, F.array().cast("array<string>")))


def _hash(*cols: str) -> Column:
    """Hashing skips nulls, so each column tells if it is one."""
    return F.xxhash64(*[part for c in cols for part in (F.col(c), F.col(c).isNull())])


def train(labelled: DataFrame, leaf: str = "sub_sub_category") -> dict[str, DataFrame]:
    """Model tables from (category, sub_category, leaf, product) rows."""
    docs = labelled.select(*SCOPE, F.col(leaf).alias("leaf"), name_tokens().alias("_tokens"))
    words = docs.select(_hash(*SCOPE).alias("scope"), _hash(*SCOPE, "leaf").alias("leaf_id"), F.explode("_tokens").alias("_word"))
    counts = words.groupBy("scope", "leaf_id", F.xxhash64("scope", "_word").alias("token")).agg(F.count("*").alias("c"))
    leaves = docs.groupBy(*SCOPE, "leaf").agg(F.count("*").alias("d_l"), F.sum(F.size("_tokens")).alias("t_l"))
    leaves = leaves.withColumns({"scope": _hash(*SCOPE), "leaf_id": _hash(*SCOPE, "leaf")})
    vocabulary = counts.groupBy("scope").agg(F.count_distinct("token").alias("v_s"))
    scope = vocabulary.join(leaves.groupBy("scope").agg(F.sum("d_l").alias("d_s")), "scope")
    return {"counts": counts.select("leaf_id", "token", "c"), "leaves": leaves, "scope": scope}


def _eq(left: str, right: str, cols):
    cond = None
    for c in cols:
        x = F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        cond = x if cond is None else cond & x
    return cond


def predict(model: dict[str, DataFrame], rows: DataFrame, id_col: str) -> DataFrame:
    """(id, predicted_leaf, confidence) for rows with (id, category, sub_category, product, url)."""
    toks = rows.select(id_col, *SCOPE, name_tokens().alias("_tokens")).withColumn("_n", F.size("_tokens"))
    words = toks.select(id_col, "_n", _hash(*SCOPE).alias("scope"), F.explode("_tokens").alias("_word"))
    hits = words.select(id_col, "_n", F.xxhash64("scope", "_word").alias("token")).join(model["counts"], "token")
    matched = hits.groupBy(id_col, "_n", "leaf_id").agg(F.sum(F.log(F.col("c") + 1)).alias("_w"))
    leaves = model["leaves"].join(model["scope"], "scope").select("leaf_id", "leaf", "d_l", "t_l", "v_s", "d_s")
    # Only leaves that share a token with the name are scored.
    prior = F.log(F.col("d_l") / F.col("d_s")) - F.col("_n") * F.log(F.col("t_l") + F.col("v_s"))
    scored = matched.join(leaves, "leaf_id").select(id_col, "leaf", (F.col("_w") + prior).alias("s"))
    best_prior = model["leaves"].withColumn("_r", F.row_number().over(
        Window.partitionBy(*SCOPE).orderBy(F.col("d_l").desc(), "leaf"))).filter("_r = 1").alias("b")
    fallback = toks.alias("n").join(best_prior, _eq("n", "b", SCOPE)).select(
        F.col(f"n.{id_col}").alias(id_col), F.col("b.leaf").alias("_fallback"))
    w = Window.partitionBy(id_col)
    top = scored.withColumn("_m", F.max("s").over(w)).withColumn("_z", F.sum(F.exp(F.col("s") - F.col("_m"))).over(w))
    best = top.groupBy(id_col).agg(F.max_by("leaf", F.struct("s", F.col("leaf"))).alias("leaf"),
                                   F.max(F.lit(1.0) / F.col("_z")).alias("confidence"))
    return rows.select(id_col).join(best, id_col, "left").join(fallback, id_col, "left").select(
        id_col, F.coalesce("leaf", "_fallback").alias("predicted_leaf"),
        F.when(F.col("leaf").isNotNull(), F.col("confidence")).alias("confidence"))
