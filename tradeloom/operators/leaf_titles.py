"""Find the leaf that a product name points to, by what sets the leaf apart from its siblings.

A leaf's trait is its name without the words of its sub-category: ``Brass Washers, 12 V`` under ``Brass Washers`` has the
trait ``12 v``. Names are cut down alike. Which words speak for which trait (``golden`` for ``brass``, ``ss`` for
``stainless steel``) is counted over all sub-categories, so rare leaves profit from common traits.

A leaf scores the strongest of a name's words and word pairs, earlier ones counting more, and a little for being common.
Names meet only leaves of their own sub-category that one of their words speaks for; the most common leaf stands in for
all others. The model is a table of words and leaves; nothing is held by the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.text import strip_unicode

SCOPE = ["category", "sub_category"]
LATER, COMMON = 0.9, 0.3


def _words(text: str) -> Column:
    """Lower-case words, each with the number of equal ones before it."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w, i: F.struct(w.alias("word"), F.size(F.filter(F.slice(words, 1, i), lambda x: x == w)).alias("nth")))


def own_words(text: str) -> Column:
    """The words of ``text`` that aren't those of its sub-category."""
    return F.transform(F.array_except(_words(text), _words("sub_category")), lambda w: w["word"])


def _clues(rows: DataFrame, *keep: str) -> DataFrame:
    """(*keep, clue, place) for the own words of each name, and for neighbouring ones written as one."""
    own = rows.withColumn("_own", own_words("product"))
    pairs = F.transform("_own", lambda w, i: F.struct(F.concat(w, F.try_element_at("_own", i + 2)).alias("clue"), i.alias("place")))
    clues = F.concat(F.transform("_own", lambda w, i: F.struct(w.alias("clue"), i.alias("place"))), F.filter(pairs, lambda p: p["clue"].isNotNull()))
    return own.select(*keep, F.explode(clues).alias("_c")).groupBy(*keep, "_c.clue").agg(F.min("_c.place").alias("place"))


def learn_leaves(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(leaves, speaks_for) from (listing_id, category, sub_category, leaf, product) rows.

    ``leaves`` has each leaf's part in the score for being common; ``speaks_for`` has how strongly a clue speaks for a trait.
    """
    rows = labelled.withColumn("trait", F.array_join(own_words("leaf"), " "))
    counted = rows.groupBy(*SCOPE, "leaf", "trait").agg(F.count("*").alias("n"))
    siblings = Window.partitionBy(*SCOPE)
    leaves = counted.withColumn("common", COMMON * F.log((F.col("n") + 0.5) / F.sum("n").over(siblings)))
    traits = counted.groupBy("trait").agg(F.sum("n").alias("of_trait"))
    total = counted.agg(F.sum("n").alias("total"))
    pairs = _clues(rows, "listing_id", "trait").groupBy("clue", "trait").agg(F.count("*").alias("both"))
    clues = pairs.groupBy("clue").agg(F.sum("both").alias("of_clue"))
    usual = (F.col("of_trait") + 0.5) / F.col("total")
    strength = F.log((F.col("both") + 2 * usual) / (F.col("of_clue") + 2) / usual)
    known = pairs.join(clues, "clue").join(traits, "trait").join(F.broadcast(total), F.lit(True)).select("clue", "trait", strength.alias("strength"))
    return leaves, known.filter("strength > 0")


def assign_leaves(rows: DataFrame, model: tuple[DataFrame, DataFrame]) -> DataFrame:
    """(listing_id, leaf) for rows of (listing_id, category, sub_category, product). Rows without a known sub-category get
    the most common leaf of all."""
    leaves, speaks_for = model
    # Clues are paired with the few leaves of their own sub-category, not with every leaf of the traits they speak for.
    clues = _clues(rows, "listing_id", *SCOPE)
    heard = clues.select(*SCOPE, "clue").distinct().join(leaves.select(*SCOPE, "leaf", "trait", "common"), SCOPE).join(speaks_for, ["clue", "trait"])
    found = clues.join(heard, [*SCOPE, "clue"])
    score = F.col("common") + F.col("strength") * F.pow(F.lit(LATER), "place")
    best = found.groupBy("listing_id").agg(F.max(F.struct(score.alias("score"), "leaf")).alias("_best"))
    usual = leaves.groupBy(*SCOPE).agg(F.max(F.struct(F.col("common").alias("score"), "leaf")).alias("_usual"))
    any_leaf = leaves.groupBy("leaf").agg(F.sum("n").alias("n")).agg(F.max_by("leaf", F.struct("n", "leaf")).alias("_any"))
    joined = rows.join(usual, SCOPE, "left").join(best, "listing_id", "left").join(F.broadcast(any_leaf), F.lit(True), "left")
    return joined.select("listing_id", F.coalesce(F.greatest("_best", "_usual")["leaf"], "_any").alias("leaf"))


def labelled_titles(titles: DataFrame) -> DataFrame:
    """Titles with Unicode white space stripped and empty texts as null; ``leaf`` is the leaf they have."""
    texts = {c: F.nullif(strip_unicode(c), F.lit("")) for c in (*SCOPE, "sub_sub_category", "product")}
    return titles.withColumns(texts).select("listing_id", *SCOPE, F.col("sub_sub_category").alias("leaf"), "product")
