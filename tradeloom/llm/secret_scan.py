"""Find secrets such as passwords, tokens and keys in texts, with a random forest that sorts out false findings.

Candidates are all runs of at least 12 letters, digits and ``+/_-`` with a digit among them, and any run that is assigned
to a name of a credential, however short. A word such as a line of compact JSON can hold many. The forest judges each by its
length, its mix of characters, how often it changes between kinds of characters, how much of it dictionary words cover,
whether it is part of a path or address, and whether it follows an assignment or a word that names a credential. It is
trained on findings that were checked before. The dictionary is made of the words that occur at least ``min_count``
times in the texts themselves. All work is done by DataFrame functions and Spark's own random forest.

Null and empty texts have no candidates. Findings carry a digest in place of the secret.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.session import cut_lineage

#: A word falls into runs of characters that values are made of and what stands between them.
PIECE = r"([A-Za-z0-9+/_-]+|[^A-Za-z0-9+/_-]+)"
#: What stands between a name and its value.
ASSIGNS = r"^[\])\"'\\]*[=:]+>?[\[(\"'\\]*$"
#: Words that name a credential in front of its value.
NAMES = "api|auth|credential|key|passphrase|passwd|password|pwd|secret|token"
FEATURES = ["length", "digits", "capitals", "changes", "covered", "in_path", "assigned", "named"]


def candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, place, value, word, before) for every candidate; ``place`` counts words from 0, ``word`` is the value with
    the two pieces of its word on either side, ``before`` is the two words in front."""
    words = F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+")
    # In two steps, or a text would be split again for each of its words.
    found = docs.select("doc_id", words.alias("words")).select("doc_id", "words", F.posexplode("words").alias("place", "word"))
    last = F.get("words", F.col("place") - 1)
    before = F.concat_ws(" ", F.slice("words", F.greatest(F.col("place") - 1, F.lit(1)), F.least(F.col("place"), F.lit(2))))
    follows = (last.endswith("=") | last.endswith(":") | last.endswith("=>")) & before.rlike(rf"(?i)({NAMES})[\w.-]*[\])\"'\\]*\s?[=:]+>?$")
    within = F.col("word").rlike("[=:]") & F.col("word").rlike(f"(?i)({NAMES})")
    found = found.filter(((F.length("word") >= 12) & F.col("word").rlike(r"\d")) | within | F.coalesce(follows, F.lit(False)))
    found = found.select("doc_id", "place", before.alias("before"), F.coalesce(follows, F.lit(False)).alias("follows"),
                         F.regexp_extract_all("word", F.lit(PIECE), 1).alias("pieces"))

    def judged(piece: Column, i: Column) -> Column:
        piece_at = lambda n: F.coalesce(F.get("pieces", i + n), F.lit(""))
        assigned = piece_at(-1).rlike(ASSIGNS) & piece_at(-2).rlike(f"(?i)({NAMES})")
        first = F.col("follows") & ((i == 0) | ((i == 1) & ~piece_at(-1).rlike(r"\w")))
        # Signs of equality at the end of a value fill it up, unless another value follows them.
        filled = F.when(piece_at(1).rlike(ASSIGNS) & (piece_at(2) != ""), "").otherwise(F.regexp_extract(piece_at(1), "^={1,2}", 0))
        long = (F.length(piece) >= 12) & piece.rlike("[0-9]")
        return F.struct(
            F.concat(piece, filled).alias("value"), F.array_join(F.slice("pieces", F.greatest(i - 1, F.lit(1)), F.least(i, F.lit(2)) + 3), "").alias("word"),
            (piece.rlike("^[A-Za-z0-9+/_-]") & (long | assigned | first)).alias("counts"))

    kept = F.filter(F.transform("pieces", judged), lambda x: x["counts"])
    return found.select("doc_id", "place", "before", F.explode(kept).alias("found")).select("doc_id", "place", "found.value", "found.word", "before")


def dictionary(docs: DataFrame, min_count: int = 20) -> DataFrame:
    """(part): lower-case words of four letters or more that occur at least ``min_count`` times."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^a-z]+")).alias("part")).filter(F.length("part") >= 4)
    return words.groupBy("part").count().filter(F.col("count") >= min_count).select("part")


def describe(found: DataFrame, known_words: DataFrame) -> DataFrame:
    """The candidates with their features."""
    share = lambda pattern: F.regexp_count("value", F.lit(pattern)) / F.length("value")
    parts = found.select("value").distinct().select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("([a-z]{4,})"), 1)).alias("part"))
    covered = parts.join(known_words, "part").groupBy("value").agg(F.sum(F.length("part")).alias("_letters"))
    changes: Column = share(r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])")
    return found.join(covered, "value", "left").withColumns({
        "length": F.length("value").cast("double"), "digits": share("[0-9]"), "capitals": share("[A-Z]"), "changes": changes,
        "covered": F.coalesce(F.col("_letters") / F.length("value"), F.lit(0.0)),
        "in_path": F.col("word").rlike(r"[/\\@]|\w\.\w").cast("double"),
        "assigned": (F.col("word").rlike(r"^[\w+/-]+[\])\"'\\]*[=:]+.") | F.col("before").rlike(r"[=:]>?$")).cast("double"),
        "named": F.concat_ws(" ", "before", F.regexp_extract("word", "^([^=:]*)[=:]", 1)).rlike(f"(?i)({NAMES})").cast("double"),
    }).drop("_letters")


def train(labelled: DataFrame, max_rows: int = 50_000, trees: int = 30, seed: int = 11):
    """A forest trained on described findings with a ``secret`` column of 0 or 1, on at most about ``max_rows`` of them."""
    total = labelled.count()
    sample = labelled.filter(F.pmod(F.xxhash64("value", F.lit(seed)), F.lit(1_000_000)) < F.lit(int(1_000_000 * min(1.0, max_rows / max(total, 1)))))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample.select(*FEATURES, F.col("secret").cast("double").alias("secret")))
    return RandomForestClassifier(labelCol="secret", featuresCol="features", numTrees=trees, maxDepth=8, seed=seed).fit(rows)


def scan(docs: DataFrame, checked: DataFrame, threshold: float = 0.5) -> DataFrame:
    """(doc_id, place, value_sha256, length, probability, is_secret) for every candidate in the texts.

    ``checked`` has earlier findings (value, word, before, secret). Without any, or with findings of one kind only, each
    candidate gets the share of secrets among them, or 1 if there are none.
    """
    known_words = cut_lineage(dictionary(docs))
    found = cut_lineage(describe(candidates(docs), known_words))
    labelled = cut_lineage(describe(checked.select("value", "word", "before", "secret"), known_words))
    kinds = labelled.agg(F.min("secret").alias("low"), F.max("secret").alias("high")).first()
    if kinds["low"] == kinds["high"]:
        judged = found.withColumn("probability", F.lit(1.0 if kinds["high"] is None else float(kinds["high"])))
    else:
        judged = train(labelled).transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found))
        judged = judged.drop("prediction").withColumn("probability", vector_to_array("probability")[1])
    return judged.select(
        "doc_id", "place", F.sha2("value", 256).alias("value_sha256"), F.col("length").cast("int").alias("length"),
        "probability", (F.col("probability") >= threshold).alias("is_secret"))
