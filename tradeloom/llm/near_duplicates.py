"""Near-duplicate documents by b-bit MinHash over word shingles.

Every document gets 112 minima of hashed shingles. They serve twice: groups of four form the keys of 28 bands, and
their two lowest bits are packed into a signature of 224 bits. Documents that share a band key are candidates. Bit
counts of the packed signatures estimate their similarity, corrected for equal bits by chance (one in four), and
drop candidates more than six standard errors below the threshold. So does a bound that is never wrong: each shingle
flips one of 1024 bits, and two sets differ by at least as many shingles as their bits differ. It tells texts just below
the threshold from links up to some 2000 words. The rest are compared on their full shingle sets.
Two documents at a similarity of exactly 0.8 share no band once in 2.5 million times; the estimate drops fewer still.

Documents with equal shingle sets are merged first. In each bucket, sets are then compared with its centre alone: the
one that meets the most sets in all of its buckets, as the original of many copies does. Only sets that this leaves in
another component than a bucket's centre are compared with the rest of the bucket. So large groups of copies cost a
few comparisons a document, while no link between components is missed.

Words are runs of other characters than ASCII white space, with A-Z in lower case. A document with fewer words than a
shingle has its whole word sequence as its one shingle; one without words has none and is linked with nothing.
Rows without an id take no part. Rows with the same id should hold the same text.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom._shipping import ship_by_value
from tradeloom.operators.graph import connected_components
from tradeloom.session import cut_lineage

ROWS, BANDS = 4, 28
HASHES = ROWS * BANDS
_CHUNK = 4096
_SIGNATURE = ["low_0", "low_1", "high_0", "high_1"]
_FLIPPED = 1024


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    mixed = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i:len(words) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _minima(hashes: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    least = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(hashes), _CHUNK):
        permuted = hashes[start:start + _CHUNK, None] * factors + offsets
        np.minimum(least, permuted.min(axis=0), out=least)
    return least ^ (least >> np.uint64(31))


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, set_0, set_1, signature columns, flipped, bands) for every document."""

    def run(batches):
        random = np.random.default_rng(112)
        factors = random.integers(0, 2 ** 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        offsets = random.integers(0, 2 ** 63, HASHES, dtype=np.uint64)
        for batch in batches:
            sets = [shingles(t, size) for t in batch["text"]]
            minima = np.array([_minima(s, factors, offsets) for s in sets], dtype=np.uint64).reshape(len(sets), HASHES)
            keys = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
            for i in range(ROWS):
                keys = (keys ^ minima[:, i::ROWS]) * np.uint64(0x9E3779B97F4A7C15)
                keys ^= keys >> np.uint64(32)
            digests = np.array([np.frombuffer(xxhash.xxh3_128_digest(s.tobytes()), ">i8") for s in sets], dtype=np.int64).reshape(-1, 2)
            out = pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets], "set_0": digests[:, 0], "set_1": digests[:, 1]})
            for bit, name in ((0, "low"), (1, "high")):
                bits = np.zeros((len(sets), 128), dtype=np.uint8)
                bits[:, :HASHES] = (minima >> np.uint64(bit)) & np.uint64(1)
                packed = np.packbits(bits, axis=1).view(">i8").astype(np.int64)
                out[f"{name}_0"], out[f"{name}_1"] = packed[:, 0], packed[:, 1]
            flipped = [np.bincount((s >> np.uint64(20)).astype(np.int64) % _FLIPPED, minlength=_FLIPPED) & 1 for s in sets]
            out["flipped"] = [np.packbits(f.astype(np.uint8)).view(">i8").astype(np.int64) for f in flipped]
            out["bands"] = list(keys.view(np.int64))
            yield out

    lanes = ", ".join(f"{c} long" for c in _SIGNATURE)
    return docs.filter("doc_id IS NOT NULL").select("doc_id", "text").mapInPandas(
        run, f"doc_id long, n_shingles long, set_0 long, set_1 long, {lanes}, flipped array<long>, bands array<long>")


def _likely(percent: int) -> Column:
    """Whether the sizes and signatures of sets a and b allow for the similarity."""
    least = percent / 100
    chance = least + (1 - least) / 4
    margin = 6 * math.sqrt(chance * (1 - chance) / HASHES) / 0.75
    differ = sum(F.bit_count(F.expr(f"(a_low_{i} ^ b_low_{i}) | (a_high_{i} ^ b_high_{i})")) for i in (0, 1))
    sizes = 100 * F.least("a_n_shingles", "b_n_shingles") >= percent * F.greatest("a_n_shingles", "b_n_shingles")
    apart = sum(F.bit_count(F.expr(f"a_flipped[{i}] ^ b_flipped[{i}]")) for i in range(_FLIPPED // 64))
    near = (100 + percent) * apart <= (100 - percent) * (F.col("a_n_shingles") + F.col("b_n_shingles"))
    return sizes & ((1 - differ / HASHES - 0.25) / 0.75 >= least - margin) & near


def _linked(pairs: DataFrame, texts: DataFrame, sketches: DataFrame, size: int, percent: int) -> DataFrame:
    """The candidate pairs (a, b) whose shingle sets are at least ``percent`` alike."""
    side = lambda s: sketches.select(F.col("doc_id").alias(s), *[F.col(c).alias(f"{s}_{c}") for c in ["n_shingles", "flipped", *_SIGNATURE]])
    both = pairs.distinct().join(side("a"), "a").join(side("b"), "b")
    both = both.filter(_likely(percent)).select("a", "b")

    def confirm(batches):
        last = None, None
        for batch in batches:
            held = []
            for b, text_a, text_b in zip(batch["b"], batch["text_a"], batch["text_b"]):
                if last[0] != b:
                    last = b, shingles(text_b, size)
                own = shingles(text_a, size)
                shared = len(np.intersect1d(own, last[1], assume_unique=True))
                held.append(100 * shared >= percent * (len(own) + len(last[1]) - shared))
            yield batch.loc[held, ["a", "b"]]

    named = lambda s: texts.select(F.col("doc_id").alias(s), F.col("text").alias(f"text_{s}"))
    return both.join(named("a"), "a").join(named("b"), "b").select("a", "b", "text_a", "text_b").mapInPandas(confirm, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): documents linked through any number of near copies share the smallest
    id among them as ``component_id``; that document is the one to keep."""
    sketches = cut_lineage(signatures(docs, shingle_words))
    filled = sketches.filter("n_shingles > 0")
    sets = filled.groupBy("set_0", "set_1").agg(F.min("doc_id").alias("first_id"))
    # Sets below this size are as alike as asked only if they are equal.
    smallest = math.ceil(percent / (100 - percent)) if percent < 100 else math.inf
    compared = filled.join(sets.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").filter(F.col("n_shingles") >= smallest)
    banded = compared.select("doc_id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    shared = cut_lineage(banded.join(buckets, "band"))
    met = shared.groupBy("doc_id").agg(F.sum("n").alias("met"))
    ranked = shared.join(met, "doc_id").withColumn("_rank", F.struct("met", -F.col("doc_id")))
    centres = ranked.groupBy("band").agg(F.max("_rank").alias("centre"))
    members = cut_lineage(shared.select("doc_id", "band").join(centres, "band"))
    involved = met.select("doc_id")
    texts = cut_lineage(docs.select("doc_id", "text").join(involved.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    narrow = cut_lineage(compared.drop("bands", "set_0", "set_1").join(involved, "doc_id", "left_semi"))

    def linked(pairs: DataFrame) -> DataFrame:
        ordered = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b")
        return cut_lineage(_linked(ordered, texts, narrow, shingle_words, percent))

    def placed() -> DataFrame:
        of = lambda key, name: components.select(F.col("doc_id").alias(key), F.col("component").alias(name))
        rows = members.select("band", "doc_id", (-F.col("centre.col2")).alias("centre"))
        rows = rows.join(of("doc_id", "own"), "doc_id", "left").join(of("centre", "centres"), "centre", "left")
        return rows.select("band", "doc_id", "centre", F.coalesce("own", "doc_id").alias("own"), F.coalesce("centres", "centre").alias("centres"))

    links = linked(members.select(F.col("doc_id").alias("a"), (-F.col("centre.col2")).alias("b")))
    components = _components(links)
    rows = cut_lineage(placed())
    unsettled = rows.join(rows.filter("own != centres").select("band").distinct(), "band", "left_semi")
    sized = unsettled.join(sketches.select("doc_id", "n_shingles", "flipped", "bands", *_SIGNATURE), "doc_id")
    side = lambda s: [F.col(c).alias(f"{s}_{c}") for c in ("own", "n_shingles", "flipped", "bands", *_SIGNATURE)]
    apart = sized.filter("own != centres").select("band", F.col("doc_id").alias("a"), *side("a"))
    others = sized.filter("doc_id != centre").select(F.col("band").alias("b_band"), F.col("doc_id").alias("b"), *side("b"))
    once = F.col("band") == F.element_at(F.array_intersect("a_bands", "b_bands"), 1)
    across = (F.col("band") == F.col("b_band")) & (F.col("a_own") != F.col("b_own")) & _likely(percent) & once
    more = linked(apart.join(others, across).select("a", "b"))
    if not more.isEmpty():
        components = _joined(components, more)

    firsts = sets.join(components.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
    firsts = firsts.select("set_0", "set_1", F.coalesce("component", "first_id").alias("_component"))
    joined = sketches.select("doc_id", "n_shingles", "set_0", "set_1").join(firsts, ["set_0", "set_1"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("_component")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.expr("doc_id = component_id"))


def _components(links: DataFrame) -> DataFrame:
    """(doc_id, component) of the linked documents; a link's smaller id stands for the group of all linked to it."""
    member = links.select(F.col("a").alias("doc_id"), F.col("b").alias("group")).union(links.select("b", "b"))
    return connected_components(member.select("doc_id").distinct(), member, "doc_id", ["group"])


def _joined(components: DataFrame, links: DataFrame) -> DataFrame:
    """The components after more links; only those that the links touch are gone through again, each as one node."""
    of = lambda key, name: components.select(F.col("doc_id").alias(key), F.col("component").alias(name))
    ends = links.join(of("a", "own"), "a", "left").join(of("b", "others"), "b", "left")
    moved = _components(ends.select(F.coalesce("own", "a").alias("a"), F.coalesce("others", "b").alias("b")))
    moved = moved.select(F.col("doc_id").alias("component"), F.col("component").alias("_moved"))
    known = components.unionByName(moved.select(F.col("component").alias("doc_id"), "component")).distinct()
    return known.join(moved, "component", "left").select("doc_id", F.coalesce("_moved", "component").alias("component"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with at least 80 % of their word pairs in common."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs, shingle_words=2)


ship_by_value(__name__)
