"""Language of web pages from several kinds of evidence, combined by Bayes' rule.

- Text: likelihood of the visible text's letter triples, hashed to 32,768 bins and counted in texts of known language.
- Declared language: the ``lang`` attribute of the page, weighed by how often pages that declare it turn out to be in
  each language.
- Address: how often pages of the same host turn out to be in each language. A host with few pages leans on its
  domain, that on its address suffix (``com``, ``de``), and that on all pages.

The last two are learned from the pages themselves by grouped sums of the text's probabilities, without the page in
question. Neighbouring triples repeat the same evidence, so the text weighs as much as ``max_triples`` of them
at most. A page without text, declaration or address gets the most common language. Without texts of known language
the result is null.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom._shipping import ship_by_value
from tradeloom.session import cut_lineage

BINS = 1 << 15
_HIDDEN = re.compile(r"(?is)<(script|style|noscript)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;")
_DECLARED = r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?\s*([a-z]+)"


def _triples(text: str):
    """Bins of the letter triples of a text, in pieces."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    for start in range(0, max(len(codes) - 2, 0), 1 << 20):
        c = codes[start:start + (1 << 20) + 2].astype(np.uint64)
        mixed = ((c[:-2] * np.uint64(0x1F35) + c[1:-1]) * np.uint64(0x2C9B) + c[2:]) * np.uint64(0x9E3779B97F4A7C15)
        yield (mixed >> np.uint64(49)).astype(np.int64)


def triple_counts(texts: DataFrame) -> DataFrame:
    """(lang, bin, n) over all texts (lang, text) of known language."""

    def run(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                own = counts.setdefault(lang, np.zeros(BINS, dtype=np.int64))
                for bins in _triples(text):
                    own += np.bincount(bins, minlength=BINS)
        for lang, own in counts.items():
            seen = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "bin": seen, "n": own[seen]})

    known = texts.filter("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    return known.mapInPandas(run, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))


def _by_text(pages: DataFrame, known: DataFrame, max_triples: int) -> DataFrame:
    """The pages' addresses and declared languages, and the probability of each language by the text alone."""
    counted = known.toPandas()
    langs = sorted(counted["lang"].unique())
    table = np.full((len(langs), BINS), 0.5)
    table[counted["lang"].map(langs.index).to_numpy(int), counted["bin"].to_numpy(int)] += counted["n"]
    shared = pages.sparkSession.sparkContext.broadcast((langs, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)))

    def run(batches):
        langs, table = shared.value
        for batch in batches:
            chances = []
            for html in batch["html"]:
                total, n = np.zeros(len(langs)), 0
                for bins in _triples(" ".join(_HIDDEN.sub(" ", html or "").split())):
                    total, n = total + table @ np.bincount(bins, minlength=BINS), n + len(bins)
                total *= min(1.0, max_triples / max(n, 1))
                chances.append(np.exp(total - total.max(initial=-np.inf)))
            out = batch[["page_id", "url", "declared"]].copy()
            out["chances"] = [(c / c.sum()).tolist() for c in chances]
            yield out

    declared = F.lower(F.nullif(F.regexp_extract("html", _DECLARED, 1), F.lit("")))
    scored = pages.select("page_id", "url", declared.alias("declared"), "html").mapInPandas(
        run, "page_id long, url string, declared string, chances array<double>")
    host = F.lower(F.regexp_extract("url", r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    scored = scored.withColumn("host", host).withColumn("domain", F.substring_index("host", ".", -2)).withColumn("suffix", F.substring_index("host", ".", -1))
    return cut_lineage(scored.withColumn("row", F.monotonically_increasing_id())).withColumn("langs", F.array(*map(F.lit, langs)))


def identify_languages(pages: DataFrame, known_texts: DataFrame, max_triples: int = 40, weight: float = 5.0) -> DataFrame:
    """(page_id, url, lang, confidence, text_lang, declared, host) for every page (page_id, url, html).

    ``known_texts`` (lang, text) teaches the languages. ``weight`` is the number of pages that a group needs for its own
    experience to count as much as that of the group above it.
    """
    known = cut_lineage(triple_counts(known_texts))
    if known.isEmpty():
        nothing = F.lit(None).cast("string")
        return pages.select("page_id", "url", nothing.alias("lang"), F.lit(None).cast("double").alias("confidence"), nothing.alias("text_lang"), nothing.alias("declared"), nothing.alias("host"))
    scored = _by_text(pages, known, max_triples)
    rows = scored.select("row", "declared", "host", "domain", "suffix", F.posexplode("chances").alias("k", "chance"))
    whole = rows.groupBy("k").agg(F.sum("chance").alias("all_n"))
    # As many rows as there are languages.
    whole = whole.join(F.broadcast(whole.agg(F.sum("all_n").alias("pages"))), F.lit(True))
    rows = rows.join(F.broadcast(whole), "k").withColumn("prior", (F.col("all_n") - F.col("chance") + 1) / F.col("pages"))

    def experience(level: str) -> DataFrame:
        return scored.select(level, F.posexplode("chances").alias("k", "chance")).groupBy(F.col(level).alias(f"_{level}"), "k").agg(
            F.sum("chance").alias(f"{level}_n"), F.count("*").alias(f"{level}_pages"))

    for level in ("suffix", "domain", "host"):
        groups = experience(level)
        rows = rows.join(groups, F.col(level).eqNullSafe(F.col(f"_{level}")) & (rows["k"] == groups["k"])).drop(groups["k"])
        own = F.greatest(F.col(f"{level}_n") - F.col("chance"), F.lit(0.0))
        rows = rows.withColumn("prior", (own + weight * F.col("prior")) / (F.col(f"{level}_pages") - 1 + weight))
    groups = experience("declared")
    rows = rows.join(groups, F.col("declared").eqNullSafe(F.col("_declared")) & (rows["k"] == groups["k"])).drop(groups["k"])
    declares: Column = (F.greatest(F.col("declared_n") - F.col("chance"), F.lit(0.0)) + 0.5) / (F.col("all_n") + 1)
    rows = rows.withColumn("evidence", F.log(F.col("chance") + 1e-12) + F.log(F.col("prior") + 1e-12) + F.log(declares))

    best = rows.groupBy("row").agg(
        F.max_by("k", F.struct("evidence", -F.col("k"))).alias("k"), F.max("evidence").alias("most"), F.collect_list("evidence").alias("every"))
    confidence = 1 / F.aggregate("every", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("most")))
    by_text = F.array_position("chances", F.array_max("chances")).cast("int")
    return scored.join(best, "row").select(
        "page_id", "url", F.element_at("langs", F.col("k") + 1).alias("lang"), confidence.alias("confidence"),
        F.element_at("langs", by_text).alias("text_lang"), "declared", "host")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every stored web page, learned from the documents of known language."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return identify_languages(pages, spark.read.parquet(f"{data_dir}/documents.parquet").select("lang", "text"))


ship_by_value(__name__)
