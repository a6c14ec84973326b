"""Prepare a training corpus from stored documents: filter, deduplicate, mix and tokenise.

Each stage takes (spark, docs, sf_dir) and returns the documents that go on, with the columns of ``documents``; the last
returns tokens. :func:`run` writes every stage's result to the shared checkpoint folder and reads it again for the
next, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.mixing import mix_sources
from tradeloom.llm.near_duplicates import near_duplicates
from tradeloom.llm.quality import rate_quality, trusted_documents
from tradeloom.llm.repeated_lines import drop_repeated_lines, insert
from tradeloom.llm.tokens import encode_texts
from tradeloom.session import scratch_path


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity is out of line with trusted text of their language."""
    rejected = rate_quality(docs, trusted_documents(spark, sf_dir)).filter("NOT accepted").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def drop_lines_seen_before(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave each line of text in one document only; documents without any text left go."""
    deduped = drop_repeated_lines(docs, insert(None, docs)).filter((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return deduped.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies, and one row of each document."""
    copies = near_duplicates(docs).filter("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"]).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources with weights 3, 1 and 2 to one and a half times their words; a document that the mix takes
    twice comes twice. Documents without words take nothing from the budget and come once."""
    mixed = mix_sources(docs, weights=[3, 1, 2], budget=1.5, max_passes=2)
    passes = F.coalesce(F.round(F.try_divide("taken", "size")), F.lit(1)).cast("int")
    times = mixed.select(F.col("doc_id").alias("_mixed_id"), passes.alias("_mixed_times")).filter("_mixed_times > 0")
    rows = docs.join(times, F.col("doc_id") == F.col("_mixed_id"))
    return rows.select(F.explode(F.array_repeat(F.struct(*docs.columns), F.col("_mixed_times"))).alias("_row")).select("_row.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs.select("doc_id", "source", "lang", "text"))


STAGES = [
    ("quality", keep_good_text),
    ("repeated lines", drop_lines_seen_before),
    ("near copies", keep_one_of_near_copies),
    ("source mix", mix_to_weights),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
