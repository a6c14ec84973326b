"""Mix the documents of several sources to target weights by weighted fair queueing.

Every source has a queue of its documents in shuffled order, and queues are served side by side, each at a speed in
proportion to its target. A document's virtual finish time is the number of words its source has served when the
document ends, divided by the source's target, so the total budget is used up at time 1 and every source has then
given its target. Ordering the mix by virtual finish time spreads each source evenly over it.

A source can be served up to ``max_passes`` times over. What a small source can't give is shared out among the others
by weight. A document being served when the budget runs out gives the words it has been served. Documents are dealt
out by ranges of (source, shuffle key), so a source of any size is spread over many tasks.

Null texts have no words. Documents without a source form a source of their own. Results depend on the ids, texts
and sources alone, not on how the table is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.ranges import running_total
from tradeloom.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: list[float], budget: float, max_passes: int) -> DataFrame:
    """(source, source_size, target) for (source, size) rows: ``budget`` times all words, shared out by weight.

    Sources take the weights in turn, in the order of their names with null last. A target stops at ``max_passes``
    times the source's size.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = running_total(totals, [F.col("source").asc_nulls_last()], F.lit(1), "_place")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = named.withColumn("_weight", F.element_at(cycle, ((F.col("_place") - 1) % len(weights) + 1).cast("int")))
    weighed = weighed.withColumn("_most", max_passes * F.col("source_size")).withColumn("_full_at", F.col("_most") / F.col("_weight"))
    # In the order in which sources run dry, the level that the others reach follows from two running sums.
    order = [F.col("_full_at"), F.col("source").asc_nulls_last()]
    filled = running_total(weighed, order, F.col("_most"), "_given")
    filled = cut_lineage(running_total(filled, order, F.col("_weight"), "_done"))
    whole = filled.agg(F.sum("source_size").alias("_words"), F.sum("_weight").alias("_weights"))
    level = (budget * F.col("_words") - (F.col("_given") - F.col("_most"))) / (F.col("_weights") - (F.col("_done") - F.col("_weight")))
    levels = filled.join(F.broadcast(whole), F.lit(True)).withColumn("_level", level)
    # The first source that doesn't run dry sets the level for itself and all after it; later ones would give lower levels.
    reached = levels.filter("_full_at >= _level").agg(F.max("_level").alias("_reached"))
    return filled.join(F.broadcast(reached), F.lit(True)).select(
        "source", "source_size",
        F.least(F.col("_most").cast("double"), F.coalesce(F.col("_reached") * F.col("_weight"), F.col("_most").cast("double"))).alias("target"))


def mix_sources(docs: DataFrame, weights: list[float], budget: float = 1.0, max_passes: int = 1, seed: int = 17) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken, finish) for every document, in the order of the mix.

    ``taken`` counts the words that the mix takes from the document, repeats included; ``finish`` is the virtual
    finish time of its first pass, over 1 if the mix never gets to its end.
    """
    sizes = cut_lineage(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = cut_lineage(source_targets(sizes, weights, budget, max_passes))
    shuffled = sizes.withColumn("_key", F.xxhash64("doc_id", F.lit(seed)))
    order = [F.col("source").asc_nulls_last(), F.col("_key"), F.col("doc_id"), F.col("size")]
    served = running_total(shuffled, order, F.col("size"), "_served")
    begins = running_total(targets, [F.col("source").asc_nulls_last()], F.col("source_size"), "_end")
    begins = begins.withColumnRenamed("source", "_source").withColumn("_begin", F.col("_end") - F.col("source_size")).drop("_end")
    queued = served.join(begins, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_end", F.col("_served") - F.col("_begin"))
    taken = F.lit(0)
    for turn in range(max_passes):
        start = F.col("_end") - F.col("size") + turn * F.col("source_size")
        taken = taken + F.greatest(F.lit(0), F.least(F.col("size"), F.round(F.col("target")).cast("long") - start))
    finish = F.when(F.col("target") > 0, F.col("_end") / F.col("target")).otherwise(0.0)
    mixed = queued.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"), finish.alias("finish"))
    return mixed.repartitionByRange("finish", "doc_id").sortWithinPartitions("finish", "doc_id")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix half as large again as the corpus, with weights 3, 1 and 2."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    mixed = mix_sources(docs, weights=[3, 1, 2], budget=1.5, max_passes=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "finish")
