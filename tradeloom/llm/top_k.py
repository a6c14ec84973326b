"""Exact top-k search by inner product, with distributed histogram selection.

Vectors are rounded down to whole 256ths, so scores are integers. Blocks of queries meet blocks of candidates, and
every pair is scored in every round. The first round counts scores in 256 wide bins for each query, summed over all
blocks; the bin that holds the k-th best score is split into 256 bins in the next round, until bins are one wide. The
last round returns the candidates that reach their query's k-th score, with ties going to the smaller id. Blocks only
pass on the upper end of a histogram that can hold the k-th score and the k best of tied candidates, so no more than k
rows leave a block for each query, however many candidates tie.

Vectors that are null or hold null or non-finite components take no part. Vectors of different lengths don't meet.
Scores beyond 62 bits are taken as the largest such number.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeloom._shipping import ship_by_value
from tradeloom.session import cut_lineage

BINS = 256
_LIMIT = 2 ** 62


def _pack(batches):
    """Blocks of vectors of one length: ids and components, and each query's search state, in binary."""
    for batch in batches:
        for size, rows in batch.groupby(batch["v"].map(len)):
            values = np.array(rows["v"].tolist(), dtype="<f8").reshape(len(rows), size)
            block = {"size": [size], "ids": [rows["id"].to_numpy("<i8").tobytes()], "vectors": [values.tobytes()]}
            if "low" in batch:
                block |= {"block": [rows["block"].iloc[0]], "low": [rows["low"].to_numpy("<i8").tobytes()], "need": [rows["need"].to_numpy("<i8").tobytes()]}
            yield pd.DataFrame(block)


def _scores(queries, query_ids: np.ndarray, candidates, candidate_ids: np.ndarray) -> np.ndarray:
    """Integer inner products; a row's own score is below all others."""
    most = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * max(queries.shape[1], 1)
    if most < 2 ** 53:
        scores = (queries @ candidates.T).astype(np.int64)
    else:
        whole = np.vectorize(int, otypes=[object])
        exact = whole(queries).dot(whole(candidates).T) if queries.shape[1] else np.zeros((len(queries), len(candidates)))
        scores = np.clip(exact, 1 - _LIMIT, _LIMIT - 1).astype(np.int64)
    scores[query_ids[:, None] == candidate_ids[None, :]] = -2 * _LIMIT
    return scores


def _unpacked(row):
    size = int(row["size"])
    ids, others = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["other_ids"], "<i8")
    queries = np.frombuffer(row["vectors"], "<f8").reshape(len(ids), size)
    candidates = np.frombuffer(row["other_vectors"], "<f8").reshape(len(others), size)
    return ids, others, _scores(queries, ids, candidates, others), np.frombuffer(row["low"], "<i8"), np.frombuffer(row["need"], "<i8")


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """The k best scores of each query in the block, best first."""
    k = min(k, scores.shape[1])
    return -np.sort(-np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k:], axis=1)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", embedding: str = "embedding", block_queries: int = 4096) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best candidates of each query among all other rows."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(F.col(embedding).isNotNull() & F.col(vec_id).isNotNull()).filter(finite)
    whole = F.transform(embedding, lambda x: F.floor(256 * x.cast("double")).cast("double"))
    # Doubles hold these whole numbers exactly; beyond the range of floor() the product is a whole number already.
    whole = F.when(F.exists(embedding, lambda x: F.abs(x) > 2.0 ** 50), F.transform(embedding, lambda x: 256 * x.cast("double"))).otherwise(whole)
    rows = usable.select(F.col(vec_id).alias("id"), whole.alias("v"), is_query.alias("asks"))
    blocks = cut_lineage(rows.select("id", "v").mapInPandas(_pack, "size int, ids binary, vectors binary"))
    facts = rows.agg(
        F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)).alias("square"), F.count_if("asks").alias("queries")).first()
    bits = min(62, max(1, math.ceil(math.log2((facts["square"] or 0) + 1)))) + 1
    rounds = min(8, -(-bits // 8))
    n_blocks = max(1, -(-facts["queries"] // block_queries))
    queries = rows.filter("asks").select("id", "v", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int").alias("block"))
    lowest = -(BINS ** rounds // 2)
    queries = cut_lineage(queries.withColumns({"low": F.lit(lowest), "need": F.lit(k).cast("long")}))
    candidates = blocks.select("size", F.col("ids").alias("other_ids"), F.col("vectors").alias("other_vectors"))
    candidates = candidates.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))

    def paired(asked: DataFrame) -> DataFrame:
        packed = asked.repartitionById(n_blocks, "block").mapInPandas(_pack, "size int, ids binary, vectors binary, block int, low binary, need binary")
        return candidates.join(packed, ["block", "size"])

    for step in range(rounds - 1, -1, -1):
        width = BINS ** step

        def count(batches, width=width):
            for batch in batches:
                for _, row in batch.iterrows():
                    ids, _, scores, low, need = _unpacked(row)
                    span = (scores >= low[:, None]) & ((scores - low[:, None]) // width < BINS)
                    best = _best(np.where(span, scores, -2 * _LIMIT), k)
                    at, place = np.nonzero((best > -2 * _LIMIT) & (np.arange(best.shape[1])[None, :] < need[:, None]))
                    bins = (best[at, place] - low[at]) // width
                    yield pd.DataFrame({"id": ids[at], "bin": bins, "n": 1}).groupby(["id", "bin"], as_index=False).sum()

        counts = paired(queries).mapInPandas(count, "id long, bin long, n long").groupBy("id", "bin").agg(F.sum("n").alias("n"))
        upward = Window.partitionBy("id").orderBy(F.desc("bin"))
        found = counts.withColumn("reached", F.sum("n").over(upward)).withColumnRenamed("id", "_id")
        found = queries.select("id", "need").distinct().join(found, F.col("id") == F.col("_id")).filter("reached >= need AND reached - n < need")
        found = found.select("_id", "bin", (F.col("need") - F.col("reached") + F.col("n")).alias("left"))
        # A query with fewer than k candidates keeps the lowest score as its limit.
        queries = cut_lineage(queries.join(found, F.col("id") == F.col("_id"), "left").select(
            "id", "v", "block", (F.col("low") + F.coalesce("bin", F.lit(0)) * width).alias("low"), F.coalesce("left", "need").alias("need")))

    def answer(batches):
        for batch in batches:
            for _, row in batch.iterrows():
                ids, others, scores, low, _ = _unpacked(row)
                limit = np.maximum(low, _best(scores, k)[:, -1])
                at, other = np.nonzero((scores >= limit[:, None]) & (scores > -2 * _LIMIT))
                out = pd.DataFrame({"query_id": ids[at], "vec_id": others[other], "score": scores[at, other]})
                yield out.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    answers = paired(queries).mapInPandas(answer, "query_id long, vec_id long, score long")
    return answers.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return top_k(vectors, F.col("vec_id") % 50 == 0)


ship_by_value(__name__)
