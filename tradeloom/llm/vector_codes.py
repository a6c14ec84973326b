"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Components are taken as whole 256ths, rounded down, so all distances and means are exact and results don't depend on
how the table is stored. Codebooks start from the vectors with the smallest ids and move to the means of their parts
in each round. Spark tasks assign the parts and add up each entry's weighted sums; only these sums, whose number
doesn't grow with the table, come back to be divided.

The distinct parts of a batch form a trie in lexicographic order, one dimension a level. It is walked depth first, a run
of neighbouring leaves at a time: parts that share their first dimensions share the distances to all entries added up
there, and each leaf takes the nearest entry, weighted by how often its part occurs.

Vectors that are null, or hold null or non-finite components, are dropped. The length of the vector with the smallest id
counts; vectors of another length and empty ones keep their row with a null code. Parts are filled up with zeros if the
length can't be divided evenly. Components beyond 2 ** 24 256ths (65,536) count as that. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tradeloom._shipping import ship_by_value
from tradeloom.llm.joins import attach_facts
from tradeloom.session import cut_lineage

LEAVES_AT_ONCE = 4096
_LARGEST = 2 ** 24


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entry, squared distance) of distinct ``points`` in lexicographic order; ties go to the entry with the lower number."""
    nearest, distance = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
    for low in range(0, len(points), LEAVES_AT_ONCE):
        leaves = points[low:low + LEAVES_AT_ONCE]
        node, reached = np.zeros(len(leaves), np.int64), np.zeros((1, len(entries)), np.int64)
        for level, values in enumerate(leaves.T):
            opens = np.ones(len(leaves), bool)
            opens[1:] = (node[1:] != node[:-1]) | (values[1:] != values[:-1])
            reached = reached[node[opens]] + (values[opens, None] - entries[None, :, level]) ** 2
            node = np.cumsum(opens) - 1
        best = reached.argmin(axis=1)
        nearest[low:low + LEAVES_AT_ONCE], distance[low:low + LEAVES_AT_ONCE] = best[node], reached[np.arange(len(best)), best][node]
    return nearest, distance


def _parts(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Whole 256ths by vector, part and position within the part."""
    whole = np.clip(np.floor(256 * vectors.astype(np.float64)), -_LARGEST, _LARGEST).astype(np.int64)
    width = -(-whole.shape[1] // parts)
    return np.pad(whole, ((0, 0), (0, parts * width - whole.shape[1]))).reshape(len(whole), parts, width)


def _of_length(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have this length, and their components."""
    fits = pc.equal(pc.list_value_length(column), length)
    chosen = column.filter(fits)
    return fits.to_numpy(zero_copy_only=False), chosen.flatten().to_numpy(zero_copy_only=False).reshape(len(chosen), length)


def _usable(vectors: DataFrame, embedding: str) -> DataFrame:
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col(embedding).isNotNull()).filter(finite)


def fit_codebooks(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", parts: int = 16, entries: int = 64,
                  rounds: int = 2) -> tuple[np.ndarray, int]:
    """Codebooks by part, entry and position within the part, and the length of the vectors that they are for."""
    usable = _usable(vectors, embedding)
    first = [row[0] for row in usable.filter(F.size(embedding) > 0).orderBy(vec_id, embedding).select(embedding).limit(entries).collect()]
    length = len(first[0]) if first else 1
    start = np.array([v for v in first if len(v) == length], np.float64).reshape(-1, length)
    books = _parts(start, parts).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        def weigh(batches: Iterable[pa.RecordBatch], books=books) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((parts, books.shape[1], books.shape[2] + 1), np.int64)
            for batch in batches:
                cut = _parts(_of_length(batch.column(0), length)[1], parts)
                for part, book in enumerate(books):
                    points, times = np.unique(cut[:, part], axis=0, return_counts=True)
                    weighted = np.column_stack([points, np.ones_like(times)]) * times[:, None]
                    np.add.at(sums[part], nearest_entries(points, book)[0], weighted)
            used = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used])], ["place", "value"])

        totals = usable.select(embedding).mapInArrow(weigh, "place long, value long").groupBy("place").agg(F.sum("value"))
        sums = np.zeros((parts, books.shape[1], books.shape[2] + 1), np.int64)
        for place, value in totals.collect():
            sums.ravel()[place] = value
        count = sums[:, :, -1:]
        books = np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), books)
    return books, length


def encode_vectors(vectors: DataFrame, books: np.ndarray, length: int, keep: Sequence[str] = ("vec_id",), embedding: str = "embedding") -> DataFrame:
    """(*keep, code, error) of every usable vector: two hex digits a part, and the squared distance summed over parts."""
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits, chosen = _of_length(batch.column(batch.num_columns - 1), length)
            codes, errors = np.zeros((len(chosen), len(books)), np.uint8), np.zeros(len(chosen), np.int64)
            for part, (points, book) in enumerate(zip(_parts(chosen, len(books)).transpose(1, 0, 2), books)):
                distinct, place = np.unique(points, axis=0, return_inverse=True)
                nearest, distance = nearest_entries(distinct, book)
                codes[:, part], errors = nearest[place.ravel()], errors + distance[place.ravel()]
            code, error = np.full(len(fits), None, object), np.zeros(len(fits), np.int64)
            code[fits], error[fits] = [row.tobytes().hex() for row in codes], errors
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(code, pa.string()), pa.array(error, pa.int64(), mask=~fits)], names=schema.names)

    rows = _usable(vectors, embedding).select(*keep, F.col(embedding).alias("_vector"))
    schema = StructType(rows.schema.fields[:-1]).add("code", StringType()).add("error", LongType())
    return rows.mapInArrow(encode, schema)


def code_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all stored embeddings, with the error summed over each label and a digest of the codebooks."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "label", "embedding")
    books, length = fit_codebooks(vectors)
    coded = cut_lineage(encode_vectors(vectors, books, length, keep=("vec_id", "label")))
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return attach_facts(coded, by_label, ["label"], F.col("vec_id")).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


ship_by_value(__name__)
