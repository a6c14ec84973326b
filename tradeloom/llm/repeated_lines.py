"""Drop lines that other documents already have, with an index that can take documents in and out again.

The index holds an exact reference for every distinct line of every document, and a cuckoo filter for each shard of
the line hashes. The filters remember in about three bytes a line what has been seen. Lines that a filter has not seen
before are new for certain, so only the others are looked up and counted in the references. That keeps the lines that occur once,
usually most of them, out of every join. Removing documents takes their references away and clears the filters of
lines that no document holds any more, after which the lines of the rest count as before.

A line's key is the line without ASCII white space around it and with A-Z in lower case. Keys shorter than
``min_chars`` code points are never dropped. A line that several documents hold stays in the one with the smallest id.
Null and empty texts have one empty line. Rows without an id keep all lines; rows with the same id count as one
document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeloom._shipping import ship_by_value
from tradeloom.session import cut_lineage

_KEY = ["key_high", "key_low"]
_SPACE = b" \t\n\v\f\r"


class CuckooFilter:
    """A growing set of 64-bit hashes: no false "new", and about one false "seen" in several thousand."""

    def __init__(self, saved: bytes | None = None):
        self.tables: list[np.ndarray] = []
        at = 0
        while saved is not None and at < len(saved):
            n = int.from_bytes(saved[at:at + 8], "little")
            self.tables.append(np.frombuffer(saved, "<u2", 4 * n, at + 8).reshape(n, 4).copy())
            at += 8 + 8 * n
        self.random = np.random.default_rng(len(self.tables))

    def save(self) -> bytes:
        return b"".join(len(t).to_bytes(8, "little") + t.astype("<u2").tobytes() for t in self.tables)

    @staticmethod
    def _marks(hashes: np.ndarray) -> np.ndarray:
        return np.maximum(hashes & np.uint64(0xFFFF), np.uint64(1)).astype(np.uint16)

    @staticmethod
    def _other(bucket: np.ndarray, marks: np.ndarray, n: int) -> np.ndarray:
        return bucket ^ ((marks.astype(np.int64) * 0x5BD1E995) & (n - 1))

    def _buckets(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        first = ((hashes >> np.uint64(16)) & np.uint64(n - 1)).astype(np.int64)
        return first, self._other(first, self._marks(hashes), n)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        found, marks = np.zeros(len(hashes), dtype=bool), self._marks(hashes)[:, None]
        for table in self.tables:
            for bucket in self._buckets(hashes, len(table)):
                found |= (table[bucket] == marks).any(axis=1)
        return found

    def add(self, hashes: np.ndarray) -> None:
        while len(hashes):
            room = int(0.8 * self.tables[-1].size) - np.count_nonzero(self.tables[-1]) if self.tables else 0
            if room <= 0:
                self.tables.append(np.zeros((2 * len(self.tables[-1]) if self.tables else 256, 4), dtype=np.uint16))
                continue
            self._place(self.tables[-1], hashes[:room])
            hashes = hashes[room:]

    def _place(self, table: np.ndarray, hashes: np.ndarray) -> None:
        bucket, marks = self._buckets(hashes, len(table))[0], self._marks(hashes)
        while len(bucket):
            _, one = np.unique(bucket, return_index=True)
            free = table[bucket[one]] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), self.random.integers(0, 4, len(one)))
            pushed = table[bucket[one], slot]
            table[bucket[one], slot] = marks[one]
            marks[one] = pushed
            bucket[one] = self._other(bucket[one], pushed, len(table))
            left = np.ones(len(bucket), dtype=bool)
            left[one[pushed == 0]] = False
            bucket, marks = bucket[left], marks[left]

    def remove(self, hashes: np.ndarray) -> None:
        for h in hashes:
            one = np.array([h], dtype=np.uint64)
            places = ((t, b[0]) for t in self.tables for b in self._buckets(one, len(t)))
            for table, bucket in places:
                slots = np.flatnonzero(table[bucket] == self._marks(one)[0])
                if len(slots):
                    table[bucket, slots[0]] = 0
                    break


@dataclass(frozen=True)
class LineIndex:
    """References (key_high, key_low, doc_id, line), keys that may have several, and each shard's filter."""

    references: DataFrame
    repeated: DataFrame
    filters: DataFrame
    shards: int


def _line_keys(text: str | None, min_chars: int) -> list[bytes | None]:
    """The key of every line; None where it is too short."""
    keys = [line.strip(_SPACE).lower() for line in (text or "").encode("utf-8", "replace").split(b"\n")]
    return [k if len(k) >= min_chars and (len(k) >= 4 * min_chars or len(k.decode()) >= min_chars) else None for k in keys]


def _references(docs: DataFrame, min_chars: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            digests, ids, lines = [], [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                first: dict[bytes, int] = {}
                for i, key in enumerate(_line_keys(text, min_chars)):
                    if key is not None:
                        first.setdefault(key, i)
                digests += [xxhash.xxh3_128_digest(k) for k in first]
                ids += [doc_id] * len(first)
                lines += first.values()
            keys = np.frombuffer(b"".join(digests), ">i8").reshape(-1, 2).astype(np.int64)
            yield pd.DataFrame({"key_high": keys[:, 0], "key_low": keys[:, 1], "doc_id": ids, "line": lines})

    return docs.filter("doc_id IS NOT NULL").select("doc_id", "text").mapInPandas(run, "key_high long, key_low long, doc_id long, line int")


def _once_a_batch(batches):
    """Merge repeats within a batch, so that a line of very many documents doesn't weigh on its shard."""
    for batch in batches:
        yield batch.groupby(_KEY, as_index=False).agg(several=("several", "size")).assign(several=lambda x: x["several"] > 1)


def insert(index: LineIndex | None, docs: DataFrame, min_chars: int = 10) -> LineIndex:
    """The index with the lines of more documents (doc_id, text)."""
    spark = docs.sparkSession
    shards = index.shards if index else int(spark.conf.get("spark.sql.shuffle.partitions"))
    references = cut_lineage(_references(docs, min_chars))
    shard = F.pmod("key_low", F.lit(shards)).cast("int").alias("shard")
    keys = references.select(*_KEY, F.lit(False).alias("several")).mapInPandas(_once_a_batch, "key_high long, key_low long, several boolean")
    stream = keys.select(shard, *_KEY, "several", F.lit(None).cast("binary").alias("filter"))
    if index:
        # No nulls among the keys, which pandas would turn into rounded numbers.
        stream = stream.unionByName(index.filters, allowMissingColumns=True).fillna(0, _KEY)

    def remember(batches):
        seen, number = CuckooFilter(), None
        for batch in batches:
            for number, saved in batch.loc[batch["filter"].notna(), ["shard", "filter"]].itertuples(index=False):
                seen = CuckooFilter(saved)
            fresh = batch[batch["filter"].isna()]
            if len(fresh):
                number = fresh["shard"].iloc[0]
                fresh = fresh.groupby(_KEY, as_index=False).agg(several=("several", "max"), rows=("several", "size"))
                hashes = fresh["key_high"].to_numpy(np.int64).view(np.uint64)
                known = seen.contains(hashes)
                seen.add(hashes[~known])
                yield fresh.loc[known | fresh["several"].astype(bool) | (fresh["rows"] > 1), _KEY].assign(shard=number, filter=None)
        if number is not None:
            yield pd.DataFrame({"key_high": [None], "key_low": [None], "shard": [number], "filter": [seen.save()]})

    told = cut_lineage(
        stream.repartitionById(shards, "shard").sortWithinPartitions(F.col("filter").isNull())
        .mapInPandas(remember, "key_high long, key_low long, shard int, filter binary"))
    repeated = told.filter("filter IS NULL").select(*_KEY)
    if index:
        references, repeated = index.references.unionByName(references), index.repeated.unionByName(repeated)
    return LineIndex(references, repeated.distinct(), told.filter("filter IS NOT NULL").select("shard", "filter"), shards)


def remove(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index without the documents of the given ids (doc_id)."""
    gone = index.references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi")
    kept = cut_lineage(index.references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_anti"))
    shard = F.pmod("key_low", F.lit(index.shards)).cast("int").alias("shard")
    # A key that the filter took for seen was never added to it, and its mark is another line's. All such keys are among
    # the repeated ones, which are counted exactly whatever the filter holds.
    unused = gone.select(*_KEY).distinct().join(kept.select(*_KEY), _KEY, "left_anti").join(index.repeated, _KEY, "left_anti")
    unused = unused.select(shard, "key_high")

    def clear(batches):
        held = None
        for batch in batches:
            for number, saved in batch.loc[batch["filter"].notna(), ["shard", "filter"]].itertuples(index=False):
                held = number, CuckooFilter(saved)
            if held:
                held[1].remove(batch.loc[batch["filter"].isna(), "key_high"].to_numpy(np.int64).view(np.uint64))
        if held:
            yield pd.DataFrame({"shard": [held[0]], "filter": [held[1].save()]})

    filters = index.filters.unionByName(unused, allowMissingColumns=True).fillna(0, ["key_high"]).repartitionById(index.shards, "shard")
    filters = cut_lineage(filters.sortWithinPartitions(F.col("filter").isNull()).mapInPandas(clear, "shard int, filter binary"))
    return LineIndex(kept, index.repeated, filters, index.shards)


def reference_counts(index: LineIndex) -> DataFrame:
    """(key_high, key_low, n_docs, keeper) of the lines that several documents hold, counted exactly."""
    held = index.references.join(index.repeated, _KEY).groupBy(*_KEY)
    counts = held.agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("keeper"), F.max("doc_id").alias("_last"))
    return counts.filter("keeper < _last").drop("_last")


def drop_repeated_lines(docs: DataFrame, index: LineIndex, min_chars: int = 10) -> DataFrame:
    """The documents with the lines that ``index`` gives to another document taken out of their text, and how many lines
    each had (``n_lines``) and lost (``n_dropped``). ``min_chars`` is that of the index."""
    lost = index.references.join(reference_counts(index), _KEY).filter("doc_id > keeper")
    # Longer than any column of the documents, so these names clash with none.
    places, owner = (f"{max(docs.columns, key=len)}_{end}" for end in ("lost", "owner"))
    lost = lost.groupBy(F.col("doc_id").alias(owner)).agg(F.collect_list("line").alias(places))
    kept = [f for f in docs.schema.fields if f.name not in ("n_lines", "n_dropped")]
    names = [f.name for f in kept]

    def run(batches):
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, gone in zip(batch["text"], batch[places]):
                lines = (text or "").split("\n")
                n_lines.append(len(lines))
                if gone is not None:
                    keys = _line_keys(text, min_chars)
                    dropped = {keys[i] for i in gone}
                    lines = [line for line, key in zip(lines, keys) if key is None or key not in dropped]
                texts.append("\n".join(lines))
                n_dropped.append(n_lines[-1] - len(lines))
            yield batch[names].assign(text=texts, n_lines=n_lines, n_dropped=n_dropped)

    schema = T.StructType(kept + [T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    joined = docs.select(*names).join(lost, F.col("doc_id") == F.col(owner), "left").drop(owner)
    return joined.mapInPandas(run, schema)


def dedup_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's line counts and a digest of its text after lines held by earlier documents are dropped."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    deduped = drop_repeated_lines(docs, insert(None, docs))
    return deduped.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


ship_by_value(__name__)
