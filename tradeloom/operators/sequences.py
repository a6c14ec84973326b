"""Previous-row lookups over long per-key sequences, without putting a whole key's sequence in one task.

A plain ``lag`` over ``Window.partitionBy(key)`` sorts every row of a key in a single task, which stalls when one
key (a URL fetched over and over) holds a large share of the rows. Here a sequence is cut into chunks by a column
that grows with the order (the hour of a timestamp, say): rows are ordered only within (key, chunk), and the first
row of each chunk takes its predecessor from the last row of the key's previous non-empty chunk, which comes from a
per-chunk aggregate. Only the first rows of chunks are joined, so no join side grows with a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, key, order, chunk: Column, values, prefix: str = "previous_") -> DataFrame:
    """Add ``<prefix><v>`` for each column in ``values``: its value on the previous row of the same ``key`` in
    ``order`` (null on a key's first row). ``chunk`` must not decrease along ``order``; ``key`` columns must not be
    null."""
    key, order, values = list(key), list(order), list(values)
    d = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(*key, "_chunk").orderBy(*order)
    within = d.select(
        "*", F.row_number().over(w).alias("_pos"), *[F.lag(v).over(w).alias(f"_in_{v}") for v in values]
    )
    last = d.groupBy(*key, "_chunk").agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_last"))
    prev_last = last.select(*key, "_chunk", F.lag("_last").over(Window.partitionBy(*key).orderBy("_chunk"))
                            .alias("_prev"))
    firsts = within.filter(F.col("_pos") == 1).join(prev_last, key + ["_chunk"], "left")
    firsts = firsts.select(*df.columns, *[F.col(f"_prev.{v}").alias(f"{prefix}{v}") for v in values])
    rest = within.filter(F.col("_pos") > 1).select(
        *df.columns, *[F.col(f"_in_{v}").alias(f"{prefix}{v}") for v in values])
    return firsts.unionByName(rest)
