"""Joins that stay spread over tasks when one key holds a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_facts(rows: DataFrame, facts: DataFrame, on: Sequence[str], deal: Column, tasks: int = 32) -> DataFrame:
    """Left join of ``rows`` to ``facts``, which has one row for each value of ``on``; null keys are equal.

    The rows of a key are dealt over ``tasks`` groups by the hash of ``deal``, and each group gets a copy of its fact.
    """
    copies = facts.select(
        *[F.col(name).alias(f"_on_{name}") for name in on], *[name for name in facts.columns if name not in on],
        F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("_share_of_facts"))
    dealt = rows.withColumn("_share", F.pmod(F.xxhash64(deal), F.lit(tasks)).cast("int"))
    match = reduce(lambda a, b: a & b, [F.col(name).eqNullSafe(F.col(f"_on_{name}")) for name in on])
    joined = dealt.join(copies, (F.col("_share") == F.col("_share_of_facts")) & match, "left")
    return joined.drop("_share", "_share_of_facts", *[f"_on_{name}" for name in on])
