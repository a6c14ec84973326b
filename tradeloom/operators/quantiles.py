"""Exact per-group order statistics that stay bounded under skew.

A plain ``percentile``/``median`` aggregate or an unbounded window holds every row of a group in one task. Here a
group is first reduced to its distinct values with their multiplicities (a partial aggregate, so a hot group costs one
small map-side table per task), and only the sorted distinct values of a group are walked with a running sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, group_cols, value: str) -> DataFrame:
    """(group, value, n) with the cumulative count up to and including each value, and the group size."""
    counts = df.groupBy(*group_cols, value).agg(F.count("*").alias("_n"))
    running = Window.partitionBy(*group_cols).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group_cols)
    return counts.select(
        *group_cols, value, "_n",
        F.sum("_n").over(running).alias("_cum"),
        F.sum("_n").over(whole).alias("_total"),
    )


def _bucket(value: str):
    """Whole numbers that never fall as the value grows, a few hundred for each power of ten."""
    return F.signum(value) * F.floor(500 * F.log1p(F.abs(value)))


def group_median(df: DataFrame, group_cols, value: str, alias: str = "median") -> DataFrame:
    """Exact median per group; the mean of the two middle values for an even count.

    Rows are counted in buckets of the value first, and only the buckets that hold a middle value are sorted, so a group
    with a large share of all rows stays spread over tasks. Null values don't count.
    """
    rows = df.filter(F.col(value).isNotNull()).withColumn("_bucket", _bucket(value))
    buckets = value_counts(rows, group_cols, "_bucket")
    middle = [F.floor((F.col("_total") + 1) / 2), F.ceil((F.col("_total") + 1) / 2)]
    before = F.col("_cum") - F.col("_n")
    ranks = F.filter(F.array(*middle), lambda k: (before < k) & (F.col("_cum") >= k))
    wanted = buckets.withColumn("_ranks", F.transform(ranks, lambda k: k - before)).filter(F.size("_ranks") > 0)
    wanted = wanted.select(*[F.col(c).alias(f"_w_{c}") for c in group_cols], F.col("_bucket").alias("_w_bucket"), "_ranks")
    same = [F.col(c).eqNullSafe(F.col(f"_w_{c}")) for c in group_cols]
    sorted_rows = value_counts(rows.join(wanted, [*same, F.col("_bucket") == F.col("_w_bucket")]), [*group_cols, "_bucket", "_ranks"], value)
    here = F.filter("_ranks", lambda k: (F.col("_cum") - F.col("_n") < k) & (F.col("_cum") >= k))
    picks = sorted_rows.select(*group_cols, value, F.explode(here))
    return picks.groupBy(*group_cols).agg(((F.min(value) + F.max(value)) / 2).alias(alias))


def group_quantile_lower(df: DataFrame, group_cols, value: str, q: float, alias: str) -> DataFrame:
    """Exact lower quantile: the smallest value whose share of rows at or below it reaches ``q``."""
    vc = value_counts(df, group_cols, value)
    reached = F.col("_cum") >= F.lit(q) * F.col("_total")
    return vc.filter(reached).groupBy(*group_cols).agg(F.min(value).alias(alias))
