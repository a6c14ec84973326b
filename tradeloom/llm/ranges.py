"""Running totals over a global order, without one task seeing all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.session import cut_lineage


def running_total(rows: DataFrame, order: list[Column], value: Column, name: str, ranges: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows up to and including each, in the given order.

    Rows are dealt out by ranges of the order; each range is summed by itself and raised by the sum of the ranges
    before it, of which there are as many as shuffle partitions. Rows that tie in the whole order are taken one by one.
    """
    ranges = ranges or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = cut_lineage(rows.repartitionByRange(ranges, *order).withColumns({"_range": F.spark_partition_id(), "_value": value}))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("_range").agg(F.sum("_value").alias("_sum")).select(
        "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = dealt.withColumn(name, F.sum("_value").over(within))
    return summed.join(F.broadcast(starts), "_range").withColumn(name, F.col(name) + F.col("_start")).drop("_range", "_value", "_start")
