"""Versioned history (slowly changing dimension, type 2) of each product's leaf list across crawl runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.schemas import PRODUCT_KEY

HISTORY = (
    "category STRING, sub_category STRING, product STRING, price DOUBLE, url STRING, sub_sub_categories STRING, "
    "valid_from DATE, valid_to DATE"
)


def merge_runs(history: DataFrame, run_products: DataFrame, first) -> DataFrame:
    """The history with all runs from ``first`` on replaced by ``run_products`` (key, ``sub_sub_categories``, ``run``).

    Versions closed before ``first`` stay. The version of a key that was open then counts as its state before the new
    runs; a run with another leaf list closes it and opens the next. Keys missing from a run keep their version.
    """
    start = F.lit(first).cast("date")
    settled = history.filter(F.col("valid_to") < start)
    before = history.filter((F.col("valid_from") < start) & (F.col("valid_to").isNull() | (F.col("valid_to") >= start)))
    columns = [*PRODUCT_KEY, "sub_sub_categories"]
    states = before.select(*columns, F.col("valid_from").alias("run")).unionByName(run_products.select(*columns, "run"))
    by_run = Window.partitionBy(*PRODUCT_KEY).orderBy("run")
    states = states.withColumn("_before", F.lag("sub_sub_categories").over(by_run))
    starts = states.filter(F.col("_before").isNull() | (F.col("_before") != F.col("sub_sub_categories")))
    versions = starts.select(*columns, F.col("run").alias("valid_from"), F.lead("run").over(by_run).alias("valid_to"))
    return settled.unionByName(versions)
