"""Relational load of the product table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", properties: dict | None = None,
               batch_size: int = 10_000, num_partitions: int = 8) -> None:
    """Create ``table`` if absent and load ``df`` into it.

    ``overwrite`` replaces the rows (truncating when the database supports it, so the table definition stays),
    ``append`` adds them. ``num_partitions`` caps concurrent connections, since a database, unlike the cluster,
    does not scale with the executor count; rows go in batches of ``batch_size``.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unsupported load mode {mode!r}")
    props = dict(properties or {})
    (
        df.coalesce(num_partitions)
        .write.mode(mode)
        .option("batchsize", batch_size)
        .option("truncate", mode == "overwrite")
        .jdbc(url, table, properties=props)
    )


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              push_down_predicate: bool = True) -> DataFrame:
    props = dict(properties or {})
    props["pushDownPredicate"] = str(push_down_predicate).lower()
    return spark.read.jdbc(url, table, properties=props)
