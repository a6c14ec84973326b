"""Stored tables of a catalog data folder, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeloom.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    """Read one stored table with its declared schema; ``columns`` narrows the scan early.

    Parquet column pruning and filter pushdown happen in Catalyst, so later ``select``/``filter`` calls still reach
    the scan; narrowing here only keeps wide columns (page bodies) out of plans that never need them.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def read_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Stored pages (``url``, ``html``) from parquet or JSON files, with a declared schema; other columns of the
    files are not read."""
    from tradeloom.schemas import PAGES

    return spark.read.format(fmt).schema(PAGES).load(path).select("url", "html")
