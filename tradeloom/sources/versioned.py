"""A table folder that changes by whole versions, so a rewrite is atomic for readers.

Layout: ``<table>/version=<n>/`` with Spark's ``_SUCCESS`` marker written last by the job committer. Readers take the
highest version that carries the marker, so a half-written version is never read, and an old version stays intact
until a newer one is complete. A version folder is never written twice (``errorifexists``).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"version=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        m = _VERSION.search(status.getPath().getName())
        if m and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def _version_path(table: str, n: int) -> str:
    return f"{table.rstrip('/')}/version={n:08d}"


def read_current(spark: SparkSession, table: str, schema=None) -> DataFrame | None:
    versions = committed_versions(spark, table)
    if not versions:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(_version_path(table, versions[-1]))


def write_version(df: DataFrame, table: str, partition_by: str | None = None) -> int:
    """Write ``df`` as the next version, in one folder for each value of ``partition_by``, and return its number."""
    versions = committed_versions(df.sparkSession, table)
    n = (versions[-1] + 1) if versions else 1
    writer = df.write.mode("errorifexists")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(_version_path(table, n))
    return n
