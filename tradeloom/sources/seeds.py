"""The seed file: one category URL per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.text import strip_unicode
from tradeloom.sources.json_files import _exists


def seeds_from_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Strip Unicode white space from each line and drop empty results; repeated seeds stay."""
    url = strip_unicode(line_col)
    return lines.select(url.alias("category_url")).filter(F.col("category_url") != "")


def read_seed_urls(spark: SparkSession, path: str) -> DataFrame:
    """Read a seed text file (any line ending). A missing file raises instead of yielding no seeds."""
    if not _exists(spark, path):
        raise FileNotFoundError(path)
    return seeds_from_lines(spark.read.text(path), "value")
