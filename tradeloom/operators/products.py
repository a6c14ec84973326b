"""Listing cleaning and the product table.

The product table has one row per distinct ``(category, sub_category, product, price, url)``; nulls compare equal and
case and white space count. Each product carries the sorted set of leaf categories it is listed under and their number.

Plan shape: scan -> one projection (trim + price parse, all built-in expressions, one codegen stage) -> filter ->
a single hash aggregate with partial (map-side) ``collect_set``. Exact duplicate removal before the aggregate is not
needed because a set aggregate ignores repeats, so the whole job costs one shuffle whose map side already collapses
repeated keys: a hot product key holding a third of all rows sends at most one small set per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.price import parse_price
from tradeloom.functions.tags import tag_count, tag_list
from tradeloom.functions.text import trim_spaces
from tradeloom.schemas import LISTING_COLUMNS, PRODUCT_KEY

TRIMMED_COLUMNS = ("category", "sub_category", "sub_sub_category", "product", "url")


def trim_columns(df: DataFrame, cols=TRIMMED_COLUMNS) -> DataFrame:
    """Cast to string and trim U+0020 spaces at both ends; other white space stays."""
    return df.withColumns({c: trim_spaces(F.col(c).cast("string")) for c in cols})


def with_price(df: DataFrame, source: str = "price", target: str = "price") -> DataFrame:
    return df.withColumn(target, parse_price(F.col(source).cast("string")))


def drop_unpriced(df: DataFrame, col: str = "price") -> DataFrame:
    """Drop rows whose parsed price is null; a zero price stays."""
    return df.filter(F.col(col).isNotNull())


def drop_exact_duplicates(df: DataFrame, cols=LISTING_COLUMNS) -> DataFrame:
    """Distinct on the listing columns; nulls compare equal."""
    return df.dropDuplicates(list(cols))


def priced_listings(raw: DataFrame, keep=()) -> DataFrame:
    """Trimmed text, numeric price, unpriced rows dropped, repeats kept; columns in ``keep`` come along."""
    return (
        raw.select(*keep, *LISTING_COLUMNS)
        .transform(trim_columns)
        .transform(with_price)
        .transform(drop_unpriced)
    )


def rollup_tags(df: DataFrame, key=PRODUCT_KEY, leaf: str = "sub_sub_category") -> DataFrame:
    """One row per product key with its sorted leaf list and leaf count."""
    return (
        df.groupBy(*key)
        .agg(F.collect_set(leaf).alias("_leaves"))
        .select(*key, tag_list("_leaves").alias("sub_sub_categories"), tag_count("_leaves").alias("tags"))
    )


def build_products(raw: DataFrame) -> DataFrame:
    """Raw listings -> the product table (trim, price parse, unpriced dropped, grouped with tags)."""
    return priced_listings(raw).transform(rollup_tags)


def register_products(df: DataFrame, name: str = "products") -> DataFrame:
    """Expose the product table to SQL under ``name``."""
    df.createOrReplaceTempView(name)
    return df
