"""Reports over the staged taxonomy feeds (sub-category and leaf records) and the leaf batch fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.text import duckdb_strip_unicode, strip_unicode
from tradeloom.schemas import LINEAGE
from tradeloom.session import scratch_path
from tradeloom.sources.batches import batch_manifest, write_partitioned
from tradeloom.sources.tables import read_table


def _stripped_lineage(df: DataFrame) -> DataFrame:
    df = df.withColumns({c: strip_unicode(c) for c in LINEAGE})
    for c in LINEAGE:
        df = df.filter(F.col(c).isNotNull() & (F.col(c) != ""))
    return df


def taxonomy_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three-level category tree from staged leaf records, with records and distinct leaf URLs per node."""
    leaves = _stripped_lineage(read_table(spark, data_dir, "leaf_feed"))
    url = F.col("sub_sub_category_url")
    return leaves.groupBy(*LINEAGE).agg(
        F.count("*").alias("records"),
        F.count_distinct(F.when(url != "", url)).alias("leaf_urls"),
    )


def _sql_stripped(c: str) -> str:
    return f"{duckdb_strip_unicode(c)} AS {c}"


_SQL_STRIPPED_LEAVES = f"""stripped AS (
  SELECT {_sql_stripped('category')}, {_sql_stripped('sub_category')}, {_sql_stripped('sub_sub_category')},
         sub_sub_category_prod_map_total, sub_sub_category_url
  FROM leaf_feed
),
leaves AS (SELECT * FROM stripped WHERE category <> '' AND sub_category <> '' AND sub_sub_category <> '')"""

TAXONOMY_TREE_SQL = f"""WITH {_SQL_STRIPPED_LEAVES}
SELECT category, sub_category, sub_sub_category, count(*) AS records,
  count(DISTINCT sub_sub_category_url) FILTER (WHERE sub_sub_category_url <> '') AS leaf_urls
FROM leaves GROUP BY ALL"""


def shared_subcategory_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sub-category names found under two or more categories (batching by name alone would merge them)."""
    subs = read_table(spark, data_dir, "subcategory_feed", ["category", "sub_category"])
    for c in ("category", "sub_category"):
        subs = subs.filter(F.col(c).isNotNull() & (F.col(c) != ""))
    return (
        subs.groupBy("sub_category")
        .agg(F.array_sort(F.collect_set("category")).alias("_cats"))
        .filter(F.size("_cats") >= 2)
        .select("sub_category", F.size("_cats").cast("bigint").alias("categories"),
                F.array_join("_cats", " | ").alias("category_list"))
    )


SHARED_SUBCATEGORY_NAMES_SQL = """SELECT sub_category, count(DISTINCT category) AS categories,
  array_to_string(list_sort(list_distinct(list(category))), ' | ') AS category_list
FROM subcategory_feed WHERE category <> '' AND sub_category <> ''
GROUP BY sub_category HAVING count(DISTINCT category) >= 2"""


def leaf_url_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf URLs that staged records attach to two or more lineages (raw text, nulls equal)."""
    leaves = read_table(spark, data_dir, "leaf_feed").filter(F.col("sub_sub_category_url").isNotNull())
    per_variant = leaves.groupBy("sub_sub_category_url", *LINEAGE).agg(F.count("*").alias("_n"))
    return (
        per_variant.groupBy(F.col("sub_sub_category_url").alias("url"))
        .agg(F.count("*").alias("variants"), F.sum("_n").alias("records"))
        .filter(F.col("variants") >= 2)
    )


LEAF_URL_CONFLICTS_SQL = """WITH v AS (
  SELECT sub_sub_category_url AS url, category, sub_category, sub_sub_category, count(*) AS n
  FROM leaf_feed WHERE sub_sub_category_url IS NOT NULL GROUP BY ALL)
SELECT url, count(*) AS variants, CAST(sum(n) AS BIGINT) AS records FROM v GROUP BY url HAVING count(*) >= 2"""

_WHOLE_NUMBER = r"^[0-9]+$"


def claimed_vs_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each leaf's claimed product total against the distinct products found for it in the listing feed."""
    leaves = _stripped_lineage(read_table(spark, data_dir, "leaf_feed"))
    total = F.regexp_replace("sub_sub_category_prod_map_total", ",", "")
    claimed = (
        leaves.select(*LINEAGE, F.when(total.rlike(_WHOLE_NUMBER), total.try_cast("bigint")).alias("claimed"))
        .groupBy(*LINEAGE)
        .agg(F.max("claimed").alias("claimed"))
        .filter(F.col("claimed").isNotNull())
    )
    listings = _stripped_lineage(read_table(spark, data_dir, "listing_feed", [*LINEAGE, "product", "url"]))
    found = (
        listings.filter(F.col("product").isNotNull() & F.col("url").isNotNull())
        .groupBy(*LINEAGE)
        .agg(F.count_distinct("product", "url").alias("found"))
    )
    return claimed.join(found, list(LINEAGE), "left").select(
        *LINEAGE, "claimed", F.coalesce("found", F.lit(0)).cast("bigint").alias("found")
    )


_SQL_LISTING_LINEAGE = ", ".join(_sql_stripped(c) for c in LINEAGE)

CLAIMED_VS_FOUND_SQL = f"""WITH {_SQL_STRIPPED_LEAVES},
claimed AS (
  SELECT category, sub_category, sub_sub_category,
    max(CASE WHEN regexp_matches(replace(sub_sub_category_prod_map_total, ',', ''), '{_WHOLE_NUMBER}')
             THEN CAST(replace(sub_sub_category_prod_map_total, ',', '') AS BIGINT) END) AS claimed
  FROM leaves GROUP BY ALL
),
l AS (SELECT {_SQL_LISTING_LINEAGE}, product, url FROM listing_feed),
found AS (
  SELECT category, sub_category, sub_sub_category, count(DISTINCT (product, url)) AS found
  FROM l WHERE product IS NOT NULL AND url IS NOT NULL GROUP BY ALL
)
SELECT c.category, c.sub_category, c.sub_sub_category, c.claimed, coalesce(f.found, 0) AS found
FROM claimed c LEFT JOIN found f USING (category, sub_category, sub_sub_category)
WHERE c.claimed IS NOT NULL"""


def partition_leaf_batches(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           key: str = "sub_category") -> DataFrame:
    """Split staged leaf records into one JSON Lines batch per sub-category slug and return the manifest
    of the batches written. Batches of an earlier run stay in a reused folder but not in the manifest."""
    leaves = read_table(spark, data_dir, "leaf_feed")
    out = out_dir or scratch_path(spark, "leaf-batches")
    write_partitioned(leaves, out, key)
    return batch_manifest(leaves.filter(F.col(key).isNotNull()), key)


def _sql_slug(expr: str) -> str:
    from tradeloom.functions.text import duckdb_slugify

    return duckdb_slugify(expr)


PARTITION_LEAF_BATCHES_SQL = f"""WITH k AS (SELECT sub_category, count(*) AS rows FROM leaf_feed
                                   WHERE sub_category IS NOT NULL GROUP BY ALL),
s AS (SELECT sub_category, {_sql_slug('sub_category')} AS slug, rows FROM k)
SELECT sub_category, slug, 'sub_category/slug=' || CASE WHEN slug = '' THEN '_' ELSE slug END AS path, rows,
       count(*) OVER (PARTITION BY slug) > 1 AS collision
FROM s"""
