"""Jobs that store crawl stages and publish the product table: JSON Lines export, category folders, upsert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeloom.functions.runs import run_date, timestamp_literal
from tradeloom.functions.text import slugify, strip_unicode, trim_spaces
from tradeloom.functions.urls import resolve_url
from tradeloom.operators.extract import LEAF_BASE_URL
from tradeloom.operators.merge import upsert
from tradeloom.operators.products import build_products, priced_listings
from tradeloom.plans import _sql
from tradeloom.plans.fetch_analysis import BATCH_COMPLETION_SQL, batch_completion
from tradeloom.plans.listing_stats import validate_listings
from tradeloom.plans.products import products_of
from tradeloom.schemas import LEAVES, PRODUCT_KEY, PRODUCT_SNAPSHOT, PRODUCTS, struct
from tradeloom.session import cut_lineage, scratch_path
from tradeloom.sources.json_files import write_json_lines
from tradeloom.sources.tables import read_table
from tradeloom.sources.versioned import read_current, write_version


def export_leaf_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     mode: str = "overwrite") -> DataFrame:
    """Store the staged leaf records as UTF-8 JSON Lines with an explicit write mode and read them back."""
    out = out_dir or scratch_path(spark, "leaf-feed-export")
    write_json_lines(read_table(spark, data_dir, "leaf_feed"), out, mode)
    return spark.read.schema(struct(LEAVES)).json(out)


EXPORT_LEAF_FEED_SQL = "SELECT * FROM leaf_feed"


def category_slug(col: str = "category"):
    """Folder slug of a category: ``_`` for an empty slug, ``_null`` for a null category."""
    s = slugify(col)
    return F.when(F.col(col).isNull(), F.lit("_null")).when(s == "", F.lit("_")).otherwise(s)


def export_products_by_category(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the product table partitioned by category slug and report, from the written folder, the rows per
    category and slug collisions. Each export is a whole version of the folder, so categories gone from the feed go. A reader of one category scans only its folder (partition pruning)."""
    out = out_dir or scratch_path(spark, "products-by-category")
    products = products_of(spark, data_dir)
    by_slug = products.withColumn("category_slug", category_slug()).hint("rebalance", "category_slug")
    write_version(by_slug, out, partition_by="category_slug")
    back = read_current(spark, out, struct(PRODUCTS + ", category_slug STRING"))
    per = back.groupBy("category", F.col("category_slug").alias("slug")).agg(F.count("*").alias("rows"))
    return per.withColumn("collision", F.count("*").over(Window.partitionBy("slug")) > 1)


def _sql_category_slug() -> str:
    from tradeloom.functions.text import duckdb_slugify

    s = duckdb_slugify("category")
    return f"CASE WHEN category IS NULL THEN '_null' WHEN {s} = '' THEN '_' ELSE {s} END"


EXPORT_PRODUCTS_BY_CATEGORY_SQL = f"""WITH {_sql.PRODUCTS},
per AS (SELECT category, {_sql_category_slug()} AS slug, count(*) AS rows FROM products GROUP BY ALL)
SELECT category, slug, rows, count(*) OVER (PARTITION BY slug) > 1 AS collision FROM per"""

DEFAULT_RUN_TIME = dt.datetime(2026, 11, 16, 0, 0, 0)


def upsert_products(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                    as_of: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Merge the products of the current listing feed into the published product table.

    The published table is a versioned folder; when it has no version yet, the last published snapshot is its
    first. The merged table is written as the next version (atomic for readers) and returned as read back.
    """
    table = table_dir or scratch_path(spark, "published-products")
    published = read_current(spark, table, struct(PRODUCT_SNAPSHOT))
    if published is None:
        write_version(read_table(spark, data_dir, "product_snapshot"), table)
        published = read_current(spark, table, struct(PRODUCT_SNAPSHOT))
    merged = upsert(published, products_of(spark, data_dir), as_of)
    write_version(merged, table)
    return read_current(spark, table, struct(PRODUCT_SNAPSHOT))


UPSERT_PRODUCTS_SQL = f"""WITH {_sql.PRODUCTS}
SELECT CASE WHEN n.present THEN n.category ELSE o.category END AS category,
  CASE WHEN n.present THEN n.sub_category ELSE o.sub_category END AS sub_category,
  CASE WHEN n.present THEN n.product ELSE o.product END AS product,
  CASE WHEN n.present THEN n.price ELSE o.price END AS price,
  CASE WHEN n.present THEN n.url ELSE o.url END AS url,
  CASE WHEN n.present THEN n.sub_sub_categories ELSE o.sub_sub_categories END AS sub_sub_categories,
  CASE WHEN n.present THEN n.tags ELSE o.tags END AS tags,
  CASE WHEN n.present THEN TIMESTAMP '2026-11-16 00:00:00' ELSE o.loaded_at END AS loaded_at
FROM (SELECT *, true AS present FROM products) n
FULL OUTER JOIN product_snapshot o
  ON n.category IS NOT DISTINCT FROM o.category AND n.sub_category IS NOT DISTINCT FROM o.sub_category
 AND n.product IS NOT DISTINCT FROM o.product AND n.price IS NOT DISTINCT FROM o.price
 AND n.url IS NOT DISTINCT FROM o.url"""


def publish_ready_batches(spark: SparkSession, data_dir: str, table_dir: str | None = None, quarantine_dir: str | None = None,
                          as_of: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Load the product table batch by batch: a sub-category whose leaf pages are all fetched gets exactly its new products,
    all others keep what is published.

    Only listings that pass the checks become products; the rejected ones go to ``quarantine_dir`` with their reason. The
    table is replaced as a whole version, so readers never see half a load, and repeating a load changes nothing.
    """
    table = table_dir or scratch_path(spark, "published-batches")
    batches = batch_completion(spark, data_dir).groupBy(trim_spaces("sub_category").alias("_batch")).agg(F.min("ready").alias("_ready"))
    ready = batches.filter("_ready").select("_batch")
    checked = validate_listings(spark, data_dir)
    checked.filter("reject_reason IS NOT NULL").drop("price_value").write.mode("overwrite").parquet(quarantine_dir or scratch_path(spark, "rejected-listings"))
    accepted = build_products(checked.filter("reject_reason IS NULL"))
    new = accepted.join(ready, F.col("sub_category") == F.col("_batch"), "left_semi").withColumn("loaded_at", timestamp_literal(as_of))
    published = read_current(spark, table, struct(PRODUCT_SNAPSHOT))
    if published is None:
        published = read_table(spark, data_dir, "product_snapshot")
    kept = published.join(ready, trim_spaces("sub_category") == F.col("_batch"), "left_anti")
    write_version(kept.unionByName(new), table)
    return read_current(spark, table, struct(PRODUCT_SNAPSHOT))


PUBLISH_READY_BATCHES_SQL = f"""WITH {_sql.PRICED},
products AS (
  SELECT category, sub_category, product, price, url, {_sql.LEAVES} AS sub_sub_categories, {_sql.TAGS} AS tags FROM priced
  WHERE category IS NOT NULL AND sub_category IS NOT NULL AND product IS NOT NULL AND url IS NOT NULL
  GROUP BY category, sub_category, product, price, url
),
done AS ({BATCH_COMPLETION_SQL}),
ready AS (SELECT trim(sub_category, ' ') AS batch FROM done WHERE sub_category IS NOT NULL GROUP BY ALL HAVING bool_and(ready))
SELECT *, TIMESTAMP '2026-11-16 00:00:00' AS loaded_at FROM products WHERE sub_category IN (FROM ready)
UNION ALL
SELECT * FROM product_snapshot WHERE sub_category IS NULL OR trim(sub_category, ' ') NOT IN (FROM ready)"""

PRODUCT_IDS = "link STRING, category STRING, sub_category STRING, product STRING, product_id BIGINT, first_run DATE"
ITEM_KEY = ["link", "category", "sub_category", "product"]


def assign_product_ids(spark: SparkSession, data_dir: str, table_dir: str | None = None, until: dt.date | None = None) -> DataFrame:
    """Give each item in the product table an id that it keeps in all later loads.

    Products with the same resolved URL are one item, whatever their price, name or category; without a URL, category,
    sub-category and name make the item. Ids are kept in ``table_dir``: each load reads them and adds the new items.
    ``until`` loads the crawl runs up to a date only.
    """
    table = table_dir or scratch_path(spark, "product-ids")
    listings = read_table(spark, data_dir, "listing_feed").withColumn("run", run_date())
    if until is not None:
        listings = listings.filter(F.col("run") <= F.lit(until))
    products = priced_listings(listings, keep=["run"]).groupBy(*PRODUCT_KEY).agg(F.min("run").alias("run"))
    url = F.nullif(strip_unicode("url"), F.lit(""))
    linked = cut_lineage(products.withColumn("link", F.when(url.isNotNull(), resolve_url(F.lit(LEAF_BASE_URL), url))))
    named = [F.when(F.col("link").isNull(), F.col(c)).alias(c) for c in ITEM_KEY[1:]]
    found = linked.select("link", *named, "run").groupBy(*ITEM_KEY).agg(F.min("run").alias("run"))
    known = read_current(spark, table, struct(PRODUCT_IDS))
    if known is None:
        known = spark.createDataFrame([], struct(PRODUCT_IDS))
    last = known.agg(F.coalesce(F.max("product_id"), F.lit(0))).first()[0]
    both = known.unionByName(found.withColumnRenamed("run", "first_run"), allowMissingColumns=True)
    items = both.groupBy(*ITEM_KEY).agg(F.max("product_id").alias("product_id"), F.min("first_run").alias("first_run"))
    # New ids are read back from the table only, so a task that runs twice can't give an item two of them.
    fresh = F.lit(last + 1) + F.monotonically_increasing_id()
    write_version(items.withColumn("product_id", F.coalesce("product_id", fresh)), table)
    ids = read_current(spark, table, struct(PRODUCT_IDS)).select(*[F.col(c).alias(f"_{c}") for c in ITEM_KEY], "product_id", "first_run")
    item = {"link": F.col("link"), **{c: F.when(F.col("link").isNull(), F.col(c)) for c in ITEM_KEY[1:]}}
    return linked.join(ids, [value.eqNullSafe(F.col(f"_{c}")) for c, value in item.items()]).select(*PRODUCT_KEY, "product_id", "first_run")
