"""Jobs that build, compare and publish the product table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeloom.functions.price import parse_price
from tradeloom.functions.runs import run_date
from tradeloom.functions.text import trim_spaces
from tradeloom.operators.history import HISTORY, merge_runs
from tradeloom.operators.products import build_products, priced_listings as _priced, register_products
from tradeloom.plans import _sql
from tradeloom.schemas import PRODUCT_KEY, RAW_LISTINGS, struct
from tradeloom.session import cut_lineage, scratch_path
from tradeloom.sources.json_files import read_records
from tradeloom.sources.tables import read_table
from tradeloom.sources.versioned import read_current, write_version


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_feed")


def products_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product table built from a folder's listing feed, without registering a view."""
    return build_products(_listings(spark, data_dir))


def clean_products(spark: SparkSession, data_dir: str, listings_path: str | None = None) -> DataFrame:
    """The flagship job: raw listings -> deduplicated products with parsed prices and leaf tags, as SQL view
    ``products``. The listings come from the JSON Lines files below ``listings_path``, if given, else from the stored
    feed; both are read with their declared all-text schema, never inferred."""
    listings = read_records(spark, listings_path, RAW_LISTINGS) if listings_path else _listings(spark, data_dir)
    return register_products(build_products(listings), "products")


CLEAN_PRODUCTS_SQL = f"WITH {_sql.PRODUCTS} SELECT * FROM products"


def priced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings before deduplication: trimmed text, numeric price, unpriced rows dropped."""
    return _priced(_listings(spark, data_dir))


PRICED_LISTINGS_SQL = (
    f"WITH {_sql.PRICED} SELECT category, sub_category, sub_sub_category, product, price, url FROM priced"
)


def top_subcategories(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` sub-categories with the most products. A top-k: Spark plans ``orderBy + limit`` as a bounded
    per-partition heap (TakeOrderedAndProject), so no global sort of all groups happens."""
    counts = products_of(spark, data_dir).groupBy("category", "sub_category").agg(F.count("*").alias("products"))
    order = [F.col("products").desc(), F.col("category").asc_nulls_first(), F.col("sub_category").asc_nulls_first()]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "category", "sub_category", "products"
    )


TOP_SUBCATEGORIES_SQL = f"""WITH {_sql.PRODUCTS},
counts AS (SELECT category, sub_category, count(*) AS products FROM products GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY products DESC, category ASC NULLS FIRST, sub_category ASC NULLS FIRST) AS INT)
       AS rank, category, sub_category, products
FROM counts ORDER BY rank LIMIT 10"""


def url_price_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product URLs listed at two or more prices."""
    return (
        products_of(spark, data_dir)
        .filter(F.col("url").isNotNull() & (F.col("url") != ""))
        .groupBy("url")
        .agg(F.count_distinct("price").alias("prices"), F.min("price").alias("min_price"),
             F.max("price").alias("max_price"))
        .filter(F.col("prices") >= 2)
    )


URL_PRICE_CONFLICTS_SQL = f"""WITH {_sql.PRODUCTS}
SELECT url, count(DISTINCT price) AS prices, min(price) AS min_price, max(price) AS max_price
FROM products WHERE url IS NOT NULL AND url <> '' GROUP BY url HAVING count(DISTINCT price) >= 2"""


def _null_safe_key(left: DataFrame, right: DataFrame, key=PRODUCT_KEY):
    cond = None
    for k in key:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def diff_products(new: DataFrame, old: DataFrame) -> DataFrame:
    """Keys added, removed, or with a changed leaf list between two product tables."""
    n = new.select(*PRODUCT_KEY, F.col("sub_sub_categories").alias("new_leaves"), F.col("tags").alias("new_tags"),
                   F.lit(True).alias("_in_new")).alias("n")
    o = old.select(*PRODUCT_KEY, F.col("sub_sub_categories").alias("old_leaves"), F.col("tags").alias("old_tags"),
                   F.lit(True).alias("_in_old")).alias("o")
    joined = n.join(o, _null_safe_key(n, o), "full_outer")
    change = (
        F.when(F.col("_in_old").isNull(), "added")
        .when(F.col("_in_new").isNull(), "removed")
        .when(~F.col("new_leaves").eqNullSafe(F.col("old_leaves")) | ~F.col("new_tags").eqNullSafe(F.col("old_tags")),
              "changed")
    )
    keys = [F.when(F.col("_in_new"), F.col(f"n.{k}")).otherwise(F.col(f"o.{k}")).alias(k) for k in PRODUCT_KEY]
    return (
        joined.select(*keys, change.alias("change"), "old_leaves", "new_leaves",
                      F.col("old_tags").cast("int").alias("old_tags"), F.col("new_tags").cast("int").alias("new_tags"))
        .filter(F.col("change").isNotNull())
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the freshly built product table with the last published one."""
    old = read_table(spark, data_dir, "product_snapshot")
    return diff_products(products_of(spark, data_dir), old)


SNAPSHOT_DIFF_SQL = f"""WITH {_sql.PRODUCTS}
SELECT coalesce(n.category, o.category) AS category, coalesce(n.sub_category, o.sub_category) AS sub_category,
  CASE WHEN n.present THEN n.product ELSE o.product END AS product,
  CASE WHEN n.present THEN n.price ELSE o.price END AS price,
  CASE WHEN n.present THEN n.url ELSE o.url END AS url,
  CASE WHEN o.present IS NULL THEN 'added' WHEN n.present IS NULL THEN 'removed' ELSE 'changed' END AS change,
  o.sub_sub_categories AS old_leaves, n.sub_sub_categories AS new_leaves,
  CAST(o.tags AS INT) AS old_tags, CAST(n.tags AS INT) AS new_tags
FROM (SELECT *, true AS present FROM products) n
FULL OUTER JOIN (SELECT *, true AS present FROM product_snapshot) o
  ON n.category IS NOT DISTINCT FROM o.category AND n.sub_category IS NOT DISTINCT FROM o.sub_category
 AND n.product IS NOT DISTINCT FROM o.product AND n.price IS NOT DISTINCT FROM o.price
 AND n.url IS NOT DISTINCT FROM o.url
WHERE o.present IS NULL OR n.present IS NULL
   OR n.sub_sub_categories IS DISTINCT FROM o.sub_sub_categories OR n.tags IS DISTINCT FROM o.tags"""


def _priced_with_run(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _listings(spark, data_dir)
    return (
        raw.select(*[trim_spaces(c).alias(c) for c in ("category", "sub_category", "sub_sub_category", "product",
                                                        "url")],
                   parse_price("price").alias("price"), run_date().alias("run"), "feed_file")
        .filter(F.col("price").isNotNull())
    )


def run_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (product key, run): the product's sorted leaf list in that run, built as the product job does."""
    return (
        _priced_with_run(spark, data_dir)
        .groupBy(*PRODUCT_KEY, "run")
        .agg(F.collect_set("sub_sub_category").alias("_leaves"))
        .withColumn("sub_sub_categories", F.array_join(F.array_sort("_leaves"), ", "))
        .drop("_leaves")
    )


def product_history(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """History of each product's leaf list across crawl runs, kept in a versioned history table.

    Beside the history stands what it was built from: each feed file with its row count and the sum of its rows' hashes. A rerun over
    the same files writes nothing. New, changed or missing files, however late they come, rebuild the history from the
    earliest run they belong to, in one pass over that run and all later ones.
    """
    table = (table_dir or scratch_path(spark, "product-history")).rstrip("/")
    listings = _listings(spark, data_dir)
    found = listings.groupBy(run_date().alias("run"), "feed_file").agg(
        F.count("*").alias("rows"), F.sum(F.xxhash64(*listings.columns).cast("decimal(20, 0)")).alias("digest")).filter("run IS NOT NULL")
    found = cut_lineage(found)
    history = read_current(spark, f"{table}/history", struct(HISTORY))
    merged = read_current(spark, f"{table}/files", found.schema)
    if history is None or merged is None:
        history, first = spark.createDataFrame([], struct(HISTORY)), found.agg(F.min("run")).first()[0]
    else:
        changed = found.exceptAll(merged).unionByName(merged.exceptAll(found))
        first = changed.agg(F.min("run")).first()[0]
    if first is not None:
        write_version(merge_runs(history, run_products(spark, data_dir).filter(F.col("run") >= F.lit(first)), first), f"{table}/history")
        write_version(found, f"{table}/files")
    return read_current(spark, f"{table}/history", struct(HISTORY)) if first is not None else history


PRODUCT_HISTORY_SQL = f"""WITH {_sql.PRICED},
per_run AS (
  SELECT category, sub_category, product, price, url, {_sql.RUN_DATE} AS run,
    {_sql.LEAVES} AS leaves
  FROM priced GROUP BY category, sub_category, product, price, url, run
),
marked AS (
  SELECT *, lag(leaves) OVER (PARTITION BY category, sub_category, product, price, url ORDER BY run) AS prev
  FROM per_run
),
starts AS (SELECT * FROM marked WHERE prev IS NULL OR prev <> leaves)
SELECT category, sub_category, product, price, url, leaves AS sub_sub_categories, run AS valid_from,
  lead(run) OVER (PARTITION BY category, sub_category, product, price, url ORDER BY run) AS valid_to
FROM starts"""


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed run: rows, files, priced rows, products, and products first seen in that run."""
    raw = _listings(spark, data_dir)
    base = raw.select(
        run_date().alias("run"), "feed_file",
        *[trim_spaces(c).alias(c) for c in ("category", "sub_category", "product", "url")],
        parse_price("price").alias("price"),
    )
    per_run = base.groupBy("run").agg(
        F.count("*").alias("rows"), F.count_distinct("feed_file").alias("files"),
        F.count("price").alias("priced_rows"),
    )
    keys = base.filter(F.col("price").isNotNull()).groupBy(*PRODUCT_KEY, "run").agg(F.lit(1).alias("_one"))
    first = Window.partitionBy(*PRODUCT_KEY)
    key_runs = keys.withColumn("_first", F.min("run").over(first))
    products = key_runs.groupBy("run").agg(
        F.count("*").alias("products"),
        F.count_if(F.col("run").eqNullSafe(F.col("_first"))).alias("new_products"),
    )
    return (
        per_run.join(products, per_run["run"].eqNullSafe(products["run"]), "left")
        .select(per_run["run"], "rows", "files", "priced_rows",
                F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
                F.coalesce("new_products", F.lit(0)).cast("bigint").alias("new_products"))
    )


RUN_SUMMARY_SQL = f"""WITH base AS (
  SELECT {_sql.RUN_DATE} AS run, feed_file, trim(category, ' ') AS category, trim(sub_category, ' ') AS sub_category,
         trim(product, ' ') AS product, trim(url, ' ') AS url, {_sql.PRICE} AS price
  FROM listing_feed
),
per_run AS (SELECT run, count(*) AS rows, count(DISTINCT feed_file) AS files, count(price) AS priced_rows
            FROM base GROUP BY run),
keys AS (SELECT DISTINCT category, sub_category, product, price, url, run FROM base WHERE price IS NOT NULL),
firsts AS (SELECT *, min(run) OVER (PARTITION BY category, sub_category, product, price, url) AS first FROM keys),
prods AS (SELECT run, count(*) AS products, count(*) FILTER (WHERE run IS NOT DISTINCT FROM first) AS new_products
          FROM firsts GROUP BY run)
SELECT p.run, rows, files, priced_rows, coalesce(products, 0) AS products, coalesce(new_products, 0) AS new_products
FROM per_run p LEFT JOIN prods q ON p.run IS NOT DISTINCT FROM q.run"""


def price_changes_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product URL, the runs where its (lowest) price differs from the previous run's."""
    raw = _listings(spark, data_dir)
    per = (
        raw.select(trim_spaces("url").alias("url"), parse_price("price").alias("price"), run_date().alias("run"))
        .filter(F.col("url").isNotNull() & (F.col("url") != "") & F.col("price").isNotNull())
        .groupBy("url", "run").agg(F.min("price").alias("price"))
    )
    w = Window.partitionBy("url").orderBy("run")
    return (
        per.select("url", "run", F.lag("run").over(w).alias("previous_run"),
                   F.lag("price").over(w).alias("previous_price"), "price")
        .filter(F.col("previous_run").isNotNull() & (F.col("price") != F.col("previous_price")))
        .withColumn("change", F.col("price") - F.col("previous_price"))
    )


PRICE_CHANGES_BY_RUN_SQL = f"""WITH per AS (
  SELECT trim(url, ' ') AS url, {_sql.RUN_DATE} AS run, min({_sql.PRICE}) AS price
  FROM listing_feed
  WHERE trim(url, ' ') IS NOT NULL AND trim(url, ' ') <> '' AND {_sql.PRICE} IS NOT NULL
  GROUP BY ALL
),
w AS (SELECT url, run, lag(run) OVER (PARTITION BY url ORDER BY run) AS previous_run,
             lag(price) OVER (PARTITION BY url ORDER BY run) AS previous_price, price FROM per)
SELECT url, run, previous_run, previous_price, price, price - previous_price AS change
FROM w WHERE previous_run IS NOT NULL AND price <> previous_price"""


def subcategory_price_index(spark: SparkSession, data_dir: str, max_factor: float = 10) -> DataFrame:
    """Price level of each sub-category from run to run, 100 in the first, over products priced in both runs.

    The level moves by the geometric mean of the products' price ratios. Prices that differ by more than
    ``max_factor`` are taken for misread texts and left out. The list of run dates, one for each crawl, is held by the
    driver.
    """
    raw = _listings(spark, data_dir).select(
        trim_spaces("sub_category").alias("sub_category"), trim_spaces("url").alias("url"),
        parse_price("price").alias("price"), run_date().alias("run"))
    runs = [r.run for r in raw.select("run").filter("run IS NOT NULL").distinct().orderBy("run").collect()]
    dates = F.array(*[F.lit(r) for r in runs]).cast("array<date>")
    lowest = (
        raw.filter("run IS NOT NULL AND url <> '' AND price > 0").groupBy("sub_category", "url", "run")
        .agg(F.min("price").alias("price")).withColumn("_n", F.array_position(dates, F.col("run")))
    )
    before = Window.partitionBy("sub_category", "url").orderBy("run")
    pairs = lowest.withColumns({"_old": F.lag("price").over(before), "_old_n": F.lag("_n").over(before)})
    matched = (F.col("_old_n") == F.col("_n") - 1) & (
        F.greatest("price", "_old") <= max_factor * F.least("price", "_old"))
    moves = pairs.groupBy("sub_category", "run").agg(
        F.count_if(matched).alias("matched"), F.avg(F.when(matched, F.log(F.col("price") / F.col("_old")))).alias("_move"))
    every = moves.select("sub_category").distinct().withColumns(
        {"run": F.explode(dates), "matched": F.lit(0).cast("long"), "_move": F.lit(None).cast("double")})
    so_far = Window.partitionBy("sub_category").orderBy("run")
    return (
        moves.unionByName(every).groupBy("sub_category", "run")
        .agg(F.max("matched").alias("matched"), F.max("_move").alias("_move"))
        .select("sub_category", "run", "matched",
                (100 * F.exp(F.coalesce(F.sum("_move").over(so_far), F.lit(0.0)))).alias("price_index"))
    )


SUBCATEGORY_PRICE_INDEX_SQL = f"""WITH runs AS (
  SELECT run, row_number() OVER (ORDER BY run) AS n FROM (SELECT DISTINCT {_sql.RUN_DATE} AS run FROM listing_feed)
),
lowest AS (
  SELECT trim(sub_category, ' ') AS sub_category, trim(url, ' ') AS url, {_sql.RUN_DATE} AS run, min({_sql.PRICE}) AS price
  FROM listing_feed WHERE trim(url, ' ') <> '' AND {_sql.PRICE} > 0 GROUP BY ALL
),
ratios AS (
  SELECT a.sub_category, a.run, ln(a.price / b.price) AS move
  FROM lowest a JOIN runs r ON a.run = r.run JOIN runs q ON q.n = r.n - 1
  JOIN lowest b ON b.run = q.run AND b.url = a.url AND b.sub_category IS NOT DISTINCT FROM a.sub_category
  WHERE greatest(a.price, b.price) <= 10 * least(a.price, b.price)
),
moves AS (
  SELECT s.sub_category, r.run, count(m.move) AS matched, coalesce(avg(m.move), 0) AS move
  FROM (SELECT DISTINCT sub_category FROM lowest) s CROSS JOIN runs r
  LEFT JOIN ratios m ON m.run = r.run AND m.sub_category IS NOT DISTINCT FROM s.sub_category
  GROUP BY ALL
)
SELECT sub_category, run, matched, 100 * exp(sum(move) OVER (PARTITION BY sub_category ORDER BY run)) AS price_index
FROM moves"""
