"""Reports over the landed listing feed: price statistics, rankings, overlaps, rollups and feed audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeloom.functions.price import parse_price, price_parses, price_unit
from tradeloom.functions.text import trim_spaces
from tradeloom.operators.products import drop_exact_duplicates, priced_listings
from tradeloom.operators.quantiles import group_median
from tradeloom.operators.validation import DEFAULT_REQUIRED, label_listings
from tradeloom.plans import _sql
from tradeloom.schemas import LINEAGE, LISTING_COLUMNS, LISTING_FEED, PRODUCT_KEY, struct
from tradeloom.session import scratch_path
from tradeloom.sources.tables import read_table


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_feed")


def distinct_priced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced listings with exact duplicates of the six listing columns removed."""
    return drop_exact_duplicates(priced_listings(_listings(spark, data_dir)))


def _leaf_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("sub_sub_category").isNotNull())


def leaf_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per leaf: distinct priced listings and their min, max and mean price."""
    return (
        _leaf_rows(distinct_priced(spark, data_dir))
        .groupBy(*LINEAGE)
        .agg(F.count("*").alias("listings"), F.min("price").alias("min_price"), F.max("price").alias("max_price"),
             F.avg("price").alias("avg_price"))
    )


LEAF_PRICE_STATS_SQL = f"""WITH {_sql.DISTINCT_PRICED}
SELECT category, sub_category, sub_sub_category, count(*) AS listings, min(price) AS min_price,
       max(price) AS max_price, avg(price) AS avg_price
FROM dpriced WHERE sub_sub_category IS NOT NULL GROUP BY ALL"""


def price_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows per selling unit written after the price, and how many of them carry a usable price."""
    raw = _listings(spark, data_dir)
    return (
        raw.select(price_unit("price").alias("unit"), price_parses("price").alias("_ok"))
        .groupBy("unit")
        .agg(F.count("*").alias("rows"), F.count_if("_ok").alias("priced_rows"))
    )


def _sql_unit() -> str:
    from tradeloom.functions.text import duckdb_strip_unicode

    after = "substr(price, strpos(price, '/') + 1)"
    return f"CASE WHEN strpos(price, '/') > 0 THEN lower({duckdb_strip_unicode(after)}) END"


PRICE_UNITS_SQL = f"""SELECT {_sql_unit()} AS unit, count(*) AS rows,
       count(*) FILTER (WHERE {_sql.PRICE_PARSES}) AS priced_rows
FROM listing_feed GROUP BY ALL"""


def cheapest_per_leaf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cheapest listing of each leaf, ties kept.

    The per-leaf minimum is a small aggregate joined back on (leaf, price); adaptive execution broadcasts it at run
    time only when its measured size is under the broadcast threshold and keeps a shuffle join otherwise.
    """
    listings = _leaf_rows(distinct_priced(spark, data_dir))
    cheapest = listings.groupBy(*LINEAGE).agg(F.min("price").alias("_min"))
    cond = [listings[c].eqNullSafe(cheapest[c]) for c in LINEAGE] + [listings["price"] == cheapest["_min"]]
    return (
        listings.join(cheapest, cond, "left_semi")
        .select(*LINEAGE, "product", "url", "price")
        .dropDuplicates()
    )


CHEAPEST_PER_LEAF_SQL = f"""WITH {_sql.DISTINCT_PRICED},
leaf AS (SELECT * FROM dpriced WHERE sub_sub_category IS NOT NULL),
mins AS (SELECT category, sub_category, sub_sub_category, min(price) AS m FROM leaf GROUP BY ALL)
SELECT DISTINCT l.category, l.sub_category, l.sub_sub_category, l.product, l.url, l.price
FROM leaf l JOIN mins m ON l.category IS NOT DISTINCT FROM m.category
 AND l.sub_category IS NOT DISTINCT FROM m.sub_category AND l.sub_sub_category = m.sub_sub_category AND l.price = m.m"""


def price_ranks_in_leaf(spark: SparkSession, data_dir: str, levels: int = 3) -> DataFrame:
    """Products of each leaf at its ``levels`` highest price levels, with their dense rank.

    The rank filter lets Spark insert a partial window group limit before the shuffle, so each map task forwards
    only its top price levels per leaf, even for a leaf that holds a large share of all rows.
    """
    listings = _leaf_rows(distinct_priced(spark, data_dir)).select(*LINEAGE, "product", "url", "price").distinct()
    w = Window.partitionBy(*LINEAGE).orderBy(F.col("price").desc())
    return (
        listings.withColumn("price_rank", F.dense_rank().over(w).cast("int"))
        .filter(F.col("price_rank") <= levels)
    )


PRICE_RANKS_IN_LEAF_SQL = f"""WITH {_sql.DISTINCT_PRICED},
leaf AS (SELECT DISTINCT category, sub_category, sub_sub_category, product, url, price FROM dpriced
         WHERE sub_sub_category IS NOT NULL),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY category, sub_category, sub_sub_category ORDER BY price DESC)
          AS INT) AS price_rank FROM leaf)
SELECT * FROM r WHERE price_rank <= 3"""


def leaf_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of leaves in one sub-category that share products, with the number of shared products.

    Each product contributes the pairs of its own distinct leaves (bounded by the taxonomy, not by row counts), and
    the pair counts are summed with a partial aggregate.
    """
    products = (
        priced_listings(_listings(spark, data_dir))
        .groupBy(*PRODUCT_KEY)
        .agg(F.array_sort(F.collect_set("sub_sub_category")).alias("_leaves"))
        .filter(F.size("_leaves") >= 2)
    )
    pairs = products.select(
        "category", "sub_category",
        F.explode(F.expr(
            "flatten(transform(_leaves, a -> transform(filter(_leaves, b -> b > a), "
            "b -> named_struct('leaf_a', a, 'leaf_b', b))))"
        )).alias("_p"),
    )
    return (
        pairs.groupBy("category", "sub_category", F.col("_p.leaf_a").alias("leaf_a"),
                      F.col("_p.leaf_b").alias("leaf_b"))
        .agg(F.count("*").alias("shared"))
    )


LEAF_OVERLAP_SQL = f"""WITH {_sql.PRICED},
pl AS (SELECT DISTINCT category, sub_category, product, price, url, sub_sub_category AS leaf FROM priced
       WHERE sub_sub_category IS NOT NULL)
SELECT a.category, a.sub_category, a.leaf AS leaf_a, b.leaf AS leaf_b, count(*) AS shared
FROM pl a JOIN pl b
  ON a.category IS NOT DISTINCT FROM b.category AND a.sub_category IS NOT DISTINCT FROM b.sub_category
 AND a.product IS NOT DISTINCT FROM b.product AND a.price = b.price AND a.url IS NOT DISTINCT FROM b.url
 AND a.leaf < b.leaf
GROUP BY ALL"""


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct priced listings and mean price at every level of the category tree, with subtotals and a total."""
    listings = distinct_priced(spark, data_dir)
    level = F.lit(3) - (
        F.grouping("category").cast("int") + F.grouping("sub_category").cast("int")
        + F.grouping("sub_sub_category").cast("int")
    )
    return (
        listings.rollup(*LINEAGE)
        .agg(level.alias("level"), F.count("*").alias("listings"), F.avg("price").alias("avg_price"))
        .select(F.col("level").cast("int").alias("level"), *LINEAGE, "listings", "avg_price")
    )


CATEGORY_ROLLUP_SQL = f"""WITH {_sql.DISTINCT_PRICED}
SELECT CAST(3 - grouping(category) - grouping(sub_category) - grouping(sub_sub_category) AS INT) AS level,
       category, sub_category, sub_sub_category, count(*) AS listings, avg(price) AS avg_price
FROM dpriced GROUP BY ROLLUP (category, sub_category, sub_sub_category)"""


def unpriced_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sub-category: listing rows, rows without a usable price, and their share."""
    raw = _listings(spark, data_dir)
    return (
        raw.select(trim_spaces("category").alias("category"), trim_spaces("sub_category").alias("sub_category"),
                   price_parses("price").alias("_ok"))
        .groupBy("category", "sub_category")
        .agg(F.count("*").alias("rows"), F.count_if(~F.col("_ok")).alias("unpriced"))
        .withColumn("share", F.col("unpriced") / F.col("rows"))
    )


UNPRICED_SHARE_SQL = f"""SELECT trim(category, ' ') AS category, trim(sub_category, ' ') AS sub_category,
  count(*) AS rows, count(*) FILTER (WHERE NOT {_sql.PRICE_PARSES}) AS unpriced,
  CAST(count(*) FILTER (WHERE NOT {_sql.PRICE_PARSES}) AS DOUBLE) / count(*) AS share
FROM listing_feed GROUP BY ALL"""


def feed_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed batch file: rows, exact repeats, rows without a usable price, rows without a product name."""
    raw = _listings(spark, data_dir)
    per_record = raw.groupBy("feed_file", *LISTING_COLUMNS).agg(
        F.count("*").alias("_n"),
        F.count_if(~price_parses("price")).alias("_unpriced"),
        F.count_if(F.col("product").isNull()).alias("_noprod"),
    )
    return per_record.groupBy("feed_file").agg(
        F.sum("_n").alias("rows"),
        (F.sum("_n") - F.count("*")).alias("repeated_rows"),
        F.sum("_unpriced").alias("unpriced"),
        F.sum("_noprod").alias("no_product"),
    )


FEED_FILE_QUALITY_SQL = f"""WITH per AS (
  SELECT feed_file, category, sub_category, sub_sub_category, product, price, url, count(*) AS n,
    count(*) FILTER (WHERE NOT {_sql.PRICE_PARSES}) AS unpriced, count(*) FILTER (WHERE product IS NULL) AS noprod
  FROM listing_feed GROUP BY ALL)
SELECT feed_file, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
       CAST(sum(unpriced) AS BIGINT) AS unpriced, CAST(sum(noprod) AS BIGINT) AS no_product
FROM per GROUP BY feed_file"""


def listing_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listing records that occur more than once, with copy and file counts."""
    raw = _listings(spark, data_dir)
    return (
        raw.groupBy(*LISTING_COLUMNS)
        .agg(F.count("*").alias("copies"), F.count_distinct("feed_file").alias("files"))
        .filter(F.col("copies") > 1)
    )


LISTING_DUPLICATES_SQL = """SELECT category, sub_category, sub_sub_category, product, price, url, count(*) AS copies,
  count(DISTINCT feed_file) AS files
FROM listing_feed GROUP BY ALL HAVING count(*) > 1"""


def price_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw price text, how it parses, and how often it occurs."""
    raw = _listings(spark, data_dir)
    return (
        raw.groupBy(F.col("price").alias("price_text"))
        .agg(F.count("*").alias("rows"))
        .select("price_text", parse_price("price_text").alias("price"), "rows")
    )


PRICE_PARSE_AUDIT_SQL = f"""SELECT price AS price_text, {_sql.PRICE} AS price, count(*) AS rows
FROM listing_feed GROUP BY price"""


def price_outliers(spark: SparkSession, data_dir: str, factor: float = 10.0) -> DataFrame:
    """Distinct priced listings priced above ``factor`` times their leaf's exact median."""
    listings = _leaf_rows(distinct_priced(spark, data_dir))
    medians = group_median(listings, list(LINEAGE), "price").alias("m")
    rows = listings.alias("l")
    cond = [F.col(f"l.{c}").eqNullSafe(F.col(f"m.{c}")) for c in LINEAGE]
    return (
        rows.join(medians, cond, "inner")
        .filter(F.col("l.price") > F.lit(factor) * F.col("m.median"))
        .select(*[F.col(f"l.{c}") for c in LINEAGE], "l.product", "l.url", "l.price", "m.median")
        .dropDuplicates()
    )


PRICE_OUTLIERS_SQL = f"""WITH {_sql.DISTINCT_PRICED},
leaf AS (SELECT * FROM dpriced WHERE sub_sub_category IS NOT NULL),
med AS (SELECT category, sub_category, sub_sub_category, median(price) AS median FROM leaf GROUP BY ALL)
SELECT DISTINCT l.category, l.sub_category, l.sub_sub_category, l.product, l.url, l.price, m.median
FROM leaf l JOIN med m ON l.category IS NOT DISTINCT FROM m.category
 AND l.sub_category IS NOT DISTINCT FROM m.sub_category AND l.sub_sub_category = m.sub_sub_category
WHERE l.price > 10 * m.median"""


def validate_listings(spark: SparkSession, data_dir: str, required=DEFAULT_REQUIRED, out_dir: str | None = None):
    """Label each raw listing with its parsed price and the first failed check, write the quarantine and accepted
    sets as separate folders, and return every labelled row read back from them."""
    labelled = label_listings(_listings(spark, data_dir), struct(LISTING_FEED), required)
    out = out_dir or scratch_path(spark, "validated-listings")
    outcome = F.when(F.col("reject_reason").isNull(), "accepted").otherwise("quarantined")
    labelled.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(out)
    back = spark.read.parquet(out)
    return back.select(*labelled.columns)


VALIDATE_LISTINGS_SQL = f"""SELECT category, sub_category, sub_sub_category, product, price, url, feed_file,
  {_sql.PRICE} AS price_value,
  CASE WHEN category IS NULL THEN 'missing_category' WHEN sub_category IS NULL THEN 'missing_sub_category'
       WHEN product IS NULL THEN 'missing_product' WHEN url IS NULL THEN 'missing_url'
       WHEN {_sql.PRICE} IS NULL THEN 'bad_price' END AS reject_reason
FROM listing_feed"""
