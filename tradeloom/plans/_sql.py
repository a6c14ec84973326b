"""SQL fragments shared by the reference queries (DuckDB dialect, over tables registered under their own names)."""

from __future__ import annotations

from tradeloom.functions.price import duckdb_parse_price, duckdb_price_parses

PRICE = duckdb_parse_price("price")
PRICE_PARSES = duckdb_price_parses("price")
RUN_DATE = "CAST(regexp_extract(feed_file, 'run=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)"

# Listings with the five text columns trimmed of U+0020 and the price parsed; unpriced rows dropped, repeats kept.
PRICED = f"""
priced AS (
  SELECT trim(category, ' ') AS category, trim(sub_category, ' ') AS sub_category,
         trim(sub_sub_category, ' ') AS sub_sub_category, trim(product, ' ') AS product,
         {PRICE} AS price, trim(url, ' ') AS url, feed_file
  FROM listing_feed
  WHERE {PRICE} IS NOT NULL
)"""

# Sorted distinct non-null leaf names joined with ', ' ('' when none), and their number.
LEAVES = (
    "coalesce(array_to_string(list_sort(list_distinct(list(sub_sub_category) "
    "FILTER (WHERE sub_sub_category IS NOT NULL))), ', '), '')"
)
TAGS = (
    "CAST(coalesce(len(list_distinct(list(sub_sub_category) FILTER (WHERE sub_sub_category IS NOT NULL))), 0) AS INT)"
)

# The product table built from the priced listings.
PRODUCTS = f"""{PRICED},
products AS (
  SELECT category, sub_category, product, price, url,
         {LEAVES} AS sub_sub_categories, {TAGS} AS tags
  FROM priced
  GROUP BY category, sub_category, product, price, url
)"""

# Priced listings with exact duplicates of the six listing columns removed.
DISTINCT_PRICED = f"""{PRICED},
dpriced AS (
  SELECT DISTINCT category, sub_category, sub_sub_category, product, price, url FROM priced
)"""
