"""Declared schemas of every dataset. Every field is nullable; nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import StructType

SEED_LINES = "line_no BIGINT, line STRING"
SEEDS = "category_url STRING"
SUBCATEGORIES = "category STRING, sub_category STRING, sub_category_url STRING"
LEAVES = (
    "category STRING, sub_category STRING, sub_sub_category STRING, sub_sub_category_brand_name STRING, "
    "sub_sub_category_prod_map_total STRING, sub_sub_category_url STRING"
)
RAW_LISTINGS = (
    "category STRING, sub_category STRING, sub_sub_category STRING, product STRING, price STRING, url STRING"
)
LISTING_FEED = RAW_LISTINGS + ", feed_file STRING"
PRODUCTS = (
    "category STRING, sub_category STRING, product STRING, price DOUBLE, url STRING, "
    "sub_sub_categories STRING, tags INT"
)
PRODUCT_SNAPSHOT = PRODUCTS + ", loaded_at TIMESTAMP_NTZ"
FETCH_LOG = (
    "request_id BIGINT, attempt BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, status INT, html STRING"
)
PAGES = "url STRING, html STRING"
EMBEDDED_STATE = (
    "mcats ARRAY<STRUCT<name: STRING, brand_name: STRING, `prod-map-total`: STRING, fname: STRING>>"
)

TABLE_SCHEMAS = {
    "seed_lines": SEED_LINES,
    "fetch_log": FETCH_LOG,
    "subcategory_feed": SUBCATEGORIES,
    "leaf_feed": LEAVES,
    "listing_feed": LISTING_FEED,
    "product_snapshot": PRODUCT_SNAPSHOT,
}

LINEAGE = ("category", "sub_category", "sub_sub_category")
LEAF_KEY = ("category", "sub_category", "sub_sub_category", "sub_sub_category_url")
PRODUCT_KEY = ("category", "sub_category", "product", "price", "url")
LISTING_COLUMNS = ("category", "sub_category", "sub_sub_category", "product", "price", "url")


def struct(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def column_names(ddl: str) -> list[str]:
    return [f.name for f in struct(ddl).fields]
