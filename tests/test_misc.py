import os

import pytest
from pyspark.sql import functions as F
from tradeloom.operators.validation import conform, enforce_schema
from tradeloom.schemas import LISTING_FEED, struct
from tradeloom.sources.jdbc import write_jdbc
from tradeloom.sources.tables import read_pages


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_read_pages_declares_its_schema(spark, tmp_path, fmt):
    path = os.path.join(str(tmp_path), "pages")
    df = spark.createDataFrame([(1, "https://x/a", "<h1>A</h1>"), (2, "https://x/b", None)],
                               "page_id BIGINT, url STRING, html STRING")
    df.write.format(fmt).save(path)
    got = read_pages(spark, path, fmt)
    assert got.columns == ["url", "html"]
    assert sorted((r.url, r.html) for r in got.collect()) == [("https://x/a", "<h1>A</h1>"), ("https://x/b", None)]


def test_conform_orders_adds_and_drops_columns(spark):
    df = spark.createDataFrame([("p", "C", "x", 7)], "product STRING, category STRING, extra STRING, price INT")
    out = conform(df, struct(LISTING_FEED))
    assert out.columns == struct(LISTING_FEED).fieldNames()
    row = out.first()
    assert (row.category, row.product, row.price, row.url) == ("C", "p", "7", None)


def test_enforce_schema_labels_the_first_failure(spark):
    rows = [("C", "S", "L", "P", "₹ 5", "/u", "f"), (None, None, "L", "P", "₹ 5", "/u", "f"),
            ("C", "S", "L", "P", "Ask", "", "f"), ("C", "S", None, "P", "₹ 5", None, "f")]
    df = spark.createDataFrame(rows, LISTING_FEED)
    got = [r.reject_reason for r in enforce_schema(df, struct(LISTING_FEED)).orderBy(F.col("price")).collect()]
    assert sorted(got, key=str) == sorted([None, "missing_category", "bad_price", "missing_url"], key=str)


def test_jdbc_load_rejects_unknown_modes(spark):
    df = spark.createDataFrame([(1,)], "x INT")
    with pytest.raises(ValueError):
        write_jdbc(df, "jdbc:none://nowhere", "products", mode="upsert")
