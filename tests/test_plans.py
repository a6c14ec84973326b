"""Plan shape: the product job is one shuffle with no Python, the state extractor has no Python, time ranges and
slug reads reach the scan."""

import os

import pytest
from pyspark.sql import functions as F

from tradeloom.operators.extract import embedded_state
from tradeloom.operators.fetchlog import latest_responses
from tradeloom.operators.frontier import pages_for
from tradeloom.sources.tables import read_table
from tradeloom.plans import fetch_analysis, products, publishing

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_product_job_is_one_keyed_shuffle_without_python(spark, sf001):
    plan = _plan(products.clean_products(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert not any(node in plan for node in PYTHON_NODES)
    assert "partial_collect_set" in plan


def test_product_scan_reads_only_listing_columns(spark, sf001):
    plan = products.clean_products(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "feed_file" not in plan


def test_state_extraction_stays_in_the_jvm(spark):
    pages = spark.createDataFrame([("u", "<script>window.__INITIAL_STATE__ = {\"mcats\": []};</script>")],
                                  "url STRING, html STRING")
    plan = _plan(embedded_state(pages))
    assert not any(node in plan for node in PYTHON_NODES)


def test_fetch_time_range_reaches_the_scan(spark, sf001):
    plan = _formatted(fetch_analysis.fresh_pages(spark, sf001))
    assert "LessThanOrEqual(fetched_at" in plan and "GreaterThanOrEqual(fetched_at" in plan


def _nodes(node):
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_bodies_move_only_after_the_latest_response_is_chosen(spark, sf001, threshold):
    fetch = read_table(spark, sf001, "fetch_log")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        for df in (pages_for(fetch, fetch.select("url")), fetch_analysis.fresh_pages(spark, sf001), latest_responses(fetch)):
            plan = df._jdf.queryExecution().executedPlan().initialPlan()
            aggregates = [n for n in _nodes(plan) if "Aggregate" in n.nodeName() and "max(struct(fetched_at" in n.toString().replace("named_struct", "struct").split("\n")[0]]
            assert aggregates and not any("html" in n.children().apply(0).output().toString() for n in aggregates)
            moved = [n for n in _nodes(plan) if n.nodeName() == "Exchange" and "html" in n.output().toString()]
            assert len(moved) <= (1 if threshold == "10MB" else 4)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_reading_one_category_prunes_partitions(spark, sf001, tmp_path):
    out = os.path.join(str(tmp_path), "by-category")
    publishing.export_products_by_category(spark, sf001, out).collect()
    one = spark.read.parquet(out).filter(F.col("category_slug") == "printing_machines")
    plan = _formatted(one)
    assert "PartitionFilters: [isnotnull(category_slug" in plan
    assert [r.category_slug for r in one.select("category_slug").distinct().collect()] == ["printing_machines"]
