import datetime as dt
import json
import os
from urllib.parse import urljoin

import pytest
from tradeloom.operators.extract import LEAF_BASE_URL
from tradeloom.operators.merge import upsert
from tradeloom.plans.products import products_of, run_products
from tradeloom.plans.publishing import assign_product_ids, publish_ready_batches
from tradeloom.schemas import LEAVES, LISTING_FEED, PRODUCT_SNAPSHOT, struct
from tradeloom.sources.seeds import read_seed_urls
from tradeloom.sources.versioned import committed_versions, read_current, write_version


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


LEAF = {"category": "C", "sub_category": "S", "sub_sub_category": "दवा", "sub_sub_category_brand_name": None,
        "sub_sub_category_prod_map_total": 12, "sub_sub_category_url": "u"}


def test_seed_file(spark, folder):
    path = os.path.join(folder, "targets.txt")
    _write(path, "  https://a.example/x \r\n\r\n\t\nhttps://a.example/x\r\nhttps://b.example/y")
    assert [r.category_url for r in read_seed_urls(spark, path).collect()] == [
        "https://a.example/x", "https://a.example/x", "https://b.example/y"
    ]
    with pytest.raises(FileNotFoundError):
        read_seed_urls(spark, os.path.join(folder, "missing.txt"))


def test_upsert_is_idempotent_and_keeps_old_rows(spark, folder):
    import datetime as dt

    old = spark.createDataFrame(
        [("C", "S", "P", 1.0, "/p", "a", 1, dt.datetime(2026, 10, 1)),
         (None, "S", "Q", 2.0, None, "b", 1, dt.datetime(2026, 10, 1))], struct(PRODUCT_SNAPSHOT))
    new = spark.createDataFrame([("C", "S", "P", 1.0, "/p", "a, b", 2), (None, "S", "R", 3.0, None, "", 0)],
                                "category STRING, sub_category STRING, product STRING, price DOUBLE, url STRING, "
                                "sub_sub_categories STRING, tags INT")
    when = dt.datetime(2026, 11, 16)
    table = os.path.join(folder, "published")
    write_version(old, table)
    for _ in range(2):
        write_version(upsert(read_current(spark, table, struct(PRODUCT_SNAPSHOT)), new, when), table)
    assert committed_versions(spark, table) == [1, 2, 3]
    rows = sorted(read_current(spark, table).collect(), key=lambda r: r.product)
    assert [(r.product, r.sub_sub_categories, r.tags, r.loaded_at) for r in rows] == [
        ("P", "a, b", 2, when), ("Q", "b", 1, dt.datetime(2026, 10, 1)), ("R", "", 0, when)
    ]


def test_history_takes_in_late_runs(spark):
    import datetime as dt

    from tradeloom.operators.history import HISTORY, merge_runs

    key = "category STRING, sub_category STRING, product STRING, price DOUBLE, url STRING, sub_sub_categories STRING, run DATE"
    d1, d2, d3 = dt.date(2026, 11, 2), dt.date(2026, 11, 4), dt.date(2026, 11, 6)
    p, q = ("C", "S", "P", 1.0, None), (None, "S", "Q", 2.0, "/q")
    first = [(*p, "a", d1), (*q, "", d1)]
    last = [(*p, "a, b", d3), (*q, "x", d3)]
    late = [(*p, "a, b", d2)]
    history = merge_runs(spark.createDataFrame([], struct(HISTORY)), spark.createDataFrame(first + last, key), d1)
    history = spark.createDataFrame(history.collect(), struct(HISTORY))
    for _ in range(2):
        history = merge_runs(history, spark.createDataFrame(late + last, key), d2)
        history = spark.createDataFrame(history.collect(), struct(HISTORY))
        got = sorted((r.product, r.sub_sub_categories, r.valid_from, r.valid_to) for r in history.collect())
        assert got == [("P", "a", d1, d2), ("P", "a, b", d2, None), ("Q", "", d1, d3), ("Q", "x", d3, None)]


def test_product_history_takes_in_late_files(spark, sf001, tmp_path):
    from tradeloom.plans.products import product_history

    feed = spark.read.parquet(f"{sf001}/listing_feed.parquet")
    runs = sorted(r[0] for r in feed.selectExpr("regexp_extract(feed_file, 'run=([0-9-]+)', 1)").distinct().collect())
    some = feed.filter(f"feed_file NOT LIKE '%{runs[1]}%' AND feed_file NOT LIKE '%{runs[-1]}/batch-1%'")
    some.write.parquet(str(tmp_path / "early/listing_feed.parquet"))
    table = str(tmp_path / "history")
    early = sorted(map(repr, product_history(spark, str(tmp_path / "early"), table).collect()))
    merged = sorted(map(repr, product_history(spark, sf001, table).collect()))
    assert early != merged == sorted(map(repr, product_history(spark, sf001).collect()))


def test_product_history_rerun_changes_nothing(spark, sf001, tmp_path):
    from tradeloom.plans.products import product_history

    table = str(tmp_path / "history")
    first = sorted(map(repr, product_history(spark, sf001, table).collect()))
    second = sorted(map(repr, product_history(spark, sf001, table).collect()))
    assert first == second and len(first) > 0
    assert len(list((tmp_path / "history" / "history").glob("version=*"))) == 1


def test_product_history_sees_a_repeated_row_change(spark, tmp_path):
    """Made-up listings: one row stands twice in its file, and both copies move to another leaf."""
    from tradeloom.plans.products import product_history

    def land(leaf):
        rows = [("M", "Pumps", leaf, "pump", "5", "/pump", "listings/run=2026-01-01/batch-1.jsonl")] * 2
        folder = tmp_path / leaf
        spark.createDataFrame(rows, struct(LISTING_FEED)).write.parquet(str(folder / "listing_feed.parquet"))
        return [r.sub_sub_categories for r in product_history(spark, str(folder), str(tmp_path / "history")).collect()]

    assert land("old") == ["old"] and land("new") == ["new"]


def test_reused_export_folders_hold_the_current_feed_only(spark, tmp_path):
    from tradeloom.plans.publishing import export_products_by_category
    from tradeloom.plans.taxonomy import partition_leaf_batches
    from tradeloom.schemas import LEAVES

    raw = "category STRING, sub_category STRING, sub_sub_category STRING, product STRING, price STRING, url STRING, feed_file STRING"
    leaf = lambda s: ("C", s, "L", None, None, "/l.html")
    for run, names in (("one", ["A", "B"]), ("two", ["B"])):
        rows = [(n, "S", "L", "P", "Rs. 5", "/p", "f") for n in names]
        spark.createDataFrame(rows, raw).write.parquet(str(tmp_path / run / "listing_feed.parquet"))
        spark.createDataFrame([leaf(n) for n in names], LEAVES).write.parquet(str(tmp_path / run / "leaf_feed.parquet"))
        exported = export_products_by_category(spark, str(tmp_path / run), str(tmp_path / "products"))
        assert sorted(r.category for r in exported.collect()) == names
        manifest = partition_leaf_batches(spark, str(tmp_path / run), str(tmp_path / "leaves"))
        assert sorted(r.sub_category for r in manifest.collect()) == names


def test_product_ids_last_through_later_loads(spark, sf001, tmp_path):
    table, seen = str(tmp_path / "ids"), {}
    for until in (dt.date(2026, 11, 4), dt.date(2026, 11, 9), None, None):
        rows = assign_product_ids(spark, sf001, table, until).collect()
        item = lambda r: r.url and r.url.strip() and urljoin(LEAF_BASE_URL, r.url.strip()) or (r.category, r.sub_category, r.product)
        ids = {item(r): r.product_id for r in rows}
        assert rows and all(ids[item(r)] == r.product_id for r in rows) and len(set(ids.values())) == len(ids)
        assert seen.items() <= ids.items()
        seen = ids
    firsts = {}
    for r in run_products(spark, sf001).collect():
        firsts[item(r)] = min(firsts.get(item(r), r.run), r.run)
    assert all(firsts[item(r)] == r.first_run for r in rows) and len(rows) == products_of(spark, sf001).count()


def test_repeated_publishing_changes_nothing_and_quarantines_with_reason(spark, odd_dir, tmp_path):
    table, rejected = str(tmp_path / "published"), str(tmp_path / "rejected")
    once = sorted(map(repr, publish_ready_batches(spark, odd_dir, table, rejected).collect()))
    assert once == sorted(map(repr, publish_ready_batches(spark, odd_dir, table, rejected).collect()))
    assert spark.read.parquet(rejected).filter("reject_reason IS NULL").count() == 0 < spark.read.parquet(rejected).count()
