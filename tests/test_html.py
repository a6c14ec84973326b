from pyspark.sql import functions as F

from tradeloom.operators.extract import (
    category_items, category_page_rows, embedded_state, explode_leaves, listing_cards, listing_page_rows,
)

# Hand-written pages, made up for these tests.
CATEGORY_PAGE = """<h1> Hand <b>Tools</b> </h1>
<ul><li><a href="/outside">Outside</a></li></ul>
<div class="wide mid"><div><ul>
  <li><a href="/group/saws.html"> Saws </a><a href="/second">Second</a></li>
  <li>No link</li>
  <li><a href="nuts.html">Nuts &amp; Bolts</a>
  <li><a>No href</a></li>
</ul></div></div>
<div class="mid"><ul><li><a href="/later">Later</a></li></ul></div>"""

SEED = "https://shop.example/industry/tools.html"

STATE_PAGE = """<script src="app.js"></script>
<script>window.__INITIAL_STATE__ = {"mcats": [
  {"name": "Hacksaw", "fname": "hacksaw", "brand_name": "Acme", "prod-map-total": 12},
  {"name": "Jigsaw", "fname": "jigsaw", "prod-map-total": "7"},
  {"name": "Orphan"}]}; start();</script>"""

LISTING_PAGE = """<div class="absltdiv bgw"><ul>
  <li class="mListPrc new"><a href=" /p/1 "><h3> Steel <b>Saw</b> </h3></a>
    <span class="prc cp tcur">₹ 1,250<span>/ Piece</span></span></li>
  <li class="mListPrc"><a>More</a><span class="prc cp">₹ 5</span></li>
  <li class="mListPrc"><h3>No link</h3></li>
</ul></div>
<div class="bgw absltdiv"><ul><li class="mListPrc"><a href="/p/9">Class order differs</a></li></ul></div>"""


def test_category_items_plain():
    status, category, items = category_items(CATEGORY_PAGE, SEED)
    assert status == "ok" and category == "HandTools"
    assert items == [
        ("Saws", "https://shop.example/group/saws.html"),
        ("Nuts & Bolts", "https://shop.example/industry/nuts.html"),
        ("No href", SEED),
    ]


def test_category_statuses():
    assert category_items("<div class='mid'><ul><li><a href=x>x</a></li></ul></div>", SEED)[0] == "no_heading"
    assert category_items("<h1>x</h1><div class='middle'></div>", SEED)[0] == "no_container"


def test_nested_lists_emit_each_item_once():
    page = "<h1>C</h1><div class='mid'><ul><li><a href='/a'>A</a><ul><li><a href='/b'>B</a></li></ul></li></ul></div>"
    assert [n for n, _ in category_items(page, SEED)[2]] == ["A", "B"]


def test_truncated_page_keeps_opened_items():
    page = "<h1>C</h1><div class='mid'><ul><li><a href='/a'>A</a><li><a href='/b'>B"
    assert [n for n, _ in category_items(page, SEED)[2]] == ["A", "B"]


def test_listing_cards():
    assert listing_cards(LISTING_PAGE) == [("Steel Saw", "₹ 1,250 / Piece", "/p/1"), (None, None, "")]


def test_category_rows_in_spark(spark):
    pages = spark.createDataFrame([(SEED, CATEGORY_PAGE), ("https://x/none", "<p>nothing</p>")], "url STRING, html STRING")
    rows = category_page_rows(pages).collect()
    summary = {r.url: (r.status, r.records) for r in rows if r.position == 0}
    assert summary == {SEED: ("ok", 3), "https://x/none": ("no_heading", 0)}
    items = sorted((r.position, r.sub_category) for r in rows if r.position > 0)
    assert items == [(1, "Saws"), (2, "Nuts & Bolts"), (3, "No href")]


def test_listing_rows_in_spark(spark):
    pages = spark.createDataFrame([("u1", LISTING_PAGE)], "url STRING, html STRING")
    rows = listing_page_rows(pages).orderBy("position").collect()
    assert [(r.page_url, r.position, r.product, r.price, r.url) for r in rows] == [
        ("u1", 1, "Steel Saw", "₹ 1,250 / Piece", "/p/1"), ("u1", 2, None, None, "")
    ]


def test_embedded_state(spark):
    variants = {
        "ok": STATE_PAGE,
        "none": "<script>start()</script>",
        "minified": '<script>window.__INITIAL_STATE__={"mcats": [{"name": "a"}]};</script>',
        "mention_first": '<script>if (window.__INITIAL_STATE__) go();</script>' + STATE_PAGE,
        "broken": '<script>window.__INITIAL_STATE__ = {"mcats": [{"name": "a};b"}]};</script>',
        "empty": '<script>window.__INITIAL_STATE__ = {"mcats": []};</script>',
        "missing": '<script>window.__INITIAL_STATE__ = {"page": 1};</script>',
        "commented": '<!-- <script>window.__INITIAL_STATE__ = {"mcats": [{"name": "old"}]};</script> -->'
                     + '<script>window.__INITIAL_STATE__ = {"mcats": [{"name": "new", "fname": "n"}]};</script>',
    }
    pages = spark.createDataFrame(list(variants.items()), "url STRING, html STRING")
    states = embedded_state(pages)
    status = dict(states.select("url", "state_status").collect())
    assert status == {
        "ok": "ok", "none": "no_state_script", "minified": "no_state_json", "mention_first": "no_state_json",
        "broken": "bad_json", "empty": "no_leaves", "missing": "no_leaves", "commented": "ok",
    }
    ok = states.filter(F.col("state_status") == "ok").withColumnRenamed("url", "page")
    leaves = explode_leaves(ok, "https://shop.example/leaf/", keep=["page"])
    got = sorted((r.page, r.position, r.sub_sub_category, r.brand_name, r.prod_map_total, r.url) for r in leaves.collect())
    assert got == [
        ("commented", 1, "new", None, None, "https://shop.example/leaf/n.html"),
        ("ok", 1, "Hacksaw", "Acme", "12", "https://shop.example/leaf/hacksaw.html"),
        ("ok", 2, "Jigsaw", None, "7", "https://shop.example/leaf/jigsaw.html"),
        ("ok", 3, "Orphan", None, None, None),
    ]


def test_shared_web_pages_parse_without_errors(spark, data_root):
    """Pages with unclosed tags, markup inside scripts and truncated endings: the default container is absent
    everywhere, and a ``nav`` container yields its linked list items."""
    import os

    import duckdb

    path = os.path.join(data_root, "sf0.01", "pages.parquet")
    pages = spark.read.parquet(path).select("url", "html")
    summary = category_page_rows(pages).filter(F.col("position") == 0)
    statuses = {r.status for r in summary.select("status").distinct().collect()}
    assert statuses <= {"no_container", "no_heading"} and summary.count() == pages.count()
    nav = category_page_rows(pages, container_tag="nav", container_class=None).filter(F.col("position") > 0)
    rows = nav.collect()
    assert rows and all(r.sub_category_url for r in rows)
    expected = 0
    for url, html in duckdb.connect().execute(f"SELECT url, html FROM '{path}'").fetchall():
        expected += len(category_items(html, url, container_tag="nav", container_class=None)[2])
    assert len(rows) == expected


def test_damaged_markup_gives_clean_text_and_keeps_links():
    from tradeloom.functions.urls import join_url
    from tradeloom.operators.html import parse

    assert parse("<p>Locks 10 Kg</b").text() == "Locks 10 Kg"
    assert parse("<p>Price < 5 <span class=\"prc").text() == "Price < 5 "
    assert parse("a<![foo[x]]>b").text() == "ab"
    inside = parse('<div class="mid"/><a href="/x">X</a></div>').find(lambda e: e.tag == "div")
    assert inside.text() == "X"
    linked = parse('<a name=top><div><a href="/1">One</a><a href="/2">Two</a></div>')
    assert [e.get("href") for e in linked.iter() if e.get("href")] == ["/1", "/2"]
    assert join_url("https://b2b.example/", "http://[x") == "http://[x"


def test_a_tag_cut_off_inside_quotes_is_not_text():
    page = '<div class="absltdiv bgw"><li class="mListPrc"><a href="/p"></a><h3>Pump</h3><span class="prc cp tcur">5<a title="x>y'
    assert listing_cards(page) == [("Pump", "5", "/p")]


def test_pages_are_parsed_a_few_at_a_time():
    import pandas as pd
    from tradeloom.operators.extract import _few_pages
    batches = [pd.DataFrame({"url": [str(i) for i in range(250)]}), pd.DataFrame({"url": []}), pd.DataFrame({"url": ["last"]})]
    parts = list(_few_pages(iter(batches), size=100))
    assert [len(part) for part in parts] == [100, 100, 50, 1]
    assert [page["url"] for part in parts for page in part] == [*map(str, range(250)), "last"]


def test_only_a_few_bodies_of_an_arrow_batch_become_strings():
    import pyarrow as pa
    from tradeloom.operators.extract import _few_pages
    batch = pa.RecordBatch.from_pydict({"request_id": [*range(249), None], "html": ["<p>"] * 250})
    parts = _few_pages(iter([batch]), size=100)
    assert [len(part) for part in parts] == [100, 100, 50]
    assert list(_few_pages(iter([batch]), size=249))[1] == [{"request_id": None, "html": "<p>"}]


def test_links_are_resolved_where_cards_are_parsed(spark):
    pages = spark.createDataFrame([("u1", LISTING_PAGE)], "url STRING, html STRING")
    rows = listing_page_rows(pages, link_base="https://b2b.example/impcat/").orderBy("position").collect()
    assert [(r.url, r.link) for r in rows] == [("/p/1", "https://b2b.example/p/1"), ("", "https://b2b.example/impcat/")]
