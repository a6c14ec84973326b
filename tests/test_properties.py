"""Property tests: the price rule against a plain-Python statement of it, product-table invariances, and a
render-then-extract round trip through the whole crawl chain."""

import datetime as dt
import html as html_lib
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tradeloom.functions.price import parse_price
from tradeloom.operators.products import build_products


def python_price(text):
    """The price rule written plainly: text before the first '/', keep str.isdigit() characters and '.', parse
    with float(), round to 2 places."""
    if not isinstance(text, str):
        return None
    kept = "".join(ch for ch in text.split("/")[0] if ch.isdigit() or ch == ".")
    try:
        return round(float(kept), 2)
    except ValueError:
        return None


ALPHABET = list("0123456789..../ ,-₹RsLakh\t") + ["५", "٣", "²", "³", "①", "\U0001d7d0", " ", "e"]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=ALPHABET, max_size=14), min_size=50, max_size=200))
def test_price_rule_matches_plain_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    got = dict(df.select("i", parse_price("t").alias("p")).collect())
    for i, t in enumerate(texts):
        expected = python_price(t)
        if expected is not None and expected == float("inf"):
            continue
        assert got[i] == expected, (t, got[i], expected)


LISTING = "category STRING, sub_category STRING, sub_sub_category STRING, product STRING, price STRING, url STRING"


def _random_listings(seed, n=300):
    rnd = random.Random(seed)
    cats = [" Tools ", "Tools", None, "Hand\tTools"]
    subs = ["Saws", "saws", "Nuts, Bolts", None]
    leaves = ["A", "B", "", None, "Nuts, Bolts"]
    prices = ["₹ 5", "Rs. 500", "1.2.3", None, "₹ 2.675/Kg", "Ask", "0"]
    return [(rnd.choice(cats), rnd.choice(subs), rnd.choice(leaves), rnd.choice(["P", "Q", None, " P "]),
             rnd.choice(prices), rnd.choice(["/p/1", "/p/2", "", None])) for _ in range(n)]


def test_products_ignore_order_partitioning_and_repeats(spark):
    rows = _random_listings(3)
    base = sorted(map(repr, build_products(spark.createDataFrame(rows, LISTING)).collect()))
    shuffled = list(reversed(rows)) + rows[:50]
    df = spark.createDataFrame(shuffled, LISTING).repartition(7)
    assert sorted(map(repr, build_products(df).collect())) == base


def _render_site(rows):
    """Pages rendered from listing rows (made up for this test): a category page per category, a sub-category page
    with an embedded state per (category, sub-category), a leaf page with one card per listing."""
    import json

    host = "https://shop.example"
    seeds, pages = [], {}
    tree = {}
    for cat, sub, leaf, product, price, url in rows:
        tree.setdefault(cat, {}).setdefault(sub, {}).setdefault(leaf, []).append((product, price, url))
    for ci, (cat, subs) in enumerate(sorted(tree.items())):
        cat_url = f"{host}/industry/c{ci}.html"
        seeds.append(cat_url)
        items = []
        for si, (sub, leaves) in enumerate(sorted(subs.items())):
            sub_url = f"/group/c{ci}s{si}.html"
            items.append(f'<li><a href="{sub_url}">{html_lib.escape(sub)}</a></li>')
            mcats = []
            for li, (leaf, cards) in enumerate(sorted(leaves.items())):
                fname = f"c{ci}s{si}l{li}"
                mcats.append({"name": leaf, "fname": fname, "prod-map-total": len(cards)})
                body = "".join(
                    f'<li class="mListPrc"><a href="{html_lib.escape(u)}"><h3>{html_lib.escape(p)}</h3></a>'
                    f'<span class="prc cp tcur">{html_lib.escape(pr)}</span></li>'
                    for p, pr, u in cards)
                pages[f"https://b2b.example/impcat/{fname}.html"] = (
                    f'<html><body><div class="absltdiv bgw"><ul>{body}</ul></div></body></html>')
            state = json.dumps({"mcats": mcats}).replace("};", "}\\u003b")
            pages[host + sub_url] = f"<html><script>window.__INITIAL_STATE__ = {state};</script></html>"
        pages[cat_url] = (f"<html><h1>{html_lib.escape(cat)}</h1><div class=\"mid\"><ul>{''.join(items)}</ul>"
                          f"</div></html>")
    return seeds, pages
