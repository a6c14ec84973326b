"""Extraction jobs: one stored page -> many rows.

Category and listing pages are parsed with the repairing tree builder in :mod:`tradeloom.operators.html`, inside
``mapInArrow`` so pages move to Python in Arrow batches and each page is parsed exactly once. Sub-category pages
need no tree: their embedded state is found with JVM regular expressions and JSON functions, so that path stays in
whole-stage code generation with no Python at all.

Every extractor takes a DataFrame of pages (key columns, ``url``, ``html``) and returns narrow rows keyed by the
same columns; callers join lineage back afterwards, so page bodies never travel through a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradeloom.functions.urls import join_url, leaf_url
from tradeloom.operators.html import Element, parse, stripped_join
from tradeloom.schemas import EMBEDDED_STATE

STATE_VARIABLE = "window.__INITIAL_STATE__"
LEAF_BASE_URL = "https://b2b.example/impcat/"


def _in_order(root: Element, keep) -> list[Element]:
    return [el for el in root.iter() if keep(el)]


def _under(el: Element, tag: str, stop: Element) -> bool:
    node = el.parent
    while node is not None and node is not stop:
        if node.tag == tag:
            return True
        node = node.parent
    return False


def _few_pages(batches: Iterator[pa.RecordBatch | pd.DataFrame], size: int = 100) -> Iterator[list[dict]]:
    """The batches' pages, at most ``size`` at once, so that only their rows are held. Of an Arrow batch, only their
    bodies become Python strings, which take two to four times the space."""
    for batch in batches:
        for start in range(0, len(batch), size):
            if isinstance(batch, pa.RecordBatch):
                yield batch.slice(start, size).to_pylist()
            else:
                yield batch.iloc[start:start + size].to_dict("records")


def _record_batch(rows: list[list], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(columns, schema)], schema=schema)


# -- category pages ------------------------------------------------------------------------------------------------

def category_items(html: str | None, base: str | None, heading: str = "h1", container_tag: str = "div",
                   container_class: str | None = "mid"):
    """(status, category, [(sub_category, resolved url)]) for one category page. The container is the first
    ``container_tag`` element carrying the class token ``container_class`` (any such element when it is None)."""
    root = parse(html or "")
    h = root.find(lambda e: e.tag == heading)
    if h is None:
        return "no_heading", None, []
    box = root.find(lambda e: e.tag == container_tag and (container_class is None or container_class in e.classes()))
    if box is None:
        return "no_container", stripped_join(h), []
    items = []
    for li in box.iter():
        if li.tag != "li" or not _under(li, "ul", box):
            continue
        a = li.find(lambda e: e.tag == "a")
        if a is None:
            continue
        href = a.get("href")
        href = href.strip() if href is not None else None
        items.append((stripped_join(a), join_url(base, href)))
    return "ok", stripped_join(h), items


CATEGORY_ROWS = (
    "status STRING, category STRING, records INT, position INT, sub_category STRING, sub_category_url STRING"
)


def category_page_rows(pages: DataFrame, keys=("url",), heading: str = "h1", container_tag: str = "div",
                       container_class: str | None = "mid") -> DataFrame:
    """Parse category pages. Per page one summary row (``position`` 0, with status and record count) and one row
    per sub-category link (``position`` 1..n), all carrying the page's key columns."""
    keys = list(keys)
    key_fields = [f for f in pages.schema.fields if f.name in keys]
    out_schema = StructType(key_fields + StructType.fromDDL(CATEGORY_ROWS).fields)
    arrow_schema = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pages_here in _few_pages(batches):
            rows = []
            for rec in pages_here:
                status, category, items = category_items(rec["html"], rec["url"], heading, container_tag,
                                                         container_class)
                key = [rec[k] for k in keys]
                rows.append(key + [status, category, len(items), 0, None, None])
                for pos, (name, link) in enumerate(items, start=1):
                    rows.append(key + [status, category, len(items), pos, name, link])
            yield _record_batch(rows, arrow_schema)

    return pages.select(*dict.fromkeys(keys + ["url", "html"])).mapInArrow(run, out_schema)


# -- listing pages -------------------------------------------------------------------------------------------------

def listing_cards(html: str | None, card_box: str = "absltdiv bgw", card_class: str = "mListPrc",
                  price_class: str = "prc cp tcur"):
    """[(product, price, url)] for one leaf page, one per linked card, in document order."""
    root = parse(html or "")
    seen, out = set(), []
    boxes = _in_order(root, lambda e: e.tag == "div" and " ".join(e.classes()) == card_box)
    for box in boxes:
        for li in box.iter():
            if li.tag != "li" or card_class not in li.classes() or id(li) in seen:
                continue
            seen.add(id(li))
            a = li.find(lambda e: e.tag == "a")
            if a is None:
                continue
            href = a.get("href")
            url = href.strip() if href is not None else ""
            h3 = li.find(lambda e: e.tag == "h3")
            product = h3.text().strip() if h3 is not None else None
            span = li.find(lambda e: e.tag == "span" and " ".join(e.classes()) == price_class)
            price = stripped_join(span, " ") if span is not None else None
            out.append((product, price, url))
    return out


LISTING_ROWS = "position INT, product STRING, price STRING, url STRING"


def listing_page_rows(pages: DataFrame, keys=("url",), page_url_alias: str = "page_url", link_base: str | None = None) -> DataFrame:
    """Parse leaf pages into one row per linked product card, with the page's key columns. A key named ``url`` is
    returned as ``page_url_alias`` so it does not clash with the card's own ``url``. With ``link_base``, a column
    ``link`` has the card's ``url`` resolved against it, by the same Python worker."""
    keys = list(keys)
    key_fields = [f for f in pages.schema.fields if f.name in keys]
    renamed = [StructType.fromDDL(f"{page_url_alias if f.name == 'url' else f.name} {f.dataType.simpleString()}")
               .fields[0] for f in key_fields]
    out_schema = StructType(renamed + StructType.fromDDL(LISTING_ROWS + (", link STRING" if link_base else "")).fields)
    arrow_schema = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pages_here in _few_pages(batches):
            rows = []
            for rec in pages_here:
                key = [rec[k] for k in keys]
                for pos, (product, price, url) in enumerate(listing_cards(rec["html"]), start=1):
                    rows.append(key + [pos, product, price, url] + ([join_url(link_base, url)] if link_base else []))
            yield _record_batch(rows, arrow_schema)

    return pages.select(*dict.fromkeys(keys + ["html"])).mapInArrow(run, out_schema)


# -- sub-category pages (embedded state) ---------------------------------------------------------------------------

def _state_regex(variable: str) -> str:
    escaped = "".join("\\" + ch if not ch.isalnum() and ch != "_" else ch for ch in variable)
    return r"(?sU)" + escaped + r"\s* = \s*(\{.*?\});"


def embedded_state(pages: DataFrame, variable: str = STATE_VARIABLE) -> DataFrame:
    """Add ``state_status`` and ``mcats`` to each page.

    The first script element (comments are matched and skipped in the same pattern) whose text mentions
    ``variable`` is used; in it ``variable`` must be assigned with a literal space on both sides of ``=``, and the
    object runs from ``{`` through the first ``};`` and must be one JSON object, in which keys may repeat. Status: ``no_state_script``, ``no_state_json``, ``bad_json``,
    ``no_leaves`` or ``ok``.
    """
    scripts = F.regexp_extract_all(
        F.col("html"), F.lit(r"(?is)<!--.*?-->|<script\b[^>]*>(.*?)</script\s*>"), F.lit(1)
    )
    first = F.try_element_at(F.filter(scripts, lambda s: s.contains(variable)), F.lit(1))
    text = F.regexp_extract(first, _state_regex(variable), 1)
    parsed = F.from_json(text, EMBEDDED_STATE)
    # Spark's JSON functions ignore text after a complete value; as a field followed by another, the text must be one value.
    framed = F.from_json(F.concat(F.lit('{"state":'), text, F.lit(',"end":1}')), "map<string,string>", {"allowSingleQuotes": "false"})
    valid = F.coalesce((F.size(framed) == 2) & (framed["end"] == "1"), F.lit(False))
    status = (
        F.when(first.isNull(), "no_state_script")
        .when(text == "", "no_state_json")
        .when(~valid, "bad_json")
        .when(F.coalesce(F.size(parsed["mcats"]), F.lit(0)) <= 0, "no_leaves")
        .otherwise("ok")
    )
    return pages.select(
        *[c for c in pages.columns if c != "html"],
        status.alias("state_status"),
        F.when(status == "ok", parsed["mcats"]).alias("mcats"),
    )


def explode_leaves(states: DataFrame, base_url: str = LEAF_BASE_URL, keep=()) -> DataFrame:
    """One row per ``mcats`` element: position, name, brand, claimed total and leaf URL (null without fname)."""
    exploded = states.select(*keep, F.posexplode("mcats").alias("_pos", "_m"))
    return exploded.select(
        *keep, (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_m.name").alias("sub_sub_category"),
        F.col("_m.brand_name").alias("brand_name"),
        F.col("_m.`prod-map-total`").alias("prod_map_total"),
        leaf_url(F.col("_m.fname"), base_url).alias("url"),
    )


from tradeloom._shipping import ship_by_value

ship_by_value(__name__)
