"""Main text of web pages by composite text density.

A page's elements are scored by characters per tag, adjusted for links: text inside links counts against an element.
The element whose children's densities add up to the most is the core of the article. The lowest density on its way up to
the body is the threshold for other parts of the article; what holds all parts is taken with all of its blocks.
Elements that never hold article text (menus, headers and footers of the page, sidebars, notices, adverts, forms, scripts,
styles, reader comments) are left out before scoring, whether marked by their tag, their role or a word of their class
or id. An element that holds the page's article or most of its text is a wrapper, whatever its marks say; its children
are judged in its place. So is a marked part of an article whose text is as dense as the article's, unless it holds comments.
Comments that nothing marks can't be told from the article.

Within the article each block of text is one line: character references are decoded, white space becomes one space
and empty blocks are dropped. Null and empty pages, and pages without text, give an empty text. Repeated rows give
repeated texts. Pages are parsed one at a time in Spark tasks; nothing is cut off.
"""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tradeloom._shipping import ship_by_value
from tradeloom.operators.html import Element, parse

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
NEVER_TEXT = frozenset(
    "aside audio button canvas datalist dialog embed fieldset footer head iframe input math menu nav noframes "
    "noscript object script select style svg template textarea title video".split()
)
PAGE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Words of a class or id that mark parts around an article.
BOILERPLATE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice notices overlay popup promo "
    "promoted promotion related replies respond share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)
#: Those among them that mark texts by others, which can be longer than the article.
BY_OTHERS = frozenset("comment comments disqus related replies respond".split())
COMMENTS = BY_OTHERS - {"related"}
#: Parts of a name such as ``no-sidebar`` that tell what an element has beside it, not what it is.
BESIDE = ("has-", "has_", "no-", "no_", "with-", "with_", "without-", "without_")
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _never_shown(node: Element) -> bool:
    return node.tag in NEVER_TEXT or "hidden" in node.attrs or (node.get("aria-hidden") or "").lower() == "true"


def _judged(root: Element) -> tuple[set[Element], set[Element]]:
    """The elements that hold the page's article or most of its text outside links, and those with text as dense as the
    article's: parts with elements of their own and at least half as many characters outside links for each tag."""
    order, places = [(root, -1, False, False)], [0]
    while places:
        place = places.pop()
        node, _, in_link, by_others = order[place]
        for child in node.children:
            if not isinstance(child, str) and not _never_shown(child):
                places.append(len(order))
                order.append((child, place, in_link or child.tag == "a", by_others or bool(BY_OTHERS & _marks(child))))
    chars = [0 if in_link else sum(len("".join(c.split())) for c in node.children if isinstance(c, str)) for node, _, in_link, _ in order]
    for place in range(len(order) - 1, 0, -1):
        node, above, _, by_others = order[place]
        if not by_others or order[above][3]:
            chars[above] += chars[place]
    tags = [1] * len(order)
    for place in range(len(order) - 1, 0, -1):
        tags[order[place][1]] += tags[place]
    found = {node for (node, _, _, by_others), n in zip(order, chars) if 2 * n > chars[0] and not by_others}
    # Teasers and comments can be articles too, so only the longest article outside of comments counts.
    articles = [i for i, (node, _, _, by_others) in enumerate(order) if node.tag == "article" and not by_others]
    longest = max(articles, key=chars.__getitem__, default=0)
    held = [i for i, (node, *_) in enumerate(order) if node.tag == "main"] + ([longest] if 4 * chars[longest] >= chars[0] else [])
    for place in held:
        while place > 0:
            place = order[place][1]
            found.add(order[place][0])
    usual = chars[longest] / tags[longest]
    dense = {node for (node, *_), n, t in zip(order, chars, tags) if t > 1 and 2 * n / t >= usual}
    return found, dense


def _around(node: Element, in_article: bool, wrappers: set[Element], dense: set[Element]) -> bool:
    """Whether the element belongs to what stands around an article. Within an article, a part with a telling name belongs to
    it if its text is as dense, unless it holds comments."""
    if _never_shown(node):
        return True
    if node in wrappers:
        return False
    if node.tag == "form":
        return True
    if node.tag in ("html", "body", "article", "main"):
        # A comment is often an article of its own inside a list of comments.
        return node.tag == "article" and in_article and bool(BOILERPLATE & _marks(node))
    if node.tag == "header":
        return not in_article
    if (node.get("role") or "").lower() in PAGE_ROLES:
        return True
    marks = BOILERPLATE & _marks(node)
    return bool(marks) and not (in_article and node in dense and not marks & COMMENTS)


def _marks(node: Element) -> frozenset[str]:
    names = f"{node.attrs.get('class') or ''} {node.attrs.get('id') or ''}"
    return _split_names(names) if len(names) > 1 else frozenset()


def _split_names(names: str) -> frozenset[str]:
    return frozenset(w.lower() for name in names.split() if not name.lower().startswith(BESIDE) for w in _WORDS.findall(name))


class _Scored:
    __slots__ = ("node", "parts", "chars", "tags", "link_chars", "link_tags", "density", "total", "parent")

    def __init__(self, node, parent):
        self.node, self.parent, self.parts = node, parent, []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def _scored_tree(root: Element) -> list[_Scored]:
    """The page's elements without what stands around an article, parents first."""
    top, (wrappers, dense) = _Scored(root, None), _judged(root)
    order, stack = [top], [(top, False, False)]
    while stack:
        scored, in_article, in_link = stack.pop()
        for child in scored.node.children:
            if isinstance(child, str):
                n = sum(map(len, child.split()))
                scored.chars += n
                scored.link_chars += n if in_link else 0
                scored.parts.append(child)
            elif not _around(child, in_article, wrappers, dense):
                below = _Scored(child, scored)
                scored.parts.append(below)
                order.append(below)
                stack.append((below, in_article or child.tag in ("article", "main"), in_link or child.tag == "a"))
    for s in reversed(order):
        if s.parent:
            s.parent.chars += s.chars
            s.parent.link_chars += s.link_chars
            s.parent.tags += s.tags + 1
            s.parent.link_tags += s.link_tags + (s.node.tag == "a")
    return order


def _score(order: list[_Scored], body: _Scored) -> None:
    body_links = body.link_chars / max(body.chars, 1)
    for s in order:
        if s.chars:
            text_chars = max(s.chars - s.link_chars, 1)
            base = math.log(s.chars / text_chars * s.link_chars + body_links * s.chars + math.e)
            spread = s.chars / max(s.link_chars, 1) * max(s.tags, 1) / max(s.link_tags, 1)
            s.density = s.chars / max(s.tags, 1) * max(math.log(spread), 0.0) / math.log(base + 1)
    for s in order:
        if s.parent:
            s.parent.total += s.density


def _blocks(top: _Scored) -> list[str]:
    lines, line = [], []

    def end():
        text = " ".join("".join(line).split())
        if text:
            lines.append(text)
        line.clear()

    stack = [iter(top.parts)]
    inline = [False]
    while stack:
        part = next(stack[-1], None)
        if part is None:
            stack.pop()
            if not inline.pop():
                end()
        elif isinstance(part, str):
            line.append(part)
        elif part.node.tag == "br":
            line.append(" ")
        else:
            flows = part.node.tag in INLINE
            if not flows:
                end()
            stack.append(iter(part.parts))
            inline.append(flows)
    return lines


def _selected(order: list[_Scored], body: _Scored) -> list[_Scored]:
    """The elements that make up the article, in page order.

    The element with the greatest density sum is its core. The lowest density on the way from there to the body is the
    threshold for other parts: articles of their own, or elements with a density sum of at least a quarter of the core's.
    The article is what holds all of these parts.
    """
    core = max(order, key=lambda s: s.total)
    path = [core, *(s for s in _above(core) if s is not body and s.node.tag != "html")]
    threshold = min([s.density for s in path if s.density] + [body.density])
    named = [s for s in order if s.node.tag in ("article", "main") and s.chars and not any(a.node.tag in ("article", "main") for a in _above(s))]
    if named:
        dense = [s for s in named if s.density >= threshold and 2 * s.link_chars <= s.chars]
        return sorted(dense or [max(named, key=lambda s: s.chars)], key=order.index) if len(named) > 1 else named
    parts = [s for s in order if s is core or (s.density >= threshold and 4 * s.total >= core.total)]
    holder = core
    while holder.parent and not all(part is holder or holder in _above(part) or part in _above(holder) for part in parts):
        holder = holder.parent
    if holder is not body and holder.parent and holder.node.tag in ("p", "pre", "blockquote", "ul", "ol", "table", "tr", "li"):
        holder = holder.parent
    return [holder]


def main_text(html: str | None) -> str:
    """The article of one page, one line for each block; empty if there is none."""
    order = _scored_tree(parse(html or ""))
    body = next((s for s in order if s.node.tag == "body"), order[0])
    _score(order, body)
    return "\n".join(line for part in _selected(order, body) for line in _blocks(part))


def _above(scored: _Scored):
    while scored.parent is not None:
        scored = scored.parent
        yield scored


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the ``html`` column by ``text``, the page's main text; all other columns stay as they are."""
    kept = [f for f in pages.schema.fields if f.name not in (html, "text")]
    names = [f.name for f in kept]

    def run(batches):
        for batch in batches:
            out = batch[names].copy()
            out["text"] = pd.Series([main_text(h) for h in batch[html]], index=out.index, dtype=object)
            yield out

    return pages.mapInPandas(run, T.StructType(kept + [T.StructField("text", T.StringType())]))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length for every stored web page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).selectExpr("page_id", "url", "text", "cast(length(text) as long) AS n_chars")


ship_by_value(__name__)
