"""A small HTML tree builder for page extraction, on the standard library's ``html.parser``.

It repairs markup the way a browser's tree construction does for the cases stored pages contain: void elements,
implied ``</li>`` and ``</p>``, end tags of elements that are not open (ignored), end tags that close everything
above their element, and truncated pages (everything still open is closed at the end). Comments never reach the
tree, and script and style contents are kept out of element text.

This runs inside Spark tasks, one page at a time; it is not a general HTML library.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Start tags that close an open <p> first.
CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr li dd dt listing main menu nav ol p pre search section summary table ul xmp"
    .split()
)
# Elements a generic end tag may not close across.
SPECIAL = frozenset(
    "address applet area article aside base basefont bgsound blockquote body br button caption center col colgroup "
    "dd details dir div dl dt embed fieldset figcaption figure footer form frame frameset h1 h2 h3 h4 h5 h6 head "
    "header hgroup hr html iframe img input keygen li link listing main marquee menu meta nav noembed noframes "
    "noscript object ol p param plaintext pre script search section select source style summary table tbody td "
    "template textarea tfoot th thead title tr track ul wbr xmp".split()
)
SCOPE_BOUNDARY = frozenset("applet caption html table td th marquee object template".split())
IMPLIED_END = frozenset("dd dt li optgroup option p rb rp rt rtc".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
RAW_TEXT = frozenset(("script", "style"))
_TAG_START = re.compile(r"<[A-Za-z/!?]")


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    # -- queries -------------------------------------------------------------------------------------------------
    def iter(self):
        """Descendant elements in document order."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))

    def find(self, pred):
        for node in self.iter():
            if pred(node):
                return node
        return None

    def strings(self):
        """Text nodes below this element in document order, without script or style contents."""
        out = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            elif node.tag not in RAW_TEXT or node is self:
                stack.extend(reversed(node.children))
        return out

    def text(self) -> str:
        return "".join(self.strings())

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def get(self, name: str, default=None):
        return self.attrs.get(name, default)


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]

    # -- stack helpers -------------------------------------------------------------------------------------------
    def _pop_until(self, index: int):
        del self.stack[index:]

    def _find_in_scope(self, names, extra_boundary=frozenset()):
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in names:
                return i
            if tag in SCOPE_BOUNDARY or tag in extra_boundary:
                return None
        return None

    def _close_p(self):
        i = self._find_in_scope({"p"}, frozenset({"button"}))
        if i is not None:
            self._pop_until(i)

    def _insert(self, tag, attrs):
        node = Element(tag, attrs, self.stack[-1])
        self.stack[-1].children.append(node)
        return node

    # -- parser callbacks ----------------------------------------------------------------------------------------
    def handle_starttag(self, tag, attrs):
        attrs = {k: ("" if v is None else v) for k, v in reversed(attrs)}
        if tag in CLOSES_P:
            self._close_p()
        if tag == "li":
            self._close_item({"li"})
        elif tag in ("dd", "dt"):
            self._close_item({"dd", "dt"})
        elif tag in HEADINGS and self.stack[-1].tag in HEADINGS:
            self.stack.pop()
        elif tag == "a":
            for i in range(len(self.stack) - 1, 0, -1):
                if self.stack[i].tag == "a":
                    self._pop_until(i)
                    break
                if self.stack[i].tag in SPECIAL:
                    break
        node = self._insert(tag, attrs)
        if tag not in VOID:
            self.stack.append(node)

    def _close_item(self, names):
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in names:
                self._pop_until(i)
                return
            if tag in SPECIAL and tag not in ("address", "div", "p"):
                return

    def handle_startendtag(self, tag, attrs):
        # A slash at the end of a tag means nothing in HTML.
        self.handle_starttag(tag, attrs)

    def parse_html_declaration(self, i):
        if self.rawdata.startswith("<![", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)

    def close(self):
        # What is left starts with the tag that the page's end cut off, if any; it is not text, nor is what its open
        # quotes took in.
        if _TAG_START.match(self.rawdata) and not self.cdata_elem:
            self.rawdata = ""
        super().close()

    def handle_endtag(self, tag):
        if tag in VOID:
            return
        if tag == "p":
            self._close_p()
            return
        if tag == "li":
            i = self._find_in_scope({"li"}, frozenset({"ol", "ul"}))
        elif tag in HEADINGS:
            i = self._find_in_scope(HEADINGS)
        elif tag in SPECIAL:
            i = self._find_in_scope({tag})
        else:
            i = None
            for j in range(len(self.stack) - 1, 0, -1):
                t = self.stack[j].tag
                if t == tag:
                    i = j
                    break
                if t in SPECIAL:
                    break
        if i is not None:
            self._pop_until(i)

    def handle_data(self, data):
        if data:
            self.stack[-1].children.append(data)


def parse(html: str) -> Element:
    """Parse a page into a repaired element tree (never raises on malformed markup)."""
    builder = _Builder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def stripped_join(el: Element, sep: str = "") -> str:
    """Text nodes each stripped of Unicode white space, empty ones dropped, joined with ``sep``."""
    return sep.join(s.strip() for s in el.strings() if s.strip())


from tradeloom._shipping import ship_by_value

ship_by_value(__name__)
