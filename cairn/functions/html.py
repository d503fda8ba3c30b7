"""Text of the first element matching simple CSS selectors, from raw HTML.

This is the per-page helper that the extraction jobs run inside
``mapInPandas``; it only uses the standard library so executors need nothing
extra. One pass over a page serves every selector.

The document is read the way an HTML5 browser builds it, for the parts that
decide which text belongs to which element:

- entities are decoded (also inside ``title`` and ``textarea``, whose content
  is text, not markup);
- comments and the contents of ``script`` and ``style`` carry no text; other
  raw-text elements (``noscript``, ``xmp`` ...) keep their content as text;
- void elements (``br``, ``img`` ...) never contain anything;
- tags that the standard leaves open are closed implicitly: a block element
  closes an open ``p``, a new ``li`` closes the previous one, a new ``a``
  closes an open ``a``, a new cell, row or section of a table closes the
  previous one, and an end tag closes every element opened after its match;
- an end tag with no open element of that name is ignored, and so is one of an
  inline element while a block inside that element is open;
- a link or other formatting element that ends while a block inside it is open
  ended where that block starts;
- what is inside ``template`` is no part of the page;
- a comment also ends at ``--!>``, and ``<!-->`` is a whole one.

Selectors are a compound of an optional tag name, ``#id`` and ``.class`` parts,
joined by spaces for "inside": ``title``, ``article h1``, ``div.ad``,
``span.a-price span``, ``#productTitle``. The text of an element is all text
inside it, with Unicode white space removed at both ends.
"""

from __future__ import annotations

import html
import re
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input keygen link meta param source track wbr".split())
# Elements whose content is raw text, not markup.
RAW_TEXT = frozenset("script style xmp iframe noembed noframes noscript".split())
# Raw-text elements whose content is not text of the page.
HIDDEN_TEXT = frozenset("script style".split())
ESCAPABLE_RAW_TEXT = frozenset("title textarea".split())
# Start tags that close an open p element.
CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section summary table ul li dd dt "
    "plaintext listing".split())
# Elements that the end tag of an inline element does not reach beyond.
BLOCKS = CLOSES_P | frozenset(
    "applet body button caption head html marquee object select tbody td template tfoot th thead tr".split())
# Elements that no end tag reaches beyond, except those of a table and its parts.
SCOPES = frozenset("applet caption html marquee object table td template th".split())
TABLE = frozenset({"table"})
# Elements that end at their end tag even if a block inside them stays open.
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
CELLS = ("caption", "td", "th")
ROWS = ("tr", *CELLS)
SECTIONS = ("colgroup", "tbody", "tfoot", "thead", *ROWS)
# What the start of each part of a table closes.
TABLE_PARTS = {part: CELLS for part in CELLS} | {"tr": ROWS} | {part: SECTIONS for part in SECTIONS[:4]}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_COMMENT = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))", re.DOTALL)
_SIMPLE = re.compile(r"([A-Za-z][A-Za-z0-9-]*)|#([^.#\s]+)|\.([^.#\s]+)")


class Compound:
    """One simple selector: tag name, id and classes, each optional."""

    __slots__ = ("tag", "id", "classes")

    def __init__(self, text: str):
        self.tag: str | None = None
        self.id: str | None = None
        self.classes: list[str] = []
        pos = 0
        while pos < len(text):
            m = _SIMPLE.match(text, pos)
            if m is None:
                raise ValueError(f"unsupported selector part {text!r}")
            if m.group(1):
                self.tag = m.group(1).lower()
            elif m.group(2):
                self.id = m.group(2)
            else:
                self.classes.append(m.group(3))
            pos = m.end()

    def matches(self, tag: str, attrs: dict[str, str]) -> bool:
        if self.tag is not None and tag != self.tag:
            return False
        if self.id is not None and attrs.get("id") != self.id:
            return False
        if self.classes:
            have = set(attrs.get("class", "").split())
            if not all(c in have for c in self.classes):
                return False
        return True


def parse_selector(selector: str) -> list[Compound]:
    """Split a descendant selector into its compounds, outermost first."""
    parts = selector.split()
    if not parts:
        raise ValueError("empty selector")
    return [Compound(p) for p in parts]


class _Element:
    __slots__ = ("tag", "attrs", "captures", "before")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.captures: list[int] = []
        self.before: list[int] = []  # pieces of text that each selector had found when a block started


class _FirstMatches(HTMLParser):
    # Newer versions of the parser would decode the entities of these elements; ``handle_data`` does.
    RCDATA_CONTENT_ELEMENTS = ()

    def __init__(self, selectors: list[list[Compound]]):
        super().__init__(convert_charrefs=True)
        self.selectors = selectors
        self.found: list[list[str] | None] = [None] * len(selectors)
        self.stack: list[_Element] = []
        self.open_captures: list[_Element] = []
        self.raw_tag: str | None = None

    def _matches(self, sel: list[Compound], tag: str, attrs: dict[str, str]) -> bool:
        if not sel[-1].matches(tag, attrs):
            return False
        i = len(sel) - 2
        for anc in reversed(self.stack[:-1]):
            if i < 0:
                break
            if sel[i].matches(anc.tag, anc.attrs):
                i -= 1
        return i < 0

    def _in_template(self, above: int = 0) -> bool:
        return any(el.tag == "template" for el in self.stack[:len(self.stack) - above])

    def _pop_to(self, index: int) -> None:
        while len(self.stack) > index:
            el = self.stack.pop()
            if el.captures:
                self.open_captures.remove(el)

    def _end_before(self, index: int, block: _Element) -> None:
        el = self.stack.pop(index)
        if el.captures:
            self.open_captures.remove(el)
        for i in el.captures:
            del self.found[i][block.before[i]:]

    def _close_if_open(self, tag: str, stop: frozenset[str] = frozenset()) -> None:
        for i in range(len(self.stack) - 1, -1, -1):
            t = self.stack[i].tag
            if t == tag:
                self._pop_to(i)
                return
            if t in stop:
                return

    def handle_starttag(self, tag, attrs):
        tag = tag.lower()
        if tag in CLOSES_P:
            self._close_if_open("p", frozenset({"button", "table", "td", "th", "html"}))
        if tag == "li":
            self._close_if_open("li", frozenset({"ul", "ol"}))
        if tag in ("dd", "dt"):
            self._close_if_open("dd", frozenset({"dl"}))
            self._close_if_open("dt", frozenset({"dl"}))
        for part in TABLE_PARTS.get(tag, ()):
            self._close_if_open(part, TABLE)
        if tag == "a":
            self.handle_endtag("a")
        if tag in HEADINGS and self.stack and self.stack[-1].tag in HEADINGS:
            self._pop_to(len(self.stack) - 1)
        if tag == "option":
            self._close_if_open("option", frozenset({"select"}))
        attr_map: dict[str, str] = {}
        for k, v in attrs:
            if k not in attr_map:
                attr_map[k.lower()] = v if v is not None else ""
        el = _Element(tag, attr_map)
        self.stack.append(el)
        if tag in BLOCKS and self.open_captures:
            el.before = [len(parts or ()) for parts in self.found]
        for i, sel in enumerate(self.selectors):
            if self.found[i] is None and self._matches(sel, tag, attr_map) and not self._in_template(above=1):
                self.found[i] = []
                el.captures.append(i)
        if el.captures:
            self.open_captures.append(el)
        if tag in VOID:
            self._pop_to(len(self.stack) - 1)
        elif tag in RAW_TEXT or tag in ESCAPABLE_RAW_TEXT:
            self.raw_tag = tag
            self.set_cdata_mode(tag)

    def handle_startendtag(self, tag, attrs):
        # A self-closing slash on a non-void element is ignored by HTML5 parsing.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        tag = tag.lower()
        if self.raw_tag == tag:
            self.raw_tag = None
        # What follows the end of the body still belongs to it.
        if tag in VOID or tag in ("body", "html"):
            return
        same = HEADINGS if tag in HEADINGS else {tag}
        if tag in TABLE_PARTS or tag in TABLE:
            edges = TABLE
        else:
            edges = SCOPES if tag in BLOCKS or tag in FORMATTING else BLOCKS
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag in same:
                block = next((el for el in self.stack[i + 1:] if el.tag in BLOCKS), None)
                if tag in FORMATTING and block:
                    self._end_before(i, block)
                else:
                    self._pop_to(i)
                return
            if self.stack[i].tag in edges:
                return

    def parse_comment(self, i, report=1):
        return _COMMENT.match(self.rawdata, i).end()

    def close(self):
        # An element of raw text that is never closed holds the rest of the page.
        if self.cdata_elem:
            self.handle_data(self.rawdata)
            self.rawdata = ""
        super().close()

    def handle_data(self, data):
        if self.raw_tag in HIDDEN_TEXT or not self.open_captures or self._in_template():
            return
        if self.raw_tag in ESCAPABLE_RAW_TEXT:
            data = html.unescape(data)
        for el in self.open_captures:
            for i in el.captures:
                self.found[i].append(data)


def first_texts(page: str | None, selectors: list[list[Compound]]) -> list[str | None]:
    """Stripped text of the first element matching each selector, or None."""
    if page is None:
        return [None] * len(selectors)
    parser = _FirstMatches(selectors)
    parser.feed(page)
    parser.close()
    return [None if parts is None else "".join(parts).strip() for parts in parser.found]
