"""Lenient parsing of possibly malformed HTML into an element tree and its leaf text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that delimit a text block. Custom elements, whose names contain a hyphen, also do.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements without content, and elements whose content is not readable page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noframes noscript object script select style svg template
    textarea title video""".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# int() raises on strings with thousands of digits, and no valid code point is this long.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Element:
    """A DOM node.

    ``names`` concatenates its class, id and role. ``holder`` is the nearest block-level element,
    which may be the node itself.
    """

    __slots__ = ("holder", "names", "number", "parent", "tag", "unseen")

    def __init__(
        self, tag: str, attributes: dict, parent: Element | None, number: int
    ) -> None:
        self.tag = tag
        self.parent = parent
        self.number = number
        self.holder = self if parent is None or _is_block(tag) else parent.holder
        self.unseen = tag in _NON_TEXT_TAGS or (parent is not None and parent.unseen)
        self.names = ""
        if attributes and tag not in ("html", "body"):
            self.names = " ".join(
                filter(None, map(attributes.get, ("class", "id", "role")))
            )
            style = attributes.get("style")
            self.unseen |= "hidden" in attributes or bool(
                style and _HIDDEN_STYLE_PATTERN.search(style)
            )


@dataclass
class Block:
    """A run of inline text and the innermost element known to contain all of it."""

    text: str
    element: Element
    link_chars: int

    @property
    def tag(self) -> str:
        return self.element.holder.tag

    @property
    def prose_chars(self) -> int:
        return len(self.text) - self.link_chars


@dataclass
class Page:
    """Elements and blocks in document order. The first element is a synthetic root."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse HTML, decoding character references and collapsing whitespace within each block.

    A single ``<br>`` counts as whitespace; two in a row end the block. A tag or comment truncated
    by the end of the input is dropped.
    """
    parser = _PageParser()
    # The newline flushes trailing text. Closing the parser would emit truncated markup as text.
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("�", html) + "\n")
    parser.end_block()
    return parser.page


def _is_block(tag: str) -> bool:
    return tag in BLOCK_TAGS or "-" in tag


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._current = Element("html", {}, None, 0)
        self.page = Page([self._current], [])
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._parts: list[str] = []
        self._owner: Element | None = None
        self._link_chars = 0
        self._in_link = self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and not self._current.unseen:
            if self._after_break:
                self.end_block()
            self._parts.append(" ")
            self._after_break = True
        elif _is_block(tag) and (
            self._current.holder.unseen or not self._current.unseen
        ):
            self.end_block()
            tags_to_close = _IMPLICITLY_CLOSED_BY.get(tag, ())
            while (
                block_element := self._current.holder
            ).tag == "p" or block_element.tag in tags_to_close:
                self._close(block_element)
        if tag not in _VOID_TAGS:
            attributes = dict(attrs)
            elements = self.page.elements
            self._current = Element(tag, attributes, self._current, len(elements))
            elements.append(self._current)
            self._open[tag].append(self._current)
            self._in_link |= tag == "a" and "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        is_block = _is_block(tag)
        if is_block and not self._current.unseen:
            self.end_block()
        self._in_link &= tag != "a"
        if self._open[tag]:
            element = self._open[tag][-1]
            # A misnested inline end tag must not close the blocks that were opened inside it.
            if is_block or element.unseen or element.holder is self._current.holder:
                self._close(element)

    def handle_data(self, data: str) -> None:
        if self._current.unseen:
            return
        self._parts.append(data)
        if visible_chars := len(data.strip()):
            same_owner = self._owner is None or self._owner is self._current
            self._owner = self._current if same_owner else self._current.holder
            self._link_chars += visible_chars * self._in_link
            self._after_break = False

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown section names."""
        return self.parse_bogus_comment(i, report)

    def updatepos(self, i: int, j: int) -> int:
        """Skip line number tracking, which is unused and takes a significant share of parse time."""
        return j

    def end_block(self) -> None:
        if self._owner is not None:
            text = " ".join("".join(self._parts).split())
            self.page.blocks.append(
                Block(text, self._owner, min(self._link_chars, len(text)))
            )
        self._parts, self._owner, self._link_chars = [], None, 0

    def _close(self, element: Element) -> None:
        while self._current is not element.parent:
            self._in_link &= self._current.tag != "a"
            self._open[self._current.tag].pop()
            self._current = self._current.parent
