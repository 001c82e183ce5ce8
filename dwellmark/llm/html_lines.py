"""Convert the standard library's HTML parser events into text lines with tag counts.

A line is the text between two block boundaries, so the result does not depend on how the page source
is wrapped. No DOM tree is built; each line only references its enclosing elements.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Layout elements that can contain a page's main content.
CONTAINER_TAGS = frozenset(
    "html body main article section div td center form header footer nav aside".split()
)
_BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "p pre blockquote address hr ul ol li dl dt dd table caption thead tbody tfoot tr th "
        "figure figcaption details summary fieldset hgroup menu dialog".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not body text.
_SKIPPED_TAGS = frozenset(
    "script style title template noscript svg canvas iframe object audio video select textarea button".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, ARIA roles and class or id keywords that identify boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation menu menubar banner contentinfo complementary form search dialog alertdialog alert".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead footer copyright "
    "sidebar widget related share social notice cookie cookies consent popup modal newsletter subscribe "
    "ad ads advert adverts advertisement banner promo sponsor sponsored comment comments reply replies".split()
)
# Keywords in modifier classes such as "has-sidebar", which describe an element rather than identify it.
_MODIFIER_KEYWORDS = frozenset("has no with without is tag category".split())
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Character references with thousands of digits exceed Python's integer string conversion limit.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and the range of lines it contains."""

    tag: str
    parent: "Element | None"
    classes: str = ""
    furniture: bool = False
    unread: bool = False
    first_line: int = 0
    end_line: int = 0


@dataclass(slots=True)
class Line:
    """A text block with its tag count since the previous line, link character count and enclosing element."""

    text: str
    tags: int
    link_chars: int
    element: Element


def read_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Parse a page into its lines and block elements, in document order with the root element first."""
    parser = _LineParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("�", html.removeprefix("﻿")))
    parser.close()
    return parser.lines, parser.elements


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("html", None)]
        self._innermost = self.elements[0]
        self._open = Counter()
        self._parts = []
        self._tags = 0
        self._link_chars = 0
        self._in_link = False
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while (
                self._innermost.tag == "p"
                or self._innermost.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close_innermost()
        elif tag == "br":
            # A single <br> is whitespace within a block; two in a row start a new block.
            if self._after_break:
                self._end_line()
            self._parts.append(" ")
            self._after_break = True
        self._tags += 1
        attributes = {name: value or "" for name, value in attrs}
        if tag == "a":
            self._in_link = "href" in attributes
        if tag in _VOID_TAGS or tag in ("html", "body"):
            return
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or bool(attributes)
            and _has_boilerplate_attrs(attributes)
        )
        is_skipped = (
            tag in _SKIPPED_TAGS
            or bool(attributes)
            and _is_hidden(attributes)
            or is_boilerplate
            and tag not in _BLOCK_TAGS
        )
        if tag in _BLOCK_TAGS or is_skipped or self._open[tag]:
            parent = self._innermost
            classes = attributes.get("class", "")
            self._innermost = Element(
                tag,
                parent,
                classes,
                is_boilerplate,
                is_skipped or parent.unread,
                len(self.lines),
            )
            self.elements.append(self._innermost)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        if tag == "a" or tag in ("p", "li", "td"):
            self._in_link = False
        if self._open[tag]:
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._innermost.unread:
            return
        self._parts.append(data)
        self._after_break = self._after_break and data.isspace()
        if self._in_link:
            self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        while self._innermost is not None:
            self._close_innermost()

    def _close_innermost(self) -> str:
        closed, self._innermost = self._innermost, self._innermost.parent
        closed.end_line = len(self.lines)
        self._open[closed.tag] -= 1
        return closed.tag

    def _end_line(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.lines.append(Line(text, self._tags, self._link_chars, self._innermost))
            self._tags = 0
        self._parts, self._link_chars = [], 0


def _has_boilerplate_attrs(attributes: dict[str, str]) -> bool:
    if attributes.get("role") in _BOILERPLATE_ROLES:
        return True
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = [word.lower() for word in _IDENTIFIER_WORD_PATTERN.findall(name)]
        if _MODIFIER_KEYWORDS.isdisjoint(
            words
        ) and not _BOILERPLATE_KEYWORDS.isdisjoint(words):
            return True
    return False


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
