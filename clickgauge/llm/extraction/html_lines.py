"""Extract text lines from an HTML page, dropping elements whose markup identifies them as boilerplate."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from enum import IntEnum
from html import unescape
from typing import NamedTuple

# HTML elements grouped by parsing behaviour.
_RAW_TEXT_TAGS = set("iframe noscript script style textarea title".split())
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_ITEM_TAGS = set("dd dt li td th tr".split())
_PROSE_TAGS = (
    _HEADING_TAGS
    | _ITEM_TAGS
    | set("article blockquote caption figcaption p pre".split())
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    "address aside body br center details dialog div dl fieldset figure footer form header hr html"
    " main menu nav ol section summary table tbody tfoot thead ul".split()
)

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form menu nav select svg template".split()
)
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar"
    " navigation newsletter notice popup promo related share sidebar sponsor sponsored"
    " subscribe".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE) for name in _RAW_TEXT_TAGS
}
# A name such as "has-sidebar" describes a wrapper's layout, not its content.
_LAYOUT_MODIFIER_PATTERN = re.compile(r"\b(?:has|no|with|without)[-_]\S+")
_LONG_CHAR_REF_PATTERN = re.compile(r"(?<=&#)0*([0-9]{8})[0-9]*")


class Line(NamedTuple):
    """A block of text. ``declared`` is true if it comes from a prose element in an article."""

    text: str
    declared: bool


class _Zone(IntEnum):
    FURNITURE = 0
    UNMARKED = 1
    MAIN = 2
    ARTICLE = 3


class _Element(NamedTuple):
    name: str
    zone: _Zone
    in_header: bool
    block_depth: int


def extract_page_lines(html: str | None) -> list[Line]:
    """Return the lines of the most specific content zone: article, main or the whole page.

    Link-only lines outside article prose are treated as navigation and dropped. Malformed markup
    is parsed leniently, in linear time.
    """
    parser = _LineParser()
    for text, closing, name, attributes in _iter_tags(html or ""):
        if text:
            parser.add_text(text)
        if closing:
            parser.close(name)
        elif name:
            parser.open(name, attributes)
    parser.end_line()
    return parser.lines[max(parser.lines)] if parser.lines else []


def _iter_tags(html: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield each tag with its preceding text. Comments have an empty name; raw text is skipped."""
    pos = 0
    while tag := _MARKUP_PATTERN.search(html, pos):
        closing, name, attributes = tag.groups("")
        name = name.lower()
        yield html[pos : tag.start()], closing, name, attributes
        pos = tag.end()
        if name in _RAW_TEXT_TAGS and not closing and not attributes.endswith("/"):
            end_tag = _RAW_TEXT_END_PATTERNS[name].search(html, pos)
            pos = end_tag.start() if end_tag else len(html)
    yield html[pos:], "", "", ""


def _attribute_keywords(attributes: str) -> set[str]:
    """Return the keywords in class, id and role, plus "hidden" if that attribute is present."""
    values = dict(_ATTRIBUTE_PATTERN.findall(attributes.lower()))
    names = " ".join(values.get(key, "") for key in ("class", "id", "role"))
    keywords = set(re.findall("[a-z]+", _LAYOUT_MODIFIER_PATTERN.sub("", names))) - {
        "hidden"
    }
    return keywords | ({"hidden"} & values.keys())


class _LineParser:
    """Parser that tracks the stack of open elements and collects text lines by zone."""

    def __init__(self):
        self.lines: dict[_Zone, list[Line]] = defaultdict(list)
        self._stack = [_Element("", _Zone.UNMARKED, False, 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._only_links = True

    def add_text(self, text: str) -> None:
        top = self._stack[-1]
        # Inside a header, keep only headings in the main or article zone.
        is_headline = top.zone >= _Zone.MAIN and self._block().name in _HEADING_TAGS
        if top.zone != _Zone.FURNITURE and (is_headline or not top.in_header):
            self._parts.append(
                unescape(
                    _LONG_CHAR_REF_PATTERN.sub(r"\1", text) if "&#" in text else text
                )
            )
            self._only_links &= bool(self._depths["a"]) or text.isspace()

    def open(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self.end_line()
            self._pop("p")
            if name in _ITEM_TAGS and self._block().name == name:
                self._pop(name)
        if name in _VOID_TAGS or (
            name not in _BLOCK_TAGS and attributes.endswith(('"/', "'/", " /"))
        ):
            return
        parent, depth = self._stack[-1], len(self._stack)
        keywords = (
            _attribute_keywords(attributes)
            if attributes and name not in ("html", "body")
            else set()
        )
        zone = parent.zone
        if name == "main":
            zone = max(zone, _Zone.MAIN)
        elif (
            name in _BOILERPLATE_TAGS
            or "hidden" in keywords
            or keywords & _BOILERPLATE_KEYWORDS
        ):
            zone = _Zone.FURNITURE
        elif name == "article" and zone != _Zone.FURNITURE:
            zone = _Zone.ARTICLE
        in_header = parent.in_header or name == "header" or "header" in keywords
        block_depth = depth if name in _BLOCK_TAGS else parent.block_depth
        self._stack.append(_Element(name, zone, in_header, block_depth))
        self._depths[name].append(depth)

    def close(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self.end_line()
            self._pop(name)
        elif self._depths[name] and (
            name in _BOILERPLATE_TAGS
            or self._depths[name][-1] > self._stack[-1].block_depth
        ):
            self._pop(name)

    def end_line(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            block = self._block()
            is_article_prose = block.zone == _Zone.ARTICLE and block.name in _PROSE_TAGS
            if is_article_prose or not self._only_links:
                self.lines[block.zone].append(Line(text, is_article_prose))
        self._parts, self._only_links = [], True

    def _block(self) -> _Element:
        return self._stack[self._stack[-1].block_depth]

    def _pop(self, name: str) -> None:
        """Close the innermost open element with this name, along with its open descendants."""
        if self._depths[name]:
            depth = self._depths[name][-1]
            while len(self._stack) > depth:
                self._depths[self._stack.pop().name].pop()
