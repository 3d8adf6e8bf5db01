"""Parse a web page into text blocks, each linked to its node in the tree of block-level elements.

The parser tolerates malformed HTML, including unclosed elements, unmatched end tags and input truncated mid-tag.
It runs in time linear in the page length for any input.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level elements for text structure and for page layout. All other elements are treated as inline.
TEXT_ELEMENTS = HEADINGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary table tbody tfoot th "
    "thead tr ul".split()
)
LAYOUT_ELEMENTS = frozenset(
    "article aside center dialog div fieldset footer form header main menu nav section td".split()
)

# Elements that have no content, and elements whose content is not rendered as text.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_ELEMENTS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
RAW_TEXT_ELEMENTS = "iframe|noembed|noframes|noscript|script|style|textarea|title"

# Start tag -> (tags it implicitly closes, scope tags). An element stays open if a scope tag is open inside it.
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN = re.compile(
    rf"""(?P<text>(?:[^<]++|<(?![a-z!?/]))++)
    | <!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>{RAW_TEXT_ELEMENTS})(?=[\s>]){_ATTRIBUTES}(?<!/)>(?P<content>.*?)(?:</(?P=raw)(?![a-z])[^>]*+>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
    | <[^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*+:\s*+none|visibility\s*+:\s*+hidden")

# Truncate long numeric references: int() rejects thousands of digits, and eight already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    attributes: dict[str, str]
    parent: Element | None


class Block(NamedTuple):
    """Text between two block-level tags or line breaks. ``prose`` is the same text with link text removed."""

    element: Element
    text: str
    prose: str


class Page:
    """A parsed page. ``elements`` holds block-level elements, parents first; ``blocks`` holds visible text in order."""

    def __init__(self, html: str) -> None:
        self.elements = [Element("body", {}, None)]
        self.blocks: list[Block] = []
        self.title = ""
        # Stack of open tags, each with the block-level element that owns its text, or None if the text is skipped.
        self._open: list[tuple[str, Element | None]] = [("", self.elements[0])]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._holder = self.elements[0]
        self._text: list[str] = []
        self._prose: list[str] = []
        self._in_link = False
        for token in _TOKEN.finditer(html.removeprefix("\N{BYTE ORDER MARK}")):
            text, raw_tag, raw_content, end_slash, tag, attributes = token.groups()
            if text:
                self._read(text)
            elif raw_tag and raw_tag.lower() == "title":
                self.title = self.title or _collapse_whitespace(
                    [_decode_entities(raw_content)]
                )
            elif end_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes.lower())
        self._end_block()

    def _read(self, text: str) -> None:
        if element := self._open[-1][1]:
            self._holder = element
            self._text.append(_decode_entities(text))
            if not self._in_link:
                self._prose.append(self._text[-1])

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in VOID_ELEMENTS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self._end_block()
            return
        attributes = {
            name: "".join(values)
            for name, *values in _ATTRIBUTE.findall(raw_attributes)
        }
        is_block = tag in TEXT_ELEMENTS or tag in LAYOUT_ELEMENTS
        if is_block:
            self._end_block()
            self._end_implied(tag)
        elif tag == "a":
            self._in_link = "href" in attributes
        elif raw_attributes.endswith("/"):
            return
        element = self._open[-1][1]
        if (
            tag in SKIPPED_ELEMENTS
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        ):
            element = None
        elif is_block and element:
            element = Element(tag, attributes, element)
            self.elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append((tag, element))

    def _end(self, tag: str) -> None:
        if tag in TEXT_ELEMENTS or tag in LAYOUT_ELEMENTS:
            self._close_from(
                self._depth(*HEADINGS) if tag in HEADINGS else self._depth(tag)
            )
            self._end_block()
        elif depth := self._depth(tag):
            # An inline end tag must not close a block-level element that was opened inside it.
            if self._open[depth][1] is self._open[-1][1]:
                self._close_from(depth)
        self._in_link &= tag != "a" and bool(self._depths["a"])

    def _end_implied(self, tag: str) -> None:
        for tags_to_close, scope_tags in (
            (("p",), SKIPPED_ELEMENTS),
            IMPLIED_END_TAGS.get(tag, ((), ())),
        ):
            if (depth := self._depth(*tags_to_close)) and depth > self._depth(
                *scope_tags
            ):
                self._close_from(depth)

    def _depth(self, *tags: str) -> int:
        """Return the stack depth of the innermost open tag among ``tags``, or 0 if none is open."""
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            self._depths[self._open.pop()[0]].pop()

    def _end_block(self) -> None:
        if text := _collapse_whitespace(self._text):
            prose = (
                text
                if len(self._prose) == len(self._text)
                else _collapse_whitespace(self._prose)
            )
            self.blocks.append(Block(self._holder, text, prose))
        self._text, self._prose = [], []


def _decode_entities(text: str) -> str:
    return unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _collapse_whitespace(fragments: list[str]) -> str:
    return " ".join("".join(fragments).split())
