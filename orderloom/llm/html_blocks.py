"""Parse HTML, including malformed markup, into leaf text blocks."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Element names from the HTML standard: inline elements, void elements, raw-text or non-rendered
# elements, and elements that are implicitly closed by a subsequent start tag.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q "
    "rb rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    "iframe noembed noframes noscript script style template textarea title".split()
)
CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
    "head": {"body"},
}

# Matches a comment, declaration or tag. Unterminated markup matches to the end of the input, so
# malformed HTML cannot cause repeated rescanning.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-z]))[^>]*+>?"""
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Very long numeric character references can exceed Python's integer string conversion limit.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_MARKER_ATTRIBUTES = frozenset(["class", "id", "role", "itemprop", "aria-label"])
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*>?|\Z", re.IGNORECASE)
    for name in NON_RENDERED_TAGS
}


class Block(NamedTuple):
    """Text between block-level tags, with its enclosing element index and link density."""

    text: str
    element: int
    link_share: float


class Page(NamedTuple):
    """Text blocks in document order and the tree of block-level elements, rooted at index 0.

    ``marks`` holds each element's tag and the tokens from attributes such as class, id and role.
    """

    blocks: list[Block]
    parents: list[int]
    marks: list[list[str]]


def parse_page(html: str) -> Page:
    """Parse HTML into text blocks, decoding character references and normalizing whitespace.

    A single ``<br>`` is treated as whitespace; two consecutive ones end the block.
    """
    parser, position = _BlockParser(), 0
    while tag_match := _MARKUP.search(html, position):
        if tag_match.start() > position:
            parser.add_text(html[position : tag_match.start()])
        position = tag_match.end()
        closing_slash, tag, attributes = tag_match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing_slash:
            parser.close(tag)
        elif tag not in NON_RENDERED_TAGS:
            parser.open(tag, attributes)
        elif not attributes.endswith("/"):
            position = _END_TAG_PATTERNS[tag].search(html, position).end()
    parser.add_text(html[position:])
    parser.end_block()
    return parser.page


class _BlockParser:
    def __init__(self) -> None:
        self.page = Page([], [0], [[]])
        self._stack = [("", 0)]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._in_link = self._after_break = False

    def add_text(self, raw_text: str) -> None:
        text = (
            unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self._parts.append(text)
        self._link_chars += len(text.strip()) if self._in_link else 0
        self._after_break = self._after_break and text.isspace()

    def open(self, tag: str, attributes: str) -> None:
        if tag in INLINE_TAGS:
            self._in_link = self._in_link or tag == "a"
        elif tag == "br" and not self._after_break:
            self._parts.append(" ")
            self._after_break = True
        else:
            self.end_block()
            while _is_closed_by(self._stack[-1][0], tag):
                self._n_open[self._stack.pop()[0]] -= 1
            if tag not in VOID_TAGS:
                self.page.parents.append(self._stack[-1][1])
                self.page.marks.append(
                    [f"<{tag}>", *_extract_attribute_markers(attributes)]
                )
                self._stack.append((tag, len(self.page.marks) - 1))
                self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in INLINE_TAGS:
            self._in_link = self._in_link and tag != "a"
            return
        self.end_block()
        self._in_link = False
        remaining_open = self._n_open[tag] - 1
        while self._n_open[tag] > max(remaining_open, 0):
            self._n_open[self._stack.pop()[0]] -= 1

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_density = min(1, self._link_chars / len(text))
            self.page.blocks.append(Block(text, self._stack[-1][1], link_density))
        self._parts, self._link_chars, self._after_break = [], 0, False


def _is_closed_by(current_tag: str, next_tag: str) -> bool:
    return (
        next_tag != "br"
        if current_tag == "p"
        else next_tag in CLOSED_BY.get(current_tag, ())
    )


def _extract_attribute_markers(attributes: str) -> list[str]:
    markers = []
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in _MARKER_ATTRIBUTES:
            markers += [token.lower() for token in _NAME_PART.findall(value)]
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value):
            markers.append("hidden")
    return markers
