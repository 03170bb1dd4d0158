"""Split an HTML page into leaf blocks: runs of text uninterrupted by block-level tags.

The parser makes one pass over the tags and maintains a stack of open elements. As in a browser, a
block-level tag closes an open paragraph, a list item or cell closes the previous one, and
unmatched end tags are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

# Inline elements, void elements, and elements whose content is skipped because it is not prose.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark math "
    "mi mn mo nobr picture q rb rp rt ruby s samp small source span strike strong sub sup time tt "
    "u var wbr input link meta".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Every alternative also accepts the end of input as a terminator, which avoids backtracking.
_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (script|style|title|textarea)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | [!?/][^>]*(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAMING_ATTRIBUTES = frozenset(("class", "id", "role", "itemprop"))

# Truncate numeric references to eight digits: that is already outside the Unicode range, and
# Python raises an error when parsing an integer with thousands of digits.
_NUMERIC_CHAR_REF = re.compile("&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False, repr=False)
class Element:
    """A parsed HTML element.

    `names` holds its class, id, role and itemprop values. `box` is the element itself if it is
    block-level, otherwise its nearest block-level ancestor.
    """

    tag: str
    parent: Element | None = None
    box: Element | None = None
    names: str = ""
    is_link: bool = False
    is_unseen: bool = False
    is_open: bool = True


@dataclass(slots=True)
class Block:
    """A leaf text block. `owner` is the innermost element that contains all of its text."""

    text: str
    owner: Element
    link_share: float


def parse_leaf_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return the non-empty blocks in document order, and all elements, parents before children."""
    parser, offset = _PageParser(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > offset:
            parser.add_text(html[offset : match.start()])
        offset = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(html[offset:])
    parser.end_block()
    return parser.blocks, parser.elements


class _PageParser:
    def __init__(self):
        self.top = self.owner = Element("page")
        self.top.box = self.top
        self.elements, self.blocks = [self.top], []
        self.open_by_tag = defaultdict(list)
        self.parts, self.link_chars = [], 0

    def add_text(self, text: str) -> None:
        if self.top.is_unseen:
            return
        text = unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text) if "&#" in text else text)
        if text and not text.isspace():
            if not self.parts:
                self.owner = self.top
            while not self.owner.is_open:
                self.owner = self.owner.parent
            self.link_chars += len(text.strip()) * self.top.is_link
        elif not self.parts:
            return
        self.parts.append(text)

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            self.blocks.append(
                Block(text, self.owner, min(1.0, self.link_chars / len(text)))
            )
            self.parts, self.link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        is_inline = (
            tag in _INLINE_TAGS
            or tag in _SKIPPED_TAGS
            or self.top.is_unseen
            and tag not in _IMPLIED_END_TAGS
        )
        if not is_inline:
            self.end_block()
            while self.top.box.tag == "p" or self.top.box.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close_through(self.top.box)
        if tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS or attributes.endswith("/") and tag != "a":
            return
        parent = self.top
        element = Element(tag, parent, parent.box, "", parent.is_link or tag == "a")
        element.is_unseen = parent.is_unseen or tag in _SKIPPED_TAGS
        if not is_inline:
            element.box = element
        for name, value in _ATTRIBUTE.findall(attributes):
            if name.lower() in _NAMING_ATTRIBUTES:
                element.names += f" {value}"
            elif (
                name == "hidden"
                or name == "style"
                and "display:none" in value.replace(" ", "")
            ):
                element.names += " hidden"
        self.top = element
        self.elements.append(element)
        self.open_by_tag[tag].append(element)

    def close(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and not self.top.is_unseen:
            self.end_block()
        if open_elements := self.open_by_tag.get(tag):
            # An inline end tag must not close a block-level element opened inside it.
            if tag not in _INLINE_TAGS or open_elements[-1].box is self.top.box:
                self._close_through(open_elements[-1])

    def _close_through(self, element: Element) -> None:
        while element.is_open:
            self.top.is_open = False
            self.open_by_tag[self.top.tag].pop()
            self.top = self.top.parent
