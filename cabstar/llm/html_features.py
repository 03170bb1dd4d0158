"""Extract features for each leaf block of a page from its ancestors, position and text."""

import re
from bisect import bisect
from collections import Counter
from typing import NamedTuple

from cabstar.llm.html_blocks import Block, Element

# Tags whose semantics apply to all of their descendants.
_SEMANTIC_TAGS = frozenset(
    "article aside blockquote dialog figure footer form h1 header li main menu nav table".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())

# Keywords commonly used in class, id and role attributes for each page section.
_SECTION_KEYWORDS = {
    "article": "article articlebody entry post story prose",
    "content": "content main body text",
    "header": "header masthead top topbar head logo brand",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toc tabs",
    "footer": "footer foot contentinfo copyright legal colophon bottom",
    "sidebar": "sidebar side aside widget widgets rail complementary related recommended popular "
    "trending teaser more",
    "notice": "cookie cookies consent gdpr notice alert banner popup modal dialog overlay "
    "disclaimer paywall hidden",
    "advert": "ad ads adv advert adverts advertisement advertising adsense adslot sponsor "
    "sponsored promo promotion",
    "form": "form search login signup subscribe subscription newsletter",
    "comments": "comment comments reply replies respond responses discussion thread feedback",
    "extras": "share sharing social tags byline meta author toolbar",
}
_SECTION_BY_KEYWORD = {
    keyword: section
    for section, keywords in _SECTION_KEYWORDS.items()
    for keyword in keywords.split()
}
_BOILERPLATE_MARKERS = _BOILERPLATE_TAGS | _SECTION_KEYWORDS.keys() - {
    "article",
    "content",
    "header",
}
_LANDMARKS = _BOILERPLATE_MARKERS | {"article", "content", "header", "main"}
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_BOILERPLATE_PHRASE = re.compile(
    r"©|cookie|rights reserved|privacy|subscribe|newsletter|sign (?:in|up)|log in|advertis|sponsor"
    r"|comment|reply|share|related|read more|wrote:|says:"
)
_BOILERPLATE_PHRASE_CHARS = 200
_LENGTH_BINS = (10, 25, 50, 100, 200, 400, 1000)
_SHARE_BINS = (0.02, 0.1, 0.3, 0.6, 0.9)
_LINK_DENSITY_BINS = (0.01, 0.35, 0.8)

# Weight applied to text in boilerplate sections when locating the article.
_BOILERPLATE_WEIGHT = 0.05

# Paragraph-level tags, which are skipped when looking for a block's enclosing container.
_PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd pre blockquote figure figcaption".split()
)


class _Ancestry(NamedTuple):
    features: frozenset[str] = frozenset()
    nearest: str = "none"
    zone: str = "open"

    def below(self, markers: set[str]) -> "_Ancestry":
        if not markers:
            return self
        # A nested <article> is a comment or a teaser for another article.
        if (
            "article_tag" in markers
            and "in:article_tag" in self.features
            and "story" not in markers
        ):
            markers = markers | {"comments"}
        nearest = min(
            markers & _BOILERPLATE_MARKERS or markers & _LANDMARKS, default=self.nearest
        )
        if markers & _BOILERPLATE_MARKERS or self.zone == "furniture":
            zone = "furniture"
        else:
            zone = "article" if "article" in markers else self.zone
        return _Ancestry(
            self.features | {f"in:{marker}" for marker in markers}, nearest, zone
        )


def block_features(blocks: list[Block], elements: list[Element]) -> list[list[str]]:
    """Return the names of the active features for each block."""
    if not blocks:
        return []
    outline = _Outline(blocks, elements)
    containers = outline.homes
    headline_index = outline.headline()
    ancestries = outline.ancestries(outline.marks_around(outline.story(headline_index)))
    total_prose = sum(outline.prose_in.values()) or 1

    def featurize_block(index: int, block: Block) -> list[str]:
        ancestry = ancestries[block.owner]
        container = containers[index]
        share_bin = bisect(_SHARE_BINS, outline.prose_in[container] / total_prose)
        position = (
            "in"
            if container is outline.fullest
            else _relative_position(index, outline.body_start)
        )
        in_story = "in:story" in ancestry.features
        return [
            *ancestry.features,
            f"nearest:{ancestry.nearest}",
            f"zone:{ancestry.zone}:{in_story}:{position}",
            f"tag:{block.owner.box.tag}",
            f"container:{container.tag}:{in_story}",
            f"share:{share_bin}:{position}",
            f"own_share:{bisect(_SHARE_BINS, len(block.text) / total_prose)}:{position}",
            f"continues:{index > 0 and containers[index - 1] is container}",
            f"headline:{_relative_position(index, headline_index)}:{in_story}:{position}",
            *_text_features(block, ancestry.zone),
        ]

    return [featurize_block(index, block) for index, block in enumerate(blocks)]


def _relative_position(index: int, reference_index: int | None) -> str:
    if reference_index is None:
        return "none"
    return (
        "before"
        if index < reference_index
        else "after" if index > reference_index else "at"
    )


def _text_features(block: Block, zone: str) -> tuple[str, ...]:
    """Return the length, punctuation, link density and boilerplate phrase features of a block.

    The last two are crossed with `zone` because they are weaker signals inside article markup.
    """
    text = block.text
    is_boilerplate = len(text) <= _BOILERPLATE_PHRASE_CHARS and bool(
        _BOILERPLATE_PHRASE.search(text.lower())
    )
    return (
        f"length:{bisect(_LENGTH_BINS, len(text))}",
        f"sentence:{text[-1] in '.!?。'}",
        f"links:{bisect(_LINK_DENSITY_BINS, block.link_share)}:{zone}",
        f"stock:{is_boilerplate}:{zone}",
    )


class _Outline:
    """The distribution of text across a page's elements. `homes` holds each block's container."""

    def __init__(self, blocks: list[Block], elements: list[Element]):
        self.blocks, (self.root, *self.inner) = blocks, elements
        self.marks = {element: _element_markers(element) for element in elements}
        self.as_named = self.ancestries(self.marks)
        self.blocks_below = Counter(block.owner for block in blocks)
        for element in reversed(self.inner):
            self.blocks_below[element.parent] += self.blocks_below[element]

        containers = self._containers()
        self.homes = [containers[block.owner] for block in blocks]
        self.prose_in = Counter()
        for container, block in zip(self.homes, blocks):
            weight = (
                _BOILERPLATE_WEIGHT
                if self.as_named[block.owner].zone == "furniture"
                else 1
            )
            self.prose_in[container] += (
                weight * len(block.text) * (1 - block.link_share)
            )
        self.fullest = max(self.prose_in, key=self.prose_in.get)
        self.body_start = self.homes.index(self.fullest)

    def ancestries(self, markers: dict[Element, set[str]]) -> dict[Element, _Ancestry]:
        """Propagate markers down the element tree. Most elements reuse their parent's ancestry."""
        ancestries = {self.root: _Ancestry()}
        for element in self.inner:
            ancestries[element] = ancestries[element.parent].below(markers[element])
        return ancestries

    def headline(self) -> int | None:
        """Return the block index of the headline, if any.

        Prefers the last top-level heading at or before `body_start`, falling back to the first.
        """
        start = self.body_start
        for tag, end in (("h1", len(self.blocks)), ("h2", start + 1)):
            headings = (
                index for index in range(end) if self.blocks[index].owner.box.tag == tag
            )
            if candidates := [
                index for index in headings if not self._names_the_site(index)
            ]:
                return candidates[max(bisect(candidates, start) - 1, 0)]
        return None

    def story(self, headline_index: int | None) -> Element | None:
        """Find the article root: the innermost non-header element with the headline and more text."""
        if headline_index is None:
            return (
                None
                if self.as_named[self.fullest].nearest in _BOILERPLATE_MARKERS
                else self.fullest
            )
        element = self.blocks[headline_index].owner
        while element.parent and element.tag != "article":
            if self.blocks_below[element] > 1 and "header" not in self.marks[element]:
                break
            element = element.parent
        return element

    def marks_around(self, article_root: Element | None) -> dict[Element, set[str]]:
        """Return markers with the article root tagged and its wrappers' boilerplate markers removed.

        A wrapper around the whole article may be a form, or be named after an adjacent sidebar.
        """
        markers, element = dict(self.marks), article_root
        while element:
            if element is not article_root or markers[element] & {"article", "content"}:
                markers[element] = markers[element] - _BOILERPLATE_MARKERS
            element = element.parent
        if article_root:
            spans_page = self.blocks_below[article_root] == len(self.blocks)
            markers[article_root] = markers[article_root] | {
                "flat_page" if spans_page else "story"
            }
        return markers

    def _containers(self) -> dict[Element, Element]:
        """Map each element to its nearest ancestor-or-self that groups paragraphs."""
        sibling_counts = Counter(
            (element.parent, element.names) for element in self.inner if element.names
        )
        containers = {self.root: self.root}
        for element in self.inner:
            is_paragraph = element.tag in _PARAGRAPH_TAGS or (
                element.tag == "div"
                and self.blocks_below[element] == 1
                and sibling_counts[element.parent, element.names] != 1
            )
            is_container = element.box is element and not is_paragraph
            containers[element] = (
                element if is_container else containers[element.parent]
            )
        return containers

    def _names_the_site(self, index: int) -> bool:
        heading, *next_blocks = self.blocks[index : index + 3]
        ancestry = self.as_named[heading.owner]
        if ancestry.features & {"in:article", "in:main", "in:content"}:
            return False
        return ancestry.nearest == "header" or all(
            block.link_share > 0.5 for block in next_blocks
        )


def _element_markers(element: Element) -> set[str]:
    markers = {element.tag} & _SEMANTIC_TAGS
    if element.tag == "article":
        markers.add("article_tag")
    if element.names and element.tag not in ("html", "body"):
        markers.update(
            _SECTION_BY_KEYWORD.get(name.lower())
            for name in _NAME.findall(element.names)
        )
        markers.discard(None)
    return markers
