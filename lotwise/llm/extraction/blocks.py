"""Parse HTML, including malformed markup, into a sequence of leaf text blocks."""

import re
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# HTML tags grouped by their effect on text segmentation.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q "
    "rb rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset("area base col embed hr input link meta param track".split())
_NON_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\s*>|\Z", re.IGNORECASE)
    for tag in "iframe noscript script style svg template textarea title".split()
}
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "option": {"option"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# An unterminated comment or tag matches to the end of the page, so no text is scanned twice.
_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element with its raw attribute string."""

    tag: str
    attributes: str
    parent: "Element | None"


class Block(NamedTuple):
    """Whitespace-normalised text with its enclosing element and link character count."""

    text: str
    element: Element
    link_chars: int


@dataclass
class Page:
    """A parsed page: elements with parents before children, and blocks in document order."""

    elements: list[Element] = field(default_factory=lambda: [Element("", "", None)])
    blocks: list[Block] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Split HTML into text blocks at block-level tags, skipping scripts, styles and comments."""
    page = Page()
    current, open_tags = page.elements[0], {}
    fragments = []
    link_chars = 0
    in_link = False
    position = 0
    while True:
        markup = _MARKUP.search(html, position)
        if text := html[position : markup.start() if markup else None]:
            fragments.append(unescape(text))
            link_chars += in_link * len(fragments[-1].strip())
        closing_slash, tag, attributes = (
            markup.groups("") if markup else ("/", "html", "")
        )
        position = markup.end() if markup else None
        tag = tag.lower()
        if not tag or tag in _INLINE_TAGS:
            in_link = not closing_slash if tag == "a" else in_link
            continue
        if tag == "br":
            fragments.append(" ")
            continue
        if tag in _NON_TEXT_END_PATTERNS:
            if not closing_slash and not (tag == "svg" and attributes.endswith("/")):
                position = _NON_TEXT_END_PATTERNS[tag].search(html, position).end()
            continue

        if fragments and (words := "".join(fragments).split()):
            page.blocks.append(Block(" ".join(words), current, link_chars))
        if not markup:
            return page
        fragments, link_chars = [], 0
        if closing_slash:
            in_link, depth = False, open_tags.get(tag, 0)
            while depth and open_tags[tag] == depth:
                open_tags[current.tag] -= 1
                current = current.parent
        elif tag not in _VOID_TAGS:
            while current.tag in ("p", "head") or current.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                open_tags[current.tag] -= 1
                current = current.parent
            current = Element(tag, attributes, current)
            open_tags[tag] = open_tags.get(tag, 0) + 1
            page.elements.append(current)
