"""Model features derived from a block's ancestors, text and position on the page."""

import re
from collections import Counter

from lotwise.llm.extraction.blocks import Element, Page

# Ancestor tags that indicate the role of their content.
_SEMANTIC_TAGS = frozenset(
    "address article aside blockquote button dialog figure footer form header main menu nav ol "
    "section select table ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "address aside button dialog footer form menu nav select".split()
)
# Common keywords in class, id and role attributes.
_BOILERPLATE_NAMES = re.compile(
    r"\b(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|nav\w*|\w*menu\w*|breadcrumbs?|"
    r"pagination|pager|\w*bar|side|widgets?|related|recommend\w*|share|sharing|social|foot|footer|"
    r"masthead|copyright|legal|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|"
    r"signup|login|search|comments?|reply|replies|respond|responses|discussion|disqus|byline|"
    r"complementary|contentinfo|dialog)\b"
)
_HEADER_NAMES = re.compile(r"\b(?:head|header|hdr|top|logo|brand)\b")
_CONTENT_NAMES = re.compile(
    r"\b(?:article|body|content|entry|main|post|prose|story|text)\b"
)
_NAME_ATTRIBUTES = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_SEPARATORS = re.compile(r"[_\d]|(?<=[a-z])(?=[A-Z])")
_HIDDEN = re.compile(r"""display:\s*none|aria-hidden=["']?true|\shidden(?:=|\s*$)""")
# If a page has one of these landmarks, blocks outside it get a negated feature.
_LANDMARKS = frozenset(["in:article", "in:main", "in:story", "named:content"])
# A heading with at most this many characters of surrounding text may be a site name and tagline.
_MAX_TAGLINE_CHARS = 80
_SENTENCE_ENDS = tuple('.!?…。"”')
_LEGAL = re.compile(r"©|[Aa]ll rights reserved|[Cc]ookies|[Pp]rivacy [Pp]olicy")


def extract_block_features(page: Page) -> list[list[str]]:
    """Return the active feature names for each block."""
    prose_chars = Counter()
    linked_chars = Counter()
    direct_prose_chars = Counter()
    for block in page.blocks:
        unlinked_chars = max(len(block.text) - block.link_chars, 0)
        prose_chars[block.element] += unlinked_chars
        linked_chars[block.element] += block.link_chars
        direct_prose_chars[_find_container(block.element)] += unlinked_chars
    for element in reversed(page.elements):
        prose_chars[element.parent] += prose_chars[element]
        linked_chars[element.parent] += linked_chars[element]

    headline_idx, content_root = _story(page, prose_chars)
    ancestor_features = _collect_ancestor_features(
        page,
        content_root,
        densest=max(direct_prose_chars, key=direct_prose_chars.get, default=None),
    )
    total_prose_chars = max(prose_chars[page.elements[0]], 1)
    page_landmarks = _LANDMARKS.intersection(
        frozenset().union(*ancestor_features.values())
    )
    block_features = []
    for block_idx, (text, element, link_chars) in enumerate(page.blocks):
        container, inherited = _find_container(element), ancestor_features[element]
        if not inherited.isdisjoint(("in:furniture", "named:furniture")):
            # Boilerplate nested in the main content must not inherit its landmark features.
            inherited -= _LANDMARKS
        container_chars = prose_chars[container] + linked_chars[container]
        block_features.append(
            [
                "bias",
                f"tag:{element.tag}",
                f"path:{container.tag}/{element.tag}",
                *inherited,
                *(f"not {landmark}" for landmark in page_landmarks - inherited),
                f"length:{min(len(text).bit_length(), 10)}",
                f"links:{min(-(-3 * link_chars // len(text)), 3)}",
                f"sentence:{text.endswith(_SENTENCE_ENDS)}",
                f"legal:{len(text) < 300 and bool(_LEGAL.search(text))}",
                f"place:{5 * block_idx // len(page.blocks)}",
                f"from headline:{max(-1, min(block_idx - headline_idx, 2)) if content_root else None}",
                f"container prose:{5 * direct_prose_chars[container] // total_prose_chars}",
                f"container links:{4 * linked_chars[container] // max(container_chars, 1)}",
            ]
        )
    return block_features


def _find_container(element: Element) -> Element:
    """Return the element's parent, or the element itself if it is the root."""
    return element.parent or element


def _story(page: Page, prose_chars: Counter) -> tuple[int, Element | None]:
    """Return the headline's block index and content container, or ``(0, None)`` if not found.

    The headline is the first ``h1`` (falling back to ``h2``) whose container is an ``article`` or
    ``main`` element, or has more accompanying prose than a tagline.
    """
    for tag in ("h1", "h2"):
        for block_idx, (_, heading, _) in enumerate(page.blocks):
            if heading.tag == tag:
                container = _find_container(heading)
                if container.tag in ("header", "hgroup"):
                    container = _find_container(container)
                if (
                    container.tag in ("article", "main")
                    or prose_chars[container]
                    > prose_chars[heading] + _MAX_TAGLINE_CHARS
                ):
                    return block_idx, container
    return 0, None


def _collect_ancestor_features(
    page: Page, content_root: Element | None, densest: Element | None
) -> dict[Element | None, frozenset[str]]:
    """Map each element to its own features and those inherited from its ancestors."""
    ancestor_features = {None: frozenset()}
    for element in page.elements:
        inherited = ancestor_features[element.parent]
        element_features = _extract_element_features(element, inherited)
        if element is densest:
            element_features.add("in:densest")
        if element is content_root and element.tag not in ("", "html", "body"):
            element_features.add("in:story")
        if element is content_root or element.tag == "main":
            # A wrapper name like "with-sidebar" must not mark the main content as boilerplate.
            inherited -= {"named:furniture", "named:header"}
            # The same applies to a form that wraps the whole page.
            inherited -= (
                {"in:form", "in:furniture"} if "in:form" in inherited else set()
            )
        ancestor_features[element] = (
            inherited | element_features if element_features else inherited
        )
    return ancestor_features


def _extract_element_features(element: Element, inherited: frozenset[str]) -> set[str]:
    features = set()
    if element.tag in _SEMANTIC_TAGS:
        features.add(f"in:{element.tag}")
        if element.tag in _BOILERPLATE_TAGS:
            features.add("in:furniture")
        if "in:article" in inherited:
            features.add(f"in:article/{element.tag}")
    if element.attributes and element.tag not in ("html", "body"):
        names = _NAME_SEPARATORS.sub(
            " ", " ".join(_NAME_ATTRIBUTES.findall(element.attributes))
        ).lower()
        if _BOILERPLATE_NAMES.search(names):
            features.add("named:furniture")
        elif _HEADER_NAMES.search(names):
            features.add("named:header")
        elif _CONTENT_NAMES.search(names):
            features.add("named:content")
        if _HIDDEN.search(element.attributes):
            features.add("in:furniture")
    return features
