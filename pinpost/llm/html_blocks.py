"""Parse HTML pages into text blocks, stored as the leaves of a tree of block-level elements.

No classification happens here. All text that a browser would render becomes a block, and signals
from an element's tag, role, class and id are only recorded as hints for a downstream classifier.
"""

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

# HTML tags, grouped by category.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HIDDEN_TAGS = {
    "title",
    "script",
    "style",
    "noscript",
    "template",
    "svg",
    "iframe",
    "object",
    "canvas",
}
_CONTROL_TAGS = {"button", "input", "select", "textarea", "label"}
_NON_TEXT_TAGS = _HIDDEN_TAGS | _CONTROL_TAGS | {"audio", "video"}
_PLAIN_BLOCK_TAGS = (
    "html body div center hr thead tbody tfoot tr fieldset address details"
)

# The block-level tags and ARIA roles that map to each hint.
_TAGS_BY_HINT = {
    "nav": "nav menu",
    "aside": "aside dialog",
    "footer": "footer",
    "header": "header",
    "form": "form",
    "article": "article",
    "main": "main",
    "section": "section",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 summary",
    "paragraph": "p",
    "list": "ul ol li dl dt dd",
    "table": "table caption td th",
    "inset": "blockquote pre figure figcaption",
}
_ROLES_BY_HINT = {
    "nav": "navigation menu menubar",
    "aside": "complementary dialog alertdialog alert",
    "footer": "contentinfo",
    "header": "banner",
    "form": "form search",
    "article": "article",
    "main": "main",
}

# Class and id keywords that indicate a page section, followed by those that only describe layout.
SECTION_KEYWORDS = {
    "furniture": (
        "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs consent cookie"
        " cookies copyright dialog foot footer gdpr masthead menu modal nav navbar navigation"
        " newsletter notice pager pagination popup promo related search share sharing side sidebar"
        " signup social sponsor sponsored subscribe toolbar topbar widget"
    ).split(),
    "comments": ["comment", "comments", "reply", "replies"],
    "header": ["head", "header"],
    "content": ["content", "main"],
    "article": ["article", "entry", "post", "story"],
}
LAYOUT_KEYWORDS = (
    "area bar block body bottom box column container inner item left links list panel posts right"
    " section slot text top unit wrap wrapper"
).split()

# The last word of a name identifies the element: "reader-comments" is a comments section, whereas
# "side-effects" only mentions "side". Ids are also more likely than classes to describe the topic.
_MATCH_LEVELS = ("named", "mentioned in class", "mentioned in id")
HINTS = [
    *_TAGS_BY_HINT,
    *(f"{section} {level}" for section in SECTION_KEYWORDS for level in _MATCH_LEVELS),
]

_HINT_BITS = {hint: 1 << index for index, hint in enumerate(HINTS)}
_TAG_BITS = {
    tag: _HINT_BITS[hint]
    for hint, tags in _TAGS_BY_HINT.items()
    for tag in tags.split()
}
_ROLE_BITS = {
    role: _HINT_BITS[hint]
    for hint, roles in _ROLES_BY_HINT.items()
    for role in roles.split()
}
_SECTION_BY_KEYWORD = {
    word: section for section, words in SECTION_KEYWORDS.items() for word in words
}
_BLOCK_TAGS = {*_TAG_BITS, *_PLAIN_BLOCK_TAGS.split()}

# Elements with optional end tags that each start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class ParsedPages(NamedTuple):
    """Element trees for a batch of pages. Nodes are indexed in document order across pages.

    Per node: its parent (a root is its own parent), the exclusive end of its subtree (``ends``), a
    bitmask of ``hints``, an id for its tag and class (``styles``), and its count of form
    ``controls``. Per block: its text, its node index (``leaves``), its count of ``links`` and the
    fraction of its text inside links. ``bounds`` holds each page's offsets into the block arrays.
    """

    parents: np.ndarray
    ends: np.ndarray
    hints: np.ndarray
    styles: np.ndarray
    controls: np.ndarray
    texts: list[str]
    leaves: np.ndarray
    links: np.ndarray
    link_shares: np.ndarray
    bounds: np.ndarray

    def has(self, *hints: str) -> np.ndarray:
        """Return a mask of the nodes that have any of the given hints."""
        return self.hints & sum(map(_HINT_BITS.get, hints)) > 0

    def inside(self, values: np.ndarray) -> np.ndarray:
        """Sum per-node integer values over each node's subtree."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum per-node integer values along each block's path to the root."""
        closed_sums = np.bincount(self.ends, values, len(values) + 1)[:-1].astype(
            np.int64
        )
        return np.cumsum(values - closed_sums)[self.leaves]


def parse_pages(pages: Iterable[str | None]) -> ParsedPages:
    """Parse full pages into visible text blocks, handling malformed markup roughly like a browser."""
    parser, offsets = _TreeParser(), [0]
    for html in pages:
        parser.read(html or "")
        offsets.append(len(parser.texts))
    nodes = np.array(parser.nodes, np.int64).reshape(-1, 5).T.copy()
    leaves, link_counts, link_chars = (
        np.array(parser.blocks, np.int64).reshape(-1, 3).T.copy()
    )
    link_densities = link_chars / [len(text) for text in parser.texts]
    return ParsedPages(
        *nodes, parser.texts, leaves, link_counts, link_densities, np.array(offsets)
    )


class _Element(NamedTuple):
    """An open element. ``node`` is its node index, or its block-level ancestor's if it is inline."""

    tag: str
    node: int
    unseen: bool
    in_link: bool
    inline_hints: int


class _TreeParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes: list[list[int]] = []
        self.texts: list[str] = []
        self.blocks: list[tuple[int, int, int]] = []
        self._known_hints: dict[tuple, int] = {}
        self._styles: dict[tuple, int] = {}

    def read(self, html: str) -> None:
        self.reset()
        self._open = [_Element("", self._add_node(len(self.nodes)), False, False, 0)]
        self._open_tags, self._holders = Counter(), [0]
        self._start_block()
        self.feed(html)
        # Don't emit a tag or comment truncated by the end of the page as text.
        if not re.match("<[a-zA-Z/!?]", self.rawdata):
            self.close()
        self._end_block()
        for element in self._open:
            self.nodes[element.node][1] = len(self.nodes)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._open[self._holders[-1]].tag in {
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            }:
                self._close(self._open[self._holders[-1]].tag)
        elif tag == "br":
            self._pieces.append(" ")
        elif tag in _CONTROL_TAGS:
            self.nodes[self._open[-1].node][-1] += 1
        if tag not in _VOID_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._open_tags[tag] += 1
            if tag in _BLOCK_TAGS:
                self._holders.append(len(self._open) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        # Closing an inline element never ends a block.
        if self._open_tags[tag] and (
            tag in _BLOCK_TAGS or self._open[-1].unseen or self._is_open_in_block(tag)
        ):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._pieces.append(data)
            if not data.isspace():
                self._common_hints &= element.inline_hints
                self._linked += element.in_link and len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        return self.parse_bogus_comment(start, report)

    def updatepos(self, start: int, end: int) -> int:
        """Skip line number tracking, which is unused and takes a large share of parsing time."""
        return end

    def _add_node(self, parent: int, hints: int = 0, style_id: int = -1) -> int:
        self.nodes.append([parent, len(self.nodes) + 1, hints, style_id, 0])
        return len(self.nodes) - 1

    def _start_block(self) -> None:
        self._pieces, self._links, self._linked, self._common_hints = [], 0, 0, -1

    def _end_block(self) -> None:
        """Flush the current block. Inline hints apply only if they cover all of its text."""
        if text := " ".join("".join(self._pieces).split()):
            self.texts.append(text)
            leaf = self._add_node(self._open[-1].node, self._common_hints)
            self.blocks.append((leaf, self._links, self._linked))
        self._start_block()

    def _element(self, tag: str, attrs: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        cache_key = (tag, *map(attrs.get, ("class", "id", "role")))
        if cache_key not in self._known_hints:
            self._known_hints[cache_key] = _compute_hint_mask(*cache_key)
        is_link = tag == "a" and "href" in attrs
        hints = self._known_hints[cache_key]
        in_link = parent.in_link or is_link
        self._links += is_link
        is_hidden = parent.unseen or tag in _NON_TEXT_TAGS
        if attrs and tag not in ("html", "body"):
            is_hidden |= "hidden" in attrs or bool(
                _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
            )
        if tag not in _BLOCK_TAGS:
            return _Element(
                tag, parent.node, is_hidden, in_link, parent.inline_hints | hints
            )
        style_id = self._styles.setdefault(cache_key[:2], len(self._styles))
        return _Element(
            tag, self._add_node(parent.node, hints, style_id), is_hidden, in_link, 0
        )

    def _is_open_in_block(self, tag: str) -> bool:
        for depth in range(len(self._open) - 1, self._holders[-1], -1):
            if self._open[depth].tag == tag:
                return True
        if tag == "a":
            self._open[-1] = self._open[-1]._replace(in_link=False)
        return False

    def _close(self, tag: str) -> None:
        while True:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.tag in _BLOCK_TAGS:
                self._holders.pop()
                self.nodes[element.node][1] = len(self.nodes)
            if element.tag == tag:
                return


def _compute_hint_mask(
    tag: str, classes: str | None, element_id: str | None, role: str | None
) -> int:
    mask = _TAG_BITS.get(tag, 0) | _ROLE_BITS.get(role, 0)
    for attr_value, mention_level in zip((classes, element_id), _MATCH_LEVELS[1:]):
        for name in (attr_value or "").split():
            words = [
                token
                for token in map(str.lower, _WORD_PATTERN.findall(name))
                if token not in LAYOUT_KEYWORDS
            ]
            for position, word in enumerate(words, 1):
                if section := _SECTION_BY_KEYWORD.get(word):
                    mask |= _HINT_BITS[
                        f"{section} {_MATCH_LEVELS[0] if position == len(words) else mention_level}"
                    ]
    return mask
