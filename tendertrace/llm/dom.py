"""Parse HTML into a tree of block elements and text blocks, with categorical features for each node."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags, grouped by how they affect the visible text.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_BREAK_TAGS = frozenset("br hr html head body".split())
_IGNORED_TAGS = frozenset(
    "script style title template noscript iframe svg canvas object audio video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes (in addition to <p>), since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}

# Node kinds the model distinguishes. All other elements default to CONTAINER.
(
    CONTAINER,
    TEXT,
    PARAGRAPH,
    TITLE,
    HEADING,
    LISTING,
    ARTICLE,
    MAIN,
    HEADER,
    MARGIN,
    FORM,
    CONTROL,
) = range(12)
_KINDS = {
    **dict.fromkeys("p pre blockquote figure figcaption".split(), PARAGRAPH),
    **dict.fromkeys(_HEADING_TAGS, HEADING),
    **dict.fromkeys(
        "ul ol li dl dt dd table caption thead tbody tfoot tr th td".split(), LISTING
    ),
    **dict.fromkeys("nav menu aside footer dialog".split(), MARGIN),
    **dict.fromkeys("button label legend select option textarea".split(), CONTROL),
    **{"h1": TITLE, "article": ARTICLE, "main": MAIN, "header": HEADER, "form": FORM},
}

# Hints inferred from keywords in a class, id or role. If several match, the highest value wins.
NO_HINT, CONTENT_HINT, HEADER_HINT, CLUTTER_HINT, HIDDEN = range(5)
_HINTS = {
    **dict.fromkeys(
        "article body content entry main post prose story text".split(), CONTENT_HINT
    ),
    **dict.fromkeys("head header hdr masthead top".split(), HEADER_HINT),
    **dict.fromkeys(
        "ad ads adsbygoogle advert adverts advertisement advertising alert aside banner bottom breadcrumb breadcrumbs "
        "byline comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
        "discussion foot footer gdpr legal login menu meta modal nav navbar navigation newsletter notice pager "
        "pagination popup promo recommended related replies reply respond responses search share sharing side "
        "sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget".split(),
        CLUTTER_HINT,
    ),
}
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# A class such as has-sidebar or tag-cookies describes a layout or a topic, not the element.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)-\S+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# These are not valid code points, and the longest exceed Python's integer string conversion limit.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")

# Position of a node relative to an anchor, i.e. a candidate article element.
_NO_ANCHOR, _OUTSIDE, _AROUND, _ITSELF, _INSIDE = range(5)
# Cardinality of each node feature, in the order of ``Page.features``.
FEATURE_SIZES = (12 * 2, 5 * 2, 8, 5, 6, 4 * 4, 3, 4 * 2, 4 * 5, 5, 5, 5**3)


@dataclass(slots=True)
class Node:
    """An element or a text block. After parsing, its metrics are aggregated over all descendants.

    ``prose`` counts the characters outside links and boilerplate markup, and ``landmark`` is the highest
    ``announcement`` in the subtree. Passages are child paragraphs, headings or text blocks.
    """

    parent: int
    kind: int
    hint: int = NO_HINT
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    prose: int = 0
    title_prose: int = 0
    passage_prose: int = 0
    n_passages: int = 0
    largest_child: int = 0
    landmark: int = 0
    in_landmark: bool = False

    @property
    def announcement(self) -> int:
        """Score from 0 to 3 for how strongly the element's own markup indicates main content."""
        return (
            3
            if self.kind == ARTICLE
            else 2 if self.kind == MAIN else int(self.hint == CONTENT_HINT)
        )


def _infer_hint(attributes: list[tuple[str, str | None]]) -> int:
    hint = NO_HINT
    for name, value in attributes:
        if name == "hidden" or name == "style" and _HIDING_STYLE.search(value or ""):
            return HIDDEN
        if value and name in ("class", "id", "role", "itemprop"):
            for word in _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", value)):
                hint = max(hint, _HINTS.get(word.lower(), NO_HINT))
    return hint


class Page(HTMLParser):
    """A parsed page with ``nodes`` in document order, root first. Tolerates unclosed and unmatched tags."""

    def __init__(self, html: str | None) -> None:
        super().__init__()
        self.nodes = [Node(-1, CONTAINER)]
        self._open = [("", 0)]
        self._n_open = Counter()
        self._unshown: list[str] = []
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self.feed(_OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html or ""))
        self.close()
        self._end_block()
        self._measure()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IGNORED_TAGS:
            self._unshown.append(tag)
        elif tag == "a" and not self._unshown:
            self._in_link = any(name == "href" for name, _ in attrs)
        elif not (self._unshown or tag in _INLINE_TAGS or tag in _VOID_TAGS):
            self._end_block()
            if tag not in _BREAK_TAGS:
                while self._open[-1][0] == "p" or self._open[-1][
                    0
                ] in _IMPLIED_END_TAGS.get(tag, ()):
                    self._end_element()
                node = Node(
                    self._open[-1][1], _KINDS.get(tag, CONTAINER), _infer_hint(attrs)
                )
                node.in_landmark = (
                    self.nodes[node.parent].in_landmark or node.announcement > 0
                )
                self.nodes.append(node)
                self._open.append((tag, len(self.nodes) - 1))
                self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._unshown:
            while tag in self._unshown and self._unshown.pop() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif self._n_open[tag]:
            self._end_block()
            self._in_link = False
            while self._end_element() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unshown:
            self._pieces.append(data)
            self._link_chars += len(data) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` sections as browsers do. The base class raises an error on most of them."""
        return self.parse_bogus_comment(i, report)

    def _end_element(self) -> str:
        tag, _ = self._open.pop()
        self._n_open[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            link_chars = min(self._link_chars, len(text))
            self.nodes.append(
                Node(
                    self._open[-1][1],
                    TEXT,
                    NO_HINT,
                    text,
                    len(text),
                    link_chars,
                    len(text) - link_chars,
                )
            )
        self._pieces, self._link_chars = [], 0

    def _measure(self) -> None:
        for node in reversed(self.nodes[1:]):
            node.landmark = max(node.landmark, node.announcement)
            is_site_header = (
                node.kind == HEADER or node.hint == HEADER_HINT
            ) and not node.in_landmark
            node.title_prose = node.chars if node.kind == TITLE else node.title_prose
            wraps_content = node.title_prose and node.landmark and node.hint != HIDDEN
            if (
                node.hint >= CLUTTER_HINT or node.kind >= MARGIN or is_site_header
            ) and not wraps_content:
                node.prose = node.title_prose = node.landmark = 0

            parent = self.nodes[node.parent]
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.prose += node.prose
            parent.title_prose += node.title_prose
            parent.landmark = max(parent.landmark, node.landmark)
            parent.largest_child = max(parent.largest_child, node.prose)
            if TEXT <= node.kind <= HEADING and node.prose:
                parent.n_passages += 1
                parent.passage_prose += node.prose

    def _anchors(self) -> list[int | None]:
        """Return three candidate article node indices, chosen by content markup, title and passage length."""
        candidates = {}
        for index, node in enumerate(self.nodes):
            if (
                node.prose
                and not TEXT <= node.kind <= HEADING
                and (index == 0 or node.parent in candidates)
            ):
                candidates[index] = node
        landmarks = {index for index, node in candidates.items() if node.announcement}
        with_title = {
            index
            for index, node in candidates.items()
            if 0 < node.title_prose < node.prose
        }

        def passage_key(index: int) -> tuple:
            return candidates[index].passage_prose, index

        def landmark_key(index: int) -> tuple:
            return (
                candidates[index].announcement,
                candidates[index].title_prose > 0,
                *passage_key(index),
            )

        return [
            max(landmarks, key=landmark_key, default=None),
            max(
                with_title - {candidates[index].parent for index in with_title},
                key=lambda index: candidates[index].prose,
                default=None,
            ),
            max(candidates, key=passage_key, default=None),
        ]

    def _places(self, anchor: int | None) -> list[int]:
        if anchor is None:
            return [_NO_ANCHOR] * len(self.nodes)
        positions = [_OUTSIDE] * anchor + [_ITSELF]
        for node in self.nodes[anchor + 1 :]:
            positions.append(_INSIDE if positions[node.parent] >= _ITSELF else _OUTSIDE)
        while (anchor := self.nodes[anchor].parent) >= 0:
            positions[anchor] = _AROUND
        return positions

    def features(self) -> Iterator[tuple[int, ...]]:
        """Yield each node's features: kind, hint, length, link density, prose ratio, landmark, rank, children, positions."""
        root = self.nodes[0]
        for node, landmark_pos, title_pos, passage_pos in zip(
            self.nodes, *map(self._places, self._anchors())
        ):
            yield (
                2 * node.kind + (node.prose > 0),
                2 * node.hint + (node.prose > 0),
                min(node.chars.bit_length() // 2, 7),
                4 * node.link_chars // (node.chars or 1),
                node.prose and 1 + 4 * node.prose // max(root.prose, node.prose),
                4 * root.landmark + node.landmark,
                node.prose
                and 1 + (node.prose == self.nodes[node.parent].largest_child),
                2 * min(node.n_passages, 3) + (node.prose == node.largest_child),
                5 * root.landmark + landmark_pos,
                title_pos,
                passage_pos,
                25 * landmark_pos + 5 * title_pos + passage_pos,
            )
