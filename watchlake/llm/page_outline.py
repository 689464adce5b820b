"""Parse a page into text blocks and scored containers. Accepts any markup and runs in linear time."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from string import digits
from typing import NamedTuple


def _parse_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by their role in a page.
_CONTAINER_TAGS = _parse_name_set("article div main section td")
_GROUPING_TAGS = _CONTAINER_TAGS | _parse_name_set("dl ol ul")
_BOILERPLATE_TAGS = _parse_name_set("aside dialog footer form header menu nav")
_HEADING_TAGS = _parse_name_set("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = (_GROUPING_TAGS | _BOILERPLATE_TAGS | _HEADING_TAGS) | _parse_name_set(
    """address blockquote caption center dd details dt fieldset figcaption figure
    hgroup li p pre summary table tbody tfoot th thead tr"""
)
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_IMPLIED_TAGS = _parse_name_set("body head html")
_NON_TEXT_TAGS = _parse_name_set("audio button canvas object select svg template video")
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}

# Words in a class, id or role that indicate boilerplate. Names starting with a modifier are ignored.
_BOILERPLATE_WORDS = _parse_name_set(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies share sharing sidebar
    social sponsor sponsored subscribe"""
)
_MODIFIER_WORDS = _parse_name_set("category has no tag with")
_ARTICLE_WORDS = _parse_name_set("article entry post story")

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(iframe|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z][a-z\d]*|[A-Z]+(?![a-z])")
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")

# Fraction of a container's score passed to its parent, and the link thresholds for detecting menus.
_DECAY = 0.6
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.75


@dataclass(eq=False, slots=True)
class OutlineNode:
    """An element that groups text blocks. Its counts include all descendants that aren't dropped."""

    parent: OutlineNode | None
    tag: str
    name: str = ""
    dropped: bool = False
    article: OutlineNode | None = None
    prose: int = 0
    heading_prose: int = 0
    linked: int = 0
    links: int = 0
    score: float = 0.0
    has_title: bool = False

    @property
    def step(self) -> str:
        """The node's path segment: its tag and name, without numbered parts that vary by page."""
        stem = re.sub(r"[-_][a-z]*\d[a-z\d]*|[\d/]", "", self.name.lower())
        return f"{self.tag}.{stem}" if stem else self.tag

    @property
    def path(self) -> str:
        segments, node = [], self
        while node:
            segments.append(node.step)
            node = node.parent
        return "/".join(reversed(segments))

    @property
    def merit(self) -> float:
        return (
            self.score
            * (2 if self.has_title else 1)
            * (3 if self.tag == "article" else 1)
        )


class _OpenElement(NamedTuple):
    tag: str
    box: OutlineNode
    block_depth: int
    in_link: bool = False
    is_silent: bool = False


class Outline:
    """The parsed structure of an HTML page.

    `blocks` holds (node, text) pairs in document order. `boxes` lists the nodes, parents first.
    """

    def __init__(self, html: str | None):
        self.boxes = [OutlineNode(None, "body")]
        self.blocks = []
        self._stack = [_OpenElement("body", self.boxes[0], 0)]
        self._open = Counter()
        self._pieces = []
        parts = _MARKUP.split((html or "").removeprefix("\ufeff"))
        for text, is_end_tag, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._text(text)
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._text(parts[-1])
        self._end_block()
        self._spare_wrappers()
        self._score()

    def best(self) -> OutlineNode | None:
        """Return the container most likely to hold the article, or None if the page has no prose."""
        best = max(self._containers(), key=lambda node: node.merit)
        if not best.score:
            return None
        if best.article:
            return best.article
        # Expand to an ancestor that contains the title, provided it adds nothing but headings.
        ancestor = best
        while not ancestor.has_title and ancestor.parent and ancestor.parent.parent:
            ancestor = ancestor.parent
        adds_only_headings = (
            ancestor.prose - ancestor.heading_prose == best.prose - best.heading_prose
        )
        return (
            ancestor
            if ancestor.has_title
            and adds_only_headings
            and ancestor.tag in _CONTAINER_TAGS
            else best
        )

    def at(self, path: str) -> OutlineNode | None:
        """Return the highest-ranked container at `path`, or None if there is no match."""
        segments = path.split("/")
        depths = {self.boxes[0]: 1}
        for node in self.boxes[1:]:
            depth = depths.get(node.parent, len(segments))
            if (
                depth < len(segments)
                and not node.dropped
                and node.step == segments[depth]
            ):
                depths[node] = depth + 1
        matches = [node for node, depth in depths.items() if depth == len(segments)]
        return max(matches, key=lambda node: node.merit, default=None)

    def text(self, container: OutlineNode) -> str:
        """Return the text of a container and of same-named siblings, which continue the article."""
        include_siblings = container.name or container.tag == "section"
        included = set()
        for node in self.boxes:
            is_matching_sibling = (node.parent, node.tag, node.name) == (
                container.parent,
                container.tag,
                container.name,
            )
            if not node.dropped and (
                node is container
                or node.parent in included
                or is_matching_sibling
                and include_siblings
            ):
                included.add(node)
        return "\n".join(text for node, text in self.blocks if node in included)

    def _containers(self) -> Sequence[OutlineNode]:
        return [
            node
            for node in self.boxes
            if not node.dropped and (node.tag in _CONTAINER_TAGS or not node.parent)
        ]

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._end_block()
        if (
            tag in _VOID_TAGS
            or tag in _IMPLIED_TAGS
            or (tag == "svg" and attributes.endswith("/"))
        ):
            return
        if tag == "a":
            self._end(tag)
        while tag in _BLOCK_TAGS and (
            open_block := self._stack[self._stack[-1].block_depth].tag
        ) in (
            "p",
            *_IMPLICITLY_CLOSED_TAGS.get(tag, ()),
        ):
            self._end(open_block)

        _, node, block_depth, in_link, skip_text = self._stack[-1]
        name, is_boilerplate, is_hidden = _classify_element(
            tag, attributes, node.article is not None
        )
        if tag in _BLOCK_TAGS:
            block_depth = len(self._stack)
            if tag in _GROUPING_TAGS or is_boilerplate:
                self.boxes.append(
                    node := OutlineNode(node, tag, name, is_boilerplate, node.article)
                )
                node.article = node.article or (node if tag == "article" else None)
            node.has_title |= tag in ("h1", "main")
        node.links += tag == "a"
        skip_text = (
            skip_text or is_hidden or (is_boilerplate and tag not in _BLOCK_TAGS)
        )
        in_link = in_link or (tag == "a" and "href" in attributes.lower())
        self._stack.append(_OpenElement(tag, node, block_depth, in_link, skip_text))
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        """Handle an end tag. A block closes everything inside it; inline tags never close a block."""
        if not self._open[tag]:
            return
        if tag in _BLOCK_TAGS:
            self._end_block()
        min_depth = (
            0
            if tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS
            else self._stack[-1].block_depth
        )
        while len(self._stack) > min_depth + 1:
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _text(self, text: str) -> None:
        _, node, block_depth, in_link, skip_text = self._stack[-1]
        if skip_text:
            return
        self._pieces.append(
            unescape(_OVERSIZED_CHAR_REFERENCE.sub("\ufffd", text))
            if "&" in text
            else text
        )
        text_length = len(self._pieces[-1].strip())
        if in_link:
            node.linked += text_length
        else:
            node.prose += text_length
            node.heading_prose += text_length * (
                self._stack[block_depth].tag in ("h1", "h2")
            )

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append((self._stack[-1].box, text))
            self._pieces.clear()

    def _spare_wrappers(self) -> None:
        """Restore forms and containers marked as boilerplate that wrap the title and most prose."""
        prose_lengths, nodes_with_title = Counter(), set()
        for node in reversed(self.boxes):
            prose_lengths[node] += node.prose - node.heading_prose
            prose_lengths[node.parent] += prose_lengths[node]
            if node.has_title or node in nodes_with_title:
                nodes_with_title.update((node, node.parent))
        for node in nodes_with_title - {None}:
            if (
                node.tag == "form" or node.tag in _CONTAINER_TAGS
            ) and 2 * prose_lengths[node] > prose_lengths[None]:
                node.dropped = False

    def _score(self) -> None:
        """Score nodes by their own prose plus the decayed scores of nested containers; drop menus."""
        for node in reversed(self.boxes):
            node.score += node.prose
        for node in reversed(self.boxes[1:]):
            has_high_link_density = node.linked >= _MENU_LINK_SHARE * (
                node.linked + node.prose
            )
            is_menu = (
                node.links >= _MENU_LINKS
                and has_high_link_density
                and node.tag != "article"
            )
            node.dropped |= is_menu and not node.has_title
            if not node.dropped:
                parent = node.parent
                parent.score += node.score * (
                    _DECAY if node.tag in _CONTAINER_TAGS else 1
                )
                parent.prose += node.prose
                parent.heading_prose += node.heading_prose
                parent.linked += node.linked
                parent.links += node.links
                parent.has_title |= node.has_title
        for node in self.boxes[1:]:
            node.dropped |= node.parent.dropped


def _classify_element(
    tag: str, attributes: str, in_article: bool
) -> tuple[str, bool, bool]:
    """Return an element's name (first class, else id) and whether it is boilerplate and hidden."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    if tag in _HEADING_TAGS:
        # Ignore a heading's id: it repeats the heading text, which can contain any word.
        attrs.pop("id", None)
    names = " ".join(attrs.get(attribute, "") for attribute in ("class", "id", "role"))
    return *_named(tag, names, in_article), is_hidden or tag in _NON_TEXT_TAGS


@lru_cache(4096)
def _named(tag: str, names: str, in_article: bool) -> tuple[str, bool]:
    name_tokens = [
        [word.lower().rstrip(digits) for word in _NAME_WORD.findall(name)]
        for name in names.split()
    ]
    words = {
        word
        for tokens in name_tokens
        if tokens and tokens[0] not in _MODIFIER_WORDS
        for word in tokens
    }
    boilerplate_markers = (words & _BOILERPLATE_WORDS) | ({tag} & _BOILERPLATE_TAGS)
    if in_article or words & _ARTICLE_WORDS:
        boilerplate_markers -= {"header"}
    return next(iter(names.split()), ""), bool(boilerplate_markers)
