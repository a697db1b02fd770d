"""Parse HTML into a tree of block elements with text blocks as leaves."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

TEXT = "#text"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML tag categories: block-level, void (no content), ignored (no visible prose) and boilerplate.
_BLOCK_TAGS = HEADINGS | set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr "
    "ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sidebar signup social sponsor sponsored "
    "subscribe".split()
)

# Modifier classes such as "has-sidebar" describe an element's layout or topic rather than its role.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Open elements that each start tag implicitly closes. Any block element also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Text in more deeply nested elements is attached to the ancestor at this depth.
_MAX_DEPTH = 128


@dataclass(slots=True, eq=False)
class Node:
    """An element or a text block. Nodes can match across pages only if they have the same ``label``."""

    tag: str
    label: str
    children: list[Node] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0
    # Whether the markup identifies this node as boilerplate.
    furniture: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root = Node("#page", "#page")
        self._blocks = [self.root]
        # Stack of (tag, is_block, is_hidden) for the open tags that affect structure or visibility.
        self._open: list[tuple[str, bool, bool]] = []
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._hidden = 0
        self._in_link = False
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        tokens = []
        is_hidden = tag in _IGNORED_TAGS
        is_block = tag in _BLOCK_TAGS
        if attrs:
            attributes = {name: value or "" for name, value in attrs}
            identifiers = " ".join(
                attributes.get(name, "") for name in ("id", "class", "role")
            ).lower()
            tokens = (
                re.findall("[a-z]+", _MODIFIER_CLASS.sub("", identifiers))
                if tag not in ("html", "body")
                else []
            )
            is_hidden |= tag != "body" and (
                "hidden" in attributes
                or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
            )
        is_boilerplate = tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(
            tokens
        )
        if is_block:
            self.end_text()
            while self._blocks[-1].tag == "p" or self._blocks[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self._blocks[-1].tag)
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return
        self._in_link |= tag == "a"
        is_hidden |= is_boilerplate and not (
            is_block and len(self._blocks) < _MAX_DEPTH
        )
        if is_block:
            self._open_block(
                Node(tag, " ".join([tag, *tokens]), furniture=is_boilerplate)
            )
        if is_block or is_hidden or self._hidden:
            self._open.append((tag, is_block, is_hidden))
            self._open_tags[tag] += 1
            self._hidden += is_hidden

    def _open_block(self, node: Node) -> None:
        if len(self._blocks) >= _MAX_DEPTH:
            self._blocks.append(self._blocks[-1])
            return
        self._blocks[-1].children.append(node)
        self._blocks.append(node)
        # Ancestors of <main> or an article's title are layout containers, even if they are named like boilerplate.
        if node.tag == "main" or (
            node.tag == "h1"
            and self._open_tags["article"] == 1
            and not self._open_tags["aside"]
        ):
            for ancestor in self._blocks:
                ancestor.furniture = False

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_text()
        self._in_link &= tag != "a" and tag not in _BLOCK_TAGS
        while self._open_tags[tag]:
            closed_tag, is_block, is_hidden = self._open.pop()
            self._open_tags[closed_tag] -= 1
            self._hidden -= is_hidden
            if is_block:
                self.end_text()
                self._blocks.pop()
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_text(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._blocks[-1].children.append(
                    Node(TEXT, TEXT, [], text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0


def parse_page(html: str) -> Node:
    """Parse possibly malformed HTML into a tree, decoding character references and collapsing whitespace."""
    builder = _TreeBuilder()
    # A character reference with thousands of digits is invalid and would exceed Python's int conversion limit.
    builder.feed(re.sub(r"&#[0-9]{1000,};?", "�", html.removeprefix("﻿")))
    builder.close()
    builder.end_text()
    return builder.root
