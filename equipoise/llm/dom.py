"""Lenient HTML parser that builds a tree of block elements with text blocks as leaves."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

from equipoise.llm.page_names import name_hints

TEXT = "#text"

# Tags grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object option select svg template video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset(["", "article", "div", "main", "section"])
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|!--.*?(?:-->|\Z)|[!?/][^>]*>?)""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_RAW_END = {tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.I) for tag in _RAW_TEXT_TAGS}
# Used to truncate overlong numeric character references, which would make `unescape` raise.
_OVERLONG_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class _OpenElement(NamedTuple):
    tag: str
    node: int
    block: int
    in_link: bool
    unseen: bool


class Dom:
    """A parsed page with nodes in document order, parents before children. Node 0 is the root.

    `names` holds an element's class, id and role. `texts` holds a leaf's text, with character
    references decoded and whitespace collapsed. Content that a browser would not render is omitted.
    """

    def __init__(self, html: str) -> None:
        self.parents = [-1]
        self.depths = [0]
        self.tags = [""]
        self.names = [""]
        self.texts = [""]
        self.link_chars = [0]
        self._stack = [_OpenElement("", 0, 0, False, False)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._pending: list[str] = []
        self._pending_link_chars = 0

        position = 0
        while markup := _MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            closing_slash, tag, attributes = markup.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if closing_slash:
                self._close(tag)
            elif tag in _RAW_END and not attributes.endswith("/"):
                position = _RAW_END[tag].search(html, position).end()
            else:
                self._open(tag, attributes)
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if (
            text
            and not self._stack[-1].unseen
            and (self._pending or not text.isspace())
        ):
            text = (
                unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
            )
            self._pending.append(text)
            self._pending_link_chars += len(text) * self._stack[-1].in_link

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self._add_node(TEXT, "", text, min(self._pending_link_chars, len(text)))
            self._pending, self._pending_link_chars = [], 0

    def _add_node(
        self, tag: str, names: str, text: str = "", link_chars: int = 0
    ) -> int:
        parent = self._stack[-1].node
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1)
        self.tags.append(tag)
        self.names.append(names)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        return len(self.parents) - 1

    def _open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._add_text(" ")
        elif tag == "hr":
            self._end_block()
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag in _IGNORED_TAGS):
            return
        names, is_hidden = _parse_attributes(attributes) if attributes else ("", False)
        if tag in _BLOCK_TAGS:
            while (block := self._stack[self._stack[-1].block]).tag in (
                "p",
                *_HEADING_TAGS,
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close_from(block.block)
        parent = self._stack[-1]
        node = parent.node
        block = parent.block
        is_ignored = parent.unseen or is_hidden or tag in _IGNORED_TAGS
        if tag in _BLOCK_TAGS or self._stands_alone(tag, names):
            block = len(self._stack)
            if not is_ignored:
                self._end_block()
                node = (
                    self._add_node(tag, names)
                    if tag in _BLOCK_TAGS
                    else self._add_node("div", f"{tag} {names}")
                )
        self._places[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(tag, node, block, parent.in_link or tag == "a", is_ignored)
        )

    def _stands_alone(self, tag: str, names: str) -> bool:
        """Return whether a custom element, or an inline one with a boilerplate name, starts outside running text."""
        if (
            not ("-" in tag or names)
            or self._pending
            or self.tags[self._stack[-1].node] not in _CONTAINER_TAGS
        ):
            return False
        return "-" in tag or name_hints(names).furniture

    def _close(self, tag: str) -> None:
        block_index = self._stack[-1].block
        open_indices = self._places[tag]
        if tag in _HEADING_TAGS and self._stack[block_index].tag in _HEADING_TAGS:
            self._close_from(block_index)
        elif open_indices and (
            self._stack[open_indices[-1]].block == open_indices[-1]
            or tag in _IGNORED_TAGS
            or open_indices[-1] > block_index
        ):
            self._close_from(open_indices[-1])
        elif tag == "p" and not self._stack[-1].unseen:
            self._end_block()

    def _close_from(self, stack_index: int) -> None:
        if self._stack[-1].node != self._stack[stack_index - 1].node:
            self._end_block()
        while len(self._stack) > stack_index:
            self._places[self._stack.pop().tag].pop()


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's class, id, role and itemprop as one string, and whether it is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        values[name] for name in ("class", "id", "role", "itemprop") if name in values
    )
    return names, "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
