"""Parse possibly malformed HTML into container nodes and text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from ledgersift.llm.html_hints import PLAIN, VOID_TAGS, ElementKind, classify_element

# Every alternative can also match to the end of the input, so unclosed markup is scanned only once.
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|template|iframe|svg)(?=[\s/>])(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | [!?][^>]*>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)

# Overlong numeric character references can exceed Python's integer parsing limit and are not valid code points.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}


@dataclass
class Node:
    """A container element. ``parent`` is its parent's index and ``style`` lists its children's signatures."""

    parent: int
    kind: ElementKind
    style: list[str] = field(default_factory=list)


class TextBlock(NamedTuple):
    """Text between block boundaries, with its container's index and its number of link characters."""

    node: int
    text: str
    link_chars: int


class Outline:
    """A parsed page: ``nodes`` in preorder with the root at index 0, and ``blocks`` in document order.

    ``kind_cache`` caches element classifications across pages.
    """

    def __init__(
        self, html: str, kind_cache: dict[tuple[str, str], ElementKind]
    ) -> None:
        self.nodes = [Node(-1, ElementKind("body", PLAIN, True, True, True))]
        self.blocks: list[TextBlock] = []
        self._open: list[tuple[str, int]] = [("", 0)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._link_depth = 0

        parts = iter(
            _MARKUP_PATTERN.split(
                _OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", html.lstrip("\ufeff"))
            )
        )
        self._pieces.append(unescape(next(parts)))
        for _, is_end_tag, tag, raw_attributes, text in zip(*[parts] * 5):
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                cache_key = (
                    tag.lower(),
                    (
                        ""
                        if tag in ("a", "A") and "class" not in raw_attributes
                        else raw_attributes
                    ),
                )
                self._start(
                    cache_key[0],
                    kind_cache.get(cache_key)
                    or kind_cache.setdefault(cache_key, classify_element(*cache_key)),
                    "href" in raw_attributes,
                )
            if text:
                self._pieces.append(unescape(text))
                self._link_chars += len(text) if self._link_depth else 0
        self._flush()

    def _start(self, tag: str, kind: ElementKind, has_href: bool) -> None:
        if tag == "a":
            self._link_depth = len(self._open) * has_href
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self._flush()
            return
        # Ignore inline elements inside <pre>: syntax highlighters use classes like "comment" that look like boilerplate.
        if not kind.is_block and (not kind.is_node or self._open_tags["pre"]):
            return
        self._flush()
        while kind.is_block and self._open[-1][0] in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._end(self._open[-1][0])
        container_index = self._open[-1][1]
        self.nodes[container_index].style.append(kind.signature)
        if kind.is_node:
            self.nodes.append(Node(container_index, kind))
            container_index = len(self.nodes) - 1
        self._open.append((tag, container_index))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if self._open_tags.get(tag):
            self._flush()
            closed_tag = None
            while closed_tag != tag:
                closed_tag, _ = self._open.pop()
                self._open_tags[closed_tag] -= 1
        elif tag in ("p", "br"):
            self._flush()
        if tag == "a" or len(self._open) < self._link_depth:
            self._link_depth = 0

    def _flush(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    TextBlock(self._open[-1][1], text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0
