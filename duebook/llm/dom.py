"""Lenient HTML parser that builds a tree of visible elements and text."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import Self

# HTML tags grouped by how they are rendered.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption hr".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    """address article aside center details dialog div dl fieldset figure footer form header hgroup
    main menu nav ol section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas noscript object select svg template video".split()
)
_IGNORED_TAGS = frozenset(["html", "head", "body"])

# Open blocks that each start tag implicitly closes. Every block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?: -?> | .*?(?:--!?>|\Z) )
        | (?P<raw>script|style|title|textarea|iframe)(?=[\s/>]) .*? (?:</(?P=raw)\s*>|\Z)
        | (?P<end>/?) (?P<tag>[a-z][^\s/>]*+)
          (?P<attributes>(?:[^=>]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
        | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True)
class Element:
    """An HTML element, with its text length and whether it is or contains an ``h1`` or ``main``."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Self | str] = field(default_factory=list)
    chars: int = 0
    holds_title: bool = False


def parse_html(html: str) -> Element:
    """Parse HTML into a tree of visible elements, decoding character references.

    Malformed input never raises an error.
    """
    builder, position = _TreeBuilder(), 0
    for markup in _MARKUP_PATTERN.finditer(html):
        builder.text(html[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["end"]:
            builder.close(tag)
        elif tag and tag not in _IGNORED_TAGS:
            builder.open(tag, markup["attributes"].lower())
    builder.text(html[position:])
    return builder.finish()


class _TreeBuilder:
    def __init__(self) -> None:
        self._stack = [Element("body")]
        self._blocks = ["body"]
        self._open_tags: Counter[str] = Counter()

    def text(self, raw: str) -> None:
        if raw:
            self._stack[-1].children.append(
                unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", raw))
            )
            self._stack[-1].chars += len(raw.strip())

    def open(self, tag: str, raw_attrs: str) -> None:
        while tag in BLOCK_TAGS and self._blocks[-1] in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.close(self._blocks[-1])
        attributes = {
            name: "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        self._stack.append(Element(tag, attributes, holds_title=tag in ("h1", "main")))
        self._open_tags[tag] += 1
        if tag in BLOCK_TAGS:
            self._blocks.append(tag)
        is_self_closing = tag in _INVISIBLE_TAGS and raw_attrs.endswith("/")
        if tag in _VOID_TAGS or is_self_closing:
            self._pop()

    def close(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                continue

    def finish(self) -> Element:
        while len(self._stack) > 1:
            self._pop()
        return self._stack[0]

    def _pop(self) -> str:
        element = self._stack.pop()
        self._open_tags[element.tag] -= 1
        if element.tag in BLOCK_TAGS:
            self._blocks.pop()
        if _is_visible(element):
            parent = self._stack[-1]
            parent.children.append(element)
            parent.chars += element.chars
            parent.holds_title |= element.holds_title
        return element.tag


def _is_visible(element: Element) -> bool:
    if element.tag in _INVISIBLE_TAGS or "hidden" in element.attributes:
        return False
    return not _HIDDEN_STYLE_PATTERN.search(element.attributes.get("style", ""))
