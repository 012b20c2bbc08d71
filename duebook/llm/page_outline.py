"""Extract a page's site style tree nodes, and its text blocks in document order.

A node is identified by its path from the root, so equal paths on different pages are the same node.
A presentation node is a container, whose feature is its style: the sequence of its child
containers. A content node is the text directly inside a container, whose features are its blocks.
"""

import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple, Self

import xxhash

from duebook.llm.dom import BLOCK_TAGS, PROSE_TAGS, Element, parse_html

# Node kinds. Content kinds are ordered by how strongly the markup indicates article content.
PRESENTATION, FURNITURE, PLAIN, IN_MAIN, IN_ARTICLE, TITLE, ARTICLE_BODY = range(7)

# Tags, ARIA roles, and class or id tokens that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads alert aside banner consent copyright discussion foot form header masthead menu modal
    nav navbar navigation notice pager pagination popup promo related replies reply respond share
    side social subscribe topbar widget""".split()
)
_BOILERPLATE_STEM_PATTERN = re.compile(
    "advert|breadcrumb|comment(?!ary)|cookie|footer|newsletter|sidebar|sponsor"
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_NAME_WORD_PATTERN = re.compile("[a-z]+")
_LAYOUT_STATE_PATTERN = re.compile(r"\b(?:has|no|with|without)[-_]\S*")

_ROOT = 0
_MAX_LINK_DENSITY = 2 / 3
_MIN_DECLARED_ARTICLE_RATIO = 1 / 3


class Node(NamedTuple):
    """A node on one page. ``path`` holds the ids of its nearest ancestors, followed by its own.

    A page's nodes are numbered in depth-first preorder. ``start`` is this node's index, and the
    half-open range from ``start`` to ``stop`` covers its whole subtree.
    """

    path: tuple[int, ...]
    kind: int
    chars: int
    features: list[int]
    start: int
    stop: int


@dataclass(eq=False)
class _Branch:
    path: tuple[int, ...]
    zone: int
    style: list[str] = field(default_factory=list)
    seen: Counter[str] = field(default_factory=Counter)
    chars: int = 0
    link_chars: int = 0

    def child(self, label: str, zone: int, max_ancestors: int) -> Self:
        self.style.append(label)
        self.seen[label] += 1
        return _Branch(
            _child_path(self.path, f"{label} {self.seen[label]}", max_ancestors), zone
        )


class _Block(NamedTuple):
    branch: _Branch
    is_title: bool
    text: str


def build_outline(
    html: str, max_ancestors: int = sys.maxsize
) -> tuple[list[Node], list[tuple[int, str]]]:
    """Return the nodes that contain text, and each text block with the id of its content node.

    ``max_ancestors`` limits how many of the nearest ancestors a path lists and has no other effect.
    """
    page = _PageWalker(parse_html(html.removeprefix("\ufeff")), max_ancestors)
    nodes_by_path = {
        branch.path: (PRESENTATION, {_hash(",".join(branch.style))})
        for branch in page.branches
    }
    char_counts: Counter[int] = Counter()
    blocks = []
    for block, kind in zip(page.blocks, _classify_blocks(page.blocks)):
        path = _child_path(block.branch.path, str(kind), max_ancestors)
        nodes_by_path.setdefault(path, (kind, set()))[1].add(_hash(block.text))
        char_counts[path[-1]] += len(block.text)
        blocks.append((path[-1], block.text))
    parents = {path[-1]: path[-2] for path in nodes_by_path if len(path) > 1}
    for node, parent in reversed(parents.items()):
        char_counts[parent] += char_counts[node]
    ranges = _subtree_ranges(
        {node: parent for node, parent in parents.items() if char_counts[node]}
    )
    nodes = [
        Node(path, kind, char_counts[path[-1]], sorted(features), *ranges[path[-1]])
        for path, (kind, features) in nodes_by_path.items()
        if char_counts[path[-1]]
    ]
    return nodes, blocks


def _subtree_ranges(parents: dict[int, int]) -> dict[int, tuple[int, int]]:
    """Return each node's ``start`` and ``stop``. Parents must be listed before their children."""
    sizes = dict.fromkeys([_ROOT, *parents], 1)
    for node, parent in reversed(parents.items()):
        sizes[parent] += sizes[node]
    ranges = {_ROOT: (0, sizes[_ROOT])}
    next_index = {_ROOT: 1}
    for node, parent in parents.items():
        start, stop = ranges[node] = (
            next_index[parent],
            next_index[parent] + sizes[node],
        )
        next_index[node], next_index[parent] = start + 1, stop
    return ranges


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode()) >> 1


def _child_path(
    path: tuple[int, ...], segment: str, max_ancestors: int
) -> tuple[int, ...]:
    return (*path[-max_ancestors:], _hash(f"{path[-1]} {segment}"))


def _classify_blocks(blocks: list[_Block]) -> list[int]:
    """Return each block's kind. Link lists and text outside the article region are boilerplate.

    A region marked up as the article is trusted only if it has the title or enough of the text.
    """
    candidates = [block for block in blocks if block.branch.zone != FURNITURE]
    min_chars = _MIN_DECLARED_ARTICLE_RATIO * sum(
        len(block.text) for block in candidates
    )
    for region in (IN_ARTICLE, IN_MAIN, PLAIN):
        region_blocks = [block for block in candidates if block.branch.zone >= region]
        has_title = any(block.is_title for block in region_blocks)
        if has_title or sum(len(block.text) for block in region_blocks) >= min_chars:
            break

    def classify(branch: _Branch, is_title: bool) -> int:
        if branch.zone == FURNITURE:
            return FURNITURE
        if is_title and (branch.zone >= region or not has_title):
            return max(branch.zone, TITLE)
        if (
            branch.zone != ARTICLE_BODY
            and branch.link_chars > _MAX_LINK_DENSITY * branch.chars
        ):
            return FURNITURE
        return branch.zone if branch.zone >= region else FURNITURE

    return [classify(block.branch, block.is_title) for block in blocks]


class _PageWalker:
    """Splits a page into branches and text blocks.

    Prose elements without a class or id stay in their parent's branch.
    """

    def __init__(self, root: Element, max_ancestors: int) -> None:
        self.branches = [_Branch((_ROOT,), PLAIN)]
        self.blocks: list[_Block] = []
        self._reach = max_ancestors
        self._page_chars = root.chars
        self._pending: list[str] = []
        self._after_break = False
        stack = [self._visit(root, self.branches[0], root.tag, linked=False)]
        while stack:
            if child_visit := next(stack[-1], None):
                stack.append(child_visit)
            else:
                stack.pop()
        self._end_block(self.branches[0], root.tag)

    def _visit(
        self, element: Element, branch: _Branch, block_tag: str, linked: bool
    ) -> Iterator:
        """Yield a generator per child for the caller to run, avoiding recursion on deep pages."""
        for child in element.children:
            if isinstance(child, str):
                self._pending.append(child)
                num_chars = len(child.strip())
                self._after_break &= not num_chars
                branch.chars += num_chars
                branch.link_chars += num_chars * linked
            elif child.tag == "br":
                if self._after_break:
                    self._end_block(branch, block_tag)
                self._pending.append(" ")
                self._after_break = True
            elif child.tag in BLOCK_TAGS:
                self._end_block(branch, block_tag)
                child_branch = self._branch_of(child, branch)
                yield self._visit(child, child_branch, child.tag, linked)
                self._end_block(child_branch, child.tag)
            elif block_tag in PROSE_TAGS or self._zone_of(child, PLAIN) != FURNITURE:
                yield self._visit(
                    child, branch, block_tag, linked or "href" in child.attributes
                )

    def _end_block(self, branch: _Branch, tag: str) -> None:
        if text := " ".join("".join(self._pending).split()):
            self.blocks.append(_Block(branch, tag == "h1", text))
        self._pending.clear()

    def _branch_of(self, element: Element, parent: _Branch) -> _Branch:
        if element.tag in PROSE_TAGS and not element.attributes:
            return parent
        zone = self._zone_of(element, parent.zone)
        tokens = _class_and_id_tokens(element)
        in_body = parent.zone == ARTICLE_BODY and zone == IN_ARTICLE
        if not tokens and (
            in_body or element.tag in PROSE_TAGS and zone == parent.zone
        ):
            return parent
        self.branches.append(
            parent.child(" ".join([element.tag, *tokens]), zone, self._reach)
        )
        return self.branches[-1]

    def _zone_of(self, element: Element, parent_zone: int) -> int:
        role = element.attributes.get("role")
        if (
            parent_zone == FURNITURE
            or element.tag in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES
        ):
            return FURNITURE
        tokens = {element.tag, *_class_and_id_tokens(element)}
        if parent_zone >= IN_MAIN or tokens & _ARTICLE_WORDS:
            tokens.discard("header")
        # A wrapper around the whole article can have any name, such as "content-sidebar-wrap".
        wraps_article = element.holds_title and 2 * element.chars > self._page_chars
        has_boilerplate_name = (
            tokens & _BOILERPLATE_WORDS
            or _BOILERPLATE_STEM_PATTERN.search(" ".join(tokens))
        )
        if has_boilerplate_name and not wraps_article:
            return FURNITURE
        if (
            "article" in (element.tag, role)
            or element.attributes.get("itemprop") == "articlebody"
        ):
            return ARTICLE_BODY
        return max(
            min(parent_zone, IN_ARTICLE),
            IN_MAIN if "main" in (element.tag, role) else PLAIN,
        )


def _class_and_id_tokens(element: Element) -> list[str]:
    """Tokenize the class and id, dropping numbers and state classes, which vary between pages."""
    class_and_id = " ".join(
        element.attributes.get(name, "") for name in ("class", "id")
    )
    return _NAME_WORD_PATTERN.findall(_LAYOUT_STATE_PATTERN.sub("", class_and_id))
