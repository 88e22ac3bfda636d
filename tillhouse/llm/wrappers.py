"""Induce a site's *wrapper* by aligning its DOM trees with simple tree matching (Yang, 1991).

Each wrapper node tracks how many pages it occurs on and whether its text is the same on all of
them. Constant nodes form the site's template, and variable nodes are its content slots. Wrappers
are mergeable, so a site's wrapper can be built from any partitioning of its pages.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import attrgetter
from zlib import crc32

from tillhouse.llm.dom import Block

# Size limits that bound the cost of matching. Nodes pruned from a wrapper are treated as variable.
_MAX_CHILDREN = 48
_MAX_NODES = 1000

# Body text tags. Two versions of an article can share these blocks without them being boilerplate.
PROSE_TAGS = frozenset(
    "#text #more p h1 h2 h3 h4 h5 h6 ul ol li blockquote pre".split()
)


@dataclass(eq=False, slots=True)
class Node:
    """A wrapper node. ``digest`` is the hash of its text, or None if the text varies across pages.

    ``unlinked`` is the total number of non-link characters across its pages. ``blocks`` holds the
    source DOM blocks and is only meaningful in a single-page wrapper.
    """

    label: str
    pages: int
    digest: int | None
    unlinked: int
    children: list["Node"]
    blocks: list[Block] = field(default_factory=list)

    @property
    def size(self) -> float:
        return self.unlinked / self.pages

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in breadth-first order."""
        queue = [self]
        for node in queue:
            yield node
            queue += node.children


def of_page(block: Block) -> Node:
    """Build a page's wrapper, collapsing the middle of each same-label leaf run into one node."""
    children = []
    nodes = map(of_page, block.children)
    for (_, is_leaf), run in groupby(
        nodes, lambda node: (node.label, not node.children)
    ):
        children += _truncate_middle(list(run), 1) if is_leaf else run
    if len(children) > _MAX_CHILDREN:
        children = _truncate_middle(children, _MAX_CHILDREN // 2)
    label = f"{block.tag}.{block.name}" if block.name else block.tag
    if not children:
        return Node(label, 1, crc32(block.text.encode()), block.unlinked, [], [block])
    return Node(label, 1, *_summarize_nodes(children), children, [block])


def _summarize_nodes(nodes: list[Node]) -> tuple[int, int]:
    return hash(tuple(node.digest for node in nodes)), sum(
        node.unlinked for node in nodes
    )


def _truncate_middle(nodes: list[Node], keep_per_end: int) -> list[Node]:
    if not (middle := nodes[keep_per_end:-keep_per_end]):
        return nodes
    placeholder = Node(
        "#more",
        1,
        *_summarize_nodes(middle),
        [],
        [b for node in middle for b in node.blocks],
    )
    return [*nodes[:keep_per_end], placeholder, *nodes[-keep_per_end:]]


def align(one: Node, other: Node) -> tuple[int, list[tuple]]:
    """Return the score and the optimal order-preserving alignment of two nodes' children.

    Each matched pair scores 1, plus 1 if the texts are equal. The alignment is an ordered list of
    (child of ``one``, child of ``other``, subtree alignment), with None for an unmatched side.
    """
    left, right = one.children, other.children
    scores = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    child_alignments = {}
    for i in reversed(range(len(left))):
        for j in reversed(range(len(right))):
            scores[i][j] = max(scores[i + 1][j], scores[i][j + 1])
            if left[i].label == right[j].label:
                score, alignment = align(left[i], right[j])
                if score + scores[i + 1][j + 1] >= scores[i][j]:
                    scores[i][j], child_alignments[i, j] = (
                        score + scores[i + 1][j + 1],
                        alignment,
                    )
    alignment, i, j = [], 0, 0
    while i < len(left) or j < len(right):
        if (i, j) in child_alignments:
            alignment.append((left[i], right[j], child_alignments[i, j]))
            i, j = i + 1, j + 1
        elif i < len(left) and scores[i][j] == scores[i + 1][j]:
            alignment.append((left[i], None, []))
            i += 1
        else:
            alignment.append((None, right[j], []))
            j += 1
    return 1 + (one.digest == other.digest) + scores[0][0], alignment


def merge(one: Node, other: Node) -> Node:
    """Merge two wrappers, pruning the least frequent nodes if the result exceeds a size limit."""

    def merge_nodes(
        one: Node | None, other: Node | None, alignment: list[tuple]
    ) -> Node:
        if not (one and other):
            return one or other
        digest = one.digest if one.digest == other.digest else None
        children = [merge_nodes(*match) for match in alignment]
        if len(children) > 2 * _MAX_CHILDREN:
            most_frequent = set(
                sorted(children, key=lambda node: -node.pages)[: 2 * _MAX_CHILDREN]
            )
            children = [node for node in children if node in most_frequent]
        pages = one.pages + other.pages
        unlinked = one.unlinked + other.unlinked
        return Node(one.label, pages, digest, unlinked, children)

    root = merge_nodes(one, other, align(one, other)[1])
    if len(nodes := list(root.walk())) > _MAX_NODES:
        most_frequent = set(sorted(nodes, key=lambda node: -node.pages)[:_MAX_NODES])
        for node in most_frequent:
            node.children = [child for child in node.children if child in most_frequent]
    return root


def iter_template_nodes(node: Node) -> Iterator[Node]:
    """Yield the constant nodes that have a variable parent and occur on most of its pages.

    Duplicates of a single page yield no template, since nothing varies. Constant body text must
    occur on at least three pages and be shorter than the variable content beside it; otherwise the
    pages are treated as versions of the same article.
    """
    if node.digest is not None:
        return
    constant_children = [child for child in node.children if child.digest is not None]
    prose_chars = sum(
        child.unlinked for child in constant_children if child.label in PROSE_TAGS
    )
    variable_chars = node.unlinked - sum(child.unlinked for child in constant_children)
    for child in constant_children:
        if child.pages >= max(2, 0.8 * node.pages):
            if child.label not in PROSE_TAGS or (
                child.pages >= 3 and prose_chars < variable_chars
            ):
                yield child
    for child in node.children:
        yield from iter_template_nodes(child)


def iter_matched_nodes(page: Node, wrapper: Node) -> Iterator[tuple[Node, Node]]:
    """Yield (page node, wrapper node) for each page node that has a match in the wrapper."""
    matches = [(page, wrapper, align(page, wrapper)[1])]
    for page_node, wrapper_node, child_matches in matches:
        if page_node and wrapper_node:
            yield page_node, wrapper_node
            matches += child_matches


def to_json(wrapper: Node) -> str:
    get_fields = attrgetter("label", "pages", "digest", "unlinked", "children")
    return json.dumps(wrapper, default=get_fields)


def from_json(text: str) -> Node:
    def build_node(fields: list) -> Node:
        return Node(*fields[:-1], [build_node(child) for child in fields[-1]])

    return build_node(json.loads(text))
