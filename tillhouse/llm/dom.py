"""Parse possibly malformed HTML into a tree of blocks whose leaves hold the text."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Elements grouped by their effect on text: block elements separate it, void elements have no
# content, and the content of non-text elements is ignored.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)

# The open elements that a start tag implicitly closes, such as list items without end tags.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_INLINE_CONTENT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())

# Tags, roles and class name keywords that mark the boilerplate around an article.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement alert aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer form header masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo related replies share sidebar
    social sponsor sponsored subscribe toolbar widget""".split()
)

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_TAG_START = re.compile("<[A-Za-z/!?]")
_MAX_DEPTH = 64


@dataclass(eq=False, slots=True)
class Block:
    """An element, or a text node between elements if the tag is ``#text``."""

    tag: str
    name: str = ""
    is_furniture: bool = False
    children: list["Block"] = field(default_factory=list)
    text: str = ""
    unlinked: int = 0

    def walk(self) -> Iterator["Block"]:
        """Yield this block and its descendants in document order."""
        stack = [self]
        while stack:
            yield (block := stack.pop())
            stack += reversed(block.children)


def parse(html: str) -> Block:
    """Parse a page into a tree of text blocks. ``unlinked`` counts a leaf's non-link characters."""
    builder = _TreeBuilder()
    builder.feed(html)
    # If the page is truncated inside a tag, do not flush the parser's buffer as text.
    if not _TAG_START.match(builder.rawdata):
        builder.close()
    builder.close_elements(0)
    builder.end_text()
    return builder.blocks[0]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks = [Block("#page")]
        self._open: list[tuple[str, Block | None, bool]] = []
        self._open_tags: Counter[str] = Counter()
        self._hiding = self._unseen = 0
        self._text: list[str] = []
        self._unlinked = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._unseen:
            self.end_text()
            while (
                open_tag := self.blocks[-1].tag
            ) in _INLINE_CONTENT_TAGS or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        elif tag == "br" and not self._hiding:
            if self._after_break:
                self.end_text()
            self._text.append(" ")
            self._after_break = True
        elif tag == "a":
            self.handle_endtag(tag)
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return

        attr_map = {key: value or "" for key, value in attrs}
        names = (
            " ".join(attr_map.get(key, "") for key in ("role", "class", "id"))
            if attr_map
            else ""
        )
        is_boilerplate = not _BOILERPLATE_KEYWORDS.isdisjoint(
            [tag, *map(str.lower, _NAME_WORD.findall(names))]
        )
        is_hidden = bool(
            tag in _NON_TEXT_TAGS
            or "hidden" in attr_map
            or _HIDDEN_STYLE.search(attr_map.get("style", ""))
            or (is_boilerplate and tag not in _BLOCK_TAGS)
        )
        block = None
        if tag in _BLOCK_TAGS and not self._unseen and len(self.blocks) < _MAX_DEPTH:
            name = (
                "".join(_NAME_WORD.findall(names.split()[0])) if names.strip() else ""
            )
            block = Block(tag, name[:40], is_boilerplate)
            self.blocks.append(block)
        self._open.append((tag, block, is_hidden))
        self._open_tags[tag] += 1
        self._hiding += is_hidden
        self._unseen += tag in _NON_TEXT_TAGS

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        depth = len(self._open) - 1
        while self._open[depth][0] != tag:
            depth -= 1
        if tag in _BLOCK_TAGS or self._open[depth][2]:
            self.close_elements(depth)
        else:
            # Closing a misnested inline element leaves the blocks within it open.
            del self._open[depth]
            self._open_tags[tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._hiding:
            self._text.append(data)
            if text_length := len(data.strip()):
                self._after_break = False
                self._unlinked += 0 if self._open_tags["a"] else text_length

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do, because the base class may raise."""
        return self.parse_bogus_comment(i)

    def close_elements(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, block, is_hidden = self._open.pop()
            if tag in _BLOCK_TAGS and not self._unseen:
                self.end_text()
            self._open_tags[tag] -= 1
            self._hiding -= is_hidden
            self._unseen -= tag in _NON_TEXT_TAGS
            if block and self.blocks.pop().children:
                if len(block.children) == 1 and block.children[0].tag == "#text":
                    text_node = block.children.pop()
                    block.text, block.unlinked = text_node.text, text_node.unlinked
                self.blocks[-1].children.append(block)

    def end_text(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self.blocks[-1].children.append(
                    Block("#text", text=text, unlinked=self._unlinked)
                )
            self._text, self._unlinked = [], 0
