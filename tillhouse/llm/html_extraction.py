"""Main text extraction from web pages using per-host wrapper induction.

Each task pre-aggregates its pages into one wrapper per host. Only the wrappers are shuffled, so
this scales to hosts of any size. Each page is then aligned with its host's wrapper, and blocks that
match the template are dropped. Menus, adverts and comments also vary between pages, so the article
is identified as the slot with most of the host's variable text, after excluding boilerplate
detected by markup, caption or structure.
"""

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    xxhash64,
)

from tillhouse.llm import dom, wrappers
from tillhouse.llm.batches import map_rows
from tillhouse.llm.corpus import broadcast_if_small, temp_column_name, sanitize_text
from tillhouse.llm.dom import Block
from tillhouse.sources.scratch import materialize

_HOSTS_PER_TASK = 256
_MERGE_TASKS_PER_HOST = 64
_WRAPPERS_SCHEMA = "host STRING, wrapper STRING"

_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_MAX_BYLINE_WORDS = 6
# Captions that introduce comment sections, adverts and related content.
_CAPTION = re.compile(
    r"[\W\d]*((reader|user)s?'? )?(comments?|replies|responses|advertisement|sponsored"
    r"|related( articles| posts| stories)?|leave a (comment|reply))[\W\d]*",
    re.IGNORECASE,
)


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Return one row per ``host`` in ``url``, with a JSON ``wrapper`` induced from all its pages."""

    def build_partial_wrappers(rows: Iterable[tuple]) -> Iterator[tuple]:
        cache: dict[str, wrappers.Node] = {}
        for host, html in rows:
            wrapper = wrappers.of_page(dom.parse(html))
            for node in wrapper.walk():
                node.blocks = []
            cache[host] = (
                wrappers.merge(cache.pop(host), wrapper) if host in cache else wrapper
            )
            if len(cache) > _HOSTS_PER_TASK:
                lru_host = next(iter(cache))
                yield lru_host, wrappers.to_json(cache.pop(lru_host))
        yield from (
            (host, wrappers.to_json(wrapper)) for host, wrapper in cache.items()
        )

    def merge_wrappers(rows: Iterable[tuple]) -> Iterator[tuple]:
        for host, partials in groupby(rows, itemgetter(0)):
            partials = (wrappers.from_json(wrapper) for _, wrapper in partials)
            yield host, wrappers.to_json(reduce(wrappers.merge, partials))

    host_pages = pages.select(
        _extract_host().alias("host"), sanitize_text("html").alias("html")
    ).dropna()
    wrappers_df = map_rows(host_pages, build_partial_wrappers, _WRAPPERS_SCHEMA)
    salt = pmod(xxhash64("wrapper"), lit(_MERGE_TASKS_PER_HOST))
    for keys in (["host", salt], ["host"]):
        sorted_df = wrappers_df.repartition(*keys).sortWithinPartitions(
            "host", "wrapper"
        )
        wrappers_df = map_rows(sorted_df, merge_wrappers, _WRAPPERS_SCHEMA)
    return materialize(wrappers_df, "wrappers")


def extract_text(pages: DataFrame, host_wrappers: DataFrame | None = None) -> DataFrame:
    """Add or replace ``text`` with the main text of each full ``html`` page, one block per line.

    Character references are decoded, and whitespace within a block is collapsed to a single space.
    The text is empty if the page is null or has no article. Wrappers are induced from ``pages``
    unless ``host_wrappers`` is provided. If a page has no host, or its host has only duplicates of
    it, extraction relies on the page's own markup.
    """
    if host_wrappers is None:
        host_wrappers = induce_wrappers(pages)

    def extract_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        get_extractor = lru_cache(_HOSTS_PER_TASK)(_SiteExtractor)
        for html_batch, wrapper_batch in batches:
            texts = (
                get_extractor(w.as_py()).main_text(html.as_py())
                for html, w in zip(html_batch, wrapper_batch)
            )
            yield pa.array(texts, pa.string())

    host_col = temp_column_name("host")
    wrapper_col = temp_column_name("wrapper")
    lookup = broadcast_if_small(
        host_wrappers.select("host", "wrapper").toDF(host_col, wrapper_col)
    )
    extract_udf = arrow_udf(extract_batches, "string").asNondeterministic()
    return (
        pages.join(lookup, _extract_host() == col(host_col), "left")
        .withColumn("text", extract_udf(sanitize_text("html"), wrapper_col))
        .drop(host_col, wrapper_col)
    )


def _extract_host() -> Column:
    host = regexp_extract("url", r"^\s*(?:[\w+.-]+:)?//(?:[^/?#]*@)?([^/?#:\s]+)", 1)
    return nullif(lower(host), lit(""))


class _SiteExtractor:
    """Extracts main text from a host's pages using its wrapper."""

    def __init__(self, wrapper_json: str | None):
        self._wrapper = wrapper_json and wrappers.from_json(wrapper_json)
        self._template = (
            set(wrappers.iter_template_nodes(self._wrapper)) if wrapper_json else set()
        )

    def main_text(self, html: str) -> str:
        page = dom.parse(html)
        page_wrapper = wrappers.of_page(page)
        template, typical_sizes = set(), {}
        for node, host_node in wrappers.iter_matched_nodes(
            page_wrapper, self._wrapper or page_wrapper
        ):
            if host_node in self._template:
                template.update(node.blocks)
            typical_sizes |= dict.fromkeys(
                node.blocks, host_node.size / len(node.blocks)
            )
        # If only boilerplate varies, all pages share one article, so retry without the template.
        slots = _slots(page, template, typical_sizes) or _slots(
            page, set(), typical_sizes
        )
        return (
            "\n".join(b.text for b in _find_article_block(slots).walk() if b.text)
            if slots
            else ""
        )


def _contains_tag(block: Block, *tags: str) -> bool:
    return any(node.tag in tags for node in block.walk())


def _unlinked_text_length(block: Block) -> float:
    return sum(node.unlinked for node in block.walk())


def _is_boilerplate(block: Block, template: set[Block]) -> bool:
    """Return whether a block looks like boilerplate: a link, captioned section or list of posts."""
    if block.tag not in ("div", "section"):
        return False
    if not block.children:
        return block.unlinked < len(block.text) / 2 or bool(
            _CAPTION.fullmatch(block.text)
        )
    first, *rest = block.children
    if _CAPTION.fullmatch(first.text):
        return True
    if (
        first in template
        and first.tag in _HEADINGS
        and all(child.tag == "div" for child in rest)
    ):
        return True
    posts = rest if first.tag in _HEADINGS else block.children
    return len(posts) > 1 and all(
        _is_post(post) and post.name == posts[0].name for post in posts
    )


def _is_post(block: Block) -> bool:
    """Return whether a block starts with a byline rather than an article section heading."""
    if (
        block.tag != "div"
        or len(block.children) < 2
        or block.children[0].tag in (*_HEADINGS, "p")
    ):
        return False
    return 0 < len(block.children[0].text.split()) <= _MAX_BYLINE_WORDS


def _slots(
    page: Block, template: set[Block], typical_sizes: dict[Block, float]
) -> Block | None:
    """Prune template and boilerplate blocks, giving each leaf its typical size for the host."""
    half_length = _unlinked_text_length(page) / 2

    def contains_article(block: Block) -> bool:
        return _contains_tag(block, "main") or (
            _contains_tag(block, "h1", "article")
            and _unlinked_text_length(block) > half_length
        )

    def prune(block: Block, in_article: bool) -> Block | None:
        if block in template and not contains_article(block):
            return None
        if _is_boilerplate(block, template) and not _contains_tag(
            block, "h1", "article", "main"
        ):
            return None
        if block.is_furniture and not _contains_tag(block, "main"):
            has_title = _contains_tag(block, "h1")
            if not (
                has_title
                and (
                    in_article
                    or _contains_tag(block, "article")
                    or _unlinked_text_length(block) > half_length
                )
            ):
                return None
        if not block.children:
            size = typical_sizes.get(block, block.unlinked) if block.unlinked else 0
            return Block(block.tag, block.name, text=block.text, unlinked=size)
        in_article |= block.tag in ("article", "main")
        children = [
            subtree for child in block.children if (subtree := prune(child, in_article))
        ]
        pruned = Block(block.tag, block.name, children=children)
        is_menu = not (
            in_article
            or _unlinked_text_length(pruned)
            or _contains_tag(pruned, "h1", "article")
        )
        return pruned if children and not is_menu else None

    return prune(page, False)


def _find_article_block(block: Block) -> Block:
    """Descend to the slot with the most text, preserving the heading and its paragraphs."""
    while block.tag != "article" and block.children:
        total = _unlinked_text_length(block)
        with_title = [child for child in block.children if _contains_tag(child, "h1")]
        with_article_tag = [
            child for child in block.children if _contains_tag(child, "article", "main")
        ]
        with_article_tag = [
            child
            for child in with_article_tag
            if child in with_title or _unlinked_text_length(child) >= total / 5
        ]
        with_title_and_body = [
            child
            for child in with_title
            if child.children and _unlinked_text_length(child) >= total / 4
        ]
        candidates = (
            [child for child in with_article_tag if child in with_title]
            or with_article_tag
            or with_title_and_body
        )
        best = max(candidates or block.children, key=_unlinked_text_length)
        siblings = [child for child in block.children if child is not best]
        if not with_article_tag:
            has_prose = any(
                child.tag in wrappers.PROSE_TAGS and not child.name
                for child in siblings
            )
            if has_prose or not (
                with_title_and_body
                or (_unlinked_text_length(best) >= 0.6 * total and best.children)
            ):
                break
        if with_title and best not in with_title:
            heading = next(b for b in with_title[0].walk() if b.tag == "h1")
            heading_precedes = block.children.index(
                with_title[0]
            ) < block.children.index(best)
            return Block(
                block.tag,
                children=[heading] * heading_precedes + [_find_article_block(best)],
            )
        block = best
    return block
