import html
import random
import re

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import generate_text
from tests.support import assert_same_rows, to_dicts, create_df, read_dicts
from tillhouse.llm import dom, html_extraction, jobs, wrappers
from tillhouse.llm.html_extraction import extract_text

# All pages and hosts in this file are synthetic test data.
PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def extract_without_wrapper(page: str) -> str:
    return html_extraction._SiteExtractor(None).main_text(page)


def render_paragraphs(blocks: list[str]) -> str:
    return "".join(f"<p>{block}</p>" for block in blocks)


def generate_non_semantic_page(rng, blocks: list[str]) -> str:
    """Generate a page with non-semantic markup and boilerplate around and inside the article."""
    links = "".join(
        f"<li><a href='/'>{generate_text(rng, 3)}</a>" for _ in range(rng.randint(2, 6))
    )
    ad = f"<div class=q>{generate_text(rng, 8)}</div>" * rng.randrange(2)
    return f"""<div><div>The Daily Example</div><ul>{links}</ul></div>{ad}
        <div><div class=k><h1>{blocks[0]}</h1><div>Tell your friends</div>
        {render_paragraphs(blocks[1:])}<p>Thank you for reading.</p></div>
        <div class=z><div><p>{generate_text(rng, 9)}</p><p>{generate_text(rng, 9)}</p></div></div></div>
        <div class=y>{"Small print that is longer than any article. " * 80}</div>"""


@pytest.mark.parametrize(
    "page, text",
    [
        ("plain &amp; simple&#33; &lt;b&gt;", "plain & simple! <b>"),
        (
            "<p>one\n <b>wo</b>rd<p>two<br>lines<br> <br>three",
            "one word\ntwo lines\nthree",
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- x --><p>a",
            "a",
        ),
        (
            "<article>a<ul><li>b<li><a>c</a></ul>d<table><tr><td>e<td>f</table>",
            "a\nb\nc\nd\ne\nf",
        ),
        ("<nav>menu</nav><footer>foot</footer>", ""),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1></header><p>story",
            "T\nstory",
        ),
        (
            "<article><p>a<aside>b</aside><form>c</form><p hidden>d<p class=ad-slot>e<p>f",
            "a\nf",
        ),
        (
            "<article><p>a</article><div id=userComments><article>a long remark</article></div>",
            "a",
        ),
        ("<form><div class=with-sidebar><h1>T</h1><p>a</p></div></form>", "T\na"),
        ("<nav><a>never closed</a><article><h1>T</h1><p>a</article>", "T\na"),
        ("<b><article><p>a</b>b</p></i></div><![if x]><![?]><p>c<a href='", "ab\nc"),
        ("<div>" * 5000 + "deep<p>down", "deep\ndown"),
    ],
    ids=range(12),
)
def test_extracts_main_text_without_wrapper(page, text):
    assert extract_without_wrapper(page) == text


def test_tree_alignment_preserves_order_and_prefers_equal_text():
    left, right = (
        wrappers.of_page(dom.parse(page))
        for page in (
            "<h2>a</h2><div>b</div><p>c</p>",
            "<p>c</p><h2>z</h2><div>x</div><div>b</div>",
        )
    )
    score, alignment = wrappers.align(left, right)
    texts = [
        tuple(node and node.blocks[0].text for node in match[:2]) for match in alignment
    ]
    assert (score, texts) == (
        4,
        [(None, "c"), ("a", "z"), (None, "x"), ("b", "b"), ("c", None)],
    )


def test_induces_wrappers_from_non_semantic_markup(spread_out):
    rng = random.Random(1)
    articles = [
        [generate_text(rng, 40) for _ in range(rng.randint(2, 9))] for _ in range(90)
    ]
    hosts = ["hot.example"] * 80 + ["Small.example:8080", "small.example"] * 5
    rows = [
        (i, f"http://{hosts[i]}/{i}", generate_non_semantic_page(rng, article))
        for i, article in enumerate(articles)
    ]
    assert "Tell your friends" in extract_without_wrapper(
        rows[0][2]
    ) or "Small print" in extract_without_wrapper(rows[0][2])
    pages_df = create_df(spread_out, PAGES_SCHEMA, rows).repartition(5)
    wrappers_df = html_extraction.induce_wrappers(pages_df)
    page_counts = {
        row["host"]: wrappers.from_json(row["wrapper"]).pages
        for row in to_dicts(wrappers_df)
    }
    assert page_counts == {"hot.example": 80, "small.example": 10}
    expected = enumerate(map("\n".join, articles))
    assert_same_rows(
        extract_text(pages_df, wrappers_df).select("page_id", "text"), expected
    )


@pytest.mark.parametrize(
    "caption", ["", "<h3>Was Leser sagen</h3>", "<h3>{} comments</h3>"]
)
def test_excludes_unmarked_comments_and_ads(spark, caption):
    rng, rows, expected = random.Random(3), [], []
    for page_id in range(12):
        article, n_comments = [generate_text(rng, 20) for _ in range(3)], rng.randint(
            1 if caption else 2, 9
        )
        comments = (
            f"<div><b>{generate_text(rng, 1)}</b><p>{generate_text(rng, 50)}</div>"
            for _ in range(n_comments)
        )
        page = f"""<div><h1>{article[0]}</h1><p>{article[1]}<div>Ad <a>{generate_text(rng, 6)}</a></div>
                   <p>{article[2]}<div>{caption.format(n_comments)}{"".join(comments)}</div></div>"""
        rows.append((page_id, "//news.example", page))
        expected.append((page_id, "\n".join(article)))
    assert_same_rows(
        extract_text(create_df(spark, PAGES_SCHEMA, rows)).select("page_id", "text"),
        expected,
    )


def test_duplicate_and_revised_articles_are_not_treated_as_boilerplate(spark):
    rng = random.Random(2)
    article = [generate_text(rng, 30) for _ in range(6)]
    sites = {
        "copies": [("<div>{}</div>", article)] * 3,
        "adverts": [
            (f"<div class=ad>{i}</div><div>{{}}</div>", article) for i in range(3)
        ],
        "clock": [
            (f"<div>{i}</div><article>{{}}</article>", article) for i in range(3)
        ],
        "versions": [("<article>{}</article>", [*article, str(i)]) for i in range(4)],
    }
    cases = [(host, *page) for host, pages in sites.items() for page in pages]
    rows = [
        (0, f"//{host}", layout.format(render_paragraphs(blocks)))
        for host, layout, blocks in cases
    ]
    result_df = extract_text(create_df(spark, PAGES_SCHEMA, rows)).select("url", "text")
    assert_same_rows(
        result_df, [(f"//{host}", "\n".join(blocks)) for host, _, blocks in cases]
    )


def test_handles_edge_case_rows(spark):
    blocks = [f"block {i}" for i in range(30_000)]
    long_page = "".join(
        f"<h2>{a}</h2><p>{b}</p>" for a, b in zip(blocks[::2], blocks[1::2])
    )
    rows = [
        (i, "http://a.example", page)
        for i, page in enumerate([None, "", long_page], start=1)
    ]
    rows += [(None, None, "<p>x"), (None, None, "<p>x"), (4, "no url", "<p>y")]
    conflicting_columns = {name: lit(name) for name in ("text", "host", "wrapper")}
    pages_df = create_df(spark, PAGES_SCHEMA, rows).withColumns(conflicting_columns)
    expected_texts = ["", "", "\n".join(blocks), "x", "x", "y"]
    assert_same_rows(
        extract_text(pages_df).select("page_id", "text", "host"),
        [(row[0], text, "host") for row, text in zip(rows, expected_texts)],
    )
    assert extract_text(create_df(spark, PAGES_SCHEMA, [])).isEmpty()


def test_page_texts_job_extracts_each_article(spark, medium_dir):
    expected = []
    for page in read_dicts(medium_dir, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(jobs.page_texts(spark, medium_dir), expected)
