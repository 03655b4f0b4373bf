"""Tests for wrapper inference and main-text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, LONG_TEXT, random_text
from yieldloom.llm import queries
from yieldloom.llm.main_text import (
    HOSTS_IN_MEMORY,
    infer_wrappers,
    extract_main_text,
    build_page_wrapper,
    with_main_text,
)
from yieldloom.llm.wrappers import dumps, empty_wrapper, generalise, loads

PAGES_SCHEMA = "page_id long, url string, html string"


def build_wrapper(*pages):
    wrapper = empty_wrapper()
    for page in pages:
        generalise(wrapper, build_page_wrapper(page))
    return loads(dumps(wrapper))


def make_semantic_page(rng):
    """Return a page with semantic HTML markup and its expected article text."""
    blocks = [random_text(rng, rng.randint(2, 30)) for _ in range(rng.randint(2, 6))]
    comments = "".join(
        f"<article><p>{random_text(rng, 90)}</p></article>"
        for _ in range(rng.randint(0, 3))
    )
    page = (
        f"<html><head><title>{blocks[0]}</title></head><body class='comments-open'><header><h1>Site</h1></header>"
        f"<div id=cookieNotice>{random_text(rng, 9)}</div><div class='page has-sidebar'><main><article><h1>{blocks[0]}</h1>"
        f"<p>{blocks[1]}<div class='ad-slot'>{random_text(rng, 9)}</div>{''.join(f'<p>{block}</p>' for block in blocks[2:])}"
        f"<form><label>Mail</label><button>Send</button></form></article><section id='comments'>{comments}</section>"
        f"</main><aside><p>{random_text(rng, 200)}</p></aside></div><footer>{random_text(rng, 9)}</footer></body></html>"
    )
    return page, " ".join(blocks)


def make_non_semantic_page(rng):
    """Return a page without semantic markup and its article text, identifiable only by comparing the host's pages."""
    blocks = [random_text(rng, rng.randint(25, 40)) for _ in range(rng.randint(2, 7))]
    links = "".join(
        f"<div><a href='/'>{random_text(rng, 20)}</a></div>"
        for _ in range(rng.randint(2, 9))
    )
    commenters = random_text(rng, rng.randint(0, 8)).split()
    comments = "".join(
        f"<div class=r><h4>{commenter}</h4><p>{random_text(rng, 30)}</p></div>"
        for commenter in commenters
    )
    page = (
        f"<div class=a>{links}</div><div class=b><p>{'We store your visit. ' * 90}</p></div><div class=c>"
        f"<h1>{blocks[0]}</h1><p>{'</p><p>'.join(blocks[1:])}</p><div class=d>Tell a friend</div></div>"
        f"<div class=e>{comments}</div><div class=f>{random_text(rng, 12)}</div>"
    )
    return page, " ".join(blocks)


def make_wide_menu_page(layout, n_links, page_id):
    """Return a non-semantic page with a boilerplate notice and a menu in which every item has a unique tag."""
    menu = "".join(f"<x-{i}><a href=/>Go</a></x-{i}>" for i in range(n_links))
    return (
        f"<div class={layout}><div class=a>{menu}</div><div class=b><p>{'We store your visit. ' * 9}</p></div>"
        f"<div class=c><h1>Title {page_id}</h1><p>Story {page_id}.</p></div></div>"
    )


def test_mismatches_generalise_to_text_slots_optionals_and_repeats():
    wrapper = build_wrapper(
        "<h1>Books</h1><p>by the first author</p><dl><dt>a<dd>b</dl>",
        "<h1>Books</h1><h2>new</h2><p>by the second author</p><dl><dt>c<dd>d<dt>e<dd>f<dd>g</dl>",
        "<h1>Books</h1><p>by the third author</p><p>more</p>",
    )
    assert wrapper.expression() == (
        "<h1>#fixed</h1>(<h2>#text</h2>)?(<p>#text</p>)+(<dl>(<dt>#text</dt>(<dd>#text</dd>)+)+</dl>)?"
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(["p", "h2", "pre", "ul"]), max_size=9),
        min_size=1,
        max_size=4,
    )
)
def test_wrapper_matches_all_input_pages_and_preserves_blocks(layouts):
    texts = [
        [f"{page_id}-{block_id}" for block_id in range(len(tags))]
        for page_id, tags in enumerate(layouts)
    ]
    pages = [
        "".join(f"<{tag}>{text}</{tag}>" for tag, text in zip(*page))
        for page in zip(layouts, texts)
    ]
    wrapper = build_wrapper(*pages)
    for page, blocks in zip(pages, texts):
        assert re.fullmatch(wrapper.expression(), re.sub(r"\d-\d", "#text", page))
        assert extract_main_text(page, wrapper) == " ".join(blocks)


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<p>a &amp;lt; b&#233;&nbsp;&copy;\n c</p>", "a &lt; bé © c"),
        (
            "<article><P>un<B>bro</b>ken<br>line<p>next</article><footer>end",
            "unbroken line next",
        ),
        (
            "<p>a<script>var t = '</p><p>no';</script>b<!-- <p>no --><style>p{}</style></p>",
            "ab",
        ),
        (
            "<p title='a > b'>1 < 2 and <a href=x>a link</a> stay here</p></div></span>",
            "1 < 2 and a link stay here",
        ),
        (
            "<article><p>seen<span hidden>no</span></p><div hidden>no</div><p style='display: none'>no</article>",
            "seen",
        ),
        (
            "<article><ul><li>one<li>two</ul><table><tr><td>3<td>4<tr><td>5</table></article>",
            "one two 3 4 5",
        ),
        ("<nav><a href=/>Home</a></nav><article></article><footer>end</footer>", ""),
        ("no markup at all", "no markup at all"),
        ("<p>cut short<a href='", "cut short"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>text" + "<a " * 50_000, "text"),
    ],
    ids=range(11),
)
def test_extracts_main_text_from_single_page(page, expected):
    assert (
        extract_main_text(page, build_wrapper(page))
        == extract_main_text(page, empty_wrapper())
        == expected
    )


def test_duplicate_articles_are_not_treated_as_boilerplate():
    pages = [
        f"<div class=ad>{'offer ' * n}</div><article><h1>Title</h1><p>One story.</p></article>"
        for n in range(9)
    ]
    assert extract_main_text(pages[0], build_wrapper(*pages)) == "Title One story."


def test_keeps_shared_headings_followed_by_article_text():
    pages = [
        f"<article><h1>Dish {n}</h1><h2>Needs</h2><ul><li>{n} eggs</ul><table><tr><th>Time<td>{n} h</table>"
        f"<h3>Method</h3><p>Stir {n} times.</p><h4>See also</h4><ol><li><a href=/>Dish {n + 1}</a></ol></article>"
        for n in range(5)
    ]
    assert (
        extract_main_text(pages[2], build_wrapper(*pages))
        == "Dish 2 Needs 2 eggs Time 2 h Method Stir 2 times."
    )


@pytest.mark.parametrize(
    "tag, n_times", [("blockquote", 1), ("pre", 1), ("blockquote", 10)]
)
def test_keeps_rarely_shared_passages_and_drops_frequent_boilerplate(tag, n_times):
    pages = [
        f"<article><h1>Title {n}</h1><p>Story {n}.</p>{f'<{tag}>Shared.</{tag}>' * n_times * (n < 3)}"
        f"{'<div>Tell a friend</div>' * (n < 16)}</article>"
        for n in range(20)
    ]
    merged = build_wrapper(*pages[::2])
    generalise(merged, build_wrapper(*pages[1::2]))
    for wrapper in (build_wrapper(*pages), build_wrapper(*reversed(pages)), merged):
        assert (
            extract_main_text(pages[0], wrapper)
            == "Title 0 Story 0." + " Shared." * n_times
        )


def test_wrapper_merges_all_layouts_without_losing_text():
    pages = [
        f"<article><x-{page_id}>story {page_id}</x-{page_id}></article>"
        for page_id in range(1050)
    ]
    wrapper = build_wrapper(*pages)
    assert len(wrapper.walk()) == 2 + 2 * len(pages)
    assert extract_main_text(pages[-1], wrapper) == f"story {len(pages) - 1}"


def test_detects_boilerplate_on_pages_with_thousands_of_terms():
    pages = [make_wide_menu_page("wide", 1500, page_id) for page_id in range(4)]
    assert extract_main_text(pages[0], build_wrapper(*pages)) == "Title 0 Story 0."


@pytest.mark.parametrize("layouts", [("old", "new"), ("new", "old")])
def test_large_wrappers_merge_in_any_order(layouts):
    first_pages, second_pages = (
        [make_wide_menu_page(layout, 600, page_id) for page_id in range(4)]
        for layout in layouts
    )
    wrapper = build_wrapper(*first_pages)
    generalise(wrapper, build_wrapper(*second_pages))
    assert (
        extract_main_text(first_pages[1], wrapper)
        == extract_main_text(second_pages[1], wrapper)
        == "Title 1 Story 1."
    )


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_extracts_articles_with_and_without_semantic_markup(request, session):
    rng = random.Random(6)
    cases = [("labelled", *make_semantic_page(rng)) for _ in range(30)] + [
        ("bare", *make_non_semantic_page(rng)) for _ in range(30)
    ]
    cases.append(("single", *make_semantic_page(rng)))
    rows = [
        (page_id, f"https://{host}.example/{page_id}", page)
        for page_id, (host, page, _) in enumerate(cases)
    ]
    actual = with_main_text(
        request.getfixturevalue(session).createDataFrame(rows, PAGES_SCHEMA)
    ).orderBy("page_id")
    assert [row.text for row in actual.collect()] == [
        article for _, _, article in cases
    ]


def test_infers_one_wrapper_per_host_from_all_pages(spark):
    n_hosts = 2 * HOSTS_IN_MEMORY + 1
    pages = spark.range(3 * n_hosts, numPartitions=2).selectExpr(
        f"concat(elt(int(id div {n_hosts}) + 1, 'http://h', 'HTTPS://me@H', '//h'), id % {n_hosts}, ':80/?') AS url",
        "concat('<h1>Site</h1><p>story ', id) AS html",
    )
    wrappers = infer_wrappers(pages).collect()
    assert Counter(row.expression for row in wrappers) == {
        "<h1>#fixed</h1><p>#text</p>": n_hosts
    }


def test_sample_page_text_matches_article_elements(spark, corpus_dir):
    expected = {}
    for page in spark.read.parquet(f"{corpus_dir}/pages.parquet").collect():
        article_html = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected[page.page_id] = (page.url, text, len(text))
    assert {
        row.page_id: row[1:] for row in queries.page_texts(spark, corpus_dir).collect()
    } == expected


def test_handles_edge_case_rows(spark):
    url = "http://a.example/"
    rows = [(1, url, None), (2, url, ""), (None, None, "<p>x"), (4, "no url", "<p>y")]
    pages = spark.createDataFrame(
        rows + [(5, url, f"<p>{LONG_TEXT}")] * 3, PAGES_SCHEMA
    )
    actual = with_main_text(
        pages.withColumns(
            {name: F.lit("mine") for name in (*CONFLICTING_COLUMN_NAMES, "text")}
        )
    ).collect()
    expected = {(1, ""): 1, (2, ""): 1, (None, "x"): 1, (4, "y"): 1, (5, LONG_TEXT): 3}
    assert Counter((row.page_id, row.text) for row in actual) == expected
    assert all(row.host == row.wrapper == row.row == "mine" for row in actual)
    assert with_main_text(spark.createDataFrame([], PAGES_SCHEMA)).count() == 0
