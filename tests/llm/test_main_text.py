"""Tests for main-text extraction. All pages and their comments are synthetic."""

from __future__ import annotations

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import create_df, to_sorted_tuples
from tests.llm.samples import read_input_rows, generate_text
from thermotide.llm import queries
from thermotide.llm.html_blocks import parse_blocks
from thermotide.llm.main_text import (
    DEFAULT_WEIGHTS,
    best_region,
    fit_weights,
    label_by_markup,
    with_main_text,
)

PAGES_SCHEMA = "page_id long, html string"

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
CHATTER = generate_text(3, 200)
MENU_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST} <a href='/x'>a link</a>.<p>Short.</p><p>{SECOND}</p><p>End</p>"
ARTICLE_TEXT = f"Title {FIRST} a link. Short. {SECOND} End"

# Maps each case name to (page HTML, expected main text).
CASES = {
    "marked": (
        f"<header>Site</header><nav>{MENU_HTML}</nav><div>{CHATTER}</div><article>{ARTICLE_HTML}</article>"
        f"<aside><article>{CHATTER}</article></aside><footer>{CHATTER}</footer>",
        ARTICLE_TEXT,
    ),
    "named by classes": (
        f"<body class='sidebar-left'><div class=cookie-bar>{CHATTER}</div><div class='has-sidebar'>"
        f"<div>{ARTICLE_HTML}</div><div id='comments'><div><p>{CHATTER}</div></div></div>",
        ARTICLE_TEXT,
    ),
    "without any names": (
        f"<div><div>We like cookies</div><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div>"
        "<div><div>All rights reserved</div></div></div>",
        ARTICLE_TEXT,
    ),
    "interrupted": (
        f"<div><p>{FIRST}</p><div class='ad-slot'><p>Buy now</p></div>{MENU_HTML}"
        f"<form><label>Mail</label><input></form><p>{SECOND}</p></div>",
        f"{FIRST} {SECOND}",
    ),
    "with header and comments inside": (
        f"<article><header><h1><a href='/'>Title</a></h1><p>By someone</p></header><p>{FIRST}</p>"
        f"<section class='comments'><article>{CHATTER}</article></section><footer>Tags</footer>",
        f"Title {FIRST}",
    ),
    "wrapped in a form": (f"<form><div>{ARTICLE_HTML}</div></form>", ARTICLE_TEXT),
    "in a wrapper named after the sidebar": (
        f"<div class='content-sidebar-wrap'>{ARTICLE_HTML}<div class='sidebar'>{CHATTER}</div></div>",
        ARTICLE_TEXT,
    ),
    "in a form after a skip link": (
        f"<a href='#top'>Skip</a><div class=header><h1>Site</h1></div><form><div>{ARTICLE_HTML}</div>",
        ARTICLE_TEXT,
    ),
    "marked, in a wrapper named after the sidebar": (
        f"<h1>Site</h1><div class='content-sidebar-wrap'><main>{ARTICLE_HTML}</main>"
        f"<aside>{CHATTER}</aside></div>",
        ARTICLE_TEXT,
    ),
    "in an article named like furniture": (
        f"<p>Welcome</p><article class='post sponsored'>{ARTICLE_HTML}</article>",
        ARTICLE_TEXT,
    ),
    "open to comments": (
        f"<p>{CHATTER}</p><article class='post comments-open'>{ARTICLE_HTML}</article>",
        ARTICLE_TEXT,
    ),
    "after a header that is left open": (
        f"<header>Site<main>{ARTICLE_HTML}</main>",
        ARTICLE_TEXT,
    ),
    "untitled, between a site's title and long comments": (
        f"<div class=header><h1>Site</h1></div><div><p>{FIRST}</p></div>"
        f"<section class=comments><article>{CHATTER}</article></section>",
        FIRST,
    ),
    "named in camel case and by roles": (
        f"<div class=hasSidebar>{ARTICLE_HTML}<div class=userComments><p>{CHATTER}</div>"
        "<p id=cookieNotice>Accept<p role=search>Find<p style='visibility: hidden'>No</div>",
        ARTICLE_TEXT,
    ),
    "after self-closed scripts and titles": (
        f"<script src='a.js'/><svg><title/></svg><article>{ARTICLE_HTML}</article>",
        ARTICLE_TEXT,
    ),
    "with a comment in its code": (
        "<main><pre><code>x = 1 <span class='token comment'># one</span></code></pre></main>",
        "x = 1 # one",
    ),
    "among marked teasers": (
        f"<main><article>{ARTICLE_HTML}<article>{CHATTER}</article></article><article>{SECOND}</article>",
        ARTICLE_TEXT,
    ),
    "beside a marked teaser": (
        f"<div><div>{ARTICLE_HTML}</div></div><article>More</article>",
        ARTICLE_TEXT,
    ),
    "in sections before unnamed comments": (
        f"<main><div><h1>Title</h1><p>{FIRST}</p>{'<div><p>One</p><p>two</p></div>' * 2}</div>"
        f"<div>{f'<div><div>Reader</div><p>{generate_text(4, 30)}</p></div>' * 4}</div></main>",
        f"Title {FIRST} One two One two",
    ),
    "laid out by a table": (
        f"<table><tr><td>Our site<tr><td>{MENU_HTML}</td><td>{ARTICLE_HTML}</td><td>Buy this now</table>",
        ARTICLE_TEXT,
    ),
    "lists and tables": (
        "<main><ul><li>one<li>two</ul><table><tr><td>three<td>four</table>five<br>six</main>",
        "one two three four five six",
    ),
    "references and inline markup": (
        "<P title='a > b'>caf&eacute; &amp;amp; &#x41;&#66; &lt;p&gt;"
        "\n\t un<B>bold</B>ed 1 < 2</P>",
        "café &amp; AB <p> unbolded 1 < 2",
    ),
    "code and hidden parts": (
        "<title>T</title><p>a<!-- <p>no --><script>x='</p><p>no'</script><style>p{}</style>b"
        "<span hidden>no</span><button>no</button>c<svg><path d='x'/></svg></p><script>open",
        "abc",
    ),
    "only furniture": (
        f"<nav>{MENU_HTML}</nav><article></article><footer>Bye</footer>",
        "",
    ),
    "plain text": ("just words", "just words"),
    "cut short": ("<article><p>kept <a href='/cut", "kept"),
    "very long": (f"<article>{f'<p>{FIRST}' * 3000}", " ".join([FIRST] * 3000)),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module", params=["default", "learned elsewhere", "learned here"])
def extracted(request, spark, medium_dir):
    pages_df = create_df(
        spark,
        [(page_id, page) for page_id, (page, _) in enumerate(CASES.values())],
        PAGES_SCHEMA,
    )
    weights = DEFAULT_WEIGHTS
    if request.param != "default":
        sample_pages_df = queries.read_table(spark, medium_dir, "pages")
        training_df = pages_df if request.param == "learned here" else sample_pages_df
        weights = fit_weights(label_by_markup(training_df))
    texts_df = with_main_text(pages_df.withColumn("text", F.lit("mine")), weights).drop(
        "html"
    )
    return dict(zip(CASES, (text for _, text in to_sorted_tuples(texts_df))))


@pytest.mark.parametrize("case", CASES)
def test_extracts_only_article_text(extracted, case):
    assert extracted[case] == CASES[case][1]


def test_extracts_articles_from_sample_pages(spark, large_dir):
    expected = []
    for page in read_input_rows(large_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(
            html.unescape(re.sub("<[^>]+>", " ", re.sub("</?b>", "", article))).split()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_sorted_tuples(
        queries.page_main_text(spark, large_dir)
    ) == to_sorted_tuples(expected)


def test_learns_article_tags_from_labels(spark):
    def build_labelled_page(seed: int) -> tuple[str, str]:
        lines = [generate_text(seed + offset, 3) for offset in range(12)]
        return MENU_HTML + "".join(
            f"<div>{line}</div>" for line in lines
        ) + MENU_HTML, " ".join(lines)

    rows = [
        *map(build_labelled_page, range(200)),
        (None, "x"),
        ("<p>x", None),
        ("<p>x", "not on the page"),
    ]
    weights = fit_weights(create_df(spark, rows, "html string, main_text string"))
    assert all(
        (weight > 0) == kind.endswith("word") for (_, kind), weight in weights.items()
    )
    unseen_html, expected_text = build_labelled_page(999)
    pages_df = create_df(spark, [(None, unseen_html)] * 2, PAGES_SCHEMA)
    assert [row.text for row in with_main_text(pages_df, weights).collect()] == [
        expected_text
    ] * 2
    assert with_main_text(pages_df).first().text != expected_text


def test_empty_input_produces_default_weights(spark):
    empty_df = create_df(spark, [], PAGES_SCHEMA)
    assert fit_weights(label_by_markup(empty_df)) == DEFAULT_WEIGHTS
    assert with_main_text(empty_df).count() == 0


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_best_region_finds_maximum_subarray(scores):
    subarray_sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[index] for index in best_region(scores)) == max(subarray_sums)


@pytest.mark.parametrize(
    "piece",
    ["<", "<a ", "<a b='", "<!--", "<script ", "<b>x", "</i>", "&#9", "<form><h1>"],
)
def test_parses_malformed_html_in_linear_time(piece):
    start_time = time.process_time()
    parse_blocks(piece * 100_000 + "9" * 5000)
    assert time.process_time() - start_time < 10
