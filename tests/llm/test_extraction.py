"""Tests that extraction keeps the full article and removes boilerplate. All pages are synthetic."""

from __future__ import annotations

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import collect_by_id, documents, random_text, read_sample_table
from tests.support import to_sorted_rows, sample_data_dir
from tillhouse.llm.extraction import extract_main_text, extract_article
from tillhouse.llm.reports import extract_page_texts

BLOCKS = ["Title", random_text(1, 80), "Short.", random_text(2, 40), "End."]
BODY = "".join(f"<p>{text}</p>" for text in BLOCKS[1:])
ARTICLE = f"<h1>Title</h1>{BODY}"
REPLIES = "".join(f"<div><p>{random_text(20 + n, 60)}</p></div>" for n in range(8))
MENU = "<ul>" + "".join(f'<li><a href="/{n}">Part {n}</a>' for n in range(6)) + "</ul>"
HTML_FRAGMENTS = "<p> </p> <li> <nav> </nav> <a href=x> <![x <!-- &# < </ > x".split()
HTML_FRAGMENTS += "<h1> </h1> <h2> </h2> <div> </div> <article> </article> <main> <form> Comments".split()
LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{MENU}</nav><article>{ARTICLE}</article>"
    f"<aside><p>{random_text(3, 200)}</aside><footer>{random_text(4, 50)}</footer>",
    "unnamed": f"<div>{MENU}</div><div><span><b>Sign in</b></span></div><div>{ARTICLE}</div>"
    f"<div>{MENU}</div><div><i>2024</i> <i>Example</i></div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td>{MENU}<tr><td><b>Imprint</b></table>",
    "titled": "<article><header>" + ARTICLE.replace("</h1>", "</h1></header>"),
    "wrapped": f'<form><div class="layout sidebar-right">{MENU}<div>{ARTICLE}</div></div></form>',
    "sections": f"{MENU}<div><section>"
    + ARTICLE.replace("<p>Short", "</section><section><p>Short")
    + "</section></div><div>Imprint</div>",
    "replies": f"<article>{ARTICLE}<article><b>Ann</b><p>{random_text(7, 300)}</p></article></article>"
    f"<article><h3>Next</h3><p>{random_text(8, 60)}</p></article>",
    "flat": f"{MENU}{ARTICLE}{MENU}<div><b>Imprint</b></div>",
    "comments": f'<div class="has-sidebar"><div id="cookieNotice">{random_text(5, 60)}</div>'
    f'<main>{ARTICLE}<section class="comment-list"><article><p>{random_text(6, 300)}</article></section>',
    "inner": f'<article><div class="ad-slot">Buy</div>{ARTICLE}<form><p>Mail <input></form>{MENU}'
    '<p hidden>Unseen</p><script>var end = "</article>"</script></article>',
    "announced comments": f"<article>{ARTICLE}<div><h3>8 Comments</h3>{REPLIES}</div></article>",
    "longer comments": f"<div><h2>Title</h2>{BODY}</div><div><h2>Kommentare</h2>{REPLIES}</div>",
    "site name": f"<div><h1>Site</h1></div><div>{ARTICLE}</div>",
    "header in main": f"<header>Site</header><main><header><h1>Title</h1></header>{BODY}</main>",
    "named header": f'<article><div class="header"><h1>Title</h1></div>{BODY}</article>',
    "entry header": f'<div><header class="entry-header"><h1>Title</h1></header><div>{BODY}</div>',
    "title outside": f"<main><h1>Title</h1><article>{BODY}</article></main>",
    "subtitle outside": f"{MENU}<div><h2>Title</h2><div>{BODY}</div></div>{MENU}",
    "title apart": f'{MENU}<div><h1>Title</h1><p class="share">Share<div>{BODY}</div></div>',
    "heading with an id": f'<article><h1 id="social-media-ads">Title</h1>{BODY}</article>',
    "numbered parts": f'{MENU}<div class="part" id="p1">'
    + ARTICLE.replace(
        "Short.</p>", 'Short.</p></div><p class="ad">Buy<div class="part" id="p2">'
    ),
    "wrapped subtitle": f"<form><div>{MENU}</div><div><h2>Title</h2>{BODY}</div></form>",
    "remark": f'<article class="comments-open">{ARTICLE}</article><div id="comments">{REPLIES}',
    "unclosed menu": f"<nav>{MENU}<main>{ARTICLE}</main>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<html><head><title>Tab</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert extract_article(page).split("\n\n") == BLOCKS


def test_handles_character_references_whitespace_and_inline_markup():
    page = "<p> a&amp;b\n\t&#233;<b>c</b><br>d <span class='share'>Tweet</span> e<p><i>unclosed"
    assert extract_article(page) == "a&b éc d e\n\nunclosed"


def test_handles_oversized_numeric_character_references():
    page = f"<p title='&#{'1' * 5000};'>a&#{'1' * 5000};b&#{'0' * 5000}65;"
    assert extract_article(page) == "a\N{REPLACEMENT CHARACTER}bA"


def test_comments_only_page_returns_empty_text():
    assert (
        extract_article(
            f'<nav>{MENU}</nav><div id="comments"><h2>Your views</h2>{REPLIES}'
        )
        == ""
    )


@pytest.mark.parametrize(
    "repeated", ["<li>x</li>", "<article><p>x</p>", "<div><p>x<p>y"]
)
def test_parses_deeply_nested_html_within_time_limit(repeated):
    start_time = time.process_time()
    assert extract_article("<div>" * 30_000 + repeated * 30_000)
    assert time.process_time() - start_time < 15


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    text = extract_article(" ".join(fragments))
    assert text == text.strip()


def test_report_extracts_articles_from_sample_pages(spark):
    results = collect_by_id(
        extract_page_texts(spark, sample_data_dir("sf0.1")), "page_id"
    )
    for page in read_sample_table("sf0.1", "pages"):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        ]
        text = "\n\n".join(filter(None, blocks))
        row = results[page["page_id"]]
        assert (row["url"], row["text"], row["n_chars"]) == (
            page["url"],
            text,
            len(text),
        )


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = random_text(1, 200_000)
    edge_cases = [(None, None), (1, ""), (1, ""), (2, f"<nav>{MENU}"), (3, "𝄞 bare")]
    edge_cases.append((4, "<div>" * 9999 + long_text))
    pages = documents(spark, edge_cases).selectExpr("*", "text AS html")
    assert to_sorted_rows(extract_main_text(pages), "doc_id", "text", "n_chars") == [
        *[(doc_id, "", 0) for doc_id in (None, 1, 1, 2)],
        (3, "𝄞 bare", 6),
        (4, long_text, len(long_text)),
    ]
    assert extract_main_text(pages.limit(0)).isEmpty()
