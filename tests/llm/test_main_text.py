"""Tests for main-text extraction. All pages, including the malformed ones, are synthetic."""

import re
from html import unescape

import pytest

from bassin.llm.jobs import read
from bassin.llm.main_text import (
    LineBlockConfig,
    extract_main_text,
    find_dense_spans,
    with_main_text,
)
from bassin.operators.frames import create_small_dataframe
from tests.llm.corpus import generate_text, with_placeholder_columns
from tests.support import rows

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 50)
CHATTER = generate_text(3, 70)
BODY = f"<h1>A title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
ARTICLE = f"A title {FIRST} Yes. {SECOND}"
LINKS = "".join(f'<a href="/{i}">{generate_text(i, 4)}</a> ' for i in range(12))

LAYOUTS = {
    "named elements": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main>{BODY}</main><aside>{CHATTER}</aside>",
    "named classes": f'<div id="cookieNotice">{CHATTER}</div><div>{BODY}</div><ol class="comment-list"><li>{CHATTER}',
    "no names": f"<div><div>{LINKS}</div><div>We use cookies.</div></div><div>{BODY}</div><div><p>© 2024</p></div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>{LINKS}</table>",
    "unnamed comments": f"<div>Welcome back</div><article>{BODY}</article><div><p>{CHATTER}</p></div>",
    "furniture within": f'<article><header><h1><a href="/">A title</a></h1></header><p>{FIRST}<p class="ad">Buy'
    f'<p>Yes.<form><p>Sign up</p></form><div><div><p>{SECOND}</div></div><section id="comments"><article>{CHATTER}',
    "all in a form": f'<form><div class="has-sidebar"><article>{BODY}</article></div><button>Go</button></form>',
    "misleading wrapper": f'<div class="content-sidebar-wrap"><article>{BODY}</article>'
    f'<div class="sidebar">{CHATTER}</div></div><div>All rights reserved.</div>',
    "misleading article": f'<article class="post comments-open">{BODY}<div id="comments">{CHATTER}</div></article>',
    "teaser with a headline": f'<div class="related"><article><h1>Other</h1>{CHATTER}</article></div><div>{BODY}</div>',
    "unnamed teaser": f"<div>{BODY}</div><div><article><p>{generate_text(4, 12)}</p></article></div>",
    "picture and advert within": f'<div><h1>A title</h1><p>{FIRST}</p><div><img></div><div class="ads">Buy</div>'
    f"<p>Yes.</p><p>{SECOND}</p></div>",
    "scripts": f'<title>T</title><script>x = "</p><p>{CHATTER}"</SCRIPT ><!-- <p>{CHATTER} -->'
    f"<style>p{{}}</style>{BODY}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}") == ARTICLE


@pytest.mark.parametrize("n_teasers", [1, 8])
def test_extracts_unmarked_body_despite_long_teasers(n_teasers):
    assert ARTICLE in extract_main_text(
        f"<div>{BODY}</div>" + f"<article><p>{CHATTER}</p></article>" * n_teasers
    )


@pytest.mark.parametrize(
    "after", ["", f"<div><p>{CHATTER * 5}</p></div>"], ids=["alone", "long comments"]
)
def test_preserves_article_links_and_short_final_paragraph(after):
    html = f'<article>{BODY}<ul><li><a href="/1">One</a><li><a href="/2">Two</a></ul><div><div><p>End.</article>'
    assert extract_main_text(html + after).startswith(f"{ARTICLE} One Two End.")


def test_dense_spans_start_at_density_surge_and_end_at_drop():
    lengths = [9, 0, 0, 0, 5, 0, 150, 0, 80, 0, 0, 3, 0, 0, 0, 20, 0, 0, 0, 300]
    assert list(find_dense_spans(lengths, LineBlockConfig(window=3, surge=200))) == [
        (4, 14),
        (19, 20),
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a &amp;amp; &lt;b&gt;\n\t&#233;&#x1F600; </p><p>wo<b>rd</b><br>s",
            "a &amp; <b> é😀 word s",
        ),
        ('<p title="a > b">1 < 2</p></div></span>', "1 < 2"),
        (
            "<article><p>Hm.</p></article><footer>A far longer footer than the article</footer>",
            "Hm.",
        ),
        ("<p>cut off <a href='x", "cut off"),
        (
            "<p>seen<p hidden>unseen<p style='display: none'>unseen<!-- never closed <p>",
            "seen",
        ),
        (f"&#{'9' * 5000}; &#{'0' * 5000}65;", "� A"),
        (
            '<h2 id="on-cookies">On cookies</h2><pre>x <span class="comment"># why</span></pre>',
            "On cookies x # why",
        ),
        (LINKS, ""),
    ],
    ids=range(8),
)
def test_strips_markup_and_decodes_entities_once(html, text):
    assert extract_main_text(html) == text


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>", "</i>", "<a x='", "<!--", "<script>", "<li><p>", "<"]
)
def test_parses_pathological_markup_in_linear_time(unit):
    assert extract_main_text(f"<p>text</p>{unit * 50_000}").startswith("text")


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = generate_text("long", 100_000)
    pages = [
        (None, None),
        (1, ""),
        (2, "<p>😀"),
        (2, "<p>😀"),
        (3, f"<p>{long_text}</p><p>End."),
    ]
    pages = with_placeholder_columns(
        create_small_dataframe(spark, pages, "page_id bigint, html string"),
        "text n_chars",
    )
    expected = [
        (None, "", 0),
        (1, "", 0),
        (2, "😀", 1),
        (2, "😀", 1),
        (3, f"{long_text} End.", len(long_text) + 5),
    ]
    assert rows(with_main_text(pages), "page_id", "text", "n_chars") == expected
    assert with_main_text(pages.limit(0)).isEmpty()


def test_extracts_articles_from_sample_pages(spark, sample):
    for html, text in rows(
        with_main_text(read(spark, sample, "pages")), "html", "text"
    ):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        assert text == " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())


def test_text_density_alone_extracts_most_sample_articles(spark, sample):
    pages = [html for (html,) in rows(read(spark, sample, "pages", "html"))]
    non_semantic_pages = (
        re.sub(r'(?<=[</])(article|nav|footer|div class="ad")>', "div>", html)
        for html in pages
    )
    assert sum(
        extract_main_text(original) == extract_main_text(modified)
        for original, modified in zip(pages, non_semantic_pages)
    ) >= 0.95 * len(pages)
