"""Tests for main text extraction. The inline HTML pages are synthetic."""

import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dwellmark.llm.main_text import (
    extract_main_text,
    main_text,
    gaussian_smooth,
    two_means_threshold,
)
from dwellmark.llm.queries import page_main_texts
from tests.support import assert_rows_equal, table

ONE, TWO, CHATTER = (" ".join([word] * 60) for word in ("first", "second", "chatter"))
ARTICLE_TAIL_HTML = f"<p>Short.</p><p>{TWO}</p><p>End.</p>"
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p>{ARTICLE_TAIL_HTML}"
ARTICLE_TEXT = f"Title\n\n{ONE}\n\nShort.\n\n{TWO}\n\nEnd."
LINKS_HTML = "<ul>" + '<li><a href="/x">Some other page</a></li>' * 8 + "</ul>"
HTML_FRAGMENTS = "<p> </p> <h1> <div> </div> <nav> </html> <main> <article> <li> <![ <! <a &# ; > x <b hidden>".split()

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><article><p>{CHATTER * 5}</p></article></section></main>
        <aside><p>{CHATTER}</p></aside><footer>{CHATTER}</footer>""",
    "named": f"""<body class="has-sidebar"><div id="cookieNotice">{CHATTER}</div><div class="post">{ARTICLE_HTML}</div>
        <div class="user_comments"><p>{CHATTER}</p></div><div role="complementary">{CHATTER}</div>""",
    "unnamed": f"""<div><div>{LINKS_HTML}</div><div>Buy our things now</div><div>{ARTICLE_HTML}</div>
        <div><h3>More</h3>{LINKS_HTML}</div><div>All rights reserved by the owners of this site.</div></div>""",
    "meaningless names": f"""<div class="k1"><p>{CHATTER}</p></div><div class="k2">{ARTICLE_HTML}</div><div class="k3">
        <div class="k4"><b>Ann</b><p>{CHATTER * 3}</p></div><div class="k4"><b>Bo</b><p>Yes.</p></div></div>""",
    "title above the body": f"""<div><div><h1>Title</h1><div>{ONE}</div><div class="k1">{ARTICLE_TAIL_HTML}</div>
        </div><div class="k2"><p>Weather: fine</p><p>Tides: high</p></div></div>""",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<td>Weather: fine<tr><td>Write to us</table>",
    "flat": f"<div>Welcome</div>{LINKS_HTML}{ARTICLE_HTML}<div>All rights reserved.</div>",
    "all in a form": f'<form><div class="menu">Home</div><div>{ARTICLE_HTML}</div><input><button>Go</button></form>',
    "interrupted": "<article>"
    + ARTICLE_HTML.replace(
        "<p>Short",
        f'<div class="ad">{CHATTER}</div><form>Mail</form><p hidden>x</p><script>"</p>"</script><!-- y --><p>Short',
    ),
    "in sections": f"""<div><h1>Title</h1><section><p>{ONE}<p>Short.</section>
        <section><div>{TWO}</div></section><section><p>End.</p></section><div>Other things</div></div>""",
    "headed article": f"<article><header><h1>Title</h1><p>Share this</p></header>{ONE}{ARTICLE_TAIL_HTML}<footer>Tags</footer>",
    "line breaks": f"<div>{LINKS_HTML}</div><div><h1>Title</h1>{ONE}<br><br>Short.<br> <br>{TWO}<br/><br/>End.</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<!DOCTYPE html><html><head><title>Tab</title><style>p {{}}</style></head>{LAYOUTS[layout]}"
    assert main_text(page) == ARTICLE_TEXT


def test_prefers_short_article_over_long_unmarked_boilerplate():
    assert (
        main_text(
            f"<div><p>{CHATTER}<p>{CHATTER}</div><article><h1>Hi</h1><p>Yes.</p></article>"
        )
        == "Hi\n\nYes."
    )


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<p> a&amp;b&nbsp;&#233;\n\t<b>bo</b>ld<br>next &lt;p&gt; <a href='x'>link</a><ul><li>one<li>two</ul>"
    assert main_text(page) == "a&b é bold next <p> link\n\none\n\ntwo"


def test_gaussian_smoothing_and_two_means_threshold():
    assert gaussian_smooth(np.eye(9)[4]).round(3).tolist() == [
        0,
        0.004,
        0.054,
        0.242,
        0.399,
        0.242,
        0.054,
        0.004,
        0,
    ]
    assert two_means_threshold(np.array([1.0, 9.0, 0.5, 7.0, 2.0, 8.0])) == 7


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_blocks(fragments):
    text = main_text("".join(fragments))
    assert text == "\n\n".join(" ".join(block.split()) for block in text.split("\n\n"))


def test_extracts_articles_from_sample_pages(spark, medium_dir):
    expected = []
    for page in pq.read_table(f"{medium_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<.*?>", "", block)).split()
            for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(" ".join(words) for words in blocks if words)
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(page_main_texts(spark, medium_dir), expected)


def test_handles_edge_case_pages_and_empty_input(spark):
    cases = [
        (None, 0),
        ("", 0),
        (f"<nav>{ONE}</nav>", 0),
        ("🏠", 1),
        ("🏠", 1),
        ("&#" + "9" * 5000, 1),
    ]
    cases += [("<div>" * 30_000 + "deep", 4), ("<p>word</p>" * 50_000, 6 * 50_000 - 2)]
    pages = table(spark, "html string, expected bigint", cases).selectExpr(
        "*", "1 AS Text"
    )
    assert_rows_equal(
        extract_main_text(pages).select("expected", "n_chars"),
        [(n_chars, n_chars) for _, n_chars in cases],
    )
    assert extract_main_text(pages.limit(0)).count() == 0
