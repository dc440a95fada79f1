"""Main text of made-up pages in several layouts."""

from __future__ import annotations

import pytest

from tracelens.llm.main_text import extract_main_text, main_text
from tracelens.llm.storage import read_corpus

LONG = "A fairly long sentence about nothing much that goes on for some twenty words so that it reads like real text."
AROUND = [
    '<nav><ul><li><a href="/a">Alpha</a></li><li>Beta</li></ul></nav>',
    f"<header><p>{LONG}</p></header>",
    f"<footer>&copy; someone &middot; {LONG}</footer>",
    f'<aside>{LONG}</aside>',
    f'<div class="ad">{LONG}\nMore.</div>',
    f'<div id="cookie-notice"><p>{LONG}</p></div>',
    f"<form><label>Name</label><input name=x><p>{LONG}</p><textarea>typed</textarea><button>Send</button></form>",
    f'<section class="reader-comments"><p>{LONG}</p><p>Short.</p></section>',
    f"<div class='left_sidebar'>{LONG}</div>",
    '<script>var t="</p><p>no</p>";</script><style>p{margin:0}</style><!-- <p>gone</p> -->',
]


@pytest.mark.parametrize("extra", AROUND)
@pytest.mark.parametrize("main", ["article", "main"])
def test_only_the_article_stays(extra, main):
    inner = "" if extra.startswith("<header>") else extra  # an article's own header is part of it
    page = f"<!DOCTYPE html><html><head><title>T</title></head><body>{extra}<{main}><h1>Head &amp; line</h1><p><b>One\n  two<br>three.<p>X</p><ul><li>item</ul><p>{LONG}</p>{inner}</{main}>{extra}</body></html>"
    assert main_text(page) == f"Head & line\nOne two three.\nX\nitem\n{LONG}"


@pytest.mark.parametrize("extra", AROUND)
def test_pages_without_an_article(extra):
    body = f"<div><h1>A headline here</h1><p>{LONG}</p><p>{LONG} &eacute;&#233;</p></div>"
    assert main_text(f"<html><body>{extra}{body}{extra}</body></html>") == f"A headline here\n{LONG}\n{LONG} éé"


@pytest.mark.parametrize("extra", AROUND)
def test_short_texts_and_lists_without_an_article(extra):
    body = f"<div class='page with-sidebar'><div id='content'><div class='post-header'><h1>Head</h1></div><p>{LONG}</p><p>Short.</p><ul><li>one<li>two</ul></div></div>"
    assert main_text(f"<html><body>{extra}{body}{extra}</body></html>") == f"Head\n{LONG}\nShort.\none\ntwo"


def test_plain_text_and_articles_of_any_size():
    assert main_text("Just  a line") == "Just a line"
    assert main_text(f"<article><p>{LONG * 30}</p></article><p>{LONG}</p><article><p>Tiny.</p></article>") == f"{LONG * 30}\nTiny."


@pytest.mark.parametrize(
    "extra",
    [
        '<svg class="icon" viewBox="0 0 9 9"/>', "<svg/>", "<svg><path d='M0 0'/><text>Icon</text></svg>",
        "<datalist id=d><option value=a></datalist>", "<datalist><option>One<option>Two</datalist>",
        "<select><option>One<option selected>Two</select>", "<option>One</option>", "<option value=a>",
    ],
)
def test_hidden_elements_without_end_tags(extra):
    article = f"<article><h1>Head</h1><p>{LONG}</p></article>"
    assert main_text(f"<html><body>{extra}{article}</body></html>") == f"Head\n{LONG}"
    assert main_text(f"<html><body>{extra}{article}<svg></svg><select><option>x</option></select></body></html>") == f"Head\n{LONG}"


@pytest.mark.parametrize("name", ["layout sidebar-right", "header-fixed", "post category-social"])
def test_names_do_not_hide_the_main_text(name):
    comments = f"<section class='comments'><article><p>{LONG}</p></article></section>"
    text = f"<h1>Head</h1><p>{LONG}</p><p>{LONG}</p>"
    assert main_text(f"<body><div class='{name}'><article>{text}</article>{comments}</div></body>") == f"Head\n{LONG}\n{LONG}"
    assert main_text(f"<body><div class='{name}'>{text}</div><div class='sidebar'>{LONG}</div></body>") == f"Head\n{LONG}\n{LONG}"


RELATED = "<h3>Read on</h3><ul><li><a href=/a>Another story</a><li><a href=/b>One more story from here</a><li><a href=/c>Third</a></ul>"


@pytest.mark.parametrize(
    "extra", [RELATED, f"<div>{RELATED}</div>", "<div><a href=/buy>Buy our lamps at half the price today</a></div>", f"<nav data-u=/x/>{LONG}</nav>", f"<div class=ad/>{LONG}</div>"]
)
@pytest.mark.parametrize("tag", ["p", "div"])
def test_words_and_links_decide_inside_an_article(extra, tag):
    # Made-up link lists and adverts without telling names.
    linked = f"<{tag}>See <a href=/1>the long report of last year</a> and <a href=/2>the answer</a>.</{tag}>"
    page = f"<body><article data-u=/x/><h1><a href=/>Head</a></h1><p>{LONG}</p>{extra}<h2>Next</h2>{linked}<p>{LONG}</p>{extra}</article><p>{LONG}</p></body>"
    assert main_text(page) == f"Head\n{LONG}\nNext\nSee the long report of last year and the answer.\n{LONG}"


@pytest.mark.parametrize("part", ["<p class='share-price'>{}</p>", "<section id='related-work'><p>{}</p></section>", "<div class=search_results>{}</div>"])
def test_compound_names_mean_their_last_word(part):
    assert main_text(f"<article><h1>Head</h1><p>{LONG}</p>{part.format('Up by two.')}</article>") == f"Head\n{LONG}\nUp by two."


def test_tables(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<article><p>cut off <a hre"), (3, "u", "<p"), (None, "u", "<article>" + "<p>word</p>" * 50_000)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id bigint, url string, html string, text string")
    got = extract_main_text(pages).collect()
    assert sorted((r.page_id or 0, r.text[:20], r.n_chars) for r in got) == [(0, "word\nword\nword\nword\n", 249_999), (1, "", 0), (2, "", 0), (3, "", 0), (3, "cut off", 7)]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_sample_pages_lose_menus_and_keep_paragraphs(spark, data_dir):
    pages = read_corpus(spark, str(data_dir / "sf0.01"), "pages")
    import html
    import re

    for r in extract_main_text(pages).join(pages.select("page_id", "html"), "page_id").collect():
        article = re.search(r"<article>(.*?)(</article>|$)", r.html, re.S)[1]
        pieces = re.split(r"</?(?:p|h1)>", article)
        want = [" ".join(html.unescape(re.sub(r"<[^>]*>", " ", p)).split()) for p in pieces]
        assert r.text == "\n".join(w for w in want if w)
