"""Test article extraction on hand-written pages. All pages and their user comments are synthetic."""

import html
import random
import re

import pytest

from tests.llm.support import LONG_TEXT, to_multiset, generate_text, read_sample_rows
from walletlake.llm.html_text import extract_pages, extract_main_text
from walletlake.llm.jobs import page_texts

ONE = generate_text(1, 60)
TWO = generate_text(2, 45)
CHATTER = generate_text(3, 50)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>Yes.</p><p>{TWO}</p>"
TEXT = f"Title\n{ONE}\nYes.\n{TWO}"
LINKS = "<ul>" + '<li><a href="/">Another page</a></li>' * 6 + "</ul>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article>"
    f"<section><h2>Readers</h2><article><p>{CHATTER}</p></article></section></main><footer>{CHATTER}</footer>",
    "named classes": f'<div id="cookieNotice">{CHATTER}</div><div class="post">{BODY}</div>'
    f'<div class="comment-list"><p>{CHATTER * 20}</p></div>',
    "no hints at all": f"<div>{LINKS}</div><div>We use cookies.</div><div>{BODY}</div><div>{LINKS}</div>"
    f"<div><div><b>Sam</b><p>{CHATTER}</p></div></div><div>Imprint</div>",
    "furniture inside": f"<article><header><h1>Title</h1><p>By Sam</p></header><p>{ONE}</p><aside>{CHATTER}</aside>"
    f'<div class="ad-slot">Buy now</div><p>Yes.<script>let p = "</p>"</script></p><p hidden>Unseen</p><p>{TWO}</p>'
    f"{LINKS}<form><label>Mail</label><button>Send</button></form></article>",
    "wrapped in a form": f'<form><div class="has-sidebar"><div>{BODY}</div><div class="sidebar">{CHATTER}</div></div>',
    "sections": f"<div>{LINKS}</div><h1>Title</h1><section><p>{ONE}<p>Yes.</section><section><p>{TWO}</section>",
    "table": f"<table><tr><td>Site<tr><td>{LINKS}<td>{BODY}<td><p>{CHATTER}</p><tr><td>Imprint</table>",
    "divisions as paragraphs": f"<div>{LINKS}</div><div>{BODY.replace('p>', 'div>')}</div><div>{CHATTER}</div>",
    "flat": f'<div>{CHATTER}</div>{LINKS}{BODY}{LINKS}<p class="small">Imprint</p>',
    "equal boxes": f'<div class="box">{LINKS}</div><div class="box">{BODY}</div><div class="box"><p>{CHATTER}</div>',
    "comments in its box": f"<div>{BODY}<div><h3>Readers</h3><div><b>Sam</b><p>{CHATTER}</p></div></div></div>",
    "bare": BODY,
    "classes that name topics": f'<article class="post category-social tag-ads">{BODY}</article>'
    f'<div id="comments"><p>{CHATTER * 5}</p></div>',
    "unclosed header": f"<header>{LINKS}<article>{BODY}</article>",
    "comments under a heading": f"<article>{BODY}<section><h2>Comments</h2><div><p>{CHATTER}</div></section></article>",
    "counted comments": f"<main>{BODY}<h3>2 Kommentare</h3><ol><li>{CHATTER}<li>{CHATTER}</ol></main>",
    "comments as articles": f"<article>{BODY}{f'<article><b>Sam</b><p>{CHATTER}</p></article>' * 4}</article>",
    "microdata": f'<div itemprop="articleBody">{BODY}</div><div itemprop="comment"><p>{CHATTER * 20}</p></div>',
    "byline under the headline": f"<div>{LINKS}</div><div><h1>Title</h1><div>By Sam</div>"
    f'<div class="text"><p>{ONE}</p><p>Yes.</p><p>{TWO}</p></div></div>',
    "titled advert": f'<article>{BODY}<section id="sponsored"><h2>Sponsored</h2><p>{CHATTER}</section></article>',
    "unclosed link target": f'<div><a name="top">{BODY}</div>',
    "custom elements": f"<sidebar-layout><article>{BODY}<amp-ad>Buy now</amp-ad>"
    f"<cookie-banner><p>{CHATTER}</p></cookie-banner></article></sidebar-layout>",
    "labels for screen readers": f'<article aria-label="How we share">{BODY}<i class="sr-only">End</i>'
    f'<div aria-label="Advertisement">{CHATTER}</div></article>',
    "comment widgets": f'<main>{BODY}<div id="disqus_thread">{CHATTER}</div><div id="respond">{CHATTER}</div></main>',
    "header of a post": '<header><h1>Site</h1></header><div class="post"><header><h1>Title</h1></header>'
    f"<p>{ONE}<p>Yes.<p>{TWO}</div>",
    "header named for its entry": f'<div class="entry-header"><h1>Title</h1></div><div><p>{ONE}<p>Yes.<p>{TWO}</div>',
    "players and controls": f"<article>{BODY}<video>Your browser is too old.</video><label>Mail</label></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<html><head><title>Tab</title><style>p {{}}</style></head><body>{LAYOUTS[layout]}</body></html>"
    assert (
        extract_main_text(page)
        == extract_main_text(page.replace("><", ">\n  <"))
        == TEXT
    )


@pytest.mark.parametrize(
    "wrapper", ["form", 'div class="page-with-sidebar"', 'article class="has-comments"']
)
def test_extracts_wrapped_article_without_h1(wrapper):
    assert (
        extract_main_text(
            f"<{wrapper}><div>{LINKS}</div><div>{BODY.replace('h1', 'h2')}</div>"
        )
        == TEXT
    )


def test_site_name_above_menu_is_not_treated_as_headline():
    assert (
        extract_main_text(
            f"<div><h1>Site</h1>{LINKS}<div>{BODY.replace('h1', 'h2')}</div></div>"
        )
        == TEXT
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            '<section id="binary-search"><h2>Binary search</h2><p>Halve it.</p></section>',
            "Binary search\nHalve it.",
        ),
        (
            '<div class="section-header"><h2>Outlook</h2></div><p>Fine.</p>',
            "Outlook\nFine.",
        ),
        (
            '<table><tr class="header"><th>Town<th>Age<tr><td><a href="/">Paris</a><td>3</table>',
            "Town\nAge\nParis\n3",
        ),
        ('<table><tr class="ad"><td>Buy now<tr><td>Paris<td>3</table>', "Paris\n3"),
        (
            '<ul><li>See <a href="/">the long manual</a><li>Then try it</ul>',
            "See the long manual\nThen try it",
        ),
        (
            "<h2>Comments</h2><p>They start with a hash.</p>",
            "Comments\nThey start with a hash.",
        ),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
        (
            "<h2>Advertisement</h2><div><p>Buy now</p></div><h2>Outlook</h2><p>Fine.</p>",
            "Outlook\nFine.",
        ),
    ],
)
def test_keeps_content_that_resembles_or_follows_boilerplate(markup, text):
    assert extract_main_text(f"<article>{BODY}{markup}</article>") == f"{TEXT}\n{text}"


def test_boilerplate_only_page_yields_empty_text():
    assert (
        extract_main_text(
            f"<nav>{LINKS}</nav><form><h2>Sign in</h2><p>{ONE}</p></form><footer>{TWO}</footer>"
        )
        == ""
    )


def test_falls_back_to_text_to_tag_ratio_without_hints():
    tag_heavy_html = "".join(f"<i><b>{word}</b></i> " for word in (CHATTER * 2).split())
    assert (
        extract_main_text(
            f"<div><div>{tag_heavy_html}</div></div>{LINKS}<div><p>{ONE}</p></div>{LINKS}"
        )
        == ONE
    )


def test_handles_entities_whitespace_and_inline_markup():
    page = "<article><p> a&amp;b &lt;c&gt;\n\t&#233;&euro; <b>bo</b>ld<!-- no --> <a>link</a></p><ul><li>x<li>y</ul>"
    assert extract_main_text(page) == "a&b <c> é€ bold link\nx\ny"


def test_handles_malformed_html():
    rng = random.Random(2)
    fragments = "<p> </p> <div> </div> <article> </article> <a> <li> <br> </br> <h1> <nav> <![x[ <!-- < & &#x <td> word"
    for _ in range(3000):
        assert "<p>" not in extract_main_text(
            "".join(rng.choices(fragments.split(), k=12))
        )
    assert extract_main_text("<div>" * 20_000 + ONE) == ONE


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "u", None),
        (2, None, ""),
        (None, "u", f"<nav>{LINKS}</nav>"),
        (3, "u", BODY),
        (3, "u", BODY),
    ]
    schema = "page_id long, url string, html string"
    pages_df = spark.createDataFrame([*rows, (4, "u", LONG_TEXT)], schema).selectExpr(
        "*", "1 AS text"
    )
    expected = [
        (1, "u", ""),
        (2, None, ""),
        (None, "u", ""),
        (3, "u", TEXT),
        (3, "u", TEXT),
        (4, "u", LONG_TEXT),
    ]
    assert to_multiset(extract_pages(pages_df)) == to_multiset(expected)
    assert extract_pages(spark.createDataFrame([], schema)).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in read_sample_rows(
        sample_dir, "pages", ["page_id", "url", "html"]
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", article.replace("<b>", ""))
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(page_texts(spark, sample_dir)) == to_multiset(expected)
