"""Test main-text extraction on synthetic pages, including intentionally malformed HTML."""

from __future__ import annotations

import html
import re

import pytest

from tests.llm.support import create_df
from tests.support import collect_sorted, sql_rows
from winback.llm import queries
from winback.llm.main_text import extract_main_text, select_content_paths
from winback.llm.page_layout import Page

BOILERPLATE_HTML = """<head><title>Site</title><style>p{}</style><script>x="</p><p>no"</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav>Home</nav><div id="cookieBar">We use cookies</div>
<ul><li><a href=/a>First link</a><li><a href=/b>Second link</a></ul>{}
<aside>Side</aside><section class="comments"><article><p>A long comment by a reader of the page</p></article></section>
<form><label>Mail</label><textarea><p>x</textarea></form><footer>Legal</footer>"""


@pytest.mark.parametrize(
    "article",
    [
        "<article><h1>Title</h1><p>One &amp;\n <b>t</b>wo.<p> Three </article>",
        "<ARTICLE><header><h1><a href='>'>Title</a></h1></header>One &#38; two.<br/>Three<footer>Tags</ARTICLE>",
        "<div class=x><h1>Title</h1><div class='post-body'><p>One &amp;&nbsp;two.</p><p>Three</p></div></div>",
        "<main><h1>Title</h1><p>One & two.<span class=ad>Buy</span><p class=promo>Buy<p>Three<!-- <p>no --></main>",
        "<div><p>Title<div hidden>no</div><p>One & two.<button>Go</button><p style='display: none'>no</p>Three</div>",
        "<form><div class=sidebar-wrap><main><ol><li>Title<li>One & two.</ol><h2 id=comments>Three</h2></main></form>",
        "<div><section>Title</section><section>One & two.</section><section>Three</section></div>",
        "<table><tr><td>Weather<td><h1>Title</h1><p>One & two.<p>Three<td>Quote</table>",
        "<div class=c1>Hi</div><div><h1>Title</div><div class=c2>One & two.</div><div class=c2>Three</div>",
        "<article><h1>Title</h1>One & two.<p>Three</p><article>Hi</article><div><h3>2 Comments</h3>Hi</article>",
    ],
)
def test_extracts_article_without_boilerplate(article):
    assert (
        Page(BOILERPLATE_HTML.replace("{}\n", article)).main_text()[0]
        == "Title\nOne & two.\nThree"
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("", ""),
        (BOILERPLATE_HTML.replace("{}\n", ""), ""),
        ("plain 1 < 2 </b></div>", "plain 1 < 2"),
        ("<p>&lt;b&gt; stays &amp;amp;<script>never closed", "<b> stays &amp;"),
        ("<p>cut <a href='", "cut"),
        ("&#" + "9" * 5000 + ";", "�"),
        ("<div>" * 50_000 + "deep", "deep"),
        ("<b>" * 50_000 + "</i>" * 50_000 + "flat" + "<a " * 50_000, "flat"),
    ],
    ids=range(8),
)
def test_handles_malformed_markup(markup, text):
    assert Page(markup).main_text()[0] == text


def test_host_content_paths_select_article_over_longer_replies(spark):
    def make_page(page_id, article, replies):
        return f"<div class='k{page_id + 100} box'><p>{article}</p></div><div class='z'><p>{replies}</p></div>"

    reply_heavy_html = make_page(9, "Short.", "A very long reply. " * 20)
    pages = [
        (i, f"https://www.a.test/{i}", make_page(i, "A proper article.", "Ok"))
        for i in range(4)
    ]
    pages += [
        (i, "http://a.test/video", "<section>Another layout.</section>") for i in (4, 5)
    ]
    pages += [
        (6, "HTTP://me@A.test:80/x", reply_heavy_html),
        (7, "http://b.test", reply_heavy_html),
        (8, None, "<p>No host"),
    ]
    pages = create_df(spark, [*pages, (9, "http://a.test", None)], "pages")
    assert collect_sorted(select_content_paths(pages)) == [
        ("a.test", ["body/div.box.k", "body/section"])
    ]
    assert [
        text for _, text in collect_sorted(extract_main_text(pages), "page_id", "text")
    ] == [
        *["A proper article."] * 4,
        *["Another layout."] * 2,
        "Short.",
        ("A very long reply. " * 20).strip(),
        "No host",
        "",
    ]


def test_sample_page_texts_match_article_elements(spark, folders):
    expected = []
    for page_id, url, markup in sql_rows(
        folders["large"], "FROM pages ORDER BY page_id"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted(queries.page_texts(spark, folders["large"])) == expected
