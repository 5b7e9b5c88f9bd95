"""Main text of pages, on small pages made up for the tests and on pages with a marked article."""

import html as escapes
import os
import re

import pytest

from logweave.llm import queries
from logweave.llm.main_text import Trees, extract, fit_trees, main_text
from logweave.llm.tables import corpus_table

BODY = "<h1>A  title &amp; more</h1><p>First <b>bold</b>ly said.<br>Then<p>" + "More words of the story follow here, and they go on. " * 8 + "</p>"
TEXT = "A title & more First boldly said. Then " + ("More words of the story follow here, and they go on. " * 8).strip()


@pytest.fixture(scope="module")
def trees(spark, data_dir):
    return fit_trees(corpus_table(spark, os.path.join(data_dir, "sf0.01"), "pages"))


def test_only_the_article_stays(trees):
    around = (
        '<header><a href="/">Site</a></header><nav><ul><li><a>One</a><li><a>Two</a></ul></nav><div class="cookie-notice">We use cookies.</div>{}'
        '<form>Name <input></form><div id="comments"><p>Great read, thank you so much for it!</p></div><aside>Read on</aside><footer>&copy; us</footer>'
    )
    for article in (f"<article>{BODY}</article>", f"<main><div>{BODY}</div><div class='advert'>Buy now!</div></main>", f'<div class="post-content">{BODY}</div>', f"<div>{BODY}</div>"):
        page = f"<html><head><title>T</title><script>var a='</p>'</script></head><body>{around.format(article)}</body></html>"
        assert extract(page, trees) == TEXT
        assert article.startswith("<div>") or extract(page, Trees()).find(TEXT) >= 0


def test_marks_around_the_article_do_not_count(trees):
    menu = '<nav><a href="/">Home</a> <a href="/a">All stories</a></nav><div class="sidebar"><article>Read this too</article></div>'
    for wrapper in (
        '<body class="single right-sidebar">{}</body>',
        '<body><div class="page has-header">{}</div></body>',
        '<body><form id="main-form" action="/">{}</form></body>',
        '<body class="nav-open"><div id="header-wrap"><div class="content-sidebar">{}</div></div></body>',
    ):
        for article in (f"<article>{BODY}</article>", f'<div class="post-content">{BODY}</div>', f"<div>{BODY}</div>"):
            assert extract(f"<html>{wrapper.format(menu + article)}</html>", trees) == TEXT


def test_marked_parts_of_a_sentence_go(trees):
    story = "A story with many words that go on and on. " * 6
    page = f'<article><p>{story}One <span class="advert">Buy <b>now</b></span> two <i>three</i><a class="share-button">Share</a>.</p></article>'
    assert extract(page, trees) == f"{story}One two three ."


def test_a_head_ends_without_its_end_tag():
    for page in (
        f"<html><head><title>T</title><body><article>{BODY}</article></body></html>",
        f"<head><meta charset=utf-8><noscript><img src=x></noscript><title>T</title><article>{BODY}</article>",
        f"<head><title>T</title><head><style>p {{}}</style></head><body><article>{BODY}</article>",
    ):
        assert extract(page, Trees()) == TEXT
    assert extract("<head><title>T</title>Plain text", Trees()) == "Plain text"


def test_broken_and_empty_pages(trees, spark):
    odd = [None, "", "plain", "</p></b>", "<", "<div>" * 3000 + "x", "<script>never closed", "<p" * 100]
    pages = spark.createDataFrame([(i, h) for i, h in enumerate(odd)], "page_id long, html string")
    texts = [r[0] for r in pages.orderBy("page_id").select(main_text(trees, pages["html"])).collect()]
    assert texts[0] == texts[1] == texts[3] == texts[6] == ""
    assert fit_trees(pages) == Trees() and fit_trees(pages.limit(0)) == Trees()


def test_marked_articles_come_out_whole(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    source = {r["page_id"]: r["html"] for r in corpus_table(spark, folder, "pages").collect()}
    for row in queries.page_texts(spark, folder).collect():
        article = re.search(r"<article>(.*)</article>", source[row["page_id"]], re.S)[1]
        expected = " ".join(escapes.unescape(re.sub(r"</?(p|h1|br)\b[^>]*>", " ", article).replace("<b>", "").replace("</b>", "")).split())
        assert row["text"] == expected and row["n_chars"] == len(expected)
