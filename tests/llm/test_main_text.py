"""Main text of web pages; all pages are made up for the test."""

import html
import re

import pytest

from tests.llm.rows import words
from tidelog.llm.main_text import align, main_text, page_blocks, page_texts

SCHEMA = "page_id long, url string, html string, host string, structure string, text string"


def article_only(page: str) -> str:
    """The headings and paragraphs of an article, found by plain splitting."""
    inner = page.split("<article>")[1].split("</article>")[0]
    blocks = (" ".join(html.unescape(re.sub("<[^>]*>", "", part.replace("<br>", " "))).split()) for part in re.split(r"</?(?:p|h1)\b[^>]*>", inner))
    return "\n".join(block for block in blocks if block)


def test_texts_of_all_pages(spark, sf001):
    pages = {row.page_id: row for row in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    got = page_texts(spark, sf001).collect()
    assert len(got) == len(pages)
    for row in got:
        assert row.text == article_only(pages[row.page_id].html) and row.n_chars == len(row.text)


@pytest.mark.parametrize("page, text", [
    ("", ""), ("plain &lt;text&gt;  only", "plain <text> only"), ("<p>one<p>two <b>bold</b>er<br>line</p>tail", "one\ntwo bolder line\ntail"),
    ("<script>var a = '<p>no</p>';</script><style>p{}</style><p>yes<!-- <p>no -->", "yes"),
    ("<nav>menu</nav><div class='cookie-notice'>ok?</div><div class='has-sidebar'>text</div><p hidden>no", "text"),
    ("<header>site</header><main><header><h1>Title</h1></header><p>Body</p><div id=comments><p>first!</div></main><p>after", "Title\nBody"),
    ("<ul><li>a<li>b<ul><li>c</ul><li>d</ul>", "a\nb\nc\nd"), ("<p title='a > b'>x &copy; y</p></div></p><p>cut <a href='", "x © y\ncut"),
    ("<article><p>Long story</p></article><aside><article><p>teaser</p></article></aside>", "Long story"),
])
def test_blocks_of_a_page(page, text):
    assert "\n".join(block[1] for block in page_blocks(page)[1]) == text


def test_alignment_keeps_order_and_parents():
    tree = [(-1, ""), (0, "div.a"), (0, "div.b"), (2, "p"), (0, "ul")]
    wrapper = [(-1, ""), (0, "div.x"), (0, "table"), (0, "div.b"), (3, "h2"), (3, "p"), (0, "ul")]
    assert align(tree, wrapper) == {0: 0, 1: 1, 2: 3, 3: 5, 4: 6}


def shop_page(i: int) -> str:
    """A template without telling names: a slogan, links, the text and a legal line."""
    text = " ".join(words(i, 30))
    links = "".join(f"<a href='/{w}'>{w}</a> " for w in words(i + 500, 5))
    extra = f"<table><tr><td>{' '.join(words(i + 900, 4))}</table>" if i % 2 else ""
    return (f"<body><div class='t{i}'>Best shop in town</div><div class='l'>{links}</div>{extra}"
            f"<div class='c{i}'><h2>{text[:20]}</h2><p>{text}</p></div><div class='z'>All rights reserved</div>")


def test_template_of_a_host_is_left_out(spark):
    rows = [(i, f"https://shop.example.org/{i}", shop_page(i), "x", "y", "z") for i in range(12)]
    rows += [(100, "https://other.example.org/", shop_page(3), None, None, None), (101, None, shop_page(3), None, None, None),
             (102, "https://shop.example.org/empty", None, None, None, None), (103, "no url", "", None, None, None), rows[0]]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = [(row.page_id, row.text) for row in main_text(frame, ["page_id", "host"]).collect()]
    assert len(got) == len(rows)
    for page_id, text in got:
        body = " ".join(words(page_id, 30))
        if page_id < 100:
            extra = [" ".join(words(page_id + 900, 4))] if page_id % 2 else []
            assert text == "\n".join([*extra, body[:20].strip(), body])
        elif page_id < 102:
            assert text.startswith("Best shop in town\n") and text.endswith("\nAll rights reserved")
        else:
            assert text == ""
    assert main_text(frame.limit(0), ["page_id"]).count() == 0


def test_copies_of_one_page_stay_whole(spark):
    rows = [(i, "https://shop.example.org/", "<body><h1>Title</h1><p>Same text", None, None, None) for i in range(5)]
    assert {row.text for row in main_text(spark.createDataFrame(rows, SCHEMA), ["page_id"]).collect()} == {"Title\nSame text"}
