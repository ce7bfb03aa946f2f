"""Tests for main text extraction. All pages defined here are synthetic."""

import random
import re
from html import unescape

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows
from tillmart.llm.main_text import extract_main_text, with_main_text
from tillmart.llm.queries import page_main_text

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 40)
ASIDE = generate_text(3, 25)
PARAGRAPHS = f"<p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><p>End.</p>"
BODY = f"<h1>Title</h1>{PARAGRAPHS}"
TEXT = f"Title\n{FIRST}\nShort.\n{SECOND}\nEnd."
MENU = "<ul>" + "<li><a href='/x'>Entry</a>" * 5 + "</ul>"
COMMENT_THREAD = "".join(
    f"<div class=k9><b>reader {seed}</b><div><p>{generate_text(seed, 200)}</div></div>"
    for seed in range(10, 18)
)
ARTICLES = "".join(
    f"<article><p>{generate_text(seed, 300)}</p></article>" for seed in range(20, 23)
)

LAYOUTS = {
    "header of a post": f"<body class=post><header><h1>Site</h1></header><div class=post><header><h1>Title</h1>"
    f"</header>{PARAGRAPHS}</div><div>{ASIDE}</div>",
    "header of a section": f"<section><header><h1>Title</h1></header>{PARAGRAPHS}</section>",
    "long unnamed thread": f"<main><div class=a1>{BODY}</div><div class=b2><h3>8 thoughts</h3>{COMMENT_THREAD}</div></main>",
    "articles within": f"<article>{BODY}<section>{ARTICLES}</section></article>",
    "articles beside": f"<article>{BODY}</article><section>{ARTICLES}</section>",
    "articles below": f"<div>{BODY}</div><section>{ARTICLES}</section>",
    "notices": f"<div><div class=alert>{ASIDE}</div>{BODY}<ins class=adsbygoogle>Buy</ins><p class=disclaimer>{ASIDE}",
    "inset links": f"<div><h1>Title</h1><p>{FIRST}</p>{MENU}<p>Short.<p>{SECOND}<p>End.</p>{MENU}<p>Top</p></div>",
    "flat": f"{MENU}{BODY}{MENU}<p>{ASIDE}</p>",
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{BODY}</article>"
    f"<section><article>{ASIDE}</article></section></main><aside>{ASIDE}</aside><footer>{ASIDE}</footer>",
    "named": f"<div id=header>{ASIDE}</div><div class='cookie-bar'>{ASIDE}</div><div class=post>{BODY}</div>"
    f"<div id='readerComments'><p>{generate_text(4, 900)}</p></div><form>{ASIDE}<input></form>",
    "unnamed": f"<div>{MENU}</div><div>{ASIDE}</div><div>{BODY}</div><div><p>{ASIDE}</p><p>{ASIDE}</p></div>"
    f"<div>{ASIDE}</div>",
    "table": f"<table><tr><td>{MENU}<p>{ASIDE}</td><td>{BODY}</td><td><p>{ASIDE}</p></td></tr>"
    f"<tr><td>{ASIDE}</td></tr></table>",
    "wrapped": f"<form><div class='sidebar-layout'><div class=sidebar>{ASIDE}</div><div>{BODY}</div></div></form>",
    "interrupted": f"<div><h1>Title</h1><div><p>{FIRST}</p><div class='ad'>{ASIDE}</div><p>Short.</p>"
    f"<script>if (a<b) write('</p><p>x')</script><p>{SECOND}</p><!-- <p>old</p> --><p>End.</p></div></div>",
    "sections": f"<h1>Title</h1><section><p>{FIRST}<p>Short.</section><section><p>{SECOND}</section>"
    "<section><p>End.</section>",
    "teasers": f"<div>{BODY}</div><div><article><p>{ASIDE}</p></article></div>",
    "cut off": f"<title>Tab</title><style>p>a{{}}</style><ARTICLE><header>{BODY}</header><p hidden>No</p><a href='/x",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}") == TEXT


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a &amp;lt; b\n\t c&nbsp;&#233;&#x1F600; </p>", "a &lt; b c é😀"),
        (
            "<p>un<b>bro</b>ken <a href='/a?b>c'>link</a> and 1 < 2</p>",
            "unbroken link and 1 < 2",
        ),
        ("<p>one<br>two<ul><li>three<li>four</ul>", "one\ntwo\nthree\nfour"),
        (
            "<p>Sums</p><table><tr><td>a<td>1<tr><td>b<td>2</table><p>End",
            "Sums\na\n1\nb\n2\nEnd",
        ),
        ("<p>same</p><p>same</p></div></span>", "same\nsame"),
        ("plain text", "plain text"),
        (f"<p>&#{'9' * 5000};</p>", "\ufffd"),
        (
            "<nav>menu</nav><div class=ad>buy</div><article></article><footer>foot</footer>",
            "",
        ),
        ("<script>never closed <p>text", ""),
    ],
    ids=range(9),
)
def test_blocks_are_decoded_and_normalized(html, text):
    assert extract_main_text(html) == text


def test_second_text_region_is_kept_only_if_it_meets_length_threshold():
    page = f"<div><p>{FIRST}</p></div>{MENU}<div><p>{SECOND}</p></div>"
    assert extract_main_text(page) == f"{FIRST}\n{SECOND}"
    assert extract_main_text(page, surge=len(SECOND) + 1) == FIRST


def test_sections_separated_from_headline_are_not_treated_as_comments():
    sections = f"<div class=part><h2>One</h2><p>{FIRST}</div><div class=part><h2>Two</h2><p>{SECOND}</div>"
    page = f"<div><h1>Title</h1><p>{ASIDE}</p></div>{MENU}<div>{sections}</div>"
    assert extract_main_text(page) == f"Title\n{ASIDE}\nOne\n{FIRST}\nTwo\n{SECOND}"


@pytest.mark.parametrize(
    ("lead_words", "body_words"), [(100, 170), (300, 30), (30, 2000)]
)
@pytest.mark.parametrize("title", ["Title", ""])
def test_keeps_all_article_sections_regardless_of_length(title, lead_words, body_words):
    lead = generate_text(5, lead_words)
    body = generate_text(6, body_words)
    page = (
        f"<div class=intro><h1>{title}</h1><p>{lead}</p></div><div class=body><p>{body}</p></div>"
        f"<div class=end><p>{SECOND}</p></div><div>{ASIDE}</div>"
    )
    assert extract_main_text(page) == f"{title}\n{lead}\n{body}\n{SECOND}".lstrip()


def test_keeps_long_body_without_paragraph_tags_and_drops_comments():
    page = f"<div class=intro><h1>Title</h1><p>{SECOND}</p></div><div class=body>{FIRST}</div><div>{COMMENT_THREAD}</div>"
    assert extract_main_text(page) == f"Title\n{SECOND}\n{FIRST}"


def test_fuzzed_html_produces_normalized_lines():
    rng = random.Random(0)
    tags = "a article b br div h1 h2 header li main nav p section td ul".split()
    fragments = [
        *(f"<{slash}{tag}>" for tag in tags for slash in ("", "/")),
        "<a href=x>",
        "word",
        ASIDE,
        " \n",
        MENU,
    ]
    for _ in range(1000):
        text = extract_main_text("".join(rng.choices(fragments, k=rng.randint(0, 40))))
        assert not text or all(
            line and line == " ".join(line.split()) for line in text.split("\n")
        )


def test_long_and_deeply_nested_pages_are_not_truncated():
    paragraphs = [f"Paragraph {i}." for i in range(20_000)]
    assert extract_main_text(
        "<div><b>" * 20_000 + "</i>" * 20_000 + "<p>".join(["", *paragraphs])
    ) == "\n".join(paragraphs)


def test_sample_page_text_matches_article_elements(spark, larger_dir):
    def extract_article_text(html: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    pages = pq.read_table(f"{larger_dir}/pages.parquet").to_pylist()
    expected = [
        (
            page["page_id"],
            page["url"],
            text := extract_article_text(page["html"]),
            len(text),
        )
        for page in pages
    ]
    assert collect_sorted_rows(page_main_text(spark, larger_dir)) == sorted(expected)


def test_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None, "old"),
        (2, "", None),
        (None, "<p>a", "old"),
        (None, "<p>a", "old"),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, html string, text string")
    )
    assert with_main_text(pages).columns == pages.columns
    assert collect_sorted_rows(with_main_text(pages), "page_id", "text") == [
        (1, ""),
        (2, ""),
        (None, "a"),
        (None, "a"),
    ]
    assert with_main_text(pages.limit(0)).collect() == []
