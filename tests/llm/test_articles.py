"""Tests that markup rules and page diffing remove boilerplate and preserve article text."""

from __future__ import annotations

from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickgauge.llm.extraction.alignment import longest_common_subsequence
from clickgauge.llm.extraction.articles import extract_articles
from clickgauge.llm.extraction.html_lines import extract_page_lines
from tests.llm.corpus import to_multiset, make_df

PAGES_SCHEMA = "page_id long, url string, html string"


def make_non_semantic_page(section: str, *paragraphs: str) -> str:
    """Build a page whose markup does not distinguish boilerplate from article content."""
    body = "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs)
    return f"<div>Our site</div><div>All about {section}</div>{body}<div>No rights reserved</div>"


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<title>t</title><style>p{}</style><script>x='</p>'</script><p>a<!-- <p>b --> c",
            ["a c"],
        ),
        (
            "<p>a &amp;lt; b&nbsp;&#233;\n\t<b>bo</b>ld < 3 &copy;</p>",
            ["a &lt; b é bold < 3 ©"],
        ),
        (
            "<p><b>one<br><p>two</p><ul><li>three<li>four</ul>",
            ["one", "two", "three", "four"],
        ),
        (
            "<nav>n</nav><p>out<article><h1>h</h1><p>h</article><footer>f</footer>",
            ["h", "h"],
        ),
        (
            "<article><header><h1>h</h1><p>by me</header><p>p<aside>s</aside></article>",
            ["h", "p"],
        ),
        (
            "<header><h1>site</h1></header><p class='cookie-notice'>no<p>yes<form>f</form>",
            ["yes"],
        ),
        (
            "<article><p>p</p><div id=comments><article><p>c</article></div>q</article>",
            ["p", "q"],
        ),
        (
            '<div class="has-sidebar"><p title="a > b">p</div><div class="top ad">x</div>',
            ["p"],
        ),
        (
            "<div><a href=/a>Home</a> <a href=/b>Shop</a></div><p>a <a href=/>link</a>",
            ["a link"],
        ),
        ("<P>Loud</P><p hidden>x</p></div></span><p>cut <a href=", ["Loud", "cut"]),
        ("<p>&#" + "9" * 5000 + ";", ["�"]),
        ("<div>" * 20_000 + "deep" + "</b>" * 20_000, ["deep"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_extracts_content_lines_from_markup(html, expected):
    assert [line.text for line in extract_page_lines(html)] == expected


@settings(deadline=None, max_examples=300)
@given(*[st.lists(st.integers(0, 4), max_size=20)] * 2)
def test_alignment_finds_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        diagonal = lcs_length(i + 1, j + 1) + (left[i] == right[j])
        return max(diagonal, lcs_length(i + 1, j), lcs_length(i, j + 1))

    indices = longest_common_subsequence(np.array(left), np.array(right))
    remaining = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(0, 0)
    assert all(left[i] in remaining for i in indices)


def test_page_diffing_removes_boilerplate(spark):
    story = make_non_semantic_page("news", "First", "Said twice", "Said twice")
    semantic_html = (
        "<article><p>{}</p><div>Tell a friend</div><p>Licensed freely.</p></article>"
    )
    cases = [
        ("http://a.example/news/1", story, "First\nSaid twice\nSaid twice"),
        (
            "https://A.example:8080/news/1?from=feed#top",
            story,
            "First\nSaid twice\nSaid twice",
        ),
        (
            "http://a.example/news/2",
            make_non_semantic_page("news", "Next", "Our site"),
            "Next\nOur site",
        ),
        ("http://a.example/shop/1", make_non_semantic_page("shop", "Hats"), "Hats"),
        (
            "http://a.example/shop/2",
            make_non_semantic_page("shop", "Caps", "Old price"),
            "Caps\nOld price",
        ),
        (
            "http://a.example/shop/2",
            make_non_semantic_page("shop", "Caps", "New price"),
            "Caps\nNew price",
        ),
        ("http://b.example/1", semantic_html.format("One"), "One\nLicensed freely."),
        ("http://b.example/2", semantic_html.format("Two"), "Two\nLicensed freely."),
        (
            "http://alone.example/news/1",
            "<div>Our site</div><nav>Menu</nav>",
            "Our site",
        ),
        (None, "<div>Our site</div>", "Our site"),
        ("", "plain text", "plain text"),
        ("http://c.example/", None, ""),
        ("not a url", "", ""),
        ("http://d.example/", "<p>line</p>" * 20_000, "\n".join(["line"] * 20_000)),
    ]
    indexed_cases = [*enumerate(cases), (0, cases[0]), (None, cases[3])]
    pages_df = make_df(
        spark, [(n, url, html) for n, (url, html, _) in indexed_cases], PAGES_SCHEMA
    )
    result = extract_articles(pages_df)
    assert to_multiset(result) == to_multiset(
        (n, url, text) for n, (url, _, text) in indexed_cases
    )


def test_handles_skewed_host(spark, exact_hot_keys):
    rows = [
        (n, f"http://big.example/{n}", make_non_semantic_page("news", f"Story {n}"))
        for n in range(400)
    ]
    result = extract_articles(make_df(spark, rows, PAGES_SCHEMA)).select(
        "page_id", "text"
    )
    assert to_multiset(result) == to_multiset((n, f"Story {n}") for n in range(400))


def test_empty_input_returns_no_rows(spark):
    assert extract_articles(make_df(spark, [], PAGES_SCHEMA)).collect() == []
