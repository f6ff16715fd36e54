"""Tests for the HTML parser that run without Spark. The malformed markup is synthetic test data."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from notecast.kernels.markup import list_elements, outline
from tests.support import by_hand

HTML_FRAGMENTS = [
    *"<p> </p> <P> <div> </div> </DIV> <h2> </h2> <h3> </h3> <b> </b> <ul> </ul> <li> <br>".split(),
    *"<hr/> <section> </section> text &amp;lt; &nbsp; &#x1F680; <!DOCTYPE> <?pi?>".split(),
    '<section class="x releases">',
    '<section class="releases-nav">',
    "<div class='a b' class=c>",
    '<div data-class="no" title="1 > 0" CLASS=yes>',
    '<h2 data-id="no" id="a&amp;b">',
    "<h2 id>",
    "<!-- <div><p>hidden</p> -->",
    '<script>let tag = "</p><div>";</script>',
    "<script src=/js/>write('<p>x</p>')</script>",
    "<style>p > b {}</style>",
    "<svg><style/></svg>",
    " 1 < 2 \r\n",
]


def texts_and_repairs(html: str) -> list[tuple]:
    return [(e[1], e[4], e[6]) for e in list_elements(html, "releases")]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_list_elements_matches_reference_parser_on_random_markup(html):
    actual = [
        (pos, tag, anchor, (classes or "").split(), text, in_section)
        for pos, tag, anchor, classes, text, in_section, _ in list_elements(
            html, "releases"
        )
    ]
    assert actual == by_hand.elements(html)


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>a</p>b", [("p", "a", "end_tag")]),
        ("<p><b>a<ul><li>b", [("p", "a", "next_block")]),
        ("<li><p>a</li>b", [("p", "a", "parent_end")]),
        ("<td><p>a<td>b", [("p", "a", "next_block")]),
        ("<b><p>a</b>b", [("p", "a", "parent_end")]),
        ("<b><div>a</b>b</div>c", [("div", "ab", "end_tag")]),
        ("<h2>a</h3>b", [("h2", "a", "other_heading")]),
        ("<h2>a<h2>b", [("h2", "a", "other_heading"), ("h2", "b", "page_end")]),
        ("</p><div>a</span>b</div>", [("div", "ab", "end_tag")]),
        ("<p>a<!-- b<p>c", [("p", "a", "page_end")]),
        ("<p>a<!-->b", [("p", "ab", "page_end")]),
        ("<p>a<script>b<p>c", [("p", "a", "page_end")]),
        ("<p>a<SCRIPT>b</script >c<scripted>d", [("p", "acd", "page_end")]),
        ('<p>a<div class="b><p>c', [("p", "a", "page_end")]),
        ("<p>a<di", [("p", "a", "page_end")]),
        ("<p title=it's>a</p>", [("p", "a", "end_tag")]),
        pytest.param(
            f"<p>&#{'9' * 5000};", [("p", "\ufffd", "page_end")], id="overlong entity"
        ),
        pytest.param(
            f"<p>&#{'0' * 5000}65;", [("p", "A", "page_end")], id="zero-padded entity"
        ),
        ("<svg><style/></svg><script src='a>b' /><p>y</p>", [("p", "y", "end_tag")]),
        (
            '<script src=/js/>document.write("<p>x</p>")</script><p>y',
            [("p", "y", "page_end")],
        ),
        ("<style a=/><p>x</style><script src=/js/ /><p>y", [("p", "y", "page_end")]),
        (
            "<script src='/js/'/><textarea a=b/><p>x</textarea><p>y",
            [("p", "y", "page_end")],
        ),
        ("<title>a <div> b</title><textarea><p>c</TEXTAREA >", []),
        (
            "<div>a<textarea x='>'><p>&lt;</textarea>b</div>",
            [("div", "a<p><b", "end_tag")],
        ),
        ("<p>a<textarea><div>b", [("p", "a<div>b", "page_end")]),
        ("<p>&am<b></b>p;</p>", [("p", "&amp;", "end_tag")]),
    ],
)
def test_repairs_malformed_markup(html, expected):
    assert texts_and_repairs(html) == expected


@pytest.mark.parametrize(
    "tag", sorted(by_hand.BLOCK_TAGS | by_hand.VOID_TAGS | {"span"})
)
def test_tag_nesting_matches_reference_parser(tag):
    html = f"<h2>a<{tag}><h2>b</h2><p>c<{tag}>d</{tag}>e"
    assert [e[4] for e in list_elements(html, "releases")] == [
        e[4] for e in by_hand.elements(html)
    ]


def test_finds_section_after_inline_svg():
    page = '<svg><style/></svg><section class="releases"><h2 id="a">T</h2><div class="c"><p>x'
    assert outline(page, "releases") == (
        True,
        [("a", "T", 0)],
        [("c", False, 3, 1, 0)],
        [(2, "x")],
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<a ",
        '<a b="',
        "<!--",
        "<script>",
        "<style ",
        "<title>",
        "<div>",
        "<b></i>",
        "<",
        "<a b= ",
    ],
)
def test_parses_pathological_input_in_linear_time(piece):
    start_time = time.monotonic()
    outline('<section class="releases">' + piece * 200_000, "releases")
    assert time.monotonic() - start_time < 10
