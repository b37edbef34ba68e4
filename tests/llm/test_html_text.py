"""Tests for HTML-to-text rendering on synthetic well-formed and malformed pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketmart.llm import queries
from marketmart.llm.html_layout import render
from marketmart.llm.html_text import extract_text
from marketmart.llm.html_tree import parse_html
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpora import pages, read_sample_column

CASES = {
    "inline white space": ("a <b> b </b>\n c<i>d</i>", "a b cd"),
    "entities": (
        "1 &lt; 2 &amp;&nbsp;3 < 4 &#233; &copy soft&shy;ly",
        "1 < 2 & 3 < 4 é © softly",
    ),
    "an endless reference": (f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd"),
    "block spacing": ("<h1>T</h1><div>a</div><div><p>b</p></div>c", "T\n\na\n\nb\n\nc"),
    "line breaks": ("a<br>b<br/><br>c</br><div>d<br></div>e", "a\nb\n\nc\nd\ne"),
    "implied paragraphs": ("<p>a<p>b<div>c</div>d</p>e", "a\n\nb\n\nc\nd\n\ne"),
    "an implied end reveals": ("<p hidden>a<p>b<ul><li hidden>c<li>d</ul>", "b\n\n- d"),
    "misnested inline": ("<b><p>a</b>b</p>c", "ab\n\nc"),
    "mismatched heading": ("<h1>a</h2>b", "a\n\nb"),
    "nested lists": (
        "<ol start=9><li>a<ul><li>x<li>y</ul><li>b<br>c<li value=1>d</ol>",
        "9. a\n   - x\n   - y\n10. b\n    c\n1. d",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>q</blockquote>",
        "a\n  b\nc\n\n  q",
    ),
    "preformatted": ("a<pre>\n  x\n\n <b>y</b>\n</pre>b", "a\n\n  x\n\n y\n\nb"),
    "aligned cells": (
        "<table><caption>C<tr><th>name<th>n<tr><td>日本<td>12<tr><td><td>3</table>",
        "C\nname  n\n日本  12\n      3",
    ),
    "spanning cells": (
        "<table><td rowspan=2>a<td>b<td>c<tr><td>dd<td>e<tr><td colspan=2>long one<td>f</table>",
        "a  b      c\n   dd     e\nlong one  f",
    ),
    "nested tables": (
        "<table><td><table><td>a<td>b<tr><td>c</table><td>d<br>e</table>",
        "a  b  d\nc     e",
    ),
    "row groups and strays": (
        "<table><tfoot><td>f</td></tfoot>stray<tbody><td>b<thead><td>h</table><td>x",
        "stray\nh\nb\nf\n\nx",
    ),
    "never shown": (
        "<title>t</title><style>p{}</style><script>'</p><b>'</SCRIPT ><!-- <p>c --><?x?>"
        "<template><p>t</template><noscript>n</noscript>a",
        "a",
    ),
    "inline styles": (
        '<p style="color:red; DISPLAY : none!important">x</p><div style=display:inline>a</div>b'
        '<span style="display:block">c</span><i style="white-space:pre">d  e</i>',
        "ab\nc\nd  e",
    ),
    "layout by style sheet": (
        "<style>b {display: block} [class^=icon], p + p {display: inline; white-space: pre}</style>"
        "<p class=lead>a  b<b>c</b><p>d<p class=lead hidden>x",
        "a b\nc\n\nd",
    ),
    "inherited visibility": (
        "<p style='visibility:hidden'>x<b style='visibility:visible'>a</b><i>y</i></p>",
        "a",
    ),
    "closed widgets": (
        "<details><summary>a</summary>x</details><details open>b</details><dialog>y</dialog>",
        "a\nb",
    ),
    "attributes": ("<a title='1 > 0' data-x=\"hidden\" aria-hidden=true>a</a>", "a"),
    "self-closing": ("<svg><title/><path/></svg>a<div hidden/>x", "a"),
    "flex and grid items": (
        "<style>nav {display: flex}</style><nav><a>Home</a><a>Ab<b>out</b></a></nav>"
        "<div style='display:grid'>Price<span>42</span></div>",
        "Home About\nPrice 42",
    ),
    "cells by style": (
        "<i style=display:table-cell>a</i><p style=display:table-cell>b",
        "a b",
    ),
    "controls": (
        "<button>Save</button><button>Cancel</button><input type=submit value='Go &amp; see'>"
        "<input type=RESET><input type=hidden value=x><input placeholder=Name>",
        "Save Cancel Go & see Reset Name",
    ),
    "labels of a drawing": (
        "<svg><text>Jan</text><text>F<tspan>eb</text></svg>",
        "Jan Feb",
    ),
    "list markers": (
        "<ol reversed><li>a<li>b</ol><ol type=a start=26><li>c<li>d<li value=0>e</ol>"
        "<ol type=I start=1994><li>f<li type=i value=9>g</ol>",
        "2. a\n1. b\n\nz. c\naa. d\n0. e\n\nMCMXCIV. f\nix. g",
    ),
    "formatting outlives an implied end": (
        "<p>a<b hidden>x<p>y<style>i {}</style></b>b<table><td><i hidden>z<td>c</table>"
        "<p><a hidden>x<p><a>d",
        "a\n\nb\n\nc\n\nd",
    ),
    "a long cell": (
        f"<table><td>{'x' * 89}<td>a<tr><td>y<td>b",
        f"{'x' * 89}  a\ny{' ' * 90}b",
    ),
    "cut off": ("<p>a <a href='b", "a"),
}

STYLED_HTML = "<body class=js><nav><p class='ad wide'>a</p><div><p id=top class=ad>b</p></div></nav><p>c</p>"
STYLESHEET_CASES = {
    "a class": (".ad {display: none}", "c"),
    "an id in a list": ("#top, #other {visibility: hidden}", "a c"),
    "a compound": ("P.ad.wide {display: none} .AD {display: none}", "b c"),
    "descendants": ("html body nav p {display: none}", "c"),
    "children": ("nav>p, body > p {display: none}", "b"),
    "any element": ("nav > * > p {display: none}", "a c"),
    "a class of the body": (".js .wide, .no-js p {display: none}", "b c"),
    "specificity": (
        "#top {display: block} nav .ad {display: none} p {display: block}",
        "b c",
    ),
    "order": (".ad {display: none} .wide {display: block}", "a c"),
    "importance": (".ad {display: none !important} #top {display: block}", "c"),
    "comments and imports": (
        "@import 'x'; /* p {display: none} */ #top {display: none}",
        "a c",
    ),
    "screens": (
        "@media screen {.ad {display: none}} @media print {.ad {display: block}}",
        "c",
    ),
    "doubt hides nothing": (
        "@media (max-width: 9em) {p {display: none}} p:not(.ad), p[id], nav + p {display: none}",
        "a b c",
    ),
    "doubt reveals": ("p {display: none} div p:first-child {display: block}", "b"),
    "not at rest": (
        ".ad {display: none} nav:hover .ad, .ad::before {display: block}",
        "c",
    ),
    "the whole page": ("html, body {display: none}", "a b c"),
    "broken": ("} {display: none} #top {display: none} p {", "a c"),
}

VISIBLE_TAGS = (
    "p div b a br li ul ol dd h1 pre table caption tbody tr td th select option".split()
)
MARKUP = st.builds(
    "<{}{}>".format, st.sampled_from(["", "", "/"]), st.sampled_from(VISIBLE_TAGS)
)


@pytest.mark.parametrize("case", CASES)
def test_layout(case):
    source, expected = CASES[case]
    assert render(parse_html(source)) == expected


@pytest.mark.parametrize("case", STYLESHEET_CASES)
def test_stylesheets_control_visibility(case):
    css, expected = STYLESHEET_CASES[case]
    assert (
        render(parse_html(f"{STYLED_HTML}<style>{css}</style>")).split()
        == expected.split()
    )


def test_long_cells_wrap_within_their_column():
    page = f"<table><td>{'word ' * 300}<td>a<td>b<tr><td>y<td>{'other ' * 200}<td>c"
    lines = render(parse_html(page)).split("\n")
    offsets = [
        {match.start() for match in re.finditer("^[^ ]|(?<=  )[^ ]", line)}
        for line in lines
    ]
    assert len(set().union(*offsets)) == 3 and max(map(len, lines)) <= 400
    assert len(" ".join(lines).split()) == 504


# Maps each opening tag used in generated trees to the separator inserted around that element.
BREAK_MARKER_BY_TAG = {
    "span": "",
    "div": "\1",
    "figure": "\2",
    "div hidden": "",
    "span style=display:block": "\1",
    "div style=display:inline": "",
    "div style=display:flex": "\1",
    "span style=display:table-cell": " ",
    "span style=visibility:hidden": "",
    "span style=visibility:visible": "",
}
HTML_TREES = st.recursive(
    st.sampled_from(["a", " b", "c \n d ", " "]),
    lambda children: st.tuples(
        st.sampled_from(list(BREAK_MARKER_BY_TAG)), st.lists(children, max_size=4)
    ),
)


def source_of(node) -> str:
    if isinstance(node, str):
        return node
    return f"<{node[0]}>{''.join(map(source_of, node[1]))}</{node[0].split()[0]}>"


def render_with_break_markers(node, visible: bool = True) -> str:
    """Render a tree as text, marking one or two line breaks with control character 1 or 2."""
    if isinstance(node, str):
        return node if visible else " "
    tag, children = node
    visible = tag.endswith("visible") if "visibility" in tag else visible
    flex_gap = " " * tag.endswith("flex")
    gaps = [
        flex_gap * (not isinstance(child, str) and child[0] != "div hidden")
        for child in children
    ]
    content = "".join(
        gap + render_with_break_markers(child, visible) + gap
        for gap, child in zip(gaps, children)
    )
    return (
        ""
        if tag == "div hidden"
        else BREAK_MARKER_BY_TAG[tag] + content + BREAK_MARKER_BY_TAG[tag]
    )


@settings(deadline=None, max_examples=500)
@given(HTML_TREES)
def test_generated_trees_match_reference_renderer(tree):
    def collapse_whitespace(match: re.Match) -> str:
        return "\n\n" if "\2" in match[0] else "\n" if "\1" in match[0] else " "

    expected = re.sub(
        "[ \n\1\2]+", collapse_whitespace, render_with_break_markers(tree)
    ).strip()
    assert render(parse_html(source_of(tree))) == expected


def test_inline_style_precedence_and_inactive_stylesheets():
    stylesheets = (
        "<style>b {display: none} i {display: none !important}</style>"
        "<style media=print>p {display: none}</style><template><style>p {display: none}</style>"
    )
    page = f"<p><b style='display: inline'>a</b><i style='display: inline'>x</i></p>{stylesheets}"
    assert render(parse_html(page)) == "a"


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*"{}{};,>+*:()[]\\&@ p", ".ad", "/*", "display:none", "@media "]
        )
    )
)
def test_renders_with_arbitrary_stylesheet(parts):
    rendered = render(
        parse_html(f"<style>{''.join(parts)}{{display:none}}</style>{STYLED_HTML}")
    )
    assert set(rendered.split()) <= set("abc")


@settings(deadline=None, max_examples=500)
@given(st.lists(MARKUP | st.none(), max_size=40))
def test_malformed_markup_does_not_drop_or_duplicate_words(parts):
    source = "".join(part or f" w{i} " for i, part in enumerate(parts))
    rendered = render(parse_html(source))
    assert sorted(re.findall(r"w\d+", rendered)) == sorted(re.findall(r"w\d+", source))


@settings(deadline=None)
@given(st.text("<>/!-=&#;'\" ap1\n"))
def test_renders_arbitrary_text(source):
    assert isinstance(render(parse_html(source)), str)


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<td colspan=999>"]
)
def test_deep_nesting_preserves_text_with_bounded_output_size(opening):
    rendered = render(parse_html("<table>" + f"{opening}word " * 2_000))
    assert rendered.count("word") == 2_000 and len(rendered) < 1_000_000


@pytest.mark.parametrize("wrapper", ["<font>", "<div>", "<span class=x>"])
@pytest.mark.parametrize(
    "page",
    [
        "a<div hidden><p>b</p><p>c</p></div>",
        "<table><tr><td>a</td><td>b</td><td>c</td></tr></table>",
        "<style>.ad > p b {display:none}</style><div class=ad><p>a <i><b>b</b></i></p></div>c",
        "<ol><li>a<ul><li>b</ul><li>c</ol>",
    ],
)
def test_deeply_nested_wrappers_do_not_affect_visibility_or_layout(wrapper, page):
    assert render(parse_html(wrapper * 3_000 + page)) == render(parse_html(page))


@pytest.mark.parametrize("opening", ["<blockquote>", "<table><td>"])
def test_deeply_nested_blocks_separate_cells_and_omit_hidden_text(opening):
    page = "<table><td>a<td hidden><b>x</b><td>b<td>c</table><ol><li>d</ol>"
    assert render(parse_html(opening * 1_000 + page)).split() == [
        "a",
        "b",
        "c",
        "1.",
        "d",
    ]


def test_extract_text_renders_each_row_independently(spark):
    page = (1, "u", "<title> A &amp;\nB </title><p>text")
    result_df = extract_text(
        pages(spark, [page, page, (None, None, None), (2, "v", "")])
    )
    expected = [
        *[(1, "u", "A & B", "text")] * 2,
        (None, None, None, ""),
        (2, "v", None, ""),
    ]
    assert_same_rows(to_tuples(result_df), expected)


def test_sample_pages_yield_exactly_the_visible_words(spark, samples):
    html_by_page_id = read_sample_column(samples / "sf0.1", "pages", "html")
    result_df = queries.page_texts(spark, str(samples / "sf0.1"))
    for page_id, text in to_tuples(result_df, "page_id", "text"):
        body = (
            html_by_page_id.pop(page_id).partition("<body>")[2].replace("<li>", " - ")
        )
        assert text.split() == html.unescape(re.sub("<[^>]*>", " ", body)).split()
    assert not html_by_page_id
