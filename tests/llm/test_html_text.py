"""Tests for extracting visible text from HTML. The malformed markup is synthetic test data."""

import html
import random
import re
from itertools import zip_longest

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import LONG_TEXT, physical_plan, records, with_conflicting_columns
from yenbook.llm import queries
from yenbook.llm.__main__ import main
from yenbook.llm.html_layout import visible_text
from yenbook.llm.html_text import extract_text
from yenbook.llm.html_tree import ParsedPage

LAYOUT_CASES = {
    "<h1>Title</h1><p>One\n  two<p>Three<div>a</div><div>b</div>": "Title\n\nOne two\n\nThree\n\na\nb",
    "un<b>bro</b>ken <i> and </i> apart": "unbroken and apart",
    "<p><b>open<br><p>next</b> still</p>": "open\n\nnext still",
    "a<br>b<br><br>c</br>d</p>e": "a\nb\n\nc\nd\n\ne",
    "<pre>\n  x = 1\n\n  y</pre>z": "  x = 1\n\n  y\n\nz",
    "a &amp; b&nbsp;&lt;p&gt; &#x65E5; 1 < 2": "a & b <p> 日 1 < 2",
    "<ul><li>a<ul><li>b<li>c</ul><li>d<br>e</ul>": "- a\n  - b\n  - c\n- d\n  e",
    "<ol start=9><li>a<li hidden>x<li>b<li value=2>c</ol>": "9. a\n10. b\n2. c",
    "<ol reversed><li>a<li>b</ol>": "2. a\n1. b",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>said</blockquote>": "term\n  meaning\nnext\n\n  said",
    "<table><th>Name<th>Yen<tr><td>日本<td>1<tr><td>A<td>200</table>": "Name | Yen\n日本 | 1\nA    | 200",
    "<table><tr><td rowspan=2>a<td>b<td>c<tr><td colspan=2>d<br>e</table>": "a | b | c\n  | d\n  | e",
    "<table><tfoot><td>f<tbody><td>b</td></tr>stray<thead><td>h<caption>c</table>": "stray\nc\nh\nb\nf",
    "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f</table>": "a | b  | c | f\n  | dd | e",
    "<td>no<td> table</tr>": "no table",
    "<table><td>a<td><td>c<tr><td>dd<td><td>f</table>": "a  |  | c\ndd |  | f",
    "<ul><li><table><td><p>a<p>b<tr><td>c</table><li><li><br><ol><li>d<br>e": "- a\n\n  b\n  c\n- 1. d\n     e",
    "<button>OK</button><button>No</button>": "OK No",
    "<p>first</p><a style='display:none'><div>ad</a></div><p>article body</p>": "first\n\narticle body",
    "<b hidden><p>x</b>seen</p>rest": "seen\n\nrest",
    "<b>a<i hidden>x<div>x</b>x</i>b</div>c": "a\nb\nc",
    "<a hidden>x<div>x<a>next link</div>": "next link",
}
HIDDEN_MARKUP = [
    "<head><title>x</title><style>p{margin:0}</style><script>var t='</p>x';</script></head>",
    "<!-- <p>x --><?xml x?><!DOCTYPE x><template><p>x</template><noscript>x</noscript>",
    "<div hidden><p>x</div><span style='color:red; DISPLAY: none'>x</span>",
    "<style>/* .b{} */ .a, #b {display:none} @media print {.seen{display:none}}</style><p class='c a'>x<p id=b>x</p>",
    "<dialog>x</dialog><details>x</details><svg><title>x</title><path/></svg><input value=x>",
    "<a title='a > x' href=\"x>x\"></a>",
    "<p hidden>x",
    "<div style=visibility:hidden>x",
]
# STYLESHEET_CASES maps each stylesheet to the letters of STYLED_PAGE that remain visible.
STYLED_PAGE = "<div id=m class='k w'>a<p class=k>b<i role=note>c</i></p></div><p style=display:block>d</p><i>e</i>"
STYLESHEET_CASES = {
    ".k.w {display:none}": "de",
    ".w.other {display:none}": "abcde",
    "#m i {display:none}": "abde",
    "#m > i {display:none}": "abcde",
    "BODY>I, div > p > * {display:none}": "abd",
    "[role='note'] {display:none}": "abde",
    "p {display:none}": "ade",
    "p {display:none !important}": "ae",
    "div .k {display:block} p {display:none}": "abcde",
    "i {display:none ! important; display:inline} #m i {display:inline}": "abd",
    ".w {visibility:hidden} .w [role] {visibility:visible}": "cde",
    "b:not(u, i, s), i:hover, div + p {display:none}": "abcde",
    "@media print, screen {.w {display:none}} i {display:none}": "d",
    "@media screen and (max-width: 9em) {i {display:none}}": "abcde",
    "<!-- i {display:none} -->": "abd",
    "p {color:red</style><style>i {display:none}": "abd",
}
VISIBLE_TAGS = (
    "p div b a li ul ol table tr td tbody caption h1 h2 pre br dd option".split()
)


def _render_text(markup: str) -> str:
    return visible_text(ParsedPage(markup))


@pytest.mark.parametrize("markup", LAYOUT_CASES)
@pytest.mark.parametrize("depth", [0, 5_000])
def test_layout(markup, depth):
    assert _render_text("<font>" * depth + markup) == LAYOUT_CASES[markup]


@pytest.mark.parametrize("markup", HIDDEN_MARKUP)
@pytest.mark.parametrize("depth", [0, 5_000])
def test_excludes_hidden_content(markup, depth):
    markup = "<font>" * depth + markup
    assert (
        _render_text(
            f"{markup}<p class=seen style='visibility: visible'>seen<a href='cut off"
        )
        == "seen"
    )


@pytest.mark.parametrize(
    "filler",
    ["<div>", "<ul><li>", "<table><td>", "<b>", "</i>", "<a x='", "&#" + "9" * 20],
)
def test_preserves_text_in_deeply_nested_or_malformed_markup(filler):
    assert (
        "first" in (text := _render_text(f"first {filler * 5_000}'> last"))
        and "last" in text
    )


@pytest.mark.parametrize(
    ("opening", "closing"),
    [
        ("<blockquote>", ""),
        ("<ul><li>", ""),
        ("<table><td>", ""),
        ("<b><div>", "</b>"),
        ("<i><span>", "</div></u>"),
    ],
)
def test_deep_nesting_preserves_words_with_bounded_output(opening, closing):
    text = _render_text(f"{opening} w " * 20_000 + closing * 20_000)
    assert text.count("w") == 20_000 and len(text) < 300 * 20_000


def test_preserves_long_table_rows_and_aligns_wide_cells():
    assert _render_text("<table>" + "<td>x" * 105) == " | ".join("x" * 105)
    page = ParsedPage(
        f"<table><td>{'a' * 900}<td>b<tr><td>c<td>{'d' * 90}<td>e<tr><td><td>f<td>g</table>"
    )
    expected_lines = [
        f"{'a' * 900} | b",
        f"{'c':900} | {'d' * 90} | e",
        f"{'':900} | {'f':90} | g",
    ]
    assert visible_text(page, most_padding=None).split("\n") == expected_lines
    assert visible_text(page).split("\n")[1:] == [
        f"c | {'d' * 90} | e",
        f" | {'f':90} | g",
    ]


def _random_blocks(rng: random.Random, depth: int) -> tuple[str, list[str]]:
    """Generate a random list, table, hidden block or word, and return its markup and expected output lines."""
    kind = rng.choice(["ul", "ol", "table", "hidden", "word"]) if depth else "word"
    if kind == "word":
        word = "w" * rng.randint(1, 9)
        return rng.choice([word, f" <b> {word}</b>\n"]), [word]
    markups, child_lines = zip(*(_random_blocks(rng, depth - 1) for _ in range(6)))
    if kind == "hidden":
        return f"<div hidden>{markups[0]}</div>{markups[1]}", child_lines[1]
    if kind != "table":
        markers = ["- " if kind == "ul" else f"{number}. " for number in range(1, 7)]
        marked_lines = (
            (marker, *line)
            for marker, item in zip(markers, child_lines)
            for line in enumerate(item)
        )
        lines = [
            (" " * len(marker) if line_index else marker) + line
            for marker, line_index, line in marked_lines
        ]
        return f"<{kind}><li>{'<li>'.join(markups)}</{kind}>", lines
    widths = [
        max(map(len, child_lines[column] + child_lines[column + 3]))
        for column in range(3)
    ]
    rows = [
        line
        for row in (child_lines[:3], child_lines[3:])
        for line in zip_longest(*row, fillvalue="")
    ]
    lines = [" | ".join(map(str.ljust, row, widths)).rstrip(" |") for row in rows]
    return (
        f"<table><td>{'<td>'.join(markups[:3])}<tr><td>{'<td>'.join(markups[3:])}</table>",
        lines,
    )


def test_nested_lists_and_tables_match_reference_layout():
    rng = random.Random(0)
    for markup, expected_lines in (_random_blocks(rng, 3) for _ in range(200)):
        assert (
            visible_text(ParsedPage(markup), most_padding=None).split("\n")
            == expected_lines
        )


def test_large_cell_spans_and_repeated_css_rules_preserve_text_with_bounded_output():
    sheet = "<style>" + ".a{display:none} .a{display:block}" * 10_000 + "</style>"
    text = _render_text(
        sheet
        + "<table>"
        + "<td class=a colspan=100 rowspan=9999>x" * 300
        + "<tr><td>x" * 300
    )
    assert text.count("x") == 600 and len(text) < 10_000


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(VISIBLE_TAGS)), st.randoms())
def test_tag_soup_preserves_each_word_exactly_once(tags, rng):
    markup = "".join(
        f"<{rng.choice(['', '', '/'])}{tag}> w{i} " for i, tag in enumerate(tags)
    )
    assert sorted(map(int, re.findall(r"w(\d+)", _render_text(markup)))) == list(
        range(len(tags))
    )


def test_sample_pages_preserve_visible_words_in_order(spark, sample):
    result_df = queries.page_texts(spark, sample)
    pages = records(queries.read_corpus_table(spark, sample, "pages"), "page_id")
    for page, row in zip(pages, records(result_df, "page_id"), strict=True):
        expected_text = re.sub(
            r"<head>.*</head>|<[^>]*>",
            " ",
            page["html"].replace("<li>", " - "),
            flags=re.DOTALL,
        )
        assert row["text"].split() == html.unescape(expected_text).split()
    assert "Exchange" not in physical_plan(result_df)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, None, 0),
        (2, "", 0),
        (2, "", 0),
        (None, f"<title> A  &amp; B</title><p>{LONG_TEXT}", 0),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string, Text int")
    )
    actual = records(extract_text(pages), "page_id")
    expected = [(None, None), (None, ""), (None, ""), ("A & B", LONG_TEXT)]
    assert [(row["title"], row["text"]) for row in actual] == expected
    assert actual[0]["odd.name"] == "mine" and "Text" not in actual[0]
    assert extract_text(pages.limit(0)).count() == 0


def test_cli_writes_page_texts(spark, sample, tmp_path):
    main(["page-texts", sample, str(tmp_path / "texts")])
    output_df = spark.read.parquet(str(tmp_path / "texts"))
    assert records(output_df, "page_id") == records(
        queries.page_texts(spark, sample), "page_id"
    )


@pytest.mark.parametrize(("sheet", "letters"), STYLESHEET_CASES.items())
def test_css_cascade_determines_visibility(sheet, letters):
    assert (
        "".join(
            visible_text(ParsedPage(f"<style>{sheet}</style>{STYLED_PAGE}")).split()
        )
        == letters
    )


def test_selector_matching_scales_to_many_rules_and_elements_per_tag():
    sheet = "".join(f".c{i} p {{display:none}}" for i in range(20_000))
    page = ParsedPage(
        f"<style>{sheet}</style>{'<p>a' * 20_000}<div class=c7><p>x</div>"
    )
    assert visible_text(page).split() == ["a"] * 20_000
