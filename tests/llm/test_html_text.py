"""Test main-text extraction. All pages, including malformed ones, are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagstream.llm.html_text import extract_main_text, main_text
from tests.llm.corpus import (
    create_table_df,
    preserves_conflicting_columns,
    records,
    add_conflicting_columns,
)

ONE, TWO, THREE = (
    f"Paragraph {name} tells of rivers, hills, and the long road that runs between them, at length."
    for name in ("one", "two", "three")
)
BOILERPLATE_TEXT = "Other words, many of them, with commas, that are no part of the article, go here as well."
LINKS = "".join(
    f'<li><a href="/{n}">A link, with a comma, to page {n}</a>' for n in range(12)
)
ARTICLE = f"<p>{ONE}<p>{TWO}<p>{THREE}"

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1><p>{BOILERPLATE_TEXT}</header><nav><ul>{LINKS}</ul></nav>"
    f"<main><article>{ARTICLE}</article><aside><p>{BOILERPLATE_TEXT}</aside></main><footer>{BOILERPLATE_TEXT}</footer>",
    "unnamed divs": f"<div><ul>{LINKS}</ul></div><div><div>{ARTICLE}</div><div><p>{BOILERPLATE_TEXT}"
    f"<ul>{LINKS}</ul></div></div><div>© Site</div>",
    "divs for paragraphs": f"<div><div>{ONE}</div><div>{TWO}</div><div>{THREE}</div></div>"
    f"<div>{BOILERPLATE_TEXT}</div>",
    "a named wrapper of two columns": f"<div id=content><div>{ARTICLE}</div>"
    "<div><p>About this site.</div></div>",
    "a table": f"<table><tr><td><ul>{LINKS}</ul><td>{ONE}<br><br>{TWO}<br>{THREE}<tr><td>©</table>",
    "more comments than article": f"<div class=post>{ARTICLE}</div><section id='userComments'>"
    + f"<article><p>{BOILERPLATE_TEXT}</article>" * 30,
    "clutter inside the article": f"<article><p>{ONE}<div class='ad-slot'>{BOILERPLATE_TEXT}</div><p>{TWO}"
    f"<ul>{LINKS}</ul><form><p>{BOILERPLATE_TEXT}</form><p hidden>{BOILERPLATE_TEXT}<p>{THREE}"
    f"<div style='display: none'>{BOILERPLATE_TEXT}</div></article><div class=cookie_bar>{BOILERPLATE_TEXT}</div>",
    "split among siblings": f"<div class=part><p>{ONE}<p>{TWO}</div><div class=promo>{BOILERPLATE_TEXT}</div>"
    f"<div class=part><p>{THREE}</div><div><ul>{LINKS}</ul></div>",
    "nested sections": f"<article><section><div><p>{ONE}<p>{TWO}</div></section>"
    f"<section><ul><li>{THREE}</ul></section></article>",
    "inside a form": f"<form><div class=menu>{BOILERPLATE_TEXT}</div><div>{ARTICLE}</div></form>",
    "a misleading wrapper": f"<div class='layout sidebar-left'><main>{ARTICLE}</main></div>",
    "scripts and comments": f"<title>{BOILERPLATE_TEXT}</title><script>a='</p><p>{BOILERPLATE_TEXT}'</script>"
    f"<!-- <p>{BOILERPLATE_TEXT} --><STYLE>p {{ }}</STYLE ><div title='a > b'>{ARTICLE}<!-- cut off",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}")
        == f"{ONE} {TWO} {THREE}"
    )


def test_headline_identifies_article_among_unnamed_blocks():
    page = f"<p>{BOILERPLATE_TEXT}<div><h1>Title</h1>{ARTICLE}</div><div>{f'<p>{BOILERPLATE_TEXT}' * 3}</div><p>{BOILERPLATE_TEXT}"
    assert main_text(page) == f"Title {ONE} {TWO} {THREE}"


def test_prefers_short_article_element_over_longer_boilerplate():
    page = f"<article><h1>Title</h1><p>Short text.</article><div>{f'<p>{BOILERPLATE_TEXT}' * 3}</div>"
    assert main_text(page) == "Title Short text."


def test_decodes_entities_and_normalizes_whitespace():
    page = "<article><h1>T</h1><p><b>Fish &amp;\n\t chips<br>caf&#233; &lt;b&gt;<p>un<i>usu</i>al"
    page += " 1 < 2<p>&nbsp;<p><a href=x>A link</a><pre>a\n  b</pre></article>"
    assert main_text(page) == "T Fish & chips café <b> unusual 1 < 2 A link a b"


def test_selects_first_container_on_tie():
    assert (
        main_text(f"<div id=a><div>{ONE}</div></div><div id=b><div>{TWO}</div></div>")
        == ONE
    )


def test_handles_deeply_nested_and_adversarial_markup():
    assert main_text("<div>" * 50_000 + ONE + "</b></span>" * 50_000) == ONE
    assert main_text("<a " * 100_000) == main_text("<!--" * 100_000) == ""
    assert main_text("&#" + "9" * 5000) == "�"


HTML_FRAGMENTS = "<p> </p> <div> </div> <a href=x> </a> <td> <li> </ul> <nav> <br/> <x-y> <![ < > & = '"


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS.split(), " a", "</body>", "<article>", "<h1>"])
    )
)
def test_malformed_html_yields_single_trimmed_line(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{LINKS}</nav>"),
        (4, "u", f"<p>{ONE}" * 20_000),
    ]
    rows += [(5, "u", "<p>😀é"), (5, "u", "<p>😀é"), (None, None, "plain")]
    pages_df = add_conflicting_columns(create_table_df(spark, "pages", rows), "text")
    actual = records(extract_main_text(pages_df))
    assert [row["text"] for row in actual] == [
        "",
        "",
        "",
        " ".join([ONE] * 20_000),
        "😀é",
        "😀é",
        "plain",
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in actual)
    assert preserves_conflicting_columns(actual)
    assert extract_main_text(pages_df.limit(0)).count() == 0
