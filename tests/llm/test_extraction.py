"""Tests for article extraction from synthetic HTML pages."""

import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.builders import make_df, collect_sorted_rows
from tests.llm.texts import make_text, with_conflicting_columns
from tripyard.llm import queries
from tripyard.llm.extraction import (
    cluster_threshold,
    extract_main_text,
    main_text,
    gaussian_smooth,
)

TITLE = "A made-up title"
PARAGRAPHS = [
    "Short start.",
    make_text(60, 1),
    "Yes.",
    make_text(45, 2),
    make_text(90, 3),
    "The end.",
]
ARTICLE = "\n\n".join([TITLE, *PARAGRAPHS])


def wrap_in_tags(texts, opening="<p>", closing="</p>"):
    return "".join(f"{opening}{text}{closing}\n" for text in texts)


HEADING = f"<h1>{TITLE}</h1>"
BODY = wrap_in_tags(PARAGRAPHS)
MENU = f"<ul>{wrap_in_tags(['Home', 'News and views', 'About'], '<li><a href=/>', '</a>')}</ul>"
COMMENTS = wrap_in_tags(
    [make_text(40, n) for n in range(10, 16)],
    "<div><div><a href=/u>someone</a> <span>today</span></div><p>",
    "</p><a href=/r>Reply</a></div>",
)
NOTICE = make_text(25, "notice")
SMALL_PRINT = make_text(12, "small print")

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1></header><nav>{MENU}</nav>
        <main><article><header>{HEADING}<p>By someone</p></header>{BODY}
        <aside><p>{NOTICE}</p></aside><footer>{SMALL_PRINT}</footer></article>
        <section>{COMMENTS}</section></main><form><label>{NOTICE}</label><input></form>""",
    "class names": f"""<body class="has-sidebar"><div id="cookieBanner"><p>{NOTICE}</p></div>
        <div class="top-menu">{MENU}</div><div class="wrap sidebar-left"><div class="post">
        {HEADING}{wrap_in_tags(PARAGRAPHS[:3])}<div class="ad-slot">{NOTICE}</div>{wrap_in_tags(PARAGRAPHS[3:])}
        <div id="comments">{COMMENTS * 5}</div></div><div class="sidebar">{NOTICE}</div></div>""",
    "no hints at all": f"""<div>{MENU}</div><div><p>{NOTICE}</p><button>OK</button></div>
        <div><div>{HEADING}{BODY}</div><div>{COMMENTS}</div><div>{MENU}<p>{SMALL_PRINT}</p></div>
        </div><div>{SMALL_PRINT}</div>""",
    "sections": f"""<div>{MENU}</div><div>{HEADING}<section>{wrap_in_tags(PARAGRAPHS[:3])}</section>
        <section>{wrap_in_tags(PARAGRAPHS[3:])}</section></div><div>{SMALL_PRINT}</div>""",
    "wrapped paragraphs": f"""<div>{MENU}</div>
        <div>{HEADING}{wrap_in_tags(PARAGRAPHS, "<div><div><p>", "</p></div></div>")}</div>
        <div>{MENU}{SMALL_PRINT}</div>""",
    "title outside the text": f"""<div>{MENU}</div>{HEADING}
        <div>{wrap_in_tags(PARAGRAPHS, "<div>", "</div>")}</div><div>{MENU}{SMALL_PRINT}</div>""",
    "a table and line breaks": f"""<table><tr><td>{MENU}<td>{HEADING}{"<br> <BR/>".join(PARAGRAPHS)}
        <td>{SMALL_PRINT}<tr><td>{SMALL_PRINT}</table>""",
    "flat": f"""<div>{MENU}</div>{HEADING}{wrap_in_tags(PARAGRAPHS, closing="")}
        <p><a href=/a>One</a> | <a href=/b>Second</a> | <a href=/c>Third link</a><div>(c) Site""",
    "generated names": f"""<div class="c7ad21">{HEADING}{BODY}
        <div class="x9"><h3>6 Comments</h3>{COMMENTS}</div></div>""",
    "unannounced comments": f"<div>{MENU}</div><div>{HEADING}{BODY}<div>{COMMENTS}</div></div>",
    "split by an advert": f"""<div>{HEADING}<div><div>{wrap_in_tags(PARAGRAPHS[:3])}</div>
        <div><a href=/b>Buy this now</a></div><div>{wrap_in_tags(PARAGRAPHS[3:])}</div></div></div>
        <div>{COMMENTS}</div>""",
    "inside a form": f"<form><nav>{MENU}</nav><div>{HEADING}{BODY}</div></form>",
    "an unclosed menu": f"<nav>{MENU}<article>{HEADING}{BODY}</article><footer>{SMALL_PRINT}",
    "teasers": f"""<div>{HEADING}{BODY}</div><div>
        {wrap_in_tags([NOTICE] * 3, "<article><h3><a href=/>More</a></h3><p>", "</article>")}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = (
        '<!DOCTYPE html><html><head><title>Site</title><script>var p = "</p>";</script>'
    )
    assert main_text(head + LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("just text", "just text"),
        ("<p> a\n\t b&nbsp;c<br>d &amp;lt; &#233;&#x41; &copy", "a b c d &lt; éA ©"),
        (
            "<p>un<b>bro</b>ken, <a href=/>linked</a><!-- note --></p>",
            "unbroken, linked",
        ),
        ("<p>a<span hidden>x<span>y</span>z</span>b<style>p {}</style>c", "abc"),
        (
            "<article><p>a<div style='display: none'><p>x</div><ul><li>b<li>c</ul>",
            "a\n\nb\n\nc",
        ),
        ("</div></p><![odd[ x ]]><p>a &#" + "9" * 5000 + ";", "a \ufffd"),
        ("<p>1 < 2, cut off <a href='/x", "1 < 2, cut off"),
        ("<div>" * 5000 + "deep", "deep"),
        (
            f"<nav>{MENU}</nav><div class=cookie>{NOTICE}</div><footer>{NOTICE}</footer>",
            "",
        ),
        ("<article><p>one</p></article><article><p>two</p></article>", "one"),
    ],
    ids=lambda value: ascii(value[:20]),
)
def test_handles_markup_entities_and_whitespace(page, text):
    assert main_text(page) == text


def test_dated_links_in_headings_sentences_and_tables_are_not_treated_as_comments():
    entries = [(f"Model {year}", make_text(20, year)) for year in (2023, 2024)]
    for template in (
        "<section><h2><a href=/>{}</a></h2><p>{}</section>",
        "<div><p><a href=/>{}</a>.<p>{}</div>",
        "<table><tr><td><p><a href=/>{}</a><td>{}</table>",
    ):
        entries_html = "".join(template.format(*entry) for entry in entries)
        text = main_text(f"<article>{HEADING}{BODY}{entries_html}</article>")
        assert all(part in text for entry in entries for part in entry)


def test_smoothing_an_impulse_gives_normalised_gaussian():
    smoothed = gaussian_smooth(np.array([0, 0, 0, 1.0, 0, 0, 0]))
    assert smoothed.sum() == pytest.approx(1) and smoothed[2] / smoothed[
        3
    ] == pytest.approx(np.exp(-0.5))


def test_threshold_minimises_within_cluster_sum_of_squares():
    values = np.random.default_rng(1).gamma(2, size=50)

    def within_cluster_sum_of_squares(threshold):
        clusters = (
            np.append(values[values < threshold], 0),
            values[values >= threshold],
        )
        return sum(cluster.var() * len(cluster) for cluster in clusters)

    assert cluster_threshold(values) == min(values, key=within_cluster_sum_of_squares)


def test_handles_null_empty_duplicate_and_long_pages(spark):
    long_article = [make_text(30, n) for n in range(5_000)]
    rows = [
        (0, None),
        (1, ""),
        (2, "<p>a"),
        (2, "<p>a"),
        (3, wrap_in_tags(long_article)),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, rows, "page_id long, html string"), "text"
    )
    result_df = extract_main_text(pages_df)
    assert result_df.columns == pages_df.columns
    expected = [(0, ""), (1, ""), (2, "a"), (2, "a"), (3, "\n\n".join(long_article))]
    assert collect_sorted_rows(result_df, "page_id", "text") == expected
    assert extract_main_text(make_df(spark, [], "html string")).collect() == []


def test_page_texts_query_returns_article_element_text(spark, data_dir):
    sf_dir, expected = data_dir("0.01"), []
    for page in pq.read_table(f"{sf_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, sf_dir)) == sorted(expected)
