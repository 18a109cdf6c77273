"""Tests for HTML text extraction. All pages are synthetic, and some are intentionally malformed."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mastmeter.llm.html_extraction import (
    cluster_threshold,
    extract_text,
    extract_main_text,
    gaussian_smooth,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    TextGenerator,
    with_clashing_columns,
)
from tests.support import assert_rows, make_df

FIRST, SECOND, OTHER = (TextGenerator(seed).text(70) for seed in range(3))
LINKS = "".join(f'<li><a href="/{number}">Section {number}</a>' for number in range(8))
BODY = f"<h1>Title</h1><p>{FIRST}<p>Short.</p><p>{SECOND}</p><p>End."
TEXT = f"Title\n{FIRST}\nShort.\n{SECOND}\nEnd."


def test_tag_ratios_identify_article_without_semantic_markup():
    page = f"<div><ul>{LINKS}</ul></div><div>Buy now!</div><div>{BODY}</div><div><b>©</b> <i>Example</i></div>"
    assert extract_main_text(f"<body><div>{page}</div></body>") == TEXT


def test_removes_link_lists_from_flat_page():
    assert extract_main_text(f"<body><ul>{LINKS}</ul>{BODY}<ul>{LINKS}</ul>") == TEXT


@pytest.mark.parametrize(
    "aside",
    [
        "<nav>{}</nav>",
        "<header>{}</header>",
        "<footer><div>{}</div></footer>",
        "<aside><p>{}</aside>",
        "<form><textarea>{}</textarea></form>",
        '<script>var t = "</p>{}";</script>',
        "<style>{}</style>",
        "<!-- {} -->",
        '<div class="wide ad-slot">{}</div>',
        '<section id="comments"><article><p>{}</article></section>',
        '<div class="cookie-notice">{}</div>',
        '<p style="display: none">{}</p>',
    ],
)
def test_removes_boilerplate_elements_regardless_of_length(aside):
    aside = aside.format(OTHER)
    assert (
        extract_main_text(
            f"<title>Tab</title>{aside}<article>{aside}{BODY}{aside}</article>{aside}"
        )
        == TEXT
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a\n\t<b>b</b>c&nbsp;&amp;<br>d&#233; &lt;p&gt; </p>", "a bc & dé <p>"),
        ("<article><p><b>open<br><p>next</p></article><footer>x", "open\nnext"),
        (
            '<article><p>See <a href="/">this</a>.</p><p><a href="/">More</a></p></article>',
            "See this.\nMore",
        ),
        ('<body class="sidebar"><div class="address">kept</div>', "kept"),
        ("just text", "just text"),
        pytest.param(
            f"a&#{'9' * 5000};b", "a\N{REPLACEMENT CHARACTER}b", id="endless number"
        ),
        ("</div><![unknown[x]]><p>after", "after"),
        (f"<ul>{LINKS}</ul>", ""),
    ],
)
def test_extracts_text_from_small_pages(page, text):
    assert extract_main_text(page) == text


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!&[ x\x00",
                "<p>",
                "</p>",
                "<div",
                "</div>",
                "<a href>",
                "<nav>",
                "&#",
                "<td>",
            ]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_nonempty_lines(fragments):
    text = extract_main_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.array([5.0, 5.0]), 2) == pytest.approx([5, 5])
    assert gaussian_smooth(np.array([0.0] * 6 + [10] + [0] * 6), 1)[
        5:8
    ] == pytest.approx([2.42, 3.99, 2.42], abs=0.01)
    assert cluster_threshold(np.array([1.0, 2, 3, 90, 110])) == 50


def test_handles_edge_case_rows_and_preserves_columns(spark):
    large_page = "<div>" * 5000 + f"<p>{FIRST}</p>" * 5000
    edge_cases = [
        (1, None, ""),
        (2, "", ""),
        (None, "<p>a", "a"),
        (3, "<p>b", "b"),
        (3, "<p>b", "b"),
    ]
    edge_cases.append((4, large_page, "\n".join([FIRST] * 5000)))
    schema = "page_id long, html string, text string"
    pages_df = with_clashing_columns(
        make_df(
            spark, schema, [(page_id, html, "old") for page_id, html, _ in edge_cases]
        )
    )
    assert_rows(
        extract_text(pages_df),
        [(page_id, text, *CONFLICTING_COLUMN_NAMES) for page_id, _, text in edge_cases],
    )
    assert extract_text(make_df(spark, schema, [])).isEmpty()
