"""Test main-text extraction on hand-written pages and on pages that need host-level consensus.

All pages and URLs are synthetic test data.
"""

from __future__ import annotations

import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import prose
from tests.support import create_df, sort_rows, collect_normalized_rows
from watchlake.llm.html_extraction import host_paths, extract_main_texts
from watchlake.llm.page_outline import Outline
from watchlake.llm.queries import page_main_texts
from watchlake.llm.tables import read_table

PAGES_SCHEMA = "page_id bigint, url string, html string"
STORY, OTHER = prose(1, 40), prose(2, 120)
LINKS = "<ul>" + "<li><a href=/x>Somewhere else</a>" * 4 + "</ul>"

LAYOUTS = {
    "semantic": f"""<header>Site</header><nav>{LINKS}</nav><main><article><header><h1>Title</h1>
        </header><p>{STORY}<aside>{OTHER}</aside><div class="ad-slot">Buy</div><p>End.</p>
        <form><label>Mail</label></form><footer>Tags</footer></article><section id=comments>
        <article>{OTHER}</article></section></main><footer>{OTHER}</footer>""",
    "named divs": f"""<div class=cookieNotice>{OTHER}</div><div class="page has-sidebar">
        <div class="post post-17"><h1>Title</h1><div class=entry><p>{STORY}</p><p>End.</div></div>
        <div id=sidebar2>{OTHER}</div></div>""",
    "bare divs": f"<div>{LINKS}</div><div><h1>Title</h1>{STORY}<br>End.</div><div>Legal.</div>",
    "table": f"<table><tr><td>{LINKS}<td><h1>Title</h1><p>{STORY}<p>End.<tr><td>Legal.</table>",
    "in a form": f"<form>{LINKS}<div id=c><h1>Title</h1><p>{STORY}<p>End.</div></form>",
    "in parts": f"""<div class=part><h1>Title</h1><p>{STORY}</div><div class=x>Buy now.</div>
        <div class=part>End.</div>""",
    "no container": f"<title>No</title><h1>Title</h1>{LINKS}<p>{STORY}<p hidden>No<p>End.",
}


def extract_single_page(html: str | None) -> str:
    outline = Outline(html)
    return outline.text(best) if (best := outline.best()) else ""


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_single_page(LAYOUTS[layout]) == f"Title\n{STORY}\nEnd."


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p> a\n\t<b>b</b><i>c</i>&nbsp;&amp;lt; &#x1F600;&eacute; </p>",
            "a bc &lt; 😀é",
        ),
        ("<p>1 < 2 <a href='x>y'>link</a> > 0", "1 < 2 link > 0"),
        ('<SCRIPT>"</p><p>no"</SCRIPT>a<!-- <p>no -->b<style>p{}</style>', "ab"),
        (
            "<ul><li>a<li>b<ol><li>c</ol></ul><table><tr><td>d<td>e</table>",
            "a\nb\nc\nd\ne",
        ),
        ("<article><p><b>open<br><p>on</p></b></article>after", "open\non"),
        ("<p>a <span class=ad>no</span><button>no</button> b", "a b"),
        ("<nav>no</nav><article></article><footer>no</footer>", ""),
        ("<h2 id=related-work>Related work</h2><p>a", "Related work\na"),
        ("<p>cut <a href='", "cut"),
    ],
)
def test_converts_markup_to_text_blocks(html, text):
    assert extract_single_page(html) == text


@given(st.lists(st.sampled_from([*"<>/pa '=", "div", "td", "&#", "<!--"])))
def test_arbitrary_markup_yields_trimmed_nonempty_blocks(fragments):
    text = extract_single_page("".join(fragments))
    assert not text or all(
        line == " ".join(line.split()) != "" for line in text.split("\n")
    )


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_single_page("<div>" * 30_000 + "deep") == "deep"
    assert extract_single_page("<article>" + "<p><b>line" * 30_000) == "\n".join(
        ["line"] * 30_000
    )


def test_host_consensus_overrides_misleading_page_and_supports_two_templates(spark):
    def make_page(n: int, n_words: int, css_class: str = "text") -> str:
        return f"<div class={css_class}-{n}>{prose(n, n_words)}</div><div class=more>{prose(0, 30)}</div>"

    rows = [(n, f"https://A.example:443/{n}", make_page(n, 200)) for n in range(5)]
    rows += [
        (n, f"http://a.example?p={n}", make_page(n, 200, "recipe")) for n in range(5, 8)
    ]
    rows += [
        (8, "http://a.example/short", make_page(8, 3)),
        (9, "http://b.example/", make_page(9, 3)),
    ]
    pages = create_df(spark, PAGES_SCHEMA, rows).repartition(3)
    assert collect_normalized_rows(host_paths(pages)) == [
        ("a.example", ["body/div.text", "body/div.recipe"])
    ]
    assert collect_normalized_rows(
        extract_main_texts(pages).select("page_id", "text", "by_consensus")
    ) == [
        *((n, prose(n, 200), True) for n in range(8)),
        (8, prose(8, 3), True),
        (9, prose(0, 30), False),
    ]


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        (1, None, "<p>😀"),
        (2, "::", None),
        (None, "", ""),
        (3, "u", "x"),
        (3, "u", "x"),
    ]
    pages = create_df(spark, PAGES_SCHEMA, rows).selectExpr(
        "*", "1 AS text", "1 AS host", "1 AS paths"
    )
    actual = collect_normalized_rows(
        extract_main_texts(pages).select("page_id", "text", "n_chars")
    )
    assert actual == [(1, "😀", 1), (2, "", 0), (3, "x", 1), (3, "x", 1), (None, "", 0)]
    assert extract_main_texts(create_df(spark, PAGES_SCHEMA, [])).collect() == []


def test_query_extracts_articles_from_sample_data(spark, sample_dir):
    def extract_expected_text(html: str) -> str:
        article_html = re.sub(
            "</?b>", "", html.partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (
            " ".join(unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        )
        return "\n".join(filter(None, blocks))

    pages = read_table(spark, sample_dir, "pages").collect()
    actual = page_main_texts(spark, sample_dir).select("page_id", "text")
    assert collect_normalized_rows(actual) == sort_rows(
        (page.page_id, extract_expected_text(page.html)) for page in pages
    )
