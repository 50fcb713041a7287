"""All HTML pages in these tests are synthetic."""

import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from muletrace.llm import queries
from muletrace.llm.main_text import LineBlocks, extract_main_text
from muletrace.llm.recipe import read_table
from tests.llm.support import collect_sorted, get_physical_plan, table

main_text = LineBlocks().main_text
FIRST_PARAGRAPH = "The river rose for three days before anyone in the valley thought to move the sheep to higher ground."
SECOND_PARAGRAPH = "By Friday the bridge was gone, and the post had to come the long way over the pass, which took two hours."
ARTICLE = ["Flood", FIRST_PARAGRAPH, "Yes.", SECOND_PARAGRAPH, "The end."]
BODY = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p><p>The end.</p>"
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section number {n}</a></li>' for n in range(12))
    + "</ul>"
)
COOKIE_NOTICE = "We store small files on your device to remember you. By reading on you agree to this and to our terms."
USER_COMMENTS = (
    "I have lived in this valley for forty years and never saw the like. " * 5
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{BODY}<footer>Filed</footer></article>
        <section id="comments"><article><p>{USER_COMMENTS}</p></article></section></main><aside><p>{COOKIE_NOTICE}</p></aside>""",
    "named": f"""<div class="cookieBanner">{COOKIE_NOTICE}</div><div class="post has-comments">{BODY}</div>
        <div class="user-comment"><p>{USER_COMMENTS}</p></div><form><p>{COOKIE_NOTICE}</p></form>""",
    "unnamed": f"""<div>{COOKIE_NOTICE}</div><div>{MENU}</div><div>{BODY}</div>
        <div><div><b>Ann</b></div><div><p>{USER_COMMENTS}</p></div></div><div>© Site</div>""",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td>{COOKIE_NOTICE}</table>",
    "interrupted": f"""<div class="x1"><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><div class="ad"><div>{COOKIE_NOTICE}</div></div><p>Yes.</p>
        <div>{MENU}</div><p>{SECOND_PARAGRAPH}</p><aside>{COOKIE_NOTICE}</aside><p>The end.</p></div><div class="x2">{COOKIE_NOTICE}</div>""",
    "divs as paragraphs": f"""<div>{COOKIE_NOTICE}</div><div><h1>Flood</h1><div>{FIRST_PARAGRAPH}</div><div>Yes.</div><div>{SECOND_PARAGRAPH}</div>
        <div>The end.</div></div><div>© Site</div>""",
    "sections": f"""<div><h1>Flood</h1></div><div><section><p>{FIRST_PARAGRAPH}<p>Yes.</section>
        <section><p>{SECOND_PARAGRAPH}<p>The end.</section></div><div>{COOKIE_NOTICE}</div>""",
    "flat": f"<div>{MENU}</div><div>{COOKIE_NOTICE}</div>{BODY}<div><div><p>{FIRST_PARAGRAPH}</p></div></div><div>© Site</div>",
    "equal rows": f"""<div class="row">Site</div><div class="row">{BODY}</div>
        <div class="row"><h2>Readers say</h2><div><p>{USER_COMMENTS}</p></div></div><div class="row">© Site</div>""",
    "blog entry": f"""<div><div class="entry-header"><h1>Flood</h1></div><div class="entry-content"><p>{FIRST_PARAGRAPH}</p>
        <ul><li>Yes.</ul><p>{SECOND_PARAGRAPH}</p><table><tr><td>The end.</table></div></div><div>{COOKIE_NOTICE}</div>""",
    "parts under a headline": f"""<div><h1>Flood</h1><div><p>{FIRST_PARAGRAPH}<p>Yes.</div><div><p>{SECOND_PARAGRAPH}</div>
        <p>The end.</p></div><div>{COOKIE_NOTICE}</div>""",
    "wrapped in a form": f'<form><div>{MENU}</div><div class="layout sidebar-left"><div>{BODY}</div></div></form>',
    "line breaks": f"<div>{MENU}</div><div>{'<br>'.join(ARTICLE)}</div><div>{COOKIE_NOTICE}</div>",
    "article header": f"<article><header><h1>Flood</h1></header><div>{BODY.partition('</h1>')[2]}</div></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<html><head><title>{COOKIE_NOTICE}</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert main_text(page).split("\n") == ARTICLE
    assert main_text(page.replace("><", ">\n  <")).split("\n") == ARTICLE


def test_distribution_sums_sliding_windows_and_regions_end_at_zero():
    lengths = [5, 0, 0, 0, 90, 0, 3, 0, 0, 0]
    assert LineBlocks(window=3).distribution(lengths) == [
        5,
        5,
        5,
        0,
        90,
        90,
        93,
        3,
        3,
        0,
    ]
    assert list(LineBlocks(window=3).stretches(lengths)) == [(0, 3, 5), (4, 9, 93)]


def test_many_short_lines_are_not_selected_as_main_text():
    short_lines = "<li>tag cloud</li>" * 60
    assert (
        main_text(
            f"<body><div><ul>{short_lines}</ul></div><div><p>{FIRST_PARAGRAPH}</p><p>Yes.</p></div>"
        )
        == f"{FIRST_PARAGRAPH}\nYes."
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a&amp;amp;b &lt;p&gt; &#233;&#x1F600;&nbsp;\t c\n d </p>",
            "a&amp;b <p> é😀 c d",
        ),
        (
            '<P>un<B>broken</B> <a href="x" title="a>b">link</a> 1 < 2',
            "unbroken link 1 < 2",
        ),
        (
            '<script>var t="</p><p>no";</script><style>p{}</style><!-- <p>no</p> --><p>yes<script>never closed',
            "yes",
        ),
        (
            '<p>shown<span hidden>not</span><svg><path d="1"/><text>no</text></svg> too<button>no</button>',
            "shown too",
        ),
        ("<p>&#" + "9" * 5000 + ";</p>", "�"),
        (f"<nav>{MENU}</nav><footer>{COOKIE_NOTICE}</footer>", ""),
        ("no markup at all", "no markup at all"),
        ("<body><div>tie one</div><div>tie two</div>", "tie one"),
    ],
)
def test_strips_markup_and_decodes_character_references(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize(
    "piece",
    [
        "<a ",
        '<a b="',
        "<div>",
        "<div>x",
        "</p>",
        "<!--",
        "<b><p>x",
        "<nav>",
        "<script>",
    ],
)
def test_large_malformed_html_does_not_hang(piece):
    assert set(main_text(piece * 50_000)) <= set("x\n")


@given(
    st.lists(
        st.sampled_from(
            re.findall(
                r"<[^>]*>|\w{1,3}", "".join(LAYOUTS.values()) + "</page><svg></svg>"
            )
        )
    )
)
def test_arbitrary_markup_yields_trimmed_nonempty_lines(fragments):
    text = main_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_query_extracts_article_text_from_sample_pages(spark, sample_data):
    pages = collect_sorted(read_table(spark, sample_data, "pages"), "page_id")
    result_df = queries.html_main_text(spark, sample_data)
    for row, page in zip(collect_sorted(result_df, "page_id"), pages, strict=True):
        article = page.html.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split(r"<[^>]*>", article)
        )
        assert row.text == "\n".join(filter(None, blocks))
        assert (row.url, row.n_chars) == (page.url, len(row.text))
    assert "Exchange" not in get_physical_plan(result_df)


def test_handles_nulls_long_pages_duplicates_column_collisions_and_empty_input(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<p>{FIRST_PARAGRAPH}</p>" * 30_000),
        *[(None, "u", BODY)] * 2,
    ]
    result_df = extract_main_text(
        table(spark, "pages", rows).withColumn("text", lit(0))
    )
    expected = [
        "",
        "",
        "\n".join([FIRST_PARAGRAPH] * 30_000),
        *["\n".join(ARTICLE)] * 2,
    ]
    assert [row.text for row in collect_sorted(result_df, "page_id")] == expected
    assert extract_main_text(table(spark, "pages", [])).collect() == []
