"""Test main-text extraction on synthetic sites with known article content."""

import time

import pytest
from pyspark.sql import functions as F

from commonpot.llm.html_lines import LineRole, extract_lines
from commonpot.llm.page_differencing import extract_main_text
from tests.llm.corpus import NO_BROADCAST_SETTINGS, generate_text, sorted_rows


def extracted(spark, rows: list[tuple]) -> list:
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    conflicting_columns = dict.fromkeys(
        ["text", "host", "layout", "lines", "shared"], F.lit(0)
    )
    return extract_main_text(pages_df.withColumns(conflicting_columns)).collect()


def make_page_without_markup_hints(section: str, *paragraphs: str) -> str:
    """Build an HTML page with no tags or classes that identify its boilerplate."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<div>The Gazette</div><div>All of {section}</div><div>{body}</div><p>Imprint</p>"


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<p>a<b>b</b>\n c<br>d<p>&lt;e&gt; &amp;amp; &#x41;&nbsp;f",
            ["ab c d", "<e> &amp; A f"],
        ),
        (
            '<title>t</title><script>x="</p><p>no"</script><STYLE>p{}</style >yes',
            ["yes"],
        ),
        ("<!DOCTYPE html><!-- <p>no --><p title='a>b'>1 < 2</p><!-- open", ["1 < 2"]),
        (
            '<nav>n</nav><div class="top ad">a</div><p hidden>h<p>text<footer>f',
            ["text"],
        ),
        (
            "<p>outside<article><header><h1>T</h1></header><aside>a</aside>x</article>",
            ["T", "x"],
        ),
        (
            '<article>x<div id="comments"><article>reply</article></div></article>',
            ["x"],
        ),
        (
            '<body class="menu"><div class="has-sidebar">x<li><a>Home</a><li>y <a>z',
            ["x", "y z"],
        ),
        ("<form><main><p>x <button>Like</button>y</main></form>", ["x", "y"]),
        ('<pre><span class="comment"># kept</span></pre></div></b>', ["# kept"]),
        (f"&#{'9' * 5000}; <a href='unfinished", ["�"]),
    ],
    ids=range(10),
)
def test_extracts_visible_content_from_html(html, expected):
    assert [
        text for text, role in extract_lines(html) if role != LineRole.FURNITURE
    ] == expected


@pytest.mark.parametrize(
    "piece", ["<", "<a ", "<!--", "<div>", "<b></i>", '<a b="', "&", "<p a= "]
)
def test_parses_malformed_html_in_linear_time(piece):
    start = time.process_time()
    extract_lines(piece * 50_000)
    assert time.process_time() - start < 3


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_removes_lines_shared_with_nearest_page_by_url_path(spark, configure, settings):
    configure(settings | {"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    articles = {
        n: [generate_text(n, 12), generate_text(1000 + n, 30)] for n in range(120)
    }
    sections = ["arts", "news", "sport"]
    rows = [
        (
            n,
            f"https://Big.example/{sections[n % 3]}/{n}",
            make_page_without_markup_hints(sections[n % 3], *article),
        )
        for n, article in articles.items()
    ]
    actual = extracted(spark, rows)
    assert {row.page_id: row.blocks for row in actual} == articles
    assert all(
        row.neighbour_id % 3 == row.page_id % 3 and row.n_shared == 3 for row in actual
    )


def test_diff_respects_line_order_and_preserves_article_paragraphs(spark):
    article_template = (
        "<article><p>{}</p><p>Said twice.</p><div>Print this</div></article>"
    )
    rows = [
        (
            1,
            "http://a.example/1",
            make_page_without_markup_hints("x", "Imprint", "first", "The Gazette"),
        ),
        (2, "http://a.example/2", make_page_without_markup_hints("x", "second")),
        (3, "http://b.example/1", article_template.format("third")),
        (4, "http://b.example/2", article_template.format("fourth")),
    ]
    assert {row.page_id: row.blocks for row in extracted(spark, rows)} == {
        1: ["Imprint", "first", "The Gazette"],
        2: ["second"],
        3: ["third", "Said twice."],
        4: ["fourth", "Said twice."],
    }


def test_preserves_text_for_duplicates_refetches_single_page_sites_and_nulls(spark):
    story = ["A story"]
    long_story = [f"line {n}" for n in range(20_000)]
    all_lines = ["The Gazette", "All of x", "A story", "Imprint"]
    cases = [
        (1, "http://a.example/1", make_page_without_markup_hints("x", *story), story),
        (1, "http://a.example/1", make_page_without_markup_hints("x", *story), story),
        (
            2,
            "http://a.example/1/print",
            make_page_without_markup_hints("x", *story),
            story,
        ),
        (
            3,
            "http://a.example/2",
            make_page_without_markup_hints("x", *long_story),
            long_story,
        ),
        (
            4,
            "http://a.example/3#top",
            make_page_without_markup_hints("x", "News", "at 9"),
            ["News", "at 9"],
        ),
        (
            5,
            "//a.example/3/?utm_source=x",
            make_page_without_markup_hints("x", "News", "at 10"),
            ["News", "at 10"],
        ),
        (
            None,
            "http://a.example/4",
            make_page_without_markup_hints("x", "No id"),
            ["No id"],
        ),
        (
            6,
            "http://lone.example/",
            make_page_without_markup_hints("x", *story),
            all_lines,
        ),
        (7, None, make_page_without_markup_hints("x", *story), all_lines),
        (8, None, None, []),
        (9, "", "", []),
    ]
    actual = extracted(spark, [case[:3] for case in cases])
    assert sorted_rows(row[:3] for row in actual) == sorted_rows(
        (n, url, blocks) for n, url, _, blocks in cases
    )
