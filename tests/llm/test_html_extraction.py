"""Tests for HTML main-text extraction. All pages are synthetic."""

import html
import re
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macroledger.llm import jobs
from macroledger.llm.html_extraction import (
    TokenWeights,
    best_region,
    extract_main_text,
    fit_token_weights,
    label_by_markup,
    main_text,
)
from macroledger.llm.markup import tokenize
from tests.llm.support import (
    assert_other_columns_kept,
    documents,
    generate_text,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id long, html string"
FIRST = generate_text(1, 40)
SECOND = generate_text(2, 30)
OTHER = generate_text(3, 90)
LINKS = "<ul>" + "<li><a href='/a?b>c'>More news</a></li>" * 6 + "</ul>"
FRAGMENTS = [
    "<p>",
    "</p>",
    "<li>",
    "<a x='",
    "<!--",
    "<![",
    "</",
    "<svg/>",
    "&#",
    "9" * 5000,
    ">",
    "w ",
]

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header><h1>Title</h1>By me</header>
        <p>{FIRST}<div class="ad-slot"><p>{OTHER}</div><form><label>Mail</label></form><p>{SECOND}<p>End.</p>
        <section id="readerComments"><article><p>{OTHER}</p></article></section></article><div>{OTHER}</div></main>
        <aside><article>{OTHER}</article></aside><footer>{OTHER}</footer>""",
    "classes": f"""<body class="no-comments"><div class="cookie-notice">{OTHER}</div><div class="has-sidebar"><div
        class="post-body"><h1>Title</h1><p>{FIRST}</p><p hidden>x</p><p>{SECOND}</p><p>End.</p></div>
        <div id=sidebar>{OTHER}</div></div>""",
    "bare": f"""<div>{LINKS}</div><div><h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p></div>
        <div>{LINKS}Imprint</div>""",
    "wrapped in a form": f"<form>Search<ARTICLE><H1>Title</H1>{FIRST}<hr>{SECOND}<p>End.</ARTICLE></form>",
}


@pytest.fixture(scope="module")
def learnt(spark, small_dir):
    return fit_token_weights(
        label_by_markup(jobs.read_table(spark, small_dir, "pages"))
    )


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_best_region_finds_maximum_subarray(scores):
    subarray_sums = [
        sum(scores[start:end]) for start, end in combinations(range(len(scores) + 1), 2)
    ]
    assert sum(scores[i] for i in best_region(scores)) == max([0, *subarray_sums])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout, learnt):
    for weights in (TokenWeights(), learnt):
        assert main_text(LAYOUTS[layout], weights) == f"Title\n{FIRST}\n{SECOND}\nEnd."


def test_words_score_positive_and_tags_negative(learnt):
    for token in tokenize("".join(LAYOUTS.values())):
        scores = [learnt.score(token, mark) for mark in range(4)]
        assert (
            max(scores) < 0
            if token.text is None
            else min(scores) > 0 or token.text.isspace()
        )


def test_strips_markup_decodes_entities_and_normalizes_whitespace(learnt):
    page = """<title>T</title><article><p> a&amp;b &lt;p&gt;\n caf&#233; 1 < 2<script>x="</p>"</script><!--
        <p>no --> un<b>broken
        </b>one<br>two <a href=x>link</a></p><ul><li>x<li>y</ul><table><tr><td>1<td>2</table></article>"""
    assert (
        main_text(page, learnt)
        == "a&b <p> café 1 < 2 unbroken one two link\nx\ny\n1\n2"
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert "\n\n" not in main_text("".join(fragments), TokenWeights())


def test_fitted_weights_remove_boilerplate_missed_by_default_weights(spark):
    def make_page(seed):
        return f"<p>{generate_text(seed, 30)}</p><blockquote>{generate_text(seed + 1000, 20)}</blockquote>"

    training_rows = [
        (make_page(seed), generate_text(seed, 30)) for seed in range(100, 160)
    ] + [(None, "x"), ("x", None)]
    weights = fit_token_weights(
        documents(spark, training_rows, "html string, main_text string")
    )
    assert (
        main_text(make_page(7), weights)
        == generate_text(7, 30)
        != main_text(make_page(7), TokenWeights())
    )


def test_handles_edge_case_rows(spark):
    long_page = "<article>" + f"<p><b>{FIRST}" * 5_000
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>Home</nav>", ""),
        ("plain", "plain"),
        ("plain", "plain"),
    ]
    cases.append((long_page, "\n".join([FIRST] * 5_000)))
    pages_df = with_clashing_columns(
        documents(spark, [(None, page) for page, _ in cases], PAGES_SCHEMA)
    )
    rows = extract_main_text(
        pages_df, fit_token_weights(label_by_markup(pages_df))
    ).collect()
    assert [row.text for row in rows] == [text for _, text in cases]
    assert_other_columns_kept(rows)


def test_empty_input_returns_no_rows(spark):
    pages_df = documents(spark, [], PAGES_SCHEMA)
    assert (
        extract_main_text(
            pages_df, fit_token_weights(label_by_markup(pages_df))
        ).collect()
        == []
    )


def test_job_extracts_full_article_from_each_page(spark, medium_dir):
    def extract_article(page):
        article_html = page.partition("<article>")[2].partition("</article>")[0]
        blocks = re.split(r"</?(?:p|h1)>", re.sub("<b>|<br>", " ", article_html))
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = jobs.read_table(spark, medium_dir, "pages").collect()
    expected = {
        (
            page.page_id,
            page.url,
            extract_article(page.html),
            len(extract_article(page.html)),
        )
        for page in pages
    }
    assert set(jobs.page_texts(spark, medium_dir).collect()) == expected
