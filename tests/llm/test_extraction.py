"""Tests for main-text extraction. All pages are synthetic, and some are intentionally malformed."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadloom.llm import extraction, jobs
from leadloom.llm.extraction import (
    TokenWeights,
    best_stretch,
    count_features,
    extract_main_text,
    label_by_markup,
    main_text,
)
from tests.helpers import collect_rows
from tests.llm.helpers import table

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
FIRST_PARAGRAPH = ("It rained all day on the hills. " * 6).strip()
SECOND_PARAGRAPH = ("Then it cleared. " * 9).strip()
COMMENT_TEXT = "So true! " * 25
EXPECTED_TEXT = f"Rain report\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}\n\nEnd."
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p>\n<p>{SECOND_PARAGRAPH}</p><p>End.</p>"
ARTICLE_HTML = f"<h1>Rain report</h1>{BODY_HTML}"
MENU_HTML = "<ul>" + "<li><a href='/x'>Other page</a></li>" * 5 + "</ul>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article><header><h1>Rain report</h1></header>"
    f"{BODY_HTML}<footer>Share</footer></article><section id=comments><article><p>{COMMENT_TEXT * 9}</article></section></main>"
    f"<aside><p>{COMMENT_TEXT}</aside><footer>{COMMENT_TEXT}</footer>",
    "classes": f"<body class='has-sidebar'><div class=cookieNotice>{COMMENT_TEXT}</div><div id=header>Site</div>"
    f"<div class='post tag-social'>{ARTICLE_HTML}</div><div class='comment-list'><p>{COMMENT_TEXT * 9}</div>",
    "unnamed": f"<div class=a>{MENU_HTML}</div><div class=b><p>We use cookies here.</div><div class=c>{ARTICLE_HTML}</div>"
    f"<div class=d><h3>Talk</h3>{f'<div><b>Kim</b><p>{COMMENT_TEXT}</p></div>' * 4}</div>"
    "<div class=e>All rights kept.</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td><p>Buy our things now</table><p>All rights kept.",
    "interrupted": f"<article><h1>Rain report</h1><p>{FIRST_PARAGRAPH}<div class=ad>{COMMENT_TEXT}</div><form><p>{COMMENT_TEXT}</form>"
    f"<script>x = '<p>no</p>'</script><!-- <p>no</p> --><p>{SECOND_PARAGRAPH}<p hidden>no<p>End.</article>",
    "wrapped": f"<form><div class='layout sidebar-left'><div>{MENU_HTML}</div><div><h1>Rain report</h1><div>{BODY_HTML}</div>",
    "div paragraphs": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div>All rights kept.</div>",
    "split": f"<h1>Rain report</h1><div class=text><p>{FIRST_PARAGRAPH}</div><div class=promo>Buy</div>"
    f"<div class=text><p>{SECOND_PARAGRAPH}<p>End.</div><div>{MENU_HTML}</div>",
}


@pytest.fixture(scope="module")
def counts(spark, data_root):
    return count_features(
        label_by_markup(jobs.read_table(spark, str(data_root / "sf0.01"), "pages"))
    )


@settings(database=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_finds_maximum_sum_subarray(scores):
    subarray_sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[best_stretch(scores)]) == max(subarray_sums)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(counts, layout):
    assert main_text(LAYOUTS[layout], TokenWeights(counts)) == EXPECTED_TEXT


def test_keeps_heading_with_boilerplate_like_id():
    headings = "<h2 class=share>Tell a friend</h2><h2 id=related-work>Related work</h2>"
    html = f"<article><p>{FIRST_PARAGRAPH}</p>{headings}<p>{SECOND_PARAGRAPH}</p></article>"
    assert (
        main_text(html, TokenWeights({}))
        == f"{FIRST_PARAGRAPH}\n\nRelated work\n\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "ending", ["", f"<p>{SECOND_PARAGRAPH}</p>"], ids=["last", "inside"]
)
@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<section id=related-work><h2>Earlier</h2><p>Others saw rain.</p></section>",
            "Earlier\n\nOthers saw rain.",
        ),
        (
            "<section id=cookies><p>Bake them for ten minutes.</p></section>",
            "Bake them for ten minutes.",
        ),
        (
            "<div class=side-by-side><p>It is wet.</p><p>It is dry.</p></div>",
            "It is wet.\n\nIt is dry.",
        ),
        (
            "<p>We looked for <span class=search-term>rain</span> there.</p>",
            "We looked for rain there.",
        ),
        (
            "<ul><li><a href=/a>Hill report</a> <a href=/b>Dale report</a></li></ul>",
            "Hill report Dale report",
        ),
    ],
)
def test_keeps_article_content_with_boilerplate_like_markup(
    counts, markup, text, ending
):
    article = (
        f"<article class='post comments-open'><p>{FIRST_PARAGRAPH}</p>{markup}{ending}"
    )
    html = f"<nav>{MENU_HTML}</nav>{article}<div class=reader-comments-list><p>{COMMENT_TEXT * 9}</div></article>"
    assert main_text(html, TokenWeights(counts)) == "\n\n".join(
        [FIRST_PARAGRAPH, text, *[SECOND_PARAGRAPH] * bool(ending)]
    )


def test_sample_page_output_depends_on_weights_and_span_selection(
    spark, data_root, counts, monkeypatch
):
    pages = [
        html
        for (html,) in collect_rows(
            jobs.read_table(spark, str(data_root / "sf0.01"), "pages"), "html"
        )
    ]
    texts = [main_text(html, TokenWeights(counts)) for html in pages]
    inverted_weights = TokenWeights(
        {
            feature: (total - content_count, total)
            for feature, (content_count, total) in counts.items()
        }
    )
    assert all(
        main_text(html, inverted_weights) != text for html, text in zip(pages, texts)
    )
    monkeypatch.setattr(extraction, "best_stretch", lambda *_: slice(None))
    assert all(
        main_text(html, TokenWeights(counts)) != text
        for html, text in zip(pages, texts)
    )


def test_unknown_tags_map_to_single_feature(spark):
    html = "<p>Text</p>" + "".join(f"<invented-{number}/>" for number in range(20_000))
    feature_counts = count_features(
        table(spark, "html STRING, main_text STRING", [(html, "Text")])
    )
    assert {feature[-1] for feature in feature_counts} == {"p", "other"}


def test_only_tag_features_have_negative_weights(counts):
    weights = TokenWeights(counts)
    assert all((weights[feature] < 0) == (feature[1] == "tag") for feature in counts)


def test_training_labels_determine_content_boundary(spark):
    html = f"<div>{ARTICLE_HTML}<address>Written by our desk in the north</address></div><blockquote>Sun is next</blockquote>"
    expected_texts = {
        "byline": f"{EXPECTED_TEXT}\n\nWritten by our desk in the north\n\nSun is next",
        "plain": EXPECTED_TEXT,
    }
    for text in expected_texts.values():
        labelled_df = table(
            spark,
            "html STRING, main_text STRING",
            [(html, text)] * 300 + [(None, "x"), (html, None)],
        )
        assert main_text(html, TokenWeights(count_features(labelled_df))) == text


def test_handles_null_malformed_and_oversized_pages(spark, counts):
    cases = [
        (None, ""),
        ("<nav>Only a menu</nav><script>never closed <p>text", ""),
        (
            "a &lt;b&gt; &amp;amp; &#x1F600;\n c<br>d<i>e</i> 1 < 2",
            "a <b> &amp; 😀 c de 1 < 2",
        ),
        ("<P title='a>b'>Upper</P></div></b><p>cut <a href='", "Upper\n\ncut"),
        ("<div>" * 20_000 + "deep" + "</b>" * 20_000, "deep"),
        ("<p>word</p>" * 20_000, "\n\n".join(["word"] * 20_000)),
        ("x &#" + "1" * 5000 + ";", "x \N{REPLACEMENT CHARACTER}"),
    ]
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [(index or None, None, html) for index, (html, _) in enumerate(cases)] * 2,
    )
    assert collect_rows(extract_main_text(pages_df, counts)) == [
        (index or None, None, text, len(text))
        for index, (_, text) in enumerate(cases)
        for _ in range(2)
    ]


def test_empty_input_returns_no_features_or_texts(spark):
    pages_df = table(spark, PAGES_SCHEMA, [])
    assert count_features(label_by_markup(pages_df)) == {}
    assert collect_rows(extract_main_text(pages_df, {})) == []
    assert main_text(LAYOUTS["semantic"], TokenWeights({})) == EXPECTED_TEXT


def test_job_extracts_article_from_every_sample_page(spark, data_root):
    def reference_article_text(html: str) -> str:
        blocks = re.split(
            "</?(?:h1|p)>", html.partition("<article>")[2].partition("</article>")[0]
        )
        texts = (
            " ".join(unescape(block.replace("<br>", " ").replace("<b>", "")).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    data_dir = str(data_root / "sf0.1")
    pages = collect_rows(jobs.read_table(spark, data_dir, "pages"), "page_id", "html")
    assert collect_rows(jobs.page_texts(spark, data_dir), "page_id", "text") == [
        (page_id, reference_article_text(html)) for page_id, html in pages
    ]
