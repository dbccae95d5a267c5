"""Tests for HTML text extraction. All pages, articles and comments in this file are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from pyspark.sql import functions as F

from basketcast.llm.html_blocks import parse_page
from basketcast.llm.html_extraction import (
    TRAINING_PAGES,
    extract_pages,
    main_text,
    page_texts,
    train_block_model,
)
from basketcast.llm.page_layouts import generate_synthetic_pages
from tests.llm.corpora import assert_rows, generate_prose, stored

TITLE = "Harvest comes early"
BODY = [
    generate_prose(1, 45).replace("\n", " "),
    "Nobody knows why.",
    generate_prose(2, 60).replace("\n", " "),
]
PARTS = {
    "title": f"<h1>{TITLE}</h1>",
    "body": "".join(f"<p>{paragraph}" for paragraph in BODY),
    "divs": "".join(f"<div>{paragraph}</div>" for paragraph in BODY),
    "breaks": "<br><br>".join(BODY),
    "links": "<ul>" + "<li><a href=/a>Other news</a>" * 4 + "</ul>",
    "aside": f"<p>{generate_prose(3, 14)}</p>",
    "rant": f"<p>{generate_prose(4, 150)}</p>",
}
LAYOUTS = [
    """<header><h1>The Paper</h1><nav>{links}</nav></header><main><article><header>{title}</header>
    {body}<div class=adSlot>{aside}</div><footer>{aside}</footer><section id=comments><h2>Views</h2>
    <article>{rant}</article><article>{rant}</article><form><label>Name</label></form></section>
    </article><aside>{aside}{links}</aside></main><footer>{aside}</footer>""",
    """<body class="sidebar-left"><div id=cookie-bar>{aside}</div><div id=top-nav>{links}</div>
    <div class="wrap has-sidebar"><div id=story>{title}<div class=story-body>{body}</div></div>
    <div class=reader-comments>{rant}{rant}</div></div><div role=contentinfo>{aside}</div>""",
    """<TABLE><TR><TD>{links}<TD>{title}{breaks}<TR><TD>&copy; The Paper</TABLE>""",
    """<div class=x1>{links}</div><div class=x2>{aside}</div><div class=x3>{title}{body}</div>
    <div class=x4>{aside}{links}</div><div class=x5>All rights reserved.</div>""",
    """<form id=whole-page><div class=menu>{links}</div><div>{title}{divs}</div></form>""",
    """<nav>{links}</nav><div class=content-sidebar-wrap><main>{title}{body}""",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_block_model(generate_synthetic_pages(spark, TRAINING_PAGES))


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(
        1
    )
    return df.withColumns({"text": F.lit(1), "n_chars": F.lit("clash")})


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\t&amp;lt; &eacute;&#x21;&nbsp;<p> d ",
            ["a bc &lt; é!", "d"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style>a<!-- <p> -->b",
            ["ab"],
        ),
        ('<a title="1 > 0">a</a> 1 < 2<br>b<br> <br>c', ["a 1 < 2 b", "c"]),
        (
            "<div hidden><p>a</div><p style='display: none'>b<p>c<svg><text>d</text></svg>",
            ["c"],
        ),
        (
            "</p></div>a<ul><li>b<ul><li>c</ul><li>d</ul>e<p class='cut",
            ["a", "b", "c", "d", "e"],
        ),
        (f"a &#{'9' * 5000}; <script>never closed", ["a �"]),
    ],
    ids=["inline", "unseen", "breaks", "hidden", "unbalanced", "broken"],
)
def test_parses_html_into_text_blocks(markup, blocks):
    assert [block.text for block in parse_page(markup).blocks] == blocks


def test_extracts_text_from_unseen_layouts(spark, model):
    rows = [
        (page_id, "", layout.format(**PARTS)) for page_id, layout in enumerate(LAYOUTS)
    ]
    for row in extract_pages(pages(spark, rows), model).collect():
        assert row.text.split("\n") == [TITLE, *BODY], LAYOUTS[row.page_id]


def test_extracts_text_without_title_or_paragraph_tags(spark, model):
    layouts = ["<div>{divs}</div>", "<table><tr><td>{links}<td>{breaks}</table>"]
    rows = [
        (page_id, "", layout.format(**PARTS)) for page_id, layout in enumerate(layouts)
    ]
    assert_rows(
        extract_pages(pages(spark, rows), model).select("text"),
        [("\n".join(BODY),)] * 2,
    )


def test_precision_and_recall_on_holdout_pages(spark, model):
    holdout_df = generate_synthetic_pages(spark, 200, first_seed=TRAINING_PAGES)
    rows = holdout_df.select(main_text(F.col("html"), model), "main_text").collect()
    predicted, expected = (
        {
            (page_index, block)
            for page_index, text in enumerate(texts)
            for block in text.split("\n")
        }
        for texts in zip(*rows)
    )
    assert len(predicted & expected) >= 0.97 * max(len(predicted), len(expected))


def test_extracts_article_text_from_sample_pages(spark, store_dir):
    expected = []
    for page_id, url, markup in stored(store_dir, "pages", "page_id", "url", "html"):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(page_texts(spark, store_dir), expected)


def test_handles_edge_case_pages(spark, model):
    paragraphs = [f"Paragraph {i} of a very long report 🙂." for i in range(5000)]
    cases = {
        None: "",
        "": "",
        f"<nav>{PARTS['links']}</nav><footer>{PARTS['aside']}</footer>": "",
        BODY[0]: BODY[0],
        "<article>"
        + "".join(f"<div><p>{line}" for line in paragraphs): "\n".join(paragraphs),
    }
    rows = [(page_id, None, markup) for markup in cases for page_id in (1, 1, None)]
    expected = [
        (page_id, None, cases[markup], len(cases[markup]))
        for page_id, _, markup in rows
    ]
    assert_rows(extract_pages(pages(spark, rows), model), expected)
    assert extract_pages(pages(spark, []), model).collect() == []
