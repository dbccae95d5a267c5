"""Extract the main text of web pages with a conditional random field (CRF) over leaf blocks.

The model is trained on labelled pages and uses Viterbi decoding, so a block's label depends on its
ancestors, its own text and its neighbours. Pages are independent, so extraction needs no shuffle.
"""

from __future__ import annotations

import difflib
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm.batches import apply_text_udf
from basketcast.llm.block_features import FEATURES, extract_block_features
from basketcast.llm.corpus import read_table, text_or_empty
from basketcast.llm.crf import ChainCrf, Example, fit_chain_crf
from basketcast.llm.html_blocks import parse_page
from basketcast.llm.page_layouts import generate_synthetic_pages

TRAINING_PAGES = 600


def main_text(html: Column, model: ChainCrf) -> Column:
    """Return each page's content blocks in document order, joined by newlines."""
    return apply_text_udf(partial(_extract_main_text, model), html, "string")


def extract_pages(pages: DataFrame, model: ChainCrf) -> DataFrame:
    """Return ``page_id``, ``url``, the extracted ``text`` and ``n_chars`` for each input row.

    Character references are decoded and whitespace within a block is collapsed. The text is empty
    if ``html`` is null, empty or has no content. Each page is parsed independently and in full,
    even if long or malformed. Duplicate rows and null ids or URLs pass through. A block that is
    equally likely to be boilerplate or content is dropped. Other columns are ignored. Empty input
    returns no rows.
    """
    extracted = pages.select(
        "page_id", "url", main_text(text_or_empty("html"), model).alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def train_block_model(
    labelled_pages: DataFrame, max_pages: int = TRAINING_PAGES
) -> ChainCrf:
    """Fit the block model on at most ``max_pages`` rows of ``html`` and ``main_text``.

    Pages are sampled by hash. Blocks that align with a line of ``main_text`` are labelled content.
    """
    sampled_pages = (
        labelled_pages.select(text_or_empty("html"), text_or_empty("main_text"))
        .withColumn("lot", F.xxhash64("html", "main_text"))
        .orderBy("lot")
        .limit(max_pages)
        .repartition(labelled_pages.sparkSession.sparkContext.defaultParallelism)
    )
    examples = sampled_pages.mapInArrow(
        _examples, "lot long, features binary, labels binary"
    ).collect()
    return fit_chain_crf(
        [
            (
                np.frombuffer(features).reshape(-1, len(FEATURES)),
                np.frombuffer(labels, bool),
            )
            for _, features, labels in sorted(examples)
        ],
        prior=np.zeros(len(FEATURES)),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments."""
    model = train_block_model(generate_synthetic_pages(spark, TRAINING_PAGES))
    return extract_pages(read_table(spark, data_dir, "pages"), model)


def _extract_main_text(model: ChainCrf, html: bytes) -> str:
    page = parse_page(html.decode(errors="replace"))
    content_blocks = compress(page.blocks, model.decode(extract_block_features(page)))
    return "\n".join(block.text for block in content_blocks)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = zip(batch["html"].to_pylist(), batch["main_text"].to_pylist())
        features, labels = zip(*(_build_training_example(*page) for page in pages))
        yield pa.record_batch(
            {
                "lot": batch["lot"],
                "features": [page_features.tobytes() for page_features in features],
                "labels": [page_labels.tobytes() for page_labels in labels],
            }
        )


def _build_training_example(html: str, expected_text: str) -> Example:
    page = parse_page(html)
    block_texts = [block.text for block in page.blocks]
    expected_lines = [" ".join(line.split()) for line in expected_text.split("\n")]
    labels = np.zeros(len(block_texts), bool)
    matcher = difflib.SequenceMatcher(None, block_texts, expected_lines, autojunk=False)
    for start, _, size in matcher.get_matching_blocks():
        labels[start : start + size] = True
    return extract_block_features(page), labels
