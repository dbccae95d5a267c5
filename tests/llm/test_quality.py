from __future__ import annotations

import pytest

from basketcast.llm.corpus import read_table
from basketcast.llm.quality import (
    PRIOR_WEIGHTS,
    drop_low_quality,
    evaluate_quality,
    train_line_model_from_folder,
    quality_verdicts,
    train_line_model,
)
from tests.llm import brute_force
from tests.llm.corpora import assert_rows, create_documents_df, generate_prose

COUNT_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return train_line_model_from_folder(spark, corpus_dir)


def test_edge_case_counts_match_reference(odd_documents, odd_rows, model):
    expected = [
        (doc_id, *brute_force.quality_counts(text)) for doc_id, text in odd_rows
    ]
    assert_rows(evaluate_quality(odd_documents, model).select(COUNT_COLUMNS), expected)


def test_corpus_counts_match_reference(spark, corpus_dir, corpus):
    quality_df = quality_verdicts(spark, corpus_dir).selectExpr(
        *COUNT_COLUMNS, "base_failed AND kept"
    )
    assert_rows(
        quality_df,
        [(doc_id, *brute_force.quality_counts(text), False) for doc_id, text in corpus],
    )


def test_predictions_match_holdout_labels(spark, store_dir):
    documents_df, labels_df = (
        read_table(spark, store_dir, name) for name in ("documents", "labels")
    )
    model = train_line_model(
        documents_df, labels_df.filter("doc_id % 2 = 0"), max_documents=150
    )
    predictions_df = evaluate_quality(documents_df, model).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    rows = predictions_df.filter("NOT base_failed").select("quality", "kept").collect()
    assert sum(not row.quality for row in rows) >= 10
    assert all(row.kept == row.quality for row in rows)


def test_filters_by_content_share_threshold(spark, model):
    # The menu is synthetic boilerplate.
    menu = "\n".join(" | ".join(generate_prose(seed, 10).split()) for seed in (1, 2))
    short_text, long_text = (
        generate_prose(3, size).replace("\n", " ") for size in (20, 152)
    )
    documents_df = create_documents_df(
        spark, [(1, f"{menu}\n\n{long_text}"), (2, f"{short_text}\n\n{menu}")]
    )
    quality_df = evaluate_quality(documents_df, model)
    assert_rows(
        quality_df.select("doc_id", "kept", "content_share", "boilerplate_lines"),
        [(1, True, 152 / 190, [0, 1]), (2, False, 20 / 58, [2, 3])],
    )
    assert (
        drop_low_quality(documents_df, model).collect()
        == documents_df.filter("doc_id = 1").collect()
    )
    assert drop_low_quality(documents_df, model, min_content_share=20 / 58).count() == 2


def test_training_handles_null_and_duplicate_labels(spark, odd_documents):
    rows = [(None, 1), (4, None), (0, 1), (14, 0), (14, 1), (17, 1), (18, 1)]
    labels_df = spark.createDataFrame(rows, "doc_id long, quality int")
    model = train_line_model(odd_documents, labels_df)
    assert (
        drop_low_quality(odd_documents.filter("doc_id IN (0, 14, 17)"), model).count()
        == 2
    )


def test_empty_tables(spark, no_documents):
    model = train_line_model(
        no_documents, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert model.weights.tolist() == list(PRIOR_WEIGHTS.values())
    assert evaluate_quality(no_documents, model).collect() == []
