from __future__ import annotations

import itertools
import random

import pytest

from basketcast.llm.suffix_dedup import (
    compute_bucket_pointers,
    remove_repeated_bytes,
    repeated_bytes,
)
from tests.llm import brute_force
from tests.llm.corpora import assert_rows, create_documents_df, generate_prose


@pytest.mark.parametrize("depth", [1, 5, 8, 9, 47, 400])
def test_bucket_pointers_order_suffixes_by_prefix(depth):
    rng = random.Random(depth)
    chunks = [bytes(rng.choices(b"\x00a\xff", k=size)) for size in (1, 7, 60, 450)]
    data = b"".join(rng.choices(chunks, k=25))
    sorted_pairs = sorted(
        zip(brute_force.windows(data, depth), compute_bucket_pointers(data, depth))
    )
    for (prefix, pointer), (next_prefix, next_pointer) in itertools.pairwise(
        sorted_pairs
    ):
        assert (
            pointer == next_pointer if prefix == next_prefix else pointer < next_pointer
        )


def test_edge_cases_match_reference(odd_documents, odd_rows):
    assert_rows(
        remove_repeated_bytes(odd_documents), brute_force.repeated_bytes(odd_rows, 400)
    )


def test_corpus_matches_reference(spark, corpus_dir, corpus):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(spans),
            brute_force.sha256(remaining_bytes),
        )
        for doc_id, n_bytes, spans, remaining_bytes in brute_force.repeated_bytes(
            corpus, 400
        )
    ]
    assert_rows(repeated_bytes(spark, corpus_dir), expected)


def test_min_bytes_threshold_is_exact_in_large_document(spark):
    large_text = random.Random(1).randbytes(600_000).hex()
    offset = 2**20 - 200
    rows = [
        (1, large_text),
        (2, large_text[offset : offset + 400]),
        (3, large_text[1000:1399]),
        (4, "z" * 398 + "-é"),
        (5, "z" * 398 + "-è"),
    ]
    result_df = remove_repeated_bytes(create_documents_df(spark, rows)).selectExpr(
        "doc_id", "spans", "length(kept)"
    )
    prefix_spans = [(0, 400)]
    expected = [
        (2, prefix_spans, 0),
        (3, [], 399),
        (4, prefix_spans, 1),
        (5, prefix_spans, 1),
    ]
    assert_rows(
        result_df, [(1, [(offset, offset + 400)], len(large_text) - 400), *expected]
    )


def test_shard_splitting_preserves_matches_for_frequent_passage(spark):
    rows = [
        (
            n,
            f"{generate_prose(n, 4)} {generate_prose(0, 6)[n % 9 :]} {generate_prose(n + 99, 4)}",
        )
        for n in range(60)
    ]
    result_df = remove_repeated_bytes(
        create_documents_df(spark, rows), min_bytes=11, shard_bytes=40
    )
    assert_rows(result_df, brute_force.repeated_bytes(rows, 11))


def test_empty_table(no_documents):
    assert remove_repeated_bytes(no_documents).collect() == []


def test_measures_passages_in_bytes_and_reports_input_size(spark, tmp_path):
    short_text, long_text = (
        " ".join(f"{prefix}{n:02}" for n in range(60)) for prefix in ("w", "longer")
    )
    rows = [(1, short_text), (2, short_text), (3, long_text), (4, long_text)]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    counts_df = repeated_bytes(spark, str(tmp_path)).select(
        "doc_id", "n_bytes", "n_removed"
    )
    assert_rows(counts_df, [(1, 239, 0), (2, 239, 0), (3, 539, 539), (4, 539, 539)])
