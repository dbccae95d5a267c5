from __future__ import annotations

import numpy as np

from basketcast.llm.exact_dedup import (
    ENTRY_DTYPE,
    exact_duplicates,
    group_exact_duplicates,
    merge_runs,
)
from tests.llm import brute_force
from tests.llm.corpora import assert_rows, create_documents_df


def test_edge_cases_match_reference(odd_documents, odd_rows):
    assert_rows(
        group_exact_duplicates(odd_documents, "largest"),
        brute_force.exact_duplicate_groups(odd_rows),
    )


def test_corpus_matches_reference(spark, corpus_dir, corpus):
    assert_rows(
        exact_duplicates(spark, corpus_dir), brute_force.exact_duplicate_groups(corpus)
    )


def test_handles_hot_key_across_multiple_two_way_merge_rounds(spark):
    rows = [
        (n - 200, "Hot" if n % 3 == 0 else f"{'hH'[n % 2]}{n % 71}") for n in range(600)
    ]
    groups_df = group_exact_duplicates(
        create_documents_df(spark, rows), fold_case=False, fan_in=2, run_entries=40
    )
    assert_rows(groups_df, brute_force.exact_duplicate_groups(rows, min, str))


def test_merge_runs_keeps_hash_collisions_separate():
    key, colliding_key = (b"8 bytes!" + suffix * 40 for suffix in (b"a", b"b"))
    runs = [[(key, 7, 1, 1), (colliding_key, 2, 1, 1)], [(key, 5, 2, 3)]]
    merged = merge_runs([np.array(run, ENTRY_DTYPE) for run in runs])
    assert merged.tolist() == [(key, 5, 3, 4), (colliding_key, 2, 1, 1)]


def test_empty_table(no_documents):
    assert group_exact_duplicates(no_documents).collect() == []
