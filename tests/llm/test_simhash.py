from __future__ import annotations

import itertools
import random

from basketcast.llm.components import find_connected_components
from basketcast.llm.simhash import (
    find_near_duplicate_edges,
    near_duplicates,
    group_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.corpora import assert_rows


def test_edge_cases_match_reference(odd_documents, odd_rows):
    groups_df = group_near_duplicates(odd_documents).drop("component_size")
    assert_rows(groups_df, brute_force.simhash_groups(odd_rows))


def test_corpus_matches_reference(spark, corpus_dir, corpus):
    groups_df = near_duplicates(spark, corpus_dir).drop("component_size")
    assert_rows(groups_df, brute_force.simhash_groups(corpus))


def test_splitting_oversized_buckets_preserves_components(spark):
    rng = random.Random(1)
    bits = [1 << bit for bit in range(0, 63, 2)] + [-(1 << 63)]
    fingerprints = {sum(rng.sample(bits, rng.randint(4, 7))) for _ in range(400)}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = find_near_duplicate_edges(
        fingerprints_df, max_distance=4, bucket_size=60
    ).collect()
    expected = brute_force.hamming_components(fingerprints, 4)
    assert 10 < len(set(map(min, expected.values()))) < 300
    assert brute_force.connected_components(fingerprints, edges) == expected


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(2).sample(range(-10, 14), 24)
    edges = [
        *itertools.pairwise(path_nodes),
        *((500, node) for node in range(100, 140)),
        (7, 7),
    ]
    components_df = find_connected_components(
        spark.createDataFrame(edges * 2, "a long, b long")
    )
    expected_star_rows = [(node, 100) for node in [*range(101, 140), 500]]
    assert_rows(
        components_df, [(node, -10) for node in range(-9, 14)] + expected_star_rows
    )


def test_empty_table(no_documents):
    assert group_near_duplicates(no_documents).collect() == []
