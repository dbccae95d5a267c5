from __future__ import annotations

import random

from pyspark.sql import functions as F

from basketcast.llm.corpus import words
from basketcast.llm.substring_dedup import remove_repeated_passages, repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import assert_rows, create_documents_df


def tokenize_text(df):
    return df.withColumn("text", words(F.col("text")))


def test_edge_cases_match_reference(odd_documents, odd_rows):
    deduplicated_df = remove_repeated_passages(odd_documents)
    assert_rows(
        tokenize_text(deduplicated_df), brute_force.repeated_passages(odd_rows, 50)
    )


def test_corpus_matches_reference(spark, corpus_dir, corpus):
    expected = []
    for doc_id, spans, remaining_words in brute_force.repeated_passages(corpus, 50):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(remaining_words) + n_removed,
                n_removed,
                brute_force.sha256(" ".join(remaining_words)),
            )
        )
    assert_rows(repeated_passages(spark, corpus_dir), expected)


def test_keeps_passage_in_lowest_doc_id_and_preserves_whitespace(spark):
    rows = [(3, "c d e f"), (2, " x\n\nb  c\td e\ny z "), (1, "a b c d a b c d")]
    expected = [(1, [], rows[2][1]), (2, [(1, 4)], " x\n\ne\ny z "), (3, [(0, 3)], "f")]
    assert_rows(
        remove_repeated_passages(create_documents_df(spark, rows), min_words=3),
        expected,
    )


def test_deduplicates_overlapping_passages_in_oversized_shards(spark):
    rng = random.Random(1)
    rows = [(n, " ".join(rng.choices("aab", k=rng.randint(5, 60)))) for n in range(40)]
    deduplicated_df = remove_repeated_passages(
        create_documents_df(spark, rows), min_words=10, shard_words=400
    )
    assert_rows(tokenize_text(deduplicated_df), brute_force.repeated_passages(rows, 10))


def test_empty_table(no_documents):
    assert remove_repeated_passages(no_documents).collect() == []
