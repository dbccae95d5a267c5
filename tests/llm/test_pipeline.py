from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, stored

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def through(spark, odd_rows, corpus_dir):
    """Return a function that runs a stage on the edge-case rows and counts (doc_id, text) pairs.

    The function also asserts that column names and types are unchanged and that every output
    row comes from the input.
    """
    rows_with_source = [
        (doc_id, text, None if doc_id in (4, None) else "a")
        for doc_id, text in odd_rows
    ]
    documents_df = create_documents_df(spark, rows_with_source, "source")
    input_rows = set(documents_df.collect())

    def run_stage(stage: str) -> Counter:
        result_df = STAGES[stage](spark, documents_df, corpus_dir)
        rows = result_df.collect()
        assert result_df.dtypes == documents_df.dtypes
        assert input_rows.issuperset(rows)
        return Counter((row.doc_id, row.text) for row in rows)

    return run_stage


def test_quality_stage_keeps_all_clean_rows(through, odd_rows):
    clean_rows = [row for row in odd_rows if not brute_force.quality_counts(row[1])[-1]]
    assert through("quality_rules") == Counter(clean_rows)


def test_exact_dedup_stage_keeps_one_row_per_text(through, odd_rows):
    deduplicated_rows = through("exact_dedup").elements()
    digests = Counter(
        (doc_id, brute_force.sha256(brute_force.folded(text)))
        for doc_id, text in deduplicated_rows
    )
    assert digests == Counter(
        {(row[1], row[4]) for row in brute_force.exact_duplicate_groups(odd_rows)}
    )


def test_near_dedup_stage_keeps_one_row_per_group(through, odd_rows):
    canonical_ids = {
        int(row[1], 16): row[2] for row in brute_force.simhash_groups(odd_rows)
    }
    components = brute_force.hamming_components(canonical_ids, 4)
    deduplicated_rows = through("simhash_near_dedup").elements()
    actual = Counter(
        (doc_id, min(components[brute_force.fingerprint(text)]))
        for doc_id, text in deduplicated_rows
    )
    assert actual == Counter(
        {
            (doc_id, min(components[simhash]))
            for simhash, doc_id in canonical_ids.items()
        }
    )


def test_mixing_stage_upsamples_rows(through, odd_rows):
    output_counts = through("source_mixing")
    input_counts = Counter(odd_rows)
    assert set(output_counts) == {row for row in odd_rows if brute_force.words(row[1])}
    assert all(
        input_counts[row] <= copies <= 2 * input_counts[row]
        for row, copies in output_counts.items()
    )
    assert output_counts[odd_rows[4]] == 2


def test_encoding_stage_round_trips_every_row(
    spark, odd_documents, odd_rows, corpus_dir
):
    rows = STAGES["bpe_encoding"](spark, odd_documents, corpus_dir).collect()
    expected = Counter(
        (doc_id, brute_force.sha256(text or "")) for doc_id, text in odd_rows
    )
    assert Counter((row.doc_id, row.decoded_sha256) for row in rows) == expected


@pytest.mark.parametrize("stage", STAGES)
def test_empty_input(spark, no_documents, corpus_dir, stage):
    assert STAGES[stage](spark, no_documents, corpus_dir).collect() == []


def test_pipeline_applies_all_stages(spark, corpus_dir, corpus):
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    text_by_id = dict(corpus)
    copy_counts = Counter(row.doc_id for row in rows)
    assert all(
        row.decoded_sha256 == brute_force.sha256(text_by_id[row.doc_id]) for row in rows
    )
    assert set(copy_counts.values()) == {1, 2} and len(copy_counts) > len(corpus) / 2
    quality_by_id = dict(stored(corpus_dir, "labels", "doc_id", "quality"))
    assert all(quality_by_id.get(doc_id, 1) for doc_id in copy_counts)
    groups = brute_force.simhash_groups(
        [(doc_id, text_by_id[doc_id]) for doc_id in copy_counts]
    )
    assert all(doc_id == component for doc_id, _, component in groups)
