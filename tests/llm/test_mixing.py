from __future__ import annotations

import pytest

from basketcast.llm.mixing import assign_cyclic_weights, plan_mix, source_mix
from tests.llm.brute_force import words
from tests.llm.corpora import assert_rows, create_documents_df


def assert_near_targets(plan_pdf) -> None:
    for _, group in plan_pdf.groupby("source", dropna=False):
        target = group.target.max()
        sampling_rate = group.target.max() / max(group["size"].sum(), 1)
        assert set(group.source_size) == {group["size"].sum()}
        assert abs(group.taken.sum() - target) <= group["size"].max()
        assert ((group.copies[group["size"] > 0] - sampling_rate).abs() < 1).all()
    assert (plan_pdf.taken == plan_pdf.copies * plan_pdf["size"]).all()


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    rows = [(1, "", source) for source in ["b", None, "～", "🙂", "B", "", "b"]]
    expected = [("", 5), ("B", 2), ("b", 1), ("～", 5), ("🙂", 2), (None, 1)]
    assert_rows(
        assign_cyclic_weights(create_documents_df(spark, rows, "source")), expected
    )


def test_redistributes_excess_budget_and_samples_deterministically(spark):
    # The 1500-word budget is split 5:2:1. Source "a" is capped at 100, then "b" at 900,
    # leaving 500 for the null source.
    sources = ["a"] * 10 + ["b"] * 90 + [None] * 100
    documents_df = create_documents_df(
        spark, [(n, "w " * 5, source) for n, source in enumerate(sources)], "source"
    )
    weights_df = assign_cyclic_weights(documents_df)
    plan_df = plan_mix(documents_df, weights_df)
    totals_df = plan_df.groupBy("source", "target").sum("taken")
    assert_rows(totals_df, [("a", 100, 100), ("b", 900, 900), (None, 500, 500)])

    def sample_copy_counts(df, seed):
        sampled_df = plan_mix(df, weights_df, budget=0.5, seed=seed)
        return sorted(sampled_df.select("doc_id", "copies").collect())

    assert (
        sample_copy_counts(documents_df.repartition(5), 1)
        == sample_copy_counts(documents_df, 1)
        != sample_copy_counts(documents_df, 2)
    )


def test_handles_edge_case_documents_and_weights(spark, odd_rows):
    rows = [(*row, ["a", "b", None][i % 3]) for i, row in enumerate(odd_rows)]
    rows += [(40, None, "blank"), (41, "left out", "unweighted"), rows[4]]
    weight_rows = [
        ("a", 1.0),
        ("b", 0.01),
        ("b", None),
        (None, 3.0),
        ("blank", 1.0),
        ("absent", 9.0),
    ]
    weights_df = spark.createDataFrame(weight_rows, "source string, weight double")
    plan_df = plan_mix(create_documents_df(spark, rows, "source"), weights_df)
    assert_rows(
        plan_df.select("doc_id", "size"), [(row[0], len(words(row[1]))) for row in rows]
    )
    plan_pdf = plan_df.toArrow().to_pandas()
    assert_near_targets(plan_pdf)
    assert not plan_pdf.copies[
        (plan_pdf["size"] == 0) | (plan_pdf.source == "unweighted")
    ].any()


def test_corpus_mix_meets_source_targets(spark, corpus_dir, corpus):
    plan_pdf = source_mix(spark, corpus_dir).toArrow().to_pandas()
    assert len(plan_pdf) == len(corpus)
    assert plan_pdf.groupby("source").target.max().sum() == pytest.approx(
        1.5 * plan_pdf["size"].sum()
    )
    assert plan_pdf.copies.max() == 2
    assert_near_targets(plan_pdf)


def test_empty_table(no_documents):
    assert plan_mix(no_documents, assign_cyclic_weights(no_documents)).collect() == []
