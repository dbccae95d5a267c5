"""Tests that segments are converged k-means clusters of household commodity shares."""

from __future__ import annotations

import numpy as np
import pytest

from basketcast.targeting import segments
from basketcast.targeting.segments import MEANS_TABLE, household_segments
from tests.compare import query_indexed, to_pandas
from tests.samples import line, create_raw_tables


def assert_converged(spark, folder, warehouse, num_segments):
    sql = "SELECT household_key, commodity_desc, count(*) AS lines FROM pair_lines GROUP BY ALL"
    line_counts = query_indexed(
        folder, sql, ["household_key", "commodity_desc"]
    ).lines.unstack(fill_value=0)
    shares = line_counts.div(line_counts.sum(axis=1), axis=0)
    assignments = to_pandas(
        household_segments(spark, folder, warehouse), ["household_key"]
    )
    assert assignments.line_items.equals(line_counts.sum(axis=1))
    assert set(assignments.segment) == set(range(num_segments))

    centroids = shares.groupby(assignments.segment).mean()
    distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(assignments)), assignments.segment]
    assert list(assignments.distance) == pytest.approx(assigned_distances, abs=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.99
    saved_centroids = to_pandas(
        warehouse.read(MEANS_TABLE), ["segment", "commodity_desc"]
    ).share.unstack()
    np.testing.assert_allclose(saved_centroids[centroids.columns], centroids, atol=1e-9)


def test_segments_converge(spark, store_dir, warehouse):
    assert_converged(spark, store_dir, warehouse, 8)


def test_empty_segments_are_reseeded_after_poor_initialization(
    spark, odd_dir, warehouse, monkeypatch
):
    monkeypatch.setattr(
        segments, "_first_centres", lambda _, width, count: np.ones((count, width))
    )
    assert_converged(spark, odd_dir, warehouse, 8)


def test_segments_converge_with_20000_commodities(spark, broad_dir, warehouse):
    assert_converged(spark, broad_dir, warehouse, 8)


def test_fewer_distinct_share_vectors_than_segments(spark, tmp_path, warehouse):
    lines = [
        line(1, 1),
        line(None, 2),
        line(1, 3, product_id=2),
        line(1, 4, product_id=3),
    ]
    assert_converged(
        spark, create_raw_tables(spark, tmp_path, lines).folder, warehouse, 2
    )


def test_empty_input_returns_no_segments(spark, tmp_path):
    assert (
        household_segments(
            spark, create_raw_tables(spark, tmp_path, []).folder
        ).collect()
        == []
    )
