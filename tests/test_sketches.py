"""Tests that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from basketcast.operators.windows import SnapshotDays
from basketcast.sketches.distinct_counts import (
    approx_commodity_reach,
    approx_window_counts,
    build_daily_reach_sketches,
    estimate_reach,
)
from basketcast.sketches.heavy_keys import approx_heavy_keys, find_heavy_hitters
from basketcast.sketches.quantiles import PERCENTILES, approx_feature_quantiles
from tests.compare import query_indexed, to_pandas
from tests.samples import on, write_tables


def assert_close(estimates: pd.DataFrame, exact: pd.DataFrame, worst: float) -> None:
    assert estimates.index.equals(exact.index)
    assert ((estimates == 0) == (exact == 0)).all(axis=None)
    abs_error = (estimates - exact).abs()
    assert (abs_error <= np.maximum(0.05 * exact, 1)).mean(axis=None) >= 0.99
    assert (abs_error <= np.maximum(worst * exact, 3)).all(axis=None)


def test_approx_window_counts(spark, chain_dir, odd_dir):
    sql = """
        SELECT
            household_key, window_name, count(*) AS line_items, count(DISTINCT day) AS days,
            count(DISTINCT basket_id) AS baskets,
            count(DISTINCT basket_id) FILTER (retail_disc < 0) AS baskets_with_instore_discount,
            count(DISTINCT product_id) FILTER (retail_disc < 0) AS products_with_instore_discount
        FROM lines, calendar, window_kinds
        WHERE household_key IS NOT NULL AND last_day - ends_before - day BETWEEN 0 AND length - 1
        GROUP BY ALL
    """
    keys = ["household_key", "window_name"]
    for data_dir in (chain_dir, odd_dir):
        exact = query_indexed(data_dir, sql, keys)
        estimates = to_pandas(approx_window_counts(spark, data_dir), keys)
        assert_close(estimates, exact, worst=0.2)
        assert estimates[["line_items", "days"]].equals(exact[["line_items", "days"]])


def test_approx_commodity_reach(spark, chain_dir, odd_dir):
    sql = """
        SELECT
            DATE '2017-12-31' + as_of AS as_of, commodity_desc, count(*) AS line_items_90d,
            count(DISTINCT household_key) FILTER (day > as_of - 30) AS households_30d,
            count(DISTINCT household_key) AS households_90d
        FROM pair_lines JOIN last_30_days ON day BETWEEN as_of - 89 AND as_of
        GROUP BY ALL
    """
    keys = ["as_of", "commodity_desc"]
    for data_dir in (chain_dir, odd_dir):
        exact = query_indexed(data_dir, sql, keys)
        estimates = to_pandas(approx_commodity_reach(spark, data_dir), keys)
        assert_close(estimates, exact, worst=0.15)
        assert estimates.line_items_90d.equals(exact.line_items_90d)


def test_daily_sketches_have_bounded_size_and_deduplicate_households(spark):
    lines_df = spark.range(900_000).select(
        F.lit("SOUP").alias("commodity_desc"),
        F.expr("id DIV 3 AS household_key"),
        F.date_add(F.lit(on(1)), F.expr("INT(id % 3)")).alias("day"),
    )
    sketches_df = build_daily_reach_sketches(lines_df)
    assert sketches_df.agg(F.max(F.length("households"))).first()[0] < 17_000
    reach = estimate_reach(sketches_df, SnapshotDays(on(3))).first()
    assert abs(reach.households_30d / 300_000 - 1) < 0.03


def test_approx_feature_quantiles(spark, chain_dir, odd_dir):
    sql = """
        SELECT
            commodity_desc, count(*) AS line_items, count(DISTINCT basket_id) AS baskets,
            sum(amount_paid)::DOUBLE AS amount_paid
        FROM pair_lines, calendar WHERE day > last_day - 90
        GROUP BY commodity_desc, household_key
    """
    for data_dir in (chain_dir, odd_dir):
        by_commodity = dict(
            list(query_indexed(data_dir, sql, ["commodity_desc"]).groupby(level=0))
        )
        rows = sorted(approx_feature_quantiles(spark, data_dir).collect())
        assert len(rows) == len(by_commodity) * 3 * len(PERCENTILES)
        for commodity, feature, percentile, num_households, estimate in rows:
            values = by_commodity[commodity][feature].to_numpy()
            assert num_households == len(values) and estimate in values
            assert (values < estimate).sum() <= (
                percentile / 100 + 0.01
            ) * num_households + 1
            assert (values <= estimate).sum() >= (
                percentile / 100 - 0.01
            ) * num_households - 1
        estimates = np.reshape([row.estimate for row in rows], (-1, len(PERCENTILES)))
        assert (np.diff(estimates) >= 0).all()


def test_approx_heavy_keys(spark, chain_dir, odd_dir):
    sql = """
        SELECT key_column, key_value, count(*) AS lines, (SELECT count(*) FROM lines) AS total
        FROM transaction_data
        UNPIVOT (key_value FOR key_column IN (household_key, product_id, store_id))
        GROUP BY ALL
    """
    keys = ["key_column", "key_value"]
    for data_dir in (chain_dir, odd_dir):
        exact = query_indexed(data_dir, sql, keys)
        detected = to_pandas(approx_heavy_keys(spark, data_dir), keys).join(exact)
        assert (
            detected.index.is_unique and (detected.total_lines == detected.total).all()
        )
        assert set(exact[exact.lines >= 0.005 * exact.total].index) <= set(
            detected.index
        )
        assert (detected.lines >= 0.0025 * detected.total).all()
        assert (
            (detected.estimated_lines - detected.lines).abs() <= 0.001 * detected.total
        ).all()


def test_finds_heavy_hitter_when_cardinality_exceeds_counters(spark):
    key_expr = "IF(id % 200 = 0, -1, IF(id % 500 = 1, -2, id)) AS key"
    (detected,) = find_heavy_hitters(
        spark.range(1_000_000).selectExpr(key_expr), ["key"]
    ).collect()
    assert detected.key_value == -1 and abs(detected.estimated_lines - 5000) <= 1000


def test_empty_input_has_no_heavy_hitters(spark, tmp_path):
    assert approx_heavy_keys(spark, write_tables(tmp_path)).collect() == []
