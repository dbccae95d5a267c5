"""Tests for the physical plan properties that jobs need to scale to large datasets."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from basketcast.features.state import build_matrix_state
from basketcast.jobs import discover_jobs
from basketcast.session import default_options
from basketcast.sources.raw import RawTables
from tests.samples import create_no_broadcast_session

JOBS = discover_jobs()


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    """Return a function that captures a job's physical plan with auto-broadcast disabled."""
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }

    def explain(job_name: str) -> str:
        with default_options(spark, options):
            JOBS[job_name](spark, odd_dir).explain()
        return capsys.readouterr().out

    return explain


def find_transaction_scans(plan: str) -> list[str]:
    return re.findall(r"FileScan .*transaction_data\.parquet.*", plan)


@pytest.mark.parametrize(
    "name",
    [
        "features_commodity_1yr",
        "scoring_grid",
        "label_rates",
        "campaign_features",
        "campaign_response",
        "coupon_features",
        "late_line_restatement",
        "long_history_features",
    ],
)
def test_plan_has_no_cartesian_product_broadcast_expand_or_python_udf(plan_of, name):
    assert not re.findall("CartesianProduct|Broadcast|Expand|EvalPython", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "features_by_product_level",
        "promotion_features",
        "approx_window_counts",
        "window_coverage",
    ],
)
def test_window_filter_is_pushed_down_and_columns_are_pruned(plan_of, name):
    scans = find_transaction_scans(plan_of(name))
    assert scans and all("GreaterThanOrEqual(day,411)" in scan for scan in scans)
    assert not any("received_at" in scan or "quantity" in scan for scan in scans)


def test_household_features_use_two_scans_and_three_shuffles(plan_of):
    plan = plan_of("features_household_30d")
    assert len(find_transaction_scans(plan)) == 2
    assert plan.count("Exchange hashpartitioning") == 3
    assert "GreaterThanOrEqual(day,471)" in plan


@pytest.mark.parametrize("name", ["features_household_30d", "features_commodity_30d"])
def test_single_window_uses_hash_aggregation(plan_of, name):
    assert "SortAggregate" not in plan_of(name)


def test_totals_are_not_broadcast_even_when_small(spark, odd_dir, capsys):
    JOBS["features_household_30d"](spark, odd_dir).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_matrix_scans_full_history_once_and_uses_hash_aggregation(
    spark, odd_dir, capsys
):
    raw = RawTables(create_no_broadcast_session(spark), odd_dir)
    with default_options(raw.spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        build_matrix_state(raw.lines, raw.products, raw.latest_day).explain()
    plan = capsys.readouterr().out
    has_day_filter = [
        "GreaterThanOrEqual(day" in scan for scan in find_transaction_scans(plan)
    ]
    assert sorted(has_day_filter) == [False, True, True]
    shuffles_by_key = Counter(re.findall(r"Exchange hashpartitioning\((\w+)", plan))
    assert shuffles_by_key == {"household_key": 6, "product_id": 4}
    assert "SortAggregate" not in plan


def test_coupon_features_avoid_skewed_shuffle_on_campaign_mix(plan_of):
    assert not re.search(
        r"hashpartitioning\(mix#\d+, \d+\)", plan_of("coupon_features")
    )


def test_window_codegen_stays_within_jit_method_size_limit(spark, odd_dir, capsys):
    with default_options(spark, {"spark.sql.adaptive.enabled": "false"}):
        JOBS["window_feature_table"](spark, odd_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # The JVM does not JIT-compile methods larger than 8000 bytes.
    assert max(map(int, method_sizes)) <= 8000


def test_single_model_scoring_does_not_shuffle(plan_of):
    assert "Exchange hashpartitioning" not in plan_of("logistic_purchase_model")


def test_profile_reads_only_product_id_from_transactions(plan_of):
    (scan,) = find_transaction_scans(plan_of("commodity_profile"))
    assert scan.endswith("ReadSchema: struct<product_id:bigint>")
