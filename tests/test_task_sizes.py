from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pytest

from basketcast.features.matrix import feature_matrix
from basketcast.ingest.tables import load_table, transactions_adj
from basketcast.models.enriched import enriched_purchase_model
from basketcast.quality.feature_profile import (
    feature_label_correlation,
    feature_statistics,
)
from basketcast.sources import task_sizes
from basketcast.sources.csv_files import write_csv
from basketcast.streaming.labels import stream_matured_labels

NUM_SPLITS = 40
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def most_tasks(spark, odd_dir, monkeypatch) -> Callable[[], int]:
    """Limit each task's input to ``1 / NUM_SPLITS`` of the transaction file size.

    Return a callable that reports the maximum task count of any stage run since setup.
    """
    file_size = Path(odd_dir, "transaction_data.parquet").stat().st_size
    monkeypatch.setattr(task_sizes, "TASK_BYTES", file_size // NUM_SPLITS)
    tracker = spark.sparkContext.statusTracker()

    def run_marker_job() -> int:
        spark.range(1, numPartitions=1).collect()
        return max(tracker.getJobIdsForGroup())

    def get_max_stage_tasks() -> int:
        jobs = filter(
            None, map(tracker.getJobInfo, range(first_job_id, run_marker_job()))
        )
        stages = (
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        )
        return max(stage.numTasks for stage in stages if stage)

    first_job_id = run_marker_job()
    return get_max_stage_tasks


def test_config_is_restored_after_last_overlapping_context_exits(spark, odd):
    original_conf = spark.conf.getAll
    first_ctx = task_sizes.small_tasks(odd.lines)
    second_ctx = task_sizes.small_tasks(odd.products)
    first_ctx.__enter__()
    with second_ctx:
        first_ctx.__exit__(None, None, None)
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == str(task_sizes.TASK_BYTES)
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("own", "used"), [("2MB", "2MB"), ("1g", str(task_sizes.TASK_BYTES))]
)
def test_uses_smaller_of_session_and_default_task_size(spark, own, used):
    session = spark.newSession()
    session.conf.set(MAX_PARTITION_BYTES_KEY, own)
    with task_sizes.small_tasks(session.range(1)):
        assert session.conf.get(MAX_PARTITION_BYTES_KEY) == used
    assert session.conf.get(MAX_PARTITION_BYTES_KEY) == own


def test_feature_matrix_uses_small_tasks(spark, odd_dir, most_tasks):
    feature_matrix(spark, odd_dir)
    assert most_tasks() >= NUM_SPLITS


def test_feature_statistics_use_small_tasks(spark, odd_dir, most_tasks):
    statistics_df = feature_statistics(spark, odd_dir)
    assert most_tasks() >= NUM_SPLITS
    assert not any(odd_dir in path for path in statistics_df.inputFiles())


def test_feature_label_correlation_uses_small_tasks(spark, odd_dir, most_tasks):
    correlations_df = feature_label_correlation(spark, odd_dir)
    assert most_tasks() >= NUM_SPLITS
    assert not any(odd_dir in path for path in correlations_df.inputFiles())


def test_adjusted_transaction_sort_uses_small_tasks(spark, odd_dir, most_tasks):
    transactions_adj(spark, odd_dir)
    assert most_tasks() >= NUM_SPLITS


def test_load_table_sort_uses_small_tasks(odd, warehouse, tmp_path, most_tasks):
    source_df = odd.read("transaction_data")
    write_csv(source_df, str(tmp_path / "lines.csv"))
    loaded_df = load_table(warehouse, "transactions", str(tmp_path / "lines.csv"))
    assert most_tasks() >= NUM_SPLITS
    assert loaded_df.count() == source_df.count()


def test_enriched_model_join_uses_small_tasks(spark, odd_dir, most_tasks):
    enriched_purchase_model(spark, odd_dir)
    assert most_tasks() >= NUM_SPLITS


def test_matured_label_aggregation_uses_small_tasks(spark, odd_dir, most_tasks):
    stream_matured_labels(spark, odd_dir)
    assert most_tasks() >= NUM_SPLITS


def test_advisory_shuffle_partition_size_is_half_of_file_partition_size(spark, odd):
    with task_sizes.small_tasks(odd.lines):
        advisory_bytes = spark.conf.get(
            "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        )
        assert 2 * int(advisory_bytes) == int(spark.conf.get(MAX_PARTITION_BYTES_KEY))


def test_wide_table_write_uses_smaller_input_splits(odd, warehouse, most_tasks):
    household_keys_df = odd.lines.select("household_key")
    warehouse.replace("narrow", household_keys_df)
    baseline_task_count = most_tasks()
    warehouse.replace("wide", household_keys_df, wide=True)
    assert most_tasks() == pytest.approx(2 * baseline_task_count, rel=0.1)
