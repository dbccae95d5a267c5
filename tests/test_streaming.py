"""Tests that streams match their SQL definitions regardless of ordering, batching or failures."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partialmethod
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from basketcast.definitions import render_definition
from basketcast.jobs import discover_jobs
from basketcast.operators.windows import SnapshotDays
from basketcast.sources.raw import RawTables
from basketcast.sources.tables import BatchTable, SnapshotTable
from basketcast.streaming.checkout import (
    BASELINE_TABLE,
    join_checkout_offers,
    refresh_scores,
)
from basketcast.streaming.deliveries import (
    OTHER_FEEDS_TABLE,
    QUARANTINE_TABLE,
    get_feed_table_name,
    stream_csv_deliveries,
)
from basketcast.streaming.labels import stream_matured_labels
from basketcast.streaming.lines import ADJUSTED_STREAM_TABLE
from tests import samples
from tests.compare import assert_same_rows, run_sql
from tests.samples import add_file, reopen_in_new_session, line, on

JOBS = discover_jobs()

_STREAMING_SOURCES = ("transaction_data", "coupon_redempt", "csv_files")

_FILE_SINK_JOB = "stream_adjust_transactions"
_TABLE_SINK_JOBS = [
    "stream_csv_deliveries",
    "stream_drop_redeliveries",
    "stream_daily_totals",
    "stream_window_features",
    "stream_days_since_discount",
    "stream_commodity_profile",
    "stream_matured_labels",
    "stream_redemption_match",
]


def local(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def split_into_batches(rows: list[dict]) -> list[list[dict]]:
    """Split rows into three batches: early days, a batch with the latest day, and late arrivals."""
    rng = random.Random(3)
    batches = [[], [], []]
    for row in rows:
        day = row.get("day") or 0
        eligible_batches = (
            [1] if day == samples.LAST_DAY else [1, 2] if day > 440 else [0, 1, 2]
        )
        batches[rng.choice(eligible_batches)].append(row)
    return batches


@contextmanager
def crashing_after_batch(batch_id: int) -> Iterator[None]:
    """Fail a micro-batch after its tables are written but before Spark commits it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, write_batch):
        def write_then_fail(batch_df, current_batch_id):
            write_batch(batch_df, current_batch_id)
            if current_batch_id == batch_id:
                raise RuntimeError("stopped by the test")

        return original_foreach_batch(writer, write_then_fail)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            yield


@pytest.mark.parametrize("name", [_FILE_SINK_JOB, *_TABLE_SINK_JOBS])
def test_stream_matches_sql_definition_after_each_batch(
    spark, warehouse, tmp_path, name
):
    tables = samples.make_edge_case_tables()
    source_batches = {
        table: split_into_batches(tables.pop(table)) for table in _STREAMING_SOURCES
    }
    data_dir = samples.write_tables(tmp_path, **tables)
    for batch_id in range(3):
        for table, batches in source_batches.items():
            add_file(data_dir, table, batches[batch_id])
        if batch_id == 1 and name in _TABLE_SINK_JOBS:
            with crashing_after_batch(batch_id):
                JOBS[name](spark, data_dir, warehouse)
            warehouse = reopen_in_new_session(warehouse)
        assert_same_rows(
            JOBS[name](spark, data_dir, warehouse),
            run_sql(data_dir, render_definition(name)),
        )


def test_checkout_offers_are_written_exactly_once(
    spark, warehouse, tmp_path, monkeypatch
):
    name = "stream_checkout_offers"
    tables = samples.make_edge_case_tables()
    first_batch, *later_batches = split_into_batches(tables.pop("transaction_data"))
    data_dir = samples.write_tables(tmp_path, transaction_data=first_batch, **tables)
    for batch in later_batches:
        add_file(data_dir, "transaction_data", batch)
    monkeypatch.setattr(
        RawTables, "stream", partialmethod(RawTables.stream, files_per_batch=1)
    )
    with crashing_after_batch(1):
        JOBS[name](spark, data_dir, warehouse)
    offers_df = JOBS[name](spark, data_dir, reopen_in_new_session(warehouse))
    assert_same_rows(offers_df, run_sql(data_dir, render_definition(name)))


def test_file_sink_does_not_duplicate_replayed_batch(spark, warehouse, tmp_path):
    data_dir = samples.create_raw_tables(spark, tmp_path, [line(1)]).folder
    JOBS[_FILE_SINK_JOB](spark, data_dir, warehouse)
    # Simulate a failure between writing the output files and committing the batch.
    commits_dir = (
        local(warehouse.folder) / "checkpoints" / ADJUSTED_STREAM_TABLE / "commits"
    )
    for commit_file in commits_dir.iterdir():
        commit_file.unlink()
    add_file(data_dir, "transaction_data", [line(2)])
    stored_df = JOBS[_FILE_SINK_JOB](spark, data_dir, reopen_in_new_session(warehouse))
    assert sorted(row.day for row in stored_df.collect()) == [on(1), on(2)]


@pytest.mark.parametrize(
    ("name", "batches"),
    [
        ("stream_daily_totals", 20),
        ("stream_drop_redeliveries", 3),
        ("stream_redemption_match", 3),
        ("stream_matured_labels", 3),
    ],
)
def test_unaffected_partitions_are_not_read_or_rewritten(
    spark, warehouse, tmp_path, monkeypatch, name, batches
):
    monkeypatch.setattr(
        RawTables, "stream", partialmethod(RawTables.stream, files_per_batch=1)
    )
    offer = {
        "coupon_upc": 7,
        "campaign": 1,
        "product_id": 1,
        "household_key": 1,
        "day": 5,
    }
    history = [line(5, coupon_disc=-1), line(200, None)]
    data_dir = samples.create_raw_tables(
        spark, tmp_path, history, coupon=[offer], coupon_redempt=[offer]
    ).folder
    JOBS[name](spark, data_dir, warehouse)
    backups = {
        path: path.read_bytes()
        for path in local(warehouse.folder).rglob("part-*.parquet")
    }
    # Corrupt the existing files so that any batch that reads them fails.
    for path in backups:
        path.write_bytes(b"unreadable")

    for i in range(batches):
        add_file(
            data_dir, "transaction_data", [line(201 + i // 2 * 40, coupon_disc=-1)]
        )
    JOBS[name](spark, data_dir, warehouse)
    assert backups and all(path.read_bytes() == b"unreadable" for path in backups)
    for path, content in backups.items():
        path.write_bytes(content)
    result_df = JOBS[name](spark, data_dir, warehouse)
    assert_same_rows(result_df, run_sql(data_dir, render_definition(name)))


def test_refresh_scores_rewrites_only_affected_snapshots(spark, warehouse, tmp_path):
    data_dir = samples.create_raw_tables(spark, tmp_path, [line(1)]).folder
    table = SnapshotTable(warehouse, BASELINE_TABLE)
    days = SnapshotDays(on(90), 3, 30)
    assert (
        refresh_scores(table, RawTables(spark, data_dir).pair_lines, days) == days.dates
    )
    assert refresh_scores(table, RawTables(spark, data_dir).pair_lines, days) == []
    add_file(data_dir, "transaction_data", [line(61)])
    assert refresh_scores(table, RawTables(spark, data_dir).pair_lines, days) == [
        on(90)
    ]
    assert sorted(row.score * 12 for row in table.read().collect()) == [1, 1, 2]


def test_checkout_join_spreads_skewed_key_across_partitions(spark):
    session = samples.create_no_broadcast_session(spark)
    hot_key = "1L AS household_key"
    checkouts = session.range(300).selectExpr(
        hot_key, "id AS basket_id", f"DATE'{on(31)}' AS day"
    )
    offer_exprs = [
        f"DATE'{on(30)}' AS as_of",
        hot_key,
        "'SOUP' AS commodity_desc",
        "0.5D AS score",
    ]
    joined_df = join_checkout_offers(
        checkouts, session.range(1).selectExpr(*offer_exprs)
    )
    row_counts = Counter(
        joined_df.selectExpr("commodity_desc", "spark_partition_id()").collect()
    )
    assert {commodity for commodity, _ in row_counts} == {"SOUP"} and max(
        row_counts.values()
    ) < 150


def test_label_is_emitted_at_maturity_and_updated_by_late_data(
    spark, warehouse, tmp_path
):
    data_dir = samples.create_raw_tables(spark, tmp_path, []).folder

    def ingest_and_get_labels(*lines):
        add_file(data_dir, "transaction_data", lines)
        return [
            tuple(row)
            for row in stream_matured_labels(spark, data_dir, warehouse).collect()
        ]

    assert ingest_and_get_labels(line(30), line(59, None)) == []
    assert ingest_and_get_labels(line(60, None, product_id=None)) == [
        (on(30), 1, "SOUP", 1, 0)
    ]
    assert ingest_and_get_labels(line(1), line(31)) == [(on(30), 1, "SOUP", 2, 1)]


def test_csv_lines_are_routed_to_feed_tables_exactly_once(spark, odd_dir, warehouse):
    for _ in range(2):
        stream_csv_deliveries(spark, odd_dir, warehouse)

    def read_rows(table):
        return BatchTable(warehouse, table).rows().collect()

    (redemption,) = read_rows(get_feed_table_name("coupon_redempt"))
    assert (redemption.day, redemption.campaign) == ("9", None)
    assert len(read_rows(get_feed_table_name("transaction_data"))) == 12
    assert [(row.feed, row.line) for row in read_rows(OTHER_FEEDS_TABLE)] == [
        ("Other feed", "1.5")
    ]
    quarantined = sorted(
        (row.file_name, row.line) for row in read_rows(QUARANTINE_TABLE)
    )
    malformed_lines = [" ", "1,2", "7,5", "8,5,1,1,1,1,1"]
    assert quarantined == [
        *(("a.csv", text) for text in malformed_lines),
        ("h.csv", "5,x"),
    ]
