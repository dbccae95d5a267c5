"""Tests for writing and refreshing features, labels and targeting across failures and reruns."""

from __future__ import annotations

import pytest

from basketcast.definitions import render_definition
from basketcast.labels.purchases import (
    label_pairs,
    purchase_labels,
    snapshot_labels,
)
from basketcast.operators.windows import SnapshotDays
from basketcast.sketches.distinct_counts import (
    build_daily_reach_sketches,
    estimate_reach,
)
from basketcast.sources.raw import RawTables
from basketcast.sources.tables import SnapshotTable
from basketcast.sources.warehouse import Warehouse
from basketcast.store.daily_refresh import DAILY_TABLE, get_last_finished_run, refresh
from basketcast.targeting.audiences import read_audience, commodity_audiences
from basketcast.targeting.offers import read_household_offers, top_offers_per_household
from tests import samples
from tests.compare import assert_same_rows, run_sql
from tests.samples import LAST_DAY, reopen_in_new_session, on


class SimulatedFailure(Exception):
    pass


def fail_before_success_marker(monkeypatch, day) -> None:
    """Fail the job after it writes the partition for ``day`` but before the success marker."""
    original_mark = Warehouse.mark

    def mark_or_fail(self, folder, note="finished"):
        if folder.endswith(f"as_of={day}") and note:
            raise SimulatedFailure
        original_mark(self, folder, note)

    monkeypatch.setattr(Warehouse, "mark", mark_or_fail)


def query_definition_since(raw: RawTables, name: str, start_date):
    return run_sql(
        raw.folder, f"{render_definition(name)} WHERE as_of >= '{start_date}'"
    )


def test_daily_refresh_resumes_from_last_finished_run(odd, warehouse, monkeypatch):
    run_dates = odd.recent_days.dates[-4:]
    assert refresh(warehouse, odd.lines, run_dates[:1]) == run_dates[:1]
    table = SnapshotTable(warehouse, DAILY_TABLE)
    oldest_date = table.finished()[0]
    oldest_files = table.read([oldest_date]).inputFiles()
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        fail_before_success_marker(patch, run_dates[2])
        refresh(warehouse, odd.lines, run_dates)

    warehouse = reopen_in_new_session(warehouse)
    assert get_last_finished_run(warehouse) == run_dates[1]
    assert refresh(warehouse, odd.lines, run_dates) == run_dates[2:]
    assert refresh(warehouse, odd.lines, run_dates) == []
    assert set(table.read([oldest_date]).inputFiles()) == set(oldest_files)
    expected = query_definition_since(odd, "feature_store_daily_upsert", oldest_date)
    assert_same_rows(table.read().select(*expected.column_names), expected)


@pytest.mark.parametrize(
    ("job", "table_name"),
    [
        (snapshot_labels, "snapshot_labels"),
    ],
)
def test_rerun_overwrites_only_target_partition(
    spark, odd_dir, warehouse, job, table_name
):
    expected = job(spark, odd_dir, warehouse).toArrow()
    table = SnapshotTable(warehouse, table_name)
    day = table.finished()[3]
    original_files = set(table.read().inputFiles())
    job(spark, odd_dir, warehouse, as_of=day)
    changed_files = original_files.symmetric_difference(table.read().inputFiles())
    assert changed_files and all(f"/as_of={day}/" in path for path in changed_files)
    assert_same_rows(table.read().select(*expected.column_names), expected)


def test_label_window_covers_30_days_after_snapshot(spark, tmp_path):
    lines = [
        samples.line(100 + offset, household_key=offset) for offset in (0, 1, 30, 31)
    ]
    raw = samples.create_raw_tables(spark, tmp_path, lines)
    labels = purchase_labels(spark, raw.folder, as_of=on(100)).collect()
    assert {row.household_key: row.purchased for row in labels} == {
        0: 0,
        1: 1,
        30: 1,
        31: 0,
    }


def test_computes_labels_and_reach_for_90_snapshots(spark, tmp_path):
    lines = samples.create_raw_tables(spark, tmp_path, [samples.line(80)]).pair_lines
    days = SnapshotDays(on(90), 90)
    labels = {
        row.as_of: row.purchased for row in label_pairs(lines, days, on(120)).collect()
    }
    assert labels == {on(day): 50 <= day < 80 for day in range(1, 91)}
    reach = estimate_reach(build_daily_reach_sketches(lines), days).collect()
    assert {row.as_of: row.households_30d for row in reach} == {
        on(day): 1 for day in range(80, 91)
    }


def test_reads_audience_by_commodity(spark, odd_dir, warehouse):
    audience_rows = commodity_audiences(spark, odd_dir, warehouse).collect()
    warehouse = reopen_in_new_session(warehouse)
    for commodity in samples.EDGE_CASE_COMMODITIES[:-1]:
        expected = [row for row in audience_rows if row.commodity_desc == commodity]
        assert (
            sorted(read_audience(warehouse, commodity).collect())
            == sorted(expected)
            != []
        )


def test_reads_offers_by_household(spark, odd_dir, warehouse):
    top_offers_per_household(spark, odd_dir, warehouse)
    offers = read_household_offers(reopen_in_new_session(warehouse), 1).collect()
    assert sorted(row[:2] for row in offers) == [(1, rank) for rank in range(1, 6)]
