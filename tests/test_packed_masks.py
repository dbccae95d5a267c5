from __future__ import annotations

import re

import pytest

from basketcast.features.metrics import TOTALS
from basketcast.operators.pairs import PAIR_KEYS
from basketcast.operators.window_totals import compute_window_totals
from basketcast.operators.windows import WINDOWS, SnapshotDays
from basketcast.session import default_options


@pytest.mark.parametrize(("days", "words"), [(1, 1), (15, 5), (62, 20)])
def test_short_bitmasks_are_packed_into_shared_bigints(odd, capsys, days, words):
    snapshots = SnapshotDays(odd.latest_day, days)
    windows = list(WINDOWS.values())
    totals_df = compute_window_totals(
        odd.pair_lines, PAIR_KEYS, list(TOTALS.values()), windows, snapshots
    )
    with default_options(odd.spark, {"spark.sql.debug.maxToStringFields": "200"}):
        totals_df.explain()
    assert len(re.findall(r"partial_bit_or\(", capsys.readouterr().out)) == words


@pytest.mark.parametrize("days", [1, 15])
def test_scan_stage_has_no_partial_aggregation(odd, capsys, days):
    snapshots = SnapshotDays(odd.latest_day, days)
    windows = list(WINDOWS.values())
    compute_window_totals(
        odd.pair_lines, PAIR_KEYS, list(TOTALS.values()), windows, snapshots
    ).explain()
    first_stage = capsys.readouterr().out.rsplit("Exchange hashpartitioning", 1)[1]
    assert re.match(r"\(household_key\S+ commodity_desc\S+ kind\S+ value", first_stage)
    assert "FileScan" in first_stage and "Aggregate" not in first_stage
