"""Tests for the core operators against brute-force Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketcast.functions.day_bits import distinct_days_sql
from basketcast.functions.days import convert_days, last_period_end, period_end
from basketcast.functions.literals import create_literal_df
from basketcast.operators import lookup
from basketcast.operators.as_of import join_latest_before
from basketcast.operators.ranking import with_rank, with_running_total
from basketcast.operators.window_totals import (
    DAY,
    CountDistinct,
    Sum,
    compute_window_totals,
)
from basketcast.operators.windows import DateWindow, SnapshotDays
from tests.samples import at, on, create_no_broadcast_session

_MEASURES = [
    Sum("amount", "coalesce(amount, 0)"),
    CountDistinct("days", DAY),
    CountDistinct("items", "item"),
    CountDistinct("paid_items", "item", "amount > 0"),
]


def _make_random_lines(seed: int) -> list[tuple]:
    rng = random.Random(seed)

    def maybe_null(value):
        return value if rng.random() > 0.1 else None

    return [
        (
            maybe_null(rng.randint(1, 3)),
            maybe_null(on(day)),
            at(day + rng.choice([0, 0, 1, 4]), rng.choice([0, 23.9])),
            maybe_null(rng.randint(1, 6)),
            maybe_null(rng.randint(-3, 5)),
        )
        for day in rng.choices(range(1, 130), k=80)
    ]


def _totals_by_brute_force(lines, windows, snapshots) -> set[tuple]:
    groups = defaultdict(list)
    for (key, day, received_at, item, amount), w, as_of in product(
        lines, windows, snapshots.dates
    ):
        within_grace = w.grace is None or received_at.date() <= as_of + timedelta(
            w.grace
        )
        if (
            key
            and day
            and within_grace
            and w.lag <= (as_of - day).days < w.lag + w.length
        ):
            groups[as_of, key, w.name].append((day, item, amount or 0))
    return {
        (
            *group,
            sum(amount for _, _, amount in rows),
            len({day for day, _, _ in rows}),
            len({item for _, item, _ in rows if item}),
            len({item for _, item, amount in rows if item and amount > 0}),
            len(rows),
        )
        for group, rows in groups.items()
    }


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 1000),
    window_specs=st.lists(
        st.tuples(
            st.integers(1, 70), st.integers(-10, 40), st.none() | st.integers(0, 2)
        ),
        min_size=1,
        max_size=3,
    ),
    count=st.sampled_from([1, 2, 30, 62, 63, 70]),
    step=st.sampled_from([1, 2, 7]),
)
def test_window_totals_match_brute_force(spark, seed, window_specs, count, step):
    lines = _make_random_lines(seed)
    df = create_literal_df(
        spark,
        lines,
        shop="int",
        day="date",
        received_at="timestamp",
        item="int",
        amount="int",
    )
    windows = [DateWindow(f"w{i}", *spec) for i, spec in enumerate(window_specs)]
    snapshots = SnapshotDays(on(120), count, step)
    rows = compute_window_totals(df, ["shop"], _MEASURES, windows, snapshots).collect()
    assert sorted(map(tuple, rows)) == sorted(
        _totals_by_brute_force(lines, windows, snapshots)
    )


@given(st.sets(st.integers(1, 200)), st.integers(1, 40))
def test_snapshot_runs_cover_each_day_once(day_numbers, max_run_length):
    days = sorted(map(on, day_numbers))
    runs = SnapshotDays.runs(days, max_run_length)
    assert [day for run in runs for day in run.dates] == days
    assert all(run.count <= max_run_length for run in runs)


def test_ranks_and_running_totals_span_partitions_of_large_group(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaaaaabc"), rng.randint(1, 4), row_id) for row_id in range(3000)
    ]
    df = create_literal_df(spark, rows, team="string", points="int", number="int")
    order_by = [F.desc("points"), "number"]
    ranks = {row.number: row[3:] for row in with_rank(df, ["team"], order_by).collect()}
    running_total_rows = with_running_total(
        df, ["team"], order_by, F.col("points")
    ).collect()
    totals = {row.number: row[3:] for row in running_total_rows}
    for team in "abc":
        team_rows = sorted(
            (row for row in rows if row[0] == team), key=lambda row: -row[1]
        )
        cumulative_sums = list(accumulate(points for _, points, _ in team_rows))
        for i, (_, _, row_id) in enumerate(team_rows):
            assert ranks[row_id] == (i + 1, len(team_rows))
            assert totals[row_id] == (cumulative_sums[i], cumulative_sums[-1])


def test_as_of_join_matches_only_strictly_earlier_snapshots(spark):
    snapshots = [(1, on(7), "first"), (1, on(14), None), (None, on(1), "nobody's")]
    snapshots_df = create_literal_df(
        spark, snapshots, key="int", as_of="date", value="string"
    )
    events = [
        (1, on(7)),
        (1, on(8)),
        (1, on(14)),
        (1, on(400)),
        (2, on(8)),
        (None, on(8)),
    ]
    events_df = create_literal_df(spark, events, key="int", day="date")
    matches = {
        row[:2]: row[2:]
        for row in join_latest_before(events_df, snapshots_df, ["key"]).collect()
    }
    no_match = (None, None)
    first = (on(7), "first")
    second = (on(14), None)
    assert [matches[row] for row in events] == [
        no_match,
        first,
        first,
        second,
        no_match,
        no_match,
    ]


def test_distinct_days_are_counted_across_bitmap_words(spark):
    days = [[day and on(day)] for day in (None, 9, 10, 10, 73, 74, 138, 139, 140)]
    count_df = create_literal_df(spark, days, day="date").selectExpr(
        distinct_days_sql(on(10), on(139))
    )
    assert count_df.first()[0] == 5


def test_periods_end_on_multiples_of_their_length(spark):
    days_df = create_literal_df(spark, [[on(day)] for day in (1, 30, 31)], day="date")
    assert [row[0] for row in days_df.select(period_end(30)).collect()] == [
        on(30),
        on(30),
        on(60),
    ]
    assert [last_period_end(30, on(day)) for day in (29, 30, 59)] == [
        on(0),
        on(30),
        on(30),
    ]


def test_columns_ending_in_day_are_converted_to_dates(spark):
    rows = [(1, "711", "Monday", 1), (None, "x", "2", 2), (2**31 - 1, " 3 ", None, 3)]
    df = create_literal_df(
        spark, rows, DAY="int", START_DAY="string", weekday="string", day_no="int"
    )
    assert [tuple(row) for row in convert_days(df).collect()] == [
        (on(1), on(711), None, 1),
        (None, None, on(2), 2),
        (None, on(3), None, 3),
    ]


def test_skew_safe_left_join_preserves_rows_and_salts_hot_key(spark, monkeypatch):
    monkeypatch.setattr(lookup, "HOT_KEYS", 1)
    session = create_no_broadcast_session(spark)
    skewed_df = session.range(900).selectExpr(
        "id", "IF(id < 600, 0, nullif(id % 4, 0)) AS key"
    )
    lookup_df = skewed_df.filter("key < 3").groupBy("key").count()
    joined_df = lookup.skew_safe_left_join(
        skewed_df, lookup_df, ["key"], weight="count", spread="id"
    )
    rows_with_partition = joined_df.selectExpr(
        "key", "count", "spark_partition_id()"
    ).collect()
    expected_counts = {
        (0, 600): 600,
        (1, 75): 75,
        (2, 75): 75,
        (3, None): 75,
        (None, None): 75,
    }
    assert Counter(row[:2] for row in rows_with_partition) == expected_counts
    assert max(Counter(rows_with_partition).values()) < 300
