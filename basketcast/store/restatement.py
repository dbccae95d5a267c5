"""Detect stored snapshots made stale by late-arriving purchase lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.features.metrics import get_total_measures
from basketcast.functions.days import utc_date, utc_date_sql
from basketcast.functions.literals import named
from basketcast.functions.money import from_cents
from basketcast.operators.pairs import HOUSEHOLD_KEYS, filter_household_lines
from basketcast.operators.window_totals import (
    filter_to_windows,
    explode_spans,
    compute_window_totals,
)
from basketcast.operators.windows import DateWindow, SnapshotDays
from basketcast.sources.raw import RawTables

_KNOWN_WINDOW = DateWindow("known", 30, grace=0)
_FINAL_WINDOW = DateWindow("final", 30)
_METRICS = ("line_items", "baskets", "amount_paid")


def find_stale_snapshots(lines_df: DataFrame, snapshots: SnapshotDays) -> DataFrame:
    """Return the household snapshots whose 30-day window received lines after ``as_of``.

    ``_known`` columns hold the totals as originally stored and ``_final`` columns hold the
    restated totals. ``settled_at`` is the arrival time of the window's last line.
    """
    windows = (_KNOWN_WINDOW, _FINAL_WINDOW)
    pivot_exprs = {
        f"{metric}_{window.name}": f"sum(IF(window_name = '{window.name}', {metric}, 0L))"
        for metric in _METRICS
        for window in windows
    }
    amount_cols = [f"amount_paid_{window.name}" for window in windows]
    return (
        compute_window_totals(
            lines_df, HOUSEHOLD_KEYS, get_total_measures(*_METRICS), windows, snapshots
        )
        .groupBy("as_of", *HOUSEHOLD_KEYS)
        .agg(*named(**pivot_exprs))
        .withColumns({column: from_cents(column) for column in amount_cols})
        .join(_find_last_late_arrivals(lines_df, snapshots), ["as_of", *HOUSEHOLD_KEYS])
    )


def _find_last_late_arrivals(lines_df: DataFrame, snapshots: SnapshotDays) -> DataFrame:
    """Return the last late arrival time for each affected snapshot and household.

    A day is incomplete from its own snapshot until its last line arrives or it leaves the window.
    """
    arrival_sql = snapshots.number_sql(utc_date_sql("settled_at"))
    expiry_sql = snapshots.number_sql("day", _FINAL_WINDOW.length)
    incomplete_days_df = (
        filter_to_windows(filter_household_lines(lines_df), [_FINAL_WINDOW], snapshots)
        .filter(utc_date("received_at") > F.col("day"))
        .groupBy(*HOUSEHOLD_KEYS, "day")
        .agg(F.max("received_at").alias("settled_at"))
        .select(
            "*",
            *named(
                since=snapshots.number_sql("day"),
                until=f"least({arrival_sql}, {expiry_sql})",
            ),
        )
    )
    by_snapshot = explode_spans(incomplete_days_df, snapshots).groupBy(
        "as_of", *HOUSEHOLD_KEYS
    )
    return by_snapshot.agg(F.max("settled_at").alias("settled_at"))


def late_line_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stale household snapshots from the last 30 days with original and restated totals."""
    raw = RawTables(spark, data_dir)
    return find_stale_snapshots(raw.lines, raw.recent_days)
