"""Data coverage of each feature window, to check before building features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.day_bits import day_count_sql, day_bitmap_sql
from basketcast.functions.days import BEFORE_ALL_DATA, date_sql, collect_date_bounds
from basketcast.functions.literals import named
from basketcast.operators.pairs import HOUSEHOLD_KEYS
from basketcast.operators.window_totals import filter_to_windows
from basketcast.operators.windows import (
    WINDOWS,
    DateWindow,
    SnapshotDays,
    resolve_window,
)
from basketcast.sources.raw import RawTables


def coverage(
    lines: DataFrame, windows: Sequence[str | DateWindow] = tuple(WINDOWS)
) -> DataFrame:
    """Return one row per window with its date range and activity counts, as of the latest day.

    ``covered`` is false if the data starts after the window does. An unknown or missing window
    name raises ``ValueError`` before any Spark job runs.
    """
    resolved_windows = [resolve_window(window) for window in windows or [None]]
    min_date, max_date = collect_date_bounds(lines)
    as_of = max_date or BEFORE_ALL_DATA

    household_aggs, window_structs = {}, []
    for window in resolved_windows:
        start_date, end_date = window.bounds(as_of)
        count_col = f"lines_{window.name}"
        day_bitmap = {
            f"days_{window.name}_{i}": sql
            for i, sql in enumerate(day_bitmap_sql(start_date, end_date))
        }
        household_aggs[count_col] = (
            f"count_if(day BETWEEN {date_sql(start_date)} AND {date_sql(end_date)})"
        )
        household_aggs.update(day_bitmap)
        fields = named(
            window_name=f"'{window.name}'",
            first_date=date_sql(start_date) if max_date else "DATE(NULL)",
            last_date=date_sql(end_date) if max_date else "DATE(NULL)",
            days_in_window=str(window.length),
            line_items=f"coalesce(sum({count_col}), 0)",
            active_days=f"coalesce({day_count_sql([f'bit_or({column})' for column in day_bitmap])}, 0)",
            households=f"count_if({count_col} > 0 AND household_key IS NOT NULL)",
            covered=str(min_date is not None and min_date <= start_date),
        )
        window_structs.append(F.struct(*fields))

    return (
        filter_to_windows(lines, resolved_windows, SnapshotDays(as_of))
        .groupBy(*HOUSEHOLD_KEYS)
        .agg(*named(**household_aggs))
        .agg(F.array(*window_structs).alias("windows"))
        .select(F.inline("windows"))
    )


def window_coverage(
    spark: SparkSession, data_dir: str, windows: Sequence[str] = tuple(WINDOWS)
) -> DataFrame:
    """Report each feature window's date range and its line, day and household counts."""
    return coverage(RawTables(spark, data_dir).transactions, windows)
