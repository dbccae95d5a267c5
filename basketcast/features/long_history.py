"""Full-history features that are comparable across snapshot dates.

An expanding window would give later snapshots more days of history. Instead, every snapshot
uses a fixed-length window: the longest available to the earliest snapshot.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketcast.features.derive import select_wide_features
from basketcast.features.metrics import HOUSEHOLD_LEVEL, build_feature_set
from basketcast.features.state import build_feature_state
from basketcast.operators.pairs import HOUSEHOLD_KEYS, filter_household_lines
from basketcast.operators.windows import DateWindow, SnapshotDays
from basketcast.sources.raw import RawTables

_METRICS = (
    "days",
    "baskets",
    "products_with_instore_discount",
    "line_items",
    "amount_paid",
    "amount_paid_per_days_in_set",
)


def build_history_features(
    lines: DataFrame, min_date: date, snapshots: SnapshotDays
) -> DataFrame:
    """Return one row per ``as_of`` and household; empty if data starts after the first snapshot."""
    window_length = (snapshots.first - min_date).days + 1
    if window_length < 1:
        lines, window_length = lines.filter("false"), 1
    features = build_feature_set(
        HOUSEHOLD_LEVEL, [DateWindow("history", window_length)], _METRICS
    )
    state = build_feature_state(filter_household_lines(lines), features, snapshots)
    passthrough_cols = [
        "as_of",
        *HOUSEHOLD_KEYS,
        f"date_sub(as_of, {window_length - 1}) AS first_date",
    ]
    rename_map = {feature.name: feature.metric for feature in features}
    return select_wide_features(state, features, passthrough_cols).withColumnsRenamed(
        rename_map
    )


def long_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build household history features for each of the last 30 days, over equal-length windows."""
    raw = RawTables(spark, data_dir)
    return build_history_features(raw.lines, raw.earliest_day, raw.recent_days)
