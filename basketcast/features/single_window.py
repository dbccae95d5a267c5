"""The 94 features for a single window, in long or wide format."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketcast.features.derive import select_long_features, get_features
from basketcast.features.metrics import (
    COMMODITY_LEVEL,
    HOUSEHOLD_LEVEL,
    AggregationLevel,
    build_feature_set,
    get_feature_names,
)
from basketcast.features.state import build_feature_state
from basketcast.functions.literals import string_at_index
from basketcast.operators.pairs import with_commodity
from basketcast.operators.windows import DateWindow, SnapshotDays, resolve_window
from basketcast.sources.raw import RawTables


def build_long_features(
    lines: DataFrame, level: AggregationLevel, window: str | DateWindow, as_of: date
) -> DataFrame:
    """Return the level's key columns, ``feature`` and ``value`` for every key in ``lines``."""
    windows = [resolve_window(window)]
    features = build_feature_set(level, windows)
    state = build_feature_state(lines, features, SnapshotDays(as_of))
    feature_name = string_at_index(get_feature_names(features), "place").alias(
        "feature"
    )
    return select_long_features(state, level, windows, level.keys).select(
        *level.keys, feature_name, "value"
    )


def build_household_features(raw: RawTables, window: str) -> DataFrame:
    return build_long_features(raw.lines, HOUSEHOLD_LEVEL, window, raw.latest_day)


def build_commodity_features(raw: RawTables, window: str) -> DataFrame:
    """Build pair features as of the latest date, even if only unknown products sold that day."""
    lines = with_commodity(raw.lines, raw.products)
    return build_long_features(lines, COMMODITY_LEVEL, window, raw.latest_day)


def features_household_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute household features over the last 30 days."""
    return build_household_features(RawTables(spark, data_dir), "30d")


def features_household_60d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute household features over the last 60 days."""
    return build_household_features(RawTables(spark, data_dir), "60d")


def features_household_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute household features over the last 90 days."""
    return build_household_features(RawTables(spark, data_dir), "90d")


def features_household_1yr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute household features over the 30 days one year before the prediction period."""
    return build_household_features(RawTables(spark, data_dir), "1yr")


def features_commodity_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute household-commodity features over the last 30 days."""
    return build_commodity_features(RawTables(spark, data_dir), "30d")


def features_commodity_60d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute household-commodity features over the last 60 days."""
    return build_commodity_features(RawTables(spark, data_dir), "60d")


def features_commodity_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute household-commodity features over the last 90 days."""
    return build_commodity_features(RawTables(spark, data_dir), "90d")


def features_commodity_1yr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute household-commodity features for the window one year before the prediction period."""
    return build_commodity_features(RawTables(spark, data_dir), "1yr")


def window_feature_table(
    spark: SparkSession,
    data_dir: str,
    include_commodity: bool = True,
    window: str = "30d",
) -> DataFrame:
    """Build one window's 94 feature columns, by default per household and commodity over 30 days."""
    raw = RawTables(spark, data_dir)
    lines = with_commodity(raw.lines, raw.products) if include_commodity else raw.lines
    return get_features(lines, include_commodity, window, as_of=raw.latest_day)
