"""Point-in-time feature lookups that use only pre-event snapshots to prevent data leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.features.metrics import total_sql, get_total_measures
from basketcast.operators.as_of import join_latest_before
from basketcast.operators.pairs import HOUSEHOLD_KEYS
from basketcast.operators.window_totals import compute_window_totals
from basketcast.operators.windows import WINDOWS, SnapshotDays
from basketcast.sources.raw import RawTables
from basketcast.sources.warehouse import Warehouse

_DAYS_PER_WEEK = 7
_METRICS = ("baskets", "line_items", "amount_paid")


def compute_weekly_features(lines_df: DataFrame, snapshots: SnapshotDays) -> DataFrame:
    """Compute trailing 30-day totals for active households at each ``as_of`` date."""
    totals_df = compute_window_totals(
        lines_df,
        HOUSEHOLD_KEYS,
        get_total_measures(*_METRICS),
        [WINDOWS["30d"]],
        snapshots,
    )
    return totals_df.selectExpr(
        "as_of", *HOUSEHOLD_KEYS, *(f"{total_sql(m)} AS {m}_30d" for m in _METRICS)
    )


def feature_lookup_point_in_time(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write weekly features and join daily redemptions to the latest snapshot before their day."""
    raw = RawTables(spark, data_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    snapshots = SnapshotDays.period_ends(
        _DAYS_PER_WEEK, raw.earliest_day, raw.latest_day
    )
    features_df = warehouse.replace(
        "weekly_household_features", compute_weekly_features(raw.lines, snapshots)
    )
    redemptions_df = (
        raw.dated("coupon_redempt")
        .dropna(subset=[*HOUSEHOLD_KEYS, "day"])
        .groupBy(*HOUSEHOLD_KEYS, "day")
        .agg(F.count("*").alias("redemptions"))
    )
    return join_latest_before(redemptions_df, features_df, HOUSEHOLD_KEYS)
