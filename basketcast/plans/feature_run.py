"""Feature pipeline: build a table of daily feature snapshots from the prepared database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketcast.config import Settings
from basketcast.functions.days import collect_date_bounds
from basketcast.ingest.tables import ADJUSTED_TABLE, PRODUCTS_TABLE
from basketcast.operators.windows import SNAPSHOT_DAYS, SnapshotDays
from basketcast.sources.tables import SnapshotTable
from basketcast.sources.warehouse import Warehouse
from basketcast.store.backfill import FEATURE_TABLE, backfill, control_totals


def build_features(
    spark: SparkSession, settings: Settings, days: int = SNAPSHOT_DAYS
) -> DataFrame:
    """Backfill the 752 features where missing in the last ``days``; return each day's totals."""
    warehouse = Warehouse(spark, settings)
    lines = warehouse.read(ADJUSTED_TABLE)
    _, latest_date = collect_date_bounds(lines)
    if latest_date is None:
        raise ValueError(f"no line in {warehouse.qualified(ADJUSTED_TABLE)} has a day")
    dates = SnapshotDays(latest_date, days).dates
    backfill(warehouse, lines, warehouse.read(PRODUCTS_TABLE), dates)
    return control_totals(SnapshotTable(warehouse, FEATURE_TABLE).read(dates)).orderBy(
        "as_of"
    )
