"""Daily refresh of household features from the purchase lines received so far.

To handle late-arriving data, each run writes its own snapshot and restates the previous two days.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.features.metrics import total_sql, get_total_measures
from basketcast.operators.pairs import HOUSEHOLD_KEYS
from basketcast.operators.window_totals import compute_window_totals
from basketcast.operators.windows import DateWindow, SnapshotDays
from basketcast.sources.raw import RawTables
from basketcast.sources.scratch import materialize
from basketcast.sources.tables import SnapshotTable
from basketcast.sources.warehouse import Warehouse

DAILY_TABLE = "daily_household_features"

# Number of daily snapshots written per run, ending on the run date.
DAYS_PER_RUN = 3

_METRICS = ("days", "baskets", "line_items", "amount_paid")
_COLUMNS = (
    "as_of",
    *HOUSEHOLD_KEYS,
    "run_date",
    *(f"{metric}_30d" for metric in _METRICS),
)


def compute_run_features(
    lines_df: DataFrame, first_run: date, last_run: date
) -> DataFrame:
    """Compute features for every ``run_date`` in one pass, using lines received by that date."""
    windows = [
        DateWindow(str(lag_days), 30, grace=lag_days)
        for lag_days in range(DAYS_PER_RUN)
    ]
    snapshots = SnapshotDays(last_run, (last_run - first_run).days + DAYS_PER_RUN)
    return (
        compute_window_totals(
            lines_df, HOUSEHOLD_KEYS, get_total_measures(*_METRICS), windows, snapshots
        )
        .withColumn("run_date", F.expr("date_add(as_of, INT(window_name))"))
        .filter(F.col("run_date").between(first_run, last_run))
        .withColumns(
            {f"{metric}_30d": F.expr(total_sql(metric)) for metric in _METRICS}
        )
        .select(*_COLUMNS)
    )


def get_last_finished_run(warehouse: Warehouse) -> date | None:
    """Return the last completed run date. Relies on each run committing its own snapshot last."""
    return max(SnapshotTable(warehouse, DAILY_TABLE).finished(), default=None)


def refresh(
    warehouse: Warehouse, lines_df: DataFrame, run_dates: Sequence[date]
) -> list[date]:
    """Process the run dates after the last completed run, in order, and return them."""
    last_run = get_last_finished_run(warehouse)
    pending = sorted(
        run_date for run_date in run_dates if last_run is None or run_date > last_run
    )
    if not pending:
        return []
    table = SnapshotTable(warehouse, DAILY_TABLE)
    features_df = compute_run_features(lines_df, pending[0], pending[-1])
    features_df = materialize(features_df.sortWithinPartitions("run_date"))
    for run_date in pending:
        days = SnapshotDays(run_date, DAYS_PER_RUN).dates
        table.upsert(
            features_df.filter(F.col("run_date") == run_date), HOUSEHOLD_KEYS, days
        )
    return pending


def feature_store_daily_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill pending daily runs for the last 30 days and return the feature table."""
    raw = RawTables(spark, data_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    refresh(warehouse, raw.lines, raw.recent_days.dates)
    return SnapshotTable(warehouse, DAILY_TABLE).read().select(*_COLUMNS)
