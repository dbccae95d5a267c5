"""Labels indicating whether a household purchased a commodity in the days after a snapshot.

Any line counts as a purchase, regardless of its quantity or amounts.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.days import latest_day, add_days
from basketcast.operators.pairs import PAIR_KEYS
from basketcast.operators.windows import (
    HORIZON_DAYS,
    SNAPSHOT_DAYS,
    SnapshotDays,
    next_days,
)
from basketcast.sources.raw import RawTables
from basketcast.sources.tables import SnapshotTable
from basketcast.sources.warehouse import Warehouse

LABEL = "purchased"

HORIZONS = (7, 14, 30, 60, 90)


def require_complete_horizon(
    as_of: date, data_end_date: date, horizon: int = HORIZON_DAYS
) -> None:
    """Raise if the horizon extends past the data, since later buyers would be labelled negative."""
    if add_days(as_of, horizon) > data_end_date:
        raise ValueError(
            f"{as_of} is not followed by {horizon} days of data: it ends {data_end_date}"
        )


def label_pairs(
    pair_lines: DataFrame,
    snapshots: SnapshotDays,
    data_end_date: date | None = None,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Return one labelled row per pair and ``as_of``, regardless of the pair's purchase dates.

    ``purchased`` is 1 if the pair has a line in the ``horizon`` days after ``as_of``, and
    ``seen_before`` indicates whether it has one on or before ``as_of``.

    Args:
        data_end_date: The last date covered by the data. Defaults to the latest in ``pair_lines``.
    """
    require_complete_horizon(
        snapshots.last, data_end_date or latest_day(pair_lines), horizon
    )
    chunks = (_build_labels(pair_lines, chunk, horizon) for chunk in snapshots.chunks())
    return reduce(DataFrame.unionByName, chunks)


def _build_labels(
    pair_lines: DataFrame, snapshots: SnapshotDays, horizon: int
) -> DataFrame:
    pairs = pair_lines.groupBy(*PAIR_KEYS).agg(
        F.min("day").alias("first_day"),
        F.expr(f"bit_or({snapshots.mask_sql(next_days(horizon))}) AS bought"),
    )
    return (
        pairs.selectExpr(
            "*", f"explode(sequence(0, {snapshots.count - 1})) AS snapshot"
        )
        .withColumn("as_of", F.expr(snapshots.date_sql("snapshot")))
        .selectExpr(
            *PAIR_KEYS,
            "as_of",
            f"INT(bit_get(bought, snapshot)) AS {LABEL}",
            "coalesce(first_day <= as_of, false) AS seen_before",
        )
    )


def label_horizons(
    pair_lines: DataFrame,
    as_of: date,
    data_end_date: date | None = None,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Compute a label per horizon and the days to next purchase for pairs seen by ``as_of``."""
    require_complete_horizon(
        as_of, data_end_date or latest_day(pair_lines), max(horizons)
    )
    days_ahead = F.datediff("day", F.lit(as_of))
    days_to_next_col = "days_to_next_purchase"
    return (
        pair_lines.groupBy(*PAIR_KEYS)
        .agg(
            F.min(days_ahead).alias("first_seen"),
            F.min(F.when(days_ahead > 0, days_ahead)).alias(days_to_next_col),
        )
        .filter("first_seen <= 0")
        .withColumn("as_of", F.lit(as_of))
        .selectExpr(
            *PAIR_KEYS,
            "as_of",
            *(f"IF({days_to_next_col} <= {n}, 1, 0) AS {LABEL}_{n}d" for n in horizons),
            days_to_next_col,
        )
    )


def purchase_labels(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Label every pair as of a date, by default the latest one with a complete horizon."""
    raw = RawTables(spark, data_dir)
    snapshot = SnapshotDays(as_of or add_days(raw.latest_day, -HORIZON_DAYS))
    return label_pairs(raw.if_dated(raw.pair_lines), snapshot, raw.latest_day)


def snapshot_labels(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Label and store the latest 30 daily snapshots with a complete prediction horizon.

    If ``as_of`` is given, only that snapshot is labelled and overwritten.
    """
    raw = RawTables(spark, data_dir)
    latest_snapshots = SnapshotDays(
        add_days(raw.latest_day, -HORIZON_DAYS), SNAPSHOT_DAYS
    )
    snapshots = SnapshotDays(as_of) if as_of else latest_snapshots
    labels = label_pairs(raw.if_dated(raw.pair_lines), snapshots, raw.latest_day)
    table = SnapshotTable(warehouse or Warehouse.temporary(spark), "snapshot_labels")
    table.overwrite(labels.drop("seen_before"), snapshots.dates)
    return table.read(snapshots.dates).select("as_of", *PAIR_KEYS, LABEL)


def labels_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label pairs for horizons of 7 to 90 days, using the latest cutoff where all are complete."""
    raw = RawTables(spark, data_dir)
    return label_horizons(
        raw.pair_lines, add_days(raw.latest_day, -max(HORIZONS)), raw.latest_day
    )
