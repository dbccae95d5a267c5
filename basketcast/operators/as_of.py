"""Point-in-time join that matches each event to the latest snapshot before its date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_latest_before(
    events: DataFrame, snapshots: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each event to its key's latest snapshot with ``as_of`` strictly before ``day``.

    Snapshot columns are null for unmatched events. Both sides are unioned and forward-filled per
    key, which avoids pairing an event with every earlier snapshot. Each input should have one row
    per key and day, so the number of days bounds each window partition, even for hot keys.
    """
    event_cols = [column for column in events.columns if column not in keys]
    snapshot_cols = [column for column in snapshots.columns if column not in keys]
    event_rows = events.select(
        *keys, F.col("day").alias("moment"), F.struct(*event_cols).alias("event")
    )
    snapshot_rows = snapshots.dropna(subset=[*keys, "as_of"]).select(
        *keys,
        F.col("as_of").alias("moment"),
        F.struct(*snapshot_cols).alias("snapshot"),
    )
    # Events sort before snapshots of the same day, which excludes same-day matches.
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy("moment", F.col("event").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        event_rows.unionByName(snapshot_rows, allowMissingColumns=True)
        .withColumn("snapshot", F.last("snapshot", ignorenulls=True).over(fill_window))
        .filter(F.col("event").isNotNull())
        .select(*keys, "event.*", "snapshot.*")
    )
