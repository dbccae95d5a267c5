"""Training labels, published once their period has closed and recomputed for late-arriving data.

Snapshots are taken every 30 days, so the periods between them are contiguous and non-overlapping.
A pair's lines in one period provide the feature for one snapshot and the label for the previous one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.functions.days import (
    EPOCH,
    last_period_end,
    filter_date_range,
    period_end,
    add_days,
)
from basketcast.functions.literals import named
from basketcast.labels.purchases import LABEL
from basketcast.operators.pairs import PAIR_KEYS, pair_lines
from basketcast.operators.windows import HORIZON_DAYS, SnapshotDays
from basketcast.sources.day_tables import DayLog, DayTable, collect_distinct_days
from basketcast.sources.raw import RawTables
from basketcast.sources.task_sizes import small_tasks
from basketcast.sources.warehouse import Warehouse
from basketcast.streaming.runner import HighWaterMark, foreach_append_batch

_KEYS = ["as_of", *PAIR_KEYS]


def mature_days(latest: date) -> list[date]:
    """Return the snapshot dates whose 30-day label horizon has elapsed by ``latest``."""
    cutoff = add_days(last_period_end(HORIZON_DAYS, latest), -HORIZON_DAYS)
    return (
        SnapshotDays.period_ends(HORIZON_DAYS, EPOCH, cutoff).dates
        if cutoff >= EPOCH
        else []
    )


def compute_snapshot_labels(
    period_counts: DataFrame, snapshot_days: list[date]
) -> DataFrame:
    """Compute labels from the counts for the period ending on each snapshot date and the next one."""
    agg_exprs = {
        "line_items_cmd_30d": "sum(lines * (1 - follows))",
        LABEL: "max(follows)",
    }
    return (
        period_counts.selectExpr("*", "explode(array(0, 1)) AS follows")
        .withColumn("as_of", F.date_sub("period", F.col("follows") * HORIZON_DAYS))
        .filter(F.col("as_of").isin(snapshot_days))
        # Keys are nearly unique, so partial aggregation before the shuffle would only waste memory.
        .repartition(*_KEYS)
        .groupBy(*_KEYS)
        .agg(*named(**agg_exprs))
        .filter("line_items_cmd_30d > 0")
    )


class LabelPublisher:
    """Stores each micro-batch's line counts per pair and period, and publishes matured labels.

    A batch reads and writes only the snapshots that are newly mature or affected by late data.
    """

    def __init__(self, warehouse: Warehouse, products: DataFrame) -> None:
        self.products = products
        self.counts = DayLog(warehouse, "pair_period_counts", "period")
        self.labels = DayTable(warehouse, "matured_labels", "as_of")
        self.progress = HighWaterMark(warehouse, self.labels.name)

    def store(self, lines: DataFrame, batch_id: int) -> None:
        published, mature = map(mature_days, self.progress.advance(lines, batch_id))
        purchases = filter_date_range(pair_lines(lines, self.products)).withColumn(
            "period", period_end(HORIZON_DAYS)
        )
        affected_periods = set(collect_distinct_days(purchases, "period"))
        counts = purchases.groupBy("period", *PAIR_KEYS).agg(
            F.count("*").alias("lines")
        )
        self.counts.append(counts, affected_periods, batch_id)

        periods = {day: {day, add_days(day, HORIZON_DAYS)} for day in mature}
        pending_days = [
            day
            for day in mature
            if day not in published or periods[day] & affected_periods
        ]
        required_periods = set().union(*(periods[day] for day in pending_days))
        self.labels.overwrite(
            compute_snapshot_labels(self.counts.read(required_periods), pending_days),
            pending_days,
        )


def stream_matured_labels(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish each 30-day snapshot's labels as soon as the data reaches the next snapshot date."""
    raw = RawTables(spark, data_dir)
    warehouse = warehouse or Warehouse.temporary(spark)
    publisher = LabelPublisher(warehouse, raw.products)
    # A streaming query's config is fixed at startup, and one batch may contain the full history.
    with small_tasks(raw.transactions if raw.has("transaction_data") else raw.products):
        foreach_append_batch(
            raw.stream("transaction_data"),
            warehouse,
            publisher.labels.name,
            publisher.store,
        )
    return publisher.labels.read()
